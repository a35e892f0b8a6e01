"""Data-quality operators over raw readings, run before feature building.

Readings arrive dirty: exact repeated deliveries, corrected re-sends of a
cycle, lost cycles, late rows, NULL, NaN and infinite cells, and sensors that
never report. These operators find, count and clean such rows.

Row equality is over all 27 columns with NULL matching NULL and NaN matching
NaN, which is exactly Spark's grouping equality, so deduplication is a
``groupBy`` over the whole row with map-side partial aggregation: copies
collapse before the shuffle however many there are of one row. Work along an
engine's cycles is partitioned by ``(engine, cycle block)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, MEASURE_COLS, FleetConfig
from ..functions.columns import finite_or_null, is_finite, is_nonfinite
from .blocks import BLK, build_block_index, block_of, keys_present
from .labels import attach_last_cycle


def _count_true(conds: list[Column]) -> Column:
    return reduce(lambda a, b: a + b, [F.when(c, 1).otherwise(0) for c in conds])


def deduplicate(readings: DataFrame) -> DataFrame:
    """Each distinct row once, all columns unchanged."""
    return readings.dropDuplicates()


def latest_per_cycle(readings: DataFrame) -> DataFrame:
    """One row per (engine, cycle): the one received last.

    ``max_by`` aggregates partially on the map side, so many re-sends of a
    cycle never meet in one task.
    """
    cols = readings.columns
    others = [c for c in cols if c not in ("engine_id", "cycle")]
    latest = (
        readings.where(keys_present(["engine_id"]))
        .groupBy("engine_id", "cycle")
        .agg(F.max_by(F.struct(*others), F.col("received_at")).alias("_row"))
    )
    return latest.select("engine_id", "cycle", *[F.col(f"_row.{c}").alias(c) for c in others]).select(*cols)


def distinct_with_counts(readings: DataFrame) -> DataFrame:
    """Distinct rows with ``_n``, how often each was delivered."""
    return readings.groupBy(*readings.columns).agg(F.count(F.lit(1)).alias("_n"))


def conflicting_cycles(readings: DataFrame) -> DataFrame:
    """Engine cycles delivered with two or more distinct rows."""
    d = distinct_with_counts(readings.where(keys_present(["engine_id"])))
    per_cycle = d.groupBy("engine_id", "cycle").agg(
        F.count(F.lit(1)).alias("versions"),
        F.sum("_n").alias("deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    return per_cycle.where(F.col("versions") >= 2).select(
        "engine_id",
        "cycle",
        F.col("versions").cast("bigint"),
        F.col("deliveries").cast("bigint"),
        "first_received_at",
        "last_received_at",
    )


def cycle_gaps(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every run of missing cycle numbers, counting from 0 before the first."""
    cycles = readings.where(keys_present(["engine_id"])).select("engine_id", "cycle").distinct()
    index = build_block_index(cycles, ["engine_id"], cfg.with_(window=1, min_periods=1))
    prev = index.table.select("engine_id", BLK, "prev_last")
    if index.broadcastable:
        prev = F.broadcast(prev)
    in_block = Window.partitionBy("engine_id", BLK).orderBy("cycle")
    before = F.coalesce(F.lag("cycle").over(in_block), F.col("prev_last"), F.lit(0)).cast("bigint")
    return (
        cycles.withColumn(BLK, block_of(F.col("cycle"), cfg))
        .join(prev, ["engine_id", BLK])
        .select("engine_id", before.alias("after_cycle"), F.col("cycle").alias("before_cycle"))
        .where(F.col("before_cycle") - F.col("after_cycle") > 1)
        .select(
            "engine_id",
            "after_cycle",
            "before_cycle",
            (F.col("before_cycle") - F.col("after_cycle") - 1).cast("bigint").alias("missing_cycles"),
        )
    )


def late_rows(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Rows received after some row of a larger cycle of the same engine.

    The earliest arrival among larger cycles is a suffix minimum: within a
    block by a window over cycles, across blocks from a per-block table.
    """
    base = readings.where(keys_present(["engine_id"])).select(
        "engine_id", "cycle", "received_at", block_of(F.col("cycle"), cfg).alias(BLK)
    )
    later_blocks = Window.partitionBy("engine_id").orderBy(BLK).rowsBetween(1, Window.unboundedFollowing)
    per_block = (
        base.groupBy("engine_id", BLK)
        .agg(F.min("received_at").alias("_first"))
        .select("engine_id", BLK, F.min("_first").over(later_blocks).alias("_after_block"))
    )
    larger = (
        Window.partitionBy("engine_id", BLK)
        .orderBy(F.col("cycle").desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    earliest_larger = F.least(F.min("received_at").over(larger), F.col("_after_block"))
    lateness = (F.unix_micros("received_at") - F.unix_micros("_earliest")) / F.lit(1e6)
    return (
        base.join(per_block, ["engine_id", BLK])
        .withColumn("_earliest", earliest_larger)
        .where(F.col("received_at") > F.col("_earliest"))
        .select("engine_id", "cycle", "received_at", lateness.cast("double").alias("lateness_seconds"))
    )


def quality_by_engine(readings: DataFrame) -> DataFrame:
    """Per engine (and one row for a NULL engine): repeats, conflicts, gaps,
    NULL and non-finite cells."""
    d = distinct_with_counts(readings)
    nulls = _count_true([F.col(c).isNull() for c in MEASURE_COLS])
    nonfinite = _count_true([is_nonfinite(F.col(c)) for c in MEASURE_COLS])
    n = F.col("_n")
    rows_side = d.groupBy("engine_id").agg(
        F.sum(n).alias("rows"),
        F.count(F.lit(1)).alias("_distinct_rows"),
        F.sum(F.when(F.col("cycle").isNull(), n).otherwise(0)).alias("null_cycles"),
        F.sum(n * nulls).alias("null_cells"),
        F.sum(n * nonfinite).alias("nonfinite_cells"),
    )
    cycles_side = (
        d.where(F.col("cycle").isNotNull())
        .groupBy("engine_id", "cycle")
        .agg(F.count(F.lit(1)).alias("_versions"))
        .groupBy("engine_id")
        .agg(
            F.count(F.lit(1)).alias("distinct_cycles"),
            F.min("cycle").alias("first_cycle"),
            F.max("cycle").alias("last_cycle"),
            F.count_if(F.col("_versions") >= 2).alias("conflicting_cycles"),
        )
        .withColumnRenamed("engine_id", "_eid")
    )
    joined = rows_side.join(cycles_side, rows_side["engine_id"].eqNullSafe(cycles_side["_eid"]), "left")
    return joined.select(
        "engine_id",
        F.col("rows").cast("bigint"),
        (F.col("rows") - F.col("_distinct_rows")).cast("bigint").alias("exact_repeats"),
        F.col("null_cycles").cast("bigint"),
        F.coalesce(F.col("distinct_cycles"), F.lit(0)).cast("bigint").alias("distinct_cycles"),
        F.col("first_cycle").cast("bigint"),
        F.col("last_cycle").cast("bigint"),
        (F.col("last_cycle") - F.col("first_cycle") + 1 - F.col("distinct_cycles")).cast("bigint").alias("gap_cycles"),
        F.coalesce(F.col("conflicting_cycles"), F.lit(0)).cast("bigint").alias("conflicting_cycles"),
        F.col("null_cells").cast("bigint"),
        F.col("nonfinite_cells").cast("bigint"),
    )


def _unpivot(df: DataFrame, cols: list[str], name: str, value: str) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias(name), F.col(c).alias(value)) for c in cols])
    return df.select(F.inline(pairs))


def column_profile(readings: DataFrame, cols: tuple[str, ...] = MEASURE_COLS) -> DataFrame:
    """Per column: NULL, NaN and infinite cells; range, mean, sample std and
    exact distinct count of its finite values."""
    aggs = []
    for c in cols:
        v = F.col(c)
        fv = finite_or_null(v)
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__rows"),
            F.count_if(v.isNull()).alias(f"{c}__nulls"),
            F.count_if(v.isNotNull() & F.isnan(v)).alias(f"{c}__nans"),
            F.count_if(v.isNotNull() & (F.abs(v) == F.lit(float("inf")))).alias(f"{c}__infinities"),
            F.min(fv).alias(f"{c}__min"),
            F.max(fv).alias(f"{c}__max"),
            F.avg(fv).alias(f"{c}__mean"),
            F.stddev_samp(fv).alias(f"{c}__stddev"),
        ]
    wide = readings.agg(*aggs)
    stats = ["rows", "nulls", "nans", "infinities", "min", "max", "mean", "stddev"]
    per_col = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), *[F.col(f"{c}__{s}").alias(s) for s in stats])
                    for c in cols
                ]
            )
        )
    )
    finite = _unpivot(readings, list(cols), "column", "value").where(is_finite(F.col("value")))
    distinct = (
        finite.groupBy("column", "value").agg(F.lit(1).alias("_one"))
        .groupBy("column")
        .agg(F.count(F.lit(1)).alias("distinct_values"))
    )
    out = per_col.join(F.broadcast(distinct), "column", "left").withColumn(
        "distinct_values", F.coalesce(F.col("distinct_values"), F.lit(0)).cast("bigint")
    )
    return out.select(
        "column",
        *[F.col(s).cast("bigint").alias(s) for s in ["rows", "nulls", "nans", "infinities"]],
        "min",
        "max",
        "mean",
        "stddev",
        "distinct_values",
        (F.col("distinct_values") == 1).alias("constant"),
    )


def dead_sensors(readings: DataFrame, sensors: tuple[str, ...] = DEFAULT.sensors) -> DataFrame:
    """(engine, sensor) pairs where the engine never has a finite value."""
    per_engine = readings.where(keys_present(["engine_id"])).groupBy("engine_id").agg(
        F.count(F.lit(1)).alias("rows"), *[F.count_if(is_finite(F.col(s))).alias(s) for s in sensors]
    )
    pairs = per_engine.select(
        "engine_id",
        "rows",
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("_finite")) for s in sensors])),
    )
    return pairs.where(F.col("_finite") == 0).select(
        "engine_id", "sensor", F.col("rows").cast("bigint").alias("rows")
    )


def sensor_drift(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Finite values, mean and sample std of every sensor in each tenth of
    engine life, from cycle 1 to the last. Tenths without values have 0 rows."""
    alive = attach_last_cycle(readings, cfg).where("engine_id is not null and cycle >= 1")
    # Rounded up on whole numbers; decimals keep ten times a large cycle exact.
    decile = F.expr("(10 * cast(cycle as decimal(20, 0)) + last_cycle - 1) div last_cycle").alias("decile")
    values = {s: finite_or_null(F.col(s)) for s in cfg.sensors}
    per_decile = alive.groupBy(decile).agg(*[
        F.struct(
            F.count(v).alias("rows"), F.avg(v).alias("mean"), F.stddev_samp(v).alias("std"), F.min(v).alias("lo"), F.max(v).alias("hi")
        ).alias(s) for s, v in values.items()
    ])
    tenths = readings.sparkSession.range(1, 11).select(F.col("id").alias("decile"))
    each = F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("of")) for s in cfg.sensors])
    equal = F.col("of.lo") == F.col("of.hi")
    return tenths.join(per_decile, "decile", "left").select("decile", F.inline(each)).select(
        "sensor", "decile", F.coalesce("of.rows", F.lit(0)).cast("bigint").alias("rows"),
        F.when(equal, F.col("of.lo")).otherwise(F.col("of.mean")).alias("mean"),
        F.when(equal & (F.col("of.rows") > 1), F.lit(0.0)).otherwise(F.col("of.std")).alias("stddev"),
    )
