"""Fleet data-quality and profiling jobs over stored readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, FleetConfig
from ..functions.columns import finite_or_null, is_finite
from ..operators import quality as Q
from ..operators.labels import engine_last_cycle as last_cycles
from ..operators.labels import label_readings
from ..operators.rolling import rolling_features
from ..session import job_dir
from ..sources.tables import read_readings


def _write_and_read(spark: SparkSession, df: DataFrame, job: str, name: str, out_dir: str | None) -> DataFrame:
    path = f"{job_dir(spark, job, out_dir)}/{name}"
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def deduplicate_readings(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """Readings without exact repeated deliveries, written as a clean table."""
    clean = Q.deduplicate(read_readings(spark, tables))
    return _write_and_read(spark, clean, "deduplicate_readings", "readings_dedup", out_dir)


def latest_reading_per_cycle(spark: SparkSession, tables: str, out_dir: str | None = None) -> DataFrame:
    """One reading per engine cycle, the last received, written as a table."""
    merged = Q.latest_per_cycle(read_readings(spark, tables))
    return _write_and_read(spark, merged, "latest_reading_per_cycle", "readings_merged", out_dir)


def conflicting_readings(spark: SparkSession, tables: str) -> DataFrame:
    """Engine cycles delivered more than once with different values."""
    return Q.conflicting_cycles(read_readings(spark, tables))


def cycle_gaps(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every run of missing cycle numbers per engine."""
    return Q.cycle_gaps(read_readings(spark, tables), cfg)


def late_readings(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Readings that arrived after a later cycle of the same engine."""
    return Q.late_rows(read_readings(spark, tables), cfg)


def reading_quality_by_engine(spark: SparkSession, tables: str) -> DataFrame:
    """Per-engine profile of repeats, conflicts, gaps and bad cells."""
    return Q.quality_by_engine(read_readings(spark, tables))


def sensor_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Per setting and sensor column: bad cells, range, mean, spread, constancy."""
    return Q.column_profile(read_readings(spark, tables))


def dead_sensors(spark: SparkSession, tables: str) -> DataFrame:
    """Engines with a sensor that never gives a finite value."""
    return Q.dead_sensors(read_readings(spark, tables))


def feature_coverage(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per engine: readings against feature rows kept."""
    readings = read_readings(spark, tables)
    counted = (
        readings.where(F.col("engine_id").isNotNull())
        .groupBy("engine_id")
        .agg(F.count("cycle").alias("readings"))
    )
    kept = rolling_features(readings, cfg, with_labels=False).groupBy("engine_id").agg(
        F.count(F.lit(1)).alias("feature_rows")
    )
    joined = counted.join(kept, "engine_id", "left").withColumn(
        "feature_rows", F.coalesce(F.col("feature_rows"), F.lit(0))
    )
    return joined.select(
        "engine_id",
        F.col("readings").cast("bigint"),
        F.col("feature_rows").cast("bigint"),
        (F.col("readings") - F.col("feature_rows")).cast("bigint").alias("dropped"),
    )


def engine_lifetime_histogram(spark: SparkSession, tables: str, width: int = 25) -> DataFrame:
    """Engines per lifetime bucket of ``width`` cycles."""
    life = last_cycles(read_readings(spark, tables)).where(F.col("last_cycle").isNotNull())
    bucket = (F.floor(F.col("last_cycle") / F.lit(width)) * F.lit(width)).cast("bigint")
    return life.groupBy(bucket.alias("bucket_start")).agg(
        F.count(F.lit(1)).cast("bigint").alias("engines"),
        F.min("last_cycle").cast("bigint").alias("min_life"),
        F.max("last_cycle").cast("bigint").alias("max_life"),
    )


def label_balance(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Positive and negative rows and engines, before and after feature building."""
    readings = read_readings(spark, tables)

    def counts(df: DataFrame, stage: str) -> DataFrame:
        return df.groupBy("will_fail_within_horizon").agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.count_distinct("engine_id").cast("bigint").alias("engines"),
        ).select(F.lit(stage).alias("stage"), "will_fail_within_horizon", "rows", "engines")

    labelled = label_readings(readings, cfg)
    feats = rolling_features(readings, cfg)
    return counts(labelled, "labelled").unionByName(counts(feats, "features"))


def approx_lifetime_quantiles(spark: SparkSession, tables: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of engine lifetime (rank error under 1/accuracy)."""
    probs = [0.1, 0.25, 0.5, 0.75, 0.9]
    life = last_cycles(read_readings(spark, tables)).where(F.col("last_cycle").isNotNull())
    q = life.agg(F.percentile_approx("last_cycle", probs, accuracy).alias("q"))
    return q.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("p"), F.col("q").alias("lifetime")))
    ).select(F.col("p").cast("double"), F.col("lifetime").cast("bigint"))


def approx_engine_count(spark: SparkSession, tables: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimates of distinct engines and engine cycles."""
    r = read_readings(spark, tables)
    pair = F.when(F.col("engine_id").isNotNull() & F.col("cycle").isNotNull(), F.struct("engine_id", "cycle"))
    return r.agg(
        F.approx_count_distinct("engine_id", rsd).cast("bigint").alias("engines_estimate"),
        F.approx_count_distinct(pair, rsd).cast("bigint").alias("engine_cycles_estimate"),
    )


def approx_sensor_quantiles(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, accuracy: int = 10_000
) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of every sensor's finite values."""
    r = read_readings(spark, tables)
    probs = [0.01, 0.5, 0.99]
    wide = r.agg(*[F.percentile_approx(finite_or_null(F.col(s)), probs, accuracy).alias(s) for s in cfg.sensors])
    rows = wide.select(
        F.inline(F.array(*[F.struct(F.lit(s).alias("sensor"), F.col(s).alias("q")) for s in cfg.sensors]))
    )
    return rows.select(
        "sensor",
        F.col("q")[0].cast("double").alias("p01"),
        F.col("q")[1].cast("double").alias("p50"),
        F.col("q")[2].cast("double").alias("p99"),
    )


def sensor_drift_by_cycle(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each sensor's mean and spread in every tenth of engine life, to see where wear shows."""
    return Q.sensor_drift(read_readings(spark, tables), cfg)


def sensor_rul_correlation(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Pearson correlation of each sensor with remaining useful life."""
    labelled = label_readings(read_readings(spark, tables), cfg).where(F.col("rul").isNotNull())
    rul = F.col("rul").cast("double")
    aggs = []
    for s in cfg.sensors:
        ok = is_finite(F.col(s))
        x, y = F.when(ok, F.col(s)), F.when(ok, rul)
        aggs += [
            F.count_if(ok).alias(f"{s}__n"),
            F.var_samp(x).alias(f"{s}__vx"),
            F.var_samp(y).alias(f"{s}__vy"),
            F.covar_samp(x, y).alias(f"{s}__cov"),
        ]
    wide = labelled.agg(*aggs)
    per = wide.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(s).alias("sensor"),
                        F.col(f"{s}__n").alias("rows"),
                        F.col(f"{s}__vx").alias("vx"),
                        F.col(f"{s}__vy").alias("vy"),
                        F.col(f"{s}__cov").alias("cov"),
                    )
                    for s in cfg.sensors
                ]
            )
        )
    )
    defined = (F.col("rows") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0)
    r = F.try_divide(F.col("cov"), F.sqrt(F.col("vx") * F.col("vy")))
    return per.select("sensor", F.col("rows").cast("bigint"), F.when(defined, r).cast("double").alias("correlation"))


def cycle_block_balance(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """How each engine's readings spread over (engine, cycle block) work units.

    One row per engine: its readings with a cycle, the blocks they fall in, the
    largest block, and the blocks whose tails later frames need. A long engine
    with one huge block means ``block_cycles`` is too wide for it.
    """
    from ..operators.blocks import build_block_index

    index = build_block_index(read_readings(spark, tables), ["engine_id"], cfg)
    return index.table.groupBy("engine_id").agg(
        F.sum("rows").cast("bigint").alias("readings"),
        F.count(F.lit(1)).cast("bigint").alias("blocks"),
        F.max("rows").cast("bigint").alias("largest_block"),
        F.count_if(F.size("reach") > 0).cast("bigint").alias("linked_blocks"),
    )


# Reference answer for cycle_gaps over a `readings` view.
CYCLE_GAPS_SQL = """
WITH d AS (
  SELECT DISTINCT engine_id, cycle FROM readings WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
),
p AS (
  SELECT engine_id, cycle, coalesce(lag(cycle) OVER (PARTITION BY engine_id ORDER BY cycle), 0) AS prev FROM d
)
SELECT engine_id, CAST(prev AS BIGINT) AS after_cycle, cycle AS before_cycle,
       CAST(cycle - prev - 1 AS BIGINT) AS missing_cycles
FROM p WHERE cycle - prev > 1
"""

# Reference answer for engine_lifetime_histogram over a `readings` view.
ENGINE_LIFETIME_HISTOGRAM_SQL = """
WITH l AS (
  SELECT engine_id, max(cycle) AS last_cycle FROM readings WHERE engine_id IS NOT NULL GROUP BY engine_id
)
SELECT CAST(floor(last_cycle / 25) * 25 AS BIGINT) AS bucket_start, count(*) AS engines,
       min(last_cycle) AS min_life, max(last_cycle) AS max_life
FROM l WHERE last_cycle IS NOT NULL GROUP BY 1
"""


def _dead_sensors_sql(sensors: tuple[str, ...] = DEFAULT.sensors) -> str:
    counts = ", ".join(f"count(*) FILTER (WHERE isfinite({s})) AS f_{s}" for s in sensors)
    picks = " UNION ALL ".join(f"SELECT engine_id, '{s}' AS sensor, n AS rows FROM e WHERE f_{s} = 0" for s in sensors)
    return f"""
WITH e AS (
  SELECT engine_id, count(*) AS n, {counts}
  FROM readings WHERE engine_id IS NOT NULL AND cycle IS NOT NULL GROUP BY engine_id
)
{picks}
"""


# Reference answer for dead_sensors over a `readings` view.
DEAD_SENSORS_SQL = _dead_sensors_sql()


def _feature_coverage_sql() -> str:
    from .preparation import BUILD_FEATURE_TABLE_SQL

    return f"""
WITH r AS (
  SELECT engine_id, count(cycle) AS readings FROM readings WHERE engine_id IS NOT NULL GROUP BY engine_id
),
f AS (SELECT engine_id, count(*) AS n FROM ({BUILD_FEATURE_TABLE_SQL}) GROUP BY engine_id)
SELECT r.engine_id, r.readings, coalesce(f.n, 0) AS feature_rows, r.readings - coalesce(f.n, 0) AS dropped
FROM r LEFT JOIN f ON r.engine_id = f.engine_id
"""


# Reference answer for feature_coverage over a `readings` view.
FEATURE_COVERAGE_SQL = _feature_coverage_sql()
