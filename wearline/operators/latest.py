"""Each engine's latest readings and the features of its latest window.

The latest window is what a scoring request summarises: an engine's last
``window`` readings (all of them if it has fewer), in cycle order with
arrival time, then the values, breaking ties. Its statistics differ from the rolling
features on purpose, as a scoring request defines them: NaN is skipped but
infinities take part as numbers, there is no minimum count, and the std of a
one-row window is 0.0.

Scale: the top-n is taken in two steps, first per ``(engine, cycle block)``
and then per engine, so a long engine never sends all its readings to one
task; Spark also applies each limit on the map side before the exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, STATS, FleetConfig
from ..functions.columns import nan_to_null
from .blocks import BLK, block_of, keys_present


def last_n_cycles(
    readings: DataFrame,
    n: int = 30,
    cfg: FleetConfig = DEFAULT,
    keys: tuple[str, ...] = ("engine_id",),
    tie: str = "received_at",
) -> DataFrame:
    """Each engine's latest ``n`` readings with ``position`` 1 for the latest."""
    k = list(keys)
    cols = readings.columns
    latest_first = [F.col("cycle").desc(), *[F.col(c).desc_nulls_last() for c in cfg.frame_order(tie)]]
    in_block = Window.partitionBy(*k, BLK).orderBy(*latest_first)
    in_engine = Window.partitionBy(*k).orderBy(*latest_first)
    return (
        readings.where(keys_present(k))
        .withColumn(BLK, block_of(F.col("cycle"), cfg))
        .withColumn("_pos", F.row_number().over(in_block))
        .where(F.col("_pos") <= n)
        .withColumn("position", F.row_number().over(in_engine).cast("bigint"))
        .where(F.col("position") <= n)
        .select(*cols, "position")
    )


def latest_window_stats(
    window_rows: DataFrame, cfg: FleetConfig = DEFAULT, keys: tuple[str, ...] = ("engine_id",)
) -> DataFrame:
    """Per engine, the statistic columns ``{sensor}_{stat}_w{window}`` of the
    given window rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for s in cfg.sensors:
        v = nan_to_null(F.col(s))
        aggs += [
            F.avg(v).alias(f"_avg_{s}"),
            F.stddev_samp(v).alias(f"_sd_{s}"),
            F.min(v).alias(f"_lo_{s}"),
            F.max(v).alias(f"_hi_{s}"),
        ]
    agg = window_rows.groupBy(*keys).agg(*aggs)
    cols = []
    for s in cfg.sensors:
        lo, hi = F.col(f"_lo_{s}"), F.col(f"_hi_{s}")
        values = {
            "mean": F.when(lo == hi, lo).otherwise(F.col(f"_avg_{s}")),
            "std": F.when(F.col("_rows") == 1, F.lit(0.0)).otherwise(F.col(f"_sd_{s}")),
            "min": lo,
            "max": hi,
        }
        cols += [values[stat].alias(f"{s}_{stat}_w{cfg.window}") for stat in STATS]
    return agg.select(*keys, *cols)


def latest_window_features(
    readings: DataFrame,
    cfg: FleetConfig = DEFAULT,
    keys: tuple[str, ...] = ("engine_id",),
    tie: str = "received_at",
) -> DataFrame:
    """One row per engine with its latest-window statistic columns, which are
    NULL for an engine whose readings all lack a cycle."""
    rows = last_n_cycles(readings, cfg.window, cfg, keys, tie)
    without_cycles = (
        readings.dropna(subset=list(keys)).groupBy(*keys).agg(F.max("cycle").alias("_last")).where("_last is null").drop("_last")
    )
    return latest_window_stats(rows, cfg, keys).unionByName(without_cycles, allowMissingColumns=True)


def latest_window_array(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """``engine_id`` and ``features``, the statistics in manifest order."""
    stats = latest_window_features(readings, cfg)
    return stats.select("engine_id", F.array(*[F.col(n) for n in cfg.feature_names()]).alias("features"))
