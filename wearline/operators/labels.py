"""Remaining useful life and the horizon label.

Every engine's series is taken to run to failure, so its last recorded cycle
is the failure point; a reading's remaining useful life (RUL) is that cycle
minus its own. The label marks readings whose failure lies within the
horizon, inclusive, so a complete engine has ``horizon + 1`` positive cycles.

The last cycle is an aggregate per engine, joined back on
``(engine, cycle block)`` so that a long engine's readings spread over many
join tasks instead of one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, FleetConfig
from .blocks import BLK, NO_CYCLE_BLOCK, BlockIndex, block_of, build_block_index


def engine_last_cycle(readings: DataFrame, keys: tuple[str, ...] = ("engine_id",)) -> DataFrame:
    """One row per engine: its largest non-NULL cycle (NULL if it has none)."""
    k = list(keys)
    cond = F.lit(True)
    for c in k:
        cond = cond & F.col(c).isNotNull()
    return readings.where(cond).groupBy(*k).agg(F.max("cycle").alias("last_cycle"))


def attach_last_cycle(
    readings: DataFrame,
    cfg: FleetConfig = DEFAULT,
    keys: tuple[str, ...] = ("engine_id",),
    index: BlockIndex | None = None,
) -> DataFrame:
    """Every reading, unchanged and in full, plus its engine's last cycle."""
    k = list(keys)
    index = index or build_block_index(readings, k, cfg)
    blk = F.coalesce(block_of(F.col("cycle"), cfg), F.lit(NO_CYCLE_BLOCK).cast("bigint"))
    cols = readings.columns
    return (
        readings.withColumn(BLK, blk)
        .join(index.last_cycle_by_block(), on=k + [BLK], how="left")
        .select(*cols, "last_cycle")
    )


def rul_and_label(horizon: int) -> list:
    """Expressions for ``rul`` and ``will_fail_within_horizon`` given a
    ``last_cycle`` column."""
    rul = (F.col("last_cycle") - F.col("cycle")).cast("bigint")
    label = F.when(rul <= F.lit(horizon), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    return [rul.alias("rul"), label.alias("will_fail_within_horizon")]


def label_readings(
    readings: DataFrame,
    cfg: FleetConfig = DEFAULT,
    keys: tuple[str, ...] = ("engine_id",),
    index: BlockIndex | None = None,
) -> DataFrame:
    """Every reading plus ``rul`` and ``will_fail_within_horizon``.

    RUL is a difference of cycle numbers, so gaps count; it is NULL, and the
    label 0, when the engine or cycle is NULL.
    """
    cols = readings.columns
    attached = attach_last_cycle(readings, cfg, keys, index)
    return attached.select(*cols, *rul_and_label(cfg.horizon))


def label_preview(labelled: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` labelled readings in engine, then cycle order."""
    return (
        labelled.orderBy(
            F.col("engine_id").asc_nulls_last(),
            F.col("cycle").asc_nulls_last(),
            F.col("received_at").asc_nulls_last(),
        )
        .limit(n)
        .select("engine_id", "cycle", "rul", "will_fail_within_horizon")
    )


# Reference answer for label_readings over a `readings` view.
LABEL_READINGS_SQL = """
WITH last AS (
  SELECT engine_id, max(cycle) AS last_cycle FROM readings
  WHERE engine_id IS NOT NULL GROUP BY engine_id
)
SELECT r.*,
       CAST(l.last_cycle - r.cycle AS BIGINT) AS rul,
       CAST(CASE WHEN l.last_cycle - r.cycle <= 30 THEN 1 ELSE 0 END AS BIGINT) AS will_fail_within_horizon
FROM readings r LEFT JOIN last l ON r.engine_id = l.engine_id
"""

# Reference answer for engine_last_cycle over a `readings` view.
ENGINE_LAST_CYCLE_SQL = """
SELECT engine_id, max(cycle) AS last_cycle FROM readings
WHERE engine_id IS NOT NULL GROUP BY engine_id
"""

# Reference answer for attach_last_cycle over a `readings` view.
ATTACH_LAST_CYCLE_SQL = """
WITH last AS (
  SELECT engine_id, max(cycle) AS last_cycle FROM readings
  WHERE engine_id IS NOT NULL GROUP BY engine_id
)
SELECT r.*, l.last_cycle FROM readings r LEFT JOIN last l ON r.engine_id = l.engine_id
"""

# Reference answer for label_preview over a `readings` view.
LABEL_PREVIEW_SQL = """
WITH last AS (
  SELECT engine_id, max(cycle) AS last_cycle FROM readings
  WHERE engine_id IS NOT NULL GROUP BY engine_id
)
SELECT r.engine_id, r.cycle, CAST(l.last_cycle - r.cycle AS BIGINT) AS rul,
       CAST(CASE WHEN l.last_cycle - r.cycle <= 30 THEN 1 ELSE 0 END AS BIGINT) AS will_fail_within_horizon
FROM readings r LEFT JOIN last l ON r.engine_id = l.engine_id
ORDER BY r.engine_id ASC NULLS LAST, r.cycle ASC NULLS LAST, r.received_at
LIMIT 5
"""
