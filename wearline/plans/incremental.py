"""Keeping stage tables current as readings keep arriving.

Labels and features of an engine depend on its whole history: a new last
cycle changes every earlier reading's RUL and label, and a late reading
changes later frames. So a merge recomputes every engine that received rows,
from all of its readings, and writes exactly those engines' rows; other
engines are left as stored. A merge counts once it is committed, so a stopped
one leaves the previous table in place.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, FleetConfig
from ..operators.blocks import build_block_index
from ..operators.labels import label_readings
from ..operators.rolling import as_feature_array, rolling_features
from ..session import checkpoint_cut, job_dir
from ..sources.joins import join_small
from ..sources.snapshots import SnapshotTable
from ..sources.tables import READING_COLS, read_readings

DEFAULT_CUTOFF = datetime(2026, 4, 1, tzinfo=timezone.utc)


def stage_table_roundtrip(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Labelled readings written at a path carrying the horizon and read back."""
    path = f"{job_dir(spark, 'stage_table_roundtrip', out_dir)}/labelled_h{cfg.horizon}"
    label_readings(read_readings(spark, tables), cfg).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _split_at(readings: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    at = F.lit(cutoff).cast("timestamp")
    return readings.where(F.col("received_at") < at), readings.where(F.col("received_at") >= at)


def _engines(new: DataFrame) -> DataFrame:
    return new.select("engine_id").dropna().distinct()


def merge_labels(table: SnapshotTable, new: DataFrame, cfg: FleetConfig) -> None:
    """Relabel every engine with new rows from its stored and new readings;
    new rows without an engine are appended."""
    engines = checkpoint_cut(_engines(new))
    rows, stored = new.select(*READING_COLS), table.read(engines)
    if stored is not None:
        rows = rows.unionByName(join_small(stored, engines, ["engine_id"], "left_semi").select(*READING_COLS))
    table.update(label_readings(rows, cfg), engines)


def relabel_on_new_cycles(
    spark: SparkSession,
    tables: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    cfg: FleetConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Labelled readings kept current: engines reporting new cycles are relabelled."""
    before, after = _split_at(read_readings(spark, tables), cutoff)
    table = SnapshotTable(spark, f"{job_dir(spark, 'relabel_on_new_cycles', out_dir)}/labelled_h{cfg.horizon}")
    table.replace(label_readings(before, cfg))
    merge_labels(table, after, cfg)
    return table.read()


def merge_features(table: SnapshotTable, readings: DataFrame, new: DataFrame, cfg: FleetConfig) -> None:
    """Recompute the features of every engine with new rows from all of its
    readings, replacing only those engines' rows."""
    engines = checkpoint_cut(_engines(new))
    rows = join_small(readings, engines, ["engine_id"], "left_semi")
    index = build_block_index(rows, ["engine_id"], cfg, store=True)
    table.update(rolling_features(rows, cfg, index=index), engines, at_most=index.rows)


def upsert_feature_table(
    spark: SparkSession,
    tables: str,
    cutoff: datetime = DEFAULT_CUTOFF,
    cfg: FleetConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """The stored feature table, built before ``cutoff`` and merged after it."""
    readings = read_readings(spark, tables)
    before, after = _split_at(readings, cutoff)
    table = SnapshotTable(spark, f"{job_dir(spark, 'upsert_feature_table', out_dir)}/features_w{cfg.window}")
    index = build_block_index(before, ["engine_id"], cfg, store=True)
    table.replace(rolling_features(before, cfg, index=index), at_most=index.rows)
    merge_features(table, readings.where(F.col("received_at").isNotNull()), after, cfg)
    return as_feature_array(table.read(), cfg, ["engine_id", "cycle", "rul", "will_fail_within_horizon"])
