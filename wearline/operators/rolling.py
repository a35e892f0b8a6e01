"""Trailing-window sensor features.

For each reading, the mean, sample standard deviation, minimum and maximum of
every sensor over a frame of the reading and up to ``window - 1`` readings
before it, in cycle order (ties broken by a second order column, then by the
values). Frames count rows, not cycles, so gaps do not shrink them.

Semantics:

* NULL, NaN and +/-Infinity are missing; a statistic is missing until the
  frame holds ``min_periods`` non-missing values of that sensor.
* the mean of a constant stretch equals that constant exactly (a floating
  sum would drift by an ulp and become a spurious feature after scaling);
* a row is kept only when none of its statistics is missing.

Scale: work is partitioned by ``(engine keys, cycle block)``. The last
``window - 1`` rows of each block are copied to the following blocks whose
frames reach back into it, so one exchange of the readings suffices and a
long engine is spread over many tasks. The label join shares that exchange.
A feature row is several times as wide as a reading. Tasks therefore hold at most
about ``ROWS_PER_TASK`` readings, and whoever stores or sums up the features takes
them as they come, sorted by engine and cycle, without a second exchange.
Spark's own sliding windows aggregate every frame from its first row on; here
``frames`` merges parts of frames, in Arrow batches of the sorted rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ..config import DEFAULT, FleetConfig
from ..functions.columns import key_place
from .blocks import BLK, BlockIndex, block_of, build_block_index, keys_present
from .frames import matrix, sliding_moments
from .labels import rul_and_label

TARGET = "_target"
HOME = "_home"
SERIES = "_series"
VALUES = "_values"
ROWS_PER_TASK = 250_000


def _frame_rows(
    df: DataFrame, keys: list[str], tie: str, cfg: FleetConfig, index: BlockIndex
) -> DataFrame:
    """Each row under its own block, plus tail copies under reaching blocks."""
    lookback = cfg.window - 1
    home = df.withColumn(TARGET, F.col(BLK)).withColumn(HOME, F.lit(True))
    if index.linked_blocks == 0 or lookback == 0:
        return home
    ties = [F.col(c).desc_nulls_last() for c in cfg.frame_order(tie)]
    tail_order = Window.partitionBy(*keys, BLK).orderBy(F.col("cycle").desc(), *ties)
    tails = (
        df.join(index.reaching_blocks(), on=keys + [BLK], how="inner")
        .withColumn("_from_end", F.row_number().over(tail_order))
        .where(F.col("_from_end") <= lookback)
        .drop("_from_end")
        .withColumn(TARGET, F.explode("reach"))
        .drop("reach")
        .withColumn(HOME, F.lit(False))
    )
    return home.unionByName(tails)


def cycles_changed(readings: DataFrame, new: str, cfg: FleetConfig = DEFAULT, tie: str = "received_at") -> DataFrame:
    """``engine_id`` and ``cycle`` of all rows whose frame holds a reading that
    the boolean column ``new`` marks: the reading itself and those up to
    ``window - 1`` places after it."""
    k, ties = ["engine_id"], cfg.frame_order(tie)
    base = readings.where(keys_present(k)).select(*k, "cycle", *ties, new, block_of(F.col("cycle"), cfg).alias(BLK))
    frame = Window.partitionBy(*k, TARGET).orderBy("cycle", *ties).rowsBetween(-(cfg.window - 1), 0)
    rows = _frame_rows(base, k, tie, cfg, build_block_index(readings, k, cfg))
    return rows.select(*k, "cycle", HOME, F.max(new).over(frame).alias("_changed")).where(F.col(HOME) & F.col("_changed")).select(*k, "cycle").distinct()


def _frame_statistics(
    cfg: FleetConfig, kept: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Add the statistics to sorted rows; returns ``kept`` and the statistics of
    the home rows that have them all. Frames reach back into earlier batches."""
    least = max(cfg.min_periods, 2)  # one value has no std

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, series = np.empty((0, len(cfg.sensors))), np.empty(0, np.int64)
        for batch in batches:
            if not len(batch):
                continue
            before = len(series)
            values = np.concatenate([values, matrix(batch[VALUES], len(cfg.sensors))])
            series = np.concatenate([series, batch[SERIES].to_numpy()])
            found = sliding_moments(values, np.append(True, series[1:] != series[:-1]), cfg.window).at(slice(before, None))
            whole = (found.count >= least).all(1) & batch[HOME].to_numpy(zero_copy_only=False)
            count, mean, squares, low, high = found.at(whole)
            std = np.sqrt(squares / (count - 1))
            statistics = np.stack([np.where(low == high, low, mean), std, low, high], 2).reshape(len(mean), 4 * len(cfg.sensors))
            rows = batch.select(kept).filter(pa.array(whole))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, *[pa.array(c) for c in np.ascontiguousarray(statistics.T)]], names=[*kept, *cfg.feature_names()]
            )
            tail = max(0, len(series) - cfg.window + 1)
            values, series = values[tail:], series[tail:]

    return run


def rolling_features(
    readings: DataFrame,
    cfg: FleetConfig = DEFAULT,
    keys: tuple[str, ...] = ("engine_id",),
    tie: str = "received_at",
    carry: tuple[str, ...] = (),
    with_labels: bool = True,
    index: BlockIndex | None = None,
    only: str | None = None,
) -> DataFrame:
    """The feature table: one row per reading with all statistics present. With
    ``only``, a boolean column, just the readings that it marks get a row.

    Columns: ``keys``, ``cycle``, [``rul``, ``will_fail_within_horizon``],
    ``carry`` columns, then one column per statistic named
    ``{sensor}_{stat}_w{window}``, sensor by sensor in mean, std, min, max
    order. Readings with a NULL key or cycle give no row.
    """
    k = list(keys)
    index = index or build_block_index(readings, k, cfg)
    ties = cfg.frame_order(tie)
    base = readings.where(keys_present(k)).select(
        *k,
        "cycle",
        *ties,
        *[c for c in carry if c not in k + ["cycle"] + ties],
        *([only] if only else []),
        block_of(F.col("cycle"), cfg).alias(BLK),
    )
    rows = _frame_rows(base, k, tie, cfg, index)
    if only:
        rows = rows.withColumn(HOME, F.col(HOME) & F.coalesce(only, F.lit(False)))
    tasks = -(-index.rows // ROWS_PER_TASK)
    # Spark may join the partitions of an exchange until there is one for each core.
    spark = readings.sparkSession
    large = tasks > min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    if not large:
        rows = rows.repartition(*k, TARGET)  # serves the join, too
    if with_labels:
        last = index.table.select(*k, F.col(BLK).alias(TARGET), "last_cycle")
        rows = rows.join(F.broadcast(last) if large and index.broadcastable else last, on=k + [TARGET], how="inner")
    if large:
        rows = rows.repartitionByRange(tasks, key_place(k[0]), *k, TARGET)
    labels = rul_and_label(cfg.horizon) if with_labels else []
    carried = [c for c in carry if c not in k + ["cycle"]]
    placed = rows.sortWithinPartitions(*k, TARGET, "cycle", *ties)
    kept = [*k, "cycle", *labels, *carried]
    values = F.array(*cfg.sensors).cast("array<double>").alias(VALUES)
    series = placed.select(*kept, values, HOME, F.xxhash64(*k, TARGET).alias(SERIES))
    schema = StructType(series.schema.fields[: len(kept)])
    for name in cfg.feature_names():
        schema = schema.add(name, DoubleType())
    return series.mapInArrow(_frame_statistics(cfg, schema.names[: len(kept)]), schema)


def as_feature_array(features: DataFrame, cfg: FleetConfig = DEFAULT, keep: list[str] | None = None) -> DataFrame:
    """Collapse the statistic columns into one ``features`` array in manifest order."""
    names = cfg.feature_names()
    keep = keep if keep is not None else [c for c in features.columns if c not in names]
    return features.select(*keep, F.array(*[F.col(n) for n in names]).alias("features"))
