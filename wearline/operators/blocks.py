"""Cycle blocks: the unit of work for per-engine series.

A long engine history (one test rig can hold a third of all readings) must
not land in a single task. Every operator that works along an engine's
series therefore partitions by ``(engine keys, block)``, where a block is a
fixed range of ``block_cycles`` cycle numbers. Ordinary engines fit in one
block; a long one is spread over many.

The block table is an aggregate of the key columns only: one row per
non-empty block with its row count, its largest cycle, the engine's last
cycle, and ``reach`` - the later blocks whose trailing frames look back into
this block. Its size grows with engines and blocks, not with readings.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import FleetConfig
from ..session import checkpoint_cut

BLK = "_blk"
NO_CYCLE_BLOCK = -(2**63)  # below the block of any cycle


def block_of(cycle: Column, cfg: FleetConfig) -> Column:
    """The block holding a cycle number (NULL for a NULL cycle)."""
    return F.floor(cycle / F.lit(cfg.block_cycles)).cast("bigint")


def keys_present(keys: list[str]) -> Column:
    cond = F.col("cycle").isNotNull()
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


@dataclass(frozen=True)
class BlockIndex:
    """The block table of one set of readings, with its measured sizes."""

    table: DataFrame
    keys: tuple[str, ...]
    rows: int
    blocks: int
    linked_blocks: int
    broadcastable: bool

    def last_cycle_by_block(self) -> DataFrame:
        """``(keys, _blk, last_cycle)``, plus one row per engine under
        NO_CYCLE_BLOCK for readings whose cycle is NULL."""
        k = list(self.keys)
        per_block = self.table.select(*k, BLK, "last_cycle")
        per_engine = (
            self.table.select(*k, "last_cycle")
            .dropDuplicates(k)
            .withColumn(BLK, F.lit(NO_CYCLE_BLOCK).cast("bigint"))
            .select(*k, BLK, "last_cycle")
        )
        out = per_block.unionByName(per_engine)
        return F.broadcast(out) if self.broadcastable else out

    def reaching_blocks(self) -> DataFrame:
        """``(keys, _blk, reach)`` for blocks whose rows later frames need."""
        k = list(self.keys)
        out = self.table.where(F.size("reach") > 0).select(*k, BLK, "reach")
        return F.broadcast(out) if self.linked_blocks <= self._max_rows else out

    _max_rows: int = 2_000_000


def build_block_index(df: DataFrame, keys: list[str], cfg: FleetConfig, store: bool = False) -> BlockIndex:
    """Aggregate ``df`` (with ``keys`` and ``cycle``) into its block table.

    Runs one small job to measure the table, which decides whether it may be
    broadcast and whether any engine spans several blocks at all. With ``store``
    the table is stored first, so that its users do not aggregate ``df`` again.
    """
    lookback = cfg.window - 1
    counted = (
        df.where(keys_present(keys))
        .select(*keys, "cycle")
        .withColumn(BLK, block_of(F.col("cycle"), cfg))
        .groupBy(*keys, BLK)
        .agg(F.count(F.lit(1)).alias("rows"), F.max("cycle").alias("block_last"))
    )
    by_engine = Window.partitionBy(*keys)
    ordered = Window.partitionBy(*keys).orderBy(BLK)
    table = (
        counted.withColumn("last_cycle", F.max("block_last").over(by_engine))
        .withColumn(
            "end_rows", F.sum("rows").over(ordered.rowsBetween(Window.unboundedPreceding, 0))
        )
        .withColumn("start_rows", F.col("end_rows") - F.col("rows"))
        .withColumn("prev_last", F.lag("block_last").over(ordered))
    )
    if lookback > 0:
        # A later block needs this one's tail while fewer than `lookback` rows
        # lie between them; each block holds a row, so at most `lookback`
        # successors can qualify.
        following = F.collect_list(F.struct(F.col(BLK).alias("blk"), F.col("start_rows").alias("start")))
        table = table.withColumn("_next", following.over(ordered.rowsBetween(1, lookback))).withColumn(
            "reach",
            F.transform(
                F.filter("_next", lambda s: s["start"] < F.col("end_rows") + F.lit(lookback)),
                lambda s: s["blk"],
            ),
        )
    else:
        table = table.withColumn("_next", F.lit(None)).withColumn("reach", F.array().cast("array<bigint>"))
    table = table.select(*keys, BLK, "rows", "block_last", "prev_last", "last_cycle", "reach")
    if store:
        table = checkpoint_cut(table)
    sizes = table.agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("blocks"),
        F.count_if(F.size("reach") > 0).alias("linked"),
    ).first()
    blocks = int(sizes["blocks"] or 0)
    linked = int(sizes["linked"] or 0)
    return BlockIndex(
        table=table,
        keys=tuple(keys),
        rows=int(sizes["rows"] or 0),
        blocks=blocks,
        linked_blocks=linked,
        broadcastable=blocks <= cfg.broadcast_rows,
        _max_rows=cfg.broadcast_rows,
    )
