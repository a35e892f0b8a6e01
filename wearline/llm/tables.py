"""Shared steps on document tables: stage tables, ranks within large groups,
joins to group tables, and connected components.

None of them brings the rows of one group into one task, so a single source,
length or text may hold any share of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir

# A group above this share of all rows is "large". By arithmetic there are
# fewer than LARGE_SHARE of them, whatever the data.
LARGE_SHARE = 1000


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared folder and read it back, so that later
    steps, and retries after a lost executor, start from stored rows."""
    path = job_dir(df.sparkSession, f"corpus/{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def same(left: str, right: str, columns: Sequence[str]) -> Column:
    """Join condition on ``columns`` of two aliases under which nulls match."""
    condition = F.lit(True)
    for c in columns:
        condition = condition & F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return condition


def rank_within(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], spread: Sequence[str], rank: str, chunks: int = 256
) -> DataFrame:
    """Number the rows of every key from 0 without gaps, in column ``rank``.

    Each key is cut into ``chunks`` by a hash of ``spread``. Rows are ordered
    by ``order`` inside a chunk, and a chunk starts where the earlier chunks of
    its key end, which takes one small row per chunk to know.
    """
    cut = rows.withColumn("_chunk", F.pmod(F.xxhash64(*spread), F.lit(chunks)))
    parts = [*keys, "_chunk"]
    earlier = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*parts).agg(F.count("*").alias("_n"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
        .drop("_n")
    )
    numbered = cut.withColumn("_row", F.row_number().over(Window.partitionBy(*parts).orderBy(*order)) - 1)
    return (
        numbered.alias("r").join(starts.alias("s"), same("r", "s", parts))
        .select(*[F.col(f"r.{c}") for c in rows.columns], (F.col("s._start") + F.col("r._row")).alias(rank))
    )


def attach_groups(rows: DataFrame, groups: DataFrame, key: Sequence[str], size: str, total: int) -> DataFrame:
    """Join every row to its group's columns; ``groups`` has one row per key.

    Rows of large groups meet a broadcast table of fewer than 1,000 keys, so
    they stay where they are; the others are shuffled by key.
    """
    key = list(key)
    is_large = F.col(size) * LARGE_SHARE > F.lit(total)
    large = F.broadcast(groups.filter(is_large))
    return rows.join(large, key).unionByName(
        rows.join(F.broadcast(groups.filter(is_large).select(*key)), key, "left_anti")
        .join(groups.filter(~is_large), key)
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (columns a, b) as rows (node,
    component), where the component is its smallest node.

    Alternates two contractions until nothing changes: every larger neighbour
    of a node is linked to the node's smallest neighbour, then every node and
    its smaller neighbours are. Each round is stored. Nodes without a link to
    another node are not listed.
    """
    pairs = stage(
        links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct(), "links"
    )
    mark = _fingerprint(pairs)
    while True:
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = larger.groupBy("u").agg(F.min("v").alias("m"))
        pairs = stage(
            larger.join(smallest, "u").filter("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .unionByName(smallest.select("u", F.col("m").alias("v"))).distinct(),
            "links",
        )
        last, mark = mark, _fingerprint(pairs)
        if mark == last:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _fingerprint(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
