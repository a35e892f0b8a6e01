"""Mix sources to target weights by systematic sampling.

A document of a source is expected ``target / size`` times in the mix. Within a
source these expectations are summed in a fixed order, one random offset is
added, and a document is emitted once for every whole number its step crosses.
Documents are ordered by size class first, so every size is sampled at the same
rate and a source's words come close to its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tables import same

WORD = r"[^\x20\x09-\x0D]++"
CHUNKS = 256
OFFSET_STEPS = 65_536


def source_targets(sources: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """Add ``target`` (words) to rows of (source, source_size).

    Sources, in code-point order with null last, take ``weights`` in turn and
    share the total size by weight. None gets more than ``max_repeats`` times
    its size; what is over is shared again among the rest. Ordered by the share
    at which a source is full, those sources come first, which gives the common
    share per weight of the others in one pass.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    full = F.col("source_size") * F.lit(float(max_repeats))
    by_fill = Window.orderBy("_fill", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    rest = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    ranked = (
        sources.withColumn("_weight", weight).withColumn("_full", full).withColumn("_fill", F.col("_full") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) - F.coalesce(F.sum("_full").over(before), F.lit(0.0)))
        .withColumn("_share", F.col("_left") / F.sum("_weight").over(rest))
    )
    share = F.min(F.when(F.col("_share") <= F.col("_fill"), F.struct("_fill", "_share"))).over(everything)["_share"]
    return ranked.withColumn("target", F.least("_full", F.coalesce(share * F.col("_weight"), F.col("_full")))).select(
        *sources.columns, "target"
    )


def mix_plan(
    docs: DataFrame,
    keep: Sequence[str] | None = None,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
) -> DataFrame:
    """One row per row of ``docs``: a struct ``doc`` of the columns in ``keep``
    (all by default), ``size`` in words, ``source_size``, ``target`` and
    ``copies``, the number of times the mix takes the row.

    ``docs`` has doc_id, text and source; other columns may have any name. A
    null or empty text has size 0. A null source is a source of its own.
    Repeated rows count as separate documents. An empty table gives no rows.
    The same rows and seed give the same copies.
    """
    rows = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in (keep or docs.columns)]).alias("doc"),
        F.col("source"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(CHUNKS)).alias("chunk"),
        F.xxhash64(F.lit(seed), "doc_id").alias("tie"),
    ).withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8))

    cells = rows.groupBy("source", "size_class", "chunk").agg(F.count("*").alias("n"), F.sum("size").alias("words"))
    classes = cells.groupBy("source", "size_class").agg(F.sum("n").alias("n"), F.sum("words").alias("words"))
    sources = classes.groupBy("source").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources, weights, max_repeats)

    earlier_classes = Window.partitionBy("source").orderBy("size_class").rowsBetween(Window.unboundedPreceding, -1)
    earlier_chunks = (
        Window.partitionBy("source", "size_class").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    class_starts = classes.select(
        "source", "size_class", F.coalesce(F.sum("n").over(earlier_classes), F.lit(0)).alias("class_start")
    )
    starts = (
        cells.withColumn("start", F.coalesce(F.sum("n").over(earlier_chunks), F.lit(0))).alias("c")
        .join(class_starts.alias("k"), same("c", "k", ["source", "size_class"]))
        .join(targets.alias("t"), same("c", "t", ["source"]))
        .select("c.source", "c.size_class", "c.chunk", (F.col("start") + F.col("class_start")).alias("start"),
                "t.source_size", "t.target")
    )

    cell = ["source", "size_class", "chunk"]
    placed = rows.withColumn("row", F.row_number().over(Window.partitionBy(*cell).orderBy("size", "tie")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    offset = F.pmod(F.xxhash64("r.source", F.lit(seed)), F.lit(OFFSET_STEPS)) / F.lit(float(OFFSET_STEPS))
    after = F.col("start") + F.col("row")
    crossed = F.floor(after * rate + offset) - F.floor((after - 1) * rate + offset)
    return placed.alias("r").join(starts.alias("s"), same("r", "s", cell)).select(
        "r.doc", "r.size", "s.source_size", "s.target", F.least(crossed, F.ceil(rate)).cast("int").alias("copies")
    )


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: rows of ``docs``, each as often as the mix takes it.
    Takes the options of ``mix_plan``."""
    taken = mix_plan(docs, **options).filter("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("doc.*")
