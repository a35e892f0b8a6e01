"""Exact duplicates by content, safe for texts that fill much of the corpus.

Texts are equal when they are identical after every run of white space is
replaced by one space. Equal texts are combined where they are read, then per
digest and salt, then over the salts; every step groups by the whole text, not
only by its digest. Only digests held by many rows get more than one salt,
so other texts are final after the first merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import LARGE_SHARE, attach_groups, stage

SALTS = 64
# White space other than a lone space; a lone space is already what it should be.
LOOSE_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*+|\x20[\x20\x09-\x0D]++"


def normalised(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), LOOSE_SPACE, " ")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (smallest doc_id with an
    equal text), group_size, kept and text_sha256.

    A null text counts as empty, and all empty texts are equal. Rows that
    repeat a doc_id and its text count in group_size and share one verdict. A
    null doc_id never stays for another. An empty table gives no rows.
    """
    content = docs.select("doc_id", normalised(F.col("text")).alias("content"))
    digest = F.sha2(F.col("content").cast("binary"), 256)
    # The second hash and the length tell texts apart that share a digest.
    marked = content.select("doc_id", "content", digest.alias("sha"), F.xxhash64("content").alias("check"))
    rows = stage(marked.select("doc_id", "sha", "check"), "digests")
    total = rows.count()

    large = F.broadcast(
        rows.groupBy("sha").agg(F.count("*").alias("n")).filter(F.col("n") * LARGE_SHARE > total)
        .select("sha", F.lit(True).alias("large"))
    )
    salt = F.when(F.col("large"), F.spark_partition_id() % SALTS)
    text_key = ["sha", "check", "content"]
    salted = (
        marked.join(large, "sha", "left").withColumn("salt", salt)
        .groupBy(*text_key, "salt").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    )
    merged = (
        salted.filter("salt is not null").groupBy(*text_key)
        .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    groups = stage(
        salted.filter("salt is null").drop("salt").unionByName(merged).drop("content"), "text-groups"
    )
    return attach_groups(rows, groups, ["sha", "check"], "group_size", total).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """One row of ``docs`` for each text, with all its columns: the one with the
    smallest doc_id. Of rows that also share the doc_id any one stays."""
    found = duplicate_groups(docs).groupBy("doc_id", "text_sha256", "kept").agg(F.count("*").alias("rows"))
    marks = stage(found.filter("not kept or rows > 1").select(
        F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"), F.col("kept").alias("_repeated")
    ), "dropped")
    # Only a few rows need more than their doc_id to tell whether they stay.
    sha = F.sha2(normalised(docs["text"]).cast("binary"), 256)
    own = docs["doc_id"].eqNullSafe(marks["_id"]) & (sha == marks["_sha"])
    rest = docs.join(marks, own, "left_anti")
    repeated = marks.filter("_repeated")
    if repeated.isEmpty():
        return rest
    whole = F.struct(*[docs[c] for c in docs.columns])
    once = docs.join(repeated, own, "inner").groupBy("_id", "_sha").agg(F.first(whole).alias("row"))
    return rest.unionByName(once.select("row.*"))
