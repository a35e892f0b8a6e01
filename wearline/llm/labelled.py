"""Labelled documents for fitting: which rows may be learned from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 4
TEST_FOLD = 2
MAX_ROWS = 20_000


def held_out(doc_id: str) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == TEST_FOLD, F.lit(False))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS) -> DataFrame:
    """Rows (doc_id, text, label) of at most ``max_rows`` labelled documents
    outside the held-out quarter, chosen by a hash of their id.

    The chosen ids are broadcast; ``max_rows`` bounds them. Labels that are null
    or belong to no document are passed over.
    """
    known = labels.select(F.col("doc_id").alias("labelled"), F.col(label).cast("int").alias("label")).dropna()
    chosen = known.filter(~held_out("labelled")).orderBy(F.xxhash64("labelled"), "labelled", "label").limit(max_rows)
    once = chosen.groupBy("labelled").agg(F.min("label").alias("label"))
    return docs.select("doc_id", "text").join(F.broadcast(once), F.col("doc_id") == F.col("labelled")).drop("labelled")
