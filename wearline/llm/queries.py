"""Corpus jobs of (spark, tables_folder): each applies one operator to its
whole table and returns one row per document, page or piece."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import job_dir
from ..sources.tables import read_table
from . import (
    chats, exact_dedup, licenses, mixing, near_dedup, packing, quality, search, sharding, toxicity, url_trust, vector_codes,
)
from .tables import attach_groups, stage

URL_RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often the mix of sources takes each document, and its words."""
    plan = mixing.mix_plan(read_table(spark, folder, "documents"), keep=["doc_id"])
    return plan.select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def related_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 documents that best match every hundredth one, itself included."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return search.top_k(docs, docs.filter("doc_id % 100 = 0").withColumnRenamed("doc_id", "query_id"), k=10)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stands for each text, and how many share it."""
    return exact_dedup.duplicate_groups(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's tokens in sequences of 2048."""
    return packing.pack(read_table(spark, folder, "documents"), capacity=2048)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85% of their shingles."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"), percent=85)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, and whether it is accepted."""
    return quality.quality_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document in a shuffled corpus of 8 shards."""
    stored = sharding.write_shards(read_table(spark, folder, "documents"), job_dir(spark, "corpus/shards"), shards=8)
    text = F.coalesce("doc.text", F.lit(""))
    return stored.select(
        "doc.doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page is allowed or blocked, by rule or by its host's links."""
    return url_trust.judge_pages(read_table(spark, folder, "pages"), URL_RULES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The toxicity score of every document."""
    return toxicity.toxicity_scores(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names, and where."""
    return licenses.scan(read_table(spark, folder, "documents"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """The four-byte code of every vector, and what the codes lose by label."""
    codes, codebooks = vector_codes.compress(read_table(spark, folder, "embeddings"))
    rows = stage(codes, "vector-codes").withColumns({"unlabelled": F.isnull("label"), "group": F.coalesce("label", F.lit(0))})
    key = ["unlabelled", "group"]
    labels = rows.groupBy(*key).agg(F.count("*").alias("size"), F.sum("error").alias("label_error"))
    return attach_groups(rows, labels, key, "size", rows.count()).select(
        "vec_id", F.array_join(F.transform("code", lambda i: F.format_string("%02x", i)), "").alias("code"),
        "error", "label_error", F.lit(vector_codes.codebooks_digest(codebooks)).alias("codebooks_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Write the conversations of ``turns`` (conv_id, turn, role, text) for chat
    training, read each back, and sum up what it holds.

    A conversation's rows follow one another by turn, as replies; rows without a
    turn come last, and rows with equal ones are ordered by a hash. Repeated rows
    count each time.
    """
    order = Window.partitionBy("tree_id").orderBy(F.col("turn").asc_nulls_last(), "message_id")
    messages = turns.select(
        F.col("conv_id").alias("tree_id"), F.xxhash64("turn", "role", "text").alias("message_id"), "turn", "role", "text"
    ).withColumns({"parent_id": F.nullif(F.lag("message_id").over(order), F.col("message_id")), "score": F.lit(0.0)})
    template = chats.ChatTemplate()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                text, found = batch["text"][i].as_py(), hashlib.sha256()
                read = template.read(text)
                for role, said in read:
                    found.update(f"{role}\n{said}\n".encode())
                loss = "".join(template.unescape(text[s["start"] : s["start"] + s["length"]]) for s in batch["loss"][i].as_py())
                row = (batch["tree_id"][i].as_py(), len(read), found.hexdigest(), len(loss), hashlib.sha256(loss.encode()).hexdigest(), len(text))
                yield pa.RecordBatch.from_arrays([pa.array([v]) for v in row], names=names)

    schema = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    names = [field.split()[0] for field in schema.split(", ")]
    return chats.conversations(messages).select("tree_id", "text", "loss").mapInArrow(run, schema)
