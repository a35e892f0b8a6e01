"""From raw documents to training sequences.

Each stage takes every document that the one before it kept, and its result is
stored before the next one starts:

1. quality: low-quality documents go;
2. exact duplicates: one document of each text stays;
3. near duplicates: one document of each group stays;
4. mix: documents are left out or repeated until sources have their weights;
5. sequences: the documents' tokens are placed in sequences of 2048. Each row
   is a piece of a document with its token ids and its place in a sequence;
   ``packing.sequences`` joins them to whole sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wearline.llm import exact_dedup, mixing, near_dedup, packing, quality
from wearline.llm.tables import stage
from wearline.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents a classifier fitted on ``labels`` rejects."""
    return quality.keep_good(docs, read_table(spark, sf_dir, "labels"))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80% of its shingles."""
    return near_dedup.drop_near_duplicates(docs, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out or repeat documents so that sources have their weights."""
    return mixing.mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return packing.pack(docs, capacity=2048, with_ids=True)


STAGES = [
    ("quality", keep_good),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("mix", mix_sources),
    ("sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents; returns the last result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
