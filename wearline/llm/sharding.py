"""Shuffle a corpus into shards with two passes over external storage.

The first pass scatters records into buckets by a seeded hash; the bucket count
follows the data, so a bucket always fits in a task's memory. The second pass
gives every bucket a Fisher-Yates shuffle and writes it. Records are dealt to
shards in their new order, so shard sizes differ by one row at most.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 16 << 20


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 29, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write ``docs`` to ``path``, one folder per shard, and return the stored
    rows: a struct ``doc`` with all columns, ``slot`` (the row's place in its
    shard, from 0 without gaps) and ``shard``.

    The order depends on the rows and the seed only. A null text takes no
    space. Repeated rows are all kept, side by side in one bucket before its
    shuffle. An empty table gives an empty folder and no rows.
    """
    size = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    buckets = math.ceil(size / bucket_bytes)
    bucket = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(buckets))
    earlier = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        docs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count("*").alias("n"))
        .select("bucket", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    )
    rows = docs.select(
        bucket.alias("bucket"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"),
        F.col("doc_id").alias("id"), F.xxhash64("text").alias("tie"),
    ).join(starts, "bucket")

    def shuffle(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("tie", "ascending")])
        order = np.random.default_rng([seed, table["bucket"][0].as_py()]).permutation(len(table))
        place = table["start"][0].as_py() + np.arange(len(table))
        return pa.table({
            "doc": table["doc"].take(pa.array(order)), "slot": pa.array(place // shards),
            "shard": pa.array((place % shards).astype("i4")),
        })

    out = rows.select("doc", F.lit(0).cast("long").alias("slot"), F.lit(0).alias("shard")).schema
    rows.groupBy("bucket").applyInArrow(shuffle, out).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(out).parquet(path)
