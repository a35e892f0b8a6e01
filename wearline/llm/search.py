"""Exact top-k search by BM25 over a sharded inverted index, with block-max pruning.

Every task cuts the documents it scans into shards. A shard keeps its postings
in blocks with the largest impact of each, so a query gives every block of
documents an upper bound; blocks are read from the highest bound down, and
those that cannot reach the k-th best score are never read. Weights use
document frequencies of the whole corpus, so the shards' results merge exactly.

Words that stand in many of a shard's documents would make up most of the
postings read. Their impacts are kept as a matrix instead, which scores many
queries at once by a product. It is taken in single precision and only selects
documents; the scores of those selected are summed in double precision.

Documents are never shuffled. Queries are sent to the tasks in blocks of a
fixed number of words, with one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import job_dir
from .tables import stage
from .words import text_blocks, word_hashes, word_spans

K1, B = 1.2, 0.75
SHARD_BYTES = 32 << 20
BLOCK_DOCS = 128
FIRST_SHARE = 8  # blocks read before the first pruning: one in so many
SHARD_STEP = 1000  # documents added to a shard at a time
OFTEN = 20  # a frequent word stands in at least one in so many documents of a shard
MATRIX_CELLS = 8_000_000  # largest matrix of frequent words
PRODUCT_CELLS = 1_000_000  # largest matrix of scores by one product
ROUNDING = 1e-3  # relative error allowed to scores in single precision
QUERY_WORDS = 8_000_000  # distinct words, of 16 bytes, in one block of queries


def term_counts(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Distinct words (as signed 64-bit hashes) of each text and their counts."""
    for first, end, data, offsets in text_blocks(column):
        starts, ends, at = word_spans(data, offsets) if len(data) else (np.empty(0, int), np.empty(0, int), np.zeros(end - first + 1, int))
        hashes = word_hashes(data, starts, ends).view(np.int64) if len(starts) else np.empty(0, np.int64)
        for a, b in zip(at[:-1], at[1:]):
            yield np.unique(hashes[a:b], return_counts=True)


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions start, start + 1, ... of all runs, one after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(lengths.sum())


def find(terms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each wanted term stands in the sorted ``terms``, and whether it does."""
    if not len(terms):
        return np.zeros(len(wanted), int), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(terms, wanted), len(terms) - 1)
    return at, terms[at] == wanted


class Index:
    """Postings of one shard, sorted by term and document, cut at every
    BLOCK_DOCS documents, and a matrix of the impacts of its frequent words."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, mean_length: float) -> None:
        found = list(term_counts(texts))
        # Documents with the same commonest word stand together, which keeps
        # languages and topics apart and the bounds of other blocks low.
        order = np.lexsort((ids, [t[np.argmax(c)] if len(t) else 0 for t, c in found]))
        self.ids = ids[order]
        found = [found[i] for i in order]
        lengths = np.array([c.sum() for _, c in found], float)
        doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(t) for t, _ in found])
        term = np.concatenate([t for t, _ in found])
        impact = np.concatenate([c for _, c in found]).astype(float)
        del found  # the postings are most of a task's memory; hold them once
        impact *= (K1 + 1) / (impact + (K1 * (1 - B + B * lengths / max(mean_length, 1e-9)))[doc])
        by_term = np.argsort(term, kind="stable")
        term, self.doc, self.impact = term[by_term], doc[by_term], impact[by_term]
        del by_term, doc, impact
        term = self.take_frequent(term)
        block = self.doc // BLOCK_DOCS
        new = np.ones(len(term), bool)
        new[1:] = (term[1:] != term[:-1]) | (block[1:] != block[:-1])
        self.start = np.flatnonzero(new)
        self.length = np.diff(np.append(self.start, len(term)))
        self.block = block[self.start]
        self.highest = np.maximum.reduceat(self.impact, self.start) if len(term) else self.impact
        self.terms, self.first = np.unique(term[self.start], return_index=True)
        self.first = np.append(self.first, len(self.start))
        self.blocks = -(-len(self.ids) // BLOCK_DOCS)

    def take_frequent(self, term: np.ndarray) -> np.ndarray:
        """Move the postings of frequent words to the matrix; returns the terms
        of those that stay."""
        terms, found_in = np.unique(term, return_counts=True)
        often = np.argsort(-found_in, kind="stable")[: MATRIX_CELLS // max(len(self.ids), 1)]
        often = np.sort(often[found_in[often] * OFTEN >= len(self.ids)])
        self.frequent = terms[often]
        column = np.full(len(terms), -1, np.int32)
        column[often] = np.arange(len(often))
        column = np.repeat(column, found_in)
        moved = column >= 0
        self.matrix = np.zeros((len(self.ids), len(often)))
        self.matrix[self.doc[moved], column[moved]] = self.impact[moved]
        self.single = self.matrix.astype(np.float32)
        self.doc, self.impact = self.doc[~moved], self.impact[~moved]
        return term[~moved]

    def search(
        self, starts: np.ndarray, terms: np.ndarray, weights: np.ndarray, k: int, floors: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """``best`` for each query; the words of query i begin at ``starts[i]``."""
        at_once = max(1, PRODUCT_CELLS // max(self.single.shape))
        for first in range(0, len(starts) - 1, at_once):
            cuts = starts[first : first + at_once + 1]
            some, weight = terms[cuts[0] : cuts[-1]], weights[cuts[0] : cuts[-1]]
            at, known = find(self.frequent, some)
            usual = np.zeros((len(cuts) - 1, len(self.frequent)))
            usual[np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[known], at[known]] = weight[known]
            base = usual.astype(np.float32) @ self.single.T
            for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])):
                rare = ~known[a - cuts[0] : b - cuts[0]]
                yield self.best(terms[a:b][rare], weights[a:b][rare], usual[i], base[i], k, floors[first + i])

    def best(
        self, terms: np.ndarray, weights: np.ndarray, usual: np.ndarray, base: np.ndarray, k: int, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best documents; equal scores by id. Those
        that score less than ``floor`` may be left out. ``usual`` has the weights
        of the frequent words, ``base`` what they add to each document's score."""
        at, known = find(self.terms, terms)
        at, weights = at[known], weights[known]
        count = self.first[at + 1] - self.first[at]
        entry, weight = runs(self.first[at], count), np.repeat(weights, count)
        block, length = self.block[entry], self.length[entry]
        edges = np.arange(0, len(base), BLOCK_DOCS)

        def reached(highest: np.ndarray) -> float:
            """A score that k documents reach, since the best of k blocks do."""
            return np.partition(highest, -k)[-k] * (1 - ROUNDING) if len(highest) >= k else 0.0

        highest = np.maximum.reduceat(base, edges)
        floor = max(floor, reached(highest))
        bound = highest + np.bincount(block, self.highest[entry] * weight, self.blocks)
        score, rare, left = base, np.zeros(len(base)), np.ones(self.blocks, bool)
        first = np.argsort(-bound, kind="stable")[: max(1, -(-k // BLOCK_DOCS), self.blocks // FIRST_SHARE)]
        for part in (first, slice(None)):
            wanted = np.zeros(self.blocks, bool)
            wanted[part] = left[part] & (bound[part] * (1 + ROUNDING) >= max(floor, 1e-12))
            left &= ~wanted
            read = np.flatnonzero(wanted[block])
            posting = runs(self.start[entry[read]], length[read])
            rare += np.bincount(self.doc[posting], self.impact[posting] * np.repeat(weight[read], length[read]), len(rare))
            score = base + rare
            floor = max(floor, reached(np.maximum.reduceat(score, edges)))
        # Blocks left out hold no document that reaches the floor.
        hits = np.flatnonzero((score >= floor * (1 - ROUNDING)) & (score > 0) & ~np.repeat(left, BLOCK_DOCS)[: len(score)])
        if len(hits) > k:
            hits = hits[score[hits] >= np.partition(score[hits], -k)[-k] * (1 - ROUNDING)]
        exact = rare[hits] + (self.matrix[hits] * usual).sum(axis=1)
        order = np.lexsort((self.ids[hits], -exact))[:k]
        return self.ids[hits[order]], exact[order]


def document_frequencies(docs: DataFrame) -> DataFrame:
    """Rows (term, n): in how many documents each word stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for t, _ in term_counts(batch.column(0))]
            terms, n = np.unique(np.concatenate(found or [np.empty(0, np.int64)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms), pa.array(n.astype(np.int64))], names=["term", "n"])

    return docs.select("text").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))


def query_terms(queries: DataFrame) -> DataFrame:
    """Rows (query_id, term) of the distinct words of each query."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [t for t, _ in term_counts(batch.column(1))]
            owner = np.repeat(batch.column(0).to_numpy(zero_copy_only=False), [len(t) for t in found]).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(owner), pa.array(np.concatenate(found or [np.empty(0, np.int64)]))], names=["query_id", "term"]
            )

    return queries.select(F.col("query_id").cast("long"), "text").mapInArrow(split, "query_id long, term long").distinct()


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of about SHARD_BYTES of a task's documents."""
    held, size = [], 0
    for batch in batches:
        for first in range(0, len(batch), SHARD_STEP):
            held.append(batch.slice(first, SHARD_STEP))
            size += held[-1].nbytes
            if size >= SHARD_BYTES:
                yield pa.Table.from_batches(held)
                held, size = [], 0
    if held:
        yield pa.Table.from_batches(held)


def top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The k best documents (doc_id, text) of every query (query_id, text):
    query_id, rank from 1, doc_id and score.

    Words are runs without ASCII white space, with A-Z lower-cased; a query's
    repeated words count once. Documents that share no word with a query are no
    result, so null and empty texts neither find nor are found. Equal scores are
    ordered by doc_id. Both need ids that are not null.
    """
    spark = docs.sparkSession
    words = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0))
    total, length = docs.agg(F.count("*"), F.avg(words)).first()
    weighted = stage(
        query_terms(queries).join(document_frequencies(docs), "term").groupBy("query_id")
        .agg(F.collect_list(F.struct("term", "n")).alias("pairs"))
        .select("query_id", F.col("pairs.term").alias("terms"), F.col("pairs.n").alias("found_in")), "query-terms",
    )
    blocks = math.ceil((weighted.agg(F.sum(F.size("terms"))).first()[0] or 1) / QUERY_WORDS)
    whole = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    path = job_dir(spark, "corpus/related")

    for block in range(blocks):
        rows = weighted.filter(F.pmod(F.xxhash64("query_id"), F.lit(blocks)) == block).toArrow().combine_chunks()
        terms, found_in = (rows[c].combine_chunks() for c in ("terms", "found_in"))
        n = found_in.flatten().to_numpy()
        sent = spark.sparkContext.broadcast((
            rows["query_id"].to_numpy(), np.append(0, np.cumsum(terms.value_lengths().to_numpy())),
            terms.flatten().to_numpy(), np.log1p((total - n + 0.5) / (n + 0.5)),
        ))

        def answer(batches: Iterator[pa.RecordBatch], sent: Broadcast = sent) -> Iterator[pa.RecordBatch]:
            ids, starts, terms, weights = sent.value
            floors = np.zeros(len(ids))
            for shard in shards(batches):
                index, found = Index(shard["doc_id"].to_numpy(), shard["text"].combine_chunks(), length or 0.0), []
                for i, (hits, scores) in enumerate(index.search(starts, terms, weights, k, floors)):
                    if len(hits) == k:
                        floors[i] = scores[-1]
                    found.append((np.full(len(hits), ids[i]), hits, scores))
                if found:
                    columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays(columns, names=["query_id", "doc_id", "score"])

        best = whole.mapInArrow(answer, "query_id long, doc_id long, score double")
        best.withColumn("rank", place).filter(F.col("rank") <= k).write.parquet(f"{path}/block={block}")
        sent.destroy()
    return spark.read.parquet(path).select("query_id", "rank", "doc_id", "score")
