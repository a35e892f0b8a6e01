"""Document quality from boosted trees over text statistics.

Trees are grown on histograms of binned statistics and stored as flat arrays,
so a block of documents walks each tree one level at a time in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .labelled import MAX_ROWS, held_out, training_rows
from .words import SPACE, text_blocks, word_hashes, word_spans

STATISTICS = (
    "bytes", "words", "mean_word", "word_spread", "longest_word", "upper", "digits", "stops", "symbols", "beyond_ascii",
    "lines", "distinct_words", "repeated_next", "words_ending_in_letter", "commonest_word",
)
ACCEPT = 0.7


def _bytes_in(text: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(text)] = True
    return table


UPPER, LOWER = _bytes_in(bytes(range(65, 91))), _bytes_in(bytes(range(97, 123)))
DIGIT, STOP, LINE = _bytes_in(b"0123456789"), _bytes_in(b".,;:'\"?-()"), _bytes_in(b"\n")
BEYOND = np.arange(256) > 127
SYMBOL = ~(UPPER | LOWER | DIGIT | STOP | BEYOND | SPACE)


def statistics(column: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text; all zero for one without words."""
    out = np.zeros((len(column), len(STATISTICS)))
    for first, end, data, offsets in text_blocks(column):
        if not len(data):
            continue
        starts, ends, at = word_spans(data, offsets)
        words = np.diff(at)
        full = np.flatnonzero(words)
        if not len(full):
            continue
        hashes = word_hashes(data, starts, ends)
        size = np.diff(offsets)[full].astype(float)
        words = words[full].astype(float)
        heads = at[:-1][full]

        def share(table: np.ndarray) -> np.ndarray:
            return np.add.reduceat(table[data], offsets[:-1][full], dtype=np.int64) / size

        length = (ends - starts).astype(float)
        mean = np.add.reduceat(length, heads) / words
        repeated = np.zeros(len(hashes), bool)
        repeated[1:] = hashes[1:] == hashes[:-1]
        repeated[heads] = False
        upper, lower = share(UPPER), share(LOWER)
        counts = [np.unique(hashes[a:b], return_counts=True)[1] for a, b in zip(at[:-1][full], at[1:][full])]
        last = data[ends - 1]
        out[first + full] = np.column_stack([
            np.log1p(size), np.log1p(words), mean,
            np.sqrt(np.maximum(np.add.reduceat(length**2, heads) / words - mean**2, 0)),
            np.maximum.reduceat(length, heads), upper / np.maximum(upper + lower, 1e-9), share(DIGIT), share(STOP),
            share(SYMBOL), share(BEYOND), share(LINE) * size / words,
            [len(c) for c in counts] / words, np.add.reduceat(repeated, heads, dtype=np.int64) / words,
            np.add.reduceat((UPPER | LOWER | BEYOND)[last], heads, dtype=np.int64) / words, [c.max() for c in counts] / words,
        ])
    return out


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees of one depth: node k has children 2k+1 and 2k+2."""

    base: float
    feature: np.ndarray  # (trees, inner nodes)
    above: np.ndarray  # (trees, inner nodes): go right when the value is above
    leaf: np.ndarray  # (trees, leaves)

    def predict(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, above, leaf in zip(self.feature, self.above, self.leaf):
            node = np.zeros(len(x), np.int64)
            while len(x) and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > above[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit_trees(
    x: np.ndarray, y: np.ndarray, trees: int = 120, depth: int = 4, rate: float = 0.1, bins: int = 64, ridge: float = 2.0
) -> BoostedTrees:
    """Boost trees on logistic loss. Without rows every score is 0.5; with one
    class only, scores lean towards it."""
    base = float(np.log((y.sum() + 0.5) / (len(y) - y.sum() + 0.5)))
    inner, features = 2**depth - 1, x.shape[1]
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) if len(c) else np.zeros(1) for c in x.T]
    binned = np.column_stack([np.searchsorted(e, c, "left") for e, c in zip(edges, x.T)]) if len(x) else x.astype(int)
    feature, above = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, 2**depth))
    if not 0 < y.sum() < len(y):
        return BoostedTrees(base, feature, above, leaf)
    total = np.full(len(x), base)
    rows = np.arange(len(x))
    columns = np.arange(features) * bins
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = y - p, p * (1 - p)
        node = np.zeros(len(x), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * features * bins + columns + binned).ravel()
            g, h = (
                np.bincount(cell, np.repeat(v, features), width * features * bins).reshape(width, features, bins).cumsum(2)
                for v in (slope, curve)
            )
            whole_g, whole_h = g[:, :, -1:], h[:, :, -1:]
            gain = g**2 / (h + ridge) + (whole_g - g) ** 2 / (whole_h - h + ridge) - whole_g**2 / (whole_h + ridge)
            gain[(h < 1) | (whole_h - h < 1)] = 0
            best = gain.reshape(width, -1).argmax(1)
            for k in np.flatnonzero(gain.reshape(width, -1).max(1) > 1e-6):
                f, b = divmod(int(best[k]), bins)
                if b < len(edges[f]):
                    feature[t, first + k], above[t, first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[rows, feature[t, node]] > above[t, node])
        g, h = (np.bincount(node - inner, v, 2**depth) for v in (slope, curve))
        leaf[t] = rate * g / (h + ridge)
        total += leaf[t, node - inner]
    return BoostedTrees(base, feature, above, leaf)


def fit(docs: DataFrame, labels: DataFrame, max_rows: int = MAX_ROWS) -> BoostedTrees:
    """Fit on at most ``max_rows`` labelled documents; only their statistics
    reach the driver."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(statistics(batch.column(1)).tolist(), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), values, batch.column(2)], names=["doc_id", "x", "label"])

    rows = training_rows(docs, labels, "quality", max_rows).select(F.col("doc_id").cast("long"), "text", "label")
    found = rows.mapInArrow(measure, "doc_id long, x array<double>, label int").toPandas().sort_values("doc_id", kind="stable")
    x = np.array(found["x"].tolist(), float).reshape(len(found), len(STATISTICS))
    return fit_trees(x, found["label"].to_numpy(float))


def score(docs: DataFrame, model: BoostedTrees) -> DataFrame:
    """All columns of ``docs`` in a struct ``doc`` and ``score`` (0 to 1, higher
    is better). Null and empty texts share the score of a text without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = pa.array(model.predict(statistics(batch.column(1))))
            yield pa.RecordBatch.from_arrays([batch.column(0), values], names=["doc", "score"])

    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("doc"), "text")
    return rows.mapInArrow(run, rows.select("doc", F.lit(0.0).alias("score")).schema)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, score and predicted."""
    return score(docs.select("doc_id", "text"), fit(docs, labels)).select(
        "doc.doc_id", held_out("doc.doc_id").alias("held_out"), "score",
        (F.col("score") >= ACCEPT).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame, accept: float = ACCEPT) -> DataFrame:
    """``docs`` without those whose score is below ``accept``."""
    model, text = fit(docs, labels), docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.predict(statistics(batch.column(text))) >= accept))

    return docs.mapInArrow(run, docs.schema)
