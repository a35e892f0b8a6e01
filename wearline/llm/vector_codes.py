"""Compresses vectors to a few bytes: each is cut into equal parts, and every
part is replaced by the index of the nearest entry of a learned codebook.

Codebooks are learned by Lloyd's rounds over two trees. One is built over the
parts of a block of vectors and stored, the other over the codebook's entries
in every round. Pairs of nodes are followed from both roots down; the distance
bounds of their boxes drop entries that cannot be nearest to any part of a
node. A node with one entry left is assigned as a whole by its stored sums;
parts in leaves that stay uncertain are compared with the entries left.

Components are whole numbers, floor(1024 * x), so results do not depend on how
the vectors are spread over tasks. They are held as floats where all distances
stay below 2**53, since these are exact too and faster, and as integers beyond.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage

SCALE = 1024
BLOCK_VALUES = 1 << 18  # components in a block of vectors, which is one stored row
LEAF = 64  # parts in a leaf


def node_edges(n: int, level: int) -> np.ndarray:
    """Where the nodes of a tree level start in tree order; the last entry ends them."""
    return (np.arange((1 << level) + 1) * n) >> level


def tree_levels(n: int, leaf: int) -> int:
    return max(0, (n // leaf).bit_length() - 1)


def tree_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """An order of ``points`` in which every node of a balanced tree is a run:
    nodes are halved at the median of their widest dimension."""
    order = np.arange(len(points))
    for level in range(tree_levels(len(points), leaf)):
        edges, halves = node_edges(len(points), level), node_edges(len(points), level + 1)[1::2]
        for start, half, end in zip(edges, halves, edges[1:]):
            node = order[start:end]
            own = points[node]
            widest = np.argmax(own.max(0) - own.min(0))
            order[start:end] = node[np.argpartition(own[:, widest], half - start)]
    return order


def boxes(points: np.ndarray, leaf: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Smallest and largest components of every node, level by level."""
    levels = tree_levels(len(points), leaf)
    starts = node_edges(len(points), levels)[:-1]
    out = [(np.minimum.reduceat(points, starts), np.maximum.reduceat(points, starts))]
    for _ in range(levels):
        low, high = out[-1]
        out.append((np.minimum(low[::2], low[1::2]), np.maximum(high[::2], high[1::2])))
    return out[::-1]


class EntryTree:
    """A tree over the entries of one codebook. The entries are filled up to a
    power of two with copies of the last one; ties go to the lower index, so
    the copies are never chosen."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        filled = np.concatenate([entries, np.repeat(entries[-1:], (1 << (len(entries) - 1).bit_length()) - len(entries), 0)])
        self.index = tree_order(filled, 1)
        self.boxes = boxes(filled[self.index], 1)
        self.index = np.minimum(self.index, len(entries) - 1)


def match(points: np.ndarray, tree: EntryTree) -> Iterator[tuple[int, int, np.ndarray]]:
    """Runs of ``points`` (in tree order) with the entries that may be nearest
    to them, in ascending order; one entry is the nearest for the whole run."""
    own = boxes(points, LEAF)
    node, entry = np.zeros(1, np.int64), np.zeros(1, np.int64)
    level, depth = 0, 0
    while True:
        (low, high), (entry_low, entry_high) = own[level], tree.boxes[depth]
        gap = np.maximum(np.maximum(low[node] - entry_high[entry], entry_low[entry] - high[node]), 0)
        reach = np.maximum(high[node] - entry_low[entry], entry_high[entry] - low[node])
        firsts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
        bound = np.minimum.reduceat((reach * reach).sum(1), firsts)
        kept = (gap * gap).sum(1) <= np.repeat(bound, np.diff(np.append(firsts, len(node))))
        node, entry = node[kept], entry[kept]
        last = level == len(own) - 1
        if depth == len(tree.boxes) - 1:
            edges = node_edges(len(points), level)
            firsts = np.flatnonzero(np.append(True, node[1:] != node[:-1]))
            counts = np.diff(np.append(firsts, len(node)))
            done = np.ones(len(firsts), bool) if last else counts == 1
            for first, count in zip(firsts[done], counts[done]):
                yield edges[node[first]], edges[node[first] + 1], np.unique(tree.index[entry[first : first + count]])
            if last or done.all():
                return
            open_ = np.repeat(~done, counts)
            node, entry = node[open_], entry[open_]
        # Both children of a node meet both children of an entry node.
        if not last:
            level, node, entry = level + 1, np.stack([2 * node, 2 * node + 1], 1).ravel(), np.repeat(entry, 2)
        if depth < len(tree.boxes) - 1:
            depth, node, entry = depth + 1, np.repeat(node, 2), np.stack([2 * entry, 2 * entry + 1], 1).ravel()
        order = np.argsort(node, kind="stable")
        node, entry = node[order], entry[order]


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every point the place of its nearest entry and the squared distance."""
    squares = (entries * entries).sum(1) - 2 * (points @ entries.T)
    chosen = squares.argmin(1)
    return chosen, squares[np.arange(len(points)), chosen] + (points * points).sum(1)


def build_trees(vectors: DataFrame, parts: int) -> DataFrame:
    """Blocks of vectors with their trees, one row each: ids and labels, and
    for every part the order of its tree and the components in that order."""
    types = {f.name: f.dataType.simpleString() for f in vectors.schema}
    schema = f"ids array<{types['vec_id']}>, labels array<{types['label']}>, orders binary, points binary"

    def block(rows: pa.Table) -> pa.RecordBatch:
        ids, labels, found = (c.combine_chunks() for c in rows.columns)
        whole = np.floor(found.flatten().to_numpy().astype(np.float64) * SCALE).astype(np.int32).reshape(len(rows), parts, -1)
        orders = [tree_order(whole[:, p], LEAF) for p in range(parts)]
        points = [whole[o, p] for p, o in enumerate(orders)]
        ends = pa.array([0, len(rows)], pa.int32())
        columns = [
            pa.ListArray.from_arrays(ends, ids), pa.ListArray.from_arrays(ends, labels),
            pa.array([np.stack(orders).astype(np.int32).tobytes()]), pa.array([np.stack(points).tobytes()]),
        ]
        return pa.RecordBatch.from_arrays(columns, names=["ids", "labels", "orders", "points"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            while len(batch):
                size = max(1, BLOCK_VALUES // max(1, len(batch.column(2)[0])))
                held.append(batch.slice(0, size - count))
                count += len(held[-1])
                batch = batch.slice(len(held[-1]))
                if count == size:
                    yield block(pa.Table.from_batches(held))
                    held, count = [], 0
        if held:
            yield block(pa.Table.from_batches(held))

    return vectors.select("vec_id", "label", "embedding").mapInArrow(run, schema)


def _stored_parts(row: dict, parts: int, kind: np.dtype) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    n = len(row["ids"])
    orders = np.frombuffer(row["orders"], np.int32).reshape(parts, n)
    yield from zip(orders, np.frombuffer(row["points"], np.int32).reshape(parts, n, -1).astype(kind))


def next_codebooks(trees: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """One round: each entry becomes the mean of the parts nearest to it, rounded
    down. An entry that is nearest to none stays."""
    parts, (count, width), kind = len(codebooks), codebooks[0].shape, codebooks[0].dtype

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_trees = [EntryTree(c) for c in codebooks]
        sums, sizes = np.zeros((parts * count, width), np.int64), np.zeros(parts * count, np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for part, (_, points) in enumerate(_stored_parts(row, parts, kind)):
                    running = np.concatenate([np.zeros((1, width), np.int64), np.cumsum(points, 0, np.int64)])
                    for start, end, entries in match(points, entry_trees[part]):
                        if len(entries) == 1:
                            sums[part * count + entries[0]] += running[end] - running[start]
                            sizes[part * count + entries[0]] += end - start
                        else:
                            chosen = part * count + entries[nearest(points[start:end], codebooks[part][entries])[0]]
                            np.add.at(sums, chosen, points[start:end].astype(np.int64))
                            np.add.at(sizes, chosen, 1)
        used = np.flatnonzero(sizes)
        columns = [pa.array(used), pa.array(sizes[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))]
        yield pa.RecordBatch.from_arrays(columns, names=["entry", "n", "sums"])

    found = trees.mapInArrow(run, "entry long, n long, sums array<long>")
    totals = found.groupBy("entry").agg(F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)])
    out = np.stack(codebooks).reshape(parts * count, width)
    for entry, n, *components in totals.collect():  # one row per entry
        out[entry] = [c // n for c in components]
    return list(out.reshape(parts, count, width))


def encode(trees: DataFrame, codebooks: list[np.ndarray], types: dict[str, str]) -> DataFrame:
    """vec_id, label, code (one entry index per part) and error, the squared
    distances to these entries summed over the parts."""
    parts, kind = len(codebooks), codebooks[0].dtype

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entry_trees = [EntryTree(c) for c in codebooks]
        for batch in batches:
            for i, row in enumerate(batch.to_pylist()):
                codes, errors = np.zeros((len(row["ids"]), parts), np.int32), np.zeros(len(row["ids"]), np.int64)
                for part, (order, points) in enumerate(_stored_parts(row, parts, kind)):
                    for start, end, entries in match(points, entry_trees[part]):
                        chosen, squares = nearest(points[start:end], codebooks[part][entries])
                        codes[order[start:end], part] = entries[chosen]
                        errors[order[start:end]] += squares.astype(np.int64)
                code = pa.ListArray.from_arrays(np.arange(len(codes) + 1, dtype=np.int32) * parts, pa.array(codes.ravel()))
                columns = [batch["ids"][i].values, batch["labels"][i].values, code, pa.array(errors)]
                yield pa.RecordBatch.from_arrays(columns, names=["vec_id", "label", "code", "error"])

    return trees.mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code array<int>, error long")


def compress(vectors: DataFrame, parts: int = 4, entries: int = 256, rounds: int = 4) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all ``vectors`` (vec_id, label, embedding), and the codebooks.

    Each codebook starts as that part of the ``entries`` vectors with the
    smallest vec_id and is improved in ``rounds`` rounds. A part goes to its
    nearest entry; ties go to the lower index. Vectors that are null or hold a
    null or non-finite component are left out, and so are empty ones; rows that
    repeat a vec_id are coded one by one. An empty table gives no rows and no
    codebooks. Vectors of unequal length, of a length that ``parts`` does not
    divide, or with components too large for 64-bit distances are an error.
    """
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.select("vec_id", "label", "embedding").filter(usable & (F.size("embedding") > 0))
    types = {f.name: f.dataType.simpleString() for f in kept.schema}
    length, longest, largest = kept.agg(
        F.min(F.size("embedding")), F.max(F.size("embedding")),
        F.max(F.greatest(F.array_max("embedding"), -F.array_min("embedding"))),
    ).first()
    if length is None:
        return kept.sparkSession.createDataFrame([], f"vec_id {types['vec_id']}, label {types['label']}, code array<int>, error long"), []
    if length != longest or length % parts:
        raise ValueError(f"vectors have {length} to {longest} components; all need the same number, a multiple of {parts}")
    if largest * SCALE >= 2**29 / length**0.5:
        raise ValueError(f"a component of {largest} is too large")
    first = kept.orderBy("vec_id", "embedding").limit(entries).collect()
    exact_floats = 4 * length * (largest * SCALE + 1) ** 2 < 2**53
    start = np.floor(np.array([r["embedding"] for r in first], np.float64) * SCALE).astype(float if exact_floats else np.int64)
    codebooks = [np.ascontiguousarray(c) for c in np.split(start, parts, axis=1)]
    trees = stage(build_trees(kept, parts), "vector-trees")
    for _ in range(rounds):
        codebooks = next_codebooks(trees, codebooks)
    return encode(trees, codebooks, types), codebooks


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(int(x)) for c in codebooks for x in c.ravel()).encode()).hexdigest()
