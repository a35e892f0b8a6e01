"""Pack documents into training sequences of a fixed length, best fit first.

Texts become token ids followed by one separator. The plan is made over the
histogram of piece lengths, not over pieces: at most ``capacity`` lengths reach
the driver, however many documents there are. Every piece then takes a planned
slot by its rank among the pieces of its length.
"""

from __future__ import annotations

import base64
import bisect
import functools
import os
import re
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import rank_within, stage

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What \s means in SPLIT; in Python it has four separators more.
SPACE_RUN = re.compile(r"[^\S\x1C-\x1F]+")
LONG_SPACE = 100_000  # SPLIT looks ahead after white space, and fails on runs of about a million characters
SEPARATOR = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def encoder(ranks: bytes) -> Callable[[str], list[int]]:
    """Byte-level tokenizer from a rank file: one base64 token and id a line.

    Names of control tokens, such as <|endoftext|>, are ordinary text, so a
    document cannot end itself. White space may be of any length.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}

    @functools.cache
    def split_by(pattern: str) -> Callable[[str], list[int]]:
        return tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=table, special_tokens={}).encode_ordinary

    def encode(text: str) -> list[int]:
        ids, first = [], 0
        for run in SPACE_RUN.finditer(text) if len(text) > LONG_SPACE else ():
            if run.end() - run.start() > LONG_SPACE:
                # As in SPLIT, the last character before a word is not part of the run.
                end = run.end() - (run.end() < len(text))
                ids += split_by(SPLIT)(text[first : run.start()]) + split_by(r"\s+")(text[run.start() : end])
                first = end
        return ids + split_by(SPLIT)(text[first:])

    return encode


def piece_bounds(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces; only the first may be shorter."""
    first = n % capacity or capacity
    return [(0, min(n, first))] + [(s, capacity) for s in range(first, n, capacity)]


def tokenize(docs: DataFrame, ranks: bytes, capacity: int, with_ids: bool = False) -> DataFrame:
    """One row per piece, with its token ids when ``with_ids``."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    out = PIECES + (", ids array<int>" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*encode(text.as_py() or ""), SEPARATOR], dtype="<u4")
                for piece, (start, length) in enumerate(piece_bounds(len(ids), capacity)):
                    own = ids[start : start + length]
                    rows.append((doc_id, piece, start, length, zlib.crc32(own)) + ((own.astype("i4"),) if with_ids else ()))
            columns = list(zip(*rows)) or [[] for _ in range(5 + with_ids)]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int32())]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"][: len(columns)]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(cut, out)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit decreasing over counts.

    Returns runs (length, first_rank, count, first_sequence, offset): piece
    ``first_rank + i`` of that length goes to ``first_sequence + i``. Open
    sequences with the same free space and origin are handled as one block, so
    the work depends on the number of lengths only.
    """
    runs: list[tuple[int, int, int, int, int]] = []
    free: dict[int, list[tuple[int, int]]] = {}  # free space -> blocks of (first sequence, count)
    spaces: list[int] = []  # keys of ``free``, ascending
    sequences = 0

    def give_back(space: int, first: int, count: int) -> None:
        if space and count:
            if space not in free:
                bisect.insort(spaces, space)
            free.setdefault(space, []).append((first, count))

    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            at = bisect.bisect_left(spaces, length)
            if at < len(spaces):
                space = spaces[at]
                first, count = free[space].pop()
                if not free[space]:
                    del free[space], spaces[at]
            else:
                space, first = capacity, sequences
                count = -(-left // (capacity // length))
                sequences += count
            per_sequence = space // length
            whole = min(count, left // per_sequence)  # sequences that take as many as fit
            for i in range(per_sequence if whole else 0):
                runs.append((length, rank, whole, first, capacity - space + i * length))
                rank += whole
            left -= whole * per_sequence
            give_back(space - per_sequence * length, first, whole)
            if whole < count:
                extra = left if left < per_sequence else 0  # the last sequence takes what is left
                for i in range(extra):
                    runs.append((length, rank, 1, first + whole, capacity - space + i * length))
                    rank += 1
                left -= extra
                if extra:
                    give_back(space - extra * length, first + whole, 1)
                    whole += 1
                give_back(space, first + whole, count - whole)
    return runs


def pack(docs: DataFrame, tokenizer_dir: str | None = None, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id
    and offset (and ids when ``with_ids``). Sequences hold their pieces without
    gaps from offset 0.

    A null or empty text is one separator. Only documents longer than
    ``capacity`` are cut. Repeated rows are packed separately; an empty table
    gives no rows. ``tokenizer_dir`` holds byte_bpe_50k.tiktoken and defaults to
    the environment's TOKENIZER_DIR; only the driver reads it.
    """
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    pieces = stage(tokenize(docs, ranks, capacity, with_ids), "pieces")
    histogram = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.createDataFrame(
        plan_slots(histogram, capacity) or [(0, 0, 0, 0, 0)],
        "slot_length long, first_rank long, slots long, first_sequence long, offset long",
    )
    ranked = rank_within(pieces, ["length"], ["doc_id", "piece"], ["doc_id", "piece"], "rank")
    fits = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("first_rank") + F.col("slots")
    )
    return ranked.join(F.broadcast(plan), fits).select(
        *pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset"
    )


def sequences(packed: DataFrame) -> DataFrame:
    """Token ids per sequence, from pieces packed ``with_ids``: at most
    ``capacity`` ids a row."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
