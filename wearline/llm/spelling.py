"""Groups spellings of one word by PartEnum signatures.

Two words are near when one inserted, deleted or replaced letter turns one into
the other. Seen as multisets of letters, that is as binary vectors with a place
for every letter's first, second, ... occurrence, such words differ in at most
two places. The places are dealt into ``PARTS`` parts, so the words agree in
all parts but two. Every word therefore gets one signature per pair of parts,
made of its letters in the other parts; near words share at least one.

Words that share a signature meet in one task and are verified there: both are
compared by what is left of them when one letter is taken out, which takes time
in proportion to the group, not to its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import stage
from .words import mix64, text_blocks

PARTS = 4
SIGNATURES = list(combinations(range(PARTS), 2))  # the two parts a signature leaves out
LARGE_GROUP = 200_000

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes of a block of texts are letters (A-Z, a-z and U+00C0 to
    U+00FF), and which of them begin a run. Runs end where their text does."""
    lower = data | 32
    letter = (lower >= 97) & (lower <= 122) | (data == 0xC3)  # 0xC3 leads U+00C0 to U+00FF
    letter[1:] |= data[:-1] == 0xC3
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    first[starts] = letter[starts]
    return letter, first


def count_words(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """``word`` and ``n``, how often it occurs, for all runs of letters in the
    whole texts, with A-Z lower-cased. A null text has no words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, data, offsets in text_blocks(batch.column(0)):
                if not len(data):
                    continue
                letter, first = letter_runs(data, offsets)
                places = np.append((np.cumsum(letter) - 1)[first], letter.sum())
                small = np.where((data >= 65) & (data <= 90), data + 32, data)[letter]
                words = pa.LargeStringArray.from_buffers(len(places) - 1, pa.py_buffer(places), pa.py_buffer(small))
                counted = words.filter(pc.greater_equal(pc.utf8_length(words), least_length)).value_counts()
                yield pa.RecordBatch.from_arrays([counted.field(0).cast(pa.string()), counted.field(1)], names=["word", "n"])

    counted = docs.select("text").mapInArrow(run, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count)


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The code points of all words in a row, and where each word starts."""
    codes = np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.concatenate([[0], np.cumsum(pc.utf8_length(words).to_numpy(zero_copy_only=False))]).astype(np.int64)


def signatures(words: pa.Array) -> np.ndarray:
    """One row of signatures for every word, in the order of SIGNATURES."""
    codes, at = _letters(words)
    hashes = mix64(codes + np.uint64(1))
    parts = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(parts, (np.repeat(np.arange(len(words)), np.diff(at)), (hashes % np.uint64(PARTS)).astype(np.int64)), mix64(hashes))
    total = parts.sum(1, dtype=np.uint64)
    left = np.stack([total - parts[:, a] - parts[:, b] for a, b in SIGNATURES], 1)
    return mix64(left + np.arange(len(SIGNATURES), dtype=np.uint64) * _BASE)


def near_pairs(words: pa.Array, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of all pairs of near words within the same group. A pair may
    be listed twice when the words share several groups."""
    codes, at = _letters(words)
    lengths = np.diff(at)
    owner = np.repeat(np.arange(len(words)), lengths)
    place = np.arange(len(codes)) - at[owner]
    powers = np.multiply.accumulate(np.append(np.uint64(1), np.full(lengths.max(initial=0), _BASE)))
    sums = np.append(np.uint64(0), np.cumsum(mix64(codes + np.uint64(1)) * powers[place], dtype=np.uint64))
    whole = sums[at[1:]] - sums[at[:-1]]
    # The hash of a word without the letter at a place; letters after it move up.
    without = sums[:-1] - sums[at[owner]] + (sums[at[owner + 1]] - sums[1:]) * _INVERSE
    group = mix64(groups)

    # Replaced: the same rest around the same place.
    rest = mix64(without + group[owner] + place.astype(np.uint64) * _BASE)
    order = np.argsort(rest, kind="stable")
    rest, holder = rest[order], owner[order]
    a, b, step = [], [], 1
    near = np.flatnonzero(rest[1:] == rest[:-1])
    while len(near):
        a.append(holder[near])
        b.append(holder[near + step])
        step += 1
        near = near[near + step < len(rest)]
        near = near[rest[near] == rest[near + step]]

    # Deleted: a shorter word is what is left of a longer one.
    once = np.ones(len(codes), bool)  # taking out either of two equal neighbours leaves the same
    once[1:] = (codes[1:] != codes[:-1]) | (place[1:] == 0)
    known = mix64(whole + group)
    order = np.argsort(known)
    known = known[order]
    wanted, longer = mix64(without + group[owner])[once], owner[once]
    found = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
    match = known[found] == wanted if len(known) else np.zeros(0, bool)
    return np.concatenate([*a, longer[match]]).astype(np.int64), np.concatenate([*b, order[found[match]]]).astype(np.int64)


def _whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that no group of ``key`` is divided."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        values = batch[key].to_numpy()
        start = int(np.searchsorted(values, values[-1]))
        if start or (held and held[-1][key][-1] != batch[key][0]):
            yield pa.concat_batches([*held, batch.slice(0, start)])
            held = []
        held.append(batch.slice(start))
    if held:
        yield pa.concat_batches(held)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words in both directions: word, other and the other's n.
    Pairs may repeat. ``words`` has one row per word."""
    signed_schema = "signature long, word string, n long"

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                signed = signatures(batch["word"]).view(np.int64)
                for column in signed.T:
                    yield pa.RecordBatch.from_arrays([pa.array(column), batch["word"], batch["n"]], names=["signature", "word", "n"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_groups(batches, "signature"):
            a, b = near_pairs(batch["word"], batch["signature"].to_numpy().view(np.uint64))
            for left, right in ((a, b), (b, a)):
                columns = [batch["word"].take(pa.array(left)), batch["word"].take(pa.array(right)), batch["n"].take(pa.array(right))]
                yield pa.RecordBatch.from_arrays(columns, names=["word", "other", "other_n"])

    signed = words.select("word", "n").mapInArrow(sign, signed_schema)
    # By arithmetic there is at most one large group for every LARGE_GROUP signatures.
    large = (
        signed.groupBy("signature").agg(F.count("*").alias("size")).filter(F.col("size") > LARGE_GROUP)
        .select("signature", F.ceil(F.col("size") / LARGE_GROUP * 16).alias("splits"))
    )
    # In a large group near words meet by their common rest: a word goes where
    # each of its rests does, and where it would be the rest of a longer one.
    rests = F.expr("""array_distinct(transform(sequence(0, length(word)), i -> pmod(
        xxhash64(if(i = 0, word, concat(left(word, i - 1), substring(word, i + 1)))), splits)))""")
    split = signed.join(F.broadcast(large), "signature", "left").select(
        F.explode(F.when(F.col("splits").isNull(), F.array(F.lit(0).cast("long"))).otherwise(rests)).alias("split"),
        "signature", "word", "n",
    )
    placed = split.select(
        F.when(F.col("split") == 0, F.col("signature")).otherwise(F.xxhash64("signature", "split")).alias("signature"), "word", "n"
    )
    return (
        placed.repartition("signature").sortWithinPartitions("signature").mapInArrow(verify, "word string, other string, other_n long")
        .filter(F.levenshtein("word", "other", 1) == 1)
    )


def group_spellings(words: DataFrame) -> DataFrame:
    """One row per word of ``words`` (word, n): word, form, root, n, n_near and
    form_n.

    ``n_near`` counts the words near to it. ``form`` is the one of them with
    the largest n (ties: the smallest in code-point order), if it occurs at
    least twice as often as the word itself; else null. ``root`` is where
    following forms ends, the word itself if it has none.
    """
    # Partitioned by word alone, both groupings and the join use one exchange.
    pairs = near_words(words).repartition("word").groupBy("word", "other").agg(F.first("other_n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("less"), "other"))
    near = pairs.groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    common = -F.col("best.less") >= 2 * F.col("n")
    formed = stage(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.less")).alias("form_n"),
        ), "word-forms",
    )
    # Counts at least double at each step, so chains are short and free of loops.
    steps = formed.filter("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = stage(
            steps.join(onward, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ), "word-roots",
        )
        if steps.filter("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return formed.join(steps.select("word", "root"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3) -> DataFrame:
    """The words of ``docs`` (column ``text``) and the commoner spelling of
    each, as ``group_spellings`` describes.

    Words are runs of A-Z, a-z and U+00C0 to U+00FF with A-Z lower-cased, of
    ``least_length`` letters or more, that occur ``least_count`` times or more.
    Null and empty texts have none; repeated rows count each time; other
    columns are ignored. An empty table gives no rows.
    """
    return group_spellings(stage(count_words(docs, least_length, least_count), "word-counts"))
