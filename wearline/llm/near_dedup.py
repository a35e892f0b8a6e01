"""Near-duplicate documents by MinHash, checked with odd sketches and then exactly.

1. Every text becomes its set of five-word shingles, a MinHash signature cut
   into bands, and an odd sketch: MinHash samples folded into a bitmap of
   parities. Documents with equal sets are one class from here on.
2. Classes that share a band are compared by sketch. The differing bits of two
   sketches tell how many samples differ, precisely when few do.
3. Classes whose sketches look alike form families, in which the full sets are
   compared. Only this exact comparison makes a link.

Groups too large for one task are cut into blocks, and every pair of blocks is
compared in a task of its own, so no link is lost and no pair list is written.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import attach_groups, components, stage
from .words import mix64, shingle_sets

SHINGLE_WORDS = 5
BAND_ROWS = 4
MISS_CHANCE = 1e-5  # that two texts just at the threshold share no band
SAMPLES = 1024  # MinHash samples of an odd sketch, one per slice of the hash range
SKETCH_BITS = 1024
SPREADS, SPARE_BITS = 4.5, 4  # a sketch misses fewer pairs than MISS_CHANCE; the spare bits cover the skew of small sets
LARGEST = 1 << 16  # sizes of two sets together from which every slice is full
BLOCK_MEMBERS = 2048
BLOCK_SHINGLES = 2_000_000

_random = np.random.default_rng(11)
_FACTORS = _random.integers(1, 1 << 32, 512, dtype=np.uint32) | np.uint32(1)
_TERMS = _random.integers(1, 1 << 32, 512, dtype=np.uint32)

SIGNED = "doc_id long, n_shingles long, set_sum long, set_mix long, bands array<long>, sketch binary"


def band_count(threshold: float) -> int:
    return math.ceil(math.log(MISS_CHANCE) / math.log(1 - threshold**BAND_ROWS))


def sign(sets: list[np.ndarray], bands: int) -> list[pa.Array]:
    """Columns of SIGNED after doc_id for a list of shingle sets."""
    sizes = np.array([len(s) for s in sets])
    full = np.flatnonzero(sizes)
    band_keys = np.zeros((len(sets), bands), np.int64)
    bits = np.zeros((len(sets), SKETCH_BITS), np.uint8)
    sums = np.zeros((2, len(sets)), np.uint64)
    if len(full):
        hashes = np.concatenate([sets[i] for i in full])
        starts = np.concatenate([[0], np.cumsum(sizes[full])[:-1]])
        mixed = mix64(hashes)
        sums[0, full], sums[1, full] = np.add.reduceat(hashes, starts), np.add.reduceat(mixed, starts)
        short = (mixed >> np.uint64(32)).astype(np.uint32)
        for band in range(bands):
            key = np.full(len(full), band, np.uint64)
            for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                key = mix64(key ^ np.minimum.reduceat(short * _FACTORS[row] + _TERMS[row], starts))
            band_keys[full, band] = key.view(np.int64)
        # Sets are sorted, so the first hash of a slice is its smallest.
        part = hashes // np.uint64((1 << 64) // SAMPLES)
        least = np.ones(len(hashes), bool)
        least[1:] = part[1:] != part[:-1]
        least[starts] = True
        owner = np.repeat(full, sizes[full])[least]
        place = (mixed[least] % np.uint64(SKETCH_BITS)).astype(np.int64)
        bits = (np.bincount(owner * SKETCH_BITS + place, minlength=bits.size) & 1).astype(np.uint8).reshape(bits.shape)
    return [
        pa.array(sizes, pa.int64()), *(pa.array(s.view(np.int64)) for s in sums),
        pa.ListArray.from_arrays(
            pa.array(np.concatenate([[0], np.cumsum(np.where(sizes, bands, 0))]), pa.int32()), pa.array(band_keys[full].ravel())
        ),
        pa.array([b.tobytes() for b in np.packbits(bits, axis=1)], pa.binary()),
    ]


def signatures(docs: DataFrame, bands: int) -> DataFrame:
    names = [field.split()[0] for field in SIGNED.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                columns = sign(list(shingle_sets(part.column(1), SHINGLE_WORDS)), bands)
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, SIGNED)


def by_group(
    compare: Callable[[pa.Table], list[tuple[int, int]]], keys: list[str]
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Apply ``compare`` to every group of a partition sorted by ``keys``; it
    returns links. Groups may span batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def links(table: pa.Table, ends: np.ndarray) -> pa.RecordBatch:
            found, first = [], 0
            for end in ends:
                if end - first > 1:
                    found += compare(table.slice(first, end - first))
                first = end
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

        for batch in batches:
            if not len(batch):
                continue
            changed = np.zeros(len(batch) - 1, bool)
            for key in keys:
                values = batch.column(key).to_numpy()
                changed |= values[1:] != values[:-1]
            ends = np.flatnonzero(changed) + 1
            fresh = held and any(held[-1].column(k)[-1] != batch.column(k)[0] for k in keys)
            if fresh:
                whole = pa.Table.from_batches(held)
                yield links(whole, np.array([len(whole)]))
                held = []
            if len(ends):
                before = sum(map(len, held))
                whole = pa.Table.from_batches([*held, batch.slice(0, ends[-1])]).combine_chunks()
                yield links(whole, ends + before)
                held = []
            held.append(batch.slice(ends[-1] if len(ends) else 0))
        if held:
            whole = pa.Table.from_batches(held).combine_chunks()
            yield links(whole, np.array([len(whole)]))

    return run


def spanning(ids: np.ndarray, alike: Iterator[tuple[int, np.ndarray]]) -> list[tuple[int, int]]:
    """A forest with the same components as the links ``alike`` gives: for a
    row, the rows after it that it is linked with."""
    root = list(range(len(ids)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    links = []
    for i, others in alike:
        for j in others:
            a, b = find(i), find(int(j))
            if a != b:
                root[b] = a
                links.append((int(ids[i]), int(ids[j])))
    return links


def sketch_limits(threshold: float) -> np.ndarray:
    """In how many bits the sketches of two sets may differ when the sets share
    ``threshold`` of their union, by the sum of their sizes (up to LARGEST).

    Each slice adds 0, 1 or 2 differing samples. Their mean and variance follow
    from how many shingles fall into a slice; since the sets' sizes are known,
    the part of the variance that stems from random sizes is taken off.
    """
    total = np.maximum(np.arange(LARGEST + 1), 1) / SAMPLES
    union = total / (1 + threshold)
    one_filled, filled = -np.expm1(-total / 2), -np.expm1(-union)  # chances that a slice of one set, or of the union, is not empty
    mean = 2 * (one_filled - threshold * filled)
    square = 2 * (filled - one_filled) + 4 * (2 * one_filled - (1 + threshold) * filled)
    # How the mean grows with the shared shingles of a slice, and with the others.
    per_shingle = filled / union
    slope = (np.exp(-union) - per_shingle) / union
    by_shared = 2 * (np.exp(-total / 2) - per_shingle - threshold * union * slope)
    by_other = np.exp(-total / 2) - 2 * threshold * union * slope
    sizes_part = union * (threshold * by_shared**2 + (1 - threshold) * by_other**2)
    differing, variance = SAMPLES * mean, SAMPLES * np.maximum(square - mean**2 - sizes_part, 0)
    # Samples that meet in a bit cancel out in pairs.
    single = np.exp(-2 * differing / SKETCH_BITS)
    parity = np.maximum(SKETCH_BITS / 4 * (1 - single**2) - differing * single**2, 0)
    return SKETCH_BITS / 2 * (1 - single) + SPREADS * np.sqrt(parity + single**2 * variance) + SPARE_BITS


def sketch_links(threshold: float) -> Callable[[pa.Table], list[tuple[int, int]]]:
    limits = sketch_limits(threshold)

    def compare(table: pa.Table) -> list[tuple[int, int]]:
        ids = table["class_id"].to_numpy()
        ids, kept = np.unique(ids, return_index=True)
        sizes = np.minimum(table["n_shingles"].to_numpy()[kept], LARGEST)
        rows = np.frombuffer(b"".join(table["sketch"].to_pylist()), np.uint64).reshape(-1, SKETCH_BITS // 64)[kept]

        def alike() -> Iterator[tuple[int, np.ndarray]]:
            for i in range(len(ids) - 1):
                odd = np.bitwise_count(rows[i + 1 :] ^ rows[i]).sum(1, dtype=np.int64)
                yield i, np.flatnonzero(odd <= limits[np.minimum(sizes[i + 1 :] + sizes[i], LARGEST)]) + i + 1

        return spanning(ids, alike())

    return compare


def exact_links(percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def compare(table: pa.Table) -> list[tuple[int, int]]:
        ids = table["class_id"].to_numpy()
        ids, kept = np.unique(ids, return_index=True)
        sets = list(shingle_sets(table["text"].take(pa.array(kept)).combine_chunks(), SHINGLE_WORDS))
        sizes = np.array([len(s) for s in sets])
        if len(ids) == 2:
            common = np.array([[0, len(np.intersect1d(*sets, assume_unique=True))]] * 2)
        else:
            common = overlaps(sets)

        def alike() -> Iterator[tuple[int, np.ndarray]]:
            for i in range(len(ids) - 1):
                both = common[i, i + 1 :].astype(np.int64)
                yield i, np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1 :] - both)) + i + 1

        return spanning(ids, alike())

    return compare


def overlaps(sets: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of all intersections, by products of membership matrices over
    slices of the shingles that more than one set has."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = counts > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float64)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [first, first + width])
        member = np.zeros((len(sets), width), np.float32)
        member[owner[a:b], column[a:b] - first] = 1
        common += member @ member.T
    return common


def in_blocks(rows: DataFrame, group: str, blocks: str) -> DataFrame:
    """Give each row the pairs (i, j) of blocks of its group that it takes part
    in; a group of one block has the pair (0, 0)."""
    own = F.pmod(F.xxhash64("class_id", F.lit(3)), F.col(blocks))
    paired = rows.withColumn("own", own).withColumn("other", F.explode(F.expr(f"sequence(0L, {blocks} - 1)")))
    return (
        paired.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))
        .drop("own", "other", blocks).repartition(group, "i", "j").sortWithinPartitions(group, "i", "j")
    )


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of five-word shingles share at least
    ``percent`` of their union; component_id is the smallest doc_id reachable
    over links. A text of fewer than five words is one shingle; a null text or
    one without words has none and is linked with nothing. Only A-Z are
    lower-cased. Rows with equal doc_ids are one document; a null doc_id is
    linked with nothing.
    """
    threshold = percent / 100
    signed = stage(signatures(docs, band_count(threshold)), "signatures")
    shingled = signed.filter("n_shingles > 0 and doc_id is not null")
    set_key = ["n_shingles", "set_sum", "set_mix"]
    classes = stage(
        shingled.groupBy(*set_key).agg(F.min("doc_id").alias("class_id"), F.count("*").alias("members")), "classes"
    )
    leaders = classes.select("class_id").join(
        shingled.dropDuplicates(["doc_id"]).withColumnRenamed("doc_id", "class_id"), "class_id"
    )

    banded = leaders.select("class_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).filter("n > 1")
    buckets = banded.join(shared, "band").select(
        "class_id", "band", F.ceil(F.col("n") / BLOCK_MEMBERS).alias("blocks")
    )
    sketched = buckets.join(leaders.select("class_id", "n_shingles", "sketch"), "class_id")
    similar = in_blocks(sketched, "band", "blocks").mapInArrow(
        by_group(sketch_links(threshold), ["band", "i", "j"]), "a long, b long"
    )
    grouped = components(similar)

    families = grouped.select("node", "component").unionByName(
        grouped.select(F.col("component").alias("node"), "component").distinct()
    )
    sized = families.join(leaders.select(F.col("class_id").alias("node"), "n_shingles"), "node")
    blocks = sized.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks")
    )
    members = stage(
        families.join(blocks, "component").select(
            F.col("node").alias("class_id"), F.col("component").alias("family"), "blocks"
        ), "families",
    )
    texts = docs.select(F.col("doc_id").cast("long").alias("class_id"), "text").join(members, "class_id")
    linked = components(
        in_blocks(texts, "family", "blocks").mapInArrow(
            by_group(exact_links(percent), ["family", "i", "j"]), "a long, b long"
        )
    )

    labels = classes.join(linked, classes["class_id"] == linked["node"], "left").select(
        *set_key, "members", F.coalesce("component", "class_id").alias("component_id")
    )
    rows = shingled.select("doc_id", *set_key)
    found = attach_groups(rows, labels, set_key, "members", signed.count()).select("doc_id", "n_shingles", "component_id")
    alone = signed.filter("not (n_shingles > 0 and doc_id is not null)").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id")
    )
    return found.unionByName(alone).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the
    smallest doc_id. Texts without words all stay.

    Where a doc_id is null or stands on several rows, rows are told apart by a
    number of their own, and of a group the row with the smallest number stays.
    """
    ids = docs.groupBy("doc_id").agg(F.count("*").alias("n")).filter("n > 1 or doc_id is null")
    if ids.isEmpty():
        dropped = near_duplicates(docs, percent).filter("not kept").select(F.col("doc_id").alias("_dropped"))
        return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")
    numbered = stage(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    dropped = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), percent).filter("not kept")
    return numbered.join(dropped.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(docs.columns)
