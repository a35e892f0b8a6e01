"""Corpus operators against brute force on small tables. All texts are made up
for the tests; they include null, empty, long and repeated ones."""

from __future__ import annotations

import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wearline.llm import exact_dedup, licenses, mixing, near_dedup, packing, quality, search, sharding, toxicity, url_trust
from wearline.llm.tables import components

SCHEMA = "doc_id long, text string, source string, lang string, size int, kept string, bucket int"


def make_texts() -> list[str | None]:
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    texts: list[str | None] = [None, "", " \t\n", "one", "One  ", "a b c d", "a b  c d", "é É", "long " * 30_000]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(60, 150))
        texts += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 4)):
            changed = list(base)
            changed[rng.randrange(len(base))] = "changed"
            texts.append("\n".join(changed))
    return texts


TEXTS = make_texts()


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, [None, "a", "b", "b"][i % 4], "en", 1, "x", 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def shingles(text):
    w = tokens(text)
    return {tuple(w)} if 0 < len(w) < 5 else {tuple(w[i : i + 5]) for i in range(len(w) - 4)}


def test_mix_follows_targets(docs):
    rows = mixing.mix_plan(docs).collect()
    assert sorted(r["doc"]["doc_id"] for r in rows) == list(range(len(TEXTS)))
    taken = Counter()
    for r in rows:
        assert r["size"] == len(tokens(TEXTS[r["doc"]["doc_id"]])) and 0 <= r["copies"] <= 3
        taken[r["doc"]["source"]] += r["size"] * r["copies"]
    targets = {r["doc"]["source"]: (r["target"], r["source_size"]) for r in rows}
    assert sum(t for t, _ in targets.values()) == pytest.approx(sum(s for _, s in targets.values()))
    longest = max(r["size"] for r in rows)
    assert all(abs(taken[s] - t) <= longest for s, (t, _) in targets.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in rows)


def test_exact_groups(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", t or "")].append(i)
    expected = {i: (g[0], len(g), i == g[0]) for g in groups.values() for i in g}
    found = exact_dedup.duplicate_groups(docs).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in found} == expected
    assert exact_dedup.drop_duplicates(docs).count() == len(groups)


def test_one_row_of_each_text_stays(spark):
    rows = [(1, "a b", "x"), (1, "a  b", "y"), (1, "a b", "x"), (2, "a b", "z"), (2, "unique", "z"), (3, None, "n"), (None, "", "n"), (None, "c", "n"), (None, "c", "n")]
    kept = exact_dedup.drop_duplicates(spark.createDataFrame(rows, "doc_id long, text string, row string"))
    assert kept.columns == ["doc_id", "text", "row"]
    assert sorted(((r["doc_id"] or 0, " ".join((r["text"] or "").split())) for r in kept.collect())) == [(0, "c"), (1, "a b"), (2, "unique"), (3, "")]


@pytest.mark.parametrize("members", [2048, 2])
def test_near_duplicates(docs, members, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_MEMBERS", members)
    sets = [shingles(t) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    rows = near_dedup.near_duplicates(docs, 85).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in rows} == {
        i: (len(s), group[i]) for i, s in enumerate(sets)
    }


@pytest.mark.parametrize("percent", [80, 85])
@pytest.mark.parametrize("union", [60, 100, 200, 500, 3000])
def test_sketches_keep_pairs_at_the_threshold(percent, union):
    rng = np.random.default_rng(union)
    names = ["class_id", *(f.split()[0] for f in near_dedup.SIGNED.split(", ")[1:])]
    both = union * percent // 100
    compare, pairs, found = near_dedup.sketch_links(percent / 100), 600_000 // union, 0
    for _ in range(pairs):
        hashes = rng.integers(0, 1 << 64, union, np.uint64)
        half = (both + union) // 2
        sets = [np.sort(hashes[:half]), np.sort(np.append(hashes[:both], hashes[half:]))]
        found += len(compare(pa.table([pa.array([1, 2]), *near_dedup.sign(sets, 1)], names=names)))
    assert found == pairs


def test_components_of_a_long_path(spark):
    found = components(spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))).collect()
    assert {(r["node"], r["component"]) for r in found} == {(i, 0) for i in range(1, 41)}


def test_packing_round_trip(docs):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    ids = [[*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for t in TEXTS]
    packed = packing.pack(docs, capacity=256, with_ids=True)
    pieces, places = defaultdict(list), defaultdict(list)
    for r in packed.collect():
        assert zlib.crc32(np.array(r["ids"], "<u4")) == r["ids_crc32"]
        pieces[r["doc_id"]].append((r["piece"], r["ids"]))
        places[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {d: [i for _, part in sorted(p) for i in part] for d, p in pieces.items()} == dict(enumerate(ids))
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [o for o, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= 256
    assert sum(len(r["ids"]) for r in packing.sequences(packed).collect()) == sum(map(len, ids))


@pytest.fixture(scope="module")
def encoders():
    """The packing encoder, and another library's with the same vocabulary."""
    folder = os.environ["TOKENIZER_DIR"]
    other = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    other.encode_special_tokens = True
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
        return packing.encoder(file.read()), lambda text: other.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("space", [" ", "\n", "\u00a0", " \n"])
def test_tokens_of_very_long_white_space(encoders, space):
    run = space * (1_100_000 // len(space))
    own, other = encoders
    for text in (f"one{run}two  three", run, f"{run}\x1c{run[:150_000]}!"):
        assert own(text) == other(text)


def test_names_of_control_tokens_are_text(encoders):
    text = "one <|endoftext|> two"  # made up: a document that quotes a control token
    own, other = encoders
    assert own(text) == other(text) and max(own(text)) < 50256


def test_plan_is_best_fit_decreasing():
    rng = random.Random(3)
    for _ in range(100):
        lengths = {n: rng.randint(1, 9) for n in rng.sample(range(1, 65), rng.randint(1, 40))}
        free: list[int] = []
        for n in sorted(Counter(lengths).elements(), reverse=True):
            fits = [i for i, f in enumerate(free) if f >= n]
            if fits:
                free[min(fits, key=free.__getitem__)] -= n
            else:
                free.append(64 - n)
        used = {first + i for _, _, n, first, _ in packing.plan_slots(lengths, 64) for i in range(n)}
        assert len(used) == len(free)


@pytest.mark.parametrize("query_words", [8_000_000, 300])  # one block of queries, and several
def test_search_equals_full_scoring(docs, query_words, monkeypatch):
    monkeypatch.setattr(search, "QUERY_WORDS", query_words)
    monkeypatch.setattr(search, "SHARD_BYTES", 60_000)
    monkeypatch.setattr(search, "BLOCK_DOCS", 4)
    counts = {i: Counter(tokens(t)) for i, t in enumerate(TEXTS)}
    mean = sum(sum(c.values()) for c in counts.values()) / len(counts)
    df = Counter(w for c in counts.values() for w in c)
    queries = docs.filter("doc_id % 5 = 0").select(F.col("doc_id").alias("query_id"), "text")
    found = defaultdict(list)
    for r in search.top_k(docs, queries, k=5).orderBy("query_id", "rank").collect():
        found[r["query_id"]].append(r["score"])
    for q in range(0, len(TEXTS), 5):
        scores = []
        for c in counts.values():
            length = 1.2 * (0.25 + 0.75 * sum(c.values()) / mean)
            scores.append(sum(np.log(1 + (len(TEXTS) - df[w] + 0.5) / (df[w] + 0.5)) * 2.2 * c[w] / (c[w] + length) for w in counts[q] if w in c))
        assert found[q] == pytest.approx(sorted((s for s in scores if s > 0), reverse=True)[:5])


@pytest.mark.parametrize("cells", [0, 600, 8_000_000])  # no, some and all frequent words in the matrix
def test_frequent_words_are_scored_together(cells, monkeypatch):
    monkeypatch.setattr(search, "MATRIX_CELLS", cells)
    monkeypatch.setattr(search, "BLOCK_DOCS", 4)
    monkeypatch.setattr(search, "PRODUCT_CELLS", 500)
    texts = pa.array([t or "" for t in TEXTS] + [TEXTS[1]] * 9)  # copies tie, and come by id
    ids = np.arange(len(texts))[::-1].copy()
    index = search.Index(ids, texts, 30.0)
    counts = list(search.term_counts(texts))
    assert index.matrix.size <= cells and (cells == 0 or index.matrix.size)
    terms = [t for t, _ in counts]
    starts = np.append(0, np.cumsum([len(t) for t in terms]))
    weights = np.random.default_rng(1).random(starts[-1]) + 0.1
    found = list(index.search(starts, np.concatenate(terms), weights, 5, np.zeros(len(terms))))
    for q, (hits, scores) in enumerate(found):
        weight, best = dict(zip(terms[q].tolist(), weights[starts[q] : starts[q + 1]])), []
        for i, (t, c) in zip(ids.tolist(), counts):
            norm = 1.2 * (0.25 + 0.75 * c.sum() / 30)
            best.append((-round(sum(weight.get(a, 0) * 2.2 * b / (b + norm) for a, b in zip(t.tolist(), c.tolist())), 9), i))
        best = sorted(b for b in best if b[0] < 0)[:5]
        assert hits.tolist() == [i for _, i in best] and scores == pytest.approx([-s for s, _ in best])


def test_shards_hold_every_row(docs, scratch):
    rows = sharding.write_shards(docs, f"{scratch}/shards", shards=3, bucket_bytes=50_000).collect()
    assert {r["doc"]["doc_id"]: r["doc"]["text"] for r in rows} == dict(enumerate(TEXTS))
    slots = defaultdict(list)
    for r in rows:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1


def test_licence_statements(spark):
    texts = ["Released under the MIT License. x mit, LICENSE!", "gnu lesser general public license v2.1", "submit license", None, "CC-BY-SA 4.0"]
    rows = licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in rows] == [
        (2, 3, 6, "mit", "mit"), (0, None, None, "", "lgpl"), (0, None, None, "", ""), (0, None, None, "", ""), (1, 0, 0, "cc-by", "cc-by,cc-by-sa"),
    ]
    assert [len(r["detections"] or []) for r in rows] == [2, 1, 0, 0, 1]


@pytest.mark.parametrize("space", ["\n", "\r\n * ", " -- \n\n"])
def test_licence_phrases_over_two_lines(spark, space):
    phrases = {
        "CC BY 4.0": "cc-by", "in the public domain": "public-domain", "all rights reserved": "proprietary",
        "Creative Commons Attribution": "cc-by", "GNU GPL": "gpl", "BSD 2 clause": "bsd-2-clause", "CC0 1.0": "cc0",
        "MIT License": "mit", "permission to use copy modify and or distribute this software": "isc",
        "redistribution and use in source and binary forms": "bsd",
    }
    texts = [(i, p.replace(" ", space)) for i, p in enumerate(phrases)]
    rows = licenses.scan(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(phrases.values())
    assert (rows[0]["n_base"], rows[0]["first_word"], rows[0]["last_word"], rows[0]["base_labels"]) == (1, 0, 0, "cc-by")


def test_page_verdicts(spark):
    link = '<a href="http://bad.example/x">x</a>'  # a page that points to a blocked host
    pages = [(1, "http://BAD.example/a?q", ""), (2, "https://friend.example.org/", link), (3, "http://good.test/en/x#y", '<a href="//peer.test">'),
             (4, "http://peer.test/", None), (5, None, None), (6, "no url", "")]
    rules = [("bad.example/", "block"), ("good.test/en/", "allow"), ("test/zz/", "block")]
    rows = url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert {r["page_id"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in rows} == {
        1: ("bad.example", "/a", "bad.example/", "block"), 2: ("friend.example.org", "/", None, "block"),
        3: ("good.test", "/en/x", "good.test/en/", "allow"), 4: ("peer.test", "/", None, "allow"),
        5: ("", "", None, "allow"), 6: ("", "", None, "allow"),
    }


def test_distrust_follows_a_long_chain(spark):
    hosts = [f"h{i}.test" for i in range(21)]  # each links to the next, and the last is blocked
    pages = [(i, f"http://{h}/", f'<a href="http://{n}/">') for i, (h, n) in enumerate(zip(hosts, [*hosts[1:], "none.test"]))]
    pages = [(i, u.replace(".test", f".t{i}"), h.replace(".test", f".t{i + 1}")) for i, u, h in pages]  # no common parent domain
    rows = url_trust.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), [("h20.t20/", "block")]).collect()
    assert {r["verdict"] for r in rows} == {"block"} and len(rows) == 21


def test_ranks_equal_linear_solution(spark):
    rng = np.random.default_rng(9)
    weights = rng.integers(0, 3, (12, 12)) * (rng.random((12, 12)) < 0.4)
    weights[3] = 0  # a host without links
    edges = [("g", str(i), str(j), int(w)) for (i, j), w in np.ndenumerate(weights) if w]
    start = rng.random(12)
    start /= start.sum()
    shares = weights / np.maximum(weights.sum(1, keepdims=True), 1)
    expected = np.linalg.solve(np.eye(12) - 0.85 * shares.T, 0.15 * start)
    seeds = spark.createDataFrame([("g", str(i), float(s)) for i, s in enumerate(start)], "graph string, host string, start double")
    found = url_trust.spread(spark.createDataFrame(edges, "graph string, source string, target string, weight long"), seeds, 1e-8).collect()
    assert {r["host"]: r["rank"] for r in found} == pytest.approx({str(i): e for i, e in enumerate(expected)}, abs=1e-8)


def test_licence_identifiers(spark):
    expected = {
        "SPDX-License-Identifier: MIT": "mit", "SPDX-License-Identifier: (MIT OR Apache-2.0)": "apache-2.0,mit",
        "SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
        "GPLv3": "gpl-3", "LGPL-2.1": "lgpl", "MPL-2.0": "mpl", "The code is MIT licensed.": "mit",
        "a simple example of an Apache tribe near MIT": "",
    }
    rows = licenses.scan(spark.createDataFrame(list(enumerate(expected)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["labels"] for r in rows] == list(expected.values())


def test_licence_places_in_a_long_text(spark):
    text = " x ".join(["MIT License", "GNU Lesser General Public License", "released under the MIT license"] * 3000)
    (row,) = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    pattern = r"MIT License|GNU Lesser General Public License|released under the MIT license"
    assert [(d["start"], d["end"]) for d in row["detections"]] == [m.span() for m in re.finditer(pattern, text)]


def test_grammar_of_insults():
    """Weights are made up: two insults, and a score that follows their total weight."""
    model = toxicity.ToxicityModel({"trash$": 1.5, "clown$": 1.5})

    def weight(text):
        return toxicity.measure([text], model)[0, 1]

    plain = weight("the trash")
    for targeted in ("you are trash", "you're trash", "he\u2019s a clown", "trash, all of you"):
        assert weight(targeted) > plain, targeted
    for softened in ("you are not trash", "you aren't trash", "it isn\u2019t trash", "he said you are trash"):
        assert weight(softened) < plain, softened
    assert weight("good morning") == weight("") == weight(None) == 0


def test_near_copies_are_dropped_by_row(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(1, text, "a"), (2, text + " more", "b"), (2, other, "c"), (None, text, "d"), (None, None, "e"), (3, "", "f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _id string").coalesce(1)
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns and sorted(r["_id"] for r in kept.collect()) == ["a", "c", "e", "f"]


@pytest.mark.parametrize(("scores", "label"), [(quality.quality_scores, "quality"), (toxicity.toxicity_scores, "toxic")])
def test_held_out_accuracy(spark, data_root, scores, label):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{t}.parquet") for t in ("documents", "labels"))
    found = scores(docs, labels).join(labels, "doc_id").filter("held_out").collect()
    assert len(found) > 50 and np.mean([r["predicted"] == r[label] for r in found]) > 0.95


def test_empty_tables(spark, empty, scratch):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    results = [
        mixing.mix(empty), exact_dedup.duplicate_groups(empty), near_dedup.near_duplicates(empty), packing.pack(empty),
        search.top_k(empty, empty.withColumnRenamed("doc_id", "query_id")), sharding.write_shards(empty, f"{scratch}/none"),
        licenses.scan(empty), url_trust.judge_pages(pages, [("a/", "block")]), quality.quality_scores(empty, labels),
        quality.keep_good(empty, labels), toxicity.toxicity_scores(empty, labels),
    ]
    assert [r.count() for r in results] == [0] * len(results)
