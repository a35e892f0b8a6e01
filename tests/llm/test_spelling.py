"""Spelling groups against a comparison of all words. Texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from wearline.llm import spelling


def is_near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def make_texts() -> list[str | None]:
    rng = random.Random(4)
    words = ["aaaaa", "aaaaaa", "aaaaaaa"]
    for _ in range(40):  # each word is near to the one before it, or new
        for _ in range(rng.randint(1, 4)):
            old, i = words[-1], rng.randrange(len(words[-1]))
            words.append(old[:i] + rng.choice(["", "b", "é", "xy"[i % 2] + old[i]]) + old[i + 1 :])
        words.append("".join(rng.choices("abcé", k=rng.randint(5, 8))))
    texts: list[str | None] = [None, "", "Éclair ÉCLAIR Éclair éclair éclair éclair", "x" * 50_000, "don't-stop"]
    for _ in range(60):
        chosen = [words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(60)]
        texts.append("".join(w.upper() + rng.choice([" ", ", ", "1", "\n", "ł"]) for w in chosen))
    texts.append("abcde " * 3 + "abcdf " * 7 + "abccf " * 20)  # a chain of ever commoner forms
    return [*texts, texts[-1]]  # a repeated row counts again


@pytest.mark.parametrize("large_group", [200_000, 5])  # no group is split, and most are
def test_spellings_equal_full_comparison(spark, large_group, monkeypatch):
    monkeypatch.setattr(spelling, "LARGE_GROUP", large_group)
    texts = make_texts()
    lower = str.maketrans({chr(i): chr(i + 32) for i in range(65, 91)})
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    near = {w: [v for v in words if is_near(w, v)] for w in words}
    form = {w: min(v, key=lambda x: (-words[x], x), default=None) for w, v in near.items()}
    form = {w: f if f and words[f] >= 2 * words[w] else None for w, f in form.items()}
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, word string").repartition(3)
    found = spelling.spelling_variants(docs).collect()
    assert {r["word"]: tuple(r)[1:] for r in found} == {
        w: (form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()
    }
    assert len(found) == len(words) and any(root[w] != (form[w] or w) for w in words)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([], "text string")).count() == 0
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("",), ("a b",)], "text string")).count() == 0
