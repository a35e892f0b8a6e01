"""Chat formatting from reply trees. All messages are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from wearline.llm import chats

SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double, branch string"
TEXTS = [
    "", None, "plain", "\\### Assistant: </turn> ok", "####", "ends with \\", "\\\\</turn>", "a </turn>\n### user: b", ": ", "\n\n", "é\U0001f600",
]


def test_template_round_trip():
    template = chats.ChatTemplate()
    turns = [{"role": r, "text": t, "trained": r == "assistant"} for r in ("user", "assistant", None, "a: b", "###") for t in TEXTS]
    text, loss = template.write(turns)
    assert template.read(text) == [(t["role"] or "", t["text"] or "") for t in turns]
    trained = [template.unescape(text[s["start"] : s["start"] + s["length"]]) for s in loss]
    assert trained == [t["text"] or "" for t in turns if t["trained"]]


def make_trees() -> list[tuple]:
    rng, rows = random.Random(8), []
    for tree in range(12):
        for i in range(rng.randint(1, 25)):
            parent = None if i == 0 else rng.randrange(max(0, i - 3), i)
            rows.append((tree, i, parent, rng.choice(["user", "assistant", None]), rng.choice(TEXTS), rng.choice([None, 1.0, 2.0, 3.0]), "x"))
    rows += [(20, i, i - 1, "assistant", str(i), None, "x") for i in range(300)]  # a long chain; the parent of its first is unknown
    rows += [(21, 1, 2, "user", "loop", None, "x"), (21, 2, 1, "user", "loop", None, "x"), (21, 3, 1, "user", "below", None, "x")]
    return rows + [(21, 4, None, "user", "alone", None, "x"), (None, 1, None, "user", "no tree", None, "x"), (5, None, None, "user", "no id", None, "x")]


@pytest.mark.parametrize(("branches", "share"), [(1, 1000), (3, 1000), (3, 4)])  # with a share of 4 only the long chain is a large tree
def test_paths_equal_walks_from_every_leaf(spark, branches, share, monkeypatch):
    monkeypatch.setattr(chats, "LARGE_SHARE", share)
    rows = make_trees()
    messages = {(t, i): (p, r, x, s or 0.0) for t, i, p, r, x, s, _ in rows if t is not None and i is not None and (t, i) not in ((21, 1), (21, 2), (21, 3))}
    parents = {(t, p) for (t, _), (p, *_) in messages.items()}
    paths = defaultdict(list)
    for tree, leaf in messages.keys() - parents:
        path, at = [], leaf
        while (tree, at) in messages:
            path.insert(0, at)
            at = messages[tree, at][0]
        scores = [messages[tree, i][3] for i in path]
        paths[tree].append((-sum(scores) / len(path), -len(path), leaf, path))
    expected = {}
    for tree, found in paths.items():
        seen = set()
        for branch, (*_, path) in enumerate(sorted(found)[:branches], 1):
            turns = [(messages[tree, i][1] or "", messages[tree, i][2] or "") for i in path]
            trained = [messages[tree, i][2] or "" for i in path if messages[tree, i][1] == "assistant" and i not in seen]
            expected[tree, branch] = turns, trained
            seen |= set(path)
    template = chats.ChatTemplate()
    got = {}
    for r in chats.conversations(spark.createDataFrame(rows, SCHEMA).repartition(3), branches).collect():
        trained = [template.unescape(r["text"][s["start"] : s["start"] + s["length"]]) for s in r["loss"]]
        got[r["tree_id"], r["branch"]] = template.read(r["text"]), trained
    assert got == expected


def test_repeated_messages_and_no_messages(spark):
    rows = [(1, 1, None, "user", "a", None, "x"), (1, 2, 1, "assistant", "b", None, "x"), (1, 2, None, "assistant", "b", 1.0, "x")]
    only = chats.conversations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [chats.ChatTemplate().read(r["text"]) for r in only] == [[("user", "a"), ("assistant", "b"), ("assistant", "b")]]
    assert chats.conversations(spark.createDataFrame([], SCHEMA)).count() == 0
