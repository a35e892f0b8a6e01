"""The whole way from documents to sequences. The texts are made up for the test."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

import corpus_pipeline


def test_from_documents_to_sequences(spark, scratch):
    rng = random.Random(3)
    texts = [" ".join(rng.choices([f"word{i}" for i in range(500)], k=rng.randint(40, 3000))) for _ in range(40)]
    rows = [(i, t, "ab"[i % 2], "x") for i, t in enumerate(texts)]
    rows += [(100, texts[0], "a", "x"), (101, texts[1] + " end", None, None), (102, None, None, "x"), (3, texts[3], "b", "x")]
    spark.createDataFrame(rows, "doc_id long, text string, source string, _row string").write.parquet(f"{scratch}/documents.parquet")
    labels = [(i, 1, 0) for i in range(20)] + [(None, None, None)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    pieces = corpus_pipeline.run(spark, scratch).orderBy("sequence_id", "offset").collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 0] for i, t, *_ in rows[:-1]}
    ends = {}
    for p in pieces:
        assert p["ids"] == expected[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        assert p["offset"] == ends.get(p["sequence_id"], 0)
        ends[p["sequence_id"]] = p["offset"] + p["length"]
    assert pieces and max(ends.values()) <= 2048
    assert not {100, 101} & {p["doc_id"] for p in pieces}  # copies of documents 0 and 1
