"""Raw text parsing, zip archives and scoring requests."""

from __future__ import annotations

import io
import json
import tracemalloc
import zipfile

import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from wearline.operators.deployed import LinearModel
from wearline.operators.requests import missing_check, ordered_vector, score_parsed, strict_check
from wearline.sources.requests import BODIES_AT_ONCE, decode_batches, decode_bodies, decode_body, parse_requests

ROW = " ".join(["1", "1"] + ["0.5"] * 24)


def _lines(spark, files: dict[str, list[str]]):
    rows = [(f, i + 1, line) for f, lines in files.items() for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "source_file string, line_no bigint, line string")


def _zip(members: dict[str, str]) -> bytes:
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as zf:
        for name, text in members.items():
            zf.writestr(name, text)
    return buf.getvalue()


# Request bodies below are made up for the test.
BODIES = [
    (1, '{"engine_id": 5, "features": {"a": 1, "b": 2}}'),
    (2, '{"engine_id": 5, "features": {"a": "1.5", "b": 2}}'),
    (3, '{"engine_id": 5, "features": {"a": 1, "a": 3, "b": 2}}'),
    (4, '{"engine_id": 5, "features": {"a": 1, "b": 2, "z": 9}}'),
    (5, '{"engine_id": 5, "features": {"dummy": 0.0}}'),
    (6, '{"engine_id": 5, "features": {"a": null, "b": 2}}'),
    (7, '{"engine_id": 5}'),
    (8, '{"engine_id": 5, "features": {"a": 1, "b"'),
    (9, '{"engine_id": 5, "features": {"a": NaN, "b": 2}}'),
    (10, '{"engine_id": 5, "features": {"a": "n/a", "b": 2}}'),
]


def test_bodies_are_decoded_once_and_in_bounded_memory(spark):
    request = json.dumps({"engine_id": 7, "features": {f"s_{i}": i + 0.5 for i in range(80)}})  # made up for the test
    requests = spark.createDataFrame([(1, request), (2, "{")], "request_id bigint, body string")
    wanted = parse_requests(requests).where("status = 'ok'").select("request_id", F.size("features").alias("n"))
    assert wanted._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
    assert [tuple(r) for r in wanted.collect()] == [(1, 80)]
    tracemalloc.start()
    decoded = decode_bodies(pa.array([request] * 5000))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert len(decoded) == 5000 and peak < 10_000_000


def test_decoded_requests_leave_a_task_in_small_parts(spark):
    body = '{"engine_id": 1, "features": {"x": 2}}'  # made up for this test
    found = list(decode_batches(iter([pa.array([body] * 1001), pa.array([], pa.string()), pa.array([None, body])])))
    assert [ok for part in found for ok in part.field("ok").to_pylist()] == [True] * 1001 + [False, True]
    assert max(map(len, found)) <= BODIES_AT_ONCE
    sent = spark.range(1001).select(F.col("id").alias("request_id"), F.concat(F.lit('{"engine_id": '), "id", F.lit(', "features": {}}')).alias("body"))
    assert parse_requests(sent.coalesce(1)).where("engine_id = request_id").count() == 1001


def test_request_vectors_search_a_decoded_map(spark):
    body = '{"engine_id": 1, "features": {%s}}'  # made up for this test
    sent = spark.createDataFrame([(1, body % '"a": 1, "b": "2"'), (2, body % '"b": 2, "a": 1, "c": 3'), (3, body % '"b": 2')], "request_id bigint, body string")
    vectors = parse_requests(sent).select("request_id", ordered_vector(["a", "b"]).alias("v"))
    assert "map_from_arrays" not in vectors._jdf.queryExecution().executedPlan().toString()
    assert {r["request_id"]: r["v"] for r in vectors.collect()} == {1: [1.0, 2.0], 2: [1.0, 2.0], 3: [None, 2.0]}


def test_decode_body_rules():
    assert decode_body('{"engine_id": 1, "features": {"x": Infinity}}')[0]
    assert not decode_body('{"engine_id": true, "features": {}}')[0]
    assert not decode_body("[1, 2]")[0]


def test_request_checks(spark):
    req = spark.createDataFrame(BODIES, "request_id bigint, body string")
    parsed = parse_requests(req)
    status = {r["request_id"]: r["status"] for r in parsed.collect()}
    assert [k for k, v in sorted(status.items()) if v == "malformed"] == [6, 7, 8, 10]
    ok = parsed.where(F.col("status") == "ok")
    vec = {r["request_id"]: r["v"] for r in ok.select("request_id", ordered_vector(["b", "a"]).alias("v")).collect()}
    assert vec[1] == [2.0, 1.0] and vec[2] == [2.0, 1.5] and vec[3] == [2.0, 3.0] and vec[4] == [2.0, 1.0]
    strict = {r["request_id"]: (r["verdict"], r["missing"], r["extra"]) for r in strict_check(ok, ["b", "a"]).collect()}
    assert strict[1] == ("ok", [], []) and strict[4] == ("extra", [], ["z"]) and strict[5][:2] == ("missing", ["a", "b"])
    missing = {r["request_id"]: r for r in missing_check(ok, ["b", "a"]).collect()}
    assert missing[5]["missing"] == ["b", "a"] and missing[5]["detail"] == "Missing features: ['b', 'a']"
    assert missing[4]["accepted"] and missing[4]["detail"] is None


def test_missing_detail_truncates_after_ten(spark):
    names = [f"f{i:02d}" for i in range(11)]
    req = spark.createDataFrame([(1, '{"engine_id": 1, "features": {"f00": 1}}'), (2, '{"engine_id": 1, "features": {"x": 1}}')], "request_id bigint, body string")
    ok = parse_requests(req)
    rows = {r["request_id"]: r for r in missing_check(ok, names).collect()}
    assert not rows[1]["truncated"] and rows[1]["detail"].endswith("]")
    assert rows[2]["truncated"] and rows[2]["detail"].endswith("]...") and len(rows[2]["missing"]) == 10


def test_request_scoring_statuses(spark):
    model = LinearModel("m", ("b", "a"), (0.0, 0.0), (1.0, 2.0), (1.0, -1.0), 0.5, 0.5, 30, 30)
    req = spark.createDataFrame(BODIES, "request_id bigint, body string")
    out = {r["request_id"]: r for r in score_parsed(parse_requests(req), model).collect()}
    assert out[9]["status"] == "non_finite" and out[5]["status"] == "missing_features"
    assert out[6]["status"] == "malformed" and out[6]["engine_id"] is None
    import math

    z = 0.5 + 1.0 * 2.0 - 1.0 * (1.0 / 2.0)
    assert abs(out[1]["failure_risk"] - 1 / (1 + math.exp(-z))) < 1e-12 and out[1]["will_fail_within_horizon"]
    assert out[1]["horizon_cycles"] == 30 and out[5]["horizon_cycles"] is None
