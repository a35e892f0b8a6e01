"""Reruns, unusual requests, and engines with negative or missing cycles. All
rows are made up for the tests."""

from __future__ import annotations

import json
import glob
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from wearline.config import DEFAULT, MEASURE_COLS
from wearline.operators import rolling
from wearline.operators.labels import label_readings
from wearline.operators.latest import latest_window_features
from wearline.operators.rolling import rolling_features
from wearline.plans import incremental, preparation, requests
from wearline.sources import snapshots
from wearline.sources.joins import join_small
from wearline.sources.requests import parse_requests
from wearline.sources.snapshots import SnapshotTable
from wearline.streaming import jobs


def readings(spark, rows):
    schema = "engine_id bigint, cycle bigint, " + ", ".join(f"{c} double" for c in MEASURE_COLS) + ", received_at timestamp"
    return spark.createDataFrame([(e, c, *[1.0] * len(MEASURE_COLS), None) for e, c in rows], schema)


@pytest.mark.parametrize("folder", [True, False])
def test_streams_read_only_their_table(spark, data_root, scratch, folder):
    stored = spark.read.parquet(os.path.join(data_root, "sf0.001", "readings.parquet"))
    expected = stored.distinct().count()
    if folder:
        stored.repartition(2).write.parquet(f"{scratch}/readings.parquet")
    else:
        pq.write_table(stored.toArrow(), f"{scratch}/readings.parquet")
    stored.withColumn("cycle", F.col("cycle") + 1000).write.parquet(f"{scratch}/readings.parquet_old")
    assert expected > 0 and jobs.reading_ingest_stream(spark, scratch).count() == expected


def test_only_a_missing_table_counts_as_empty(spark, scratch):
    assert SnapshotTable(spark, f"{scratch}/none").read() is None
    with pytest.raises(Exception, match="nosuchstore"):
        SnapshotTable(spark, "nosuchstore://host/table").read()


def test_every_body_gives_one_row(spark):
    bodies = [
        '{"engine_id": 9007199254740993, "features": {"a": 1}}',
        '{"engine_id": 1, "features": {"a": 1' + "0" * 400 + "}}",
        '{"engine_id": 1, "features": {"\\ud800": 1}}',
        "[" * 100_000,
        '{"engine_id": 1, "features": {"a": -' + "7" * 5000 + ', "b": 2}}',
        "{",
        None,
    ]
    rows = parse_requests(spark.createDataFrame(list(enumerate(bodies)), "request_id bigint, body string").coalesce(1))
    found = {r["request_id"]: r for r in rows.collect()}
    assert [found[i]["status"] for i in range(7)] == ["ok", "ok", "malformed", "malformed", "ok", "malformed", "malformed"]
    assert found[4]["features"] == {"a": float("-inf"), "b": 2.0}
    assert found[0]["engine_id"] == json.loads(bodies[0])["engine_id"]
    assert found[1]["features"] == {"a": float("inf")}


def test_negative_cycles_are_labelled_once(spark):
    rows = label_readings(readings(spark, [(1, -5), (1, None), (1, 3)])).collect()
    assert sorted((r["cycle"], r["rul"]) for r in rows if r["cycle"] is not None) == [(-5, 8), (3, 0)]
    assert len(rows) == 3


def test_engine_without_cycles_has_no_statistics(spark):
    rows = {r["engine_id"]: r for r in latest_window_features(readings(spark, [(1, None), (2, 1)])).collect()}
    assert rows[1]["s_1_mean_w30"] is None and rows[2]["s_1_mean_w30"] == 1.0


def test_engine_lookup_reports_unknown_ids(spark, data_root, scratch):
    tables = os.path.join(data_root, "sf0.001")
    known = preparation.engine_lookup(spark, tables).first()["engine_id"]
    rows = preparation.engine_lookup(spark, tables, [known, known, None, -7], scratch)
    every = spark.read.parquet(f"{tables}/readings.parquet").where(f"engine_id = {known}")
    assert rows.exceptAll(every).count() == every.exceptAll(rows).count() == 0
    assert [r[0] for r in spark.read.parquet(f"{scratch}/unknown_ids").collect()] == [-7]


def test_stopped_merge_leaves_table_and_merge_writes_touched_engines_only(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/labels")
    table.replace(label_readings(readings(spark, [(1, 1), (1, 2), (2, 1), (None, 4)])))
    before = sorted(map(str, table.read().collect()))
    late = readings(spark, [(1, 5), (3, 1), (None, 6)])

    @F.udf("bigint")
    def fail(value):
        raise RuntimeError("stopped")

    with pytest.raises(Exception, match="stopped"):
        table.update(table.read().withColumn("rul", fail("rul")), late.select("engine_id"))
    assert sorted(map(str, table.read().collect())) == before

    incremental.merge_labels(table, late, DEFAULT)
    found = sorted((r["engine_id"] or 0, r["cycle"], r["rul"]) for r in table.read().collect())
    assert found == [(0, 4, None), (0, 6, None), (1, 1, 4), (1, 2, 3), (1, 5, 0), (2, 1, 0), (3, 1, 0)]
    written = spark.read.parquet(f"{scratch}/labels/rows").where("_version = 2")
    assert {r[0] for r in written.select("engine_id").collect()} == {1, 3, None}


def test_merged_commits_keep_rows_and_tag(spark, scratch, monkeypatch):
    monkeypatch.setattr(snapshots, "TIER_COMMITS", 2)
    monkeypatch.setattr(snapshots, "KEEP_SECONDS", 0)
    table = SnapshotTable(spark, f"{scratch}/rows")
    table.replace(spark.createDataFrame([(i, 0) for i in range(100, 200)], "engine_id bigint, value bigint"))
    expected = {(i, 0) for i in range(100, 200)}
    for batch in range(5):
        rows = [(1, batch), (100 + batch, 1), (batch + 10, 0)]
        fresh = spark.createDataFrame(rows, "engine_id bigint, value bigint")
        table.update(fresh, fresh.select("engine_id"), tag=batch)
        expected = {r for r in expected if r[0] not in (1, 100 + batch)} | set(rows)
        assert sorted(map(tuple, table.read().collect())) == sorted(expected) and table.tag() == batch
    folders = os.listdir(f"{scratch}/rows/rows")
    assert len(folders) == len(os.listdir(f"{scratch}/rows/keys")) < 6


def test_many_small_commits_write_little(spark, scratch, monkeypatch):
    """What is written follows the rows that arrive, not the table's size."""
    monkeypatch.setattr(snapshots, "TIER_COMMITS", 3)
    table = SnapshotTable(spark, f"{scratch}/rows")
    size, batches = 20_000, 9
    table.replace(spark.range(size).select(F.col("id").alias("engine_id"), F.lit(0).cast("bigint").alias("value")).coalesce(1))
    for batch in range(batches):
        fresh = spark.createDataFrame([(batch * 7 + i, batch) for i in range(10)], "engine_id bigint, value bigint").coalesce(1)
        table.update(fresh, fresh.select("engine_id"), tag=batch)
    log = spark.read.schema(snapshots.COMMIT).json(f"{scratch}/rows/commits").collect()
    assert sum(c["size"] for c in log) < size + 20 * batches * 5
    assert len(table._commits()) < 6 and table.read().count() == size


def test_late_readings_revise_only_frames_that_hold_them(spark, scratch, monkeypatch):
    cfg = DEFAULT.with_(window=4, min_periods=2, sensors=("s_1",), block_cycles=7)
    history, features = SnapshotTable(spark, f"{scratch}/history"), SnapshotTable(spark, f"{scratch}/features", ("engine_id", "cycle"))
    batches = [[(1, c) for c in range(0, 60, 2)] + [(2, 5), (2, 6)], [(1, 21), (2, 1)], [(1, 60), (3, 1), (3, 2), (1, 20)]]
    for i, batch in enumerate(batches):
        jobs.merge_rolling(history, features, readings(spark, batch), i, cfg)
    everything = rolling_features(readings(spark, sum(batches, [])), cfg, with_labels=False)
    found = features.read().drop("received_at")
    assert sorted(map(str, found.collect())) == sorted(map(str, everything.collect()))
    sizes = [c["size"] for c in features._commits()]
    assert sizes[1] <= 2 * (4 + 3)  # rows and keys: the late reading of each engine and the three after it


def test_features_are_stored_by_the_tasks_that_made_them(spark, scratch, monkeypatch):
    """They are neither counted nor exchanged first, and a large table gets more
    tasks, each of which writes to few buckets."""
    cfg = DEFAULT.with_(window=4, min_periods=2, sensors=("s_1",), block_cycles=7)
    rows = readings(spark, [(e, c) for e in range(40) for c in range(20)] + [(None, 1)]).localCheckpoint()
    expected = sorted(map(str, rolling_features(rows, cfg).collect()))
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 40)
    monkeypatch.setattr(snapshots, "ROWS_PER_BUCKET", 80)
    made = rolling_features(rows, cfg)
    assert made.rdd.getNumPartitions() > 15
    runs = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            runs.add(len(batch))
            yield batch

    table = SnapshotTable(spark, f"{scratch}/features")
    table.replace(made.mapInArrow(count, made.schema), at_most=801)
    assert sorted(map(str, table.read().collect())) == expected and runs.value == len(expected)
    assert len(glob.glob(f"{scratch}/features/rows/*/*/*.parquet")) <= 20 + 11


def test_saved_manifest_decides(spark, scratch):
    """Columns and payloads are compared with the saved names, not with the
    configuration they were made from."""
    tables = f"{scratch}/tables"
    readings(spark, [(1, c) for c in range(12)] + [(2, None)]).write.parquet(f"{tables}/readings.parquet")
    names = [r["feature"] for r in preparation.feature_manifest(spark, tables).orderBy("position").collect()]
    assert names == DEFAULT.feature_names()

    preparation.write_manifest(spark, names[::-1], f"{scratch}/reversed")
    row = preparation.feature_matrix(spark, tables, manifest_at=f"{scratch}/reversed").first()
    assert row["features"][:4] == [1.0, 1.0, 0.0, 1.0]
    assert requests.export_engine_payloads(spark, tables, manifest_at=f"{scratch}/reversed").count() == 2

    preparation.write_manifest(spark, [*names, "oil_mean_w30"], f"{scratch}/other")
    with pytest.raises(ValueError, match="oil_mean_w30"):
        preparation.feature_matrix(spark, tables, manifest_at=f"{scratch}/other")
    assert requests.export_engine_payloads(spark, tables, out_dir=f"{scratch}/out", manifest_at=f"{scratch}/other").count() == 0
    rejected = spark.read.parquet(f"{scratch}/out/rejected").collect()
    assert [r["missing"] for r in rejected] == [["oil_mean_w30"]] * 2


def test_salted_join_equals_broadcast_join(spark):
    big = readings(spark, [(1, c) for c in range(50)] + [(2, 1), (None, 3), (4, None)])
    small = spark.createDataFrame([(1, "a"), (2, "b"), (9, "c")], "engine_id bigint, side string")
    for how in ("inner", "left", "left_semi", "left_anti"):
        for column in (None, "cycle"):
            salted = join_small(big, small, ["engine_id"], how, column, max_rows=0)
            assert sorted(map(str, salted.collect())) == sorted(map(str, join_small(big, small, ["engine_id"], how).collect()))
