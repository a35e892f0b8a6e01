"""Jobs over the stored tables, compared with reference SQL in DuckDB, and
restart and merge behaviour of the streaming and incremental jobs."""

from __future__ import annotations

import math
import os
import shutil
from collections import Counter
from datetime import timedelta, timezone

import duckdb
import pytest
from pyspark.sql import functions as F

from wearline.operators import labels as L
from wearline.plans import incremental, preparation
from wearline.streaming import jobs as streams

from .helpers import T0, readings


def _key(v):
    """A sort key: floats coarsely rounded, timestamps without zone."""
    if isinstance(v, float):
        return (1, "nan") if math.isnan(v) else (0, round(v, 3))
    if isinstance(v, (list, tuple)):
        return tuple(_key(x) for x in v)
    if v is None:
        return (2, "")
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return (0, v.replace(tzinfo=None))
    return (0, v)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if hasattr(a, "tzinfo") and hasattr(b, "tzinfo"):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def _same(rows, ref):
    """Equal as multisets, floats compared to 1e-9."""
    if len(rows) != len(ref):
        return False
    a = sorted((tuple(r) for r in rows), key=_key)
    b = sorted((tuple(r) for r in ref), key=_key)
    return all(_close(x, y) for x, y in zip(a, b))


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def duck(small):
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    con.sql(f"CREATE VIEW readings AS SELECT * FROM '{small}/readings.parquet'")
    return con


@pytest.mark.parametrize(
    "job,sql",
    [
        (preparation.label_readings, L.LABEL_READINGS_SQL),
        (preparation.engine_last_cycle, L.ENGINE_LAST_CYCLE_SQL),
        (preparation.label_preview, L.LABEL_PREVIEW_SQL),
        (preparation.latest_window_features, preparation.LATEST_WINDOW_FEATURES_SQL),
        (preparation.build_feature_table, preparation.BUILD_FEATURE_TABLE_SQL),
    ],
)
def test_job_matches_reference_sql(spark, small, duck, job, sql):
    assert _same(job(spark, small).collect(), duck.sql(sql).fetchall())


def test_upsert_aggregates_readings_once_for_each_step(spark, scratch, monkeypatch):
    """Made-up engines: 1 gets new rows, 2 does not, and odd rows have no engine or cycle."""
    indexes, build = [], incremental.rolling_features
    monkeypatch.setattr(incremental, "rolling_features", lambda *a, **k: indexes.append(k["index"]) or build(*a, **k))
    rows = [(e, c, float(c), c) for e in (1, 2) for c in range(20)] + [(1, 20, 5.0, 100), (1, 20, 5.0, 100), (None, 1, 1.0, 100), (3, None, 1.0, 1)]
    readings(spark, rows).write.parquet(f"{scratch}/readings.parquet")
    found = incremental.upsert_feature_table(spark, scratch, (T0 + timedelta(seconds=50)).replace(tzinfo=timezone.utc)).collect()
    assert Counter((r["engine_id"], r["cycle"], r["rul"]) for r in found) == Counter(
        [(1, c, 20 - c) for c in (*range(9, 21), 20)] + [(2, c, 19 - c) for c in range(9, 20)]
    )
    assert [index.rows for index in indexes] == [40, 22]
    for index in indexes:
        assert "Aggregate" not in index.table._jdf.queryExecution().executedPlan().toString()


def test_relabel_and_upsert_equal_full_recompute(spark, small, duck):
    relabelled = incremental.relabel_on_new_cycles(spark, small).collect()
    assert _same(relabelled, duck.sql(L.LABEL_READINGS_SQL).fetchall())
    upserted = incremental.upsert_feature_table(spark, small).collect()
    assert _same(upserted, duck.sql(preparation.BUILD_FEATURE_TABLE_SQL).fetchall())


def _split_copy(spark, small, scratch, name, parts):
    """Copy a table into ``parts`` files, in stored order, to arrive as a stream."""
    folder = os.path.join(scratch, "tables")
    df = spark.read.parquet(f"{small}/{name}.parquet").withColumn("_i", F.monotonically_increasing_id())
    rows = df.orderBy("_i").drop("_i").collect()
    target = os.path.join(folder, f"{name}.parquet")
    step = math.ceil(len(rows) / parts)
    for k in range(parts):
        chunk = rows[k * step : (k + 1) * step]
        if chunk:
            spark.createDataFrame(chunk, df.drop("_i").schema).coalesce(1).write.mode("append").parquet(target)
    for extra in ("model_versions", "model_weights"):
        shutil.copy(f"{small}/{extra}.parquet", f"{folder}/{extra}.parquet")
    return folder


def test_latest_window_stream_survives_restart_and_equals_batch(spark, small, duck, scratch):
    tables = _split_copy(spark, small, scratch, "readings", 4)
    out = os.path.join(scratch, "out")
    first = streams.latest_window_stream(spark, tables, out_dir=out, max_files=1).collect()
    again = streams.latest_window_stream(spark, tables, out_dir=out, max_files=1).collect()
    assert _same(first, again)
    assert _same(first, duck.sql(preparation.LATEST_WINDOW_FEATURES_SQL).fetchall())


def test_rolling_stream_revises_late_rows(spark, small, duck, scratch):
    tables = _split_copy(spark, small, scratch, "readings", 3)
    got = streams.rolling_feature_stream(spark, tables, max_files=1).select("engine_id", "cycle", "features").collect()
    ref = duck.sql(
        f"SELECT engine_id, cycle, features FROM ({preparation.BUILD_FEATURE_TABLE_SQL})"
    ).fetchall()
    assert _same(got, ref)


def test_ingest_stream_drops_repeats_across_batches(spark, small, scratch):
    tables = _split_copy(spark, small, scratch, "readings", 3)
    out = os.path.join(scratch, "ingest")
    got = streams.reading_ingest_stream(spark, tables, out_dir=out, max_files=1)
    expected = spark.read.parquet(f"{small}/readings.parquet").dropDuplicates()
    assert got.count() == expected.count() == got.dropDuplicates().count()
    assert streams.reading_ingest_stream(spark, tables, out_dir=out, max_files=1).count() == got.count()


def test_request_stream_equals_batch(spark, small, scratch):
    from wearline.plans import requests as R

    tables = _split_copy(spark, small, scratch, "predict_requests", 3)
    streamed = streams.score_request_stream(spark, tables, max_files=1).collect()
    batch = R.score_requests(spark, small).collect()
    assert _same(streamed, batch)
