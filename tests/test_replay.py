"""Jobs that replay the past, and the search for similar failures, against plain recomputation."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from wearline.config import DEFAULT
from wearline.operators.latest import latest_window_features
from wearline.operators.rolling import rolling_features
from wearline.plans import replay, similar
from wearline.plans.forecast import past_lives
from wearline.plans.workshop import spikes_of, without_spikes
from wearline.sources.tables import read_readings, read_removals

from .helpers import T0, readings


def test_windows_hold_what_had_arrived(spark):
    """Made-up readings that arrive out of order, with many requests between them."""
    random = np.random.default_rng(5)
    rows = [(int(e), int(c), float(i), int(t)) for i, (e, c, t) in enumerate(zip(*random.integers(0, [[3], [40], [200]], (3, 300))))]
    rows += [(None, 1, 0.5, 1), (1, None, 0.5, 1)]
    asked = [(i, int(e), T0 + timedelta(seconds=int(t))) for i, (e, t) in enumerate(zip(*random.integers(0, [[4], [200]], (2, 120))))]
    requests = spark.createDataFrame(asked, "request_id bigint, engine_id bigint, received_at timestamp")
    cfg = replace(DEFAULT, window=7, min_periods=1)
    for block in (3, 1024):
        found: dict[int, list] = {}
        for r in replay.windows_at_requests(readings(spark, rows), requests, cfg, block).collect():
            found.setdefault(r["request_id"], []).append(r["s_1"])
        for request, engine, at in asked:
            seen = [r for r in rows if r[0] == engine and r[1] is not None and T0 + timedelta(seconds=r[3]) <= at]
            last = sorted(seen, key=lambda r: (r[1], r[3], r[2]))[-7:]
            assert sorted(found.get(request, [])) == sorted(r[2] for r in last)


def test_similar_failures_equal_brute_force(spark, data_root):
    tables, names = os.path.join(data_root, "sf0.01"), DEFAULT.feature_names()
    found: dict[int, list] = {}
    for r in similar.similar_past_failures(spark, tables, k=3, at_once=2).orderBy("engine_id", "rank").collect():
        found.setdefault(r["engine_id"], []).append(r)
    clean, removals = without_spikes(spikes_of(read_readings(spark, tables))), read_removals(spark, tables)
    every = rolling_features(clean).select(*names).toPandas().to_numpy()
    scale = np.where(np.ptp(every, axis=0) == 0, 1, every.std(axis=0))
    past = past_lives(clean, removals).toPandas()
    gone = {r["engine_id"]: r for r in removals.collect()}
    now = latest_window_features(clean).toPandas().set_index("engine_id")[names].astype(float)
    now = now[~now.index.isin(gone) & np.isfinite(now).all(axis=1)]
    assert set(found) == set(now.index) and found
    for engine, point in now.iterrows():
        past["distance"] = np.sqrt((((past[names].to_numpy() - point.to_numpy()) / scale) ** 2).sum(axis=1))
        best = past.sort_values(["distance", "cycle"], ascending=[True, False]).drop_duplicates("engine_id").head(3)
        for place, (row, (_, expected)) in enumerate(zip(found[engine], best.iterrows(), strict=True)):
            assert (row["rank"], row["past_engine_id"], row["past_cycle"]) == (place + 1, expected["engine_id"], expected["cycle"])
            assert row["distance"] == pytest.approx(expected["distance"]) and row["cycles_left"] == expected["cycles_left"]
            assert row["cause"] == gone[row["past_engine_id"]]["cause"]


def test_backtest_learns_from_earlier_removals_only(spark, scratch):
    """Made-up engines that wear out as s_1 rises; two were removed in January."""
    rows, removed = [], []
    for engine in range(1, 5):
        month = timedelta(days=0 if engine < 3 else 31)
        for cycle in range(1, 81):
            rows.append((engine, cycle, float(cycle + engine), int((month + timedelta(hours=cycle)).total_seconds())))
        removed.append((engine, T0 + month + timedelta(days=5), 80, True, "seal"))
    readings(spark, rows, {"s_2": lambda i: float(i % 7)}).write.parquet(f"{scratch}/readings.parquet")
    spark.createDataFrame(removed, "engine_id bigint, removed_at timestamp, removal_cycle bigint, failed boolean, cause string").write.parquet(
        f"{scratch}/engine_removals.parquet"
    )
    cfg = replace(DEFAULT, sensors=("s_1", "s_2"))
    first, second = replay.monthly_backtest(spark, scratch, cfg, f"{scratch}/out").orderBy("month").collect()
    assert first["month"] == datetime(2026, 1, 1).date() and tuple(first)[1:] == (0, 0, 2, 142, None, None, None, None)
    # 71 frames of an engine hold ten readings or more.
    assert tuple(second)[1:5] == (2, 142, 2, 142) and second["roc_auc"] > 0.95 and second["recall"] > 0.9
    assert spark.read.parquet(f"{scratch}/out/model/2026-02-01/manifest").count() == 8


def test_features_as_known_equal_those_of_each_month(spark, monkeypatch):
    """Made-up readings; some arrive months after later cycles, some are missing or come twice."""
    random = np.random.default_rng(7)
    rows = []
    for engine in range(1, 5):
        for cycle in range(1, 61):
            late = 40 * int(random.integers(1, 3)) if engine < 4 and random.random() < 0.08 else 0
            rows += [(engine, cycle, float(random.normal()), 86_400 * (cycle + late) + len(rows))] * (1 + (cycle % 17 == 0))
    rows += [(None, 1, 0.5, 1), (1, None, 0.5, 1)]
    cfg, calls = replace(DEFAULT, sensors=("s_1", "s_2"), window=7, min_periods=5), []
    given = readings(spark, rows, {"s_2": lambda i: None if i % 5 == 0 else float(i % 11)}).withColumn("month", F.trunc("received_at", "month"))
    months = sorted(m for (m,) in given.select("month").distinct().collect())
    monkeypatch.setattr(replay, "rolling_features", lambda *a, **k: calls.append(1) or rolling_features(*a, **k))
    found = replay.features_as_known(given, months, cfg).collect()
    assert len(calls) == 2 and len(months) > 3 and any(r["known"] for r in found)
    for month in months:
        right = rolling_features(given.where(F.col("month") <= F.lit(month)), cfg, carry=("month",), with_labels=False)
        expected = sorted(tuple(r[c] for c in ["engine_id", "cycle", "month", *cfg.feature_names()]) for r in right.collect())
        own = [r for r in found if r["month"] <= month and (r["known"] == month if r["known"] else month not in r["revised"])]
        own = sorted(tuple(r[c] for c in ["engine_id", "cycle", "month", *cfg.feature_names()]) for r in own)
        assert [r[:3] for r in own] == [r[:3] for r in expected]
        assert np.allclose([r[3:] for r in own], [r[3:] for r in expected])
