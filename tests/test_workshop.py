"""Workshop jobs against their reference SQL and a case worked by hand."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime
from math import isfinite
from statistics import median

import duckdb
import pytest

from wearline.plans import workshop
from wearline.sources.joins import join_small

from .helpers import readings

REMOVALS = "engine_id bigint, removed_at timestamp, removal_cycle bigint, failed boolean, cause string"


def _plain(row) -> tuple:
    out = []
    for v in row:
        v = round(v, 6) if isinstance(v, float) else v
        out.append(v.replace(tzinfo=None) if isinstance(v, datetime) else v)
    return tuple(out)


@pytest.mark.parametrize(("job", "sql"), [
    (workshop.fleet_survival_curve, workshop.FLEET_SURVIVAL_SQL),
    (workshop.label_truth_check, workshop.LABEL_TRUTH_SQL),
    (workshop.sensor_spikes, workshop.SENSOR_SPIKES_SQL),
])
def test_jobs_equal_reference_sql(spark, data_root, job, sql):
    tables = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    con.execute("SET timezone = 'UTC'")
    for name in ("readings", "engine_removals"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{tables}/{name}.parquet'")
    expected = Counter(map(_plain, con.execute(sql).fetchall()))
    assert expected and Counter(map(_plain, job(spark, tables).collect())) == expected


def test_medians_only_where_a_spike_is_possible(spark, monkeypatch):
    """Made-up series of s_1. Those of engines 1, 5 and 6 stay within half of their smallest size."""
    series = {
        1: [10.0, 11.0, 10.0, 12.0], 2: [10.0, 10.0, 100.0, 100.0, 10.0], 3: [-10.0, -11.0, -90.0], 4: [0.0, 0.0, 0.0, 5.0],
        5: [None, float("nan"), float("inf")], 6: [1.0, 1.5, 1.5], 7: [-1.0, 3.0, 2.0, None], None: [1.0, 100.0],
    }
    joined = {}
    monkeypatch.setattr(workshop, "join_small", lambda big, small, *a, **k: joined.update({len(joined): small}) or join_small(big, small, *a, **k))
    rows = readings(spark, [(engine, c, v) for engine, values in series.items() for c, v in enumerate(values)])
    found = [(r["engine_id"], *s) for r in workshop.spikes_of(rows).collect() for s in r["spikes"]]
    expected = []
    for engine, values in series.items():
        known = [v for v in values if engine and v is not None and isfinite(v)]
        middle = median(known) if known else 0
        expected += [(engine, "s_1", v, middle) for v in known if middle and abs(v - middle) > 0.5 * abs(middle)]
    assert Counter(found) == Counter(expected) and len(found) == 4
    medians = joined[len(joined) - 1]
    assert {r["engine_id"] for r in medians.collect()} == {2, 3, 4, 7}


def test_alarms_by_cause(spark, scratch):
    """Made-up engines under a model that raises an alarm where s_1 averages over 5."""
    at = datetime(2026, 1, 1)
    rows = [(1, c, 10.0 if c > 40 else 0.0) for c in range(1, 61)]  # alarms to the end: warned
    rows += [(2, c, 0.0) for c in range(1, 61)]  # never an alarm: missed
    rows += [(3, c, 10.0) for c in range(1, 21)]  # last seen 80 cycles before its failure: unseen
    readings(spark, rows).write.parquet(f"{scratch}/readings.parquet")
    removed = [(1, at, 60, True, "seal"), (2, at, 60, True, "seal"), (3, at, 100, True, None), (4, at, 9, True, None), (5, at, 9, False, None)]
    spark.createDataFrame(removed, REMOVALS).write.parquet(f"{scratch}/engine_removals.parquet")
    spark.createDataFrame(
        [("logreg_v1", 30, 30, 0.5, -5.0, at)],
        "model_version string, horizon_cycles bigint, window_rows bigint, threshold double, intercept double, released_at timestamp",
    ).write.parquet(f"{scratch}/model_versions.parquet")
    spark.createDataFrame(
        [("logreg_v1", 1, "s_1_mean_w30", 0.0, 1.0, 1.0)],
        "model_version string, position bigint, feature string, center double, scale double, weight double",
    ).write.parquet(f"{scratch}/model_weights.parquet")
    found = {r["cause"]: tuple(r)[1:] for r in workshop.alarms_by_failure_cause(spark, scratch).collect()}
    # The mean reaches 5 once 15 of 30 readings are 10, at cycle 55.
    assert found["seal"] == (2, 1, 1, 0, 5.0, 0.0)
    assert found[None] == (2, 0, 0, 2, None, 1.0)
