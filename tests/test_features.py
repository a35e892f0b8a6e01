"""Labels, trailing-window features and latest-window features on small
hand-checked series."""

from __future__ import annotations

import glob
import math

import pytest
from pyspark.sql import functions as F

from wearline.config import DEFAULT
from wearline.operators import rolling
from wearline.operators.labels import attach_last_cycle, engine_last_cycle, label_readings
from wearline.operators.latest import last_n_cycles, latest_window_features
from wearline.operators.rolling import rolling_features
from wearline.plans import incremental, preparation

from .helpers import approx, readings

SMALL = DEFAULT.with_(horizon=2, window=3, min_periods=2, sensors=("s_1",))

SERIES = [
    (1, 1, 1.0), (1, 2, 2.0), (1, 3, 4.0), (1, 4, 8.0), (1, 5, 16.0),
    (2, 1, 10.0), (2, 2, None), (2, 5, 30.0), (2, 9, 50.0),
    (3, 1, 7.0),
]

# (engine, cycle) -> (rul, label, mean, std, min, max) for the rows kept.
EXPECTED = {
    (1, 2): (3, 0, 1.5, 0.707107, 1, 2),
    (1, 3): (2, 1, 2.333333, 1.527525, 1, 4),
    (1, 4): (1, 1, 4.666667, 3.055050, 2, 8),
    (1, 5): (0, 1, 9.333333, 6.110101, 4, 16),
    (2, 5): (4, 0, 20.0, 14.142136, 10, 30),
    (2, 9): (0, 1, 40.0, 14.142136, 30, 50),
}


def _rows(df):
    return {
        (r["engine_id"], r["cycle"]): (
            r["rul"], r["will_fail_within_horizon"], r["s_1_mean_w3"], r["s_1_std_w3"], r["s_1_min_w3"], r["s_1_max_w3"],
        )
        for r in df.collect()
    }


def _check(got):
    assert set(got) == set(EXPECTED)
    for key, want in EXPECTED.items():
        assert got[key][:2] == want[:2]
        assert all(approx(g, w, 1e-6) for g, w in zip(got[key][2:], want[2:])), (key, got[key], want)


@pytest.mark.parametrize("block_cycles", [1 << 16, 2, 1])
def test_rolling_matches_hand_values_for_any_block_size(spark, block_cycles):
    got = _rows(rolling_features(readings(spark, SERIES), SMALL.with_(block_cycles=block_cycles)))
    _check(got)


@pytest.mark.parametrize("bad", [float("nan"), float("inf"), float("-inf")])
def test_non_finite_readings_count_as_missing(spark, bad):
    series = [(e, c, bad if v is None else v) for e, c, v in SERIES]
    _check(_rows(rolling_features(readings(spark, series), SMALL)))


def test_constant_sensor_mean_is_exact(spark):
    series = [(1, c, 14.62) for c in range(1, 101)]
    rows = rolling_features(readings(spark, series), DEFAULT.with_(sensors=("s_1",))).collect()
    assert len(rows) == 91
    assert all(r["s_1_mean_w30"] == 14.62 and r["s_1_std_w30"] == 0.0 for r in rows)


def test_complete_engine_yields_n_minus_nine_rows_and_31_positive(spark):
    series = [(7, c, float(c % 5)) for c in range(1, 61)]
    rows = rolling_features(readings(spark, series), DEFAULT.with_(sensors=("s_1",))).collect()
    assert len(rows) == 51
    labelled = label_readings(readings(spark, series)).collect()
    assert sum(r["will_fail_within_horizon"] for r in labelled) == 31


def test_labels_keep_null_keys_and_count_gaps(spark):
    series = SERIES + [(None, 4, 1.0), (3, None, 2.0)]
    rows = label_readings(readings(spark, series), SMALL).collect()
    assert len(rows) == len(series)
    by_key = {(r["engine_id"], r["cycle"]): (r["rul"], r["will_fail_within_horizon"]) for r in rows}
    assert by_key[(2, 1)] == (8, 0)
    assert by_key[(None, 4)] == (None, 0)
    assert by_key[(3, None)] == (None, 0)
    attached = {(r["engine_id"], r["cycle"]): r["last_cycle"] for r in attach_last_cycle(readings(spark, series), SMALL).collect()}
    assert attached[(3, None)] == 1 and attached[(None, 4)] is None
    last = {r["engine_id"]: r["last_cycle"] for r in engine_last_cycle(readings(spark, series)).collect()}
    assert last == {1: 5, 2: 9, 3: 1}


def test_latest_window_rules(spark):
    series = SERIES + [(4, 1, 7.0), (4, 2, None)]
    latest = {r["engine_id"]: r for r in latest_window_features(readings(spark, series), SMALL).collect()}
    assert approx(latest[1]["s_1_mean_w3"], 9.333333) and approx(latest[1]["s_1_std_w3"], 6.110101)
    assert approx(latest[2]["s_1_mean_w3"], 40.0)
    e3 = latest[3]
    assert (e3["s_1_mean_w3"], e3["s_1_std_w3"], e3["s_1_min_w3"], e3["s_1_max_w3"]) == (7.0, 0.0, 7.0, 7.0)
    assert latest[4]["s_1_std_w3"] is None and latest[4]["s_1_mean_w3"] == 7.0


def test_latest_window_keeps_infinity_as_number(spark):
    series = [(1, 1, 1.0), (1, 2, float("inf")), (1, 3, float("nan"))]
    row = latest_window_features(readings(spark, series), SMALL).collect()[0]
    assert row["s_1_max_w3"] == float("inf") and row["s_1_min_w3"] == 1.0
    assert math.isnan(row["s_1_std_w3"])


@pytest.mark.parametrize("block_cycles", [1 << 16, 3])
def test_last_n_cycles_positions(spark, block_cycles):
    series = [(1, c, float(c)) for c in range(1, 12)] + [(2, 1, 1.0)]
    rows = last_n_cycles(readings(spark, series), 4, DEFAULT.with_(block_cycles=block_cycles)).collect()
    got = sorted((r["engine_id"], r["position"], r["cycle"]) for r in rows)
    assert got == [(1, 1, 11), (1, 2, 10), (1, 3, 9), (1, 4, 8), (2, 1, 1)]


def test_latest_equals_last_rolling_row_on_complete_data(spark):
    series = [(e, c, float((c * 7 + e) % 11)) for e in (1, 2) for c in range(1, 45)]
    cfg = DEFAULT.with_(sensors=("s_1",))
    feats = rolling_features(readings(spark, series), cfg).collect()
    last = {}
    for r in feats:
        if r["engine_id"] not in last or r["cycle"] > last[r["engine_id"]]["cycle"]:
            last[r["engine_id"]] = r
    latest = {r["engine_id"]: r for r in latest_window_features(readings(spark, series), cfg).collect()}
    for e, r in last.items():
        for stat in ("mean", "std", "min", "max"):
            assert approx(latest[e][f"s_1_{stat}_w30"], r[f"s_1_{stat}_w30"], 1e-9)


def test_stored_features_are_made_once_and_in_order(spark, scratch, monkeypatch):
    """A feature table is neither computed again to count it nor sorted again."""
    cfg = DEFAULT.with_(window=4, min_periods=2, sensors=("s_1",), block_cycles=7)
    readings(spark, [(e, c, float(c)) for e in range(9) for c in range(20, 0, -1)]).write.parquet(f"{scratch}/readings.parquet")
    runs = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            runs.add(len(batch))
            yield batch

    def counted(*args, **options):
        made = rolling_features(*args, **options)
        return made.mapInArrow(count, made.schema)

    monkeypatch.setattr(incremental, "rolling_features", counted)
    assert incremental.upsert_feature_table(spark, scratch, cfg=cfg).count() == runs.value == 9 * 19

    made = rolling_features(spark.read.parquet(f"{scratch}/readings.parquet"), cfg)
    monkeypatch.setattr(type(made), "sortWithinPartitions", None)
    table_at, _ = preparation.write_feature_table(spark, made, scratch, cfg)
    for file in glob.glob(f"{table_at}/*.parquet"):
        rows = [tuple(r) for r in spark.read.parquet(file).select("engine_id", "cycle").collect()]
        assert rows == sorted(rows)


def test_feature_tasks_stay_small_with_many_shuffle_partitions(spark, monkeypatch):
    monkeypatch.setattr(rolling, "ROWS_PER_TASK", 20)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        rows = readings(spark, [(e, c, float(c)) for e in range(40) for c in range(1, 16)])
        features = rolling.rolling_features(rows, DEFAULT).select(F.spark_partition_id().alias("task"))
        sizes = [r["count"] for r in features.groupBy("task").count().collect()]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sum(sizes) == 40 * 6 and max(sizes) <= 60
