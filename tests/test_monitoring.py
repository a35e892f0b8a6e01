"""Running totals, feature windows of any length and the jobs that watch
deployed models, against hand values, brute force or laws they must keep."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest

from wearline.config import DEFAULT
from wearline.operators.latest import latest_window_features
from wearline.operators.quality import sensor_drift
from wearline.plans import deployed, preparation

from .helpers import approx, readings


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_windows_of_any_length(spark, small):
    built = preparation.rolling_features_any_window(spark, small, (1, 30, 30)).drop("window")
    single = preparation.build_feature_table(spark, small)
    assert built.count() == single.count() and built.exceptAll(single).isEmpty()


def test_window_needs_a_third_of_its_values(spark):
    rows = readings(spark, [(1, c, float(c)) for c in range(1, 21)])
    cfg = DEFAULT.with_(window=10, min_periods=4)
    assert preparation.feature_columns(rows, cfg).count() == 20 - 4 + 1


def test_tied_readings_are_ordered_by_their_values(spark):
    rows = [(1, c, float(c), 0) for c in range(1, 12)] + [(1, 12, v, 0) for v in (5.0, None, math.nan)]
    for order in (rows, rows[::-1]):
        tied = preparation.feature_columns(readings(spark, order), DEFAULT).where("cycle = 12").collect()
        # Missing first, then 5.0, then NaN, which is missing too.
        assert sorted(r["s_1_mean_w30"] for r in tied) == pytest.approx([71 / 12, 71 / 12, 6.0])


def test_sensor_drift_by_tenth_of_life(spark):
    rows = readings(spark, [(1, c, float(c)) for c in (1, 2, 3, 25)] + [(1, 4, math.inf), (1, None, 9.0), (None, 1, 9.0), (1, 0, 9.0)])
    drift = {(r["sensor"], r["decile"]): r for r in sensor_drift(rows).collect()}
    assert len(drift) == 210
    first, second, third, last = (drift["s_1", d] for d in (1, 2, 3, 10))
    assert (first["rows"], first["mean"]) == (2, 1.5) and approx(first["stddev"], math.sqrt(0.5))
    assert (second["rows"], second["mean"], second["stddev"]) == (1, 3.0, None)
    assert (third["rows"], third["mean"], third["stddev"]) == (0, None, None)
    assert (last["rows"], last["mean"]) == (1, 25.0) and drift["s_2", 1]["stddev"] == 0.0
