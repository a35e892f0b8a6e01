"""Complete flows from readings, text and archives to features, models and risk."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pytest

from wearline.config import DEFAULT
from wearline.operators.latest import latest_window_features
from wearline.plans import forecast
from wearline.plans.workshop import spikes_of, without_spikes
from wearline.sources.tables import read_readings, read_removals


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_life_forecast_equals_least_squares(spark, data_root, scratch):
    tables, names = os.path.join(data_root, "sf0.01"), DEFAULT.feature_names()
    found = {r["engine_id"]: r for r in forecast.remaining_life_forecast(spark, tables, out_dir=scratch).collect()}
    readings, removals = without_spikes(spikes_of(read_readings(spark, tables))), read_removals(spark, tables)
    rows = forecast.past_lives(readings, removals).toPandas()
    x, y = rows[names].to_numpy(float), np.log1p(rows["cycles_left"].to_numpy(float))
    spread = np.where(np.ptp(x, axis=0) == 0, 1, x.std(axis=0))
    z = (x - x.mean(axis=0)) / spread
    # The penalty as further rows, and the free intercept taken out by centring.
    beta = np.linalg.lstsq(np.vstack([z, np.eye(len(names))]), np.append(y - y.mean(), np.zeros(len(names))), rcond=None)[0]
    removed = {r["engine_id"] for r in removals.collect()}
    latest = latest_window_features(readings).toPandas().set_index("engine_id")
    latest = latest[~latest.index.isin(removed)]
    assert set(found) == set(latest.index) and found
    for engine, values in latest[names].astype(float).iterrows():
        expected = max(np.expm1(y.mean() + (values.to_numpy() - x.mean(axis=0)) / spread @ beta), 0)
        if np.isfinite(values).all():
            assert found[engine]["status"] == "scored" and found[engine]["cycles_left"] == pytest.approx(expected, rel=1e-3, abs=0.01)
        else:
            assert found[engine]["status"] == "unscorable" and found[engine]["cycles_left"] is None
    (record,) = spark.read.json(f"{scratch}/metrics").collect()
    assert record["mean_absolute_error"] > 0
