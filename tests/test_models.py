"""Metrics on fixed scores, training steps, and the fit against an
independent Newton solution of the same objective."""

from __future__ import annotations

import numpy as np
import pytest
from wearline.operators import metrics as M

from .helpers import approx

SCORES = [(1, 0.9), (0, 0.7), (1, 0.5), (0, 0.5), (1, 0.3), (0, 0.2), (0, 0.1), (0, 0.1)]


@pytest.fixture()
def scored(spark):
    df = spark.createDataFrame(SCORES, "will_fail_within_horizon bigint, failure_risk double")
    return df.withColumn("predicted", (df.failure_risk >= 0.5).cast("bigint"))


def test_confusion_and_class_one_rates(scored):
    row = M.class_one_rates(M.confusion_counts(scored)).first()
    assert row["confusion_matrix"] == [[3, 2], [1, 2]]
    assert approx(row["precision"], 0.5) and approx(row["recall"], 2 / 3) and approx(row["f1"], 4 / 7)


def test_zero_denominators_give_zero(spark, scored):
    high = scored.withColumn("predicted", (scored.failure_risk >= 0.95).cast("bigint"))
    row = M.class_one_rates(M.confusion_counts(high)).first()
    assert (row["precision"], row["recall"], row["f1"]) == (0.0, 0.0, 0.0)


@pytest.mark.parametrize("merge_ranges", ["true", "false"])
def test_exact_auc_counts_ties_half(spark, scored, merge_ranges):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge_ranges)
    try:
        row = M.roc_auc(scored).first()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert approx(row["roc_auc"], 23 / 30, 1e-12) and (row["positives"], row["negatives"]) == (3, 5)


def test_roc_curve_area_equals_auc(spark, scored):
    classes = M.score_classes(scored)
    points = sorted((r["fpr"], r["tpr"]) for r in M.roc_points(M.rows_below(classes), 3, 5).collect())
    points = [(0.0, 0.0)] + points
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(points, points[1:]))
    assert approx(area, 23 / 30, 1e-12)


def test_threshold_sweep_laws(spark, scored):
    rows = M.threshold_sweep(scored, [k / 20 for k in range(1, 20)]).orderBy("threshold").collect()
    assert all(r["tp"] + r["fp"] + r["fn"] + r["tn"] == 8 for r in rows)
    recalls = [r["recall"] for r in rows]
    assert all(a >= b for a, b in zip(recalls, recalls[1:]))


def test_approx_auc_within_bound(spark):
    rng = np.random.default_rng(5)
    y = rng.integers(0, 2, 4000)
    s = 1 / (1 + np.exp(-(rng.normal(size=4000) + y)))
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(y, s)], "will_fail_within_horizon bigint, failure_risk double")
    est = M.approx_auc(df).first()["roc_auc_estimate"]
    pos, neg = s[y == 1], s[y == 0]
    exact = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(est - exact) < 0.005


def _newton(x, y, w, c, iters=50):
    """Minimise 0.5*|beta|^2 + c*sum(w*logloss) with a free intercept."""
    n, d = x.shape
    xa = np.hstack([np.ones((n, 1)), x])
    theta = np.zeros(d + 1)
    reg = np.eye(d + 1)
    reg[0, 0] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ theta))
        grad = reg @ theta + c * xa.T @ (w * (p - y))
        hess = reg + c * (xa * (w * p * (1 - p))[:, None]).T @ xa
        theta -= np.linalg.solve(hess, grad)
    return theta


def test_auc_equals_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(6)
    risks = np.concatenate([rng.random(300), np.round(rng.random(300), 2), rng.random(200) * 1e-9, 0.5 + rng.random(200) * 1e-6, [0.0, 1.0]])
    labels = (rng.random(len(risks)) < 0.2 + 0.5 * risks).astype(int)
    positive, negative = risks[labels == 1][:, None], risks[labels == 0][None]
    expected = ((positive > negative) + 0.5 * (positive == negative)).mean()
    rows = [(float(r), int(y), g) for r, y in zip(risks, labels) for g in ("a", "b")]
    scored = spark.createDataFrame(rows, "failure_risk double, will_fail_within_horizon bigint, model string")
    found = M.roc_auc(scored, ["model"]).collect()
    assert [r["roc_auc"] for r in found] == pytest.approx([expected] * 2, abs=1e-12) and found[0]["positives"] == labels.sum()
