"""Jobs that apply and evaluate a deployed model version.

Feature rows come from the trailing-window feature table; each engine's
current state comes from its latest window. The model itself is the small
pair of tables ``model_versions`` and ``model_weights``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_MODEL_VERSION, FleetConfig
from ..operators import metrics as M
from ..operators.deployed import LinearModel, columns_of, load_deployed, model_from_tables, score_wide
from ..operators.latest import latest_window_features
from ..operators.rolling import rolling_features
from ..functions.columns import sigmoid
from ..session import checkpoint_cut, job_dir
from ..sources.tables import read_readings

SCORED_COLS = ["engine_id", "cycle", "will_fail_within_horizon"]


def scored_feature_rows(spark: SparkSession, tables: str, model: LinearModel, cfg: FleetConfig = DEFAULT) -> DataFrame:
    feats = rolling_features(read_readings(spark, tables), cfg)
    return score_wide(feats, model, SCORED_COLS)


def score_feature_rows(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Failure risk and verdict of every feature-table row under a deployed model."""
    model = load_deployed(spark, tables, model_version)
    return scored_feature_rows(spark, tables, model, cfg)


def deployed_confusion_matrix(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """tn, fp, fn, tp of a deployed model over all labelled feature rows."""
    return M.confusion_counts(score_feature_rows(spark, tables, model_version))


def deployed_precision_recall_f1(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """Class-1 precision, recall and F1 of a deployed model over feature rows."""
    counts = M.confusion_counts(score_feature_rows(spark, tables, model_version))
    return M.class_one_rates(counts).select("precision", "recall", "f1")


def deployed_roc_auc(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Exact ROC AUC of a deployed model's risk over all feature rows."""
    return M.roc_auc(score_feature_rows(spark, tables, model_version))


def roc_curve(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """One ROC point per distinct risk value of a deployed model."""
    below = M.rows_below(M.score_classes(score_feature_rows(spark, tables, model_version)))
    pos, neg = below.agg(F.sum("pos"), F.sum("neg")).first()
    return M.roc_points(below, pos or 0, neg or 0)


def threshold_sweep(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Precision, recall and F1 at thresholds 0.05, 0.10, ..., 0.95."""
    scored = score_feature_rows(spark, tables, model_version)
    return M.threshold_sweep(scored, [k / 20 for k in range(1, 20)])


def approx_roc_auc(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """ROC AUC estimated from score ranges, with exact class counts."""
    scored = checkpoint_cut(
        score_feature_rows(spark, tables, model_version).select(M.RISK, M.LABEL)
    )
    return M.approx_auc(scored)


def deployed_evaluation_report(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, out_dir: str | None = None
) -> DataFrame:
    """One evaluation record of a deployed model, also written as JSON."""
    model = load_deployed(spark, tables, model_version)
    scored = checkpoint_cut(scored_feature_rows(spark, tables, model))
    auc = M.roc_auc(scored).select("roc_auc")
    rates = M.class_one_rates(M.confusion_counts(scored))
    sizes = scored.agg(
        F.count_distinct("engine_id").alias("engines"), F.count(F.lit(1)).alias("rows")
    )
    record = auc.crossJoin(rates).crossJoin(sizes).select(
        "roc_auc",
        "f1",
        "recall",
        "precision",
        "confusion_matrix",
        "engines",
        "rows",
        F.lit(len(model.manifest)).cast("bigint").alias("num_features"),
        F.lit(model.threshold).cast("double").alias("threshold"),
        F.lit(model.version).alias("model"),
        F.lit(model.window).cast("bigint").alias("window"),
        F.lit(model.horizon).cast("bigint").alias("horizon"),
    )
    path = f"{job_dir(spark, 'deployed_evaluation_report', out_dir)}/metrics"
    record.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(record.schema).json(path)


def alarm_lead_time(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Per engine: first alarm cycle under a deployed model and its lead time."""
    model = load_deployed(spark, tables, model_version)
    feats = rolling_features(read_readings(spark, tables))
    scored = score_wide(feats, model, ["engine_id", "cycle", "rul"])
    alarm = F.col("predicted") == 1
    per_engine = scored.groupBy("engine_id").agg(
        F.min(F.when(alarm, F.col("cycle"))).alias("first_alarm_cycle"),
        F.max(F.col("cycle") + F.col("rul")).alias("last_cycle"),
        F.count_if(alarm).alias("alarm_rows"),
    )
    lead = (F.col("last_cycle") - F.col("first_alarm_cycle")).cast("bigint")
    return per_engine.select(
        "engine_id",
        F.col("first_alarm_cycle").cast("bigint").alias("first_alarm_cycle"),
        lead.alias("lead_cycles"),
        F.col("last_cycle").cast("bigint").alias("last_cycle"),
        F.col("alarm_rows").cast("bigint").alias("alarm_rows"),
        (lead > F.lit(30)).alias("early"),
    )


def score_latest(latest: DataFrame, model: LinearModel, keys: Sequence[str] = ("engine_id",)) -> DataFrame:
    """Score each engine's latest-window statistics; rows with a missing or
    non-finite manifest feature are 'unscorable'."""
    value_of = columns_of(latest.columns)
    staged = latest.select(
        *keys, model.all_finite(value_of).alias("_ok"), model.logit(value_of).alias("_z")
    ).select(*keys, "_ok", F.when(F.col("_ok"), sigmoid(F.col("_z"))).alias("failure_risk"))
    return staged.select(
        *keys,
        F.when(F.col("_ok"), F.lit("scored")).otherwise(F.lit("unscorable")).alias("status"),
        F.lit(model.horizon).cast("bigint").alias("horizon_cycles"),
        "failure_risk",
        model.verdict(F.col("failure_risk")).alias("will_fail_within_horizon"),
        F.lit(model.version).alias("model_version"),
    )


def score_fleet_latest(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Every engine's current failure risk from its latest window."""
    model = load_deployed(spark, tables, model_version)
    return score_latest(latest_window_features(read_readings(spark, tables), cfg), model)


def fleet_risk_ranking(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, k: int = 20
) -> DataFrame:
    """The ``k`` engines most at risk, for maintenance planning."""
    fleet = score_fleet_latest(spark, tables, model_version).where(F.col("status") == "scored")
    order = [F.col("failure_risk").desc(), F.col("engine_id").asc()]
    top = fleet.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "engine_id",
        "failure_risk",
        "will_fail_within_horizon",
    )


def model_feature_ranking(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION
) -> DataFrame:
    """A deployed model's features ranked by absolute weight."""
    from ..sources.tables import read_model_weights

    w = (
        read_model_weights(spark, tables)
        .where(F.col("model_version") == model_version)
        .dropDuplicates(["model_version", "position"])
    )
    order = Window.partitionBy("model_version").orderBy(F.abs("weight").desc(), F.col("position").asc())
    return w.select(
        F.row_number().over(order).cast("bigint").alias("rank"),
        F.col("position").cast("bigint").alias("position"),
        "feature",
        F.col("weight").cast("double").alias("weight"),
        (F.col("weight") / F.col("scale")).alias("weight_per_unit"),
    )


def save_model(spark: SparkSession, model: LinearModel, folder: str) -> None:
    """Write a model artifact: settings as one JSON record, the manifest with
    centers, scales and weights as a table."""
    spark.createDataFrame(
        [(model.version, model.horizon, model.window, model.threshold, model.intercept)],
        "model_version string, horizon_cycles bigint, window_rows bigint, threshold double, intercept double",
    ).coalesce(1).write.mode("overwrite").json(f"{folder}/settings")
    spark.createDataFrame(
        model.to_rows(),
        "model_version string, position bigint, feature string, center double, scale double, weight double",
    ).coalesce(1).write.mode("overwrite").parquet(f"{folder}/manifest")


def load_model(spark: SparkSession, folder: str, version: str) -> LinearModel:
    """Reload a saved artifact; a missing artifact or empty manifest fails."""
    settings = spark.read.schema(
        "model_version string, horizon_cycles bigint, window_rows bigint, threshold double, intercept double"
    ).json(f"{folder}/settings")
    manifest = spark.read.parquet(f"{folder}/manifest")
    return model_from_tables(settings, manifest, version)


def model_roundtrip(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, out_dir: str | None = None
) -> DataFrame:
    """Save a deployed model with its manifest, reload it, and score the
    feature rows from the saved artifact only."""
    folder = f"{job_dir(spark, 'model_roundtrip', out_dir)}/model"
    save_model(spark, load_deployed(spark, tables, model_version), folder)
    reloaded = load_model(spark, folder, model_version)
    return scored_feature_rows(spark, tables, reloaded)
