"""Jobs over scoring requests and engine payloads.

Requests are scored as a table: every delivery gets exactly one row, either
a response or a rejection with its reason, so a batch of deliveries can be
audited and replayed. Payloads are the requests an engine's latest window
produces; the round trip exports them as JSON bodies and scores them through
the same request path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_MODEL_VERSION, FleetConfig
from ..operators.deployed import load_deployed
from ..operators.latest import latest_window_features
from ..operators.requests import missing_check, ordered_vector, score_parsed, strict_check
from ..session import checkpoint_cut, job_dir
from ..sources import requests as R
from ..sources.joins import join_small
from ..sources.tables import read_model_weights, read_readings, read_requests
from .preparation import read_manifest


def _manifest(spark: SparkSession, tables: str, model_version: str) -> list[str]:
    rows = (
        read_model_weights(spark, tables)
        .where(F.col("model_version") == model_version)
        .dropDuplicates(["model_version", "position"])
        .orderBy("position")
        .select("feature")
        .collect()
    )
    return [r["feature"] for r in rows]


def _parsed_ok(spark: SparkSession, tables: str) -> DataFrame:
    return R.parse_requests(read_requests(spark, tables)).where(F.col("status") == "ok")


def parse_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Every delivered request parsed, or flagged malformed."""
    return R.parse_requests(read_requests(spark, tables))


def strict_feature_check(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Missing and unexpected feature names of each well-formed request."""
    return strict_check(_parsed_ok(spark, tables), _manifest(spark, tables, model_version))


def missing_feature_check(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, out_dir: str | None = None
) -> DataFrame:
    """Requests accepted or rejected by missing features; both tables written."""
    manifest = _manifest(spark, tables, model_version)
    if not manifest:
        raise ValueError(f"model version {model_version!r} has no feature manifest")
    checked = checkpoint_cut(missing_check(_parsed_ok(spark, tables), manifest))
    folder = job_dir(spark, "missing_feature_check", out_dir)
    checked.where(F.col("accepted")).write.mode("overwrite").parquet(f"{folder}/accepted")
    checked.where(~F.col("accepted")).write.mode("overwrite").parquet(f"{folder}/rejected")
    return spark.read.parquet(f"{folder}/accepted").unionByName(spark.read.parquet(f"{folder}/rejected"))


def request_vectors(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Accepted requests' values ordered by the manifest."""
    manifest = _manifest(spark, tables, model_version)
    if not manifest:
        raise ValueError(f"model version {model_version!r} has no feature manifest")
    parsed = _parsed_ok(spark, tables)
    accepted = parsed.where(F.size(F.array_except(F.array(*[F.lit(n) for n in manifest]), F.map_keys("features"))) == 0)
    return accepted.select("request_id", "engine_id", ordered_vector(manifest).alias("vector"))


def score_requests(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, out_dir: str | None = None
) -> DataFrame:
    """A response or rejection reason per delivered request; responses and
    rejections are written as separate tables."""
    model = load_deployed(spark, tables, model_version)
    # Materialise once: a filter on the derived status would otherwise be
    # pushed below the scoring projection and recompute it per table.
    scored = checkpoint_cut(score_parsed(R.parse_requests(read_requests(spark, tables)), model))
    folder = job_dir(spark, "score_requests", out_dir)
    scored.where(F.col("status") == "scored").write.mode("overwrite").parquet(f"{folder}/responses")
    scored.where(F.col("status") != "scored").write.mode("overwrite").parquet(f"{folder}/rejections")
    return spark.read.parquet(f"{folder}/responses").unionByName(spark.read.parquet(f"{folder}/rejections"))


def request_rejection_report(spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION) -> DataFrame:
    """Deliveries, distinct requests and engines per scoring outcome."""
    model = load_deployed(spark, tables, model_version)
    scored = score_parsed(R.parse_requests(read_requests(spark, tables)), model)
    return scored.groupBy("status").agg(
        F.count(F.lit(1)).cast("bigint").alias("deliveries"),
        F.count_distinct("request_id").cast("bigint").alias("requests"),
        F.count_distinct("engine_id").cast("bigint").alias("engines"),
    )


def engine_payloads(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """``engine_id`` and ``features`` (name to latest-window statistic)."""
    names = cfg.feature_names()
    latest = latest_window_features(readings, cfg)
    return latest.select(
        "engine_id",
        F.map_from_arrays(F.array(*[F.lit(n) for n in names]), F.array(*[F.col(n) for n in names])).alias("features"),
    )


def payload_body(payloads: DataFrame) -> DataFrame:
    """Each payload as a JSON request body; a missing statistic is written as
    the bare token NaN, as a Python JSON writer would."""
    entry = F.transform(
        F.map_entries("features"),
        lambda e: F.concat(
            F.lit('"'), e["key"], F.lit('": '), F.coalesce(e["value"].cast("string"), F.lit("NaN"))
        ),
    )
    body = F.concat(
        F.lit('{"engine_id": '), F.col("engine_id").cast("string"), F.lit(', "features": {'),
        F.array_join(entry, ", "), F.lit("}}"),
    )
    return payloads.select("engine_id", body.alias("body"))


def export_engine_payloads(
    spark: SparkSession,
    tables: str,
    cfg: FleetConfig = DEFAULT,
    out_dir: str | None = None,
    manifest_at: str | None = None,
) -> DataFrame:
    """Each engine's latest-window request, written as JSON lines.

    Payloads are checked strictly against the manifest saved at ``manifest_at``
    (the configuration's by default). Those that differ are not exported; they
    go to ``rejected`` with the missing and unexpected names.
    """
    folder = job_dir(spark, "export_engine_payloads", out_dir)
    manifest = read_manifest(spark, manifest_at) if manifest_at else cfg.feature_names()
    payloads = checkpoint_cut(engine_payloads(read_readings(spark, tables), cfg))
    checked = strict_check(payloads.withColumn("request_id", F.col("engine_id")), manifest).drop("request_id")
    rejected = checked.where(F.col("verdict") != "ok")
    rejected.write.mode("overwrite").parquet(f"{folder}/rejected")
    accepted = join_small(payloads, rejected.select("engine_id"), ["engine_id"], "left_anti", salt_col="engine_id")
    payload_body(accepted).select("body").write.mode("overwrite").text(f"{folder}/payloads")
    return accepted


def payload_round_trip_scoring(
    spark: SparkSession,
    tables: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    cfg: FleetConfig = DEFAULT,
    out_dir: str | None = None,
) -> DataFrame:
    """Export each engine's payload as a JSON body, then score the written
    bodies through the request path."""
    folder = job_dir(spark, "payload_round_trip_scoring", out_dir)
    model = load_deployed(spark, tables, model_version)
    bodies = payload_body(engine_payloads(read_readings(spark, tables), cfg))
    bodies.select("body").write.mode("overwrite").text(f"{folder}/payloads")
    sent = spark.read.text(f"{folder}/payloads").select(F.lit(None).cast("bigint").alias("request_id"), F.col("value").alias("body"))
    scored = score_parsed(R.parse_requests(sent), model).drop("request_id")
    scored.write.mode("overwrite").parquet(f"{folder}/responses")
    return spark.read.parquet(f"{folder}/responses")
