"""Checks and scoring of parsed requests against a model manifest.

All steps are column expressions over each request row - array set
operations on the feature names, ordered lookups into the feature map, and
the model's linear score - so scoring a table of requests is a narrow
transformation with no shuffle, the same in batch and in a stream.

Order of checks: malformed body, then missing manifest features, then
non-finite manifest values; only the rest are scored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import is_finite, sigmoid
from .deployed import LinearModel

REPORTED = 10


def manifest_array(names: tuple[str, ...] | list[str]) -> Column:
    return F.array(*[F.lit(n) for n in names]).cast("array<string>")


def strict_check(parsed_ok: DataFrame, manifest: list[str]) -> DataFrame:
    """Missing and unexpected names (first 10, sorted) and a verdict."""
    names = F.map_keys("features")
    if manifest:
        m = manifest_array(manifest)
        missing = F.slice(F.array_sort(F.array_except(m, names)), 1, REPORTED)
        extra = F.slice(F.array_sort(F.array_except(names, m)), 1, REPORTED)
    else:
        missing = extra = F.array().cast("array<string>")
    staged = parsed_ok.select("request_id", "engine_id", missing.alias("missing"), extra.alias("extra"))
    verdict = (
        F.when(F.size("missing") > 0, F.lit("missing")).when(F.size("extra") > 0, F.lit("extra")).otherwise(F.lit("ok"))
    )
    return staged.select("request_id", "engine_id", verdict.alias("verdict"), "missing", "extra")


def missing_names(manifest: tuple[str, ...] | list[str]) -> Column:
    """All manifest names absent from the request, in manifest order."""
    return F.array_except(manifest_array(manifest), F.map_keys("features"))


def missing_check(parsed_ok: DataFrame, manifest: tuple[str, ...] | list[str]) -> DataFrame:
    """Accepted or rejected by missing names, with the service's error text."""
    staged = parsed_ok.select("request_id", "engine_id", missing_names(manifest).alias("_all"))
    shown = F.slice("_all", 1, REPORTED)
    truncated = F.size("_all") > REPORTED
    quoted = F.transform(shown, lambda n: F.concat(F.lit("'"), n, F.lit("'")))
    detail = F.concat(
        F.lit("Missing features: ["),
        F.array_join(quoted, ", "),
        F.lit("]"),
        F.when(truncated, F.lit("...")).otherwise(F.lit("")),
    )
    accepted = F.size("_all") == 0
    return staged.select(
        "request_id",
        "engine_id",
        accepted.alias("accepted"),
        shown.alias("missing"),
        truncated.alias("truncated"),
        F.when(~accepted, detail).alias("detail"),
    )


def ordered_vector(manifest: tuple[str, ...] | list[str]) -> Column:
    """The request's values of the manifest names, in manifest order. Most senders
    keep to that order, and need no search for each name."""
    names = manifest_array(manifest)
    found = F.transform(names, lambda n: F.try_element_at(F.col("features"), n))
    return F.when(F.map_keys("features") == names, F.map_values("features")).otherwise(found)


def score_parsed(parsed: DataFrame, model: LinearModel) -> DataFrame:
    """One response or rejection per parsed request row."""
    staged = parsed.select(
        "request_id",
        "status",
        "engine_id",
        F.when(F.col("status") == "ok", missing_names(model.manifest)).alias("_missing"),
        F.when(F.col("status") == "ok", ordered_vector(model.manifest)).alias("_vec"),
    )
    index = {n: i for i, n in enumerate(model.manifest)}

    def value_of(name: str) -> Column:
        return F.col("_vec")[index[name]]

    # Names the vector once: a filter on the status repeats this expression.
    finite = F.coalesce(F.forall("_vec", is_finite), F.lit(False))
    scored = staged.select("*", finite.alias("_finite"), model.logit(value_of).alias("_z"))
    status = (
        F.when(F.col("status") == "malformed", F.lit("malformed"))
        .when(F.size("_missing") > 0, F.lit("missing_features"))
        .when(~F.col("_finite"), F.lit("non_finite"))
        .otherwise(F.lit("scored"))
    )
    with_status = scored.withColumn("status", status)
    is_scored = F.col("status") == "scored"
    is_missing = F.col("status") == "missing_features"
    risk = F.when(is_scored, sigmoid(F.col("_z")))
    out = with_status.select(
        "request_id",
        "status",
        F.when(F.col("status") != "malformed", F.col("engine_id")).cast("bigint").alias("engine_id"),
        F.when(is_scored, F.lit(model.horizon)).cast("bigint").alias("horizon_cycles"),
        risk.alias("failure_risk"),
        F.when(is_scored, F.lit(model.version)).alias("model_version"),
        F.when(is_missing, F.slice("_missing", 1, REPORTED)).alias("missing"),
        F.when(is_missing, F.size("_missing") > REPORTED).alias("missing_truncated"),
    )
    return out.select(
        "request_id",
        "status",
        "engine_id",
        "horizon_cycles",
        "failure_risk",
        model.verdict(F.col("failure_risk")).alias("will_fail_within_horizon"),
        "model_version",
        "missing",
        "missing_truncated",
    )
