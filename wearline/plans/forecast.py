"""How many cycles running engines have left, learned from recorded failures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, FleetConfig
from ..operators import training as T
from ..operators.deployed import LinearModel, columns_of
from ..operators.labels import engine_last_cycle
from ..operators.latest import latest_window_features
from ..operators.rolling import rolling_features
from ..session import checkpoint_cut, job_dir
from ..sources.joins import join_small
from ..sources.tables import read_readings, read_removals
from .deployed import save_model
from .workshop import spikes_of, without_spikes

MODEL_VERSION = "ridge_life_v1"
TARGET = "log_cycles_left"


def past_lives(readings: DataFrame, removals: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Feature rows of failed engines up to their removal, with ``cycles_left``."""
    failed = removals.where("failed and removal_cycle is not null").select("engine_id", "removal_cycle")
    own = join_small(readings, failed.select("engine_id"), ["engine_id"], "left_semi")
    rows = join_small(rolling_features(own, cfg), failed, ["engine_id"], salt_col="cycle").where("cycle <= removal_cycle")
    return rows.select("engine_id", "cycle", (F.col("removal_cycle") - F.col("cycle")).alias("cycles_left"), *cfg.feature_names())


def cycles_left(model: LinearModel, columns: list[str]) -> Column:
    """The model's forecast; it predicts the logarithm of one more than that."""
    return F.greatest(F.expm1(model.logit(columns_of(columns))), F.lit(0.0))


def held_out_error(rows: DataFrame, cfg: FleetConfig) -> DataFrame:
    """The mean absolute error, in cycles, on failed engines kept out of a fit
    on the others; NULL with fewer than two engines."""
    names = cfg.feature_names()
    if rows.select("engine_id").distinct().limit(2).count() < 2:
        return rows.sparkSession.createDataFrame([(0, None)], "test_engines bigint, mean_absolute_error double")
    sides = checkpoint_cut(T.split_engines(rows, cfg.test_size, cfg.seed))
    split = join_small(rows, sides, ["engine_id"], salt_col="cycle")
    model = T.fit_ridge(split.where("side = 'train'"), names, TARGET, cfg, MODEL_VERSION)
    test = split.where("side = 'test'").select("engine_id", "cycles_left", cycles_left(model, rows.columns).alias("forecast"))
    return test.agg(
        F.count_distinct("engine_id").alias("test_engines"), F.avg(F.abs(F.col("forecast") - F.col("cycles_left"))).alias("mean_absolute_error")
    )


def remaining_life_forecast(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Cycles left for every engine that still runs, from its latest readings.

    A ridge regression learns them from engines that failed on record. Sensor
    spikes are taken out first. The model, and its error on failed engines kept
    out of a trial fit, are saved under the job's folder.
    """
    folder = job_dir(spark, "remaining_life_forecast", out_dir)
    removals = read_removals(spark, tables)
    readings = checkpoint_cut(without_spikes(spikes_of(read_readings(spark, tables), cfg), cfg))
    rows = checkpoint_cut(past_lives(readings, removals, cfg).withColumn(TARGET, F.log1p("cycles_left")))
    model = T.fit_ridge(rows, cfg.feature_names(), TARGET, cfg, MODEL_VERSION)
    save_model(spark, model, f"{folder}/model")
    held_out_error(rows, cfg).coalesce(1).write.mode("overwrite").json(f"{folder}/metrics")

    engines = engine_last_cycle(readings).join(removals.select("engine_id"), "engine_id", "left_anti")
    latest = latest_window_features(join_small(readings, removals.select("engine_id"), ["engine_id"], "left_anti"), cfg)
    known = latest.select(
        "engine_id", model.all_finite(columns_of(latest.columns)).alias("_ok"), cycles_left(model, latest.columns).alias("_left")
    )
    ok = F.coalesce("_ok", F.lit(False))
    return engines.join(known, "engine_id", "left").select(
        "engine_id", "last_cycle", F.when(ok, "scored").otherwise("unscorable").alias("status"), F.when(ok, F.col("_left")).alias("cycles_left")
    )
