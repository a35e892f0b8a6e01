"""Jobs that compare readings with workshop records of removed engines.

The failure label takes an engine's last reading as its failure. Workshop
records tell which engines really failed, when, and why: they check the label,
deployed models and the assumption behind training, and give survival figures.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_MODEL_VERSION, FleetConfig
from ..functions.columns import finite_or_null
from ..operators import metrics as M
from ..operators import training as T
from ..operators.deployed import load_deployed, score_wide
from ..operators.labels import engine_last_cycle
from ..operators.rolling import rolling_features
from ..operators.running import running
from ..session import checkpoint_cut, job_dir
from ..sources.joins import join_small
from ..sources.tables import read_readings, read_removals
from .deployed import save_model
from .monitoring import score_versions

TRUTH = "true_label"


def engine_ends(readings: DataFrame, removals: DataFrame) -> DataFrame:
    """Per engine with a cycle or a record: ``end`` (its removal cycle, or its
    last reading's), ``last_cycle``, and ``failed`` (NULL while it runs)."""
    seen = engine_last_cycle(readings).where("last_cycle is not null")
    return seen.join(removals, "engine_id", "full").select(
        "engine_id", F.coalesce("removal_cycle", "last_cycle").alias("end"), "last_cycle", "failed"
    )


def true_label(left: Column, failed: Column, horizon: int) -> Column:
    """Whether an engine failed within ``horizon`` cycles, given how many were
    ``left`` to its end; NULL where the records do not tell."""
    known = F.when(left > horizon, 0).when(left >= 0, 1)
    return F.when(F.coalesce(failed, F.lit(False)), known).when(left >= horizon, 0).cast("bigint")


def fleet_survival_curve(spark: SparkSession, tables: str) -> DataFrame:
    """The share of engines that survives each cycle at which one failed.
    Engines that run or were removed healthy count until their end."""
    ends = engine_ends(read_readings(spark, tables), read_removals(spark, tables))
    cycles = ends.groupBy(F.col("end").alias("cycle")).agg(
        F.count("*").alias("ended"), F.count_if(F.coalesce("failed", F.lit(False))).alias("failures")
    )
    total = F.lit(ends.count())
    # Engines at risk are those that did not end before.
    risk = checkpoint_cut(running(cycles, F.sum, ["ended"], ["cycle"]).select(
        "cycle", "failures", (total - F.col("upto_ended") + F.col("ended")).alias("at_risk")
    ).where("failures > 0"))
    passed = F.when(F.col("failures") < F.col("at_risk"), F.log1p(-F.col("failures") / F.col("at_risk")))
    curve = running(risk.withColumn("passed", passed), F.sum, ["passed"], ["cycle"])
    # Where all engines left fail at once, nothing survives, and no later row follows.
    survival = F.when(F.col("passed").isNull(), 0.0).otherwise(F.exp("upto_passed"))
    return curve.select("cycle", "at_risk", "failures", survival.alias("survival"))


def label_truth_check(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Per engine, how many readings the failure label marks wrongly, seen from
    the workshop's records."""
    readings = read_readings(spark, tables).dropna(subset=["engine_id", "cycle"])
    cycles = readings.groupBy("engine_id", "cycle").agg(F.count("*").alias("n"))
    rows = join_small(cycles, engine_ends(readings, read_removals(spark, tables)), ["engine_id"], salt_col="cycle")
    labelled = rows.select(
        "engine_id", "n", "failed", (F.col("last_cycle") - F.col("cycle") <= cfg.horizon).alias("label"),
        true_label(F.col("end") - F.col("cycle"), F.col("failed"), cfg.horizon).alias(TRUTH),
    )

    def count(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n")).otherwise(0))

    fate = F.when(F.col("failed"), "failed").when(~F.col("failed"), "removed").otherwise("running")
    return labelled.groupBy("engine_id", fate.alias("fate")).agg(
        F.sum("n").alias("rows"),
        count(F.col("label") & (F.col(TRUTH) == 0)).alias("false_positives"),
        count(~F.col("label") & (F.col(TRUTH) == 1)).alias("false_negatives"),
        count(F.col(TRUTH).isNull()).alias("unknown"),
    )


def alarms_by_failure_cause(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Per failure cause, how many engines a deployed model warned of in time.

    An engine is warned of if its last readings before the failure are alarms;
    ``lead`` is how far back they reach without a gap. One without a reading
    within the horizon is unseen.
    """
    model = load_deployed(spark, tables, model_version)
    failed = checkpoint_cut(read_removals(spark, tables).where("failed").select("engine_id", "removal_cycle", "cause"))
    readings = join_small(read_readings(spark, tables), failed.select("engine_id"), ["engine_id"], "left_semi")
    scored = score_wide(rolling_features(readings, cfg), model, ["engine_id", "cycle"])
    left = F.col("removal_cycle") - F.col("cycle")
    rows = checkpoint_cut(
        join_small(scored, failed, ["engine_id"]).select("engine_id", left.alias("left"), (F.col("predicted") == 1).alias("alarm")).where("left >= 0")
    )
    is_near = F.col("left") <= model.horizon
    engines = rows.groupBy("engine_id").agg(
        F.count_if(is_near).alias("near"), F.count_if(~is_near).alias("far"), F.count_if(~is_near & F.col("alarm")).alias("far_alarms"),
        F.min(F.when(~F.col("alarm"), F.col("left"))).alias("quiet"),
    )
    unbroken = join_small(rows, engines.select("engine_id", "quiet"), ["engine_id"]).where("quiet is null or left < quiet")
    leads = unbroken.groupBy("engine_id").agg(F.max("left").alias("lead"))
    each = failed.join(engines, "engine_id", "left").join(leads, "engine_id", "left")
    seen = F.coalesce(F.col("near") > 0, F.lit(False))
    warned = seen & F.col("lead").isNotNull()
    return each.groupBy("cause").agg(
        F.count("*").alias("failures"), F.count_if(warned).alias("warned"), F.count_if(seen & ~warned).alias("missed"),
        F.count_if(~seen).alias("unseen"), F.avg(F.when(warned, F.col("lead"))).alias("mean_lead"),
        F.try_divide(F.sum("far_alarms"), F.sum("far")).alias("far_alarm_share"),
    )


def train_on_recorded_failures(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, folds: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Models fitted on assumed and on recorded failures, both measured against
    the records on engines that neither has seen. The model fitted on all
    recorded labels is saved."""
    readings, names = read_readings(spark, tables), cfg.feature_names()
    stored = checkpoint_cut(rolling_features(readings, cfg).select("engine_id", "cycle", M.LABEL, *names))
    numbered = T.global_rank(stored.select("engine_id").distinct(), "engine_id")
    engines = checkpoint_cut(
        numbered.select("engine_id", (F.col("rank") % folds).alias("fold"))
        .join(engine_ends(readings, read_removals(spark, tables)).drop("last_cycle"), "engine_id")
    )
    truth = true_label(F.col("end") - F.col("cycle"), F.col("failed"), cfg.horizon)
    rows = join_small(stored, engines, ["engine_id"], salt_col="cycle").withColumn(TRUTH, truth).drop("end", "failed")
    is_known = F.col(TRUTH).isNotNull()
    known = rows.where(is_known)
    tests = [fold for (fold,) in known.select("fold").distinct().orderBy("fold").collect()]
    asked = [(is_known, TRUTH)]
    for fold in tests:
        others = F.col("fold") != fold
        asked += [(others, M.LABEL), (others & is_known, TRUTH)]
    final, *fitted = T.fit_each(rows, names, cfg, cfg.model_version, asked)
    scored = [
        score_versions(known.where(F.col("fold") == fold), {"assumed": assumed, "recorded": recorded}, ["fold", "engine_id", TRUTH])
        for fold, assumed, recorded in zip(tests, fitted[::2], fitted[1::2])
    ]
    save_model(spark, final, f"{job_dir(spark, 'train_on_recorded_failures', out_dir)}/model")
    by = ["fold", "candidate"]
    tested = checkpoint_cut(reduce(DataFrame.unionByName, scored).withColumnRenamed(TRUTH, M.LABEL))
    sizes = tested.groupBy(*by).agg(F.count_distinct("engine_id").alias("engines"), F.count("*").alias("rows"))
    rates = M.class_one_rates(M.confusion_counts(tested, by=by))
    return sizes.join(M.roc_auc(tested, by), by).join(rates, by).select(
        *by, "engines", "rows", "roc_auc", "f1", "recall", "precision"
    )


def spikes_of(readings: DataFrame, cfg: FleetConfig = DEFAULT, share: float = 0.5) -> DataFrame:
    """``readings`` with ``spikes``, an array of sensor, value and median for
    every finite value that differs from the engine's median of that sensor by
    more than ``share`` of the median. A median of 0 gives none.

    An exact median needs all values of an engine in one place. It lies between the
    smallest and the largest value, so where these are close to each other there
    is no spike, and the median is not needed.
    """
    values = {s: finite_or_null(F.col(s)) for s in cfg.sensors}
    known, ranges, wide = readings.dropna(subset=["engine_id"]), [], []
    for s, v in values.items():
        low, high = F.min(v), F.max(v)
        ranges.append((high - low > share * F.greatest(low, -high, F.lit(0.0))).alias(f"_wide_{s}"))
        wide.append(F.coalesce(F.col(f"_wide_{s}"), F.lit(False)))
    suspects = checkpoint_cut(known.groupBy("engine_id").agg(*ranges).where(reduce(Column.__or__, wide)))
    medians = join_small(known, suspects, ["engine_id"], salt_col="cycle").groupBy("engine_id").agg(
        *[F.median(F.when(F.col(f"_wide_{s}"), v)).alias(f"_m_{s}") for s, v in values.items()]
    )
    found = []
    for s, v in values.items():
        median = F.col(f"_m_{s}")
        spike = (F.abs(v - median) > share * F.abs(median)) & (median != 0)
        found.append(F.when(spike, F.struct(F.lit(s).alias("sensor"), v.alias("value"), median.alias("median"))))
    joined = join_small(readings, checkpoint_cut(medians), ["engine_id"], "left")
    return joined.select(*readings.columns, F.filter(F.array(*found), lambda f: f.isNotNull()).alias("spikes"))


def without_spikes(found: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The readings of ``spikes_of`` with every spike set to NULL."""
    names = F.transform("spikes", lambda s: s["sensor"])
    kept = [c for c in found.columns if c != "spikes"]
    return found.select(*[F.when(~F.array_contains(names, c), F.col(c)).alias(c) if c in cfg.sensors else F.col(c) for c in kept])


def sensor_spikes(
    spark: SparkSession, tables: str, share: float = 0.5, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Implausible sensor values. All readings are written to ``readings`` under
    the job's folder, with these values set to NULL."""
    readings = read_readings(spark, tables)
    found = checkpoint_cut(spikes_of(readings, cfg, share))
    without_spikes(found, cfg).write.mode("overwrite").parquet(f"{job_dir(spark, 'sensor_spikes', out_dir)}/readings")
    return found.select("engine_id", "cycle", "received_at", F.inline("spikes"))


# Reference answer for fleet_survival_curve over `readings` and `engine_removals` views.
FLEET_SURVIVAL_SQL = """
WITH ends AS (
  SELECT coalesce(m.removal_cycle, r.last_cycle) AS ended, coalesce(m.failed, false) AS failed
  FROM (SELECT engine_id, max(cycle) AS last_cycle FROM readings
        WHERE engine_id IS NOT NULL AND cycle IS NOT NULL GROUP BY engine_id) r
  FULL JOIN engine_removals m ON r.engine_id = m.engine_id
),
deaths AS (
  SELECT ended AS cycle, (SELECT count(*) FROM ends e WHERE e.ended >= d.ended) AS at_risk, count(*) AS failures
  FROM ends d WHERE failed GROUP BY ended
)
SELECT cycle, at_risk, failures, product(1 - failures / at_risk) OVER (ORDER BY cycle) AS survival FROM deaths
"""

# Reference answer for label_truth_check over `readings` and `engine_removals` views.
LABEL_TRUTH_SQL = """
WITH r AS (
  SELECT engine_id, cycle, max(cycle) OVER (PARTITION BY engine_id) AS last_cycle FROM readings
  WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
),
t AS (
  SELECT r.engine_id, m.failed, last_cycle - cycle <= 30 AS label, coalesce(removal_cycle, last_cycle) - cycle AS remaining
  FROM r LEFT JOIN engine_removals m ON r.engine_id = m.engine_id
),
k AS (
  SELECT *, CASE WHEN failed AND remaining > 30 THEN 0 WHEN failed AND remaining >= 0 THEN 1
                 WHEN failed THEN NULL WHEN remaining >= 30 THEN 0 END AS truth FROM t
)
SELECT engine_id, CASE WHEN failed THEN 'failed' WHEN NOT failed THEN 'removed' ELSE 'running' END AS fate,
  count(*) AS rows, count(*) FILTER (label AND truth = 0) AS false_positives,
  count(*) FILTER (NOT label AND truth = 1) AS false_negatives, count(*) FILTER (truth IS NULL) AS unknown
FROM k GROUP BY ALL
"""

# Reference answer for sensor_spikes over a `readings` view.
SENSOR_SPIKES_SQL = "\nUNION ALL\n".join(f"""SELECT r.engine_id, cycle, received_at, '{s}' AS sensor, {s} AS value, m.median FROM readings r JOIN (
  SELECT engine_id, median({s}) FILTER (isfinite({s})) AS median FROM readings GROUP BY engine_id
) m ON r.engine_id = m.engine_id WHERE isfinite({s}) AND abs({s} - m.median) > 0.5 * abs(m.median) AND m.median <> 0""" for s in DEFAULT.sensors)
