"""Jobs that replay the past with what was known at the time.

``replay_served_requests`` recomputes each served risk from the readings that
had arrived when the request was made. ``monthly_backtest`` retrains the failure
model every month on earlier readings and measures it on that month's.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_MODEL_VERSION, FleetConfig
from ..operators import metrics as M
from ..operators import training as T
from ..operators.deployed import load_deployed, score_wide
from ..operators.latest import last_n_cycles, latest_window_stats
from ..operators.rolling import rolling_features
from ..operators.running import running
from ..session import checkpoint_cut, job_dir
from ..sources.joins import join_small
from ..sources.tables import READING_COLS, read_readings, read_removals
from .deployed import save_model, score_latest
from .monitoring import scored_requests
from .workshop import TRUTH, engine_ends, true_label

DAY_MICROS = 86_400_000_000
BACKTEST_SCHEMA = (
    "month date, train_engines bigint, train_rows bigint, test_engines bigint, test_rows bigint, "
    "roc_auc double, f1 double, recall double, precision double"
)


def _answer(readings: DataFrame, asked: DataFrame, keys: list[str], cfg: FleetConfig) -> DataFrame:
    """For every row of ``asked`` (keys, ``_turn``, ``_ask``), the last
    ``cfg.window`` readings by cycle of its group with no later ``_turn``."""
    order = [F.col(c) for c in ["cycle", *cfg.frame_order("received_at")]]
    rows = readings.unionByName(asked, allowMissingColumns=True).withColumn(
        "_place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )

    def follow(group: pa.Table) -> pa.Table:
        place, turn = group["_place"].to_numpy(), group["_turn"].to_numpy()
        is_ask = group["_ask"].is_valid().to_numpy()
        by_turn = np.argsort(turn, kind="stable")
        arrivals, asks = by_turn[~is_ask[by_turn]], by_turn[is_ask[by_turn]]
        held, done, taken = np.empty(0, np.int64), 0, [np.empty(0, np.int64)]
        for end in np.searchsorted(turn[arrivals], turn[asks], side="right"):
            if end > done:
                held = np.append(held, arrivals[done:end])
                held, done = held[np.argsort(place[held])][-cfg.window :], end
            taken.append(held)
        found = group.select(list(READING_COLS)).take(np.concatenate(taken))
        return found.append_column("_ask", group["_ask"].take(np.repeat(asks, [len(t) for t in taken[1:]])))

    types = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in readings.select(*READING_COLS).schema)
    return rows.groupBy(*keys).applyInArrow(follow, f"{types}, _ask bigint")


def _in_blocks(arrived: DataFrame, asks: DataFrame, cfg: FleetConfig, block: int) -> tuple[DataFrame, DataFrame]:
    """Readings and requests of engines too large for one task, with ``_block``.

    An engine's requests are numbered in time, and a reading's turn is the
    number of requests before it. Only the last readings of a turn can matter.
    A block holds ``block`` turns and starts with the window that the blocks before
    it leave, so a task holds ``block`` windows of an engine at most.
    """
    events = arrived.withColumn("_request", F.lit(0)).unionByName(asks.withColumn("_request", F.lit(1)), allowMissingColumns=True)
    # At equal times readings (0) come before requests (1).
    counted = running(events, F.sum, ["_request"], ["received_at", "_request", "_ask"], ["engine_id"])
    turn = F.col("upto__request") - F.col("_request")
    placed = counted.withColumn("_turn", turn).withColumn("_block", F.floor(turn / F.lit(block)))
    latest_first = [F.col(c).desc_nulls_last() for c in ["cycle", *cfg.frame_order("received_at")]]

    def last_of(rows: DataFrame, part: str) -> DataFrame:
        latest = Window.partitionBy("engine_id", part).orderBy(*latest_first)
        return rows.withColumn("_last", F.row_number().over(latest)).where(F.col("_last") <= cfg.window).drop("_last")

    own = checkpoint_cut(last_of(placed.where("_request = 0").select(*READING_COLS, "_turn", "_block"), "_turn")).drop("_turn")
    asked = checkpoint_cut(placed.where("_request = 1").select(*asks.columns, "_block"))
    starts = asked.where("_block > 0").select("engine_id", (F.col("_block") - 1).alias("_turn"), F.col("_block").alias("_ask")).distinct()
    by_block = last_of(own, "_block").withColumnRenamed("_block", "_turn")
    before = _answer(by_block, starts, ["engine_id"], cfg).withColumnRenamed("_ask", "_block")
    return own.unionByName(before), asked


def windows_at_requests(readings: DataFrame, requests: DataFrame, cfg: FleetConfig = DEFAULT, block: int = 1024) -> DataFrame:
    """For every request (request_id, engine_id, received_at), the last
    ``cfg.window`` readings by cycle of its engine that had arrived by then.

    Readings that arrived after their engine's last request are left out first.
    An engine with at most ``block`` requests and as many windows of readings is
    then followed by one task, which takes a single exchange of the readings.
    Only larger engines are cut into blocks.
    """
    arrived = readings.select(*READING_COLS).dropna(subset=["engine_id", "cycle", "received_at"])
    asks = requests.select("engine_id", "received_at", F.col("request_id").alias("_ask")).dropna(subset=["engine_id", "received_at"])
    asked = asks.groupBy("engine_id").agg(F.count("*").alias("_asks"), F.max("received_at").alias("_until"))
    sizes = asked.join(arrived.groupBy("engine_id").agg(F.count("*").alias("_rows")), "engine_id")
    is_large = (F.col("_asks") > block) | (F.col("_rows") > block * cfg.window)
    engines = checkpoint_cut(sizes.select("engine_id", "_until", is_large.alias("_large")))

    needed = join_small(arrived, engines, ["engine_id"], salt_col="cycle").where("received_at <= _until")
    asks = join_small(asks, engines, ["engine_id"], salt_col="_ask").drop("_until")
    sides = [df.where("not _large").drop("_large", "_until").withColumn("_block", F.lit(0).cast("bigint")) for df in (needed, asks)]
    if not engines.where("_large").isEmpty():
        # Stored, since a range exchange reads its rows twice.
        large = _in_blocks(*[checkpoint_cut(df.where("_large").drop("_large", "_until")) for df in (needed, asks)], cfg, block)
        sides = [small.unionByName(cut) for small, cut in zip(sides, large)]
    rows, asked = [df.withColumn("_turn", F.unix_micros("received_at")) for df in sides]
    return _answer(rows, asked.drop("received_at"), ["engine_id", "_block"], cfg).withColumnRenamed("_ask", "request_id")


def replay_served_requests(
    spark: SparkSession, tables: str, model_version: str = DEFAULT_MODEL_VERSION, cfg: FleetConfig = DEFAULT
) -> DataFrame:
    """Each served risk next to the one that the engine's stored readings gave at
    that moment, with the feature that differs most, in units of its scale.

    ``status`` is 'no_readings' where none had arrived, and 'unscorable' where a
    statistic of the window is missing or infinite.
    """
    model = load_deployed(spark, tables, model_version)
    requests = checkpoint_cut(
        scored_requests(spark, tables, model).select("request_id", "engine_id", "received_at", F.col(M.RISK).alias("served_risk"), "values")
    )
    windows = windows_at_requests(read_readings(spark, tables), requests, cfg)
    stats = checkpoint_cut(latest_window_stats(windows, cfg, ("request_id",)))
    with_window = stats.withColumn("window", F.array(*[F.col(n) for n in model.manifest]))
    stored = score_latest(with_window, model, ("request_id", "window")).withColumnRenamed(M.RISK, "stored_risk")
    gaps = []
    for i, (name, scale) in enumerate(zip(model.manifest, model.scales)):
        gap = (F.col("values")[i] - F.col("window")[i]) / F.lit(scale)
        gaps.append(F.struct(F.round(F.abs(gap), 6).alias("size"), F.lit(-i).alias("back"), gap.alias("gap"), F.lit(name).alias("name")))
    largest = F.when(F.col("status") == "scored", F.array_max(F.array(*gaps)))
    joined = requests.join(stored.select("request_id", "status", "stored_risk", "window"), "request_id", "left").withColumn("_largest", largest)
    return joined.select(
        "request_id", "engine_id", "served_risk", F.coalesce("status", F.lit("no_readings")).alias("status"), "stored_risk",
        F.col("_largest.name").alias("feature"), F.col("_largest.gap").alias("difference"),
    )


def _month_of(at: Column) -> Column:
    """The first day of the UTC month of a timestamp."""
    return F.trunc(F.date_from_unix_date(F.floor(F.unix_micros(at) / F.lit(DAY_MICROS)).cast("int")), "month").cast("date")


def features_as_known(readings: DataFrame, months: list[date], cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Feature rows as they were at the end of every month, each built once.

    ``readings`` have the ``month`` in which they arrived. A frame changes only
    when a later month brings a reading of the engine that belongs before the
    frame's end. All other rows are right from their month on; ``known`` is NULL,
    and ``revised`` lists the months at whose end the row looked different. For
    these months there is another row, with the month as ``known``.
    """
    names, has_cycle = cfg.feature_names(), readings.dropna(subset=["engine_id", "cycle"])
    late = []
    for month in months:
        first = F.min(F.when(F.col("month") > F.lit(month), F.col("cycle")))
        last = F.max(F.when(F.col("month") <= F.lit(month), F.col("cycle")))
        late.append(F.when(first <= last, F.struct(F.lit(month).alias("known"), first.alias("since"))))
    found = has_cycle.groupBy("engine_id").agg(F.array_compact(F.array(*late)).alias("late"))
    revisions = checkpoint_cut(found.where(F.size("late") > 0))

    final = rolling_features(has_cycle, cfg, carry=("received_at", "month"), with_labels=False)
    different = F.filter("late", lambda r: r["since"] <= F.col("cycle"))
    final = join_small(final, revisions, ["engine_id"], "left", salt_col="cycle").withColumn(
        "revised", F.coalesce(F.transform(different, lambda r: r["known"]), F.array().cast("array<date>"))
    )

    keys = ("engine_id", "known")
    then = join_small(has_cycle, revisions, ["engine_id"], salt_col="cycle").select(*has_cycle.columns, F.inline("late")).where("month <= known")
    before = last_n_cycles(then.where("cycle < since"), cfg.window - 1, cfg, keys).drop("position")
    rows = checkpoint_cut(then.where("cycle >= since").unionByName(before).withColumn("_changed", F.col("cycle") >= F.col("since")))
    other = rolling_features(rows, cfg, keys, carry=("received_at", "month"), with_labels=False, only="_changed")
    columns = ["engine_id", "cycle", "month", "known", "revised", *names]
    return final.withColumn("known", F.lit(None).cast("date")).select(*columns).unionByName(
        other.withColumn("revised", F.array().cast("array<date>")).select(*columns)
    )


def monthly_backtest(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """How the failure model, retrained each month on engines removed before it,
    did on the readings that arrived in that month from the other engines.

    Labels are those of the workshop's records; rows they do not settle are left
    out. Features are built once, and all months' models are fitted in shared
    passes. Each is saved under ``model/<month>`` in the job's folder.
    Measures are NULL where no model could be fitted or there was nothing to test.
    """
    readings, names = read_readings(spark, tables).withColumn("month", _month_of(F.col("received_at"))), cfg.feature_names()
    readings = readings.where("month is not null")
    removals = read_removals(spark, tables).select("engine_id", "removal_cycle", "failed", _month_of(F.col("removed_at")).alias("gone"))
    ends = checkpoint_cut(engine_ends(readings, removals.drop("gone")).drop("last_cycle").join(removals.select("engine_id", "gone"), "engine_id", "left"))
    folder = job_dir(spark, "monthly_backtest", out_dir)
    months = sorted(m for (m,) in readings.select("month").distinct().collect())
    if not months:
        return spark.createDataFrame([], BACKTEST_SCHEMA)

    truth = true_label(F.col("end") - F.col("cycle"), F.col("failed"), cfg.horizon)
    known = join_small(features_as_known(readings, months, cfg), ends, ["engine_id"], salt_col="cycle").withColumn(TRUTH, truth)
    rows = checkpoint_cut(known.where(F.col(TRUTH).isNotNull()).select("engine_id", "month", "known", "revised", "gone", TRUTH, *names))

    def as_of(month: date) -> Column:
        return F.when(F.col("known").isNull(), ~F.array_contains("revised", F.lit(month))).otherwise(F.col("known") == F.lit(month))

    train, test = {}, {}
    for before, month in zip([None, *months], months):
        gone = F.coalesce(F.col("gone") < F.lit(month), F.lit(False))
        train[month] = gone & (F.col("month") < F.lit(month)) & as_of(before) if before else F.lit(False)
        test[month] = ~gone & (F.col("month") == F.lit(month)) & as_of(month)
    sides = {f"{side}_{i}": of for side, each in (("train", train), ("test", test)) for i, of in enumerate(each.values())}
    failing = {f"failing_{i}": of & (F.col(TRUTH) == 1) for i, of in enumerate(train.values())}
    by_engine = rows.groupBy("engine_id").agg(*[F.count_if(of).alias(name) for name, of in (sides | failing).items()])
    n = by_engine.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in (*sides, *failing)], *[F.count_if(F.col(name) > 0).alias(f"{name}_engines") for name in sides]
    ).first()
    counts = [(m, n[f"train_{i}_engines"], n[f"train_{i}"], n[f"test_{i}_engines"], n[f"test_{i}"]) for i, m in enumerate(months)]
    result = spark.createDataFrame(counts, BACKTEST_SCHEMA.split(", roc_auc")[0])

    fitted = [month for i, month in enumerate(months) if 0 < n[f"failing_{i}"] < n[f"train_{i}"]]
    if not fitted:
        return result.select("*", *[F.lit(None).cast("double").alias(c) for c in ("roc_auc", "f1", "recall", "precision")])
    learned = rows.where(reduce(Column.__or__, [train[month] for month in fitted]))
    scored = []
    for month, model in zip(fitted, T.fit_each(learned, names, cfg, cfg.model_version, [(train[month], TRUTH) for month in fitted])):
        save_model(spark, model, f"{folder}/model/{month}")
        scored.append(score_wide(rows.where(test[month]), model, [TRUTH]).withColumnRenamed(TRUTH, M.LABEL).withColumn("month", F.lit(month)))
    tested = checkpoint_cut(reduce(DataFrame.unionByName, scored))
    measures = M.roc_auc(tested, ["month"]).join(M.class_one_rates(M.confusion_counts(tested, by=["month"])), "month")
    return result.join(measures, "month", "left").select(*result.columns, "roc_auc", "f1", "recall", "precision")
