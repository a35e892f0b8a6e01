"""Structured Streaming jobs over arriving requests and readings.

Sources are file streams over the stored tables, read in arrival (file)
order. Every job writes through ``foreachBatch`` into tables it can repair
on replay, and keeps its offsets in a checkpoint under the shared folder, so
a stop and restart neither loses nor repeats a row's output:

* request scoring writes each micro-batch into its own ``batch_id`` folder,
  overwritten if the batch is replayed;
* readings and per-engine state (clean readings, the latest window, features)
  live in snapshot tables. A batch reads only the buckets of its engines and
  writes only rows that are new or changed; commits carry the batch id, so a
  replayed batch that was already committed is skipped.

Per-engine state is bounded: the latest window keeps at most ``window`` rows
per engine; the rolling stream writes only the feature rows whose frames hold
a new reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_MODEL_VERSION, FleetConfig
from ..operators.deployed import LinearModel, load_deployed
from ..operators.latest import last_n_cycles, latest_window_features
from ..operators.requests import score_parsed
from ..operators.rolling import as_feature_array, cycles_changed, rolling_features
from ..plans.deployed import score_latest
from ..session import checkpoint_cut, job_dir
from ..sources.joins import join_small
from ..sources.requests import parse_requests
from ..sources.snapshots import SnapshotTable
from ..sources.tables import READING_COLS, if_present, table_path

REQUEST_SCHEMA = "request_id bigint, received_at timestamp, body string"
READING_SCHEMA = ", ".join(
    [f"{c} bigint" for c in ("engine_id", "cycle")]
    + [f"{c} double" for c in READING_COLS[2:-1]]
    + ["received_at timestamp"]
)
RESPONSE_SCHEMA = (
    "request_id bigint, status string, engine_id bigint, horizon_cycles bigint, failure_risk double, "
    "will_fail_within_horizon boolean, model_version string, missing array<string>, missing_truncated boolean"
)


def stream_table(spark: SparkSession, tables: str, name: str, schema: str, max_files: int | None = None) -> DataFrame:
    """A file stream over a stored table (a file or a folder of files).

    A stream opens a single file only through a pattern, so the last letter is
    given as one; no other name matches it.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    path = table_path(tables, name)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def _run(df: DataFrame, sink, checkpoint: str) -> None:
    query = df.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def _read_batches(spark: SparkSession, root: str, schema: str) -> DataFrame:
    found = if_present(lambda: spark.read.schema(schema).parquet(root))
    return spark.createDataFrame([], schema) if found is None else found


def _applied(table: SnapshotTable, batch_id: int) -> bool:
    """Whether a replayed batch was already committed."""
    tag = table.tag()
    return tag is not None and tag >= batch_id


def _current(table: SnapshotTable, schema: str) -> DataFrame:
    """The table's rows; none before its first commit."""
    found = table.read()
    return table.spark.createDataFrame([], schema) if found is None else found


# --- requests -----------------------------------------------------------------


def run_request_scoring(spark: SparkSession, source: DataFrame, model: LinearModel, folder: str) -> None:
    """Score a stream of requests into ``responses`` and ``rejections``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        staged = batch.persist()
        try:
            staged.where(F.col("status") == "scored").write.mode("overwrite").parquet(
                _batch_path(f"{folder}/responses", batch_id)
            )
            staged.where(F.col("status") != "scored").write.mode("overwrite").parquet(
                _batch_path(f"{folder}/rejections", batch_id)
            )
        finally:
            staged.unpersist()

    _run(score_parsed(parse_requests(source), model), sink, f"{folder}/_checkpoint")


def score_request_stream(
    spark: SparkSession,
    tables: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Requests scored as they arrive with a model loaded once; returns the
    responses and rejections written so far."""
    model = load_deployed(spark, tables, model_version)
    folder = job_dir(spark, "score_request_stream", out_dir)
    run_request_scoring(spark, stream_table(spark, tables, "predict_requests", REQUEST_SCHEMA, max_files), model, folder)
    return _read_batches(spark, f"{folder}/responses", RESPONSE_SCHEMA).unionByName(
        _read_batches(spark, f"{folder}/rejections", RESPONSE_SCHEMA)
    ).select(*[f.split(" ")[0] for f in RESPONSE_SCHEMA.split(", ")])


# --- clean reading ingestion ------------------------------------------------------


def run_reading_ingest(spark: SparkSession, source: DataFrame, folder: str) -> SnapshotTable:
    """Append each distinct reading once to ``clean``, however late a repeat
    is delivered. Repeats have equal arrival times, so the table is stored by
    arrival day, and a batch is compared with the buckets of its own days only."""
    clean = SnapshotTable(spark, f"{folder}/clean", keys=("arrival_day",))

    def sink(batch: DataFrame, batch_id: int) -> None:
        if _applied(clean, batch_id):
            return
        fresh = batch.dropDuplicates().withColumn("arrival_day", F.to_date("received_at"))
        stored = clean.read(fresh.select("arrival_day"))
        if stored is not None:
            seen = stored.select(*[F.col(c).alias(f"_e_{c}") for c in READING_COLS])
            fresh = fresh.join(seen, [fresh[c].eqNullSafe(seen[f"_e_{c}"]) for c in READING_COLS], "left_anti")
        clean.update(fresh, tag=batch_id)

    _run(source, sink, f"{folder}/_checkpoint")
    return clean


def reading_ingest_stream(
    spark: SparkSession, tables: str, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Readings ingested continuously into a table without exact repeats."""
    folder = job_dir(spark, "reading_ingest_stream", out_dir)
    clean = run_reading_ingest(spark, stream_table(spark, tables, "readings", READING_SCHEMA, max_files), folder)
    return _current(clean, READING_SCHEMA).select(*READING_COLS)


# --- latest window per engine ----------------------------------------------------


WINDOW_ROW = "struct<" + ", ".join(f.replace(" ", ":", 1) for f in READING_SCHEMA.split(", ")) + ">"


def merge_latest(state: SnapshotTable, batch: DataFrame, batch_id: int, cfg: FleetConfig, model: LinearModel | None) -> None:
    """Fold a batch of readings into each touched engine's latest window. An
    engine without any cycle has no window rows and NULL statistics."""
    if _applied(state, batch_id):
        return
    rows = batch.where(F.col("engine_id").isNotNull()).select(*READING_COLS)
    engines = checkpoint_cut(rows.select("engine_id").distinct())
    stored = state.read(engines)
    if stored is not None:
        kept = join_small(stored, engines, ["engine_id"], "left_semi")
        rows = rows.unionByName(kept.select(F.explode("window_rows").alias("r")).select("r.*"))
    window = last_n_cycles(rows, cfg.window, cfg)
    packed = window.groupBy("engine_id").agg(F.collect_list(F.struct(*READING_COLS)).alias("window_rows"))
    fresh = latest_window_features(rows, cfg).join(packed, "engine_id", "left")
    state.update(_with_outputs(fresh, cfg, model), engines, tag=batch_id)


def _state_schema(model: LinearModel | None) -> str:
    base = f"engine_id bigint, window_rows array<{WINDOW_ROW}>, features array<double>"
    if model is None:
        return base
    return base + (
        ", status string, horizon_cycles bigint, failure_risk double, will_fail_within_horizon boolean, model_version string"
    )


def _with_outputs(stats: DataFrame, cfg: FleetConfig, model: LinearModel | None) -> DataFrame:
    names = cfg.feature_names()
    arr = stats.select("engine_id", "window_rows", F.array(*[F.col(n) for n in names]).alias("features"), *names)
    if model is None:
        return arr.select("engine_id", "window_rows", "features")
    risk = score_latest(arr.select("engine_id", *names), model)
    return arr.select("engine_id", "window_rows", "features").join(risk, "engine_id")


def run_latest_window(
    spark: SparkSession, source: DataFrame, folder: str, cfg: FleetConfig, model: LinearModel | None = None
) -> SnapshotTable:
    state = SnapshotTable(spark, f"{folder}/latest")

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_latest(state, batch, batch_id, cfg, model)

    _run(source, sink, f"{folder}/_checkpoint")
    return state


def latest_window_stream(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Every engine's latest-window statistics kept current as readings arrive."""
    folder = job_dir(spark, "latest_window_stream", out_dir)
    state = run_latest_window(spark, stream_table(spark, tables, "readings", READING_SCHEMA, max_files), folder, cfg)
    return _current(state, _state_schema(None)).select("engine_id", "features")


def fleet_risk_stream(
    spark: SparkSession,
    tables: str,
    model_version: str = DEFAULT_MODEL_VERSION,
    cfg: FleetConfig = DEFAULT,
    out_dir: str | None = None,
    max_files: int | None = None,
) -> DataFrame:
    """Each engine's current failure risk kept up to date as readings arrive."""
    model = load_deployed(spark, tables, model_version)
    folder = job_dir(spark, "fleet_risk_stream", out_dir)
    state = run_latest_window(
        spark, stream_table(spark, tables, "readings", READING_SCHEMA, max_files), folder, cfg, model
    )
    return _current(state, _state_schema(model)).select(
        "engine_id", "status", "horizon_cycles", "failure_risk", "will_fail_within_horizon", "model_version"
    )


# --- rolling features ------------------------------------------------------------


def merge_rolling(
    history: SnapshotTable, features: SnapshotTable, batch: DataFrame, batch_id: int, cfg: FleetConfig
) -> None:
    """Append a batch to the reading history and revise the feature rows whose
    frames it changes: those of new readings and of the ``window - 1`` readings
    after each. All rows of such a cycle are written anew."""
    new = batch.where(F.col("engine_id").isNotNull() & F.col("cycle").isNotNull()).select(*READING_COLS)
    if not _applied(features, batch_id):
        first_new = checkpoint_cut(new.groupBy("engine_id").agg(F.min("cycle").alias("_from")))
        stored, rows, changed, only = history.read(first_new), new, None, None
        if stored is not None:
            old = join_small(stored, first_new, ["engine_id"])
            later = old.where(F.col("cycle") >= F.col("_from")).select(*READING_COLS)
            before = old.where(F.col("cycle") < F.col("_from")).select(*READING_COLS)
            context = last_n_cycles(before, cfg.window - 1, cfg).drop("position")
            rows = new.withColumn("_new", F.lit(True)).unionByName(later.unionByName(context).withColumn("_new", F.lit(False)))
            changed, only = checkpoint_cut(cycles_changed(rows, "_new", cfg)), "_changed"
            # Readings are marked, not their features, which are much wider.
            rows = rows.join(changed.withColumn(only, F.lit(True)), ["engine_id", "cycle"], "left")
        fresh = rolling_features(rows, cfg, carry=("received_at",), with_labels=False, only=only)
        features.update(
            fresh.select("engine_id", "cycle", "received_at", *cfg.feature_names()), changed, tag=batch_id, at_most=new.count()
        )
    if not _applied(history, batch_id):
        history.update(new, tag=batch_id)


def rolling_feature_stream(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None, max_files: int | None = None
) -> DataFrame:
    """Trailing-window features of every reading, revised as late rows arrive."""
    folder = job_dir(spark, "rolling_feature_stream", out_dir)
    history = SnapshotTable(spark, f"{folder}/history")
    features = SnapshotTable(spark, f"{folder}/features", keys=("engine_id", "cycle"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_rolling(history, features, batch, batch_id, cfg)

    _run(stream_table(spark, tables, "readings", READING_SCHEMA, max_files), sink, f"{folder}/_checkpoint")
    schema = "engine_id bigint, cycle bigint, received_at timestamp, " + ", ".join(
        f"{n} double" for n in cfg.feature_names()
    )
    return as_feature_array(_current(features, schema), cfg, ["engine_id", "cycle", "received_at"])
