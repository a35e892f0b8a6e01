"""Data preparation jobs over stored readings: labels and feature tables.

Each job takes the Spark session and the folder holding the fleet tables,
and returns a DataFrame; jobs that produce stage tables write them under the
session's shared folder (or ``out_dir``) and return what they read back.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, FEATURE_ID_COLS, FleetConfig
from ..operators import labels as lab
from ..operators.latest import last_n_cycles as last_n_rows
from ..operators.latest import latest_window_array
from ..operators.rolling import as_feature_array, rolling_features
from ..session import job_dir
from ..sources.tables import read_readings


def engine_last_cycle(spark: SparkSession, tables: str) -> DataFrame:
    """Each engine's last recorded cycle, the failure point of its series."""
    return lab.engine_last_cycle(read_readings(spark, tables))


def attach_last_cycle(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every reading with its engine's last recorded cycle attached."""
    return lab.attach_last_cycle(read_readings(spark, tables), cfg)


def label_readings(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every reading labelled with RUL and the horizon label."""
    return lab.label_readings(read_readings(spark, tables), cfg)


def label_preview(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The first five labelled readings in engine and cycle order."""
    return lab.label_preview(lab.label_readings(read_readings(spark, tables), cfg))


def last_n_cycles(spark: SparkSession, tables: str, n: int = 30, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Each engine's latest ``n`` readings, numbered from the latest."""
    return last_n_rows(read_readings(spark, tables), n, cfg)


def latest_window_features(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Every engine's statistics over its latest window of readings."""
    return latest_window_array(read_readings(spark, tables), cfg)


def feature_columns(readings: DataFrame, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """The wide feature table of readings: ids, labels, one column per statistic."""
    return rolling_features(readings, cfg)


def write_manifest(spark: SparkSession, names: list[str], path: str) -> None:
    """Save the ordered feature names as one JSON record."""
    spark.createDataFrame([(json.dumps(names),)], "names string").select(
        F.from_json("names", "array<string>").alias("features")
    ).coalesce(1).write.mode("overwrite").json(path)


def read_manifest(spark: SparkSession, path: str) -> list[str]:
    """Load a saved manifest; a missing or empty manifest is an error."""
    rows = spark.read.schema("features array<string>").json(path).collect()
    names = rows[0]["features"] if rows else None
    if not names:
        raise FileNotFoundError(f"no feature manifest at {path}")
    return list(names)


def write_feature_table(
    spark: SparkSession, features: DataFrame, folder: str, cfg: FleetConfig = DEFAULT
) -> tuple[str, str]:
    """Write the wide feature table (``features_w{window}``) and its manifest,
    clustered by engine, as ``rolling_features`` returns its rows, and with a Bloom
    filter over engines, so a later per-engine read touches few files."""
    table_at = f"{folder}/features_w{cfg.window}"
    manifest_at = f"{folder}/feature_manifest_w{cfg.window}"
    features.write.mode("overwrite").option(
        "parquet.bloom.filter.enabled#engine_id", True
    ).parquet(table_at)
    write_manifest(spark, [c for c in features.columns if c not in FEATURE_ID_COLS], manifest_at)
    return table_at, manifest_at


def build_feature_table(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """Trailing-window features of every reading, written with the manifest.

    Returns the written table read back, with the statistics as one
    ``features`` array in manifest order.
    """
    folder = job_dir(spark, "build_feature_table", out_dir)
    table_at, _ = write_feature_table(spark, feature_columns(read_readings(spark, tables), cfg), folder, cfg)
    return as_feature_array(spark.read.parquet(table_at), cfg, list(FEATURE_ID_COLS))


def rolling_features_any_window(
    spark: SparkSession, tables: str, windows: Sequence[int] = (10, 50), cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """The feature table for each of ``windows``, to find the one that suits the
    fleet. A third of a window's values must be present."""
    folder = job_dir(spark, "rolling_features_any_window", out_dir)
    readings, built = read_readings(spark, tables), []
    for window in dict.fromkeys(windows):
        sized = cfg.with_(window=window, min_periods=-(-window // 3))
        table_at, _ = write_feature_table(spark, feature_columns(readings, sized), folder, sized)
        rows = as_feature_array(spark.read.parquet(table_at), sized, list(FEATURE_ID_COLS))
        built.append(rows.select(F.lit(window).cast("bigint").alias("window"), "*"))
    if not built:
        raise ValueError("no window given")
    return reduce(DataFrame.unionByName, built)


def feature_summary(spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT) -> DataFrame:
    """Row count and feature count of the feature table."""
    feats = feature_columns(read_readings(spark, tables), cfg)
    n_features = len([c for c in feats.columns if c not in FEATURE_ID_COLS])
    return feats.agg(F.count(F.lit(1)).alias("rows")).select(
        "rows", F.lit(n_features).cast("bigint").alias("num_features")
    )


def feature_manifest(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, out_dir: str | None = None
) -> DataFrame:
    """The model input names in their fixed order, with 1-based positions, as
    saved beside the feature table this job writes."""
    folder = job_dir(spark, "feature_manifest", out_dir)
    _, manifest_at = write_feature_table(spark, feature_columns(read_readings(spark, tables), cfg), folder, cfg)
    saved = spark.read.schema("features array<string>").json(manifest_at)
    return saved.select(F.posexplode("features").alias("position", "feature")).select(
        (F.col("position") + 1).cast("bigint").alias("position"), "feature"
    )


def engine_lookup(spark: SparkSession, tables: str, ids: Sequence[int] | None = None, out_dir: str | None = None) -> DataFrame:
    """All readings of the engines in ``ids``, unchanged and with repeats.

    Requested ids without a reading are written to ``unknown_ids`` under the
    job's folder. Without ``ids`` the ten smallest engine ids are looked up.
    """
    readings = read_readings(spark, tables)
    if ids is None:
        first = readings.select("engine_id").dropna().distinct().orderBy("engine_id").limit(10)
        ids = [r["engine_id"] for r in first.collect()]
    ids = sorted({*ids} - {None})
    wanted = spark.createDataFrame([(i,) for i in ids], "engine_id bigint")
    folder = job_dir(spark, "engine_lookup", out_dir)
    found = readings.where(F.col("engine_id").isin(ids))  # reaches the scan, which skips files without these ids
    wanted.join(found.select("engine_id").distinct(), "engine_id", "left_anti").write.parquet(f"{folder}/unknown_ids")
    return found


def feature_matrix(
    spark: SparkSession, tables: str, cfg: FleetConfig = DEFAULT, manifest_at: str | None = None
) -> DataFrame:
    """Model input rows: the feature vector in manifest order and the label.

    The manifest saved at ``manifest_at`` is followed, such as that of an
    earlier model; one that names an absent column is an error.
    """
    feats = feature_columns(read_readings(spark, tables), cfg)
    names = read_manifest(spark, manifest_at) if manifest_at else cfg.feature_names()
    absent = [n for n in names if n not in feats.columns]
    if absent:
        raise ValueError(f"manifest names columns absent from the feature table: {absent[:10]}")
    return feats.select(
        "engine_id",
        "cycle",
        F.array(*[F.col(n) for n in names]).alias("features"),
        F.col("will_fail_within_horizon").cast("bigint").alias("label"),
    )


# The order of readings in a frame, from first to last and from last to first.
FRAME_ORDER = ", ".join(f"{c} NULLS FIRST" for c in ("cycle", *DEFAULT.frame_order("received_at")))
LATEST_FIRST = FRAME_ORDER.replace("NULLS FIRST", "DESC NULLS LAST")


def _feature_sql(cfg: FleetConfig = DEFAULT, source: str = "readings") -> str:
    """Reference SQL for the feature array over a readings view."""
    w = cfg.window
    vals = ",\n    ".join(f"CASE WHEN isfinite({s}) THEN {s} END AS v_{s}" for s in cfg.sensors)
    aggs = []
    conds = []
    arr = []
    for s in cfg.sensors:
        v = f"v_{s}"
        aggs.append(
            f"count({v}) OVER fr AS n_{s}, avg({v}) OVER fr AS a_{s}, stddev_samp({v}) OVER fr AS d_{s}, "
            f"min({v}) OVER fr AS lo_{s}, max({v}) OVER fr AS hi_{s}"
        )
        conds.append(f"n_{s} >= {cfg.min_periods}")
        arr += [f"CASE WHEN lo_{s} = hi_{s} THEN lo_{s} ELSE a_{s} END", f"d_{s}", f"lo_{s}", f"hi_{s}"]
    return f"""
WITH last AS (
  SELECT engine_id, max(cycle) AS last_cycle FROM {source}
  WHERE engine_id IS NOT NULL GROUP BY engine_id
),
v AS (
  SELECT r.*,
    CAST(l.last_cycle - r.cycle AS BIGINT) AS rul,
    CAST(CASE WHEN l.last_cycle - r.cycle <= {cfg.horizon} THEN 1 ELSE 0 END AS BIGINT) AS will_fail_within_horizon,
    {vals}
  FROM {source} r JOIN last l ON r.engine_id = l.engine_id
  WHERE r.cycle IS NOT NULL
),
w AS (
  SELECT engine_id, cycle, rul, will_fail_within_horizon,
    {", ".join(aggs)}
  FROM v
  WINDOW fr AS (PARTITION BY engine_id ORDER BY {FRAME_ORDER} ROWS BETWEEN {w - 1} PRECEDING AND CURRENT ROW)
)
SELECT engine_id, cycle, rul, will_fail_within_horizon,
  [{", ".join(arr)}]::DOUBLE[] AS features
FROM w WHERE {" AND ".join(conds)}
"""


# Reference answer for build_feature_table over a `readings` view.
BUILD_FEATURE_TABLE_SQL = _feature_sql()

# Reference answer for feature_summary over a `readings` view.
FEATURE_SUMMARY_SQL = f"SELECT count(*) AS rows, CAST(84 AS BIGINT) AS num_features FROM ({BUILD_FEATURE_TABLE_SQL})"

# Reference answer for feature_matrix over a `readings` view.
FEATURE_MATRIX_SQL = (
    f"SELECT engine_id, cycle, features, will_fail_within_horizon AS label FROM ({BUILD_FEATURE_TABLE_SQL})"
)


def _latest_sql(cfg: FleetConfig = DEFAULT) -> str:
    arr = []
    aggs = []
    for s in cfg.sensors:
        v = f"CASE WHEN isnan({s}) THEN NULL ELSE {s} END"
        aggs.append(
            f"avg({v}) AS a_{s}, stddev_samp({v}) AS d_{s}, min({v}) AS lo_{s}, max({v}) AS hi_{s}"
        )
        arr += [
            f"CASE WHEN lo_{s} = hi_{s} THEN lo_{s} ELSE a_{s} END",
            f"CASE WHEN n = 1 THEN 0.0 ELSE d_{s} END",
            f"lo_{s}",
            f"hi_{s}",
        ]
    return f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY engine_id ORDER BY {LATEST_FIRST}) AS pos
  FROM readings WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
),
agg AS (
  SELECT engine_id, count(*) AS n, {", ".join(aggs)}
  FROM ranked WHERE pos <= {cfg.window} GROUP BY engine_id
)
SELECT engine_id, [{", ".join(arr)}]::DOUBLE[] AS features
FROM (SELECT DISTINCT engine_id FROM readings WHERE engine_id IS NOT NULL) LEFT JOIN agg USING (engine_id)
"""


# Reference answer for latest_window_features over a `readings` view.
LATEST_WINDOW_FEATURES_SQL = _latest_sql()

# Reference answer for last_n_cycles over a `readings` view.
LAST_N_CYCLES_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY engine_id ORDER BY {LATEST_FIRST}) AS BIGINT) AS position
  FROM readings WHERE engine_id IS NOT NULL AND cycle IS NOT NULL
) WHERE position <= 30
"""

