"""Readers for the fleet tables stored as Parquet under one folder.

Each table lives at ``<folder>/<name>.parquet``. Readers declare nothing about
the data beyond its column names; filters and projections applied later are
pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import MEASURE_COLS

READING_COLS: tuple[str, ...] = ("engine_id", "cycle") + MEASURE_COLS + ("received_at",)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table; a missing table is an error, never empty."""
    return spark.read.parquet(table_path(folder, name))


def if_present(read: Callable[[], DataFrame]) -> DataFrame | None:
    """``read()``, or None when its path does not exist yet. Any other failure,
    such as storage that cannot be reached, is raised."""
    try:
        return read()
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def read_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Sensor readings with the 27 columns in their fixed order and types."""
    df = read_table(spark, folder, "readings")
    return df.select(
        F.col("engine_id").cast("bigint").alias("engine_id"),
        F.col("cycle").cast("bigint").alias("cycle"),
        *[F.col(c).cast("double").alias(c) for c in MEASURE_COLS],
        F.col("received_at").cast("timestamp").alias("received_at"),
    )


def read_sensor_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_lines").select("source_file", "line_no", "line")


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sensor_archives").select(
        "path", "modification_time", "length", "content"
    )


def read_markers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ingest_markers").select("archive_path", "marked_at")


def read_removals(spark: SparkSession, folder: str) -> DataFrame:
    """Workshop records of removed engines, one row per engine."""
    return read_table(spark, folder, "engine_removals").select("engine_id", "removal_cycle", "failed", "cause", "removed_at")


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "predict_requests").select("request_id", "received_at", "body")


def read_model_versions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_versions")


def read_model_weights(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "model_weights")
