"""Failed engines that once looked most like a running engine does now."""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, FleetConfig
from ..functions.columns import is_finite
from ..operators import training as T
from ..operators.latest import latest_window_features
from ..operators.rolling import rolling_features
from ..session import checkpoint_cut
from ..sources.joins import join_small
from ..sources.tables import read_readings, read_removals
from .workshop import spikes_of, without_spikes

FOUND = "engine_id long, past_engine_id long, squared double, past_cycle long"
POINTS_AT_ONCE = 256
ROUNDING = 1e-12  # relative error allowed to squared distances by a matrix product


class Found(NamedTuple):
    """Past rows found for points, which are given by their place."""

    point: np.ndarray
    engine: np.ndarray
    squared: np.ndarray
    cycle: np.ndarray

    def nearest(self, k: int) -> "Found":
        """The nearest row of each of a point's ``k`` nearest engines; of equally
        near rows the one with the largest cycle."""
        rows = self.at(np.lexsort((-self.cycle, self.squared, self.engine, self.point)))
        new = np.ones(len(rows.point), bool)
        new[1:] = (rows.point[1:] != rows.point[:-1]) | (rows.engine[1:] != rows.engine[:-1])
        rows = rows.at(new)
        rows = rows.at(np.lexsort((rows.engine, rows.squared, rows.point)))
        return rows.at(np.arange(len(rows.point)) - np.searchsorted(rows.point, rows.point) < k)

    def at(self, index: np.ndarray) -> "Found":
        return Found(*[part[index] for part in self])


def nearest_engines(past: DataFrame, ids: np.ndarray, points: np.ndarray, k: int) -> DataFrame:
    """Candidates for the ``k`` engines of ``past`` (engine_id, cycle, point)
    nearest to each of ``points``, an engine being as near as its nearest row.

    Each task keeps the ``k`` nearest engines among its own rows. An engine that
    is among the nearest of all is so in the task with its nearest row as well,
    so the candidates hold the full answer.

    A matrix product gives the distances of many points and rows at once, up to
    rounding. It only selects rows; their distances are then taken exactly.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = Found(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64))
        limits = np.full(len(points), np.inf)
        for batch in batches:
            if not len(batch):
                continue
            order = np.argsort(batch.column(0).to_numpy(), kind="stable")
            engines, cycles = batch.column(0).to_numpy()[order], batch.column(1).to_numpy()[order]
            rows = batch.column(2).flatten().to_numpy().reshape(len(batch), -1)[order]
            starts = np.flatnonzero(np.append(True, engines[1:] != engines[:-1]))
            lengths = np.diff(np.append(starts, len(engines)))
            # Distances from a common middle are small, and so is their rounding.
            middle = rows.mean(axis=0)
            near, norms = rows - middle, ((rows - middle) ** 2).sum(axis=1)
            found = [held]
            for first in range(0, len(points), POINTS_AT_ONCE):
                some = points[first : first + POINTS_AT_ONCE] - middle
                own = (some**2).sum(axis=1)
                apart = (-2 * some) @ near.T
                apart += norms
                apart += own[:, None]
                slack = ROUNDING * (own + norms.max())
                of_engine = np.minimum.reduceat(apart, starts, axis=1)
                limit = limits[first : first + POINTS_AT_ONCE]
                if len(starts) >= k:
                    np.minimum(limit, np.partition(of_engine, k - 1, axis=1)[:, k - 1] + slack, out=limit)
                point, engine = np.nonzero(of_engine <= (limit + slack)[:, None])
                # All rows of these engines, then those that may be the nearest.
                length = lengths[engine]
                row = np.repeat(starts[engine] - np.cumsum(length) + length, length) + np.arange(length.sum())
                highest = np.repeat(of_engine[point, engine] + 2 * slack[point], length)
                point = np.repeat(point, length)
                maybe = apart[point, row] <= highest
                point, row = point[maybe] + first, row[maybe]
                gap = rows[row] - points[point]
                found.append(Found(point, engines[row], np.einsum("ij,ij->i", gap, gap), cycles[row]))
            held = Found(*map(np.concatenate, zip(*found))).nearest(k)
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids[held.point]), pa.array(held.engine), pa.array(held.squared), pa.array(held.cycle)],
            names=[f.split()[0] for f in FOUND.split(", ")],
        )

    return past.select("engine_id", "cycle", "point").mapInArrow(run, FOUND)


def similar_past_failures(
    spark: SparkSession, tables: str, k: int = 5, cfg: FleetConfig = DEFAULT, at_once: int = 10_000
) -> DataFrame:
    """For every running engine, the ``k`` failed engines that once looked most
    like it, how long they lasted from then on, and why they failed.

    Looks are the window statistics, each in units of its spread over the fleet,
    without sensor spikes. Running engines are compared with all past rows in
    blocks of ``at_once``, with one pass over these rows for each block.
    """
    names = cfg.feature_names()
    readings = checkpoint_cut(without_spikes(spikes_of(read_readings(spark, tables), cfg), cfg))
    removals = checkpoint_cut(read_removals(spark, tables))
    features = checkpoint_cut(rolling_features(readings, cfg, with_labels=False))
    scale_of = {r["feature"]: r["scale"] for r in T.scaling_stats(features, names).collect()}
    point: Column = F.array(*[F.col(n) / F.lit(scale_of.get(n, 1.0)) for n in names])

    failed = removals.where("failed").select("engine_id", "removal_cycle", "cause")
    rows = join_small(features, failed, ["engine_id"], salt_col="cycle").where("cycle <= removal_cycle")
    past = checkpoint_cut(rows.select("engine_id", "cycle", point.alias("point")))
    now = latest_window_features(join_small(readings, removals.select("engine_id"), ["engine_id"], "left_anti", salt_col="cycle"), cfg)
    # Stored first, since a filter on the points would repeat their whole expression.
    points = checkpoint_cut(now.select("engine_id", point.alias("point")))
    running = points.where(F.forall("point", lambda v: F.coalesce(is_finite(v), F.lit(False))))
    ranked = checkpoint_cut(T.global_rank(running, "engine_id"))

    found = [spark.createDataFrame([], FOUND)]
    for first in range(0, ranked.count(), at_once):
        block = ranked.where(F.col("rank").between(first + 1, first + at_once)).select("engine_id", "point").toArrow()
        matrix = block["point"].combine_chunks().flatten().to_numpy().reshape(len(block), len(names))
        found.append(checkpoint_cut(nearest_engines(past, block["engine_id"].to_numpy(), matrix, k)))
    nearest = reduce(DataFrame.unionByName, found).groupBy("engine_id", "past_engine_id").agg(
        F.min(F.struct("squared", (-F.col("past_cycle")).alias("back"))).alias("best")
    )
    place = F.row_number().over(Window.partitionBy("engine_id").orderBy("best.squared", "past_engine_id"))
    top = nearest.withColumn("rank", place.cast("bigint")).where(F.col("rank") <= k)
    return top.join(failed.withColumnRenamed("engine_id", "past_engine_id"), "past_engine_id").select(
        "engine_id", "rank", "past_engine_id", F.sqrt("best.squared").alias("distance"), (-F.col("best.back")).alias("past_cycle"),
        (F.col("removal_cycle") + F.col("best.back")).alias("cycles_left"), "cause",
    )
