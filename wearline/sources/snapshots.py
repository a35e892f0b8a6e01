"""A stored table whose keys are replaced one by one, all or nothing.

Every commit writes only the rows it brings, and the keys whose earlier rows
they replace, into folders of its own. The commit counts once its record, one
small JSON file, is written; a run stopped before that leaves the previous
table in place. A reader takes the rows of each key from its latest replacement
on.

Commits are merged in tiers: once ``TIER_COMMITS`` of the latest ones are of a
size, their current rows become one commit. The next tier is ``TIER_COMMITS``
times as large, so a row is written again only a few times, however many commits
follow it, and a reader opens few of them. Folders that a merge replaced stay
for ``KEEP_SECONDS``; then the run that wrote them removes them.

Folders are bucketed by the first key column, so reading a few engines opens
only their buckets. The number of buckets follows the table's size.
"""

from __future__ import annotations

import json
import math
import time
import uuid

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from ..functions.columns import key_place
from .joins import join_small
from .tables import if_present

BUCKET, VERSION = "_bucket", "_version"
ROWS_PER_BUCKET = 5_000_000
TIER_COMMITS = 8
KEEP_SECONDS = 3600
# A commit stands for those from version ``since`` on; the first one of a table has 0.
COMMIT = "version bigint, since bigint, folder string, size bigint, buckets bigint, tag bigint, columns string"


class SnapshotTable:
    """A table under ``root`` whose rows are replaced by ``keys``. One writer at
    a time; readers are never disturbed."""

    def __init__(self, spark: SparkSession, root: str, keys: tuple[str, ...] = ("engine_id",)):
        self.spark = spark
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self._written: set[str] = set()
        self._replaced: list[tuple[float, str]] = []

    def _commits(self) -> list[Row]:
        """Commits the current table consists of, oldest first."""
        log = if_present(lambda: self.spark.read.schema(COMMIT).json(f"{self.root}/commits"))
        if log is None:
            return []
        base = log.where("since = 0").agg(F.max("version")).first()[0] or 0
        current: list[Row] = []
        for commit in log.where(F.col("version") >= base).orderBy(F.desc("version")).collect():
            if not current or commit["version"] < current[-1]["since"]:
                current.append(commit)
        return current[::-1]

    def tag(self) -> int | None:
        """The tag of the latest commit, such as the last applied stream batch."""
        commits = self._commits()
        return commits[-1]["tag"] if commits else None

    def _bucket(self, buckets: int) -> Column:
        return F.least(F.floor(key_place(self.keys[0]) * buckets), F.lit(buckets - 1)).cast("int")

    def _load(self, part: str, commits: list[Row], columns: StructType) -> DataFrame:
        schema = StructType([*columns.fields]).add(VERSION, LongType()).add(BUCKET, IntegerType())
        base = f"{self.root}/{part}"
        paths = [f"{base}/commit={c['folder']}" for c in commits]
        return self.spark.read.schema(schema).option("basePath", base).parquet(*paths).select(*schema.names)

    def _replaced_keys(self, commits: list[Row]) -> DataFrame:
        columns = StructType.fromJson(json.loads(commits[-1]["columns"]))
        return self._load("keys", commits, StructType([columns[k] for k in self.keys]))

    def _rows(self, commits: list[Row], chosen: Column) -> DataFrame:
        """The rows of ``commits`` that none of the later ones among them replaced."""
        columns = StructType.fromJson(json.loads(commits[-1]["columns"]))
        rows = self._load("rows", commits, columns).where(chosen)
        if len(commits) > 1:
            latest = self._replaced_keys(commits[1:]).where(chosen).groupBy(*self.keys).agg(F.max(VERSION).alias("_latest"))
            rows = join_small(rows, latest, self.keys, "left").where(F.col("_latest").isNull() | (F.col(VERSION) >= F.col("_latest")))
        return rows.select(*columns.names)

    def read(self, engines: DataFrame | None = None) -> DataFrame | None:
        """The current rows, or None before the first commit. With ``engines``
        only the buckets that hold their first key column are read; these hold
        other engines too."""
        commits = self._commits()
        if not commits:
            return None
        # Bucket counts only change when the whole table is written.
        chosen = F.lit(True)
        if engines is not None:
            found = engines.select(self._bucket(commits[-1]["buckets"])).distinct().collect()
            chosen = F.col(BUCKET).isin([r[0] for r in found])
        return self._rows(commits, chosen)

    def replace(self, rows: DataFrame, tag: int | None = None, at_most: int | None = None) -> None:
        """Make ``rows`` the whole table. Features, which are wide and costly to
        count, come with ``at_most``, a number of rows they do not exceed; they
        are written by the tasks that made them, each for its few buckets."""
        self._commit(rows, None, 0, rows.count() if at_most is None else at_most, tag, at_most is None)

    def update(
        self, rows: DataFrame, replaced: DataFrame | None = None, tag: int | None = None, at_most: int | None = None
    ) -> None:
        """Add ``rows``; earlier rows with a key in ``replaced`` go."""
        commits = self._commits()
        if not commits:
            self.replace(rows, tag, at_most)
            return
        self._commit(rows, replaced, commits[-1]["version"] + 1, None, tag, at_most is None)
        while self._merge_tier():
            pass

    def _merge_tier(self) -> bool:
        """Write the latest commits of one tier as one, if there are enough."""
        commits, young = self._commits(), []
        tier = _tier(commits[-1])
        while commits and _tier(commits[-1]) <= tier:
            young.insert(0, commits.pop())
        if len(young) < TIER_COMMITS:
            return False
        since = young[0]["since"]
        keys = self._replaced_keys(young).select(*self.keys).distinct() if since else None
        self._commit(self._rows(young, F.lit(True)), keys, since, sum(c["size"] for c in young), young[-1]["tag"])
        now = time.time()
        self._replaced += [(now, c["folder"]) for c in young if c["folder"] in self._written]
        while self._replaced and now - self._replaced[0][0] >= KEEP_SECONDS:
            self._remove(self._replaced.pop(0)[1])
        return True

    def _remove(self, folder: str) -> None:
        """Remove a folder that this object wrote."""
        self._written.remove(folder)
        for part in ("rows", "keys"):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{part}/commit={folder}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)

    def _commit(self, rows: DataFrame, replaced: DataFrame | None, since: int, whole: int | None, tag: int | None, gather: bool = True) -> None:
        """Write one commit. ``whole`` is the table's number of rows, or a bound
        of it, when ``since`` is 0. ``gather`` brings a bucket's rows together."""
        commits = self._commits()
        version = commits[-1]["version"] + 1 if commits else 1
        buckets = commits[-1]["buckets"] if since else max(1, math.ceil(whole / ROWS_PER_BUCKET))
        folder = uuid.uuid4().hex
        if replaced is None:
            replaced = rows.select(*self.keys).limit(0)
        self._written.add(folder)
        size = 0
        for part, df in (("rows", rows), ("keys", replaced.select(*self.keys))):
            # Rebalancing gives a bucket few files and splits one that is large.
            placed = df.withColumn(VERSION, F.lit(version).cast("bigint")).withColumn(BUCKET, self._bucket(buckets))
            path = f"{self.root}/{part}/commit={folder}"
            gathered = placed.hint("rebalance", F.col(BUCKET)) if gather or part == "keys" else placed
            gathered.write.partitionBy(BUCKET).parquet(path)
            size += self.spark.read.schema(placed.schema).parquet(path).count()
        record = [(version, since, folder, size, buckets, tag, rows.schema.json())]
        self.spark.createDataFrame(record, COMMIT).coalesce(1).write.mode("append").json(f"{self.root}/commits")


def _tier(commit: Row) -> int:
    return int(math.log(max(commit["size"], 1), TIER_COMMITS))
