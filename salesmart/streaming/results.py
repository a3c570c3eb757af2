"""Result tables maintained by micro-batches.

Each batch writes what it changed into new folders and then appends commit
records naming them; readers take, per result and part, the folder of the
newest committed batch. A part is a slice that batches replace on its own
(the current load keeps one part per sheet, so a batch rewrites only the
sheets it touches); a result without parts is replaced whole.

Nothing is overwritten or deleted, so a batch that fails half-way leaves the
previous result intact, and a batch replayed after a restart (Spark re-runs
the last batch whose commit it had not recorded) is recognised by its commit
records and skipped.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMIT_SCHEMA = "name string, part string, batch_id long, path string"
PART_COLUMN = "part_key"


def part_key(value: str) -> str:
    """Folder-safe key of a part value (16 hex digits of its MD5)."""
    return hashlib.md5(value.encode("utf-8")).hexdigest()[:16]


class BatchResults:
    """Results under ``root``, versioned by batch id and part."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(f"{self.root}/_commits")
        except Exception as e:
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    def committed(self, batch_id: int) -> bool:
        commits = self._commits()
        return bool(commits is not None
                    and commits.where(F.col("batch_id") == batch_id).limit(1).count())

    def latest(self, name: str, parts: list[str] | None = None) -> dict[str | None, str]:
        """Newest committed folder of each part of ``name`` (of ``parts`` only,
        if given) that has rows; a result without parts has the single part None."""
        commits = self._commits()
        if commits is None:
            return {}
        rows = commits.where(F.col("name") == name)
        if parts is not None:
            rows = rows.where(F.col("part").isin(*parts))
        newest = (rows.groupBy("part")
                  .agg(F.max_by("path", "batch_id").alias("path")).collect())
        return {r["part"]: r["path"] for r in newest if r["path"] is not None}

    def latest_paths(self) -> dict[str, str]:
        """Newest folder of every result without parts."""
        commits = self._commits()
        if commits is None:
            return {}
        newest = (commits.where(F.col("part").isNull()).groupBy("name")
                  .agg(F.max_by("path", "batch_id").alias("path")).collect())
        return {r["name"]: r["path"] for r in newest}

    def read(self, name: str, schema: T.StructType,
             parts: list[str] | None = None) -> DataFrame | None:
        paths = self.latest(name, parts).values()
        return self.read_paths(schema, paths) if paths else None

    def read_paths(self, schema: T.StructType, paths: Iterable[str | None]) -> DataFrame:
        """The rows of written folders; None stands for a part without rows."""
        found = sorted(p for p in paths if p is not None)
        if not found:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*found)

    def write(self, name: str, df: DataFrame, batch_id: int) -> tuple[str, DataFrame]:
        """Writes a whole result; returns its folder and stored rows."""
        path = f"{self.root}/{name}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        return path, self.spark.read.schema(df.schema).parquet(path)

    def write_parts(self, name: str, df: DataFrame, by: str, parts: list[str],
                    batch_id: int) -> dict[str, str | None]:
        """Writes the rows of ``parts`` (values of column ``by``), one folder
        per part, in one job; returns each part's folder, or None if it has no rows."""
        path = f"{self.root}/{name}/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"
        keys = F.substring(F.md5(F.col(by)), 1, 16)
        (df.withColumn(PART_COLUMN, keys).write.mode("errorifexists")
         .partitionBy(PART_COLUMN).parquet(path))
        found = {r[0] for r in self.spark.read.schema(f"{PART_COLUMN} string").parquet(path)
                 .distinct().collect()}
        return {p: f"{path}/{PART_COLUMN}={part_key(p)}" if part_key(p) in found else None
                for p in parts}

    def commit(self, batch_id: int, entries: list[tuple[str, str | None, str | None]]) -> None:
        """Records (result, part, folder) entries of a finished batch. A part without a
        folder has no rows from then on."""
        rows = [(name, part, batch_id, path) for name, part, path in entries]
        (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists")
         .json(f"{self.root}/_commits/batch={batch_id:012d}-{uuid.uuid4().hex[:8]}"))
