"""Run-scoped table storage.

Every build run writes each table whole into a fresh folder,
``<root>/<layer>/<table>/run=<run id>``, and readers take that run's folder.
Replacing a table therefore never deletes or appends: a rerun writes a new
complete copy, a stopped run leaves the previous copy untouched, and no month
of an earlier run can survive into a later one. Removing old runs is a retention
decision left to the operator of the storage.

A table's copy counts once it is committed: a whole build commits its tables
together at its end, a job that writes one table commits that one. With the commit the
tables' names in the catalog move to the new copies. ``latest_run`` finds the newest copy,
``every_run`` the rows of all of them, for a table that accumulates loads. A commit also
records which input its tables were made from (``input_state``), so a job that only reads a
table can tell whether the stored copy still holds (``made_from``).

Facts and the mart are laid out by ``accounting_month`` (``YYYY-MM``), and
``read_date_range`` adds the month predicate so a date range reads only the
month folders it touches (a filter on the date alone prunes no folder).
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart import __version__
from salesmart.functions import accounting_month
from salesmart.plans import catalog
from salesmart.schemas import MONTH, NAMED_TABLES
from salesmart.session import warehouse_root

#: Hashed keys are most of what is stored; this codec halves them, the default one does not.
STORED = {"compression": "zstd"}
COMMITS = "run_id string, table_name string, path string, written long, inputs string"


def new_run_id() -> str:
    """Sortable, unique run id: UTC time plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"{now}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Tables of one run under a root folder."""

    def __init__(self, spark: SparkSession, root: str, run_id: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.run_id = run_id or new_run_id()

    @classmethod
    def for_session(cls, spark: SparkSession) -> TableStore:
        return cls(spark, warehouse_root(spark))

    def path(self, table: str) -> str:
        layer, _, name = table.partition(".")
        return f"{self.root}/{layer}/{name}/run={self.run_id}"

    def write(self, df: DataFrame, table: str, by_month: bool = False) -> DataFrame:
        """Writes ``df`` as this run's copy of ``table`` and returns the stored
        rows. With ``by_month`` the rows are laid out by accounting month."""
        path = self.path(table)
        if by_month:
            write_by_month(df, path)
            return read_date_range(self.spark, path, df.drop(MONTH).schema)
        df.write.mode("errorifexists").options(**STORED).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace(self, df: DataFrame, table: str, by_month: bool = False,
                inputs: str | None = None) -> DataFrame:
        """Writes ``df`` as ``table`` and commits it as the newest copy."""
        stored = self.write(df, table, by_month)
        self.commit([table], inputs=inputs)
        return stored

    def commit(self, tables: list[str], written: int | None = None,
               inputs: str | None = None) -> None:
        """Records this run's copies of ``tables`` as complete, with the number of rows
        written and the state of the input where they are known; then moves their names."""
        rows = [(self.run_id, t, self.path(t), written, inputs) for t in tables]
        (self.spark.createDataFrame(rows, COMMITS).coalesce(1).write.mode("errorifexists")
         .json(f"{self.root}/_runs/run={self.run_id}-{uuid.uuid4().hex[:8]}"))
        paths = {t: [self.path(t)] for t in tables if t in NAMED_TABLES}
        for table in set(paths) & set(catalog.ACCUMULATING):
            paths[table] = self.copies(self.spark, self.root, table)
        catalog.point_names(self.spark, self.root, paths)

    def made_from(self, table: str, inputs: str) -> TableStore | None:
        """The store of the newest run whose copy of ``table`` was made from input in this state."""
        runs = self.commits(self.spark, self.root).where(
            (F.col("table_name") == table) & F.contains("inputs", F.lit(inputs)))
        newest = runs.agg(F.max("run_id")).first()[0]
        return newest and TableStore(self.spark, self.root, newest)

    @staticmethod
    def commits(spark: SparkSession, root: str) -> DataFrame:
        """One row for each committed copy of a table under ``root``."""
        try:
            return (spark.read.schema(COMMITS).option("recursiveFileLookup", "true")
                    .json(f"{root.rstrip('/')}/_runs"))
        except AnalysisException as e:
            if e.getCondition() == "PATH_NOT_FOUND":
                return spark.createDataFrame([], COMMITS)
            raise

    @classmethod
    def latest_run(cls, spark: SparkSession, root: str, table: str | None = None
                   ) -> TableStore | None:
        """The store of the newest run that committed ``table`` (by default: any
        table) under ``root``, if there is one."""
        runs = cls.commits(spark, root)
        if table is not None:
            runs = runs.where(F.col("table_name") == table)
        newest = runs.agg(F.max("run_id")).first()[0]
        return None if newest is None else cls(spark, root, newest)

    @classmethod
    def copies(cls, spark: SparkSession, root: str, table: str) -> list[str]:
        """The folders of all committed copies of ``table``, oldest first."""
        own = cls.commits(spark, root).where(F.col("table_name") == table)
        return sorted(r["path"] for r in own.select("path").distinct().collect())

    @classmethod
    def current_paths(cls, spark: SparkSession, root: str) -> dict[str, list[str]]:
        """For each table with a committed copy, the folders its name stands for."""
        newest = cls.commits(spark, root).groupBy("table_name").agg(F.max_by("path", "run_id"))
        return {table: cls.copies(spark, root, table) if table in catalog.ACCUMULATING else [path]
                for table, path in newest.collect() if table in NAMED_TABLES}

    @classmethod
    def every_run(cls, spark: SparkSession, root: str, table: str, schema: T.StructType
                  ) -> DataFrame:
        """The rows of all committed copies of ``table``, one copy for each load."""
        paths = cls.copies(spark, root, table)
        return (spark.read.schema(schema).parquet(*paths) if paths
                else spark.createDataFrame([], schema))

    def read(self, table: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(table))


def input_state(spark: SparkSession, folder: str, *names: str) -> str:
    """A short text that changes when a file of these input tables, or this library, does.

    Only the files' names, sizes and times are read."""
    states = []
    for name in names:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/{name}.parquet").select(
            F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)").alias("file"))
        n, total = files.agg(F.count("*"), F.sum("file")).first()
        states.append(f"{name}={__version__}:{n}:{total or 0};")
    return "".join(states)


def gather_months(df: DataFrame) -> DataFrame:
    """Rows gathered by accounting month, which is added as a column. A month then has few files
    however many tasks made its rows; adaptive execution splits a busy month over several tasks."""
    return df.withColumn(MONTH, accounting_month("accounting_date")).hint("rebalance", F.col(MONTH))


def write_by_month(df: DataFrame, path: str) -> None:
    """Writes rows into one folder per accounting month of a new path. They are gathered by month
    first, unless they have the month already."""
    ((df if MONTH in df.columns else gather_months(df))
     .write.mode("errorifexists").options(**STORED).partitionBy(MONTH).parquet(path))


def read_date_range(spark: SparkSession, path: str, schema,
                    start: dt.date | None = None, end: dt.date | None = None) -> DataFrame:
    """Rows of a month-laid-out table with ``start <= accounting_date < end``
    (either bound optional), reading only the month folders the range touches."""
    full = schema
    if MONTH not in schema.fieldNames():
        full = T.StructType([*schema.fields, T.StructField(MONTH, T.StringType())])
    df = spark.read.schema(full).parquet(path)
    if start is not None:
        df = df.where((F.col(MONTH) >= start.strftime("%Y-%m"))
                      & (F.col("accounting_date") >= F.lit(start)))
    if end is not None:
        last = end - dt.timedelta(days=1)
        df = df.where((F.col(MONTH) <= last.strftime("%Y-%m"))
                      & (F.col("accounting_date") < F.lit(end)))
    return df.select(*[c for c in schema.fieldNames() if c != MONTH])
