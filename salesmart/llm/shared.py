"""What the operators of this package have in common: reading tables, keeping
intermediate tables in the shared folder, and splitting documents by their id."""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def shared_path(spark: SparkSession, name: str) -> str:
    """A new path under the shared folder that ``spark.checkpoint.dir`` names."""
    return f"{checkpoint_dir(spark)}/salesmart-llm/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared folder and returns the written rows.

    Later steps then start from files that every executor can read again, and
    Spark plans them from the real sizes. The files stay until the owner of the
    shared folder clears it, as the returned DataFrames are lazy.
    """
    path = shared_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores before it until no column is called so."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def small_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets Spark hand Python at most so many rows at once, from now on.

    Whole texts are long: the usual 10,000 rows are copied several times on their
    way to Python and would take much of an executor's memory."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def remainder(column: str, parts: int) -> Column:
    """crc32 of a column's text, modulo ``parts``: a split that never changes."""
    return F.crc32(F.col(column).cast("string")) % parts


def offsets(lengths) -> np.ndarray:
    """Start of each piece when pieces of these lengths lie one after another."""
    ends = np.cumsum(np.asarray(lengths, dtype=np.int64))
    return np.concatenate(([0], ends)).astype(np.int64)
