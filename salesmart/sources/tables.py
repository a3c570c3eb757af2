"""Reading the raw input tables and bringing frames to a fixed schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

RAW_INPUTS = ("receipt_lines", "plan_days", "sheet_rows", "sheet_specs")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet input table, ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def conform_columns(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the schema's columns in its order: missing ones are NULL, extra
    ones dropped, present ones cast to the schema's type. Duplicates are kept."""
    present = set(df.columns)
    return df.select([
        (F.col(f"`{f.name}`") if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def union_sources(dfs: list[DataFrame]) -> DataFrame:
    """Appends frames by column name, keeping duplicates; a column missing
    from one frame is NULL there."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def load_raw(df: DataFrame, schema: T.StructType, loaded_at) -> DataFrame:
    """Rows ready for a raw table: the schema's columns in order (text kept
    as text, provenance cast), stamped with the load time."""
    return conform_columns(df.withColumn("loaded_at", F.lit(loaded_at).cast("timestamp")), schema)
