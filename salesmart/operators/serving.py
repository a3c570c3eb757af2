"""Publishing the mart to the serving store.

The serving copy holds the four measures as doubles and the receipt count as
a long, NULLs kept, one row per date, stamped with the publish time. A store
that replaces rows by key keeps the newest ``loaded_at`` per date;
``latest_per_key`` is that collapse for overlapping publications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

MEASURES = ("planned_total_amount", "fact_amount", "plan_fact_delta", "plan_completion_rate")


def serving_projection(mart: DataFrame) -> DataFrame:
    """Measures as the nearest double, count as long, ordered by date."""
    return (mart.select("accounting_date", *[F.col(m).cast("double").alias(m) for m in MEASURES],
                        F.col("receipt_count").cast("bigint").alias("receipt_count"))
            .orderBy("accounting_date"))


def publish_mart(mart: DataFrame, path: str, published_at) -> tuple[DataFrame, int]:
    """Writes the serving copy to a new ``path`` and returns the stored rows
    and the number of rows written (counted while writing, not by a second pass)."""
    rows = serving_projection(mart).withColumn("loaded_at",
                                               F.lit(published_at).cast("timestamp"))
    written = Observation("published")
    rows.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
    stored = mart.sparkSession.read.schema(rows.schema).parquet(path)
    return stored, int(written.get["rows"])


def latest_per_key(df: DataFrame, key: str | list[str], version: str = "loaded_at") -> DataFrame:
    """The newest row per key by ``version``; ties broken by the row's values so
    the result is deterministic."""
    keys = [key] if isinstance(key, str) else list(key)
    tie = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c != version]
    order = Window.partitionBy(*keys).orderBy(F.col(version).desc_nulls_last(), *tie)
    return (df.withColumn("_rank", F.row_number().over(order))
            .where(F.col("_rank") == 1).drop("_rank"))
