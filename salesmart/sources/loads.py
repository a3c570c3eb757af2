"""Load bookkeeping of the accumulated raw sales table.

``receipt_lines`` keeps every load of every sheet. A later load of a sheet
replaces all of that sheet's earlier rows, including rows it no longer has, and
rows that are identical in every column are one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.plans.sizing import measured
from salesmart.schemas import RAW_SALES


def latest_loads(raw: DataFrame) -> DataFrame:
    """The latest load time of every sheet (map-side combined, one row per sheet)."""
    return raw.groupBy("source_sheet").agg(F.max("loaded_at").alias("loaded_at"))


def latest_rows(raw: DataFrame) -> DataFrame:
    """Rows of the latest load of every sheet, copies included.

    The latest loads (one row per sheet) are matched on sheet and load time as
    typed values."""
    return raw.join(measured(latest_loads(raw)), ["source_sheet", "loaded_at"], "left_semi").select(*raw.columns)


def current_sales_load(raw: DataFrame) -> DataFrame:
    """Rows of the latest load of every sheet, identical rows once.

    The shuffle that removes identical rows hashes on all columns,
    so it spreads evenly however large one sheet is, and it is an explicit
    repartition because copies are rare, so a map-side partial distinct would
    hash every row for almost no reduction.
    """
    return latest_rows(raw).repartition(*raw.columns).distinct()


VALUE_COLUMNS = tuple(f.name for f in RAW_SALES.fields if f.name != "loaded_at")


def sheet_load_changes(raw: DataFrame) -> DataFrame:
    """Per sheet and load: distinct rows, doubled rows, and new, changed and
    removed row numbers against the sheet's previous load.

    Rows are compared through a SHA-256 digest of all their values (NULL and
    ``''`` digest differently), taken where the row is read, so every shuffle
    moves one narrow record per row.
    """
    keys = ["source_sheet", "source_row_number", "loaded_at"]
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in VALUE_COLUMNS])), 256)
    rows = (raw.select(*keys, digest.alias("digest")).groupBy(*keys, "digest")
            .agg(F.count(F.lit(1)).alias("copies")))

    by_sheet = Window.partitionBy("source_sheet").orderBy("loaded_at")
    loads = measured(
        raw.select("source_sheet", "loaded_at").distinct()
        .withColumn("previous_loaded_at", F.lag("loaded_at").over(by_sheet))
        .withColumn("next_loaded_at", F.lead("loaded_at").over(by_sheet)))
    counts = (rows.groupBy("source_sheet", "loaded_at")
              .agg(F.count(F.lit(1)).alias("rows"),
                   F.sum(F.col("copies") - 1).alias("doubled_rows")))

    current = rows.select("source_sheet", "source_row_number",
                          F.col("loaded_at").alias("target_load"), "digest")
    previous = (rows.join(loads.select("source_sheet", "loaded_at", "next_loaded_at"),
                          ["source_sheet", "loaded_at"])
                .where(F.col("next_loaded_at").isNotNull())
                .select("source_sheet", "source_row_number",
                        F.col("next_loaded_at").alias("target_load"),
                        F.col("digest").alias("previous_digest")))
    paired = current.join(previous, ["source_sheet", "source_row_number", "target_load"], "full")
    changes = (paired.groupBy("source_sheet", "target_load")
               .agg(F.count_if(F.col("previous_digest").isNull()).alias("new_rows"),
                    F.count_if(F.col("digest") != F.col("previous_digest")).alias("changed_rows"),
                    F.count_if(F.col("digest").isNull()).alias("removed_rows"))
               .withColumnRenamed("target_load", "loaded_at"))

    return (loads.join(counts, ["source_sheet", "loaded_at"])
            .join(changes, ["source_sheet", "loaded_at"], "left")
            .select("source_sheet", "loaded_at", "previous_loaded_at",
                    F.col("rows").cast("bigint").alias("rows"),
                    F.col("doubled_rows").cast("bigint").alias("doubled_rows"),
                    F.coalesce("new_rows", F.lit(0)).cast("bigint").alias("new_rows"),
                    F.coalesce("changed_rows", F.lit(0)).cast("bigint").alias("changed_rows"),
                    F.coalesce("removed_rows", F.lit(0)).cast("bigint").alias("removed_rows"),
                    F.col("next_loaded_at").isNull().alias("is_current")))
