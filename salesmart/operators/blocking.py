"""Rows that would stop the warehouse build, and the cells to mend in them.

Typing reads strictly: one bad cell fails the whole build, and the error names one cell at
most. Here the same cells are tried instead of read, so every bad one is listed at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import parse_date, parse_integer, parse_timestamp
from salesmart.functions.columns import (DATE_PREFIX, unreadable_integer, unreadable_measure,
                                         unreadable_time)
from salesmart.operators import staging
from salesmart.operators.plan import PLAN_AMOUNTS
from salesmart.plans.sizing import measured

INVALID, UNDATED, REPEATED = "invalid_value", "missing_date", "repeated_plan_date"
ROW = ("source_sheet", "source_row_number", "loaded_at")


def _bad_cells(tests: dict[str, Column]) -> Column:
    """The names of the columns whose test holds."""
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in tests.items()]))


def unreadable_sales_cells() -> Column:
    """Columns of a raw sales row whose text typing cannot read."""
    return _bad_cells(
        {c: unreadable_time(c) for c in ("accounting_date", "opened_at", "closed_at")}
        | {"receipt_number": unreadable_integer("receipt_number", "bigint")}
        | {c: unreadable_integer(c) for c in ("opened_hour", "closed_hour")}
        | {c: unreadable_measure(c) for c in staging.MEASURES})


def unreadable_plan_cells() -> Column:
    """Columns of a raw plan row whose text typing cannot read. Amounts of rows without a day,
    such as the month's total, are not read."""
    dated = F.coalesce(F.col("accounting_date").rlike(DATE_PREFIX), F.lit(False))
    return _bad_cells({"accounting_date": unreadable_time("accounting_date")}
                      | {c: dated & unreadable_measure(c) for c in PLAN_AMOUNTS})


def blocked_sales(current: DataFrame) -> DataFrame:
    """The rows of a current sales load that stop the build, with ``reason`` and ``cells``.

    A row is undated if it has no accounting date and its receipt does not set it aside as a
    copy without value. Rows with an unreadable cell do not count for receipts, and copies of a
    row count once. Only the lines of receipts that have an undated row are added up.
    """
    tried = current.withColumn("cells", unreadable_sales_cells())
    readable = tried.where(F.size("cells") == 0).drop("cells")
    key = staging.receipt_key("source_year", parse_integer("receipt_number", "bigint"),
                              parse_timestamp("opened_at"))
    undated = readable.where(parse_date("accounting_date").isNull()).withColumn("receipt_nk", key)
    lines = staging.key_receipts(staging.type_with_digest(readable.drop("_row"))).join(
        measured(undated.select("receipt_nk").distinct()), "receipt_nk", "left_semi")
    flags = staging.zero_version_flags(staging.receipt_versions(lines.distinct()))
    kept = flags.where(F.col("accounting_date").isNull() & ~F.col("exclude_from_marts")).select("receipt_nk")
    undated = undated.join(kept, "receipt_nk", "left_semi").select(*current.columns)
    return (tried.where(F.size("cells") > 0).withColumn("reason", F.lit(INVALID))
            .unionByName(undated.withColumns({"reason": F.lit(UNDATED),
                                              "cells": F.array(F.lit("accounting_date"))})))


def blocked_plan(raw_plan: DataFrame) -> DataFrame:
    """The plan rows that stop the build, with ``reason`` and ``cells``: unreadable ones, and
    all rows of a day that several readable rows plan."""
    tried = raw_plan.withColumn("cells", unreadable_plan_cells())
    day = Window.partitionBy("day")
    repeated = (tried.where(F.size("cells") == 0).withColumn("day", parse_date("accounting_date"))
                .where(F.col("day").isNotNull()).withColumn("rows", F.count(F.lit(1)).over(day))
                .where(F.col("rows") > 1).select(*raw_plan.columns))
    return (tried.where(F.size("cells") > 0).withColumn("reason", F.lit(INVALID))
            .unionByName(repeated.withColumns({"reason": F.lit(REPEATED),
                                               "cells": F.array(F.lit("accounting_date"))})))


def findings(sales: DataFrame, plan_days: DataFrame) -> DataFrame:
    """One row for each cell to mend in blocked rows, with its text as it stands."""
    parts = []
    for table, rows in (("receipt_lines", sales),
                        ("plan_days", plan_days.withColumn("source_sheet", F.lit(None).cast("string")))):
        texts = [f.name for f in rows.schema if f.dataType.simpleString() == "string"]
        value = F.coalesce(*[F.when(F.col("column_name") == c, F.col(c)) for c in texts])
        parts.append(rows.withColumn("column_name", F.explode("cells")).select(
            F.lit(table).alias("source_table"), *ROW, "column_name", "reason", value.alias("value")))
    return parts[0].unionByName(parts[1])


def set_aside(sales: DataFrame, plan_days: DataFrame) -> DataFrame:
    """Blocked rows as the quarantine table keeps them: one row each, with its reason, the columns
    to mend, all cells as they stand, and the accounting date if that can be read."""
    parts = []
    date = F.when(F.col("accounting_date").rlike(DATE_PREFIX),
                  F.col("accounting_date").try_cast("timestamp_ntz").cast("date"))
    for table, rows in (("receipt_lines", sales), ("plan_days", plan_days.withColumns(
            {"source_sheet": F.lit(None).cast("string"), "source_year": F.lit(None).cast("int")}))):
        texts = [f.name for f in rows.schema if f.dataType.simpleString() == "string"
                 and f.name not in ("source_sheet", "reason")]
        cells = F.map_from_arrays(F.array(*map(F.lit, texts)), F.array(*texts))
        parts.append(rows.select(F.lit(table).alias("source_table"), "source_sheet", "source_year",
                                 "source_row_number", "loaded_at", date.alias("accounting_date"), "reason",
                                 F.col("cells").alias("columns_to_mend"), cells.alias("cells")))
    return parts[0].unionByName(parts[1])


def with_rows_set_aside(mart: DataFrame, quarantine: DataFrame) -> DataFrame:
    """The mart with the number of rows missing from each date; dates that only such rows have are added."""
    missing = quarantine.where(F.col("accounting_date").isNotNull()).groupBy("accounting_date").agg(
        F.count(F.lit(1)).alias("quarantined_rows"))
    return mart.join(missing, "accounting_date", "full").withColumn(
        "quarantined_rows", F.coalesce("quarantined_rows", F.lit(0).cast("long")))
