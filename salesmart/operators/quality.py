"""Data-quality checks and constraint reports.

The nine checks read staging, so excluded lines count too. A comparison
involving NULL is not a failure, and severity is only a label: an ``error``
count does not stop later jobs. All nine are counted in a single aggregation
over staging (one scan); a check that passes still has its row with 0.

Spark's Parquet tables do not enforce keys or NOT NULL, so the warehouse's
constraints are queries returning violations (``null_violations``,
``duplicate_keys``, ``orphan_keys``); the build stops before writing when one
is non-empty.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import receipt_id


@dataclass(frozen=True)
class Check:
    name: str
    severity: str
    comment: str
    count: Callable[[], Column]


def _count_if(cond: Callable[[], Column]) -> Callable[[], Column]:
    return lambda: F.count_if(cond())


def _d() -> Column:
    return F.col("accounting_date")

CHECKS: tuple[Check, ...] = (
    Check("sales_rows_outside_expected_month", "warning",
          "Rows whose accounting_date is outside the month and year of their source sheet.",
          _count_if(lambda: (F.month(_d()) != F.col("expected_month"))
                    | (F.year(_d()) != F.col("source_year")))),
    Check("multi_accounting_date_receipts", "warning",
          "Receipt natural keys having more than one accounting_date.",
          lambda: F.count_distinct(F.when(F.col("accounting_dates_count") > 1,
                                          F.col("receipt_nk")))),
    Check("negative_amount_rows", "info",
          "Negative net_amount rows, mostly technical rounding rows.",
          _count_if(lambda: F.col("net_amount") < 0)),
    Check("modifier_lines_in_dish_source_field", "warning",
          "Rows where the source dish field contains a modifier rather than a standalone dish.",
          _count_if(lambda: F.col("is_modifier"))),
    Check("classified_non_dish_line_items", "info",
          "Rows classified as modifier, promotion, staff, service charge, or marketing "
          "instead of regular dish sales.",
          _count_if(lambda: F.col("line_item_type") != "dish")),
    Check("closed_before_opened", "error", "Rows where closed_at is earlier than opened_at.",
          _count_if(lambda: F.col("closed_at") < F.col("opened_at"))),
    Check("opened_hour_mismatch", "error", "Rows where opened_hour does not match opened_at hour.",
          _count_if(lambda: F.col("opened_hour") != F.hour("opened_at"))),
    Check("closed_hour_mismatch", "error", "Rows where closed_hour does not match closed_at hour.",
          _count_if(lambda: F.col("closed_hour") != F.hour("closed_at"))),
    Check("excluded_zero_versions", "info",
          "Zero technical versions excluded from analytical facts.",
          _count_if(lambda: F.col("exclude_from_marts"))),
)

CHECKS_BY_NAME = {c.name: c for c in CHECKS}


def with_expected_month(stg: DataFrame, specs: DataFrame) -> DataFrame:
    """Adds the month each line's sheet covers (NULL for an unconfigured sheet).
    The sheet configuration does not grow with the data; Spark broadcasts it
    from its measured size."""
    months = specs.select(F.col("sheet_name").alias("source_sheet"),
                          F.col("source_month").alias("expected_month"))
    return stg.join(months, "source_sheet", "left")


def run_checks(stg: DataFrame, specs: DataFrame | None,
               checks: tuple[Check, ...] = CHECKS) -> DataFrame:
    """One row per check: ``check_name``, ``severity``, ``failed_rows``, ``comment``.
    Only the check of the expected month needs ``specs``."""
    counts = (stg if specs is None else with_expected_month(stg, specs)).agg(
        *[c.count().alias(c.name) for c in checks])
    return check_rows(counts, checks)


def check_rows(counts: DataFrame, checks: tuple[Check, ...] = CHECKS) -> DataFrame:
    """One row per check from a single row with a count named after each."""
    rows = F.array(*[F.struct(F.lit(c.name).alias("check_name"),
                              F.lit(c.severity).alias("severity"),
                              F.col(c.name).cast("int").alias("failed_rows"),
                              F.lit(c.comment).alias("comment"))
                     for c in checks])
    return counts.select(F.inline(rows))


def check_results(stg: DataFrame, specs: DataFrame, checked_at) -> DataFrame:
    """All nine checks stamped with ``checked_at``."""
    return run_checks(stg, specs).withColumn("checked_at", F.lit(checked_at).cast("timestamp"))


def receipt_multi_accounting_date(stg: DataFrame) -> DataFrame:
    """Every line of a receipt spanning more than one date, kept or excluded."""
    return (stg.where(F.col("accounting_dates_count") > 1)
            .select(receipt_id().alias("receipt_id"), "receipt_number", "accounting_date",
                    "opened_at", "closed_at", "dish_name", "dish_qty", "guest_qty", "net_amount",
                    "exclude_from_marts", "dq_issue", "source_sheet", "source_row_number"))


def modifier_dish_lines(stg: DataFrame) -> DataFrame:
    """Every line whose dish field holds a modifier, whatever its type."""
    return (stg.where(F.col("is_modifier"))
            .select(receipt_id().alias("receipt_id"), "receipt_number", "accounting_date",
                    "opened_at", "dish_name", "category_name", "dish_qty", "net_amount",
                    "source_sheet", "source_row_number"))


def null_violations(tables: dict[str, DataFrame], required: dict[str, tuple[str, ...]]) -> DataFrame:
    """One row per required (table, column) with its NULL count, 0 included.
    One aggregation per table."""
    parts = []
    for table, columns in required.items():
        counts = tables[table].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        rows = F.array(*[F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                                  F.col(c).cast("bigint").alias("null_rows")) for c in columns])
        parts.append(counts.select(F.inline(rows)))
    return _union(parts)


def duplicate_keys(tables: dict[str, DataFrame],
                   keys: dict[str, tuple[tuple[str, ...], ...]]) -> DataFrame:
    """One row per repeated key value; a key with a NULL part never conflicts.
    Each check is a map-side-combined count over the key columns only."""
    parts = []
    for table, table_keys in keys.items():
        for key in table_keys:
            repeated = (tables[table].select(*key).dropna().groupBy(*key)
                        .agg(F.count(F.lit(1)).alias("occurrences"))
                        .where(F.col("occurrences") > 1))
            parts.append(repeated.select(
                F.lit(table).alias("table_name"), F.lit(",".join(key)).alias("key_columns"),
                F.concat_ws("|", *[F.col(k).cast("string") for k in key]).alias("key_value"),
                "occurrences"))
    return _union(parts)


def orphan_keys(tables: dict[str, DataFrame],
                references: tuple[tuple[str, str, str, str], ...]) -> DataFrame:
    """One row per reference (child table, column, parent table, parent id):
    child rows whose non-NULL value has no parent row; NULL passes.
    Rows are counted per value first, so a value that most rows share joins once."""
    parts = []
    for child, column, parent, parent_id in references:
        ids = tables[parent].select(F.col(parent_id).alias(column))
        orphans = (tables[child].where(F.col(column).isNotNull())
                   .groupBy(column).agg(F.count(F.lit(1)).alias("n"))
                   .join(ids, column, "left_anti"))
        parts.append(orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows")).select(
            F.lit(child).alias("child_table"), F.lit(column).alias("child_column"),
            F.lit(parent).alias("parent_table"), "orphan_rows"))
    return _union(parts)


# Every Unicode white space character, no-break spaces included.
WHITE_SPACE = (r"[\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
               r"\x{202F}\x{205F}\x{3000}]+")


def normal_name(col: Column) -> Column:
    """Upper case with every white-space run made one space, outer spaces removed."""
    return F.trim(F.regexp_replace(F.upper(col), WHITE_SPACE, " "))


def dimension_name_variants(dims: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Members of a dimension whose names differ only by case or white space.
    ``dims`` maps a dimension label to (dimension frame, name column)."""
    names = _union([df.select(F.lit(label).alias("dimension"), F.col(col).alias("name"))
                    for label, (df, col) in dims.items()]).distinct()
    return (names.groupBy("dimension", normal_name(F.col("name")).alias("normal_name"))
            .agg(F.count(F.lit(1)).cast("int").alias("variants"),
                 F.sort_array(F.collect_list("name")).alias("names"))
            .where(F.col("variants") > 1))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Warehouse constraints, by the table names the reports use.

REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "sales_lines_raw": ("source_sheet", "source_year", "source_row_number", "loaded_at"),
    "daily_plan_raw": ("source_row_number", "loaded_at"),
    "stg_sales_lines": ("receipt_line_id", "receipt_nk", "source_sheet", "source_year",
                        "source_row_number", "line_item_type", "is_modifier",
                        "exclude_from_marts"),
    "fact_receipt_line": ("receipt_line_id", "receipt_id", "accounting_date", "line_item_type",
                          "is_modifier", "is_zero_amount", "is_negative_amount", "source_sheet",
                          "source_row_number"),
    "fact_receipt": ("receipt_id", "accounting_date"),
    "fact_daily_plan_channel": ("plan_id", "accounting_date", "plan_channel"),
    "daily_plan_fact": ("accounting_date",),
}

UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "stg_sales_lines": (("receipt_line_id",),),
    "dim_order_type": (("order_type_id",), ("order_type_name",)),
    "dim_category": (("category_id",), ("category_name",)),
    "dim_dish": (("dish_id",), ("dish_name", "category_id")),
    "dim_modifier": (("modifier_id",), ("modifier_name", "category_id")),
    "fact_receipt_line": (("receipt_line_id", "accounting_date"),),
    "fact_receipt": (("receipt_id", "accounting_date"),),
    "fact_daily_plan_channel": (("plan_id", "accounting_date"), ("accounting_date", "plan_channel")),
    "daily_plan_fact": (("accounting_date",),),
}

# (child table, child column, parent table, parent id column)
REFERENCES: tuple[tuple[str, str, str, str], ...] = (
    ("dim_dish", "category_id", "dim_category", "category_id"),
    ("dim_modifier", "category_id", "dim_category", "category_id"),
    ("fact_receipt_line", "dish_id", "dim_dish", "dish_id"),
    ("fact_receipt_line", "modifier_id", "dim_modifier", "modifier_id"),
    ("fact_receipt_line", "category_id", "dim_category", "category_id"),
    ("fact_receipt_line", "order_type_id", "dim_order_type", "order_type_id"),
    ("fact_receipt", "order_type_id", "dim_order_type", "order_type_id"),
)
