"""Sheets of exported workbooks to raw rows.

``sheet_rows`` holds one row per workbook sheet row: (workbook, sheet,
row_index, cells), an empty cell being NULL. ``sheet_specs`` names the sheets
to read, their kind (``sales`` or ``plan``), year and month, header row and
landing file. Headers are matched by exact text and may come in any order,
with extra columns; cell *i* belongs to header *i*.

The header layout of each workbook sheet is a small table (one row per sheet
of each workbook); it is validated on the driver, which also proves its size,
and then broadcast, so turning data rows into raw rows is a map-side select.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.plans.sizing import measured
from salesmart.plans.validation import ValidationError
from salesmart.schemas import PLAN_AVERAGES, RAW_PLAN, RAW_SALES

# Sales sheet headers as the till exports them, and the raw column each fills.
SALES_HEADERS: tuple[tuple[str, str], ...] = (
    ("Учетный день", "accounting_date"),
    ("Номер чека", "receipt_number"),
    ("Время открытия", "opened_at"),
    ("Час открытия", "opened_hour"),
    ("Время закрытия", "closed_at"),
    ("Час закрытия", "closed_hour"),
    ("Блюдо", "dish_name"),
    ("Категория блюда", "category_name"),
    ("Тип заказа", "order_type_name"),
    ("Количество блюд", "dish_qty"),
    ("Количество гостей", "guest_qty"),
    ("Сумма со скидкой, р.", "net_amount"),
)

# Plan sheet headers and the raw column each fills; the first occurrence maps.
PLAN_HEADERS: tuple[tuple[str, str], ...] = (
    ("Учетный день", "accounting_date"),
    ("План на день", "planned_total_amount"),
    ("Ресторан", "restaurant"),
    ("БАНКЕТ НАШ", "banquet_own"),
    ("Банкет C&B", "banquet_cb"),
    ("Агрегатор", "aggregator"),
    ("Самовывоз", "pickup"),
    ("Доставка", "delivery"),
)

HEADERS_BY_KIND = {"sales": SALES_HEADERS, "plan": PLAN_HEADERS}


def _expected(kind: Column) -> Column:
    sales = F.array(*[F.lit(h) for h, _ in SALES_HEADERS])
    plan = F.array(*[F.lit(h) for h, _ in PLAN_HEADERS])
    return F.when(kind == "sales", sales).when(kind == "plan", plan)


def _headers(sheet_rows: DataFrame, specs: DataFrame, kind: str | None = None) -> DataFrame:
    """One row per configured sheet of every workbook, with the cells of its header row.

    Only header rows carry their cells on; the others just show that the sheet exists."""
    spec = specs.select(F.col("sheet_name").alias("sheet"), "sheet_kind", "source_year",
                        "header_row")
    if kind is not None:
        spec = spec.where(F.col("sheet_kind") == kind)
    sheet = ["workbook", "sheet"]
    present = sheet_rows.select(*sheet).distinct().join(spec, "sheet")
    found = sheet_rows.join(spec, "sheet").where(F.col("row_index") == F.col("header_row"))
    columns = [*sheet, "sheet_kind", "source_year", "header_row"]
    return (present.select(*columns, F.lit(None).cast("array<string>").alias("cells"),
                           F.lit(False).alias("found"))
            .unionByName(found.select(*columns, "cells", F.lit(True).alias("found")))
            .groupBy(*columns).agg(F.max("cells").alias("header"),
                                   F.bool_or("found").alias("header_found")))


def _header_report(headers: DataFrame) -> DataFrame:
    header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
    expected = _expected(F.col("sheet_kind"))
    missing = F.filter(expected, lambda h: F.array_position(header, h) == 0)
    extra = F.filter(header, lambda c, i: c.isNotNull()
                     & ((F.array_position(expected, c) == 0)
                        | (F.array_position(header, c) != i + 1)))
    loadable = F.col("header_found") & ((F.size(missing) == 0) | (F.col("sheet_kind") == "plan"))
    return headers.select("workbook", "sheet", "sheet_kind", "header_found",
                          missing.alias("missing_headers"), extra.alias("extra_headers"),
                          loadable.alias("loadable"))


def validate_sheet_headers(sheet_rows: DataFrame, specs: DataFrame,
                           kind: str | None = None) -> DataFrame:
    """One row per configured sheet of every workbook: whether its header row
    exists, expected headers missing (in expected order), extra header cells
    (unexpected ones and repeats, in sheet order) and whether it can be loaded."""
    return _header_report(_headers(sheet_rows, specs, kind))


def _layout(sheet_rows: DataFrame, specs: DataFrame, kind: str,
            sheets: list[str] | None) -> DataFrame:
    """Checked header layout: one row per workbook sheet with the cell position
    of every mapped header (0 when absent). Raises on an unloadable sheet.

    The headers are stored once; checks and layout then read that small table."""
    headers = _headers(sheet_rows, specs, kind)
    if sheets is not None:
        headers = headers.where(F.col("sheet").isin(*sheets))
    headers = measured(headers)
    # Both reads are bounded: sheet names come from the configuration, and
    # only the first unloadable sheet is fetched.
    found = {r["sheet"] for r in headers.select("sheet").distinct().collect()}
    if sheets is not None:
        absent = sorted(set(sheets) - found)
        if absent:
            raise ValidationError(f"{kind} sheet not found in any workbook: {absent}")
    if not found:
        raise ValidationError(f"no configured {kind} sheet found in the workbooks")
    bad = _header_report(headers).where(~F.col("loadable")).limit(1).collect()
    if bad:
        r = bad[0]
        raise ValidationError(f"{r['workbook']} / {r['sheet']}: header row missing or headers "
                              f"missing: {r['missing_headers']}")
    positions = [F.coalesce(F.array_position("header", h), F.lit(0)).cast("int").alias(f"pos_{col}")
                 for h, col in HEADERS_BY_KIND[kind]]
    return headers.select("workbook", "sheet", "source_year", "header_row", *positions)


def _data_rows(sheet_rows: DataFrame, layout: DataFrame) -> DataFrame:
    rows = sheet_rows.join(layout, ["workbook", "sheet"])
    return rows.where((F.col("row_index") > F.col("header_row"))
                      & F.exists("cells", lambda c: c.isNotNull()))


def _cell(col: str) -> Column:
    pos = F.col(f"pos_{col}")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


def ingest_sales_sheets(sheet_rows: DataFrame, specs: DataFrame, loaded_at: dt.datetime,
                        sheets: list[str] | None = None,
                        keep_workbook: bool = False) -> DataFrame:
    """Raw sales rows of the configured sales sheets (or of ``sheets``), text
    kept exactly, stamped with ``loaded_at``. Fails on a missing sheet, header
    row or mapped header. ``keep_workbook`` adds the workbook path (rows of
    different workbooks may share sheet and row number)."""
    layout = _layout(sheet_rows, specs, "sales", sheets)
    rows = _data_rows(sheet_rows, layout)
    cols = [F.col("sheet").alias("source_sheet"), F.col("source_year").cast("int"),
            F.col("row_index").cast("int").alias("source_row_number"),
            *[_cell(c).alias(c) for _, c in SALES_HEADERS],
            F.lit(loaded_at).cast("timestamp").alias("loaded_at")]
    if keep_workbook:
        cols.append("workbook")
    out = rows.select(*cols)
    return out if keep_workbook else out.select(*RAW_SALES.fieldNames())


def ingest_plan_sheet(sheet_rows: DataFrame, specs: DataFrame, loaded_at: dt.datetime,
                      sheets: list[str] | None = None, keep_sheet: bool = False) -> DataFrame:
    """Raw plan rows of the configured plan sheets: every data row after the
    header (footer included), the first occurrence of each mapped header, a
    missing mapped header as NULL, the five averages NULL. ``keep_sheet`` adds
    the sheet name as ``source_sheet``."""
    layout = _layout(sheet_rows, specs, "plan", sheets)
    rows = _data_rows(sheet_rows, layout)
    return rows.select(
        F.col("row_index").cast("int").alias("source_row_number"),
        _cell("accounting_date").alias("accounting_date"),
        *[_cell(c).alias(c) for _, c in PLAN_HEADERS if c != "accounting_date"],
        *[F.lit(None).cast("string").alias(c) for c in PLAN_AVERAGES],
        F.lit(loaded_at).cast("timestamp").alias("loaded_at"),
        F.col("sheet").alias("source_sheet"),
    ).select(*RAW_PLAN.fieldNames(), *(["source_sheet"] if keep_sheet else []))


def export_time(specs: DataFrame, kind: str) -> dt.datetime:
    """Default load time of freshly exported sheets: midnight UTC on the first
    day after the latest configured month of that kind (sheets are exported
    once their month closes), so reruns stamp the same time."""
    row = (specs.where(F.col("sheet_kind") == kind)
           .agg(F.max(F.col("source_year") * 100 + F.col("source_month")).alias("ym")).first())
    if row is None or row["ym"] is None:
        raise ValidationError(f"no {kind} sheet is configured")
    year, month = divmod(int(row["ym"]), 100)
    year, month = (year + 1, 1) if month == 12 else (year, month + 1)
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


def map_sales_headers(df: DataFrame,
                      headers: tuple[tuple[str, str], ...] = SALES_HEADERS) -> DataFrame:
    """A frame read with the sheet's header names (for example a landing CSV
    in the till's layout) with the twelve sales headers renamed and only
    those kept. A missing header fails."""
    missing = [h for h, _ in headers if h not in df.columns]
    if missing:
        raise ValidationError(f"sales headers missing: {missing}")
    return df.select(*[F.col(f"`{h}`").alias(c) for h, c in headers])


def map_plan_headers(df: DataFrame,
                     headers: tuple[tuple[str, str], ...] = PLAN_HEADERS) -> DataFrame:
    """A plan frame read with the sheet's header names: the eight plan
    headers renamed, unnamed columns (blank headers) dropped, other columns
    kept; a missing plan header is left for ``conform_columns`` to pad."""
    mapping = {h: c for h, c in headers}
    unnamed = [c for c in df.columns if c.startswith("Unnamed") or re.fullmatch(r"_c\d+", c)]
    kept = [c for c in df.columns if c not in unnamed]
    return df.select(*[F.col(f"`{c}`").alias(mapping.get(c, c)) for c in kept])


def add_provenance(df: DataFrame, sheet: str | None, year: int | None,
                   position: str, offset: int) -> DataFrame:
    """Prepends the sheet name, its configured year and the sheet row number:
    a 0-based data position plus ``offset`` (2 for sales sheets, whose header
    is row 1; 3 for the plan, whose header is row 2). The plan gets the row
    number only (``sheet`` and ``year`` None)."""
    row = (F.col(position) + F.lit(offset)).cast("int").alias("source_row_number")
    front = [F.lit(sheet).alias("source_sheet"), F.lit(year).cast("int").alias("source_year")] \
        if sheet is not None else []
    return df.select(*front, row, *[c for c in df.columns if c != position])
