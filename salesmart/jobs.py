"""Jobs over a folder of input tables.

Each job takes a Spark session and the folder holding the raw Parquet tables
(``receipt_lines``, ``plan_days``, ``sheet_rows``, ``sheet_specs``), derives what
it needs from them with the operators of this package and returns the result
as a DataFrame. Jobs whose result is a warehouse table write it whole into a
fresh run folder of the session's warehouse (see ``salesmart.plans.store``) and
return the stored rows.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.operators import (analytics, baskets, blocking, comparisons, marts, occupancy, outlook, plan,
                                 quality, reversals, serving, staging, star)
from salesmart.plans import catalog, warehouse
from salesmart.plans.sizing import measured
from salesmart.plans.store import TableStore, input_state, read_date_range
from salesmart.plans.validation import ValidationError, require_unique
from salesmart.schemas import MONTH, QUARANTINE, RAW_PLAN, RAW_SALES, TABLES
from salesmart.session import warehouse_root
from salesmart.sources import ingest, loads, sheets
from salesmart.sources.landing import read_landing_csv, write_landing_csv
from salesmart.sources.tables import conform_columns, read_table
from salesmart.streaming import current_load, receipts
from salesmart.streaming.results import BatchResults

log = logging.getLogger(__name__)
SERVING = "serving.daily_plan_fact"


def _raw_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "receipt_lines")


def _current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return loads.current_sales_load(_raw_sales(spark, tables_dir))


def _staging(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Staging drops copies of a row itself.
    return staging.stg_sales_lines(loads.latest_rows(_raw_sales(spark, tables_dir)))


def _stored_staging(spark: SparkSession, tables_dir: str, *cells: str) -> DataFrame:
    """Staging computed once, for jobs that read it several times. Of ``staging.CELLS`` it has
    those named; columns made of a line's own cells are not stored."""
    lines = staging.lines_to_flag(loads.latest_rows(_raw_sales(spark, tables_dir)), cells)
    return staging.complete_lines(measured(staging.flagged_lines(lines)))


def _typed_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.typed_plan_days(read_table(spark, tables_dir, "plan_days"))


def _plan_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    return plan.fact_daily_plan_channel(_typed_plan(spark, tables_dir))


def _fact_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.fact_receipt_line(_staging(spark, tables_dir))


def _specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sheet_specs")


def _as_of(spark: SparkSession, tables_dir: str):
    """Time the sales input is as of: its latest load. Stamping checks and
    publications with it keeps a rebuild of the same input identical."""
    return _raw_sales(spark, tables_dir).agg(F.max("loaded_at")).first()[0]


def _mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    return warehouse.daily_mart(_raw_sales(spark, tables_dir), read_table(spark, tables_dir, "plan_days"))


# Loads and staging

def current_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest load of every sales sheet, identical rows once."""
    return _current(spark, tables_dir)


def sheet_load_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New, changed, removed and doubled rows per sheet load."""
    return loads.sheet_load_changes(_raw_sales(spark, tables_dir))


def typed_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current sales lines typed, measures stored at four places."""
    return staging.round_measures(staging.type_sales(_current(spark, tables_dir)))


def classify_line_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line type and modifier flag of every current sales line."""
    lines = staging.classify_lines(staging.type_sales(_current(spark, tables_dir)))
    return lines.select("source_sheet", "source_row_number", "dish_name", "category_name",
                        "line_item_type", "is_modifier")


def receipt_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt natural key and line id of every current sales line."""
    return staging.keyed_lines(_current(spark, tables_dir)).select(
        "source_sheet", "source_row_number", "receipt_nk", "receipt_line_id")


def receipt_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount and quantity per receipt and accounting date."""
    return staging.receipt_versions(staging.keyed_lines(_current(spark, tables_dir)))


def receipt_date_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct dates and non-zero versions per receipt."""
    versions = staging.receipt_versions(staging.keyed_lines(_current(spark, tables_dir)))
    return staging.receipt_date_stats(versions)


def zero_version_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusion flag of every receipt version."""
    versions = staging.receipt_versions(staging.keyed_lines(_current(spark, tables_dir)))
    return staging.zero_version_flags(versions)


def staging_sales_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table, written whole; fails on a repeated line id."""
    store = TableStore.for_session(spark)
    stored = store.write(_staging(spark, tables_dir), "stg.sales_lines")
    require_unique(stored, ["receipt_line_id"], "stg.sales_lines")
    store.commit(["stg.sales_lines"])
    return stored


def set_aside_zero_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staging lines set aside as zero-value duplicate versions."""
    return staging.set_aside_zero_versions(_staging(spark, tables_dir))


# Plan

def typed_plan_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated plan rows with typed amounts."""
    return _typed_plan(spark, tables_dir)


def fact_daily_plan_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The plan fact, written by month."""
    return TableStore.for_session(spark).replace(_plan_fact(spark, tables_dir),
                                               "dwh.fact_daily_plan_channel", by_month=True)


def daily_plan_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The planned total of each day, once."""
    return plan.daily_plan_totals(_plan_fact(spark, tables_dir))


def plan_channel_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated daily totals against the sums of their channels."""
    return plan.plan_channel_reconciliation(_typed_plan(spark, tables_dir))


def plan_channel_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Planned amount per month and channel."""
    return plan.plan_channel_by_month(_plan_fact(spark, tables_dir))


# Star schema

def _write_dim(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    return TableStore.for_session(spark).replace(df, table)


def dim_order_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order type dimension, written whole."""
    return _write_dim(spark, star.dim_order_type(_staging(spark, tables_dir)), "dwh.dim_order_type")


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category dimension, written whole."""
    return _write_dim(spark, star.dim_category(_staging(spark, tables_dir)), "dwh.dim_category")


def dim_dish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dish dimension, written whole."""
    return _write_dim(spark, star.dim_dish(_staging(spark, tables_dir)), "dwh.dim_dish")


def dim_modifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Modifier dimension, written whole."""
    return _write_dim(spark, star.dim_modifier(_staging(spark, tables_dir)), "dwh.dim_modifier")


def fact_receipt_line(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The line fact, written by month; fails on a kept line without a date."""
    return TableStore.for_session(spark).replace(star.gather_fact(_fact_line(spark, tables_dir)),
                                               "dwh.fact_receipt_line", by_month=True)


def fact_receipt(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt fact, written by month."""
    receipts_kept = star.fact_receipt(_fact_line(spark, tables_dir))
    return TableStore.for_session(spark).replace(star.gather_fact(receipts_kept), "dwh.fact_receipt",
                                               by_month=True)


# Marts

def daily_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual sales and distinct receipts per date."""
    return marts.daily_actuals(_fact_line(spark, tables_dir))


def daily_plan_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily plan-versus-actual mart, written by month."""
    return TableStore.for_session(spark).replace(_mart(spark, tables_dir), "mart.daily_plan_fact",
                                               by_month=True)


def mart_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart ordered by date."""
    return marts.mart_report(_mart(spark, tables_dir))


def sales_by_line_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept lines and amount per line type, most lines first."""
    return marts.sales_by_line_type(_fact_line(spark, tables_dir))


def monthly_plan_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly roll-up of the mart."""
    return marts.monthly_plan_vs_actual(_mart(spark, tables_dir))


def daily_average_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount per distinct receipt and date."""
    return marts.daily_average_check(marts.daily_actuals(_fact_line(spark, tables_dir)))


# Quality

def check_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine checks stamped with the input's as-of time, written whole."""
    results = quality.check_results(_staging(spark, tables_dir), _specs(spark, tables_dir),
                                    _as_of(spark, tables_dir))
    return TableStore.for_session(spark).replace(results, "dq.check_results")


def check_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check results ordered by severity, then name."""
    results = quality.check_results(_staging(spark, tables_dir), _specs(spark, tables_dir),
                                    _as_of(spark, tables_dir))
    return marts.check_report(results)


def _single_check(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        by_month = name == "sales_rows_outside_expected_month"
        return quality.run_checks(_staging(spark, tables_dir),
                                  _specs(spark, tables_dir) if by_month else None,
                                  (quality.CHECKS_BY_NAME[name],))
    job.__name__ = f"check_{name}"
    job.__doc__ = f"The {name} check: one row, failed lines counted on staging."
    return job


check_outside_expected_month = _single_check("sales_rows_outside_expected_month")
check_multi_date_receipts = _single_check("multi_accounting_date_receipts")
check_negative_amounts = _single_check("negative_amount_rows")
check_modifier_lines = _single_check("modifier_lines_in_dish_source_field")
check_non_dish_lines = _single_check("classified_non_dish_line_items")
check_closed_before_opened = _single_check("closed_before_opened")
check_opened_hour_mismatch = _single_check("opened_hour_mismatch")
check_closed_hour_mismatch = _single_check("closed_hour_mismatch")
check_excluded_zero_versions = _single_check("excluded_zero_versions")


def receipt_multi_accounting_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of receipts spanning several dates, written whole."""
    detail = quality.receipt_multi_accounting_date(_staging(spark, tables_dir))
    return TableStore.for_session(spark).replace(detail, "dq.receipt_multi_accounting_date")


def modifier_dish_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose dish field holds a modifier, written whole."""
    detail = quality.modifier_dish_lines(_staging(spark, tables_dir))
    return TableStore.for_session(spark).replace(detail, "dq.modifier_dish_lines")


def dimension_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimension members differing only by case or white space."""
    stg = _stored_staging(spark, tables_dir, "order_type_name", "dish_name", "category_name")
    return quality.dimension_name_variants({
        "order_type": (star.dim_order_type(stg), "order_type_name"),
        "category": (star.dim_category(stg), "category_name"),
        "dish": (star.dim_dish(stg), "dish_name"),
        "modifier": (star.dim_modifier(stg), "modifier_name"),
    })


# Analytics

def daily_sales_by_order_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount, lines and receipts per date and order type."""
    stg = _stored_staging(spark, tables_dir, "order_type_name")
    return analytics.daily_sales_by_order_type(star.fact_receipt_line(stg),
                                               star.dim_order_type(stg))


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount and receipts per month and opening hour."""
    return analytics.hourly_sales_profile(_fact_line(spark, tables_dir))


def daily_line_type_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and amount per date and line type."""
    return analytics.daily_line_type_amounts(_fact_line(spark, tables_dir))


def dish_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Menu performance per dish and month."""
    stg = _stored_staging(spark, tables_dir, "dish_name", "category_name")
    return analytics.dish_sales_by_month(star.fact_receipt_line(stg), star.dim_dish(stg))


def category_sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Category mix of kept sales per month."""
    stg = _stored_staging(spark, tables_dir, "category_name")
    return analytics.category_sales_by_month(star.fact_receipt_line(stg), star.dim_category(stg))


def receipt_key_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per year: lines, receipts, numbers, reused numbers and keyless lines."""
    return analytics.receipt_key_profile(_stored_staging(spark, tables_dir, "source_year", "receipt_number", "opened_at"))


def receipt_day_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts, guests and amount per receipt date."""
    return analytics.receipt_day_summary(star.fact_receipt(_fact_line(spark, tables_dir)))


def approx_daily_receipt_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct receipts per date."""
    return analytics.approx_daily_receipt_count(_fact_line(spark, tables_dir))


def approx_distinct_dishes_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct dishes and modifiers per month."""
    return analytics.approx_distinct_dishes_by_month(_fact_line(spark, tables_dir))


def approx_receipt_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated median and 90th percentile of receipt totals per month."""
    return analytics.approx_receipt_amount_quantiles(
        star.fact_receipt(_fact_line(spark, tables_dir)))


def dishes_sold_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of dishes in one receipt, against chance."""
    return baskets.sold_together(baskets.dishes_in_receipts(_staging(spark, tables_dir)))


def late_line_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What later loads of the sheets changed in each day's sales."""
    return comparisons.late_line_impact(_raw_sales(spark, tables_dir))


def monthly_sales_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's sales against the same days a year earlier."""
    return comparisons.monthly_year_over_year(
        measured(marts.daily_actuals(_fact_line(spark, tables_dir))))


def match_reversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every negative sales line with the sale it cancels, if there is one."""
    return reversals.match_reversals(_stored_staging(
        spark, tables_dir, "source_sheet", "source_row_number", "receipt_number", "opened_at", "dish_name",
        "category_name"))


def hall_peak_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The most receipts and guests in the hall at once, per day."""
    stg = _stored_staging(spark, tables_dir, "order_type_name", "opened_at", "closed_at", "guest_qty")
    lines = star.fact_receipt_line(stg)
    return occupancy.peak_by_day(measured(occupancy.hall_receipts(
        lines, star.fact_receipt(lines), star.dim_order_type(stg))))


def sales_outlook_for_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected sales of the planned days after the last loaded month, tested on that month."""
    return outlook.sales_outlook(measured(marts.daily_actuals(_fact_line(spark, tables_dir))),
                                 measured(plan.daily_plan_totals(_plan_fact(spark, tables_dir))),
                                 *_last_sales_month(spark, tables_dir))


def plan_miss_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How receipts and average checks made a channel miss or beat its daily plan."""
    return comparisons.plan_miss_drivers(plan_vs_actual_by_channel(spark, tables_dir),
                                         read_table(spark, tables_dir, "plan_days"))


def plan_vs_actual_by_channel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plan and sales per date and sales channel."""
    stg = _stored_staging(spark, tables_dir, "order_type_name")
    return comparisons.plan_vs_actual_by_channel(
        star.fact_receipt_line(stg), measured(star.dim_order_type(stg)), _plan_fact(spark, tables_dir))


# Serving

def serving_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart shaped for the serving store, ordered by date."""
    return serving.serving_projection(_mart(spark, tables_dir))


def _publish(spark: SparkSession, store: TableStore, mart: DataFrame, published_at) -> DataFrame:
    """Makes ``mart`` the content of the catalog's table ``serving.daily_plan_fact``.
    The number of rows written is logged and kept in the commit record."""
    stored, written = serving.publish_mart(mart, store.path(SERVING), published_at)
    store.commit([SERVING], written)
    log.info("%s: %d rows written", SERVING, written)
    return stored


def publish_serving_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replaces the serving table by the mart, stamped with the input's as-of
    time, and returns the published rows in date order."""
    return _publish(spark, TableStore.for_session(spark), _mart(spark, tables_dir),
                    _as_of(spark, tables_dir)).orderBy("accounting_date")


# Ingest and landing files

def ingest_sales_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured sales sheets of the exported workbooks to raw sales rows:
    landing CSV per sheet, then appended to the raw sales table."""
    return ingest.load_sales(spark, TableStore.for_session(spark),
                             read_table(spark, tables_dir, "sheet_rows"), _specs(spark, tables_dir))


def ingest_plan_sheet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Configured plan sheets to raw plan rows: landing CSV per sheet, then
    the raw plan table replaced."""
    return ingest.load_plan(spark, TableStore.for_session(spark),
                            read_table(spark, tables_dir, "sheet_rows"), _specs(spark, tables_dir))


def validate_sheet_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header check of every configured sheet in every workbook."""
    return sheets.validate_sheet_headers(read_table(spark, tables_dir, "sheet_rows"),
                                         _specs(spark, tables_dir))


def conform_plan_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw plan rows brought to the fixed raw plan schema."""
    return conform_columns(read_table(spark, tables_dir, "plan_days"), RAW_PLAN)


def landing_csv_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw sales rows written as landing CSV (one folder per sheet) and read back."""
    store = TableStore.for_session(spark)
    path = store.path("landing.sales_lines")
    columns = write_landing_csv(_raw_sales(spark, tables_dir), path, by="source_sheet")
    return read_landing_csv(spark, path, RAW_SALES, columns)


# Constraint reports

def _warehouse_frames(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """Every table the build derives, lazily and without build-stopping
    assertions, keyed by the names the constraint reports use."""
    current = measured(_current(spark, tables_dir))
    stg = measured(staging.stg_sales_lines(current))
    typed_plan = plan.typed_plan_days(read_table(spark, tables_dir, "plan_days"), strict=False)
    plan_fact = plan.fact_daily_plan_channel(typed_plan)
    fact_line = star.fact_receipt_line(stg, strict=False)
    return {
        "sales_lines_raw": current,
        "daily_plan_raw": read_table(spark, tables_dir, "plan_days"),
        "stg_sales_lines": stg,
        "dim_order_type": star.dim_order_type(stg),
        "dim_category": star.dim_category(stg),
        "dim_dish": star.dim_dish(stg),
        "dim_modifier": star.dim_modifier(stg),
        "fact_receipt_line": fact_line,
        "fact_receipt": star.fact_receipt(fact_line),
        "fact_daily_plan_channel": plan_fact,
        "daily_plan_fact": marts.daily_plan_fact(plan.daily_plan_totals(plan_fact),
                                                 marts.daily_actuals(fact_line)),
    }


def null_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every required column of the raw and built tables."""
    return quality.null_violations(_warehouse_frames(spark, tables_dir), quality.REQUIRED_COLUMNS)


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary and unique key values of the built tables."""
    return quality.duplicate_keys(_warehouse_frames(spark, tables_dir), quality.UNIQUE_KEYS)


def orphan_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Foreign-key values without a parent row, per reference."""
    return quality.orphan_keys(_warehouse_frames(spark, tables_dir), quality.REFERENCES)


def build_blocking_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every sales and plan row that would stop the build, with the cell to mend."""
    current = measured(_current(spark, tables_dir))
    return blocking.findings(blocking.blocked_sales(current),
                             blocking.blocked_plan(read_table(spark, tables_dir, "plan_days")))


# Whole builds

RAW_TABLES = ("raw.sales_lines", "raw.daily_plan")
BUILD_INPUTS = ("receipt_lines", "plan_days", "sheet_specs")


def _build(spark: SparkSession, tables_dir: str, store: TableStore) -> dict[str, DataFrame]:
    """The whole build over a folder. The raw tables' names then stand for its files, which
    are not copied."""
    inputs = input_state(spark, tables_dir, *BUILD_INPUTS)
    tables = warehouse.build_warehouse(
        _raw_sales(spark, tables_dir), read_table(spark, tables_dir, "plan_days"),
        _specs(spark, tables_dir), store, _as_of(spark, tables_dir), inputs=inputs)
    folder = tables_dir.rstrip("/")
    catalog.point_names(spark, store.root, {"raw.sales_lines": [f"{folder}/receipt_lines.parquet"],
                                            "raw.daily_plan": [f"{folder}/plan_days.parquet"]})
    return tables


def build_sales_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every warehouse table from the current sales load and the plan;
    returns the stored mart."""
    return _build(spark, tables_dir, TableStore.for_session(spark))["mart.daily_plan_fact"]


def build_warehouse_with_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds every warehouse table although some rows cannot be used. Those go to the quarantine
    table; the result is the mart with the number of rows that each date lacks."""
    store, folder = TableStore.for_session(spark), tables_dir.rstrip("/")
    tables = warehouse.build_with_quarantine(
        loads.latest_rows(_raw_sales(spark, tables_dir)), read_table(spark, tables_dir, "plan_days"),
        _specs(spark, tables_dir), store, _as_of(spark, tables_dir))
    catalog.point_names(spark, store.root, {"raw.sales_lines": [f"{folder}/receipt_lines.parquet"],
                                            "raw.daily_plan": [f"{folder}/plan_days.parquet"]})
    return blocking.with_rows_set_aside(tables["mart.daily_plan_fact"], tables[QUARANTINE.qualified])


def warehouse_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Builds and publishes the warehouse, then shows rows and sales amount of every table
    as later jobs find it by name, so a loss between layers is seen."""
    store = TableStore.for_session(spark)
    tables = _build(spark, tables_dir, store)
    _publish(spark, store, tables["mart.daily_plan_fact"], _as_of(spark, tables_dir))
    return catalog.control_totals(spark, list(TABLES))


def workbooks_to_mart(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported workbooks to the published mart: ingest sales and plan sheets
    through landing CSVs, build the warehouse from those rows as one load,
    publish the serving copy; returns the stored mart."""
    store = TableStore.for_session(spark)
    sheet_rows, specs = read_table(spark, tables_dir, "sheet_rows"), _specs(spark, tables_dir)
    loaded_at = sheets.export_time(specs, "sales")
    raw_sales = ingest.load_sales(spark, store, sheet_rows, specs, loaded_at, commit=False)
    raw_plan = ingest.load_plan(spark, store, sheet_rows, specs, loaded_at, commit=False)
    tables = warehouse.build_warehouse(raw_sales, raw_plan, specs, store, loaded_at,
                                       current_only=False, loaded=RAW_TABLES)
    mart = tables["mart.daily_plan_fact"]
    _publish(spark, store, mart, loaded_at)
    return mart


def load_exports_into_warehouse(spark: SparkSession, tables_dir: str,
                                loaded_at: dt.datetime | None = None) -> DataFrame:
    """The monthly load: adds exported sheets to the sales and plan history of the folder,
    builds the warehouse over both and publishes the mart; returns the stored mart.

    A sheet exported again replaces its earlier loads, a planned day its earlier plan.
    ``loaded_at`` has to be later than every stored load; by default it is the day after the
    last configured month. No name moves to the new rows before the build has succeeded."""
    store = TableStore.for_session(spark)
    sheet_rows, specs = read_table(spark, tables_dir, "sheet_rows"), _specs(spark, tables_dir)
    loaded_at = loaded_at or sheets.export_time(specs, "sales")
    history = _raw_sales(spark, tables_dir)
    if not history.where(F.col("loaded_at") >= F.lit(loaded_at)).isEmpty():
        raise ValidationError(f"stored sales were loaded at {loaded_at} or later")
    new = ingest.load_sales(spark, store, sheet_rows, specs, loaded_at, commit=False)
    plan_days = ingest.load_plan(spark, store, sheet_rows, specs, loaded_at, commit=False,
                                 history=read_table(spark, tables_dir, "plan_days"))
    tables = warehouse.build_warehouse(conform_columns(history, RAW_SALES).unionByName(new), plan_days,
                                       specs, store, loaded_at, loaded=RAW_TABLES)
    catalog.point_names(spark, store.root, {"raw.sales_lines": [
        f"{tables_dir.rstrip('/')}/receipt_lines.parquet", store.path("raw.sales_lines")]})
    mart = tables["mart.daily_plan_fact"]
    _publish(spark, store, mart, loaded_at)
    return mart


def warehouse_schema_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registers the layers and every table in the catalog and lists each column with its
    type, whether it is required and the table's stored rows. The warehouse is built first
    unless its newest build was made from these input files."""
    store = TableStore.for_session(spark)
    if store.made_from("mart.daily_plan_fact", input_state(spark, tables_dir, *BUILD_INPUTS)) is None:
        _build(spark, tables_dir, store)
    catalog.register_all(spark, store)
    return catalog.schema_catalog(spark, {n: spark.table(n) for n in sorted(TABLES)})


def _last_sales_month(spark: SparkSession, tables_dir: str) -> tuple[dt.date, dt.date]:
    """First day of the last loaded sales month and first day of the month after."""
    sheets_loaded = _raw_sales(spark, tables_dir).select(F.col("source_sheet").alias("sheet_name"))
    row = (_specs(spark, tables_dir).where(F.col("sheet_kind") == "sales")
           .join(sheets_loaded.distinct(), "sheet_name", "left_semi")
           .agg(F.max(F.col("source_year") * 100 + F.col("source_month")).alias("ym")).first())
    if row is None or row["ym"] is None:
        raise ValidationError("no configured sales sheet has been loaded")
    year, month = divmod(int(row["ym"]), 100)
    start = dt.date(year, month, 1)
    return start, dt.date(year + month // 12, month % 12 + 1, 1)


def fact_lines_for_date_range(spark: SparkSession, tables_dir: str,
                              start: dt.date | None = None,
                              end: dt.date | None = None) -> DataFrame:
    """The stored line fact for ``start <= accounting_date < end``, reading only
    the month folders the range touches; by default the last loaded sales month.
    The fact is built only if no stored copy was made from the same sales files."""
    if start is None or end is None:
        default_start, default_end = _last_sales_month(spark, tables_dir)
        start, end = start or default_start, end or default_end
    table, store = "dwh.fact_receipt_line", TableStore.for_session(spark)
    inputs = input_state(spark, tables_dir, "receipt_lines")
    made = store.made_from(table, inputs)
    if made is None:
        store.replace(star.gather_fact(_fact_line(spark, tables_dir)), table, by_month=True, inputs=inputs)
    return read_date_range(spark, (made or store).path(table), TABLES[table].schema, start, end)


def mart_month_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the mart by month as a whole new copy and reports rows, plan days,
    sales days and date span per stored month."""
    store = TableStore.for_session(spark)
    mart = _mart(spark, tables_dir)
    store.replace(mart, "mart.daily_plan_fact", by_month=True)
    schema = T.StructType([*mart.schema.fields, T.StructField(MONTH, T.StringType())])
    stored = spark.read.schema(schema).parquet(store.path("mart.daily_plan_fact"))
    return (stored.groupBy(MONTH)
            .agg(F.count(F.lit(1)).alias("days"),
                 F.count("planned_total_amount").alias("plan_days"),
                 F.count("fact_amount").alias("sales_days"),
                 F.min("accounting_date").alias("first_date"),
                 F.max("accounting_date").alias("last_date")))


# Streams

def _replaced_files(spark: SparkSession, progress: str, table: str) -> bool:
    """Whether a file that the stream has read was written anew under its name.

    A stream reads each name once; its source log has the time of the file it read."""
    try:
        log = spark.read.text(f"{progress}/sources/0")
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    entry = F.from_json("value", "path string, timestamp long")
    read = log.select(entry.alias("e")).where("e.path is not null").select(
        F.element_at(F.split("e.path", "/"), -1).alias("name"), "e.timestamp")
    now = spark.read.format("binaryFile").load(table).select(
        F.element_at(F.split("_metadata.file_path", "/"), -1).alias("name"),
        F.unix_millis("_metadata.file_modification_time").alias("changed"))
    return not read.groupBy("name").agg(F.max("timestamp").alias("timestamp")).join(
        now, "name").where("changed != timestamp").isEmpty()


def _run_stream(spark: SparkSession, tables_dir: str, name: str,
                summaries: dict[str, receipts.ReceiptSummary],
                specs: DataFrame | None = None) -> BatchResults:
    """Processes what has arrived since the last call for this folder.

    Results and progress lie in one folder for each query and input folder, so they
    are kept or lost together, and a later call, or one after a failure, goes on from
    the last committed batch. After a file was replaced, all are read into a new folder.
    """
    # As a pattern, the path names a single file as well as a folder of files.
    table = f"{tables_dir.rstrip('/')}/receipt_lines.parque[t]"
    place = f"{name}/{hashlib.md5(tables_dir.rstrip('/').encode()).hexdigest()}"
    runs = BatchResults(spark, f"{warehouse_root(spark)}/receipt_streams/{place}")
    root = runs.latest_paths().get("run")
    if root is None or _replaced_files(spark, f"{root}/progress", table):
        started = time.time_ns()
        root = f"{runs.root}/run={started}"
        runs.commit(started, [("run", None, root)])
    results = BatchResults(spark, f"{root}/results")
    stream = spark.readStream.schema(RAW_SALES).parquet(table)
    query = current_load.maintain_current_load(stream, results, f"{root}/progress", summaries,
                                               specs)
    query.awaitTermination()
    if not results.latest(current_load.CURRENT):
        current_load.commit_empty_load(results, summaries, specs)
    return results


def stream_current_sales_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current sales load maintained from receipt lines read as a stream."""
    results = _run_stream(spark, tables_dir, "current_sales_load", {})
    return results.read(current_load.CURRENT, RAW_SALES)


def stream_daily_actuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily actuals maintained while receipt lines arrive as a stream."""
    results = _run_stream(spark, tables_dir, "daily_actuals",
                          {"daily_actuals": receipts.DAILY_ACTUALS})
    return spark.read.parquet(results.latest_paths()["daily_actuals"])


def stream_check_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The nine check counts maintained while receipt lines arrive as a stream."""
    results = _run_stream(spark, tables_dir, "check_counts",
                          {"check_counts": receipts.CHECK_COUNTS}, _specs(spark, tables_dir))
    return spark.read.parquet(results.latest_paths()["check_counts"])
