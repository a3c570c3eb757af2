"""Loading exported sheets into the raw tables, through landing CSV files.

Sheets become landing CSVs (one folder per configured landing file), which are
read back by header as text and written to the raw tables: sales rows are
appended (the raw sales table accumulates loads, each run adding its own
folder, and ``TableStore.every_run`` reads them all), the raw plan table is
replaced by this run's rows and, where a history is given, its other days.
A caller that builds from the loads commits them together with that build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions import parse_date
from salesmart.plans.sizing import measured
from salesmart.plans.store import TableStore
from salesmart.schemas import RAW_PLAN, RAW_SALES
from salesmart.sources.landing import read_landing_csv, write_landing_csv
from salesmart.sources.tables import conform_columns
from salesmart.sources.sheets import export_time, ingest_plan_sheet, ingest_sales_sheets


def _landing_names(rows: DataFrame, specs: DataFrame, sheet_col: str | None) -> DataFrame:
    files = measured(specs.select(F.col("sheet_name").alias("_sheet"),
                                           F.col("landing_file").alias("_file")))
    return rows.join(files, rows[sheet_col] == files["_sheet"], "left").drop("_sheet")


def load_sales(spark: SparkSession, store: TableStore, sheet_rows: DataFrame, specs: DataFrame,
               loaded_at: dt.datetime | None = None, commit: bool = True) -> DataFrame:
    """Ingests the configured sales sheets and appends them to ``raw.sales_lines``;
    returns this load's raw rows."""
    loaded_at = loaded_at or export_time(specs, "sales")
    rows = ingest_sales_sheets(sheet_rows, specs, loaded_at)
    landing = store.path("landing.sales")
    columns = write_landing_csv(_landing_names(rows, specs, "source_sheet"), landing, by="_file")
    raw = read_landing_csv(spark, landing, RAW_SALES, columns)
    return store.replace(raw, "raw.sales_lines") if commit else store.write(raw, "raw.sales_lines")


def with_new_days(history: DataFrame, new: DataFrame) -> DataFrame:
    """Plan rows of ``history`` and ``new``. A day in both keeps its new row only."""
    days = new.select(parse_date("accounting_date").alias("_day")).where("_day is not null").distinct()
    return history.join(days, parse_date("accounting_date") == days["_day"], "left_anti").unionByName(new)


def load_plan(spark: SparkSession, store: TableStore, sheet_rows: DataFrame, specs: DataFrame,
              loaded_at: dt.datetime | None = None, history: DataFrame | None = None,
              commit: bool = True) -> DataFrame:
    """Ingests the configured plan sheets and replaces ``raw.daily_plan``, keeping the days of
    ``history`` that they do not plan; returns the raw plan rows."""
    loaded_at = loaded_at or export_time(specs, "plan")
    rows = ingest_plan_sheet(sheet_rows, specs, loaded_at, keep_sheet=True)
    landing = store.path("landing.plan")
    columns = write_landing_csv(_landing_names(rows, specs, "source_sheet"), landing, by="_file")
    raw = read_landing_csv(spark, landing, RAW_PLAN, columns)
    if history is not None:
        raw = with_new_days(conform_columns(history, RAW_PLAN), raw)
    return store.replace(raw, "raw.daily_plan") if commit else store.write(raw, "raw.daily_plan")
