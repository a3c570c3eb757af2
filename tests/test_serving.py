"""Publishing the mart, collapsing overlapping publications, and run storage
that leaves no stale month behind."""

import datetime as dt

from pyspark.sql import functions as F

from salesmart.operators import serving
from salesmart.plans.store import TableStore
from salesmart.plans.warehouse import build_warehouse, daily_mart
from tests import fixtures

T1 = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
T2 = dt.datetime(2026, 3, 3, tzinfo=dt.timezone.utc)


def test_projection_keeps_nulls_and_orders_by_date(spark):
    mart = daily_mart(fixtures.raw_sales(spark), fixtures.raw_plan(spark))
    rows = serving.serving_projection(mart).collect()
    assert [r["accounting_date"] for r in rows] == sorted(r["accounting_date"] for r in rows)
    by_date = {r["accounting_date"]: r for r in rows}
    assert by_date[dt.date(2026, 2, 1)]["plan_completion_rate"] == 1.04525
    assert by_date[dt.date(2026, 2, 4)]["fact_amount"] is None
    assert dict(serving.serving_projection(mart).dtypes)["receipt_count"] == "bigint"


def test_publish_twice_and_collapse(spark, tmp_path):
    full = daily_mart(fixtures.raw_sales(spark), fixtures.raw_plan(spark))
    partial = daily_mart(fixtures.raw_sales(spark).where(F.col("source_sheet") == "s26"),
                         fixtures.raw_plan(spark))
    first, n1 = serving.publish_mart(full, str(tmp_path / "p1"), T1)
    second, n2 = serving.publish_mart(partial, str(tmp_path / "p2"), T2)
    assert (n1, n2) == (5, 4)
    latest = serving.latest_per_key(first.unionByName(second), "accounting_date").collect()
    assert len(latest) == 5
    stamps = {r["accounting_date"]: r["loaded_at"].replace(tzinfo=None) for r in latest}
    assert stamps[dt.date(2025, 3, 1)] == dt.datetime(2026, 3, 2)
    assert stamps[dt.date(2026, 2, 1)] == dt.datetime(2026, 3, 3)


def test_rebuild_leaves_no_stale_month(spark, tmp_path):
    root = str(tmp_path)
    specs = fixtures.specs(spark)
    build_warehouse(fixtures.raw_sales(spark), fixtures.raw_plan(spark), specs,
                    TableStore(spark, root), T1)
    only_2026 = fixtures.raw_sales(spark).where(F.col("source_sheet") == "s26")
    build_warehouse(only_2026, fixtures.raw_plan(spark), specs, TableStore(spark, root), T2)
    latest = TableStore.latest_run(spark, root)
    months = {r[0] for r in spark.read.parquet(latest.path("mart.daily_plan_fact"))
              .select("accounting_month").distinct().collect()}
    assert months == {"2026-02"}


def test_schema_catalog_lists_every_column(spark, tmp_path):
    from salesmart.plans import catalog
    from salesmart.schemas import TABLES

    store = TableStore(spark, str(tmp_path))
    tables = build_warehouse(fixtures.raw_sales(spark), fixtures.raw_plan(spark),
                             fixtures.specs(spark), store, T1)
    listed = catalog.schema_catalog(spark, {n: spark.table(n) for n in sorted(tables)}).collect()
    assert len(listed) == sum(len(TABLES[n].schema.fields) for n in tables)
    rows = {(r["layer"], r["table_name"]): r["table_rows"] for r in listed}
    assert rows[("mart", "daily_plan_fact")] == 5 and rows[("stg", "sales_lines")] == 14
    required = {(r["table_name"], r["column_name"]) for r in listed if r["required"]}
    assert ("fact_receipt_line", "accounting_date") in required
    assert ("fact_receipt_line", "dish_id") not in required
    assert spark.table("dwh.dim_category").count() == 7


def test_latest_run_of_an_empty_root_is_none(spark, tmp_path):
    assert TableStore.latest_run(spark, str(tmp_path / "nothing-yet")) is None
