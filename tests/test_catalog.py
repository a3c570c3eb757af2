"""Tables by name: what a name stands for after builds, failures and reruns."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.plans import catalog
from salesmart.plans.store import TableStore
from salesmart.plans.validation import ValidationError
from salesmart.schemas import RAW_SALES, TABLES
from tests import fixtures


@pytest.fixture
def folder(spark, tmp_path):
    """A folder of small made-up input tables, with a warehouse of its own."""
    tables = {"receipt_lines": fixtures.raw_sales(spark), "plan_days": fixtures.raw_plan(spark),
              "sheet_specs": fixtures.specs(spark)}
    for name, rows in tables.items():
        rows.write.parquet(str(tmp_path / "tables" / f"{name}.parquet"))
    before = spark.conf.get("salesmart.warehouse.dir")
    spark.conf.set("salesmart.warehouse.dir", str(tmp_path / "warehouse"))
    yield tmp_path / "tables"
    spark.conf.set("salesmart.warehouse.dir", before)


def replace(spark, folder, name, rows):
    rows.write.mode("overwrite").parquet(str(folder / f"{name}.parquet"))


def test_names_stand_for_the_newest_finished_build(spark, folder):
    jobs.build_sales_warehouse(spark, str(folder))
    assert spark.table("mart.daily_plan_fact").count() == 5
    assert spark.table("raw.sales_lines").count() == 14
    replace(spark, folder, "receipt_lines", fixtures.raw_sales(spark).where("source_sheet = 's26'"))
    jobs.build_sales_warehouse(spark, str(folder))
    assert spark.table("mart.daily_plan_fact").count() == 4
    assert spark.table("stg.sales_lines").count() == 13
    undated = fixtures.raw_sales(spark).withColumn("accounting_date", F.lit("soon"))
    replace(spark, folder, "receipt_lines", undated)
    with pytest.raises(ValidationError):
        jobs.build_sales_warehouse(spark, str(folder))
    assert spark.table("mart.daily_plan_fact").count() == 4
    assert spark.table("stg.sales_lines").where("accounting_date is null").count() == 0
    jobs.dim_order_type(spark, str(folder))
    assert spark.table("dwh.dim_order_type").count() == 2


def test_control_totals_agree_between_layers(spark, folder):
    first = jobs.warehouse_control_totals(spark, str(folder)).collect()
    found = {r["table_name"]: (r["row_count"], r["amount"]) for r in first}
    assert len(first) == len(found) == 15 and set(found) == set(TABLES)
    # 1200.50 + 90 + 300 + 30 - 0.50 + 500 + 500 - 500 + 400. Three lines are set aside: a copy
    # without value, and a sale with its reversal.
    sales = Decimal("2520.0000")
    assert found["stg.sales_lines"] == (14, sales) and found["dwh.fact_receipt_line"] == (11, sales)
    assert found["dwh.fact_receipt"][1] == found["mart.daily_plan_fact"][1] == sales
    assert found["serving.daily_plan_fact"] == (5, sales)
    assert found["raw.sales_lines"] == (14, None) and found["raw.daily_plan"] == (4, None)
    assert sorted(jobs.warehouse_control_totals(spark, str(folder)).collect()) == sorted(first)


def test_a_new_session_finds_stored_tables(spark, folder):
    mart = jobs.daily_plan_fact(spark, str(folder)).count()
    spark.sql("DROP TABLE mart.daily_plan_fact")
    catalog.register_all(spark, TableStore.for_session(spark))
    assert spark.table("mart.daily_plan_fact").count() == mart
    assert spark.table("dq.check_results").count() == 0


def test_a_stored_fact_is_read_until_its_input_changes(spark, folder):
    def builds():
        return TableStore.commits(spark, TableStore.for_session(spark).root).count()

    march = dt.date(2025, 3, 1), dt.date(2025, 4, 1)
    assert jobs.fact_lines_for_date_range(spark, str(folder)).count() == 10
    assert jobs.fact_lines_for_date_range(spark, str(folder), *march).count() == 1 == builds()
    replace(spark, folder, "receipt_lines", fixtures.raw_sales(spark).where("source_sheet = 's26'"))
    assert jobs.fact_lines_for_date_range(spark, str(folder), *march).count() == 0
    assert builds() == 2


def test_streams_without_rows_have_empty_results(spark, folder):
    replace(spark, folder, "receipt_lines", spark.createDataFrame([], RAW_SALES))
    for _ in range(2):
        assert jobs.stream_current_sales_load(spark, str(folder)).count() == 0
    assert jobs.stream_daily_actuals(spark, str(folder)).count() == 0
    assert {r["failed_rows"] for r in jobs.stream_check_counts(spark, str(folder)).collect()} == {0}
    replace(spark, folder, "receipt_lines", fixtures.raw_sales(spark))
    assert jobs.stream_daily_actuals(spark, str(folder)).count() == 4
