"""Jobs over input folders, with results worked out by hand."""

import datetime as dt
import os
import shutil
import time

import pytest

from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators.quality import orphan_keys
from salesmart.plans.sizing import measured
from salesmart.plans.store import TableStore, gather_months, write_by_month
from salesmart.plans.validation import ValidationError
from salesmart.schemas import RAW_PLAN, RAW_SALES
from salesmart.session import warehouse_root
from salesmart.sources.landing import read_landing_csv, write_landing_csv
from salesmart.sources.loads import current_sales_load, sheet_load_changes

UTC = dt.timezone.utc
# Either side of the hour that New York repeats when its clocks go back.
FIRST = dt.datetime(2025, 11, 2, 5, 30, tzinfo=UTC)
SECOND = dt.datetime(2025, 11, 2, 6, 30, tzinfo=UTC)


def lines(spark, *rows):
    """Raw lines from (sheet row, amount, load time)."""
    known = [{"source_sheet": "s", "source_year": 2025, "source_row_number": n, "net_amount": a,
              "accounting_date": "2025-11-02", "receipt_number": str(n), "dish_qty": "1",
              "opened_at": "2025-11-02 10:00:00", "dish_name": "soup", "category_name": "soups",
              "order_type_name": "hall", "loaded_at": t} for n, a, t in rows]
    return spark.createDataFrame([tuple(r.get(f) for f in RAW_SALES.fieldNames()) for r in known],
                                 RAW_SALES)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(request, spark):
    """Session and process in one time zone."""
    session, process = spark.conf.get("spark.sql.session.timeZone"), os.environ.get("TZ")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    os.environ["TZ"] = request.param
    time.tzset()
    yield
    spark.conf.set("spark.sql.session.timeZone", session)
    os.environ.pop("TZ") if process is None else os.environ.update(TZ=process)
    time.tzset()


def test_loads_an_hour_apart_over_a_clock_change(spark, zone, tmp_path):
    lines(spark, (2, "10", FIRST), (3, "20", FIRST), (2, "11", SECOND)).write.parquet(
        str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    assert [r["net_amount"] for r in current_sales_load(raw).collect()] == ["11"]
    found = sheet_load_changes(raw).orderBy("is_current").collect()
    assert [(r["rows"], r["new_rows"], r["changed_rows"], r["removed_rows"]) for r in found][1] == \
        (1, 0, 1, 1)


def test_streams_read_folders_and_resume(spark, tmp_path):
    table = str(tmp_path / "receipt_lines.parquet")
    lines(spark, (2, "10", FIRST), (3, "20", FIRST)).repartition(2).write.parquet(table)
    assert jobs.stream_current_sales_load(spark, str(tmp_path)).count() == 2
    assert [r["fact_amount"] for r in jobs.stream_daily_actuals(spark, str(tmp_path)).collect()] == [30]
    lines(spark, (2, "11", SECOND)).write.mode("append").parquet(table)
    for _ in range(2):
        found = jobs.stream_current_sales_load(spark, str(tmp_path)).collect()
        assert [r["net_amount"] for r in found] == ["11"]
    assert [r["fact_amount"] for r in jobs.stream_daily_actuals(spark, str(tmp_path)).collect()] == [11]


def test_streams_miss_no_lines_after_cleared_checkpoints_or_replaced_files(
        spark, tmp_path, monkeypatch):
    table = tmp_path / "my tables" / "receipt_lines.parquet"

    def put(name, *rows):
        (part,) = lines_file(spark, tmp_path / f"new-{name}-{len(rows)}", *rows)
        table.mkdir(parents=True, exist_ok=True)
        shutil.copy(part, table / name)

    def amounts():
        return sorted(r["net_amount"] for r in jobs.stream_current_sales_load(
            spark, str(table.parent)).collect())

    put("a.parquet", (2, "10", FIRST))
    assert amounts() == ["10"]
    monkeypatch.setattr(jobs, "checkpoint_dir", lambda _: str(tmp_path / "new"), raising=False)
    put("b.parquet", (3, "20", FIRST))
    assert amounts() == ["10", "20"]
    put("a.parquet", (2, "12", FIRST), (4, "30", FIRST))
    assert amounts() == amounts() == ["12", "20", "30"]


def lines_file(spark, folder, *rows):
    lines(spark, *rows).coalesce(1).write.parquet(str(folder))
    return folder.glob("*.parquet")


def newest(spark, table):
    return TableStore.latest_run(spark, warehouse_root(spark), table)


def test_a_written_table_is_its_newest_copy(spark, small_tables):
    rows = jobs.dim_category(spark, small_tables)
    found = newest(spark, "dwh.dim_category").read("dwh.dim_category")
    assert found.count() == rows.count() > 0 and found.exceptAll(rows).count() == 0


def test_sales_loads_accumulate_and_the_plan_is_replaced(spark, small_tables, tmp_path):
    before, root = warehouse_root(spark), str(tmp_path)
    spark.conf.set("salesmart.warehouse.dir", root)
    try:
        assert newest(spark, "raw.sales_lines") is None
        assert TableStore.every_run(spark, root, "raw.sales_lines", RAW_SALES).count() == 0
        for _ in range(2):
            sales = jobs.ingest_sales_sheets(spark, small_tables).count()
            plan = jobs.ingest_plan_sheet(spark, small_tables).count()
        loads = TableStore.every_run(spark, root, "raw.sales_lines", RAW_SALES)
        assert loads.count() == 2 * sales > 0
        assert newest(spark, "raw.daily_plan").read("raw.daily_plan", RAW_PLAN).count() == plan > 0
    finally:
        spark.conf.set("salesmart.warehouse.dir", before)


def test_publishing_replaces_the_serving_table(spark, small_tables):
    for _ in range(2):
        rows = jobs.publish_serving_mart(spark, small_tables).count()
    assert spark.table("serving.daily_plan_fact").count() == rows > 0
    commits = TableStore.commits(spark, warehouse_root(spark)).where("written is not null")
    assert {r["written"] for r in commits.collect()} == {rows}


def test_catalog_has_every_layer(spark, small_tables):
    listed = jobs.warehouse_schema_catalog(spark, small_tables).collect()
    assert {r["layer"] for r in listed} == {"raw", "stg", "dwh", "dq", "mart", "serving"}
    raw = [r for r in listed if (r["layer"], r["table_name"]) == ("raw", "sales_lines")]
    assert len(raw) == len(RAW_SALES.fields) and raw[0]["description"].startswith("Receipt lines")


def test_a_sheet_without_rows_lands_as_no_rows(spark, tmp_path):
    columns = write_landing_csv(lines(spark).withColumn("file", F.lit("x")), str(tmp_path / "csv"),
                                by="file")
    assert read_landing_csv(spark, str(tmp_path / "csv"), RAW_SALES, columns).count() == 0


def test_orphans_are_counted_by_line(spark):
    tables = {"line": spark.createDataFrame([("a",)] * 5 + [("b",)] * 3 + [("c",), (None,)], "k string"),
              "dim": spark.createDataFrame([("a",)], "id string"),
              "all": spark.createDataFrame([("a",), ("b",), ("c",)], "id string")}
    found = orphan_keys(tables, (("line", "k", "dim", "id"), ("line", "k", "all", "id"))).collect()
    assert [r["orphan_rows"] for r in found] == [4, 0]


def test_a_month_has_few_files(spark, tmp_path):
    days = spark.range(2000, numPartitions=20).select(
        F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 59).cast("int")).alias("accounting_date"))
    write_by_month(days, str(tmp_path / "days"))
    for month in ("2025-01", "2025-02"):
        files = os.listdir(tmp_path / "days" / f"accounting_month={month}")
        assert sum(f.endswith(".parquet") for f in files) == 1


def test_exports_join_the_stored_history(spark, small_tables):
    sales = spark.read.parquet(f"{small_tables}/receipt_lines.parquet").count()
    before = {r["accounting_date"]: r for r in jobs.build_sales_warehouse(spark, small_tables).collect()}
    exported = jobs.workbooks_to_mart(spark, small_tables)
    new = {r["accounting_date"]: r for r in exported.collect()}
    mart = jobs.load_exports_into_warehouse(spark, small_tables)
    found = {r["accounting_date"]: r for r in mart.collect()}
    assert set(found) == set(before) | set(new)
    planned = {d: r["planned_total_amount"] for d, r in found.items()}
    assert planned == {d: new.get(d, r)["planned_total_amount"] if d in new and
                       new[d]["planned_total_amount"] is not None else before.get(d, r)["planned_total_amount"]
                       for d, r in found.items()}
    assert sum(r["fact_amount"] or 0 for r in found.values()) == sum(
        r["fact_amount"] or 0 for rows in (before, new) for r in rows.values())
    assert spark.table("serving.daily_plan_fact").count() == len(found)
    assert spark.table("raw.sales_lines").count() > sales
    again = jobs.load_exports_into_warehouse(spark, small_tables, dt.datetime(2030, 1, 1, tzinfo=UTC))
    assert again.exceptAll(mart).count() == mart.exceptAll(again).count() == 0
    with pytest.raises(ValidationError, match="or later"):
        jobs.load_exports_into_warehouse(spark, small_tables, FIRST)


def test_rows_gathered_by_month_are_stored_without_moving_again(spark, tmp_path):
    days = spark.sql("SELECT DATE'2026-01-01' + CAST(id AS INT) AS accounting_date, id FROM range(60)")
    gathered = gather_months(days).withColumn("doubled", F.col("id") * 2)
    stored = TableStore(spark, str(tmp_path)).write(gathered, "dwh.days", by_month=True)
    assert stored.columns == ["accounting_date", "id", "doubled"]
    assert stored.count() == 60 and stored.where("doubled = 2 * id").count() == 60
    months = {p.name for p in next((tmp_path / "dwh" / "days").iterdir()).iterdir() if p.is_dir()}
    assert months == {"accounting_month=2026-01", "accounting_month=2026-02", "accounting_month=2026-03"}


def test_stored_tables_are_compressed_well(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    days = spark.sql("SELECT DATE'2026-01-01' AS accounting_date, id FROM range(9)")
    store.write(days, "dwh.days", by_month=True)
    store.write(days, "stg.days")
    files = [p.name for p in tmp_path.rglob("part-*")]
    assert len(files) > 1 and all(name.endswith(".zstd.parquet") for name in files)
    assert all(name.endswith(".zstd.parquet") for name in measured(days).inputFiles())
