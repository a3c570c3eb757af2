"""Rows that stop the build: each is named with its cell, and only those stop it."""

import datetime as dt

import pytest

from salesmart.operators import blocking
from salesmart.plans.store import TableStore
from salesmart.plans.warehouse import build_warehouse, build_with_quarantine
from tests import fixtures

# Made-up lines: a normal one, bad cells of every kind, and undated lines.
SALES = fixtures.GOLDEN_SALES.splitlines()[0] + """
s26,2026,2,2026-02-01,1,2026-02-01 12:00:00,12,,,Tea,Main,Hall,1,1,100
s26,2026,3,2026-02-30,2,2026-02-01 12:00:00,12,,,Tea,Main,Hall,1,1,100
s26,2026,4,2026-02-01,3.0,2026-02-01 25:00:00,x,,,Tea,Main,Hall,1,1,"1 0,5"
s26,2026,5,2026-02-01,4,,,,,Tea,Main,Hall,1,1,12345678901
s26,2026,6,01.02.2026,5,,,,,Tea,Main,Hall,1,1,7
s26,2026,7,,6,2026-02-01 12:00:00,,,,Tea,Main,Hall,0,1,0
s26,2026,8,2026-02-01,6,2026-02-01 12:00:00,,,,Tea,Main,Hall,1,1,9
s26,2026,9,2026-02-02,6,2026-02-01 12:00:00,,,,Tea,Main,Hall,1,1,9
s26,2026,10,,7,2026-02-01 12:00:00,,,,Tea,Main,Hall,0,1,0
s26,2026,11,2026-02-01,7,2026-02-01 12:00:00,,,,Tea,Main,Hall,1,1,9
s26,2026,12,2026-02-02,7,2026-02-01 12:00:00,,,,Tea,Main,Hall,1,1,oops
"""
# Made-up plan rows: a repeated day, bad amounts on a dated and an undated row.
PLAN = fixtures.GOLDEN_PLAN.splitlines()[0] + """
3,2026-02-01,10,1,1,1,1,1,1
4,2026-02-01 00:00:00,20,1,1,1,1,1,1
5,2026-02-02,1.5.0,1,1,1,1,1,1
6,Total,much,1,1,1,1,1,1
7,2026-02-31,1,1,1,1,1,1,1
8,2026-02-03,1,1,1,1,1,1,1
9,2026-02-02,5,1,1,1,1,1,1
"""


def test_every_bad_cell_is_named(spark):
    found = blocking.findings(blocking.blocked_sales(fixtures.raw_sales(spark, SALES)),
                              blocking.blocked_plan(fixtures.raw_plan(spark, PLAN))).collect()
    assert {r["loaded_at"].replace(tzinfo=None) for r in found} == {dt.datetime(2026, 3, 1, 6)}
    assert sorted((r["source_table"], r["source_row_number"], r["column_name"], r["reason"], r["value"] or "")
                  for r in found) == sorted([
        ("receipt_lines", 3, "accounting_date", "invalid_value", "2026-02-30"),
        ("receipt_lines", 4, "receipt_number", "invalid_value", "3.0"),
        ("receipt_lines", 4, "opened_at", "invalid_value", "2026-02-01 25:00:00"),
        ("receipt_lines", 4, "opened_hour", "invalid_value", "x"),
        ("receipt_lines", 4, "net_amount", "invalid_value", "1 0,5"),
        ("receipt_lines", 5, "net_amount", "invalid_value", "12345678901"),
        ("receipt_lines", 6, "accounting_date", "missing_date", "01.02.2026"),
        # Receipt 6 sets its undated copy aside. Receipt 7 cannot: its second date is unreadable.
        ("receipt_lines", 10, "accounting_date", "missing_date", ""),
        ("receipt_lines", 12, "net_amount", "invalid_value", "oops"),
        ("plan_days", 3, "accounting_date", "repeated_plan_date", "2026-02-01"),
        ("plan_days", 4, "accounting_date", "repeated_plan_date", "2026-02-01 00:00:00"),
        ("plan_days", 5, "planned_total_amount", "invalid_value", "1.5.0"),
        ("plan_days", 7, "accounting_date", "invalid_value", "2026-02-31"),
    ])


def test_the_build_stops_exactly_where_rows_are_found(spark, tmp_path):
    def build(sales, plan_days, name):
        return build_warehouse(sales, plan_days, fixtures.specs(spark),
                               TableStore(spark, str(tmp_path / name)), fixtures.LOADED_AT)

    sales, plan_days = fixtures.raw_sales(spark, SALES), fixtures.raw_plan(spark, PLAN)
    good_sales = sales.where("source_row_number not in (3, 4, 5, 6, 10, 12)")
    good_plan = plan_days.where("source_row_number in (6, 8, 9)")
    assert blocking.blocked_sales(good_sales).count() == blocking.blocked_plan(good_plan).count() == 0
    assert build(good_sales, good_plan, "good")["mart.daily_plan_fact"].count() == 3
    for row in (3, 10):
        with pytest.raises(Exception, match="CAST_INVALID_INPUT|required column NULL"):
            build(good_sales.unionByName(sales.where(f"source_row_number = {row}")), good_plan, f"bad-{row}")


def test_unusable_rows_go_to_quarantine(spark, tmp_path):
    sales, plan_days = fixtures.raw_sales(spark, SALES), fixtures.raw_plan(spark, PLAN)
    good_sales = sales.where("source_row_number not in (3, 4, 5, 6, 10, 12)")
    good_plan = plan_days.where("source_row_number in (6, 8, 9)")
    plain = build_warehouse(good_sales, good_plan, fixtures.specs(spark),
                            TableStore(spark, str(tmp_path / "plain")), fixtures.LOADED_AT)
    built = build_with_quarantine(sales, plan_days, fixtures.specs(spark),
                                  TableStore(spark, str(tmp_path / "whole")), fixtures.LOADED_AT)
    for name, table in plain.items():
        assert table.exceptAll(built[name]).count() == built[name].exceptAll(table).count() == 0, name
    out = spark.table("dq.quarantined_rows")
    assert sorted((r["source_table"], r["source_row_number"], len(r["columns_to_mend"])) for r in out.collect()) == [
        ("plan_days", 3, 1), ("plan_days", 4, 1), ("plan_days", 5, 1), ("plan_days", 7, 1), ("receipt_lines", 3, 1),
        ("receipt_lines", 4, 4), ("receipt_lines", 5, 1), ("receipt_lines", 6, 1), ("receipt_lines", 10, 1),
        ("receipt_lines", 12, 1)]
    assert out.where("source_row_number = 12").first()["cells"]["net_amount"] == "oops"
    days = blocking.with_rows_set_aside(built["mart.daily_plan_fact"], out)
    assert {str(r["accounting_date"]): r["quarantined_rows"] for r in days.collect()} == {
        "2026-02-01": 4, "2026-02-02": 2, "2026-02-03": 0}


def test_copies_of_a_row_are_set_aside_once(spark, tmp_path):
    sales, plan_days = fixtures.raw_sales(spark, SALES), fixtures.raw_plan(spark, PLAN)
    tables = [build_with_quarantine(rows, plan_days, fixtures.specs(spark), TableStore(spark, str(tmp_path / name)),
                                    fixtures.LOADED_AT)
              for name, rows in (("once", sales), ("twice", sales.unionByName(sales)))]
    once, twice = ({name: sorted(map(str, table.collect())) for name, table in built.items()} for built in tables)
    assert once == twice
