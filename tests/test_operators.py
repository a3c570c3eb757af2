"""Smaller operators: header mapping, provenance, unions, lookups and
constraint reports on made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.operators import quality
from salesmart.plans.validation import ValidationError
from salesmart.schemas import RAW_SALES
from salesmart.sources.loads import current_sales_load
from salesmart.sources.sheets import (
    SALES_HEADERS,
    add_provenance,
    map_plan_headers,
    map_sales_headers,
)
from salesmart.sources.tables import load_raw, union_sources
from tests import fixtures

T = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


def test_header_mapping_provenance_and_load(spark):
    cols = [h for h, _ in SALES_HEADERS] + ["Скидка"]
    df = spark.createDataFrame([tuple(str(i) for i in range(13)), tuple("x" * 13)],
                               ", ".join(f"`{c}` string" for c in cols))
    mapped = map_sales_headers(df)
    assert mapped.columns == [c for _, c in SALES_HEADERS]
    with pytest.raises(ValidationError):
        map_sales_headers(df.drop("Блюдо"))
    placed = add_provenance(mapped.withColumn("pos", F.monotonically_increasing_id() * 0),
                            "s 03", 2026, "pos", 2)
    raw = load_raw(placed, RAW_SALES, T)
    assert raw.columns == RAW_SALES.fieldNames()
    assert {r["source_row_number"] for r in raw.collect()} == {2}
    plan = spark.createDataFrame([("2026-04-01", "1", "2", "3")],
                                 "`Учетный день` string, `План на день` string, "
                                 "`Ресторан` string, `_c3` string")
    assert map_plan_headers(plan).columns == ["accounting_date", "planned_total_amount",
                                              "restaurant"]


def test_union_keeps_duplicates_and_pads(spark):
    a = fixtures.raw_sales(spark)
    b = fixtures.raw_sales(spark).drop("guest_qty")
    u = union_sources([a, b])
    assert u.count() == 28 and u.where(F.col("guest_qty").isNull()).count() >= 14


def test_constraint_reports_on_made_up_rows(spark):
    dim = spark.createDataFrame([("a", "x"), ("a", "y"), (None, "z"), (None, "z")],
                                "id string, name string")
    child = spark.createDataFrame([("a",), ("b",), (None,)], "ref string")
    dups = quality.duplicate_keys({"d": dim}, {"d": (("id",), ("id", "name"))}).collect()
    assert [(r["key_columns"], r["key_value"], r["occurrences"]) for r in dups] == [("id", "a", 2)]
    orphans = quality.orphan_keys({"c": child, "d": dim}, (("c", "ref", "d", "id"),)).first()
    assert orphans["orphan_rows"] == 1
    nulls = quality.null_violations({"d": dim}, {"d": ("id", "name")}).collect()
    assert {(r["column_name"], r["null_rows"]) for r in nulls} == {("id", 2), ("name", 0)}


def test_name_variants(spark):
    nbsp = "\u00a0"
    dims = {"dish": (spark.createDataFrame([("Суп дня",), (f"суп{nbsp}дня ",), ("Чай",),
                                            ("Суп  Дня",)], "n string"), "n")}
    rows = quality.dimension_name_variants(dims).collect()
    assert len(rows) == 1
    assert rows[0]["normal_name"] == "СУП ДНЯ" and rows[0]["variants"] == 3
    assert rows[0]["names"] == sorted(rows[0]["names"])
