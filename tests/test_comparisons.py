"""Comparisons and pairs of dishes, against plain Python over small made-up rows."""

import datetime as dt
import itertools
import random
from collections import Counter
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from salesmart import jobs
from salesmart.operators import baskets, comparisons
from salesmart.sources.loads import current_sales_load
from salesmart.sources.tables import read_table
from tests import fixtures


def test_pairs_of_dishes_equal_all_combinations(spark):
    rng = random.Random(3)
    receipts = {f"r{i}": set(rng.choices("abcdefghij", k=rng.randrange(1, 8))) for i in range(200)}
    receipts["big"] = {f"dish {i}" for i in range(90)} | {"a"}
    rows = [(r, d) for r, dishes in receipts.items() for d in dishes]
    found = baskets.sold_together(spark.createDataFrame(rows, "receipt_nk string, dish string"), at_once=7)
    alone = Counter(d for _, d in rows)
    both = Counter(p for dishes in receipts.values() for p in itertools.combinations(sorted(dishes), 2))
    assert {tuple(r)[:5]: pytest.approx(r.lift) for r in found.collect()} == {
        (a, b, n, alone[a], alone[b]): n * len(receipts) / (alone[a] * alone[b]) for (a, b), n in both.items()}


def test_late_lines_change_days(spark, small_tables):
    first, later = fixtures.raw_sales(spark), fixtures.LOADED_AT + dt.timedelta(days=9)
    new = (first.where("source_sheet = 's26' and source_row_number != 6")
           .withColumn("net_amount", F.when(F.col("source_row_number") == 3, "10").otherwise(F.col("net_amount")))
           .withColumn("loaded_at", F.lit(later)))
    middle = new.withColumn("net_amount", F.lit("777")).withColumn("loaded_at", F.lit(fixtures.LOADED_AT + dt.timedelta(1)))
    found = {r[0]: tuple(r)[1:] for r in comparisons.late_line_impact(
        first.unionByName(middle).unionByName(new).unionByName(new)).collect()}
    assert found == {
        dt.date(2025, 3, 1): (D(400), D(400), D(0), 1, 1, 0),
        dt.date(2026, 2, 1): (D("2090.5"), D("1800.5"), D(-290), 3, 2, -1),
        dt.date(2026, 2, 2): (D("29.5"), D("29.5"), D(0), 4, 4, 0),
        dt.date(2026, 2, 3): (D(0), D(0), D(0), 1, 1, 0)}
    same = comparisons.late_line_impact(read_table(spark, small_tables, "receipt_lines")).select(
        "accounting_date", "current_amount", "current_receipts")
    own = jobs.daily_actuals(spark, small_tables).select("accounting_date", "fact_amount", "receipt_count")
    assert same.exceptAll(own).count() == own.exceptAll(same).count() == 0 < own.count()


def test_months_compare_only_days_with_a_counterpart(spark):
    days = [("2023-02-28", 50), ("2023-03-01", 30), ("2024-02-28", 60), ("2024-02-29", 1000), ("2024-03-01", 10),
            ("2024-03-02", 5), ("2025-02-28", 90), ("2025-03-02", -5), ("2025-04-01", 1), ("2026-04-01", 0)]
    table = spark.createDataFrame([(dt.date.fromisoformat(d), D(n)) for d, n in days],
                                  "accounting_date date, fact_amount decimal(24,4)")
    found = {r["accounting_month"]: tuple(r)[1:] for r in comparisons.monthly_year_over_year(table).collect()}
    assert found == {
        "2023-02": (50, 1, 0, None, None, None, None), "2023-03": (30, 1, 0, None, None, None, None),
        "2024-02": (1060, 2, 1, 60, 50, 10, D("1.2")), "2024-03": (15, 2, 1, 10, 30, -20, D("0.3333333333")),
        "2025-02": (90, 1, 1, 90, 60, 30, D("1.5")), "2025-03": (-5, 1, 1, -5, 5, -10, D(-1)),
        "2025-04": (1, 1, 0, None, None, None, None), "2026-04": (0, 1, 1, 0, 1, -1, D(0))}
