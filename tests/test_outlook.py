"""Forecasts and the parts of a missed plan, worked out by hand."""

import datetime as dt
from decimal import Decimal as D

from salesmart.operators import comparisons, outlook
from tests import fixtures


def test_forecasts_learn_only_from_earlier_sales(spark):
    start, end = dt.date(2026, 2, 1), dt.date(2026, 3, 1)
    # 1 February 2026 is a Sunday. Sales five weeks before it and after February must not count.
    sales = [("2025-12-28", 999), ("2026-01-04", 100), ("2026-01-25", 300), ("2026-02-01", 80), ("2026-03-01", 7777)]
    actuals = spark.createDataFrame([(dt.date.fromisoformat(d), D(n)) for d, n in sales],
                                    "accounting_date date, fact_amount decimal(24,4)")
    plan = spark.createDataFrame([(dt.date.fromisoformat(d), D(n)) for d, n in [
        ("2026-01-31", 1), ("2026-02-08", 2), ("2026-03-01", 3), ("2026-03-02", 4)]],
        "accounting_date date, planned_total_amount decimal(14,4)")
    found = {str(r[0]): tuple(r)[1:] for r in outlook.sales_outlook(actuals, plan, start, end).collect()}
    assert len(found) == 30
    assert found["2026-02-01"] == (True, None, 100.0, 80)
    assert found["2026-02-08"] == (True, 2, 100.0, 0)
    assert found["2026-02-02"] == (True, None, 0.0, 0)
    assert found["2026-03-01"] == (False, 3, 20.0, None)
    assert found["2026-03-02"] == (False, 4, 0.0, None)


def test_both_effects_add_up_to_the_difference(spark):
    header, *rows = fixtures.GOLDEN_PLAN.strip().splitlines()
    text = "\n".join([header + ",avg_check_restaurant,avg_check_delivery",
                      rows[0] + ',"500,5",100', rows[1] + ",,100", rows[2] + ",10,", rows[3] + ",bad,bad"])
    by_channel = spark.createDataFrame(
        [(dt.date(2026, 2, 1), "restaurant", D(1000), D("1790.5"), 3), (dt.date(2026, 2, 1), "delivery", D(250), None, None),
         (dt.date(2026, 2, 2), "delivery", None, D(90), 1), (dt.date(2026, 2, 9), "delivery", None, D(5), 1)],
        "accounting_date date, channel string, planned_amount decimal(24,4), fact_amount decimal(24,4), receipt_count long")
    found = {(r[0].day, r[1]): tuple(r)[5:] for r in comparisons.plan_miss_drivers(
        by_channel, fixtures.raw_plan(spark, text)).collect()}
    assert found == {(1, "restaurant"): (D("500.5"), D("501.5"), D(289)), (1, "delivery"): (100, None, None),
                     (2, "restaurant"): (None, None, None), (2, "delivery"): (100, None, -10),
                     (4, "restaurant"): (10, None, None), (4, "delivery"): (None, None, None)}
