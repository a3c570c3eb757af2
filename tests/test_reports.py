"""Reports over the made-up sales and plan of ``fixtures``, against values worked out by hand."""

import datetime as dt
from decimal import Decimal as D

import pytest

from salesmart.operators import plan
from salesmart.sources.loads import current_sales_load
from tests import fixtures

FEBRUARY, MARCH_25 = "2026-02", "2025-03"
FIRST, SECOND, THIRD, FOURTH = (dt.date(2026, 2, d) for d in (1, 2, 3, 4))
EARLIER = dt.date(2025, 3, 1)


@pytest.fixture(scope="module")
def typed_plan(spark):
    return plan.typed_plan_days(fixtures.raw_plan(spark)).cache()


def _by_month(df, *columns):
    """Sorted rows, with the month as text in front."""
    return sorted(((str(r["accounting_month"])[:7], *[r[c] for c in columns])
                   for r in df.collect()), key=repr)


def _sorted(*rows):
    return sorted(rows, key=repr)


def _same_values(got, expected):
    """Equal, whatever the number of decimal places."""
    assert len(got) == len(expected)
    assert sorted(map(_plain, got)) == sorted(map(_plain, expected))


def _plain(row):
    return repr(tuple(format(v.normalize() + 0, "f") if isinstance(v, D) else v for v in row))


def test_plan_by_channel(typed_plan):
    got = plan.plan_channel_reconciliation(typed_plan).select(
        "accounting_date", "planned_total_amount", "channel_sum", "blank_channels", "difference")
    _same_values(got.collect(), [
        (FIRST, D(2000), D(2000), 0, D(0)), (SECOND, D(0), D(0), 1, D(0)),
        (FOURTH, D("1000.0001"), D(1000), 5, D("0.0001"))])
    by_month = plan.plan_channel_by_month(plan.fact_daily_plan_channel(typed_plan))
    _same_values(_by_month(by_month, "plan_channel", "planned_amount", "days", "blank_days"), [
        (FEBRUARY, "restaurant", D(2000), 3, 0), (FEBRUARY, "banquet_own", D(200), 3, 1),
        (FEBRUARY, "banquet_cb", D(100), 3, 1), (FEBRUARY, "aggregator", D(300), 3, 1),
        (FEBRUARY, "pickup", D(150), 3, 1), (FEBRUARY, "delivery", D(250), 3, 2)])
