"""Invalid and boundary inputs: what fails the job and what passes through."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from salesmart.operators import plan, quality
from salesmart.plans.store import TableStore
from salesmart.plans.validation import ValidationError
from salesmart.plans.warehouse import build_warehouse
from salesmart.sources.loads import current_sales_load
from tests import fixtures

HEADER = fixtures.GOLDEN_SALES.splitlines()[0]
GOOD = "s26,2026,2,2026-02-01,101,2026-02-01 12:00:00,12,2026-02-01 13:10:00,13,Pizza,Main,Hall,1,1,100"


def _one_line(spark, **changes):
    cols = HEADER.split(",")
    values = GOOD.split(",")
    for k, v in changes.items():
        values[cols.index(k)] = v
    return fixtures.raw_sales(spark, HEADER + "\n" + ",".join(values) + "\n")


# A failing job surfaces as a PySparkException, or as a Py4JJavaError when
# adaptive execution reports failures of several stages at once.
JOB_FAILED = (PySparkException, Py4JJavaError)


def test_repeated_plan_date_fails(spark):
    text = fixtures.GOLDEN_PLAN + "7,2026-02-01,5,5,,,,,\n"
    with pytest.raises(JOB_FAILED, match="plan date repeats"):
        plan.typed_plan_days(fixtures.raw_plan(spark, text)).collect()
    report = quality.duplicate_keys(
        {"fact_daily_plan_channel": plan.fact_daily_plan_channel(
            plan.typed_plan_days(fixtures.raw_plan(spark, text), strict=False))},
        {"fact_daily_plan_channel": (("accounting_date", "plan_channel"),)})
    assert report.count() == 6


def test_failed_build_keeps_the_previous_run_current(spark, tmp_path):
    root = str(tmp_path)
    good = build_warehouse(fixtures.raw_sales(spark), fixtures.raw_plan(spark),
                           fixtures.specs(spark), TableStore(spark, root), fixtures.LOADED_AT)
    assert good
    first = TableStore.latest_run(spark, root).run_id
    bad = _one_line(spark, accounting_date="01.02.2026")
    with pytest.raises(ValidationError):
        build_warehouse(bad, fixtures.raw_plan(spark), fixtures.specs(spark),
                        TableStore(spark, root), fixtures.LOADED_AT)
    assert TableStore.latest_run(spark, root).run_id == first
