"""Expected sales of the days still ahead."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Weeks of sales that a forecast averages.
WEEKS = 4


def sales_outlook(actuals: DataFrame, plan_totals: DataFrame, start: dt.date, end: dt.date,
                  weeks: int = WEEKS) -> DataFrame:
    """Forecasts for the planned days from ``end`` on and, as a test, for ``start`` to ``end``.

    A day is expected to sell what its weekday sold on average in the weeks before the period it
    is in: before ``start`` for test days, before ``end`` for later ones. Days without sales count
    as 0. Comparing ``expected_amount`` with ``fact_amount`` on test days shows the error to expect.
    """
    spark = actuals.sparkSession
    date, is_test = F.col("accounting_date"), F.col("accounting_date") < F.lit(end)
    tested = spark.range((end - start).days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("accounting_date"))
    ahead = plan_totals.where(date >= F.lit(end)).select("accounting_date")
    days = tested.union(ahead).select(date, is_test.alias("is_test"), F.dayofweek(date).alias("weekday"))

    learned = None
    for test, until in ((True, start), (False, end)):
        known = actuals.where((date >= F.lit(until - dt.timedelta(weeks=weeks))) & (date < F.lit(until)))
        own = known.groupBy(F.dayofweek(date).alias("weekday")).agg(
            (F.sum("fact_amount").cast("double") / weeks).alias("expected")).withColumn("is_test", F.lit(test))
        learned = own if learned is None else learned.unionByName(own)
    return (days.join(learned, ["weekday", "is_test"], "left")
            .join(plan_totals, "accounting_date", "left")
            .join(actuals.select("accounting_date", "fact_amount"), "accounting_date", "left")
            .select("accounting_date", "is_test", "planned_total_amount",
                    F.coalesce("expected", F.lit(0.0)).alias("expected_amount"),
                    F.when(F.col("is_test"), F.coalesce("fact_amount", F.lit(0))).cast("decimal(24,4)")
                    .alias("fact_amount")))
