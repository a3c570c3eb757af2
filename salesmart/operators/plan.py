"""The daily sales plan: typing, the six-channel plan fact and plan reports.

The plan does not grow with sales (one row per day), so its window over the
date and its joins are cheap; the daily total is repeated on every channel row
and is never reconciled with the channels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions import accounting_month, hash_key, parse_date, parse_decimal, to_measure
from salesmart.schemas import PLAN_CHANNELS

PLAN_AMOUNTS = ("planned_total_amount", *PLAN_CHANNELS)


def type_plan(raw_plan: DataFrame) -> DataFrame:
    """Dated plan rows with the total and six channel amounts; blanks stay NULL."""
    return raw_plan.select(
        parse_date("accounting_date").alias("accounting_date"),
        *[to_measure(parse_decimal(c, default=None)).alias(c) for c in PLAN_AMOUNTS],
    )


def drop_undated_plan_rows(plan: DataFrame) -> DataFrame:
    """Removes footer rows such as the month total, and blank rows."""
    return plan.where(F.col("accounting_date").isNotNull())


def require_unique_dates(plan: DataFrame) -> DataFrame:
    """Fails the job on the first plan date that occurs twice."""
    repeats = F.count(F.lit(1)).over(Window.partitionBy("accounting_date"))
    return plan.withColumn(
        "accounting_date",
        F.when(repeats == 1, F.col("accounting_date"))
        .otherwise(F.raise_error(F.concat(F.lit("plan date repeats: "),
                                          F.col("accounting_date").cast("string")))))


def typed_plan_days(raw_plan: DataFrame, strict: bool = True) -> DataFrame:
    """One row per dated plan day; fails if a value is invalid and, unless
    ``strict`` is off (as when counting violations), if a date repeats."""
    dated = drop_undated_plan_rows(type_plan(raw_plan))
    return require_unique_dates(dated) if strict else dated


def unpivot_plan(plan: DataFrame, channels: tuple[str, ...] = PLAN_CHANNELS) -> DataFrame:
    """One row per (day, channel); NULL channel amounts are kept."""
    return plan.unpivot(["accounting_date", "planned_total_amount"], list(channels),
                        "plan_channel", "planned_amount")


def fact_daily_plan_channel(typed_plan: DataFrame,
                            channels: tuple[str, ...] = PLAN_CHANNELS) -> DataFrame:
    """The plan fact: six channel rows per day with a hashed plan id and the
    day's total on every row."""
    rows = unpivot_plan(typed_plan, channels)
    return rows.select(
        hash_key("plan_", F.col("accounting_date").cast("string"), "plan_channel").alias("plan_id"),
        "accounting_date", "plan_channel", "planned_amount", "planned_total_amount")


def plan_channel_reconciliation(typed_plan: DataFrame) -> DataFrame:
    """Stated daily total against the sum of its channels (NULLs skipped)."""
    amounts = [F.col(c) for c in PLAN_CHANNELS]
    blanks = sum((F.col(c).isNull().cast("int") for c in PLAN_CHANNELS), F.lit(0))
    summed = None
    for c in amounts:
        term = F.coalesce(c, F.lit(0).cast("decimal(14,4)"))
        summed = term if summed is None else summed + term
    channel_sum = F.when(blanks < len(PLAN_CHANNELS), summed).cast("decimal(18,4)")
    return typed_plan.select(
        "accounting_date", "planned_total_amount",
        channel_sum.alias("channel_sum"),
        blanks.cast("int").alias("blank_channels"),
    ).withColumn("difference", F.col("planned_total_amount") - F.col("channel_sum"))


def plan_channel_by_month(plan_fact: DataFrame) -> DataFrame:
    """Planned amount per month and channel, with days and blank days."""
    return (plan_fact.groupBy(accounting_month().alias("accounting_month"), "plan_channel")
            .agg(F.sum("planned_amount").alias("planned_amount"),
                 F.count(F.lit(1)).alias("days"),
                 F.count_if(F.col("planned_amount").isNull()).alias("blank_days")))


def daily_plan_totals(plan_fact: DataFrame) -> DataFrame:
    """The day's total once: the largest of its repeated channel-row totals."""
    return (plan_fact.groupBy("accounting_date")
            .agg(F.max("planned_total_amount").alias("planned_total_amount")))
