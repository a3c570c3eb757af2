"""Sales compared: with the first loads, with the year before, and with the plan by channel."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import (accounting_month, parse_date, parse_decimal, plan_completion_rate,
                                 plan_fact_delta, round_half_away, to_measure)
from salesmart.operators import staging
from salesmart.plans.sizing import measured

# Sales channel of each order type, as the till writes it, in upper case.
CHANNEL_OF_ORDER_TYPE = {"ЗАЛ": "restaurant", "ДОСТАВКА": "delivery", "САМОВЫВОЗ": "pickup",
                         "АГРЕГАТОР": "aggregator", "БАНКЕТ": "banquet"}


def late_line_impact(raw: DataFrame) -> DataFrame:
    """Per date: amount and receipts of the sheets' first loads and of their latest ones.

    A line that belongs to both builds is read and dealt once. The builds part when its receipt
    version is summed; versions and flags are each build's own. The figures are sums over kept
    versions, so no line is joined with its flags."""
    loads = measured(raw.groupBy("source_sheet").agg(F.min("loaded_at").alias("first_load"),
                                                     F.max("loaded_at").alias("latest_load")))
    builds = {"first": "first_load", "current": "latest_load"}
    rows = (raw.join(loads, "source_sheet")
            .withColumns({build: F.col("loaded_at") == F.col(load) for build, load in builds.items()})
            .where(F.col("first") | F.col("current")).select(*raw.columns, *builds))
    dealt = staging.deal_versions(staging.lines_to_flag(rows, (), *builds))
    own = F.array_compact(F.array(*[F.when(F.col(build), F.lit(build)) for build in builds]))
    lines = staging.exact_measures(dealt.withColumns({"build": F.explode(own), "stored": F.col("net_amount")}))
    versions = staging.receipt_versions(lines, "_day", "build", amount="stored").withColumn(
        "receipt_nk", F.struct("build", "receipt_nk"))
    kept = staging.zero_version_flags(versions, "build", "amount").where(staging.kept_with_date())
    figures = []
    for build in builds:
        of_build = F.col("build") == build
        figures += [F.coalesce(F.sum(F.when(of_build, F.col("amount"))), F.lit(0)).cast(
                        "decimal(24,4)").alias(f"{build}_amount"),
                    F.count_if(of_build).alias(f"{build}_receipts")]
    return kept.groupBy("accounting_date").agg(*figures).select(
        "accounting_date", "first_amount", "current_amount",
        (F.col("current_amount") - F.col("first_amount")).alias("amount_change"),
        "first_receipts", "current_receipts",
        (F.col("current_receipts") - F.col("first_receipts")).alias("receipts_change"))


def monthly_year_over_year(actuals: DataFrame) -> DataFrame:
    """Per month: sales, and those of its days whose day a year earlier has sales too.

    Only such pairs of days are compared; 29 February has no counterpart."""
    date = F.col("accounting_date")
    year_ago = F.when(~((F.month(date) == 2) & (F.dayofmonth(date) == 29)), F.add_months(date, -12))
    prior = actuals.select(date.alias("prior_date"), F.col("fact_amount").alias("prior"))
    days = actuals.select(date, "fact_amount", year_ago.alias("year_ago")).join(
        prior, F.col("year_ago") == F.col("prior_date"), "left")
    compared = F.col("prior_date").isNotNull()
    months = days.groupBy(accounting_month().alias("accounting_month")).agg(
        F.sum("fact_amount").alias("fact_amount"), F.count(F.lit(1)).alias("sales_days"),
        F.count_if(compared).alias("compared_days"),
        F.sum(F.when(compared, F.col("fact_amount"))).alias("compared_amount"),
        F.sum("prior").alias("prior_amount"))
    # Narrowed, so that the quotient keeps 18 places before it is rounded.
    ratio = F.try_divide(F.col("compared_amount").cast("decimal(20,4)"),
                         F.col("prior_amount").cast("decimal(20,4)"))
    return months.select(
        "*", (F.col("compared_amount") - F.col("prior_amount")).alias("amount_change"),
        round_half_away(ratio, 10, "decimal(38,10)").alias("growth_ratio"))


def sales_channel(order_type: Column) -> Column:
    """Channel of an order type's name, whatever its case; ``other`` for all unknown ones."""
    channel = F.lit("other")
    for name, known in CHANNEL_OF_ORDER_TYPE.items():
        channel = F.when(F.upper(order_type) == name, F.lit(known)).otherwise(channel)
    return channel


def plan_vs_actual_by_channel(fact_line: DataFrame, dim_order_type: DataFrame,
                              plan_fact: DataFrame) -> DataFrame:
    """Per date and sales channel: plan, actual sales, difference, completion and receipts.

    Sales do not tell the two planned banquet channels apart, so these are added up."""
    names = dim_order_type.select("order_type_id", "order_type_name")
    keys = ["accounting_date", "channel"]
    actual = (fact_line.join(names, "order_type_id", "left")
              .groupBy("accounting_date", sales_channel(F.col("order_type_name")).alias("channel"))
              .agg(F.sum("net_amount").alias("fact_amount"),
                   F.count_distinct("receipt_id").alias("receipt_count")))
    planned = plan_fact.groupBy(
        "accounting_date", F.regexp_replace("plan_channel", "^banquet_.*", "banquet").alias("channel")).agg(
        F.sum("planned_amount").alias("planned_amount"))
    return planned.join(actual, keys, "full").select(
        *keys, "planned_amount", "fact_amount",
        plan_fact_delta("fact_amount", "planned_amount").alias("plan_fact_delta"),
        plan_completion_rate("fact_amount", "planned_amount").alias("plan_completion_rate"),
        "receipt_count")


#: Channels with a planned average check, and its column in the plan.
AVERAGE_CHECKS = {"restaurant": "avg_check_restaurant", "delivery": "avg_check_delivery"}


def plan_miss_drivers(by_channel: DataFrame, raw_plan: DataFrame) -> DataFrame:
    """Splits the difference between sales and plan into two parts: more or fewer receipts than
    planned, and larger or smaller checks. ``by_channel`` is what ``plan_vs_actual_by_channel`` gives."""
    dated = raw_plan.where(parse_date("accounting_date").isNotNull())
    checks = dated.select(parse_date("accounting_date").alias("accounting_date"), F.inline(F.array(*[
        F.struct(F.lit(channel).alias("channel"),
                 to_measure(parse_decimal(column, default=None)).alias("planned_average_check"))
        for channel, column in AVERAGE_CHECKS.items()])))
    at_planned_check = F.col("receipt_count") * F.col("planned_average_check")
    return checks.join(by_channel, ["accounting_date", "channel"], "left").select(
        "accounting_date", "channel", "planned_amount", "fact_amount", "receipt_count", "planned_average_check",
        (at_planned_check - F.col("planned_amount")).cast("decimal(38,4)").alias("receipts_effect"),
        (F.col("fact_amount") - at_planned_check).cast("decimal(38,4)").alias("check_effect"))
