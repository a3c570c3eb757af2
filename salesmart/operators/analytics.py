"""Sales reports over the line and receipt facts, and approximate counters.

Every report is one aggregation with map-side partial combining; the exact
distinct receipt counts are two-level aggregates (per key and receipt, then per
key). Dimension names are looked up only after aggregating, so the lookup
joins see one row per group. The approximate reports use HyperLogLog++ and
Greenwald-Khanna sketches, which merge partial sketches instead of shuffling
receipt ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from salesmart.functions import accounting_month, round_half_away

# Relative standard deviation of the HyperLogLog++ receipt and dish counters.
DISTINCT_RSD = 0.01
# Accuracy of the quantile sketch: rank error at most 1/QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def daily_sales_by_order_type(fact_line: DataFrame, dim_order_type: DataFrame) -> DataFrame:
    """Amount, lines and distinct receipts per date and order type name; lines
    without an order type form their own group."""
    by_id = (fact_line.groupBy("accounting_date", "order_type_id")
             .agg(F.sum("net_amount").alias("amount"), F.count(F.lit(1)).alias("lines"),
                  F.count_distinct("receipt_id").alias("receipts")))
    named = by_id.join(dim_order_type, "order_type_id", "left")
    return named.select("accounting_date", "order_type_name", "amount", "lines", "receipts")


def hourly_sales_profile(fact_line: DataFrame) -> DataFrame:
    """Amount, distinct receipts and lines per month and hour of opening."""
    return (fact_line.groupBy(accounting_month().alias("accounting_month"),
                              F.hour("opened_at").alias("opened_hour"))
            .agg(F.sum("net_amount").alias("amount"),
                 F.count_distinct("receipt_id").alias("receipts"),
                 F.count(F.lit(1)).alias("lines")))


def daily_line_type_amounts(fact_line: DataFrame) -> DataFrame:
    """Lines, amount, negative and zero lines per date and line type."""
    return (fact_line.groupBy("accounting_date", "line_item_type")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("amount"),
                 F.count_if("is_negative_amount").alias("negative_lines"),
                 F.count_if("is_zero_amount").alias("zero_lines")))


def dish_sales_by_month(fact_line: DataFrame, dim_dish: DataFrame) -> DataFrame:
    """Quantity, amount, distinct receipts and lines per month and dish."""
    by_dish = (fact_line.where(F.col("dish_id").isNotNull())
               .groupBy(accounting_month().alias("accounting_month"), "dish_id")
               .agg(F.sum("dish_qty").alias("qty"), F.sum("net_amount").alias("amount"),
                    F.count_distinct("receipt_id").alias("receipts"),
                    F.count(F.lit(1)).alias("lines")))
    named = by_dish.join(dim_dish.select("dish_id", "dish_name"), "dish_id", "left")
    return named.select("accounting_month", "dish_id", "dish_name", "qty", "amount",
                        "receipts", "lines")


def category_sales_by_month(fact_line: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Category mix: amount, quantity, lines and distinct receipts per month
    and category of kept lines, with the category's share of the month's
    amount; lines without a category form their own group."""
    month = accounting_month().alias("accounting_month")
    by_cat = (fact_line.groupBy(month, "category_id")
              .agg(F.sum("net_amount").alias("amount"), F.sum("dish_qty").alias("qty"),
                   F.count(F.lit(1)).alias("lines"),
                   F.count_distinct("receipt_id").alias("receipts")))
    month_total = F.sum("amount").over(Window.partitionBy("accounting_month"))
    share = F.try_divide(F.col("amount").cast("decimal(20,4)"), month_total)
    named = by_cat.join(dim_category, "category_id", "left")
    return named.select("accounting_month", "category_id", "category_name", "amount", "qty",
                        "lines", "receipts",
                        round_half_away(share, 6, "decimal(10,6)").alias("amount_share"))


def receipt_key_profile(stg: DataFrame) -> DataFrame:
    """How well receipt numbers identify receipts, per source year: lines,
    receipts (natural keys), distinct numbers, numbers shared by more than one
    receipt (different opening times), and lines with neither number nor
    opening time, which all fall into one receipt per year."""
    keyless = F.col("receipt_number").isNull() & F.col("opened_at").isNull()
    per_number = (stg.where(F.col("receipt_number").isNotNull())
                  .groupBy("source_year", "receipt_number")
                  .agg(F.count_distinct("receipt_nk").alias("nks"))
                  .groupBy("source_year")
                  .agg(F.count(F.lit(1)).alias("receipt_numbers"),
                       F.count_if(F.col("nks") > 1).alias("reused_numbers")))
    per_year = (stg.groupBy("source_year")
                .agg(F.count(F.lit(1)).alias("lines"),
                     F.count_distinct("receipt_nk").alias("receipts"),
                     F.count_if(keyless).alias("keyless_lines")))
    return (per_year.join(per_number, "source_year", "left")
            .select("source_year", "lines", "receipts",
                    F.coalesce("receipt_numbers", F.lit(0)).alias("receipt_numbers"),
                    F.coalesce("reused_numbers", F.lit(0)).alias("reused_numbers"),
                    "keyless_lines"))


def receipt_day_summary(fact_receipt: DataFrame) -> DataFrame:
    """Receipts, guests, amount, lines and zero-guest receipts per receipt date."""
    return (fact_receipt.groupBy("accounting_date")
            .agg(F.count(F.lit(1)).alias("receipts"), F.sum("guest_qty").alias("guests"),
                 F.sum("total_net_amount").alias("amount"),
                 F.sum("line_count").cast("bigint").alias("lines"),
                 F.count_if(F.col("guest_qty") == 0).alias("zero_guest_receipts")))


def approx_daily_receipt_count(fact_line: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct receipts per date (HyperLogLog++)."""
    return (fact_line.groupBy("accounting_date")
            .agg(F.approx_count_distinct("receipt_id", rsd).cast("double")
                 .alias("receipt_count_estimate")))


def approx_distinct_dishes_by_month(fact_line: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct dishes and modifiers sold per month."""
    return (fact_line.groupBy(accounting_month().alias("accounting_month"))
            .agg(F.approx_count_distinct("dish_id", rsd).cast("double").alias("dishes_estimate"),
                 F.approx_count_distinct("modifier_id", rsd).cast("double")
                 .alias("modifiers_estimate")))


def approx_receipt_amount_quantiles(fact_receipt: DataFrame,
                                    accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact receipts and estimated median and 90th percentile of receipt
    totals per month."""
    q = F.percentile_approx("total_net_amount", [0.5, 0.9], accuracy)
    monthly = (fact_receipt.groupBy(accounting_month().alias("accounting_month"))
               .agg(F.count(F.lit(1)).alias("receipts"), q.alias("q")))
    return monthly.select("accounting_month", "receipts",
                          F.col("q")[0].cast("double").alias("p50"),
                          F.col("q")[1].cast("double").alias("p90"))
