"""Negative sales lines and the sales that they cancel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.quality import normal_name
from salesmart.plans.sizing import measured

COLUMNS = ("receipt_line_id", "receipt_nk", "accounting_date", "dish_name", "line_item_type", "net_amount")


def match_reversals(stg: DataFrame) -> DataFrame:
    """Every negative line with the line it cancels: one of the same receipt and dish with the
    opposite amount. No line is cancelled twice.

    Lines of one date are paired first, then those left over, each time in the order of date,
    sheet and row. Lines without receipt number and opening time belong to no single order and
    cancel nothing. Only sales that some negative line could cancel are sorted."""
    group = ["receipt_nk", "dish", "size"]
    known = F.col("receipt_number").isNotNull() | F.col("opened_at").isNotNull()
    lines = stg.withColumns({"dish": normal_name(F.col("dish_name")), "size": F.abs("net_amount"),
                             "negative": F.col("net_amount") < 0})
    orders = lines.where(known & (F.col("size") != 0))
    wanted = measured(orders.where("negative").select(*group).distinct())
    # Dealt by group once; all windows below work within it.
    own = orders.join(wanted, group, "left_semi").repartition(*group)

    row = [F.col("accounting_date").asc_nulls_last(), "source_sheet", "source_row_number", "receipt_line_id"]
    day = Window.partitionBy(*group, "accounting_date")
    opposite = F.when(F.col("negative"), F.count_if(~F.col("negative")).over(day)).otherwise(
        F.count_if("negative").over(day))
    on_day = F.row_number().over(Window.partitionBy(*group, "accounting_date", "negative").orderBy(*row))
    left_over = F.row_number().over(Window.partitionBy(*group, "same_day", "negative").orderBy(*row))
    placed = (own.withColumns({"on_day": on_day, "opposite": opposite})
              .withColumn("same_day", F.col("on_day") <= F.col("opposite"))
              .withColumn("place", F.when(F.col("same_day"), F.col("on_day")).otherwise(left_over))
              .withColumn("day", F.when(F.col("same_day"), F.col("accounting_date"))))
    pair = Window.partitionBy(*group, "same_day", "day", "place")
    sale = F.max(F.when(~F.col("negative"), F.struct("receipt_line_id", "accounting_date"))).over(pair)
    matched = placed.withColumn("sale", sale).where("negative").select(
        *COLUMNS, F.col("sale.receipt_line_id").alias("cancelled_line_id"),
        F.col("sale.accounting_date").alias("cancelled_date"))
    return matched.unionByName(lines.where(~known & F.col("negative")).select(
        *COLUMNS, F.lit(None).cast("string").alias("cancelled_line_id"),
        F.lit(None).cast("date").alias("cancelled_date")))
