"""How full the hall is."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.comparisons import sales_channel
from salesmart.plans.sizing import measured


def hall_receipts(fact_line: DataFrame, fact_receipt: DataFrame, dim_order_type: DataFrame) -> DataFrame:
    """Receipts with an opening time and at least one line sold in the hall."""
    hall = measured(dim_order_type.where(sales_channel(F.col("order_type_name")) == "restaurant"))
    in_hall = fact_line.join(hall, "order_type_id", "left_semi").select("receipt_id").distinct()
    return fact_receipt.where(F.col("opened_at").isNotNull()).join(in_hall, "receipt_id", "left_semi")


def peak_by_day(receipts: DataFrame) -> DataFrame:
    """Per day of opening: receipts, those without a usable closing time, and the most receipts
    and guests at once.

    Openings and closings are added up for each moment first. So what is sorted depends on the
    length of time, not on the number of receipts. What was open at midnight comes from daily sums."""
    placed = F.coalesce(F.col("closed_at") > F.col("opened_at"), F.lit(False))
    days = receipts.groupBy(F.to_date("opened_at").alias("opening_date")).agg(
        F.count(F.lit(1)).alias("hall_receipts"), F.count_if(~placed).alias("unplaced_receipts"))

    guests = F.coalesce("guest_qty", F.lit(0)).cast("decimal(14,4)")
    opening = F.struct(F.col("opened_at").alias("moment"), F.lit(1).alias("opened"),
                       F.lit(1).alias("change"), guests.alias("guests"))
    closing = F.struct(F.col("closed_at").alias("moment"), F.lit(0).alias("opened"),
                       F.lit(-1).alias("change"), (-guests).alias("guests"))
    moments = measured(receipts.where(placed).select(F.inline(F.array(opening, closing)))
                       .groupBy("moment").agg(*[F.sum(c).alias(c) for c in ("opened", "change", "guests")])
                       .withColumn("opening_date", F.to_date("moment")))

    earlier = Window.orderBy("opening_date").rowsBetween(Window.unboundedPreceding, -1)
    midnight = (moments.groupBy("opening_date").agg(F.sum("change").alias("change"), F.sum("guests").alias("guests"))
                .select("opening_date", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before")
                                          for c in ("change", "guests")]))
    so_far = Window.partitionBy("opening_date").orderBy("moment").rowsBetween(Window.unboundedPreceding, 0)
    filled = moments.join(midnight, "opening_date").select(
        "opening_date", "moment", "opened",
        *[(F.sum(c).over(so_far) + F.col(f"{c}_before")).alias(f"{c}_now") for c in ("change", "guests")])
    peaks = filled.where("opened > 0").groupBy("opening_date").agg(
        F.min(F.struct((-F.col("change_now")).alias("receipts"), "moment")).alias("peak"),
        F.max("guests_now").alias("guests"))
    return days.join(peaks, "opening_date", "left").select(
        "opening_date", "hall_receipts", "unplaced_receipts",
        F.coalesce(-F.col("peak.receipts"), F.lit(0)).alias("peak_receipts"),
        F.col("peak.moment").alias("peak_at"),
        F.coalesce("guests", F.lit(0)).cast("decimal(24,4)").alias("peak_guests"))
