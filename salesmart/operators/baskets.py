"""Dishes that guests order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.quality import normal_name
from salesmart.plans.sizing import measured

#: Dishes of one receipt that a task pairs with all its others.
DISHES_AT_ONCE = 200


def dishes_in_receipts(stg: DataFrame) -> DataFrame:
    """Each dish once for every receipt it was sold in. Names that differ by case or white space
    are one dish; lines without receipt number and opening time belong to no single order."""
    dish = normal_name(F.col("dish_name"))
    return (stg.where(~F.col("exclude_from_marts") & (F.col("line_item_type") == "dish") & (dish != "")
                      & (F.col("receipt_number").isNotNull() | F.col("opened_at").isNotNull()))
            .select("receipt_nk", dish.alias("dish")).distinct())


def sold_together(dishes: DataFrame, at_once: int = DISHES_AT_ONCE) -> DataFrame:
    """For every two dishes that share a receipt: the shared receipts, those of each dish, and
    ``lift``, by how much the shared ones exceed what chance would give.

    ``dishes`` has each (``receipt_nk``, ``dish``) once. A receipt of many dishes is cut: each share
    of its dishes meets all of them in a group of its own, so no task has to form all its pairs."""
    dishes = measured(dishes)
    sizes = measured(dishes.groupBy("receipt_nk").agg(F.ceil(F.count(F.lit(1)) / at_once).alias("shares"),
                                                      F.count(F.lit(1)).alias("n")))
    shared = dishes.join(sizes.where("n > 1"), "receipt_nk")
    first = shared.select("receipt_nk", F.pmod(F.xxhash64("dish"), "shares").alias("share"),
                          F.col("dish").alias("dish_a"))
    second = shared.select("receipt_nk", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1))
                           .alias("share"), F.col("dish").alias("dish_b"))
    pairs = (first.join(second, ["receipt_nk", "share"]).where("dish_a < dish_b")
             .groupBy("dish_a", "dish_b").agg(F.count(F.lit(1)).alias("receipts")))
    single = measured(dishes.groupBy("dish").agg(F.count(F.lit(1)).alias("receipts")))
    for side in ("a", "b"):
        pairs = pairs.join(single.toDF(f"dish_{side}", f"receipts_{side}"), f"dish_{side}")
    chance = F.col("receipts_a").cast("double") * F.col("receipts_b")
    return pairs.select("dish_a", "dish_b", "receipts", "receipts_a", "receipts_b",
                        (F.col("receipts").cast("double") * sizes.count() / chance).alias("lift"))
