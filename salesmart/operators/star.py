"""Star schema: four dimensions, the line fact and the receipt fact.

Dimension ids are MD5 hashes of the member's name (and category id), so the line
fact derives each id from its own columns instead of joining the dimensions:
a dimension holds every non-empty name in staging, which makes the derived id
equal to the looked-up one, and the fact needs no shuffle or broadcast at all.
``orphan_keys`` verifies that every derived id has its dimension row.
``lookup_dimension`` remains for reports that need a member's name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import hash_key, receipt_id
from salesmart.operators.staging import kept_with_date
from salesmart.plans.sizing import coded
from salesmart.plans.store import gather_months
from salesmart.schemas import MONTH

#: The hashed ids of both facts, each with the prefix before its 16 hex digits.
ID_PREFIXES = {"receipt_line_id": "rl_", "receipt_id": "receipt_", "dish_id": "dish_", "modifier_id": "mod_",
               "category_id": "cat_", "order_type_id": "ot_"}
#: What the line fact tells of the item sold. Few combinations of these recur on all lines.
OF_ITEM = ("dish_id", "modifier_id", "category_id", "line_item_type", "is_modifier")
OF_LINE = ("receipt_line_id", "dish_id", "modifier_id", "category_id", "dish_qty", "net_amount", "source_row_number")


def _category_id(name: str = "category_name"):
    return F.when(F.col(name) != "", hash_key("cat_", name))


def _order_type_id(name: str = "order_type_name"):
    return F.when(F.col(name) != "", hash_key("ot_", name))


def dim_order_type(stg: DataFrame) -> DataFrame:
    """Distinct non-empty order type names with ``ot_`` ids; case-sensitive."""
    names = stg.where(F.col("order_type_name") != "").select("order_type_name").distinct()
    return names.select(hash_key("ot_", "order_type_name").alias("order_type_id"),
                        "order_type_name")


def dim_category(stg: DataFrame) -> DataFrame:
    """Distinct non-empty category names of any line type, with ``cat_`` ids."""
    names = stg.where(F.col("category_name") != "").select("category_name").distinct()
    return names.select(hash_key("cat_", "category_name").alias("category_id"), "category_name")


def _items(stg: DataFrame, line_type: str, prefix: str, id_col: str, name_col: str) -> DataFrame:
    pairs = (stg.where((F.col("line_item_type") == line_type) & (F.col("dish_name") != ""))
             .select("dish_name", "category_name").distinct())
    with_category = pairs.withColumn("category_id", _category_id())
    return with_category.select(hash_key(prefix, "dish_name", "category_id").alias(id_col),
                                F.col("dish_name").alias(name_col), "category_id")


def dim_dish(stg: DataFrame) -> DataFrame:
    """Distinct (dish, category) of ``dish`` lines; the category id may be NULL."""
    return _items(stg, "dish", "dish_", "dish_id", "dish_name")


def dim_modifier(stg: DataFrame) -> DataFrame:
    """Distinct (name, category) of ``modifier`` lines. Staff lines flagged as
    modifiers are not modifiers here."""
    return _items(stg, "modifier", "mod_", "modifier_id", "modifier_name")


def lookup_dimension(df: DataFrame, dim: DataFrame, on: str | list[str],
                     how: str = "left") -> DataFrame:
    """Left lookup of dimension columns by exact key. Spark broadcasts the
    dimension only when its measured size is under the broadcast threshold."""
    return df.join(dim, on, how)


def lookup_item(lines: DataFrame, dim: DataFrame, item_type: str, id_col: str,
                name_col: str) -> DataFrame:
    """Left lookup of a dish or modifier id by name and category id (NULL
    matching NULL), only for lines of ``item_type``; other lines keep a NULL
    id. ``lines`` needs ``dish_name``, ``category_id`` and ``line_item_type``.
    The fact derives the same ids from their hashes; this join form serves
    checks and ad hoc lookups."""
    d = dim.select(F.col(id_col), F.col(name_col).alias("_name"),
                   F.col("category_id").alias("_category"))
    cond = ((F.col("line_item_type") == item_type) & (F.col("dish_name") == F.col("_name"))
            & F.col("category_id").eqNullSafe(F.col("_category")))
    return lines.join(d, cond, "left").drop("_name", "_category")


def analytic_lines(stg: DataFrame) -> DataFrame:
    """Kept lines only, with zero and negative amount flags (both kept)."""
    return (stg.where(~F.col("exclude_from_marts"))
            .withColumns({"is_zero_amount": F.col("net_amount") == 0,
                          "is_negative_amount": F.col("net_amount") < 0}))


def fact_receipt_line(stg: DataFrame, strict: bool = True) -> DataFrame:
    """The line fact: kept staging lines with receipt id, four dimension ids,
    measures, flags and provenance. Fails on a kept line without a date unless
    ``strict`` is off (as when counting violations)."""
    # A filter rather than a projection, so no query over the fact can
    # prune the check away with the date column.
    lines = analytic_lines(stg.where(kept_with_date()) if strict else stg)
    date = F.col("accounting_date")
    category_id = _category_id()
    is_dish = (F.col("line_item_type") == "dish") & (F.col("dish_name") != "")
    is_mod = (F.col("line_item_type") == "modifier") & (F.col("dish_name") != "")
    return lines.select(
        "receipt_line_id",
        receipt_id().alias("receipt_id"),
        date.alias("accounting_date"),
        "opened_at", "closed_at",
        F.when(is_dish, hash_key("dish_", "dish_name", category_id)).alias("dish_id"),
        F.when(is_mod, hash_key("mod_", "dish_name", category_id)).alias("modifier_id"),
        category_id.alias("category_id"),
        _order_type_id().alias("order_type_id"),
        "dish_qty", "guest_qty", "net_amount", "line_item_type", "is_modifier",
        "is_zero_amount", "is_negative_amount", "source_sheet", "source_row_number",
    )


def fact_receipt(fact_line: DataFrame) -> DataFrame:
    """One row per receipt from kept lines. A receipt on two live dates belongs
    to the later one; its order type is the smallest id. Every aggregate is
    map-side combined, so a giant receipt costs one partial row per task."""
    return (fact_line.groupBy("receipt_id")
            .agg(F.max("accounting_date").alias("accounting_date"),
                 F.min("opened_at").alias("opened_at"),
                 F.max("closed_at").alias("closed_at"),
                 F.min("order_type_id").alias("order_type_id"),
                 F.max("guest_qty").alias("guest_qty"),
                 F.sum("dish_qty").alias("total_dish_qty"),
                 F.sum("net_amount").alias("total_net_amount"),
                 F.count(F.lit(1)).cast("int").alias("line_count")))


def gather_fact(fact: DataFrame, stored: bool = False) -> DataFrame:
    """A fact's rows gathered by accounting month, which is added, ready to be stored.

    On the way an id is the 8 bytes of its digits: its text is over twice as long and hardly
    compresses, so ids would be most of what is moved. A line fact made from ``stored`` lines, which
    are cheap to read twice, moves a short number in place of all that it tells of the item."""
    item = [c for c in OF_ITEM if stored and c in fact.columns]
    lines, items = fact, None
    if item:
        lines, items = coded(fact, item, "_item")
    ids = {c: p for c, p in ID_PREFIXES.items() if c in lines.columns}
    packed = lines.withColumns({c: F.unhex(F.right(c, F.lit(16))) for c in ids})
    # What the lines of a receipt share stands together, which compresses better.
    of_line = [c for c in lines.columns if c in (*OF_LINE, "_item")]
    gathered = gather_months(packed.select(*[c for c in lines.columns if c not in of_line], *of_line))
    if items is not None:
        gathered = gathered.join(items, "_item", "left")
    return gathered.select(*fact.columns, MONTH).withColumns(
        {c: F.concat(F.lit(p), F.lower(F.hex(c))) for c, p in ids.items()})
