"""Table schemas of the warehouse: columns, types, required columns, keys.

Five layers (raw, stg, dwh, dq, mart) plus the serving copy of the mart.
Money and quantities are ``decimal(14,4)``; wall-clock receipt times are
``timestamp_ntz``; load and check times are ``timestamp`` (an instant).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MEASURE = T.DecimalType(14, 4)
EXACT = T.DecimalType(38, 18)
NTZ = T.TimestampNTZType()

S, I, L, B, D, TS = (T.StringType(), T.IntegerType(), T.LongType(),
                     T.BooleanType(), T.DateType(), T.TimestampType())


def _schema(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SALES_TEXT_COLUMNS = (
    "accounting_date", "receipt_number", "opened_at", "opened_hour", "closed_at",
    "closed_hour", "dish_name", "category_name", "order_type_name", "dish_qty",
    "guest_qty", "net_amount",
)

RAW_SALES = _schema(
    ("source_sheet", S), ("source_year", I), ("source_row_number", I),
    *[(c, S) for c in SALES_TEXT_COLUMNS],
    ("loaded_at", TS),
)

PLAN_CHANNELS = ("restaurant", "banquet_own", "banquet_cb", "aggregator", "pickup", "delivery")
PLAN_AVERAGES = ("avg_check_restaurant", "avg_check_delivery", "avg_guest_restaurant",
                 "avg_guest_delivery", "avg_guest_banquet")

RAW_PLAN = _schema(
    ("source_row_number", I), ("accounting_date", S), ("planned_total_amount", S),
    *[(c, S) for c in PLAN_CHANNELS], *[(c, S) for c in PLAN_AVERAGES],
    ("loaded_at", TS),
)

STG_SALES = _schema(
    ("receipt_line_id", S), ("receipt_nk", S), ("source_sheet", S), ("source_year", I),
    ("source_row_number", I), ("accounting_date", D), ("receipt_number", L),
    ("opened_at", NTZ), ("opened_hour", I), ("closed_at", NTZ), ("closed_hour", I),
    ("dish_name", S), ("category_name", S), ("order_type_name", S),
    ("dish_qty", MEASURE), ("guest_qty", MEASURE), ("net_amount", MEASURE),
    ("line_item_type", S), ("is_modifier", B), ("accounting_dates_count", I),
    ("exclude_from_marts", B), ("dq_issue", S),
)

DIM_ORDER_TYPE = _schema(("order_type_id", S), ("order_type_name", S))
DIM_CATEGORY = _schema(("category_id", S), ("category_name", S))
DIM_DISH = _schema(("dish_id", S), ("dish_name", S), ("category_id", S))
DIM_MODIFIER = _schema(("modifier_id", S), ("modifier_name", S), ("category_id", S))

FACT_RECEIPT_LINE = _schema(
    ("receipt_line_id", S), ("receipt_id", S), ("accounting_date", D), ("opened_at", NTZ),
    ("closed_at", NTZ), ("dish_id", S), ("modifier_id", S), ("category_id", S),
    ("order_type_id", S), ("dish_qty", MEASURE), ("guest_qty", MEASURE),
    ("net_amount", MEASURE), ("line_item_type", S), ("is_modifier", B),
    ("is_zero_amount", B), ("is_negative_amount", B), ("source_sheet", S),
    ("source_row_number", I),
)

FACT_RECEIPT = _schema(
    ("receipt_id", S), ("accounting_date", D), ("opened_at", NTZ), ("closed_at", NTZ),
    ("order_type_id", S), ("guest_qty", MEASURE), ("total_dish_qty", T.DecimalType(24, 4)),
    ("total_net_amount", T.DecimalType(24, 4)), ("line_count", I),
)

FACT_DAILY_PLAN_CHANNEL = _schema(
    ("plan_id", S), ("accounting_date", D), ("plan_channel", S),
    ("planned_amount", MEASURE), ("planned_total_amount", MEASURE),
)

RECEIPT_MULTI_ACCOUNTING_DATE = _schema(
    ("receipt_id", S), ("receipt_number", L), ("accounting_date", D), ("opened_at", NTZ),
    ("closed_at", NTZ), ("dish_name", S), ("dish_qty", MEASURE), ("guest_qty", MEASURE),
    ("net_amount", MEASURE), ("exclude_from_marts", B), ("dq_issue", S),
    ("source_sheet", S), ("source_row_number", I),
)

MODIFIER_DISH_LINES = _schema(
    ("receipt_id", S), ("receipt_number", L), ("accounting_date", D), ("opened_at", NTZ),
    ("dish_name", S), ("category_name", S), ("dish_qty", MEASURE), ("net_amount", MEASURE),
    ("source_sheet", S), ("source_row_number", I),
)

CHECK_RESULTS = _schema(
    ("check_name", S), ("severity", S), ("failed_rows", I), ("comment", S), ("checked_at", TS),
)

DAILY_PLAN_FACT = _schema(
    ("accounting_date", D), ("planned_total_amount", MEASURE),
    ("fact_amount", T.DecimalType(24, 4)), ("plan_fact_delta", T.DecimalType(25, 4)),
    ("plan_completion_rate", T.DecimalType(38, 14)), ("receipt_count", L),
)

SERVING_DAILY_PLAN_FACT = _schema(
    ("accounting_date", D), ("planned_total_amount", T.DoubleType()),
    ("fact_amount", T.DoubleType()), ("plan_fact_delta", T.DoubleType()),
    ("plan_completion_rate", T.DoubleType()), ("receipt_count", L), ("loaded_at", TS),
)


QUARANTINED_ROWS = _schema(
    ("source_table", S), ("source_sheet", S), ("source_year", I), ("source_row_number", I),
    ("loaded_at", TS), ("accounting_date", D), ("reason", S), ("columns_to_mend", T.ArrayType(S)),
    ("cells", T.MapType(S, S)),
)


@dataclass(frozen=True)
class TableSpec:
    """One warehouse table: where it lives, its columns and its constraints."""

    layer: str
    name: str
    schema: T.StructType
    description: str
    required: tuple[str, ...] = ()
    keys: tuple[tuple[str, ...], ...] = ()
    month_partitioned: bool = False
    references: tuple[tuple[str, str, str], ...] = field(default=())

    @property
    def qualified(self) -> str:
        return f"{self.layer}.{self.name}"


TABLES: dict[str, TableSpec] = {t.qualified: t for t in (
    TableSpec("raw", "sales_lines", RAW_SALES,
              "Receipt lines as loaded from the sales sheets; every value is the sheet's text.",
              required=("source_sheet", "source_year", "source_row_number", "loaded_at")),
    TableSpec("raw", "daily_plan", RAW_PLAN,
              "Daily sales plan rows as loaded from the plan sheets, footer rows included.",
              required=("source_row_number", "loaded_at")),
    TableSpec("stg", "sales_lines", STG_SALES,
              "Typed, classified and keyed sales lines with zero-version flags; nothing dropped.",
              required=("receipt_line_id", "receipt_nk", "source_sheet", "source_year",
                        "source_row_number", "line_item_type", "is_modifier",
                        "exclude_from_marts"),
              keys=(("receipt_line_id",),)),
    TableSpec("dwh", "dim_order_type", DIM_ORDER_TYPE, "Order types seen in staging.",
              required=("order_type_id", "order_type_name"),
              keys=(("order_type_id",), ("order_type_name",))),
    TableSpec("dwh", "dim_category", DIM_CATEGORY, "Menu and operational categories.",
              required=("category_id", "category_name"),
              keys=(("category_id",), ("category_name",))),
    TableSpec("dwh", "dim_dish", DIM_DISH, "Dishes by name and category; no price by design.",
              required=("dish_id", "dish_name"),
              keys=(("dish_id",), ("dish_name", "category_id")),
              references=(("category_id", "dwh.dim_category", "category_id"),)),
    TableSpec("dwh", "dim_modifier", DIM_MODIFIER, "Modifiers by name and category.",
              required=("modifier_id", "modifier_name"),
              keys=(("modifier_id",), ("modifier_name", "category_id")),
              references=(("category_id", "dwh.dim_category", "category_id"),)),
    TableSpec("dwh", "fact_receipt_line", FACT_RECEIPT_LINE,
              "Kept receipt lines with dimension ids, measures and flags.",
              required=("receipt_line_id", "receipt_id", "accounting_date", "line_item_type",
                        "is_modifier", "is_zero_amount", "is_negative_amount",
                        "source_sheet", "source_row_number"),
              keys=(("receipt_line_id", "accounting_date"),), month_partitioned=True,
              references=(("dish_id", "dwh.dim_dish", "dish_id"),
                          ("modifier_id", "dwh.dim_modifier", "modifier_id"),
                          ("category_id", "dwh.dim_category", "category_id"),
                          ("order_type_id", "dwh.dim_order_type", "order_type_id"))),
    TableSpec("dwh", "fact_receipt", FACT_RECEIPT,
              "Receipts rolled up from kept lines; a receipt belongs to its latest date.",
              required=("receipt_id", "accounting_date"),
              keys=(("receipt_id", "accounting_date"),), month_partitioned=True,
              references=(("order_type_id", "dwh.dim_order_type", "order_type_id"),)),
    TableSpec("dwh", "fact_daily_plan_channel", FACT_DAILY_PLAN_CHANNEL,
              "Planned sales per day and channel; the daily total repeats on every channel.",
              required=("plan_id", "accounting_date", "plan_channel"),
              keys=(("plan_id", "accounting_date"), ("accounting_date", "plan_channel")),
              month_partitioned=True),
    TableSpec("dq", "receipt_multi_accounting_date", RECEIPT_MULTI_ACCOUNTING_DATE,
              "Every line of a receipt that spans more than one accounting date."),
    TableSpec("dq", "modifier_dish_lines", MODIFIER_DISH_LINES,
              "Every line whose dish field holds a modifier."),
    TableSpec("dq", "check_results", CHECK_RESULTS, "Data-quality check counts of one run.",
              required=("check_name", "severity", "failed_rows", "checked_at"),
              keys=(("check_name",),)),
    TableSpec("mart", "daily_plan_fact", DAILY_PLAN_FACT,
              "Daily plan versus actual sales; a missing plan or missing sales stays NULL.",
              required=("accounting_date",), keys=(("accounting_date",),),
              month_partitioned=True),
    TableSpec("serving", "daily_plan_fact", SERVING_DAILY_PLAN_FACT,
              "Serving copy of the daily mart with measures as doubles.",
              required=("accounting_date", "loaded_at"), keys=(("accounting_date",),)),
)}

QUARANTINE = TableSpec("dq", "quarantined_rows", QUARANTINED_ROWS,
                       "Raw rows that the build left out, with the columns to mend.",
                       required=("source_table", "reason"))

#: All tables that can be read by name. Only builds that set rows aside have the quarantine.
NAMED_TABLES = TABLES | {QUARANTINE.qualified: QUARANTINE}

#: Month folders of tables laid out by month.
MONTH = "accounting_month"

LAYERS = ("raw", "stg", "dwh", "dq", "mart", "serving")
