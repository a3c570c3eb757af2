"""Small invented inputs for the tests. None of it is real sales data."""

from __future__ import annotations

import csv
import datetime as dt
import io

from pyspark.sql import DataFrame, SparkSession

from salesmart.schemas import RAW_PLAN, RAW_SALES

LOADED_AT = dt.datetime(2026, 3, 1, 6, 0, tzinfo=dt.timezone.utc)

# Made-up receipt lines covering every rule: trimming, decimal comma, modifiers
# by dash and by lower-case category, a zero version with guests, two live
# dates, a staff modifier, blanks, a negative amount, a receipt zero on every
# date, and a sale with its reversal on a later date.
GOLDEN_SALES = """source_sheet,source_year,source_row_number,accounting_date,receipt_number,opened_at,opened_hour,closed_at,closed_hour,dish_name,category_name,order_type_name,dish_qty,guest_qty,net_amount
s26,2026,2,2026-02-01,101,2026-02-01 12:00:00,12,2026-02-01 13:10:00,13," Pizza ",Main,Hall,2,2,"1200,50"
s26,2026,3,2026-02-01,101,2026-02-01 12:00:00,12,2026-02-01 13:10:00,13,- warm,Main,Hall,1,2,0
s26,2026,4,2026-02-01,101,2026-02-01 12:00:00,12,2026-02-01 13:10:00,13,Cheese,допы,Hall,1,2,90
s26,2026,5,2026-02-02,101,2026-02-01 12:00:00,12,2026-02-01 13:10:00,13,Salad,Main,Hall,0,2,0
s26,2026,6,2026-02-01,102,2026-02-01 23:30:00,23,2026-02-02 00:20:00,0,Soup,,Delivery,1,1,300
s26,2026,7,2026-02-02,102,2026-02-01 23:30:00,23,2026-02-02 00:20:00,0,Fee,НАДБАВКА ЗА ОБСЛУЖИВАНИЕ,Hall,1,3,30
s26,2026,8,2026-02-02,103,2026-02-02 15:00:00,14,2026-02-02 14:00:00,15,- sauce,СТАФФ,,1,,
s26,2026,9,2026-02-02,104,2026-02-02 16:00:00,16,,16,Gift,АКЦИИ/ПОДАРКИ,Hall,1,1,-0.5
s26,2026,10,2026-02-02,105,2026-02-02 17:00:00,17,2026-02-02 17:05:00,17,Flyer,МАРКЕТИНГ,Hall,0,0,0
s26,2026,11,2026-02-03,105,2026-02-02 17:00:00,17,2026-02-02 17:05:00,17,Flyer,МАРКЕТИНГ,Hall,0,0,0
s26,2026,12,2026-02-01,106,2026-02-01 18:00:00,18,2026-02-01 19:00:00,19,Pizza,Kids,Hall,1,1,500
s26,2026,13,2026-02-02,106,2026-02-01 18:00:00,18,2026-02-01 19:00:00,19,Pizza,Kids,Hall,1,1,500
s26,2026,14,2026-02-02,106,2026-02-01 18:00:00,18,2026-02-01 19:00:00,19,Pizza,Kids,Hall,-1,1,-500
s25,2025,2,2025-03-01,101,2025-03-01 12:00:00,12,2025-03-01 12:40:00,12,Pizza,Main,Hall,1,1,400
"""

# Made-up plan rows: a normal day, a zero day with a blank channel, a day with
# only one channel and more than four decimals, and the month footer.
GOLDEN_PLAN = """source_row_number,accounting_date,planned_total_amount,restaurant,banquet_own,banquet_cb,aggregator,pickup,delivery
3,2026-02-01 00:00:00,2000,1000,200,100,300,150,250
4,2026-02-02 00:00:00,0,0,0,0,0,0,
5,2026-02-04 00:00:00,"1000,00005",1000,,,,,
6,Итого,3000,2000,200,100,300,150,250
"""

SPECS_SCHEMA = ("sheet_name string, sheet_kind string, source_year int, source_month int, "
                "header_row int, landing_file string")


def _rows(text: str) -> list[dict]:
    return [{k: (v if v != "" else None) for k, v in r.items()}
            for r in csv.DictReader(io.StringIO(text))]


def raw_sales(spark: SparkSession, text: str = GOLDEN_SALES,
              loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    rows = []
    for r in _rows(text):
        r["source_year"] = int(r["source_year"])
        r["source_row_number"] = int(r["source_row_number"])
        r["loaded_at"] = loaded_at
        rows.append(tuple(r.get(f.name) for f in RAW_SALES.fields))
    return spark.createDataFrame(rows, RAW_SALES)


def raw_plan(spark: SparkSession, text: str = GOLDEN_PLAN,
             loaded_at: dt.datetime = LOADED_AT) -> DataFrame:
    rows = []
    for r in _rows(text):
        r["source_row_number"] = int(r["source_row_number"])
        r["loaded_at"] = loaded_at
        rows.append(tuple(r.get(f.name) for f in RAW_PLAN.fields))
    return spark.createDataFrame(rows, RAW_PLAN)


def specs(spark: SparkSession, rows=None) -> DataFrame:
    rows = rows or [("s26", "sales", 2026, 2, 1, "s26.csv"), ("s25", "sales", 2025, 2, 1, "s25.csv")]
    return spark.createDataFrame(rows, SPECS_SCHEMA)
