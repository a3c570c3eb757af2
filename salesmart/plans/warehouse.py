"""The whole warehouse build, from raw sales and plan rows to the mart.

Order: staging is written first and read back, so every strict cast has run
and later tables read stored, column-pruned staging instead of recomputing it;
then dimensions, facts, plan, quality tables and check results; then keys and
references are validated; the mart is written last and the run committed.
A failed validation or an invalid value stops the build before anything
further is written, and the previously committed run stays current.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators import blocking, marts, plan, quality, staging, star
from salesmart.plans.sizing import measured
from salesmart.plans.store import TableStore
from salesmart.plans.validation import ValidationError, require_empty, require_unique
from salesmart.schemas import QUARANTINE
from salesmart.sources.loads import latest_rows

MONTHLY = {"dwh.fact_receipt_line", "dwh.fact_receipt", "dwh.fact_daily_plan_channel",
           "mart.daily_plan_fact"}


def daily_mart(raw_sales: DataFrame, raw_plan: DataFrame) -> DataFrame:
    """The daily plan-versus-actual mart of raw inputs, computed without
    writing anything (the current sales load is selected first)."""
    fact_line = star.fact_receipt_line(staging.stg_sales_lines(latest_rows(raw_sales), cells=()))
    plan_fact = plan.fact_daily_plan_channel(plan.typed_plan_days(raw_plan))
    return marts.daily_plan_fact(plan.daily_plan_totals(plan_fact), marts.daily_actuals(fact_line))


def build_warehouse(raw_sales: DataFrame, raw_plan: DataFrame, specs: DataFrame,
                    store: TableStore, checked_at: dt.datetime,
                    current_only: bool = True, inputs: str | None = None,
                    loaded: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Builds and writes every warehouse table of one run; returns the stored
    tables by qualified name. ``raw_sales`` holds accumulated loads (the
    current one is selected) unless ``current_only`` is off, in which case all
    of its rows form one load. ``inputs`` is the state of the input, where it is known.
    ``loaded`` names raw tables that this run wrote; they are committed with the others."""
    current = latest_rows(raw_sales) if current_only else raw_sales
    out: dict[str, DataFrame] = {}

    def write(table: str, df: DataFrame) -> DataFrame:
        out[table] = store.write(df, table, by_month=table in MONTHLY)
        return out[table]

    stg = write("stg.sales_lines", staging.stg_sales_lines(current))
    require_unique(stg, ["receipt_line_id"], "stg.sales_lines")
    # Staging carries the current load's provenance one to one, and a current
    # row's loaded_at matched its sheet's latest load, so the raw sales check
    # reads stored staging instead of recomputing the current load.
    kept = star.fact_receipt_line(stg, strict=False)
    frames = {"sales_lines_raw": stg, "daily_plan_raw": raw_plan, "stg_sales_lines": stg,
              "fact_receipt_line": kept}
    required = {k: quality.REQUIRED_COLUMNS[k] for k in frames}
    required["sales_lines_raw"] = tuple(c for c in required["sales_lines_raw"] if c != "loaded_at")
    require_empty(quality.null_violations(frames, required), "required column NULL", "null_rows")

    dims = {
        "dim_order_type": write("dwh.dim_order_type", star.dim_order_type(stg)),
        "dim_category": write("dwh.dim_category", star.dim_category(stg)),
        "dim_dish": write("dwh.dim_dish", star.dim_dish(stg)),
        "dim_modifier": write("dwh.dim_modifier", star.dim_modifier(stg)),
    }
    fact_line = write("dwh.fact_receipt_line", star.gather_fact(star.fact_receipt_line(stg), stored=True))
    require_unique(fact_line, ["receipt_line_id", "accounting_date"], "dwh.fact_receipt_line")
    fact_receipt = write("dwh.fact_receipt", star.gather_fact(star.fact_receipt(fact_line)))
    plan_fact = write("dwh.fact_daily_plan_channel",
                      plan.fact_daily_plan_channel(plan.typed_plan_days(raw_plan)))
    write("dq.receipt_multi_accounting_date", quality.receipt_multi_accounting_date(stg))
    write("dq.modifier_dish_lines", quality.modifier_dish_lines(stg))
    write("dq.check_results", quality.check_results(stg, specs, checked_at))

    built = {**dims, "stg_sales_lines": stg, "fact_receipt_line": fact_line,
             "fact_receipt": fact_receipt, "fact_daily_plan_channel": plan_fact}
    # The keys of the stored staging lines and of the line fact have been tested above.
    keys = {k: v for k, v in quality.UNIQUE_KEYS.items()
            if k in built and k not in ("stg_sales_lines", "fact_receipt_line")}
    require_empty(quality.duplicate_keys(built, keys), "duplicate key")
    require_empty(quality.orphan_keys(built, quality.REFERENCES), "orphan key", "orphan_rows")

    mart = marts.daily_plan_fact(plan.daily_plan_totals(plan_fact), marts.daily_actuals(fact_line))
    mart = write("mart.daily_plan_fact", mart)
    if mart.where(mart["accounting_date"].isNull()).limit(1).count():
        raise ValidationError("mart.daily_plan_fact: accounting_date is NULL")
    store.commit(sorted([*out, *loaded]), inputs=inputs)
    return out


def build_with_quarantine(current: DataFrame, raw_plan: DataFrame, specs: DataFrame, store: TableStore,
                          checked_at: dt.datetime) -> dict[str, DataFrame]:
    """``build_warehouse`` over the rows of a current sales load and plan that can be used, and the
    quarantine table with all others. The tables are committed together. The load may hold copies
    of a row: staging drops them, and the quarantine has each row once.

    Rows get a number, stored with them, so that those to leave out are found by one narrow join.
    The others are stored before they are typed: Spark would move that step before the join."""
    numbered = [measured(rows.withColumn("_row", F.monotonically_increasing_id())) for rows in (current, raw_plan)]
    blocked = [measured(find(rows)) for find, rows in zip((blocking.blocked_sales, blocking.blocked_plan), numbered)]
    quarantine = store.write(blocking.set_aside(blocked[0].drop("_row").distinct(), blocked[1].drop("_row")),
                             QUARANTINE.qualified)
    sales, plan_days = (measured(rows.join(out.select("_row"), "_row", "left_anti").drop("_row"))
                        for rows, out in zip(numbered, blocked))
    return build_warehouse(sales, plan_days, specs, store, checked_at, current_only=False,
                           loaded=(QUARANTINE.qualified,)) | {QUARANTINE.qualified: quarantine}
