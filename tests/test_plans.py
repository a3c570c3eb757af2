"""Physical plans: pruning, pushdown, partition filters, broadcasts and no
nested-loop joins."""

import datetime as dt

from salesmart.operators import comparisons
from salesmart.plans.sizing import coded
from salesmart.plans.warehouse import daily_mart
from salesmart.sources.loads import current_sales_load
from salesmart.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_current_load_is_one_join_and_one_shuffle(spark, small_tables):
    raw = read_table(spark, small_tables, "receipt_lines")
    plan = _plan(current_sales_load(raw))
    assert plan.count("LeftSemi") == 1 and "BroadcastHashJoin" in plan
    assert plan.count("Exchange hashpartitioning") == 1


def test_scan_is_pruned_to_needed_columns(spark, small_tables):
    df = read_table(spark, small_tables, "receipt_lines").select("source_sheet", "loaded_at")
    plan = _plan(df)
    assert "ReadSchema: struct<source_sheet:string,loaded_at:timestamp>" in plan


def test_only_few_combinations_of_values_become_numbers(spark):
    rows = spark.sql("SELECT id, IF(id % 3 = 0, NULL, CONCAT('dish ', id % 3)) AS name FROM range(30)")
    short, names = coded(rows, ["name"], "number", few=3)
    assert short.columns == ["id", "number"] and names.count() == 3
    back = short.join(names, "number", "left").select("id", "name")
    assert sorted(back.collect()) == sorted(rows.collect())
    assert coded(rows, ["name"], "number", few=2) == (rows, None)


def test_sums_by_date_do_not_move_names(spark, small_tables):
    """The mart and the effect of late lines need no names, so no aggregate or exchange has them."""
    raw, days = (read_table(spark, small_tables, name) for name in ("receipt_lines", "plan_days"))
    for result in (daily_mart(raw, days), comparisons.late_line_impact(raw)):
        dealt = [line for line in _plan(result).split("\n") if "Aggregate(keys=[receipt_nk" in line]
        assert dealt and not any("dish_name" in line or "opened_at" in line for line in dealt)
