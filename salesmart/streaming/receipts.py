"""Daily results from what each receipt contributes, kept up to date by batches.

A late line can change whether another version of its receipt counts, so results
can't simply add up lines. Instead, the sums of every (sheet, receipt, date) are
stored, in one part for each month in which receipts were opened. All lines of a
receipt share its opening time, so a receipt lies in one part only, also when its
lines come from several sheets.

A batch replaces the contributions of the sheets that it loads, judges the receipts
of the months concerned anew, and stores what each of these months adds to a result.
The result is the total over the stored months. So a batch costs about as much as the
months that it touches, however long the history is.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import require_value
from salesmart.operators import quality, staging
from salesmart.streaming.results import BatchResults

CONTRIBUTIONS = "receipt_contributions"
OPENED = "opened_month"

#: Checks that look at whole receipts, counted on receipt versions; the others look at lines.
RECEIPT_CHECKS: dict[str, Callable[[], Column]] = {
    "multi_accounting_date_receipts":
        quality.CHECKS_BY_NAME["multi_accounting_date_receipts"].count,
    "excluded_zero_versions":
        lambda: F.sum(F.when(F.col("exclude_from_marts"), F.col("line_count")).otherwise(0)),
}
LINE_CHECKS = tuple(c for c in quality.CHECKS if c.name not in RECEIPT_CHECKS)


@dataclass(frozen=True)
class ReceiptSummary:
    """A result that adds up over months: rows of each month from its judged receipt
    versions, and the result from the rows of all months."""

    by_month: Callable[[DataFrame], DataFrame]
    total: Callable[[DataFrame], DataFrame]


def opened_month() -> Column:
    """The part of a typed line's receipt: its source year and month of opening. Lines
    without an opening time share one part for each year."""
    return F.concat_ws(" ", "source_year", F.date_format("opened_at", "yyyy-MM"))


def months_of(raw: DataFrame) -> list[str]:
    """The parts that hold the receipts of raw lines: a few for each sheet."""
    rows = staging.type_sales(raw).select(opened_month().alias(OPENED)).distinct()
    return sorted(r[0] for r in rows.collect())


def contributions(current: DataFrame, specs: DataFrame | None = None) -> DataFrame:
    """Sums of every (sheet, receipt, date) of current sales lines. With the sheet
    configuration ``specs``, failed lines of each line check are counted too."""
    lines = staging.round_measures(staging.keyed_lines(current).withColumns({
        "exact_amount": F.col("net_amount"), "exact_qty": F.col("dish_qty"),
        OPENED: opened_month()}))
    checks = []
    if specs is not None:
        lines = quality.with_expected_month(lines, specs)
        checks = [c.count().alias(c.name) for c in LINE_CHECKS]
    return lines.groupBy(OPENED, "source_sheet", "receipt_nk", "accounting_date").agg(
        F.sum("exact_amount").alias("version_amount"), F.sum("exact_qty").alias("version_qty"),
        F.count(F.lit(1)).alias("line_count"), F.sum("net_amount").alias("amount"),
        F.max("guest_qty").alias("guests"), *checks)


def judged_versions(stored: DataFrame) -> DataFrame:
    """Receipt versions over all sheets, with their number of dates and whether each is
    set aside as a zero-value copy."""
    keys = [OPENED, "receipt_nk", "accounting_date"]
    sums = [c for c in stored.columns if c not in (*keys, "source_sheet", "guests")]
    versions = stored.groupBy(*keys).agg(
        *[F.sum(c).cast(stored.schema[c].dataType).alias(c) for c in sums],
        F.max("guests").alias("guests"))
    return staging.attach_version_flags(versions, staging.zero_version_flags(versions))


def _actuals_by_month(versions: DataFrame) -> DataFrame:
    kept = versions.where(~F.col("exclude_from_marts")).where(
        require_value("accounting_date", "a kept sales line has no accounting date").isNotNull())
    return kept.groupBy(OPENED, "accounting_date").agg(
        F.sum("amount").alias("fact_amount"), F.count(F.lit(1)).alias("receipt_count"),
        F.max("guests").alias("max_guest_qty"))


def _actuals(months: DataFrame) -> DataFrame:
    return months.groupBy("accounting_date").agg(
        F.sum("fact_amount").cast("decimal(24,4)").alias("fact_amount"),
        F.sum("receipt_count").alias("receipt_count"),
        F.max("max_guest_qty").alias("max_guest_qty"))


def _checks_by_month(versions: DataFrame) -> DataFrame:
    return versions.groupBy(OPENED).agg(
        *[F.sum(c.name).alias(c.name) for c in LINE_CHECKS],
        *[count().alias(name) for name, count in RECEIPT_CHECKS.items()])


def _checks(months: DataFrame) -> DataFrame:
    return quality.check_rows(months.agg(
        *[F.coalesce(F.sum(c.name), F.lit(0)).alias(c.name) for c in quality.CHECKS]))


#: Equals ``marts.daily_actuals`` of the line fact.
DAILY_ACTUALS = ReceiptSummary(_actuals_by_month, _actuals)
#: Equals ``quality.run_checks`` of staging. Needs contributions with check counts.
CHECK_COUNTS = ReceiptSummary(_checks_by_month, _checks)


def update(results: BatchResults, batch_id: int, current: DataFrame, sheets: list[str],
           months: list[str], summaries: dict[str, ReceiptSummary],
           specs: DataFrame | None = None) -> list[tuple[str, str | None, str | None]]:
    """Brings the summaries up to date after ``sheets`` were loaded and returns the
    entries to commit.

    ``current`` holds the current lines of these sheets, and ``months`` the parts of all
    receipts that the sheets have now or had before."""
    new = contributions(current, specs)
    before = results.read(CONTRIBUTIONS, new.schema, parts=months)
    if before is not None:
        new = before.where(~F.col("source_sheet").isin(*sheets)).unionByName(new)
    written = results.write_parts(CONTRIBUTIONS, new.hint("rebalance", OPENED), OPENED, months,
                                  batch_id)
    entries = [(CONTRIBUTIONS, month, path) for month, path in written.items()]
    versions = judged_versions(results.read_paths(new.schema, written.values()))
    for name, summary in summaries.items():
        part = summary.by_month(versions)
        own = results.write_parts(f"{name}_by_month", part, OPENED, months, batch_id)
        entries += [(f"{name}_by_month", month, path) for month, path in own.items()]
        everything = results.latest(f"{name}_by_month") | own
        total = summary.total(results.read_paths(part.schema, everything.values()))
        entries.append((name, None, results.write(name, total, batch_id)[0]))
    return entries
