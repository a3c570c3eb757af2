"""Reversals and hall peaks against plain Python over made-up rows."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal as D

from salesmart.operators import occupancy, reversals

LINE = ("receipt_line_id string, receipt_nk string, accounting_date date, dish_name string, "
        "line_item_type string, net_amount decimal(14,4), source_sheet string, source_row_number int, "
        "receipt_number long, opened_at timestamp_ntz")


def paired(lines):
    """Line ids of reversals and what they cancel, by the stated order."""
    groups, found = defaultdict(lambda: ([], [])), {r[0]: (None, None) for r in lines if r[5] < 0}
    for r in sorted(lines, key=lambda r: (r[2] is None, r[2] or dt.date.min, r[6], r[7])):
        if r[5] and (r[8] is not None or r[9] is not None):
            groups[r[1], " ".join(r[3].upper().split()), abs(r[5])][r[5] > 0].append(r)
    for negative, positive in groups.values():
        for same_day in (True, False):
            for line in list(negative):
                sale = next((s for s in positive if not same_day or s[2] == line[2]), None)
                if sale:
                    found[line[0]] = sale[0], sale[2]
                    negative.remove(line)
                    positive.remove(sale)
    return found


def test_reversals_equal_pairing_one_by_one(spark):
    rng, days = random.Random(5), [None, dt.date(2026, 2, 1), dt.date(2026, 2, 2), dt.date(2026, 2, 3)]
    lines = []
    for i in range(600):
        receipt = rng.randrange(12)
        lines.append((f"rl_{i}", f"r{receipt}", rng.choice(days), rng.choice(["Tea", " tEA ", "Soup", ""]), "dish",
                      D(rng.choice([-2, -1, 0, 1, 2])), rng.choice(["a", "B"]), i, receipt or None,
                      dt.datetime(2026, 2, 1) if receipt == 1 else None))
    found = reversals.match_reversals(spark.createDataFrame(lines, LINE)).collect()
    own = {r["receipt_line_id"]: (r["cancelled_line_id"], r["cancelled_date"]) for r in found}
    assert own == paired(lines) and len(found) == len(own)
    cancelled = [sale for sale, _ in own.values() if sale]
    assert len(cancelled) == len(set(cancelled)) > 50


def test_hall_peaks_equal_counting_at_each_opening(spark):
    rng, start = random.Random(8), dt.datetime(2026, 2, 1, 20)
    receipts = []
    for _ in range(120):
        opened = start + dt.timedelta(minutes=10 * rng.randrange(600))
        closed = rng.choice([None, opened, *[opened + dt.timedelta(minutes=10 * rng.randrange(-2, 300))] * 6])
        receipts.append((opened, closed, D(rng.randrange(5))))
    # A day on which no receipt can be placed.
    receipts.append((dt.datetime(2026, 3, 1, 12), None, D(3)))
    placed = [r for r in receipts if r[1] and r[1] > r[0]]
    expected = {}
    for day in {r[0].date() for r in receipts}:
        of_day = [r for r in receipts if r[0].date() == day]
        at = {t: [r for r in placed if r[0] <= t < r[1]] for t in {r[0] for r in placed if r[0].date() == day}}
        top = min(((-len(rows), t) for t, rows in at.items()), default=(0, None))
        expected[day] = (len(of_day), sum(r not in placed for r in of_day), -top[0], top[1],
                         max((sum(r[2] for r in rows) for rows in at.values()), default=0))
    table = spark.createDataFrame(receipts, "opened_at timestamp_ntz, closed_at timestamp_ntz, guest_qty decimal(14,4)")
    assert {r[0]: tuple(r)[1:] for r in occupancy.peak_by_day(table).collect()} == expected
