"""The streamed current load and its derived tables end equal to the batch
jobs, whatever the arrival order and batching, and across a restart."""

import datetime as dt
import shutil

import pytest
from pyspark.sql import functions as F
from salesmart.sources.loads import current_sales_load
from salesmart.sources.tables import read_table
from salesmart.streaming import current_load
from salesmart.streaming.results import BatchResults


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.fixture(scope="module")
def arrivals(spark, small_tables, tmp_path_factory):
    """The table split into three files, newest loads first, so older loads
    arrive after newer ones and sheets span batches."""
    raw = read_table(spark, small_tables, "receipt_lines")
    folder = tmp_path_factory.mktemp("arrivals")
    loads = [r["loaded_at"] for r in raw.select("loaded_at").distinct()
             .orderBy(F.desc("loaded_at")).collect()]
    groups = [loads[0::3], loads[1::3], loads[2::3]]
    for i, group in enumerate(groups):
        (raw.where(F.col("loaded_at").isin(*group)).coalesce(1).write
         .parquet(str(folder / f"part{i}")))
    return raw, folder


def _land(src, inbox, name):
    """Drops the parquet file of part folder ``src`` into the watched folder."""
    inbox.mkdir(exist_ok=True)
    for f in sorted(src.glob("*.parquet")):
        shutil.copy(f, inbox / f"{name}-{f.name}")


def _stream(spark, folder, results, checkpoint, summaries, specs=None):
    stream = current_load.read_receipt_lines_stream(spark, str(folder), files_per_batch=1)
    q = current_load.maintain_current_load(stream, results, checkpoint, summaries, specs)
    q.awaitTermination()


def test_replayed_batch_changes_nothing(spark, arrivals, tmp_path):
    raw, parts = arrivals
    results = BatchResults(spark, str(tmp_path / "results"))
    merge = current_load.merge_into_current(results, {})
    batch = spark.read.parquet(str(parts / "part0"))
    merge(batch, 0)
    first = results.latest(current_load.CURRENT)
    merge(batch, 0)
    assert results.latest(current_load.CURRENT) == first
    merge(spark.read.parquet(str(parts / "part1")), 1)
    merge(spark.read.parquet(str(parts / "part0")), 2)
    both = raw.join(batch.select("loaded_at").distinct().unionByName(
        spark.read.parquet(str(parts / "part1")).select("loaded_at").distinct()), "loaded_at",
        "left_semi").select(*raw.columns)
    assert _same(results.read(current_load.CURRENT, raw.schema), current_sales_load(both))


# Made-up loads. The second sheet gives receipt 7 a sale on another date, which turns its
# zero line of the first sheet into a copy to set aside. The third load moves the only
# March receipt of the first sheet to April.
FIRST = """source_sheet,source_year,source_row_number,accounting_date,receipt_number,opened_at,dish_name,category_name,dish_qty,guest_qty,net_amount
a,2026,2,2026-02-01,7,2026-02-01 12:00:00,Soup,Main,0,2,0
a,2026,3,2026-02-01,8,2026-02-01 13:00:00,Soup,Main,1,4,-5
a,2026,4,2026-03-01,9,2026-03-01 12:00:00,Soup,Main,1,1,30
a,2026,5,2026-02-01,,,Tea,Main,1,1,3
"""
SECOND = """source_sheet,source_year,source_row_number,accounting_date,receipt_number,opened_at,dish_name,category_name,dish_qty,guest_qty,net_amount
b,2026,2,2026-02-02,7,2026-02-01 12:00:00,Soup,Main,1,2,40
"""
THIRD = FIRST.replace("2026-03-01", "2026-04-01")
