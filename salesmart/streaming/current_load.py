"""The current sales load, and tables derived from it, kept up to date from a
stream of receipt lines.

Each micro-batch is merged into the stored current load, sheet by sheet: for
every sheet the batch touches, the batch's rows are added to that sheet's
current rows and only the rows of its newest load are kept (identical rows
once), and only those sheets are rewritten. A later load of a sheet thus
replaces its earlier rows, and a load older than one already applied changes
nothing. Summaries such as the daily actuals follow from what each receipt
contributes (see ``receipts``); their final state equals the batch jobs on the
whole input.

Restarts: Spark's checkpoint in the shared checkpoint folder records which
batches ran; results are versioned by batch id (see ``results``), so a replay
is skipped and nothing is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from salesmart.schemas import RAW_SALES
from salesmart.sources.loads import current_sales_load
from salesmart.streaming import receipts
from salesmart.streaming.receipts import ReceiptSummary
from salesmart.streaming.results import BatchResults

CURRENT = "current_sales_load"


def read_receipt_lines_stream(spark: SparkSession, folder: str, pattern: str = "*.parquet",
                              files_per_batch: int | None = None) -> DataFrame:
    """Receipt-line files of ``folder`` matching ``pattern`` as a stream."""
    reader = spark.readStream.schema(RAW_SALES).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def merge_into_current(results: BatchResults, summaries: dict[str, ReceiptSummary],
                       specs: DataFrame | None = None):
    """The ``foreachBatch`` function: merges a batch into the current load, rewriting
    only the sheets the batch touches, then brings the summaries up to date for the
    months of these sheets' receipts."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        if results.committed(batch_id):
            return
        rows = batch.select(*RAW_SALES.fieldNames())
        touched = [r[0] for r in rows.select("source_sheet").distinct().collect()]
        if not touched:
            return
        previous = results.read(CURRENT, RAW_SALES, parts=touched)
        combined = rows if previous is None else previous.unionByName(rows)
        written = results.write_parts(CURRENT, current_sales_load(combined), "source_sheet",
                                      touched, batch_id)
        entries = [(CURRENT, sheet, path) for sheet, path in written.items()]
        if summaries:
            entries += receipts.update(
                results, batch_id, results.read_paths(RAW_SALES, written.values()), touched,
                receipts.months_of(combined), summaries, specs)
        results.commit(batch_id, entries)

    return merge


def commit_empty_load(results: BatchResults, summaries: dict[str, ReceiptSummary],
                      specs: DataFrame | None = None) -> None:
    """Results of a stream that has brought no rows yet. Any batch takes their place."""
    empty = results.spark.createDataFrame([], RAW_SALES)
    versions = receipts.judged_versions(receipts.contributions(empty, specs))
    tables = {CURRENT: empty} | {name: summary.total(summary.by_month(versions))
                                 for name, summary in summaries.items()}
    results.commit(-1, [(name, None, results.write(name, df, -1)[0]) for name, df in tables.items()])


def maintain_current_load(stream: DataFrame, results: BatchResults, checkpoint: str,
                          summaries: dict[str, ReceiptSummary] | None = None,
                          specs: DataFrame | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Starts the stream. With ``available_now`` it processes what has arrived and stops;
    otherwise it keeps running. Check counts need the sheet configuration ``specs``, which
    has to stay the same for as long as the results are kept."""
    writer = (stream.writeStream.foreachBatch(merge_into_current(results, summaries or {}, specs))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
