"""Joins against small summaries, planned from their real size.

Spark's static size estimate of an aggregate is the size of its input, so a
join against a per-sheet or per-workbook summary is planned as a shuffle of
the big side. ``measured`` writes the summary to the shared folder and reads it
back: Spark then knows its size and broadcasts it only if it is small. The
join and its result are the same whatever the size.
"""

from __future__ import annotations

import uuid

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.session import checkpoint_dir


def measured(df: DataFrame) -> DataFrame:
    """The rows of ``df``, stored once, with their size known to Spark."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/salesmart-summaries/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Combinations of values that are few enough to be sent to every task.
FEW = 50_000


def coded(df: DataFrame, columns: list[str], code: str, few: int = FEW) -> tuple[DataFrame, DataFrame | None]:
    """``df`` with a short number, ``code``, in place of ``columns``, and what each number stands for.

    Worth it before rows are moved, if a few combinations of long values recur in them all the time.
    The rows are read twice. A left join on ``code`` gives the columns back, and moves no row. With
    more than ``few`` combinations ``df`` stays as it is, and there is no second table."""
    codes = measured(df.select(*columns).distinct().withColumn(code, F.monotonically_increasing_id()))
    if codes.count() > few:
        return df, None
    lookup = F.broadcast(codes.withColumnsRenamed({c: f"_{c}" for c in columns}))
    same = reduce(and_, [df[c].eqNullSafe(lookup[f"_{c}"]) for c in columns])
    return df.join(lookup, same).select(*[c for c in df.columns if c not in columns], code), F.broadcast(codes)
