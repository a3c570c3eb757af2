"""Landing CSV files: the headed text copy of each sheet before it is loaded.

Written with minimal quoting, a double quote escaping a double quote, no
trimming and no index column, and compressed with gzip; an empty string is written as an empty field, so
it reads back as NULL, as does NULL. Read back by header name with every column
as text (no schema inference), then brought to the raw schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from salesmart.sources.tables import conform_columns

_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_landing_csv(df: DataFrame, path: str, by: str | None = None) -> list[str]:
    """Writes ``df`` as headed CSV into the new folder ``path``; with ``by``,
    one CSV folder per value of that column (the column stays in the files).
    Returns the columns of the files, in order."""
    writer = df
    if by is not None:
        writer = df.withColumn("landing_file", df[by])
    w = (writer.write.mode("errorifexists").options(**_CSV).option("emptyValue", "").option("compression", "gzip")
         .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"))
    if by is not None:
        w = w.partitionBy("landing_file")
    w.csv(path)
    return df.columns


def read_landing_csv(spark: SparkSession, path: str, schema: T.StructType,
                     columns: list[str] | None = None) -> DataFrame:
    """Reads landing CSV files by header name, every column as text, and
    conforms them to ``schema`` (missing columns NULL, extras dropped, types cast).

    ``columns`` are those that ``write_landing_csv`` returned. They must be given
    where there may be no rows, as Spark then writes no file to take a header from."""
    reader = (spark.read.options(**_CSV).option("multiLine", "true")
              .option("recursiveFileLookup", "true"))
    if columns is not None:
        reader = reader.schema(T.StructType([T.StructField(c, T.StringType()) for c in columns]))
    return conform_columns(reader.csv(path), schema)
