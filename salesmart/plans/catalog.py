"""The warehouse catalog: its layers as databases, its tables by name.

A name stands for the newest committed copy of its table. Committing a run moves the names
of its tables to the new copies (see ``salesmart.plans.store``). Each name moves in one
catalog change, so a reader finds the old rows or the new ones, never none or a mixture.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from salesmart.schemas import LAYERS, MONTH, NAMED_TABLES, TABLES

if TYPE_CHECKING:
    from salesmart.plans.store import TableStore

#: Tables that keep every load: their names stand for the rows of several folders.
ACCUMULATING = ("raw.sales_lines",)


def _text(value: str) -> str:
    """An SQL string."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_layers(spark: SparkSession, root: str, layers: tuple[str, ...] = LAYERS) -> None:
    for layer in layers:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} "
                  f"LOCATION {_text(f'{root}/catalog/{layer}.db')}")


def point_names(spark: SparkSession, root: str, paths: dict[str, list[str]]) -> None:
    """Makes each table's name stand for the rows stored in its folders."""
    create_layers(spark, root, tuple(sorted({name.partition(".")[0] for name in paths})))
    for name, folders in paths.items():
        spec = NAMED_TABLES[name]
        if name in ACCUMULATING:
            columns = ", ".join(spec.schema.fieldNames())
            rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{f.replace('`', '``')}`"
                                       for f in folders)
            spark.sql(f"CREATE OR REPLACE VIEW {name} COMMENT {_text(spec.description)} AS {rows}")
        elif spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION {_text(folders[0])}")
        else:
            months = [T.StructField(MONTH, T.StringType())] if spec.month_partitioned else []
            spark.catalog.createTable(name, path=folders[0], source="parquet",
                                      schema=T.StructType([*spec.schema.fields, *months]),
                                      description=spec.description)


def register_all(spark: SparkSession, store: TableStore) -> None:
    """Registers every warehouse table: those with a committed copy under that copy, the
    others as empty. A session without a lasting catalog finds stored tables this way."""
    create_layers(spark, store.root)
    paths = store.current_paths(spark, store.root)
    for name in sorted(set(TABLES) - set(paths)):
        store.write(spark.createDataFrame([], TABLES[name].schema), name)
        paths[name] = [store.path(name)]
    point_names(spark, store.root, {name: paths[name] for name in sorted(paths)})


def schema_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per column of every registered table as the catalog has it: layer,
    table, position, column, type, whether it is required, description and rows."""
    meta = []
    for name in tables:
        spec, description = TABLES[name], spark.catalog.getTable(name).description
        own = [f for f in spark.table(name).schema.fields if f.name != MONTH]
        for pos, f in enumerate(own, start=1):
            meta.append((spec.layer, spec.name, pos, f.name, f.dataType.simpleString(),
                         f.name in spec.required, description))
    columns = spark.createDataFrame(meta, "layer string, table_name string, position int, "
                                          "column_name string, data_type string, "
                                          "required boolean, description string")
    counts = None
    for name, df in tables.items():
        layer, _, table = name.partition(".")
        c = df.agg(F.count(F.lit(1)).alias("table_rows")).select(
            F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "table_rows")
        counts = c if counts is None else counts.unionByName(c)
    return columns.join(counts, ["layer", "table_name"], "left")


#: The amount that each table carries from the sales lines on, in the order of the build.
AMOUNTS = {"stg.sales_lines": "net_amount", "dwh.fact_receipt_line": "net_amount",
           "dwh.fact_receipt": "total_net_amount", "mart.daily_plan_fact": "fact_amount",
           "serving.daily_plan_fact": "fact_amount"}


def control_totals(spark: SparkSession, names: list[str]) -> DataFrame:
    """Rows and sales amount of each table, read by name. Tables that carry no sales have no amount.

    From the line fact on, all amounts are equal unless rows were lost on the way."""
    totals = None
    for name in names:
        amount = F.lit(None)
        if name in AMOUNTS:
            # The serving copy holds doubles; at four places they are the mart's values again.
            amount = F.sum(F.col(AMOUNTS[name]).cast("decimal(24,4)"))
        own = spark.table(name).agg(F.count(F.lit(1)).alias("row_count"),
                                    amount.cast("decimal(38,4)").alias("amount"))
        own = own.select(F.lit(name).alias("table_name"), "row_count", "amount")
        totals = own if totals is None else totals.unionByName(own)
    return totals
