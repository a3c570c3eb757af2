"""Session settings the warehouse relies on, and where shared files go."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs assume: strict (ANSI) casts make invalid text fail the job,
# adaptive execution re-plans joins from measured sizes and splits skewed
# partitions, and UTC keeps load and check instants stable.
RECOMMENDED_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def builder(master: str | None = None, app_name: str = "salesmart") -> SparkSession.Builder:
    """A session builder with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    If it is unset and Spark runs in local mode, a fresh local folder is set as
    the checkpoint directory; on a cluster an unset directory is an error,
    because a machine-local folder would not survive an executor's loss.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="salesmart-checkpoints-")
    sc.setCheckpointDir(folder)
    spark.conf.set("spark.checkpoint.dir", folder)
    return folder


def warehouse_root(spark: SparkSession) -> str:
    """Root folder of warehouse tables: ``salesmart.warehouse.dir`` if set,
    else a ``salesmart-warehouse`` folder under the checkpoint directory."""
    configured = spark.conf.get("salesmart.warehouse.dir", None)
    if configured:
        return configured.rstrip("/")
    return f"{checkpoint_dir(spark)}/salesmart-warehouse"
