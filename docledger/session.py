"""Session construction and shared-storage settings."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution re-plans joins and
# partition counts from runtime sizes, splits skewed join partitions, and
# timestamps are interpreted in UTC as the source systems write them.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "docledger", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    Jobs cut long lineages with ``DataFrame.checkpoint()``, which needs a
    folder every executor can reach; on a cluster that is a shared file
    system, never a machine-local temporary folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    try:
        spark.sparkContext.setCheckpointDir(path)
    except Exception:
        # Spark Connect sessions manage checkpoint storage on the server
        pass
    return path


def materialized(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as a Parquet table in the shared checkpoint folder.

    For jobs that read one costly intermediate, such as per-voucher figures
    from parsed documents, in several branches: without it every branch
    parses the raw text again. Reading the stored table back also cuts the
    lineage, so losing an executor later does not send the job back to the
    raw files. Each call writes a new folder. Streams are returned as they are.
    """
    if df.isStreaming:
        return df
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark).rstrip('/')}/docledger-tables/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
