"""Shared pieces of the streaming jobs: sources, run folders, batch outputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docledger.session import checkpoint_dir
from docledger.sources.tables import table_path


def stream_table(spark: SparkSession, base_dir: str, name: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of a table with a declared schema.

    A table stored as a folder is streamed as such; a single ``name.parquet``
    file is streamed from its folder with a file-name filter.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = spark.read.parquet(path).inputFiles()
    single = len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet")
    if not single:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one streaming run, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/docledger-streams/{job}-{uuid.uuid4().hex}"


def batch_path(root: str, table: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/{table}/batch={batch_id}"


def read_batches(spark: SparkSession, root: str, table: str,
                 before: int | None = None) -> DataFrame | None:
    """All batch outputs of ``table`` (optionally only those before a batch id).

    None when nothing has been written yet.
    """
    try:
        df = spark.read.parquet(f"{root.rstrip('/')}/{table}")
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def run_available(stream: DataFrame, on_batch: Callable[[DataFrame, int], None],
                  checkpoint: str, name: str) -> None:
    """Process everything available now, then stop (resumable from ``checkpoint``)."""
    q = stream.writeStream.queryName(name).foreachBatch(on_batch) \
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
