"""How long order lookups wait for their answers, from two streams."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docledger.sources.tables import read_table
from docledger.streaming.common import batch_path, new_run_dir, read_batches, run_available, stream_table


def run_latency_stream(spark: SparkSession, base_dir: str, root: str, max_files_per_trigger: int | None = None) -> None:
    """Match logged lookups with the log of answers, both read as streams.

    Either side may come first and any time later, so the join keeps both in its
    state without a limit. For long logs let the state live on disk: set
    ``spark.sql.streaming.stateStore.providerClass`` to the RocksDB provider.
    Each micro-batch overwrites its own folder, so a replay adds nothing.
    """
    def stream(name: str) -> DataFrame:
        return stream_table(spark, base_dir, name, read_table(spark, base_dir, name).schema, max_files_per_trigger)

    def write_to(table: str):
        return lambda batch, batch_id: batch.write.mode("overwrite").parquet(batch_path(root, table, batch_id))

    lookups = stream("lookup_requests").select("lookup_id", "requested_at")
    answers = stream("lookup_answers").select(F.col("lookup_id").alias("answered_id"), "written_at")
    answered = lookups.join(answers, F.expr("lookup_id = answered_id AND written_at >= requested_at"))
    run_available(lookups, write_to("lookups"), f"{root}/_checkpoint-lookups", "lookups-logged")
    run_available(answered.drop("answered_id"), write_to("answered"), f"{root}/_checkpoint-answered", "lookups-answered")


def latency_by_hour(spark: SparkSession, root: str) -> DataFrame:
    """Lookups, answers and waiting times in milliseconds for each clock hour so far.

    A lookup that was logged twice counts once, and its first answer counts.
    Quantiles are exact; they are read from the number of lookups per waiting time.
    """
    hour = F.date_trunc("hour", "requested_at").alias("hour")
    lookups = read_batches(spark, root, "lookups").distinct().groupBy(hour).agg(F.count("*").alias("lookups"))
    answered = read_batches(spark, root, "answered")
    waits = (answered.groupBy("lookup_id", "requested_at").agg(F.min("written_at").alias("written_at"))
             .select(hour, F.expr("timestampdiff(MICROSECOND, requested_at, written_at) div 1000").alias("ms"))
             .groupBy("hour", "ms").agg(F.count("*").alias("n")))
    so_far = F.sum("n").over(Window.partitionBy("hour").orderBy("ms"))
    waits = waits.select("hour", "ms", "n", so_far.alias("place"), F.sum("n").over(Window.partitionBy("hour")).alias("answered"))

    def quantile(percent: int) -> Column:
        return F.min(F.when(F.col("place") * 100 >= F.col("answered") * percent, F.col("ms"))).alias(f"p{percent}_ms")

    waits = waits.groupBy("hour").agg(F.sum("n").alias("answered"), quantile(50), quantile(95), F.max("ms").alias("max_ms"))
    return lookups.join(waits, "hour", "left").select(
        "hour", "lookups", F.coalesce("answered", F.lit(0)).cast("bigint").alias("answered"), "p50_ms", "p95_ms", "max_ms")


def stream_lookup_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Waiting times per hour after both logs have been streamed to their ends."""
    root = new_run_dir(spark, "latency")
    run_latency_stream(spark, base_dir, root)
    return latency_by_hour(spark, root)
