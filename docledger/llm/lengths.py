"""How many tokens a corpus has under each context limit."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.llm.encoding import encoder

#: Lengths that share a bucket; sums run within buckets and over their totals.
BUCKET = 4096


def token_count(text: Column, tokenizer_file: str) -> Column:
    """Tokens of the whole text; 0 for a null or empty one."""

    @F.pandas_udf("long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encode = encoder(tokenizer_file).encode
        for batch in texts:
            yield pd.Series([len(encode(t)) // 4 for t in batch], dtype="int64")

    return count(text)


def length_histogram(docs: DataFrame, tokenizer_file: str, text_col: str = "text") -> DataFrame:
    """Documents per exact encoded length: ``length``, ``documents``."""
    return (docs.select(token_count(F.col(text_col), tokenizer_file).alias("length"))
            .groupBy("length").agg(F.count("*").alias("documents")))


def with_suffix_sums(histogram: DataFrame) -> DataFrame:
    """Add what answers questions about any context limit.

    Columns: ``length``, ``documents``; ``documents_from`` and ``tokens_from``
    (documents of at least this length, and their tokens); ``tokens_cut``
    (tokens that remain when every document is cut to this length);
    ``share_within`` (share of documents that are no longer). No row for an
    empty table.
    """
    bucket = F.floor(F.col("length") / BUCKET)
    rows = histogram.withColumn("bucket", bucket).withColumn("tokens", F.col("length") * F.col("documents"))
    later = Window.orderBy(F.desc("bucket")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    buckets = (rows.groupBy("bucket").agg(F.sum("documents").alias("d"), F.sum("tokens").alias("t"))
               .select("bucket",
                       F.coalesce(F.sum("d").over(later), F.lit(0)).alias("later_documents"),
                       F.coalesce(F.sum("t").over(later), F.lit(0)).alias("later_tokens"),
                       F.sum("d").over(everything).alias("all_documents"),
                       F.sum("t").over(everything).alias("all_tokens")))
    own = Window.partitionBy("bucket").orderBy(F.desc("length")).rowsBetween(Window.unboundedPreceding, 0)
    return (rows.join(buckets, "bucket")
            .withColumn("documents_from", F.sum("documents").over(own) + F.col("later_documents"))
            .withColumn("tokens_from", F.sum("tokens").over(own) + F.col("later_tokens"))
            .select("length", "documents", "documents_from", "tokens_from",
                    (F.col("all_tokens") - F.col("tokens_from") + F.col("length") * F.col("documents_from"))
                    .alias("tokens_cut"),
                    (1 - (F.col("documents_from") - F.col("documents")) / F.col("all_documents"))
                    .alias("share_within")))


def at_limits(sums: DataFrame, limits: list[int]) -> DataFrame:
    """Per context limit: ``documents_cut`` and the ``tokens`` left when documents are cut there.

    Takes the result of ``with_suffix_sums``; the limits needn't be lengths that
    occur. The shortest length from a limit on tells how many documents are cut;
    a limit beyond all lengths cuts none.
    """
    reached = [F.min_by(F.struct("documents_from", "tokens_from"),
                        F.when(F.col("length") >= limit, F.col("length"))) for limit in limits]
    return (sums.agg(F.max("tokens_from").alias("total"),
                     F.array(*[F.struct(F.lit(limit).cast("long").alias("context_limit"), s.alias("s"))
                               for limit, s in zip(limits, reached)]).alias("limits"))
            .select("total", F.explode("limits").alias("at"))
            .select("at.context_limit",
                    F.coalesce("at.s.documents_from", F.lit(0)).alias("documents_cut"),
                    F.coalesce(F.col("total") - F.col("at.s.tokens_from")
                               + F.col("at.context_limit") * F.col("at.s.documents_from"),
                               F.col("total"), F.lit(0)).alias("tokens")))
