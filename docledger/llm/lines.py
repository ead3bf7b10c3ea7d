"""Removal of lines that several documents share."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\x0c\r"
LAST_ID = 2**63 - 1


def line_key(line: Column) -> Column:
    """The form in which lines are compared: outer blanks cut, A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(BLANKS)), string.ascii_uppercase, string.ascii_lowercase)


def drop_shared_lines(docs: DataFrame, min_chars: int = 10, min_docs: int = 2,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Keep a line that ``min_docs`` or more documents hold only in the first of them.

    Lines are split at ``\\n`` and compared by ``line_key``; keys shorter than
    ``min_chars`` code points are left alone. The document with the smallest id
    keeps all its copies of the line.

    Returns a row for each input row: ``doc`` (the row as it was), ``n_lines``,
    ``n_dropped`` and ``kept`` (the remaining text). A null or empty text is one
    empty line. Rows with the same id count as one document.

    Only 128-bit hashes of the keys and positions are shuffled to find the
    lines. A line that a third of the documents hold is counted before the
    shuffle, and the join that brings the verdict back can be split by Spark.
    """
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).withColumn("version", F.xxhash64("text"))

    keyed = (rows
             .select("id", "version", F.posexplode(F.split("text", "\n", -1)).alias("position", "line"))
             .withColumn("key", line_key(F.col("line")))
             .where(F.char_length("key") >= min_chars)
             .select("id", "version", "position",
                     F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")))
    shared = (keyed.groupBy("h1", "h2", "id").agg(F.lit(1).alias("one"))
              .groupBy("h1", "h2").agg(F.count("*").alias("n_docs"), F.min("id").alias("first_id"))
              .where(F.col("n_docs") >= min_docs).drop("n_docs"))
    # a key that neither side is grouped by: both are shuffled for the join, so Spark can split a common line
    both = F.col("h1").bitwiseXOR(F.col("h2"))
    dropped = (keyed.withColumn("h", both).join(shared.withColumn("h", both), ["h", "h1", "h2"]).where(F.col("id") != F.col("first_id"))
               .groupBy("id", "version").agg(F.collect_set("position").alias("dropped")))

    lines = F.split("text", "\n", -1)
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped"))
    return (rows.join(dropped, ["id", "version"], "left")
            .select("doc",
                    F.size(lines).cast("long").alias("n_lines"),
                    F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
                    F.when(F.col("dropped").isNull(), F.col("text"))
                    .otherwise(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))
                    .alias("kept")))
