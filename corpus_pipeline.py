"""From raw documents to packed training sequences.

Stages: quality rules, shared lines, near duplicates, benchmark passages,
packing. Each takes the session, the documents that are left and the folder
that holds the tables. All but the last return documents with the columns that
they came with; ``run`` stores each stage's result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.llm import contamination, lines, packing, quality, simhash
from docledger.llm.queries import tokenizer_file
from docledger.session import materialized
from docledger.sources.tables import read_table


def numbered(docs: DataFrame) -> DataFrame:
    """The documents as ``doc``, stored with a number of their own (``row``): ids can be missing or shared."""
    return materialized(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or stand out in their language and source."""
    return quality.judge_quality(docs).where("kept").select("doc.*")


def drop_shared_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Leave a line that several documents share in the first one only.

    ``n_chars`` follows the text. A document stays even if no line is left.
    """
    cut = lines.drop_shared_lines(docs)
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    return cut.select(*[new.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of near duplicates, keep the document with the smallest id.

    One row of each group stays, also where rows share an id. A document without
    an id stays where its group has none with an id.
    """
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows.select("row", "doc.text"), id_col="row").withColumnRenamed("id", "row")
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")
    kept = (groups.join(rows.select("row", "doc.doc_id"), "row")
            .groupBy("component_id").agg(F.min(order).alias("first")).select("first.row"))
    return rows.join(kept, "row", "left_semi").select("doc.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that repeat a benchmark passage."""
    rows = numbered(docs)
    leaks = contamination.benchmark_overlaps(rows.select("row", "doc.text"), read_table(spark, base_dir, "benchmark"),
                                             id_col="row")
    return rows.join(leaks.select(F.col("id").alias("row")).distinct(), "row", "left_anti").select("doc.*")


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 4096 tokens."""
    return (packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))
            .withColumnRenamed("id", "doc_id"))


STAGES = [
    ("quality rules", keep_good),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialized(stage(spark, docs, base_dir))
    return STAGES[-1][1](spark, docs, base_dir)
