"""The operators applied to the tables ``documents``, ``pages`` and ``benchmark``.

Each query takes the session and the folder that holds the tables, reads whole
tables and returns digests of the operator's texts, so that results can be
compared without carrying the texts around. Tokenizer files are looked up in
the folder that ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.llm import (alignment, bytepair, contamination, language, lengths, lines, packing, passages, quality,
                           simhash, urls, windows)
from docledger.session import materialized
from docledger.sources.tables import read_table

#: Host, path and verdict of the address rules.
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pages_by_url_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each page's host, path, deciding rule and verdict."""
    rules = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(h).alias("host"), F.lit(p).alias("path"), F.lit(v).alias("verdict")) for h, p, v in URL_RULES])))
    pages = read_table(spark, base_dir, "pages").select("page_id", "url")
    return (urls.judge_urls(pages, rules)
            .select("page.page_id", "host", "path", "rule", "verdict"))


def documents_without_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without byte passages of earlier ones."""
    return (passages.drop_repeated_passages(read_table(spark, base_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans",
                    F.sha2("kept", 256).alias("kept_sha256")))


def documents_without_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without word windows of earlier ones."""
    return (windows.drop_repeated_windows(read_table(spark, base_dir, "documents"))
            .select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's text statistics and whether it is kept."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang", "source")
    return (quality.judge_quality(docs)
            .select("doc.doc_id", *[f"stats.{c}" for c in quality.COUNTS], "base_failed", "kept", "distance"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, and where."""
    return (contamination.benchmark_overlaps(read_table(spark, base_dir, "documents"),
                                             read_table(spark, base_dir, "benchmark"))
            .withColumnRenamed("id", "doc_id"))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's fingerprint and the first document of its group."""
    return (simhash.near_duplicates(read_table(spark, base_dir, "documents"))
            .select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
                    "component_id"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each document's predicted language. A fifth of the ids is held out of the learning."""
    docs = read_table(spark, base_dir, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = language.fit_pieces(docs.where(~held_out), tokenizer_file("piece_bpe_32k.model"))
    found = language.identify(F.col("text"), spark.sparkContext.broadcast(model))
    return (docs.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), found.alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))


def documents_without_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without lines of earlier ones."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return (lines.drop_shared_lines(docs)
            .select("doc.doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256")))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each document's tokens stand in sequences of 4096."""
    return (packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
            .select(F.col("id").alias("doc_id"), "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                    "sequence_id", "offset"))


def tokens_by_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """The corpus's exact length histogram with what each context limit leaves of it."""
    histogram = lengths.length_histogram(read_table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"))
    return lengths.with_suffix_sums(materialized(histogram))  # read twice; texts are encoded once


def aligned_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document."""
    aligned = alignment.align_tokens(read_table(spark, base_dir, "documents"), tokenizer_file("byte_bpe_50k.json"),
                                     tokenizer_file("piece_bpe_32k.model"))
    return aligned.select(F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                          F.when(F.col("n_a") == 0, "").otherwise(F.sha2("groups", 256)).alias("groups_sha256"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of each document's token ids and of what they decode to."""
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    docs = read_table(spark, base_dir, "documents").select("doc_id", bytepair.encode(F.col("text"), path).alias("tokens"))
    ids = F.col("tokens.ids")
    return docs.select("doc_id", F.size(ids).cast("long").alias("n_tokens"),
                       F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
                       F.sha2(bytepair.decode(ids, F.col("tokens.offsets"), path), 256).alias("decoded_sha256"))
