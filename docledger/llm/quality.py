"""Text statistics and the rejection of documents that stand out by them."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.llm.bytepair import in_slices
from docledger.operators.sizing import fenced
from docledger.session import materialized

SYMBOLS = "#*$%&|<>"
BLANKS = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: Least standard deviation of each transformed statistic; documents closer than
#: a few of these to the centre never stand out, however alike the others are.
FLOORS = np.array([0.05, 0.03, 0.1, 0.1])
#: Rows of a block on which one estimate is made.
BLOCK = 2000
#: Groups of fewer measured documents have no estimate of their own.
LEAST_ROWS = 40


def count_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """``COUNTS`` of a whole text.

    Words end at ASCII blanks. ``word_chars``: code points in words;
    ``n_symbols``: characters of ``SYMBOLS``; ``n_dup_lines``: lines with a word
    that equal an earlier line; ``n_repeat_words``: words inside three-word
    windows that occur at least twice in the text.
    """
    text = text or ""
    words = text.encode().split()
    n = len(words)
    repeated = 0
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) < len(windows):
        found = Counter(windows)
        end = 0
        for i, window in enumerate(windows):
            if found[window] > 1:
                repeated += i + 3 - max(i, end)
                end = i + 3
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (n, len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)),
            len(lines) - len(set(lines)), repeated)


def statistics(text: Column) -> Column:
    """``count_statistics`` as a column of structs, with ``n_lines`` beside them."""

    @F.arrow_udf(", ".join(f"{c} long" for c in [*COUNTS, "n_lines"]))
    def batchwise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for a, b in in_slices(compute.binary_length(batch).fill_null(0).to_pylist()):
                found = [(*count_statistics(t), (t or "").count("\n") + 1) for t in batch[a:b].to_pylist()]
                yield pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], [*COUNTS, "n_lines"])

    return batchwise(text)


def transformed(s: str) -> Column:
    """The statistic vector of a document: word length on a log scale, and the square
    roots of its shares of symbols, repeated lines and repeated words. Shares are
    taken over a few words or lines more than there are, which steadies short texts."""
    c = lambda name: F.col(f"{s}.{name}").cast("double")
    return F.array(F.log((c("word_chars") + 50) / (c("n_words") + 10)),
                   F.sqrt(c("n_symbols") / (c("n_words") + 10)),
                   F.sqrt(c("n_dup_lines") / (c("n_lines") + 10)),
                   F.sqrt(c("n_repeat_words") / (c("n_words") + 10)))


def minimum_determinant(x: np.ndarray, share: float = 0.75, starts: int = 10,
                        seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Mean and covariance of the ``share`` of rows with the smallest determinant.

    From several small random subsets, rows nearest to the present estimate are
    taken again and again until they no longer change.
    """
    h = int(np.ceil(share * len(x)))
    draw = np.random.default_rng(seed)
    best = None
    for start in range(starts):
        rows = draw.choice(len(x), min(len(x), 2 * x.shape[1] + 2), replace=False) if start else np.argsort(
            np.abs(x - np.median(x, axis=0)).sum(axis=1), kind="stable")[:h]
        for _ in range(30):
            mean, cov = x[rows].mean(axis=0), np.cov(x[rows].T, bias=True) + np.diag(FLOORS**2)
            off = x - mean
            near = np.argsort(np.einsum("ij,ij->i", off @ np.linalg.inv(cov), off), kind="stable")[:h]
            if len(near) == len(rows) and (np.sort(near) == np.sort(rows)).all():
                break
            rows = near
        det = np.linalg.slogdet(cov)[1]
        if best is None or det < best[0]:
            best = det, mean, cov
    return best[1:]


def fit_groups(measured: DataFrame, keys: list[str]) -> DataFrame:
    """A robust centre and inverse covariance for each group of documents.

    ``measured`` has the key columns, ``spread`` (a hash that deals a group's
    rows into blocks) and ``x``. Every row counts: each block of about
    ``BLOCK`` rows gives its own minimum-determinant estimate, and a group's
    estimate is their mean weighted by rows, so a large group is never gathered
    in one task. Groups of fewer than ``LEAST_ROWS`` rows get none. Without keys,
    all rows are one group, which gets an estimate at any size.
    """
    if not keys:
        parts = max(1, -(-measured.count() // BLOCK))
        return _estimates(measured.select("x", F.pmod("spread", F.lit(parts)).alias("block")), keys)
    size = (measured.groupBy(*[F.col(k).alias(f"size_{k}") for k in keys]).agg(F.count("*").alias("rows"))
            .where(F.col("rows") >= LEAST_ROWS))
    blocks = (measured.join(size, [F.col(k).eqNullSafe(F.col(f"size_{k}")) for k in keys])
              .select(*keys, "x",
                      F.pmod("spread", F.ceil(F.col("rows") / BLOCK)).alias("block")))
    return _estimates(blocks, keys)


def _estimates(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """The mean of each group's block estimates, weighted by rows."""

    def estimate(block: pd.DataFrame) -> pd.DataFrame:
        mean, cov = minimum_determinant(np.stack(block["x"]))
        return pd.DataFrame({**{k: block[k].iloc[:1] for k in keys}, "n": len(block),
                             "mean": [mean * len(block)], "cov": [cov.ravel() * len(block)]})

    kinds = {f.name: f.dataType.simpleString() for f in blocks.schema}
    typed = "".join(f"`{k}` {kinds[k]}, " for k in keys)
    total = lambda name, size: F.array(*[F.sum(F.get(name, F.lit(i))) / F.sum("n") for i in range(size)])
    p = len(FLOORS)

    @F.pandas_udf("array<double>")
    def inverse(cov: pd.Series) -> pd.Series:
        return pd.Series([np.linalg.inv(np.reshape(c, (p, p))).ravel() for c in cov])

    return (blocks.groupBy(*keys, "block")
            .applyInPandas(estimate, f"{typed}n long, mean array<double>, cov array<double>")
            .groupBy(*keys).agg(total("mean", p).alias("mean"), total("cov", p * p).alias("cov"), F.sum("n").alias("n"))
            .where("n > 0").select(*keys, "mean", inverse("cov").alias("inverse")))


def judge_quality(docs: DataFrame, min_words: int = 50, max_repeat_percent: int = 50, cutoff: float = 100.0,
                  keys: tuple[str, ...] = ("lang", "source"),
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Reject documents by plain limits and by their distance from their group's centre.

    A document fails the plain limits (``base_failed``) with fewer than
    ``min_words`` words, or with more than ``max_repeat_percent`` of them
    repeated. Of the others, each language and source gets a robust centre and
    covariance of the transformed statistics, and documents whose squared
    Mahalanobis distance is over ``cutoff`` are rejected. Null languages and
    sources are groups like others. A group of fewer than ``LEAST_ROWS``
    documents is judged by the estimate for its first key, the language; if that
    is too small as well, by one estimate for all documents.

    Returns a row for each input row: ``doc`` (the row as it was), ``stats``
    (``COUNTS`` and ``n_lines``), ``base_failed``, ``distance`` (null if all
    documents fail the plain limits) and ``kept``.
    """
    words, repeated = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    # fenced, or each text would be counted once for the filters on its statistics and once more for the rest
    judged = (docs.select(F.struct("*").alias("doc"), fenced(statistics(F.col(text_col))).alias("stats"))
              .withColumn("base_failed", (words < min_words) | (100 * repeated > max_repeat_percent * words))
              .withColumn("x", transformed("stats")))
    measured = materialized(judged.where("not base_failed").select(
        *[F.col(f"doc.{k}").cast("string").alias(f"key{i}") for i, k in enumerate(keys)],
        F.xxhash64(F.col(f"doc.{id_col}"), "x").alias("spread"), "x"))
    own = [f"key{i}" for i in range(len(keys))]
    groups = materialized(fit_groups(measured, own))
    wider = materialized(fit_groups(measured, own[:1]).select(
        F.col("key0").alias("wider0"), F.col("mean").alias("wider_mean"), F.col("inverse").alias("wider_inverse")))
    overall = fit_groups(measured, []).first() or {"mean": None, "inverse": None}
    of_all = lambda name: (F.lit(None) if overall[name] is None else F.array(*map(F.lit, overall[name]))).cast("array<double>")

    p = len(FLOORS)
    off = lambda i: F.get("x", F.lit(i)) - F.get(F.coalesce("mean", "wider_mean", of_all("mean")), F.lit(i))
    inverse = F.coalesce("inverse", "wider_inverse", of_all("inverse"))
    distance = sum((off(i) * off(j) * F.get(inverse, F.lit(i * p + j)) for i in range(p) for j in range(p)),
                   F.lit(0.0))
    same = [F.col(f"doc.{k}").cast("string").eqNullSafe(F.col(o)) for k, o in zip(keys, own)]
    return (judged.join(groups, same, "left")
            .join(wider, F.col(f"doc.{keys[0]}").cast("string").eqNullSafe(F.col("wider0")), "left")
            .withColumn("distance", distance)
            .select("doc", "stats", "base_failed", "distance",
                    (~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= cutoff)).alias("kept")))
