"""Packing of encoded documents into training sequences of a fixed length."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docledger.llm.encoding import encoder
from docledger.session import materialized

#: A pattern (length -> how often it occurs in one sequence) and in how many sequences it is used.
Patterns = list[tuple[dict[int, int], int]]


def best_fillings(values: np.ndarray, capacity: int, ties: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """For each room up to ``capacity`` the highest total value of lengths that fit, and one of
    these lengths (0: leave one place empty): an unbounded knapsack by dynamic programming.

    ``values[l]`` is the value of length ``l``. Of totals that differ by less than half a
    token, any may be taken, so that not all rooms are filled with the same lengths.
    """
    lengths = np.flatnonzero(values > 0)
    worth = values[lengths]
    fits = np.searchsorted(lengths, np.arange(capacity + 1), side="right").tolist()
    chance = ties.random(2 * len(lengths) + 1) / 2
    begin = ties.integers(0, len(lengths) + 1, capacity + 1).tolist()
    best = np.zeros(capacity + 1)
    taken = np.zeros(capacity + 1, dtype=np.int64)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        if n := fits[room]:
            total = best[room - lengths[:n]] + worth[:n]
            k = int((total + chance[begin[room]: begin[room] + n]).argmax())
            if total[k] > best[room]:
                best[room], taken[room] = total[k], lengths[k]
    return best, taken


def _filled(first: int, taken: np.ndarray, capacity: int) -> dict[int, int]:
    """The pattern of a length and the best filling of the room behind it."""
    pattern, room = {first: 1}, capacity - first
    while room > 0:
        if length := int(taken[room]):
            pattern[length] = pattern.get(length, 0) + 1
        room -= length or 1
    return pattern


def fractional_patterns(counts: np.ndarray, capacity: int, tolerance: float = 0.01) -> list[tuple[dict[int, int], float]]:
    """Approximate the configuration linear program by multiplicative weights.

    The program covers ``counts[l]`` pieces of each length by as few patterns as
    possible. Each round prices patterns by ``best_fillings`` under the present
    weights, one for every length that isn't covered yet. Those within
    ``tolerance`` of the best are used as far as the scarcest of their lengths
    allows, which lowers the weight of what they cover. Rounds go on until all
    pieces of every length are covered. Weights start at the lengths themselves
    and fall by less than a token, so that full patterns always come first.
    """
    left = counts.astype(float)
    values = np.where(counts > 0, np.arange(len(counts), dtype=float), 0.0)
    rate, ties = 0.5 / capacity, np.random.default_rng(0)
    used = []
    while left.any():
        best, taken = best_fillings(values, capacity, ties)
        lengths = np.flatnonzero(left)
        worth = values[lengths] + best[capacity - lengths]
        for i in np.argsort(-worth, kind="stable"):
            if worth[i] < (1 - tolerance) * worth.max():
                break
            pattern = _filled(int(lengths[i]), taken, capacity)
            step = min(left[length] / n for length, n in pattern.items())
            if not step:
                continue  # another pattern of this round has used up one of its lengths
            used.append((pattern, step))
            for length, n in pattern.items():
                left[length] -= step * n
                values[length] *= np.exp(-rate * step * n / counts[length])
                if left[length] < 1e-6:
                    left[length] = values[length] = 0
    return used


def best_fit_patterns(counts: np.ndarray, capacity: int) -> Patterns:
    """Best-fit decreasing on whole counts: always add the longest length that fits,
    and repeat the pattern as long as its lengths last."""
    left = {int(length): int(n) for length, n in enumerate(counts) if n}
    lengths = sorted(left)
    patterns: Patterns = []
    while lengths:
        pattern: dict[int, int] = {}
        room, top = capacity, len(lengths)
        while room and (top := bisect_right(lengths, room, 0, top)):
            length = lengths[top - 1]
            n = min(room // length, left[length])
            pattern[length] = n
            room -= n * length
            top -= 1
        times = min(left[length] // n for length, n in pattern.items())
        patterns.append((pattern, times))
        for length, n in pattern.items():
            left[length] -= n * times
            if not left[length]:
                lengths.remove(length)
    return patterns


def round_patterns(fractional: list[tuple[dict[int, int], float]], counts: np.ndarray,
                   spare: float = 0.05) -> tuple[Patterns, np.ndarray]:
    """Whole uses of the fullest patterns, and the pieces that these leave.

    A ``spare`` share of the frequent patterns isn't used: with their pieces, the
    awkward lengths that are left in the end fill sequences too.
    """
    left = counts.copy()
    rounded: Patterns = []
    filled = [sum(length * n for length, n in pattern.items()) for pattern, _ in fractional]
    fullest = max(filled, default=0)
    for (pattern, x), tokens in zip(fractional, filled):
        times = min(int(x + 1e-6) - round(spare * x), *(int(left[length]) // n for length, n in pattern.items()))
        if times > 0 and tokens == fullest:
            rounded.append((pattern, times))
            for length, n in pattern.items():
                left[length] -= n * times
    return rounded, left


def plan_sequences(counts: np.ndarray, capacity: int) -> Patterns:
    """Patterns that hold every piece once, from the histogram of lengths alone.

    The fractional solution is rounded down; what it leaves is packed best-fit.
    Where plain best-fit needs fewer sequences, that plan is taken.
    """
    fractional, plans = fractional_patterns(counts, capacity), []
    for spare in (0.05, 0.1, 0.2, 0.3):
        rounded, left = round_patterns(fractional, counts, spare)
        plans.append(rounded + best_fit_patterns(left, capacity))
    plans.append(best_fit_patterns(counts, capacity))
    return min(plans, key=lambda plan: sum(times for _, times in plan))


def seats(patterns: Patterns) -> dict[str, np.ndarray]:
    """Where the pieces of each length go, by their number within that length.

    One entry for each length of each pattern, in order of length and number:
    pieces from ``first`` on stand ``per`` to a sequence from ``sequence`` on,
    one after the other from ``offset``. The size depends on the context length
    only, not on the number of documents.
    """
    rows, sequence, seen = [], 0, {}
    for pattern, times in patterns:
        offset = 0
        for length, n in sorted(pattern.items(), reverse=True):
            rows.append((length, seen.get(length, 0), n, sequence, offset))
            seen[length] = seen.get(length, 0) + n * times
            offset += n * length
        sequence += times
    table = np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)
    return dict(zip(("length", "first", "per", "sequence", "offset"), table.T))


def encoded_pieces(docs: DataFrame, tokenizer_file: str, context: int, end_id: int,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ids with ``end_id`` behind them, cut only if longer than ``context``.

    ``task`` and ``number`` tell apart the pieces of one length: ``number``
    counts them within the task that made them.
    """

    columns = {"id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(),
               "ids": pa.binary(), "task": pa.int32(), "number": pa.int64()}

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text_ids, end = encoder(tokenizer_file).encode, end_id.to_bytes(4, "little")
        task, seen = TaskContext.get().partitionId(), [0] * (context + 1)
        small = (batch.slice(i, 500) for batch in batches for i in range(0, batch.num_rows, 500))
        for batch in small:
            rows = []
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns)):
                ids = text_ids(text) + end
                for piece, start in enumerate(range(0, len(ids) // 4, context)):
                    part = ids[4 * start: 4 * (start + context)]
                    length = len(part) // 4
                    rows.append((doc_id, piece, start, length, part, task, seen[length]))
                    seen[length] += 1
            yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*rows), columns.values())],
                                             names=list(columns))

    return (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(encode, "id long, piece int, start long, length long, ids binary, task int, number long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, context: int = 4096, end_id: int = 1,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack all documents into few sequences of at most ``context`` tokens.

    Returns a row for each piece: ``id``, ``piece`` (from 0), ``start`` (the
    document's tokens before it), ``length``, ``ids`` (little-endian unsigned
    32-bit), ``sequence_id`` and ``offset`` (its place in the sequence). A null
    or empty text is one piece that holds the end id only; rows that share an
    id are packed one by one. An empty table gives an empty result.

    Texts are encoded once, into a table in the checkpoint folder. The driver
    sees the histogram of lengths and plans patterns from it; each piece finds
    its seat by its number among the pieces of its length.
    """
    pieces = materialized(encoded_pieces(docs, tokenizer_file, context, end_id, id_col, text_col))
    by_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    counts = np.zeros(context + 1, dtype=np.int64)
    for row in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most `context` rows
        counts[row["length"]] = row["n"]
    plan = seats(plan_sequences(counts, context))
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = by_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    @F.pandas_udf("sequence_id long, offset long")
    def seat(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        wide = 2**50
        entry = np.searchsorted(plan["length"] * wide + plan["first"],
                                length.to_numpy() * wide + number.to_numpy(), side="right") - 1
        copy, place = np.divmod(number.to_numpy() - plan["first"][entry], plan["per"][entry])
        return pd.DataFrame({"sequence_id": plan["sequence"][entry] + copy,
                             "offset": plan["offset"][entry] + place * length.to_numpy()})

    return (pieces.join(starts, ["length", "task"])
            .withColumn("seat", seat("length", F.col("number") + F.col("before")))
            .select("id", "piece", "start", "length", "ids", "seat.sequence_id", "seat.offset"))
