"""Which of very many keys occur more than once: a count-min sketch in shards.

Texts are dealt into groups of a few megabytes. Each group sends the sketch
slots that its keys fall into, a shard at a time; each shard adds up the groups'
sketches and answers with one bit for each slot. Estimates are never too low, so
a key that two groups share is always found. The sketch grows with the corpus
and no task holds more than one shard of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm.wordhash import mix

LAST_ID = 2**63 - 1
#: Bytes of text in a group, about.
GROUP_BYTES = 8 * 2**20
#: Counters in a shard, of one byte each.
SHARD = 2**24
#: Independent rows of the sketch.
DEPTH = 2
#: Counters for each byte of text in each row of the sketch.
COUNTERS_PER_BYTE = 0.6

REPLY = "group long, shard int, n int, repeated binary"


def pack(values: np.ndarray) -> bytes:
    """An array's bytes in order of significance, which compresses small numbers well."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def unpack(data: bytes, kind) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(data, dtype=np.uint8).reshape(size, -1).T).view(kind).ravel()


def deal(docs: DataFrame, id_col: str, text_col: str) -> tuple[DataFrame, int]:
    """Documents as ``group``, ``id`` and ``text``, and the bytes of all texts.

    Groups come out equally large whatever ids or texts repeat. Null ids become
    the last one.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = size // GROUP_BYTES + 1
    rows = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LAST_ID)).alias("id"),
                       F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.select(F.pmod(F.xxhash64("id", "text"), F.lit(groups)).alias("group"), "id", "text"), size


def distinct_of(values: np.ndarray) -> np.ndarray:
    """Distinct numbers in order. Sorting takes a fraction of the time of ``np.unique`` without extras."""
    values = np.sort(values)
    return values[np.flatnonzero(np.append(True, values[1:] != values[:-1])[: len(values)])]


def shards_for(size: int) -> int:
    return int(size * COUNTERS_PER_BYTE) // SHARD + 1


def _slots(keys: np.ndarray, row: int, shards: int) -> np.ndarray:
    return mix(keys + np.uint64(row + 1)) % np.uint64(shards * SHARD)


def sketch(group: int, keys: np.ndarray, shards: int) -> pd.DataFrame:
    """The slots of a group's keys: a row for each shard that has some."""
    rows = []
    for row in range(DEPTH):
        slots = distinct_of(_slots(keys, row, shards))
        shard = (slots // np.uint64(SHARD)).astype(np.int64)
        for k, part in zip(distinct_of(shard), np.split(slots, np.flatnonzero(np.diff(shard)) + 1)):
            part = (part % np.uint64(SHARD)).astype(np.uint32)
            rows.append((group, row * shards + k, pack(np.diff(part, prepend=np.uint32(0)))))
    return pd.DataFrame(rows, columns=["group", "shard", "slots"])


def merge(rows: DataFrame) -> DataFrame:
    """Add up the sketches (``group``, ``shard``, ``slots``) and tell each group
    which of its slots are counted more than once."""

    def add(shard: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros(SHARD, dtype=np.uint8)
        slots = [np.cumsum(unpack(s, np.uint32), dtype=np.uint32) for s in shard["slots"]]
        for s in slots:
            counts[s] = np.minimum(counts[s], 1) + 1
        return pd.DataFrame({"group": shard["group"], "shard": shard["shard"], "n": [len(s) for s in slots],
                             "repeated": [np.packbits(counts[s] > 1).tobytes() for s in slots]})

    return rows.groupBy("shard").applyInPandas(add, REPLY)


def maybe_repeated(keys: np.ndarray, replies: pd.DataFrame, shards: int) -> np.ndarray:
    """For each key of a group, whether it may occur again, here or in another group."""
    found = np.ones(len(keys), dtype=bool)
    replies = replies.sort_values("shard")
    for row in range(DEPTH):
        own = replies[replies["shard"] // shards == row]
        bits = [np.unpackbits(np.frombuffer(b, dtype=np.uint8), count=n) for b, n in zip(own["repeated"], own["n"])]
        _, at, times = np.unique(_slots(keys, row, shards), return_inverse=True, return_counts=True)
        if len(keys):
            found &= ((times > 1) | (np.concatenate(bits) == 1))[at]
    return found


def in_parts(texts: list[str], size: int) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of about ``size`` bytes, each with its first row, so that work arrays stay small."""
    first, part, held = 0, [], 0
    for i, text in enumerate(texts):
        part.append((text or "").encode())
        held += len(part[-1])
        if held >= size:
            yield first, part
            first, part, held = i + 1, [], 0
    if part:
        yield first, part

def first_owners(hashes: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct hashes with the smallest id of each, and where each input hash went."""
    distinct, at = np.unique(hashes, return_inverse=True)
    first = np.full(len(distinct), LAST_ID)
    np.minimum.at(first, at, ids)
    return distinct, first, at
