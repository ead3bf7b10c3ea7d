"""Removal of word passages that an earlier document has."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm import sketches
from docledger.llm.sketches import LAST_ID, first_owners, in_parts, pack, unpack
from docledger.llm.wordhash import hash_words, mix, rolling

_PART = 250_000
#: Bytes of text for each shard in which windows are compared.
_COMPARED_TOGETHER = 16 * 2**20


def _windows(texts: list[str], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of all windows in some texts: two hashes, the text and the word at which they begin;
    and the number of words of each text."""
    found = []
    counts = []
    for first, part in in_parts(texts, _PART):
        words = hash_words(part)
        counts.append(np.diff(words.bounds))
        starts = np.flatnonzero(np.arange(len(words.hashes)) + length <= words.bounds[1:][words.text])
        text = words.text[starts]
        found.append((rolling(words.hashes, starts, starts + length),
                      rolling(mix(words.hashes), starts, starts + length),
                      first + text, starts - words.bounds[text]))
    if not found:
        return (np.zeros(0, np.uint64), np.zeros(0, np.uint64), *[np.zeros(0, np.int64)] * 3)
    return (*(np.concatenate(x) for x in zip(*found)), np.concatenate(counts))


def drop_repeated_windows(docs: DataFrame, length: int = 50,
                          id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each word that lies in a window of ``length`` words which also begins in
    a document with a smaller id.

    Words end at ASCII blanks and count as written. Windows are judged on the
    texts as they come, not on what is left of them, and don't cross documents.

    A count-min sketch of all windows comes first (see ``sketches``). It finds
    every repeated window, and few others. Only those go into the exact
    comparison, by 128-bit hashes, which yields the first document of each. A
    group of texts sends each window once, however often it has it.

    Returns a row for each input row: ``id``, ``n_words``, ``n_removed`` and
    ``kept`` (the remaining words with one blank between them). A null text has
    no words. Rows that share an id don't remove each other's words.
    """
    grouped, size = sketches.deal(docs, id_col, text_col)
    shards = sketches.shards_for(size)
    compared = size // _COMPARED_TOGETHER + 1

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        return sketches.sketch(texts["group"].iloc[0], _windows(texts["text"], length)[0], shards)

    def select(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        h1, h2, text, _, _ = _windows(texts["text"], length)
        some = sketches.maybe_repeated(h1, replies, shards)
        _, at = np.unique(h1[some], return_index=True)
        distinct, first, _ = first_owners(h1[some], texts["id"].to_numpy()[text[some]])
        other = h2[some][at]
        shard = distinct % np.uint64(compared)
        return pd.DataFrame([(texts["group"].iloc[0], int(k), *(pack(x[shard == k]) for x in (distinct, other, first)))
                             for k in sketches.distinct_of(shard)], columns=["group", "shard", "h1", "h2", "first"])

    def compare(shard: pd.DataFrame) -> pd.DataFrame:
        h1, h2 = ([unpack(x, np.uint64) for x in shard[c]] for c in ("h1", "h2"))
        own = np.concatenate([unpack(x, np.int64) for x in shard["first"]])
        group = np.repeat(np.arange(len(shard)), [len(h) for h in h1])
        h1, h2 = np.concatenate(h1), np.concatenate(h2)
        order = np.lexsort((own, h2, h1))
        new = np.concatenate([[True], (np.diff(h1[order]) != 0) | (np.diff(h2[order]) != 0)])
        first = np.empty_like(own)
        first[order] = own[order][np.flatnonzero(new)[np.cumsum(new) - 1]]
        earlier = first < own
        return pd.DataFrame([(g, pack(h1[mine]), pack(first[mine])) for k, g in enumerate(shard["group"])
                             if (mine := earlier & (group == k)).any()], columns=["group", "h1", "first"])

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        h1, _, text, word, counts = _windows(texts["text"], length)
        ids = texts["id"].to_numpy()
        distinct, first, at = first_owners(h1, ids[text])
        for h, f in zip(found["h1"], found["first"]):
            first[np.searchsorted(distinct, unpack(h, np.uint64))] = unpack(f, np.int64)
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        repeated = first[at] < ids[text]
        begins = bounds[text[repeated]] + word[repeated]
        change = np.bincount(begins, minlength=bounds[-1] + 1) - np.bincount(begins + length, minlength=bounds[-1] + 1)
        keep = np.cumsum(change)[:-1] == 0
        rows = []
        for i, t in enumerate(texts["text"]):
            mine, words = keep[bounds[i]: bounds[i + 1]], t.encode().split()
            if not mine.all():
                words = [words[k] for k in np.flatnonzero(mine)]
            rows.append((ids[i], len(mine), len(mine) - len(words), b" ".join(words).decode()))
        return pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "kept"])

    by_group = grouped.groupBy("group")
    replies = sketches.merge(by_group.applyInPandas(count, "group long, shard int, slots binary"))
    some = by_group.cogroup(replies.groupBy("group")).applyInPandas(
        select, "group long, shard long, h1 binary, h2 binary, first binary")
    found = some.groupBy("shard").applyInPandas(compare, "group long, h1 binary, first binary")
    return (by_group.cogroup(found.groupBy("group"))
            .applyInPandas(remove, "id long, n_words long, n_removed long, kept string")
            .withColumn("id", F.when(F.col("id") != LAST_ID, F.col("id"))))
