"""Documents that contain benchmark passages, also with words replaced."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm.wordhash import SIGN, hash_words, mix

#: Each mask looks at the words marked 1 of a window and ignores the others. Wherever a
#: fifth of 12 or more words in a row is replaced, one of them still finds a place.
MASKS = ("1111111", "111010111", "110010100111", "110100011011", "11101100011", "10001011111")
#: Items of fewer words are looked for word for word.
MASKED = 12
#: Items of fewer words stand in many texts by chance; only a document that is nothing else repeats them.
TELLING = 5
#: Bits of the filter that is sent to all tasks; its size doesn't depend on the benchmark.
FILTER_BITS = 2**26
#: Texts of about so many bytes are hashed at once.
_AT_ONCE = 250_000
_ODD = np.uint64(0x9E3779B97F4A7C15)


#: Scripts written without blanks: Thai to Tibetan, Burmese, Khmer, Japanese and Chinese.
UNSPACED = ((0x0E00, 0x0FFF), (0x1000, 0x109F), (0x1780, 0x17FF), (0x3040, 0x30FF), (0x31F0, 0x31FF), (0x3400, 0x4DBF),
            (0x4E00, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


class _Parted(dict):
    """What stands for a character once words are parted by blanks; filled as characters turn up."""

    def __missing__(self, code: int) -> str:
        char = chr(code)
        if unicodedata.category(char)[0] not in "LMN":  # letters, marks and numbers make up words
            self[code] = " "
        elif any(first <= code <= last for first, last in UNSPACED):
            self[code] = f" {char} "
        else:
            self[code] = char
        return self[code]


_PARTED = _Parted()


def plain_words(text: str | None) -> bytes:
    """Lower-case text whose words end at ASCII signs only."""
    text = (text or "").lower()
    return (text if text.isascii() else text.translate(_PARTED)).encode()


def _batches(texts: pd.Series) -> Iterator[tuple[int, list[bytes]]]:
    """Slices of a column that are small enough to be hashed at once, with their first row."""
    first, part, size = 0, [], 0
    for i, text in enumerate(texts):
        part.append(plain_words(text))
        size += len(part[-1])
        if size >= _AT_ONCE:
            yield first, part
            first, part, size = i + 1, [], 0
    if part:
        yield first, part


def seeds(hashes: np.ndarray, bounds: np.ndarray, items: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Masked hashes of all windows inside one text, and the word at which each begins.

    Beside them stand plain hashes of fewer than ``MASKED`` words: of whole texts,
    and unless the texts are benchmark items, of all windows from ``TELLING`` words on.
    """
    found, at = [], []
    n = len(hashes)
    text_end = np.repeat(bounds[1:], np.diff(bounds))
    text_start = np.repeat(bounds[:-1], np.diff(bounds))
    for k, mask in enumerate(MASKS):
        seed = np.full(n, k + 1, dtype=np.uint64)
        for i, used in enumerate(mask):
            if used == "1":
                word = np.zeros(n, dtype=np.uint64)
                word[: max(0, n - i)] = hashes[i:]
                seed = (seed + word) * _ODD
        whole = np.arange(n) + len(mask) <= text_end
        found.append(mix(seed[whole]))
        at.append(np.flatnonzero(whole))
    seed = np.zeros(n, dtype=np.uint64)
    for length in range(1, MASKED):
        word = np.zeros(n, dtype=np.uint64)
        word[: max(0, n - length + 1)] = hashes[length - 1:]
        seed = (seed + word) * _ODD
        end = np.arange(n) + length
        whole = end <= text_end if length >= TELLING and not items else (end == text_end) & (end - length == text_start)
        found.append(mix(seed[whole]))
        at.append(np.flatnonzero(whole))
    return np.concatenate(found), np.concatenate(at)


def _seed_rows(rows: DataFrame, wanted=None) -> DataFrame:
    """``key``, ``position`` and ``seed`` of each window of benchmark items; with ``wanted``
    (a broadcast bit filter) of documents, and only those that the filter lets through."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bits = None if wanted is None else np.frombuffer(wanted.value, dtype=np.uint8)
        for batch in batches:
            keys = batch["key"].to_numpy()
            for first, texts in _batches(batch["text"]):
                words = hash_words(texts, SIGN)
                seed, at = seeds(words.hashes, words.bounds, items=wanted is None)
                if bits is not None:
                    slot = seed % np.uint64(FILTER_BITS)
                    hit = (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 == 1
                    seed, at = seed[hit], at[hit]
                if len(seed):
                    text = words.text[at]
                    yield pd.DataFrame({"key": keys[first + text], "position": at - words.bounds[text],
                                        "seed": seed.view(np.int64)})

    return rows.select("key", "text").mapInPandas(find, "key long, position long, seed long")


def _bit_filter(seed_rows: DataFrame) -> bytes:
    """One bit for each seed, set by tasks in segments of 4096 bytes."""
    slot = F.expr(f"cast(pmod(cast(seed as decimal(20,0)) + if(seed < 0, 18446744073709551616, 0), {FILTER_BITS}) as int)")
    bits = np.zeros(FILTER_BITS // 8, dtype=np.uint8)

    def fill(segment: pd.DataFrame) -> pd.DataFrame:
        own = np.zeros(32768, dtype=np.uint8)
        own[segment["slot"] % 32768] = 1
        return pd.DataFrame({"segment": segment["segment"].iloc[:1],
                             "bits": [np.packbits(own, bitorder="little").tobytes()]})

    segments = (seed_rows.select(slot.alias("slot")).distinct().withColumn("segment", F.expr("slot div 32768"))
                .groupBy("segment").applyInPandas(fill, "segment long, bits binary"))
    for row in segments.toLocalIterator():  # 8 MB at most
        bits[4096 * row["segment"]: 4096 * (row["segment"] + 1)] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits.tobytes()


def longest_overlap(doc: np.ndarray, item: np.ndarray, shift: int, least: int,
                    similarity: float) -> tuple[int, int, int] | None:
    """The longest stretch of an item that stands in a document, ``shift`` words further on.

    Returns its first word in the document, its length and how many of its words
    are equal, or None if no stretch of ``least`` words has a share of
    ``similarity`` equal ones. An item of fewer words has to be there whole.
    """
    first, last = max(0, -shift), min(len(item), len(doc) - shift)
    least = min(least, len(item))
    if last - first < least:
        return None
    equal = item[first:last] == doc[first + shift: last + shift]
    sums = np.concatenate([[0], np.cumsum(equal)])
    # a stretch keeps the share if this running value doesn't fall over it
    level = sums - similarity * np.arange(len(sums))
    lowest = np.minimum.accumulate(level)
    ends = np.arange(least, len(sums))
    starts = np.searchsorted(-lowest, -(level[least:] + 1e-9))
    longest = int(np.argmax(ends - starts))
    start, end = int(starts[longest]), int(ends[longest])
    return (first + shift + start, end - start, int(sums[end] - sums[start])) if end - start >= least else None


def best_overlap(doc: np.ndarray, item: np.ndarray, shifts: list[int], least: int,
                 similarity: float) -> tuple[int, int, int] | None:
    """The longest of the overlaps at the given shifts, the first of equal ones."""
    best = None
    for shift in sorted(shifts):
        found = longest_overlap(doc, item, shift, least, similarity)
        if found and (best is None or found[1:] > best[1:]):
            best = found
            if found[2] == len(item):  # nothing can be longer
                break
    return best


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, least: int = 13, similarity: float = 0.8,
                       id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Find documents that repeat at least ``least`` words of a benchmark item in a row,
    of which up to ``1 - similarity`` may be replaced.

    Words are runs of letters, marks and numbers in lower case; in scripts without
    blanks each character is a word. Windows of both
    sides are hashed under masks that ignore some positions, so a replaced word
    doesn't hide the others. Document windows that no benchmark window can equal
    are dropped by a bit filter of fixed size; the rest is joined by hash, and
    each hit is verified on the words around it. No overlap is missed for a
    ``least`` of 12 or more and a ``similarity`` of 0.8 or more.

    An item of fewer than ``least`` words has to be there whole, one of fewer than
    ``MASKED`` words without replaced ones, and one of fewer than ``TELLING``
    words as the document's only text.

    Returns ``id``, ``item_id``, ``start`` (word in the document), ``n_words``
    and ``n_equal`` of the longest overlap, one row for each input row and item.
    So rows without an id and repeated rows are reported each. Null and empty
    texts overlap with nothing.
    """
    items = benchmark.select(F.col(item_col).cast("long").alias("key"), F.col(item_text_col).alias("text"))
    # Equal texts share their candidates. So would different ones with the same hash, which does no
    # harm, as every candidate is verified on the text itself.
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("key"), F.col(text_col).alias("text"))
    item_seeds = _seed_rows(items).distinct()
    wanted = docs.sparkSession.sparkContext.broadcast(_bit_filter(item_seeds))
    hits = (_seed_rows(texts, wanted)
            .join(item_seeds.select("seed", F.col("key").alias("item_id"), F.col("position").alias("item_position")),
                  "seed")
            .select("key", "item_id", (F.col("position") - F.col("item_position")).alias("shift")))
    candidates = (hits.groupBy("key", "item_id").agg(F.collect_set("shift").alias("shifts"))
                  .join(items.select(F.col("key").alias("item_id"), F.col("text").alias("item")), "item_id")
                  .groupBy("key").agg(F.collect_list(F.struct("item_id", "item", "shifts")).alias("items")))

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashed = lambda text: hash_words([plain_words(text)], SIGN).hashes
        for batch in batches:
            rows = []
            for doc_id, text, items in zip(batch["id"], batch["text"], batch["items"]):
                doc = hashed(text)
                for item in items:
                    words = hashed(item["item"])
                    share = similarity if len(words) >= MASKED else 1.0
                    found = best_overlap(doc, words, item["shifts"], least, share)
                    if found:
                        rows.append((doc_id, item["item_id"], *found))
            yield pd.DataFrame(rows, columns=["id", "item_id", "start", "n_words", "n_equal"])

    # pandas would turn ids beside missing ones into fractions, so they travel as text
    return (texts.join(candidates, "key").select(F.col("id").cast("string"), "text", "items")
            .mapInPandas(verify, "id string, item_id long, start long, n_words long, n_equal long")
            .withColumn("id", F.col("id").cast("long")))
