"""Removal of byte passages that an earlier document has, by a run-length index."""

from __future__ import annotations

from dataclasses import dataclass, fields

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docledger.llm import sketches
from docledger.llm.sketches import LAST_ID, distinct_of, first_owners, in_parts, pack, unpack
from docledger.llm.wordhash import BYTE_VALUES, mix, rolling

#: Bytes of an anchor, the part of a window by which equal windows find each other.
ANCHOR = 16
_PART = 60_000
#: Bytes of text whose fragments go to one task, and the indexes it makes of them, one
#: after the other. Small indexes stay in the processor's cache.
_INDEXED_TOGETHER = 4 * 2**20
PARTS = 16


@dataclass
class Fragments:
    """Stretches of a group's texts. All windows that begin in ``start..end`` share one anchor.

    The upper bits of ``hash`` come from the anchor. ``left`` and ``right`` are
    hashes of the anchor with the bytes on one side, up to half of what a window
    has beside its anchor: each window holds one of the two. 0 stands for a side
    that no window of the fragment holds.
    """

    anchor: np.ndarray
    hash: np.ndarray
    left: np.ndarray
    right: np.ndarray
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray

    def only(self, rows: np.ndarray) -> "Fragments":
        return Fragments(*(getattr(self, f.name)[rows] for f in fields(self)))

    def sides(self) -> tuple[np.ndarray, np.ndarray]:
        """The sides' hashes and the fragments that they belong to."""
        both = np.concatenate([self.left, self.right])
        of = np.tile(np.arange(len(self.hash)), 2)
        return both[both != 0], of[both != 0]


def _hash_grams(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes (a power of two) from each position on."""
    h, span, factor = BYTE_VALUES[data], 1, 0xD6E8FEB86659FD93
    while span < size:
        front = h[:-span] * np.uint64(factor)
        front += h[span:]
        h, span, factor = front, 2 * span, factor * factor % 2**64
    h ^= h >> np.uint64(32)
    h *= np.uint64(0x9E3779B97F4A7C15)
    return h


def fragments(texts: list[str], length: int) -> Fragments:
    """Cut texts where the anchor of their windows changes.

    A window's anchor is the one of its ``ANCHOR``-byte strings with the
    smallest hash, the first of equal ones. It depends on the window alone, so
    equal windows have equal anchors wherever they stand. Neighbouring windows
    mostly share theirs, and travel together as one fragment.
    """
    found = []
    for first, part in in_parts(texts, _PART):
        if sum(map(len, part)) < length:
            continue
        data = np.frombuffer(b"".join(part), dtype=np.uint8)
        bounds = np.cumsum([0, *map(len, part)])
        grams = _hash_grams(data, ANCHOR)
        places = np.arange(len(grams), dtype=np.uint64)
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | places
        span, width = 1, length - ANCHOR + 1
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        cut = np.append(True, least[1:] != least[:-1])
        # windows end with their text: nothing from its last window on, up to the next text
        stops = np.concatenate([bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - length + 1)])
        cut[stops[stops < len(cut)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(least)) - 1
        text = np.searchsorted(bounds, start, side="right") - 1
        real = start + length <= bounds[text + 1]
        start, end, text = start[real], end[real], text[real]
        at, beside = (least[start] & np.uint64(0xFFFFFFFF)).astype(np.int64), (length - ANCHOR) // 2
        anchor = grams[at]
        has_left, has_right = start <= at - beside, end + length >= at + ANCHOR + beside
        whole, left, right = np.split(rolling(
            BYTE_VALUES[data], np.concatenate([start, np.where(has_left, at - beside, at), at]),
            np.concatenate([end + length, at + ANCHOR, at + ANCHOR + has_right * beside])), 3)
        part = (anchor >> np.uint64(20)) % np.uint64(PARTS) * np.uint64(2**64 // PARTS)
        found.append((anchor, part + mix(whole + (end - start).astype(np.uint64)) // np.uint64(PARTS),
                      np.where(has_left, left, 0), np.where(has_right, right, 0),
                      first + text, start - bounds[text], end - bounds[text]))
    if not found:
        return Fragments(*[np.zeros(0, np.uint64)] * 4, *[np.zeros(0, np.int64)] * 3)
    return Fragments(*(np.concatenate(x) for x in zip(*found)))


def _split_ties(ranks: np.ndarray, keys: np.ndarray) -> None:
    """Order suffixes of equal rank by their keys, in place.

    A rank is the number of suffixes before its group, so groups of one, which
    most are after a few bytes, need no more work.
    """
    size = np.bincount(ranks, minlength=len(ranks))
    tied = np.flatnonzero(size[ranks] > 1)
    order = tied[np.argsort((ranks[tied] << 32) | keys[tied])]  # an index has fewer than 2**31 bytes
    group, key, place = ranks[order], keys[order], np.arange(len(order))
    first = np.diff(group, prepend=-1) != 0
    new = first | np.append(True, key[1:] != key[:-1])[: len(order)]
    ranks[order] = (group + np.maximum.accumulate(np.where(new, place, 0))
                    - np.maximum.accumulate(np.where(first, place, 0)))


class RunLengthIndex:
    """The run-compressed Burrows-Wheeler transform of some distinct strings.

    Suffixes are sorted by their text, equal ones by their string. A run is a
    stretch of sorted suffixes that follow the same byte and agree in their
    first ``length`` bytes; its end holds one sample, the smallest owner of any
    string with these ``length`` bytes. Beside the runs, only the number of the
    run at each place is kept.
    """

    def __init__(self, strings: list[bytes], owners: np.ndarray, length: int):
        sizes = np.array([len(s) + 1 for s in strings])  # with an end mark
        text = np.frombuffer(b"\xff".join(strings) + b"\xff", dtype=np.uint8) + np.uint8(1)  # the end mark is 0
        n = len(text)
        string = np.repeat(np.arange(len(strings)), sizes)
        left = np.repeat(np.cumsum(sizes), sizes) - np.arange(n)  # bytes up to the end mark, which counts

        def ahead(values: np.ndarray, by: int) -> np.ndarray:
            """The value ``by`` places further on in the same string, or 0."""
            moved = np.zeros_like(values)
            moved[: n - by] = values[by:]
            moved[left <= by] = 0
            return moved

        words = text.astype(np.uint64)
        for by in (1, 2, 4):
            words = (words << np.uint64(8 * by)) | ahead(words, by)
        order = np.argsort(words)
        new = np.append(True, np.diff(words[order]) != 0)
        ranks, span = np.empty(n, dtype=np.int64), 8
        ranks[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
        del words, new
        while True:
            if span < length <= 2 * span:  # equal at both: equal in the first `length` bytes
                near, far = ranks.copy(), ahead(ranks + 1, length - span)
            if span >= length and span >= sizes.max():
                break
            _split_ties(ranks, ahead(ranks + 1, span))
            span *= 2
        _split_ties(ranks, np.arange(n))
        order[ranks] = np.arange(n)

        before = np.where(np.arange(n) == np.cumsum(sizes)[string] - sizes[string], 0, np.roll(text, 1))[order]
        other = np.append(True, (np.diff(near[order]) != 0) | (np.diff(far[order]) != 0))
        first = np.minimum.reduceat(owners[string[order]], np.flatnonzero(other))
        starts = np.flatnonzero(other | (np.diff(before.astype(np.int64), prepend=-1) != 0))
        self.starts = starts
        self.bytes = before[starts]
        self.sample = first[np.cumsum(other)[starts] - 1]
        self.run = np.cumsum(np.bincount(starts, minlength=n), dtype=np.int32) - np.int32(1)
        # where a run's suffixes go when the byte before them is put in front
        size = np.diff(np.append(starts, n))
        by_byte = np.argsort(self.bytes, kind="stable")
        self.target = np.empty_like(starts)
        self.target[by_byte] = np.cumsum(size[by_byte]) - size[by_byte]
        self.sizes, self.length = sizes, length

    def stream(self) -> list[np.ndarray]:
        """Read all strings backwards through the index, side by side.

        Returns for each string the smallest owner of each of its windows of
        ``length`` bytes, from the first window to the last. A window's match
        length is at least ``length``, as its own string is in the index; the
        sample at its run tells whether an earlier owner matches it too.
        """
        windows = self.sizes - self.length
        offsets = np.concatenate([[0], np.cumsum(windows)])
        found = np.empty(offsets[-1], dtype=np.int64)
        live = np.arange(len(self.sizes))
        row = live.copy()  # the suffixes that are an end mark only come first, in order of the strings
        for read in range(self.sizes.max()):
            run = self.run[row]
            at = self.sizes[live] - 1 - read
            whole = at < windows[live]
            found[offsets[live[whole]] + at[whole]] = self.sample[run[whole]]
            more = at > 0
            row = self.target[run[more]] + row[more] - self.starts[run[more]]
            live = live[more]
        return np.split(found, offsets[1:-1])


def drop_repeated_passages(docs: DataFrame, length: int = 50,
                           id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also begins in a
    document with a smaller id.

    Texts are read as UTF-8 bytes. Strings are judged on the texts as they come,
    not on what is left of them, and don't cross documents.

    One index of a whole corpus fits no machine, so fragments of texts are dealt
    to many indexes by an anchor that equal strings share (see ``fragments``).
    Fragments that can't have a repeated window, by a count-min sketch, stay out. A
    group of texts sends each distinct fragment once. The index tells, for each
    window of each fragment, the first document that has it.

    Returns a row for each input row: ``id``, ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed stretches) and ``kept`` (the remaining bytes). A null
    text has no bytes. Rows that share an id don't remove each other's bytes.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    grouped, size = sketches.deal(docs, id_col, text_col)
    shards = sketches.shards_for(size)
    indexes = size // _INDEXED_TOGETHER + 1

    def count(texts: pd.DataFrame) -> pd.DataFrame:
        return sketches.sketch(texts["group"].iloc[0], fragments(texts["text"], length).sides()[0], shards)

    def select(texts: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        all_found = fragments(texts["text"], length)
        sides, of = all_found.sides()
        some = all_found.only(distinct_of(of[sketches.maybe_repeated(sides, replies, shards)]))
        distinct, first, at = first_owners(some.hash, texts["id"].to_numpy()[some.text])
        where = np.unique(at, return_index=True)[1]
        data = [t.encode() for t in texts["text"]]
        strings = [data[t][a: b + length] for t, a, b in zip(some.text[where], some.start[where], some.end[where])]
        shard = (some.anchor[where] % np.uint64(indexes)).astype(np.int64)
        return pd.DataFrame([(texts["group"].iloc[0], int(k), pack(distinct[mine]), pack(first[mine]),
                              b"\xff".join([strings[i] for i in mine]))
                             for k in distinct_of(shard) for mine in [np.flatnonzero(shard == k)]],
                            columns=["group", "shard", "hash", "first", "strings"])

    def index(shard: pd.DataFrame) -> pd.DataFrame:
        hashes = [unpack(h, np.uint64) for h in shard["hash"]]
        own = [unpack(f, np.int64) for f in shard["first"]]
        distinct, first, at = first_owners(np.concatenate(hashes), np.concatenate(own))
        where = np.unique(at, return_index=True)[1]
        strings = [s for group in shard["strings"] for s in group.split(b"\xff")]
        parts = np.split(np.arange(len(distinct)), np.flatnonzero(np.diff(distinct // np.uint64(2**64 // PARTS))) + 1)
        firsts = [f for part in parts
                  for f in RunLengthIndex([strings[i] for i in where[part]], first[part], length).stream()]
        # stretches of windows with the same first document
        sizes = np.array([len(f) for f in firsts])
        windows = np.concatenate(firsts)
        begins = np.concatenate([[0], np.cumsum(sizes)])
        fragment = np.repeat(np.arange(len(firsts)), sizes)
        cut = np.flatnonzero((np.diff(windows, prepend=-1) != 0) | (np.diff(fragment, prepend=-1) != 0))
        of, offset, value = fragment[cut], cut - begins[fragment[cut]], windows[cut]
        bounds = np.searchsorted(of, np.arange(len(firsts) + 1))
        rows = []
        for group, h, f in zip(shard["group"], hashes, own):
            mine = np.searchsorted(distinct, h)
            lengths = bounds[mine + 1] - bounds[mine]
            entry = np.repeat(bounds[mine] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            # fragments of which no window has an earlier owner than the group itself aren't sent
            news = np.logical_or.reduceat(value[entry] < np.repeat(f, lengths), np.cumsum(lengths) - lengths)
            send = np.repeat(news, lengths)
            if news.any():
                rows.append((group, pack(np.repeat(h, lengths)[send]), pack(offset[entry][send].astype(np.uint16)),
                             pack(value[entry][send])))
        return pd.DataFrame(rows, columns=["group", "hash", "offset", "first"])

    def remove(texts: pd.DataFrame, found: pd.DataFrame) -> pd.DataFrame:
        own = fragments(texts["text"], length)
        ids = texts["id"].to_numpy()
        distinct, first, _ = first_owners(own.hash, ids[own.text])
        known = [np.concatenate([unpack(x, kind) for x in found[c]] or [np.zeros(0, kind)])
                 for c, kind in (("hash", np.uint64), ("offset", np.uint16), ("first", np.int64))]
        rest = np.ones(len(distinct), dtype=bool)
        rest[np.searchsorted(distinct, known[0])] = False  # answers are about this group's own fragments
        hashes, offsets, firsts = (np.concatenate(x) for x in zip(
            known, (distinct[rest], np.zeros(rest.sum(), np.uint16), first[rest])))
        order = np.lexsort((offsets, hashes))
        hashes, offsets, firsts = hashes[order], offsets[order].astype(np.int64), firsts[order]
        low, high = (np.searchsorted(hashes, own.hash, side=side) for side in ("left", "right"))
        times = high - low
        entry = np.repeat(low - np.cumsum(times) + times, times) + np.arange(times.sum())
        of = np.repeat(np.arange(len(times)), times)
        begin = own.start[of] + offsets[entry]
        last = np.append(entry[1:] != entry[:-1] + 1, True) | np.append(of[1:] != of[:-1], True) if len(of) else of
        end = np.where(last, own.end[of] + 1, np.append(begin[1:], 0)) if len(of) else of
        repeated = firsts[entry] < ids[own.text[of]]
        text, begin, end = own.text[of][repeated], begin[repeated], end[repeated] - 1 + length
        bounds = np.searchsorted(text, np.arange(len(texts) + 1))
        rows = []
        for i, t in enumerate(texts["text"]):
            data = t.encode()
            mine = slice(bounds[i], bounds[i + 1])
            removed = spans = 0
            kept = data
            if mine.start < mine.stop:
                a, b = begin[mine], np.maximum.accumulate(end[mine])
                new = np.append(True, a[1:] > b[:-1])
                a, b = a[new], b[np.append(new[1:], True)]
                removed, spans = int((b - a).sum()), len(a)
                kept = b"".join([data[x:y] for x, y in zip([0, *b], [*a, len(data)])])
            rows.append((ids[i], len(data), removed, spans, kept))
        return pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    by_group = grouped.groupBy("group")
    replies = sketches.merge(by_group.applyInPandas(count, "group long, shard int, slots binary"))
    some = by_group.cogroup(replies.groupBy("group")).applyInPandas(
        select, "group long, shard long, hash binary, first binary, strings binary")
    found = some.groupBy("shard").applyInPandas(index, "group long, hash binary, offset binary, first binary")
    return (by_group.cogroup(found.groupBy("group"))
            .applyInPandas(remove, "id long, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumn("id", F.when(F.col("id") != LAST_ID, F.col("id"))))
