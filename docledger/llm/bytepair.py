"""Byte-level byte-pair encoding and decoding of whole texts.

A vocabulary of this kind merges bytes within pieces of text only: contractions,
runs of letters, of numbers or of signs with the space before them, and blanks.
Of several blanks in a row, the last stays apart if something follows. Only this
rule looks ahead, which slows a search for pieces several times. So such blanks
are cut out first, and all other text is split by a pattern without it.
"""

from __future__ import annotations

import base64
import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column
from pyspark.sql import functions as F

from docledger.llm.encoding import _bytes_by_sign

#: Characters that are worked on at once, about.
PART = 2**18

#: Pieces of a text in which no blank stands before another or at the end.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s"
# Unicode's white space; Python's own class holds four control characters more
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BLANKS = re.compile(rf"([{_BLANK}]+)(?![^{_BLANK}])")

_ENCODERS: dict[str, "PairEncoder"] = {}


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes with their ids, of a rank file or a tokenizer's JSON whose ids follow the merges."""
    with open(path, "rb") as file:
        if not path.endswith(".json"):
            return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        model, sign = json.load(file)["model"], _bytes_by_sign()
    return {bytes(sign[c] for c in token): rank for token, rank in model["vocab"].items()}


class PairEncoder:
    """Encodes texts with a byte-level vocabulary and keeps the merged runs of blanks.

    Strings of special tokens are ordinary text. The cache is emptied at
    ``cache_size`` runs, which bounds the memory of a task.
    """

    def __init__(self, path: str, cache_size: int = 10_000):
        ranks = read_ranks(path)
        tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        self.path = path
        self.lengths = np.array([len(t) for t in tokens], dtype=np.int32)
        self.flat = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.places = np.cumsum(self.lengths, dtype=np.int64) - self.lengths
        self.cache: dict[str, bytes] = {}
        self.cache_size = cache_size

    @cached_property
    def merges(self) -> tuple:
        """Encode text between runs of blanks, and such a run; decoding doesn't need them."""
        import tiktoken

        ranks = read_ranks(self.path)
        # arrays of ids are only returned by encodings with a special token; it is never looked for
        special = {"<|endoftext|>": len(self.lengths)}
        return tuple(tiktoken.Encoding("pieces", pat_str=pattern, mergeable_ranks=ranks, special_tokens=special)
                     for pattern in (PIECES, r"\s+"))

    def _blanks(self, run: str) -> bytes:
        if run not in self.cache:
            if len(self.cache) >= self.cache_size:
                self.cache.clear()
            self.cache[run] = self.merges[1].encode_to_numpy(run, disallowed_special=()).tobytes()
        return self.cache[run]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit numbers."""
        between, found = self.merges[0].encode_to_numpy, []
        for text in texts:
            parts = _BLANKS.split(text)  # every second one is a run of blanks
            ids = [between(part, disallowed_special=()).tobytes() for part in parts[::2]]
            for i, run in enumerate(parts[1::2]):
                ids[i] += self._blanks(run)
            found.append(b"".join(ids))
        return found

    def offsets(self, ids: np.ndarray) -> np.ndarray:
        """Where each token's bytes begin, over all texts in a row."""
        ends = np.cumsum(self.lengths[ids], dtype=np.int64)
        return ends - self.lengths[ids]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> bytes:
        """The bytes of tokens, each put at its offset."""
        lengths = self.lengths[ids]
        source = np.repeat(self.places[ids] - offsets, lengths)
        return self.flat[source + np.arange(len(source))].tobytes()


def pair_encoder(path: str) -> PairEncoder:
    """The encoder of this Python process for a vocabulary file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = PairEncoder(path)
    return _ENCODERS[path]


def in_slices(sizes: list[int], most: int = PART) -> Iterator[tuple[int, int]]:
    """Runs of rows that hold about ``most`` together; a larger row is a run of its own."""
    start = held = 0
    for i, size in enumerate(sizes):
        if i > start and held + size > most:
            yield start, i
            start, held = i, 0
        held += size
    if start < len(sizes):
        yield start, len(sizes)


def _lists(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(lengths)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.astype(np.int32, copy=False)))


def encode(text: Column, path: str) -> Column:
    """A text's tokens: ``ids``, and ``offsets``, where the bytes of each begin in the text.

    Null counts as empty, and an empty text has no tokens. ``path`` names a rank
    file or a tokenizer's JSON, which every executor can read.
    """

    @F.arrow_udf("struct<ids: array<int>, offsets: array<int>>")
    def batchwise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = pair_encoder(path)
        for batch in batches:
            for a, b in in_slices(compute.binary_length(batch).fill_null(0).to_pylist()):
                found = encoder.encode([t or "" for t in batch[a:b].to_pylist()])
                lengths = np.array([len(f) // 4 for f in found])
                ids = np.frombuffer(b"".join(found), dtype=np.int32)
                offsets = np.append(encoder.offsets(ids), 0)
                begin = offsets[np.cumsum(lengths) - lengths]
                yield pa.StructArray.from_arrays(
                    [_lists(ids, lengths), _lists(offsets[:-1] - np.repeat(begin, lengths), lengths)], ["ids", "offsets"])

    return batchwise(text)


def decode(ids: Column, offsets: Column, path: str) -> Column:
    """The bytes of a text from its tokens and their ``offsets``; null where either is null."""

    @F.arrow_udf("binary")
    def batchwise(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        encoder = pair_encoder(path)
        for tokens, places in batches:
            for start, end in in_slices(compute.list_value_length(tokens).fill_null(0).to_pylist()):
                yield pa.array([None if not (a.is_valid and b.is_valid) else encoder.decode(
                    a.values.to_numpy(zero_copy_only=False), b.values.to_numpy(zero_copy_only=False))
                    for a, b in zip(tokens[start:end], places[start:end])], type=pa.binary())

    return batchwise(ids, offsets)
