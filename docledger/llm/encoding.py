"""Token ids of whole texts, with a cache of words."""

from __future__ import annotations

import json
import os
import string
from array import array

_ENCODERS: dict[str, "WordEncoder"] = {}
#: Signs that may follow a word and are encoded apart from it. The apostrophe isn't one: it can begin a token.
_SIGNS = string.punctuation.replace("'", "")
_WORD_END = "</w>"
#: Stands for the word end among bytes; UTF-8 never has it.
_WORD_END_BYTE = b"\xff"


def _bytes_by_sign() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary: printable
    Latin-1 characters stand for themselves, the others follow from U+0100 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


class WordEncoder:
    """Encodes texts with a lower-casing byte-pair tokenizer that marks word ends.

    Such a tokenizer drops white space and never joins characters across it, so
    a text's ids are those of its words in a row, and each distinct word has to
    be encoded only once. Words of plain letters go through ``tiktoken``, which
    applies the same merges several times faster; all others go through
    ``tokenizers``. Strings of special tokens are ordinary text. Ids are
    little-endian unsigned 32-bit numbers. The cache is emptied at
    ``cache_size`` words, which bounds the memory of a task.
    """

    def __init__(self, path: str, cache_size: int = 200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use all cores
        import tiktoken
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            model = json.load(file)["model"]
        if model.get("end_of_word_suffix") != _WORD_END:
            raise ValueError(f"{path} has no byte-pair model with word ends")
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.cache: dict[bytes, bytes] = {}
        self.cache_size = cache_size

        sign = _bytes_by_sign()
        tokens = {}
        for token, token_id in model["vocab"].items():
            stem = token.removesuffix(_WORD_END)
            if all(c in sign for c in stem) and not (stem.startswith("<|") and stem.endswith("|>")):
                raw = bytes(sign[c] for c in stem)
                tokens[raw + _WORD_END_BYTE if stem != token else raw] = token_id
        # single bytes come first, then a byte with its word end, then merges by age
        ranked = sorted(tokens, key=lambda t: (len(t) > 1, len(t.removesuffix(_WORD_END_BYTE)) > 1, tokens[t]))
        self.ids = [tokens[t].to_bytes(4, "little") for t in ranked]
        self.merges = tiktoken.Encoding("words", pat_str=r"\S+", special_tokens={},
                                        mergeable_ranks={t: rank for rank, t in enumerate(ranked)})

    def _letters(self, word: str) -> bytes:
        ids = self.ids
        return b"".join([ids[r] for r in self.merges._core_bpe.encode_single_piece(
            word.encode() + _WORD_END_BYTE)])

    def _other(self, word: str) -> bytes:
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def _encode_word(self, word: str) -> bytes:
        lower = word.lower()
        letters = lower.rstrip(_SIGNS)
        # beyond Latin letters, normal forms may differ
        if not letters.isalpha() or not (letters.isascii() or max(letters) < "ɐ"):
            return self._other(word)
        cache = self.cache
        if (key := letters.encode()) not in cache:
            cache[key] = self._letters(letters)
        if len(letters) == len(lower):
            return cache[key]
        signs = lower[len(letters):]
        if (rest := signs.encode()) not in cache:
            cache[rest] = self._other(signs)
        return cache[key] + cache[rest]

    def encode(self, text: str | None) -> bytes:
        words = (text or "").encode().split()
        cache = self.cache
        try:
            return b"".join([cache[w] for w in words])
        except KeyError:
            if len(cache) > self.cache_size:
                cache.clear()
            for w in words:
                if w not in cache:
                    cache[w] = self._encode_word(w.decode())
            return b"".join([cache[w] for w in words])


def encoder(path: str) -> WordEncoder:
    """The encoder of this Python process for a tokenizer file."""
    if path not in _ENCODERS:
        _ENCODERS[path] = WordEncoder(path)
    return _ENCODERS[path]
