"""Which tokens of two tokenizers cover the same text, and how often they meet.

Both tokenizers start anew at a space behind a non-blank, so a text's alignment is
that of its words in a row. New words are aligned together: a group of tokens ends
wherever tokens of both end at the same byte.

How many documents hold a pair of tokens is counted over the whole corpus. Blocks
of a few megabytes of text send each distinct pair once, and get its count back.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, compress, count, islice, pairwise

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docledger.llm.bytepair import in_slices, pair_encoder
from docledger.llm.sketches import distinct_of
from docledger.session import materialized

#: Bytes of text in a block, about.
BLOCK_BYTES = 4 * 2**20
#: Characters that are aligned at once, about.
PART = 2**19
#: Words that a task remembers.
WORDS = 250_000
#: New words that the second tokenizer gets as one text: it sorts merges, so long texts cost more.
TOGETHER = 50

_SPACE = "▁"  # stands for a space in the second vocabulary
_WORD_ENDS = re.compile(r"(?<=\S) ")
_SPACE_BEHIND_BLANK = re.compile(r"\s ")
_ALIGNERS: dict[tuple[str, str], "Aligner"] = {}
RESULT = ("id string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups string")


def _ragged(first: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of numbers that begin at ``first``, in a row."""
    ends = np.cumsum(lengths)
    return np.repeat(first - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _joined(words: list[str], cuts: list[int]) -> list[str]:
    """The words between cuts as texts."""
    return [" ".join(words[a:b]) for a, b in pairwise(cuts) if a < b]


def words_in(text: str) -> list[str]:
    """Cut a text at each space behind a non-blank; an empty one has no words."""
    if text[:1] == " " or _SPACE_BEHIND_BLANK.search(text):
        return _WORD_ENDS.split(text)
    return text.split(" ") if text else []  # the same words in a fraction of the time


class Aligner:
    """Aligns a byte-level vocabulary (A) with a sentencepiece model (B), word by word."""

    def __init__(self, a_file: str, b_file: str, write: bool = True):
        from sentencepiece import SentencePieceProcessor

        self.a = pair_encoder(a_file)
        self.b = SentencePieceProcessor(model_file=b_file)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        if any(_SPACE in p.lstrip(_SPACE) for p in pieces):
            raise ValueError(f"{b_file} has pieces that go on behind a space")
        self.b_tokens = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(_SPACE, " ").encode()
                         for i, p in enumerate(pieces)]
        self.b_lengths = np.array([len(t) for t in self.b_tokens], dtype=np.int64)
        self.write = write
        if write:  # ids as text, followed by another of the group, or not
            self.names = [np.array([[f"{i}{end}" for i in range(n)] for end in ends], dtype=object)
                          for n, ends in ((len(self.a.lengths), ",|"), (len(pieces), ",;"))]
        self.all_pairs = len(self.a.lengths) * len(pieces)
        self.space = self.b.piece_to_id(_SPACE)
        self.forget()

    def forget(self) -> None:
        #: Words are numbered as they are met.
        self.numbers: defaultdict[str, int] = defaultdict(count().__next__)
        self.groups: list[str] = []
        #: Per word: tokens of A and B, groups, links; -1 where the tokens' bytes aren't the word's.
        self.sizes = np.empty((0, 4), dtype=np.int64)
        self.pairs = np.empty(0, dtype=np.int64)

    def learn(self, words: list[str]) -> None:
        """Align the words that were numbered last."""
        # tokens go on from a blank into the next word, so a text has to end there
        stops = [i for i, w in enumerate(words, 1) if not w or w[-1].isspace()]
        a = np.frombuffer(b"".join(self.a.encode([" " + t for t in _joined(words, [0, *stops, len(words)])])), dtype=np.uint32)
        a = a.astype(np.int64)
        ids_b, good = self._encode_b(words, sorted({*range(0, len(words), TOGETHER), *stops, len(words)}))
        b = np.fromiter(chain.from_iterable(ids_b), dtype=np.int64)
        ends = np.cumsum(np.fromiter(map(len, map(str.encode, words)), dtype=np.int64, count=len(words)) + 1)
        to_a = np.searchsorted(np.cumsum(self.a.lengths[a], dtype=np.int64), ends) + 1  # where each word's tokens end
        sizes, groups = np.full((len(words), 4), -1), [""] * len(words)
        if not good.all():
            n_a = np.diff(to_a, prepend=0)
            a, to_a = a[np.repeat(good, n_a)], np.cumsum(n_a[good])
        if len(a):
            ends_a, ends_b = np.cumsum(self.a.lengths[a], dtype=np.int64), np.cumsum(self.b_lengths[b])
            # A token overlaps the B tokens from the one that holds its first byte to the one that holds its last
            over = np.searchsorted(ends_b, ends_a)
            last_a, last_b = ends_b[over] == ends_a, np.zeros(len(b), dtype=bool)
            last_b[over[last_a]] = True
            first = np.append(0, (over + last_a)[:-1])
            links = over - first + 1
            pairs = np.repeat(a, links) * len(self.b_tokens) + b[_ragged(first, links)]
            to_b = over[to_a - 1] + 1
            totals = np.column_stack([to_a, to_b, np.cumsum(last_a)[to_a - 1], np.cumsum(links)[to_a - 1]])
            sizes[good] = np.diff(totals, axis=0, prepend=0)
            if self.write:
                for i, text in zip(np.flatnonzero(good).tolist(), self._written(a, b, last_a, last_b, to_a + to_b)):
                    groups[i] = text
            self.pairs = np.concatenate([self.pairs, pairs])
        self.groups += groups
        self.sizes = np.concatenate([self.sizes, sizes])

    def _encode_b(self, words: list[str], cuts: list[int]) -> tuple[list[list[int]], np.ndarray]:
        """B's tokens of the words between cuts, and which words they render; the others get none."""
        texts, good = _joined(words, cuts), np.ones(len(words), dtype=bool)
        found = [ids or [self.space] for ids in self.b.encode(texts, num_threads=1)]  # an empty text gets no space
        if self._rendered(found) != (" " + " ".join(texts)).encode():
            for k, text in enumerate(texts):
                if self._rendered([found[k]]) != (" " + text).encode():
                    own = words[cuts[k]: cuts[k + 1]]
                    ids = [i or [self.space] for i in self.b.encode(own, num_threads=1)]
                    fits = [self._rendered([i]) == (" " + w).encode() for i, w in zip(ids, own)]
                    good[cuts[k]: cuts[k + 1]] = fits
                    found[k] = [*chain.from_iterable(compress(ids, fits))]
        return found, good

    def _rendered(self, ids: list[list[int]]) -> bytes:
        return b"".join(map(self.b_tokens.__getitem__, chain.from_iterable(ids)))

    def _written(self, a, b, last_a, last_b, ends) -> Iterator[str]:
        """Each word's groups as text: ids of A, a bar, ids of B; semicolons part the groups."""
        # tokens of A stand behind the B tokens of earlier groups, those of B behind the A tokens of their own
        behind_b, behind_a = np.flatnonzero(last_b) + 1, np.flatnonzero(last_a) + 1
        texts = np.empty(len(a) + len(b), dtype=object)
        texts[np.arange(len(a)) + np.append(0, behind_b)[np.cumsum(last_a) - last_a]] = self.names[0][last_a.astype(int), a]
        texts[np.arange(len(b)) + behind_a[np.cumsum(last_b) - last_b]] = self.names[1][last_b.astype(int), b]
        texts, at = texts.tolist(), 0
        for end in ends.tolist():
            yield "".join(texts[at: end])[:-1]
            at = end

    def words_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of all words, and how many each text has; none where a token's bytes differ."""
        split = [words_in(t) for t in texts]
        if len(self.numbers) > WORDS:
            self.forget()
        known = len(self.numbers)
        counts = np.array([len(words) for words in split], dtype=np.int64)
        found = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), dtype=np.int64, count=counts.sum())
        if new := len(self.numbers) - known:
            self.learn([*islice(reversed(self.numbers), new)][::-1])
        if (bad_words := self.sizes[:, 0] < 0).any():
            text = np.repeat(np.arange(len(texts)), counts)
            bad = np.zeros(len(texts), dtype=bool)
            bad[text[bad_words[found]]] = True
            return found[~bad[text]], np.where(bad, 0, counts)
        return found, counts

    def pairs_of(self, words: np.ndarray) -> np.ndarray:
        """The linked pairs of words in a row."""
        links = np.maximum(self.sizes[:, 3], 0)
        return self.pairs[_ragged((np.cumsum(links) - links)[words], links[words])]


def aligner(a_file: str, b_file: str, write: bool = True) -> Aligner:
    """The aligner of this Python process for two vocabulary files. One that doesn't write groups is faster."""
    if (known := _ALIGNERS.get((a_file, b_file))) is None or known.write != write:
        known = _ALIGNERS[a_file, b_file] = Aligner(a_file, b_file, write)
    return known


def _in_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Number blocks of neighbouring texts: the task's number, then the block's."""
    block, held = TaskContext.get().partitionId() << 32, 0
    for batch in batches:
        numbers = []
        for text in batch["text"]:
            held += len(text)
            numbers.append(block)
            if held > BLOCK_BYTES:
                block, held = block + 1, 0
        yield batch.assign(block=numbers)


def _distinct_pairs(found: Aligner, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of some texts, and in how many of them each is."""
    held = [np.empty(0, dtype=np.int64)]
    for a, b in in_slices([len(t) for t in texts], PART):
        words, n = found.words_of(texts[a:b])
        own = distinct_of(np.repeat(np.arange(b - a), n) * len(found.numbers) + words)  # a word counts once in a text
        text, words = own // len(found.numbers), own % len(found.numbers)
        pairs = found.pairs_of(words) + np.repeat(text, found.sizes[words, 3]) * found.all_pairs
        held.append(distinct_of(pairs) % found.all_pairs)
    pairs = np.sort(np.concatenate(held))
    first = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[: len(pairs)])
    return pairs[first], np.diff(first, append=len(pairs))


def align_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Align the tokens of two tokenizers in every text.

    A is a byte-level vocabulary and encodes a space and the text; B is a
    sentencepiece model that adds this space itself. Tokens end together at the
    end of each group. A token of A and one of B are linked where their bytes
    overlap; a pair's count is the number of documents that hold it linked.

    Returns ``id``, the numbers of tokens, groups and links, ``n_best`` (links
    whose count is the highest of their A token), ``count_sum`` (over links) and
    ``groups`` (``a1,a2|b1;a3|b2,b3``). A text that is null or empty, or that B's
    tokens don't render byte for byte, has no tokens: its numbers are 0 and
    ``groups`` is empty. Rows stay apart whatever ids or texts repeat; other
    columns are ignored. A single text is aligned in one piece.
    """
    kept = docs.select(F.col(id_col).cast("string").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    kept = materialized(kept.mapInPandas(_in_blocks, "id string, text string, block long"))

    def held_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = aligner(a_file, b_file, write=False)
        for batch in batches:
            for block, texts in batch.groupby("block", sort=False)["text"]:
                pairs, counts = _distinct_pairs(found, texts.tolist())
                yield pd.DataFrame({"block": block, "pair": pairs, "documents": counts})

    pairs = materialized(kept.mapInPandas(held_pairs, "block long, pair long, documents long"))
    counted = pairs.groupBy("pair").agg(F.sum("documents").alias("n"))
    n_b = _vocabulary_size(b_file)
    of_token = Window.partitionBy(F.expr(f"pair div {n_b}"))  # at most the size of B's vocabulary
    counted = counted.withColumn("best", F.col("n") == F.max("n").over(of_token))
    answers = pairs.select("block", "pair").distinct().join(counted, "pair")

    def align(texts: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        found = aligner(a_file, b_file)
        answers = answers.sort_values("pair")
        known, counts, best = (answers[c].to_numpy() for c in ("pair", "n", "best"))
        parts = []
        rows = texts["text"].tolist()
        for a, b in in_slices([len(t) for t in rows], PART):
            words, n = found.words_of(rows[a:b])
            distinct, at = np.unique(words, return_inverse=True)
            links = found.sizes[distinct, 3]
            place = np.searchsorted(known, found.pairs_of(distinct))
            word = np.repeat(np.arange(len(distinct)), links)
            sums = [np.bincount(word, weights=v[place], minlength=len(distinct)).astype(np.int64) for v in (best, counts)]
            values = np.column_stack([found.sizes[distinct], *sums])[at]
            ends = np.cumsum(n)
            total = np.vstack([np.zeros((1, 6), dtype=np.int64), np.cumsum(values, axis=0)])
            written = [found.groups[w] for w in words.tolist()]
            part = pd.DataFrame(total[ends] - total[ends - n],
                                columns=["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"])
            part["groups"] = [";".join(written[e - k: e]) for e, k in zip(ends.tolist(), n.tolist())]
            parts.append(part)
        out = pd.concat(parts, ignore_index=True)
        out.insert(0, "id", texts["id"].to_numpy())
        return out

    aligned = kept.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(align, RESULT)
    return aligned.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType))


def _vocabulary_size(b_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=b_file).get_piece_size()
