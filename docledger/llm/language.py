"""Language identification by unigram pieces, summed over all segmentations."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = re.compile(r"[^\W\d_]+")
#: Longer runs of letters are scored in parts of this many letters.
PART = 32
UNKNOWN = "und"
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceModel:
    """Probabilities of a vocabulary's pieces in each language.

    ``keys`` are sorted hashes of the pieces, ``chances`` has a row for each and
    a last one for single letters that are no piece.
    """

    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    longest: int


def _letters(words: list[str]) -> np.ndarray:
    """Code points of equally long words, a row for each."""
    return np.array(words, dtype=f"U{len(words[0])}").view(np.uint32).reshape(len(words), -1).astype(np.uint64)


def _extend(key: np.ndarray, letter: np.ndarray) -> np.ndarray:
    key = (key ^ letter) * _MULTIPLIER
    return key ^ (key >> np.uint64(32))


def _key(piece: str) -> int:
    key = np.zeros(1, dtype=np.uint64)
    for letter in piece:
        key = _extend(key, np.array([ord(letter)], dtype=np.uint64))
    return int(key[0])


def word_scores(words: list[str], model: PieceModel) -> np.ndarray:
    """Log probability of each word in each language, over all ways to cut it into pieces.

    ``words`` begin with the vocabulary's word mark. The forward sums run over
    words of one length at a time.
    """
    scores = np.empty((len(words), len(model.languages)))
    lengths = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        letters = _letters([words[i] for i in rows])
        sums = np.zeros((length + 1, len(rows), len(model.languages)))
        sums[0] = 1
        scale = np.zeros(sums.shape[1:])
        for start in range(length):
            if (small := sums[start] < 1e-100).any():  # products of many rare pieces would become zero
                by = np.where(small, sums[start], 1)
                sums[start:] /= by
                scale += np.log(by)
            key = np.zeros(len(rows), dtype=np.uint64)
            for end in range(start + 1, min(length, start + model.longest) + 1):
                key = _extend(key, letters[:, end - 1])
                at = np.searchsorted(model.keys, key)
                known = model.keys[np.minimum(at, len(model.keys) - 1)] == key
                if end == start + 1:
                    sums[end] += sums[start] * model.chances[np.where(known, at, len(model.keys))]
                elif known.any():
                    sums[end][known] += sums[start][known] * model.chances[at[known]]
        scores[rows] = np.log(sums[length]) + scale
    return scores


def _parts(text: str | None) -> list[str]:
    words = WORD.findall((text or "").lower())
    if not all(map(str.isalpha, words)):  # the pattern takes signs such as ½ and Ⅷ for letters
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if any(len(w) > PART for w in words):
        return [w[i: i + PART] for w in words for i in range(0, len(w), PART)]
    return words


def fit_pieces(labelled: DataFrame, vocabulary_file: str, max_rows: int = 5_000, smoothing: float = 0.1,
               id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> PieceModel:
    """Learn the piece probabilities of each language from labelled documents.

    The pieces are those of a public vocabulary; only how often each language
    uses them is learned, from at most about ``max_rows`` documents, chosen by a
    hash of their id. Rows without a language or a text teach nothing.
    """
    from sentencepiece import SentencePieceProcessor

    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull())
    rows = max(1, usable.count())
    drawn = F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < F.lit(1_000_000 * max_rows / rows)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        vocabulary = SentencePieceProcessor(model_file=vocabulary_file)
        for batch in batches:
            used: dict[str, Counter] = {}
            for lang, text in zip(batch["lang"], batch["text"]):
                used.setdefault(lang, Counter()).update(_parts(text))
            for lang, words in used.items():
                pieces: Counter = Counter()
                for ids, n in zip(vocabulary.encode(list(words), num_threads=1), words.values()):
                    for i in ids:
                        pieces[i] += n
                yield pd.DataFrame({"lang": lang, "piece": list(pieces), "n": list(pieces.values())})

    counted = (usable.where(drawn).select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
               .mapInPandas(count, "lang string, piece int, n long")
               .groupBy("lang", "piece").agg(F.sum("n").alias("n"))).toPandas()  # languages x vocabulary at most

    vocabulary = SentencePieceProcessor(model_file=vocabulary_file)
    languages = sorted(counted["lang"].unique())
    size = vocabulary.vocab_size()
    counts = np.full((size + 1, len(languages)), smoothing)
    np.add.at(counts, (counted["piece"].to_numpy(dtype=np.int64),
                       np.searchsorted(languages, counted["lang"]) if languages else []), counted["n"])
    chances = counts / counts.sum(axis=0)
    pieces = [vocabulary.id_to_piece(i) for i in range(size)]
    plain = [i for i in range(size) if not (vocabulary.is_control(i) or vocabulary.is_unknown(i)
                                            or vocabulary.is_byte(i)) and len(pieces[i]) <= PART]
    keys = np.array([_key(pieces[i]) for i in plain], dtype=np.uint64)
    order = np.argsort(keys)
    # a letter outside the vocabulary tells nothing, so it is equally likely everywhere
    rare = np.full((1, len(languages)), chances.min() if languages else 1.0)
    return PieceModel(languages, keys[order], np.concatenate([chances[plain][order], rare]),
                      max(len(pieces[i]) for i in plain))


def identify(text: Column, model, cache_size: int = 400_000) -> Column:
    """Predict a text's language: a struct of ``lang_pred`` and ``score``.

    ``model`` is a broadcast ``PieceModel``. The score is the posterior
    probability of the predicted language, all languages being equally likely
    beforehand. Texts that are null or have no letter get ``und`` and 0; so do
    all texts if the model has seen no language. Scores of words are kept
    between batches of a task, up to ``cache_size`` of them.
    """

    @F.pandas_udf("lang_pred string, score double")
    def batchwise(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        m = model.value
        index: dict[str, int] = {}
        table = np.empty((0, len(m.languages)))
        for batch in texts:
            found = [_parts(t) if m.languages else [] for t in batch]
            if len(index) > cache_size:
                index, table = {}, table[:0]
            new = list({w for words in found for w in words}.difference(index))
            if new:
                index.update(zip(new, range(len(index), len(index) + len(new))))
                table = np.concatenate([table, word_scores(["▁" + w for w in new], m)])
            rows = []
            for words in found:
                if not words:
                    rows.append((UNKNOWN, 0.0))
                    continue
                total = table[[index[w] for w in words]].sum(axis=0)
                best = int(total.argmax())
                rows.append((m.languages[best], float(1 / np.exp(total - total[best]).sum())))
            yield pd.DataFrame(rows, columns=["lang_pred", "score"])

    return batchwise(text)
