"""Scores of words, against a sum over every way to cut them."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from docledger.llm.language import PieceModel, _key, identify, word_scores


def made_model(pieces, rare):
    keys = np.array([_key(p) for p in pieces], dtype=np.uint64)
    order = np.argsort(keys)
    chances = np.array([pieces[p] for p in pieces])
    return PieceModel(["a", "b"], keys[order], np.concatenate([chances[order], [[rare, rare]]]), max(map(len, pieces)))


def total(word, pieces, rare, language):
    """The probability of a word: each first piece times all that may follow."""
    if not word:
        return 1.0
    first = pieces.get(word[0], (rare, rare))[language] * total(word[1:], pieces, rare, language)
    return first + sum(pieces[word[:n]][language] * total(word[n:], pieces, rare, language)
                       for n in range(2, len(word) + 1) if word[:n] in pieces)


def test_scores_sum_over_all_segmentations():
    pieces = {"▁": (.1, .2), "▁t": (.05, .01), "h": (.1, .1), "he": (.2, .01), "the": (.1, .3), "e": (.3, .1), "t": (.1, .2), "▁the": (.2, .1)}
    words = ["▁the", "▁t", "▁", "▁thethe", "▁xhe", "▁hhhh", "▁the"]
    found = word_scores(words, made_model(pieces, 1e-4))
    assert found == pytest.approx(np.log([[total(w, pieces, 1e-4, i) for i in (0, 1)] for w in words]))


def test_odd_texts_have_a_defined_result(spark):
    model = spark.sparkContext.broadcast(made_model({"▁": (.1, .2), "h": (.3, .1)}, 1e-12))
    texts = [None, "", "½ ① Ⅷ 12", "x" * 5000, "h", "½h"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    found = [r.found for r in rows.select("i", identify(F.col("text"), model).alias("found")).orderBy("i").collect()]
    assert [f.lang_pred for f in found] == ["und"] * 3 + ["b", "a", "a"]
    assert all(0 <= f.score <= 1 for f in found) and found[4].score == found[5].score == pytest.approx(0.6)
