"""Byte-level encoding and the alignment of two tokenizers, against the libraries themselves."""

import random
import re
import sys
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from docledger.llm import alignment, bytepair

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ODD = ["", " ", "  ", " a", "a ", "a  b\n\n c", "don't I'LL 's ''s !'s 'red", "a▁b", "<s> <|endoftext|>", "\x00\x1c\x85　x",
       "漢字 한국 \U00016d40 é", "x" * 5000, "1Ⅷ² ½"]


@pytest.fixture(scope="session")
def library(tokenizers):
    import tiktoken

    return tiktoken.Encoding("own", pat_str=PATTERN, special_tokens={},
                             mergeable_ranks=bytepair.read_ranks(tokenizers("byte_bpe_50k.tiktoken")))


@pytest.fixture(scope="session")
def texts(spark, rows):
    """The shared rows and odd ones, with clashing column names, repeated rows and ids, and nulls."""
    return spark.createDataFrame([(i, t, 1, "k") for i, t in rows + [(3, t) for t in ODD]],
                                 "doc_id long, text string, ids int, groups string").repartition(3)


def test_pieces_equal_the_split_pattern(tokenizers, library):
    draw = random.Random(3)
    parts = ["'", "s", "t", "re", "ve", "ll", "m", "d", "S", "é", "1", "²", "!", "''", " ", "  ", "\n", "\t", "　", "\x1c", "\x85", "漢"]
    made = ODD + ["".join(draw.choices(parts, k=draw.randint(0, 12))) for _ in range(20_000)]
    encoder = bytepair.PairEncoder(tokenizers("byte_bpe_50k.tiktoken"), cache_size=100)
    found = encoder.encode(made) + encoder.encode(made[:50])
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [library.encode_ordinary(t) for t in made + made[:50]]


def test_new_words_cost_no_python_calls(tokenizers):
    draw = random.Random(4)  # made-up words, nearly all of them new
    made = [" ".join("".join(draw.choices(["th", "er", "on", "a", "é", "s"], k=9)) for _ in range(2000)) for _ in range(5)]
    encoder = bytepair.PairEncoder(tokenizers("byte_bpe_50k.tiktoken"))
    encoder.encode(["x"])
    calls = []
    sys.setprofile(lambda frame, event, function: calls.append(event))
    try:
        encoder.encode(made)
    finally:
        sys.setprofile(None)
    assert len(calls) < 500


def test_blanks_of_any_number_are_encoded(tokenizers, library):
    encoder = bytepair.PairEncoder(tokenizers("byte_bpe_50k.tiktoken"), cache_size=1)
    made = [f"{a}{b * n}{c}" for a in ("", "x") for b in (" ", "\n", " \t") for n in (1, 2, 999) for c in ("", "x", "'s", " 1")]
    assert [np.frombuffer(f, "<u4").tolist() for f in encoder.encode(made)] == [library.encode_ordinary(t) for t in made]
    ids = np.frombuffer(encoder.encode([" " * 2_000_000 + "x"])[0], "<u4")
    assert encoder.decode(ids, encoder.offsets(ids)) == b" " * 2_000_000 + b"x"


def test_decoding_gives_the_texts_back(texts, tokenizers, library, nothing):
    path = tokenizers("byte_bpe_50k.tiktoken")

    def encoded(docs):
        both = docs.select("*", bytepair.encode(F.col("text"), path).alias("tokens"))
        return both.select("*", bytepair.decode(F.col("tokens.ids"), F.col("tokens.offsets"), path).alias("back"))

    for r in encoded(texts).collect():
        assert r.tokens.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back).decode() == (r.text or "")
        assert r.tokens.offsets == [len(library.decode_bytes(r.tokens.ids[:i])) for i in range(len(r.tokens.ids))][:len(r.tokens.ids)]
    assert encoded(nothing).count() == 0


def expected_alignment(text, a, b, a_tokens, b_tokens):
    """Links and groups by walking both rows of tokens, or None where there are no tokens."""
    if not text:
        return None
    ids_a, ids_b = a.encode_ordinary(" " + text), b.encode(text)
    if b"".join(b_tokens[i] for i in ids_b) != (" " + text).encode():
        return None
    links, groups, i, j, end_a, end_b = [], [], 0, 0, 0, 0
    while i < len(ids_a) or j < len(ids_b):
        if end_a == end_b:
            groups.append(([], []))
        move_a, move_b = end_a <= end_b, end_b <= end_a
        if move_a:
            end_a += len(a_tokens[ids_a[i]])
            groups[-1][0].append(ids_a[i])
            i += 1
        if move_b:
            end_b += len(b_tokens[ids_b[j]])
            groups[-1][1].append(ids_b[j])
            j += 1
        links.append((ids_a[i - 1], ids_b[j - 1]))
    return ids_a, ids_b, links, groups


def test_new_words_are_aligned_together(tokenizers):
    draw = random.Random(6)  # made-up words, nearly all of them new
    made = [" ".join("".join(draw.choices(["th", "er", "on", "a", "é", "s"], k=9)) for _ in range(3000))]
    own = alignment.Aligner(tokenizers("byte_bpe_50k.json"), tokenizers("piece_bpe_32k.model"), write=False)
    own.words_of(["x"])
    calls = []
    sys.setprofile(lambda frame, event, function: calls.append(event) if event == "call" else None)
    try:
        own.words_of(made)
    finally:
        sys.setprofile(None)
    assert len(calls) < 500


def test_the_second_tokenizer_gets_many_new_words_at_once(tokenizers, monkeypatch):
    files = tokenizers("byte_bpe_50k.json"), tokenizers("piece_bpe_32k.model")
    draw = random.Random(7)  # made-up words, nearly all of them new; a few can't be rendered or end with a blank
    made = ["".join(draw.choices(["th", "er", "on", "a", "é", "s"], k=9)) for _ in range(3000)]
    own, given = alignment.Aligner(*files), []
    encode = own.b.encode
    monkeypatch.setattr(own.b, "encode", lambda texts, **options: given.extend(texts) or encode(texts, **options))
    own.words_of([" ".join(made)])
    assert len(given) < 300

    texts = [" ".join(made[i: i + 70]) + end for i, end in enumerate(["", " ", "\n", " a▁b", "  x", " ▁", "\x1c", " \n y ", "▁ z"])] + ["", " "]
    own.forget()
    words, counts = own.words_of(texts)
    found = [[(*own.sizes[w], own.groups[w], *own.pairs_of(np.array([w]))) for w in part]
             for part in np.split(words, np.cumsum(counts)[:-1])]
    for text, together in zip(texts, found):
        alone = []
        for word in alignment.words_in(text):
            own.forget()
            number, _ = own.words_of([word or "a "])  # an empty word only stands behind another
            alone += [(*own.sizes[w], own.groups[w], *own.pairs_of(np.array([w]))) for w in number[-1:]]
        assert together == (alone if "▁" not in text else [])


@pytest.mark.parametrize("text", ["a b", " a", "a  b \n c", "a ", "", " ", "a\x1c b", "a\u3000 b c", "a\nb c"])
def test_words_end_at_spaces_behind_non_blanks(text):
    assert alignment.words_in(text) == (re.split(r"(?<=\S) ", text) if text else [])


@pytest.mark.parametrize("block", [alignment.BLOCK_BYTES, 3000])
def test_alignment_equals_a_walk_over_the_tokens(texts, tokenizers, library, nothing, monkeypatch, block):
    files = tokenizers("byte_bpe_50k.json"), tokenizers("piece_bpe_32k.model")
    own = alignment.Aligner(*files)
    monkeypatch.setattr(alignment, "BLOCK_BYTES", block)
    tokens = {i: t for t, i in bytepair.read_ranks(files[0]).items()}
    walked = [(r.doc_id, expected_alignment(r.text, library, own.b, tokens, own.b_tokens)) for r in texts.collect()]
    held = Counter(pair for _, w in walked if w for pair in set(w[2]))
    best = defaultdict(int)
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    expected = Counter()
    for i, w in walked:
        if w is None:
            expected[(i, 0, 0, 0, 0, 0, 0, "")] += 1
            continue
        a, b, links, groups = w
        text = ";".join(f"{','.join(map(str, x))}|{','.join(map(str, y))}" for x, y in groups)
        expected[(i, len(a), len(b), len(groups), len(links), sum(held[p] == best[p[0]] for p in links),
                  sum(held[p] for p in links), text)] += 1
    assert sum(w is None for _, w in walked) >= 4
    assert Counter(map(tuple, alignment.align_tokens(texts, *files).collect())) == expected
    assert alignment.align_tokens(nothing, *files).count() == 0
