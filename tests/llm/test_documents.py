"""Groups, quality, leaks and languages of documents."""

import random
from itertools import combinations

import pytest

from docledger.llm.contamination import MASKS, benchmark_overlaps
from docledger.llm.language import fit_pieces, identify
from docledger.llm.quality import count_statistics, judge_quality
from docledger.llm.simhash import fingerprint_links, fingerprint_of, near_duplicates


def test_fingerprint_is_a_majority_vote():
    from xxhash import xxh64_intdigest

    hashes = [xxh64_intdigest(s, 42) for s in (b"a b c", b"b c a", b"c a b", b"a b c")]
    votes = [sum(h >> bit & 1 for h in hashes) for bit in range(64)]
    assert fingerprint_of("A b\tC a b c") == sum((2 * v > 4) << bit for bit, v in enumerate(votes))
    assert fingerprint_of("B\n a") == xxh64_intdigest(b"b a", 42)
    assert fingerprint_of(None) == fingerprint_of(" \n") == 0


def test_near_duplicates_equal_all_pairs(docs, rows):
    prints = [fingerprint_of(t) for _, t in rows]
    group = list(range(len(rows)))
    for a, x in enumerate(prints):
        for b, y in enumerate(prints[:a]):
            if (x ^ y).bit_count() <= 9 and group[a] != group[b]:
                group = [group[b] if g == group[a] else g for g in group]
    smallest = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    expected = sorted(((i, smallest[g]) for (i, _), g in zip(rows, group)), key=str)
    found = near_duplicates(docs, radius=9).select("id", "component_id").collect()
    assert sorted(map(tuple, found), key=str) == expected


def test_the_highest_bit_counts_like_any_other(spark):
    draw = random.Random(3)
    signed = lambda fp: fp - 2**64 if fp >> 63 else fp
    flips = [1 << 63 | 1 << bit for bit in range(63)] + [1 << 63, 7 << 61, 1 << 63 | 3]
    pairs = [(fp, fp ^ flip) for flip in flips for fp in [draw.getrandbits(64)]]
    prints = spark.createDataFrame([(signed(fp),) for pair in pairs for fp in pair], "fp long")
    found = {frozenset(link) for link in fingerprint_links(prints, 2).collect()}
    assert found == {frozenset(map(signed, pair)) for pair in pairs[:64]}


def test_statistics_by_hand():
    text = "a b c a b c\n \na b c a b c\nx# $y é"
    assert count_statistics(text) == (15, 17, 2, 1, 12)
    assert count_statistics(None) == count_statistics("") == (0, 0, 0, 0, 0)


def test_quality_keeps_ordinary_and_rejects_odd_documents(spark):
    draw = random.Random(1)
    word = lambda: "".join(draw.choice("abcdefgh") for _ in range(draw.randint(2, 9)))
    good = [" ".join(word() for _ in range(draw.randint(60, 300))) for _ in range(200)]
    bad = [" ".join(word() + "###" for _ in range(100)) for _ in range(8)]
    made = [(i, t, "en", "s") for i, t in enumerate(good + bad)] + [(None, None, None, None), (900, "few words", "en", None)]
    found = judge_quality(spark.createDataFrame(made, "doc_id long, text string, lang string, source string"))
    kept = {r.doc_id: r.kept for r in found.select("doc.doc_id", "kept").collect()}
    assert [i for i in range(208) if kept[i]] == list(range(200))
    assert not kept[None] and not kept[900]


def test_leaks_survive_replaced_words(spark):
    words = [f"w{i}" for i in range(40)]
    other = [f"o{i}" for i in range(60)]
    changed = [w if i % 9 else "new" for i, w in enumerate(words)]
    docs = spark.createDataFrame([(1, " ".join(other + words)), (2, " ".join(other + changed + other)),
                                  (3, " ".join(other + words[:8] + other)), (4, None), (5, ""), (None, "x")],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(words).upper()), (8, None), (9, "w1 w2")], "item_id long, text string")
    found = {(r.id, r.item_id): (r.start, r.n_words, r.n_equal) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(1, 7): (60, 40, 40), (2, 7): (60, 40, 35)}
    assert benchmark_overlaps(docs.where("false"), items).count() == 0
    assert benchmark_overlaps(docs, items.where("false")).count() == 0


def test_overlaps_equal_all_stretches(spark):
    draw = random.Random(11)
    items = [[draw.choice("abcdefgh") for _ in range(draw.randint(13, 20))] for _ in range(12)]
    docs = []
    for i in range(60):
        copy = [w if draw.random() > 0.2 else "new" for w in draw.choice(items)]
        docs.append([draw.choice("stuv") for _ in range(5)] + copy[draw.randint(0, 3):] + [draw.choice("abcd") for _ in range(8)])
    docs.append(["a"] * 400)
    items.append(["a"] * 14)

    def overlap(doc, item):
        return any(sum(x == y for x, y in zip(doc[i: i + n], item[j: j + n])) >= 0.8 * n
                   for n in range(13, len(item) + 1) for i in range(len(doc) - n + 1) for j in range(len(item) - n + 1))

    frames = [spark.createDataFrame([(i, " ".join(r)) for i, r in enumerate(rows)], f"{name} long, text string")
              for rows, name in ((docs, "doc_id"), (items, "item_id"))]
    expected = {(i, j) for i, doc in enumerate(docs) for j, item in enumerate(items) if overlap(doc, item)}
    assert 20 < len(expected) < 600
    assert {(r.id, r.item_id) for r in benchmark_overlaps(*frames).collect()} == expected


def test_overlaps_in_any_script_and_without_ids(spark):
    quoted = "She said: 'it isn't far', and we went on by the old road \u2013 then home"
    chinese = "\u5929\u5730\u7384\u9ec4\u5b87\u5b99\u6d2a\u8352\u65e5\u6708\u76c8\u6603\u8fb0\u5bbf\u5217\u5f20"
    curly = quoted.replace("'", "\u2019").replace("\u2013", "\u2014")
    docs = spark.createDataFrame([(None, quoted), (None, quoted), (2**60 + 1, f"More.\u00bb{curly}\u2026"), (3, f"\u5bd2\u6765{chinese}\u6691\u5f80"),
                                  (4, "\u5bd2\u6765\u6691\u5f80" * 9)], "doc_id long, text string")
    items = spark.createDataFrame([(1, quoted), (2, chinese)], "item_id long, text string")
    found = sorted(((r.id, r.item_id) for r in benchmark_overlaps(docs, items).collect()), key=str)
    assert found == sorted([(None, 1), (None, 1), (2**60 + 1, 1), (3, 2)], key=str)


def test_every_allowed_replacement_leaves_a_seed():
    # a longer overlap has a part of 12 to 25 words with no greater share of replaced ones
    for n in range(12, 26):
        places = [int(mask, 2) << i for mask in MASKS for i in range(n - len(mask) + 1)]
        for replaced in combinations([1 << i for i in range(n)], n // 5):
            assert any(not place & sum(replaced) for place in places), (n, replaced)


def test_short_overlaps_and_short_items_are_found(spark):
    words, other = [f"w{i}" for i in range(13)], " ".join(f"o{i}" for i in range(30))
    pairs = list(combinations(range(13), 2))
    made = [(i, " ".join([other, *("new" if k in pair else w for k, w in enumerate(words)), other]))
            for i, pair in enumerate(pairs)]
    made += [(100, f"{other} a b c d e f g {other}"), (101, "A b, c d e f g"), (102, f"{other} a b c X e f g"),
             (103, "Yes."), (104, f"yes {other}")]
    docs = spark.createDataFrame(made, "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words)), (2, "a b c d e f g"), (3, "yes")], "item_id long, text string")
    found = {(r.id, r.item_id) for r in benchmark_overlaps(docs, items).collect()}
    assert found == {(i, 1) for i in range(len(pairs))} | {(100, 2), (101, 2), (103, 3)}


@pytest.mark.parametrize("odd", [None, "", "123 -- 4"])
def test_languages(spark, tokenizers, odd):
    made = [(i, "the house and the garden with " * 3, "en") for i in range(20)]
    made += [(i, "das Haus und der Garten mit einem " * 3, "de") for i in range(20, 40)]
    labelled = spark.createDataFrame(made + [(50, None, "fr"), (51, "x", None)], "doc_id long, text string, lang string")
    model = fit_pieces(labelled, tokenizers("piece_bpe_32k.model"))
    texts = spark.createDataFrame([("der Hund und das Haus",), ("the dog and the house",), (odd,)], "text string")
    found = texts.select(identify(texts["text"], spark.sparkContext.broadcast(model)).alias("f")).select("f.*").collect()
    assert [r.lang_pred for r in found] == ["de", "en", "und"]
    assert found[0].score > 0.9 and found[2].score == 0


def test_held_out_accuracy(spark, sf001, tokenizers):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang is not null and char_length(text) > 40")
    model = fit_pieces(docs.where("doc_id % 4 != 0"), tokenizers("piece_bpe_32k.model"))
    tested = docs.where("doc_id % 4 = 0")
    right = tested.select((identify(tested["text"], spark.sparkContext.broadcast(model))["lang_pred"] == tested["lang"])
                          .cast("int").alias("right"))
    assert right.agg({"right": "avg"}).first()[0] > 0.97
