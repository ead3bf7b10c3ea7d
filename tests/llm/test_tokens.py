"""Token ids, their lengths and their places in sequences; address rules."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from docledger.llm.encoding import WordEncoder
from docledger.llm.lengths import at_limits, length_histogram, with_suffix_sums
from docledger.llm.packing import best_fit_patterns, fractional_patterns, pack_documents, plan_sequences, round_patterns
from docledger.llm.urls import judge_urls

ODD = ["", "  ", "don't I'LL 's e.g. 3.14 (a) [b]", "İstanbul ΣΑΣ ÿ ß ǅ K é é …", "漢字 한국 a\u00a0b",
       "a<|endoftext|>b <|endoftext|>", "\x1c x\x85y \x00", "a_b a1 é1 a_' b-'s", "ab" * 500, "!?.,;||a"]


@pytest.fixture(scope="session")
def encoder(tokenizers):
    return WordEncoder(tokenizers("word_bpe_49k.json"), cache_size=50)


def test_ids_equal_the_tokenizer(encoder, rows):
    for text in ODD + [t or "" for _, t in rows]:
        expected = encoder.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder.encode(text), dtype="<u4").tolist() == expected


def test_packing_holds_every_token_once(docs, rows, encoder, tokenizers, nothing):
    packed = pack_documents(docs, tokenizers("word_bpe_49k.json"), context=256).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in packed:
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.id].append((r.piece, r.start, bytes(r.ids)))
    for pieces in sequences.values():
        ends = [0]
        for offset, length in sorted(pieces):
            assert offset == ends[-1]
            ends.append(offset + length)
        assert ends[-1] <= 256
    expected = defaultdict(list)
    for i, text in rows:
        ids = encoder.encode(text) + (1).to_bytes(4, "little")
        expected[i] += [(p, 256 * p, ids[1024 * p: 1024 * (p + 1)]) for p in range(-(-len(ids) // 1024))]
    assert {i: sorted(p) for i, p in texts.items()} == {i: sorted(p) for i, p in expected.items()}
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 256 + 1
    assert pack_documents(nothing, tokenizers("word_bpe_49k.json")).count() == 0


@pytest.mark.parametrize("frequency", [1, 30])
def test_patterns_cover_all_pieces(frequency):
    lengths = np.minimum(np.random.default_rng(2).lognormal(4.5, 1, 3000).astype(int) + 1, 512)  # made up
    counts = np.bincount(lengths, minlength=513) * frequency
    patterns = fractional_patterns(counts, 512)
    covered = np.zeros(513)
    for pattern, x in patterns:
        assert sum(length * n for length, n in pattern.items()) <= 512
        for length, n in pattern.items():
            covered[length] += n * x
    assert covered == pytest.approx(counts, abs=1e-3)
    _, left = round_patterns(patterns, counts)
    assert left.sum() < 0.25 * counts.sum()
    plan, held = plan_sequences(counts, 512), np.zeros(513, dtype=int)
    for pattern, times in plan:
        for length, n in pattern.items():
            held[length] += n * times
    assert (held == counts).all()
    used = sum(times for _, times in plan)
    assert used <= sum(times for _, times in best_fit_patterns(counts, 512))
    assert used <= 1.001 * (counts * np.arange(513)).sum() / 512 + 1
    assert plan_sequences(np.zeros(513, dtype=int), 512) == []


def test_length_sums(docs, rows, encoder, tokenizers):
    lengths = [len(encoder.encode(t)) // 4 for _, t in rows]
    sums = with_suffix_sums(length_histogram(docs, tokenizers("word_bpe_49k.json"))).cache()
    assert {r.length: r.documents for r in sums.collect()} == Counter(lengths)
    for r in sums.collect():
        assert r.documents_from == sum(x >= r.length for x in lengths)
        assert r.tokens_cut == sum(min(x, r.length) for x in lengths)
        assert r.share_within == pytest.approx(sum(x <= r.length for x in lengths) / len(lengths))
    for r in at_limits(sums, [1, 33, 10**6]).collect():
        assert r.tokens == sum(min(x, r.context_limit) for x in lengths)


def test_address_rules_equal_a_search_through_all(spark):
    rules = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("a.example.org", "/", "allow"), ("com", "/de/", "block"), ("org", "/", "block"), ("net", "", "block")]
    urls = ["http://example.org/es/x", "https://A.Example.ORG/en/12?q=/", "http://x.com/de", "ftp://x.com/de/#a", None, "",
            "example.org/es/", "http://example.org", "http://example.org:80/es/", "http://xexample.org/es/y",
            "http://b.example.org/en/2", "u://net", "http://x.net?://y.org/", "http://a.example.org/es/", "http:///x"]

    def verdict(url):
        rest = url.partition("://")[2] if url else ""
        whole = rest.split("?")[0].split("#")[0]
        host, slash, path = whole.partition("/")
        host, path = host.lower(), slash + path
        fits = [(len(h + p), len(h), v == "block", h + p, v) for h, p, v in rules
                if host and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, 0, None, "allow"))
        return host, path, best[3], best[4]

    pages = spark.createDataFrame([(i % 9, u, "x") for i, u in enumerate(urls * 2)], "page_id int, url string, host string")
    found = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert (Counter((r.url, (r.host, r.path, r.rule, r.verdict))
                    for r in found.select("page.url", "host", "path", "rule", "verdict").collect())
            == Counter((u, verdict(u)) for u in urls * 2))
    long = [f"http://{'a.' * 50_000}example.org/es/{'x/' * 50_000}", f"http://{'org.' * 50_000}de/"]
    pages = spark.createDataFrame([(1, u, "x") for u in long], "page_id int, url string, host string")
    deep = judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string"))
    assert {r.rule for r in deep.collect()} == {"example.org/es/", None}
    assert judge_urls(pages.where("false"), spark.createDataFrame(rules, "host string, path string, verdict string")).count() == 0
    assert "Python" not in found._jdf.queryExecution().executedPlan().toString()
