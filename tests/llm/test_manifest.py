"""Proofs against a manifest, compared with a tree built in plain Python."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docledger.llm import manifest


def sha(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def levels_over(level):
    levels = [level]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i: i + 8]) for i in range(0, len(levels[-1]), 8)])
    return levels


def proofs(rows, claimed):
    """Per row: id, hash, subroot, proof, and where the claimed hash leads."""
    kinds = {}
    for row in rows:
        text = "".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row)
        kinds.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, sha(text), row))
    order = sorted(kinds, key=lambda k: (k is not None, (k or "").encode()))
    trees = [levels_over([leaf[2] for leaf in sorted(kinds[k], key=lambda x: x[:3])]) for k in order]
    top = levels_over([t[-1][0] for t in trees])
    for number, (kind, tree) in enumerate(zip(order, trees)):
        for place, (*_, leaf, row) in enumerate(sorted(kinds[kind], key=lambda x: x[:3])):
            folded, proof = claimed(leaf), []
            for levels, at in ((tree, place), (top, number)):
                for level in levels[:-1]:
                    run, slot = level[at // 8 * 8: at // 8 * 8 + 8], at % 8
                    folded = sha(*run[:slot], folded, *run[slot + 1:])
                    proof += run[:slot] + run[slot + 1:]
                    at //= 8
            yield row[0], leaf, tree[-1][0], "".join(proof), folded, top[-1][0]


@pytest.mark.parametrize("hot_share", [1 / 4096, 0.2])
@pytest.mark.parametrize("kinds", [1, 3, 20])
def test_paths_lead_to_the_root(spark, monkeypatch, hot_share, kinds):
    monkeypatch.setattr(manifest, "HOT_SHARE", hot_share)
    rows = [(i, f"k{i % kinds}" if i % 90 else "k0", "é" * (i % 4)) for i in range(200)]
    rows += [(7, "k0", "again"), (None, "k0", None), (None, "k0", None), rows[5], rows[5]]
    rows += [(1, None, "x"), (2, "", "alone")] if kinds > 1 else []
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "id long, kind string, hash string, row int, tree string")
    own = manifest.row_hash([F.col("id"), F.col("kind"), F.col("hash")])
    claimed = F.when(own.startswith("0"), F.sha2(own, 256)).otherwise(own)
    built = manifest.build_manifest(docs.repartition(5), ["id", "kind", "hash"], "kind", "id", claimed)
    expected = list(proofs(rows, lambda leaf: sha(leaf) if leaf.startswith("0") else leaf))
    assert built.root == expected[0][-1]
    found = manifest.fold_paths(built).select("id", "hash", "subroot", F.lower(F.hex("proof")), "folded").collect()
    assert Counter(map(tuple, found)) == Counter(e[:-1] for e in expected)
    assert all((e[4] == built.root) == (not e[1].startswith("0")) for e in expected)


def test_small_tables(spark):
    one = spark.createDataFrame([(1, "a")], "id long, kind string")
    built = manifest.build_manifest(one, ["id"], "kind", "id")
    assert [tuple(r) for r in manifest.fold_paths(built).collect()] == [(1, built.root, built.root, b"", built.root)]
    empty = manifest.build_manifest(one.where("false"), ["id"], "kind", "id")
    assert empty.root is None and manifest.fold_paths(empty).count() == 0
