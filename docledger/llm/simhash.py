"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docledger.llm.bytepair import in_slices
from docledger.llm.components import components
from docledger.session import materialized

#: A fingerprint is cut into so many slices, and its tile is named by their population counts.
SLICES = 4
#: Fingerprints in a tile at most, give or take what hashing deals unevenly.
TILE = 1024


def fingerprint_of(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """64 majority votes over the XXH64 hashes of all word shingles, repeats included.

    A-Z count as a-z. A text of fewer words is one shingle; one without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = (text or "").encode().lower().split()  # bytes: A-Z and ASCII blanks only
    if not words:
        return 0
    joined = b" ".join(words)
    ends, at = [], -1
    for word in words:
        at += 1 + len(word)
        ends.append(at)
    starts = [0, *(e + 1 for e in ends)]
    hashes = np.array([xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts, ends[shingle - 1:] or ends[-1:])],
                      dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in range(0, len(hashes), 65536):
        bits = np.unpackbits(hashes[part: part + 65536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``fingerprint_of`` as a column; the 64 bits fill a signed long."""

    @F.arrow_udf("long")
    def batchwise(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for a, b in in_slices(compute.binary_length(batch).fill_null(0).to_pylist()):
                found = [fingerprint_of(t, shingle) for t in batch[a:b].to_pylist()]
                yield pa.array(np.array(found, dtype=np.uint64).view(np.int64))

    return batchwise(text)


def _counts(fp: Column) -> list[Column]:
    width = 64 // SLICES
    return [F.bit_count(F.shiftrightunsigned(fp, width * i).bitwiseAND(F.lit(2**width - 1))) for i in range(SLICES)]


def _near_tiles(radius: int) -> list[tuple[int, ...]]:
    """Differences of slice counts that add up to the radius at most, one of each pair of opposites."""
    steps = [()]
    for _ in range(SLICES):
        steps = [(*s, d) for s in steps for d in range(-radius, radius + 1) if sum(map(abs, s)) + abs(d) <= radius]
    return [s for s in steps if s >= (0,) * SLICES]


def _linked(left: np.ndarray, right: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of fingerprints that tie together what lies within the radius.

    At most one pair for each fingerprint: all members of a group that is
    connected inside the two tiles point to its smallest member.
    """
    # of a negative number, bitwise_count would count the bits of the absolute value
    a, b = np.nonzero(np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64)[None, :]) <= radius)
    if not len(a):
        return left[:0], left[:0]
    nodes, at = np.unique(np.concatenate([left[a], right[b]]), return_inverse=True)
    x, y = at[: len(a)], at[len(a):]
    label = np.arange(len(nodes))
    while True:
        before = label.copy()
        low = np.minimum(label[x], label[y])
        np.minimum.at(label, x, low)
        np.minimum.at(label, y, low)
        label = label[label]
        if (label == before).all():
            break
    member = label != np.arange(len(nodes))
    return nodes[member], nodes[label[member]]


def fingerprint_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fp`` within the radius.

    Fingerprints of equal slice counts form tiles. Two fingerprints differ in at
    least as many bits as their slice counts differ, so only tile pairs that
    near each other are compared, exactly, by exclusive-or and bit counts. A
    tile with many fingerprints is cut into several.
    """
    tiled = prints.select("fp", F.array(*_counts(F.col("fp"))).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / TILE).alias("parts"))
    tiles = (tiled.join(sizes, "tile")
             .withColumn("part", F.pmod(F.xxhash64("fp"), "parts"))
             .groupBy("tile", "part").agg(F.collect_list("fp").alias("fps")))
    offsets = F.array(*[F.array(*map(F.lit, s)) for s in _near_tiles(radius)])
    left = tiles.select(F.col("fps").alias("left"), F.col("part").alias("left_part"), F.col("tile").alias("own"),
                        F.explode(F.transform(offsets, lambda o: F.zip_with("tile", o, lambda t, d: t + d)))
                        .alias("tile"))
    pairs = (left.join(tiles, "tile")
             .where((F.col("own") != F.col("tile")) | (F.col("left_part") <= F.col("part")))
             .select("left", F.col("fps").alias("right")))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for left, right in zip(batch["left"], batch["right"]):
                a, b = _linked(np.asarray(left, dtype=np.int64), np.asarray(right, dtype=np.int64), radius)
                if len(a):
                    yield pd.DataFrame({"a": a, "b": b})

    return pairs.mapInPandas(compare, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints chain together at ``radius`` or fewer differing bits.

    Returns a row for each input row: ``id``, ``fp`` (signed long) and
    ``component_id``, the smallest id of the group. Null ids are members, but
    never name a group that has another id. Texts without words share
    fingerprint 0. Equal fingerprints are compared once, however many documents
    have them.
    """
    prints = materialized(docs.select(F.col(id_col).cast("long").alias("id"),
                                      fingerprint(F.col(text_col), shingle).alias("fp")))
    firsts = prints.groupBy("fp").agg(F.min("id").alias("first_id"))
    groups = components(fingerprint_links(firsts.select("fp"), radius))
    rooted = (firsts.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
              .withColumn("root", F.coalesce("root", "fp")))
    named = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (prints.join(rooted.select("fp", "root"), "fp").join(named, "root")
            .select("id", "fp", "component_id"))
