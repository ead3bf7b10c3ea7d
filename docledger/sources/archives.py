"""Archive files: text files of any size that hold many JSON documents, parted by lines of ``//``.

Spark reads a large file in blocks, each in a task of its own. So a document can
span blocks, and no task knows how many documents lie before its own. Each task
therefore puts together what lies within its block, line by line. Only documents
that were cut by the end of a block are sent on to be joined, and documents are
numbered without their text.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docledger.operators.running import running_sum
from docledger.session import materialized

# White space of any kind, or a byte-order mark.
SPACE = r"[\s\x{FEFF}]"
#: Documents are numbered in runs of this many.
RUN = 4096
#: Documents are handed back to Spark once they have this many bytes together.
HELD = 2**20
PIECE = pa.schema([("file_name", pa.string()), ("block", pa.int64()), ("part", pa.int64()), ("nth", pa.int64()),
                   ("doc", pa.binary())])


def trimmed(text: Column) -> Column:
    """``text`` without white space and byte-order marks around it."""
    return F.regexp_replace(text, rf"(?U)\A{SPACE}+|{SPACE}+\z", "")


def _pieces(lines: Iterable[tuple]) -> Iterator[tuple]:
    """What lies between separators, from lines (file_name, block, separator, blank, value) in file order.

    ``part`` is the number of separators before it in its block. ``nth`` counts the
    documents that lie within the block, blank ones left out. It is null for the text
    before the block's first separator and after its last, which other blocks may
    continue. The latter is always there, without ``doc`` if it has no lines.
    """
    for (file_name, block), found in groupby(lines, key=itemgetter(0, 1)):
        part, nth, text, filled = 0, 0, [], False
        begun = block == 0  # a document begins with the file
        for _, _, separator, blank, value in found:
            if not separator:
                text.append(value)
                filled = filled or not blank
                continue
            if begun and filled:
                nth += 1
                yield file_name, block, part, nth, b"\n".join(text)
            elif text and not begun:
                yield file_name, block, part, None, b"\n".join(text)
            part, text, filled, begun = part + 1, [], False, True
        yield file_name, block, part, None, b"\n".join(text) if text else None


def _by_size(pieces: Iterable[tuple]) -> Iterator[list[tuple]]:
    held, size = [], 0
    for piece in pieces:
        held.append(piece)
        size += len(piece[-1] or b"")
        if size >= HELD:
            yield held
            held, size = [], 0
    yield held


def _within_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    lines = (line for batch in batches for line in zip(*(column.to_pylist() for column in batch.columns)))
    for held in _by_size(_pieces(lines)):
        yield pa.RecordBatch.from_pylist([dict(zip(PIECE.names, piece)) for piece in held], schema=PIECE)


def archive_documents(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the files of ``path`` (a folder or a pattern): file_name, doc_no and doc.

    ``doc_no`` counts from 1 through the whole file. Documents of white space only
    are dropped. Lines end at LF; a document keeps its text as it is.
    """
    value = F.col("value")
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("block"),
        value.rlike(rf"(?U)\A{SPACE}*//{SPACE}*\z").alias("separator"), value.rlike(rf"(?U)\A{SPACE}*\z").alias("blank"),
        value.cast("binary").alias("value"))
    pieces = materialized(lines.mapInArrow(_within_blocks, "file_name string, block long, part long, nth long, doc binary")
                          .withColumn("doc", F.col("doc").cast("string")))
    whole, cut = pieces.where("nth IS NOT NULL"), pieces.where("nth IS NULL")

    # Separators before each block
    blocks = running_sum(cut.groupBy("file_name", "block").agg(F.max("part").alias("parts")), ["file_name"], "block", ["block"],
                         F.col("parts"), "before", "long").select("file_name", "block", (F.col("before") - F.col("parts")).alias("before"))
    blocks = materialized(blocks)
    in_file = (F.col("before") + F.col("part")).alias("part")
    joined = cut.where("doc IS NOT NULL").join(blocks, ["file_name", "block"]).groupBy("file_name", in_file).agg(
        F.array_sort(F.collect_list(F.struct("block", "doc"))).alias("texts"))
    joined = materialized(joined.select("file_name", "part", F.array_join("texts.doc", "\n").alias("doc"))
                          .where(trimmed(F.col("doc")) != ""))

    places = whole.join(blocks, ["file_name", "block"]).select("file_name", "block", "nth", in_file) \
        .unionByName(joined.select("file_name", "part"), allowMissingColumns=True)
    numbered = materialized(running_sum(places.withColumn("run", F.floor(F.col("part") / RUN)), ["file_name"], "run", ["part"],
                                        F.lit(1).cast("long"), "doc_no", "long"))
    # Documents within a block follow each other, so one number for each block places them all
    earlier = materialized(numbered.where("nth = 1").select("file_name", "block", (F.col("doc_no") - 1).alias("earlier")))
    return whole.join(earlier, ["file_name", "block"]).select("file_name", (F.col("earlier") + F.col("nth")).alias("doc_no"), "doc") \
        .unionByName(joined.join(numbered.where("nth IS NULL"), ["file_name", "part"]).select("file_name", "doc_no", "doc"))
