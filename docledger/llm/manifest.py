"""A Merkle manifest of a dataset: prove that a row belongs to it, unchanged.

Each row is hashed. Within each group (a language, say) every eight neighbouring
hashes are hashed together, level by level, until one is left; the groups' last
hashes are joined in the same way into the root. A row's proof is the list of
hashes beside its path. All levels are stored as nodes that name their parent, and
a recursive query climbs from all rows at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docledger.session import materialized

#: Neighbours that are hashed together.
WIDTH = 8
#: A node that covers more than this share of all rows is joined apart from the others.
HOT_SHARE = 1 / 4096
#: Nodes that may be sent to every task.
BROADCAST_NODES = 100_000
#: The number of the tree that joins the groups.
TOP = -1

# Each step adds a row: the hashes beside the path, and the hash that the node has with them.
# ``LIMIT ALL`` lifts the limit of a million rows.
_CLIMB = """
WITH RECURSIVE climb AS (
    SELECT row, tree, level, place, slot, step, folded, beside FROM {rows}
    UNION ALL
    SELECT row, parent_tree, parent_level, parent_place, parent_slot, step + 1,
           unhex(sha2(lower(hex(concat(substring(children, 1, 32 * slot), folded, substring(children, 32 * slot + 33)))), 256)),
           concat(substring(children, 1, 32 * slot), substring(children, 32 * slot + 33))
    FROM climb c JOIN {nodes} n ON c.tree = n.tree AND c.level = n.level AND c.place = n.place
)
SELECT * FROM climb LIMIT ALL
"""


@dataclass
class Manifest:
    """The stored tree: its rows, its nodes, each group's last hash, and the root (null without rows)."""

    rows: DataFrame
    nodes: DataFrame
    groups: DataFrame
    root: str | None
    size: int


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 over the columns, each written as ``-`` if null, else as its bytes' number, ``:`` and its text."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _numbered(rows: DataFrame, group: list[str], order: list[str]) -> DataFrame:
    """Add ``place``: how many rows of its group stand before a row.

    Rows are sorted over many partitions, however large a group is, and each
    partition adds the rows that the earlier ones hold of the group.
    """
    by = [F.col(c).asc_nulls_first() for c in group + order]
    rows = materialized(rows.repartitionByRange(*by).sortWithinPartitions(*by)
                        .withColumn("_at", F.monotonically_increasing_id())
                        .withColumn("_part", F.shiftright("_at", 33)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = rows.groupBy(*group, "_part").agg(F.min("_at").alias("_first"), F.count("*").alias("_n"))
    firsts = firsts.select("_part", *[F.col(c).alias(f"_of_{c}") for c in group],
                           (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in group]
    joined = rows.join(firsts.withColumnRenamed("_part", "_its"), [F.col("_part") == F.col("_its"), *same])
    return (joined.withColumn("place", F.col("_at") + F.col("_shift"))
            .drop("_at", "_part", "_its", "_shift", *[f"_of_{c}" for c in group]))


def _levels(level: DataFrame, most: int) -> Iterator[DataFrame]:
    """The stored levels above rows of ``tree``, ``place``, ``n`` (rows in the tree) and ``hash``."""
    height = 0
    while most > 1:
        height, most = height + 1, -(-most // WIDTH)
        children = F.array_sort(F.collect_list(F.struct("place", "hash")))
        runs = (level.where(F.col("n") > 1)
                .groupBy("tree", F.expr(f"place div {WIDTH}").alias("above"), F.ceil(F.col("n") / WIDTH).alias("above_n"))
                .agg(F.array_join(F.transform(children, lambda c: c["hash"]), "").alias("run")))
        level = materialized(runs.select("tree", F.lit(height).alias("level"), F.col("above").alias("place"),
                                         F.col("above_n").alias("n"), F.sha2("run", 256).alias("hash"),
                                         F.unhex("run").alias("children")))
        yield level


def _with_parent(nodes: DataFrame, groups: int) -> DataFrame:
    """Name each node's parent: in its own tree, or for a tree's last node in the one above; null for the root."""
    inside, joined = F.col("n") > 1, (F.col("tree") != TOP) & F.lit(groups > 1)

    def either(own: Column, top: Column) -> Column:
        return F.when(inside, own).when(joined, top)

    place, tree = F.col("place"), F.col("tree")
    return nodes.select(
        "*", either(tree, F.lit(TOP).cast("long")).alias("parent_tree"),
        either(F.col("level") + 1, F.lit(1)).alias("parent_level"),
        either(F.floor(place / WIDTH), F.floor(tree / WIDTH)).alias("parent_place"),
        either(place % WIDTH, tree % WIDTH).cast("int").alias("parent_slot"))


def build_manifest(docs: DataFrame, columns: list[str], group_col: str, order_col: str,
                   claimed: Column | None = None) -> Manifest:
    """Hash every row of ``docs`` over ``columns`` into one tree.

    Groups follow each other by value and rows by ``order_col``, null first; rows
    that tie there are ordered by their hash, so repeated rows are leaves of their
    own and the root never depends on how rows are stored. ``claimed`` is another
    hash for each row, to be tested against the tree (by default its own). An
    empty table has no root.
    """
    own = row_hash([F.col(c) for c in columns])
    rows = materialized(docs.select(
        F.col(order_col).alias("id"), F.col(group_col).alias("kind"), own.alias("hash"),
        (own if claimed is None else claimed).alias("claimed"), F.monotonically_increasing_id().alias("row")))
    groups = _numbered(rows.groupBy("kind").agg(F.count("*").alias("n")), [], ["kind"]).withColumnRenamed("place", "tree")
    groups = materialized(groups)
    size, many, most = (n or 0 for n in groups.agg(F.sum("n"), F.count("*"), F.max("n")).first())
    rows = _numbered(rows, ["kind"], ["id", "hash", "row"])
    rows = materialized(rows.join(groups.withColumnRenamed("kind", "_kind"), F.col("kind").eqNullSafe(F.col("_kind")))
                        .drop("_kind", "kind").withColumn("level", F.lit(0)))
    below = list(_levels(rows, most))
    columns = ["tree", "level", "place", "n", "hash"]
    last = rows.select(*columns)
    for level in below:
        last = last.unionByName(level.select(*columns))
    last = materialized(last.where(F.col("n") == 1).select("tree", "hash"))
    top = list(_levels(last.select(F.lit(TOP).cast("long").alias("tree"), F.col("tree").alias("place"),
                                   F.lit(many).alias("n"), "hash"), many))
    root = (top[-1] if top else last).select("hash").first()
    nodes = None
    for level in below + top:
        nodes = level if nodes is None else nodes.unionByName(level)
    if nodes is None:
        nodes = rows.select(*columns, F.unhex("hash").alias("children")).where("false")
    return Manifest(_with_parent(rows, many), materialized(_with_parent(nodes, many)), last,
                    root and root[0], size)


def fold_paths(manifest: Manifest) -> DataFrame:
    """Climb from every row's claimed hash to the root.

    Returns the rows' ``id`` and ``hash``, ``subroot`` (the last hash of the
    group), ``proof`` (the hashes beside the path from below, 32 bytes each) and
    ``folded`` (what the claimed hash leads to; the root, if it is right).

    Low nodes are joined by key. The high ones, which many rows share, are few and
    are sent to every task if they are counted to be.
    """
    spark = manifest.rows.sparkSession
    last = 0
    while WIDTH ** (last + 1) <= manifest.size * HOT_SHARE:
        last += 1
    steps = manifest.rows.select("row", F.col("parent_tree").alias("tree"), F.col("parent_level").alias("level"),
                                 F.col("parent_place").alias("place"), F.col("parent_slot").alias("slot"),
                                 F.lit(0).alias("step"), F.unhex("claimed").alias("folded"), F.lit(b"").alias("beside"))
    low = (F.col("tree") != TOP) & (F.col("level") <= last)
    high = manifest.nodes.where(~low)
    few = high.count() <= BROADCAST_NODES
    if last:
        steps = materialized(spark.sql(_CLIMB, rows=steps, nodes=manifest.nodes.where(low)))
    arrived = steps.where(F.col("tree").isNull() | ~low)
    steps = steps.where(low).unionByName(spark.sql(_CLIMB, rows=arrived, nodes=F.broadcast(high) if few else high))
    in_order = F.array_sort(F.collect_list(F.struct("step", "beside")))
    paths = steps.groupBy("row").agg(F.max_by("folded", "step").alias("folded"), in_order.alias("beside"))
    proof = F.aggregate("beside", F.lit(b""), lambda done, s: F.concat(done, s["beside"]))
    groups = manifest.groups.withColumnRenamed("hash", "subroot")
    return (manifest.rows.select("row", "id", "hash", "tree").join(groups, "tree")
            .join(paths.select("row", F.lower(F.hex("folded")).alias("folded"), proof.alias("proof")), "row")
            .select("id", "hash", "subroot", "proof", "folded"))
