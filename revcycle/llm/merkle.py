"""A Merkle manifest: one digest for a dataset, and a proof for each of its documents.

The documents of a group (say, a language) are the leaves of one tree, in the
order of their ids.  Up to `fanout` neighbouring nodes form a run, and the
digest of their digests is their parent.  The groups' top nodes are the leaves
of a last tree, whose top node is the root of the dataset.

Nodes know their index, so the index of a sibling is plain arithmetic.  Every
level is joined with itself on it: the node at slot zero of a run takes in the
one at each further slot, and emits the parent.  Only ids and digests are
shuffled; texts are read once, where they lie.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revcycle.llm.shared import keep, small, stored

DIGEST = 64  # hex digits of a SHA-256 digest
# Groups whose top nodes may be sent to all tasks at once; more are joined by a shuffle.
BROADCAST_GROUPS = 10_000


def digest(*values: str | Column) -> Column:
    """SHA-256 of a row's values, in which neither nulls nor borders can be confused.

    A null counts as ``-``, other values as the length of their text in UTF-8
    bytes, a colon and the text.
    """
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and the siblings on its path."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def siblings(path: Column) -> Column:
    """The digests of all siblings on a path as one text, from the leaf to the root."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add `index`, which counts the rows of each group from 0 in the given order.

    Rows are dealt by ranges of group and order, so a large group is shared by
    many tasks.  What goes back to them is where each group starts in each
    partition: at most as many rows as there are partitions and groups.
    """
    placed = keep(rows.repartitionByRange(group, *order).sortWithinPartitions(group, *order))
    placed = placed.withColumn("place", F.monotonically_increasing_id())
    part = F.shiftright("place", 33)
    runs = placed.groupBy(F.col(group).alias("g"), part.alias("part")).agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("g").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = runs.select("g", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"))
    return (placed.join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("g")) & (part == F.col("part")))
            .withColumn("index", F.col("place") + F.col("shift")).drop("place", "shift", "g", "part"))


def _parents(nodes: DataFrame, fanout: int) -> DataFrame:
    """One row per run of `nodes`: its index, its number of nodes a level up, and its digests end to end.

    All joins are on the index of a run's first node, so each node is shuffled once.
    """
    slot = F.col("index") % fanout
    runs, parts = nodes.filter(slot == 0).select("tree", "index", "n", F.col("digest").alias("d0")), ["d0"]
    for offset in range(1, fanout):
        parts.append(f"d{offset}")
        runs = runs.join(nodes.filter(slot == offset).select(
            "tree", (F.col("index") - offset).alias("index"), F.col("digest").alias(parts[-1])),
            ["tree", "index"], "left")
    return runs.select("tree", F.expr(f"index div {fanout}").alias("index"),
                       F.expr(f"(n + {fanout - 1}) div {fanout}").alias("n"),
                       F.concat_ws("", *parts).alias("children")).withColumn("digest", F.sha2("children", 256))


def _step(slot: Column) -> Column:
    """A path of one step: the siblings before and after a slot of `children`."""
    return F.array(F.struct(
        F.substr("children", F.lit(1), slot * DIGEST).alias("before"),
        F.substr("children", (slot + 1) * DIGEST + 1).alias("after")))


@dataclass
class Forest:
    """Trees over `leaves`: their levels above the leaves, lowest first, and their top nodes (tree, digest)."""

    leaves: DataFrame
    levels: list[DataFrame]
    tops: DataFrame
    fanout: int

    def paths(self) -> DataFrame:
        """The leaves with `path`, the siblings of each on its way to the top of its tree."""
        above = None
        for level in reversed([self.leaves, *self.levels]):
            if above is None:
                above = level.withColumn("path", F.expr("cast(array() as array<struct<before: string, after: string>>)"))
                continue
            run = above.select(F.col("tree").alias("t"), F.col("index").alias("run"), F.col("children"),
                               F.col("path").alias("upper"))
            joined = level.withColumnRenamed("children", "below") if "children" in level.columns else level
            joined = joined.join(run, (F.col("tree") == F.col("t"))
                                 & (F.expr(f"index div {self.fanout}") == F.col("run")), "left")
            path = F.coalesce(F.concat(_step((F.col("index") % self.fanout).cast("int")), "upper"),
                              F.expr("cast(array() as array<struct<before: string, after: string>>)"))
            above = joined.withColumn("path", path).drop("t", "run", "children", "upper")
            if "below" in above.columns:
                above = above.withColumnRenamed("below", "children")
        return above


def grow(leaves: DataFrame, fanout: int) -> Forest:
    """Build the trees over `leaves`: rows of `tree`, `index`, `n` (leaves of the tree) and `digest`."""
    columns = ["tree", "index", "n", "digest"]
    nodes, levels, tops = leaves.select(*columns), [], leaves.filter("n = 1").select("tree", "digest")
    most = leaves.agg(F.max("n")).first()[0] or 0
    while most > 1:
        levels.append(stored(_parents(nodes.filter("n > 1"), fanout), "merkle-level"))
        nodes = levels[-1].select(*columns)
        tops = tops.union(nodes.filter("n = 1").select("tree", "digest"))
        most = -(-most // fanout)
    return Forest(leaves, levels, tops, fanout)


def build_manifest(docs: DataFrame, values: list[str], id_col: str = "doc_id", group_col: str = "lang",
                   fanout: int = 8, carry: dict[str, Column] | None = None) -> DataFrame:
    """One row per row of `docs`: its id, `leaf`, `subroot`, `root` and `path`, and the columns `carry`.

    `leaf` is the digest of the columns `values`, `subroot` the top node of its
    group's tree and `root` that of the dataset.  `path` holds, per level, the
    digests of a run before and after the node on the way to the root; a node
    without siblings has a step with two empty texts.  `fold(leaf, path)` gives
    the root again if and only if the leaf is unchanged.

    Rows without a group form a group, which comes first; groups follow in the
    order of their bytes.  Rows without an id come first in their group, and
    rows that repeat an id follow each other by their digests.  An empty table
    gives an empty manifest.
    """
    carry = carry or {}
    rows = stored(docs.select(F.col(id_col).alias("__id"), F.col(group_col).cast("string").alias("__group"),
                              digest(*values).alias("digest"), *[c.alias(f"__c_{name}") for name, c in carry.items()]),
                  "merkle-leaves")
    # One row per group; the order of so few rows is found in one task.
    trees = rows.groupBy(F.col("__group").alias("__g")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "tree", (F.row_number().over(Window.orderBy(F.col("__g").asc_nulls_first())) - 1).cast("long"))
    trees = small(stored(trees, "merkle-groups"), BROADCAST_GROUPS)
    leaves = _numbered(rows, "__group", ["__id", "digest"]).join(
        trees, F.col("__group").eqNullSafe(F.col("__g"))).drop("__group", "__g")

    forest = grow(stored(leaves, "merkle-numbered"), fanout)
    tops = forest.tops
    groups = tops.count()
    crown = grow(stored(tops.select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("index"),
                                    F.lit(groups).cast("long").alias("n"), "digest"), "merkle-subroots"), fanout)
    top = crown.tops.first()
    upper = crown.paths().select(F.col("index").alias("__t"), F.col("digest").alias("subroot"), F.col("path").alias("__up"))
    upper = small(stored(upper, "merkle-crown"), BROADCAST_GROUPS)
    return forest.paths().join(upper, F.col("tree") == F.col("__t")).select(
        F.col("__id").alias(id_col), F.col("digest").alias("leaf"), "subroot",
        F.lit(top.digest if top else None).cast("string").alias("root"),
        F.concat("path", "__up").alias("path"), *[F.col(f"__c_{name}").alias(name) for name in carry])
