"""Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

Rows are the leaves of one tree per section, such as a language; the section roots
are the leaves of one more tree. Every node is labelled with the interval of leaf
ranks that it covers. The parent of a node is therefore the node of the next level
whose interval contains the node's own, and its siblings are what remains of the
parent's interval. A level's intervals all have the same width, so a join finds
containing intervals by an equal bucket number.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pawnstorm.llm.storage import save

# Nodes that are hashed together to their parent.
FANOUT = 8


def row_digest(*values: Column) -> Column:
    """SHA-256 of the values, each as ``-`` for null or as its byte count, ``:`` and its text."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf digest and the siblings on its path."""
    return F.aggregate(path, leaf, lambda own, by: F.sha2(F.concat(by["before"], own, by["after"]), 256))


def siblings(path: Column) -> Column:
    """All sibling digests on a path, from the leaf's level up, as one string."""
    return F.array_join(F.transform(path, lambda by: F.concat(by["before"], by["after"])), "")


def _ranked(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """``leaves`` with their rank in their tree from 0 (``lo``) and the tree's ``size``.

    Rows are sorted across tasks, and each task's first rank follows from the row
    counts of the tasks before it, so no tree is ever gathered in one task. A hash
    of the place splits equal rows, which are alike and may stand in any order.
    """
    spread = leaves.withColumn("tie", F.xxhash64(F.monotonically_increasing_id()))
    dealt = spread.repartitionByRange(*order, "tie").sortWithinPartitions(*order, "tie").drop("tie")
    placed = save(dealt.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")), "manifest-leaves")
    runs = placed.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    earlier = F.coalesce(F.sum("n").over(tree.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = runs.select("tree", "task", (earlier - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return placed.join(starts, ["tree", "task"]).withColumn("lo", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def _levels(leaves: DataFrame) -> list[DataFrame]:
    """Nodes of all trees by level, leaves first, each with its interval ``[lo, hi)`` and children."""
    none = F.lit(None).cast("array<struct<lo:long,hi:long,digest:string>>")
    nodes = leaves.select("tree", "size", "lo", (F.col("lo") + 1).alias("hi"), "digest", none.alias("children"))
    levels, width = [nodes], 1
    largest = leaves.agg(F.max("size")).first()[0] or 0
    while width < largest:
        wider = width * FANOUT
        runs = nodes.where(F.col("size") > width).groupBy("tree", "size", F.floor(F.col("lo") / wider).alias("bucket"))
        family = runs.agg(F.array_sort(F.collect_list(F.struct("lo", "hi", "digest"))).alias("children"))
        parents = family.select(
            "tree", "size", F.col("children")[0]["lo"].alias("lo"), F.element_at("children", -1)["hi"].alias("hi"),
            F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children",
        )
        nodes, width = save(parents, "manifest-level"), wider
        levels.append(nodes)
    return levels


def _tops(levels: list[DataFrame]) -> DataFrame:
    """``(tree, digest)``: the last node left in each tree."""
    tops = None
    for level, nodes in enumerate(levels):
        width = FANOUT**level
        own = nodes.where((F.col("size") <= width) & (F.col("size") > width // FANOUT)).select("tree", "digest")
        tops = own if tops is None else tops.union(own)
    return tops


def _with_paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """``(tree, lo, path, top)`` of all leaves, where ``above(tree, path, top)`` is what lies over each tree.

    Paths grow from the top down: a node takes over its parent's path and puts its
    own siblings in front. A parent has few children, so no join has a hot key.
    """
    over = None
    for level in reversed(range(len(levels))):
        width = FANOUT**level
        nodes = levels[level]
        single = nodes.where((F.col("size") <= width) & (F.col("size") > width // FANOUT)).join(above, "tree")
        reached = single.select("tree", "lo", "hi", "children", "path", "top")
        if over is not None:
            bucket = F.floor(F.col("lo") / (width * FANOUT))
            parents = over.select("tree", bucket.alias("bucket"), F.col("lo").alias("from"), F.col("hi").alias("to"), F.col("children").alias("family"), "path", "top")
            inside = nodes.where(F.col("size") > width).withColumn("bucket", bucket).join(parents, ["tree", "bucket"])
            inside = inside.where("lo >= from and hi <= to")
            before = F.filter("family", lambda c: c["hi"] <= F.col("lo"))["digest"]
            after = F.filter("family", lambda c: c["lo"] >= F.col("hi"))["digest"]
            step = F.struct(F.array_join(before, "").alias("before"), F.array_join(after, "").alias("after"))
            reached = reached.union(inside.select("tree", "lo", "hi", "children", F.concat(F.array(step), "path").alias("path"), "top"))
        over = reached
    return over.select("tree", "lo", "path", "top")


def manifest(rows: DataFrame, fields: Sequence[str], section: str, key: str, also: Mapping[str, Column] | None = None) -> DataFrame:
    """``(key, leaf, subroot, root, path)`` and the columns ``also`` for every row.

    ``leaf`` is the :func:`row_digest` of ``fields``. The leaves of a ``section`` are
    ordered by ``key`` and the sections by their name, nulls first; rows with an
    equal key are ordered by their digest. ``path`` holds the siblings that lead
    from the leaf to ``root`` (:func:`fold`). Null is a section and a key like any
    other. An empty table has no root and gives no rows. Other columns of ``rows``
    play no part, whatever their names are.
    """
    path = F.array().cast("array<struct<before:string,after:string>>")
    also = dict(also or {})
    named = F.col(section).cast("string")
    tree = F.coalesce(F.concat(F.lit("="), named), F.lit("-"))
    leaves = rows.select(
        tree.alias("tree"), named.alias("section"), F.col(key).alias("key"), row_digest(*[F.col(f) for f in fields]).alias("digest"),
        F.struct(F.lit(0), *[value.alias(name) for name, value in also.items()]).alias("also"),
    )
    ranked = save(_ranked(save(leaves, "manifest-digests"), ["section", "key", "digest"]), "manifest-ranked")
    levels = _levels(ranked)
    subroots = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.when(F.col("tree") != "-", F.col("tree")).alias("section"), "digest")
    listed = save(_ranked(subroots, ["section"]), "manifest-sections")
    upper = _levels(listed)
    root = _tops(upper).select("tree", path.alias("path"), F.struct(F.col("digest").alias("root")).alias("top"))
    sections = listed.join(_with_paths(upper, root), ["tree", "lo"])
    above = save(sections.select(F.col("name").alias("tree"), "path", F.struct(F.col("digest").alias("subroot"), "top.root").alias("top")), "manifest-roots")
    proved = ranked.join(_with_paths(levels, above), ["tree", "lo"])
    return proved.select(F.col("key").alias(key), F.col("digest").alias("leaf"), "top.subroot", "top.root", "path", *[F.col("also")[name].alias(name) for name in also])
