"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each.

Rows are the leaves of one hash tree per group, and the tops of these trees are
the leaves of one more.  Leaves are dealt into superblocks of consecutive ones.
Each superblock is first reduced to its top node; the few top nodes climb the
same way.  Then every superblock meets the outer nodes on its way to the root,
and one task finishes its rows: it reduces the leaves again, joins inner and
outer siblings to a proof and folds the presented leaf along it.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.frames import stored

#: Levels that a superblock spans; it has at most 2 to this power leaves.
BLOCK_LEVELS = 12

PATH = "sides string, siblings string"
HEX = 64


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def row_digest(*columns: Column | str) -> Column:
    """Lower-case hex SHA-256 over values with their lengths, so that no two different rows are written alike."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]), 256)


def _levels(nodes: list[str], levels: int) -> list[list[str]]:
    """Nodes level by level: pairs become one node, as does a last one without a partner."""
    found = [nodes]
    for _ in range(levels):
        last = found[-1]
        found.append([digest("".join(last[i : i + 2])) for i in range(0, len(last), 2)])
    return found


def _height(size: int, block_levels: int) -> int:
    """Levels to climb inside a superblock of a tree with ``size`` leaves."""
    return min(block_levels, (size - 1).bit_length())


def fold(leaf: str, sides: str, siblings: str) -> str:
    """The root that a leaf leads to.

    ``sides`` has a letter per level: whether the sibling stands left (``L``) or
    right (``R``) of the node, or there is none (``-``).  ``siblings`` has their
    digests one after another.
    """
    at = 0
    for side in sides:
        sibling = siblings[at : at + HEX] if side != "-" else ""
        at += len(sibling)
        leaf = digest(sibling + leaf if side == "L" else leaf + sibling)
    return leaf


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """``leaves`` with their ``place`` in their ``tree`` by ``order``, and the tree's ``size``.

    Rows are dealt by ranges of the order and numbered where they are; only
    the row counts of the ranges are added up, so a tree may hold all rows.
    """
    ranges = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Stored, since another run of the ranges could number rows differently.
    rows = stored(ranges.withColumn("row", F.monotonically_increasing_id()), "leaf-order").withColumn("range", F.shiftright("row", 33))
    earlier = Window.partitionBy("tree").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("tree", "range").agg(F.min("row").alias("first_row"), F.count("*").alias("n"))
    counts = counts.select(
        "tree", "range",
        (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first_row")).alias("shift"),
        F.sum("n").over(Window.partitionBy("tree")).alias("size"),
    )
    return rows.join(counts, ["tree", "range"]).withColumn("place", F.col("row") + F.col("shift")).drop("range", "row", "shift")


def _reduced(nodes: DataFrame, block_levels: int) -> DataFrame:
    """The top node of each superblock, as nodes of the next tier."""

    def top(rows: pd.DataFrame) -> pd.DataFrame:
        first, size = rows.iloc[0], int(rows["size"].iloc[0])
        node = _levels(rows.sort_values("place")["node"].tolist(), _height(size, block_levels))[-1][0]
        return pd.DataFrame([(first["tree"], int(first["place"]) >> block_levels, (size - 1 >> block_levels) + 1, node)])

    rows = nodes.select("tree", "place", "size", "node")
    return rows.groupBy("tree", F.shiftright("place", block_levels)).applyInPandas(top, "tree string, place long, size long, node string")


def _meet(nodes: DataFrame, outer: DataFrame, block_levels: int) -> DataFrame:
    """Join each superblock of ``nodes`` with the ``outer`` path of its top node, and finish its rows in one task.

    Adds ``sides``, ``siblings``, ``folded`` (the end of the path from ``presented``) and further columns of ``outer``.
    """
    kept = [c for c in nodes.columns if c != "size"]
    added = [c for c in outer.columns if c not in ("tree", "place", "sides", "siblings")]

    def finish(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("place", ignore_index=True)
        levels = _levels(rows["node"].tolist(), _height(int(rows["size"].iloc[0]), block_levels))[:-1] if len(rows) else []
        outer_sides, outer_siblings = above["sides"].iloc[0], above["siblings"].iloc[0]
        paths = []
        for i in range(len(rows)):
            sides, siblings = [], []
            for level in levels:
                other = i ^ 1
                sides.append("-" if other >= len(level) else "L" if other < i else "R")
                siblings.extend(level[other : other + 1])
                i >>= 1
            paths.append(("".join(sides) + outer_sides, "".join(siblings) + outer_siblings))
        rows["sides"], rows["siblings"] = [p[0] for p in paths], [p[1] for p in paths]
        rows["folded"] = [fold(leaf, *path) for leaf, path in zip(rows["presented"], paths)]
        rows[added] = above[added].iloc[0]
        return rows[[*kept, "sides", "siblings", "folded", *added]]

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name in kept)
    result = ", ".join([fields, PATH, "folded string", *[f"{c} string" for c in added]])
    blocks = outer.withColumnRenamed("place", "block").groupBy("tree", "block")
    return nodes.groupBy("tree", F.shiftright("place", block_levels)).cogroup(blocks).applyInPandas(finish, result)


def _climb(nodes: DataFrame, block_levels: int) -> DataFrame:
    """``nodes`` (``tree, place, size, node``) with their path to the top of their tree, which is ``folded``."""
    if (nodes.agg(F.max("size")).first()[0] or 1) == 1:
        return nodes.select("tree", "place", "node", F.lit("").alias("sides"), F.lit("").alias("siblings"), F.col("node").alias("folded"))
    outer = _climb(stored(_reduced(nodes, block_levels), "superblocks"), block_levels)
    nodes = nodes.select("tree", "place", "size", "node", F.col("node").alias("presented"))
    return _meet(nodes, outer.select("tree", "place", "sides", "siblings"), block_levels).drop("presented")


def manifest(leaves: DataFrame, block_levels: int = BLOCK_LEVELS) -> DataFrame:
    """``subroot``, ``root`` and the path to the root for each row of ``leaves``.

    ``leaves`` has ``tree`` (the group, a string or null), ``item`` (its order
    within the group), ``leaf`` and ``presented``, both digests.  Returns these
    with ``subroot`` (top of the group's tree), ``root``, the path as
    :func:`fold` takes it (``sides, siblings``), and ``folded_root``, where
    that path leads from ``presented``.  A row is verified if this is the root.

    Groups follow each other in byte order, null first.  Rows of an equal
    ``item`` are ordered by their digests, rows without one come first.
    An empty table has no root and gives no rows.
    """
    # A null group sorts before, and stays apart from, the empty string.
    tree = F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))
    rows = stored(leaves.select(tree.alias("tree"), "item", F.col("leaf").alias("node"), "presented"), "leaves")
    rows = _placed(rows, ["item", "node", "presented"])
    tops = stored(_climb(stored(_reduced(rows, block_levels), "superblocks"), block_levels), "tops")

    subroots = tops.filter("place = 0").select(F.lit("").alias("tree"), F.col("tree").alias("item"), F.col("folded").alias("node"))
    subroots = _placed(subroots, ["item"])
    above = _climb(subroots, block_levels).select("place", F.col("sides").alias("s"), F.col("siblings").alias("b"), F.col("folded").alias("root"))
    above = above.join(subroots.select("place", F.col("item").alias("tree"), F.col("node").alias("subroot")), "place").drop("place")
    outer = tops.join(above, "tree").select(
        "tree", "place", F.concat("sides", "s").alias("sides"), F.concat("siblings", "b").alias("siblings"), "subroot", "root"
    )
    # Ids pass pandas as text, which keeps nulls and large ids exact.
    done = _meet(rows.withColumn("item", F.col("item").cast("string")), outer, block_levels)
    return done.select(
        F.when(F.col("tree") != "", F.substr("tree", F.lit(2))).alias("tree"),
        F.col("item").cast(leaves.schema["item"].dataType).alias("item"),
        F.col("node").alias("leaf"), "presented", "subroot", "root", "sides", "siblings", F.col("folded").alias("folded_root"),
    )
