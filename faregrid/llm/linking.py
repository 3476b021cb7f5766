"""Group documents through posting lists without forming all pairs of a list."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faregrid.llm.components import connected_components
from faregrid.llm.frames import stored


#: How often members outside of a list's main component are compared with one of its members before all are.
LEADER_ROUNDS = 2


def _mixed(postings: DataFrame, groups: DataFrame) -> DataFrame:
    """``list, doc_id, component_id, main`` of lists whose members are in several components; main is the largest."""
    placed = postings.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    sizes = placed.groupBy("list", "component_id").count()
    mixed = sizes.groupBy("list").agg(
        F.max_by("component_id", F.struct("count", "component_id")).alias("main"), F.count("*").alias("groups")
    )
    return stored(placed.join(mixed.filter("groups > 1").select("list", "main"), "list"), "mixed")


def linked_groups(
    postings: DataFrame, confirm: Callable[[DataFrame], DataFrame], finer: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Components of the links among documents that share a list.

    ``postings`` has ``list, doc_id``, and every pair to be linked shares a
    list.  ``confirm`` takes candidate pairs ``a, b`` (a > b) and returns those
    that are links.  Members of a list are first compared with its smallest
    id, then, if that leaves them outside of the list's main component, with
    members of it that differ from list to list.  Only members that are still
    in different components are compared with each other, so no link between
    components is lost and a large group of copies costs few comparisons.
    For that last step ``finer`` can give other postings of the documents in
    question (``doc_id, component_id``), with shorter lists that still hold
    every link between components.  They have a further column ``side``: two
    members of a list are compared only if their sides add up to 0.

    Returns ``doc_id, component_id`` of the documents linked to a smaller id.
    """
    pair = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    led = postings.select("doc_id", F.min("doc_id").over(Window.partitionBy("list")).alias("leader")).filter("doc_id != leader")
    tried = stored(led.select(*pair("doc_id", "leader")).distinct(), "tried")
    links = stored(confirm(tried), "links")
    groups = connected_components(links)

    for turn in range(LEADER_ROUNDS + 1):
        mixed = _mixed(postings, groups)
        if turn == LEADER_ROUNDS and finer:
            mixed = _mixed(stored(finer(mixed.select("doc_id", "component_id").distinct()), "finer"), groups)
        others = mixed.filter("component_id != main").drop("main")
        if turn < LEADER_ROUNDS:
            inside = mixed.filter("component_id = main").groupBy("list")
            leaders = inside.agg(F.min_by("doc_id", F.xxhash64("list", "doc_id", F.lit(turn))).alias("leader"))
            pairs = others.join(leaders, "list").select(*pair("doc_id", "leader"))
        else:
            every = mixed.drop("main").withColumnsRenamed({"doc_id": "other", "component_id": "other_component"})
            if finer:
                every = every.withColumn("side", -F.col("side"))
            pairs = others.join(every, ["list", "side"] if finer else "list").filter("component_id != other_component").select(*pair("doc_id", "other"))
        pairs = stored(pairs.distinct().join(tried, ["a", "b"], "left_anti"), "tried")
        if pairs.isEmpty():
            continue
        more = stored(confirm(pairs), "links")
        tried, links = tried.union(pairs), links.union(more)
        if not more.isEmpty():
            groups = connected_components(links)
    return groups
