"""Graph algorithms implemented as iterative joins.

A node's neighbours are never collected in one task: every step is either an aggregation with a
map-side combine or a join that can be split. Each iteration is materialized to truncate lineage.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import chain, repeat

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, greatest, least, lit, struct

from aliquot.operators.joins import skew_join
from aliquot.workspace import materialize, scratch

HOPS_PER_PASS = 3

# Most searches converge within this many passes and avoid the cost of building shortcuts.
PASSES_WITHOUT_SHORTCUTS = 5


def connected_components(links: DataFrame) -> DataFrame:
    """Label each node with the smallest node reachable in the two-column edge list ``links``.

    Returns ``node`` and ``component`` for every node except the smallest in each component.
    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so even a long chain needs only about O(log n) passes.
    """
    endpoints = greatest(*links.columns).alias("high"), least(*links.columns).alias(
        "low"
    )
    edges = materialize(links.select(*endpoints).where("high != low").distinct())
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _find_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("parent"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest neighbour, if smaller."""
    joined = skew_join(
        edges, _find_parents(edges).toDF("low", "parent"), ["low"], "left"
    )
    return joined.selectExpr("high", "coalesce(parent, low) AS low")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    joined = skew_join(edges, _find_parents(edges), ["high"])
    return joined.selectExpr(
        "if(low = parent, high, low) AS high", "parent AS low"
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_leaf)")
    nodes = endpoints.groupBy("node").agg(
        bool_or("is_leaf").alias("is_leaf"), count("*").alias("degree")
    )
    return nodes.where("is_leaf AND degree > 1").isEmpty()


def follow_links(links: DataFrame) -> DataFrame:
    """Resolve ``links`` (``node``, ``next``), at most one per node, to their terminal nodes.

    Adds the ``final`` node and the number of ``hops``, both null if the path enters a cycle.
    Pointer jumping doubles the distance covered in each pass. A terminating path has a suffix of
    every shorter length, so once a pass resolves no path, all remaining paths lead to cycles.
    """
    non_terminals = links.selectExpr("node AS next", "false AS ended")
    paths = materialize(
        skew_join(links, non_terminals, ["next"], "left").selectExpr(
            "node", "next", "next AS final", "1L AS hops", "ended IS NULL AS ended"
        )
    )
    prev_unresolved = None
    while (n_unresolved := paths.where("NOT ended").count()) not in (
        0,
        prev_unresolved,
    ):
        prev_unresolved = n_unresolved
        extensions = paths.selectExpr(
            "node AS final", "struct(final, hops, ended) AS onward"
        )
        extended = skew_join(
            paths.where("NOT ended"), extensions, ["final"]
        ).selectExpr(
            "node", "next", "onward.final", "hops + onward.hops AS hops", "onward.ended"
        )
        paths = materialize(paths.where("ended").unionByName(extended))
    return paths.selectExpr(
        "node",
        "next",
        "if(ended, final, NULL) AS final",
        "if(ended, hops, NULL) AS hops",
    )


def _iter_shortcuts(bridges: DataFrame) -> Iterator[DataFrame]:
    """Yield tables of chain shortcuts (``group``, ``target``, ``length``), doubling ``length``.

    A node in exactly two groups forms an edge between them, and a chain continues through every
    group of degree two. No table therefore has more rows than there are directed edges.
    """
    endpoints = bridges.groupBy("node").agg(
        F.min("group"), F.max("group"), count("*").alias("n")
    )
    pairs = endpoints.where("n = 2").drop("node", "n").toDF("a", "b")
    edges = materialize(
        pairs.selectExpr("stack(2, a, b, b, a) AS (group, target)").distinct()
    )
    chain_flags = edges.groupBy("group").agg((count("*") == 2).alias("passable"))
    paths = skew_join(edges, chain_flags, ["group"]).selectExpr(
        "group", "passable", "target AS second", "group AS last_but_one", "target"
    )
    length, max_length = 1, edges.count()
    while length < max_length:
        extensions = paths.where("passable").selectExpr(
            "group AS target", "struct(*) AS onward"
        )
        extended = skew_join(paths, extensions, ["target"]).where(
            "onward.second != last_but_one"
        )
        paths = materialize(
            extended.select(*paths.columns[:3], "onward.last_but_one", "onward.target")
        )
        if paths.isEmpty():
            return
        length *= 2
        yield paths.select("group", "target", lit(length).alias("length"))


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find multi-source shortest paths, where nodes are adjacent if they share a group.

    Takes distinct ``memberships`` (``node``, ``group``) and ``sources`` (``node``). Returns each
    reachable ``node`` with its minimum ``hops`` and the smallest ``source`` at that distance.

    The search traverses groups, so it never enumerates the node pairs within one. It reads only
    nodes that belong to multiple groups, and labels the rest at the end. In each pass, groups whose
    label improved propagate it over several hops and over all shortcuts built so far. A chain
    therefore takes O(log n) passes, and the labels are exact once none improves.
    """

    def min_label_by(labels: DataFrame, key: str) -> DataFrame:
        return labels.groupBy(key).agg(F.min("label").alias("label"))

    def label_expr(hops: int | str, source: str = "label.source") -> str:
        return f"struct({hops} AS hops, {source} AS source) AS label"

    def propagate_one_hop(group_labels: DataFrame) -> DataFrame:
        bridge_labels = min_label_by(
            skew_join(bridges, group_labels, ["group"]), "node"
        )
        propagated = skew_join(bridges, bridge_labels, ["node"])
        return min_label_by(
            propagated.selectExpr("group", label_expr("label.hops + 1")), "group"
        )

    with scratch(memberships.sparkSession) as persist:
        multi_group_nodes = (
            memberships.groupBy("node").count().where("count > 1").select("node")
        )
        bridges = materialize(
            skew_join(memberships, multi_group_nodes, ["node"], "left_semi")
        )
        source_memberships = skew_join(memberships, sources, ["node"], "left_semi")
        initial_labels = min_label_by(
            source_memberships.selectExpr("group", label_expr(1, "node")), "group"
        )
        group_labels = materialize(initial_labels.withColumn("improved", lit(True)))

        shortcuts = []
        shortcut_iter = chain(
            repeat(None, PASSES_WITHOUT_SHORTCUTS), _iter_shortcuts(bridges)
        )
        while not (
            frontier := group_labels.where("improved").drop("improved")
        ).isEmpty():
            messages = [frontier]
            for _ in range(HOPS_PER_PASS):
                messages.append(propagate_one_hop(messages[-1]))
            if (new_shortcuts := next(shortcut_iter, None)) is not None:
                shortcuts.append(new_shortcuts)
            if shortcuts:
                jumps = skew_join(
                    reduce(DataFrame.union, shortcuts), frontier, ["group"]
                )
                messages.append(
                    jumps.selectExpr("target", label_expr("label.hops + length"))
                )
            propagated = reduce(DataFrame.union, messages[1:]).withColumn(
                "improved", lit(True)
            )
            candidates = group_labels.withColumn("improved", lit(False)).union(
                propagated
            )
            best = candidates.groupBy("group").agg(
                F.min(struct("label", "improved")).alias("best")
            )
            group_labels = materialize(best.select("group", "best.*"))

        member_labels = skew_join(memberships, group_labels, ["group"]).select(
            "node", "label"
        )
        source_labels = sources.selectExpr("node", label_expr(0, "node"))
        return persist(
            min_label_by(member_labels.union(source_labels), "node").select(
                "node", "label.*"
            )
        )
