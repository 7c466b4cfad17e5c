"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotwatch.scaling.joins import salted_join
from lotwatch.scaling.workspace import written_table

# Most searches finish within a few BFS steps, each of which is much cheaper than a contraction.
_MAX_BFS_STEPS = 6


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to every ``node`` connected to another by an ``a``-``b`` edge.

    The label is one of the component's nodes. Each iteration merges every node into the member of
    its neighbourhood with the lowest hash, until no edges remain. An iteration is expected to
    remove a constant fraction of the nodes regardless of graph shape, so even a long chain takes a
    logarithmic number of progressively cheaper iterations.
    """
    remaining = written_table(_normalize_edges(edges))
    leader_maps = []
    while not remaining.isEmpty():
        leaders = written_table(_select_leaders(remaining, seed=len(leader_maps)))
        a_mapped = salted_join(
            remaining, leaders.toDF("a", "new_a"), ["a"], "inner", ["b"]
        )
        ab_mapped = salted_join(
            a_mapped, leaders.toDF("b", "new_b"), ["b"], "inner", ["a"]
        )
        remaining = written_table(
            _normalize_edges(ab_mapped.selectExpr("new_a AS a", "new_b AS b"))
        )
        leader_maps.append(leaders)

    labels = (leader_maps.pop() if leader_maps else remaining).toDF("node", "component")
    for leaders in reversed(leader_maps):
        joined = salted_join(
            leaders, labels.toDF("leader", "label"), ["leader"], "left", ["node"]
        )
        labels = written_table(
            joined.selectExpr("node", "coalesce(label, leader) AS component")
        )
    return labels


def find_reachable_nodes(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return each distinct ``node`` in ``seeds`` or reachable from them via ``a``-``b`` edges.

    Starts with a breadth-first search, which avoids shuffling the edges while few nodes are
    reached. Falls back to connected components over the whole graph only if it hits long chains.
    """
    edges = written_table(_normalize_edges(edges))
    adjacency = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    visited = frontier = written_table(seeds.select("node").dropna().distinct())
    for _ in range(_MAX_BFS_STEPS):
        neighbours = adjacency.join(frontier, "node", "left_semi").selectExpr(
            "neighbour AS node"
        )
        frontier = written_table(
            neighbours.join(visited, "node", "left_anti").distinct()
        )
        if frontier.isEmpty():
            return written_table(visited)
        visited = visited.union(frontier)
    labels = connected_components(edges)
    components = (
        labels.join(visited, "node", "left_semi").select("component").distinct()
    )
    members = salted_join(
        labels, written_table(components), ["component"], "left_semi", ["node"]
    )
    return written_table(members.select("node").union(visited).distinct())


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    hashed = ", ".join(
        f"struct(xxhash64({seed}, {col}) AS draw, {col} AS node)" for col in "ab"
    )
    candidates = edges.selectExpr(
        "explode(array(a, b)) AS node", f"least({hashed}) AS offer"
    )
    return candidates.groupBy("node").agg(F.expr("min(offer).node AS leader"))
