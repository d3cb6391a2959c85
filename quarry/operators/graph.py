"""Undirected multigraph jobs over edge and vertex tables of many graphs.

Edges are ``(graph_id, edge_id, src, dst)`` and listed vertices
``(graph_id, node_id)``. A graph's vertices are its listed vertices plus every
edge endpoint; parallel edges and self-loops all count. Degrees, parity
verdicts and edge numbering are aggregates and joins. Connected components use
the large-star / small-star iteration of Kiveris et al. ("Connected Components
in MapReduce and Beyond", SoCC 2014), which needs O(log^2 n) rounds of joins
and aggregates. Euler trails are built by joins as well
(:mod:`quarry.operators.euler`).
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators.ranking import with_group_position
from quarry.session import checkpoint_dir, ship_package


def edge_ends(edges: DataFrame) -> DataFrame:
    """``graph_id, node_id``: one row per edge end (a self-loop gives two)."""
    return edges.select("graph_id", F.explode(F.array("src", "dst")).alias("node_id"))


def vertices(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Distinct ``(graph_id, node_id)`` of listed vertices and edge endpoints."""
    return nodes.select("graph_id", "node_id").unionByName(edge_ends(edges)).distinct()


def degrees(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph_id, node_id, degree`` for every vertex; unconnected vertices have 0.

    Listed vertices contribute 0 and each edge end 1 to one aggregation, so the
    vertex set and the degrees come out of a single shuffle with map-side sums.
    """
    listed = nodes.select("graph_id", "node_id", F.lit(0).alias("w"))
    ends = edge_ends(edges).withColumn("w", F.lit(1))
    return listed.unionByName(ends).groupBy("graph_id", "node_id").agg(F.sum("w").cast("long").alias("degree"))


def odd_degree_vertices(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    return degrees(edges, nodes).where(F.col("degree") % 2 == 1)


def verdict_by_parity(odd_count: str = "odd_count") -> F.Column:
    return (
        F.when(F.col(odd_count) == 0, F.lit("circuit"))
        .when(F.col(odd_count) == 2, F.lit("path"))
        .otherwise(F.lit("neither"))
    )


def euler_classification(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph_id, odd_count, verdict`` judged on degree parity alone."""
    per_graph = degrees(edges, nodes).groupBy("graph_id").agg(
        F.count_if(F.col("degree") % 2 == 1).alias("odd_count")
    )
    return per_graph.withColumn("verdict", verdict_by_parity())


def parallel_edge_numbers(edges: DataFrame) -> DataFrame:
    """``edge_id, graph_id, u, v, k``: ``u <= v`` are the endpoints, ``k`` numbers parallel edges by edge_id."""
    pairs = edges.select(
        "edge_id", "graph_id", F.least("src", "dst").alias("u"), F.greatest("src", "dst").alias("v")
    )
    numbered = with_group_position(pairs, ["graph_id", "u", "v"], [F.col("edge_id")], "k")
    return numbered.select("edge_id", "graph_id", "u", "v", F.col("k").cast("int").alias("k"))


def _symmetric(e: DataFrame) -> DataFrame:
    return e.select("g", F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        e.select("g", F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(e: DataFrame) -> DataFrame:
    adj = _symmetric(e)
    mins = adj.groupBy("g", "u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    out = adj.join(mins, ["g", "u"]).where(F.col("v") > F.col("u"))
    # Repeated edges are harmless here: the small-star step that follows takes
    # minima and removes repeats itself, so this saves a shuffle per round.
    return out.select("g", F.col("v").alias("a"), F.col("m").alias("b"))


def _small_star(e: DataFrame) -> DataFrame:
    adj = _symmetric(e).where(F.col("v") < F.col("u"))
    mins = adj.groupBy("g", "u").agg(F.min("v").alias("m"))
    leaves = adj.join(mins, ["g", "u"]).where(F.col("v") != F.col("m")).select("g", F.col("v").alias("a"), F.col("m").alias("b"))
    centres = mins.select("g", F.col("u").alias("a"), F.col("m").alias("b"))
    return leaves.unionByName(centres).distinct()


def _is_star_forest(e: DataFrame) -> bool:
    """Whether every component of ``e`` is a star around its smallest vertex.

    Edges are stored as ``(a, b)`` with ``a > b``. The set is a star forest when
    every leaf ``a`` has exactly one edge and no vertex is both a leaf and a
    centre; such a set is a fixed point of both star steps.
    """
    roles = e.select("g", F.col("a").alias("v"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select("g", F.col("b").alias("v"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per_vertex = roles.groupBy("g", "v").agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
    bad = per_vertex.where((F.col("leaf") > 1) | ((F.col("leaf") > 0) & (F.col("centre") > 0)))
    return bad.limit(1).count() == 0


# Vertices held by one task's union-find before it hands on its forest and starts afresh.
FOREST_VERTICES = 500_000


def _forest_of_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace the ``(g, a, b)`` edges of a partition by stars that connect the same vertices.

    Each star joins a vertex to the smallest one it is connected to within
    the partition, so parallel and cyclic edges disappear before any shuffle.
    """
    parent: dict = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def stars():
        rows = [(v[0], v[1], find(v)[1]) for v in parent if parent[v] != v]
        return pd.DataFrame(rows, columns=["g", "a", "b"])

    for pdf in batches:
        for g, a, b in zip(pdf["g"], pdf["a"], pdf["b"], strict=True):
            parent.setdefault((g, a), (g, a))
            parent.setdefault((g, b), (g, b))
            ra, rb = find((g, a)), find((g, b))
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
        if len(parent) > FOREST_VERTICES:
            yield stars()
            parent = {}
    if parent:
        yield stars()


def component_labels(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """``graph_id, node_id, component`` for every endpoint of a non-loop edge; the label is the smallest id.

    Every input partition first reduces its edges to a star forest. Large-star
    / small-star rounds, each checkpointed to cut the lineage, then join the
    forests until every component is a star around its smallest vertex.
    Vertex ids may be of any ordered type.
    """
    checkpoint_dir(edges.sparkSession)
    ship_package(edges.sparkSession)
    pairs = edges.where((F.col("src") != F.col("dst")) & F.col("graph_id").isNotNull()).select(
        F.col("graph_id").alias("g"), F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")
    )
    e = pairs.mapInPandas(_forest_of_partition, pairs.schema).checkpoint(eager=True)
    for _ in range(max_rounds):
        if _is_star_forest(e):
            break
        e = _small_star(_large_star(e)).checkpoint(eager=True)
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    adj = _symmetric(e)
    return adj.groupBy(F.col("g").alias("graph_id"), F.col("u").alias("node_id")).agg(
        F.least(F.col("u"), F.min("v")).alias("component")
    )


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph_id, node_id, component`` for every vertex; an unconnected vertex is its own component."""
    labels = component_labels(edges)
    verts = vertices(edges, nodes)
    return verts.join(labels, ["graph_id", "node_id"], "left").select(
        "graph_id", "node_id", F.coalesce("component", "node_id").alias("component")
    )


def euler_classification_connected(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph_id, odd_count, edge_components, verdict`` also requiring connected edges.

    A graph without edges is a circuit; edges in more than one component give
    neither; otherwise the parity verdict holds.
    """
    deg = degrees(edges, nodes)
    labels = component_labels(edges)
    # Components holding an edge: those of non-loop edges, plus lone vertices whose only edges are self-loops.
    looped = deg.where(F.col("degree") > 0).join(labels, ["graph_id", "node_id"], "left").select(
        "graph_id", F.coalesce("component", "node_id").alias("component")
    )
    comps = looped.groupBy("graph_id").agg(F.countDistinct("component").alias("edge_components"))
    odd = deg.groupBy("graph_id").agg(
        F.count_if(F.col("degree") % 2 == 1).alias("odd_count"),
        F.sum("degree").alias("ends"),
    )
    out = odd.join(comps, "graph_id", "left").select(
        "graph_id", "odd_count", F.coalesce("edge_components", F.lit(0)).cast("long").alias("edge_components"), "ends"
    )
    verdict = (
        F.when(F.col("ends") == 0, F.lit("circuit"))
        .when(F.col("edge_components") > 1, F.lit("neither"))
        .otherwise(verdict_by_parity())
    )
    return out.select("graph_id", "odd_count", "edge_components", verdict.alias("verdict"))


def missing_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """``graph_id, n, from_node, to_node``: the fewest edges whose addition gives each graph an Euler circuit.

    Every vertex of odd degree needs one more edge end, and every component
    without such vertices two, to link it to the others. These ends, ordered by
    component, stand in a ring: joining the second to the third, the fourth to
    the fifth, and the last to the first pairs vertices inside components and
    links all components in a circle. Graphs that have a circuit give no rows.
    """
    labels = component_labels(edges)
    ends = degrees(edges, nodes).where("degree > 0").join(labels, ["graph_id", "node_id"], "left")
    ends = ends.select("graph_id", F.coalesce("component", "node_id").alias("component"), "node_id", (F.col("degree") % 2).alias("odd"))
    even = ends.groupBy("graph_id", "component").agg(F.max("odd").alias("odd"), F.min("node_id").alias("node_id")).where("odd = 0")
    needed = ends.where("odd = 1").drop("odd").unionByName(
        even.select("graph_id", "component", F.explode(F.array("node_id", "node_id")).alias("node_id"))
    )
    placed = with_group_position(needed, ["graph_id"], ["component", "node_id"], "place")
    # A graph with a circuit needs only the two ends of its single component, at one vertex.
    sizes = placed.groupBy("graph_id").agg(F.count(F.lit(1)).alias("size"), F.min("node_id").alias("a"), F.max("node_id").alias("b"))
    ring = placed.join(sizes.where("size > 2 OR a < b").select("graph_id", "size"), "graph_id")
    n = F.floor((F.col("place") + 1) % F.col("size") / 2).cast("int")
    side = F.col("place") % 2
    return ring.groupBy("graph_id", n.alias("n")).agg(
        F.max(F.when(side == 1, F.col("node_id"))).alias("from_node"), F.max(F.when(side == 0, F.col("node_id"))).alias("to_node")
    )


def euler_trails(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """One Euler walk per graph whose connected verdict is circuit or path and that has edges.

    Graphs that lie inside one task are walked there. Of those spread over
    several tasks only pieces of trails, each taken for one edge, are judged and
    joined (:mod:`quarry.operators.euler`), so no graph needs to fit in one task.
    """
    from quarry.operators.euler import distributed_walks, local_trails, trail_pieces

    trails = local_trails(edges)
    done = trails.where("whole").select("graph_id", F.col("pos").cast("int").alias("step"), "edge_id", "from_node", "to_node")
    members = trail_pieces(trails.where("NOT whole")).checkpoint(eager=True)
    pieces = members.groupBy("graph_id", F.col("piece").alias("edge_id")).agg(
        F.min_by("from_node", "offset").alias("src"), F.max_by("to_node", "offset").alias("dst"), F.count(F.lit(1)).alias("length")
    )
    listed = nodes.join(pieces.select("graph_id").distinct(), "graph_id", "left_semi")
    verdicts = euler_classification_connected(pieces, listed).where(F.col("verdict").isin("circuit", "path"))
    walkable = pieces.join(verdicts.select("graph_id"), "graph_id", "left_semi").checkpoint(eager=True)
    odd = odd_degree_vertices(walkable, listed.join(walkable.select("graph_id").distinct(), "graph_id", "left_semi"))
    odd_pairs = odd.groupBy("graph_id").agg(F.min("node_id").alias("a"), F.max("node_id").alias("b"))
    walks = distributed_walks(walkable, odd_pairs).select(
        "graph_id", F.col("edge_id").alias("piece"), "step", F.col("from_node").alias("enters")
    )
    placed = members.join(walks, ["graph_id", "piece"]).join(
        walkable.select("graph_id", F.col("edge_id").alias("piece"), "src", "length"), ["graph_id", "piece"]
    )
    onward = F.col("enters") == F.col("src")
    return done.unionByName(placed.select(
        "graph_id",
        (F.col("step") + F.when(onward, F.col("offset")).otherwise(F.col("length") - 1 - F.col("offset"))).cast("int").alias("step"),
        "edge_id",
        F.when(onward, F.col("from_node")).otherwise(F.col("to_node")).alias("from_node"),
        F.when(onward, F.col("to_node")).otherwise(F.col("from_node")).alias("to_node"),
    ))
