"""Euler walks of multigraphs without holding a graph in one task.

Edges are first laid out by graph, and every task joins the edges it holds into
as few trails as possible (:func:`local_trails`). A graph that lies inside one
task is finished there: it has a walk exactly if a single trail is left. Graphs
spread over several tasks, of any size, are reduced to pieces of their trails
(:func:`trail_pieces`), each of which stands for one edge in the steps below.

For a connected graph whose vertices all have even degree (a path graph gets
a temporary edge between its two odd vertices first):

1. **Pair edge ends.** At every vertex the incident edge ends are numbered
   (skew-safe, :func:`quarry.operators.ranking.with_group_position`) and ends
   ``2i`` and ``2i + 1`` are paired. Entering a vertex through one end, a walk
   leaves through its partner, which makes a successor permutation on darts
   (an edge traversed in one direction).
2. **Closed trails.** The cycles of that permutation are labelled with the
   connected-component job; each undirected closed trail appears as two
   opposite cycles, and the one with the smaller label is kept.
3. **Merge.** Each trail hooks to the smallest other trail it meets (found
   from the smallest and second-smallest trail at every vertex, so no pairs of
   trails are listed), and the hooks, one per pair, form a forest. At every
   vertex the trails hooked there are spliced into one by rotating their
   successors; doing this along a forest never splits a trail. Rounds repeat
   until each graph has one closed trail; each round at least halves the
   number of trails.
4. **Number the steps.** The circuit is cut before its start (after the
   temporary edge for a path) and every dart's distance to the end is found
   by pointer jumping, O(log m) rounds of joins, each checkpointed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.operators.graph import component_labels
from quarry.operators.ranking import with_group_position
from quarry.session import checkpoint_dir, ship_package

VIRTUAL_EDGE = -1

# Edges of one graph that a task joins at a time; a graph with more is cut into chunks.
CHUNK_EDGES = 200_000

_TRAIL_COLUMNS = ["graph_id", "whole", "chunk", "trail", "pos", "edge_id", "from_node", "to_node", "joint", "first"]


def _fewest_trails(edges: list[tuple]) -> list[list[tuple]]:
    """Trails of ``(edge_id, from_node, to_node)`` that together use each of ``edges`` once.

    Temporary edges (without an id) pair the vertices of odd degree, so that
    closed walks exist; these are then cut at the temporary edges.
    """
    at = defaultdict(list)
    for i, (_, a, b) in enumerate(edges):
        at[a].append(i)
        at[b].append(i)
    odd = [v for v, ends in at.items() if len(ends) % 2]
    edges = edges + [(None, a, b) for a, b in zip(odd[::2], odd[1::2], strict=True)]
    for i in range(len(edges) - len(odd) // 2, len(edges)):
        at[edges[i][1]].append(i)
        at[edges[i][2]].append(i)
    used = bytearray(len(edges))
    trails = []
    for start in at:
        stack, walk = [(start, None)], []
        while stack:
            v = stack[-1][0]
            ends = at[v]
            while ends and used[ends[-1]]:
                ends.pop()
            if ends:
                i = ends.pop()
                used[i] = 1
                e, a, b = edges[i]
                stack.append((b if v == a else a, e))
            else:
                walk.append(stack.pop())
        steps = [(e, v, w) for (v, e), (w, _) in zip(walk, walk[1:], strict=False)]
        gaps = [i for i, step in enumerate(steps) if step[0] is None]
        if gaps:
            steps = steps[gaps[0] + 1 :] + steps[: gaps[0] + 1]
            gaps = [i - gaps[0] - 1 for i in gaps[1:]] + [len(steps) - 1]
            trails += [steps[i + 1 : j] for i, j in zip([-1, *gaps], gaps, strict=False)]
        elif steps:
            trails.append(steps)
    return trails


def _joints(trails: list[list[tuple]]) -> set:
    """Vertices at which ``trails`` meet, just enough of them to connect all trails that hang together."""
    parent = list(range(len(trails)))

    def find(i):
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    met, joints = {}, set()
    for i, trail in enumerate(trails):
        for v in (trail[0][1], *(step[2] for step in trail)):
            a, b = find(i), find(met.setdefault(v, i))
            if a != b:
                parent[a] = b
                joints.add(v)
    return joints


def _chunk_rows(graph_id, whole: bool, chunk: int, edges: list[tuple]) -> list[tuple]:
    trails = _fewest_trails(edges)
    if whole:
        # All edges of the graph are here: more than one trail means that it has no Euler walk.
        return [(graph_id, True, chunk, 0, i, *step, False, False) for i, step in enumerate(trails[0])] if len(trails) == 1 else []
    joints, left, rows = _joints(trails), set(), []
    for t, trail in enumerate(trails):
        left_here = set()
        for i, step in enumerate(trail):
            v = step[1]
            rows.append((graph_id, False, chunk, t, i, *step, v in joints and v not in left_here, v not in left))
            left_here.add(v)
            left.add(v)
    return rows


def _trails_of_partition(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Trails of a partition's edges, which come graph by graph.

    The first and the last graph of a partition may go on in its neighbours, so
    only those between them are known to be whole.
    """
    chunk = TaskContext.get().partitionId() << 32
    graph_id, whole, held, rows = None, False, [], []
    for pdf in batches:
        for g, *edge in zip(pdf["graph_id"], pdf["edge_id"], pdf["src"], pdf["dst"], strict=True):
            if g != graph_id or len(held) == CHUNK_EDGES:
                rows += _chunk_rows(graph_id, whole and g != graph_id, chunk, held)
                whole = graph_id is not None and g != graph_id
                graph_id, held, chunk = g, [], chunk + 1
            held.append(tuple(edge))
        if rows:
            yield pd.DataFrame(rows, columns=_TRAIL_COLUMNS)
            rows = []
    if held:
        yield pd.DataFrame(_chunk_rows(graph_id, False, chunk, held), columns=_TRAIL_COLUMNS)


def local_trails(edges: DataFrame) -> DataFrame:
    """Edges joined into trails within tasks; one row per edge, without whole graphs that have no Euler walk.

    ``whole`` graphs have one trail, their walk, numbered by ``pos``. Other
    graphs have trails per ``chunk``. There ``joint`` marks steps that leave a
    vertex through which trails of the chunk hang together, and ``first`` the
    first step of the chunk that leaves its vertex.
    """
    checkpoint_dir(edges.sparkSession)
    ship_package(edges.sparkSession)
    kind = dict(edges.dtypes)
    # Edges between the same vertices stay close, so that large graphs give long trails as well.
    order = ["graph_id", F.least("src", "dst"), F.greatest("src", "dst"), "edge_id"]
    laid_out = edges.where(F.col("graph_id").isNotNull()).select("graph_id", "edge_id", "src", "dst")
    return laid_out.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _trails_of_partition,
        f"graph_id {kind['graph_id']}, whole boolean, chunk long, trail int, pos long, edge_id {kind['edge_id']}, "
        f"from_node {kind['src']}, to_node {kind['src']}, joint boolean, first boolean",
    ).checkpoint(eager=True)


def trail_pieces(trails: DataFrame) -> DataFrame:
    """``trails`` with ``piece``, the id of the first edge of its piece, and ``offset``, the place in it.

    Trails are cut where they would otherwise lose touch: at joints, and once
    per chunk at every vertex that other chunks of the graph have too. Taking
    each piece for one edge then keeps a graph's parities and connectedness.
    """
    ends = trails.select("graph_id", "chunk", F.explode(F.array("from_node", "to_node")).alias("from_node"))
    shared = ends.groupBy("graph_id", "from_node").agg(F.min("chunk").alias("lo"), F.max("chunk").alias("hi")).where("lo < hi")
    starts = (F.col("pos") == 0) | F.col("joint") | (F.col("first") & F.col("lo").isNotNull())
    # A trail has no more edges than a chunk, so this window is bounded.
    so_far = Window.partitionBy("graph_id", "chunk", "trail").orderBy("pos")
    start = F.last(F.when(starts, F.struct("edge_id", "pos")), ignorenulls=True).over(so_far)
    return trails.join(shared, ["graph_id", "from_node"], "left").withColumn("start", start).select(
        "graph_id", F.col("start.edge_id").alias("piece"), (F.col("pos") - F.col("start.pos")).alias("offset"), "edge_id", "from_node", "to_node"
    )


def _dart(e: str, s: str) -> F.Column:
    return F.concat(F.col(e).cast("string"), F.lit(":"), F.col(s).cast("string"))


def _cycle_labels(succ: DataFrame) -> DataFrame:
    """``g, e, s, trail``: the label of the successor cycle of every dart."""
    links = succ.select(
        F.col("g").alias("graph_id"), _dart("e", "s").alias("src"), _dart("ne", "ns").alias("dst")
    )
    labels = component_labels(links).select(
        F.col("graph_id").alias("g"), F.col("node_id").alias("dart"), "component"
    )
    darts = succ.select("g", "e", "s", _dart("e", "s").alias("dart"))
    return darts.join(labels, ["g", "dart"], "left").select(
        "g", "e", "s", F.coalesce("component", "dart").alias("trail")
    )


def _successors(edges: DataFrame) -> DataFrame:
    """``g, e, s, v, ne, ns``: dart ``(e, s)`` arrives at ``v`` and continues as dart ``(ne, ns)``."""
    ends = edges.select(
        "g",
        "e",
        F.explode(F.array(F.struct(F.lit(0).alias("side"), F.col("src").alias("v")), F.struct(F.lit(1).alias("side"), F.col("dst").alias("v")))).alias("end"),
    ).select("g", "e", F.col("end.side").alias("side"), F.col("end.v").alias("v"))
    numbered = with_group_position(ends, ["g", "v"], [F.col("e"), F.col("side")], "pos")
    partner = numbered.select("g", "v", F.col("pos").alias("ppos"), F.col("e").alias("ne"), F.col("side").alias("ns"))
    paired = numbered.withColumn("ppos", F.col("pos").bitwiseXOR(F.lit(1))).join(partner, ["g", "v", "ppos"])
    # The dart that arrives through end (e, side) is (e, 1 - side); it leaves through the partner end.
    return paired.select("g", "e", (F.lit(1) - F.col("side")).alias("s"), "v", "ne", "ns")


def _merge_round(kept: DataFrame) -> DataFrame:
    """One round of splicing trails along a hook forest; returns the updated successors."""
    visits = kept.groupBy("g", "trail", "v").agg(F.min(F.struct("e", "s")).alias("visit"))
    at_v = visits.select("g", "v", "trail")
    first = at_v.groupBy("g", "v").agg(F.min("trail").alias("m1"))
    second = (
        at_v.join(first, ["g", "v"])
        .where(F.col("trail") != F.col("m1"))
        .groupBy("g", "v")
        .agg(F.min("trail").alias("m2"))
    )
    smallest = first.join(second, ["g", "v"], "left")
    cand = at_v.join(smallest, ["g", "v"]).select(
        "g",
        "trail",
        "v",
        F.when(F.col("m1") != F.col("trail"), F.col("m1")).otherwise(F.col("m2")).alias("other"),
    )
    picks = cand.where(F.col("other").isNotNull()).groupBy("g", "trail").agg(
        F.min(F.struct("other", "v")).alias("pick")
    )
    hooks = picks.select(
        "g",
        F.least("trail", "pick.other").alias("a"),
        F.greatest("trail", "pick.other").alias("b"),
        F.col("pick.v").alias("v"),
    )
    hooks = hooks.groupBy("g", "a", "b").agg(F.min("v").alias("v"))
    # Trails hooked at the same vertex form trees; each tree is spliced there in one rotation.
    key = F.concat(F.col("g"), F.lit("\u0001"), F.col("v"))
    groups = component_labels(
        hooks.select(key.alias("graph_id"), F.col("a").alias("src"), F.col("b").alias("dst"))
    ).select(F.col("graph_id").alias("gv"), F.col("node_id").alias("trail"), "component")
    members = groups.join(
        visits.select(key.alias("gv"), "g", "v", "trail", "visit"), ["gv", "trail"]
    )
    ordered = with_group_position(members, ["gv", "component"], [F.col("trail")], "p")
    sizes = ordered.groupBy("gv", "component").agg(F.count(F.lit(1)).alias("k"))
    ordered = ordered.join(sizes, ["gv", "component"])
    succ_of = kept.select(
        F.col("g").alias("sg"), F.col("e").alias("se"), F.col("s").alias("ss"), F.struct("ne", "ns").alias("succ")
    )
    on = (F.col("g") == F.col("sg")) & (F.col("visit.e") == F.col("se")) & (F.col("visit.s") == F.col("ss"))
    departing = ordered.join(succ_of, on).select("gv", "g", "component", "p", "k", "visit", "succ")
    nxt = departing.select(
        "gv", "component", ((F.col("p") - 1 + F.col("k")) % F.col("k")).alias("p"), F.col("succ").alias("new_succ")
    )
    rotated = departing.join(nxt, ["gv", "component", "p"]).select(
        "g", F.col("visit.e").alias("e"), F.col("visit.s").alias("s"), "new_succ"
    )
    updated = kept.join(rotated, ["g", "e", "s"], "left").select(
        "g",
        "e",
        "s",
        "v",
        F.coalesce(F.col("new_succ.ne"), F.col("ne")).alias("ne"),
        F.coalesce(F.col("new_succ.ns"), F.col("ns")).alias("ns"),
    )
    return updated


def _rank(circuit: DataFrame, starts: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``g, e, s, step``: the ``length`` of all darts before each one on its graph's circuit from ``starts`` (``g, e, s``)."""
    first = starts.select("g", F.col("e").alias("ne"), F.col("s").alias("ns"), F.lit(True).alias("is_start"))
    cut = circuit.join(first, ["g", "ne", "ns"], "left").select(
        "g", "e", "s",
        F.when(F.col("is_start").isNull(), F.struct("ne", "ns")).alias("nxt"),
        F.col("length").alias("dist"),
    ).checkpoint(eager=True)
    for _ in range(max_rounds):
        if cut.where(F.col("nxt").isNotNull()).limit(1).count() == 0:
            break
        ahead = cut.select(
            F.col("g").alias("ag"), F.col("e").alias("ae"), F.col("s").alias("as_"),
            F.col("nxt").alias("anxt"), F.col("dist").alias("adist"),
        )
        on = (F.col("g") == F.col("ag")) & (F.col("nxt.ne") == F.col("ae")) & (F.col("nxt.ns") == F.col("as_"))
        cut = (
            cut.join(ahead, on, "left")
            .select(
                "g", "e", "s",
                F.when(F.col("nxt").isNotNull(), F.col("anxt")).alias("nxt"),
                (F.col("dist") + F.coalesce(F.col("adist"), F.lit(0))).alias("dist"),
            )
            .checkpoint(eager=True)
        )
    else:
        raise RuntimeError("list ranking did not finish")
    sizes = cut.groupBy("g").agg(F.max("dist").alias("m"))
    return cut.join(sizes, "g").select("g", "e", "s", (F.col("m") - F.col("dist")).alias("step"))


def distributed_walks(edges: DataFrame, odd_pairs: DataFrame, max_rounds: int = 64) -> DataFrame:
    """``graph_id, step, edge_id, from_node, to_node`` for connected graphs with an Euler circuit or path.

    ``edges``: ``graph_id, edge_id, src, dst`` of the graphs to walk (edge ids
    not negative). With a column ``length``, an edge takes that many steps and
    ``step`` is the first of them. ``odd_pairs``: ``graph_id, a, b`` for each path graph, its
    two odd-degree vertices; a path starts at one of them and ends at the other.
    """
    checkpoint_dir(edges.sparkSession)
    length = (F.col("length") if "length" in edges.columns else F.lit(1)).cast("long").alias("length")
    real = edges.select(F.col("graph_id").alias("g"), F.col("edge_id").alias("e"), "src", "dst", length)
    virtual = odd_pairs.select(
        F.col("graph_id").alias("g"), F.lit(VIRTUAL_EDGE).cast("long").alias("e"), F.col("a").alias("src"), F.col("b").alias("dst"), F.lit(1).cast("long").alias("length")
    )
    all_edges = real.unionByName(virtual)
    succ = _successors(all_edges).checkpoint(eager=True)
    labels = _cycle_labels(succ)
    mirror = labels.select("g", "e", (F.lit(1) - F.col("s")).alias("s"), F.col("trail").alias("mirror"))
    oriented = labels.join(mirror, ["g", "e", "s"]).where(F.col("trail") < F.col("mirror"))
    kept = succ.join(oriented.select("g", "e", "s", "trail"), ["g", "e", "s"]).checkpoint(eager=True)
    for _ in range(max_rounds):
        several = kept.groupBy("g").agg(F.countDistinct("trail").alias("n")).where(F.col("n") > 1)
        if several.limit(1).count() == 0:
            break
        merged = _merge_round(kept).checkpoint(eager=True)
        kept = merged.join(_cycle_labels(merged), ["g", "e", "s"]).checkpoint(eager=True)
    else:
        raise RuntimeError("trails did not merge")
    circuit = kept.join(all_edges.select("g", "e", "length"), ["g", "e"]).select("g", "e", "s", "ne", "ns", "length")
    # Paths start right after the temporary edge; circuits at their smallest dart.
    after_virtual = circuit.where(F.col("e") == VIRTUAL_EDGE).select("g", F.col("ne").alias("e"), F.col("ns").alias("s"))
    path_graphs = after_virtual.select("g")
    circuit_starts = (
        circuit.join(path_graphs, "g", "left_anti")
        .groupBy("g")
        .agg(F.min(F.struct("e", "s")).alias("d"))
        .select("g", F.col("d.e").alias("e"), F.col("d.s").alias("s"))
    )
    ranked = _rank(circuit, after_virtual.unionByName(circuit_starts), max_rounds)
    walk = ranked.where(F.col("e") != VIRTUAL_EDGE).join(real, ["g", "e"])
    return walk.select(
        F.col("g").alias("graph_id"),
        F.col("step").cast("int").alias("step"),
        F.col("e").alias("edge_id"),
        F.when(F.col("s") == 0, F.col("src")).otherwise(F.col("dst")).alias("from_node"),
        F.when(F.col("s") == 0, F.col("dst")).otherwise(F.col("src")).alias("to_node"),
    )
