"""Multigraph and measurement jobs on small inline inputs, and Euler walks on the stored graphs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import combinations_with_replacement

import pytest
from pyspark.sql import functions as F

from quarry.operators import euler, graph, measurements
from quarry.plans import graphs as graph_plans


def graph_tables(spark, spec):
    edges, nodes, eid = [], [], 0
    for gid, (edge_list, listed) in spec.items():
        for s, d in edge_list:
            eid += 1
            edges.append((eid, gid, s, d))
        nodes += [(gid, n) for n in listed]
    e = spark.createDataFrame(edges, "edge_id long, graph_id string, src string, dst string")
    n = spark.createDataFrame(nodes, "graph_id string, node_id string")
    return e, n


SPEC = {
    "bridges": ([("A", "B"), ("A", "B"), ("A", "C"), ("A", "C"), ("A", "D"), ("B", "D"), ("C", "D")], ["A", "B", "C", "D"]),
    "line": ([("A", "B"), ("B", "C")], []),
    "triangle": ([("A", "B"), ("B", "C"), ("C", "A")], ["D"]),
    "loop": ([("A", "A")], []),
    "two_triangles": ([("A", "B"), ("B", "C"), ("C", "A"), ("D", "E"), ("E", "F"), ("F", "D")], []),
    "empty": ([], ["X"]),
}


def test_degrees_and_verdicts(spark):
    e, n = graph_tables(spark, SPEC)
    deg = {(r.graph_id, r.node_id): r.degree for r in graph.degrees(e, n).collect()}
    assert [deg[("bridges", v)] for v in "ABCD"] == [5, 3, 3, 3]
    assert [deg[("triangle", v)] for v in "ABCD"] == [2, 2, 2, 0]
    assert deg[("loop", "A")] == 2
    by_parity = {r.graph_id: r.verdict for r in graph.euler_classification(e, n).collect()}
    assert by_parity == {
        "bridges": "neither", "line": "path", "triangle": "circuit", "loop": "circuit",
        "two_triangles": "circuit", "empty": "circuit",
    }
    connected = {r.graph_id: (r.edge_components, r.verdict) for r in graph.euler_classification_connected(e, n).collect()}
    assert connected["two_triangles"] == (2, "neither")
    assert connected["triangle"] == (1, "circuit")
    assert connected["loop"] == (1, "circuit")
    assert connected["empty"] == (0, "circuit")


def test_components_and_parallel_edges(spark):
    e, n = graph_tables(spark, SPEC)
    comp = {(r.graph_id, r.node_id): r.component for r in graph.connected_components(e, n).collect()}
    assert comp[("two_triangles", "F")] == "D" and comp[("two_triangles", "B")] == "A"
    assert comp[("triangle", "D")] == "D" and comp[("empty", "X")] == "X"
    ks = sorted((r.u, r.v, r.k) for r in graph.parallel_edge_numbers(e).collect() if r.graph_id == "bridges")
    assert ks == [("A", "B", 0), ("A", "B", 1), ("A", "C", 0), ("A", "C", 1), ("A", "D", 0), ("B", "D", 0), ("C", "D", 0)]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_components_match_a_plain_search(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    e = spark.read.parquet(f"{base}/graph_edges.parquet").repartition(7)
    n = spark.read.parquet(f"{base}/graph_nodes.parquet")
    near = defaultdict(set)
    for r in e.collect():
        near[r.graph_id, r.src].add((r.graph_id, r.dst))
        near[r.graph_id, r.dst].add((r.graph_id, r.src))
    for r in n.collect():
        near.setdefault((r.graph_id, r.node_id), set())
    want = {}
    for start in sorted(near, key=str):
        stack = [start] if start not in want else []
        while stack:
            v = stack.pop()
            if v not in want:
                want[v] = start[1]
                stack.extend(near[v])
    got = {(r.graph_id, r.node_id): r.component for r in graph.connected_components(e, n).collect()}
    assert got == {k: v for k, v in want.items() if k in got} and len(got) == len(want)


def check_walks(walks, edges):
    by_graph = defaultdict(list)
    for r in walks:
        by_graph[r.graph_id].append(r)
    for gid, steps in by_graph.items():
        steps.sort(key=lambda r: r.step)
        assert [r.step for r in steps] == list(range(len(steps)))
        assert sorted(r.edge_id for r in steps) == sorted(edges[gid])
        for a, b in zip(steps, steps[1:], strict=False):
            assert a.to_node == b.from_node
        for r in steps:
            assert {r.from_node, r.to_node} == set(edges[gid][r.edge_id])
    return by_graph


def test_euler_walks_small(spark):
    e, n = graph_tables(spark, SPEC)
    edges = defaultdict(dict)
    for r in e.collect():
        edges[r.graph_id][r.edge_id] = (r.src, r.dst)
    walks = check_walks(graph.euler_trails(e, n).collect(), edges)
    assert set(walks) == {"line", "triangle", "loop"}
    assert walks["triangle"][0].from_node == walks["triangle"][-1].to_node
    assert {walks["line"][0].from_node, walks["line"][-1].to_node} == {"A", "C"}


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_euler_walks_on_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    e = spark.read.parquet(f"{base}/graph_edges.parquet")
    n = spark.read.parquet(f"{base}/graph_nodes.parquet")
    edges = defaultdict(dict)
    for r in e.collect():
        edges[r.graph_id][r.edge_id] = (r.src, r.dst)
    walks = check_walks(graph.euler_trails(e, n).collect(), edges)
    verdicts = {r.graph_id: r.verdict for r in graph_plans.euler_classification_connected(spark, base).collect()}
    assert set(walks) == {g for g, v in verdicts.items() if v in ("circuit", "path") and edges.get(g)}
    for gid, steps in walks.items():
        deg = Counter()
        for s, d in edges[gid].values():
            deg[s] += 1
            deg[d] += 1
        odd = {v for v, k in deg.items() if k % 2}
        if verdicts[gid] == "circuit":
            assert steps[0].from_node == steps[-1].to_node
        else:
            assert {steps[0].from_node, steps[-1].to_node} == odd


def test_only_graphs_cut_between_tasks_need_joins(spark):
    spec = {f"g{i:04d}": ([("A", "B"), ("B", "C"), ("C", "A")], []) for i in range(1000)}
    spec |= {"h": SPEC["bridges"], "i": SPEC["two_triangles"]}
    edges, _ = graph_tables(spark, spec)
    trails = euler.local_trails(edges.repartition(5)).withColumn("task", F.spark_partition_id())
    assert trails.where("NOT whole").select("task", "graph_id").distinct().groupBy("task").count().where("count > 2").count() == 0
    assert trails.where("whole").select("graph_id").distinct().count() > 900
    assert trails.where("whole AND graph_id IN ('h', 'i')").count() == 0


def test_euler_walks_of_graphs_spread_over_tasks(spark):
    rng = random.Random(5)

    def walk(n, m, closed):
        v = [f"v{rng.randrange(n)}" for _ in range(m + 1)]
        return [e if rng.random() < 0.5 else e[::-1] for e in zip(v, v[1:] + v[:1], strict=True)][: m + closed]

    ring = [(f"{i:03d}", f"{(i + 1) % 200:03d}") for i in range(200)]
    spec = {
        "circuit": (walk(40, 300, True), ["alone"]), "path": (walk(150, 300, False), []), "ring": (ring, []),
        "apart": (ring + [("x" + a, "x" + b) for a, b in ring], []), "star": ([("hub", str(i)) for i in range(200)], []),
    }
    e, n = graph_tables(spark, spec)
    edges = defaultdict(dict)
    for r in e.collect():
        edges[r.graph_id][r.edge_id] = (r.src, r.dst)
    # Without merged partitions every graph lies in several tasks.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = euler.local_trails(e).where("NOT whole").groupBy("graph_id").agg(F.count_distinct("chunk").alias("n"))
        assert {r.graph_id for r in spread.where("n > 1").collect()} >= {"circuit", "path"}
        walks = check_walks(graph.euler_trails(e, n).collect(), edges)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    verdicts = {r.graph_id: r.verdict for r in graph.euler_classification_connected(e, n).collect()}
    assert set(walks) == {g for g, v in verdicts.items() if v != "neither"} == {"circuit", "path", "ring"}
    assert all(len(walks[g]) == len(edges[g]) for g in walks)
    assert all((walks[g][0].from_node == walks[g][-1].to_node) == (verdicts[g] == "circuit") for g in walks)


def D(x):
    return Decimal(str(x)).quantize(Decimal("0.01"))


def test_change_from_baseline_persons(spark):
    # Invented body-weight readings for five persons, stored in both tables.
    rows = [
        (1, 80, "2024-02-28"), (1, 78, "2024-03-01"), (1, 78, "2024-03-01"), (1, 83, "2024-03-10"),
        (2, 60, "2024-01-01"), (2, 61, "2024-01-01"),
        (3, 70, "2024-01-01"), (3, 70, "2024-01-02"), (3, 0, "2024-01-03"), (3, None, "2024-01-04"),
        (4, 0, "2024-01-01"), (4, 50, "2024-01-05"),
        (5, 90, None), (5, 91, "2024-01-01"),
    ]

    def day(s):
        return dt.date.fromisoformat(s) if s else None

    mart = spark.createDataFrame(
        [(p, "Body Weight", D(v) if v is not None else None, day(d)) for p, v, d in rows],
        "person_id long, concept_name string, value_as_number decimal(18,2), measurement_date date",
    )
    facts = spark.createDataFrame(
        [(i, p, 1, D(v) if v is not None else None, day(d)) for i, (p, v, d) in enumerate(rows)],
        "measurement_id long, person_id long, measurement_concept_id long, value_as_number decimal(18,2), measurement_date date",
    )
    concepts = spark.createDataFrame([(1, "Body weight")], "concept_id long, concept_name string")
    got = {(r.person_id, float(r.weight_change), r.days_between) for r in measurements.change_from_baseline(mart, facts, concepts).collect()}
    assert got == {
        (1, -2.0, 2), (1, 3.0, 11),
        (2, 1.0, 0), (2, -1.0, 0),
        (4, 50.0, 4),
        (5, -1.0, None),
    }
    legacy = {(r.person_id, r.days_between) for r in measurements.change_from_baseline(mart, facts, concepts, date_diff="yyyymmdd").collect()}
    assert (1, 73) in legacy


def least_additions(edges):
    """Fewest edges that give a graph an Euler circuit, by trying all sets of growing size."""
    nodes = sorted({v for e in edges for v in e})
    pairs = [(a, b) for a in nodes for b in nodes if a <= b]

    def has_circuit(all_edges):
        ends = Counter(v for e in all_edges for v in e)
        reached, todo = {nodes[0]}, [nodes[0]]
        while todo:
            v = todo.pop()
            for a, b in all_edges:
                for there in ((b,) if a == v else ()) + ((a,) if b == v else ()):
                    if there not in reached:
                        reached.add(there)
                        todo.append(there)
        return len(reached) == len(nodes) and all(n % 2 == 0 for n in ends.values())

    return next(n for n in range(len(nodes) + 1) if any(has_circuit([*edges, *more]) for more in combinations_with_replacement(pairs, n)))


def test_missing_edges_are_the_fewest(spark):
    rng = random.Random(8)
    spec = {f"g{i}": [tuple(rng.choice("ABCDE") for _ in "ab") for _ in range(rng.randint(1, 6))] for i in range(40)}
    spec |= {"bridges": ["AB", "AB", "AC", "AC", "AD", "BD", "CD"], "triangles": ["AB", "BC", "CA", "DE", "EF", "FD"], "loops": ["AA", "BB"]}
    rows = [(g, i, *e) for g, own in spec.items() for i, e in enumerate(own)]
    edges = spark.createDataFrame(rows, "graph_id string, edge_id long, src string, dst string").repartition(3)
    nodes = spark.createDataFrame([("alone", "A"), ("g1", "Z")], "graph_id string, node_id string")
    added = defaultdict(list)
    for r in graph.missing_edges(edges, nodes).collect():
        added[r.graph_id].append(r)
    for name, own in spec.items():
        assert sorted(r.n for r in added[name]) == list(range(least_additions([tuple(e) for e in own]))), name
    both = edges.unionAll(spark.createDataFrame([(g, 1000 + r.n, r.from_node, r.to_node) for g, new in added.items() for r in new], edges.schema))
    assert {r.verdict for r in graph.euler_classification_connected(both, nodes).collect()} == {"circuit"}
    assert len(added["bridges"]) == len(added["triangles"]) == len(added["loops"]) == 2 and not added["alone"]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_missing_edges_of_tables(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    edges, nodes = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("graph_edges", "graph_nodes"))
    added = graph_plans.euler_missing_edges(spark, base)
    before = {r.graph_id: r for r in graph.euler_classification_connected(edges, nodes).collect()}
    counts = {r.graph_id: r["count"] for r in added.groupBy("graph_id").count().collect()}
    assert set(counts) == {g for g, r in before.items() if r.verdict != "circuit"}
    assert all(counts[g] == r.odd_count / 2 for g, r in before.items() if g in counts and r.edge_components == 1)
    both = edges.select("graph_id", "edge_id", "src", "dst").unionAll(added.selectExpr("graph_id", "-1L - n", "from_node", "to_node"))
    assert graph.euler_classification_connected(both, nodes).where("verdict != 'circuit'").count() == 0
