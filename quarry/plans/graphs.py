"""Multigraph jobs over ``graph_edges`` and ``graph_nodes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators import graph
from quarry.sources.tables import read_table


def _inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "graph_edges"), read_table(spark, base_dir, "graph_nodes")


_DEGREES_SQL = """
WITH v AS (
  SELECT graph_id, node_id, 0 AS w FROM graph_nodes
  UNION ALL SELECT graph_id, src, 1 FROM graph_edges
  UNION ALL SELECT graph_id, dst, 1 FROM graph_edges),
d AS (SELECT graph_id, node_id, CAST(sum(w) AS BIGINT) AS degree FROM v GROUP BY graph_id, node_id)
"""


def multigraph_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each graph's vertex set from listed vertices and edge endpoints."""
    return graph.vertices(*_inputs(spark, base_dir))


MULTIGRAPH_VERTICES_SQL = _DEGREES_SQL + "SELECT graph_id, node_id FROM d"


def multigraph_degrees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Degree of every vertex of every multigraph."""
    return graph.degrees(*_inputs(spark, base_dir))


MULTIGRAPH_DEGREES_SQL = _DEGREES_SQL + "SELECT graph_id, node_id, degree FROM d"


def odd_degree_vertices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vertices of odd degree."""
    return graph.odd_degree_vertices(*_inputs(spark, base_dir))


ODD_DEGREE_VERTICES_SQL = _DEGREES_SQL + "SELECT graph_id, node_id, degree FROM d WHERE degree % 2 = 1"


def euler_classification(spark: SparkSession, base_dir: str) -> DataFrame:
    """Circuit, path or neither by the number of odd-degree vertices."""
    return graph.euler_classification(*_inputs(spark, base_dir))


EULER_CLASSIFICATION_SQL = _DEGREES_SQL + """
SELECT graph_id, odd_count,
       CASE WHEN odd_count = 0 THEN 'circuit' WHEN odd_count = 2 THEN 'path' ELSE 'neither' END AS verdict
FROM (SELECT graph_id, count(*) FILTER (WHERE degree % 2 = 1) AS odd_count FROM d GROUP BY graph_id)
"""


def parallel_edge_numbering(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number parallel edges between the same two vertices."""
    edges, _ = _inputs(spark, base_dir)
    return graph.parallel_edge_numbers(edges)


PARALLEL_EDGE_NUMBERING_SQL = """
SELECT edge_id, graph_id, u, v,
       CAST(row_number() OVER (PARTITION BY graph_id, u, v ORDER BY edge_id) - 1 AS INTEGER) AS k
FROM (SELECT edge_id, graph_id, least(src, dst) AS u, greatest(src, dst) AS v FROM graph_edges)
"""


def graph_connected_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each vertex labelled with the smallest vertex of its connected component."""
    return graph.connected_components(*_inputs(spark, base_dir))


def euler_classification_connected(spark: SparkSession, base_dir: str) -> DataFrame:
    """Euler verdict by parity that also requires all edges to be connected."""
    return graph.euler_classification_connected(*_inputs(spark, base_dir))


def euler_missing_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """The fewest edges to add to each graph without an Euler circuit so that it gets one."""
    return graph.missing_edges(*_inputs(spark, base_dir))


def euler_trail_construction(spark: SparkSession, base_dir: str) -> DataFrame:
    """One walk using every edge once for each graph that has an Euler circuit or path."""
    return graph.euler_trails(*_inputs(spark, base_dir))


_REACH_SQL = _DEGREES_SQL + """,
e AS (SELECT graph_id, src AS a, dst AS b FROM graph_edges UNION SELECT graph_id, dst, src FROM graph_edges),
reach(graph_id, node_id, other) AS (
  SELECT graph_id, node_id, node_id FROM d
  UNION
  SELECT r.graph_id, r.node_id, e.b FROM reach r JOIN e ON r.graph_id = e.graph_id AND r.other = e.a),
comp AS (SELECT graph_id, node_id, min(other) AS component FROM reach GROUP BY graph_id, node_id)
"""

GRAPH_CONNECTED_COMPONENTS_SQL = "WITH RECURSIVE " + _REACH_SQL.strip().removeprefix("WITH ") + """
SELECT graph_id, node_id, component FROM comp
"""

EULER_CLASSIFICATION_CONNECTED_SQL = "WITH RECURSIVE " + _REACH_SQL.strip().removeprefix("WITH ") + """
SELECT g.graph_id, g.odd_count, g.edge_components,
       CASE WHEN g.ends = 0 THEN 'circuit' WHEN g.edge_components > 1 THEN 'neither'
            WHEN g.odd_count = 0 THEN 'circuit' WHEN g.odd_count = 2 THEN 'path' ELSE 'neither' END AS verdict
FROM (SELECT d.graph_id, count(*) FILTER (WHERE d.degree % 2 = 1) AS odd_count,
             count(DISTINCT CASE WHEN d.degree > 0 THEN c.component END) AS edge_components,
             sum(d.degree) AS ends
      FROM d JOIN comp c ON d.graph_id = c.graph_id AND d.node_id = c.node_id GROUP BY d.graph_id) g
"""
