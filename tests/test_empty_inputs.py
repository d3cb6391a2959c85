"""Jobs given empty inputs return empty results (or their one summary row) instead of failing."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql import types as T

from quarry.operators import changes, graph, keyed, literature, measurements, orders, ranking, sketches, vault


def test_keyed_and_ranking(spark):
    lines = spark.createDataFrame([], "line string")
    assert keyed.word_count_ranked(lines).count() == 0
    assert sketches.approx_top_words(lines, "line").count() == 0
    assert ranking.with_global_position(spark.createDataFrame([], "x long"), ["x"]).count() == 0
    empty = spark.createDataFrame([], "k string, v long")
    assert keyed.fold_by_key(empty, "k", "v", max, T.LongType()).count() == 0
    row = keyed.count_and_sum(empty, "v").first()
    assert (row.n_rows, row.total) == (0, None)


def test_orders_and_changes(spark):
    o = spark.createDataFrame([], orders.ORDER_SCHEMA)
    assert orders.audit_orders(o).count() == 0
    loaded, quarantine = orders.validate_orders(o)
    assert loaded.count() == 0 and quarantine.count() == 0
    feed = spark.createDataFrame(
        [], "change_id long, order_id long, op string, status string, amount_cents int, changed_at timestamp_ntz, ingested_at timestamp_ntz"
    )
    assert changes.merge_changes(o, feed).count() == 0
    assert changes.status_history(o, feed).count() == 0


def test_literature(spark):
    kw = spark.createDataFrame([], "line_no long, json string")
    kept, rejects = literature.clean_keyword_json(kw)
    assert kept.count() == 0 and rejects.count() == 0
    assert literature.insert_statements(kept, "line_no").count() == 0
    recs = spark.createDataFrame([], "pmid string, year int, title string, abstract string, keywords array<string>")
    assert literature.hit_count(literature.search(recs, "x", 2024), "x", 2024).first().hits == 0


def test_graph_measurements_vault(spark):
    e = spark.createDataFrame([], "edge_id long, graph_id string, src string, dst string")
    n = spark.createDataFrame([], "graph_id string, node_id string")
    assert graph.connected_components(e, n).count() == 0
    assert graph.euler_trails(e, n).count() == 0
    assert graph.parallel_edge_numbers(e).count() == 0
    mart = spark.createDataFrame([], "person_id long, concept_name string, value_as_number decimal(18,2), measurement_date date")
    facts = spark.createDataFrame(
        [], "measurement_id long, person_id long, measurement_concept_id long, value_as_number decimal(18,2), measurement_date date"
    )
    concepts = spark.createDataFrame([], "concept_id long, concept_name string")
    assert measurements.change_from_baseline(mart, facts, concepts).count() == 0
    docs = spark.createDataFrame([], "doc_id string, content binary")
    keys = spark.createDataFrame([], "doc_id string, key binary")
    assert vault.decrypt_documents(docs, keys).count() == 0
    assert vault.key_audit(docs, keys).count() == 0
    assert orders.stratified_sample(spark.range(0).withColumn("s", F.lit("a")), 0.5, 1, ["id"]).count() == 0
