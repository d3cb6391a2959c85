"""Every job with a SQL statement of its result, compared with DuckDB running that SQL."""

from __future__ import annotations

import pytest

from quarry.plans import changes, graphs, measurements, orders, vault, words
from tests.conftest import duck_connection, multiset

CASES = {
    "word_count_ranked": (words.word_count_ranked, words.WORD_COUNT_RANKED_SQL),
    "tokenize_lines": (words.tokenize_lines, words.TOKENIZE_LINES_SQL),
    "ranked_customer_totals": (orders.ranked_customer_totals, orders.RANKED_CUSTOMER_TOTALS_SQL),
    "key_sum_count_mean": (orders.key_sum_count_mean, orders.KEY_SUM_COUNT_MEAN_SQL),
    "status_counts": (orders.status_counts, orders.STATUS_COUNTS_SQL),
    "global_count_and_sum": (orders.global_count_and_sum, orders.GLOBAL_COUNT_AND_SUM_SQL),
    "top_orders_by_amount": (orders.top_orders_by_amount, orders.TOP_ORDERS_BY_AMOUNT_SQL),
    "top_orders_per_customer": (orders.top_orders_per_customer, orders.TOP_ORDERS_PER_CUSTOMER_SQL),
    "distinct_orders": (orders.distinct_orders, orders.DISTINCT_ORDERS_SQL),
    "labelled_row_counts": (orders.labelled_row_counts, orders.LABELLED_ROW_COUNTS_SQL),
    "keyed_custom_reduce": (orders.keyed_custom_reduce, orders.KEYED_CUSTOM_REDUCE_SQL),
    "order_point_lookup": (orders.order_point_lookup, orders.ORDER_POINT_LOOKUP_SQL),
    "order_id_range_scan": (orders.order_id_range_scan, orders.ORDER_ID_RANGE_SCAN_SQL),
    "customer_date_range_totals": (orders.customer_date_range_totals, orders.CUSTOMER_DATE_RANGE_TOTALS_SQL),
    "order_status_update": (orders.order_status_update, orders.ORDER_STATUS_UPDATE_SQL),
    "order_amount_increment": (orders.order_amount_increment, orders.ORDER_AMOUNT_INCREMENT_SQL),
    "order_table_audit": (orders.order_table_audit, orders.ORDER_TABLE_AUDIT_SQL),
    "order_load_validated": (orders.order_load_validated, orders.ORDER_LOAD_VALIDATED_SQL),
    "generated_orders_append": (orders.generated_orders_append, orders.GENERATED_ORDERS_APPEND_SQL),
    "word_pair_counts": (words.word_pair_counts, words.WORD_PAIR_COUNTS_SQL),
    "significant_weight_loss": (measurements.significant_weight_loss, measurements.SIGNIFICANT_WEIGHT_LOSS_SQL),
    "orders_layout_write": (orders.orders_layout_write, orders.ORDERS_LAYOUT_WRITE_SQL),
    "change_from_baseline": (measurements.change_from_baseline, measurements.CHANGE_FROM_BASELINE_SQL),
    "change_from_baseline_numeric_dates": (
        measurements.change_from_baseline_numeric_dates,
        measurements.CHANGE_FROM_BASELINE_NUMERIC_DATES_SQL,
    ),
    "weight_change_curve": (measurements.weight_change_curve, measurements.WEIGHT_CHANGE_CURVE_SQL),
    "first_weight_rows": (measurements.first_weight_rows, measurements.FIRST_WEIGHT_ROWS_SQL),
    "mart_concept_name_variants": (measurements.mart_concept_name_variants, measurements.MART_CONCEPT_NAME_VARIANTS_SQL),
    "measurement_quarantine": (measurements.measurement_quarantine, measurements.MEASUREMENT_QUARANTINE_SQL),
    "measurement_dedup": (measurements.measurement_dedup, measurements.MEASUREMENT_DEDUP_SQL),
    "concept_usage_counts": (measurements.concept_usage_counts, measurements.CONCEPT_USAGE_COUNTS_SQL),
    "person_weight_summary": (measurements.person_weight_summary, measurements.PERSON_WEIGHT_SUMMARY_SQL),
    "multigraph_vertices": (graphs.multigraph_vertices, graphs.MULTIGRAPH_VERTICES_SQL),
    "multigraph_degrees": (graphs.multigraph_degrees, graphs.MULTIGRAPH_DEGREES_SQL),
    "odd_degree_vertices": (graphs.odd_degree_vertices, graphs.ODD_DEGREE_VERTICES_SQL),
    "euler_classification": (graphs.euler_classification, graphs.EULER_CLASSIFICATION_SQL),
    "parallel_edge_numbering": (graphs.parallel_edge_numbering, graphs.PARALLEL_EDGE_NUMBERING_SQL),
    "graph_connected_components": (graphs.graph_connected_components, graphs.GRAPH_CONNECTED_COMPONENTS_SQL),
    "euler_classification_connected": (
        graphs.euler_classification_connected,
        graphs.EULER_CLASSIFICATION_CONNECTED_SQL,
    ),
    "vault_key_lookup": (vault.vault_key_lookup, vault.VAULT_KEY_LOOKUP_SQL),
    "vault_key_audit": (vault.vault_key_audit, vault.VAULT_KEY_AUDIT_SQL),
    "changed_orders_lookup": (changes.changed_orders_lookup, changes.CHANGED_ORDERS_LOOKUP_SQL),
    "customer_change_activity": (changes.customer_change_activity, changes.CUSTOMER_CHANGE_ACTIVITY_SQL),
    "change_delivery_lag": (changes.change_delivery_lag, changes.CHANGE_DELIVERY_LAG_SQL),
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_root):
    base = f"{data_root}/{request.param}"
    return base, duck_connection(base)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, folder, name):
    base, con = folder
    job, sql = CASES[name]
    got = job(spark, base).collect()
    want = con.execute(sql).fetchall()
    assert multiset(got) == multiset(want)
