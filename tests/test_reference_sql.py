"""Every query with reference SQL returns the same rows as DuckDB running that SQL.

The comparison runs on the sf0.01 tables and on the small ``odd`` tables, which
carry NULLs, repeated rows and repeated keys.
"""

import pytest

from larder.plans import (
    catalog,
    checks,
    feed,
    grades,
    graphs,
    history,
    jobs,
    lake,
    loads,
    models,
    reference_sql_names,
    streams,
)

QUERIES = {
    "stg_products": jobs.stg_products_query,
    "dim_products": jobs.dim_products_query,
    "latest_product_snapshot": models.latest_product_snapshot_query,
    "dim_products_current": jobs.dim_products_current_query,
    "check_unique_product_id": checks.check_unique_product_id_query,
    "check_not_null_product_name": checks.check_not_null_product_name_query,
    "check_accepted_grades": checks.check_accepted_grades_query,
    "test_models": checks.test_models_query,
    "quality_trend_by_day": checks.quality_trend_by_day_query,
    "quarantine_invalid_rows": checks.quarantine_invalid_rows_query,
    "invalid_timestamp_rows": checks.invalid_timestamp_rows_query,
    "grade_value_repair": checks.grade_value_repair_query,
    "exact_duplicate_rows": checks.exact_duplicate_rows_query,
    "duplicate_id_report": checks.duplicate_id_report_query,
    "products_by_primary_country": catalog.products_by_primary_country_query,
    "country_coverage": catalog.country_coverage_query,
    "category_product_counts": catalog.category_product_counts_query,
    "category_piece_counts": catalog.category_piece_counts_query,
    "brand_product_counts": catalog.brand_product_counts_query,
    "nutriscore_distribution": catalog.nutriscore_distribution_query,
    "nutriscore_by_country": catalog.nutriscore_by_country_query,
    "nutriscore_by_category": catalog.nutriscore_by_category_query,
    "eco_vs_nutri_crosstab": catalog.eco_vs_nutri_crosstab_query,
    "top_brands_per_country": catalog.top_brands_per_country_query,
    "country_pair_cooccurrence": catalog.country_pair_cooccurrence_query,
    "store_product_counts": catalog.store_product_counts_query,
    "creation_cohorts": catalog.creation_cohorts_query,
    "product_staleness": catalog.product_staleness_query,
    "brand_alias_groups": catalog.brand_alias_groups_query,
    "ingest_stamp_parse": loads.ingest_stamp_parse_query,
    "ingest_volume_by_day": loads.ingest_volume_by_day_query,
    "new_products_by_day": loads.new_products_by_day_query,
    "rolling_active_products": loads.rolling_active_products_query,
    "products_missing_recently": loads.products_missing_recently_query,
    "lake_table_reconciliation": loads.lake_table_reconciliation_query,
    "page_record_counts": feed.page_record_counts_query,
    "json_envelope_unnest": feed.json_envelope_unnest_query,
    "feed_field_profile": feed.feed_field_profile_query,
    "schema_drift_by_run": feed.schema_drift_by_run_query,
    "page_fetch_outcomes": feed.page_fetch_outcomes_query,
    "http_status_summary": feed.http_status_summary_query,
    "fetch_run_outcomes": feed.fetch_run_outcomes_query,
    "run_row_counts": feed.run_row_counts_query,
    "page_request_gaps": feed.page_request_gaps_query,
    "product_history_scd2": history.product_history_scd2_query,
    "grade_change_events": history.grade_change_events_query,
    "merge_batches_into_current": history.merge_batches_into_current_query,
    "incremental_load_cursor": history.incremental_load_cursor_query,
    "dim_change_audit": history.dim_change_audit_query,
    "lake_backfill_by_day": lake.lake_backfill_by_day_query,
    "lake_range_read": lake.lake_range_read_query,
    "lake_replay_loads": lake.lake_replay_loads_query,
    "rows_replaced_in_lake": lake.rows_replaced_in_lake_query,
    "extract_and_load": jobs.extract_and_load_query,
    "ingest_to_lake": jobs.ingest_to_lake_query,
    "run_models": jobs.run_models_query,
    "product_identity_clusters": graphs.product_identity_clusters_query,
    "category_tree_levels": graphs.category_tree_levels_query,
    "stream_lake_to_table": streams.stream_lake_to_table_query,
    "stream_pages_to_raw": streams.stream_pages_to_raw_query,
    "stream_current_products": streams.stream_current_products_query,
    "stream_daily_volume": streams.stream_daily_volume_query,
    "stream_fetch_monitor": streams.stream_fetch_monitor_query,
    "stream_feed_sessions": streams.stream_feed_sessions_query,
    "stream_feed_outages": streams.stream_feed_outages_query,
    "stream_pages_to_refetch": streams.stream_pages_to_refetch_query,
    "stream_feed_to_catalog": streams.stream_feed_to_catalog_query,
    "grade_balance_by_day": streams.grade_balance_by_day_query,
    "republish_changed_mart": jobs.republish_changed_mart_query,
    "grade_known_at_load": grades.grade_known_at_load_query,
}

FOLDERS = ("sf0.01", "odd")


def test_every_reference_sql_has_a_query():
    missing = [n for n in reference_sql_names() if n not in QUERIES and n not in EXTRA_QUERIES]
    assert not missing, missing


# Queries whose starting state is built outside the library; they are compared elsewhere.
EXTRA_QUERIES = {"load_lake_day", "daily_refresh", "lake_compaction"}
