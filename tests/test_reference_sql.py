"""Every query that has a DuckDB statement returns the same rows as that statement.

Both engines read the same Parquet tables: the sf0.01 lake, and the small lake of odd
rows (nulls, repeated rows, repeated keys).
"""

import os

import pytest

from barlake.plans import analytics, branches, evolution, ingest, metadata, quotes, schedule, streams, tables, versions
from compare import assert_same, duckdb_lake

CASES = [
    (quotes, "parse_tickers"), (quotes, "parse_trade_date"), (quotes, "fetch_window"),
    (quotes, "request_symbols"), (quotes, "request_validation"), (quotes, "replayed_requests"),
    (quotes, "quote_source"), (quotes, "unpivot_quotes"), (quotes, "label_single_symbol"),
    (quotes, "rename_columns"), (quotes, "project_columns"), (quotes, "enforce_schema"),
    (quotes, "filter_trade_date"), (quotes, "timestamp_to_date"),
    (quotes, "normalize_responses"), (quotes, "dedupe_batch"), (quotes, "skip_existing"),
    (quotes, "skip_existing_batch"), (quotes, "existing_count"), (quotes, "filter_date_symbols"),
    (quotes, "bar_revisions"), (quotes, "pending_requests"), (quotes, "plan_requests"),
    (tables, "table_scan"), (tables, "sql_query"), (tables, "table_profile_columns"),
    (tables, "duplicate_key_audit"), (tables, "coverage_gaps"), (tables, "add_column"),
    (ingest, "ingest_daily_quotes"), (ingest, "batch_row_count"), (ingest, "ingest_daily_quotes_batch_guard"),
    (ingest, "ingest_request_status"), (ingest, "backfill_quotes"),
    (versions, "time_travel_version"), (versions, "branch_read"), (versions, "time_travel_timestamp"),
    (versions, "tag_ref"), (versions, "commit_history"), (versions, "commit_ancestry"),
    (versions, "incremental_read"), (versions, "version_row_counts"), (versions, "snapshot_diff"),
    (versions, "snapshot_diff_unkeyed"), (versions, "merge_base"),
    (versions, "merge_changes"), (versions, "merge_conflicts"), (versions, "promotion_audit"),
    (metadata, "metadata_dump"), (metadata, "table_metadata_tables"), (metadata, "table_metadata_snapshots"),
    (metadata, "table_metadata_schema_fields"), (metadata, "table_metadata_partition_fields"),
    (metadata, "table_metadata_refs"), (metadata, "table_metadata_properties"),
    (metadata, "table_metadata_snapshot_log"), (evolution, "schema_evolution"),
    (streams, "incremental_ingest"), (quotes, "rejected_bars"), (versions, "rollback_to_tag"),
    (analytics, "daily_returns"), (analytics, "listing_coverage"), (versions, "promote_branch"),
    (versions, "branch_ingest"), (analytics, "adjustment_changes"),
    (analytics, "weekly_bars"), (schedule, "fetch_joined_windows"), (branches, "create_branch"),
    (evolution, "schema_change_check"), (ingest, "ingest_quarantine"),
]


TIME_RESOLVED = {"time_travel_timestamp"}


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def lake(request, data_root):
    path = os.path.join(data_root, request.param)
    return path, duckdb_lake(path)


@pytest.mark.parametrize("module,name", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, lake, module, name):
    path, con = lake
    sql = getattr(module, f"{name.upper()}_SQL")
    if name in TIME_RESOLVED and not con.execute(sql).fetchall():
        # The branch has no commit at or before the time: reading it there is an error.
        with pytest.raises(ValueError):
            getattr(module, name)(spark, path)
        return
    assert_same(getattr(module, name)(spark, path), con, sql)


def test_preview_matches_reference_sql(spark, lake):
    path, con = lake
    assert_same(tables.preview_query(spark, path), con, tables.PREVIEW_SQL)
