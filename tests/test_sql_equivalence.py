"""Jobs compared with SQL that states their result, run by DuckDB on the same tables."""

import collections
import decimal

import duckdb
import pytest

from replaysafe import jobs
from replaysafe.operators import audits
from replaysafe.plans import calls, recovery
from replaysafe.sinks import archives
from replaysafe.sources import commit_log, landing
from replaysafe.streaming import copy, totals
from tests.conftest import data

CASES = [
    ("duplicate_audit", audits.DUPLICATE_ROWS_SQL, ["ingested_orders"]),
    ("source_totals", audits.SOURCE_TOTALS_SQL, ["ingested_orders"]),
    ("replayed_sources", audits.REPLAYED_SOURCES_SQL, ["ingested_orders"]),
    ("archive_scan", landing.ARCHIVE_SCAN_SQL, ["landing_files"]),
    ("write_outcomes", calls.WRITE_OUTCOMES_SQL, ["write_requests", "request_rows"]),
    ("versioned_append", calls.VERSIONED_APPEND_SQL, ["write_requests", "request_rows"]),
    ("plain_append", calls.PLAIN_APPEND_SQL, ["write_requests", "request_rows"]),
    ("target_change_feed", calls.TARGET_CHANGE_FEED_SQL, ["write_requests", "request_rows"]),
    ("txn_marks", calls.TXN_MARKS_SQL, ["write_requests", "request_rows"]),
    ("target_status", calls.TARGET_STATUS_SQL, ["write_requests", "request_rows"]),
    ("target_history", calls.TARGET_HISTORY_SQL, ["write_requests", "request_rows"]),
    ("skipped_new_data", calls.SKIPPED_NEW_DATA_SQL, ["write_requests", "request_rows"]),
    ("recover_skipped_rows", recovery.RECOVERED_TARGETS_SQL, ["write_requests", "request_rows"]),
    ("customer_totals_stream", totals.CUSTOMER_TOTALS_SQL, ["ingested_orders"]),
    ("keyed_write_outcomes", calls.KEYED_WRITE_OUTCOMES_SQL, ["write_requests", "request_rows"]),
    ("keyed_append", calls.KEYED_APPEND_SQL, ["write_requests", "request_rows"]),
    ("commit_log_scan", commit_log.COMMIT_LOG_SCAN_SQL, ["commit_log"]),
    ("log_table_status", commit_log.LOG_TABLE_STATUS_SQL, ["commit_log"]),
    ("txn_history", commit_log.TXN_HISTORY_SQL, ["commit_log"]),
    ("txn_latest_marks", commit_log.TXN_LATEST_MARKS_SQL, ["commit_log"]),
    ("log_action_counts", commit_log.LOG_ACTION_COUNTS_SQL, ["commit_log"]),
    ("log_integrity", commit_log.LOG_INTEGRITY_SQL, ["commit_log"]),
    ("ordered_listing", audits.ORDERED_LISTING_SQL, ["ingested_orders"]),
    ("repair_replayed_sources", audits.REPAIR_REPLAYED_SQL, ["ingested_orders"]),
    ("archive_export", archives.ARCHIVE_EXPORT_SQL, ["ingested_orders"]),
    ("export_reingest_roundtrip", archives.EXPORT_ROUNDTRIP_SQL, ["ingested_orders"]),
    ("table_copy", copy.TABLE_COPY_SQL, ["ingested_orders"]),
    ("table_copy_new_checkpoint", copy.TABLE_COPY_TWO_CHECKPOINTS_SQL, ["ingested_orders"]),
]


def _norm(v):
    if isinstance(v, float):
        return "nan" if v != v else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if hasattr(v, "tzinfo") and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name,sql,tables", CASES)
@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_job_equals_sql(spark, name, sql, tables, sf):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data(sf)}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    expected = collections.Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    got_df = getattr(jobs, name)(spark, data(sf)).select(*cols)
    got = collections.Counter(tuple(_norm(v) for v in row) for row in got_df.collect())
    assert got == expected
