"""Each job against its reference SQL in DuckDB, on the small tables and on
the odd copy (nulls, repeated rows and repeated keys)."""

from __future__ import annotations

import pytest

from fleetlens.plans import audit, audit_sql, logs, logs_sql, text, text_sql, tracking, tracking_sql
from tests.conftest import duck, rows_of, sql_rows

CASES = [
    (tracking.count_by_vehicle, tracking_sql.VEHICLE_COUNTS_SQL),
    (tracking.count_by_group, tracking_sql.GROUP_COUNTS_SQL),
    (tracking.count_by_event, tracking_sql.EVENT_COUNTS_SQL),
    (tracking.all_counts, tracking_sql.DIMENSION_COUNTS_SQL),
    (tracking.strict_rows, tracking_sql.STRICT_ROWS_SQL),
    (tracking.strict_rejects, tracking_sql.REJECTS_SQL),
    (tracking.lenient_rows, tracking_sql.LENIENT_ROWS_SQL),
    (tracking.scan, tracking_sql.TOPIC_SCAN_SQL),
    (tracking.keyed_records, tracking_sql.KEYED_RECORDS_SQL),
    (tracking.rekeyed, tracking_sql.REKEYED_SQL),
    (tracking.live_log, tracking_sql.LIVE_LOG_SQL),
    (tracking.vehicle_changelog, tracking_sql.VEHICLE_CHANGELOG_SQL),
    (tracking.changelog_feed, tracking_sql.CHANGELOG_FEED_SQL),
    (tracking.latest, tracking_sql.LATEST_COUNTS_SQL),
    (tracking.current_feed, tracking_sql.CURRENT_FEED_SQL),
    (tracking.vehicle_count_records, tracking_sql.VEHICLE_COUNT_RECORDS_SQL),
    (tracking.group_count_lines, tracking_sql.GROUP_COUNT_LINES_SQL),
    (tracking.minute_rollup, tracking_sql.MINUTE_ROLLUP_SQL),
    (tracking.late_flags, tracking_sql.LATE_FLAGS_SQL),
    (tracking.watermarked_rollup, tracking_sql.WATERMARKED_ROLLUP_SQL),
    (tracking.counts_job, tracking_sql.DIMENSION_COUNTS_SQL),
    (tracking.rekey_republish, tracking_sql.REKEY_REPUBLISH_SQL),
    (tracking.segments_job, tracking_sql.SEGMENTS_SQL),
    (tracking.strict_ingest_job, tracking_sql.STRICT_ROWS_SQL),
    (tracking.late_split_job, tracking_sql.LATE_FLAGS_SQL),
    (tracking.count_records_job, tracking_sql.VEHICLE_COUNT_RECORDS_SQL),
    (tracking.feed_job, tracking_sql.CURRENT_FEED_SQL),
    (tracking.console_job, tracking_sql.GROUP_COUNT_LINES_SQL),
    (tracking.changelog_feed_job, tracking_sql.CHANGELOG_FEED_SQL),
    (tracking.board, tracking_sql.BOARD_SQL),
    (tracking.rekey_job, tracking_sql.REKEYED_SQL),
    (logs.parsed_lines, logs_sql.PARSED_LINES_SQL),
    (logs.log_counts, logs_sql.LOG_COUNTS_SQL),
    (text.headers, text_sql.HEADERS_SQL),
    (text.message_words, text_sql.MESSAGE_WORDS_SQL),
    (text.message_word_counts, text_sql.MESSAGE_WORD_COUNTS_SQL),
    (text.document_word_counts, text_sql.DOCUMENT_WORD_COUNTS_SQL),
    (audit.login_counts, audit_sql.LOGIN_COUNTS_SQL),
    (audit.late_flags, audit_sql.LATE_FLAGS_SQL),
    (audit.late_split_job, audit_sql.LATE_FLAGS_SQL),
    (audit.minute_rollup, audit_sql.MINUTE_ROLLUP_SQL),
    (audit.rollup_job, audit_sql.SEGMENTED_ROLLUP_SQL),
    (audit.watermarked_rollup, audit_sql.WATERMARKED_ROLLUP_SQL),
    (audit.auto_rollup, audit_sql.AUTO_ROLLUP_SQL),
    (audit.backfill_job, audit_sql.REPAIRED_ROLLUP_SQL),
    (audit.step_transitions, audit_sql.STEP_TRANSITIONS_SQL),
    (logs.reconciliation, logs_sql.RECONCILIATION_SQL),
    (audit.fanout_job, audit_sql.FANOUT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{j.__module__.split('.')[-1]}.{j.__name__}" for j, _ in CASES])
@pytest.mark.parametrize("which", ["small", "odd"])
def test_job_matches_reference_sql(spark, tables, odd_tables, job, sql, which):
    tables_dir = tables if which == "small" else odd_tables
    got = rows_of(job(spark, tables_dir))
    want = sql_rows(duck(tables_dir), sql)
    assert got == want
