"""Operators: DataFrame-to-DataFrame steps shared by batch jobs and streams."""

from fleetlens.operators.changelog import count_changelog, latest_by_key, running_count
from fleetlens.operators.counts import count_board, count_by, count_feed, dimension_keys, tracking_counts, word_count
from fleetlens.operators.ingest import (
    decode_tracking,
    ingest_documents,
    ingest_json,
    ingest_lines,
    tracking_reason,
    with_ingestion_time,
)
from fleetlens.operators.rollup import drop_late_in_order, split_late, time_rollup, time_rollup_auto, with_late_flag
from fleetlens.operators.transforms import (
    check_target,
    drop_null_records,
    event_log,
    flatten,
    flatten_json,
    rekey,
    split_header,
    tokenize,
)

__all__ = [
    "check_target", "count_board", "count_by", "count_changelog", "count_feed", "decode_tracking",
    "dimension_keys", "drop_late_in_order", "drop_null_records", "event_log", "flatten", "flatten_json",
    "ingest_documents", "ingest_json", "ingest_lines", "latest_by_key", "rekey", "running_count",
    "split_header", "split_late", "time_rollup", "time_rollup_auto", "tokenize", "tracking_counts",
    "tracking_reason", "with_ingestion_time", "with_late_flag", "word_count",
]
