"""Sinks: topics, count records, files, console, endpoints, fan-out and segments."""

from fleetlens.sinks.delivery import (
    FolderClient,
    count_records,
    fan_out,
    format_lines,
    print_lines,
    publish,
    read_rollup,
    to_records,
    write_counts,
    write_json,
    write_rollup,
    write_routed,
    write_topic,
)

__all__ = [
    "FolderClient", "count_records", "fan_out", "format_lines", "print_lines", "publish", "read_rollup",
    "to_records", "write_counts", "write_json", "write_rollup", "write_routed", "write_topic",
]
