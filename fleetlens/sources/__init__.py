"""Sources: topics and record envelopes."""

from fleetlens.sources.topic import ENVELOPE_COLUMNS, ENVELOPE_SCHEMA, RECORD_ID, distinct_records, read_topic

__all__ = ["ENVELOPE_COLUMNS", "ENVELOPE_SCHEMA", "RECORD_ID", "distinct_records", "read_topic"]
