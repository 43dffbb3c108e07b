"""Jobs over raw JSON documents of unknown shape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.functions.time import parse_event_time
from fleetlens.operators.ingest import ingest_documents
from fleetlens.operators.json_tree import json_leaves, json_schema
from fleetlens.operators.rollup import time_rollup
from fleetlens.session import read_table

DOCUMENTS_TABLE = "json_documents"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document parsed into a variant ``doc`` with its root ``kind`` (doc ids are unique)."""
    docs = read_table(spark, tables_dir, DOCUMENTS_TABLE)
    return ingest_documents(docs, "body").select("doc_id", "doc", "kind")


def leaves(spark: SparkSession, tables_dir: str, max_depth: int = 32) -> DataFrame:
    """Every leaf of every valid document, those of repeated keys too: ``(doc_id, path, value)``."""
    return json_leaves(read_table(spark, tables_dir, DOCUMENTS_TABLE), "body", ["doc_id"], max_depth=max_depth)


def schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field path of the documents with its types, and how many documents have each."""
    return json_schema(read_table(spark, tables_dir, DOCUMENTS_TABLE), "body")


def leaf_rollup(spark: SparkSession, tables_dir: str, time_path: str = "timestamp") -> DataFrame:
    """Roll documents up per minute over all their flattened fields.

    Event time is the document's ``time_path`` leaf (ISO text or epoch
    milliseconds); a document without one is stamped with the job's
    processing time. Every other leaf is a dimension: the dimensions of a
    document are its sorted ``(path, value)`` pairs, and documents with the
    same pairs in the same minute count together. A document without leaves
    counts with empty dimensions.
    """
    flat = json_leaves(read_table(spark, tables_dir, DOCUMENTS_TABLE), "body", ["doc_id"], keep_empty=True)
    time_text = F.when(F.col("path") == time_path, F.trim(F.col("value"), F.lit('"')))
    per_doc = flat.groupBy("doc_id").agg(
        F.max(time_text).alias("time_text"),
        F.array_sort(F.collect_list(F.when(F.col("path") != time_path, F.struct("path", "value")))).alias("dimensions"),
    )
    timed = per_doc.withColumn("event_time", F.coalesce(parse_event_time(F.col("time_text")), F.current_timestamp()))
    return time_rollup(timed, "event_time", ["dimensions"])
