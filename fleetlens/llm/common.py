"""Small helpers that the corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.session import new_work_dir, ship_with_tasks, table_path

#: A run of white space that separates words.
WORD_GAP = r"[\x20\x09-\x0D]+"
#: A run of ASCII characters other than letters and digits.
SYMBOL_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder holding one Parquet table per name."""
    return spark.read.parquet(table_path(tables_dir, name))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it, also inside higher-order functions."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder and read back: later readers
    don't recompute it, and a lost executor loses nothing."""
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Most ids (8 bytes each) that are broadcast to pick texts; of more, texts are shuffled to them.
BROADCAST_IDS = 1 << 20


def with_ids(docs: DataFrame, ids: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose doc_id is in ``ids`` (or isn't, with how="left_anti"),
    without a shuffle of texts if the ids are few enough to broadcast."""
    ids = stored(ids.select("doc_id").distinct(), "ids")
    return docs.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, "doc_id", how).select(*(F.col(f"`{c}`") for c in docs.columns))


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """``df`` passed through ``function`` in Arrow batches, with this package's code sent along.

    Workers outlive their tasks, so each task gives back the memory that Arrow holds in reserve.
    """
    ship_with_tasks()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from function(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)
