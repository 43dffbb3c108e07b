"""Jobs over free text: the text topic and the document corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.operators.counts import word_count
from fleetlens.operators.transforms import split_header, tokenize
from fleetlens.session import read_table
from fleetlens.sources.topic import distinct_records

TEXT_TABLE = "text_messages"
DOCUMENTS_TABLE = "documents"


def text_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text topic, one row per (partition, offset); replays collapse."""
    return distinct_records(read_table(spark, tables_dir, TEXT_TABLE).select("partition", "offset", "value"))


def headers(spark: SparkSession, tables_dir: str, prefix: str = "xxxx") -> DataFrame:
    """Each non-null text split into the known header and the rest."""
    rows = text_records(spark, tables_dir).filter(F.col("value").isNotNull())
    return split_header(rows, "value", prefix).select("partition", "offset", "header_title", "data_part")


def message_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word of each text record: ``(partition, offset, pos, word)``."""
    return tokenize(text_records(spark, tables_dir), "value", keep=("partition", "offset"))


def message_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the whole text topic."""
    return word_count(message_words(spark, tables_dir))


def document_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each word over the document corpus (doc ids are unique)."""
    docs = read_table(spark, tables_dir, DOCUMENTS_TABLE).select("text")
    return word_count(tokenize(docs, "text"))
