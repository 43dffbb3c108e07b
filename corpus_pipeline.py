"""A training corpus from raw documents: low-quality texts, near duplicates,
repeated passages and benchmark items go, and the rest is packed into sequences.

Each stage gets all that the one before kept, read back from Parquet in the shared
folder, so a failed run loses one stage at most. A run writes about as much as it reads.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import decontamination, jaccard_join, packing, passage_dedup, quality_classifier
from fleetlens.llm.common import read, stored, with_ids


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose quality score, learnt from the table ``labels``, is 0.3 or more."""
    scores = quality_classifier.scores(docs, read(spark, tables_dir, "labels"))
    return with_ids(docs, scores.filter("score < 0.3"), "left_anti")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each class that shares 80 % of its five-word shingles."""
    classes = jaccard_join.similar_classes(docs, words=5, percent=80)
    return with_ids(docs, classes.filter("component_id < doc_id"), "left_anti")


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without strings of 100 bytes that start earlier; those left without any text go."""
    found = passage_dedup.without_repeats(docs)
    found = found.filter("dedup.n_removed = 0 OR trim(dedup.kept) != ''")
    return _with_text(found, F.col("dedup.kept"), docs)


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the table ``benchmark``."""
    cleaned = decontamination.remove_items(docs, read(spark, tables_dir, "benchmark"))
    return _with_text(cleaned, F.col("text"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The place of every document's pieces in sequences of 4096 tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(docs, tokenizer))


def _with_text(changed: DataFrame, text: Column, docs: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, a new text and its length in characters."""
    new = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return changed.select(*(new.get(c, F.col(f"`{c}`")).alias(c) for c in docs.columns))


STAGES = [
    ("quality classifier", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", drop_repeated_passages),
    ("benchmark decontamination", drop_benchmark_items),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
