"""The corpus operators applied to whole tables: each function takes the
session and a folder holding one Parquet table per name."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (
    decontamination,
    filter_audit,
    html_extraction,
    jaccard_join,
    license_scan,
    packing,
    passage_dedup,
    phrase_mining,
    quality_classifier,
    quality_rules,
    secret_scan,
    sharding,
)
from fleetlens.llm.common import read


def quality_rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_rules.quality_verdicts(read(spark, tables_dir, "documents"))


def license_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences that every document names or grants."""
    return license_scan.license_verdicts(read(spark, tables_dir, "documents"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shard and place of every document after a full random shuffle."""
    return sharding.shard_listing(read(spark, tables_dir, "documents"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of documents linked by an overlap of 90 % of their three-word shingles."""
    return jaccard_join.similar_classes(read(spark, tables_dir, "documents"), words=3, percent=90)


def benchmark_overlaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that passages of benchmark items cover."""
    return decontamination.overlap_report(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document from 0 to 1, and the class at 0.3, learnt from the labelled ones."""
    scored = quality_classifier.scores(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of at most 4096 tokens. The
    tokenizer's folder comes from the environment variable TOKENIZER_DIR."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(packing.token_pieces(read(spark, tables_dir, "documents"), tokenizer))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return html_extraction.extract(read(spark, tables_dir, "pages"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of every document without the strings of 100 bytes that start earlier, too."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return passage_dedup.without_repeats(docs).select("doc_id", "dedup.n_bytes", "dedup.n_removed", "dedup.n_spans", "dedup.kept_sha256")


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of every language."""
    return phrase_mining.collocations(read(spark, tables_dir, "documents"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each of five filters removes in every order, by language, with the labelled documents it costs."""
    return filter_audit.interactions(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in every document: counts by pattern, and all spans as ``kind:start:end``."""
    found = secret_scan.find_secrets(read(spark, tables_dir, "documents"))
    base = F.filter("findings", lambda f: f["kind"] != "learned")
    listed = lambda findings: F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"].cast("string"), f["end"].cast("string"))), ",")
    count = lambda kind: F.size(F.filter("findings", lambda f: f["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
