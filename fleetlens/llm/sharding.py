"""Random sharding of a corpus by a two-pass external shuffle.

The first pass scatters rows by seeded hashes into buckets that fit in memory.
The second shuffles each bucket with Fisher and Yates's algorithm and writes it
to its shard. A row's shard is the one whose hash with the row's key is
highest, so with one more shard, rows move only into the new one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fleetlens.session import new_work_dir


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard (int) among ``shards`` whose seeded hash with ``key`` is highest."""
    draws = [F.struct(F.xxhash64(F.lit(seed), F.lit(s), key).alias("draw"), F.lit(s).alias("shard")) for s in range(shards)]
    return F.greatest(*draws)["shard"] if shards > 1 else F.lit(0)


def write_shards(docs: DataFrame, path: str, *, shards: int = 16, key: str = "doc_id", seed: int = 0, bucket_bytes: int = 12 << 20) -> DataFrame:
    """Write every row of ``docs`` under ``path`` in random order, and return what was written.

    Files hold ``row`` (the whole input row as a struct, so no column can clash),
    ``bucket`` and ``place`` (its rank in the shuffled bucket), in folders by
    ``shard``. Buckets get ``bucket_bytes`` of text on average; the bucket of a
    longer text is as large as that text. A row is placed by ``key`` alone: rows
    with equal or null keys share a bucket. An empty table gives an empty one.
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    per_shard = max(1, round(text_bytes / shards / bucket_bytes))
    rows = docs.select(
        F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), F.col(key)), F.lit(per_shard)).cast("int").alias("bucket"),
    )
    buckets = rows.repartition("shard", "bucket").groupBy("shard", "bucket").agg(F.collect_list("row").alias("rows"))
    shuffled = buckets.select("shard", "bucket", F.posexplode(F.shuffle("rows", seed)).alias("place", "row"))
    shuffled.write.partitionBy("shard").parquet(path)
    schema = shuffled.select("bucket", "place", "row", "shard").schema
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, each row's gapless place in its shard, to rows of :func:`write_shards`."""
    sizes = written.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    return written.join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("place")).drop("start")


def shard_listing(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Shard all of ``docs`` into the shared folder and list each row: doc_id,
    size (bytes of the text plus 1; a null text has none), text_crc32, law,
    shard, slot, and grown_shard, where the row would be with one more shard."""
    written = write_shards(docs, new_work_dir(docs.sparkSession, "shards"), shards=shards)
    text, doc_id = F.coalesce("row.text", F.lit("")), F.col("row.doc_id")
    listed = written.select(
        doc_id.alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "bucket",
        "place",
        shard_of(doc_id, shards + 1).alias("grown_shard"),
    )
    return with_slots(listed).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
