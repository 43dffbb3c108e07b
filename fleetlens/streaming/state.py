"""Versioned tables that streaming jobs keep current, one version per batch.

``foreachBatch`` delivers a batch at least once. Each batch therefore writes a
whole new version ``v=<batch id>`` computed from the previous version and the
batch's updates, and overwrites it if the batch runs again. A replayed batch
recomputes the same version from the same inputs, so it changes nothing, and
readers always see a complete version.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return []
    out = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


class VersionLog:
    """Versions a running job wrote in this run, so it can drop old ones.

    A streaming job writes one version per batch; without clean-up the folder
    grows with the number of batches. After each new version is committed,
    versions this run wrote earlier than the newest ``keep`` are deleted.
    Versions from earlier runs are left alone.
    """

    def __init__(self, keep: int = 2):
        self.keep = keep
        self.written: list[int] = []

    def committed(self, spark: SparkSession, table_dir: str, version: int) -> None:
        if version not in self.written:
            self.written.append(version)
        self.written.sort()
        stale, self.written = self.written[: -self.keep], self.written[-self.keep :]
        if not stale:
            return
        jvm = spark.sparkContext._jvm
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        for v in stale:
            path = jvm.org.apache.hadoop.fs.Path(f"{table_dir}/v={v}")
            path.getFileSystem(conf).delete(path, True)


def latest_version(spark: SparkSession, table_dir: str, before: int | None = None) -> int | None:
    """The newest complete version (below ``before`` when given), or None."""
    versions = [v for v in _versions(spark, table_dir) if before is None or v < before]
    return versions[-1] if versions else None


def read_current(spark: SparkSession, table_dir: str, schema: str, before: int | None = None) -> DataFrame:
    """The newest complete version of a table; an empty table when there is none."""
    version = latest_version(spark, table_dir, before)
    if version is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table_dir}/v={version}")


def rewritten(df: DataFrame, table_dir: str, batch_id: int, versions: VersionLog) -> DataFrame:
    """``df`` written as version ``batch_id`` and read back, for batches that read costly rows several times."""
    df.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    versions.committed(df.sparkSession, table_dir, batch_id)
    return df.sparkSession.read.schema(df.schema).parquet(f"{table_dir}/v={batch_id}")


def upsert(
    spark: SparkSession,
    updates: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    batch_id: int,
    schema: str,
    versions: VersionLog | None = None,
) -> None:
    """Merge ``updates`` into the table as version ``batch_id``: keys in the
    updates are overwritten, new keys inserted, other rows kept."""
    previous = read_current(spark, table_dir, schema, before=batch_id)
    cols = [c.strip().split(" ")[0] for c in schema.split(",")]
    kept = previous.join(updates.select(*keys), list(keys), "left_anti")
    merged = kept.select(*cols).unionByName(updates.select(*cols))
    merged.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    if versions is not None:
        versions.committed(spark, table_dir, batch_id)


def add_to_totals(
    spark: SparkSession,
    increments: DataFrame,
    table_dir: str,
    keys: Sequence[str],
    value: str,
    batch_id: int,
    schema: str,
    versions: VersionLog | None = None,
) -> None:
    """Add per-key increments to the running totals and store them as version ``batch_id``."""
    previous = read_current(spark, table_dir, schema, before=batch_id)
    both = previous.select(*keys, F.col(value)).unionByName(increments.select(*keys, F.col(value)))
    totals = both.groupBy(*keys).agg(F.sum(value).cast("bigint").alias(value))
    totals.write.mode("overwrite").parquet(f"{table_dir}/v={batch_id}")
    if versions is not None:
        versions.committed(spark, table_dir, batch_id)
