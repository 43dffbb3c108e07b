"""Helpers around the SparkSession: where a job may keep its own files."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, staged copies and sink folders that a job makes for
    itself live under this folder, so that they survive the loss of any
    executor. The setting is read from the session; it must be set.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder holding one Parquet file per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, *, partitions: int | None = None):
    """Read table ``name`` from a folder holding one Parquet file per table.

    A file with one row group is read by one task. For costly work on few such
    files, ``partitions`` deals the rows out to that many tasks, at the price of a shuffle.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.repartition(partitions) if partitions else df


def ship_with_tasks() -> None:
    """Send this package's code along with Python functions that run in tasks.

    Functions handed to ``foreachPartition``, pandas UDFs or stateful stream
    operators are pickled by value together with the package, so executors
    need not have it installed.
    """
    import fleetlens
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(fleetlens)


def stage(df, name: str):
    """Write ``df`` once to a fresh folder under the shared folder and return
    the stored copy.

    Use it before a plan reads the same expensive input twice (the two levels
    of a running count or running maximum): the input is computed once, and
    the lineage is cut, so a lost executor re-reads the stored copy instead
    of recomputing from the source.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)
