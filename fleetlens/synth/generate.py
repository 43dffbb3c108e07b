"""Synthetic tables and streams shaped like a template.

Rows come from ``spark.range`` (or a rate source for streams); every value is
a Column expression of ``(seed, field path, row id)``, so the same seed gives
the same rows for any partitioning and nothing sleeps or loops on the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fleetlens.operators.prefix_sums import exclusive_prefix_sums
from fleetlens.synth.template import Compiler, TemplateError, load_template


def _as_tree(template: str | object) -> object:
    return load_template(template) if isinstance(template, str) else template


def _now_literal(now: dt.datetime | str | None) -> Column:
    if now is None:
        now = dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    if isinstance(now, str):
        return F.to_timestamp(F.lit(now))
    if now.tzinfo is None:
        now = now.replace(tzinfo=dt.timezone.utc)
    return F.timestamp_micros(F.lit(int(now.timestamp() * 1_000_000)))


def compile_template(
    template: str | object,
    *,
    seed: int,
    ids: list[Column],
    now: Column,
    on_error: str = "fail",
    functions: Mapping[str, Callable[..., Column]] | None = None,
) -> Compiler:
    """Compile a template for rows identified by ``ids``; named series start from
    columns that the caller adds, one for each key of the result's ``advanced``.
    Errors surface here, before any job runs."""
    compiler = Compiler(seed, ids, now, functions=functions, on_error=on_error)
    compiler.expr = compiler.compile(_as_tree(template))
    return compiler


def _document_columns(df: DataFrame, doc: str = "_doc") -> DataFrame:
    dtype = df.schema[doc].dataType
    if isinstance(dtype, StructType):
        return df.select(*[c for c in df.columns if c != doc], *[F.col(f"{doc}.`{f.name}`").alias(f.name) for f in dtype.fields])
    return df.withColumnRenamed(doc, "value")


def generate_documents(
    spark: SparkSession,
    templates: Mapping[str, str | object],
    rows: int,
    *,
    seed: int = 0,
    now: dt.datetime | str | None = None,
    on_error: str = "fail",
    functions: Mapping[str, Callable[..., Column]] | None = None,
    num_partitions: int | None = None,
    increment_block: int = 100_000,
) -> DataFrame:
    """``row_id`` plus one column per template holding that template's
    document for the row; all documents come from the same ``range``."""
    row = F.col("row_id")
    now_col = _now_literal(now)
    compiled = {
        name: compile_template(t, seed=seed, ids=[row], now=now_col, on_error=on_error, functions=functions)
        for name, t in templates.items()
    }
    base = spark.range(0, rows, 1, num_partitions).withColumnRenamed("id", "row_id")
    advanced: dict[str, int | Column] = {}
    for c in compiled.values():
        shared = advanced.keys() & c.advanced.keys()
        if shared:
            raise TemplateError(f"several templates of one job use the series {sorted(shared)}")
        advanced |= c.advanced
    base = base.withColumns({series: row * F.lit(by) if isinstance(by, int) else by for series, by in advanced.items()})
    varying = [series for series, by in advanced.items() if not isinstance(by, int)]
    base = exclusive_prefix_sums(base, [], ["row_id"], varying, block_size=increment_block)
    return base.select("row_id", *[c.expr.alias(name) for name, c in compiled.items()])


def generate(
    spark: SparkSession,
    template: str | object,
    rows: int,
    *,
    seed: int = 0,
    now: dt.datetime | str | None = None,
    on_error: str = "fail",
    functions: Mapping[str, Callable[..., Column]] | None = None,
    num_partitions: int | None = None,
    increment_block: int = 100_000,
) -> DataFrame:
    """A table of ``rows`` rows shaped like the template: ``row_id`` then one
    column per top-level field (or ``value`` for an array or scalar root).

    ``now`` fixes the job's clock (the current time by default). Fields whose
    template cannot be evaluated raise before the job starts, or are left out
    with ``on_error="omit"``. ``functions`` adds user-defined kinds of column:
    ``name(draws, *args) -> Column``, where ``draws(salt)`` is a hash unique to
    the field and row.
    """
    docs = generate_documents(
        spark, {"_doc": template}, rows, seed=seed, now=now, on_error=on_error, functions=functions,
        num_partitions=num_partitions, increment_block=increment_block,
    )
    return _document_columns(docs)


def generate_stream(
    spark: SparkSession,
    template: str | object,
    rows_per_batch: int,
    *,
    seed: int = 0,
    start_millis: int | None = None,
    batch_millis: int = 1000,
    functions: Mapping[str, Callable[..., Column]] | None = None,
) -> DataFrame:
    """An unbounded stream of template-shaped rows, ``rows_per_batch`` per
    micro-batch, for load tests.

    Row ``value`` of the rate source is the row id, so every column except the
    clock equals the batch generator's row with the same id and seed. The
    clock (``now``) is the batch's time and never decreases. Templates needing
    running state across rows (random increments, and counters in arrays of
    varying length or choice) are refused.
    """
    if start_millis is None:
        start_millis = int(dt.datetime.now(dt.timezone.utc).timestamp() * 1000)
    row = F.col("row_id")
    compiler = compile_template(
        template, seed=seed, ids=[row], now=F.col("_batch_time"), functions=functions
    )
    if not all(isinstance(by, int) for by in compiler.advanced.values()):
        raise TemplateError("a stream cannot sum up series that rise by a different amount in each row")
    source = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", str(rows_per_batch))
        .option("startTimestamp", str(start_millis))
        .option("advanceMillisPerBatch", str(batch_millis))
        .load()
    )
    base = source.select(F.col("value").alias("row_id"), F.col("timestamp").alias("_batch_time"))
    base = base.withColumns({series: row * F.lit(uses) for series, uses in compiler.advanced.items()})
    return _document_columns(base.select("row_id", compiler.expr.alias("_doc")))


def check_template(template: str | object, *, on_error: str = "fail") -> list[str]:
    """Compile a template without running anything; returns the omitted
    field paths, or raises :class:`TemplateError`."""
    compiler = compile_template(template, seed=0, ids=[F.lit(0)], now=F.current_timestamp(), on_error=on_error)
    return list(compiler.omitted)


__all__ = ["TemplateError", "check_template", "compile_template", "generate", "generate_documents", "generate_stream"]
