"""Row-level reshaping: re-keying, filters, text splitting and flattening.

All of these are narrow transformations (no shuffle); they run inside the
stage that reads the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from fleetlens.functions.json import as_array, as_object, json_scalar

# A run of characters that are not letters, marks, decimal digits, letter
# numbers or connector punctuation; words lie between such runs.
WORD_SEPARATOR = r"[^\p{L}\p{M}\p{Nd}\p{Nl}\p{Pc}]+"

_ENTRY_TYPE = "array<struct<path:string,value:string>>"


def rekey(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Replace the record key with an expression over the record."""
    return df.withColumn(name, key)


def drop_null_records(df: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Keep records whose key and value are both present (empty values are kept)."""
    return df.filter(F.col(key).isNotNull() & F.col(value).isNotNull())


def check_target(source: str, target: str) -> None:
    """Refuse to write a stream back to the topic it reads from."""
    if source.rstrip("/") == target.rstrip("/"):
        raise ValueError(f"target {target!r} is the source topic; writing there would loop")


def event_log(messages: DataFrame, keep: tuple[str, ...] = ("partition", "offset")) -> DataFrame:
    """The live feed's view of each message: its time, vehicle and event."""
    return messages.select(*keep, "timestamp", "vehicle_id", "event")


def split_header(df: DataFrame, col: str, prefix: str = "xxxx") -> DataFrame:
    """Split text into a known prefix and the rest.

    Text starting with ``prefix`` (case matters, no trimming) gives
    ``(prefix, rest)``; any other text gives ``('Not <prefix>', 'None')``.
    """
    text = F.col(col)
    starts = F.coalesce(text.startswith(prefix), F.lit(False))
    rest = text.substr(F.lit(len(prefix) + 1), F.length(text))
    return df.withColumns(
        {
            "header_title": F.when(starts, F.lit(prefix)).otherwise(F.lit(f"Not {prefix}")),
            "data_part": F.when(starts, rest).otherwise(F.lit("None")),
        }
    )


def words(text: Column) -> Column:
    """Lower-cased words of a text as an array, without empty pieces except
    possibly a trailing one (filter it after exploding)."""
    lowered = F.lower(text)
    trimmed = F.regexp_replace(lowered, "^" + WORD_SEPARATOR, "")
    return F.split(trimmed, WORD_SEPARATOR)


def tokenize(df: DataFrame, col: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word of ``col``: ``(*keep, pos, word)``, ``pos`` counting from 0.

    Text is lower-cased with full Unicode rules and split at runs of
    characters that are not letters, marks, decimal digits, letter numbers or
    connector punctuation. Leading separators are removed before splitting,
    so the only empty piece can be the last one, which is dropped.
    """
    exploded = df.select(*keep, F.posexplode(words(F.col(col))).alias("pos", "word"))
    return exploded.filter(F.col("word") != "")


def _empty_entries() -> Column:
    return F.array().cast(_ENTRY_TYPE)


def _entries(value: Column, dtype: DataType, path: Column) -> Column:
    if isinstance(dtype, StructType):
        parts = [_entries(value.getField(f.name), f.dataType, F.concat(path, F.lit("." + f.name))) for f in dtype.fields]
        joined = F.concat(*parts) if parts else _empty_entries()
        return F.when(value.isNull(), _empty_entries()).otherwise(joined)
    if isinstance(dtype, ArrayType):
        inner = F.transform(
            value,
            lambda x, i: _entries(x, dtype.elementType, F.concat(path, F.lit("["), i.cast("string"), F.lit("]"))),
        )
        return F.coalesce(F.flatten(inner), _empty_entries())
    if isinstance(dtype, MapType):
        inner = F.transform(
            F.map_entries(value),
            lambda e: _entries(e["value"], dtype.valueType, F.concat(path, F.lit("."), e["key"].cast("string"))),
        )
        return F.coalesce(F.flatten(inner), _empty_entries())
    return F.array(F.struct(path.alias("path"), json_scalar(value).alias("value")))


def flatten_entries(df: DataFrame, columns: list[str] | None = None) -> Column:
    """Leaves of the listed top-level columns as ``array<struct<path, value>>``.

    Struct fields join with ``.``, list positions append ``[i]`` from 0, leaf
    values are JSON text (numbers bare, text quoted, null as ``null``). A null
    struct and a null or empty list add no paths. The walk follows the schema
    on the driver and produces one Column expression, so the work runs on the
    executors inside the scan's stage.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    names = columns if columns is not None else list(fields)
    parts = []
    for name in names:
        dtype = fields[name]
        col = F.col(f"`{name}`")
        if isinstance(dtype, StructType):
            parts.append(
                F.when(col.isNull(), _empty_entries()).otherwise(
                    F.concat(*[_entries(col.getField(f.name), f.dataType, F.lit(f"{name}.{f.name}")) for f in dtype.fields])
                )
            )
        else:
            parts.append(_entries(col, dtype, F.lit(name)))
    return F.concat(*parts) if parts else _empty_entries()


def flatten(df: DataFrame, columns: list[str] | None = None, name: str = "flat") -> DataFrame:
    """Add ``flat``: a map from leaf path to JSON text of the leaf (see :func:`flatten_entries`).

    Two leaves can share a path (a column named ``a.b`` and a struct ``a``
    with field ``b``); the later one wins, as in the record's field order.
    """

    def last_per_path(entries: Column) -> Column:
        def repeated_later(e: Column, i: Column) -> Column:
            rest = F.slice(entries, i + 2, F.greatest(F.size(entries), F.lit(1)))
            return F.exists(rest, lambda x: x["path"] == e["path"])

        return F.filter(entries, lambda e, i: ~repeated_later(e, i))

    entries = F.transform(F.array(flatten_entries(df, columns)), last_per_path)
    return df.withColumn(name, F.map_from_entries(F.element_at(entries, 1)))


def _child_path(path: Column, key: Column) -> Column:
    return F.when(path == "", key).otherwise(F.concat(path, F.lit("."), key))


def flatten_json(df: DataFrame, doc_col: str = "doc", keep: tuple[str, ...] = ("doc_id",), max_depth: int = 32) -> DataFrame:
    """Flatten variant documents into long rows ``(*keep, path, value)``.

    One row per leaf: object keys join with ``.`` (keys used verbatim), array
    positions append ``[i]`` (a root array starts ``[0]``), scalars and JSON
    null are leaves with their JSON text as value, empty objects and arrays
    vanish, and a root scalar has path ``''``. Colliding paths are all kept.

    Each level is one ``explode`` that replaces a container by its children
    and passes leaves through, so the plan is a chain of ``max_depth`` narrow
    steps in one stage. Every node records whether it is a leaf when it is
    created, so leaves are not inspected again at later levels. A document
    nested deeper than ``max_depth`` fails the job with an error instead of
    being cut short.
    """
    node = "struct<path:string,v:variant,leaf:boolean>"

    def is_leaf(x: Column) -> Column:
        return as_object(x).isNull() & as_array(x).isNull()

    cur = df.filter(F.col(doc_col).isNotNull()).select(
        *keep, F.lit("").alias("path"), F.col(doc_col).alias("v"), is_leaf(F.col(doc_col)).alias("leaf")
    )
    for _ in range(max_depth):
        obj = as_object(F.col("v"))
        arr = as_array(F.col("v"))
        children = (
            F.when(F.col("leaf"), F.array(F.struct(F.col("path").alias("path"), F.col("v").alias("v"), F.lit(True).alias("leaf"))))
            .when(
                obj.isNotNull(),
                F.transform(
                    F.map_entries(obj),
                    lambda e: F.struct(_child_path(F.col("path"), e["key"]).alias("path"), e["value"].alias("v"), is_leaf(e["value"]).alias("leaf")),
                ),
            )
            .otherwise(
                F.transform(
                    arr,
                    lambda x, i: F.struct(
                        F.concat(F.col("path"), F.lit("["), i.cast("string"), F.lit("]")).alias("path"), x.alias("v"), is_leaf(x).alias("leaf")
                    ),
                )
            )
        ).cast(f"array<{node}>")
        cur = cur.select(*keep, F.explode(children).alias("_n")).select(*keep, "_n.path", "_n.v", "_n.leaf")
    value = F.when(~F.col("leaf"), F.raise_error(F.lit(f"document nested deeper than max_depth={max_depth}"))).otherwise(
        F.to_json(F.col("v"))
    )
    return cur.select(*keep, "path", value.alias("value"))
