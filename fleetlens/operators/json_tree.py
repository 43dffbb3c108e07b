"""JSON text of unknown shape as rows: its leaves, or the schema of many documents.

Each text is opened within its row and exploded once, so the plan has one step however deep
a document nests. A variant holds a key once; here every value of a repeated key stays,
and numbers stay as written.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import ship_with_tasks


class _Number(str):
    """A number as its text."""


class _Members(list):
    """An object as its (key, value) pairs in order."""


def _no_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def parse(text: str | None) -> list[Any]:
    """A list of the one JSON value that ``text`` holds, or an empty one if it holds no such value."""
    try:
        return [json.loads(text, object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_no_constant)] if text else []
    except RecursionError:
        raise
    except ValueError:
        return []


def walk(root: Any, position: str = "[{}]") -> Iterator[tuple[str, int, Any]]:
    """Path, depth and value of all values in document order, containers included. Keys join with
    ``.`` and ``position`` gives an item's place in its array."""
    rest = [("", 0, root)]
    while rest:
        path, depth, value = rest.pop()
        yield path, depth, value
        if isinstance(value, _Members):
            rest += [(f"{path}.{key}" if path else key, depth + 1, child) for key, child in reversed(value)]
        elif isinstance(value, list):
            rest += [(path + position.format(i), depth + 1, value[i]) for i in reversed(range(len(value)))]


def kind_of(value: Any) -> str:
    """JSON type of a parsed value."""
    kinds = ((_Members, "object"), (list, "array"), (_Number, "number"), (str, "string"), (bool, "boolean"))
    return next((name for kind, name in kinds if isinstance(value, kind)), "null")


def _texts(values: list[str | None]) -> pa.Array:
    """Text column; halves of characters, which JSON can escape alone, become question marks."""
    return pa.array([v if v is None else v.encode("utf-8", "replace") for v in values], pa.binary()).cast(pa.string())


def json_leaves(df: DataFrame, text_col: str, keep: Sequence[str], *, max_depth: int = 32, keep_empty: bool = False) -> DataFrame:
    """One row ``(*keep, path, value)`` for every leaf of the JSON texts in ``text_col``.

    Object keys join with ``.``, array positions append ``[i]``, and a root scalar has an empty path.
    Scalars and null are leaves, with their JSON text as value. Texts that are null or not one JSON value
    give no rows, and neither do documents without leaves, unless ``keep_empty`` gives these one row
    with a null path. A document that nests deeper than ``max_depth`` fails the job and is not cut short.
    """

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, paths, values = [], [], []
            for row, text in enumerate(batch.column(len(keep)).to_pylist()):
                for root in parse(text):
                    before = len(rows)
                    for path, depth, value in walk(root):
                        if depth > max_depth:
                            raise ValueError(f"document nested deeper than max_depth={max_depth}")
                        if not isinstance(value, list):
                            rows.append(row)
                            paths.append(path)
                            values.append(str(value) if isinstance(value, _Number) else json.dumps(value, ensure_ascii=False))
                    if keep_empty and len(rows) == before:
                        rows.append(row)
                        paths.append(None)
                        values.append(None)
            kept = [batch.column(k).take(pa.array(rows, pa.int64())) for k in range(len(keep))]
            yield pa.RecordBatch.from_arrays([*kept, _texts(paths), _texts(values)], [*keep, "path", "value"])

    ship_with_tasks()
    schema = "".join(f"`{c}` {df.schema[c].dataType.simpleString()}, " for c in keep)
    return df.select(*keep, text_col).mapInArrow(expand, f"{schema}path string, value string")


def count_types(texts: Iterable[str | None]) -> tuple[Counter, Counter]:
    """How many of the JSON ``texts`` have each (path, type), and how often it occurs in all of them."""
    documents, occurrences = Counter(), Counter()
    for text in texts:
        for root in parse(text):
            found = Counter((path, kind_of(value)) for path, _, value in walk(root, "[]"))
            documents.update(found.keys())
            # Unlike ``+=``, this looks only at what this text has, not at all paths so far.
            occurrences.update(found)
    return documents, occurrences


def json_schema(df: DataFrame, text_col: str) -> DataFrame:
    """Every path in the JSON texts of ``text_col`` with each type it has: ``(path, type, documents, occurrences)``.

    Containers count too, and array items share the path ``[]``, so the documents at the empty path add up
    to all valid texts. Tasks count their own documents first; what is shuffled grows with the number of paths.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            documents, occurrences = count_types(batch.column(0).to_pylist())
            paths, kinds = zip(*documents) if documents else ((), ())
            yield pa.record_batch({"path": _texts(list(paths)), "type": pa.array(kinds, pa.string()), "documents": pa.array(documents.values(), pa.int64()), "occurrences": pa.array([occurrences[k] for k in documents], pa.int64())})

    ship_with_tasks()
    counted = df.select(text_col).mapInArrow(count, "path string, type string, documents bigint, occurrences bigint")
    return counted.groupBy("path", "type").agg(F.sum("documents").alias("documents"), F.sum("occurrences").alias("occurrences"))
