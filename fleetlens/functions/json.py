"""Column expressions for decoding JSON payloads.

Everything here is a plain Spark Column, so decoding runs inside whole-stage
code generation on the executors and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(value: Column) -> Column:
    """The payload bytes as text, or null when they are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_single_value(text: Column) -> Column:
    """Parse text that must hold exactly one JSON value into a variant.

    Spark's parser stops after the first complete value and ignores what
    follows it, so ``{"a":1} x`` or ``{"a":1}}`` would pass. The text is
    therefore parsed as the first item of ``[text, mark]``, where the mark is the
    text's own hash: trailing garbage or a second value then breaks the array, or
    ends it before the mark, which no text can hold itself. Duplicate keys
    and malformed or truncated text give SQL null. The JSON literal ``null``
    gives a variant null (see :func:`F.is_variant_null`).
    """
    mark = F.md5(text.cast("binary"))
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), mark, F.lit('"]')))

    def first_if_whole(items: Column) -> Column:
        sentinel = F.try_element_at(items, F.lit(2))
        ok = (F.size(items) == 2) & (F.try_variant_get(sentinel, "$", "string") == mark)
        return F.when(ok, F.try_element_at(items, F.lit(1)))

    # The lambda binds the parsed array once, so the text is parsed once.
    checked = F.transform(F.array(wrapped.try_cast("array<variant>")), first_if_whole)
    return F.try_element_at(checked, F.lit(1))


def as_object(doc: Column) -> Column:
    """The variant as ``map<string, variant>`` when its root is an object, else null."""
    return doc.try_cast("map<string,variant>")


def as_array(doc: Column) -> Column:
    """The variant as ``array<variant>`` when its root is an array, else null."""
    return doc.try_cast("array<variant>")


def is_container(value: Column) -> Column:
    """True when a variant value is a JSON object or array."""
    kind = F.schema_of_variant(value)
    return kind.startswith("OBJECT") | kind.startswith("ARRAY")


def json_kind(doc: Column) -> Column:
    """Name of the JSON type at the root of a variant: object, array, string,
    number, boolean or null; SQL null when the variant itself is null."""
    kind = F.schema_of_variant(doc)
    return (
        F.when(doc.isNull(), F.lit(None).cast("string"))
        .when(F.is_variant_null(doc), "null")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def field(obj: Column, name: str) -> Column:
    """Member ``name`` of a decoded object (a map of variants), or null."""
    return F.try_element_at(obj, F.lit(name))


def scalar_text(value: Column) -> Column:
    """Text of a scalar variant: strings as they are, numbers and booleans as
    their JSON text, JSON null as SQL null."""
    return value.cast("string")


def member_text(document: Column, name: str, value: Column) -> Column:
    """:func:`scalar_text` of the member ``name`` of a JSON object, with numbers
    as ``document`` writes them: a variant keeps 1.50 as 1.5."""
    written = F.regexp_extract_all(document, F.lit(rf'"{name}"\s*:\s*(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.filter(written, lambda number: number.try_cast("double") == value.try_cast("double"))
    number = ~F.schema_of_variant(value).isin("STRING", "BOOLEAN", "VOID")
    return F.when(number, F.coalesce(F.get(same, F.lit(0)), scalar_text(value))).otherwise(scalar_text(value))


def json_scalar(value: Column, timestamp_format: str = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX") -> Column:
    """Render a typed scalar Column as JSON text: numbers bare, text quoted and
    escaped, timestamps as ISO-8601 UTC text, and null as ``null``.

    The scalar is written as a one-item JSON array by ``to_json`` and the
    brackets are cut off, so escaping follows Spark's JSON writer exactly.
    """
    wrapped = F.to_json(F.array(value), {"timestampFormat": timestamp_format, "timeZone": "UTC"})
    inner = wrapped.substr(F.lit(2), F.length(wrapped) - F.lit(2))
    return F.when(value.isNull(), F.lit("null")).otherwise(inner)
