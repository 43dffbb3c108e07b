"""Ingestion: raw payloads and log lines to typed tracking rows.

A tracking message is six nullable text fields. Strict decoding accepts a
payload only when it is UTF-8 text of exactly one JSON object whose keys are
among the six and whose values are absent, null or scalars; numbers and
booleans keep their JSON text. Everything else is rejected with a reason.
Lenient decoding ignores unknown keys but still needs the six fields to be
scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlens.functions.json import (
    as_object,
    field,
    is_container,
    json_kind,
    parse_single_value,
    member_text,
    utf8_text,
)

# The six fields of a tracking message, in their schema order.
TRACKING_FIELDS = ("timestamp", "vehicle_id", "group_id", "event", "location", "message")

# Reject reasons; when several apply, the first in this list wins.
REJECT_REASONS = ("null", "malformed", "unknown_field", "wrong_type")

# Shape of a tracker log line: [[timestamp]] vehicle group * event * (location) message
LOG_LINE_PATTERN = r"\[\[(.*)\]\]\s(.*)\s(.*)\s\*\s(.*)\s\*\s\(\+?(.\d*)\)\s(.*)"


def _reason(value: Column, doc: Column, obj: Column, strict: bool) -> Column:
    known = F.array(*[F.lit(f) for f in TRACKING_FIELDS])
    wrong_type = F.lit(False)
    for name in TRACKING_FIELDS:
        wrong_type = wrong_type | F.coalesce(is_container(field(obj, name)), F.lit(False))
    reason = F.when(value.isNull() | F.coalesce(F.is_variant_null(doc), F.lit(False)), F.lit("null"))
    reason = reason.when(obj.isNull(), F.lit("malformed"))
    if strict:
        reason = reason.when(F.size(F.array_except(F.map_keys(obj), known)) > 0, F.lit("unknown_field"))
    return reason.when(wrong_type, F.lit("wrong_type"))


def tracking_reason(value: Column, *, strict: bool = True) -> Column:
    """Why a payload is rejected, or null when it decodes.

    ``null``: a null value or the JSON text ``null``; ``malformed``: not one
    JSON value, invalid UTF-8, or a root that is not an object;
    ``unknown_field``: a key outside the six (strict only); ``wrong_type``: an
    object or array in one of the six fields.
    """
    doc = parse_single_value(utf8_text(value))
    return _reason(value, doc, as_object(doc), strict)


def decode_tracking(df: DataFrame, value_col: str = "value", *, strict: bool = True) -> DataFrame:
    """Add ``reason`` and the six message fields (text) to every row of ``df``.

    Rows with a null ``reason`` are valid messages; the fields of rejected rows
    are null. The payload is parsed exactly once per row: parsing and all
    checks happen inside one generator (``inline`` over a one-item array).
    Catalyst does not inline a generator's outputs into later filters, so a
    ``reason IS NULL`` filter cannot copy the parse into itself.
    """
    value = F.col(value_col)
    doc = parse_single_value(utf8_text(value))

    def checks(d: Column) -> Column:
        return F.transform(
            F.array(as_object(d)),
            lambda o: F.struct(
                _reason(value, d, o, strict).alias("reason"),
                *[member_text(utf8_text(value), name, field(o, name)).alias(f"_{name}") for name in TRACKING_FIELDS],
            ),
        )

    decoded = df.select("*", F.inline(F.flatten(F.transform(F.array(doc), checks))))
    cols = {name: F.when(F.col("reason").isNull(), F.col(f"_{name}")) for name in TRACKING_FIELDS}
    return decoded.withColumns(cols).drop(*[f"_{name}" for name in TRACKING_FIELDS])


def valid_messages(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_tracking` output that decoded."""
    return decoded.filter(F.col("reason").isNull())


def rejected_records(decoded: DataFrame) -> DataFrame:
    """Rows of :func:`decode_tracking` output that were rejected."""
    return decoded.filter(F.col("reason").isNotNull())


def ingest_json(
    envelope: DataFrame,
    *,
    strict: bool = True,
    on_error: str = "reject",
    keep: tuple[str, ...] = ("topic", "partition", "offset"),
) -> tuple[DataFrame, DataFrame]:
    """Decode tracking payloads into ``(rows, rejects)``.

    ``rows`` holds ``keep`` plus the six fields of every valid record;
    ``rejects`` holds ``keep``, the raw ``value`` and ``reason``. With
    ``on_error="fail"`` the first reject raises inside the job.
    """
    decoded = decode_tracking(envelope, strict=strict)
    if on_error == "fail":
        decoded = decoded.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("rejected record: "), F.col("reason"))),
            ),
        )
    elif on_error != "reject":
        raise ValueError("on_error is 'reject' or 'fail'")
    rows = valid_messages(decoded).select(*keep, *TRACKING_FIELDS)
    rejects = rejected_records(decoded).select(*keep, "value", "reason")
    return rows, rejects


def ingest_documents(df: DataFrame, body_col: str = "body", paths: dict[str, str] | None = None) -> DataFrame:
    """Load JSON of unknown shape into a variant column ``doc`` plus its root ``kind``.

    ``doc`` is null when the body is null, malformed, truncated or repeats a
    key in one object; the text ``null`` gives a JSON null variant. ``paths``
    maps new column names to JSON paths (``$.a.b``, ``$.items[0]``) read from
    each document as variants; a missing path gives null.
    """
    doc = parse_single_value(F.col(body_col))
    out = df.withColumn("doc", doc).withColumn("kind", json_kind(F.col("doc")))
    if paths:
        out = out.withColumns({name: F.try_variant_get(F.col("doc"), path, "variant") for name, path in paths.items()})
    return out


def with_ingestion_time(df: DataFrame, clock=None, name: str = "ingested_at") -> DataFrame:
    """Stamp rows with the processing clock instead of any time they carry.

    ``current_timestamp()`` is fixed for one query run, and for one
    micro-batch in a stream; pass ``clock`` (a Column) to use another clock,
    for example a fixed time in tests.
    """
    return df.withColumn(name, clock if clock is not None else F.current_timestamp())


# Separator placed between the six groups when they are rewritten into one string.
_GROUP_SEPARATOR = "\uffff"


def ingest_lines(df: DataFrame, line_col: str = "line") -> DataFrame:
    r"""Parse tracker log lines; adds ``parsed`` and the six message fields.

    The pattern is searched anywhere in the line with Java regex semantics
    (greedy, so extra words before the group go to the vehicle). Lines that do
    not match get ``parsed = false`` and null fields.

    The pattern backtracks heavily on long lines, so it runs at most twice per
    line: a literal pre-check skips lines that lack its fixed characters, one
    ``rlike`` decides the match, and one anchored ``regexp_replace`` rewrites
    the line into its six groups. Its lazy prefix ``^[\s\S]*?`` tries start
    positions in the same order as a search, so the groups are those the
    search finds. The groups are split apart inside a generator so that no
    field repeats the work.
    """
    line = F.col(line_col)
    plausible = line.contains("[[") & line.contains("]]") & line.contains("*") & line.contains("(") & line.contains(")")
    ok = F.coalesce(plausible & line.rlike(LOG_LINE_PATTERN), F.lit(False))
    rewrite = "$1" + "".join(f"{_GROUP_SEPARATOR}${i}" for i in range(2, 7))
    anchored = r"^[\s\S]*?" + LOG_LINE_PATTERN + r"[\s\S]*$"

    def fields(p: Column) -> Column:
        def from_groups(joined: Column) -> Column:
            parts = F.split(joined, _GROUP_SEPARATOR, -1)
            values = [
                F.when(p, F.when(F.size(parts) == 6, F.element_at(parts, i)).otherwise(F.regexp_extract(line, LOG_LINE_PATTERN, i))).alias(f"_{name}")
                for i, name in enumerate(TRACKING_FIELDS, start=1)
            ]
            return F.struct(p.alias("parsed"), *values)

        return F.transform(F.array(F.when(p, F.regexp_replace(line, anchored, rewrite))), from_groups)

    parsed = df.select("*", F.inline(F.flatten(F.transform(F.array(ok), fields))))
    return parsed.withColumnsRenamed({f"_{name}": name for name in TRACKING_FIELDS})
