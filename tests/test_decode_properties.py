"""The strict decoder against a plain-Python classifier on generated payloads."""

from __future__ import annotations

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fleetlens.operators.ingest import TRACKING_FIELDS, decode_tracking

KEYS = list(TRACKING_FIELDS) + ["speed", "driver", "a.b"]

scalars = st.one_of(st.none(), st.booleans(), st.integers(-(10**12), 10**12), st.text(max_size=12))
nested = st.one_of(st.lists(st.integers(), max_size=3), st.dictionaries(st.text(max_size=3), st.integers(), max_size=2))
objects = st.dictionaries(st.sampled_from(KEYS), st.one_of(scalars, scalars, nested), max_size=6)


@st.composite
def payloads(draw):
    """Made-up payloads: valid objects, then the usual ways they go wrong."""
    obj = draw(objects)
    text = json.dumps(obj, indent=draw(st.sampled_from([None, 1])), ensure_ascii=draw(st.booleans()))
    kind = draw(st.sampled_from(["plain", "plain", "truncate", "trail", "wrap", "space", "null", "scalar", "dup", "bytes"]))
    if kind == "truncate" and len(text) > 1:
        text = text[: draw(st.integers(1, len(text) - 1))]
    elif kind == "trail":
        text = text + draw(st.sampled_from(["x", "}", "]", " {}", ",", " 1"]))
    elif kind == "wrap":
        text = "[" + text + "]"
    elif kind == "space":
        text = draw(st.sampled_from([" ", "\n", "\t", "\r\n"])) + text + draw(st.sampled_from(["", " ", "\n"]))
    elif kind == "null":
        return draw(st.sampled_from([b"null", b" null ", None]))
    elif kind == "scalar":
        text = json.dumps(draw(scalars))
    elif kind == "dup" and obj:
        key = next(iter(obj))
        text = text[:-1] + (", " if len(obj) else "") + json.dumps(key) + ": 1}"
    elif kind == "bytes":
        return text.encode("utf-8")[:5] + b"\xff" + text.encode("utf-8")[5:]
    return text.encode("utf-8")


def expected(raw):
    if raw is None:
        return "null", None
    try:
        text = raw.decode("utf-8")
    except UnicodeDecodeError:
        return "malformed", None

    def no_duplicates(pairs):
        keys = [k for k, _ in pairs]
        if len(keys) != len(set(keys)):
            raise ValueError("duplicate key")
        return dict(pairs)

    def no_constants(name):
        raise ValueError(name)

    try:
        value = json.loads(text, object_pairs_hook=no_duplicates, parse_constant=no_constants)
    except ValueError:
        return "malformed", None
    if value is None:
        return "null", None
    if not isinstance(value, dict):
        return "malformed", None
    if set(value) - set(TRACKING_FIELDS):
        return "unknown_field", None
    if any(isinstance(v, (dict, list)) for v in value.values()):
        return "wrong_type", None

    def text_of(v):
        if v is None:
            return None
        if isinstance(v, bool):
            return "true" if v else "false"
        return str(v)

    return None, tuple(text_of(value.get(f)) for f in TRACKING_FIELDS)


@settings(max_examples=4, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(payloads(), min_size=150, max_size=150))
def test_strict_decoding_matches_python(spark, batch):
    df = spark.createDataFrame(list(enumerate(batch)), "offset bigint, value binary")
    got = {r["offset"]: (r["reason"], None if r["reason"] else tuple(r[f] for f in TRACKING_FIELDS)) for r in decode_tracking(df).collect()}
    for i, raw in enumerate(batch):
        assert got[i] == expected(raw), raw
