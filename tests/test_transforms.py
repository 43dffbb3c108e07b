"""Flattening of typed rows and of raw JSON, checked against a plain-Python walk."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from fleetlens.operators.ingest import ingest_documents
from fleetlens.operators.transforms import flatten, flatten_json


def python_leaves(value, path=""):
    """Brute-force reference: every leaf of a parsed JSON value."""
    if isinstance(value, dict):
        out = []
        for k, v in value.items():
            out += python_leaves(v, k if path == "" else f"{path}.{k}")
        return out
    if isinstance(value, list):
        out = []
        for i, v in enumerate(value):
            out += python_leaves(v, f"{path}[{i}]")
        return out
    return [(path, value)]


def _flat_json(spark, bodies):
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string")
    return flatten_json(ingest_documents(df), "doc")


def test_flatten_json_examples(spark):
    bodies = ['{"a":{"b":1},"c":[{"d":true},{"e":"x"}]}', '{"n":null,"o":{},"l":[]}', '[[1,2],[{"k":"1"}]]', "7", '{"a.b":1,"a":{"b":2}}']
    got = {}
    for r in _flat_json(spark, bodies).collect():
        got.setdefault(r["doc_id"], []).append((r["path"], r["value"]))
    assert sorted(got[0]) == [("a.b", "1"), ("c[0].d", "true"), ("c[1].e", '"x"')]
    assert got[1] == [("n", "null")]
    assert sorted(got[2]) == [("[0][0]", "1"), ("[0][1]", "2"), ("[1][0].k", '"1"')]
    assert got[3] == [("", "7")]
    assert sorted(got[4]) == [("a.b", "1"), ("a.b", "2")]


def test_flatten_json_matches_python_on_documents(spark, tables):
    docs = spark.read.parquet(f"{tables}/json_documents.parquet")
    got = sorted((r["doc_id"], r["path"], json.loads(r["value"])) for r in flatten_json(ingest_documents(docs), "doc").collect())
    want = []
    for r in docs.collect():
        if r["body"] is None:
            continue
        try:
            pairs_seen = []

            def hook(pairs):
                keys = [k for k, _ in pairs]
                if len(keys) != len(set(keys)):
                    pairs_seen.append(True)
                return dict(pairs)

            value = json.loads(r["body"], object_pairs_hook=hook)
        except ValueError:
            continue
        if pairs_seen:
            continue
        want += [(r["doc_id"], p, v) for p, v in python_leaves(value)]
    assert got == sorted(want)


def test_flatten_json_depth_limit(spark):
    deep = "[" * 5 + "1" + "]" * 5
    df = _flat_json(spark, [deep])
    assert df.collect()[0]["path"] == "[0][0][0][0][0]"
    import pytest

    with pytest.raises(Exception, match="max_depth"):
        flatten_json(ingest_documents(spark.createDataFrame([(0, deep)], "doc_id bigint, body string")), "doc", max_depth=3).collect()


def test_flatten_typed_rows(spark):
    rows = [
        ("u1", 5, ["a", "b"], {"lat": 1.5, "lon": None}, None),
        ("u2", None, None, None, 'say "hi"'),
        ("u3", 7, [], {"lat": 2.0, "lon": 3.25}, "x"),
    ]
    df = spark.createDataFrame(rows, "id string, n bigint, objects array<string>, location struct<lat:double,lon:double>, message string")
    got = {r["id"]: r["flat"] for r in flatten(df, ["n", "objects", "location", "message"]).collect()}
    assert got["u1"] == {"n": "5", "objects[0]": '"a"', "objects[1]": '"b"', "location.lat": "1.5", "location.lon": "null", "message": "null"}
    assert got["u2"] == {"n": "null", "message": '"say \\"hi\\""'}
    assert got["u3"] == {"n": "7", "location.lat": "2.0", "location.lon": "3.25", "message": '"x"'}


def test_flatten_later_path_wins(spark):
    df = spark.createDataFrame([(1, {"b": 2})], "`a.b` int, a struct<b:int>")
    assert flatten(df).first()["flat"] == {"a.b": "2"}
    df2 = spark.createDataFrame([({"b": 2}, 1)], "a struct<b:int>, `a.b` int")
    assert flatten(df2).first()["flat"] == {"a.b": "1"}
