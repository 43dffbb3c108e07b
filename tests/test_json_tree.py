"""JSON texts as leaves and as a schema, against plain Python."""

from __future__ import annotations

import json
import time
from collections import Counter

import pytest

from fleetlens.operators.ingest import ingest_documents
from fleetlens.operators.json_tree import count_types, json_leaves, json_schema
from fleetlens.operators.transforms import flatten_json
from fleetlens.plans import documents

TEXTS = [
    '{"a":{"b":1},"c":[{"d":true}]}',
    ' {"a":1,"a":{"x":[2.50,null]},"b.c":"\\u00e9/","b":{"c":-0}} ',
    "[]", "{}", '"root"', "null", "12345678901234567890123", None, "", "{", "[1] 2", "NaN", '{"a":Infinity}', '["\\ud800"]', "[1,[2,[]]]",
]


def test_leaves_keep_repeated_keys_and_numbers_as_written(spark):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, body string").repartition(3)
    found: dict = {}
    for r in json_leaves(df, "body", ["doc_id"]).collect():
        found.setdefault(r.doc_id, []).append((r.path, r.value))
    assert found == {
        0: [("a.b", "1"), ("c[0].d", "true")],
        1: [("a", "1"), ("a.x[0]", "2.50"), ("a.x[1]", "null"), ("b.c", '"é/"'), ("b.c", "-0")],
        4: [("", '"root"')],
        5: [("", "null")],
        6: [("", "12345678901234567890123")],
        13: [("[0]", '"?"')],
        14: [("[0]", "1"), ("[1][0]", "2")],
    }
    empty = json_leaves(df, "body", ["doc_id"], keep_empty=True).filter("path IS NULL")
    assert sorted(r.doc_id for r in empty.collect()) == [2, 3]


def test_a_deeper_document_fails_the_job(spark):
    df = spark.createDataFrame([(1, "[" * 5 + "]" * 5)], "doc_id long, body string")
    assert json_leaves(df, "body", ["doc_id"], max_depth=4).count() == 0
    with pytest.raises(Exception, match="nested deeper than max_depth=3"):
        json_leaves(df, "body", ["doc_id"], max_depth=3).count()


def test_leaves_equal_those_of_variants_where_no_key_repeats(spark, tables):
    docs = spark.read.parquet(f"{tables}/json_documents.parquet")
    old = Counter((r.doc_id, r.path, json.dumps(json.loads(r.value))) for r in flatten_json(ingest_documents(docs), "doc").collect())
    new = Counter((r.doc_id, r.path, json.dumps(json.loads(r.value))) for r in documents.leaves(spark, tables).collect())
    ids = {doc_id for doc_id, _, _ in old}
    assert old == Counter({k: n for k, n in new.items() if k[0] in ids})
    assert all(row["body"].count("{") for row in docs.filter(docs.doc_id.isin([k[0] for k in new if k[0] not in ids])).collect())


def test_schema_counts_every_value(spark, odd_tables):
    df = spark.createDataFrame([(t,) for t in (TEXTS[0], TEXTS[1], '{"a":[{"b":1},{"b":"x"},{"b":2}]}', "[", None)], "body string").repartition(2)
    found = {(r.path, r.type): (r.documents, r.occurrences) for r in json_schema(df, "body").collect()}
    assert found[("", "object")] == (3, 3) and found[("a", "object")] == (2, 2) and found[("a", "number")] == (1, 1)
    assert found[("a[].b", "number")] == (1, 2) and found[("a[].b", "string")] == (1, 1) and found[("a.x[]", "null")] == (1, 1)
    whole = documents.schema(spark, odd_tables)
    rows = spark.read.parquet(f"{odd_tables}/json_documents.parquet")
    leaves = documents.leaves(spark, odd_tables).count()
    assert whole.filter("type NOT IN ('object', 'array')").agg({"occurrences": "sum"}).first()[0] == leaves
    assert 0 < whole.filter("path = ''").agg({"documents": "sum"}).first()[0] <= rows.count()


def test_time_to_count_types_grows_with_the_texts():
    """Each made-up text has keys of its own, so the number of paths grows with that of the texts."""

    def seconds(texts):
        start = time.process_time()
        documents, occurrences = count_types(json.dumps({f"k{i}-{j}": j for j in range(20)}) for i in range(texts))
        assert documents == occurrences and len(documents) == 20 * texts + 1 and documents[("", "object")] == texts
        return time.process_time() - start

    assert seconds(6000) < 40 * min(seconds(500) for _ in range(3))
