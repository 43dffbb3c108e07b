"""Payload decoding, log-line parsing and text splitting on hand-made rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from fleetlens.operators.ingest import decode_tracking, ingest_documents, ingest_json, ingest_lines, tracking_reason
from fleetlens.operators.transforms import split_header, tokenize

# Made-up payloads covering each decoding rule.
PAYLOADS = [
    ('{"vehicle_id":"BMW"}', None, None),
    ('{"timestamp":1704067200000}', None, None),
    ('{"vehicle_id":"BMW","speed":3}', "unknown_field", None),
    ("{'vehicle_id':'BMW'}", "malformed", "malformed"),
    ('{"location":{"lat":1}}', "wrong_type", "wrong_type"),
    ('{"location":[1,2]}', "wrong_type", "wrong_type"),
    ("{bad", "malformed", "malformed"),
    ("[{}]", "malformed", "malformed"),
    ("null", "null", "null"),
    ("  null \n", "null", "null"),
    (None, "null", "null"),
    ('{"a":1} x', "malformed", "malformed"),
    ('{"vehicle_id":"BMW"}}', "malformed", "malformed"),
    ('{"vehicle_id":"BMW"}]', "malformed", "malformed"),
    ("", "malformed", "malformed"),
    ('"just text"', "malformed", "malformed"),
    ('  {"vehicle_id":" bmw ","event":"SPEED","message":"caf\\u00e9 \\"q\\""}\n', None, None),
    ('{"vehicle_id":"BMW","driver":{"id":1}}', "unknown_field", None),
    ('{"vehicle_id":"BMW","timestamp":"x","location":null}', None, None),
    ('{"vehicle_id":true,"group_id":12.5}', None, None),
]


def _frame(spark):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, (p, _, _) in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, "offset bigint, value binary")


@pytest.mark.parametrize("strict", [True, False])
def test_reasons(spark, strict):
    got = {r["offset"]: r["reason"] for r in decode_tracking(_frame(spark), strict=strict).collect()}
    for i, (_, strict_reason, lenient_reason) in enumerate(PAYLOADS):
        assert got[i] == (strict_reason if strict else lenient_reason), PAYLOADS[i]


def test_fields_keep_text_and_json_scalars(spark):
    rows = {r["offset"]: r for r in decode_tracking(_frame(spark)).collect()}
    assert rows[0]["vehicle_id"] == "BMW" and rows[0]["event"] is None
    assert rows[1]["timestamp"] == "1704067200000"
    assert rows[16]["vehicle_id"] == " bmw " and rows[16]["message"] == 'café "q"'
    assert rows[18]["location"] is None and rows[18]["timestamp"] == "x"
    assert rows[19]["vehicle_id"] == "true" and rows[19]["group_id"] == "12.5"
    assert rows[3]["vehicle_id"] is None  # rejected rows carry no fields


def test_invalid_utf8_is_malformed(spark):
    df = spark.createDataFrame([(0, b'{"vehicle_id":"\xc3("}')], "offset bigint, value binary")
    assert decode_tracking(df).first()["reason"] == "malformed"


def test_ingest_json_splits_and_fails(spark):
    env = _frame(spark).withColumns({"topic": F.lit("t"), "partition": F.lit(0)})
    rows, rejects = ingest_json(env)
    assert rows.count() + rejects.count() == len(PAYLOADS)
    assert set(rejects.columns) == {"topic", "partition", "offset", "value", "reason"}
    failing, _ = ingest_json(env, on_error="fail")
    with pytest.raises(Exception, match="rejected record"):
        failing.collect()


def test_documents_kind_and_nulls(spark):
    bodies = ['{"a":1}', "[1,2]", '"s"', "3.5", "true", "null", " null ", '{"a":1,"a":2}', "{trunc", None, '{"n":123456789012345678901}']
    df = spark.createDataFrame(list(enumerate(bodies)), "doc_id bigint, body string")
    got = {r["doc_id"]: (r["kind"], r["doc"] is None) for r in ingest_documents(df).collect()}
    assert got[0] == ("object", False) and got[1] == ("array", False) and got[2] == ("string", False)
    assert got[3] == ("number", False) and got[4] == ("boolean", False)
    assert got[5] == ("null", False) and got[6] == ("null", False)
    assert got[7] == (None, True) and got[8] == (None, True) and got[9] == (None, True)
    big = ingest_documents(df).filter("doc_id = 10").select(F.to_json("doc")).first()[0]
    assert "123456789012345678901" in big


# Made-up tracker log lines.
LINES = [
    ("[[t]] FORD GP1 * SPEED * (+42) over limit", ("t", "FORD", "GP1", "SPEED", "42", "over limit")),
    ("[[t]] BIG VAN GP2 * GEO-IN * (-7) hi", ("t", "BIG VAN", "GP2", "GEO-IN", "-7", "hi")),
    ("[[t]] BMW GP1 * SPEED * (45.5,44.3) x", None),
    ("", None),
    ("[[t]] BMW GP1 * SPEED * (5) msg\r", ("t", "BMW", "GP1", "SPEED", "5", "msg")),
    ("WARN something [[t]] BMW GP1 * SPEED * (5) m", ("t", "BMW", "GP1", "SPEED", "5", "m")),
]


def test_log_lines(spark):
    df = spark.createDataFrame([(i, line) for i, (line, _) in enumerate(LINES)], "line_no bigint, line string")
    got = {r["line_no"]: r for r in ingest_lines(df).collect()}
    for i, (_, want) in enumerate(LINES):
        row = got[i]
        if want is None:
            assert row["parsed"] is False and row["vehicle_id"] is None
        else:
            assert row["parsed"] is True
            assert (row["timestamp"], row["vehicle_id"], row["group_id"], row["event"], row["location"], row["message"]) == want


def test_split_header(spark):
    df = spark.createDataFrame([(0, "xxxxbody"), (1, "other"), (2, "xxx"), (3, ""), (4, "xxxx"), (5, "XXXX body")], "offset int, value string")
    got = {r["offset"]: (r["header_title"], r["data_part"]) for r in split_header(df, "value").collect()}
    assert got[0] == ("xxxx", "body") and got[1] == ("Not xxxx", "None") and got[2] == ("Not xxxx", "None")
    assert got[3] == ("Not xxxx", "None") and got[4] == ("xxxx", "") and got[5] == ("Not xxxx", "None")


def test_tokenize_positions_and_unicode(spark):
    df = spark.createDataFrame([(0, "Café café, naïve_x 42! it's"), (1, "  --Hello\tWORLD  "), (2, None), (3, "   ")], "offset int, value string")
    got = sorted((r["offset"], r["pos"], r["word"]) for r in tokenize(df, "value", keep=("offset",)).collect())
    assert [w for o, _, w in got if o == 0] == ["café", "café", "naïve_x", "42", "it", "s"]
    assert [(p, w) for o, p, w in got if o == 1] == [(0, "hello"), (1, "world")]
    assert not [g for g in got if g[0] in (2, 3)]


def test_reason_column_alone(spark):
    got = [r[0] for r in _frame(spark).select(tracking_reason(F.col("value"))).collect()]
    assert got == [strict for _, strict, _ in PAYLOADS]


def test_documents_paths_and_ingestion_time(spark):
    from fleetlens.operators.ingest import with_ingestion_time

    df = spark.createDataFrame([(1, '{"a":{"b":[10,{"c":"x"}]}}'), (2, "[1]")], "doc_id bigint, body string")
    got = ingest_documents(df, paths={"b0": "$.a.b[0]", "c": "$.a.b[1].c"}).select("doc_id", F.to_json("b0").alias("b0"), F.to_json("c").alias("c"))
    assert {(r["doc_id"], r["b0"], r["c"]) for r in got.collect()} == {(1, "10", '"x"'), (2, None, None)}
    stamped = with_ingestion_time(df).select("ingested_at").distinct().collect()
    assert len(stamped) == 1 and stamped[0][0] is not None
