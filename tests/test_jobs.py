"""Jobs that write side outputs: what they set apart must be complete."""

from __future__ import annotations

from collections import Counter

from fleetlens.plans import documents, logs, tracking, tracking_sql
from tests.conftest import duck, rows_of, sql_rows


def test_strict_ingest_writes_rejects_with_payloads(spark, tables, workdir):
    valid = tracking.strict_ingest_job(spark, tables, out_dir=workdir)
    assert rows_of(valid) == sql_rows(duck(tables), tracking_sql.STRICT_ROWS_SQL)
    rejects = spark.read.parquet(f"{workdir}/rejects").select("partition", "offset", "value", "reason")
    assert rows_of(rejects) == sql_rows(duck(tables), tracking_sql.REJECTS_SQL)


def test_counts_job_sets_rejects_apart(spark, odd_tables, workdir):
    counts = tracking.counts_job(spark, odd_tables, out_dir=workdir)
    assert rows_of(counts) == sql_rows(duck(odd_tables), tracking_sql.DIMENSION_COUNTS_SQL)
    rejects = spark.read.parquet(f"{workdir}/rejects").select("partition", "offset", "value", "reason")
    assert rows_of(rejects) == sql_rows(duck(odd_tables), tracking_sql.REJECTS_SQL)


def test_log_ingest_writes_unparsed_lines(spark, tables, workdir):
    parsed = logs.log_ingest_job(spark, tables, out_dir=workdir)
    unparsed = {(r["file_name"], r["line_no"]) for r in parsed.filter("not parsed").collect()}
    written = {(r["file_name"], r["line_no"]) for r in spark.read.parquet(f"{workdir}/rejects").collect()}
    assert written == unparsed and unparsed


def test_rekey_refuses_its_own_topic(spark, tables):
    import pytest

    with pytest.raises(ValueError):
        tracking.rekey_republish(spark, tables, target=f"{tables}/tracking_topic.parquet")
    with pytest.raises(ValueError):
        tracking.rekey_job(spark, tables, target=f"{tables}/tracking_topic.parquet/")


def test_leaf_rollup_counts_documents_without_leaves(spark, workdir):
    bodies = ['{"a": 1}', "{}", "[]", '{"b": [{}, []]}', '{"a": 1}', "null", "{broken", None]
    spark.createDataFrame(list(enumerate(bodies)), "doc_id long, body string").write.parquet(f"{workdir}/json_documents.parquet")
    found = documents.leaf_rollup(spark, workdir).collect()
    events = Counter()
    for row in found:
        events[tuple((d.path, d.value) for d in row.dimensions)] += row.events
    assert events == {(("a", "1"),): 2, (): 3, (("", "null"),): 1}


def test_group_count_job_prints_every_update(spark, tables, monkeypatch):
    printed = []
    monkeypatch.setattr(tracking, "print_lines", lambda lines: printed.extend(row.line for row in lines.collect()))
    counts = {row.group_id: row["count"] for row in tracking.group_count_job(spark, tables).collect()}
    assert Counter(printed) == Counter(f"{group}: {i}" for group, n in counts.items() for i in range(1, n + 1))
    assert len(printed) > len(counts)
