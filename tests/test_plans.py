"""Physical-plan checks: the shapes that keep the jobs fast at scale."""

from __future__ import annotations

import contextlib
import io

from fleetlens.plans import audit, text, tracking
from fleetlens.session import read_table


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def tree(plan: str) -> str:
    return plan.split("\n\n(1)")[0]


def test_flagship_scans_once_and_decodes_once(spark, tables):
    plan = plan_of(tracking.all_counts(spark, tables))
    shape = tree(plan)
    assert shape.count("Scan parquet") == 1
    assert shape.count("Generate") == 1
    assert shape.count("Expand") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>"]


def test_counts_aggregate_partially_before_the_shuffle(spark, tables):
    shape = tree(plan_of(tracking.all_counts(spark, tables)))
    ops = [line.strip(" +-:").split(" (")[0] for line in shape.splitlines()[2:]]
    # Final aggregate, exchange, partial aggregate at the top of the plan.
    assert ops[:3] == ["HashAggregate", "Exchange", "HashAggregate"]


def test_no_python_in_count_and_text_jobs(spark, tables):
    for df in (tracking.vehicle_changelog(spark, tables), text.document_word_counts(spark, tables), audit.login_counts(spark, tables)):
        plan = plan_of(df)
        assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_word_count_reads_only_text(spark, tables):
    plan = plan_of(text.document_word_counts(spark, tables))
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert read == ["ReadSchema: struct<text:string>"]


def test_changelog_windows_are_partitioned_by_key_and_block(spark, tables):
    plan = plan_of(tracking.vehicle_changelog(spark, tables))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [row_number()")]
    assert windows and all("_block" in line for line in windows)


def test_tables_are_dealt_out_only_on_request(spark, tables):
    assert "Exchange" not in tree(plan_of(read_table(spark, tables, "tracking_topic")))
    assert read_table(spark, tables, "tracking_topic", partitions=3).rdd.getNumPartitions() == 3


def test_copies_of_events_are_removed_on_narrow_rows(spark, tables):
    plan = plan_of(audit.minute_rollup(spark, tables))
    assert "message" not in plan and "objects" not in plan
