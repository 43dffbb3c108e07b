"""Streaming jobs equal their batch counterparts across restarts and replays."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from fleetlens.plans import audit, text, tracking
from fleetlens.streaming import jobs
from fleetlens.streaming.ordered_rollup import close_buckets, start_ordered_rollup, timed_messages
from fleetlens.streaming.state import read_current
from tests.conftest import rows_of


def feed(spark, table, order_col, source_dir, start, chunks=3, replay_last=False):
    """Append ``table`` in arrival-time chunks, restarting the query after each;
    optionally append the last chunk again as replayed records."""
    bounds = table.agg(F.min(F.unix_micros(order_col)).alias("lo"), F.max(F.unix_micros(order_col)).alias("hi")).first()
    width = (bounds["hi"] - bounds["lo"]) // chunks + 1
    chunk = F.floor((F.unix_micros(order_col) - F.lit(bounds["lo"])) / F.lit(width))
    parts = [table.filter(chunk == i) for i in range(chunks)]
    if replay_last:
        parts.append(parts[-1])
    for part in parts:
        part.write.mode("append").parquet(source_dir)
        jobs.run_to_end(start(spark.readStream.schema(table.schema).parquet(source_dir)))


def test_live_counts_equal_batch_counts(spark, tables, workdir):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src", lambda s: jobs.start_counts(s, f"{workdir}/counts", f"{workdir}/ckpt"), replay_last=True)
    assert rows_of(jobs.current_counts(spark, f"{workdir}/counts")) == rows_of(tracking.all_counts(spark, tables))


def test_changelog_stream_equals_batch(spark, tables, workdir):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src", lambda s: jobs.start_changelog(s, f"{workdir}/out", f"{workdir}/state", f"{workdir}/ckpt"))
    got = spark.read.parquet(f"{workdir}/out").select("dimension", "key", "partition", "offset", "count")
    want = tracking.dimension_changelog(spark, tables).select("dimension", "key", "partition", "offset", "count")
    assert rows_of(got) == rows_of(want)


def test_board_keeps_fixed_cells(spark, tables, workdir):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    keys = spark.read.parquet(f"{tables}/dashboard_keys.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src", lambda s: jobs.start_board(s, keys, f"{workdir}/board", f"{workdir}/ckpt"))
    board = jobs.read_board(spark, keys, f"{workdir}/board")
    counts = {(r["dimension"], r["key"]): r["count"] for r in tracking.all_counts(spark, tables).collect()}
    got = {(r["dimension"], r["key"]): r["count"] for r in board.collect()}
    assert got == {k: counts.get(k) for k in got} and len(got) == keys.count()


def test_stage_then_count(spark, tables, workdir):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src", lambda s: jobs.start_stage(s, f"{workdir}/stage", f"{workdir}/ckpt"), replay_last=True)
    stage = spark.readStream.schema(jobs.STAGE_SCHEMA).parquet(f"{workdir}/stage")
    jobs.run_to_end(jobs.start_stage_counts(stage, f"{workdir}/counts", f"{workdir}/ckpt2"))
    got = read_current(spark, f"{workdir}/counts", "key string, count bigint")
    assert rows_of(got) == rows_of(tracking.count_by_vehicle(spark, tables))


def test_word_and_login_counts(spark, tables, workdir):
    texts = spark.read.parquet(f"{tables}/text_messages.parquet")
    feed(spark, texts, "timestamp", f"{workdir}/t", lambda s: jobs.start_word_counts(s, f"{workdir}/words", f"{workdir}/c1"))
    assert rows_of(read_current(spark, f"{workdir}/words", "word string, count bigint")) == rows_of(text.message_word_counts(spark, tables))
    events = spark.read.parquet(f"{tables}/audit_events.parquet")
    feed(spark, events, "received_at", f"{workdir}/a", lambda s: jobs.start_login_counts(s, f"{workdir}/logins", f"{workdir}/c2", print_updates=False))
    assert rows_of(read_current(spark, f"{workdir}/logins", "actor string, logins bigint")) == rows_of(audit.login_counts(spark, tables))


def test_ingestion_time_per_batch(spark, tables, workdir):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src", lambda s: jobs.start_ingestion_stamp(s, f"{workdir}/out", f"{workdir}/ckpt"))
    out = spark.read.parquet(f"{workdir}/out")
    assert out.count() == tracking.strict_rows(spark, tables).count()
    assert out.select("ingested_at").distinct().count() <= 3


@pytest.mark.parametrize("chunks", [1, 4])
def test_rollup_is_the_same_however_the_stream_is_cut(spark, tables, workdir, chunks):
    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    out, state = f"{workdir}/out", f"{workdir}/state"
    feed(spark, topic, "timestamp", f"{workdir}/src",
         lambda s: start_ordered_rollup(timed_messages(s), "event_time", ["event"], tracking.TOPIC_ORDER, out, state, f"{workdir}/ckpt"),
         chunks=chunks, replay_last=True)
    schema = "bucket_start timestamp, event string, events bigint"
    want = rows_of(tracking.watermarked_rollup(spark, tables))
    early = rows_of(spark.read.schema(schema).parquet(out).drop("batch"))
    assert early and early < want
    assert rows_of(close_buckets(spark, out, state, schema)) == want
    assert rows_of(close_buckets(spark, out, state, schema)) == want


def test_late_records_meet_the_watermark_of_earlier_batches(spark, workdir):
    """Event minutes 0, 30, then 0 again and 25: the bucket of minute 0 is closed by then, that of 25 is open."""
    schema = "arrival timestamp, ts timestamp, k string"
    at = lambda minute: datetime(2026, 3, 1, 10, minute)
    rows = [(at(1), at(0), "a"), (at(31), at(30), "a"), (at(32), at(0), "late"), (at(33), at(25), None)]
    out, state, buckets = f"{workdir}/out", f"{workdir}/state", "bucket_start timestamp, k string, events bigint"
    feed(spark, spark.createDataFrame(rows, schema), "arrival", f"{workdir}/src",
         lambda s: start_ordered_rollup(s, "ts", ["k"], ["arrival"], out, state, f"{workdir}/ckpt"), chunks=16)
    got = [(r.bucket_start.minute, r.k, r.events) for r in close_buckets(spark, out, state, buckets).collect()]
    assert sorted(got, key=str) == [(0, "a", 1), (25, None, 1), (30, "a", 1)]


def test_live_counts_publish_absolute_updates(spark, tables, workdir):
    from fleetlens.operators.counts import bytes_to_count

    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet")
    feed(spark, topic, "timestamp", f"{workdir}/src",
         lambda s: jobs.start_counts(s, f"{workdir}/counts", f"{workdir}/ckpt", publish_to=f"{workdir}/updates"))
    updates = spark.read.parquet(f"{workdir}/updates").select(
        F.col("key").cast("string").alias("key"), bytes_to_count(F.col("value")).alias("count"), "batch"
    )
    latest = {r["key"]: r["count"] for r in updates.groupBy("key").agg(F.max_by("count", "batch").alias("count")).collect()}
    want = {f"{r['dimension']}:{r['key']}": r["count"] for r in tracking.all_counts(spark, tables).collect()}
    assert latest == want


def test_a_failure_between_two_feeds_loses_and_repeats_nothing(spark, odd_tables, workdir, monkeypatch):
    from fleetlens.plans import tracking_sql
    from tests.conftest import duck, sql_rows

    topic = spark.read.parquet(f"{odd_tables}/tracking_topic.parquet")
    write, calls = jobs.write_feed, []

    def fail_once(records, path):
        calls.append(path)
        if len(calls) == 4:  # the second batch has published its counts, not its messages
            raise OSError("the feed is out of reach")
        write(records, path)

    def start(stream):
        query = jobs.start_changelog(stream, f"{workdir}/out", f"{workdir}/state", f"{workdir}/ckpt", feeds_dir=f"{workdir}/feeds")
        try:
            jobs.run_to_end(query)
        except Exception:
            return start(stream)
        return query

    monkeypatch.setattr(jobs, "write_feed", fail_once)
    feed(spark, topic, "timestamp", f"{workdir}/src", start, replay_last=True)
    assert calls[3] == calls[5]
    assert rows_of(jobs.read_feeds(spark, f"{workdir}/feeds")) == sql_rows(duck(odd_tables), tracking_sql.PUBLISHED_UPDATES_SQL)


def test_daily_rollup_writes_every_bucket_once(spark, tables, workdir):
    from fleetlens.plans import tracking_sql
    from tests.conftest import duck, sql_rows

    topic = spark.read.parquet(f"{tables}/tracking_topic.parquet").filter("timestamp < '2026-03-07'")
    con = duck(tables)
    con.execute("CREATE TEMP VIEW tracking_topic AS SELECT * FROM memory.main.tracking_topic WHERE timestamp < '2026-03-07'")
    for day in range(1, 7):
        topic.filter(F.dayofmonth("timestamp") == day).coalesce(1).write.mode("append").parquet(f"{workdir}/src")
        if day in (3, 6):
            stream = spark.readStream.schema(topic.schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/src")
            jobs.run_to_end(jobs.start_rollup(timed_messages(stream), "event_time", ["event"], f"{workdir}/out", f"{workdir}/ckpt"))
    finish = lambda: rows_of(jobs.finish_rollup(spark, f"{workdir}/out", f"{workdir}/last", f"{workdir}/ckpt", ["event"]))
    assert finish() == finish() == sql_rows(con, tracking_sql.DAILY_WATERMARK_ROLLUP_SQL)


def test_rollup_drops_rows_that_the_batch_before_made_late(spark, workdir):
    batches = [[(10, 0), (12, 0)], [(10, 5), (11, 55), (14, 0)], [(13, 0), (13, 55), (15, 0)]]
    schema = "id long, ts timestamp"
    for k, times in enumerate(batches):
        rows = [(10 * k + i, datetime(2026, 3, 1, *time)) for i, time in enumerate(times)]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{workdir}/src")
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{workdir}/src").dropDuplicates(["id"])
    jobs.run_to_end(jobs.start_rollup(stream, "ts", [], f"{workdir}/out", f"{workdir}/ckpt"))
    kept = jobs.finish_rollup(spark, f"{workdir}/out", f"{workdir}/last", f"{workdir}/ckpt", [])
    found = sorted((r.bucket_start.hour, r.bucket_start.minute) for r in kept.collect())
    assert found == [(10, 0), (11, 55), (12, 0), (13, 55), (14, 0), (15, 0)]


def test_changelog_decodes_each_message_once(spark, workdir, monkeypatch):
    schema = "topic string, partition int, offset bigint, timestamp timestamp, value binary"
    rows = [("t", 0, k, datetime(2026, 3, 1, 10, k), b'{"vehicle_id":"made-up","event":"IDLE"}') for k in range(20)]
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{workdir}/src")
    reads = spark.sparkContext.accumulator(0)

    @F.udf("binary")
    def counted(value):
        reads.add(1)
        return value

    unique = jobs.unique_messages
    monkeypatch.setattr(jobs, "unique_messages", lambda records: unique(records.withColumn("value", counted("value"))))
    stream = spark.readStream.schema(schema).parquet(f"{workdir}/src")
    jobs.run_to_end(jobs.start_changelog(stream, f"{workdir}/out", f"{workdir}/state", f"{workdir}/ckpt"))
    assert spark.read.parquet(f"{workdir}/out").count() == 40
    assert reads.value == 20


def repeated_records(spark, source_dir):
    """Two files of made-up records (hour and minute of their time, by offset); the second file repeats one."""
    schema = "topic string, partition int, offset bigint, arrival timestamp, ts timestamp"
    for times in ({1: (10, 0), 2: (11, 0), 3: (12, 0)}, {3: (12, 0), 4: (12, 0), 5: (12, 5)}):
        rows = [("t", 0, offset, datetime(2026, 3, 1, 13, offset), datetime(2026, 3, 1, *time)) for offset, time in times.items()]
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source_dir)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source_dir)


def test_rollup_keeps_ids_of_open_buckets_only(spark, workdir):
    stream = repeated_records(spark, f"{workdir}/src")
    jobs.run_to_end(jobs.start_rollup(stream, "ts", [], f"{workdir}/out", f"{workdir}/ckpt"))
    kept = jobs.finish_rollup(spark, f"{workdir}/out", f"{workdir}/last", f"{workdir}/ckpt", [])
    assert sorted((r.bucket_start.hour, r.bucket_start.minute, r.events) for r in kept.collect()) == [(10, 0, 1), (11, 0, 1), (12, 0, 2), (12, 5, 1)]
    ids = spark.read.format("statestore").option("operatorId", 1).load(f"{workdir}/ckpt")
    assert sorted(r.offset for r in ids.select("key.offset").collect()) == [3, 4, 5]


def test_ordered_rollup_keeps_ids_of_open_buckets_only(spark, workdir):
    stream = repeated_records(spark, f"{workdir}/src")
    out, state = f"{workdir}/out", f"{workdir}/state"
    jobs.run_to_end(start_ordered_rollup(stream, "ts", [], ["arrival", "partition", "offset"], out, state, f"{workdir}/ckpt"))
    kept = close_buckets(spark, out, state, "bucket_start timestamp, events bigint")
    assert sorted((r.bucket_start.hour, r.bucket_start.minute, r.events) for r in kept.collect()) == [(10, 0, 1), (11, 0, 1), (12, 0, 2), (12, 5, 1)]
    assert sorted(r.offset for r in read_current(spark, f"{state}/ids", "offset bigint").collect()) == [3, 4, 5]
