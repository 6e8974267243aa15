"""Streams over several micro-batches, stops and restarts, equal their batch twins."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from streamlens.plans import words
from streamlens.plans.log import WATCHED_CODES
from streamlens.sources.files import stream_parquet
from streamlens.streaming import keyed_log, lambda_views
from streamlens.streaming import words as word_streams

from .conftest import rows_of

BASE = dt.datetime(2026, 9, 3, tzinfo=dt.timezone.utc)


def _stage(spark, df, folder, parts):
    """Write ``df`` as ``parts`` files in ``folder``, in order, one per write."""
    rows = df.collect()
    size = max(1, -(-len(rows) // parts))
    for i in range(parts):
        chunk = rows[i * size:(i + 1) * size]
        if chunk:
            spark.createDataFrame(chunk, df.schema).coalesce(1).write.mode("append").parquet(folder)


def _sentences(spark):
    # Made-up sentences for the test, with repeats, blanks and a redelivered row.
    texts = ["the cat the", "The dog", "  a  b  ", "", "   ", None, "cat\tdog the", "the the the"]
    rows = []
    for i in range(40):
        text = texts[i % len(texts)]
        rows.append((i, "spout_a" if i % 2 else "spout_b", BASE + dt.timedelta(seconds=3 * i), text))
    rows.append(rows[5])
    return spark.createDataFrame(rows, "sentence_id long, source string, emitted_at timestamp, sentence string")


def test_running_count_survives_restarts(spark):
    sent = _sentences(spark)
    folder = tempfile.mkdtemp(prefix="sentences-")
    run = tempfile.mkdtemp(prefix="run-")
    ordered = sent.orderBy("emitted_at")
    first, second = ordered.limit(20), ordered.subtract(ordered.limit(20))
    _stage(spark, first, f"{folder}/in", 3)
    word_streams.run_running_count(stream_parquet(spark, f"{folder}/in", 1), f"{run}/out", f"{run}/state",
                                   f"{run}/ckpt")
    _stage(spark, second.orderBy("emitted_at"), f"{folder}/in", 2)
    word_streams.run_running_count(stream_parquet(spark, f"{folder}/in", 1), f"{run}/out", f"{run}/state",
                                   f"{run}/ckpt")
    got = word_streams.read_running_counts(spark, f"{run}/out")
    expected = words.running_word_counts(words.dedupe_sentences(sent))
    assert rows_of(got) == rows_of(expected)


def test_word_totals_changelog_never_decreases(spark):
    sent = _sentences(spark)
    folder, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(spark, sent.orderBy("emitted_at"), f"{folder}/in", 4)
    streams = [stream_parquet(spark, f"{folder}/in", 1).filter(F.col("source") == s) for s in ("spout_a", "spout_b")]
    word_streams.run_word_totals(streams, f"{run}/log", f"{run}/ckpt")
    log = spark.read.parquet(f"{run}/log")
    final = word_streams.totals_from_changelog(spark, f"{run}/log")
    assert rows_of(final) == rows_of(words.word_totals(words.dedupe_sentences(sent)))
    from pyspark.sql import Window
    w = Window.partitionBy("word").orderBy("micro_batch")
    assert log.withColumn("prev", F.lag("count").over(w)).filter(F.col("prev") > F.col("count")).count() == 0
    assert log.select("micro_batch").distinct().count() > 1


def test_sentences_that_arrive_hours_late_are_counted(spark):
    sent = _sentences(spark)
    old = sent.limit(10).withColumn("sentence_id", F.col("sentence_id") + 1000).withColumn(
        "emitted_at", F.col("emitted_at") - F.expr("INTERVAL 5 HOURS"))
    folder, run = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(spark, sent.orderBy("emitted_at"), f"{folder}/in", 2)
    _stage(spark, old, f"{folder}/in", 1)
    everything = words.dedupe_sentences(sent.unionByName(old))
    stream = lambda: stream_parquet(spark, f"{folder}/in", 1)
    word_streams.run_word_totals([stream()], f"{run}/log", f"{run}/ckpt")
    assert rows_of(word_streams.totals_from_changelog(spark, f"{run}/log")) == rows_of(words.word_totals(everything))
    word_streams.run_running_count(stream(), f"{run}/out", f"{run}/state", f"{run}/ckpt2")
    counted = word_streams.read_running_counts(spark, f"{run}/out").groupBy("word").agg(F.max("running_count").alias("count"))
    assert rows_of(counted) == rows_of(words.word_totals(everything))
    word_streams.run_batch_word_counts(stream(), f"{run}/batches", f"{run}/ckpt3")
    batches = spark.read.parquet(f"{run}/batches")
    assert batches.where(F.col("batch_start") < F.lit(BASE - dt.timedelta(hours=4))).count() > 0


def _log_records(spark):
    # Made-up log records: watched keys in several cases, a bad payload, redelivered copies.
    rows = []
    for seq in range(30):
        key = ["1310", "1320 ", "0810", "1310".lower(), "X1320"][seq % 5]
        payload = b"\xff\xfe" if seq == 7 else f"{seq},C{seq},date,block,{key},TYPE,desc".encode()
        rows.append((seq % 3, seq, key, payload, BASE + dt.timedelta(seconds=seq)))
    rows += [(r[0], r[1], r[2], r[3], r[4] + dt.timedelta(minutes=5)) for r in rows[:6]]
    return spark.createDataFrame(rows, "shard int, seq long, partition_key string, payload binary, arrived_at timestamp")


def test_alerts_once_across_restarts(spark):
    log = _log_records(spark)
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    rows = log.collect()
    spark.createDataFrame(rows[:20], log.schema).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    keyed_log.run_alerts(stream_parquet(spark, f"{folder}/log", 1).select(*log.columns), root)
    spark.createDataFrame(rows[20:], log.schema).coalesce(1).write.mode("append").parquet(f"{folder}/log")
    keyed_log.run_alerts(stream_parquet(spark, f"{folder}/log", 1).select(*log.columns), root)
    got = keyed_log.read_alerts(spark, root)
    expected = {(r.shard, r.seq) for r in rows
                if r.partition_key.lower() in WATCHED_CODES and r.payload != b"\xff\xfe"}
    keys = [(r.shard, r.seq) for r in got.collect()]
    assert sorted(keys) == sorted(expected)
    assert spark.read.parquet(f"{root}/quarantine").count() >= 1


def test_alerts_read_a_batch_once_and_shuffle_only_what_they_store(spark, monkeypatch):
    log = _log_records(spark)
    rows = [(0, 100, None, b"no key", BASE), (0, 101, "1310", None, BASE), (1, 102, "1320", b"", BASE), (2, 103, "0810", b"\xff", BASE)]
    log = log.union(spark.createDataFrame(rows * 2, log.schema))  # every record twice
    reads, root = spark.sparkContext.accumulator(0), tempfile.mkdtemp()

    def counted(parts):
        for part in parts:
            reads.add(part.num_rows)
            yield part

    plans, write = [], keyed_log.write_epoch

    def planned(df, *to):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        write(df, *to)

    monkeypatch.setattr(keyed_log, "write_epoch", planned)
    step = keyed_log.alert_batch(f"{root}/alerts", f"{root}/quarantine", f"{root}/progress")
    step(log.mapInArrow(counted, log.schema), 0)
    assert reads.value == log.count()
    cached = [plan.partition("InMemoryRelation")[2] for plan in plans]
    assert any(cached) and not any("Exchange" in plan for plan in cached)
    got = keyed_log.read_alerts(spark, root).collect()
    assert len(got) == len({(r.shard, r.seq) for r in got})
    assert {r.seq for r in got} == {i for i in range(30) if i % 5 in (0, 3)} | {102}
    assert sorted(r.seq for r in spark.read.parquet(f"{root}/quarantine").collect()) == [7, 103]
    assert {(r.shard, r.position) for r in spark.read.parquet(f"{root}/progress").collect()} == {(0, 101), (1, 102), (2, 103)}
    assert spark.read.parquet(f"{root}/progress").schema["shard"].dataType.simpleString() == "int"
    step(log.limit(0), 1)
    assert spark.read.parquet(f"{root}/progress").count() == 3


def test_replayed_batch_adds_no_rows(spark):
    log = _log_records(spark)
    root = tempfile.mkdtemp()
    step = keyed_log.ingest_batch(f"{root}/table", None)
    step(log, 0)
    step(log, 0)
    step(log.limit(5), 1)
    got = keyed_log.read_ingested(spark, root)
    assert got.count() == log.select("shard", "seq").distinct().count()
    first = log.groupBy("shard", "seq").agg(F.min("arrived_at").alias("t"))
    assert got.join(first, ["shard", "seq"]).filter(F.col("arrived_at") != F.col("t")).count() == 0


def test_latest_start_skips_earlier_records(spark):
    log = _log_records(spark)
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    log.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    keyed_log.run_ingest(spark, stream_parquet(spark, f"{folder}/log", 1), spark.read.parquet(f"{folder}/log"),
                         root, "latest")
    assert keyed_log.read_ingested(spark, root).count() == 0
    later = spark.createDataFrame([(0, 100, "1310", b"x", BASE)], log.schema)
    later.coalesce(1).write.mode("append").parquet(f"{folder}/log")
    keyed_log.run_ingest(spark, stream_parquet(spark, f"{folder}/log", 1), spark.read.parquet(f"{folder}/log"),
                         root, "latest")
    assert [r.seq for r in keyed_log.read_ingested(spark, root).collect()] == [100]
    with pytest.raises(ValueError):
        keyed_log.start_positions(spark, root, log, "earliest")


def _feed(spark, minutes=25):
    # Made-up feed records: one valid incident line per record, types alternating, plus noise lines.
    rows = []
    for i in range(minutes * 3):
        ptype = ["THEFT", "theft", "BATTERY"][i % 3]
        line = f"{i},C{i},date,block,0810,{ptype},desc,loc,false,false"
        if i % 7 == 0:
            line += "\nID,Case Number,Date\nnull"
        rows.append((i, BASE + dt.timedelta(seconds=20 * i), line))
    return spark.createDataFrame(rows, "feed_seq long, arrived_at timestamp, line string")


def test_serving_equals_recount_through_rebuilds(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp()
    step = lambda_views.ingest_step(root)
    minute = F.floor(F.unix_seconds("arrived_at") / 60)
    starts = sorted(r[0] for r in feed.select(minute).distinct().collect())
    for epoch, m in enumerate(starts):
        step(feed.filter(minute == m), epoch)
        if epoch % 4 == 3:
            lambda_views.rebuild_batch_view(spark, root)
        recount = lambda_views.master_table(spark, root).groupBy("primarytype").agg(
            F.count(F.lit(1)).alias("count"))
        assert rows_of(lambda_views.serving_view(spark, root)) == rows_of(recount)
    step(feed.filter(minute == starts[-1]), len(starts) - 1)
    assert lambda_views.master_table(spark, root).count() == feed.count()


def test_a_batch_view_expires_the_speed_rows_it_covers(spark):
    root, feed = tempfile.mkdtemp(), _feed(spark)
    step = lambda_views.ingest_step(root)
    step(feed.where("feed_seq % 3 = 0"), 0)
    first = lambda_views.speed_view(spark, root).agg(F.sum("count")).first()[0]
    old = lambda_views.newest_mark(spark, root)
    lambda_views.rebuild_batch_view(spark, root)
    assert old is None and first == feed.where("feed_seq % 3 = 0").count()
    assert lambda_views.speed_view(spark, root).isEmpty()
    mark = lambda_views.newest_mark(spark, root)
    step(feed.where("feed_seq % 3 = 1"), 1)
    lambda_views.rebuild_batch_view(spark, root)
    step(feed.where("feed_seq % 3 = 2"), 2)
    # Readers that know the older or the newer view both see every row once.
    for known in mark, lambda_views.newest_mark(spark, root):
        assert lambda_views.serving_view(spark, root, known).agg(F.sum("count")).first()[0] == feed.count()


def test_refresh_cycles_never_decrease(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp()
    out = lambda_views.refresh_cycles(spark, feed, root, every=10)
    minutes = feed.select(F.date_trunc("minute", "arrived_at")).distinct().count()
    assert spark.read.parquet(f"{root}/commits").select("micro_batch").distinct().count() == minutes
    cycles = {}
    for r in out.collect():
        cycles.setdefault(r.cycle, {})[r.primarytype] = r["count"]
    assert sorted(cycles) == list(range(len(cycles)))
    for k in range(1, len(cycles)):
        assert all(cycles[k].get(t, 0) >= c for t, c in cycles[k - 1].items())
    assert sum(cycles[len(cycles) - 1].values()) == feed.count()


def test_file_lines_are_read_once_and_whole(spark):
    from streamlens.sources.files import stream_file_lines, stream_lines
    from streamlens.streaming.runner import run_available
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    # Made-up lines: a carriage return, a marker the old reader cut at, a blank line.
    first = ["alpha beta", "cut#@#here", "carriage\rreturn", ""]
    with open(f"{folder}/a.txt", "w", newline="") as fh:
        fh.write("\n".join(first) + "\n")
    run_available(stream_file_lines(spark, folder).writeStream.format("parquet").option("path", f"{out}/lines"),
                  f"{out}/ckpt")
    with open(f"{folder}/b.txt", "w", newline="") as fh:
        fh.write("gamma\n")
    run_available(stream_file_lines(spark, folder).writeStream.format("parquet").option("path", f"{out}/lines"),
                  f"{out}/ckpt")
    got = sorted(r.value for r in spark.read.parquet(f"{out}/lines").collect())
    assert got == sorted(first + ["gamma"])
    text = stream_lines(spark, "text", folder)
    assert text.isStreaming and text.columns == ["value"]


def test_topic_messages_feed_the_running_count_across_a_restart(spark):
    from streamlens.sources.files import MESSAGE_ID, stream_parquet
    from streamlens.streaming.words import read_running_counts, run_topic_count
    root = tempfile.mkdtemp()
    schema = "topic string, partition int, offset long, timestamp timestamp, key binary, value binary"
    at = [dt.datetime(2026, 1, 1, 0, 0, k) for k in range(4)]
    # Made-up messages in the shape of a topic: two partitions use the same offsets, and one message comes twice.
    deliveries = [[("t", 0, 0, at[0], None, b"a b a"), ("t", 1, 0, at[1], None, b"a"), ("t", 1, 1, at[1], None, None)],
                  [("t", 1, 0, at[1], None, b"a"), ("t", 0, 1, at[2], None, "b \u00e9".encode()), ("t", 1, 2, at[3], None, b"a")]]
    for rows in deliveries:  # each run starts anew from its checkpoint
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{root}/topic")
        messages = stream_parquet(spark, f"{root}/topic", 1)
        run_topic_count(messages, f"{root}/out", f"{root}/state", f"{root}/checkpoint")
    got = read_running_counts(spark, f"{root}/out", MESSAGE_ID).collect()
    assert sorted((r.partition, r.offset, r.pos, r.word, r.running_count) for r in got) == [
        (0, 0, 0, "a", 1), (0, 0, 1, "b", 1), (0, 0, 2, "a", 2), (0, 1, 0, "b", 2), (0, 1, 1, "\u00e9", 1), (1, 0, 0, "a", 3), (1, 2, 0, "a", 4)]
