"""Streaming jobs over several micro-batches (and restarts) equal their batch twins."""

import datetime as dt
import tempfile

from pyspark.sql import functions as F

from streamlens.plans import objects, pairs, words
from streamlens.sources.files import stream_parquet
from streamlens.streaming import feed_batches, rankings
from streamlens.streaming import pairs as pair_streams
from streamlens.streaming import words as word_streams
from streamlens.streaming.runner import latest_by_key

from .conftest import rows_of
from .test_streaming import BASE, _feed, _sentences, _stage


def _staged_stream(spark, df, parts, order):
    folder = tempfile.mkdtemp(prefix="staged-")
    _stage(spark, df.orderBy(order), f"{folder}/in", parts)
    return stream_parquet(spark, f"{folder}/in", 1)


def test_stream_rolling_counts_equal_batch(spark):
    sent = _sentences(spark)
    run = tempfile.mkdtemp()
    word_streams.run_slot_counts(_staged_stream(spark, sent, 4, "emitted_at"), f"{run}/log", f"{run}/ckpt")
    got = word_streams.ticks_from_slot_changelog(spark, f"{run}/log")
    table = words.rolling_word_table(words.dedupe_sentences(sent))
    expected = table.select(F.timestamp_seconds((F.col("tick") + 1) * 10).alias("tick_end"), "word", "count")
    assert rows_of(got) == rows_of(expected)


def test_stream_batch_word_counts_equal_batch(spark):
    sent = _sentences(spark)
    run = tempfile.mkdtemp()
    word_streams.run_batch_word_counts(_staged_stream(spark, sent, 3, "emitted_at"), f"{run}/log", f"{run}/ckpt")
    got = latest_by_key(spark.read.parquet(f"{run}/log"), ["batch_start", "word"], ["count"])
    assert rows_of(got) == rows_of(words.batch_word_counts(words.dedupe_sentences(sent)))


def test_per_arrival_batch_sql_equals_batch(spark):
    feed = _feed(spark)
    root = tempfile.mkdtemp()
    stream = _staged_stream(spark, feed, 4, "feed_seq")
    from streamlens.streaming.runner import run_available
    run_available(stream.writeStream.foreachBatch(feed_batches.top_types_batch(root)), f"{root}/ckpt")
    got = feed_batches.ranked_batches(spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/types"))
    lines = feed_batches.feed_lines_with_batch(feed).filter("valid")
    rows = lines.groupBy("batch_start").agg(F.count(F.lit(1)).alias("batch_rows"))
    types = lines.groupBy("batch_start", "primary_type").agg(F.count(F.lit(1)).alias("type_count"))
    expected = feed_batches.ranked_batches(rows, types)
    assert got.count() > 0 and rows_of(got) == rows_of(expected)


def test_pair_state_survives_restart(spark):
    # Made-up pairs with nulls and values near the 32-bit limit.
    rows = [(b, p, None if (b + p) % 7 == 0 else 2147483000 + p, 1000 if p % 2 else -p)
            for b in range(6) for p in range(5)]
    df = spark.createDataFrame(rows, "batch_id long, tuple_pos int, a int, b int")
    folder, root = tempfile.mkdtemp(), tempfile.mkdtemp()
    _stage(spark, df.filter("batch_id < 3"), f"{folder}/in", 2)
    pair_streams.run_pair_counts(stream_parquet(spark, f"{folder}/in", 1), root)
    _stage(spark, df.filter("batch_id >= 3"), f"{folder}/in", 2)
    pair_streams.run_pair_counts(stream_parquet(spark, f"{folder}/in", 1), root)
    pair_streams.run_pair_reports(stream_parquet(spark, f"{folder}/in", 1), root)
    got = latest_by_key(spark.read.parquet(f"{root}/d_counts"), "d", ["tuple_count"])
    expected = pairs.with_pair_sum(df).filter(F.col("d").isNotNull()).groupBy("d").agg(
        F.count(F.lit(1)).alias("tuple_count"))
    assert rows_of(got) == rows_of(expected)
    assert rows_of(pair_streams.batch_sums(spark, root)) == rows_of(pairs.batch_totals(df))


def test_stream_tick_rankings_equal_batch(spark):
    # Made-up interim counts: repeated objects, case variants, zero, negative and null rows.
    objs = ["moon", "Moon", "sun", "star", None, "sky", "sea"]
    rows = [(i % 3, BASE + dt.timedelta(seconds=10 * i), objs[i % len(objs)], (i * 7) % 11 - (3 if i % 13 == 0 else 0),
             None) for i in range(60)]
    df = spark.createDataFrame(rows, "task_id int, emitted_at timestamp, obj string, count long, extra string")
    root = tempfile.mkdtemp()
    rankings.run_interval_entries(_staged_stream(spark, df, 3, "emitted_at"), root)
    got = rankings.rankings_on_ticks(spark, root)
    assert rows_of(got) == rows_of(objects.tick_rankings(df))
