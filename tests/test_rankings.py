import pytest
from pyspark.sql import functions as F

from streamlens.operators.rankings import latest_entry, merge_rankings, rank_top_n

# Keys A to H with counts 1 to 8.
COUNTS = {k: i + 1 for i, k in enumerate("ABCDEFGH")}


def _entries(spark, keys, order=0):
    return spark.createDataFrame([(k, COUNTS[k], order) for k in keys], "obj string, count long, o long")


def _keys(df):
    return [r["obj"] for r in df.orderBy("rank").collect()]


def test_order_by_count_descending(spark):
    assert _keys(rank_top_n(_entries(spark, "BDAC"), "obj", "count", 10)) == list("DCBA")


def test_bound(spark):
    assert len(_keys(rank_top_n(_entries(spark, "ABC"), "obj", "count", 2))) == 2


def test_merge_two_rankings(spark):
    parts = _entries(spark, "BFA").unionByName(_entries(spark, "CDE"))
    assert _keys(merge_rankings(parts, "obj", "count", 10, ["o"])) == list("FEDCBA")


def test_merge_shared_key_appears_once(spark):
    parts = _entries(spark, "A", 0).unionByName(_entries(spark, "A", 1))
    assert _keys(merge_rankings(parts, "obj", "count", 10, ["o"])) == ["A"]


def test_merge_with_empty_partial_changes_nothing(spark):
    empty = _entries(spark, "").limit(0)
    parts = _entries(spark, "BDA").unionByName(empty)
    assert _keys(merge_rankings(parts, "obj", "count", 10, ["o"])) == list("DBA")


def test_repeated_key_keeps_the_latest(spark):
    df = spark.createDataFrame([("A", 1, 1), ("A", 2, 2), ("A", 3, 3)], "obj string, count long, o long")
    latest = latest_entry(df, "obj", ["o"], ["count"])
    assert [(r["obj"], r["count"]) for r in latest.collect()] == [("A", 3)]


def test_zero_counts_are_pruned(spark):
    df = spark.createDataFrame([("A", 1), ("Z", 0), ("B", 2)], "obj string, count long")
    assert _keys(rank_top_n(df, "obj", "count", 10)) == ["B", "A"]


def test_ties_break_by_key_and_case_matters(spark):
    df = spark.createDataFrame([("b", 5), ("B", 5), ("a", 5)], "obj string, count long")
    assert _keys(rank_top_n(df, "obj", "count", 10)) == ["B", "a", "b"]


@pytest.mark.parametrize("n", [0, -1])
def test_top_size_must_be_positive(spark, n):
    with pytest.raises(ValueError):
        rank_top_n(_entries(spark, "A"), "obj", "count", n)


def test_slot_counts_and_expiry(spark):
    from streamlens.operators.windows import slot_counts
    items = [("foo", 0)] * 3 + [("bar", 0)] * 2 + [("x", 0), ("y", 0), ("y", 1)]
    df = spark.createDataFrame(items, "key string, slot long")
    counts = {(r["key"], r["slot"]): r["slot_count"] for r in slot_counts(df, "key", "slot").collect()}
    assert counts[("foo", 0)] == 3 and counts[("bar", 0)] == 2 and ("unknown", 0) not in counts
    live = slot_counts(df.filter(F.col("slot") >= 1), "key", "slot")
    assert [r["key"] for r in live.collect()] == ["y"]


@pytest.mark.parametrize("n,interval", [(0, 60), (5, 0), (5, -60)])
def test_tick_rankings_reject_bad_arguments(spark, n, interval):
    import datetime as dt

    from streamlens.plans.objects import tick_rankings
    df = spark.createDataFrame([(0, dt.datetime(2026, 1, 1), "a", 1, None)],
                               "task_id int, emitted_at timestamp, obj string, count long, extra string")
    with pytest.raises(ValueError):
        tick_rankings(df, n, interval)


def test_aligned_blocks_make_up_the_range(spark):
    from streamlens.plans.objects import aligned_blocks
    ranges = [(a, b) for a in range(-3, 20) for b in range(a - 1, 40)]
    df = spark.createDataFrame(ranges, "a long, b long").withColumn("blocks", aligned_blocks(F.col("a"), F.col("b")))
    for r in df.collect():
        held = sorted(t for level, at in r.blocks for t in range(at << level, (at + 1) << level))
        assert held == list(range(r.a, r.b + 1)) and len(r.blocks) <= 2 * max(1, r.b - r.a + 1).bit_length()


def test_window_span_needs_one_mark(spark):
    from streamlens.operators.windows import window_span
    df = spark.createDataFrame([("t", 1)], "k string, ts long")
    with pytest.raises(ValueError):
        window_span(df, "k", "ts", 0, F.lit(0))
