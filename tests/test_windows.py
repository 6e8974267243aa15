import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from streamlens.operators.windows import as_of_counts, rolling_counts, running_count, total_before, window_span

# Golden sequences for a single key: (slots, events per slot, count reported per tick; None = no row).
ROLLING_VECTORS = [
    (2, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 2, 0, 1, 1, 0, None]),
    (3, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 2, 1, 1, 1, 0]),
    (4, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 3, 1, 1, 1]),
    (5, [3, 2, 0, 0, 1, 0, 0, 0], [3, 5, 5, 5, 6, 3, 1, 1]),
    (5, [3, 11, 5, 13, 7, 17, 0, 3, 50, 600, 7000], [3, 14, 19, 32, 39, 53, 42, 40, 77, 670, 7653]),
]


@pytest.mark.parametrize("n,events,expected", ROLLING_VECTORS)
def test_rolling_counts_golden(spark, n, events, expected):
    items = [("k", slot) for slot, e in enumerate(events) for _ in range(e)]
    df = spark.createDataFrame(items, "key string, slot long")
    got = {r["tick"]: r["count"] for r in rolling_counts(df, "key", "slot", n, len(events) - 1).collect()}
    assert [got.get(t) for t in range(len(events))] == expected


def test_rolling_counts_need_two_slots(spark):
    df = spark.createDataFrame([("k", 0)], "key string, slot long")
    with pytest.raises(ValueError):
        rolling_counts(df, "key", "slot", 1, 0)


# Marks at 1, 3, 6, 10, 15, 21, 28 seconds (gaps 1..7) on a clock starting at 0.
SPAN_VECTORS = [
    (1, [0, 0, 0, 0, 0, 0, 0]),
    (2, [1, 2, 3, 4, 5, 6, 7]),
    (3, [1, 3, 5, 7, 9, 11, 13]),
    (4, [1, 3, 6, 9, 12, 15, 18]),
    (5, [1, 3, 6, 10, 14, 18, 22]),
    (6, [1, 3, 6, 10, 15, 20, 25]),
]


@pytest.mark.parametrize("n,expected", SPAN_VECTORS)
def test_window_span_golden(spark, n, expected):
    epoch = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    marks, t = [], 0
    for gap in range(1, 8):
        t += gap
        marks.append(("task", epoch + dt.timedelta(seconds=t)))
    df = spark.createDataFrame(marks, "task string, ts timestamp")
    out = window_span(df, "task", "ts", n, F.lit(epoch).cast("timestamp")).orderBy("ts")
    assert [r["span_seconds"] for r in out.collect()] == expected


@pytest.mark.parametrize("n", [2, 5])
def test_window_span_of_one_hot_key_over_many_ranges(spark, n):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rng = random.Random(n)
    times = {None: sorted(rng.sample(range(9000), 40)), "hot": sorted(rng.sample(range(9000), 900)), "rare": [7]}
    df = spark.createDataFrame([(k, base + dt.timedelta(seconds=t)) for k, ts in times.items() for t in ts], "task string, ts timestamp")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # small ranges, as of many rows
    try:
        got = window_span(df, "task", "ts", n, F.lit(base).cast("timestamp")).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    expected = {(k, base + dt.timedelta(seconds=t)): t - (ts[i - n + 1] if i >= n - 1 else 0)
                for k, ts in times.items() for i, t in enumerate(ts)}
    assert len(got) == len(expected)
    assert {(r.task, r.ts.replace(tzinfo=dt.timezone.utc)): r.span_seconds for r in got} == expected


def test_total_before_over_many_ranges(spark):
    df = spark.range(500).select(F.col("id").alias("k"), (F.col("id") % 7).alias("n"))
    got = {r.k: r.t for r in total_before(df, [F.col("k").desc()], "n", "t").collect()}
    assert got == {k: sum(i % 7 for i in range(k + 1, 500)) for k in range(500)}


def _events(n=600, seed=3):
    """Made-up keyed events for the test; one key holds about 40% of them."""
    rng = random.Random(seed)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        key = "hot" if rng.random() < 0.4 else rng.choice(["a", "b", "c", "", "A"])
        rows.append((i, key, base + dt.timedelta(seconds=rng.randint(0, 600))))
    return rows


def test_running_count_equals_brute_force_with_a_hot_key(spark):
    rows = _events()
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp")
    got = {r["id"]: r["running_count"] for r in
           running_count(df, "key", [F.col("ts"), F.col("id")]).collect()}
    seen = {}
    for i, key, ts in sorted(rows, key=lambda r: (r[2], r[0])):
        seen[key] = seen.get(key, 0) + 1
        assert got[i] == seen[key]


def test_as_of_counts_equal_brute_force(spark):
    rows = _events()
    rng = random.Random(11)
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    probes = [(j, rng.choice(["hot", "a", "zzz", ""]), base + dt.timedelta(seconds=rng.randint(0, 650)))
              for j in range(80)]
    # a probe at exactly an event's time counts that event
    probes.append((999, rows[0][1], rows[0][2]))
    ev = spark.createDataFrame([(k, t) for _, k, t in rows], "key string, ts timestamp")
    pr = spark.createDataFrame(probes, "pid long, key string, ts timestamp")
    got = {r["pid"]: r["count"] for r in as_of_counts(ev, pr, "key", "ts").collect()}
    for pid, key, ts in probes:
        assert got[pid] == sum(1 for _, k, t in rows if k == key and t <= ts)


def test_counts_with_most_rows_of_one_key_at_one_instant(spark):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up events: 4,000 of one key at one instant, some others, and rows without a key.
    rows = [(i, "hot", base) for i in range(4000)] + [
        (4000 + i, [None, "a", "hot"][i % 3], base + dt.timedelta(seconds=i)) for i in range(90)]
    df = spark.createDataFrame(rows, "id long, key string, ts timestamp")
    totals = spark.createDataFrame([("hot", 10), ("unseen", 5)], "key string, total long")
    got = {r["id"]: r["running_count"] for r in
           running_count(df, "key", [F.col("ts"), F.col("id")], before=totals).collect()}
    seen = {"hot": 10}
    for i, key, ts in sorted(rows, key=lambda r: (r[2], r[0])):
        seen[key] = seen.get(key, 0) + 1
        assert got.pop(i) == seen[key]
    assert not got
    probes = spark.createDataFrame([(1, "hot", base), (2, "hot", base - dt.timedelta(seconds=1)), (3, "a", base)],
                                   "pid long, key string, ts timestamp")
    assert {r["pid"]: r["count"] for r in as_of_counts(df, probes, "key", "ts").collect()} == {1: 4000, 2: 0, 3: 0}


def test_a_hot_key_spans_ranges(spark):
    from streamlens.operators.windows import _in_ranges
    df = spark.range(20000).select("id", F.lit("hot").alias("key"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in _in_ranges(df, "key", [F.col("id")]).groupBy("_part").count().collect()]
        got = running_count(df, "key", [F.col("id")]).where("running_count <> id + 1").count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert len(sizes) > 1 and max(sizes) < 20000 and got == 0
