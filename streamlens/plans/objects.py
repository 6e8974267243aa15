"""Rankings of objects by their latest reported count, and counting-task timing.

Counting tasks emit interim ``(obj, count, extra)`` rows every few seconds.
A null object or a negative count is invalid and kept out of rankings
(written to a quarantine folder by :func:`top_n_rankings`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.rankings import (check_top_n, invalid_entries, latest_entry, merge_rankings,
                                           rank_top_n, top_n_per_group, valid_entries)
from streamlens.operators.windows import time_chunk, window_span
from streamlens.session import new_run_dir
from streamlens.sources.files import read_table


def _counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "object_counts")


def top_n_by_latest(counts: DataFrame, n: int = 10) -> DataFrame:
    entries = latest_entry(valid_entries(counts), "obj", ["emitted_at", "task_id", "count", "extra"], [])
    return rank_top_n(entries, "obj", "count", n, carry=("extra",))


def top_n_rankings(spark: SparkSession, base_dir: str, n: int = 10, quarantine_dir: str | None = None) -> DataFrame:
    """Top ``n`` objects by latest count, one entry per object, extra field carried."""
    counts = _counts(spark, base_dir)
    quarantine_dir = quarantine_dir or new_run_dir(spark, "top_n_rankings") + "/quarantine"
    invalid_entries(counts).write.mode("overwrite").parquet(quarantine_dir)
    return top_n_by_latest(counts, n)


TOP_N_RANKINGS_SQL = """
WITH v AS (SELECT * FROM object_counts WHERE obj IS NOT NULL AND count >= 0),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obj ORDER BY emitted_at DESC, task_id DESC,
                            count DESC, extra DESC NULLS LAST) AS _r FROM v) WHERE _r = 1 AND count > 0)
SELECT CAST(row_number() OVER (ORDER BY count DESC, obj ASC) AS INTEGER) AS rank, obj, count, extra
FROM l ORDER BY rank LIMIT 10
"""


def partial_rankings(counts: DataFrame, n: int = 10) -> DataFrame:
    """Each task's own top ``n`` by its latest count per object (zeros pruned)."""
    entries = latest_entry(valid_entries(counts), ["task_id", "obj"], ["emitted_at", "count"], [])
    entries = entries.filter(F.col("count") > 0)
    return top_n_per_group(entries, "task_id", "obj", "count", n)


def merged_rankings(spark: SparkSession, base_dir: str, n: int = 10) -> DataFrame:
    """Per-task partial top-10s merged into one total top 10; a shared object appears once."""
    partials = partial_rankings(_counts(spark, base_dir), n)
    merged = merge_rankings(partials, "obj", "count", n, ["emitted_at", "task_id"], carry=("task_id",))
    return merged.select("rank", "obj", "count", F.col("task_id").cast("int"))


MERGED_RANKINGS_SQL = """
WITH v AS (SELECT * FROM object_counts WHERE obj IS NOT NULL AND count >= 0),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id, obj ORDER BY emitted_at DESC, count DESC) AS _r
                     FROM v) WHERE _r = 1 AND count > 0),
p AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY task_id ORDER BY count DESC, obj ASC) AS _k FROM l)
      WHERE _k <= 10),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY obj ORDER BY emitted_at DESC, task_id DESC) AS _q
                     FROM p) WHERE _q = 1)
SELECT CAST(row_number() OVER (ORDER BY count DESC, obj ASC) AS INTEGER) AS rank, obj, count, task_id
FROM m ORDER BY rank LIMIT 10
"""


def nth_last_mark_span(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    """Seconds since each task's ``n``-th most recent emission, counting this one."""
    counts = _counts(spark, base_dir)
    start = counts.agg(F.min("emitted_at")).first()[0]
    marks = counts.select("task_id", F.col("emitted_at").alias("mark_at")).distinct()
    spans = window_span(marks, "task_id", "mark_at", n, F.lit(start).cast("timestamp"))
    return spans.select("task_id", "mark_at", "span_seconds")


NTH_LAST_MARK_SPAN_SQL = """
WITH m AS (SELECT DISTINCT task_id, emitted_at AS mark_at FROM object_counts),
s AS (SELECT min(emitted_at) AS st FROM object_counts)
SELECT task_id, mark_at,
       CAST(floor((epoch_us(mark_at) - epoch_us(coalesce(lag(mark_at, 2) OVER (PARTITION BY task_id ORDER BY mark_at),
                                                         (SELECT st FROM s)))) / 1000000) AS BIGINT) AS span_seconds
FROM m
"""


def interval_entries(counts: DataFrame, tick_seconds: int = 60) -> DataFrame:
    """Per (object, interval) the latest valid row of that interval (``_m`` = interval index)."""
    valid = valid_entries(counts).withColumn("_m", time_chunk("emitted_at", tick_seconds))
    return latest_entry(valid, ["obj", "_m"], ["emitted_at", "task_id", "count"], [])


def aligned_blocks(first: Column, last: Column) -> Column:
    """The fewest blocks that make up ``first..last``, as structs ``(level, at)``.

    A block holds the numbers ``at * 2^level`` up to ``(at + 1) * 2^level - 1``. There
    are at most two of each level; none if ``last`` is below ``first``.
    """
    def of(level: Column) -> Column:
        low, end = -F.call_function("shiftright", -first, level), F.call_function("shiftright", last + 1, level)
        ends = F.array(F.when(low % 2 != 0, low), F.when(end % 2 != 0, end - 1))
        return F.transform(F.filter(ends, lambda at: at.isNotNull() & (low < end)), lambda at: F.struct(level.alias("level"), at.alias("at")))

    levels = F.sequence(F.lit(0), F.length(F.bin(F.greatest(last - first + 1, F.lit(1)))) - 1)
    return F.flatten(F.transform(levels, of))


def tick_rankings_from_entries(entries: DataFrame, last_tick: int, n: int = 5,
                               tick_seconds: int = 60) -> DataFrame:
    """Total ranking at every tick from per-interval entries.

    An object's entry changes only at ticks after an interval where it
    reported, so each interval's entry is held until the object's next
    reporting interval (or the last tick). The ticks it is held for are cut into
    aligned blocks. Only the best ``n`` of a block can rank at a tick in it, so rows
    do not grow with objects times ticks.
    """
    check_top_n(n)
    if tick_seconds <= 0:
        raise ValueError("tick interval must be positive")
    nxt = F.lead("_m").over(Window.partitionBy("obj").orderBy("_m"))
    held = entries.withColumn("_until", F.coalesce(nxt, F.lit(last_tick).cast("long"))).filter(F.col("count") > 0)
    blocks = held.select("obj", "count", F.inline(aligned_blocks(F.col("_m") + 1, F.col("_until"))))
    best = top_n_per_group(blocks, ["level", "at"], "obj", "count", n, "_rank")
    start = lambda at: F.call_function("shiftleft", at, F.col("level"))
    spread = best.select("obj", "count", F.explode(F.sequence(start(F.col("at")), start(F.col("at") + 1) - 1)).alias("_t"))
    ranked = top_n_per_group(spread, "_t", "obj", "count", n)
    return ranked.select(F.timestamp_seconds(F.col("_t") * tick_seconds).alias("tick"), "rank", "obj", "count")


def last_tick(counts: DataFrame, tick_seconds: int = 60) -> int | None:
    hi = counts.agg(F.max(time_chunk("emitted_at", tick_seconds))).first()[0]
    return None if hi is None else hi + 1


def tick_rankings(counts: DataFrame, n: int = 5, tick_seconds: int = 60) -> DataFrame:
    """Total ranking by latest count per object at every tick, over rows before the tick.

    Ticks are multiples of ``tick_seconds`` from the first after the earliest
    row to the first after the latest.
    """
    check_top_n(n)
    if tick_seconds <= 0:
        raise ValueError("tick interval must be positive")
    last = last_tick(counts, tick_seconds)
    entries = interval_entries(counts, tick_seconds)
    return tick_rankings_from_entries(entries, -1 if last is None else last, n, tick_seconds)


def stream_top_n_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return tick_rankings(_counts(spark, base_dir))


STREAM_TOP_N_RANKINGS_SQL = """
WITH b AS (SELECT CAST(floor(epoch_us(min(emitted_at)) / 60000000) AS BIGINT) + 1 AS lo,
                  CAST(floor(epoch_us(max(emitted_at)) / 60000000) AS BIGINT) + 1 AS hi FROM object_counts),
ticks AS (SELECT range AS t FROM range((SELECT lo FROM b), (SELECT hi FROM b) + 1)),
v AS (SELECT * FROM object_counts WHERE obj IS NOT NULL AND count >= 0),
l AS (SELECT t, obj, count FROM (
        SELECT ticks.t, v.obj, v.count, row_number() OVER (PARTITION BY ticks.t, v.obj
                 ORDER BY v.emitted_at DESC, v.task_id DESC, v.count DESC) AS _r
        FROM ticks JOIN v ON epoch_us(v.emitted_at) < ticks.t * 60000000) WHERE _r = 1 AND count > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY count DESC, obj ASC) AS rank FROM l)
SELECT to_timestamp(t * 60) AS tick, CAST(rank AS INTEGER) AS rank, obj, count FROM r WHERE rank <= 5
"""
