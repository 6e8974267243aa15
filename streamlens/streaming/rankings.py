"""Streaming total ranking of objects, emitted on minute ticks.

The stream keeps, per object and minute, the latest valid row seen so far
(Spark-managed state, published as a changelog). Rankings are emitted for
ticks only: from the latest entries, each held until the object reports
again, ranked per tick. Nothing is emitted before the first input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.rankings import check_top_n, valid_entries
from streamlens.plans.objects import tick_rankings_from_entries
from streamlens.session import new_run_dir
from streamlens.sources.files import stream_table
from streamlens.streaming.runner import epoch_sink, latest_by_key, read_epochs, run_available


def run_interval_entries(stream: DataFrame, root: str, tick_seconds: int = 60):
    """Latest valid row per (object, interval), plus the newest interval seen, as changelogs."""
    valid = valid_entries(stream)
    entries = valid.groupBy("obj", F.window("emitted_at", f"{tick_seconds} seconds").alias("w")).agg(
        F.max(F.struct("emitted_at", "task_id", "count")).alias("e"))
    flat = entries.select("obj", (F.unix_micros(F.col("w.start")) / F.lit(tick_seconds * 1_000_000))
                          .cast("long").alias("_m"), "e.emitted_at", "e.task_id", "e.count")
    run_available(flat.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{root}/entries")),
                  f"{root}/checkpoint_entries", "interval_entries")
    seen = stream.groupBy(F.lit(1).alias("k")).agg(F.max("emitted_at").alias("latest"))
    run_available(seen.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{root}/latest")),
                  f"{root}/checkpoint_latest", "latest_emission")


def rankings_on_ticks(spark: SparkSession, root: str, n: int = 5, tick_seconds: int = 60) -> DataFrame:
    check_top_n(n)
    if tick_seconds <= 0:
        raise ValueError("tick interval must be positive")
    entries = latest_by_key(
        read_epochs(spark, f"{root}/entries", "obj string, _m long, emitted_at timestamp, task_id int, count long"),
        ["obj", "_m"], ["emitted_at", "task_id", "count"])
    latest = latest_by_key(read_epochs(spark, f"{root}/latest", "k int, latest timestamp"), "k", ["latest"]).first()
    if latest is None:
        return tick_rankings_from_entries(entries, -1, n, tick_seconds)
    last = int(latest["latest"].timestamp() // tick_seconds) + 1
    return tick_rankings_from_entries(entries, last, n, tick_seconds)


def stream_top_n_rankings(spark: SparkSession, base_dir: str, n: int = 5, tick_seconds: int = 60) -> DataFrame:
    """Top ``n`` objects by latest count at every minute tick of the count stream."""
    check_top_n(n)
    if tick_seconds <= 0:
        raise ValueError("tick interval must be positive")
    root = new_run_dir(spark, "stream_top_n_rankings")
    run_interval_entries(stream_table(spark, base_dir, "object_counts"), root, tick_seconds)
    return rankings_on_ticks(spark, root, n, tick_seconds)
