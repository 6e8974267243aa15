"""Alerts for offense codes that suddenly arrive at twice their usual rate or more.

Lines are counted per code and slot of five minutes. A slot is judged once, when no line for it is
expected any more, against the code's own counts in the twelve slots before. Layout under one folder:

- ``counts/``: per micro-batch, lines per slot and code;
- ``slots/``: per micro-batch, the first and last slot with a record, and the last slot judged;
- ``alerts/``: per micro-batch, the alerts it raised.

A micro-batch reads only what earlier ones noted and its own counts, so a replay raises the same alerts in the same place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import field
from streamlens.operators.records import valid_feed_lines
from streamlens.operators.windows import time_chunk
from streamlens.session import new_run_dir
from streamlens.sources.files import stream_table
from streamlens.streaming.runner import EPOCH, read_epochs, run_available, write_epoch

SLOT_SECONDS = 300
HISTORY = 12  # slots before
MIN_LINES = 5
FACTOR = 2  # times the average
LATE_SLOTS = 2  # lines may arrive so many slots late


def surges(counts: DataFrame, low: int, high: int) -> DataFrame:
    """Alerts for the slots ``low`` to ``high`` from ``counts`` (``slot, iucr, lines``; partial counts add up)."""
    per_slot = (counts.where(F.col("slot").between(low - HISTORY, high)).groupBy("slot", "iucr").agg(F.sum("lines").alias("lines")))
    before = Window.partitionBy("iucr").orderBy("slot").rangeBetween(-HISTORY, -1)
    judged = per_slot.withColumn("previous_hour", F.coalesce(F.sum("lines").over(before), F.lit(0)))
    surging = (F.col("lines") >= MIN_LINES) & (HISTORY * F.col("lines") >= FACTOR * F.col("previous_hour"))
    return judged.where((F.col("slot") >= low) & surging).select(
        F.timestamp_seconds(F.col("slot") * SLOT_SECONDS).alias("slot_start"), "iucr", F.col("lines").alias("line_count"), "previous_hour")


def judge(spark: SparkSession, root: str, epoch_id: int, first: int | None, last: int | None, late_slots: int) -> None:
    """Raise the alerts of all slots that are complete now that records of the slots ``first`` to ``last`` have arrived."""
    noted = read_epochs(spark, f"{root}/slots", "first long, last long, judged long").where(F.col(EPOCH) < epoch_id)
    known = noted.agg(F.min("first"), F.max("last"), F.max("judged")).first()
    slots = [s for s in (first, last, known[0], known[1]) if s is not None]
    if not slots:
        return
    start = min(slots) + HISTORY
    low, high = max(start, -1 if known[2] is None else known[2] + 1), max(slots) - late_slots
    if low <= high:
        counts = read_epochs(spark, f"{root}/counts", "slot long, iucr string, lines long").where(F.col(EPOCH) <= epoch_id)
        write_epoch(surges(counts, low, high), epoch_id, f"{root}/alerts")
    done = high if low <= high else known[2]
    write_epoch(spark.createDataFrame([(first, last, done)], "first long, last long, judged long").coalesce(1), epoch_id, f"{root}/slots")


def surge_step(root: str, late_slots: int = LATE_SLOTS):
    """``foreachBatch`` step: count the lines of a micro-batch, then judge the slots it completes."""
    def step(batch: DataFrame, epoch_id: int) -> None:
        slot = time_chunk("arrived_at", SLOT_SECONDS)
        lines = valid_feed_lines(batch).select(slot.alias("slot"), field("fields", 4).alias("iucr")).where("iucr IS NOT NULL")
        write_epoch(lines.groupBy("slot", "iucr").agg(F.count(F.lit(1)).alias("lines")), epoch_id, f"{root}/counts")
        judge(batch.sparkSession, root, epoch_id, *batch.agg(F.min(slot), F.max(slot)).first(), late_slots)
    return step


def run_surges(stream: DataFrame, root: str, late_slots: int = LATE_SLOTS):
    """Watch arriving feed records; alerts, counts and progress are kept under ``root``, where a restart goes on."""
    return run_available(stream.writeStream.foreachBatch(surge_step(root, late_slots)), f"{root}/checkpoint", "surges")


def close_feed(spark: SparkSession, root: str) -> None:
    """Judge the last slots too, once the feed has ended."""
    newest = read_epochs(spark, f"{root}/slots", "first long").agg(F.max(EPOCH)).first()[0]
    if newest is not None:
        judge(spark, root, newest + 1, None, None, 0)


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    """All alerts raised so far, each once."""
    return read_epochs(spark, f"{root}/alerts", "slot_start timestamp, iucr string, line_count long, previous_hour long").drop(EPOCH)


def offense_surge_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offense codes arriving at twice the rate of their own previous hour or more, per five minutes."""
    root = new_run_dir(spark, "offense_surge_alerts")
    run_surges(stream_table(spark, base_dir, "incident_feed"), root)
    close_feed(spark, root)
    return read_alerts(spark, root)


def _sql() -> str:
    from streamlens.plans.feed import FEED_LINES_SQL
    return FEED_LINES_SQL + """,
c AS (SELECT CAST(floor(epoch_us(arrived_at) / 300000000) AS BIGINT) AS slot, f[5] AS iucr, count(*) AS n
      FROM ok WHERE f[5] IS NOT NULL GROUP BY ALL),
j AS (SELECT *, CAST(coalesce(sum(n) OVER (PARTITION BY iucr ORDER BY slot RANGE BETWEEN 12 PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS previous_hour
      FROM c)
SELECT to_timestamp(slot * 300) AS slot_start, iucr, n AS line_count, previous_hour FROM j
WHERE slot >= (SELECT min(floor(epoch_us(arrived_at) / 300000000)) FROM incident_feed) + 12 AND n >= 5 AND 6 * n >= previous_hour
"""


OFFENSE_SURGE_ALERTS_SQL = _sql()
