"""A live table with one current row per incident, merged from the append-only line feed.

Incidents fall into buckets by a hash of their id. A micro-batch rewrites only
the buckets it touches, as new files beside the old ones, and then notes which buckets it wrote.
Readers take each bucket from its newest noted micro-batch. A replayed
micro-batch starts from the same earlier files, so it changes nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import field, record_time
from streamlens.operators.records import INCIDENT_COLUMNS, INCIDENT_FIELDS, incident_fields, valid_feed_lines
from streamlens.session import new_run_dir
from streamlens.sources.files import stream_table
from streamlens.streaming.runner import EPOCH, read_epochs, run_available, write_epoch

BUCKETS = 64
VERSION = ["updated_on", "feed_seq", "line_no"]  # a later one replaces an earlier one; null comes first
COLUMNS = [*INCIDENT_COLUMNS, "arrived_at", "lines_received"]
SCHEMA = (", ".join(f"{c} string" for c in INCIDENT_COLUMNS)
          + ", arrived_at timestamp, lines_received long, updated_on timestamp, feed_seq long, line_no int, bucket int")


def incident_versions(feed: DataFrame) -> DataFrame:
    """Valid feed lines with an id, as versions of their incidents."""
    updated = field("fields", INCIDENT_FIELDS.index("Updated On"))
    rows = (valid_feed_lines(feed).withColumn("updated_on", updated).withColumn("updated_on", record_time("updated_on"))
            .select(*incident_fields(), "arrived_at", F.lit(1).cast("long").alias("lines_received"), *VERSION))
    return rows.where("id IS NOT NULL").withColumn("bucket", F.pmod(F.hash("id"), F.lit(BUCKETS)))


def newest_versions(versions: DataFrame) -> DataFrame:
    """The newest version of each incident, with the lines received for all of them."""
    rest = [c for c in (*INCIDENT_COLUMNS[1:], "arrived_at")]
    best = F.max(F.struct(*VERSION, *rest)).alias("best")
    return (versions.groupBy("id", "bucket").agg(best, F.sum("lines_received").alias("lines_received"))
            .select("id", *[f"best.{c}" for c in rest], "lines_received", *[f"best.{c}" for c in VERSION], "bucket"))


def current_rows(spark: SparkSession, root: str, before: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The table as of the newest micro-batch (or the newest one under ``before``), all of it or some ``buckets``."""
    noted = read_epochs(spark, f"{root}/buckets", "bucket int")
    if before is not None:
        noted = noted.where(F.col(EPOCH) < before)
    if buckets is not None:
        noted = noted.where(F.col("bucket").isin(buckets))
    places: dict[int, list[int]] = {}
    for bucket, epoch in noted.groupBy("bucket").agg(F.max(EPOCH)).collect():  # at most BUCKETS rows
        places.setdefault(epoch, []).append(bucket)
    table = read_epochs(spark, f"{root}/table", SCHEMA)
    wanted = [(F.col(EPOCH) == epoch) & F.col("bucket").isin(own) for epoch, own in places.items()]
    return table.where(reduce(lambda a, b: a | b, wanted, F.lit(False))).drop(EPOCH)


def merge_step(root: str):
    """``foreachBatch`` step: merge the incidents of a micro-batch into the table under ``root``."""
    def step(batch: DataFrame, epoch_id: int) -> None:
        new = newest_versions(incident_versions(batch)).persist()
        try:
            touched = new.select("bucket").distinct()
            buckets = [r[0] for r in touched.collect()]
            old = current_rows(batch.sparkSession, root, epoch_id, buckets)
            write_epoch(newest_versions(old.unionByName(new)), epoch_id, f"{root}/table", ["bucket"])
            write_epoch(touched.coalesce(1), epoch_id, f"{root}/buckets")
        finally:
            new.unpersist()
    return step


def run_merge(stream: DataFrame, root: str):
    """Merge arriving feed records into the table under ``root``; a restart goes on from there."""
    return run_available(stream.writeStream.foreachBatch(merge_step(root)), f"{root}/checkpoint", "incident_table")


def incident_current_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One current row per incident of the feed, with the number of lines received for it."""
    root = new_run_dir(spark, "incident_current_table")
    run_merge(stream_table(spark, base_dir, "incident_feed"), root)
    return current_rows(spark, root).select(*COLUMNS)


def _sql() -> str:
    from streamlens.plans.feed import FEED_LINES_SQL
    return FEED_LINES_SQL + r""",
v AS (SELECT *, CASE WHEN regexp_full_match(f[19], '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')
                     THEN try_strptime(f[19], '%m/%d/%Y %I:%M:%S %p') END AS updated_on FROM ok WHERE f[1] IS NOT NULL)
SELECT f[1] AS id, f[2] AS case_number, f[3] AS incident_date, f[4] AS block, f[5] AS iucr, f[6] AS primary_type,
       f[7] AS description, arrived_at, lines_received
FROM (SELECT *, count(*) OVER (PARTITION BY f[1]) AS lines_received, row_number() OVER (
        PARTITION BY f[1] ORDER BY updated_on DESC NULLS LAST, feed_seq DESC, line_no DESC) AS r FROM v) WHERE r = 1
"""


INCIDENT_CURRENT_TABLE_SQL = _sql()
