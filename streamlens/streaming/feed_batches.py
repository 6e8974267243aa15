"""Per-arrival-batch SQL over the incident feed.

Arrival batches are fixed intervals of ``arrived_at`` (6 seconds here), so
they do not depend on how a stream happens to be cut into micro-batches.
Each micro-batch is bound as a table for one SQL call only; partial results
per (micro-batch, arrival batch) are summed when read back, which is exact
when an arrival batch is spread over several micro-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.operators.records import classify_lines, explode_lines
from streamlens.session import new_run_dir, report
from streamlens.sources.files import stream_table
from streamlens.streaming.runner import read_epochs, run_available, write_epoch

BATCH_SECONDS = 6


def batch_start(ts: str = "arrived_at", seconds: int = BATCH_SECONDS):
    return F.timestamp_seconds(F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)) * seconds)


def feed_lines_with_batch(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Lines of the records with their arrival batch and a ``valid`` flag."""
    lines = classify_lines(explode_lines(records))
    valid = (F.length("value") > 2) & (F.col("status") == "ok")
    from streamlens.functions.text import field
    return lines.select(batch_start("arrived_at", seconds).alias("batch_start"), valid.alias("valid"),
                        field("fields", 5).alias("primary_type"))


ROW_COUNT_SQL = """
SELECT batch_start, count_if(valid) AS row_count FROM {batch} GROUP BY batch_start
"""


def count_batch(out_dir: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        if batch.isEmpty():
            return
        lines = feed_lines_with_batch(batch)
        counts = batch.sparkSession.sql(ROW_COUNT_SQL, batch=lines)
        write_epoch(counts, epoch_id, out_dir)
    return step


def run_batch_counts(stream: DataFrame, root: str):
    return run_available(stream.writeStream.foreachBatch(count_batch(f"{root}/counts")),
                         f"{root}/checkpoint", "batch_sql_count")


def batch_sql_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid lines per 6-second arrival batch, counted by SQL over each micro-batch."""
    root = new_run_dir(spark, "batch_sql_count")
    run_batch_counts(stream_table(spark, base_dir, "incident_feed"), root)
    return read_epochs(spark, f"{root}/counts", "batch_start timestamp, row_count long").groupBy("batch_start").agg(
        F.sum("row_count").cast("long").alias("row_count"))


TYPE_COUNT_SQL = """
SELECT batch_start, primary_type, count(*) AS type_count FROM {batch} WHERE valid
GROUP BY batch_start, primary_type
"""

BATCH_ROWS_SQL = """
SELECT batch_start, count(*) AS batch_rows FROM {batch} WHERE valid GROUP BY batch_start
"""


def top_types_batch(root: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        lines = feed_lines_with_batch(batch).persist()
        try:
            if lines.isEmpty():
                return
            report(f"micro-batch {epoch_id} schema", lines.schema.simpleString())
            write_epoch(spark.sql(BATCH_ROWS_SQL, batch=lines), epoch_id, f"{root}/rows")
            write_epoch(spark.sql(TYPE_COUNT_SQL, batch=lines), epoch_id, f"{root}/types")
        finally:
            lines.unpersist()
    return step


def ranked_batches(rows: DataFrame, types: DataFrame, k: int = 5) -> DataFrame:
    batch_rows = rows.groupBy("batch_start").agg(F.sum("batch_rows").cast("long").alias("batch_rows"))
    type_counts = types.groupBy("batch_start", "primary_type").agg(
        F.sum("type_count").cast("long").alias("type_count"))
    w = Window.partitionBy("batch_start").orderBy(F.col("type_count").desc(),
                                                  F.col("primary_type").asc_nulls_last())
    top = type_counts.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= k)
    return top.join(batch_rows, "batch_start").select("batch_start", "batch_rows", "rank", "primary_type",
                                                      "type_count")


def incident_batch_sql(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 6-second arrival batch: valid line count and the top five primary types."""
    root = new_run_dir(spark, "incident_batch_sql")
    run_available(stream_table(spark, base_dir, "incident_feed").writeStream.foreachBatch(top_types_batch(root)),
                  f"{root}/checkpoint", "incident_batch_sql")
    return ranked_batches(read_epochs(spark, f"{root}/rows", "batch_start timestamp, batch_rows long"),
                          read_epochs(spark, f"{root}/types", "batch_start timestamp, primary_type string, type_count long"))


def _sql(body: str) -> str:
    from streamlens.plans.feed import FEED_LINES_SQL
    return FEED_LINES_SQL + body


BATCH_SQL_COUNT_SQL = _sql("""
SELECT b.batch_start, CAST(count(ok.feed_seq) AS BIGINT) AS row_count
FROM (SELECT DISTINCT to_timestamp(floor(epoch_us(arrived_at) / 6000000) * 6) AS batch_start FROM incident_feed) b
LEFT JOIN ok ON to_timestamp(floor(epoch_us(ok.arrived_at) / 6000000) * 6) = b.batch_start
GROUP BY b.batch_start
""")

INCIDENT_BATCH_SQL_SQL = _sql(""",
b AS (SELECT to_timestamp(floor(epoch_us(arrived_at) / 6000000) * 6) AS batch_start, f[6] AS primary_type FROM ok),
r AS (SELECT batch_start, count(*) AS batch_rows FROM b GROUP BY batch_start),
t AS (SELECT batch_start, primary_type, count(*) AS type_count FROM b GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY batch_start ORDER BY type_count DESC, primary_type ASC NULLS LAST) AS rank FROM t)
SELECT k.batch_start, r.batch_rows, CAST(k.rank AS INTEGER) AS rank, k.primary_type, k.type_count
FROM k JOIN r USING (batch_start) WHERE k.rank <= 5
""")
