"""Streaming consumers of the keyed log: watchlist alerts and a resumable copy.

Both read every shard and keep their read position in the stream
checkpoint. Sinks are keyed by ``(shard, seq)`` and written per micro-batch
under its batch id: a replayed batch rewrites its own partition, and a
record already stored by an earlier batch (a redelivered copy) is skipped
by an anti-join limited to the batch's per-shard ``seq`` range, which
Parquet statistics turn into a narrow scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.payload import decoded_text, is_valid_text
from streamlens.plans.log import WATCHED_CODES, feed_position, publish_feed
from streamlens.session import new_run_dir, report
from streamlens.sources.files import read_table, stream_parquet, stream_table
from streamlens.streaming.runner import EPOCH, is_missing, read_epochs, run_available, write_epoch


def _stored(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def _shard_ranges(batch: DataFrame) -> list:
    """Per-shard ``(min seq, max seq)`` of a micro-batch: one row per shard."""
    return batch.groupBy("shard").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()


def new_records(batch: DataFrame, store_path: str, epoch_id: int) -> DataFrame:
    """Rows of ``batch`` whose ``(shard, seq)`` no earlier batch stored at ``store_path``."""
    stored = _stored(batch.sparkSession, store_path)
    if stored is None:
        return batch
    ranges = _shard_ranges(batch)
    if not ranges:
        return batch
    cond = F.lit(False)
    for r in ranges:
        cond = cond | ((F.col("shard") == r["shard"]) & F.col("seq").between(r["lo"], r["hi"]))
    earlier = stored.filter((F.col(EPOCH) < epoch_id) & cond).select("shard", "seq")
    return batch.join(earlier, ["shard", "seq"], "left_anti")


def is_watched(key: str, codes=WATCHED_CODES):
    return F.lower(F.col(key)).isin(*[c.lower() for c in codes])


def alert_batch(alerts_dir: str, quarantine_dir: str, progress_dir: str, codes=WATCHED_CODES):
    """``foreachBatch`` step: decode, quarantine bad payloads, append each new alert once.

    Most records only move the read position. The batch is read once, and of these records nothing else is kept.
    """
    record = ["shard", "seq", "partition_key", "payload"]

    def step(batch: DataFrame, epoch_id: int) -> None:
        valid = is_valid_text("payload")
        goes_to = F.when(~valid, "quarantine").when(valid & is_watched("partition_key", codes), "alerts")
        kept = [F.when(goes_to.isNotNull(), F.col(c)).alias(c) for c in record[2:]]
        batch = batch.select("shard", "seq", *kept, goes_to.alias("goes_to")).persist()
        try:
            if batch.isEmpty():
                return
            write_epoch(batch.filter("goes_to = 'quarantine'").select(*record).distinct(), epoch_id, quarantine_dir)
            alerts = batch.filter("goes_to = 'alerts'").select(*record).distinct().select(
                "shard", "seq", "partition_key", decoded_text("payload").alias("line"))
            write_epoch(new_records(alerts, alerts_dir, epoch_id), epoch_id, alerts_dir)
            write_epoch(batch.groupBy("shard").agg(F.max("seq").alias("position")), epoch_id, progress_dir)
        finally:
            batch.unpersist()
    return step


def run_alerts(log_stream: DataFrame, root: str, codes=WATCHED_CODES):
    """Consume the log from ``root``'s checkpoint onwards and append alerts under ``root``."""
    step = alert_batch(f"{root}/alerts", f"{root}/quarantine", f"{root}/progress", codes)
    return run_available(log_stream.writeStream.foreachBatch(step), f"{root}/checkpoint", "log_alerts")


def read_alerts(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/alerts", "shard int, seq long, partition_key string, line string") \
        .select("shard", "seq", "partition_key", "line")


def incident_log_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for every log record keyed by a watched code, each once, resumable."""
    root = new_run_dir(spark, "incident_log_alerts")
    run_alerts(stream_table(spark, base_dir, "log_records"), root)
    return read_alerts(spark, root)


# ---- resumable copy ------------------------------------------------------------------------

def start_positions(spark: SparkSession, root: str, log: DataFrame, start: str) -> DataFrame | None:
    """Per-shard start positions saved beside the checkpoint on the first run.

    ``earliest`` reads every record; ``latest`` only records beyond each
    shard's last position at the first start. The choice is saved too, and a
    restart must repeat it.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    saved = _stored(spark, f"{root}/start")
    if saved is None:
        positions = (log.groupBy("shard").agg(F.max("seq").alias("position")) if start == "latest"
                     else log.select("shard").distinct().withColumn("position", F.lit(-1).cast("long")))
        positions.withColumn("start", F.lit(start)).write.mode("errorifexists").parquet(f"{root}/start")
        saved = spark.read.parquet(f"{root}/start")
    choices = {r["start"] for r in saved.select("start").distinct().collect()}
    if choices and choices != {start}:
        raise ValueError(f"checkpoint was started from {choices.pop()!r}, not {start!r}")
    return None if start == "earliest" else saved.select("shard", "position")


def ingest_batch(table_dir: str, positions: DataFrame | None):
    """``foreachBatch`` step: store each record once, with its first delivery time."""
    def step(batch: DataFrame, epoch_id: int) -> None:
        if positions is not None:
            batch = batch.join(F.broadcast(positions), "shard", "left").filter(
                F.col("position").isNull() | (F.col("seq") > F.col("position"))).drop("position")
        first = batch.groupBy("shard", "seq").agg(
            F.min_by(F.struct("partition_key", "payload"), F.col("arrived_at")).alias("_r"),
            F.min("arrived_at").alias("arrived_at"))
        rows = first.select("shard", "seq", "_r.partition_key", "_r.payload", "arrived_at").persist()
        try:
            if rows.isEmpty():
                return
            write_epoch(new_records(rows, table_dir, epoch_id), epoch_id, table_dir)
        finally:
            rows.unpersist()
    return step


def run_ingest(spark: SparkSession, log_stream: DataFrame, log_snapshot: DataFrame, root: str,
               start: str = "earliest"):
    """Copy log records into ``root/table`` from the chosen start; restartable from ``root``."""
    positions = start_positions(spark, root, log_snapshot, start)
    if positions is not None:
        positions = positions.persist()
    return run_available(log_stream.writeStream.foreachBatch(ingest_batch(f"{root}/table", positions)),
                         f"{root}/checkpoint", "log_ingest")


def read_ingested(spark: SparkSession, root: str) -> DataFrame:
    return read_epochs(spark, f"{root}/table", "shard int, seq long, partition_key string, payload binary, "
                       "arrived_at timestamp").select("shard", "seq", "partition_key", "payload", "arrived_at")


def log_ingest_resumable(spark: SparkSession, base_dir: str, start: str = "earliest") -> DataFrame:
    """Every distinct log record copied once, with its first delivery time."""
    root = new_run_dir(spark, "log_ingest_resumable")
    run_ingest(spark, stream_table(spark, base_dir, "log_records"),
               read_table(spark, base_dir, "log_records"), root, start)
    return read_ingested(spark, root)


# ---- end to end ----------------------------------------------------------------------------

def feed_watchlist_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish feed lines to the log by code, consume them, alert once per watched line."""
    root = new_run_dir(spark, "feed_watchlist_alerts")
    publish_feed(read_table(spark, base_dir, "incident_feed", spread=True), f"{root}/log", f"{root}/rejected")
    run_alerts(stream_parquet(spark, f"{root}/log"), f"{root}/consumer")
    alerts = read_alerts(spark, f"{root}/consumer")
    report("alerts", alerts.count())
    return alerts.select(*feed_position("seq"), F.col("partition_key").alias("iucr"), "line")


INCIDENT_LOG_ALERTS_SQL = """
SELECT DISTINCT shard, seq, partition_key, decode(payload) AS line FROM log_records
WHERE lower(partition_key) IN ('1310', '1320') AND try(decode(payload)) IS NOT NULL
"""

LOG_INGEST_RESUMABLE_SQL = """
SELECT shard, seq, arg_min(partition_key, arrived_at) AS partition_key, arg_min(payload, arrived_at) AS payload,
       min(arrived_at) AS arrived_at
FROM log_records GROUP BY shard, seq
"""


def _feed_watchlist_sql() -> str:
    from streamlens.plans.feed import FEED_LINES_SQL
    return FEED_LINES_SQL + """
SELECT feed_seq, line_no, f[5] AS iucr, value AS line FROM parsed
WHERE upper(coalesce(f[1], '')) <> 'ID' AND NOT unclosed AND len(f) >= 5 AND lower(f[5]) IN ('1310', '1320')
"""


FEED_WATCHLIST_ALERTS_SQL = _feed_watchlist_sql()
