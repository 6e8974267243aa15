"""The keyed, sharded incident log: publishing, decoding and reporting.

A log record is ``(shard, seq, partition_key, payload)``. Records of one
key always land in the same shard (``pmod(crc32(key), shards)``); ``seq``
orders records within a shard. Redelivered copies share ``(shard, seq)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.payload import decoded_text, encode_text, is_valid_text
from streamlens.functions.text import unquote
from streamlens.operators.records import classify_lines, drop_short_lines, explode_lines
from streamlens.operators.relational import dense_positions
from streamlens.plans.incidents import code_rows
from streamlens.session import new_run_dir
from streamlens.sources.files import read_table

DEFAULT_SHARDS = 4
# Lines of one record are numbered below this bound, so (feed_seq, line_no)
# packs into one increasing sequence number: seq = feed_seq * 2^20 + line_no.
LINE_BITS = 20
# Position of the offense code, the key of a published line.
KEY_FIELD = 4
# Offense codes that raise an alert.
WATCHED_CODES = ("1310", "1320")


RECORD_COLUMNS = ["shard", "seq", "partition_key", "payload"]


def distinct_records(log: DataFrame, columns=RECORD_COLUMNS) -> DataFrame:
    """One row per ``(shard, seq)``: redelivered copies are the same record.

    Copies carry the same key and payload, so a hash-based distinct over
    those columns is exact (only the delivery time may differ).
    """
    return log.select(*columns).distinct()


def decode_payloads(log: DataFrame) -> DataFrame:
    """``valid`` (well-formed UTF-8) and ``text`` (decoded, null when invalid) per record."""
    return log.select("shard", "seq", is_valid_text("payload").alias("valid"),
                      decoded_text("payload").alias("text"))


def decode_log_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every distinct log record's payload and flag the invalid ones."""
    return decode_payloads(distinct_records(read_table(spark, base_dir, "log_records")))


def log_incidents(log: DataFrame) -> DataFrame:
    """Decoded, parseable incident lines of the log (headers, short and bad lines skipped)."""
    decoded = distinct_records(log).select("shard", "seq", decoded_text("payload").alias("value"))
    lines = classify_lines(decoded.filter(F.col("value").isNotNull() & (F.length("value") > 0)))
    return lines.filter(F.col("status") == "ok")


def incidents_per_category(lines: DataFrame, codes: DataFrame) -> DataFrame:
    """Lines paired with every code row of their code, counted per ``primary_desc``.

    Lines without a matching code row count in the null group. Counting per
    code happens before the join, so the join sees one row per code.
    """
    from streamlens.functions.text import field
    per_code = lines.select(field("fields", 4).alias("iucr")).groupBy("iucr").agg(
        F.count(F.lit(1)).alias("_n"))
    paired = per_code.join(codes.select("iucr", "primary_desc"), "iucr", "left")
    return paired.groupBy("primary_desc").agg(F.sum("_n").cast("long").alias("incident_count"))


def log_incident_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents delivered through the log per offense category."""
    lines = log_incidents(read_table(spark, base_dir, "log_records"))
    codes = code_rows(read_table(spark, base_dir, "offense_codes"))
    return incidents_per_category(lines, codes)


def publishable_lines(feed: DataFrame, min_fields: int = 5) -> DataFrame:
    """Feed lines with their ``status``: ok lines are published, the rest quarantined."""
    lines = drop_short_lines(explode_lines(feed, keep=("feed_seq",)))
    return classify_lines(lines, min_fields=min_fields)


def to_log_records(lines: DataFrame, shards: int = DEFAULT_SHARDS, key_field: int = KEY_FIELD) -> DataFrame:
    """Log records for ok lines: key = the field as written, payload = the line's UTF-8 bytes."""
    key = unquote(F.get("fields", key_field))
    seq = F.shiftleft(F.col("feed_seq"), LINE_BITS) + F.col("line_no")
    return lines.select(
        F.pmod(F.crc32(encode_text(key)), F.lit(shards)).cast("int").alias("shard"),
        seq.cast("long").alias("seq"), key.alias("partition_key"), encode_text("value").alias("payload"))


def publish_keyed_log(records: DataFrame, log_dir: str, batch_size: int | None = None) -> None:
    """Append records to the log, partitioned by shard.

    With ``batch_size``, column ``batch_no`` numbers groups of that many records in
    order of ``seq``; only the last group may be smaller. File sizes follow the data, not the groups.
    """
    if batch_size:
        records = dense_positions(records, [F.col("seq")], "_pos").withColumn(
            "batch_no", F.floor((F.col("_pos") - 1) / batch_size).cast("long")).drop("_pos")
    records.write.mode("append").partitionBy("shard").parquet(log_dir)


def read_log(spark: SparkSession, log_dir: str) -> DataFrame:
    df = spark.read.parquet(log_dir)
    return df.select(F.col("shard").cast("int"), "seq", "partition_key", "payload")


def publish_feed(feed: DataFrame, log_dir: str, quarantine_dir: str, shards: int = DEFAULT_SHARDS,
                 batch_size: int | None = 10) -> None:
    """Publish each feed line keyed by its offense code; rejected lines go to quarantine."""
    # Several passes follow, and none needs the fields after the key.
    lines = publishable_lines(feed).withColumn("fields", F.slice("fields", 1, KEY_FIELD + 1)).persist()
    try:
        if max_line_no(lines) >= (1 << LINE_BITS):
            raise ValueError("a feed record holds too many lines to number")
        lines.filter(F.col("status") == "malformed").select("feed_seq", "line_no", "status", "value") \
            .write.mode("append").parquet(quarantine_dir)
        publish_keyed_log(to_log_records(lines.filter(F.col("status") == "ok"), shards), log_dir, batch_size)
    finally:
        lines.unpersist()


def max_line_no(lines: DataFrame) -> int:
    return lines.agg(F.max("line_no")).first()[0] or 0


def incident_log_publish(spark: SparkSession, base_dir: str, shards: int = DEFAULT_SHARDS) -> DataFrame:
    """Publish feed lines to a sharded log in groups of 10 and read the log back."""
    run = new_run_dir(spark, "incident_log_publish")
    publish_feed(read_table(spark, base_dir, "incident_feed", spread=True), f"{run}/log", f"{run}/quarantine", shards, 10)
    return read_log(spark, f"{run}/log")


def feed_position(seq: str = "seq"):
    """``(feed_seq, line_no)`` unpacked from a published sequence number."""
    return (F.shiftright(F.col(seq), LINE_BITS).alias("feed_seq"),
            F.col(seq).bitwiseAND(F.lit((1 << LINE_BITS) - 1)).cast("int").alias("line_no"))


DECODE_LOG_PAYLOADS_SQL = """
SELECT DISTINCT shard, seq, payload IS NOT NULL AND try(decode(payload)) IS NOT NULL AS valid,
       try(decode(payload)) AS text
FROM log_records
"""

LOG_INCIDENT_REPORT_SQL = """
WITH r AS (SELECT DISTINCT shard, seq, payload FROM log_records),
d AS (SELECT try(decode(payload)) AS value FROM r),
p AS (SELECT value,
             list_transform(regexp_extract_all(value, '(?:^|,)("[^"]*"|[^,"]*)', 1),
               lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                     THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f,
             (len(value) - len(replace(value, '"', ''))) % 2 = 1 AS unclosed
      FROM d WHERE value IS NOT NULL AND len(value) > 0),
ok AS (SELECT * FROM p WHERE upper(coalesce(f[1], '')) <> 'ID' AND NOT unclosed AND len(f) >= 7),
c AS (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR')
SELECT c.primary_desc, count(*) AS incident_count FROM ok LEFT JOIN c ON ok.f[5] = c.iucr GROUP BY c.primary_desc
"""


def shard_balance(log: DataFrame) -> DataFrame:
    """Per shard: records, payload bytes, distinct keys and the key with most records.

    Shows whether one hot key overloads its shard, which decides the shard
    count or whether to salt that key. Ties for the top key go to the
    smaller key.
    """
    per_key = distinct_records(log).groupBy("shard", "partition_key").agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.length("payload")).alias("_b"))
    top = F.min(F.struct((-F.col("_n")).alias("_less"), "partition_key")).alias("_top")
    return per_key.groupBy("shard").agg(
        F.sum("_n").cast("long").alias("records"), F.sum("_b").cast("long").alias("payload_bytes"),
        F.count(F.lit(1)).alias("distinct_keys"), top).select(
        "shard", "records", "payload_bytes", "distinct_keys", F.col("_top.partition_key").alias("top_key"),
        (-F.col("_top._less")).alias("top_key_records"))


def shard_balance_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load per shard of the keyed log, with its hottest key."""
    return shard_balance(read_table(spark, base_dir, "log_records"))


SHARD_BALANCE_REPORT_SQL = """
WITH r AS (SELECT DISTINCT shard, seq, partition_key, payload FROM log_records),
k AS (SELECT shard, partition_key, count(*) AS n, sum(octet_length(payload)) AS b FROM r GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY shard ORDER BY n DESC, partition_key ASC) AS rk FROM k)
SELECT shard, CAST(sum(n) AS BIGINT) AS records, CAST(sum(b) AS BIGINT) AS payload_bytes, count(*) AS distinct_keys,
       max(CASE WHEN rk = 1 THEN partition_key END) AS top_key, CAST(max(CASE WHEN rk = 1 THEN n END) AS BIGINT) AS top_key_records
FROM t GROUP BY shard
"""


def redelivery(log: DataFrame) -> DataFrame:
    """Per shard: distinct records, records delivered more than once, extra copies, worst delay.

    A copy is a later delivery of the same ``(shard, seq)``; the delay is the
    time from a record's first delivery to its last, in whole seconds.
    """
    per_record = log.groupBy("shard", "seq").agg(
        F.count(F.lit(1)).alias("_copies"),
        F.floor((F.unix_micros(F.max("arrived_at")) - F.unix_micros(F.min("arrived_at"))) / F.lit(1_000_000))
        .cast("long").alias("_delay"))
    return per_record.groupBy("shard").agg(
        F.count(F.lit(1)).alias("records"),
        F.count(F.when(F.col("_copies") > 1, 1)).alias("redelivered_records"),
        F.sum(F.col("_copies") - 1).cast("long").alias("extra_copies"),
        F.max("_delay").alias("max_redelivery_delay_seconds"))


def log_redelivery_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often and how late each shard of the keyed log redelivers records."""
    return redelivery(read_table(spark, base_dir, "log_records"))


LOG_REDELIVERY_REPORT_SQL = """
WITH r AS (SELECT shard, seq, count(*) AS copies,
                  CAST(floor((epoch_us(max(arrived_at)) - epoch_us(min(arrived_at))) / 1000000) AS BIGINT) AS delay
           FROM log_records GROUP BY shard, seq)
SELECT shard, count(*) AS records, count(*) FILTER (WHERE copies > 1) AS redelivered_records,
       CAST(sum(copies - 1) AS BIGINT) AS extra_copies, max(delay) AS max_redelivery_delay_seconds
FROM r GROUP BY shard
"""
