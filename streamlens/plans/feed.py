"""Batch jobs over the raw incident feed: lines, parsing, field pairs and per-type reports.

Feed records are text as received. Each is split at ``\\n`` into lines;
lines of two characters or fewer are noise; a line whose first field is
``ID`` (any case) is a repeated header; a line with fewer than seven
quote-aware comma fields or an unclosed quote is malformed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.records import (INCIDENT_FIELDS, explode_lines, feed_incidents,
                                          legacy_field_pairs, drop_short_lines,
                                          parse_lines, unpivot_fields, valid_feed_lines)
from streamlens.functions.text import field, record_time
from streamlens.operators.relational import count_by, dense_positions, top_k
from streamlens.plans.incidents import code_rows
from streamlens.session import new_run_dir, report
from streamlens.sinks.files import (kv_lines, read_snapshot, report_lines, save_table,
                                    tuple_lines, write_parquet, write_snapshot, write_text)
from streamlens.sources.files import read_table, scan_lines

# DuckDB statement prefix that splits feed records into lines and parses them
# the same way, for oracle queries.
FEED_LINES_SQL = """
WITH lines AS (
  SELECT feed_seq, arrived_at, CAST(unnest(range(len(parts))) AS INTEGER) AS line_no,
         unnest(parts) AS value
  FROM (SELECT feed_seq, arrived_at, string_split(line, chr(10)) AS parts FROM incident_feed)),
parsed AS (
  SELECT *, list_transform(regexp_extract_all(value, '(?:^|,)("[^"]*"|[^,"]*)', 1),
              lambda x: nullif(CASE WHEN len(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                                    THEN replace(x[2:-2], '""', '"') ELSE x END, '')) AS f,
            (len(value) - len(replace(value, '"', ''))) % 2 = 1 AS unclosed
  FROM lines WHERE len(value) > 2),
classified AS (
  SELECT *, CASE WHEN upper(coalesce(f[1], '')) = 'ID' THEN 'header'
                 WHEN unclosed OR len(f) < 7 THEN 'malformed' ELSE 'ok' END AS status
  FROM parsed),
ok AS (SELECT * FROM classified WHERE status = 'ok')
"""


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "incident_feed", spread=True)


def feed_text_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every line of every feed record, whole and unchanged, headers and blanks included."""
    return explode_lines(_feed(spark, base_dir), keep=("feed_seq",))


FEED_TEXT_LINES_SQL = """
SELECT feed_seq, CAST(unnest(range(len(parts))) AS INTEGER) AS line_no, unnest(parts) AS value
FROM (SELECT feed_seq, string_split(line, chr(10)) AS parts FROM incident_feed)
"""


def count_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder (one row, ``lines``); blank and header lines count."""
    return scan_lines(spark, path).agg(F.count(F.lit(1)).alias("lines"))


def parse_incident_lines(spark: SparkSession, base_dir: str, quarantine_dir: str | None = None) -> DataFrame:
    """Every kept line with its status; non-ok lines also go to a quarantine folder."""
    parsed = parse_lines(_feed(spark, base_dir))
    quarantine_dir = quarantine_dir or new_run_dir(spark, "parse_incident_lines") + "/quarantine"
    parsed.filter(F.col("status") != "ok").select("feed_seq", "line_no", "status", "raw") \
        .write.mode("overwrite").parquet(quarantine_dir)
    return parsed


PARSE_INCIDENT_LINES_SQL = FEED_LINES_SQL + """
SELECT feed_seq, line_no, status, value AS raw,
       CASE WHEN status = 'ok' THEN f[1] END AS id, CASE WHEN status = 'ok' THEN f[2] END AS case_number,
       CASE WHEN status = 'ok' THEN f[3] END AS incident_date, CASE WHEN status = 'ok' THEN f[4] END AS block,
       CASE WHEN status = 'ok' THEN f[5] END AS iucr, CASE WHEN status = 'ok' THEN f[6] END AS primary_type,
       CASE WHEN status = 'ok' THEN f[7] END AS description
FROM classified
"""


def parse_line_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines read, lines kept as incidents and field pairs produced, in one pass."""
    lines = explode_lines(_feed(spark, base_dir))
    from streamlens.operators.records import classify_lines
    classified = classify_lines(lines)
    kept = (F.length("value") > 2) & (F.col("status") == "ok")
    return classified.agg(F.count(F.lit(1)).alias("lines"),
                          F.count(F.when(kept, F.lit(1))).alias("kept_lines")) \
        .withColumn("pairs", F.col("kept_lines") * F.lit(len(INCIDENT_FIELDS)))


PARSE_LINE_SUMMARY_SQL = FEED_LINES_SQL + """
SELECT (SELECT count(*) FROM lines) AS lines, (SELECT count(*) FROM ok) AS kept_lines,
       21 * (SELECT count(*) FROM ok) AS pairs
"""


def incident_field_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid line expanded into its 21 named (field, value) pairs."""
    return unpivot_fields(valid_feed_lines(_feed(spark, base_dir)))


INCIDENT_FIELD_PAIRS_SQL = FEED_LINES_SQL + """
SELECT feed_seq, line_no, unnest(['ID', 'Case Number', 'Date', 'Block', 'IUCR', 'Primary Type',
  'Description', 'Location Description', 'Arrest', 'Domestic', 'Beat', 'District', 'Ward',
  'Community Area', 'FBI Code', 'X Coordinate', 'Y Coordinate', 'Year', 'Updated On', 'Latitude',
  'Longitude']) AS field,
  unnest([f[1], f[2], f[3], f[4], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14],
          f[15], f[16], f[17], f[18], f[19], f[20], f[21]]) AS value
FROM ok
"""


def field_pairs(lines: DataFrame, name: str, keys=("feed_seq", "line_no")) -> DataFrame:
    """The pairs of the field called ``name`` (any case), read straight from its position.

    Same rows as expanding all pairs and filtering, without building the
    other twenty.
    """
    positions = [i for i, n in enumerate(INCIDENT_FIELDS) if n.lower() == name.lower()]
    if not positions:
        return lines.select(*keys, F.lit(None).cast("string").alias("value")).limit(0)
    out = None
    for i in positions:
        part = lines.select(*keys, field("fields", i).alias("value"))
        out = part if out is None else out.unionByName(part)
    return out


def field_pairs_select(spark: SparkSession, base_dir: str, name: str = "primary type") -> DataFrame:
    """Pairs of one named field from the expanded incident lines."""
    return field_pairs(valid_feed_lines(_feed(spark, base_dir)), name)


FIELD_PAIRS_SELECT_SQL = FEED_LINES_SQL + "SELECT feed_seq, line_no, f[6] AS value FROM ok"


def legacy_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The old field map: blank-padded empties, naive comma split, glued longitude."""
    lines = drop_short_lines(explode_lines(_feed(spark, base_dir), keep=("feed_seq",)))
    return legacy_field_pairs(lines)


def valid_incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return feed_incidents(_feed(spark, base_dir))


def type_counts(feed: DataFrame) -> DataFrame:
    """Valid lines per primary type (sixth field, exact text, null a group)."""
    return count_by(feed_incidents(feed).select("primary_type"), "primary_type", "incident_count")


TYPE_COUNTS_SQL = FEED_LINES_SQL + """
SELECT f[6] AS primary_type, count(*) AS incident_count FROM ok GROUP BY f[6]
"""


def primary_type_counts_sorted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts per primary type in case-sensitive ascending order of the type."""
    counts = type_counts(_feed(spark, base_dir))
    # Types are free text, so there may be many.
    ranked = dense_positions(counts, [F.col("primary_type").asc_nulls_last()], "pos")
    return ranked.select(F.col("pos").cast("int"), "primary_type", "incident_count")


PRIMARY_TYPE_COUNTS_SORTED_SQL = FEED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f6 ASC NULLS LAST) AS INTEGER) AS pos, f6 AS primary_type,
       n AS incident_count
FROM (SELECT f[6] AS f6, count(*) AS n FROM ok GROUP BY f[6])
"""


def primary_type_report_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """``type=count`` report lines."""
    return report_lines(type_counts(_feed(spark, base_dir)), "primary_type", "incident_count")


PRIMARY_TYPE_REPORT_LINES_SQL = FEED_LINES_SQL + """
SELECT coalesce(f[6], 'null') || '=' || CAST(count(*) AS VARCHAR) AS line FROM ok GROUP BY f[6]
"""


def type_count_text_output(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``(type,count)`` lines into a new time-stamped folder and read them back."""
    out_dir = out_dir or new_run_dir(spark, "type_count_text_output") + "/counts"
    write_text(tuple_lines(type_counts(_feed(spark, base_dir)), "primary_type", "incident_count"), out_dir)
    return scan_lines(spark, out_dir).select(F.col("value").alias("line"))


TYPE_COUNT_TEXT_OUTPUT_SQL = FEED_LINES_SQL + """
SELECT '(' || coalesce(f[6], 'null') || ',' || CAST(count(*) AS VARCHAR) || ')' AS line FROM ok GROUP BY f[6]
"""


def type_count_kv_output(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``type<TAB>count`` text output (never over an existing folder) and read it back."""
    out_dir = out_dir or new_run_dir(spark, "type_count_kv_output") + "/counts"
    write_text(kv_lines(type_counts(_feed(spark, base_dir)), "primary_type", "incident_count"), out_dir)
    return scan_lines(spark, out_dir).select(F.col("value").alias("line"))


TYPE_COUNT_KV_OUTPUT_SQL = FEED_LINES_SQL + """
SELECT coalesce(f[6], '') || chr(9) || CAST(count(*) AS VARCHAR) AS line FROM ok GROUP BY f[6]
"""


def type_count_snapshot(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Save per-type counts as a typed binary snapshot in a new folder and load it back."""
    out_dir = out_dir or new_run_dir(spark, "type_count_snapshot") + "/snapshot"
    write_snapshot(type_counts(_feed(spark, base_dir)), out_dir)
    return read_snapshot(spark, out_dir)


TYPE_COUNT_SNAPSHOT_SQL = TYPE_COUNTS_SQL


def incident_field_reports(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per-type and per-code counts of feed lines, written as text and snapshots, with code descriptions.

    Reports per-type counts, the top five types and counts sorted by type;
    writes ``(type,count)`` lines, a sorted table, a typed snapshot and ``type<TAB>count``
    output under one new time-stamped folder. Returns the per-code counts
    paired with every code row of the same code (unknown codes kept).
    """
    out_dir = out_dir or new_run_dir(spark, "incident_field_reports")
    incidents = feed_incidents(_feed(spark, base_dir)).select("iucr", "primary_type")
    per_type = count_by(incidents.select("primary_type"), "primary_type", "incident_count").cache()
    try:
        write_text(tuple_lines(per_type, "primary_type", "incident_count"), f"{out_dir}/tuples")
        report("count per primary type", f"{per_type.count()} types in {out_dir}/tuples")
        report("top 5 primary types", top_k(per_type, [F.col("incident_count").desc(),
                                                      F.col("primary_type").asc_nulls_last()], 5).collect())
        write_parquet(per_type.orderBy(F.col("primary_type").asc_nulls_last()), f"{out_dir}/sorted")
        report("counts sorted by primary type", f"{out_dir}/sorted")
        write_snapshot(per_type, f"{out_dir}/snapshot")
        write_text(kv_lines(per_type, "primary_type", "incident_count"), f"{out_dir}/kv")
    finally:
        per_type.unpersist()
    codes = code_rows(read_table(spark, base_dir, "offense_codes")).select("iucr", "primary_desc")
    per_code = count_by(incidents.filter(F.col("iucr").isNotNull()).select("iucr"), "iucr",
                        "incident_count")
    return per_code.join(codes, "iucr", "left").select("iucr", "incident_count", "primary_desc")


INCIDENT_FIELD_REPORTS_SQL = FEED_LINES_SQL + """
SELECT n.iucr, n.incident_count, c.primary_desc
FROM (SELECT f[5] AS iucr, count(*) AS incident_count FROM ok WHERE f[5] IS NOT NULL GROUP BY f[5]) n
LEFT JOIN (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR') c ON n.iucr = c.iucr
"""

# Managed table that holds the converted incidents.
INCIDENTS_TABLE = "streamlens_incidents"


def incident_parquet_conversion(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                                table: str = INCIDENTS_TABLE) -> DataFrame:
    """Convert raw lines into the seven-column table, as a Parquet folder and a managed table.

    Both are replaced on each run; both are read back and their row counts
    and schemas reported. Returns the rows read back by table name.
    """
    out_dir = out_dir or new_run_dir(spark, "incident_parquet_conversion") + "/incidents"
    rows = feed_incidents(_feed(spark, base_dir)).drop("feed_seq", "line_no", "arrived_at")
    write_parquet(rows, out_dir, mode="overwrite")
    save_table(spark.read.parquet(out_dir), table, mode="overwrite")
    by_path, by_name = spark.read.parquet(out_dir), spark.table(table)
    report("rows by path", by_path.count())
    report("rows by table", by_name.count())
    report("schema by path", by_path.schema.simpleString())
    report("schema by table", by_name.schema.simpleString())
    return by_name


INCIDENT_PARQUET_CONVERSION_SQL = FEED_LINES_SQL + """
SELECT f[1] AS id, f[2] AS case_number, f[3] AS incident_date, f[4] AS block, f[5] AS iucr,
       f[6] AS primary_type, f[7] AS description FROM ok
"""


def incident_schema_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report schema and row count of the parsed table; the first five rows by primary type."""
    rows = feed_incidents(_feed(spark, base_dir)).drop("feed_seq", "line_no", "arrived_at")
    report("schema", rows.schema.simpleString())
    report("rows", rows.count())
    order = [F.col("primary_type").asc_nulls_last(), F.col("id").asc_nulls_last(),
             F.col("case_number").asc_nulls_last()]
    first = top_k(rows, order, 5, rank="pos")
    return first.select("pos", "id", "case_number", "incident_date", "block", "iucr",
                        "primary_type", "description")


INCIDENT_SCHEMA_PREVIEW_SQL = FEED_LINES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY f[6] ASC NULLS LAST, f[1] ASC NULLS LAST, f[2] ASC NULLS LAST) AS INTEGER) AS pos,
       f[1] AS id, f[2] AS case_number, f[3] AS incident_date, f[4] AS block, f[5] AS iucr,
       f[6] AS primary_type, f[7] AS description
FROM ok ORDER BY pos LIMIT 5
"""


def sliding_top(events: DataFrame, key: str, ts: str, slide_seconds: int, slides: int, k: int,
                tick: str = "tick", arrivals: DataFrame | None = None) -> DataFrame:
    """Top ``k`` keys per tick by count over the trailing ``slides`` slides.

    Ticks are multiples of the slide, from the first after the earliest event
    to the first after the latest. An event in slide ``m`` counts at ticks
    ``m+1 .. m+slides``; counts per (key, slide) are formed first, so a hot
    key costs one partial count per task.
    """
    slide = F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_seconds * 1_000_000)).cast("long")
    per_slide = events.filter(F.col(key).isNotNull()).select(key, slide.alias("_m")) \
        .groupBy(key, "_m").agg(F.count(F.lit(1)).alias("_n"))
    arrivals = events if arrivals is None else arrivals
    last = arrivals.agg(F.max(F.floor(F.unix_micros(F.col(ts)) / F.lit(slide_seconds * 1_000_000)))
                        .cast("long")).first()[0]
    spread = per_slide.select(key, "_n", F.explode(F.sequence(F.col("_m") + 1, F.col("_m") + slides))
                              .alias("_t"))
    spread = spread.filter(F.col("_t") <= F.lit(-1 if last is None else last + 1))
    counts = spread.groupBy("_t", key).agg(F.sum("_n").alias("count"))
    from pyspark.sql import Window
    w = Window.partitionBy("_t").orderBy(F.col("count").desc(), F.col(key).asc())
    ranked = counts.filter(F.col("count") > 0).withColumn("rank", F.row_number().over(w)) \
        .filter(F.col("rank") <= k)
    return ranked.select(F.timestamp_seconds(F.col("_t") * slide_seconds).alias(tick),
                         F.col("rank").cast("int"), key, "count")


def trending_incident_codes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-minute sliding counts of arriving lines per code, refreshed each minute, top 3."""
    lines = feed_incidents(_feed(spark, base_dir)).select("arrived_at", "iucr")
    return sliding_top(lines, "iucr", "arrived_at", 60, 5, 3,
                       arrivals=_feed(spark, base_dir).select("arrived_at"))


TRENDING_INCIDENT_CODES_SQL = FEED_LINES_SQL + """,
mins AS (SELECT f[5] AS iucr, CAST(floor(epoch_us(arrived_at) / 60000000) AS BIGINT) AS m FROM ok WHERE f[5] IS NOT NULL),
last AS (SELECT max(CAST(floor(epoch_us(arrived_at) / 60000000) AS BIGINT)) + 1 AS t FROM incident_feed),
ticks AS (SELECT iucr, m + o AS t FROM mins, range(1, 6) r(o)),
c AS (SELECT t, iucr, count(*) AS count FROM ticks WHERE t <= (SELECT t FROM last) GROUP BY t, iucr),
r AS (SELECT *, row_number() OVER (PARTITION BY t ORDER BY count DESC, iucr ASC) AS rank FROM c)
SELECT to_timestamp(t * 60) AS tick, CAST(rank AS INTEGER) AS rank, iucr, count FROM r WHERE rank <= 3
"""


LEGACY_FIELD_PAIRS_SQL = FEED_LINES_SQL + """,
l AS (SELECT feed_seq, line_no,
             string_split(regexp_replace(replace(value, ',,,', ', , , '), ',+$', ''), ',') AS lf
      FROM lines WHERE len(value) > 2),
k AS (SELECT * FROM l WHERE upper(lf[1]) <> 'ID' AND len(lf) >= 22)
SELECT feed_seq, line_no, unnest(['ID', 'Case Number', 'Date', 'Block', 'IUCR', 'Primary Type',
  'Description', 'Location Description', 'Arrest', 'Domestic', 'Beat', 'District', 'Ward',
  'Community Area', 'FBI Code', 'X Coordinate', 'Y Coordinate', 'Year', 'Updated On', 'Latitude',
  'Longitude']) AS field,
  unnest([lf[1], lf[2], lf[3], lf[4], lf[5], lf[6], lf[7], lf[8], lf[9], lf[10], lf[11], lf[12], lf[13],
          lf[14], lf[15], lf[16], lf[17], lf[18], lf[19], lf[20], lf[21] || lf[22]]) AS value
FROM k
"""


# Format of incident dates in exports and feed lines.
INCIDENT_DATE_FORMAT = "MM/dd/yyyy hh:mm:ss a"


def arrival_lag(lines: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per primary type: lines, lines with a readable date, and the arrival lag range in seconds.

    The lag is ``arrived_at`` minus the incident date of the line (UTC), in
    whole seconds rounded down;
    ``late_lines`` counts lines that arrived more than ``late_seconds`` after
    it. Lines whose date cannot be read count only in ``lines``.
    """
    # Dates are wall-clock UTC; parsing reads them in the session time zone, so shift back.
    session_tz = lines.sparkSession.conf.get("spark.sql.session.timeZone")
    when = F.from_utc_timestamp(F.try_to_timestamp(F.col("incident_date"), F.lit(INCIDENT_DATE_FORMAT)), session_tz)
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(when)) / F.lit(1_000_000)).cast("long")
    return lines.select("primary_type", lag.alias("_lag")).groupBy("primary_type").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_lag").alias("dated_lines"),
        F.min("_lag").alias("min_lag_seconds"), F.max("_lag").alias("max_lag_seconds"),
        F.count(F.when(F.col("_lag") > late_seconds, 1)).alias("late_lines"))


def incident_arrival_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """How long after the incident its feed line arrived, per primary type (to size watermarks)."""
    return arrival_lag(feed_incidents(_feed(spark, base_dir)))


INCIDENT_ARRIVAL_LAG_SQL = FEED_LINES_SQL + """,
d AS (SELECT f[6] AS primary_type,
             CAST(floor((epoch_us(arrived_at) - epoch_us(try_strptime(f[3], '%m/%d/%Y %I:%M:%S %p'))) / 1000000) AS BIGINT) AS lag
      FROM ok)
SELECT primary_type, count(*) AS lines, count(lag) AS dated_lines, CAST(min(lag) AS BIGINT) AS min_lag_seconds,
       CAST(max(lag) AS BIGINT) AS max_lag_seconds, count(*) FILTER (WHERE lag > 3600) AS late_lines
FROM d GROUP BY primary_type
"""


def lag_percentiles(lines: DataFrame) -> DataFrame:
    """Median, 95th and 99th percentile of the arrival lag in seconds, per primary type.

    Each is one of the type's lags, at most 0.1 % of its lines away from the exact rank. Lines
    whose date cannot be read are left out.
    """
    lag = F.floor((F.unix_micros("arrived_at") - F.unix_micros(record_time("incident_date"))) / 1_000_000)
    found = (lines.select("primary_type", lag.cast("long").alias("_lag")).where("_lag IS NOT NULL")
             .groupBy("primary_type")
             .agg(F.count(F.lit(1)).alias("lag_count"), F.percentile_approx("_lag", [0.5, 0.95, 0.99], 10_000).alias("_p")))
    return found.select("primary_type", "lag_count", *[F.col("_p")[i].alias(p) for i, p in enumerate(("p50", "p95", "p99"))])


def incident_lag_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Percentiles of the time from incident to arrival of its line, to choose a watermark."""
    return lag_percentiles(feed_incidents(_feed(spark, base_dir)))
