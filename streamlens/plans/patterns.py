"""Where and when incidents gather: weekly district figures, repeat locations, codes the code list lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import record_time
from streamlens.plans.incidents import code_rows, data_incidents
from streamlens.sources.files import read_table

DAY_SECONDS = 86_400


def _incidents(spark: SparkSession, base_dir: str) -> DataFrame:
    return data_incidents(read_table(spark, base_dir, "incident_records"))


def weekly_figures(incidents: DataFrame) -> DataFrame:
    """Incidents and arrests per district, type and week (Monday to Sunday), with the weeks before.

    Repeated rows of an id count once; rows without a readable date are left out.
    """
    day = F.date_from_unix_date(F.floor(F.unix_seconds(record_time("incident_date")) / DAY_SECONDS).cast("int"))
    # 1970-01-05 was a Monday.
    week = F.floor((F.unix_date("_day") - 4) / 7).cast("long")
    group = ["district", "primary_type", "_week"]
    per_id = (incidents.withColumn("_day", day).where("_day IS NOT NULL").withColumn("_week", week)
              .groupBy(*group, "id").agg(F.max(F.coalesce(F.col("arrest") == "true", F.lit(False))).alias("_arrest")))
    weekly = per_id.groupBy(*group).agg(F.count("id").alias("incidents"),
                                        F.count(F.when(F.col("_arrest"), F.col("id"))).alias("arrests"))
    by_week = Window.partitionBy("district", "primary_type").orderBy("_week")
    return weekly.select(
        "district", "primary_type", F.date_from_unix_date((F.col("_week") * 7 + 4).cast("int")).alias("week_start"),
        "incidents", "arrests",
        F.coalesce(F.sum("incidents").over(by_week.rangeBetween(-1, -1)), F.lit(0)).alias("previous_week"),
        F.sum("incidents").over(by_week.rangeBetween(-3, 0)).alias("last_four_weeks"))


def district_week_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents and arrests per district, type and week, next to the week before and the last four."""
    return weekly_figures(_incidents(spark, base_dir))


DATED_INCIDENTS_SQL = r"""
WITH d AS (
  SELECT *, CASE WHEN regexp_full_match(incident_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} (AM|PM)')
                 THEN try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p') END AS happened
  FROM incident_records WHERE upper(coalesce(id, '')) <> 'ID')
"""

DISTRICT_WEEK_REPORT_SQL = DATED_INCIDENTS_SQL + """,
w AS (SELECT district, primary_type, CAST(date_trunc('week', happened) AS DATE) AS week_start, count(DISTINCT id) AS incidents,
             count(DISTINCT id) FILTER (WHERE arrest = 'true') AS arrests
      FROM d WHERE happened IS NOT NULL GROUP BY ALL)
SELECT a.district, a.primary_type, a.week_start, a.incidents, a.arrests,
       CAST(coalesce(sum(b.incidents) FILTER (WHERE b.week_start = a.week_start - 7), 0) AS BIGINT) AS previous_week,
       CAST(sum(b.incidents) AS BIGINT) AS last_four_weeks
FROM w a JOIN w b ON a.district IS NOT DISTINCT FROM b.district AND a.primary_type IS NOT DISTINCT FROM b.primary_type
                 AND b.week_start BETWEEN a.week_start - 21 AND a.week_start
GROUP BY a.district, a.primary_type, a.week_start, a.incidents, a.arrests
"""


def repeat_series(incidents: DataFrame, gap_days: int = 14) -> DataFrame:
    """Series of incidents of one type on one block, each at most ``gap_days`` after the one before.

    Incidents in the same ``gap_days``-long stretch always belong together, so they are
    counted first; only one row per stretch is put in order, however busy the block.
    """
    gap = gap_days * DAY_SECONDS
    stretch = (incidents.where("block IS NOT NULL AND primary_type IS NOT NULL")
               .select("id", "block", "primary_type", F.unix_seconds(record_time("incident_date")).alias("_at"))
               .where("_at IS NOT NULL").distinct()
               .groupBy("block", "primary_type", F.floor(F.col("_at") / gap).alias("_stretch"))
               .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"), F.count(F.lit(1)).alias("_n")))
    in_time = Window.partitionBy("block", "primary_type").orderBy("_stretch")
    starts = F.coalesce(F.col("_first") - F.lag("_last").over(in_time) > gap, F.lit(True))
    return (stretch.withColumn("_starts", starts.cast("int")).withColumn("_series", F.sum("_starts").over(in_time))
            .groupBy("block", "primary_type", "_series")
            .agg(F.timestamp_seconds(F.min("_first")).alias("first_at"), F.timestamp_seconds(F.max("_last")).alias("last_at"),
                 F.sum("_n").alias("incidents"))
            .where("incidents >= 2").drop("_series"))


def repeat_incident_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeat locations: series of at least two incidents of one type on one block, at most 14 days apart."""
    return repeat_series(_incidents(spark, base_dir))


REPEAT_INCIDENT_SERIES_SQL = DATED_INCIDENTS_SQL + """,
i AS (SELECT DISTINCT id, block, primary_type, happened FROM d
      WHERE happened IS NOT NULL AND block IS NOT NULL AND primary_type IS NOT NULL),
g AS (SELECT *, CASE WHEN epoch(happened) - epoch(lag(happened) OVER p) <= 1209600 THEN 0 ELSE 1 END AS starts
      FROM i WINDOW p AS (PARTITION BY block, primary_type ORDER BY happened, id)),
s AS (SELECT *, sum(starts) OVER (PARTITION BY block, primary_type ORDER BY happened, id ROWS UNBOUNDED PRECEDING) AS series FROM g)
SELECT block, primary_type, min(happened) AS first_at, max(happened) AS last_at, count(*) AS incidents
FROM s GROUP BY block, primary_type, series HAVING count(*) >= 2
"""


def plain_code(code: str) -> Column:
    """A code without outer blanks, in upper case, filled up with zeros to four characters."""
    plain = F.translate(F.trim(F.col(code)), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    return F.when(F.length(plain) < 4, F.lpad(plain, 4, "0")).otherwise(plain)


def unmatched_codes(incidents: DataFrame, codes: DataFrame) -> DataFrame:
    """Incident codes that equal no listed code, with their incidents and the listed code they stand for."""
    counts = incidents.where("iucr IS NOT NULL").groupBy("iucr").agg(F.count(F.lit(1)).alias("incident_count"))
    listed = (codes.where("iucr IS NOT NULL").groupBy(plain_code("iucr").alias("listed_iucr"))
              .agg(F.min("primary_desc").alias("primary_desc")))
    return (counts.join(codes.select("iucr"), "iucr", "left_anti")
            .join(listed, plain_code("iucr") == F.col("listed_iucr"), "left")
            .select("iucr", "incident_count", "listed_iucr", "primary_desc"))


def unmatched_code_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Codes that drop out of every join with the code list, and how many incidents each loses."""
    return unmatched_codes(_incidents(spark, base_dir), code_rows(read_table(spark, base_dir, "offense_codes")))


UNMATCHED_CODE_REPORT_SQL = """
WITH c AS (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR'),
n AS (SELECT iucr, count(*) AS incident_count FROM incident_records
      WHERE iucr IS NOT NULL AND upper(coalesce(id, '')) <> 'ID' AND iucr NOT IN (SELECT iucr FROM c) GROUP BY iucr),
p AS (SELECT *, translate(trim(iucr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS t FROM n),
q AS (SELECT primary_desc, translate(trim(iucr, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ') AS t FROM c),
l AS (SELECT repeat('0', greatest(0, 4 - length(t))) || t AS plain, min(primary_desc) AS primary_desc FROM q GROUP BY 1)
SELECT p.iucr, p.incident_count, l.plain AS listed_iucr, l.primary_desc
FROM p LEFT JOIN l ON repeat('0', greatest(0, 4 - length(p.t))) || p.t = l.plain
"""
