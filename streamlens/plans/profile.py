"""How every column of an incident export is filled, before anyone relies on it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.incidents import data_incidents
from streamlens.sources.files import read_table


def column_profile(rows: DataFrame) -> DataFrame:
    """One row per (text) column of ``rows``: how full it is, how many values it holds, the commonest and the longest.

    Rows are counted per column and value where they are read, so one shuffle carries each
    value once a task, and a value that fills most rows costs no more than a rare one.
    """
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").alias("value")) for c in rows.columns]))
    values = rows.select(cells.alias("cell")).groupBy("cell.column_name", "cell.value").agg(F.count(F.lit(1)).alias("n"))
    value, n, filled = F.col("value"), F.col("n"), F.col("value") != ""

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, n)), F.lit(0))

    top = F.min(F.when(filled, F.struct((-n).alias("fewer"), "value")))
    found = values.groupBy("column_name").agg(
        rows_where(value.isNull()).alias("null_count"), rows_where(value == "").alias("empty_count"),
        rows_where(value.startswith(" ") | value.endswith(" ")).alias("padded_count"),
        F.count(F.when(filled, 1)).alias("distinct_count"), top.alias("top"),
        F.coalesce(F.max(F.when(filled, F.length("value"))), F.lit(0)).cast("long").alias("max_length"))
    # Columns of a table without rows are listed as well.
    names = rows.sparkSession.createDataFrame([(c,) for c in rows.columns], "column_name string")
    none = F.lit(0).cast("long")
    return names.join(found, "column_name", "left").select(
        "column_name", *[F.coalesce(c, none).alias(c) for c in ("null_count", "empty_count", "padded_count", "distinct_count")],
        F.col("top.value").alias("top_value"), F.coalesce(-F.col("top.fewer"), none).alias("top_count"),
        F.coalesce("max_length", none).alias("max_length"))


def incident_export_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Profile of every column of the incident export; repeated headers are left out."""
    return column_profile(data_incidents(read_table(spark, base_dir, "incident_records")))


INCIDENT_EXPORT_PROFILE_SQL = """
WITH d AS (SELECT * FROM incident_records WHERE upper(coalesce(id, '')) <> 'ID'),
v AS (SELECT column_name, value FROM d UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))),
n AS (SELECT column_name, value, count(*) AS n FROM v GROUP BY ALL),
t AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS r FROM n WHERE value <> '')
SELECT v.column_name, count(*) FILTER (WHERE v.value IS NULL) AS null_count, count(*) FILTER (WHERE v.value = '') AS empty_count,
       count(*) FILTER (WHERE starts_with(v.value, ' ') OR ends_with(v.value, ' ')) AS padded_count,
       count(DISTINCT nullif(v.value, '')) AS distinct_count, any_value(t.value) AS top_value,
       coalesce(any_value(t.n), 0) AS top_count, coalesce(max(length(nullif(v.value, ''))), 0) AS max_length
FROM v LEFT JOIN t ON t.column_name = v.column_name AND t.r = 1 GROUP BY v.column_name
"""
