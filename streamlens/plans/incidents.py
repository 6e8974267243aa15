"""Reports over the incident export and the offense-code list.

Header rows loaded as data are dropped first: an incident whose id is ``ID``
in any case, a code row whose code is exactly ``IUCR``. Codes match as exact
text, so ``810`` and ``0810`` differ.

Joins to the code list count incidents per code first, so the join sees one
row per distinct code instead of one per incident: a hot code costs one
partial count per task, not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.relational import count_by, join_lookup, top_k
from streamlens.sources.files import read_table

CODE_HEADER = "IUCR"


def data_incidents(incidents: DataFrame) -> DataFrame:
    """Incident rows that are data, not a repeated file header."""
    return incidents.filter(~F.coalesce(F.upper("id") == F.lit("ID"), F.lit(False)))


def code_rows(codes: DataFrame) -> DataFrame:
    """Offense-code rows without the file's header row."""
    return codes.filter(~F.coalesce(F.col("iucr") == F.lit(CODE_HEADER), F.lit(False)))


def _tables(spark: SparkSession, base_dir: str):
    return (data_incidents(read_table(spark, base_dir, "incident_records")),
            code_rows(read_table(spark, base_dir, "offense_codes")))


def category_counts(incidents: DataFrame, codes: DataFrame, name: str = "count_iucr") -> DataFrame:
    """Matching (incident, code row) pairs per ``primary_desc``.

    A code listed twice counts its incidents twice; unknown and null codes
    count nowhere.
    """
    per_code = count_by(incidents.filter(F.col("iucr").isNotNull()).select("iucr"), "iucr", "_n")
    pairs = per_code.join(codes.select("iucr", "primary_desc"), "iucr")
    return pairs.groupBy("primary_desc").agg(F.sum("_n").cast("long").alias(name))


def _by_count(count_col: str, key: str):
    return [F.col(count_col).desc(), F.col(key).asc_nulls_last()]


def top_categories(incidents: DataFrame, codes: DataFrame, k: int = 5) -> DataFrame:
    counts = category_counts(incidents, codes)
    return top_k(counts, _by_count("count_iucr", "primary_desc"), k).select(
        "rank", "primary_desc", "count_iucr")


def top_offense_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five offense descriptions with the most incidents (flagship report)."""
    incidents, codes = _tables(spark, base_dir)
    return top_categories(incidents, codes, 5)


TOP_OFFENSE_CATEGORIES_SQL = """
WITH i AS (SELECT iucr FROM incident_records WHERE upper(id) <> 'ID'),
     c AS (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR'),
     g AS (SELECT c.primary_desc, count(*) AS count_iucr FROM i JOIN c ON i.iucr = c.iucr
           GROUP BY c.primary_desc)
SELECT CAST(row_number() OVER (ORDER BY count_iucr DESC, primary_desc ASC NULLS LAST) AS INTEGER) AS rank,
       primary_desc, count_iucr
FROM g ORDER BY rank LIMIT 5
"""


def flagged_categories(incidents: DataFrame, codes: DataFrame, flags=("domestic", "arrest")) -> DataFrame:
    """Category counts over incidents whose flags are all exactly ``true``, ranked, no limit."""
    from streamlens.operators.relational import filter_flags, small_positions
    counts = category_counts(filter_flags(incidents, flags), codes)
    # One row per description of the code list: bounded by the list, not the data.
    ranked = small_positions(counts, _by_count("count_iucr", "primary_desc"), "rank")
    return ranked.select("primary_desc", "count_iucr", F.col("rank").cast("int"))


def domestic_arrest_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Domestic incidents with an arrest per offense category, all categories, largest first."""
    incidents, codes = _tables(spark, base_dir)
    return flagged_categories(incidents, codes)


DOMESTIC_ARREST_CATEGORIES_SQL = """
WITH i AS (SELECT iucr FROM incident_records WHERE upper(id) <> 'ID'
           AND domestic = 'true' AND arrest = 'true'),
     c AS (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR'),
     g AS (SELECT c.primary_desc, count(*) AS count_iucr FROM i JOIN c ON i.iucr = c.iucr
           GROUP BY c.primary_desc)
SELECT primary_desc, count_iucr,
       CAST(row_number() OVER (ORDER BY count_iucr DESC, primary_desc ASC NULLS LAST) AS INTEGER) AS rank
FROM g
"""


def top_areas(incidents: DataFrame, column: str = "community_area", k: int = 5) -> DataFrame:
    """``count(column)`` per value of ``column``; the null group counts 0."""
    counts = incidents.groupBy(column).agg(F.count(column).alias("cnt"))
    return top_k(counts, _by_count("cnt", column), k).select("rank", column, "cnt")


def top_community_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five community areas with the most incidents."""
    incidents, _ = _tables(spark, base_dir)
    return top_areas(incidents, "community_area", 5)


TOP_COMMUNITY_AREAS_SQL = """
WITH g AS (SELECT community_area, count(community_area) AS cnt FROM incident_records
           WHERE upper(id) <> 'ID' GROUP BY community_area)
SELECT CAST(row_number() OVER (ORDER BY cnt DESC, community_area ASC NULLS LAST) AS INTEGER) AS rank,
       community_area, cnt
FROM g ORDER BY rank LIMIT 5
"""


def incident_row_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in the incident table, and how many of them are data rather than headers."""
    df = read_table(spark, base_dir, "incident_records")
    is_header = F.coalesce(F.upper("id") == F.lit("ID"), F.lit(False))
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  F.count(F.when(~is_header, F.lit(1))).alias("data_rows"))


INCIDENT_ROW_COUNT_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE upper(id) <> 'ID') AS data_rows FROM incident_records
"""


def incidents_with_code_desc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each incident paired with every code row of the same code (inner join on the code text)."""
    incidents, codes = _tables(spark, base_dir)
    lookup = codes.select("iucr", "primary_desc", "secondary_desc", "index_code")
    joined = join_lookup(incidents.select("id", "case_number", "iucr", "primary_type"), lookup, "iucr")
    return joined.select("id", "case_number", "iucr", "primary_type", "primary_desc",
                         "secondary_desc", "index_code")


INCIDENTS_WITH_CODE_DESC_SQL = """
SELECT i.id, i.case_number, i.iucr, i.primary_type, c.primary_desc, c.secondary_desc, c.index_code
FROM incident_records i JOIN offense_codes c ON i.iucr = c.iucr
WHERE upper(i.id) <> 'ID' AND c.iucr <> 'IUCR'
"""


def describe_table(df: DataFrame) -> DataFrame:
    """``(pos, col_name, data_type)`` per column, as ``DESCRIBE`` lists them."""
    spark = df.sparkSession
    rows = spark.sql("DESCRIBE TABLE {t}", t=df).collect()
    listing = [(i + 1, r["col_name"].lower(), r["data_type"].lower())
               for i, r in enumerate(rows) if r["col_name"] and not r["col_name"].startswith("#")]
    return spark.createDataFrame(listing, "pos int, col_name string, data_type string")


def table_schema_listing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Columns and types of the incident table."""
    return describe_table(read_table(spark, base_dir, "incident_records"))


def incident_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to 20 incident rows for a quick look, in no particular order."""
    return read_table(spark, base_dir, "incident_records").limit(20)


def primary_type_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per primary type, exactly as written (null is a group)."""
    incidents, _ = _tables(spark, base_dir)
    return count_by(incidents, "primary_type", "incident_count")


PRIMARY_TYPE_COUNTS_SQL = """
SELECT primary_type, count(*) AS incident_count FROM incident_records
WHERE upper(id) <> 'ID' GROUP BY primary_type
"""


def top_primary_types(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent primary types."""
    incidents, _ = _tables(spark, base_dir)
    counts = count_by(incidents, "primary_type", "incident_count")
    return top_k(counts, _by_count("incident_count", "primary_type"), 5).select(
        "rank", "primary_type", "incident_count")


TOP_PRIMARY_TYPES_SQL = """
WITH g AS (SELECT primary_type, count(*) AS incident_count FROM incident_records
           WHERE upper(id) <> 'ID' GROUP BY primary_type)
SELECT CAST(row_number() OVER (ORDER BY incident_count DESC, primary_type ASC NULLS LAST) AS INTEGER) AS rank,
       primary_type, incident_count
FROM g ORDER BY rank LIMIT 5
"""


def code_counts_with_description(spark: SparkSession, base_dir: str) -> DataFrame:
    """Incidents per code, every code kept, with the description where the code list has one."""
    incidents, codes = _tables(spark, base_dir)
    counts = count_by(incidents.filter(F.col("iucr").isNotNull()).select("iucr"), "iucr",
                      "incident_count")
    return counts.join(codes.select("iucr", "primary_desc"), "iucr", "left").select(
        "iucr", "incident_count", "primary_desc")


CODE_COUNTS_WITH_DESCRIPTION_SQL = """
WITH n AS (SELECT iucr, count(*) AS incident_count FROM incident_records
           WHERE upper(id) <> 'ID' AND iucr IS NOT NULL GROUP BY iucr)
SELECT n.iucr, n.incident_count, c.primary_desc
FROM n LEFT JOIN (SELECT iucr, primary_desc FROM offense_codes WHERE iucr <> 'IUCR') c ON n.iucr = c.iucr
"""


def parse_lookup(codes: DataFrame) -> DataFrame:
    """``(code, description)`` pairs from the loaded code list, header row removed."""
    return code_rows(codes).select(F.col("iucr").alias("code"), F.col("primary_desc").alias("description"))


def offense_code_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """(code, description) lookup pairs from the loaded code list, repeats kept."""
    return parse_lookup(read_table(spark, base_dir, "offense_codes"))


OFFENSE_CODE_LOOKUP_SQL = """
SELECT iucr AS code, primary_desc AS description FROM offense_codes WHERE iucr <> 'IUCR'
"""


TABLE_SCHEMA_LISTING_SQL = """
SELECT CAST(ordinal_position AS INTEGER) AS pos, lower(column_name) AS col_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' ELSE lower(data_type) END AS data_type
FROM information_schema.columns WHERE table_name = 'incident_records'
"""
