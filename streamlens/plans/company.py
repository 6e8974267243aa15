"""Company JSON lines: schema inference, counts and the supervisors listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.windows import total_before
from streamlens.session import report
from streamlens.sources.files import scan_lines


def run_sql(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run ``sql`` with each DataFrame bound to ``{name}`` for this call only."""
    return spark.sql(sql, **tables)


def register(df: DataFrame, name: str) -> None:
    """Register ``df`` under ``name`` for later SQL in this session."""
    df.createOrReplaceTempView(name)


def supervisors_listing(companies: DataFrame) -> DataFrame:
    """Companies by supervisors (as text, byte order, descending, nulls last) with ``sort_pos``.

    ``sort_pos`` is 1 + the number of companies sorting strictly before, so
    ties share a position. Counts per distinct value are numbered in order
    and joined back, so no single task sees all companies.
    """
    sup = F.col("supervisors")
    per_value = companies.groupBy("supervisors").agg(F.count(F.lit(1)).alias("_n"))
    ordered = total_before(per_value, [sup.desc_nulls_last()], "_n", "_before")
    positions = ordered.select(F.col("supervisors").alias("_sup"), (F.col("_before") + 1).alias("sort_pos"))
    return companies.join(positions,
                          companies["supervisors"].eqNullSafe(positions["_sup"])) \
        .select("name", "supervisors", "employees", F.col("sort_pos").cast("long"))


def json_objects(lines: DataFrame) -> DataFrame:
    """``lines`` (``value``) with ``item``: the JSON object of the line, null if it is not exactly one.

    A parser may stop at the end of a first value. Text after it breaks the line
    either as a list's only entry or as a field's value.
    """
    line = F.trim("value")
    whole = (F.try_parse_json(F.concat(F.lit("["), line, F.lit("]"))).isNotNull()
             & F.try_parse_json(F.concat(F.lit('{"x":'), line, F.lit("}"))).isNotNull() & line.startswith("{"))
    return lines.withColumn("item", F.when(whole, F.try_parse_json(line)))


def company_report(spark: SparkSession, json_path: str, view: str = "companies") -> DataFrame:
    """Infer the schema of JSON lines, report counts and skipped lines, list companies.

    Each valid object line is a company; blank lines are skipped and invalid
    ones are counted and dropped. A number of supervisors keeps its text; an
    unreadable number of employees is null.
    """
    lines = json_objects(scan_lines(spark, json_path).where(F.trim("value") != ""))
    seen = lines.agg(F.schema_of_variant_agg("item").alias("schema"), F.count_if(F.col("item").isNull()).alias("invalid")).first()
    report("inferred schema", seen["schema"])
    report("lines skipped as invalid", seen["invalid"])
    companies = lines.where("item IS NOT NULL").select(
        F.try_variant_get("item", "$.Name", "string").alias("name"),
        F.try_variant_get("item", "$.No_Of_Supervisors", "string").alias("supervisors"),
        F.try_variant_get("item", "$.No_Of_Employees", "long").alias("employees"))
    register(companies, view)
    report("companies", spark.sql(f"SELECT count(*) FROM `{view}`").first()[0])
    return supervisors_listing(companies)


def named_table_sql(spark: SparkSession, table: DataFrame, name: str, sql: str) -> DataFrame:
    """Register ``table`` under ``name`` and run caller-supplied SQL against it."""
    register(table, name)
    return spark.sql(sql)


# Example caller SQL for named_table_sql: companies per city over the registered table.
COMPANIES_BY_CITY_SQL = (
    "SELECT City AS city, count(*) AS companies FROM companies WHERE City IS NOT NULL GROUP BY City")
