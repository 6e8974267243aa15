"""Patrol zones with nearly equal numbers of incidents, by cutting every zone in two again and again."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.plans.hotspots import incident_points
from streamlens.session import new_run_dir
from streamlens.sources.files import read_table

ROUNDS = 6
STEP = 1 << 15  # coordinates have up to nine digits: about 30,000 steps of as many values


def first_half(counts: DataFrame, value: str, below: Column) -> DataFrame:
    """Per zone, the first ``value`` up to which at least half of its incidents lie, and how many lie ``before`` it.

    ``counts`` has ``zone, total``, the value and its ``n``; ``below`` is what lies under a zone's first value.
    """
    upto = F.sum("n").over(Window.partitionBy("zone").orderBy(value)) + below
    reached = counts.withColumn("upto", upto).where(2 * F.col("upto") >= F.col("total"))
    first = F.min(F.struct(value, (F.col("upto") - F.col("n")).alias("before"), "total"))
    return reached.groupBy("zone").agg(first.alias("first")).select("zone", "first.*")


def cuts(points: DataFrame, axis: str) -> dict[str, int]:
    """Where each zone of ``points`` (``zone, x, y, n``) is cut along ``axis``.

    The cut is looked for among steps of ``STEP`` values first and then within one step, so
    that no task puts more than ``STEP`` numbers of a zone in order, whatever the number of incidents.
    """
    steps = points.groupBy("zone", F.floor(F.col(axis) / STEP).alias("step")).agg(F.sum("n").alias("n"))
    steps = steps.withColumn("total", F.sum("n").over(Window.partitionBy("zone")))
    found = first_half(steps, "step", F.lit(0)).select("zone", "step", "before", "total")
    inside = (points.withColumn("step", F.floor(F.col(axis) / STEP)).join(F.broadcast(found), ["zone", "step"])  # one row a zone
              .groupBy("zone", "before", "total", F.col(axis).alias("at")).agg(F.sum("n").alias("n")))
    below = F.col("before")
    return {r["zone"]: r["at"] for r in first_half(inside, "at", below).select("zone", "at").collect()}  # one row a zone


def equal_zones(points: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Zones of ``points`` (``zone, x, y, n``) after ``rounds`` cuts, by x and y in turn, and their extent.

    Letters of a zone's name tell its side of each cut: ``L`` up to the cut, ``U`` beyond it.
    """
    for k in range(rounds):
        axis = "xy"[k % 2]
        found = cuts(points, axis)
        if not found:
            break
        cut = F.element_at(F.create_map(*[F.lit(v) for pair in found.items() for v in pair]), F.col("zone"))
        points = points.withColumn("zone", F.concat("zone", F.when(F.col(axis) <= cut, "L").otherwise("U")))
    return points.groupBy("zone").agg(F.min("x").alias("min_x"), F.max("x").alias("max_x"), F.min("y").alias("min_y"),
                                      F.max("y").alias("max_y"), F.sum("n").alias("incidents"))


def patrol_zones(spark: SparkSession, base_dir: str) -> DataFrame:
    """The city in 64 zones with nearly equal numbers of incidents."""
    incidents = incident_points(read_table(spark, base_dir, "incident_records"))
    # Every round reads the places again: they are written once, with their number of incidents.
    path = f"{new_run_dir(spark, 'patrol_zones')}/places"
    incidents.groupBy("x", "y").agg(F.count(F.lit(1)).alias("n")).write.parquet(path)
    places = spark.read.schema("x long, y long, n long").parquet(path)
    return equal_zones(places.withColumn("zone", F.lit("")))


def _sql() -> str:
    parts = ["""
WITH z0 AS (SELECT DISTINCT id, CAST(x_coordinate AS BIGINT) AS x, CAST(y_coordinate AS BIGINT) AS y, '' AS zone FROM incident_records
            WHERE upper(coalesce(id, '')) <> 'ID' AND regexp_full_match(x_coordinate, '[0-9]{1,9}') AND regexp_full_match(y_coordinate, '[0-9]{1,9}'))"""]
    for k in range(ROUNDS):
        axis = "xy"[k % 2]
        parts.append(f"""c{k} AS (SELECT zone, quantile_disc({axis}, 0.5) AS cut FROM z{k} GROUP BY zone),
z{k + 1} AS (SELECT id, x, y, zone || CASE WHEN {axis} <= cut THEN 'L' ELSE 'U' END AS zone FROM z{k} JOIN c{k} USING (zone))""")
    return ",\n".join(parts) + f"""
SELECT zone, min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y, count(*) AS incidents FROM z{ROUNDS} GROUP BY zone
"""


PATROL_ZONES_SQL = _sql()
