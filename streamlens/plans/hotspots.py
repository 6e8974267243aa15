"""Places where incidents cluster more than chance explains: Getis-Ord Gi* scores on a grid.

Only cells with incidents are ever built. What the score needs of all cells (how many
there are, the mean and the variance of their counts) follows from the grid's edges and two sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.incidents import data_incidents
from streamlens.sources.files import read_table

CELL_FEET = 1000


def incident_points(records: DataFrame, *also: str) -> DataFrame:
    """``id, x, y`` and the columns ``also`` of every incident with readable coordinates; repeated rows count once."""
    def digits(name: str) -> Column:
        return F.when(F.col(name).rlike(r"\A[0-9]{1,9}\z"), F.col(name).try_cast("long"))

    return (data_incidents(records).select("id", digits("x_coordinate").alias("x"), digits("y_coordinate").alias("y"), *also)
            .where("x IS NOT NULL AND y IS NOT NULL").distinct())


def located_incidents(records: DataFrame) -> DataFrame:
    """``cell_x, cell_y`` of every incident with readable coordinates."""
    return incident_points(records).select(F.floor(F.col("x") / CELL_FEET).alias("cell_x"), F.floor(F.col("y") / CELL_FEET).alias("cell_y"))


def cells_in_reach(cell: str, low: int, high: int) -> Column:
    """How many of the rows (or columns) ``cell - 1`` to ``cell + 1`` lie inside the grid."""
    return F.least(F.col(cell) + 1, F.lit(high)) - F.greatest(F.col(cell) - 1, F.lit(low)) + 1


def hotspots(points: DataFrame) -> DataFrame:
    """Per cell with incidents: ``incidents`` in it, ``nearby`` with the cells around it, and the score ``z``.

    ``z`` is null where all cells are alike or one neighbourhood covers the grid.
    """
    cells = points.groupBy("cell_x", "cell_y").agg(F.count(F.lit(1)).alias("incidents"))
    edges = cells.agg(F.min("cell_x"), F.max("cell_x"), F.min("cell_y"), F.max("cell_y"),
                      F.sum("incidents"), F.sum(F.col("incidents").cast("decimal(38,0)") * F.col("incidents"))).first()
    if edges[0] is None:
        return cells.select("cell_x", "cell_y", "incidents", F.col("incidents").alias("nearby"), F.lit(None).cast("double").alias("z"))
    low_x, high_x, low_y, high_y, total, squares = map(int, edges)
    n = (high_x - low_x + 1) * (high_y - low_y + 1)
    spread = n * squares - total * total  # n * n times the variance, exact
    # A cell adds its count to itself and to the eight cells around it; those without incidents of their own drop out.
    steps = F.explode(F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy")) for dx in (-1, 0, 1) for dy in (-1, 0, 1)]))
    own = F.when((F.col("step.dx") == 0) & (F.col("step.dy") == 0), F.col("incidents"))
    sums = (cells.withColumn("step", steps)
            .groupBy((F.col("cell_x") + F.col("step.dx")).alias("cell_x"), (F.col("cell_y") + F.col("step.dy")).alias("cell_y"))
            .agg(F.max(own).alias("incidents"), F.sum("incidents").alias("nearby")).where("incidents IS NOT NULL"))
    k = (cells_in_reach("cell_x", low_x, high_x) * cells_in_reach("cell_y", low_y, high_y)).cast("double")
    variance = F.lit(spread / n / n)
    root = F.sqrt(variance * (n * k - k * k) / F.lit(float(n - 1))) if n > 1 else F.lit(0.0)
    z = F.when(root > 0, F.round((F.col("nearby") - k * F.lit(total / n)) / root, 6))
    return sums.select("cell_x", "cell_y", "incidents", "nearby", z.alias("z"))


def incident_hotspots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gi* score of every grid cell with incidents."""
    return hotspots(located_incidents(read_table(spark, base_dir, "incident_records")))


INCIDENT_HOTSPOTS_SQL = """
WITH p AS (SELECT DISTINCT id, CAST(x_coordinate AS BIGINT) AS x, CAST(y_coordinate AS BIGINT) AS y FROM incident_records
           WHERE upper(coalesce(id, '')) <> 'ID' AND regexp_full_match(x_coordinate, '[0-9]{1,9}') AND regexp_full_match(y_coordinate, '[0-9]{1,9}')),
c AS (SELECT x // 1000 AS cell_x, y // 1000 AS cell_y, count(*) AS c FROM p GROUP BY ALL),
e AS (SELECT min(cell_x) AS x0, max(cell_x) AS x1, min(cell_y) AS y0, max(cell_y) AS y1 FROM c),
g AS (SELECT x AS cell_x, y AS cell_y, coalesce(c, 0) AS c
      FROM e, unnest(range(x0, x1 + 1)) a(x), unnest(range(y0, y1 + 1)) b(y) LEFT JOIN c ON cell_x = x AND cell_y = y),
m AS (SELECT count(*) AS n, avg(c) AS mean, avg(c * c) - avg(c) * avg(c) AS v FROM g),
s AS (SELECT c.cell_x, c.cell_y, any_value(c.c) AS incidents, count(*) AS k, CAST(sum(g.c) AS BIGINT) AS nearby
      FROM c JOIN g ON g.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1 AND g.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 GROUP BY ALL)
SELECT cell_x, cell_y, incidents, nearby, CASE WHEN n > 1 AND v * (n * k - k * k) > 0
       THEN round((nearby - k * mean) / sqrt(v * (n * k - k * k) / (n - 1)), 6) END AS z FROM s, m
"""
