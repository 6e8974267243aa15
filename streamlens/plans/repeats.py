"""Near repeats: whether an incident is followed by more of its kind nearby, within days, than chance explains.

Pairs are counted, never made. Incidents are first counted per type, grid cell
and day; sums over neighbouring cells and over later days then give the number of pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import record_time
from streamlens.plans.hotspots import CELL_FEET, incident_points
from streamlens.sources.files import read_table

DAYS = 14
BLOCK = 4  # cells along a side of the blocks in which neighbouring cells meet
PAIRS = "decimal(38,0)"  # a count of pairs grows with the square of the incidents


def dated_incidents(records: DataFrame) -> DataFrame:
    """``id, primary_type, cell_x, cell_y, day`` of each typed incident with a readable place and time; equal ones count once."""
    found = incident_points(records.where("primary_type IS NOT NULL").withColumn("at", F.unix_seconds(record_time("incident_date")))
                            .where("at IS NOT NULL"), "primary_type", "at")
    return found.select("id", "primary_type", F.floor(F.col("x") / CELL_FEET).alias("cell_x"),
                        F.floor(F.col("y") / CELL_FEET).alias("cell_y"), F.floor(F.col("at") / 86_400).alias("day"))


def day_pairs(counts: DataFrame, groups: list[str], n: str = "n", others: str = "n") -> DataFrame:
    """``primary_type, days_apart, pairs`` of the incidents in the same group of ``counts`` (one row with ``n`` a group and day).

    ``others`` are the incidents that those in ``n`` pair up with. ``days_apart`` -1 stands for pairs any number of days apart.
    """
    by_day = Window.partitionBy(*groups).orderBy("day")
    soon = F.collect_list(F.struct("day", F.col(others).alias("n"))).over(by_day.rangeBetween(0, DAYS))
    ever = F.sum(others).over(by_day.rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    # A day has at most nine counts, one from each cell around, so ``met`` stays short however many incidents there are.
    # Every incident finds itself, which is no pair.
    itself = F.struct("day", F.lit(-1).cast("long").alias("n"))
    any_day = F.struct(F.lit(None).cast("long").alias("day"), (ever - 1).alias("n"))
    met = F.concat(soon, F.array(itself, any_day))
    pairs = (counts.select("primary_type", "day", F.col(n).alias("n"), met.alias("met")).where("n > 0")
             .select("primary_type", "day", "n", F.explode("met").alias("met"))
             .select("primary_type", F.coalesce(F.col("met.day") - F.col("day"), F.lit(-1)).cast("int").alias("days_apart"),
                     (F.col("n").cast(PAIRS) * F.col("met.n").cast("decimal(18,0)")).alias("pairs")))
    apart = range(-1, DAYS + 1)
    sums = pairs.groupBy("primary_type").pivot("days_apart", [*apart]).agg(F.sum("pairs"))
    found = {d: F.coalesce(F.col(str(d)), F.lit(0)) for d in apart}
    # A pair on one day, or on any day, is found from both sides.
    rows = [F.struct(F.lit(d).alias("days_apart"), (n / 2 if d < 1 else n).cast(PAIRS).alias("pairs")) for d, n in found.items()]
    return sums.select("primary_type", F.inline(F.array(*rows)))


def neighbourhoods(cells: DataFrame, group: list[str]) -> DataFrame:
    """The counts of ``cells``, each in its own cell and the eight around it as ``around``, and in its own also as ``n``.

    Cells meet their neighbours in square blocks, whose rows share a partition. Only cells at the edge of a block go to others
    too, so counts are not moved nine times. They multiply after that; partitions are therefore not merged by their size before.
    """
    def blocks(cell: str) -> Column:
        return F.explode(F.sequence(F.floor((F.col(cell) - 1) / BLOCK), F.floor((F.col(cell) + 1) / BLOCK)))

    def reached(cell: str, block: str) -> Column:
        first = F.col(block) * BLOCK
        return F.explode(F.sequence(F.greatest(F.col(cell) - 1, first), F.least(F.col(cell) + 1, first + BLOCK - 1)))

    block = [*group, "block_x", "block_y"]
    partitions = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = cells.withColumn("block_x", blocks("cell_x")).withColumn("block_y", blocks("cell_y")).repartition(partitions, *block)
    own = F.when((F.col("to_x") == F.col("cell_x")) & (F.col("to_y") == F.col("cell_y")), F.col("n")).otherwise(0)
    return (placed.withColumn("to_x", reached("cell_x", "block_x")).withColumn("to_y", reached("cell_y", "block_y"))
            .select(*block, F.col("to_x").alias("cell_x"), F.col("to_y").alias("cell_y"), "day", own.alias("n"), F.col("n").alias("around")))


def near_and_all(incidents: DataFrame, *also: str) -> tuple[DataFrame, DataFrame]:
    """Pairs in one cell or touching cells, and all pairs, of incidents of one type that agree in the columns ``also``."""
    group = ["primary_type", *also]
    cells = incidents.groupBy(*group, "cell_x", "cell_y", "day").agg(F.count(F.lit(1)).alias("n"))
    days = cells.groupBy(*group, "day").agg(F.sum("n").alias("n"))
    return (day_pairs(neighbourhoods(cells, group), [*group, "block_x", "block_y", "cell_x", "cell_y"], "n", "around"),
            day_pairs(days, group))


def near_repeats(incidents: DataFrame) -> DataFrame:
    """Per type and days apart (0 to 14): near pairs, those expected if place and time were unrelated, and their ratio.

    Incidents of one id are corrections of each other and no pair: what they add is counted alone and taken off.
    """
    near, every = near_and_all(incidents)
    repeated = incidents.groupBy("primary_type", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    same = incidents.join(repeated, [incidents["primary_type"] == repeated["primary_type"], incidents["id"].eqNullSafe(repeated["id"])], "left_semi")
    same_near, same_every = near_and_all(same, "id")
    zero = F.lit(0).cast(PAIRS)
    signed = [df.select("primary_type", "days_apart", *[(F.col("pairs") * sign if k == at else zero).cast(PAIRS).alias(name)
                                                        for k, name in enumerate(("near", "every"))])
              for df, sign, at in ((near, 1, 0), (every, 1, 1), (same_near, -1, 0), (same_every, -1, 1))]
    pairs = (signed[0].unionAll(signed[1]).unionAll(signed[2]).unionAll(signed[3])
             .groupBy("primary_type", "days_apart").agg(F.sum("near").cast("double").alias("near"), F.sum("every").cast("double").alias("every")))
    by_type = Window.partitionBy("primary_type")  # 16 rows a type
    total = lambda c: F.max(F.when(F.col("days_apart") == -1, F.col(c))).over(by_type)
    known = pairs.select("*", total("near").alias("all_near"), total("every").alias("all_pairs")).where("days_apart >= 0 AND all_pairs > 0")
    expected = F.col("all_near") * F.col("every") / F.col("all_pairs")
    return known.select("primary_type", "days_apart", F.col("near").cast("long").alias("near_pairs"), expected.alias("expected"),
                        F.when(expected > 0, F.col("near") / expected).alias("ratio"))


def near_repeat_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per type, how many more incidents follow nearby within days than chance explains."""
    return near_repeats(dated_incidents(read_table(spark, base_dir, "incident_records")))


NEAR_REPEAT_REPORT_SQL = r"""
WITH d AS (SELECT DISTINCT id, primary_type, CAST(x_coordinate AS BIGINT) AS x, CAST(y_coordinate AS BIGINT) AS y,
                  try_strptime(incident_date, '%m/%d/%Y %I:%M:%S %p') AS happened
           FROM incident_records WHERE upper(coalesce(id, '')) <> 'ID' AND primary_type IS NOT NULL
             AND regexp_full_match(x_coordinate, '[0-9]{1,9}') AND regexp_full_match(y_coordinate, '[0-9]{1,9}')
             AND regexp_full_match(incident_date, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-5][0-9]:[0-5][0-9] (AM|PM)')),
i AS (SELECT id, primary_type, x // 1000 AS cx, y // 1000 AS cy, CAST(happened AS DATE) AS day, row_number() OVER () AS r FROM d WHERE happened IS NOT NULL),
p AS (SELECT a.primary_type, abs(a.day - b.day) AS apart, abs(a.cx - b.cx) <= 1 AND abs(a.cy - b.cy) <= 1 AS near
      FROM i a JOIN i b ON a.primary_type = b.primary_type AND a.r < b.r AND a.id IS DISTINCT FROM b.id),
t AS (SELECT primary_type, count(*) AS pairs, count(*) FILTER (WHERE near) AS near FROM p GROUP BY ALL),
c AS (SELECT primary_type, apart, count(*) AS pairs, count(*) FILTER (WHERE near) AS near FROM p GROUP BY ALL),
e AS (SELECT t.primary_type, CAST(k AS INTEGER) AS days_apart, coalesce(c.near, 0) AS near_pairs,
             CAST(t.near AS DOUBLE) * coalesce(c.pairs, 0) / t.pairs AS expected
      FROM t CROSS JOIN range(15) g(k) LEFT JOIN c ON c.primary_type = t.primary_type AND c.apart = k)
SELECT *, CASE WHEN expected > 0 THEN near_pairs / expected END AS ratio FROM e
"""
