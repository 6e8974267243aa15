"""Lambda views over the incident feed: master table, speed view, batch view, serving view.

Layout under one store folder:

- ``master/``: every valid line, partitioned by micro-batch, with its
  60-second arrival batch ``batch_start``;
- ``speed/``: per micro-batch counts per (``batch_start``, ``primarytype``);
- ``commits/``: a micro-batch is committed only after both writes;
- ``views/version=.../``: batch views, each a full recount of committed
  master rows up to its high-water mark;
- ``manifest/``: one row per complete view, written after the view.

A view's mark is the pair (newest committed micro-batch, newest arrival
batch) it covers. Serving adds to the newest view exactly the committed
speed rows the view does not cover, so a row is never counted twice or
missed, even while a rebuild runs. The manifest entry switches both at once: with
it, the new view counts and the speed view no longer shows what that view covers. Nothing is deleted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import field
from streamlens.operators.records import valid_feed_lines
from streamlens.session import new_run_dir, report
from streamlens.sources.files import read_table, stream_table
from streamlens.streaming.runner import EPOCH, is_missing, run_available, write_epochs

BATCH_SECONDS = 60
# Master table columns: the seven leading fields of an incident line.
MASTER_COLUMNS = ["id", "casenumber", "date", "block", "iucr", "primarytype", "description"]


def master_rows(records: DataFrame, seconds: int = BATCH_SECONDS) -> DataFrame:
    """Valid feed lines as master rows with their arrival batch."""
    lines = valid_feed_lines(records)
    start = F.timestamp_seconds(F.floor(F.unix_micros("arrived_at") / F.lit(seconds * 1_000_000)) * seconds)
    return lines.select(start.alias("batch_start"),
                        *[field("fields", i).alias(c) for i, c in enumerate(MASTER_COLUMNS)])


def ingest_rows(rows: DataFrame, root: str) -> None:
    """Write master rows and speed counts of the micro-batches that ``rows`` name, then commit these."""
    rows = rows.persist()
    try:
        write_epochs(rows, f"{root}/master")
        write_epochs(rows.groupBy(EPOCH, "batch_start", "primarytype").agg(F.count(F.lit(1)).alias("count")), f"{root}/speed")
        rows.groupBy(EPOCH).agg(F.max("batch_start").alias("batch_start")).coalesce(1).write.mode("append").parquet(f"{root}/commits")
    finally:
        rows.unpersist()


def ingest_step(root: str):
    """``foreachBatch`` step: master rows, then speed counts, then the commit mark."""
    def step(batch: DataFrame, epoch_id: int) -> None:
        ingest_rows(master_rows(batch).withColumn(EPOCH, F.lit(epoch_id).cast("long")), root)
    return step


def run_ingest(stream: DataFrame, root: str):
    """Ingest arriving feed records into the master table and speed view."""
    return run_available(stream.writeStream.foreachBatch(ingest_step(root)), f"{root}/checkpoint", "lambda_ingest")


MASTER_SCHEMA = "batch_start timestamp, " + ", ".join(f"{c} string" for c in MASTER_COLUMNS) + f", {EPOCH} long"
SPEED_SCHEMA = f"batch_start timestamp, primarytype string, count long, {EPOCH} long"
COMMITS_SCHEMA = f"{EPOCH} long, batch_start timestamp"
MANIFEST_SCHEMA = "version string, mark_epoch long, mark_batch_start timestamp"
VIEW_SCHEMA = "primarytype string, count long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame | None:
    """A store table read with its known schema (no footer scan); None if not written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


def committed_marks(spark: SparkSession, root: str) -> tuple:
    """The newest committed micro-batch and the newest arrival batch; nulls before the first commit."""
    commits = _read(spark, f"{root}/commits", COMMITS_SCHEMA)
    return (None, None) if commits is None else tuple(commits.agg(F.max(EPOCH), F.max("batch_start")).first())


def _committed_only(df: DataFrame, root: str) -> DataFrame:
    """Rows of committed micro-batches. They run one after another, so these are all up to the newest one."""
    newest = committed_marks(df.sparkSession, root)[0]
    return df.where(F.col(EPOCH) <= F.lit(-1 if newest is None else newest))


def master_table(spark: SparkSession, root: str) -> DataFrame:
    master = _read(spark, f"{root}/master", MASTER_SCHEMA)
    if master is None:
        return spark.createDataFrame([], "batch_start timestamp, " + ", ".join(f"{c} string" for c in MASTER_COLUMNS))
    return _committed_only(master, root).select("batch_start", *MASTER_COLUMNS)


def speed_rows(spark: SparkSession, root: str) -> DataFrame:
    """All committed speed counts, also those that a batch view covers by now."""
    speed = _read(spark, f"{root}/speed", SPEED_SCHEMA)
    return spark.createDataFrame([], SPEED_SCHEMA) if speed is None else _committed_only(speed, root)


def speed_view(spark: SparkSession, root: str) -> DataFrame:
    """Per arrival batch and type, the speed-layer count of what the newest batch view does not cover."""
    return live_speed_rows(spark, root).groupBy("batch_start", "primarytype").agg(
        F.sum("count").cast("long").alias("count"))


def rebuild_batch_view(spark: SparkSession, root: str, marks: tuple | None = None) -> dict:
    """Recount all committed master rows into a new view version and expire what it covers; returns its mark.

    The mark is the newest committed micro-batch and arrival batch, as in ``marks`` where the caller has just read them.
    """
    mark_epoch, mark_bs = marks or committed_marks(spark, root)
    if mark_epoch is None:
        raise RuntimeError("nothing is committed yet")
    master = _read(spark, f"{root}/master", MASTER_SCHEMA)
    covered = master.filter((F.col(EPOCH) <= mark_epoch) & (F.col("batch_start") <= F.lit(mark_bs)))
    view = covered.groupBy("primarytype").agg(F.count(F.lit(1)).alias("count"))
    version = f"{mark_epoch}_{int(mark_bs.timestamp())}"
    view.write.mode("overwrite").parquet(f"{root}/views/version={version}")
    spark.createDataFrame([(version, mark_epoch, mark_bs)], MANIFEST_SCHEMA).write.mode("append").parquet(f"{root}/manifest")
    report("batch view mark", (mark_epoch, mark_bs))
    return {"version": version, "mark_epoch": mark_epoch, "mark_batch_start": mark_bs}


def newest_mark(spark: SparkSession, root: str) -> dict | None:
    """Version and mark of the newest complete batch view; None if there is none yet."""
    manifest = _read(spark, f"{root}/manifest", MANIFEST_SCHEMA)
    row = manifest and manifest.orderBy(F.col("mark_epoch").desc(), F.col("mark_batch_start").desc()).first()
    return row.asDict() if row else None


def batch_view(spark: SparkSession, root: str, mark: dict | None = None) -> DataFrame:
    """The newest batch view, or the one of a known ``mark``."""
    mark = mark or newest_mark(spark, root)
    if mark is None:
        return spark.createDataFrame([], VIEW_SCHEMA)
    return spark.read.schema(VIEW_SCHEMA).parquet(f"{root}/views/version={mark['version']}").select("primarytype", "count")


def live_speed_rows(spark: SparkSession, root: str, mark: dict | None = None) -> DataFrame:
    """Committed speed rows that the newest batch view, or the one of a known ``mark``, does not cover."""
    mark = mark or newest_mark(spark, root)
    rows = speed_rows(spark, root)
    if mark is None:
        return rows
    return rows.filter((F.col(EPOCH) > mark["mark_epoch"]) | (F.col("batch_start") > F.lit(mark["mark_batch_start"])))


def serving_view(spark: SparkSession, root: str, mark: dict | None = None) -> DataFrame:
    """Batch view plus the newer speed counts, per primary type.

    The mark is read once for both, so a rebuild that ends meanwhile cannot make a batch count twice or not at all.
    """
    mark = mark or newest_mark(spark, root)
    speed = speed_rows(spark, root) if mark is None else live_speed_rows(spark, root, mark)
    parts = speed.select("primarytype", "count")
    if mark is not None:
        parts = parts.unionByName(batch_view(spark, root, mark))
    return parts.groupBy("primarytype").agg(F.sum("count").cast("long").alias("count"))


def _ingested(spark: SparkSession, base_dir: str, job: str) -> str:
    root = new_run_dir(spark, job)
    run_ingest(stream_table(spark, base_dir, "incident_feed"), root)
    return root


def lambda_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The master table after the whole feed has been ingested and committed."""
    return master_table(spark, _ingested(spark, base_dir, "lambda_ingest"))


def lambda_speed_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Speed layer: per 60-second arrival batch, incidents per primary type."""
    return speed_view(spark, _ingested(spark, base_dir, "lambda_speed_view"))


def lambda_batch_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch layer: committed master rows recounted per primary type up to the high-water mark."""
    root = _ingested(spark, base_dir, "lambda_batch_view")
    rebuild_batch_view(spark, root)
    return batch_view(spark, root)


def lambda_serving_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Serving layer: newest batch view plus all newer speed-view counts."""
    root = _ingested(spark, base_dir, "lambda_serving_view")
    rebuild_batch_view(spark, root)
    return serving_view(spark, root)


def refresh_cycles(spark: SparkSession, feed: DataFrame, root: str, every: int = 10) -> DataFrame:
    """Replay the feed in arrival order: ingest ``every`` arrival batches, rebuild, serve; repeat.

    Arrival batches are the 60-second intervals holding at least one record. Each is
    a micro-batch of its own, with its own master rows, speed counts and commit; the writes of a cycle share their jobs.
    The view served after a cycle is written right away, so neither a plan nor the driver's memory grows with the number of cycles.
    """
    start = F.timestamp_seconds(F.floor(F.unix_micros("arrived_at") / F.lit(BATCH_SECONDS * 1_000_000)) * BATCH_SECONDS)
    feed.select(start.alias("batch_start")).distinct().write.parquet(f"{root}/arrivals")
    arrivals = spark.read.schema("batch_start timestamp").parquet(f"{root}/arrivals")
    parsed = master_rows(feed).persist(StorageLevel.MEMORY_AND_DISK)
    cycle, last = 0, None
    try:
        while True:
            later = arrivals if last is None else arrivals.where(F.col("batch_start") > F.lit(last))
            batches = [r[0] for r in later.orderBy("batch_start").limit(every).collect()]
            if not batches:
                break
            number = F.array_position(F.array(*map(F.lit, batches)), F.col("batch_start")) + (cycle * every - 1)
            last = batches[-1]
            arrived = parsed.where(F.col("batch_start").between(F.lit(batches[0]), F.lit(last))).withColumn(EPOCH, number)
            ingest_rows(arrived, root)
            marks = committed_marks(spark, root)
            if marks[0] is not None:
                mark = rebuild_batch_view(spark, root, marks)
                serving_view(spark, root, mark).coalesce(1).write.mode("overwrite").parquet(f"{root}/served/cycle={cycle}")
            cycle += 1
    finally:
        parsed.unpersist()
    served = _read(spark, f"{root}/served", f"{VIEW_SCHEMA}, cycle int")
    return (spark.createDataFrame([], f"{VIEW_SCHEMA}, cycle int") if served is None else served).select("cycle", "primarytype", "count")


def lambda_refresh_cycle(spark: SparkSession, base_dir: str) -> DataFrame:
    """Served counts after each cycle of ten ingested batches and a batch-view rebuild."""
    root = new_run_dir(spark, "lambda_refresh_cycle")
    return refresh_cycles(spark, read_table(spark, base_dir, "incident_feed"), root)


def _sql(body: str) -> str:
    from streamlens.plans.feed import FEED_LINES_SQL
    return FEED_LINES_SQL + body


LAMBDA_INGEST_SQL = _sql("""
SELECT to_timestamp(floor(epoch_us(arrived_at) / 60000000) * 60) AS batch_start, f[1] AS id, f[2] AS casenumber,
       f[3] AS date, f[4] AS block, f[5] AS iucr, f[6] AS primarytype, f[7] AS description FROM ok
""")

LAMBDA_SPEED_VIEW_SQL = _sql("""
SELECT to_timestamp(floor(epoch_us(arrived_at) / 60000000) * 60) AS batch_start, f[6] AS primarytype,
       count(*) AS count FROM ok GROUP BY ALL
""")

LAMBDA_TYPE_COUNTS_SQL = _sql("SELECT f[6] AS primarytype, count(*) AS count FROM ok GROUP BY ALL")

LAMBDA_REFRESH_CYCLE_SQL = _sql(""",
b AS (SELECT m, row_number() OVER (ORDER BY m) - 1 AS idx
      FROM (SELECT DISTINCT floor(epoch_us(arrived_at) / 60000000) AS m FROM incident_feed)),
c AS (SELECT CAST(b.idx // 10 AS INTEGER) AS cycle, ok.f[6] AS primarytype
      FROM ok JOIN b ON floor(epoch_us(ok.arrived_at) / 60000000) = b.m),
cy AS (SELECT DISTINCT CAST(idx // 10 AS INTEGER) AS cycle FROM b),
ty AS (SELECT primarytype, min(cycle) AS first FROM c GROUP BY primarytype)
SELECT cy.cycle, ty.primarytype,
       (SELECT count(*) FROM c WHERE c.cycle <= cy.cycle AND c.primarytype IS NOT DISTINCT FROM ty.primarytype) AS count
FROM cy JOIN ty ON ty.first <= cy.cycle
""")
