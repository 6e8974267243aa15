"""Running streaming queries and writing replay-safe micro-batch output.

Every sink here is idempotent per micro-batch: output is written into a
partition named by the batch id with dynamic partition overwrite, so a batch
replayed after a failure replaces its own rows instead of adding them.
"""

from __future__ import annotations

from typing import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

EPOCH = "micro_batch"


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    The query name gets a unique suffix, so concurrent runs of one job never collide.
    """
    if name:
        import uuid
        writer = writer.queryName(f"{name}_{uuid.uuid4().hex[:8]}")
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"streaming query failed: {query.exception()}")
    return query


def is_missing(error: AnalysisException) -> bool:
    """True if a read failed because nothing has been written to its path yet."""
    return error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def write_epoch(df: DataFrame, epoch_id: int, path: str, extra_partitions=()) -> None:
    """Write one micro-batch under ``micro_batch=<epoch_id>``, replacing that partition on replay."""
    write_epochs(df.withColumn(EPOCH, F.lit(epoch_id).cast("long")), path, extra_partitions)


def write_epochs(df: DataFrame, path: str, extra_partitions=()) -> None:
    """Write rows that name their own ``micro_batch``; the partitions they fill are replaced."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(EPOCH, *extra_partitions).parquet(path))


def epoch_sink(path: str, transform: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) micro-batch with :func:`write_epoch`."""
    def sink(df: DataFrame, epoch_id: int) -> None:
        out = transform(df, epoch_id) if transform else df
        write_epoch(out, epoch_id, path)
    return sink


def read_epochs(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A sink folder written by :func:`write_epoch`; empty (with ``schema``) if nothing was written."""
    try:
        return spark.read.schema(f"{schema}, {EPOCH} long").parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], f"{schema}, {EPOCH} long")


def commit(spark: SparkSession, epoch_id: int, path: str) -> None:
    """Note that all output of micro-batch ``epoch_id`` is written."""
    spark.createDataFrame([(epoch_id,)], "epoch long").coalesce(1).write.mode("append").parquet(path)


def newest_commit(spark: SparkSession, path: str, before: int | None = None) -> int:
    """The newest micro-batch noted by :func:`commit` (and under ``before``); -1 if there is none.

    Micro-batches run one after another, so all up to that one are committed.
    """
    try:
        commits = spark.read.schema("epoch long").parquet(path)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return -1
    found = (commits if before is None else commits.where(F.col("epoch") < before)).agg(F.max("epoch")).first()[0]
    return -1 if found is None else found


def latest_by_key(changelog: DataFrame, keys, values, version: str = EPOCH) -> DataFrame:
    """The newest value of each key in a changelog (``max_by`` over the batch id)."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    best = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(version)).alias("_v")
    return changelog.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def dedupe_stream(stream: DataFrame, ids, ts: str) -> DataFrame:
    """Drop redelivered copies (same ids and event time), whenever they arrive."""
    ids = [ids] if isinstance(ids, str) else list(ids)
    return stream.dropDuplicates([*ids, ts])


__all__ = ["EPOCH", "run_available", "is_missing", "write_epoch", "write_epochs", "epoch_sink", "read_epochs",
           "commit", "newest_commit", "latest_by_key", "dedupe_stream"]
