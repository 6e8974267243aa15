"""Micro-batch jobs over number pairs with restart-safe state.

Two queries share the input stream: one keeps a running tuple count per
``d = a + b`` as Spark-managed state (published as a changelog); the other
reports each micro-batch's partial sums per ``batch_id`` and its even tuples.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.plans.pairs import even_pairs, pair_sum
from streamlens.session import new_run_dir, report
from streamlens.sources.files import stream_table
from streamlens.streaming.runner import epoch_sink, latest_by_key, read_epochs, run_available, write_epoch


def run_pair_counts(stream: DataFrame, root: str):
    """Running tuple count per non-null ``d``, as state that survives restarts."""
    counts = stream.select(pair_sum().alias("d")).filter(F.col("d").isNotNull()) \
        .groupBy("d").agg(F.count(F.lit(1)).alias("tuple_count"))
    return run_available(counts.writeStream.outputMode("update").foreachBatch(epoch_sink(f"{root}/d_counts")),
                         f"{root}/checkpoint_counts", "pair_counts")


def report_batch(root: str):
    def step(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            if batch.isEmpty():
                return
            sums = batch.groupBy("batch_id").agg(F.coalesce(F.sum(pair_sum()), F.lit(0)).cast("long").alias("total"))
            write_epoch(sums, epoch_id, f"{root}/batch_sums")
            write_epoch(even_pairs(batch), epoch_id, f"{root}/even")
        finally:
            batch.unpersist()
    return step


def run_pair_reports(stream: DataFrame, root: str):
    return run_available(stream.writeStream.foreachBatch(report_batch(root)), f"{root}/checkpoint_reports",
                         "pair_reports")


def batch_sums(spark: SparkSession, root: str) -> DataFrame:
    """Per ``batch_id`` totals, summing the partials of every micro-batch."""
    return read_epochs(spark, f"{root}/batch_sums", "batch_id long, total long").groupBy("batch_id").agg(
        F.sum("total").cast("long").alias("total"))


def number_pair_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final tuple count per ``d`` after all micro-batches; batch sums and evens reported alongside."""
    root = new_run_dir(spark, "number_pair_state")
    run_pair_counts(stream_table(spark, base_dir, "number_pairs"), root)
    run_pair_reports(stream_table(spark, base_dir, "number_pairs"), root)
    report("batch sums", f"{batch_sums(spark, root).count()} in {root}/batch_sums")
    even = read_epochs(spark, f"{root}/even", "batch_id long, tuple_pos int, a int, b int")
    report("even tuples", f"{even.count()} in {root}/even")
    return latest_by_key(read_epochs(spark, f"{root}/d_counts", "d long, tuple_count long"), "d", ["tuple_count"])


NUMBER_PAIR_STATE_SQL = """
SELECT CAST(a AS BIGINT) + CAST(b AS BIGINT) AS d, count(*) AS tuple_count FROM number_pairs
WHERE a IS NOT NULL AND b IS NOT NULL GROUP BY 1
"""
