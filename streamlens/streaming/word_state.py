"""Live word totals as stored state, and lookups answered from it.

Each micro-batch stores what it adds to the words' totals and the time from which that
counts, so a total holds for any moment, also when sentences arrive late. Layout under one folder:

- ``seen/``: ids of the sentences counted, by hour of emission. A batch is compared with its own hours
  only, so redelivered sentences count once without a growing state in memory;
- ``added/``: per word and emission time, the occurrences a micro-batch added;
- ``commits/``: a micro-batch counts only after both are written.

A replayed micro-batch replaces its own files. Lookups read committed additions, never sentences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.windows import as_of_counts, time_chunk
from streamlens.plans.words import lookup_totals, request_tokens, split_words
from streamlens.session import new_run_dir
from streamlens.sources.files import read_table
from streamlens.streaming.runner import EPOCH, commit, newest_commit, read_epochs, run_available, write_epoch
from streamlens.streaming.words import merge_streams, spout_streams


def first_deliveries(batch: DataFrame, epoch_id: int, seen_dir: str) -> DataFrame:
    """Rows of ``batch`` whose ``sentence_id`` no earlier micro-batch noted in ``seen_dir``, each once, with their ``hour``."""
    rows = batch.distinct().withColumn("hour", time_chunk("emitted_at", 3600))
    hours = [r[0] for r in rows.select("hour").distinct().collect()]  # one value an hour of emission
    seen = read_epochs(batch.sparkSession, seen_dir, "sentence_id long, hour long")
    earlier = seen.where((F.col(EPOCH) < epoch_id) & F.col("hour").isin(hours)).select("sentence_id")
    return rows.join(earlier, "sentence_id", "left_anti")


def totals_step(root: str):
    """``foreachBatch`` step: add the words of new sentences to the totals under ``root``."""
    def step(batch: DataFrame, epoch_id: int) -> None:
        fresh = first_deliveries(batch.select("sentence_id", "emitted_at", "sentence"), epoch_id, f"{root}/seen").persist()
        try:
            write_epoch(fresh.select("sentence_id", "hour"), epoch_id, f"{root}/seen", ["hour"])
            added = split_words(fresh, keep=("emitted_at",)).groupBy("word", F.col("emitted_at").alias("since"))
            write_epoch(added.agg(F.count(F.lit(1)).alias("added")), epoch_id, f"{root}/added")
            commit(batch.sparkSession, epoch_id, f"{root}/commits")
        finally:
            fresh.unpersist()
    return step


def run_totals(stream: DataFrame, root: str):
    """Count the words of arriving sentences into the state under ``root``; a restart goes on from there."""
    return run_available(stream.writeStream.foreachBatch(totals_step(root)), f"{root}/checkpoint", "word_state")


def committed_additions(spark: SparkSession, root: str) -> DataFrame:
    """``word, since, added`` of all committed micro-batches; a word's total at a time is the sum up to then."""
    added = read_epochs(spark, f"{root}/added", "word string, since timestamp, added long")
    return added.where(F.col(EPOCH) <= newest_commit(spark, f"{root}/commits")).select("word", "since", "added")


def answer_tokens(requests: DataFrame, additions: DataFrame) -> DataFrame:
    """Each token of ``requests`` with its word's total at request time; null when unseen by then."""
    probes = request_tokens(requests).withColumnRenamed("requested_at", "since")
    found = as_of_counts(additions, probes, "word", "since", amount="added")
    return found.select("request_id", "pos", "word", F.when(F.col("count") > 0, F.col("count")).alias("count"))


def _spout_totals(spark: SparkSession, base_dir: str, job: str) -> DataFrame:
    root = new_run_dir(spark, job)
    run_totals(merge_streams(*spout_streams(spark, base_dir)), root)
    return committed_additions(spark, root)


def word_count_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer word-list requests with each word's live total, null when unseen."""
    return answer_tokens(read_table(spark, base_dir, "word_requests"), _spout_totals(spark, base_dir, "word_count_lookup"))


def merged_word_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per request, the summed live totals of its words over the two merged spouts."""
    requests = read_table(spark, base_dir, "word_requests")
    return lookup_totals(answer_tokens(requests, _spout_totals(spark, base_dir, "merged_word_lookup")), requests)
