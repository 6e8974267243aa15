"""Streaming word jobs: merged sentence streams, live totals, running counts, windows.

Redelivered sentences (same id and emission time) count once. Their ids are kept
as state without a time limit, so no sentence is lost, however late it arrives.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.functions.text import tokens
from streamlens.operators.windows import rolling_from_counts, running_count
from streamlens.plans.words import (SENTENCE_TOKENS_SQL_PREFIX, SLOT_SECONDS, SPOUTS, WINDOW_SLOTS,
                                    latest_counts_report, split_words)
from streamlens.session import new_run_dir
from streamlens.sources.files import MESSAGE_ID, stream_table
from streamlens.streaming.runner import (dedupe_stream, epoch_sink, is_missing, latest_by_key, read_epochs,
                                         run_available, write_epoch)


def merge_streams(*streams: DataFrame) -> DataFrame:
    """Positional union of streams of the same shape."""
    out = streams[0]
    for s in streams[1:]:
        out = out.union(s)
    return out


def spout_streams(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """The two sentence spouts, each read as its own stream."""
    return tuple(stream_table(spark, base_dir, "sentences").filter(F.col("source") == s) for s in SPOUTS)


def decode_text(df: DataFrame, column: str) -> DataFrame:
    """Message values as text: UTF-8 bytes are decoded, text is kept."""
    if dict(df.dtypes)[column] == "binary":
        return df.withColumn(column, F.col(column).cast("string"))
    return df


# ---- merged streams ------------------------------------------------------------------------

def run_merged_sentences(streams, out_dir: str, checkpoint: str) -> None:
    """Append every row of the merged streams to a Parquet folder (exactly once per row)."""
    merged = merge_streams(*streams).select("sentence_id", "source", "emitted_at", "sentence")
    run_available(merged.writeStream.format("parquet").option("path", out_dir).outputMode("append"),
                  checkpoint, "merged_sentences")


def merged_sentence_streams(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merge the two spout streams into one; every row kept with its multiplicity."""
    run = new_run_dir(spark, "merged_sentence_streams")
    run_merged_sentences(spout_streams(spark, base_dir), f"{run}/out", f"{run}/checkpoint")
    schema = "sentence_id long, source string, emitted_at timestamp, sentence string"
    try:
        return spark.read.schema(schema).parquet(f"{run}/out")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], schema)


MERGED_SENTENCE_STREAMS_SQL = """
SELECT sentence_id, source, emitted_at, sentence FROM sentences WHERE source IN ('spout_a', 'spout_b')
"""


# ---- live word totals ----------------------------------------------------------------------

def run_word_totals(streams, changelog_dir: str, checkpoint: str):
    """Merge, tokenize and keep a live total per word; each batch's updated totals go to a changelog."""
    merged = dedupe_stream(merge_streams(*streams), "sentence_id", "emitted_at")
    totals = split_words(merged).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return run_available(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(changelog_dir)),
                          checkpoint, "word_totals")


def totals_from_changelog(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Latest published total per word."""
    return latest_by_key(read_epochs(spark, changelog_dir, "word string, count long"), "word", ["count"])


def stream_word_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live word totals over the two merged spouts, read back from their changelog."""
    run = new_run_dir(spark, "stream_word_totals")
    run_word_totals(spout_streams(spark, base_dir), f"{run}/changelog", f"{run}/checkpoint")
    return totals_from_changelog(spark, f"{run}/changelog")


def run_source_totals(stream: DataFrame, changelog_dir: str, checkpoint: str):
    """Live totals per source and word; each batch's updated totals of all sources go to one changelog."""
    deduped = dedupe_stream(stream, "sentence_id", "emitted_at")
    totals = split_words(deduped, keep=("source",)).groupBy("source", "word").agg(F.count(F.lit(1)).alias("count"))
    return run_available(totals.writeStream.outputMode("update").foreachBatch(epoch_sink(changelog_dir)),
                         checkpoint, "source_totals")


def word_totals_by_source(spark: SparkSession, base_dir: str) -> DataFrame:
    """Live word totals per sentence source, to compare what the sources deliver."""
    run = new_run_dir(spark, "word_totals_by_source")
    run_source_totals(stream_table(spark, base_dir, "sentences"), f"{run}/changelog", f"{run}/checkpoint")
    changelog = read_epochs(spark, f"{run}/changelog", "source string, word string, count long")
    return latest_by_key(changelog, ["source", "word"], ["count"])


WORD_TOTALS_BY_SOURCE_SQL = SENTENCE_TOKENS_SQL_PREFIX + "SELECT source, word, count(*) AS count FROM t GROUP BY source, word"


# ---- running count, one output per input ---------------------------------------------------

def _committed_versions(spark: SparkSession, state_dir: str):
    try:
        return spark.read.parquet(f"{state_dir}/commits")
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return None


# Totals alternate between two slots: a batch reads the slot committed by the
# batch before it and rewrites the other, so state never exceeds two copies.
STATE_SLOTS = 2


def _slot_path(state_dir: str, slot: int) -> str:
    return f"{state_dir}/totals/slot={slot}"


def _prior_totals(spark: SparkSession, state_dir: str, epoch_id: int):
    """Totals committed by the newest batch before ``epoch_id``, and the slot they occupy."""
    commits = _committed_versions(spark, state_dir)
    if commits is None:
        return None, None
    row = commits.filter(F.col("version") < epoch_id).orderBy(F.col("version").desc()).first()
    if row is None:
        return None, None
    return spark.read.schema("word string, total long").parquet(_slot_path(state_dir, row["slot"])), row["slot"]


def running_count_batch(state_dir: str, out_dir: str, text: str = "sentence", ids=("sentence_id",), ts: str = "emitted_at"):
    """``foreachBatch`` step: number each token by its word's count so far, across batches.

    Totals before the batch come from the newest committed state version
    below this batch id, and the skew-split running count goes on from them. Output is keyed by the batch id and
    the new totals go to the slot the previous batch did not use, so a
    replayed batch rewrites the same files and committed state is never
    overwritten.
    """
    def step(batch: DataFrame, epoch_id: int) -> None:
        spark = batch.sparkSession
        batch = decode_text(batch, text).persist()
        try:
            if batch.isEmpty():
                return
            toks = split_words(batch, text, keep=(*ids, ts))
            order = [F.col(c) for c in (ts, *ids, "pos")]
            prior, prior_slot = _prior_totals(spark, state_dir, epoch_id)
            slot = 0 if prior_slot is None else (prior_slot + 1) % STATE_SLOTS
            counted = running_count(toks, "word", order, before=prior)
            messages = counted.select(*ids, "pos", F.col("word").alias("key"),
                                      F.col("running_count").cast("string").alias("value"))
            write_epoch(messages, epoch_id, out_dir)
            batch_totals = toks.groupBy("word").agg(F.count(F.lit(1)).alias("total"))
            if prior is not None:
                batch_totals = batch_totals.unionByName(prior).groupBy("word").agg(
                    F.sum("total").alias("total"))
            batch_totals.select("word", "total").write.mode("overwrite").parquet(_slot_path(state_dir, slot))
            spark.createDataFrame([(epoch_id, slot)], "version long, slot int").write.mode("append").parquet(
                f"{state_dir}/commits")
        finally:
            batch.unpersist()
    return step


def run_running_count(stream: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                      text: str = "sentence", ids=("sentence_id",), ts: str = "emitted_at"):
    """Emit every word occurrence with its running count; counts persist across restarts.

    ``ids`` and ``ts`` identify a sentence; redelivered ones count once.
    """
    deduped = dedupe_stream(stream.select(*ids, ts, text), ids, ts)
    return run_available(deduped.writeStream.foreachBatch(running_count_batch(state_dir, out_dir, text, ids, ts)),
                          checkpoint, "running_count")


def run_topic_count(messages: DataFrame, out_dir: str, state_dir: str, checkpoint: str):
    """Running word count over a topic's messages, as :func:`streamlens.sources.files.stream_topic` reads them.

    A message is known by its topic, partition and offset, and counted in order of its own time.
    """
    return run_running_count(messages, out_dir, state_dir, checkpoint, "value", tuple(MESSAGE_ID), "timestamp")


def read_running_counts(spark: SparkSession, out_dir: str, ids: dict[str, str] | None = None) -> DataFrame:
    """Count messages read back: the decimal text value parsed as a number.

    ``ids`` names the columns that identify a sentence, with their types.
    """
    ids = ids or {"sentence_id": "long"}
    schema = ", ".join(f"`{c}` {kind}" for c, kind in ids.items())
    return read_epochs(spark, out_dir, f"{schema}, pos int, key string, value string").select(
        *ids, "pos", F.col("key").alias("word"), F.col("value").cast("long").alias("running_count"))


def _running_count_run(spark: SparkSession, base_dir: str, job: str, source: str | None) -> str:
    run = new_run_dir(spark, job)
    stream = stream_table(spark, base_dir, "sentences")
    if source:
        stream = stream.filter(F.col("source") == source)
    run_running_count(stream, f"{run}/messages", f"{run}/state", f"{run}/checkpoint")
    return f"{run}/messages"


def topic_running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word occurrence over the sentence topic."""
    return read_running_counts(spark, _running_count_run(spark, base_dir, "topic_running_word_count", None))


def file_running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per word occurrence over the lines of the sentence file."""
    return read_running_counts(spark, _running_count_run(spark, base_dir, "file_running_word_count", "file"))


def latest_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest running count per word from the count stream, listed by word."""
    counts = read_running_counts(spark, _running_count_run(spark, base_dir, "latest_word_counts", None))
    latest = counts.groupBy("word").agg(F.max("running_count").alias("count"))
    return latest_counts_report(latest)


# ---- per-batch word counts -----------------------------------------------------------------

def run_batch_word_counts(stream: DataFrame, changelog_dir: str, checkpoint: str, seconds: int = 2):
    """Word counts per ``seconds``-wide batch of emission time, published as a changelog."""
    deduped = dedupe_stream(stream, "sentence_id", "emitted_at")
    toks = split_words(deduped, keep=("emitted_at",))
    counts = toks.groupBy(F.window("emitted_at", f"{seconds} seconds"), "word").agg(
        F.count(F.lit(1)).alias("count"))
    flat = counts.select(F.col("window.start").alias("batch_start"), "word", "count")
    return run_available(flat.writeStream.outputMode("update").foreachBatch(epoch_sink(changelog_dir)),
                          checkpoint, "batch_word_counts")


def batch_word_counts_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-2-second batch word counts of the sentence stream (not cumulative)."""
    run = new_run_dir(spark, "batch_word_counts_stream")
    run_batch_word_counts(stream_table(spark, base_dir, "sentences"), f"{run}/changelog", f"{run}/checkpoint")
    changelog = read_epochs(spark, f"{run}/changelog", "batch_start timestamp, word string, count long")
    return latest_by_key(changelog, ["batch_start", "word"], ["count"])


# ---- rolling counts on ticks ---------------------------------------------------------------

def run_slot_counts(stream: DataFrame, changelog_dir: str, checkpoint: str):
    """Word counts per 10-second slot, plus one presence row per slot holding a sentence."""
    deduped = dedupe_stream(stream, "sentence_id", "emitted_at")
    items = F.concat(
        F.transform(tokens("sentence"), lambda w: F.struct(F.lit("w").alias("kind"), w.alias("word"))),
        F.array(F.struct(F.lit("s").alias("kind"), F.lit("").alias("word"))))
    exploded = deduped.select("emitted_at", F.explode(items).alias("item")).select("emitted_at", "item.*")
    counts = exploded.groupBy(F.window("emitted_at", f"{SLOT_SECONDS} seconds"), "kind", "word").agg(
        F.count(F.lit(1)).alias("slot_count"))
    flat = counts.select(
        (F.unix_micros(F.col("window.start")) / F.lit(SLOT_SECONDS * 1_000_000)).cast("long").alias("slot"),
        "kind", "word", "slot_count")
    return run_available(flat.writeStream.outputMode("update").foreachBatch(epoch_sink(changelog_dir)),
                          checkpoint, "slot_counts")


def ticks_from_slot_changelog(spark: SparkSession, changelog_dir: str, n: int = WINDOW_SLOTS) -> DataFrame:
    """Rolling counts on every tick from the latest per-slot counts."""
    changelog = read_epochs(spark, changelog_dir, "slot long, kind string, word string, slot_count long")
    latest = latest_by_key(changelog, ["slot", "kind", "word"], ["slot_count"])
    last = latest.filter(F.col("kind") == "s").agg(F.max("slot")).first()[0]
    words = latest.filter(F.col("kind") == "w").select("word", "slot", "slot_count")
    table = rolling_from_counts(words, "word", "slot", "slot_count", n, -1 if last is None else last)
    return table.select(F.timestamp_seconds((F.col("tick") + 1) * SLOT_SECONDS).alias("tick_end"),
                        "word", "count")


def stream_rolling_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Streaming sliding-window word counts over six 10-second slots, zero reported once."""
    run = new_run_dir(spark, "stream_rolling_word_counts")
    run_slot_counts(stream_table(spark, base_dir, "sentences"), f"{run}/changelog", f"{run}/checkpoint")
    return ticks_from_slot_changelog(spark, f"{run}/changelog")
