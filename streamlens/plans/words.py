"""Word jobs over the sentence streams, computed as batch tables.

A sentence row redelivered under the same ``sentence_id`` counts once.
Tokens follow the legacy splitter (:func:`streamlens.functions.text.tokens`).
Slots are 10-second intervals of ``emitted_at`` since the epoch (UTC).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.functions.text import tokens
from streamlens.operators.rankings import top_n_per_group
from streamlens.operators.relational import dense_positions
from streamlens.operators.sketches import frequent_items
from streamlens.operators.user import apply_table_function, apply_transform
from streamlens.operators.windows import as_of_counts, rolling_counts, running_count, slot_index
from streamlens.sources.files import read_table

SLOT_SECONDS = 10
WINDOW_SLOTS = 6
SPOUTS = ("spout_a", "spout_b")

# DuckDB prefix for oracle queries: deduplicated sentences and their tokens
# with the same splitting rules.
SENTENCE_TOKENS_SQL_PREFIX = """
WITH s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sentence_id ORDER BY emitted_at) AS _r
                          FROM sentences) WHERE _r = 1),
t0 AS (SELECT sentence_id, source, emitted_at,
              CASE WHEN sentence IS NULL THEN []
                   WHEN sentence <> '' AND rtrim(sentence, ' ') = '' THEN []
                   ELSE string_split(rtrim(sentence, ' '), ' ') END AS toks
       FROM s),
t AS (SELECT sentence_id, source, emitted_at, CAST(unnest(range(len(toks))) AS INTEGER) AS pos,
             unnest(toks) AS word FROM t0)
"""


SENTENCE_COLUMNS = ["sentence_id", "source", "emitted_at", "sentence"]


def sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentence rows, one per ``sentence_id``."""
    return dedupe_sentences(read_table(spark, base_dir, "sentences").select(*SENTENCE_COLUMNS))


def dedupe_sentences(df: DataFrame) -> DataFrame:
    """One row per sentence; redelivered copies are identical rows.

    A distinct over the (pruned) columns is a hash aggregate with map-side
    deduplication, where keeping one row per id would need a sort-based one.
    """
    return df.distinct()


def split_words(df: DataFrame, text: str = "sentence", keep=("sentence_id",)) -> DataFrame:
    """One row per token: the kept columns, ``pos`` (0-based) and ``word``."""
    return df.select(*keep, F.posexplode(tokens(text)).alias("pos", "word"))


def sentence_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sentences split into words on single spaces, one row per token."""
    return split_words(sentences(spark, base_dir))


SENTENCE_TOKENS_SQL = SENTENCE_TOKENS_SQL_PREFIX + "SELECT sentence_id, pos, word FROM t"


def running_word_counts(sentence_rows: DataFrame) -> DataFrame:
    """Each token with ``1 +`` the earlier occurrences of its word (by time, id, position)."""
    toks = split_words(sentence_rows, keep=("sentence_id", "emitted_at"))
    counted = running_count(toks, "word", [F.col("emitted_at"), F.col("sentence_id"), F.col("pos")])
    return counted.select("sentence_id", "pos", "word", F.col("running_count").cast("long"))


def word_running_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Batch running word count over all sentences."""
    return running_word_counts(sentences(spark, base_dir))


WORD_RUNNING_COUNT_SQL = SENTENCE_TOKENS_SQL_PREFIX + """
SELECT sentence_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY emitted_at, sentence_id, pos) AS running_count
FROM t
"""


def word_totals(sentence_rows: DataFrame) -> DataFrame:
    return split_words(sentence_rows).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def latest_counts_report(counts: DataFrame) -> DataFrame:
    """Words with their count, numbered by ascending byte order of the word."""
    ranked = dense_positions(counts, [F.col("word").asc()], "pos")
    return ranked.select(F.col("pos").cast("long"), "word", "count")


def batch_word_counts(sentence_rows: DataFrame, seconds: int = 2) -> DataFrame:
    """Word counts per ``seconds``-wide batch of ``emitted_at`` (not cumulative)."""
    toks = split_words(sentence_rows, keep=("emitted_at",))
    start = F.timestamp_seconds(F.floor(F.unix_micros("emitted_at") / F.lit(seconds * 1_000_000)) * seconds)
    return toks.groupBy(start.alias("batch_start"), "word").agg(F.count(F.lit(1)).alias("count"))


BATCH_WORD_COUNTS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """
SELECT to_timestamp(floor(epoch_us(emitted_at) / 2000000) * 2) AS batch_start, word, count(*) AS count
FROM t GROUP BY ALL
"""


def _slot_bounds(sentence_rows: DataFrame) -> tuple[int, int]:
    """First and last slot holding a sentence.

    Copies share their emission time, so raw (not deduplicated) rows give
    the same bounds from a one-column scan.
    """
    row = sentence_rows.agg(F.min(slot_index("emitted_at", SLOT_SECONDS)).alias("lo"),
                            F.max(slot_index("emitted_at", SLOT_SECONDS)).alias("hi")).first()
    return row["lo"], row["hi"]


def slotted_words(sentence_rows: DataFrame) -> DataFrame:
    toks = split_words(sentence_rows, keep=("emitted_at",))
    return toks.select("word", slot_index("emitted_at", SLOT_SECONDS).alias("slot"))


def _tick_end(tick: str = "tick"):
    return F.timestamp_seconds((F.col(tick) + 1) * SLOT_SECONDS).alias("tick_end")


def rolling_word_table(sentence_rows: DataFrame, n: int = WINDOW_SLOTS, raw_rows: DataFrame | None = None) -> DataFrame:
    _, last = _slot_bounds(sentence_rows if raw_rows is None else raw_rows)
    if last is None:
        return slotted_words(sentence_rows).select(
            F.lit(None).cast("long").alias("tick"), "word", F.lit(0).cast("long").alias("count")).limit(0)
    return rolling_counts(slotted_words(sentence_rows), "word", "slot", n, last)


def rolling_word_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word counts over the last six 10-second slots at every tick, a drop to zero reported once."""
    table = rolling_word_table(sentences(spark, base_dir), raw_rows=read_table(spark, base_dir, "sentences"))
    return table.select(_tick_end(), "word", "count")


ROLLING_WORD_COUNTS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """,
sl AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT) AS slot FROM t),
last AS (SELECT max(CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT)) AS l FROM s),
pc AS (SELECT word, slot, count(*) AS c FROM sl GROUP BY ALL),
sp AS (SELECT word, slot + o AS tick, CASE WHEN o < 6 THEN c ELSE 0 END AS v FROM pc, range(0, 7) r(o))
SELECT to_timestamp((tick + 1) * 10) AS tick_end, word, CAST(sum(v) AS BIGINT) AS count
FROM sp WHERE tick <= (SELECT l FROM last) GROUP BY tick, word
"""


def rolling_top_words(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The top ``k`` words of each tick over the last six slots (one minute)."""
    table = rolling_word_table(sentences(spark, base_dir),
                               raw_rows=read_table(spark, base_dir, "sentences")).filter(F.col("count") > 0)
    ranked = top_n_per_group(table, "tick", "word", "count", k)
    return ranked.select(_tick_end(), "rank", "word", "count")


ROLLING_TOP_WORDS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """,
sl AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT) AS slot FROM t),
last AS (SELECT max(CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT)) AS l FROM s),
pc AS (SELECT word, slot, count(*) AS c FROM sl GROUP BY ALL),
sp AS (SELECT word, slot + o AS tick, c AS v FROM pc, range(0, 6) r(o)),
g AS (SELECT tick, word, CAST(sum(v) AS BIGINT) AS count FROM sp WHERE tick <= (SELECT l FROM last) GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tick ORDER BY count DESC, word ASC) AS rank FROM g)
SELECT to_timestamp((tick + 1) * 10) AS tick_end, CAST(rank AS INTEGER) AS rank, word, count FROM r WHERE rank <= 5
"""


def slot_word_counts(spark: SparkSession, base_dir: str, n: int = WINDOW_SLOTS) -> DataFrame:
    """Per-slot and total word counts over the live slots; older slots are wiped."""
    rows = sentences(spark, base_dir)
    _, last = _slot_bounds(read_table(spark, base_dir, "sentences"))
    last = -1 if last is None else last
    live = slotted_words(rows).filter(F.col("slot").between(last - n + 1, last))
    per = live.groupBy("word", "slot").agg(F.count(F.lit(1)).alias("slot_count"))
    total = F.sum("slot_count").over(Window.partitionBy("word"))
    return per.select("word", F.timestamp_seconds(F.col("slot") * SLOT_SECONDS).alias("slot_start"),
                      "slot_count", total.alias("word_total"))


SLOT_WORD_COUNTS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """,
sl AS (SELECT word, CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT) AS slot FROM t),
last AS (SELECT max(CAST(floor(epoch_us(emitted_at) / 10000000) AS BIGINT)) AS l FROM s),
pc AS (SELECT word, slot, count(*) AS slot_count FROM sl
       WHERE slot BETWEEN (SELECT l FROM last) - 5 AND (SELECT l FROM last) GROUP BY ALL)
SELECT word, to_timestamp(slot * 10) AS slot_start, slot_count,
       CAST(sum(slot_count) OVER (PARTITION BY word) AS BIGINT) AS word_total FROM pc
"""


def request_tokens(requests: DataFrame) -> DataFrame:
    return requests.select("request_id", "requested_at", F.posexplode(tokens("args")).alias("pos", "word"))


def spout_occurrences(sentence_rows: DataFrame) -> DataFrame:
    merged = sentence_rows.filter(F.col("source").isin(*SPOUTS))
    return split_words(merged, keep=("emitted_at",)).select("word", "emitted_at")


def lookup_counts(sentence_rows: DataFrame, requests: DataFrame) -> DataFrame:
    """Each request token with its word's live total at request time (null when unseen)."""
    occ = spout_occurrences(sentence_rows).withColumnRenamed("emitted_at", "ts")
    probes = request_tokens(requests).withColumnRenamed("requested_at", "ts")
    counted = as_of_counts(occ, probes, "word", "ts")
    return counted.select("request_id", "pos", "word",
                          F.when(F.col("count") > 0, F.col("count")).alias("count"))


WORD_COUNT_LOOKUP_SQL = SENTENCE_TOKENS_SQL_PREFIX + """,
rq AS (SELECT request_id, requested_at,
              CASE WHEN args IS NULL THEN [] WHEN args <> '' AND rtrim(args, ' ') = '' THEN []
                   ELSE string_split(rtrim(args, ' '), ' ') END AS toks FROM word_requests),
rt AS (SELECT request_id, requested_at, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM rq)
SELECT rt.request_id, rt.pos, rt.word,
       (SELECT nullif(count(*), 0) FROM t WHERE t.source IN ('spout_a', 'spout_b') AND t.word = rt.word
        AND t.emitted_at <= rt.requested_at) AS count
FROM rt
"""


def lookup_totals(per_token: DataFrame, requests: DataFrame) -> DataFrame:
    """Per request, the sum of its tokens' totals in ``per_token`` (0 when none is known)."""
    sums = per_token.groupBy("request_id").agg(F.sum("count").alias("_t"))
    return requests.select("request_id").join(sums, "request_id", "left").select(
        "request_id", F.coalesce(F.col("_t"), F.lit(0)).cast("long").alias("total"))


MERGED_WORD_LOOKUP_SQL = SENTENCE_TOKENS_SQL_PREFIX + """,
rq AS (SELECT request_id, requested_at,
              CASE WHEN args IS NULL THEN [] WHEN args <> '' AND rtrim(args, ' ') = '' THEN []
                   ELSE string_split(rtrim(args, ' '), ' ') END AS toks FROM word_requests),
rt AS (SELECT request_id, requested_at, unnest(toks) AS word FROM rq),
c AS (SELECT rt.request_id,
             (SELECT count(*) FROM t WHERE t.source IN ('spout_a', 'spout_b') AND t.word = rt.word
              AND t.emitted_at <= rt.requested_at) AS n FROM rt)
SELECT r.request_id, CAST(coalesce((SELECT sum(n) FROM c WHERE c.request_id = r.request_id), 0) AS BIGINT) AS total
FROM word_requests r
"""


def split_on_spaces(text):
    """Example user table function: the words of ``text`` with their positions, legacy rules."""
    if text is None:
        return
    stripped = text.rstrip(" ")
    if text != "" and stripped == "":
        return
    for pos, word in enumerate(stripped.split(" ")):
        yield pos, word


def user_split_function(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request text turned into word rows by a user-supplied table function."""
    requests = read_table(spark, base_dir, "word_requests")
    return apply_table_function(requests, split_on_spaces, "args", ["request_id"],
                                "pos int, word string", name="split_request_words")


USER_SPLIT_FUNCTION_SQL = """
WITH rq AS (SELECT request_id,
              CASE WHEN args IS NULL THEN [] WHEN args <> '' AND rtrim(args, ' ') = '' THEN []
                   ELSE string_split(rtrim(args, ' '), ' ') END AS toks FROM word_requests)
SELECT request_id, CAST(unnest(range(len(toks))) AS INTEGER) AS pos, unnest(toks) AS word FROM rq
"""


def approx_word_frequencies(spark: SparkSession, base_dir: str, support: float = 0.001,
                            error: float = 0.00005) -> DataFrame:
    """Frequent words with bounded-memory summaries; estimates within ``error * N``."""
    toks = split_words(sentences(spark, base_dir))
    return frequent_items(toks, "word", support, error)


def words_with_positions(batch: pd.DataFrame) -> pd.DataFrame:
    """Example external stage: each sentence's words, one output row per word."""
    rows = []
    for sid, text in zip(batch["sentence_id"], batch["sentence"]):
        for pos, word in split_on_spaces(text) or ():
            rows.append((sid, pos, word))
    return pd.DataFrame(rows, columns=["sentence_id", "pos", "word"])


def python_stage_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every sentence from a user-written Python function run batch by batch."""
    return apply_transform(sentences(spark, base_dir).select("sentence_id", "sentence"),
                           words_with_positions, "sentence_id long, pos int, word string")


def external_script_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Run a user-written external script as a stage that turns each sentence into word rows."""
    import os
    from streamlens import scripts
    from streamlens.operators.user import run_script, script_command
    script = os.path.join(os.path.dirname(scripts.__file__), "split_sentences.py")
    return run_script(sentences(spark, base_dir), script_command(script), ["sentence"],
                      "sentence_id long, pos int, word string", raw_inputs=["sentence_id"])


STREAM_WORD_TOTALS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """
SELECT word, count(*) AS count FROM t WHERE source IN ('spout_a', 'spout_b') GROUP BY word
"""

FILE_RUNNING_WORD_COUNT_SQL = SENTENCE_TOKENS_SQL_PREFIX + """
SELECT sentence_id, pos, word,
       row_number() OVER (PARTITION BY word ORDER BY emitted_at, sentence_id, pos) AS running_count
FROM t WHERE source = 'file'
"""

LATEST_WORD_COUNTS_SQL = SENTENCE_TOKENS_SQL_PREFIX + """
SELECT row_number() OVER (ORDER BY word) AS pos, word, count(*) AS count FROM t GROUP BY word
"""
