"""Next-word suggestions from the sentences: which words follow a word, and how often."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.rankings import top_n_per_group
from streamlens.plans.words import sentences


def following_words(texts: DataFrame, text: str = "sentence") -> DataFrame:
    """``word, next_word, pair_count``: how often each word stands right after another one.

    Words are the non-empty parts between spaces. Pairs are counted where the text
    is read, so a frequent pair moves once a task.
    """
    words = F.filter(F.split(text, " "), lambda w: w != "")
    pairs = F.arrays_zip(F.slice("words", 1, F.greatest(F.size("words") - 1, F.lit(0))).alias("word"),
                         F.slice("words", 2, F.greatest(F.size("words") - 1, F.lit(0))).alias("next_word"))
    return (texts.select(words.alias("words")).where(F.size("words") > 1).select(F.inline(pairs))
            .groupBy("word", "next_word").agg(F.count(F.lit(1)).alias("pair_count")))


def suggestions(pairs: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent followers of each word, with their share of all that follows it."""
    totals = pairs.groupBy("word").agg(F.sum("pair_count").alias("total"))
    return (top_n_per_group(pairs, "word", "next_word", "pair_count", n).join(totals, "word")
            .select("word", "rank", "next_word", "pair_count", (F.col("pair_count") / F.col("total")).alias("share")))


def next_word_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word of the sentences, the three words that most often follow it."""
    return suggestions(following_words(sentences(spark, base_dir)))


NEXT_WORD_SUGGESTIONS_SQL = """
WITH s AS (SELECT DISTINCT sentence_id, sentence FROM sentences),
w AS (SELECT list_filter(string_split(sentence, ' '), lambda x: x <> '') AS w FROM s),
p AS (SELECT unnest(w[:-2]) AS word, unnest(w[2:]) AS next_word FROM w WHERE len(w) > 1),
c AS (SELECT word, next_word, count(*) AS pair_count FROM p GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY word ORDER BY pair_count DESC, next_word) AS INTEGER) AS rank,
             pair_count / sum(pair_count) OVER (PARTITION BY word) AS share FROM c)
SELECT word, rank, next_word, pair_count, share FROM r WHERE rank <= 3
"""
