"""Quality rules: repetition limits and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed n-grams are compared: one of documents trusted as
good, one of the whole raw corpus. A document's score is the mean log ratio of
its n-grams; every document below a fixed threshold is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import hashed_ngrams, read_rows, text_bytes

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
GRAM, BITS = 3, 16
ADDING_TASKS = 32, 1  # add up the counts of all tasks in two steps
MIN_SCORE = -0.4
SYMBOLS = b"#*$%&|<>"
WHITE = b" \t\n\x0b\f\r"


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words inside windows of ``window`` words that occur at least twice in the text."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.uint64, len(words))
    n = len(ids) - window + 1
    # Rank windows of growing length exactly: (rank so far, next word) -> rank.
    rank = ids[:n]
    for k in range(1, window):
        rank = np.unique(rank * np.uint64(len(numbers)) + ids[k:n + k], return_inverse=True)[1].astype(np.uint64)
    again = np.bincount(rank.astype(np.int64))[rank.astype(np.int64)] > 1
    edge = np.zeros(len(ids) + 1, np.int64)
    edge[:n] += again
    edge[window:] -= again
    return int((np.cumsum(edge[:-1]) > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x.strip(WHITE)]
    return len(lines) - len(set(lines))


def gram_counts(docs: DataFrame) -> np.ndarray:
    """How often each hashed n-gram occurs in ``docs`` (``text``).

    A task sends all its counts as one row, and a few tasks add these rows up, so their number never depends on the text.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** BITS, np.int64)
        for batch in batches:
            for text in text_bytes(batch["text"]):
                total += np.bincount(hashed_ngrams(text, GRAM, BITS), minlength=2 ** BITS)
        yield from one_row(total)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(2 ** BITS, np.int64)
        for batch in batches:
            for counts in batch["counts"]:
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield from one_row(total)

    def one_row(total: np.ndarray) -> Iterator[pa.RecordBatch]:
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary())], ["counts"])

    counts = docs.select("text").mapInArrow(count, "counts binary")
    for tasks in ADDING_TASKS:
        counts = counts.repartition(tasks).mapInArrow(add, "counts binary")
    found = counts.first()
    return np.frombuffer(found["counts"], np.int64).astype(float) if found else np.zeros(2 ** BITS)


def fit(corpus: DataFrame, trusted: DataFrame) -> np.ndarray:
    """Log ratio of each hashed n-gram's share in ``trusted`` to its share in ``corpus``.

    Without trusted text there is no evidence against any document: all zero.
    """
    target, raw = gram_counts(trusted), gram_counts(corpus)
    if not target.sum():
        return np.zeros(2 ** BITS, np.float32)
    raw = np.maximum(raw, target)  # a copy of the target may be no part of the corpus
    prior = (raw + 0.5) / (raw + 0.5).sum()
    target = (target + 100 * prior) / (target.sum() + 100)  # unseen n-grams stay near the corpus
    return np.log(target / prior).astype(np.float32)


def judge(docs: DataFrame, ratios: np.ndarray, min_score: float = MIN_SCORE) -> DataFrame:
    """Columns of ``docs`` but ``text``, with its counts, ``score``, ``base_failed`` and ``kept``.

    Null text has no words and fails, like all texts under ``MIN_WORDS`` words.
    Whole texts are judged, each by itself, so repeated rows get equal results.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(ratios)  # one number a bucket
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    carried = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((len(batch), len(counts)), np.int64)
            score = np.zeros(len(batch))
            for i, text in enumerate(text_bytes(batch["text"])):
                words = text.split()
                chars = len(text.decode("utf-8", "replace")) - sum(text.count(c) for c in WHITE)
                symbols = sum(text.count(c) for c in SYMBOLS)
                rows[i] = len(words), chars, symbols, repeated_lines(text), repeated_words(words)
                at = hashed_ngrams(text, GRAM, BITS)
                score[i] = shipped.value[at].mean(dtype=float) if len(at) else 0.0
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), *map(pa.array, rows.T.copy()), pa.array(score)],
                                             [*carried, *counts, "score"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    found = docs.mapInArrow(run, ", ".join([schema, *(f"{c} long" for c in counts), "score double"]))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return found.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= min_score))


def trusted_documents(spark: SparkSession, base_dir: str, docs: DataFrame) -> DataFrame:
    """Texts of all ``docs`` that are labelled as good."""
    good = read_rows(spark, base_dir, "labels", "doc_id", "quality").where("quality = 1").select("doc_id")
    return docs.select("doc_id", "text").join(good.hint("merge"), "doc_id", "left_semi")


def quality_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, score and verdict of every document."""
    docs = read_rows(spark, base_dir, "documents", "doc_id", "text")
    found = judge(docs, fit(docs, trusted_documents(spark, base_dir, docs)))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "score")
