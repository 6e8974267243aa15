"""Toxicity by weak supervision.

Lexicons mined from labelled documents and simple patterns vote on documents.
A generative label model estimates each voter's accuracy, and how far voters
repeat each other, from their agreement; its posterior labels train a linear
classifier over the same terms, which scores every document.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import bounded_sample, read_rows

TRAIN_DOCS = 4_000  # at most so many labelled documents of each class are learned from
STEMS = range(3, 9)  # a word's first so many letters are terms of their own
CANDIDATES = 2_000  # terms most typical of toxic documents, from which lexicons are chosen
MIN_DOCS = 4  # toxic documents that a term must occur in
COVER = 3  # terms wanted for each toxic document
ALIKE = 0.7  # terms that share so much of their documents count as one
VOTERS = 12  # lexicons that the chosen terms are dealt to
LABEL_TRUST = 0.98
THRESHOLD = 0.7
WORDS = re.compile(r"[^\W\d_]+")


def terms(text: str | None, stems: Iterable[int] = STEMS) -> set[str]:
    """Distinct lower-case words of the whole text and, as ``stem-``, their beginnings."""
    words = set(WORDS.findall((text or "").lower()))
    return words.union(*({w[:n] + "-" for w in words if len(w) >= n} for n in stems))


def patterns(text: str | None) -> list[bool]:
    """Votes that need no lexicon: shouting, runs of exclamation marks, an insult's usual frame."""
    text = text or ""
    return [text.isupper(), text.count("!!") > 2, any(x in text for x in (" you are a", " you're a", "You are a", "You're a"))]


def typical_terms(sample: DataFrame) -> list[str]:
    """Terms of ``sample`` (``text, toxic``) that are most typical of toxic documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = Counter(), Counter()
            for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
                found[toxic].update(terms(text))
            for toxic, n in enumerate(found):
                yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64()),
                                                  pa.array([toxic] * len(n), pa.int64())], ["term", "n", "toxic"])

    bad = F.sum(F.col("n") * F.col("toxic"))
    counts = (sample.mapInArrow(count, "term string, n long, toxic long").groupBy("term")
              .agg(bad.alias("bad"), (F.sum("n") - bad).alias("good")))
    odds = F.log((F.col("bad") + 0.5) / (F.col("good") + 0.5)) * F.sqrt("bad")
    rows = counts.where(F.col("bad") >= MIN_DOCS).orderBy(odds.desc(), F.length("term").desc(), "term").limit(CANDIDATES).collect()
    return [r["term"] for r in rows if r["bad"] > r["good"]]


def find_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """Columns of ``docs`` but ``text``, with ``found``: numbers of the terms and patterns in the text."""
    shipped = docs.sparkSession.sparkContext.broadcast({t: i for i, t in enumerate(vocabulary)})
    carried = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = shipped.value
        known = number.keys()
        stems = {len(t) - 1 for t in known if t[-1] == "-"}
        for batch in batches:
            found = [sorted(number[t] for t in terms(text, stems) & known)
                     + [len(number) + k for k, vote in enumerate(patterns(text)) if vote]
                     for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in carried), pa.array(found, pa.list_(pa.int32()))],
                                             [*carried, "found"])

    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in carried)
    return docs.mapInArrow(run, f"{schema}, found array<int>")


def choose_terms(has: np.ndarray, toxic: np.ndarray) -> list[int]:
    """Fewest terms so that each toxic document has ``COVER`` of them, if it can.

    Copies of one document share its rare words; once terms that many documents
    have cover it, those words are not needed and do not become a lexicon.
    """
    need = np.where(toxic, COVER, 0)
    against = has[~toxic].sum(0)
    open_to = np.ones(has.shape[1], bool)
    chosen: list[int] = []
    while True:
        gain = np.where(open_to, has[need > 0].sum(0) - against, 0)
        if not gain.size or gain.max() < MIN_DOCS:
            return chosen
        best = int(gain.argmax())
        chosen.append(best)
        both = has[has[:, best]].sum(0)
        open_to &= both < ALIKE * np.maximum(has.sum(0), has[:, best].sum())
        need = need - has[:, best]


def label_model(votes: np.ndarray, label: np.ndarray, steps: int = 30) -> np.ndarray:
    """Posterior probability of toxicity of each row of ``votes`` (documents x voters).

    Expectation maximisation over each voter's rate of firing in either class.
    The given label is one more voter, of the fixed accuracy ``LABEL_TRUST``, so
    that the classes stay those that the labels mean. A silent voter abstains: no
    lexicon knows every insult. Voters that fire together on clean documents share their evidence.
    """
    prior = label.mean()
    post = label.astype(float)
    told = np.log(LABEL_TRUST / (1 - LABEL_TRUST)) * (2 * post - 1)
    votes = votes.astype(float)
    for _ in range(steps):
        rates = [(votes.T @ w + 0.5) / (w.sum() + 1) for w in (post, 1 - post)]
        rest = (votes - rates[1]) * np.sqrt(1 - post)[:, None]  # joint false alarms are what misleads
        spread = np.sqrt((rest ** 2).sum(0)) + 1e-3
        tied = np.clip((rest.T @ rest) / np.outer(spread, spread), 0, 1)
        np.fill_diagonal(tied, 0)
        share = 1 / (1 + np.where(tied > 0.3, tied, 0).sum(0))
        odds = np.log(prior / (1 - prior)) + told + votes @ (share * np.log(rates[0] / rates[1]))
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def linear_classifier(has: np.ndarray, target: np.ndarray, steps: int = 25, ridge: float = 0.003) -> np.ndarray:
    """Weights, the constant last, of a logistic regression on soft labels (Newton's method)."""
    x = np.hstack([has.astype(float), np.ones((len(has), 1))])
    keep = np.append(np.full(has.shape[1], ridge), 1e-6)
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - target) + keep * w
        bend = (x.T * np.maximum(p * (1 - p), 1e-6)) @ x + np.diag(keep)
        w = w - np.clip(np.linalg.solve(bend, slope), -2, 2)
    return w


def fit(sample: DataFrame) -> tuple[list[str], np.ndarray]:
    """Terms and classifier weights learned from ``sample`` (``text, toxic``), a bounded set of rows.

    The driver sees only which candidate terms each sampled document has. Without
    toxic documents there are no terms and every score is 0.
    """
    candidates = typical_terms(sample)
    rows = find_terms(sample.select("text", "toxic"), candidates).toPandas()
    toxic = rows["toxic"].to_numpy(bool)
    if not toxic.any():
        return [], np.array([0.0] * len(patterns("")) + [-30.0])
    has = np.zeros((len(rows), len(candidates) + len(patterns(""))), bool)
    for i, found in enumerate(rows["found"]):
        has[i, found] = True
    chosen = choose_terms(has[:, :len(candidates)], toxic)
    lexicons = [has[:, chosen[k::VOTERS]].any(1) for k in range(min(VOTERS, len(chosen)))]
    pattern_votes = has[:, len(candidates):]
    post = label_model(np.column_stack([*lexicons, pattern_votes]), toxic)
    # Clean documents held just short of certain: one plain term is then enough to tell a toxic one.
    weights = linear_classifier(np.hstack([has[:, chosen], pattern_votes]), np.clip(post, 0.02, 1))
    return [candidates[k] for k in chosen], weights


def score(docs: DataFrame, model: tuple[list[str], np.ndarray], threshold: float = THRESHOLD) -> DataFrame:
    """Columns of ``docs`` but ``text``, with ``score`` (0 to 1) and ``predicted`` (0 or 1).

    Whole texts are read; null and empty ones get the score of a text without any term.
    """
    vocabulary, weights = model
    found = find_terms(docs, vocabulary)
    each = F.array(*[F.lit(float(w)) for w in weights[:-1]])
    total = F.aggregate("found", F.lit(float(weights[-1])), lambda s, k: s + F.element_at(each, k + 1))
    found = found.withColumn("score", 1 / (1 + F.exp(-total))).drop("found")
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labelled ones."""
    docs = read_rows(spark, base_dir, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 3
    labels = read_rows(spark, base_dir, "labels", "doc_id", F.col("toxic").cast("long").alias("toxic")).where(fold != 1)
    picked = [bounded_sample(labels.where(F.col("toxic") == k), TRAIN_DOCS) for k in (0, 1)]
    sample = docs.join(F.broadcast(picked[0].unionAll(picked[1])), "doc_id").select("text", "toxic")
    return score(docs, fit(sample)).select("doc_id", F.coalesce(fold == 1, F.lit(False)).alias("held_out"),
                                           "score", "predicted")
