"""Language identification with error-correcting output codes.

Each language has a codeword. One binary n-gram classifier a bit tells the
languages whose bit is set from the others; a text goes to the codeword with the
least loss, bits weighted by how well their classifier separates. A text whose
second codeword is nearly as good is flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import hashed_ngrams, read_rows, written

UNKNOWN = "und"
TRAIN_DOCS = 5_000  # about so many labelled documents of each language are learned from
GRAM, BITS = 3, 16
AMBIGUOUS = 0.8  # a score below this flags the prediction
# Anything but letters counts as a space; bytes of other scripts stay.
LETTERS = bytes(c if c >= 128 or chr(c).isalpha() else 32 for c in range(256))


@dataclass
class LanguageModel:
    languages: list[str]
    code: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # n-gram buckets x bits: log-likelihood ratio of the bit's two sides
    trust: np.ndarray  # weight of each bit's loss


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """All distinct two-sided splits of up to 7 languages; for more, random balanced ones."""
    if languages <= 7:
        splits = np.arange(1, 2 ** max(0, languages - 1))
        bits = np.array([[s >> k & 1 for s in splits] for k in range(languages)])
        return bits.reshape(languages, len(splits)) * 2 - 1
    rng, width = np.random.default_rng(seed), int(np.ceil(12 * np.log2(languages)))
    half = np.arange(languages) % 2 * 2 - 1
    return max((np.stack([rng.permutation(half) for _ in range(width)], 1) for _ in range(50)),
               key=lambda code: -(code @ code.T - 2 * width * np.eye(languages)).max())


def grams(text: str) -> np.ndarray:
    return hashed_ngrams(b" " + text.lower().encode().translate(LETTERS) + b" ", GRAM, BITS)


def fit(labelled: DataFrame) -> LanguageModel:
    """Learn from ``labelled`` (``text, lang``), a bounded set of rows.

    Executors count n-grams per language; the driver gets one number a language
    and bucket. Rows without a language teach nothing.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"].to_pylist(), batch["lang"].to_pylist()):
                found.setdefault(lang, np.zeros(2 ** BITS, np.int64))
                found[lang] += np.bincount(grams(text), minlength=2 ** BITS)
        for lang, n in found.items():
            at = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(n[at])],
                                             ["lang", "gram", "n"])

    known = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    rows = (known.mapInArrow(count, "lang string, gram long, n long")
            .groupBy("lang", "gram").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(rows["lang"].unique())
    share = np.full((len(languages), 2 ** BITS), 0.1)
    share[[languages.index(x) for x in rows["lang"]], rows["gram"]] += rows["n"]
    share /= share.sum(1, keepdims=True)
    code = codewords(len(languages))
    weights = np.zeros((2 ** BITS, code.shape[1]), np.float32)
    trust = np.ones(code.shape[1])
    for k, side in enumerate(code.T):
        weights[:, k] = np.log(share[side > 0].mean(0)) - np.log(share[side < 0].mean(0))
        # Expected margin of the language that the classifier separates worst.
        trust[k] = max(0.05, (share @ weights[:, k] * side).min())
    return LanguageModel(languages, code, weights, trust / trust.sum())


def decode(margins: np.ndarray, model: LanguageModel) -> tuple[str, float]:
    """Nearest codeword by weighted logistic loss, and its share against all others."""
    loss = np.logaddexp(0, -model.code * margins) @ model.trust
    odds = np.exp(loss.min() - loss)
    return model.languages[int(loss.argmin())], float(1 / odds.sum())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row of ``docs`` (``doc_id, text``).

    Whole texts are read. Null texts and texts without a letter are ``und`` with
    score 0; so is every text if the model has seen no language.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vars(model))  # of fixed size for a set of languages

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = LanguageModel(**shipped.value)
        for batch in batches:
            found = []
            for text in batch["text"].to_pylist():
                if not known.languages or not any(map(str.isalpha, text or "")):
                    found.append((UNKNOWN, 0.0))
                    continue
                at = grams(text)
                total = sum(known.weights[at[i:i + 65536]].sum(0, dtype=float) for i in range(0, len(at), 65536))
                # Evidence grows with the text, but neighbouring n-grams overlap.
                found.append(decode(total / max(1.0, len(at) ** 0.5), known))
            lang, score = zip(*found) if found else ((), ())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(lang, pa.string()), pa.array(score, pa.float64()),
                 pa.array([s < AMBIGUOUS for s in score], pa.bool_())], ["doc_id", "lang_pred", "score", "ambiguous"])

    docs = docs.select("doc_id", "text")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def sample_of_each(labelled: DataFrame, rows: int) -> DataFrame:
    """About ``rows`` rows (``doc_id, lang``) of every language, or all where there are fewer.

    A hash of the id decides, so reruns agree and no language has to go through one task.
    """
    share = labelled.groupBy("lang").agg((rows / F.count(F.lit(1))).alias("_share"))
    return labelled.join(share, "lang").where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < F.col("_share") * 1_000_000).drop("_share")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_rows(spark, base_dir, "documents", "doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    labelled = read_rows(spark, base_dir, "documents", "doc_id", "lang").where("lang IS NOT NULL").where(fold != 2)
    sample = docs.join(written(sample_of_each(labelled, TRAIN_DOCS), "language"), "doc_id")
    found = identify(docs, fit(sample))
    return found.select("doc_id", F.coalesce(fold == 2, F.lit(False)).alias("held_out"),
                        "lang_pred", "score", "ambiguous")
