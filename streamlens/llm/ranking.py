"""Exact ranked text search with a ball tree over sparse document vectors.

A document is a vector of whole-number term weights, a query the set of its
terms, and a score their inner product. Documents of a batch form a tree of
balls, each known by its centre and radius. No document of a ball can score more
than its centre's score plus the radius times the query's length. The search opens
balls by that bound, highest first, and stops when the next one cannot hold
another of the best; at the leaves, scores are exact integers.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, text_bytes, written

TOP_K = 10
LEAF = 64  # documents of a ball that is not cut further
QUERY_CHARS = 1 << 24  # query text that one pass over the documents answers
# Letters, digits and everything beyond ASCII make terms; A-Z are lower-cased and other bytes end a term.
FOLD = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
ROUNDING = 1e-9  # far above the relative error of a bound in doubles


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(FOLD).split()


class Ball:
    """Documents ``rows`` with ``sizes`` terms each, laid end to end in ``terms`` and ``values``."""

    __slots__ = "rows", "sizes", "terms", "values", "centre_terms", "centre", "radius", "parts"

    def __init__(self, rows: np.ndarray, sizes: np.ndarray, terms: np.ndarray, values: np.ndarray, width: int):
        self.rows, self.sizes, self.terms, self.values = rows, sizes, terms, values
        centre = np.bincount(terms, values, width) / len(rows)
        self.centre_terms = np.flatnonzero(centre)
        self.centre = centre[self.centre_terms]
        squares = self.sums(values.astype(float) ** 2) + centre @ centre
        apart = squares - 2 * self.sums(values * centre[terms])
        self.radius = math.sqrt(max(0.0, (apart + ROUNDING * squares).max()))
        self.parts: list[Ball] = []
        if len(rows) > LEAF:
            far = self.dense(int(apart.argmax()), width)
            other = self.dense(int((self.sums(values.astype(float) ** 2) - 2 * self.sums(values * far[terms])).argmax()), width)
            order = np.argsort(self.sums(values * (far - other)[terms]), kind="stable")
            for half in np.array_split(order, 2):
                chosen = np.zeros(len(rows), bool)
                chosen[half] = True
                inside = np.repeat(chosen, sizes)
                self.parts.append(Ball(rows[chosen], sizes[chosen], terms[inside], values[inside], width))
            self.rows = self.sizes = self.terms = self.values = None  # the leaves hold the documents

    def sums(self, amounts: np.ndarray) -> np.ndarray:
        """Sum of ``amounts``, one for each term, over every document."""
        return np.add.reduceat(amounts, np.cumsum(self.sizes) - self.sizes)

    def dense(self, at: int, width: int) -> np.ndarray:
        end = int(self.sizes[:at + 1].sum())
        own = slice(end - int(self.sizes[at]), end)
        vector = np.zeros(width)
        vector[self.terms[own]] = self.values[own]
        return vector

    def bound(self, asked: np.ndarray, length: float) -> float:
        """No document inside scores more than this for the query marked in ``asked``."""
        return (self.centre @ asked[self.centre_terms] + length * self.radius) * (1 + ROUNDING) + 1


def search(tree: Ball, ids: np.ndarray, query: np.ndarray, width: int, k: int,
           best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """``best`` (ids, scores; best first) of the documents so far, with those of ``tree`` taken in."""
    asked = np.zeros(width, np.int64)
    asked[query] = 1
    length = math.sqrt(len(query))
    waiting = [(-tree.bound(asked, length), 0, tree)]
    opened = 0
    while waiting:
        bound, _, ball = heapq.heappop(waiting)
        bar = best[1][-1] if len(best[1]) == k else 1
        if -bound < bar:
            break
        for part in ball.parts:
            opened += 1
            heapq.heappush(waiting, (-part.bound(asked, length), opened, part))
        if not ball.parts:
            scores = ball.sums(asked[ball.terms] * ball.values)
            good = scores >= bar
            if good.any():
                found = np.concatenate((best[0], ids[ball.rows[good]])), np.concatenate((best[1], scores[good]))
                order = np.lexsort((found[0], -found[1]))[:k]
                best = found[0][order], found[1][order]
    return best


def query_parts(queries: DataFrame, chars: int, cut: int = 0) -> Iterator[DataFrame]:
    """``queries`` in parts of up to ``chars`` characters, cut by a hash of the id; a longer item stands alone."""
    size = queries.agg(F.sum(F.length("text")), F.count_distinct("item_id")).first()
    if (size[0] or 0) <= chars or size[1] < 2:
        yield queries
    else:
        side = F.shiftright(F.xxhash64("item_id"), cut).bitwiseAND(F.lit(1))
        for half in 0, 1:
            yield from query_parts(queries.where(side == half), chars, cut + 1)


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = TOP_K, query_chars: int = QUERY_CHARS) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best rows of ``docs`` for each item of ``queries``.

    ``docs`` holds ``doc_id`` (whole numbers) and ``text``, ``queries`` holds ``item_id`` and ``text``.
    Scores are those of BM25 in whole numbers, of documents that share a term
    with the item; equal scores go to the smaller id. Null and empty texts have
    no terms. Rows that repeat an item's id add their terms to it; items without an
    id are left out. Documents that repeat an id take part each; one without an id counts in the
    statistics only. Every pass over the documents answers a bounded amount of query text.
    """
    parts = [_ranked(docs, part, k) for part in query_parts(queries.where("item_id IS NOT NULL").select("item_id", "text"), query_chars)]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def _ranked(docs: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """``item_id, doc_id, score``: of every task, its ``k`` best documents for each item."""
    spark = docs.sparkSession
    items: dict = {}
    for item, text in queries.collect():  # bounded by query_parts
        items.setdefault(item, set()).update(terms_of((text or "").encode()))
    number = {term: i for i, term in enumerate(sorted(set().union(*items.values())))}
    width = len(number)
    known = spark.sparkContext.broadcast(number)

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value
        for batch in batches:
            sizes, terms, times = [], [], []
            for text in text_bytes(batch["text"]):
                words = terms_of(text)
                counts = Counter(map(number.get, words))
                counts.pop(None, None)
                sizes.append(len(words))
                terms.append(list(counts))
                times.append(list(counts.values()))
            yield pa.RecordBatch.from_arrays([batch["doc_id"].cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                                              pa.array(times, pa.list_(pa.int64()))], ["doc_id", "size", "terms", "times"])

    counted = written(docs.select("doc_id", "text").mapInArrow(
        count_terms, "doc_id long, size long, terms array<int>, times array<long>"), "ranking")
    n_docs, n_terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    weights = np.zeros(width, np.int64)
    for term, holders in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    queries_by_id = [(item, np.array(sorted(number[t] for t in terms), np.int64)) for item, terms in items.items() if terms]
    shared = spark.sparkContext.broadcast((weights, queries_by_id))

    def best_of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, asked = shared.value
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(asked)
        for batch in batches:
            sizes = batch["terms"].value_lengths().to_numpy()
            terms, times = batch["terms"].flatten().to_numpy(), batch["times"].flatten().to_numpy()
            slack = np.array([8 * (10 + 90 * size * n_docs // n_terms) for size in batch["size"].to_pylist()], np.int64)
            values = weights[terms] * (1_000_000_000 * times // (1000 * times + np.repeat(slack, sizes)))
            tree = Ball(np.arange(len(sizes)), sizes, terms, values, width)
            ids = batch["doc_id"].to_numpy()
            best = [search(tree, ids, query, width, k, so_far) for (_, query), so_far in zip(asked, best)]
        rows = [(item, doc, score) for (item, _), (docs, scores) in zip(asked, best) for doc, score in zip(docs.tolist(), scores.tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*rows) if rows else ((), (), ()))],
                                         ["item_id", "doc_id", "score"])

    usable = counted.where("doc_id IS NOT NULL AND size(terms) > 0")
    return usable.mapInArrow(best_of_task, "item_id long, doc_id long, score long")


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best, to find test passages in the corpus."""
    return rank_documents(read_rows(spark, base_dir, "documents", "doc_id", "text"),
                          read_rows(spark, base_dir, "benchmark", "item_id", "text"))
