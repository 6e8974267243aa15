"""Exact top-k inner products with an impact-ordered, score-at-a-time index.

A block of vectors is indexed by dimension: postings (vector, value) in order of
their size, cut into segments. For a query, a segment's impact is at most its
weight in that dimension times the segment's largest value. Segments add to the
scores of their vectors by descending impact. That stops only when the impacts
left provably cannot lift any but a few vectors into the top k; those few are
then scored exactly. Queries go through the index in batches: one matrix product
adds, for each of them, all segments between two levels of impact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, written

TOP_K = 20
SCALE = 64
SEGMENTS = 4  # of a dimension
CHECKS = 0.08, 0.04, 0.02  # shares of the whole possible impact left when a proof is tried
BLOCK = 16_384  # vectors a block indexes, and queries that meet it at once, on average
BATCH = 64  # queries that go through an index together


class ImpactIndex:
    """Segmented postings of ``vectors`` (integers, rows x dimensions).

    A segment is stored as a row over all vectors, with 0 for those it does not hold.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors.astype(np.int64, copy=False)
        rows, dimensions = vectors.shape
        cuts = np.linspace(0, rows, min(SEGMENTS, rows) + 1).astype(int)
        self.segments = np.zeros((dimensions, len(cuts) - 1, rows), np.float32)
        self.largest = np.zeros((dimensions, len(cuts) - 1))
        for d, column in enumerate(self.vectors.T):
            for s, held in enumerate(np.split(np.argsort(-np.abs(column), kind="stable"), cuts[1:-1])):
                self.segments[d, s, held] = column[held]
                self.largest[d, s] = np.abs(column[held]).max()

    def top(self, queries: np.ndarray, own: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per query its own id repeated, and ids and scores of the ``k`` best vectors with other ids; equal scores go to the smaller id."""
        # Scores and impacts are shares of the most that the query could score.
        weights = queries / np.maximum(1, np.abs(queries) @ self.largest[:, 0])[:, None]
        impact = np.abs(weights)[:, :, None] * self.largest
        rounding = 2 * np.finfo(np.float32).eps * impact[0].size
        scores = np.where(self.ids == own[:, None], np.float32(-np.inf), np.float32(0))
        kth = max(0, len(self.ids) - k)
        above = np.inf
        for share in *CHECKS, 0:
            level = share / len(self.largest)
            added = np.where((impact > level) & (impact <= above), weights[:, :, None], 0).astype(np.float32)
            scores += added.reshape(len(added), -1) @ self.segments.reshape(-1, len(self.ids))
            # A vector has one posting a dimension, so the largest segment left bounds what the dimension may still add.
            slack = np.where(impact > level, 0, impact).max(axis=2).sum(axis=1) + rounding
            bar = np.partition(scores, kth, axis=1)[:, kth] - slack  # k vectors surely reach it
            possible = scores >= (bar - slack)[:, None]
            proven = (possible.sum(axis=1) <= max(2 * k, len(self.ids) // 16)) | (share == 0)
            for q in np.flatnonzero(proven):
                rows = np.flatnonzero(possible[q])
                rows = rows[self.ids[rows] != own[q]]
                exact = self.vectors[rows] @ queries[q]
                best = np.lexsort((self.ids[rows], -exact))[:k]
                yield np.full(len(best), own[q]), self.ids[rows[best]], exact[best]
            if proven.all():
                return
            queries, own, weights, impact, scores = (x[~proven] for x in (queries, own, weights, impact, scores))
            above = level


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = TOP_K, block: int = BLOCK) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's ``k`` best rows of ``vectors`` by inner product.

    Both inputs hold ``vec_id`` and ``v`` (array of integers of one length). A
    row never matches its own id; ties go to the smaller id; fewer than ``k``
    other rows are all returned. Vectors and queries fall into blocks of about
    ``block`` rows by a hash, every block of queries meets every block of
    vectors, and only the ``k`` best of a meeting leave it. Rows that repeat an
    id take part each; an empty side gives no rows.
    """
    def parts(df: DataFrame) -> int:
        return max(1, -(-df.count() // block))

    n_vectors, n_queries = parts(vectors), parts(queries)
    number = F.xxhash64("vec_id")
    left = (vectors.select("vec_id", "v", F.pmod(number, F.lit(n_vectors)).cast("int").alias("block"))
            .withColumn("queries", F.explode(F.sequence(F.lit(0), F.lit(n_queries - 1)))))
    right = (queries.select("vec_id", "v", F.pmod(number, F.lit(n_queries)).cast("int").alias("queries"))
             .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_vectors - 1)))))

    def meet(some: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [(np.empty(0, np.int64),) * 3]
        if len(some):
            index = ImpactIndex(some["vec_id"].to_numpy(), np.stack(some["v"].to_numpy()))
            for at in range(0, len(asked), BATCH):
                batch = asked.iloc[at:at + BATCH]
                found += index.top(np.stack(batch["v"].to_numpy()), batch["vec_id"].to_numpy(), k)
        return pd.DataFrame(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    keys = "block", "queries"
    best = (left.groupBy(*keys).cogroup(right.groupBy(*keys))
            .applyInPandas(meet, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth vector among all others, components in 64ths."""
    rows = read_rows(spark, base_dir, "embeddings", "vec_id", "embedding")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = written(rows.where("vec_id IS NOT NULL").where(F.coalesce(finite, F.lit(False)))
                     .select("vec_id", whole.alias("v")), "search")
    return top_matches(usable, usable.where("vec_id % 20 = 0"))
