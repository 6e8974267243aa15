"""Bounded rankings: latest entry per key, top-N, and merging partial rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.relational import top_k


def check_top_n(n: int) -> None:
    if n is None or n <= 0:
        raise ValueError("top size must be positive")


def valid_entries(df: DataFrame, key: str = "obj", count: str = "count") -> DataFrame:
    """Rows that can be ranked: a non-null key and a count of at least 0."""
    return df.filter(F.col(key).isNotNull() & (F.col(count) >= 0))


def invalid_entries(df: DataFrame, key: str = "obj", count: str = "count") -> DataFrame:
    return df.filter(F.col(key).isNull() | F.col(count).isNull() | (F.col(count) < 0))


def latest_entry(df: DataFrame, keys, order, carry) -> DataFrame:
    """One row per key: the row greatest in ``order`` (nulls lowest), with ``carry`` columns.

    A max over a struct, so it is a plain hash aggregate with map-side
    partial results; a hot key costs one partial row per task.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    fields = list(order) + [c for c in carry if c not in order]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    out = df.groupBy(*keys).agg(best)
    return out.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields])


def rank_top_n(entries: DataFrame, key: str, count: str, n: int, carry=(), rank: str = "rank",
               prune_zero: bool = True) -> DataFrame:
    """The ``n`` entries with the highest count (ties by key ascending), numbered from 1."""
    check_top_n(n)
    if prune_zero:
        entries = entries.filter(F.col(count) > 0)
    ranked = top_k(entries, [F.col(count).desc(), F.col(key).asc()], n, rank)
    return ranked.select(F.col(rank).cast("int"), key, count, *carry)


def top_n_per_group(entries: DataFrame, group, key: str, count: str, n: int, rank: str = "rank") -> DataFrame:
    """The best ``n`` entries of each group (planned with a per-task group limit first)."""
    check_top_n(n)
    group = [group] if isinstance(group, str) else list(group)
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(key).asc())
    return entries.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= n)


def merge_rankings(partials: DataFrame, key: str, count: str, n: int, order, carry=()) -> DataFrame:
    """Merge partial rankings: a key in several partials keeps its greatest entry by ``order``."""
    merged = latest_entry(partials, key, order, [count, *carry])
    return rank_top_n(merged, key, count, n, carry=carry, prune_zero=False)
