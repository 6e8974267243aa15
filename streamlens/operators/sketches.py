"""Frequent items in bounded memory, by Spark's mergeable frequent-items sketch."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TRACKED = 1_000_000  # Spark's own limit


def frequent_items(items: DataFrame, item: str, support: float, error: float,
                   name: str = "est_count") -> DataFrame:
    """Items with frequency at least ``support * N``, estimates within ``error * N``.

    Every item at or above the support is reported; nothing below
    ``support - 2 * error`` is. The sketch tracks ``5 / error`` items: its
    estimates are off by at most 3.5 / (tracked items) of N. It can track a
    million, so a smaller ``error`` than 0.000005 is refused.
    """
    listed, tracked = math.ceil(2 / support), math.ceil(5 / error)
    if tracked > MAX_TRACKED:
        raise ValueError(f"error must be at least {5 / MAX_TRACKED}")
    top = F.call_function("approx_top_k", F.col(item), F.lit(listed), F.lit(tracked))
    found = items.agg(top.alias("_top"), F.count(F.lit(1)).alias("_n")).select("_n", F.inline("_top"))
    return (found.where(F.col("count") >= (support - error) * F.col("_n"))
            .select(F.col("item").alias(item), F.col("count").alias(name)))
