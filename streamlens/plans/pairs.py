"""Jobs over micro-batches of integer pairs ``(batch_id, tuple_pos, a, b)``.

``d = a + b`` is computed in 64 bits, so values near the 32-bit limit do not
wrap; it is null when either operand is null.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.operators.user import apply_combiner, apply_filter, apply_function, tap
from streamlens.sources.files import read_table


def pair_sum(a: str = "a", b: str = "b"):
    return F.col(a).cast("long") + F.col(b).cast("long")


def is_even(c: str = "a"):
    return (F.col(c) % 2) == 0


def _pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "number_pairs")


def with_pair_sum(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("d", pair_sum())


def pair_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every pair with ``d = a + b`` appended."""
    return with_pair_sum(_pairs(spark, base_dir))


PAIR_SUMS_SQL = """
SELECT batch_id, tuple_pos, a, b, CAST(a AS BIGINT) + CAST(b AS BIGINT) AS d FROM number_pairs
"""


def even_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.filter(is_even("a"))


def even_pair_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs whose first value is even (negative evens kept, null dropped)."""
    return even_pairs(_pairs(spark, base_dir))


EVEN_PAIR_FILTER_SQL = """
SELECT batch_id, tuple_pos, a, b FROM number_pairs WHERE a % 2 = 0
"""


def batch_totals(pairs: DataFrame) -> DataFrame:
    """Sum of the non-null ``d`` per batch; 0 for a batch without any."""
    return pairs.groupBy("batch_id").agg(
        F.coalesce(F.sum(pair_sum()), F.lit(0)).cast("long").alias("total"))


def batch_pair_sums(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per batch, the sum of ``d = a + b`` over its tuples (0 when no tuple has both values)."""
    return batch_totals(_pairs(spark, base_dir))


BATCH_PAIR_SUMS_SQL = """
SELECT batch_id, CAST(coalesce(sum(CAST(a AS BIGINT) + CAST(b AS BIGINT)), 0) AS BIGINT) AS total
FROM number_pairs GROUP BY batch_id
"""


def add_values(a: pd.Series, b: pd.Series) -> pd.Series:
    """Example user row function: the 64-bit sum of two columns (null if either is null)."""
    return a.astype("Int64") + b.astype("Int64")


def user_function_pair_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """``d`` appended by a user-supplied Python function; equals :func:`pair_sums`."""
    return apply_function(_pairs(spark, base_dir), add_values, ["a", "b"], "d", "long")


def keep_even(a: pd.Series) -> pd.Series:
    """Example user predicate: keep a row when its value is even."""
    return (a.astype("Int64") % 2) == 0


def user_filter_even(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs kept by a user-supplied predicate; equals :func:`even_pair_filter`."""
    return apply_filter(_pairs(spark, base_dir), keep_even, ["a"])


def add(x: int, y: int) -> int:
    """Example user combiner: addition (identity 0)."""
    return x + y


def user_combiner_batch_sum(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-batch total of ``d`` folded by a user-supplied combiner; equals :func:`batch_pair_sums`."""
    pairs = _pairs(spark, base_dir).select("batch_id", pair_sum().alias("d"))
    return apply_combiner(pairs, ["batch_id"], "d", 0, add, "total")


def tap_pairs(pairs: DataFrame):
    return tap(pairs, "number_pairs", {
        "rows": F.count(F.lit(1)),
        "null_a": F.count(F.when(F.col("a").isNull(), F.lit(1))),
        "null_b": F.count(F.when(F.col("b").isNull(), F.lit(1))),
    })


def tap_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number pairs passed through unchanged while ``rows``, ``null_a``, ``null_b`` are observed."""
    observed, _ = tap_pairs(_pairs(spark, base_dir))
    return observed


TAP_METRICS_SQL = "SELECT batch_id, tuple_pos, a, b FROM number_pairs"
