"""Counting, ranking, joining and sorting operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def project(df: DataFrame, columns=None) -> DataFrame:
    """``select *`` or the named columns."""
    return df if not columns else df.select(*columns)


def filter_rows(df: DataFrame, condition) -> DataFrame:
    return df.filter(condition)


def drop_nulls(df: DataFrame, columns) -> DataFrame:
    return df.dropna(subset=list(columns))


def filter_flags(df: DataFrame, flags, value: str = "true") -> DataFrame:
    """Keep rows where every flag column is exactly the text ``value``."""
    for f in flags:
        df = df.filter(F.col(f) == F.lit(value))
    return df


def derive(df: DataFrame, name: str, expr: Column) -> DataFrame:
    return df.withColumn(name, expr)


def count_rows(df: DataFrame, name: str = "count") -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def count_by(df: DataFrame, keys, name: str = "count") -> DataFrame:
    """Rows per key combination (null is a group); partial counts are combined map-side."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sum_by(df: DataFrame, keys, value: str, name: str | None = None) -> DataFrame:
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.groupBy(*keys).agg(F.sum(value).alias(name or value))


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union by column name, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def top_k(df: DataFrame, order, k: int, rank: str | None = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered ``rank`` from 1.

    Planned as a distributed top-k (each task keeps its best ``k``); only
    those candidates meet in one place, so the cost does not grow with input.
    """
    best = df.orderBy(*order).limit(k)
    if rank is None:
        return best
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def dense_positions(df: DataFrame, order, name: str = "pos") -> DataFrame:
    """Number all rows 1..n in ``order`` with no single-task bottleneck.

    Rows are range-partitioned and sorted; each partition's rows are numbered
    locally and shifted by the sizes of the partitions before it (a tiny
    table, broadcast by construction: one row per partition).
    """
    from pyspark import StorageLevel
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    # Both branches below read the numbered rows; persisting computes them once.
    # If blocks are lost they are recomputed identically (the range bounds come
    # from a seeded sample and keys are expected to be unique).
    tagged = sorted_df.withColumn("_id", F.monotonically_increasing_id()).persist(
        StorageLevel.MEMORY_AND_DISK)
    tagged = tagged.withColumn("_part", F.shiftright("_id", 33)).withColumn(
        "_local", F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)))
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    out = tagged.join(F.broadcast(offsets.select("_part", "_offset")), "_part")
    return out.withColumn(name, (F.col("_offset") + F.col("_local") + 1)).drop(
        "_id", "_part", "_local", "_offset")


def small_positions(df: DataFrame, order, name: str = "pos") -> DataFrame:
    """Number rows 1..n in ``order`` in one task; only for results bounded by a fixed
    dimension (offense categories, primary types), never for data-sized results."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def sort_rows(df: DataFrame, column: str, descending: bool = True) -> DataFrame:
    c = F.col(column)
    return df.orderBy(c.desc_nulls_last() if descending else c.asc_nulls_last())


def first_sorted(df: DataFrame, column: str, n: int = 5, tie_breakers=()) -> DataFrame:
    return df.orderBy(F.col(column).asc_nulls_last(), *tie_breakers).limit(n)


def join_lookup(facts: DataFrame, lookup: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Equi-join on ``key``; Spark broadcasts the lookup if its size in bytes is within the session's limit."""
    return facts.join(lookup, key, how)


def count_with_lookup(facts: DataFrame, lookup: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Count facts per non-null key, then left-join the lookup (unknown keys survive).

    Counting first shrinks the fact side to one row per key before the join.
    """
    counts = count_by(facts.filter(F.col(key).isNotNull()), key, name)
    return counts.join(lookup, key, "left")


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` rows, in no particular order."""
    return df.limit(n)


def drop_header(df: DataFrame, column: str, marker: str = "ID") -> DataFrame:
    """Drop rows whose ``column`` equals ``marker`` ignoring case (header lines loaded as data)."""
    return df.filter(~F.coalesce(F.upper(F.col(column)) == F.lit(marker.upper()), F.lit(False)))


def counts_as_text(df: DataFrame, column: str) -> DataFrame:
    """A count column carried as decimal text (as in messages)."""
    return df.withColumn(column, F.col(column).cast("string"))


def counts_from_text(df: DataFrame, column: str, type_name: str = "long") -> DataFrame:
    """Decimal text read back as a number; text that is not a number becomes null."""
    return df.withColumn(column, F.expr(f"try_cast(`{column}` AS {type_name})"))
