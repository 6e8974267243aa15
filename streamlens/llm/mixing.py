"""Mix sources to target weights by cube-method balanced sampling.

Every source has a target number of words. A document of a source is taken
``floor(r)`` or ``floor(r) + 1`` times, where ``r`` is the source's target over
its size, so the fractional part of ``r`` is an inclusion probability. The cube
method moves those probabilities through the null space of two constraints (the
number of documents and the number of words), so both totals hold while almost
every document is decided. It runs in hashed groups of bounded size; the few
documents a group leaves open meet in the next level, until each source has one
small landing problem.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, word_count, written

SOURCE_WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
GROUP_ROWS = 4096  # documents a flight group holds on average
LANDING = 12  # documents of a source that the landing phase decides together
OPEN = 1e-9  # a probability this close to 0 or 1 is decided


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``source, source_size, docs, target`` per source of ``sizes`` (``source, size``).

    Sources in code-point order, null last, have the given weights in turn and
    share the total size. A target stops at ``max_repeats`` times its source's
    size; the excess goes to the others by weight. This is water filling: with
    caps sorted by cap over weight, those whose cap is reached below the common
    level are the capped ones. The windows hold one row per source.
    """
    per = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("docs"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    per = per.withColumn("weight", weight.cast("double"))
    per = per.withColumn("cap", F.col("source_size") * F.lit(float(max_repeats)))
    per = per.withColumn("level", F.col("cap") / F.col("weight"))
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    reached = Window.orderBy("level").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    per = (per.withColumn("total", F.sum("source_size").over(everything).cast("double"))
           .withColumn("weights", F.sum("weight").over(everything))
           .withColumn("filled", F.sum("cap").over(reached)
                       + F.col("level") * (F.col("weights") - F.sum("weight").over(reached))))
    capped = F.col("filled") <= F.col("total")
    rest = F.col("total") - F.sum(F.when(capped, F.col("cap")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(capped, 0.0).otherwise(F.col("weight"))).over(everything)
    target = F.when(capped, F.col("cap")).otherwise(rest * F.col("weight") / open_weight)
    return per.select("source", "source_size", "docs", target.alias("target"))


def balance(p: np.ndarray, size: np.ndarray, seed: int) -> np.ndarray:
    """Flight phase: decide all but at most two of the probabilities ``p``.

    Three open units at a time move along the one direction that keeps both
    their expected number and their expected total size, until one of them
    reaches 0 or 1 and the next unit takes its place.
    """
    p = p.astype(float).copy()
    rng = np.random.default_rng(seed)
    held: list[int] = []
    for i in range(len(p)):
        if not OPEN < p[i] < 1 - OPEN:
            p[i] = round(p[i])
            continue
        held.append(i)
        if len(held) < 3:
            continue
        a, b, c = held
        u = (size[b] - size[c], size[c] - size[a], size[a] - size[b])
        if not any(u):
            u = (1.0, -1.0, 0.0)
        up = min((1 - p[k]) / x if x > 0 else -p[k] / x for k, x in zip(held, u) if x)
        down = min(p[k] / x if x > 0 else (p[k] - 1) / x for k, x in zip(held, u) if x)
        step = up if rng.random() * (up + down) < down else -down
        for k, x in zip(held, u):
            p[k] = min(1.0, max(0.0, p[k] + step * x))
        for k in held:
            if not OPEN < p[k] < 1 - OPEN:
                p[k] = round(p[k])
        held = [k for k in held if OPEN < p[k] < 1 - OPEN]
    return p


def land(p: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Landing phase: round the last open units so that the total size stays closest.

    All combinations are tried; among equally close ones the number of units decides.
    """
    p = p.copy()
    left = np.flatnonzero((p > OPEN) & (p < 1 - OPEN))
    choices = np.arange(2 ** len(left))[:, None] >> np.arange(len(left)) & 1
    off_size = np.abs(choices @ size[left] - p[left] @ size[left])
    off_number = np.abs(choices.sum(1) - p[left].sum())
    p[left] = choices[np.lexsort((off_number, off_size))[0]]
    return p


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS,
                max_repeats: int = MAX_REPEATS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """How often the mix takes each document of ``docs`` (``doc_id, source, size``).

    Returns ``doc_id, source, size, source_size, target, copies`` with one row per
    input row; ``copies`` is 0 to ``max_repeats``. Equal rows form one unit and
    are taken equally often. A null size counts as 0, a null source is a source,
    and null ids are units like any others. Groups follow from hashes of the rows,
    so reruns agree whatever the partitioning. An empty input gives no rows.
    """
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    units = docs.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    targets = source_targets(docs, weights, max_repeats)
    same_source = F.col("u.source").eqNullSafe(F.col("t.source"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (units.alias("u").join(targets.alias("t"), same_source)
             .select("doc_id", "u.source", "size", "rows", "source_size", "target",
                     F.floor(ratio).cast("int").alias("base"), (ratio - F.floor(ratio)).alias("p"),
                     F.xxhash64("doc_id", "u.source", "size").alias("mark"),
                     F.ceil(F.col("docs") / group_rows).cast("long").alias("groups")))
    schema = units.schema

    def decide(rows: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: the units open at the end are then mostly small.
        rows = rows.assign(weight=rows["size"] * rows["rows"]).sort_values(["weight", "mark"], ascending=[False, True])
        p, weight = rows["p"].to_numpy(float).copy(), rows["weight"].to_numpy(float)
        last = rows["groups"].iloc[0] == 1
        flown = np.ones(len(p), bool)
        if last:  # documents of all sizes, so that their sums come close to any total
            flown[np.linspace(0, len(p) - 1, LANDING).astype(int)] = False
        p[flown] = balance(p[flown], weight[flown], int(rows["mark"].min()) & 0xFFFFFFFF)
        if last:
            p = land(p, weight)
        return rows.assign(p=p)[schema.names]

    done, todo = [], units
    while True:
        group = F.pmod(F.xxhash64("mark", "groups"), F.col("groups"))
        level = written(todo.withColumn("part", group).groupBy("source", "part").applyInPandas(decide, schema), "mix")
        is_open = F.col("p").between(OPEN, 1 - OPEN)
        done.append(level.where(~is_open))
        todo = (level.where(is_open)
                .withColumn("groups", F.ceil(F.col("groups") * 2 / group_rows).cast("long")))
        if todo.isEmpty():
            break
    taken = reduce(DataFrame.unionAll, done)
    copies = F.col("base") + F.round("p").cast("int")
    return (taken.withColumn("copies", copies)
            .withColumn("row", F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))))
            .select("doc_id", "source", "size", "source_size", "target", "copies"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words the mix takes from every document, with its source's size and target."""
    docs = read_rows(spark, base_dir, "documents", "doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_sources(docs).select("doc_id", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
