"""Window operators: running counts, as-of counts, sliding and slot counts, mark spans.

A key may hold a large share of all rows (a very common word, a hot code),
so running and as-of counts never send all rows of one key to one task. They
cut the rows, sorted by key and then by the caller's order, into ranges of about
equal size. A range is counted on its own and shifted by what earlier ranges hold
of the same key, a table of one row per key and range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.session import new_run_dir


def time_chunk(ts: str, seconds: int) -> Column:
    """Index of the ``seconds``-wide interval holding ``ts`` (UTC epoch aligned)."""
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(seconds * 1_000_000)).cast("long")


def _in_ranges(rows: DataFrame, key: str, order) -> DataFrame:
    """``rows`` sorted by ``key`` and ``order``, with their range ``_part`` and a rising ``_id``.

    Written once, because a second run of the sort could choose other ranges.
    """
    spark = rows.sparkSession
    ranged = (rows.repartitionByRange(F.col(key), *order).sortWithinPartitions(F.col(key), *order)
              .withColumn("_id", F.monotonically_increasing_id())
              .withColumn("_part", F.shiftright("_id", 33)))
    path = f"{new_run_dir(spark, 'ranges')}/rows"
    ranged.write.parquet(path)
    return spark.read.schema(ranged.schema).parquet(path)


def _earlier_ranges(key: str, amount: str) -> Column:
    """Sum of ``amount`` over the key's earlier ranges."""
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(amount).over(earlier), F.lit(0))


def _join_ranges(ranged: DataFrame, per_range: DataFrame, key: str, value: str) -> DataFrame:
    """Attach ``value`` of each row's key and range; a null key is a key."""
    right = per_range.select(F.col(key).alias("_rk"), F.col("_part").alias("_rp"), value)
    return ranged.join(right, ranged[key].eqNullSafe(F.col("_rk")) & (ranged["_part"] == F.col("_rp"))).drop("_rk", "_rp")


def running_count(events: DataFrame, key: str, order, name: str = "running_count",
                  before: DataFrame | None = None) -> DataFrame:
    """Each row numbered 1, 2, 3, ... among the rows of its ``key`` in ``order``.

    ``before`` holds ``(key, total)``: rows of the key counted earlier, from which
    its numbers go on. ``order`` should tell rows apart, so that a key's rows can be split anywhere.
    """
    ranged = _in_ranges(events, key, order)
    per_range = (ranged.groupBy(key, "_part").agg(F.min("_id").alias("_first"), F.count(F.lit(1)).alias("_n"))
                 .withColumn("_shift", _earlier_ranges(key, "_n") - F.col("_first") + 1))
    if before is not None:
        totals = before.select(F.col(key).alias("_bk"), F.col("total").alias("_total"))
        per_range = (per_range.join(totals, F.col(key).eqNullSafe(F.col("_bk")), "left")
                     .withColumn("_shift", F.col("_shift") + F.coalesce("_total", F.lit(0))))
    # A key's rows are neighbours in a range, so their ids rise by one.
    return (_join_ranges(ranged, per_range, key, "_shift")
            .withColumn(name, F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift"))


def total_before(rows: DataFrame, order, amount: str, name: str = "total_before") -> DataFrame:
    """For each row, the sum of ``amount`` over all rows before it in ``order``, which tells rows apart."""
    ranged = _in_ranges(rows.withColumn("_all", F.lit(0)), "_all", order)
    per_range = (ranged.groupBy("_all", "_part").agg(F.sum(amount).alias("_sum"))
                 .withColumn("_offset", _earlier_ranges("_all", "_sum")))
    so_far = Window.partitionBy("_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, -1)
    counted = ranged.withColumn("_so_far", F.coalesce(F.sum(amount).over(so_far), F.lit(0)))
    return (_join_ranges(counted, per_range, "_all", "_offset").withColumn(name, F.col("_offset") + F.col("_so_far"))
            .drop("_all", "_id", "_part", "_so_far", "_offset"))


def as_of_counts(events: DataFrame, probes: DataFrame, key: str, ts: str, name: str = "count",
                 amount: str | None = None) -> DataFrame:
    """For each probe row, the number of events with its ``key`` at or before its ``ts``.

    An event counts once, or as often as its column ``amount`` says.

    ``events`` has columns ``key`` and ``ts``; probes carry any other columns that
    can be sorted, which are kept. Only events whose key some probe asks for take part,
    and events of one key and time are counted before they move.
    """
    probe_cols = [c for c in probes.columns if c not in (key, ts)]
    wanted = probes.select(key).distinct()
    times = F.lit(1) if amount is None else F.col(amount)
    counted = (events.select(key, ts, times.cast("long").alias("_n")).join(wanted, key, "left_semi")
               .groupBy(key, ts).agg(F.sum("_n").alias("_n")))
    rows = (counted.withColumn("_probe", F.lit(False))
            .unionByName(probes.withColumns({"_n": F.lit(0).cast("long"), "_probe": F.lit(True)}),
                         allowMissingColumns=True))
    ranged = _in_ranges(rows, key, [F.col(c) for c in (ts, "_probe", *probe_cols)])
    per_range = (ranged.groupBy(key, "_part").agg(F.sum("_n").alias("_sum"))
                 .withColumn("_offset", _earlier_ranges(key, "_sum")))
    so_far = Window.partitionBy(key, "_part").orderBy("_id").rowsBetween(Window.unboundedPreceding, 0)
    out = _join_ranges(ranged.withColumn("_so_far", F.sum("_n").over(so_far)).where("_probe"),
                       per_range, key, "_offset")
    return out.select(*probe_cols, key, ts, (F.col("_offset") + F.col("_so_far")).cast("long").alias(name))


def slot_index(ts: str, slot_seconds: int) -> Column:
    return time_chunk(ts, slot_seconds)


def slot_counts(items: DataFrame, key: str, slot: str) -> DataFrame:
    """Items per (key, slot)."""
    return items.groupBy(key, slot).agg(F.count(F.lit(1)).alias("slot_count"))


def rolling_counts(items: DataFrame, key: str, slot: str, n: int, last_slot: int,
                   tick: str = "tick") -> DataFrame:
    """Total of the last ``n`` slots per key at each tick (slot), zero reported once.

    A key is reported at tick ``s`` while it has items in slots ``s-n+1..s``,
    and once more, as 0, at the first tick after it drops out. Each (key,
    slot) count is spread over ticks ``slot..slot+n``, the last as a 0
    marker, and summed. Ticks after ``last_slot`` are cut.
    """
    if n < 2:
        raise ValueError("a rolling window needs at least 2 slots")
    return rolling_from_counts(slot_counts(items, key, slot), key, slot, "slot_count", n, last_slot, tick)


def rolling_from_counts(per: DataFrame, key: str, slot: str, count: str, n: int, last_slot: int,
                        tick: str = "tick") -> DataFrame:
    """:func:`rolling_counts` from counts already formed per (key, slot)."""
    if n < 2:
        raise ValueError("a rolling window needs at least 2 slots")
    spread = per.select(key, F.col(slot), count, F.explode(F.sequence(F.lit(0), F.lit(n))).alias("_o"))
    spread = spread.select(key, (F.col(slot) + F.col("_o")).alias(tick),
                           F.when(F.col("_o") < n, F.col(count)).otherwise(0).alias("_v"))
    counts = spread.groupBy(key, tick).agg(F.sum("_v").cast("long").alias("count"))
    return counts.filter(F.col(tick) <= F.lit(last_slot))


def window_span(marks: DataFrame, key: str, ts: str, n: int, start: Column,
                name: str = "span_seconds") -> DataFrame:
    """Whole seconds since the ``n``-th most recent mark of the key, counting this one.

    Until a key has ``n`` marks the span runs from ``start``. Marks are cut into time
    ranges, each of which hands its last ``n - 1`` marks of a key on to later ones.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    if n == 1:
        nth = marks.withColumn("_nth", F.col(ts))
    else:
        ranged = _in_ranges(marks, key, [F.col(ts)])
        in_range = Window.partitionBy(key, "_part").orderBy("_id")
        last = Window.partitionBy(key, "_part").orderBy(F.col("_id").desc())
        tails = (ranged.withColumn("_back", F.row_number().over(last)).where(F.col("_back") < n)
                 .groupBy(key, "_part").agg(F.collect_list(F.struct(F.col("_id"), F.col(ts).alias("at"))).alias("_tail")))
        # Every range with a key has a mark of it, so the n - 1 ranges before one hold all the marks it can need.
        before = Window.partitionBy(key).orderBy("_part").rowsBetween(1 - n, -1)
        handed = tails.withColumn("_handed", F.sort_array(F.flatten(F.collect_list("_tail").over(before)), asc=False))
        nth = (_join_ranges(ranged.withColumns({"_own": F.lag(ts, n - 1).over(in_range), "_no": F.row_number().over(in_range)}),
                            handed, key, "_handed")
               .withColumn("_nth", F.when(F.col("_no") >= n, F.col("_own")).otherwise(F.get("_handed", n - 1 - F.col("_no"))["at"])))
    micros = F.unix_micros(F.col(ts)) - F.unix_micros(F.coalesce(F.col("_nth"), start))
    return nth.select(*marks.columns, F.floor(micros / F.lit(1_000_000)).cast("long").alias(name))
