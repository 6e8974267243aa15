"""User-supplied functions as Spark stages.

Built-in column expressions are always preferred; these wrappers exist for
logic a user writes in Python. Each runs over Arrow batches (pandas UDFs,
``mapInPandas``, ``mapInArrow``) or as a Python table function, never
row-at-a-time in a plain Python UDF.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import Callable, Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType, StructField, StructType

HELD_KEYS = 100_000  # partial results a task of apply_combiner keeps before it hands them on


def apply_function(df: DataFrame, fn: Callable[..., pd.Series], inputs, output: str,
                   return_type: str) -> DataFrame:
    """Append column ``output`` = ``fn(*input series)`` computed batch by batch."""
    udf = pandas_udf(fn, return_type)
    return df.withColumn(output, udf(*[F.col(c) for c in inputs]))


def apply_filter(df: DataFrame, fn: Callable[..., pd.Series], inputs) -> DataFrame:
    """Keep rows where ``fn(*input series)`` is true; a null verdict drops the row."""
    udf = pandas_udf(fn, "boolean")
    return df.filter(F.coalesce(udf(*[F.col(c) for c in inputs]), F.lit(False)))


def apply_table_function(df: DataFrame, fn: Callable, input_col: str, keys, schema: str,
                         name: str = "user_table_function") -> DataFrame:
    """Each row's ``input_col`` turned into 0..n rows of ``schema`` by the generator ``fn``.

    The generator is registered as a Python table function and joined
    laterally, so every output row carries the input row's ``keys``.
    """
    from pyspark.sql.functions import udtf

    class _TableFunction:
        def eval(self, value):
            yield from fn(value)

    table_fn = udtf(_TableFunction, returnType=schema)
    spark = df.sparkSession
    spark.udtf.register(name, table_fn)
    key_list = ", ".join(f"t.`{k}`" for k in keys)
    return spark.sql(f"SELECT {key_list}, u.* FROM {{src}} t, LATERAL {name}(t.`{input_col}`) u", src=df)


def _key_values(column: pa.Array) -> list:
    """A key column as Python values that are equal only where Spark's are."""
    if pa.types.is_timestamp(column.type):
        column = column.cast(pa.int64())  # local times repeat when clocks go back
    values = column.to_pylist()
    return [math.nan if v != v else v for v in values] if pa.types.is_floating(column.type) else values


def apply_combiner(df: DataFrame, keys, value: str, zero, combine: Callable, name: str,
                   value_type: str = "long") -> DataFrame:
    """Fold ``value`` per key with an associative ``combine`` starting from ``zero``.

    Each task folds its own rows into one partial per key, and hands its
    partials on whenever it holds ``HELD_KEYS`` of them. The partials of a key
    are then gathered in one row and folded again, many keys to an Arrow
    batch. A hot key never gathers its raw rows in one place. Null values are
    skipped; a key whose values are all null folds to ``zero``.
    """
    keys = [c for c in df.columns if c in set(keys)]
    rows = df.select(*keys, F.col(value).alias(name))
    schema = StructType([*rows.schema.fields[:-1], StructField(name, DataType.fromDDL(value_type))])
    total_type = to_arrow_type(schema[name].dataType)

    def partials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}

        def table() -> pa.RecordBatch:
            columns = [pa.array(c, pa.int64()).cast(t) if pa.types.is_timestamp(t) else pa.array(c, t)
                       for c, t in zip(zip(*held), types)]
            return pa.RecordBatch.from_arrays([*columns, pa.array(list(held.values()), total_type)], names=[*keys, name])

        for batch in batches:
            types = [c.type for c in batch.columns[:-1]]
            for k, v in zip(zip(*map(_key_values, batch.columns[:-1])), batch.columns[-1].to_pylist()):
                acc = held.get(k, zero)
                held[k] = acc if v is None else combine(acc, v)
            if len(held) >= HELD_KEYS:
                yield table()
                held.clear()
        if held:
            yield table()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals = [reduce(combine, (p[name] for p in parts), zero) for parts in batch.columns[-1].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(totals, total_type)], names=[*keys, name])

    # Structs, because a collected list leaves out plain nulls.
    gathered = rows.mapInArrow(partials, schema).groupBy(*keys).agg(F.collect_list(F.struct(name)).alias(name))
    return gathered.mapInArrow(merge, schema)


def apply_transform(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """Run a user transform over each Arrow batch of rows (``mapInPandas``)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = fn(b)
            if out is not None and len(out):
                yield out
    return df.mapInPandas(run, schema)


def tap(df: DataFrame, name: str, metrics: dict) -> tuple[DataFrame, Observation]:
    """Pass ``df`` through unchanged while recording aggregate ``metrics`` of the rows.

    Metrics are computed as the rows flow by (no extra pass) and are
    available from the returned observation once an action has run.
    """
    observation = Observation(name)
    exprs = [expr.alias(metric) for metric, expr in metrics.items()]
    return df.observe(observation, *exprs), observation


def script_command(script_path: str) -> str:
    """Command line that runs a Python script with the workers' interpreter."""
    import os
    import sys
    python = os.environ.get("PYSPARK_PYTHON") or sys.executable
    return f"{python} {script_path}"


def run_script(df: DataFrame, command: str, inputs, output_schema: str, raw_inputs=()) -> DataFrame:
    """Pipe rows through an external command as a stage (SQL script transformation).

    Each row is one line on the command's stdin: the ``raw_inputs`` columns as
    text, then the ``inputs`` columns base64-encoded (so tabs and line breaks
    inside values survive), tab-separated, with ``\\N`` for null. The command
    writes one JSON object per output row; objects are parsed with
    ``output_schema``. Each task runs its own copy of the command.
    """
    spark = df.sparkSession
    fields = [F.col(c).cast("string").alias(c) for c in raw_inputs]
    # base64 output may be wrapped into lines; the protocol needs one line per row.
    fields += [F.translate(F.base64(F.encode(F.col(c).cast("string"), "UTF-8")), "\r\n", "").alias(c)
               for c in inputs]
    staged = df.select(*fields)
    cols = ", ".join(f"`{c}`" for c in list(raw_inputs) + list(inputs))
    quoted = command.replace("'", "\\'")
    row_format = ("ROW FORMAT DELIMITED FIELDS TERMINATED BY '\\t' LINES TERMINATED BY '\\n' "
                  "NULL DEFINED AS '\\\\N'")
    lines = spark.sql(f"SELECT TRANSFORM({cols}) {row_format} USING '{quoted}' AS (line string) {row_format} "
                      "FROM {src}", src=staged)
    parsed = lines.select(F.from_json("line", output_schema).alias("r"))
    return parsed.select("r.*")
