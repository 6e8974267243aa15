"""Helpers the corpus operators share: words, documents, written tables."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.session import new_run_dir
from streamlens.sources.files import table_path

# A word is a run of anything but the six ASCII white-space characters.
# bytes.split() without arguments splits UTF-8 text at exactly these.
WORD = r"[^\x20\x09-\x0D]+"


def read_rows(spark: SparkSession, base_dir: str, name: str, *columns: str | Column) -> DataFrame:
    """The named columns of table ``name``; a Parquet scan reads no others."""
    return spark.read.parquet(table_path(base_dir, name)).select(*columns)


def written(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the cluster's shared folder and read back.

    Cuts lineage so that later passes do not repeat the work, survives lost
    executors, and tells the optimizer the table's true size.
    """
    path = f"{new_run_dir(df.sparkSession, job)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def word_count(text: Column) -> Column:
    """Number of words in ``text`` as a long; null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def text_bytes(column: pa.Array) -> list[bytes]:
    """UTF-8 bytes of a string column; null becomes empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def batch_of(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    """A record batch of ``rows``, typed also where it is empty or all null."""
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)


def hashed_ngrams(text: bytes, n: int, bits: int) -> np.ndarray:
    """Bucket, below ``2 ** bits``, of every run of ``n`` bytes of ``text``."""
    raw = np.frombuffer(text, np.uint8).astype(np.uint32)
    mixed = np.zeros(max(0, len(raw) - n + 1), np.uint32)
    for k in range(n):
        mixed = mixed * np.uint32(0x01000193) + raw[k:len(raw) - n + 1 + k] + np.uint32(1)
    return (mixed * np.uint32(0x9E3779B1)) >> np.uint32(32 - bits)


def bounded_sample(labels: DataFrame, rows: int) -> DataFrame:
    """Up to ``rows`` rows of ``labels`` (``doc_id``, ...), chosen by a hash of the id: reruns agree."""
    return labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
