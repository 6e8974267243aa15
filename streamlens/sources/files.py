"""Batch and streaming readers.

Tables are Parquet, read by path so that Catalyst can push filters and
column pruning into the scan. Streams read the same layouts incrementally.
"""

from __future__ import annotations

from datetime import datetime
from typing import get_type_hints

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from streamlens.functions.text import record_time


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, spread: bool = False) -> DataFrame:
    """Parquet table ``name`` under ``base_dir``; ``spread`` for CPU-heavy work before any shuffle."""
    df = spark.read.parquet(table_path(base_dir, name))
    return spread_input(df) if spread else df


def spread_input(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a table read as fewer splits than there are cores over all of them.

    A large table already reads as many splits and is returned unchanged.
    Filters and column pruning still reach the scan below the exchange.
    """
    target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table (or view) by name."""
    return spark.table(name)


def scan_lines(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """One row ``(value)`` per line of a text file or folder; headers and blank lines included.

    Lines end only at ``line_sep``, so a carriage return stays part of its line.
    """
    return spark.read.option("lineSep", line_sep).text(path)


# Options of the comma-delimited text format used for exports and text tables:
# double quotes protect commas, quotes (doubled) and line breaks; blanks are
# kept; null is written as a marker so that it differs from the empty string.
NULL_MARKER = "\\N"
DELIMITED_OPTIONS = {
    "quote": '"', "escape": '"', "multiLine": "true", "nullValue": NULL_MARKER,
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def string_schema(columns) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def scan_delimited(spark: SparkSession, path: str, columns, header: bool = False,
                   multiline: bool = True) -> DataFrame:
    """Comma-delimited text with a run-time list of nullable string columns.

    Double quotes protect commas and line breaks; the null marker reads as
    null and a quoted empty field (``""``) as the empty string.
    """
    return (spark.read.schema(string_schema(columns)).options(**DELIMITED_OPTIONS)
            .option("header", header).option("multiLine", multiline).option("mode", "PERMISSIVE")
            .csv(path))


def scan_records(spark: SparkSession, path: str, record_type: type, header: bool = False) -> DataFrame:
    """Delimited text typed by a dataclass: its fields, in order, give the columns and their types.

    ``str`` keeps the text as it is; ``int`` (32 bits), ``float``, ``bool`` and ``datetime``
    are read strictly, null and empty text as null. Any other text becomes null and its
    column's name goes into ``unreadable``, so no row is lost to a bad value.
    """
    types = get_type_hints(record_type)
    raw = scan_delimited(spark, path, list(types), header=header)
    typed = {name: _typed(name, kind) for name, kind in types.items()}
    bad = [F.when((F.col(name) != "") & value.isNull(), F.lit(name))
           for name, value in typed.items() if types[name] is not str]
    return raw.select(*[value.alias(name) for name, value in typed.items()],
                      F.array_compact(F.array(*bad)).cast("array<string>").alias("unreadable"))


def _typed(name: str, kind: type) -> Column:
    """Text column ``name`` read as ``kind``; null where the text does not fit."""
    text = F.col(name)
    if kind is int:
        return F.when(text.rlike(r"\A-?[0-9]+\z"), text.try_cast("int"))
    if kind is float:
        return F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
    if kind is bool:
        return F.when(F.lower(text) == "true", True).when(F.lower(text) == "false", False)
    return record_time(name) if kind is datetime else text


def scan_json(spark: SparkSession, path: str, corrupt_column: str = "_corrupt_record") -> DataFrame:
    """JSON lines with a schema inferred from all records; invalid lines land in ``corrupt_column``."""
    return (spark.read.option("mode", "PERMISSIVE")
            .option("columnNameOfCorruptRecord", corrupt_column).json(path))


def _is_single_file(spark: SparkSession, path: str) -> bool:
    files = spark.read.parquet(path).inputFiles()
    return len(files) == 1 and files[0].rstrip("/").endswith(path.rstrip("/").split("/")[-1])


def stream_parquet(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or single file) as a stream; new files are picked up as they land."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_single_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Table ``name`` under ``base_dir`` read as a stream."""
    return stream_parquet(spark, table_path(base_dir, name), max_files_per_trigger)


def stream_lines(spark: SparkSession, fmt: str = "text", path: str | None = None, **options) -> DataFrame:
    """Live text lines ``(value)`` from any line source (text folder, socket, Kafka).

    Kafka values are decoded from UTF-8 bytes to text.
    """
    reader = spark.readStream.format(fmt).options(**options)
    df = reader.load(path) if path else reader.load()
    if fmt == "kafka":
        df = df.select(F.col("value").cast("string").alias("value"))
    return df


def stream_file_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of the files landing in ``folder``; each file is read once, lines whole."""
    return (spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
            .option("lineSep", "\n").text(folder))


# What identifies a topic's message, with the types.
MESSAGE_ID = {"topic": "string", "partition": "int", "offset": "long"}


def stream_topic(spark: SparkSession, servers: str, topic: str, start: str = "earliest") -> DataFrame:
    """A Kafka topic's messages: what identifies them, ``timestamp``, and ``key`` and ``value`` as bytes.

    The start position is kept in the checkpoint. Needs the Kafka connector on the cluster's classpath.
    """
    options = {"kafka.bootstrap.servers": servers, "subscribe": topic, "startingOffsets": start}
    return spark.readStream.format("kafka").options(**options).load().select(*MESSAGE_ID, "timestamp", "key", "value")
