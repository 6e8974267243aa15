"""Incident line parsing: split records into lines, fields and named pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamlens.functions.text import (csv_split, field, first_field_is, has_unclosed_quote,
                                       split_lines, unquote)

# Field names of an incident line, in file order (the export's header row).
INCIDENT_FIELDS = [
    "ID", "Case Number", "Date", "Block", "IUCR", "Primary Type", "Description",
    "Location Description", "Arrest", "Domestic", "Beat", "District", "Ward",
    "Community Area", "FBI Code", "X Coordinate", "Y Coordinate", "Year", "Updated On",
    "Latitude", "Longitude",
]

# Column names of the seven leading fields kept by the narrow incident table.
INCIDENT_COLUMNS = ["id", "case_number", "incident_date", "block", "iucr", "primary_type", "description"]

HEADER_WORD = "ID"


def explode_lines(df: DataFrame, text: str = "line", keep=("feed_seq", "arrived_at"),
                  value: str = "value") -> DataFrame:
    """One row per ``\\n``-separated line of ``text``, numbered ``line_no`` from 0."""
    return df.select(*keep, F.posexplode(split_lines(text)).alias("line_no", value))


def drop_short_lines(df: DataFrame, value: str = "value", min_length: int = 3) -> DataFrame:
    """Keep lines of at least ``min_length`` characters."""
    return df.filter(F.length(value) >= min_length)


def classify_lines(df: DataFrame, value: str = "value", min_fields: int = 7) -> DataFrame:
    """Add ``fields`` (quote-aware raw fields) and ``status``: header, malformed or ok."""
    with_fields = df.withColumn("fields", csv_split(value))
    status = (F.when(first_field_is("fields", HEADER_WORD), F.lit("header"))
              .when(has_unclosed_quote(value) | (F.size("fields") < min_fields), F.lit("malformed"))
              .otherwise(F.lit("ok")))
    return with_fields.withColumn("status", status)


def incident_fields(columns=INCIDENT_COLUMNS, fields: str = "fields", empty_as_null: bool = True):
    """Named columns for the leading fields of a parsed line."""
    return [field(fields, i, empty_as_null).alias(name) for i, name in enumerate(columns)]


def feed_lines(feed: DataFrame, min_fields: int = 7) -> DataFrame:
    """Feed records split into lines (over 2 characters) with fields and status."""
    return classify_lines(drop_short_lines(explode_lines(feed)), min_fields=min_fields)


def valid_feed_lines(feed: DataFrame, min_fields: int = 7) -> DataFrame:
    """Lines of the feed that parse as incidents: not headers, enough fields, quotes closed."""
    return feed_lines(feed, min_fields).filter(F.col("status") == "ok")


def feed_incidents(feed: DataFrame) -> DataFrame:
    """Valid feed lines as the narrow incident table plus their feed position and arrival."""
    return valid_feed_lines(feed).select("feed_seq", "line_no", "arrived_at",
                                         *incident_fields())


def parse_lines(feed: DataFrame) -> DataFrame:
    """Every kept line with its status; incident fields only on ``ok`` lines."""
    parsed = feed_lines(feed)
    ok = F.col("status") == "ok"
    cols = [F.when(ok, c) for c in incident_fields()]
    return parsed.select("feed_seq", "line_no", "status", F.col("value").alias("raw"),
                         *[c.alias(n) for c, n in zip(cols, INCIDENT_COLUMNS)])


def unpivot_fields(lines: DataFrame, keys=("feed_seq", "line_no"), names=INCIDENT_FIELDS,
                   fields: str = "fields") -> DataFrame:
    """Expand each parsed line into one ``(field, value)`` row per named field."""
    pairs = F.array(*[F.struct(F.lit(n).alias("field"), field(fields, i).alias("value"))
                      for i, n in enumerate(names)])
    return (lines.select(*keys, F.inline(pairs)))


def select_field(pairs: DataFrame, name: str, ignore_case: bool = True) -> DataFrame:
    """Keep only the pairs of the field called ``name``."""
    if ignore_case:
        return pairs.filter(F.lower("field") == F.lit(name.lower()))
    return pairs.filter(F.col("field") == F.lit(name))


def pad_empty_fields(text) -> "F.Column":
    """Replace each ``,,,`` (left to right, no overlap) with ``, , , `` as the legacy parser did."""
    c = F.col(text) if isinstance(text, str) else text
    return F.replace(c, F.lit(",,,"), F.lit(", , , "))


def legacy_split(text) -> "F.Column":
    """Split at every comma ignoring quotes and drop trailing empty fields (JVM ``split`` rules)."""
    c = F.col(text) if isinstance(text, str) else text
    return F.split(F.regexp_replace(c, ",+\\z", ""), ",", -1)


def legacy_field_pairs(lines: DataFrame, value: str = "value", keys=("feed_seq", "line_no")) -> DataFrame:
    """The old field map: padded empties, naive comma split, longitude glued from two fields."""
    f = legacy_split(pad_empty_fields(value))
    parsed = lines.select(*keys, f.alias("lf"))
    parsed = parsed.filter(~F.coalesce(F.upper(F.get("lf", 0)) == HEADER_WORD, F.lit(False))
                           & (F.size("lf") >= 22))
    items = [F.struct(F.lit(n).alias("field"), F.get("lf", i).alias("value"))
             for i, n in enumerate(INCIDENT_FIELDS[:-1])]
    items.append(F.struct(F.lit(INCIDENT_FIELDS[-1]).alias("field"),
                          F.concat(F.get("lf", 20), F.get("lf", 21)).alias("value")))
    return parsed.select(*keys, F.inline(F.array(*items)))


__all__ = ["INCIDENT_FIELDS", "INCIDENT_COLUMNS", "explode_lines", "drop_short_lines",
           "classify_lines", "incident_fields", "feed_lines", "valid_feed_lines", "feed_incidents",
           "parse_lines", "unpivot_fields", "select_field", "pad_empty_fields", "legacy_split",
           "legacy_field_pairs", "unquote"]
