"""Drop recurring lines with a fixed-depth template tree, on built-in functions.

A line walks down the tree by its number of tokens (between spaces), then by its leading tokens,
with numbers as one variable field, and ends in a leaf for the rest of its
tokens. Each leaf exists once with the whole rest and once for every third of it
left open, so lines that differ in a field there share a leaf. Leaves that many
documents reach are templates; their lines are dropped. The lines of a copied text
recur as well, so each text is compared with the one it has most of them in common with.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, written

LEADING = 3
MIN_TOKENS = 3  # shorter lines carry no template
FIELD_TOKENS = 8  # only lines this long may leave a third of the rest open
MIN_DOCS = 5
LONG_TOKENS, LONG_DOCS = 50, 2  # nobody writes so long a line twice: two documents make it recurring
SHARED = 0.5  # a copy has so much of its text outside templates in common with one other text


def leaves(line: Column, n: Column) -> Column:
    """Hashes of the leaves that ``line`` of ``n`` tokens ends in; none for a short line."""
    third = F.greatest(F.lit(1), F.ceil((n - LEADING) / 3)).cast("int")

    def tokens(count: Column) -> Column:
        """The first ``count`` tokens, or the last ones if it is negative."""
        return F.call_function("substring_index", line, F.lit(" "), count.cast("int"))

    lead = tokens(F.lit(LEADING))
    whole = F.xxhash64(n, line)
    fields = [F.xxhash64(n, F.lit(1), lead, tokens(LEADING + third - n)),
              F.xxhash64(n, F.lit(2), tokens(LEADING + third), tokens(LEADING + 2 * third - n)),
              F.xxhash64(n, F.lit(3), tokens(LEADING + 2 * third))]
    return (F.when(n >= FIELD_TOKENS, F.array(whole, *fields)).when(n >= MIN_TOKENS, F.array(whole))
            .otherwise(F.array().cast("array<bigint>")))


def halves(line: Column, n: Column) -> Column:
    """Hashes of the two halves of ``line`` of ``n`` tokens, one of which an edit leaves alone; of a short line, one of it all."""
    first = F.floor(n / 2).cast("int")
    both = [F.xxhash64(F.lit(side), F.call_function("substring_index", line, F.lit(" "), count)) for side, count in enumerate((first, first - n))]
    return F.when(n >= 4, F.array(*both)).otherwise(F.array(F.xxhash64(line)))


def without(text: Column, drop: Column) -> Column:
    """``text`` without the lines whose numbers are in ``drop``."""
    return F.array_join(F.filter(F.split(text, "\n"), lambda x, i: ~F.array_contains(drop, i)), "\n")


def copies(lines: DataFrame, drops: DataFrame) -> DataFrame:
    """``key`` of the texts in ``drops`` (``key, partner, words, hit, drop``) that are near copies of their ``partner``.

    Pages that only share boilerplate differ in the rest of their lines; copies agree there too, or have
    no other lines. ``lines`` holds hashes of all half lines, so no text is read or moved.
    """
    sizes = drops.select(F.col("key").alias("partner"), F.col("words").alias("partner_words"))
    alike = F.least("words", "partner_words") >= SHARED * F.greatest("words", "partner_words")
    pairs = written(drops.join(sizes.hint("merge"), "partner").where(alike).select("key", "partner", "words", "hit", "drop"), "pairs")
    filled = lines.where("n > 0")
    own = (filled.join(pairs.hint("merge"), "key").where((F.col("hit") >= F.col("words")) | ~F.array_contains("drop", F.col("line")))
           .select("key", "partner", "line", "n", F.explode("halves").alias("half")))
    others = (filled.join(pairs.select("partner").distinct().hint("merge"), F.col("key") == F.col("partner"), "left_semi")
              .select(F.col("key").alias("partner"), F.explode("halves").alias("half")).distinct().withColumn("found", F.lit(True)))
    matched = own.join(others.hint("merge"), ["partner", "half"], "left").groupBy("key", "line").agg(
        F.first("n").alias("n"), F.max(F.coalesce("found", F.lit(False))).alias("found"))
    same = F.sum(F.when(F.col("found"), F.col("n")).otherwise(0)) >= SHARED * F.sum("n")
    return written(matched.groupBy("key").agg(same.alias("same")).where("same").select("key"), "copies")


def drop_templates(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` (with ``text``) without the lines whose template occurs in ``min_docs`` documents or more.

    For lines of ``LONG_TOKENS`` or more, ``LONG_DOCS`` documents are enough. Adds ``dropped_lines``. All other columns, the order of lines and null texts
    stay. Near copies of another text are left whole, for near-duplicate removal
    to choose from their group. Equal rows count as one document and get equal results.
    """
    key = F.xxhash64(F.col("text"), F.length("text"))
    number = F.col("raw").rlike("[0-9]")
    spaces = F.length("raw") - F.length(F.replace("raw", F.lit(" "), F.lit("")))
    lines = (docs.where("text IS NOT NULL").select(key.alias("key"), F.posexplode(F.split("text", "\n")).alias("line", "raw"))
             .withColumn("raw", F.when(number, F.regexp_replace("raw", "[0-9]+", "0")).otherwise(F.col("raw")))
             .withColumn("n", F.when(F.col("raw") == "", 0).otherwise(spaces + 1))
             .select("key", "line", "n", leaves(F.col("raw"), F.col("n")).alias("leaf"), halves(F.col("raw"), F.col("n")).alias("halves")))
    lines = written(lines, "lines")
    ends = lines.select("key", "line", "n", F.explode("leaf").alias("leaf"))
    templates = written(ends.groupBy("leaf").agg(F.count_distinct("key").alias("docs"), F.first("n").alias("n"),
                                                      F.min("key").alias("low"), F.max("key").alias("high"))
                        .where(F.col("docs") >= F.when(F.col("n") >= LONG_TOKENS, min(LONG_DOCS, min_docs)).otherwise(min_docs)).drop("n"), "templates")
    # Of the texts that share a line's rarest template, one stands for all: the first, or for that one the last.
    partner = F.when(F.col("key") == F.col("low"), F.col("high")).otherwise(F.col("low"))
    hits = (ends.join(templates, "leaf").groupBy("key", "line")
            .agg(F.first("n").alias("n"), F.min(F.struct("docs", partner.alias("partner"))).alias("rarest")))
    times = F.count(F.when(F.col("line") == 0, 1))
    words = lines.groupBy("key").agg((F.sum("n") / times).alias("words"))
    drops = written(hits.groupBy("key", "rarest.partner").agg(F.sum("n").alias("hit"), F.collect_set("line").alias("drop"))
                    .groupBy("key").agg(F.max(F.struct("hit", "partner"))["partner"].alias("partner"), F.sum("hit").alias("hit"), F.flatten(F.collect_list("drop")).alias("drop"))
                    .join(words.hint("merge"), "key"), "drops")
    drops = drops.join(copies(lines, drops).hint("merge"), "key", "left_anti").select("key", "drop")
    found = docs.select(F.struct("*").alias("doc"), key.alias("key")).join(drops.hint("merge"), "key", "left")
    text = F.when(F.col("drop").isNull(), F.col("doc.text")).otherwise(without(F.col("doc.text"), F.col("drop")))
    return found.select(*[text.alias("text") if c == "text" else F.col(f"doc.`{c}`") for c in docs.columns],
                        F.coalesce(F.size("drop"), F.lit(0)).alias("dropped_lines"))


def lines_without_templates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without recurring lines, and how many were dropped."""
    return drop_templates(read_rows(spark, base_dir, "documents", "doc_id", "text"))
