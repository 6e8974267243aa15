"""From raw documents to packed training sequences, stage by stage.

Each stage takes ``(spark, docs, base_dir)``. All but the last return the columns
of ``docs``; every stage's result is written before the next one reads it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm import lines, mixing, packing, quality, simhash
from streamlens.llm.common import word_count, written
from streamlens.sources.files import read_table


def held(docs: DataFrame, *columns: str) -> DataFrame:
    """``docs`` with each row as one column ``doc``, beside the columns a stage works on: no other name can clash."""
    return docs.select(F.struct("*").alias("doc"), *columns)


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    ratios = quality.fit(docs, quality.trusted_documents(spark, base_dir, docs))
    return quality.judge(held(docs, "text"), ratios).where("kept").select("doc.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without recurring lines; ``n_chars`` follows the text, emptied documents go."""
    found = lines.drop_templates(held(docs, "text")).where("dropped_lines = 0 OR text RLIKE '[^\\s]'")
    changed = {"text": F.col("text"), "n_chars": F.when(F.col("dropped_lines") > 0, F.length("text").cast("long")).otherwise(F.col("doc.n_chars"))}
    return found.select(*[changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, null ids last.

    Ids may repeat or be null, so a row is known by its id and a hash of all its
    columns. The merge join brings equal rows together, so that repeated ones go
    without another shuffle, and the plan is the same at every size.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns]).alias("mark"))
    groups = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"))
    first = written(groups.select(F.col("component_id").alias("row")).distinct(), "first")
    # Fields read from a file may be null, so both sides take that type: a cast on one side only would cost a shuffle of all texts.
    marked = docs.select(F.struct("*").alias("doc"), row.cast(first.schema["row"].dataType).alias("row"))
    return marked.join(first.hint("merge"), "row", "left_semi").dropDuplicates(["row"]).select("doc.*")


def mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; it decides on each id, source and size."""
    unit = ["doc_id", "source", "size"]
    sized = held(docs, "doc_id", "source", word_count(F.col("text")).alias("size"))
    taken = (mixing.mix_sources(sized.select(*unit)).where("copies > 0").groupBy(*unit).agg(F.max("copies").alias("copies"))
             .select(*[F.col(c).alias(f"taken_{c}") for c in unit], "copies"))
    return (sized.join(taken.hint("merge"), [F.col(c).eqNullSafe(F.col(f"taken_{c}")) for c in unit])
            .withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pieces of all documents, each with its token ids and its place in a training sequence."""
    return packing.pack(docs, packing.read_vocabulary())


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", one_of_each_group),
    ("mix sources", mix),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
