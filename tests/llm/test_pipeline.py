"""Stages of the corpus pipeline on tables with repeated and missing ids. All texts are made up for the tests."""

import random

from pyspark.sql import functions as F

import corpus_pipeline
from streamlens.llm import mixing

DOCS = "doc_id long, text string, source string"


def test_each_group_keeps_one_row_whatever_its_ids(spark):
    rng = random.Random(1)
    a, b, c, d = (" ".join(f"w{rng.randrange(10 ** 6)}" for _ in range(30)) for _ in range(4))
    rows = [(1, a), (1, b), (2, a), (None, c), (None, c), (None, d), (None, b)]
    df = spark.createDataFrame([(*r, "s") for r in rows], DOCS)
    got = [(r.doc_id, r.text) for r in corpus_pipeline.one_of_each_group(spark, df, "").collect()]
    assert sorted(got, key=str) == sorted([(1, a), (1, b), (None, c), (None, d)], key=str)


def test_rows_without_id_are_mixed_one_by_one(spark):
    rng = random.Random(2)
    rows = [(None, "w " * rng.randrange(1, 300), rng.choice("aaabc")) for _ in range(400)]
    df = spark.createDataFrame(rows, DOCS)
    sizes = spark.createDataFrame([(s, t.count("w")) for _, t, s in rows], "source string, size long")
    target = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    taken = dict.fromkeys(target, 0)
    for r in corpus_pipeline.mix(spark, df, "").collect():
        taken[r.source] += r.text.count("w")
    assert all(abs(taken[s] - target[s]) < 0.05 * target[s] for s in target)


def test_extra_columns_with_any_name_pass_every_stage(spark, data_root):
    """Columns named like those the stages work with keep their values."""
    names = ["score", "_text", "drop", "dropped_lines", "copies", "kept", "_key", "key", "row", "size", "copy", "doc", "n_words"]
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, f"{data_root}/sf0.001")
        assert docs.columns[-len(names):] == names
        assert docs.where(F.expr(" OR ".join(f"`{n}` <> concat('{n}', doc_id)" for n in names))).isEmpty()
    assert docs.count() > 50
