"""Jobs whose result is not fixed by SQL: checked by properties and brute force."""

from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlens.operators.records import feed_incidents
from streamlens.plans import feed, incidents, log, words
from streamlens.sources.files import read_table

from .conftest import rows_of


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_preview_rows_come_from_the_table(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    table = read_table(spark, folder, "incident_records")
    got = incidents.incident_preview(spark, folder)
    assert got.columns == table.columns
    assert got.count() == min(20, table.count())
    available = Counter(rows_of(table))
    assert all(available[row] >= n for row, n in Counter(rows_of(got)).items())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_frequent_words_meet_the_stated_bounds(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    got = {r.word: r.est_count for r in words.approx_word_frequencies(spark, folder).collect()}
    exact = {r.word: r["count"] for r in words.word_totals(words.sentences(spark, folder)).collect()}
    n = sum(exact.values())
    for w, f in exact.items():
        if f >= 0.001 * n:
            assert w in got
        if f < 0.0005 * n:
            assert w not in got
    for w, est in got.items():
        assert abs(est - exact[w]) <= 0.0001 * n + 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_script_stages_equal_the_tokenizer(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    expected = rows_of(words.sentence_tokens(spark, folder))
    assert rows_of(words.external_script_stage(spark, folder)) == expected
    assert rows_of(words.python_stage_words(spark, folder)) == expected


def test_published_log_holds_every_line_once(spark, small_dir):
    published = log.incident_log_publish(spark, small_dir)
    lines = log.publishable_lines(read_table(spark, small_dir, "incident_feed")).filter("status = 'ok'")
    assert published.count() == lines.count()
    assert published.groupBy("partition_key").agg(F.countDistinct("shard").alias("n")).filter("n > 1").count() == 0
    decoded = published.select(F.col("payload").cast("string").alias("line")).groupBy("line").count()
    expected = lines.select(F.col("value").alias("line")).groupBy("line").count()
    assert rows_of(decoded) == rows_of(expected)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lag_percentiles_are_lags_near_their_rank(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    lines = feed_incidents(read_table(spark, folder, "incident_feed")).toPandas()
    when = pd.to_datetime(lines.incident_date, format="%m/%d/%Y %I:%M:%S %p", errors="coerce")
    lines["lag"] = (lines.arrived_at - when).dt.total_seconds() // 1
    lags = {None if pd.isna(k) else k: g.lag for k, g in lines.dropna(subset="lag").groupby("primary_type", dropna=False)}
    got = feed.incident_lag_percentiles(spark, folder).collect()
    assert {r.primary_type: r.lag_count for r in got} == {k: len(v) for k, v in lags.items()}
    for row in got:
        of_type = lags[row.primary_type]
        for share, value in ((0.5, row.p50), (0.95, row.p95), (0.99, row.p99)):
            assert (of_type == value).any()
            assert (of_type < value).sum() <= (share + 0.001) * len(of_type)
            assert (of_type <= value).sum() >= (share - 0.001) * len(of_type)
