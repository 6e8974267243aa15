"""Each job against SQL that states its result, run by DuckDB over the same tables."""

import pytest

from streamlens.plans import (hotspots, incidents, log, objects, pairs,
                              words)
from streamlens.streaming import feed_batches, keyed_log, lambda_views, rankings
from streamlens.streaming import pairs as pair_streams
from streamlens.streaming import words as word_streams

from .conftest import duck_for, rows_of

STREAM_JOBS = {
    "merged_sentence_streams": (word_streams.merged_sentence_streams, word_streams.MERGED_SENTENCE_STREAMS_SQL),
    "stream_word_totals": (word_streams.stream_word_totals, words.STREAM_WORD_TOTALS_SQL),
    "word_totals_by_source": (word_streams.word_totals_by_source, word_streams.WORD_TOTALS_BY_SOURCE_SQL),
    "topic_running_word_count": (word_streams.topic_running_word_count, words.WORD_RUNNING_COUNT_SQL),
    "file_running_word_count": (word_streams.file_running_word_count, words.FILE_RUNNING_WORD_COUNT_SQL),
    "latest_word_counts": (word_streams.latest_word_counts, words.LATEST_WORD_COUNTS_SQL),
    "batch_word_counts_stream": (word_streams.batch_word_counts_stream, words.BATCH_WORD_COUNTS_SQL),
    "stream_rolling_word_counts": (word_streams.stream_rolling_word_counts, words.ROLLING_WORD_COUNTS_SQL),
    "incident_log_alerts": (keyed_log.incident_log_alerts, keyed_log.INCIDENT_LOG_ALERTS_SQL),
    "log_ingest_resumable": (keyed_log.log_ingest_resumable, keyed_log.LOG_INGEST_RESUMABLE_SQL),
    "feed_watchlist_alerts": (keyed_log.feed_watchlist_alerts, keyed_log.FEED_WATCHLIST_ALERTS_SQL),
    "batch_sql_count": (feed_batches.batch_sql_count, feed_batches.BATCH_SQL_COUNT_SQL),
    "incident_batch_sql": (feed_batches.incident_batch_sql, feed_batches.INCIDENT_BATCH_SQL_SQL),
    "number_pair_state": (pair_streams.number_pair_state, pair_streams.NUMBER_PAIR_STATE_SQL),
    "stream_top_n_rankings": (rankings.stream_top_n_rankings, objects.STREAM_TOP_N_RANKINGS_SQL),
    "lambda_ingest": (lambda_views.lambda_ingest, lambda_views.LAMBDA_INGEST_SQL),
    "lambda_speed_view": (lambda_views.lambda_speed_view, lambda_views.LAMBDA_SPEED_VIEW_SQL),
    "lambda_batch_view": (lambda_views.lambda_batch_view, lambda_views.LAMBDA_TYPE_COUNTS_SQL),
    "lambda_serving_view": (lambda_views.lambda_serving_view, lambda_views.LAMBDA_TYPE_COUNTS_SQL),
}


def _check(spark, folder, job, sql):
    got = job(spark, folder)
    expected = duck_for(folder).execute(sql).df()
    assert list(expected.columns) == got.columns
    assert rows_of(got) == rows_of(expected)


@pytest.mark.parametrize("name", sorted(STREAM_JOBS))
def test_stream_job_matches_sql(spark, small_dir, name):
    job, sql = STREAM_JOBS[name]
    _check(spark, small_dir, job, sql)


ODD_STREAM_JOBS = ["word_totals_by_source", "topic_running_word_count", "incident_log_alerts", "lambda_serving_view",
                   "stream_top_n_rankings", "stream_rolling_word_counts"]


@pytest.mark.parametrize("name", ODD_STREAM_JOBS)
def test_stream_job_matches_sql_on_odd_rows(spark, data_root, name):
    job, sql = STREAM_JOBS[name]
    _check(spark, f"{data_root}/odd", job, sql)
