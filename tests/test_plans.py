"""Physical plans: top-k, pushdown, partial aggregation, and Python only where a user supplies it."""

import contextlib
import io

import pytest

from streamlens.plans import feed, incidents, pairs, words
from streamlens.streaming import word_state

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDTF",
                "BatchEvalPythonUDTF", "ArrowEvalPythonUDTF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_flagship_is_a_distributed_top_k(spark, small_dir):
    plan = plan_of(incidents.top_offense_categories(spark, small_dir))
    assert "TakeOrderedAndProject" in plan
    assert "partial_count" in plan


def test_flag_filters_reach_the_scan(spark, small_dir):
    plan = plan_of(incidents.domestic_arrest_categories(spark, small_dir))
    assert "EqualTo(domestic,true)" in plan and "EqualTo(arrest,true)" in plan


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = plan_of(incidents.top_community_areas(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert read and all("location_description" not in line for line in read)


def test_small_lookup_is_broadcast(spark, small_dir):
    assert "BroadcastHashJoin" in plan_of(incidents.incidents_with_code_desc(spark, small_dir))


@pytest.mark.parametrize("job", [incidents.top_offense_categories, feed.parse_line_summary, feed.incident_field_pairs,
                                 words.word_running_count, words.rolling_top_words, word_state.word_count_lookup,
                                 pairs.batch_pair_sums])
def test_built_in_paths_run_no_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [pairs.user_function_pair_sum, pairs.user_filter_even])
def test_user_functions_run_as_vectorized_python(spark, small_dir, job):
    plan = plan_of(job(spark, small_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan
