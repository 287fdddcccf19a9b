"""Physical plans: filters reach the scan, JVM-only jobs have no Python nodes, one parse per message."""

import contextlib
import io

import pytest

from pagestream.plans import log_jobs, topic_jobs


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_time_window_reaches_the_scan(spark, small_dir):
    text = plan(log_jobs.trailing_six_hours(spark, small_dir))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in text
    assert "LessThan(created_at" in text


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan(log_jobs.domain_page_counts(spark, small_dir))
    assert "ReadSchema: struct<domain:string>" in text


@pytest.mark.parametrize("job", [log_jobs.domain_stats_report, log_jobs.top_users_report,
                                 log_jobs.user_activity, topic_jobs.load_clean_topic,
                                 topic_jobs.clean_raw_topic, topic_jobs.reject_clean_rows])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", [topic_jobs.raw_to_log, topic_jobs.load_clean_topic,
                                 topic_jobs.clean_raw_topic])
def test_each_message_parsed_once(spark, small_dir, job):
    assert plan(job(spark, small_dir)).count("from_json(") == 1


def test_each_message_searched_once_for_a_closed_array(spark, small_dir):
    assert plan(topic_jobs.parse_flatten_raw(spark, small_dir)).count("RLIKE") == 1


def test_top_users_limits_before_the_shuffle(spark, small_dir):
    text = plan(log_jobs.top_users_per_hour(spark, small_dir))
    assert "WindowGroupLimit" in text and "Partial" in text
