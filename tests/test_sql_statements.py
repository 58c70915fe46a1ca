"""Every deterministic job equals its independent SQL statement, on clean and odd data."""

from __future__ import annotations

import os

import pytest

from tests.compare import compare
from tillstack import jobs
from tillstack.operators import sql_statements

NAMES = sql_statements.available()


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statement(spark, medium_dir, name):
    problems = compare(getattr(jobs, name)(spark, medium_dir), medium_dir, sql_statements.statement(name))
    assert not problems, problems


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_statement_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows table folder")
    problems = compare(getattr(jobs, name)(spark, odd), odd, sql_statements.statement(name))
    assert not problems, problems


SETTING_SENSITIVE = ["sales_detail", "customer_summary", "product_summary", "monthly_trend", "cohort_summary",
                     "repurchase_rate", "trend_highlights", "with_calendar", "ingest_feed_files"]


@pytest.fixture()
def other_settings(spark):
    keys = {"spark.sql.ansi.enabled": "false", "spark.sql.shuffle.partitions": "3",
            "spark.sql.session.timeZone": "America/New_York", "spark.sql.adaptive.enabled": "false"}
    before = {k: spark.conf.get(k) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("name", SETTING_SENSITIVE)
def test_results_do_not_depend_on_session_settings(spark, medium_dir, other_settings, name):
    problems = compare(getattr(jobs, name)(spark, medium_dir), medium_dir, sql_statements.statement(name))
    assert not problems, problems
