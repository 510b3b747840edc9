"""Physical plans stay JVM-side and distributed; results do not depend on session settings."""

import os

import pytest

from reviewlens import jobs
from reviewlens.operators import cleaning
from reviewlens.sources.files import read_input
from tests.helpers import normalized

LAZY_JOBS = [
    "daily_review_summary",
    "game_review_stats",
    "top_games",
    "global_summary",
    "enriched_reviews",
    "common_words",
    "controller_support_labels",
    "games_analytics",
    "games_analytics_uncapped",
    "served_games",
    "slicer_options",
    "revenue_leaderboard_cli",
]

REVIEW_LEVEL = ["enriched_reviews", "games_analytics_uncapped"]


@pytest.fixture(scope="module")
def folder(data_root):
    path = os.path.join(data_root, "sf0.001")
    if not os.path.isdir(path):
        pytest.skip("no sf0.001 tables")
    return path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


@pytest.mark.parametrize("name", REVIEW_LEVEL)
def test_review_level_work_is_never_gathered_into_one_partition(spark, folder, name):
    plan = plan_of(getattr(jobs, name)(spark, folder))
    assert "SinglePartition" not in plan


def test_cleaning_stays_distributed_and_limits_rows_before_the_shuffle(spark, folder):
    for clean, table in ((cleaning.clean_reviews, "reviews"), (cleaning.clean_apps, "applications")):
        plan = plan_of(clean(read_input(spark, folder, table)))
        assert plan.count("WindowGroupLimit") >= 2
        assert not any(x in plan for x in ("SinglePartition", "EvalPython", "PythonUDF"))


def test_scan_reads_only_needed_columns(spark, folder):
    plan = plan_of(jobs.controller_support_labels(spark, folder))
    assert "PushedFilters: [In(category_id" in plan or "PushedFilters: [IsNotNull(appid), In(category_id" in plan


@pytest.mark.parametrize("name", ["clean_reviews", "daily_review_summary", "games_analytics", "common_words"])
def test_same_results_with_ansi_off_and_another_time_zone(spark, folder, name):
    expected = normalized(getattr(jobs, name)(spark, folder).collect())
    ansi = spark.conf.get("spark.sql.ansi.enabled")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.ansi.enabled", "false")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        got = normalized(getattr(jobs, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == expected


def test_dashboard_invariants(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    if not os.path.isdir(folder):
        pytest.skip("no sf0.01 tables")
    view_rows = jobs.dashboard_view(spark, folder).count()
    split = jobs.free_paid_split(spark, folder).collect()[0]
    tiers = sum(r.games for r in jobs.rating_tier_counts(spark, folder).collect())
    assert split.free_games + split.paid_games == view_rows == tiers
    mix = sum(r.total_games for r in jobs.genre_mix(spark, folder).collect())
    top = sum(r.total_games for r in jobs.genre_mix_top15(spark, folder).collect())
    assert mix == top
