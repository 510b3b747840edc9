"""Edge cases of the operators on small hand-built rows (all values made up for the tests)."""

import datetime as dt

import pytest
from pyspark.sql import Row

from reviewlens.functions.columns import (
    created_date,
    language_count,
    minutes_to_hours,
    truncated_count,
    usd_price,
    vote_flag,
)
from reviewlens.functions.ordering import exact_positions
from reviewlens.operators import catalogue, cleaning, dashboard, market, review_marts
from reviewlens.schemas import RAW_APPS_SCHEMA, RAW_REVIEWS_SCHEMA

REVIEW_FIELDS = [f.name for f in RAW_REVIEWS_SCHEMA.fields]
APP_FIELDS = [f.name for f in RAW_APPS_SCHEMA.fields]


def raw_review(**values):
    # made-up review: ids, the reviewer number and all values are invented for the tests
    base = dict.fromkeys(REVIEW_FIELDS)
    base.update(
        recommendationid=1,
        appid=10,
        author_steamid=76561197960265728,
        timestamp_created="1700000000",
        voted_up="true",
        author_playtime_forever=60.0,
    )
    base.update(values)
    return tuple(base[f] for f in REVIEW_FIELDS)


def raw_app(**values):
    base = dict.fromkeys(APP_FIELDS)
    base.update(appid=10, name="Game", type="game", mat_final_price=1999.0, mat_currency="USD")
    base.update(values)
    return tuple(base[f] for f in APP_FIELDS)


def reviews_df(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_REVIEWS_SCHEMA)


def apps_df(spark, *rows):
    return spark.createDataFrame(list(rows), RAW_APPS_SCHEMA)


def column_values(spark, expr, values, ddl="v string"):
    df = spark.createDataFrame([(v,) for v in values], ddl)
    return [r[0] for r in df.select(expr).collect()]


def test_vote_flag(spark):
    got = column_values(spark, vote_flag("v"), ["true", " TRUE ", "False", "1", "yes", None])
    assert got == [True, True, False, False, False, False]


def test_created_date(spark):
    got = column_values(
        spark,
        created_date("v"),
        ["1700000000", "86399", "86400", "n/a", "", "2023-05-06 23:59:59", "2023-05-06", "2023-02-30", " 86400"],
    )
    assert got == [
        dt.date(2023, 11, 14),
        dt.date(1970, 1, 1),
        dt.date(1970, 1, 2),
        None,
        None,
        dt.date(2023, 5, 6),
        dt.date(2023, 5, 6),
        None,
        None,
    ]


def test_created_date_ignores_session_time_zone(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert column_values(spark, created_date("v"), ["86399"]) == [dt.date(1970, 1, 1)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_minutes_to_hours_rounds_half_up(spark):
    got = column_values(spark, minutes_to_hours("v"), [90.0, 15.0, 2.0, 9.0, 3.0, None], "v double")
    assert got == [1.5, 0.3, 0.0, 0.2, 0.1, 0.0]


def test_truncated_count(spark):
    assert column_values(spark, truncated_count("v"), ["12", "12.7", "x", None, "n/a", "-3.9"]) == [12, 12, 0, 0, 0, -3]


def test_language_count(spark):
    assert column_values(spark, language_count("v"), ["a,b", "a,b,", "", None, "a, a"]) == [2, 3, 1, -1, 2]


def test_usd_price(spark):
    df = spark.createDataFrame([(1999.0, "USD"), (1999.0, "EUR"), (None, "USD"), (500.0, None)], "p double, c string")
    assert [r[0] for r in df.select(usd_price("p", "c")).collect()] == [19.99, 0.0, 0.0, 0.0]


def test_duplicate_id_keeps_the_dated_row(spark):
    raw = reviews_df(
        spark,
        raw_review(recommendationid=5, timestamp_created="n/a", voted_up="true"),
        raw_review(recommendationid=5, timestamp_created="1700000000", voted_up="False"),
    )
    rows = cleaning.clean_reviews(raw).collect()
    assert len(rows) == 1 and rows[0].is_positive is False


def test_duplicate_id_keeps_latest_then_smallest(spark):
    raw = reviews_df(
        spark,
        raw_review(recommendationid=7, timestamp_created="1600000000", author_playtime_forever=1.0),
        raw_review(recommendationid=7, timestamp_created="1700000000", author_playtime_forever=600.0),
        raw_review(recommendationid=7, timestamp_created="1700000100", author_playtime_forever=300.0),
    )
    rows = cleaning.clean_reviews(raw).collect()
    assert [r.playtime_hours for r in rows] == [5.0]


def test_result_does_not_depend_on_partitioning(spark):
    rows = [
        raw_review(recommendationid=i % 7, appid=i % 3, voted_up=["true", "False"][i % 2], author_playtime_forever=float(i))
        for i in range(60)
    ]
    raw = reviews_df(spark, *rows)
    a = sorted(cleaning.clean_reviews(raw).collect())
    b = sorted(cleaning.clean_reviews(raw.repartition(7)).collect())
    assert a == b and len(a) == 7


def test_null_ids_form_one_group_and_count_in_positives(spark):
    raw = reviews_df(
        spark,
        raw_review(recommendationid=None, voted_up="true", author_playtime_forever=60.0),
        raw_review(recommendationid=None, voted_up="true", author_playtime_forever=120.0),
    )
    daily = review_marts.daily_review_summary(cleaning.clean_reviews(raw)).collect()
    assert [(r.total_reviews, r.positive_reviews, r.negative_reviews) for r in daily] == [(0, 1, -1)]


def test_named_games_only(spark):
    raw = apps_df(
        spark,
        raw_app(appid=1, name=" A ", type="game"),
        raw_app(appid=2, name=" ", type="game"),
        raw_app(appid=3, name="B", type="Game"),
        raw_app(appid=4, name="C", type="dlc"),
        raw_app(appid=None, name="D"),
    )
    assert [(r.appid, r.name) for r in cleaning.clean_apps(raw).collect()] == [(1, " A ")]


def test_revenue_and_price(spark):
    raw_reviews = reviews_df(
        spark, *[raw_review(recommendationid=100 * a + i, appid=a) for a in (1, 2, 3) for i in range(10)]
    )
    raw_apps = apps_df(
        spark,
        raw_app(appid=1, mat_final_price=1999.0, mat_currency="USD"),
        raw_app(appid=2, mat_final_price=1999.0, mat_currency="EUR"),
        raw_app(appid=3, mat_final_price=None, mat_currency="USD"),
    )
    games = catalogue.games_analytics(cleaning.clean_reviews(raw_reviews), cleaning.clean_apps(raw_apps))
    got = {r.appid: (r.price, r.estimated_revenue, r.genre, r.controller_support) for r in games.collect()}
    assert got == {1: (19.99, 5997.0, "Unknown", "None"), 2: (0.0, 0.0, "Unknown", "None"), 3: (0.0, 0.0, "Unknown", "None")}


def test_controller_labels(spark):
    bridge = spark.createDataFrame([(1, 75), (2, 307), (3, 75), (3, 307), (4, 2), (1, 75)], "appid bigint, category_id int")
    got = {r.appid: r.controller_support for r in catalogue.controller_support_labels(bridge).collect()}
    assert got == {1: "Full", 2: "Partial", 3: "Full"}


def test_primary_genre_skips_dangling_ids(spark):
    genres = spark.createDataFrame([(1, "Action"), (2, "Indie")], "id int, name string")
    bridge = spark.createDataFrame([(1, 99), (1, 2), (1, 1), (2, 99)], "appid bigint, genre_id int")
    got = {r.appid: r.genre for r in catalogue.primary_genre(bridge, genres).collect()}
    assert got == {1: "Action"}


def games_rows(spark, totals):
    rows = [Row(appid=i + 1, total_reviews=t, name=f"g{i}") for i, t in enumerate(totals)]
    return spark.createDataFrame(rows)


@pytest.mark.parametrize("n,kept", [(20, 20), (21, 20), (100, 99), (101, 99)])
def test_trim_removes_exact_count(spark, n, kept):
    games = games_rows(spark, [i % 5 for i in range(n)])
    assert dashboard.trim_top_reviewed(games).count() == kept


def test_trim_breaks_ties_by_smaller_appid(spark):
    games = games_rows(spark, [7] * 30 + [1] * 70)
    kept = {r.appid for r in dashboard.trim_top_reviewed(games).collect()}
    assert 1 not in kept and 2 in kept and len(kept) == 99


def test_exact_positions_across_ranges(spark):
    df = spark.createDataFrame([(v,) for v in [5, 1000, 3, 77, 10**12, 42]], "appid bigint")
    got = {r.appid: r.position for r in exact_positions(df, "appid", ranges=3).collect()}
    assert got == {3: 1, 5: 2, 42: 3, 77: 4, 1000: 5, 10**12: 6}


def test_search_is_literal_and_case_insensitive(spark):
    games = spark.createDataFrame([(1, "100% Juice"), (2, "Tool_Kit"), (3, None), (4, "ÉCOLE")], "appid long, name string")
    assert [r.appid for r in dashboard.search_games(games, "%").collect()] == [1]
    assert [r.appid for r in dashboard.search_games(games, "l_k").collect()] == [2]
    assert [r.appid for r in dashboard.search_games(games, "école").collect()] == [4]
    assert dashboard.search_games(games, "").count() == 4


def test_slicers_treat_zero_price_as_a_bound(spark):
    games = spark.createDataFrame(
        [(1, 0.0, 2020, "A"), (2, 5.0, 2021, "B")], "appid long, price double, release_year int, genre string"
    )
    assert [r.appid for r in dashboard.slice_games(games, max_price=0).collect()] == [1]
    assert dashboard.slice_games(games, year=0, genre="All").count() == 2


def test_price_bands(spark):
    view = spark.createDataFrame(
        [(p, 50.0) for p in [0.0, 5.0, 5.005, 5.01, 9999.0, 10000.0]], "price double, positive_rate double"
    )
    got = [(r.band_order, r.games) for r in market.price_band_ratings(view).collect()]
    assert got == [(1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (6, 0), (7, 1)]


def test_rating_tiers(spark):
    view = spark.createDataFrame([(r,) for r in [80.0, 79.9, 50.0, 49.9, None]], "positive_rate double")
    assert {r.tier: r.games for r in market.rating_tier_counts(view).collect()} == {"good": 1, "mixed": 2, "poor": 2}


@pytest.mark.parametrize("genres,rows", [(15, 15), (17, 16)])
def test_genre_top_with_others(spark, genres, rows):
    mix = spark.createDataFrame(
        [(f"g{i:02d}", 1, 1, 2 + i) for i in range(genres)], "genre string, free_games long, paid_games long, total_games long"
    )
    top = market.genre_mix_top(mix, 15).collect()
    assert len(top) == rows
    assert sum(r.total_games for r in top) == sum(2 + i for i in range(genres))
    if genres > 15:
        assert top[-1].genre == "Others (Misc)" and top[-1].position == 16


def test_release_trend_filters_early_years(spark):
    view = spark.createDataFrame([(1990,), (1991,), (0,)], "release_year int")
    assert [tuple(r) for r in market.release_trend(view).collect()] == [(1991, 1)]


def test_recent_days_are_rows_not_calendar_days(spark):
    days = [(dt.date(2020, 1, 1) + dt.timedelta(days=2 * i)).isoformat() for i in range(100)]
    daily = spark.createDataFrame([(d, 1, 1, 1.0, 1, 1, 0) for d in days], "review_date string, total_reviews long, positive_reviews long, avg_playtime_hours double, unique_games long, unique_reviewers long, negative_reviews long")
    got = [r.review_date for r in review_marts.recent_daily_trend(daily).collect()]
    assert got == days[10:]


def test_global_summary_without_reviews(spark):
    reviews = cleaning.clean_reviews(reviews_df(spark))
    apps = cleaning.clean_apps(apps_df(spark, raw_app(appid=1)))
    row = review_marts.global_summary(reviews, apps, "2024-01-01 00:00:00").collect()[0]
    assert (row.total_reviews, row.total_games, row.positive_rate, row.last_updated) == (0, 1, 0.0, "2024-01-01 00:00:00")
