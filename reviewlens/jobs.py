"""Ready-to-run jobs: each takes a session and the folder holding the input tables.

The folder holds ``reviews``, ``applications``, ``genres``,
``application_genres`` and ``application_categories``, one Parquet table
each. Every job reads whole tables, runs the operators and returns a lazy
DataFrame; jobs that also persist outputs write them under the cluster's
shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import (
    approx, catalogue, cleaning, dashboard, keywords, market, market_research, profiling, reception, review_marts, sentiment, similar_games,
)
from reviewlens.plans import erasure, facts, nightly, published, quarantine, reports
from reviewlens.schemas import RAW_SCHEMAS
from reviewlens.sources.files import read_input
from reviewlens.sources.workspace import stored


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_reviews(read_input(spark, data_dir, "reviews"))


def _stored_reviews(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    """Cleaned reviews projected to ``columns``, cleaned once and stored.

    For jobs that read the cleaned reviews in several branches: each branch
    then scans the stored projection instead of repeating the cleaning
    shuffle, and a lost executor never sends the job back to the raw export.
    Also for jobs over all reviews that need no text, which then stays out of the shuffle.
    """
    if "review_text" not in columns:
        return facts.clean_review_facts(read_input(spark, data_dir, "reviews"), columns)
    return stored(_reviews(spark, data_dir).select(*columns))


def _apps(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_apps(read_input(spark, data_dir, "applications"))


def _games(spark: SparkSession, data_dir: str, limit: int | None = 5000) -> DataFrame:
    return catalogue.games_analytics(
        _reviews(spark, data_dir),
        _apps(spark, data_dir),
        read_input(spark, data_dir, "application_genres"),
        read_input(spark, data_dir, "genres"),
        read_input(spark, data_dir, "application_categories"),
        limit=limit,
    )


def _stored_games(spark: SparkSession, data_dir: str, limit: int | None = 5000) -> DataFrame:
    """The mart, computed once and checkpointed to the shared folder.

    Dashboard operators read their input several times (counts, the trim's
    per-value table, range bounds); reading a stored mart keeps each of those
    a scan of an app-sized table instead of a re-run of cleaning and joins.
    """
    return stored(_games(spark, data_dir, limit))


def _view(spark: SparkSession, data_dir: str, **slicers) -> DataFrame:
    return dashboard.dashboard_view(_stored_games(spark, data_dir), **slicers)


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned reviews, stored as the live ``cleaned_reviews`` table."""
    return published.publish_table(_reviews(spark, data_dir), "cleaned_reviews")


def clean_apps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned games, stored as the live ``cleaned_apps`` table."""
    return published.publish_table(_apps(spark, data_dir), "cleaned_apps")


def daily_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    columns = ["recommendationid", "appid", "author_steamid", "playtime_hours", "review_date", "is_positive"]
    return review_marts.daily_review_summary(_stored_reviews(spark, data_dir, columns))


def game_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_marts.game_review_stats(_reviews(spark, data_dir))


def top_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_marts.top_games(_reviews(spark, data_dir), _apps(spark, data_dir))


def global_summary(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    return review_marts.global_summary(_reviews(spark, data_dir), _apps(spark, data_dir), as_of)


def recent_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_marts.recent_daily_trend(daily_review_summary(spark, data_dir))


def daily_trend_between(
    spark: SparkSession, data_dir: str, start: str | None = "2020-01-01", end: str | None = "2020-12-31"
) -> DataFrame:
    return review_marts.daily_trend_between(daily_review_summary(spark, data_dir), start, end)


def language_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_marts.language_sentiment(_reviews(spark, data_dir))


def enriched_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return review_marts.enriched_reviews(_reviews(spark, data_dir), _apps(spark, data_dir))


def games_liked_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_games.games_liked_together(enriched_reviews(spark, data_dir), _apps(spark, data_dir))


def recommend_games(spark: SparkSession, data_dir: str) -> DataFrame:
    enriched = stored(enriched_reviews(spark, data_dir).select("author_steamid", "appid", "is_positive"))
    return similar_games.recommend_games(enriched, similar_games.games_liked_together(enriched, _apps(spark, data_dir)))


def game_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return reception.game_rating_history(
        _stored_reviews(spark, data_dir, ["appid", "review_date", "is_positive"]), _apps(spark, data_dir)
    )


def helpful_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return reception.helpful_reviews(_reviews(spark, data_dir), _apps(spark, data_dir))


def hidden_gems(spark: SparkSession, data_dir: str) -> DataFrame:
    return reception.hidden_gems(_stored_games(spark, data_dir, limit=None))


def localization_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    return reception.localization_impact(
        _stored_reviews(spark, data_dir, ["appid", "language", "is_positive"]), _apps(spark, data_dir)
    )


def common_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.common_words(_reviews(spark, data_dir))


def keyword_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.keyword_weights(common_words(spark, data_dir))


def praise_and_complaint_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.praise_and_complaint_words(_stored_reviews(spark, data_dir, ["is_positive", "review_text"]))


def approx_top_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return keywords.approx_top_keywords(_stored_reviews(spark, data_dir, ["review_text"]))


def controller_support_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.controller_support_labels(read_input(spark, data_dir, "application_categories"))


def games_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games(spark, data_dir)


def games_analytics_uncapped(spark: SparkSession, data_dir: str) -> DataFrame:
    return _games(spark, data_dir, limit=None)


def dashboard_view(
    spark: SparkSession,
    data_dir: str,
    search: str | None = None,
    genre: str | None = None,
    year: int | None = None,
    max_price: float | None = None,
) -> DataFrame:
    return _view(spark, data_dir, search=search, genre=genre, year=year, max_price=max_price)


def served_games(
    spark: SparkSession,
    data_dir: str,
    genre: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    year: int | None = None,
) -> DataFrame:
    return dashboard.served_games(_games(spark, data_dir), genre, min_price, max_price, year)


def slicer_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.slicer_options(_games(spark, data_dir))


def explore_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return dashboard.explore_games(_view(spark, data_dir))


def trim_top_reviewed_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    trimmed = dashboard.trim_top_reviewed(_stored_games(spark, data_dir, limit=None))
    return trimmed.select(
        "appid",
        "name",
        "genre",
        "total_reviews",
        "positive_reviews",
        "avg_playtime_hours",
        "positive_rate",
        "price",
        "estimated_revenue",
        "release_year",
    )


def game_name_search(spark: SparkSession, data_dir: str, text: str = "") -> DataFrame:
    return dashboard.catalogue_search(_apps(spark, data_dir), text)


def release_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.release_trend(_view(spark, data_dir))


def genre_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.genre_mix(_view(spark, data_dir))


def genre_mix_top15(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.genre_mix_top(market.genre_mix(_view(spark, data_dir)), 15)


def price_band_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.price_band_ratings(_view(spark, data_dir))


def free_paid_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.free_paid_split(_view(spark, data_dir))


def rating_tier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.rating_tier_counts(_view(spark, data_dir))


def top_genres_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_genres_by_revenue(_view(spark, data_dir))


def top_revenue_games(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_revenue_games(_view(spark, data_dir))


def revenue_leaderboard_cli(spark: SparkSession, data_dir: str) -> DataFrame:
    return market.top_revenue_games(_games(spark, data_dir))


def game_success_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_research.game_success_factors(_stored_games(spark, data_dir, limit=None))


def genre_market_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return market_research.genre_market_by_year(
        _reviews(spark, data_dir),
        _apps(spark, data_dir),
        read_input(spark, data_dir, "application_genres"),
        read_input(spark, data_dir, "genres"),
    )


def approx_game_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_game_unique_reviewers(_reviews(spark, data_dir))


def approx_daily_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_summary(_reviews(spark, data_dir))


def approx_global_unique_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_unique_reviewers_by_language(_reviews(spark, data_dir))


def review_sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentiment.review_sentiment(_reviews(spark, data_dir))


def profile_raw_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.profile_columns({name: read_input(spark, data_dir, name) for name in RAW_SCHEMAS})


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    root = published.output_root(spark, "rejected_records")
    folder = published.new_set(root)
    counts = quarantine.quarantine_rejected(read_input(spark, data_dir, "reviews"), read_input(spark, data_dir, "applications"), folder)
    published.publish(spark, root, folder)
    return counts


def data_quality_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.quality_log_job(spark, data_dir)


def served_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.served_quality_report_job(spark, data_dir)


def served_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.served_summary_job(spark, data_dir)


def nightly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return nightly.nightly_refresh_job(spark, data_dir)


def erase_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    return erasure.erase_reviewers_job(spark, data_dir)
