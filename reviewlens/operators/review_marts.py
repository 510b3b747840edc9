"""Marts built from the cleaned reviews: daily trend, per-app stats, scorecards, KPIs.

Every mart aggregates the review rows first and joins the catalogue only to
the aggregated result, so the join never sees review-level rows and a hit game
with a tenth of all reviews is absorbed by map-side partial aggregation.
Means are exact: one-decimal playtimes are summed as integer tenths.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import mean_of_tenths, percent_one_decimal, tenths
from reviewlens.operators.cleaning import CLEANED_APPS_SQL, CLEANED_REVIEWS_SQL
from reviewlens.schemas import DAILY_COLUMNS, GAME_STATS_COLUMNS, TOP_GAMES_COLUMNS


def _review_measures() -> list:
    """Sums that the marts are made of. They can be added up over parts of the reviews."""
    return [
        F.count("recommendationid").alias("total_reviews"),
        F.count_if(F.col("is_positive")).alias("positive_reviews"),
        F.sum(tenths("playtime_hours")).alias("__tenths"),
        F.count(F.lit(1)).alias("__rows"),
    ]


def measure_changes(removed: DataFrame, added: DataFrame, keys: list[str]) -> DataFrame:
    """What the measures of each key gain when ``added`` reviews replace ``removed`` ones."""
    gains = added.groupBy(*keys).agg(*_review_measures())
    names = [c for c in gains.columns if c not in keys]
    losses = removed.groupBy(*keys).agg(*_review_measures()).select(*keys, *((-F.col(c)).alias(c) for c in names))
    return gains.unionByName(losses).groupBy(*keys).agg(*(F.sum(c).alias(c) for c in names))


def daily_review_summary(reviews: DataFrame) -> DataFrame:
    """Per review date: review counts, mean playtime and distinct games and reviewers.

    ``total_reviews`` counts non-null ids while positives count every row, so a
    surviving null-id row can make ``negative_reviews`` -1. Dates are
    ``yyyy-MM-dd`` text in ascending order. The result has one row per calendar
    date, so it stays small however large the history grows.
    """
    daily = reviews.groupBy("review_date").agg(
        *_review_measures(),
        F.count_distinct("appid").alias("unique_games"),
        F.count_distinct("author_steamid").alias("unique_reviewers"),
    )
    return daily_rows(daily)


def daily_rows(daily: DataFrame) -> DataFrame:
    """The daily summary from its measures and distinct counts per date."""
    return (
        daily.select(
            F.date_format("review_date", "yyyy-MM-dd").alias("review_date"),
            "total_reviews",
            "positive_reviews",
            mean_of_tenths(F.col("__tenths"), F.col("__rows")).alias("avg_playtime_hours"),
            "unique_games",
            "unique_reviewers",
            (F.col("total_reviews") - F.col("positive_reviews")).alias("negative_reviews"),
        )
        .orderBy("review_date")
        .select(*DAILY_COLUMNS)
    )


def game_review_stats(reviews: DataFrame) -> DataFrame:
    """Per reviewed app (games or not, known or not): review count, positives, mean playtime."""
    return game_stats_rows(reviews.groupBy("appid").agg(*_review_measures()))


def game_stats_rows(measures: DataFrame) -> DataFrame:
    """The review statistics from their measures per app."""
    return measures.select(
        "appid",
        "total_reviews",
        "positive_reviews",
        mean_of_tenths(F.col("__tenths"), F.col("__rows")).alias("avg_playtime_hours"),
    ).select(*GAME_STATS_COLUMNS)


def game_scorecards(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Per cleaned game with reviews: the review scorecard plus the game's store figures.

    ``price`` is the raw ``mat_final_price`` in minor units of whatever currency
    the game is sold in (unlike the analytics mart's USD price).
    """
    stats = reviews.groupBy("appid").agg(
        *_review_measures(), F.count_distinct("author_steamid").alias("unique_reviewers")
    )
    return scorecard_rows(stats, apps)


def scorecard_rows(stats: DataFrame, apps: DataFrame) -> DataFrame:
    """The scorecards from the measures and distinct reviewers per app."""
    return stats.join(
        apps.select("appid", "name", "recommendations_total", "metacritic_score", "mat_final_price"),
        "appid",
    ).select(
        "appid",
        "name",
        "total_reviews",
        "positive_reviews",
        mean_of_tenths(F.col("__tenths"), F.col("__rows")).alias("avg_playtime_hours"),
        "unique_reviewers",
        "recommendations_total",
        "metacritic_score",
        F.col("mat_final_price").alias("price"),
        (F.col("total_reviews") - F.col("positive_reviews")).alias("negative_reviews"),
        percent_one_decimal(F.col("positive_reviews"), F.col("total_reviews")).alias("positive_rate"),
    )


def top_games(reviews: DataFrame, apps: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` reviewed games with the most store recommendations (ties: smaller appid)."""
    return top_scorecards(game_scorecards(reviews, apps), k)


def top_scorecards(scorecards: DataFrame, k: int = 50) -> DataFrame:
    return (
        scorecards.filter(F.col("name").isNotNull())
        .orderBy(F.col("recommendations_total").desc_nulls_last(), F.col("appid").asc())
        .limit(k)
        .select(*TOP_GAMES_COLUMNS)
    )


def global_summary(reviews: DataFrame, apps: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """Headline KPIs over the whole data set, in one row.

    ``last_updated`` is ``as_of`` (the run time by default) as ``yyyy-MM-dd HH:mm:ss``.
    """
    totals = reviews.agg(
        F.count(F.lit(1)).alias("__rows"),
        F.count_if(F.col("is_positive")).alias("positive_reviews"),
        F.count_distinct("author_steamid").alias("unique_reviewers"),
    )
    return summary_row(totals, apps, as_of)


def summary_row(totals: DataFrame, apps: DataFrame, as_of: _dt.datetime | str | None = None) -> DataFrame:
    """The KPIs from the measures and distinct reviewers of all reviews: one row, or none without reviews."""
    stacked = totals.select("__rows", "positive_reviews", "unique_reviewers", F.lit(0).cast("bigint").alias("games")).unionByName(
        apps.agg(F.count(F.lit(1)).alias("games")).select(
            *(F.lit(0).cast("bigint").alias(c) for c in ("__rows", "positive_reviews", "unique_reviewers")), "games"
        )
    )
    summed = stacked.agg(*(F.sum(c).alias(c) for c in stacked.columns))
    return summed.select(
        F.col("__rows").alias("total_reviews"),
        F.col("games").alias("total_games"),
        F.coalesce(percent_one_decimal(F.col("positive_reviews"), F.col("__rows")), F.lit(0.0)).alias("positive_rate"),
        "unique_reviewers",
        F.lit(_format_as_of(as_of)).alias("last_updated"),
    )


def _format_as_of(as_of: _dt.datetime | str | None) -> str:
    if as_of is None:
        as_of = _dt.datetime.now()
    if isinstance(as_of, str):
        return as_of
    return as_of.strftime("%Y-%m-%d %H:%M:%S")


def recent_daily_trend(daily: DataFrame, n: int = 90) -> DataFrame:
    """The ``n`` latest dated rows of the daily summary (rows, not calendar days), oldest first.

    Numeric nulls are shown as 0.
    """
    return (
        daily.orderBy(F.col("review_date").desc())
        .limit(n)
        .na.fill(0)
        .orderBy("review_date")
        .select(*DAILY_COLUMNS)
    )


def daily_trend_between(daily: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """The daily summary's rows from ``start`` to ``end``, both ``yyyy-MM-dd`` and included, oldest first.

    Without one of them that side is open; without both, the result is the recent trend. Numeric
    nulls are shown as 0.
    """
    if start is None and end is None:
        return recent_daily_trend(daily)
    if start is not None:
        daily = daily.filter(F.col("review_date") >= F.lit(start))
    if end is not None:
        daily = daily.filter(F.col("review_date") <= F.lit(end))
    return daily.na.fill(0).orderBy("review_date").select(*DAILY_COLUMNS)


def language_sentiment(reviews: DataFrame) -> DataFrame:
    """Per stored language (null is its own): reviews, how positive they are, and its part of all positive ones."""
    by_language = reviews.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(F.col("is_positive")).alias("positive_reviews"),
        F.sum(tenths("playtime_hours")).alias("__tenths"),
    )
    all_positive = F.sum("positive_reviews").over(Window.partitionBy(F.lit(0)))  # one row per language
    return by_language.select(
        "language",
        "reviews",
        "positive_reviews",
        percent_one_decimal(F.col("positive_reviews"), F.col("reviews")).alias("positive_rate"),
        F.coalesce(percent_one_decimal(F.col("positive_reviews"), all_positive), F.lit(0.0)).alias("share_of_positive"),
        mean_of_tenths(F.col("__tenths"), F.col("reviews")).alias("avg_playtime_hours"),
    )


def enriched_reviews(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Each cleaned review of a cleaned game with the game's store attributes.

    Reviews of non-games and unknown apps drop out. The catalogue side has one
    row per appid; a hot game's many reviews meet one catalogue row, which
    adaptive execution splits across tasks (skew join) or broadcasts when the
    catalogue's measured size allows.
    """
    return reviews.select(
        "recommendationid", "appid", "author_steamid", "playtime_hours", "review_date", "is_positive", "review_text"
    ).join(
        apps.select("appid", "name", "is_free", "metacritic_score", "mat_final_price", "recommendations_total"),
        "appid",
    ).select(
        "recommendationid",
        "appid",
        "author_steamid",
        "playtime_hours",
        "review_date",
        "is_positive",
        "review_text",
        "name",
        "is_free",
        "metacritic_score",
        "mat_final_price",
        "recommendations_total",
    )


def numbered(df: DataFrame, order: list, name: str = "position") -> DataFrame:
    """Adds a 1-based position to an already bounded (top-k) result."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


# DuckDB statements stating the same results over the raw tables.

_CLEANED = f"WITH cleaned_reviews AS ({CLEANED_REVIEWS_SQL}), cleaned_apps AS ({CLEANED_APPS_SQL})"

DAILY_REVIEW_SUMMARY_SQL = f"""
{_CLEANED}
SELECT strftime(review_date, '%Y-%m-%d') AS review_date,
       count(recommendationid) AS total_reviews,
       count(*) FILTER (WHERE is_positive) AS positive_reviews,
       CAST((2 * sum(CAST(round(playtime_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS avg_playtime_hours,
       count(DISTINCT appid) AS unique_games,
       count(DISTINCT author_steamid) AS unique_reviewers,
       count(recommendationid) - count(*) FILTER (WHERE is_positive) AS negative_reviews
FROM cleaned_reviews
GROUP BY review_date
ORDER BY review_date
"""

GAME_REVIEW_STATS_SQL = f"""
{_CLEANED}
SELECT appid,
       count(recommendationid) AS total_reviews,
       count(*) FILTER (WHERE is_positive) AS positive_reviews,
       CAST((2 * sum(CAST(round(playtime_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
         AS avg_playtime_hours
FROM cleaned_reviews
GROUP BY appid
"""

TOP_GAMES_SQL = f"""
{_CLEANED}, stats AS (
  SELECT appid,
         count(recommendationid) AS total_reviews,
         count(*) FILTER (WHERE is_positive) AS positive_reviews,
         CAST((2 * sum(CAST(round(playtime_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
           AS avg_playtime_hours,
         count(DISTINCT author_steamid) AS unique_reviewers
  FROM cleaned_reviews GROUP BY appid
)
SELECT a.appid, a.name, s.total_reviews, s.positive_reviews, s.avg_playtime_hours, s.unique_reviewers,
       a.recommendations_total, a.metacritic_score, a.mat_final_price AS price,
       s.total_reviews - s.positive_reviews AS negative_reviews,
       CASE WHEN s.total_reviews <> 0
            THEN CAST((2000 * s.positive_reviews + s.total_reviews) // (2 * s.total_reviews) AS DOUBLE) / 10
       END AS positive_rate
FROM stats s JOIN cleaned_apps a ON a.appid = s.appid
ORDER BY a.recommendations_total DESC, a.appid ASC
LIMIT 50
"""

RECENT_DAILY_TREND_SQL = f"""
SELECT * FROM (
  SELECT * FROM ({DAILY_REVIEW_SUMMARY_SQL}) daily ORDER BY review_date DESC LIMIT 90
) recent
ORDER BY review_date
"""

DAILY_TREND_2020_SQL = f"""
SELECT * FROM ({DAILY_REVIEW_SUMMARY_SQL}) daily
WHERE review_date BETWEEN '2020-01-01' AND '2020-12-31'
ORDER BY review_date
"""

LANGUAGE_SENTIMENT_SQL = f"""
WITH counted AS (
  SELECT language, count(*) AS reviews, count(*) FILTER (WHERE is_positive) AS positive_reviews,
         CAST(sum(CAST(round(playtime_hours * 10) AS BIGINT)) AS BIGINT) AS tenths
  FROM ({CLEANED_REVIEWS_SQL}) reviews_ GROUP BY language
), totals AS (SELECT CAST(sum(positive_reviews) AS BIGINT) AS all_positive FROM counted)
SELECT language, reviews, positive_reviews,
       CAST((2000 * positive_reviews + reviews) // (2 * reviews) AS DOUBLE) / 10 AS positive_rate,
       CASE WHEN all_positive = 0 THEN 0.0
            ELSE CAST((2000 * positive_reviews + all_positive) // (2 * all_positive) AS DOUBLE) / 10
       END AS share_of_positive,
       CAST((2 * tenths + reviews) // (2 * reviews) AS DOUBLE) / 10 AS avg_playtime_hours
FROM counted, totals
"""

ENRICHED_REVIEWS_SQL = f"""
{_CLEANED}
SELECT r.recommendationid, r.appid, r.author_steamid, r.playtime_hours, r.review_date, r.is_positive,
       r.review_text, a.name, a.is_free, a.metacritic_score, a.mat_final_price, a.recommendations_total
FROM cleaned_reviews r JOIN cleaned_apps a ON a.appid = r.appid
"""
