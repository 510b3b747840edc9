"""Catalogue enrichment and the games analytics mart.

The mart joins four per-app tables (review stats, cleaned games, primary
genre, controller label) on ``appid``. Each is already reduced to one row per
app before the joins, so every join is between app-sized inputs and they share
one hash partitioning on ``appid``; only the fixed 33-row genre lookup is
broadcast by hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import (
    estimated_revenue,
    language_count,
    percent_one_decimal,
    release_year,
    usd_cents,
    usd_price,
)
from reviewlens.operators.cleaning import CLEANED_APPS_SQL, CLEANED_REVIEWS_SQL
from reviewlens.operators.review_marts import game_review_stats
from reviewlens.schemas import GAMES_COLUMNS

FULL_CONTROLLER = 75
PARTIAL_CONTROLLER = 307


def controller_support_labels(
    app_categories: DataFrame, full: int = FULL_CONTROLLER, partial: int = PARTIAL_CONTROLLER
) -> DataFrame:
    """Per app with a controller category: ``Full`` if it has ``full``, else ``Partial``."""
    return (
        app_categories.filter(F.col("category_id").isin(full, partial) & F.col("appid").isNotNull())
        .groupBy("appid")
        .agg(F.max((F.col("category_id") == F.lit(full)).cast("int")).alias("__full"))
        .select(
            "appid",
            F.when(F.col("__full") == 1, F.lit("Full")).otherwise(F.lit("Partial")).alias("controller_support"),
        )
    )


def primary_genre(app_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per app: the name of its lowest genre id that exists in the lookup.

    Bridge rows naming an unknown genre id drop out.
    """
    lookup = genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre"))
    return (
        app_genres.filter(F.col("appid").isNotNull())
        .join(lookup, "genre_id")
        .groupBy("appid")
        .agg(F.min_by("genre", "genre_id").alias("genre"))
    )


def attach_genre(apps: DataFrame, primary: DataFrame | None = None) -> DataFrame:
    """Adds ``genre``: null for an app absent from ``primary``; ``Unknown`` for all without a genre source."""
    if primary is None:
        return apps.withColumn("genre", F.lit("Unknown"))
    return apps.join(primary, "appid", "left")


def attach_review_stats(apps: DataFrame, stats: DataFrame) -> DataFrame:
    """Adds the per-app review measures; apps without reviews drop out."""
    return apps.join(stats, "appid")


def attach_controller(games: DataFrame, labels: DataFrame | None = None) -> DataFrame:
    """Adds ``controller_support``; no match, or no label source, gives ``None``."""
    if labels is None:
        return games.withColumn("controller_support", F.lit("None"))
    return games.join(labels, "appid", "left").withColumn(
        "controller_support", F.coalesce(F.col("controller_support"), F.lit("None"))
    )


def most_reviewed(games: DataFrame, k: int = 5000) -> DataFrame:
    """The ``k`` rows with the most reviews (ties: smaller appid), a bounded top-k."""
    return games.orderBy(F.col("total_reviews").desc(), F.col("appid").asc()).limit(k)


def games_analytics(
    reviews: DataFrame,
    apps: DataFrame,
    app_genres: DataFrame | None = None,
    genres: DataFrame | None = None,
    app_categories: DataFrame | None = None,
    limit: int | None = 5000,
) -> DataFrame:
    """The dashboard mart: reviewed games with genre, controller support, stats, price and revenue.

    Without a genre source every game's genre is ``Unknown``; a game absent
    from the bridge has a null genre. Without a category source, or with no
    match, ``controller_support`` is ``None``. ``limit`` keeps the most-reviewed
    games (ties: smaller appid); ``None`` keeps all.
    """
    return games_from_stats(game_review_stats(reviews), apps, app_genres, genres, app_categories, limit)


def games_from_stats(
    stats: DataFrame,
    apps: DataFrame,
    app_genres: DataFrame | None = None,
    genres: DataFrame | None = None,
    app_categories: DataFrame | None = None,
    limit: int | None = 5000,
) -> DataFrame:
    """The same mart from the review statistics per app."""
    primary = primary_genre(app_genres, genres) if app_genres is not None and genres is not None else None
    labels = controller_support_labels(app_categories) if app_categories is not None else None
    games = attach_controller(attach_review_stats(attach_genre(apps, primary), stats), labels)
    mart = games.select(
        "appid",
        "name",
        "release_date",
        "mat_final_price",
        "mat_currency",
        "recommendations_total",
        "metacritic_score",
        "supported_languages",
        "mat_achievement_count",
        "genre",
        "total_reviews",
        "positive_reviews",
        "avg_playtime_hours",
        "controller_support",
        release_year("release_date").alias("release_year"),
        percent_one_decimal(F.col("positive_reviews"), F.col("total_reviews")).alias("positive_rate"),
        usd_price().alias("price"),
        estimated_revenue(usd_cents(), F.col("total_reviews")).alias("estimated_revenue"),
        language_count().alias("language_count"),
    )
    if limit is not None:
        mart = most_reviewed(mart, limit)
    return mart.select(*GAMES_COLUMNS)


# DuckDB statements stating the same results over the raw tables.

CONTROLLER_SUPPORT_LABELS_SQL = """
SELECT appid, CASE WHEN bool_or(category_id = 75) THEN 'Full' ELSE 'Partial' END AS controller_support
FROM application_categories
WHERE category_id IN (75, 307) AND appid IS NOT NULL
GROUP BY appid
"""

_GAMES_UNCAPPED_BODY = f"""
WITH cleaned_reviews AS ({CLEANED_REVIEWS_SQL}),
cleaned_apps AS ({CLEANED_APPS_SQL}),
stats AS (
  SELECT appid,
         count(recommendationid) AS total_reviews,
         count(*) FILTER (WHERE is_positive) AS positive_reviews,
         CAST((2 * sum(CAST(round(playtime_hours * 10) AS BIGINT)) + count(*)) // (2 * count(*)) AS DOUBLE) / 10
           AS avg_playtime_hours
  FROM cleaned_reviews GROUP BY appid
),
genre AS (
  SELECT ag.appid, arg_min(g.name, ag.genre_id) AS genre
  FROM application_genres ag JOIN genres g ON g.id = ag.genre_id
  WHERE ag.appid IS NOT NULL
  GROUP BY ag.appid
),
controller AS ({CONTROLLER_SUPPORT_LABELS_SQL})
SELECT a.appid, a.name, a.release_date, a.mat_final_price, a.mat_currency, a.recommendations_total,
       a.metacritic_score, a.supported_languages, a.mat_achievement_count, g.genre,
       s.total_reviews, s.positive_reviews, s.avg_playtime_hours,
       coalesce(c.controller_support, 'None') AS controller_support,
       CAST(year(a.release_date) AS INTEGER) AS release_year,
       CASE WHEN s.total_reviews <> 0
            THEN CAST((2000 * s.positive_reviews + s.total_reviews) // (2 * s.total_reviews) AS DOUBLE) / 10
       END AS positive_rate,
       CASE WHEN a.mat_currency = 'USD' THEN coalesce(a.mat_final_price, 0.0) / 100.0 ELSE 0.0 END AS price,
       CASE WHEN a.mat_currency = 'USD' THEN coalesce(a.mat_final_price, 0.0) ELSE 0.0 END
         * CAST(s.total_reviews AS DOUBLE) * 30.0 / 100.0 AS estimated_revenue,
       CASE WHEN a.supported_languages IS NULL THEN -1
            ELSE CAST(len(string_split(a.supported_languages, ',')) AS INTEGER) END AS language_count
FROM cleaned_apps a
JOIN stats s ON s.appid = a.appid
LEFT JOIN genre g ON g.appid = a.appid
LEFT JOIN controller c ON c.appid = a.appid
"""

GAMES_ANALYTICS_UNCAPPED_SQL = _GAMES_UNCAPPED_BODY

GAMES_ANALYTICS_SQL = f"""
SELECT * FROM ({_GAMES_UNCAPPED_BODY}) games ORDER BY total_reviews DESC, appid ASC LIMIT 5000
"""
