"""Declared schemas and column lists of every table the library reads or writes.

Raw exports are always read against these declared schemas, never inferred:
inference costs an extra pass over the data and gives types that change with
the contents of a file.
"""

from __future__ import annotations

from pyspark.sql import types as T

RAW_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("recommendationid", T.LongType()),
        T.StructField("appid", T.LongType()),
        T.StructField("author_steamid", T.LongType()),
        T.StructField("language", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("timestamp_created", T.StringType()),
        T.StructField("timestamp_updated", T.LongType()),
        T.StructField("voted_up", T.StringType()),
        T.StructField("votes_up", T.LongType()),
        T.StructField("votes_funny", T.LongType()),
        T.StructField("weighted_vote_score", T.DoubleType()),
        T.StructField("steam_purchase", T.BooleanType()),
        T.StructField("received_for_free", T.BooleanType()),
        T.StructField("written_during_early_access", T.BooleanType()),
        T.StructField("author_playtime_forever", T.DoubleType()),
        T.StructField("author_playtime_at_review", T.DoubleType()),
    ]
)

RAW_APPS_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField("release_date", T.StringType()),
        T.StructField("metacritic_score", T.LongType()),
        T.StructField("recommendations_total", T.StringType()),
        T.StructField("mat_final_price", T.DoubleType()),
        T.StructField("mat_currency", T.StringType()),
        T.StructField("supported_languages", T.StringType()),
        T.StructField("mat_achievement_count", T.LongType()),
    ]
)

GENRES_SCHEMA = T.StructType(
    [T.StructField("id", T.IntegerType()), T.StructField("name", T.StringType())]
)

APP_GENRES_SCHEMA = T.StructType(
    [T.StructField("appid", T.LongType()), T.StructField("genre_id", T.IntegerType())]
)

APP_CATEGORIES_SCHEMA = T.StructType(
    [T.StructField("appid", T.LongType()), T.StructField("category_id", T.IntegerType())]
)

RAW_SCHEMAS = {
    "reviews": RAW_REVIEWS_SCHEMA,
    "applications": RAW_APPS_SCHEMA,
    "genres": GENRES_SCHEMA,
    "application_genres": APP_GENRES_SCHEMA,
    "application_categories": APP_CATEGORIES_SCHEMA,
}

CLEANED_REVIEWS_SCHEMA = T.StructType(
    [
        T.StructField("recommendationid", T.LongType()),
        T.StructField("appid", T.LongType()),
        T.StructField("author_steamid", T.LongType()),
        T.StructField("playtime_hours", T.DoubleType()),
        T.StructField("author_playtime_at_review", T.DoubleType()),
        T.StructField("language", T.StringType()),
        T.StructField("review_text", T.StringType()),
        T.StructField("review_date", T.DateType()),
        T.StructField("is_positive", T.BooleanType()),
        T.StructField("votes_up", T.LongType()),
        T.StructField("votes_funny", T.LongType()),
        T.StructField("weighted_vote_score", T.DoubleType()),
        T.StructField("steam_purchase", T.BooleanType()),
    ]
)
CLEANED_REVIEW_COLUMNS = [f.name for f in CLEANED_REVIEWS_SCHEMA.fields]

CLEANED_APPS_SCHEMA = T.StructType(
    [
        T.StructField("appid", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("type", T.StringType()),
        T.StructField("is_free", T.BooleanType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("metacritic_score", T.IntegerType()),
        T.StructField("recommendations_total", T.IntegerType()),
        T.StructField("mat_final_price", T.DoubleType()),
        T.StructField("mat_currency", T.StringType()),
        T.StructField("supported_languages", T.StringType()),
        T.StructField("mat_achievement_count", T.IntegerType()),
    ]
)
CLEANED_APP_COLUMNS = [f.name for f in CLEANED_APPS_SCHEMA.fields]

DAILY_COLUMNS = [
    "review_date",
    "total_reviews",
    "positive_reviews",
    "avg_playtime_hours",
    "unique_games",
    "unique_reviewers",
    "negative_reviews",
]

GAME_STATS_COLUMNS = ["appid", "total_reviews", "positive_reviews", "avg_playtime_hours"]

TOP_GAMES_COLUMNS = [
    "appid",
    "name",
    "total_reviews",
    "positive_reviews",
    "avg_playtime_hours",
    "unique_reviewers",
    "recommendations_total",
    "metacritic_score",
    "price",
    "negative_reviews",
    "positive_rate",
]

GAMES_COLUMNS = [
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
    "release_year",
    "positive_rate",
    "price",
    "estimated_revenue",
    "language_count",
]

SUMMARY_SCHEMA = T.StructType(
    [
        T.StructField("total_reviews", T.LongType()),
        T.StructField("total_games", T.LongType()),
        T.StructField("positive_rate", T.DoubleType()),
        T.StructField("unique_reviewers", T.LongType()),
        T.StructField("last_updated", T.StringType()),
    ]
)

QUALITY_LOG_SCHEMA = T.StructType(
    [
        T.StructField("reviews_total_scanned", T.LongType()),
        T.StructField("reviews_processed_limit", T.LongType()),
        T.StructField("reviews_cleaned_count", T.LongType()),
        T.StructField("reviews_dropped", T.LongType()),
        T.StructField("reviews_raw_size_mb", T.DoubleType()),
        T.StructField("reviews_cleaned_size_mb", T.DoubleType()),
        T.StructField("apps_total", T.LongType()),
        T.StructField("apps_cleaned", T.LongType()),
        T.StructField("apps_dropped", T.LongType()),
        T.StructField("apps_raw_size_mb", T.DoubleType()),
        T.StructField("apps_cleaned_size_mb", T.DoubleType()),
    ]
)
QUALITY_COUNTER_COLUMNS = [
    "reviews_total_scanned",
    "reviews_processed_limit",
    "reviews_cleaned_count",
    "reviews_dropped",
    "apps_total",
    "apps_cleaned",
    "apps_dropped",
]
