"""Cleaning the raw exports into the two typed, de-duplicated tables.

Both cleaners are pure ``DataFrame -> DataFrame`` functions with exactly one
shuffle (the de-duplication on the table's key). Filters run first so that
invalid rows never reach the shuffle, and the surviving row per key is chosen
by a total order, so the result does not depend on input order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import (
    NOT_BLANK,
    created_date,
    iso_date,
    minutes_to_hours,
    truncated_count,
    vote_flag,
)
from reviewlens.functions.ordering import ascending_nulls_last, keep_first
from reviewlens.schemas import CLEANED_APP_COLUMNS, CLEANED_REVIEW_COLUMNS

REVIEW_REQUIRED = ["appid", "author_steamid", "voted_up", "timestamp_created"]
APP_REQUIRED = ["appid", "name"]


def review_preference() -> list:
    """Order among rows sharing a review id: latest date first, then every output
    column ascending (strings by code point, false before true), nulls last."""
    return [F.col("review_date").desc_nulls_last()] + ascending_nulls_last(
        [c for c in CLEANED_REVIEW_COLUMNS if c != "review_date"]
    )


def app_preference() -> list:
    """Order among rows sharing an appid: every converted output column ascending, nulls last."""
    return ascending_nulls_last(CLEANED_APP_COLUMNS)


def drop_missing(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows with a value in every required column."""
    return df.dropna(subset=cols)


def keep_named_games(apps: DataFrame) -> DataFrame:
    """Type exactly ``game`` (``Game`` is not) and a name with a visible character."""
    return apps.filter((F.col("type") == F.lit("game")) & F.col("name").rlike(NOT_BLANK))


def review_values() -> list:
    """The cleaned review columns, computed from a raw row."""
    return [
        F.col("recommendationid"),
        F.col("appid"),
        F.col("author_steamid"),
        minutes_to_hours("author_playtime_forever").alias("playtime_hours"),
        F.col("author_playtime_at_review"),
        F.col("language"),
        F.col("review_text"),
        created_date("timestamp_created").alias("review_date"),
        vote_flag("voted_up").alias("is_positive"),
        F.col("votes_up"),
        F.col("votes_funny"),
        F.col("weighted_vote_score"),
        F.col("steam_purchase"),
    ]


def app_values() -> list:
    """The cleaned catalogue columns, computed from a raw row."""
    return [
        F.col("appid"),
        F.col("name"),
        F.col("type"),
        F.col("is_free"),
        iso_date("release_date").alias("release_date"),
        F.col("metacritic_score").try_cast("int").alias("metacritic_score"),
        truncated_count("recommendations_total").alias("recommendations_total"),
        F.col("mat_final_price"),
        F.col("mat_currency"),
        F.col("supported_languages"),
        F.col("mat_achievement_count").try_cast("int").alias("mat_achievement_count"),
    ]


def review_candidates(raw: DataFrame) -> DataFrame:
    """Valid raw reviews converted to the cleaned columns, not yet de-duplicated.

    A row whose date cannot be read is dropped here rather than after the
    de-duplication: it can never win against a dated row of the same id, and
    an id with only undated rows disappears either way.
    """
    return (
        drop_missing(raw, REVIEW_REQUIRED)
        .select(*review_values())
        .filter(F.col("review_date").isNotNull())
    )


def pick_reviews(candidates: DataFrame) -> DataFrame:
    """One row per ``recommendationid`` (null ids form one group) by the review preference."""
    return keep_first(candidates, "recommendationid", review_preference()).select(*CLEANED_REVIEW_COLUMNS)


def clean_reviews(raw: DataFrame) -> DataFrame:
    """Raw review export -> cleaned reviews, one row per review id."""
    return pick_reviews(review_candidates(raw))


def app_candidates(raw: DataFrame) -> DataFrame:
    """Named games of the raw catalogue, converted to the cleaned columns, not yet de-duplicated.

    The type must be exactly ``game`` and the name non-blank after trimming;
    the stored name itself stays untrimmed.
    """
    return (
        keep_named_games(drop_missing(raw, APP_REQUIRED))
        .select(*app_values())
    )


def pick_apps(candidates: DataFrame) -> DataFrame:
    """One row per ``appid``: the smallest by the converted output columns."""
    return keep_first(candidates, "appid", app_preference()).select(*CLEANED_APP_COLUMNS)


def clean_apps(raw: DataFrame) -> DataFrame:
    """Raw catalogue export -> cleaned games, one row per appid."""
    return pick_apps(app_candidates(raw))


# DuckDB statements stating the same results over the raw tables (registered
# as views named after the tables); tests compare the operators with them.

CLEANED_REVIEWS_SQL = """
SELECT recommendationid, appid, author_steamid, playtime_hours, author_playtime_at_review, language,
       review_text, review_date, is_positive, votes_up, votes_funny, weighted_vote_score, steam_purchase
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY recommendationid
      ORDER BY review_date DESC NULLS LAST, recommendationid ASC NULLS LAST, appid ASC NULLS LAST,
               author_steamid ASC NULLS LAST, playtime_hours ASC NULLS LAST,
               author_playtime_at_review ASC NULLS LAST, language ASC NULLS LAST, review_text ASC NULLS LAST,
               is_positive ASC NULLS LAST, votes_up ASC NULLS LAST, votes_funny ASC NULLS LAST,
               weighted_vote_score ASC NULLS LAST, steam_purchase ASC NULLS LAST) AS pick
  FROM (
    SELECT recommendationid, appid, author_steamid,
           coalesce(floor((author_playtime_forever + 3) / 6) / 10.0, 0.0) AS playtime_hours,
           author_playtime_at_review, language, review_text,
           CASE WHEN regexp_full_match(timestamp_created, '[0-9]+')
                  THEN DATE '1970-01-01' + CAST(floor(TRY_CAST(timestamp_created AS BIGINT) / 86400) AS INTEGER)
                WHEN regexp_full_match(timestamp_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                  THEN TRY_CAST(substr(timestamp_created, 1, 10) AS DATE)
           END AS review_date,
           coalesce(lower(trim(voted_up)) = 'true', false) AS is_positive,
           votes_up, votes_funny, weighted_vote_score, steam_purchase
    FROM reviews
    WHERE appid IS NOT NULL AND author_steamid IS NOT NULL AND voted_up IS NOT NULL
      AND timestamp_created IS NOT NULL
  ) converted
) ranked
WHERE pick = 1 AND review_date IS NOT NULL
"""

CLEANED_APPS_SQL = r"""
SELECT appid, name, type, is_free, release_date, metacritic_score, recommendations_total, mat_final_price,
       mat_currency, supported_languages, mat_achievement_count
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY appid
      ORDER BY appid ASC NULLS LAST, name ASC NULLS LAST, type ASC NULLS LAST, is_free ASC NULLS LAST,
               release_date ASC NULLS LAST, metacritic_score ASC NULLS LAST, recommendations_total ASC NULLS LAST,
               mat_final_price ASC NULLS LAST, mat_currency ASC NULLS LAST, supported_languages ASC NULLS LAST,
               mat_achievement_count ASC NULLS LAST) AS pick
  FROM (
    SELECT appid, name, type, is_free,
           CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                THEN TRY_CAST(release_date AS DATE) END AS release_date,
           TRY_CAST(metacritic_score AS INTEGER) AS metacritic_score,
           coalesce(TRY_CAST(trunc(TRY_CAST(recommendations_total AS DOUBLE)) AS INTEGER), 0) AS recommendations_total,
           mat_final_price, mat_currency, supported_languages,
           TRY_CAST(mat_achievement_count AS INTEGER) AS mat_achievement_count
    FROM applications
    WHERE appid IS NOT NULL AND name IS NOT NULL AND type = 'game' AND regexp_matches(name, '[^\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]')
  ) converted
) ranked
WHERE pick = 1
"""
