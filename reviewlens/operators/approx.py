"""Distinct counts estimated with theta sketches, in one pass over the reviews.

A sketch keeps the smallest hashes of a group's values, so distinct reviewers per app or per day
cost no shuffle of (group, reviewer) pairs. It holds every value, and so counts exactly, until the
group has more distinct values than the sketch has entries. Beyond that the standard error is one
over the square root of the entries: 1.6% for the 4,096 entries kept per app or date, 0.8% for the
16,384 kept for each of the few languages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import mean_of_tenths, tenths
from reviewlens.schemas import DAILY_COLUMNS

#: Entries of a sketch, as powers of two.
SKETCH_BITS = 12
FINE_SKETCH_BITS = 14


def estimated_distinct(column: str, bits: int = SKETCH_BITS):
    """Aggregate: about how many distinct non-null values ``column`` has."""
    return F.theta_sketch_estimate(F.theta_sketch_agg(column, bits))


def approx_game_unique_reviewers(reviews: DataFrame) -> DataFrame:
    """Per reviewed app: exact review and positive counts, estimated distinct reviewers."""
    return reviews.groupBy("appid").agg(
        F.count("recommendationid").alias("total_reviews"),
        F.count_if(F.col("is_positive")).alias("positive_reviews"),
        estimated_distinct("author_steamid").alias("unique_reviewers"),
    )


def approx_daily_summary(reviews: DataFrame) -> DataFrame:
    """The daily summary with estimated distinct games and reviewers per date."""
    counted = reviews.groupBy("review_date").agg(
        F.count("recommendationid").alias("total_reviews"),
        F.count_if(F.col("is_positive")).alias("positive_reviews"),
        F.sum(tenths("playtime_hours")).alias("__tenths"),
        F.count(F.lit(1)).alias("__rows"),
        estimated_distinct("appid").alias("unique_games"),
        estimated_distinct("author_steamid").alias("unique_reviewers"),
    )
    return (
        counted.select(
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


def approx_unique_reviewers_by_language(reviews: DataFrame) -> DataFrame:
    """Estimated distinct reviewers per stored language (null is its own group) and overall.

    The overall row merges the languages' sketches, so the reviews are read once.
    """
    by_language = reviews.groupBy("language").agg(
        F.count(F.lit(1)).alias("reviews"), F.theta_sketch_agg("author_steamid", FINE_SKETCH_BITS).alias("sketch")
    )
    scopes = F.array(
        F.struct(F.lit("language").alias("scope"), F.col("language")),
        F.struct(F.lit("all").alias("scope"), F.lit(None).cast("string").alias("language")),
    )
    return (
        by_language.select(F.inline(scopes), "reviews", "sketch")
        .groupBy("scope", "language")
        .agg(
            F.sum("reviews").alias("reviews"),
            F.theta_sketch_estimate(F.theta_union_agg("sketch", FINE_SKETCH_BITS)).alias("unique_reviewers"),
        )
    )
