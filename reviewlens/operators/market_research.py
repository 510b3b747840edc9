"""Questions about the whole catalogue: what goes with success, and where the market has gaps."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import percent_one_decimal, release_year, usd_cents
from reviewlens.operators.catalogue import GAMES_ANALYTICS_UNCAPPED_SQL
from reviewlens.operators.cleaning import CLEANED_APPS_SQL, CLEANED_REVIEWS_SQL
from reviewlens.operators.review_marts import game_review_stats

FACTORS = ("price", "language_count", "mat_achievement_count", "controller_support")
OUTCOMES = ("total_reviews", "positive_rate")


def _known_factors() -> dict:
    """Each factor as a number, null where the catalogue doesn't state it."""
    priced = (F.col("mat_currency") == F.lit("USD")) & F.col("mat_final_price").isNotNull()
    support = F.col("controller_support")
    return {
        "price": F.when(priced, F.col("price")),
        "language_count": F.when(F.col("supported_languages").isNotNull(), F.col("language_count")),
        "mat_achievement_count": F.col("mat_achievement_count"),
        "controller_support": F.when(support == "None", 0).when(support == "Partial", 1).when(support == "Full", 2),
    }


def game_success_factors(games: DataFrame) -> DataFrame:
    """Rank correlation of price, languages, achievements and controller support with reviews and rating.

    ``games`` is the uncapped analytics mart, best stored, as it is read several times. One row per
    factor and outcome over the games where both are known; the correlation is null if either never
    varies. Equal values share their mean rank. Ranks come from counts per distinct value, so no task
    sorts all games: a game's centred rank is half of (games below its value - games above it).
    """
    factors = _known_factors()
    pairs = F.array(*[
        F.struct(F.lit(f).alias("factor"), F.lit(o).alias("outcome"),
                 factors[f].cast("double").alias("x"), F.col(o).cast("double").alias("y"))
        for f in FACTORS for o in OUTCOMES
    ])
    cells = (
        games.select(F.inline(pairs))
        .filter(F.col("x").isNotNull() & F.col("y").isNotNull())
        .groupBy("factor", "outcome", "x", "y")
        .agg(F.count(F.lit(1)).alias("games"))
    )

    def centred_ranks(value: str) -> DataFrame:
        pair = Window.partitionBy("factor", "outcome")
        below = F.sum("same").over(pair.orderBy(value).rowsBetween(Window.unboundedPreceding, -1))
        above = F.sum("same").over(pair.orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, -1))
        return (
            cells.groupBy("factor", "outcome", value)
            .agg(F.sum("games").alias("same"))
            .select("factor", "outcome", value,
                    (F.coalesce(below, F.lit(0)) - F.coalesce(above, F.lit(0))).cast("double").alias(f"rank_{value}"))
        )

    ranked = reduce(lambda df, v: df.join(centred_ranks(v), ["factor", "outcome", v]), ("x", "y"), cells)

    def summed(a: str, b: str):
        return F.sum(F.col("games") * F.col(a) * F.col(b))

    spread = F.sqrt(summed("rank_x", "rank_x")) * F.sqrt(summed("rank_y", "rank_y"))
    found = ranked.groupBy("factor", "outcome").agg(
        F.sum("games").alias("games"),
        F.when(spread > 0, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), summed("rank_x", "rank_y") / spread))).alias("correlation"),
    )
    every = games.sparkSession.createDataFrame([(f, o) for f in FACTORS for o in OUTCOMES], "factor string, outcome string")
    return every.join(found, ["factor", "outcome"], "left").select(
        "factor", "outcome", F.coalesce("games", F.lit(0)).alias("games"), "correlation"
    )


def genre_market_by_year(reviews: DataFrame, apps: DataFrame, app_genres: DataFrame, genres: DataFrame) -> DataFrame:
    """Per genre and release year: games, games of the year before, reception, median price and revenue.

    Takes the cleaned tables. A game counts in each of its known genres; one without reviews counts
    with none. Revenue is summed in cents, exactly.
    """
    stats = game_review_stats(reviews).select("appid", "total_reviews", "positive_reviews")
    games = apps.join(stats, "appid", "left").select(
        "appid",
        release_year().alias("release_year"),
        usd_cents().alias("cents"),
        F.coalesce("total_reviews", F.lit(0)).alias("reviews"),
        F.coalesce("positive_reviews", F.lit(0)).alias("positive"),
    )
    membership = app_genres.select("appid", "genre_id").distinct().join(
        genres.select(F.col("id").alias("genre_id"), F.col("name").alias("genre")), "genre_id"
    )
    revenue_cents = F.col("cents").cast("decimal(16,2)") * F.col("reviews").cast("decimal(16,0)") * F.lit(30)
    yearly = games.join(membership, "appid").groupBy("genre_id", "genre", "release_year").agg(
        F.count(F.lit(1)).alias("games"),
        F.sum("reviews").alias("total_reviews"),
        F.sum("positive").alias("positive"),
        (F.median("cents") / F.lit(100.0)).alias("median_price"),
        (F.sum(revenue_cents).cast("double") / F.lit(100.0)).alias("estimated_revenue"),
    )
    year_before = Window.partitionBy("genre_id").orderBy("release_year").rangeBetween(-1, -1)
    previous = F.coalesce(F.sum("games").over(year_before), F.lit(0))
    return yearly.select(
        "genre_id",
        "genre",
        "release_year",
        "games",
        F.when(F.col("release_year").isNotNull(), previous).alias("previous_games"),
        "total_reviews",
        percent_one_decimal(F.col("positive"), F.col("total_reviews")).alias("positive_rate"),
        "median_price",
        "estimated_revenue",
        (F.col("estimated_revenue") / F.col("games")).alias("revenue_per_game"),
    )


# DuckDB statements stating the same results over the raw tables.

GAME_SUCCESS_FACTORS_SQL = f"""
WITH games AS ({GAMES_ANALYTICS_UNCAPPED_SQL}),
factors AS (
  SELECT appid, 'price' AS factor,
         CASE WHEN mat_currency = 'USD' AND mat_final_price IS NOT NULL THEN price END AS x FROM games
  UNION ALL SELECT appid, 'language_count', CASE WHEN supported_languages IS NOT NULL THEN language_count END FROM games
  UNION ALL SELECT appid, 'mat_achievement_count', mat_achievement_count FROM games
  UNION ALL SELECT appid, 'controller_support',
                   CASE controller_support WHEN 'None' THEN 0 WHEN 'Partial' THEN 1 WHEN 'Full' THEN 2 END FROM games
), outcomes AS (
  SELECT appid, 'total_reviews' AS outcome, CAST(total_reviews AS DOUBLE) AS y FROM games
  UNION ALL SELECT appid, 'positive_rate', positive_rate FROM games
), known AS (
  SELECT factor, outcome, x, y FROM factors JOIN outcomes USING (appid) WHERE x IS NOT NULL AND y IS NOT NULL
), ranked AS (
  SELECT factor, outcome,
         rank() OVER (PARTITION BY factor, outcome ORDER BY x)
           + (count(*) OVER (PARTITION BY factor, outcome, x) - 1) / 2 AS rx,
         rank() OVER (PARTITION BY factor, outcome ORDER BY y)
           + (count(*) OVER (PARTITION BY factor, outcome, y) - 1) / 2 AS ry
  FROM known
), found AS (
  SELECT factor, outcome, count(*) AS games,
         CASE WHEN min(rx) < max(rx) AND min(ry) < max(ry) THEN corr(rx, ry) END AS correlation
  FROM ranked GROUP BY factor, outcome
)
SELECT factor, outcome, coalesce(games, 0) AS games, correlation
FROM (SELECT unnest(['price', 'language_count', 'mat_achievement_count', 'controller_support']) AS factor) f
CROSS JOIN (SELECT unnest(['total_reviews', 'positive_rate']) AS outcome) o
LEFT JOIN found USING (factor, outcome)
"""

GENRE_MARKET_BY_YEAR_SQL = f"""
WITH stats AS (
  SELECT appid, count(recommendationid) AS reviews, count(*) FILTER (WHERE is_positive) AS positive
  FROM ({CLEANED_REVIEWS_SQL}) reviews_ GROUP BY appid
), games AS (
  SELECT a.appid, CAST(year(release_date) AS INTEGER) AS release_year,
         CASE WHEN mat_currency = 'USD' THEN coalesce(mat_final_price, 0.0) ELSE 0.0 END AS cents,
         coalesce(reviews, 0) AS reviews, coalesce(positive, 0) AS positive
  FROM ({CLEANED_APPS_SQL}) a LEFT JOIN stats s ON s.appid = a.appid
), yearly AS (
  SELECT g.id AS genre_id, g.name AS genre, release_year, count(*) AS games,
         CAST(sum(reviews) AS BIGINT) AS total_reviews, CAST(sum(positive) AS BIGINT) AS positive,
         median(cents) / 100 AS median_price,
         CAST(sum(CAST(cents AS DECIMAL(12, 2)) * CAST(reviews * 30 AS DECIMAL(16, 0))) AS DOUBLE) / 100 AS estimated_revenue
  FROM games JOIN (SELECT DISTINCT appid, genre_id FROM application_genres) m USING (appid)
  JOIN genres g ON g.id = m.genre_id
  GROUP BY ALL
)
SELECT y.genre_id, y.genre, y.release_year, y.games,
       CASE WHEN y.release_year IS NOT NULL THEN coalesce(b.games, 0) END AS previous_games, y.total_reviews,
       CASE WHEN y.total_reviews <> 0
            THEN CAST((2000 * y.positive + y.total_reviews) // (2 * y.total_reviews) AS DOUBLE) / 10 END AS positive_rate,
       y.median_price, y.estimated_revenue, y.estimated_revenue / y.games AS revenue_per_game
FROM yearly y LEFT JOIN yearly b ON b.genre_id = y.genre_id AND b.release_year = y.release_year - 1
"""
