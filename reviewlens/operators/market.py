"""Chart tables over dashboard rows: releases, genres, price bands, tiers and revenue.

Each is a single aggregation over the (already app-sized) dashboard rows;
rankings limit first and number the bounded result afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import mean_of_tenths, rating_tier, tenths
from reviewlens.operators.catalogue import GAMES_ANALYTICS_SQL
from reviewlens.operators.dashboard import DASHBOARD_VIEW_SQL
from reviewlens.operators.review_marts import numbered

# The seven USD price bands of the price chart: (order, label, low, high), inclusive, in dollars.
PRICE_BANDS = [
    (1, "Free", 0.0, 0.0),
    (2, "$1-$5", 0.01, 5.0),
    (3, "$6-$10", 5.01, 10.0),
    (4, "$11-$20", 10.01, 20.0),
    (5, "$21-$30", 20.01, 30.0),
    (6, "$31-$50", 30.01, 50.0),
    (7, "$51+", 50.01, 9999.0),
]

TIERS = ["good", "mixed", "poor"]
OTHERS_GENRE = "Others (Misc)"


def _named_genre() -> F.Column:
    return F.col("genre").isNotNull() & (F.col("genre") != F.lit(""))


def release_trend(view: DataFrame, year: int | None = 0) -> DataFrame:
    """Games per release year, ascending: years above 1990, or any non-zero year when one is selected."""
    floor_year = 0 if year not in (None, 0) else 1990
    return (
        view.filter(F.col("release_year").isNotNull() & (F.col("release_year") > F.lit(floor_year)))
        .groupBy("release_year")
        .agg(F.count(F.lit(1)).alias("games"))
        .select(F.col("release_year").cast("int"), "games")
        .orderBy("release_year")
    )


def genre_mix(view: DataFrame) -> DataFrame:
    """Per named genre: free (price 0), paid (price > 0) and total games, largest first."""
    return (
        view.filter(_named_genre())
        .groupBy("genre")
        .agg(
            F.count_if(F.col("price") == 0).alias("free_games"),
            F.count_if(F.col("price") > 0).alias("paid_games"),
            F.count(F.lit(1)).alias("total_games"),
        )
        .orderBy(F.col("total_games").desc(), F.col("genre").asc())
    )


def genre_mix_top(mix: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` largest genres unchanged, then one ``Others (Misc)`` row summing the rest, if any.

    The input has one row per genre, so the ranking window is bounded by the
    number of genres.
    """
    ranked = mix.withColumn(
        "__rank", F.row_number().over(Window.orderBy(F.col("total_games").desc(), F.col("genre").asc()))
    )
    bucket = F.least(F.col("__rank"), F.lit(k + 1))
    return (
        ranked.groupBy(bucket.alias("position"))
        .agg(
            F.min("genre").alias("__g"),
            F.sum("free_games").alias("free_games"),
            F.sum("paid_games").alias("paid_games"),
            F.sum("total_games").alias("total_games"),
        )
        .select(
            F.when(F.col("position") > F.lit(k), F.lit(OTHERS_GENRE)).otherwise(F.col("__g")).alias("genre"),
            F.col("free_games").cast("bigint"),
            F.col("paid_games").cast("bigint"),
            F.col("total_games").cast("bigint"),
            F.col("position").cast("int"),
        )
        .orderBy("position")
    )


def price_band_ratings(view: DataFrame) -> DataFrame:
    """Per price band: games and their unweighted mean positive rate (half-up, one decimal).

    Always seven rows; an empty band gives 0 and 0.0; prices in no band are left out.
    """
    spark = view.sparkSession
    bands = _band_table(spark)
    band_of = None
    for order, _label, lo, hi in PRICE_BANDS:
        cond = (F.col("price") >= F.lit(lo)) & (F.col("price") <= F.lit(hi))
        band_of = F.when(cond, F.lit(order)) if band_of is None else band_of.when(cond, F.lit(order))
    per_band = (
        view.select(band_of.alias("band_order"), tenths(F.coalesce(F.col("positive_rate"), F.lit(0.0))).alias("__t"))
        .filter(F.col("band_order").isNotNull())
        .groupBy("band_order")
        .agg(F.count(F.lit(1)).alias("games"), F.sum("__t").alias("__t"))
    )
    return (
        bands.join(per_band, "band_order", "left")
        .select(
            F.col("band_order").cast("int"),
            "band",
            F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games"),
            F.coalesce(mean_of_tenths(F.col("__t"), F.col("games")), F.lit(0.0)).alias("avg_positive_rate"),
        )
        .orderBy("band_order")
    )


def _band_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([(o, b) for o, b, _lo, _hi in PRICE_BANDS], "band_order int, band string")


def free_paid_split(view: DataFrame) -> DataFrame:
    """Overall free (price 0) and paid (price > 0) games, genre or not."""
    return view.agg(
        F.count_if(F.col("price") == 0).alias("free_games"),
        F.count_if(F.col("price") > 0).alias("paid_games"),
    )


def rating_tier_counts(view: DataFrame, good: float = 80, mixed: float = 50) -> DataFrame:
    """Games per rating tier; always the three tiers, empty ones as 0."""
    counts = view.groupBy(rating_tier("positive_rate", good, mixed).alias("tier")).agg(
        F.count(F.lit(1)).alias("games")
    )
    tiers = view.sparkSession.createDataFrame([(t,) for t in TIERS], "tier string")
    return tiers.join(counts, "tier", "left").select(
        "tier", F.coalesce(F.col("games"), F.lit(0)).cast("bigint").alias("games")
    )


def top_genres_by_revenue(view: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` named genres with the highest summed revenue (null as 0), exact to the cent."""
    cents = F.round(F.coalesce(F.col("estimated_revenue"), F.lit(0.0)) * F.lit(100)).cast("bigint")
    top = (
        view.filter(_named_genre())
        .groupBy("genre")
        .agg(F.sum(cents).alias("__cents"))
        .orderBy(F.col("__cents").desc(), F.col("genre").asc())
        .limit(k)
    )
    return numbered(top, [F.col("__cents").desc(), F.col("genre").asc()]).select(
        "genre", (F.col("__cents") / F.lit(100.0)).alias("revenue"), "position"
    )


def top_revenue_games(games: DataFrame, k: int = 15) -> DataFrame:
    """Paid games with positive revenue, highest revenue first (ties: smaller appid), ranked 1..k."""
    order = [F.col("estimated_revenue").desc(), F.col("appid").asc()]
    top = games.filter((F.col("price") > 0) & (F.col("estimated_revenue") > 0)).orderBy(*order).limit(k)
    return numbered(top, order, name="rank").select(
        "rank", "appid", "name", "estimated_revenue", "price", "total_reviews"
    )


# DuckDB statements stating the same results over the raw tables.

RELEASE_TREND_SQL = f"""
SELECT CAST(release_year AS INTEGER) AS release_year, count(*) AS games
FROM ({DASHBOARD_VIEW_SQL}) view_
WHERE release_year > 1990
GROUP BY release_year
ORDER BY release_year
"""

GENRE_MIX_SQL = f"""
SELECT genre, count(*) FILTER (WHERE price = 0) AS free_games, count(*) FILTER (WHERE price > 0) AS paid_games,
       count(*) AS total_games
FROM ({DASHBOARD_VIEW_SQL}) view_
WHERE genre IS NOT NULL AND genre <> ''
GROUP BY genre
ORDER BY total_games DESC, genre ASC
"""

GENRE_MIX_TOP15_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_games DESC, genre ASC) AS rank_ FROM ({GENRE_MIX_SQL}) mix
)
SELECT genre, free_games, paid_games, total_games, CAST(rank_ AS INTEGER) AS position FROM ranked WHERE rank_ <= 15
UNION ALL
SELECT 'Others (Misc)', CAST(sum(free_games) AS BIGINT), CAST(sum(paid_games) AS BIGINT),
       CAST(sum(total_games) AS BIGINT), 16
FROM ranked WHERE rank_ > 15 HAVING count(*) > 0
"""

PRICE_BAND_RATINGS_SQL = f"""
WITH bands(band_order, band, lo, hi) AS (
  VALUES (1, 'Free', 0.0, 0.0), (2, '$1-$5', 0.01, 5.0), (3, '$6-$10', 5.01, 10.0), (4, '$11-$20', 10.01, 20.0),
         (5, '$21-$30', 20.01, 30.0), (6, '$31-$50', 30.01, 50.0), (7, '$51+', 50.01, 9999.0)
),
per_band AS (
  SELECT b.band_order, count(*) AS games, sum(CAST(round(v.positive_rate * 10) AS BIGINT)) AS tenths
  FROM ({DASHBOARD_VIEW_SQL}) v
  JOIN bands b ON v.price >= CAST(b.lo AS DOUBLE) AND v.price <= CAST(b.hi AS DOUBLE)
  GROUP BY b.band_order
)
SELECT CAST(b.band_order AS INTEGER) AS band_order, b.band, coalesce(p.games, 0) AS games,
       coalesce(CAST((2 * p.tenths + p.games) // (2 * p.games) AS DOUBLE) / 10, 0.0) AS avg_positive_rate
FROM bands b LEFT JOIN per_band p ON p.band_order = b.band_order
ORDER BY b.band_order
"""

FREE_PAID_SPLIT_SQL = f"""
SELECT count(*) FILTER (WHERE price = 0) AS free_games, count(*) FILTER (WHERE price > 0) AS paid_games
FROM ({DASHBOARD_VIEW_SQL}) view_
"""

RATING_TIER_COUNTS_SQL = f"""
WITH tiers(tier) AS (VALUES ('good'), ('mixed'), ('poor')),
counted AS (
  SELECT CASE WHEN positive_rate >= 80 THEN 'good' WHEN positive_rate >= 50 THEN 'mixed' ELSE 'poor' END AS tier,
         count(*) AS games
  FROM ({DASHBOARD_VIEW_SQL}) view_ GROUP BY 1
)
SELECT t.tier, coalesce(c.games, 0) AS games FROM tiers t LEFT JOIN counted c ON c.tier = t.tier
"""

TOP_GENRES_BY_REVENUE_SQL = f"""
WITH per_genre AS (
  SELECT genre, sum(CAST(round(coalesce(estimated_revenue, 0) * 100) AS BIGINT)) AS cents
  FROM ({DASHBOARD_VIEW_SQL}) view_
  WHERE genre IS NOT NULL AND genre <> ''
  GROUP BY genre
)
SELECT genre, CAST(cents AS DOUBLE) / 100.0 AS revenue,
       CAST(row_number() OVER (ORDER BY cents DESC, genre ASC) AS INTEGER) AS position
FROM per_genre
ORDER BY cents DESC, genre ASC
LIMIT 10
"""

_REVENUE_LEADERS = """
SELECT CAST(row_number() OVER (ORDER BY estimated_revenue DESC, appid ASC) AS INTEGER) AS rank,
       appid, name, estimated_revenue, price, total_reviews
FROM ({source}) games_
WHERE price > 0 AND estimated_revenue > 0
ORDER BY estimated_revenue DESC, appid ASC
LIMIT 15
"""

TOP_REVENUE_GAMES_SQL = _REVENUE_LEADERS.format(source=DASHBOARD_VIEW_SQL)

REVENUE_LEADERBOARD_CLI_SQL = _REVENUE_LEADERS.format(source=GAMES_ANALYTICS_SQL)
