"""How games are received: helpful reviews, ratings over time, small successes, and what translations bring."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import NOT_BLANK, percent_one_decimal
from reviewlens.operators.catalogue import GAMES_ANALYTICS_UNCAPPED_SQL
from reviewlens.operators.cleaning import CLEANED_APPS_SQL, CLEANED_REVIEWS_SQL
from reviewlens.operators.review_marts import numbered

#: What a store calls a language in its list of supported ones, where that isn't the reviews' own name for it.
STORE_NAMES = {
    "brazilian": "portuguese",
    "koreana": "korean",
    "latam": "spanish",
    "schinese": "simplified chinese",
    "tchinese": "traditional chinese",
}


def helpful_reviews(reviews: DataFrame, apps: DataFrame, k: int = 3) -> DataFrame:
    """For each game, the ``k`` positive and the ``k`` other reviews that players found most helpful.

    Reviews without text, and those nobody found helpful, are left out. Ties go to more helpful votes,
    then to the smaller id. Each task passes on at most ``k`` reviews per game and vote, so a hit
    game's texts are not gathered in one place.
    """
    score = F.col("weighted_vote_score")
    best = Window.partitionBy("appid", "is_positive").orderBy(
        score.desc(), F.col("votes_up").desc_nulls_last(), F.col("recommendationid").asc_nulls_last()
    )
    picked = (
        reviews.filter(F.col("review_text").rlike(NOT_BLANK) & (score > 0) & ~F.isnan(score))
        .withColumn("position", F.row_number().over(best))
        .filter(F.col("position") <= k)
    )
    return picked.join(apps.select("appid", "name"), "appid").select(
        "appid", "name", "is_positive", "position", "recommendationid", "language", "review_text", "weighted_vote_score", "votes_up"
    )


def game_rating_history(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Per game and month with reviews: the month's reviews and rating, and both from the first review on.

    Reviews are counted per month before they meet the catalogue, so only counts are exchanged.
    """
    monthly = reviews.groupBy("appid", F.trunc("review_date", "month").alias("first_day")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if("is_positive").alias("positive_reviews")
    )
    so_far = Window.partitionBy("appid").orderBy("first_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        monthly.join(apps.select("appid", "name"), "appid")
        .withColumn("reviews_so_far", F.sum("reviews").over(so_far))
        .withColumn("positive_so_far", F.sum("positive_reviews").over(so_far))
        .select(
            "appid",
            "name",
            F.date_format("first_day", "yyyy-MM").alias("month"),
            "reviews",
            "positive_reviews",
            percent_one_decimal(F.col("positive_reviews"), F.col("reviews")).alias("positive_rate"),
            "reviews_so_far",
            percent_one_decimal(F.col("positive_so_far"), F.col("reviews_so_far")).alias("positive_rate_so_far"),
        )
    )


def wilson_lower(positive: Column, total: Column, z: float = 1.96) -> Column:
    """The lower end of the Wilson interval for a share: near the share for many votes, well below it for few."""
    p, square = F.least(positive / total, F.lit(1.0)), z * z
    return (p + square / (2 * total) - z * F.sqrt(p * (1 - p) / total + square / (4 * total * total))) / (1 + square / total)


def hidden_gems(games: DataFrame, k: int = 50, good: float = 80) -> DataFrame:
    """The ``k`` best-rated games with fewer reviews than the mean reviewed game.

    ``games`` is the uncapped analytics mart, best stored, as it is read twice.
    """
    reviewed = games.filter(F.col("total_reviews") > 0)
    mean = reviewed.agg(F.avg("total_reviews")).scalar()
    score = wilson_lower(F.col("positive_reviews"), F.col("total_reviews"))
    best = (
        reviewed.filter((F.col("positive_rate") >= good) & (F.col("total_reviews") < mean))
        .withColumn("score", score)
        .orderBy(F.col("score").desc(), "appid")
        .limit(k)
    )
    return numbered(best, [F.col("score").desc(), F.col("appid")]).select(
        "position", "appid", "name", "genre", "release_year", "price", "total_reviews", "positive_rate", "score"
    )


def localization_impact(reviews: DataFrame, apps: DataFrame) -> DataFrame:
    """Per language of the reviews, how games that support it and those that don't fare in it.

    Takes the cleaned tables; games that state no languages are left out. Always two rows per language.
    ``reviews`` (appid, language, is_positive) is best stored, as it is read twice. It is counted per
    game and language first, and what follows works on those counts.
    """
    stated = apps.filter(F.col("supported_languages").rlike(NOT_BLANK)).select("appid", "supported_languages")
    piece = F.explode(F.split("supported_languages", ","))
    supported = stated.select("appid", piece.alias("piece")).select(
        "appid", F.lower(F.trim(F.regexp_replace("piece", "(?s)(<| - ).*", ""))).alias("store_name")
    ).distinct()

    language = F.lower(F.trim("language"))
    counts = (
        reviews.groupBy("appid", F.when(language.rlike(NOT_BLANK), language).alias("language"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if("is_positive").alias("positive"))
        .join(stated.select("appid"), "appid")
    )
    per_game = stated.select("appid").join(counts.groupBy("appid").agg(F.sum("reviews").alias("all_reviews")), "appid", "left")
    totals = per_game.agg(F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("all_reviews"), F.lit(0)).alias("all_reviews"))
    with_name = supported.join(per_game, "appid").groupBy("store_name").agg(
        F.count(F.lit(1)).alias("games"), F.coalesce(F.sum("all_reviews"), F.lit(0)).alias("all_reviews")
    )

    renamed = F.create_map(*[F.lit(x) for pair in STORE_NAMES.items() for x in pair])
    named = counts.filter(F.col("language").isNotNull()).withColumn("store_name", F.coalesce(renamed[F.col("language")], "language"))
    own = named.join(supported.withColumn("supports", F.lit(True)), ["appid", "store_name"], "left")
    sums = own.groupBy("language", "store_name").agg(*[
        F.coalesce(F.sum(F.when(F.col("supports").isNotNull() == flag, F.col(c))), F.lit(0)).alias(f"{c}_{flag}")
        for c in ("reviews", "positive") for flag in (True, False)
    ])
    zero = F.lit(0)
    yes_games, yes_reviews = F.coalesce("games", zero), F.coalesce("all_reviews", zero)
    sides = F.array(
        F.struct(F.lit(True).alias("supported"), yes_games.alias("games"), yes_reviews.alias("all_reviews"),
                 F.col("reviews_True").alias("reviews"), F.col("positive_True").alias("positive")),
        F.struct(F.lit(False).alias("supported"), (totals.select("games").scalar() - yes_games).alias("games"),
                 (totals.select("all_reviews").scalar() - yes_reviews).alias("all_reviews"),
                 F.col("reviews_False").alias("reviews"), F.col("positive_False").alias("positive")),
    )
    return sums.join(with_name, "store_name", "left").select("language", F.inline(sides)).select(
        "language",
        "supported",
        "games",
        "all_reviews",
        "reviews",
        F.when(F.col("all_reviews") > 0, F.try_divide("reviews", "all_reviews") * 100).alias("share_of_reviews"),
        percent_one_decimal(F.col("positive"), F.col("reviews")).alias("positive_rate"),
    )


# DuckDB statements stating the same results over the raw tables.

_CLEANED = f"WITH cleaned_reviews AS ({CLEANED_REVIEWS_SQL}), cleaned_apps AS ({CLEANED_APPS_SQL})"
_VISIBLE = r"'[^\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]'"

HELPFUL_REVIEWS_SQL = f"""
{_CLEANED}
SELECT appid, name, is_positive, CAST(position AS INTEGER) AS position, recommendationid, language, review_text,
       weighted_vote_score, votes_up
FROM (
  SELECT r.*, a.name, row_number() OVER (
      PARTITION BY r.appid, is_positive
      ORDER BY weighted_vote_score DESC, votes_up DESC NULLS LAST, recommendationid ASC NULLS LAST) AS position
  FROM cleaned_reviews r JOIN cleaned_apps a ON a.appid = r.appid
  WHERE regexp_matches(review_text, {_VISIBLE}) AND weighted_vote_score > 0 AND NOT isnan(weighted_vote_score)
) ranked
WHERE position <= 3
"""

GAME_RATING_HISTORY_SQL = f"""
{_CLEANED}, monthly AS (
  SELECT a.appid, a.name, strftime(review_date, '%Y-%m') AS month, count(*) AS reviews,
         count(*) FILTER (WHERE is_positive) AS positive_reviews
  FROM cleaned_reviews r JOIN cleaned_apps a ON a.appid = r.appid GROUP BY ALL
), running AS (
  SELECT m.appid, m.month, CAST(sum(e.reviews) AS BIGINT) AS reviews_so_far, CAST(sum(e.positive_reviews) AS BIGINT) AS positive_so_far
  FROM monthly m JOIN monthly e ON e.appid = m.appid AND e.month <= m.month GROUP BY ALL
)
SELECT appid, name, month, reviews, positive_reviews,
       CAST((2000 * positive_reviews + reviews) // (2 * reviews) AS DOUBLE) / 10 AS positive_rate,
       reviews_so_far,
       CAST((2000 * positive_so_far + reviews_so_far) // (2 * reviews_so_far) AS DOUBLE) / 10 AS positive_rate_so_far
FROM monthly JOIN running USING (appid, month)
"""

HIDDEN_GEMS_SQL = f"""
WITH reviewed AS (
  SELECT *, least(positive_reviews / total_reviews, 1.0) AS p, CAST(total_reviews AS DOUBLE) AS n
  FROM ({GAMES_ANALYTICS_UNCAPPED_SQL}) games WHERE total_reviews > 0
), scored AS (
  SELECT *, (p + 1.96 ^ 2 / (2 * n) - 1.96 * sqrt(p * (1 - p) / n + 1.96 ^ 2 / (4 * n ^ 2))) / (1 + 1.96 ^ 2 / n) AS score
  FROM reviewed WHERE positive_rate >= 80 AND n < (SELECT avg(total_reviews) FROM reviewed)
)
SELECT CAST(row_number() OVER (ORDER BY round(score, 12) DESC, appid) AS INTEGER) AS position, appid, name, genre, release_year,
       price, total_reviews, positive_rate, score
FROM scored ORDER BY position LIMIT 50
"""

LOCALIZATION_IMPACT_SQL = f"""
{_CLEANED}, games AS (
  SELECT appid, list_transform(string_split(supported_languages, ','),
                               lambda x: lower(trim(string_split(string_split(x, '<')[1], ' - ')[1]))) AS names
  FROM cleaned_apps WHERE regexp_matches(supported_languages, {_VISIBLE})
), given AS (
  SELECT appid, lower(trim(language)) AS language, is_positive FROM cleaned_reviews JOIN games USING (appid)
), languages AS (
  SELECT DISTINCT language, CASE language
           WHEN 'brazilian' THEN 'portuguese' WHEN 'latam' THEN 'spanish' WHEN 'koreana' THEN 'korean'
           WHEN 'schinese' THEN 'simplified chinese' WHEN 'tchinese' THEN 'traditional chinese' ELSE language END AS name
  FROM given WHERE regexp_matches(language, {_VISIBLE})
), sides AS (
  SELECT language, supported, appid, list_contains(names, name) = supported AS here
  FROM languages, (VALUES (true), (false)) v(supported), games
), counted AS (
  SELECT s.language, supported, count(DISTINCT s.appid) FILTER (WHERE here) AS games,
         count(g.appid) FILTER (WHERE here) AS all_reviews,
         count(*) FILTER (WHERE here AND g.language = s.language) AS reviews,
         count(*) FILTER (WHERE here AND g.language = s.language AND is_positive) AS positive
  FROM sides s LEFT JOIN given g ON g.appid = s.appid GROUP BY ALL
)
SELECT language, supported, games, all_reviews, reviews,
       CASE WHEN all_reviews > 0 THEN reviews / all_reviews * 100 END AS share_of_reviews,
       CASE WHEN reviews > 0 THEN CAST((2000 * positive + reviews) // (2 * reviews) AS DOUBLE) / 10 END AS positive_rate
FROM counted
"""
