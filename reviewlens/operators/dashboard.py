"""What the dashboard shows: slicing, search, outlier trim and the sortable table.

All operators take rows shaped like the games analytics mart. The outlier trim removes an exact
number of top rows by rank without a window over all rows; it runs a few small jobs when it is
called, to find the cut (see ``trim_top_reviewed``). The others are lazy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.columns import rating_tier
from reviewlens.functions.ordering import exact_positions, value_at_rank
from reviewlens.operators.catalogue import GAMES_ANALYTICS_SQL, GAMES_ANALYTICS_UNCAPPED_SQL
from reviewlens.operators.cleaning import CLEANED_APPS_SQL
from reviewlens.operators.review_marts import numbered
from reviewlens.schemas import GAMES_COLUMNS

EXPLORE_SORTS = ("total_reviews", "positive_rate", "avg_playtime_hours", "price", "recommendations_total")


def fill_numeric_nulls(games: DataFrame) -> DataFrame:
    """Numeric nulls become 0; string and date columns keep their nulls."""
    numeric = [
        f.name for f in games.schema.fields if isinstance(f.dataType, T.NumericType)
    ]
    return games.na.fill(0, subset=numeric)


def search_games(games: DataFrame, text: str | None) -> DataFrame:
    """Names containing ``text`` as a literal substring, ignoring case; a null name is ``''``.

    ``%``, ``_`` and regex characters are plain characters (no LIKE or regex).
    Empty text keeps every row.
    """
    if not text:
        return games
    name = F.lower(F.coalesce(F.col("name"), F.lit("")))
    return games.filter(F.contains(name, F.lower(F.lit(text))))


def slice_games(
    games: DataFrame,
    genre: str | None = None,
    year: int | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
) -> DataFrame:
    """AND of optional slicers. ``All``/empty genre and year 0 mean no filter; a price bound of 0 is real."""
    out = games
    if genre not in (None, "", "All"):
        out = out.filter(F.col("genre") == F.lit(genre))
    if year not in (None, 0):
        out = out.filter(F.col("release_year") == F.lit(int(year)))
    if min_price is not None:
        out = out.filter(F.col("price") >= F.lit(float(min_price)))
    if max_price is not None:
        out = out.filter(F.col("price") <= F.lit(float(max_price)))
    return out


def trim_top_reviewed(
    games: DataFrame, by: str = "total_reviews", percent: float = 1, min_rows: int = 20
) -> DataFrame:
    """Removes exactly ``ceil(n * percent / 100)`` rows with the highest ``by`` when n > ``min_rows``.

    Ties remove the smaller ``appid`` first, so equal values can fall on both
    sides of the cut. The rank is found without a global sort: ``value_at_rank``
    finds the value at the cut, all games above it go, and only those that have
    just this value are ranked by ``appid`` with ``exact_positions``.
    """
    n = games.count()
    cut = math.ceil(n * float(percent) / 100.0) if n > min_rows else 0
    if cut <= 0:
        return games
    value, above = value_at_rank(games, by, cut)
    own = F.col(by).eqNullSafe(F.lit(value))
    # Games without a value rank last.
    below = F.lit(False) if value is None else F.col(by).isNull() | (F.col(by) < F.lit(value))
    tied = exact_positions(games.filter(own), "appid", name="__pos").filter(F.col("__pos") > cut - above).drop("__pos")
    return games.filter(below).unionByName(tied)


def dashboard_view(
    games: DataFrame,
    search: str | None = None,
    genre: str | None = "All",
    year: int | None = 0,
    max_price: float | None = None,
    trim: bool = True,
) -> DataFrame:
    """The rows the dashboard charts: fill numeric nulls, search, slice, then trim the top 1%."""
    out = fill_numeric_nulls(games)
    out = search_games(out, search)
    out = slice_games(out, genre=genre, year=year, max_price=max_price)
    if trim:
        out = trim_top_reviewed(out)
    return out


def served_games(
    games: DataFrame,
    genre: str | None = None,
    min_price: float | None = None,
    max_price: float | None = None,
    year: int | None = None,
) -> DataFrame:
    """The games endpoint: slicers on the raw mart first, then numeric nulls as 0; no trim."""
    return fill_numeric_nulls(slice_games(games, genre=genre, year=year, min_price=min_price, max_price=max_price))


def slicer_options(games: DataFrame) -> DataFrame:
    """Genre choices (non-empty, ascending) and year choices (> 1990, descending), numbered per facet."""
    genres = (
        games.filter(F.col("genre").isNotNull() & (F.col("genre") != F.lit("")))
        .select(F.col("genre").alias("value"))
        .distinct()
        .select(
            F.lit("genre").alias("facet"),
            "value",
            F.row_number().over(Window.orderBy("value")).cast("int").alias("position"),
        )
    )
    years = (
        games.filter(F.col("release_year") > 1990)
        .select("release_year")
        .distinct()
        .select(
            F.lit("year").alias("facet"),
            F.col("release_year").cast("string").alias("value"),
            F.row_number().over(Window.orderBy(F.col("release_year").desc())).cast("int").alias("position"),
        )
    )
    return genres.unionByName(years)


def explore_games(
    view: DataFrame, sort_by: str = "total_reviews", descending: bool = True, k: int = 50
) -> DataFrame:
    """The first ``k`` rows by ``sort_by`` (null as 0) in either direction, ties by smaller appid."""
    if sort_by not in EXPLORE_SORTS:
        raise ValueError(f"sort_by must be one of {EXPLORE_SORTS}")
    key = F.coalesce(F.col(sort_by).cast("double"), F.lit(0.0))
    order = [key.desc() if descending else key.asc(), F.col("appid").asc()]
    top = view.withColumn("__key", key).orderBy(*order).limit(k)
    return numbered(top, [F.col("__key").desc() if descending else F.col("__key").asc(), F.col("appid").asc()]).select(
        "position",
        "appid",
        "name",
        "genre",
        "total_reviews",
        "positive_rate",
        "avg_playtime_hours",
        "price",
        "recommendations_total",
        rating_tier("positive_rate").alias("tier"),
    )


def catalogue_search(apps: DataFrame, text: str | None) -> DataFrame:
    """Cleaned games whose name contains ``text``, case-insensitively, as (appid, name)."""
    return search_games(apps.select("appid", "name"), text)


# DuckDB statements stating the same results over the raw tables.

_FILLED_COLUMNS = """
  coalesce(appid, 0) AS appid, name, release_date, coalesce(mat_final_price, 0) AS mat_final_price, mat_currency,
  coalesce(recommendations_total, 0) AS recommendations_total, coalesce(metacritic_score, 0) AS metacritic_score,
  supported_languages, coalesce(mat_achievement_count, 0) AS mat_achievement_count, genre,
  coalesce(total_reviews, 0) AS total_reviews, coalesce(positive_reviews, 0) AS positive_reviews,
  coalesce(avg_playtime_hours, 0) AS avg_playtime_hours, controller_support,
  coalesce(release_year, 0) AS release_year, coalesce(positive_rate, 0) AS positive_rate,
  coalesce(price, 0) AS price, coalesce(estimated_revenue, 0) AS estimated_revenue,
  coalesce(language_count, 0) AS language_count
"""

_GAME_COLUMN_LIST = ", ".join(GAMES_COLUMNS)

DASHBOARD_VIEW_SQL = f"""
WITH filled AS (SELECT {_FILLED_COLUMNS} FROM ({GAMES_ANALYTICS_SQL}) games),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_reviews DESC, appid ASC) AS rank_, count(*) OVER () AS rows_
  FROM filled
)
SELECT {_GAME_COLUMN_LIST} FROM ranked WHERE rows_ <= 20 OR rank_ > ceil(rows_ / 100.0)
"""

SERVED_GAMES_SQL = f"SELECT {_FILLED_COLUMNS} FROM ({GAMES_ANALYTICS_SQL}) games"

SLICER_OPTIONS_SQL = f"""
WITH games AS ({GAMES_ANALYTICS_SQL})
SELECT 'genre' AS facet, genre AS value, CAST(row_number() OVER (ORDER BY genre) AS INTEGER) AS position
FROM (SELECT DISTINCT genre FROM games WHERE genre IS NOT NULL AND genre <> '') g
UNION ALL
SELECT 'year', CAST(release_year AS VARCHAR), CAST(row_number() OVER (ORDER BY release_year DESC) AS INTEGER)
FROM (SELECT DISTINCT release_year FROM games WHERE release_year > 1990) y
"""

EXPLORE_GAMES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY total_reviews DESC, appid) AS INTEGER) AS position,
       appid, name, genre, total_reviews, positive_rate, avg_playtime_hours, price, recommendations_total,
       CASE WHEN positive_rate >= 80 THEN 'good' WHEN positive_rate >= 50 THEN 'mixed' ELSE 'poor' END AS tier
FROM ({DASHBOARD_VIEW_SQL}) view_
ORDER BY total_reviews DESC, appid
LIMIT 50
"""

TRIM_TOP_REVIEWED_CATALOGUE_SQL = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (ORDER BY total_reviews DESC, appid ASC) AS rank_, count(*) OVER () AS rows_
  FROM ({GAMES_ANALYTICS_UNCAPPED_SQL}) games
)
SELECT appid, name, genre, total_reviews, positive_reviews, avg_playtime_hours, positive_rate, price,
       estimated_revenue, release_year
FROM ranked WHERE rows_ <= 20 OR rank_ > ceil(rows_ / 100.0)
"""

GAME_NAME_SEARCH_SQL = f"SELECT appid, name FROM ({CLEANED_APPS_SQL}) apps"
