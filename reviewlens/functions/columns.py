"""Column expressions shared by the operators.

Every function returns a ``Column`` built from Spark built-ins only, so the
expressions stay inside whole-stage code generation and behave the same with
ANSI mode on or off (all parsing goes through ``try_cast``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIMESTAMP_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
_DIGITS = r"^[0-9]+\z"
#: Matches text with a character that is no white space in any script.
NOT_BLANK = r"(?U)\S"
SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vote_flag(voted_up: str | Column = "voted_up") -> Column:
    """True only when the text, trimmed and lower-cased, is ``true``.

    ``1``, ``yes`` and null are all false: the export's flag is text, and only
    the literal word counts as a recommendation.
    """
    return F.lower(F.trim(_col(voted_up))).eqNullSafe(F.lit("true"))


def created_date(created: str | Column = "timestamp_created") -> Column:
    """Calendar date (UTC) of a creation time given as text.

    Digits only are epoch seconds; ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``
    text (already UTC) gives its date part; anything else is null.
    """
    c = _col(created)
    epoch = c.try_cast("bigint")
    day_number = ((epoch - F.pmod(epoch, F.lit(SECONDS_PER_DAY))) / F.lit(SECONDS_PER_DAY)).try_cast("int")
    return (
        F.when(c.rlike(_DIGITS), F.date_from_unix_date(day_number))
        .when(c.rlike(_TIMESTAMP_TEXT), F.substring(c, 1, 10).try_cast("date"))
    )


def iso_date(text: str | Column) -> Column:
    """Date of ``yyyy-MM-dd`` text; any other form (``Mar 5, 2019``, ``Coming soon``) is null."""
    c = _col(text)
    return F.when(c.rlike(_DATE_TEXT), c.try_cast("date"))


def minutes_to_hours(minutes: str | Column = "author_playtime_forever") -> Column:
    """Minutes as hours, rounded half-up to one decimal; null counts as 0.0.

    The division runs in decimal arithmetic so that exact halves such as
    9 minutes (0.15 h) round up, as they would by hand.
    """
    hours = F.round(_col(minutes).try_cast("decimal(30,6)") / F.lit(60), 1)
    return F.coalesce(hours.cast("double"), F.lit(0.0))


def truncated_count(text: str | Column) -> Column:
    """Count given as text, truncated toward zero; null or junk is 0."""
    return F.coalesce(_col(text).try_cast("double").try_cast("int"), F.lit(0))


def tenths(value: str | Column) -> Column:
    """A one-decimal double as an exact integer number of tenths."""
    return F.round(_col(value) * F.lit(10)).cast("bigint")


def half_up_div(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` rounded half-up to an integer, exactly, on longs.

    Null when the denominator is 0 or null.
    """
    two_d = denominator * F.lit(2)
    shifted = numerator * F.lit(2) + denominator
    quotient = (shifted - F.pmod(shifted, two_d)) / two_d
    return F.when(denominator != 0, quotient.cast("bigint"))


def mean_of_tenths(sum_tenths: Column, rows: Column) -> Column:
    """Mean of one-decimal values from their summed tenths, rounded half-up to one decimal."""
    return half_up_div(sum_tenths, rows) / F.lit(10.0)


def percent_one_decimal(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half-up to one decimal; null when ``whole`` is 0."""
    return half_up_div(part * F.lit(1000), whole) / F.lit(10.0)


def usd_price(price: str | Column = "mat_final_price", currency: str | Column = "mat_currency") -> Column:
    """Price in dollars for USD items (cents / 100, null price as 0); any other currency is 0.0."""
    cents = F.coalesce(_col(price), F.lit(0.0))
    return F.when(_col(currency) == F.lit("USD"), cents / F.lit(100.0)).otherwise(F.lit(0.0))


def usd_cents(price: str | Column = "mat_final_price", currency: str | Column = "mat_currency") -> Column:
    """Price in US cents (0 for other currencies or a null price)."""
    cents = F.coalesce(_col(price), F.lit(0.0))
    return F.when(_col(currency) == F.lit("USD"), cents).otherwise(F.lit(0.0))


def estimated_revenue(cents: Column, reviews: Column, multiplier: int = 30) -> Column:
    """Revenue estimate in dollars: price x reviews x multiplier, computed in cents, divided once."""
    return cents * reviews.cast("double") * F.lit(float(multiplier)) / F.lit(100.0)


def language_count(languages: str | Column = "supported_languages") -> Column:
    """Comma-separated pieces, untrimmed and with repeats; ``''`` gives 1 and null gives -1."""
    pieces = F.size(F.split(_col(languages), ",", -1))
    return F.when(_col(languages).isNull(), F.lit(-1)).otherwise(pieces).cast("int")


def release_year(release_date: str | Column = "release_date") -> Column:
    """Year of the release date, null when the date is unknown."""
    return F.year(_col(release_date)).cast("int")


def rating_tier(rate: str | Column = "positive_rate", good: float = 80, mixed: float = 50) -> Column:
    """``good`` at or above ``good``, ``mixed`` at or above ``mixed``, else (or null) ``poor``."""
    r = _col(rate)
    return (
        F.when(r >= F.lit(good), F.lit("good"))
        .when(r >= F.lit(mixed), F.lit("mixed"))
        .otherwise(F.lit("poor"))
    )
