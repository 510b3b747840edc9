"""Row choice and exact ranking that stay distributed.

``keep_first`` picks one row per key by a total order. ``row_number() == 1``
over a key window lets Catalyst plan a partial ``WindowGroupLimit`` before the
shuffle, so a key that repeats in many rows (even a hot one) is cut to one row
per map task before anything moves.

``exact_positions`` numbers rows of a frame by a unique ascending column
without a single-partition window: rows are cut into value ranges, each range
is numbered by its own window, and a small prefix sum of range sizes offsets it.
Ranges are cut at approximate quantiles, so they stay balanced for clustered values.

``value_at_rank`` finds one exact order statistic by counting rows in ever narrower value ranges.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Iterable[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """One row per ``key`` value (nulls form one group): the first by ``order``."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("__pick", F.row_number().over(w)).filter(F.col("__pick") == 1).drop("__pick")


def range_index(value: Column, bounds: list) -> Column:
    """How many of the ascending ``bounds`` are at most ``value``: a binary search
    written as nested ``when``s, so it stays inside generated code."""

    def search(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value < F.lit(bounds[mid]), search(lo, mid)).otherwise(search(mid + 1, hi))

    return search(0, len(bounds))


def exact_positions(
    df: DataFrame, column: str, name: str = "position", ranges: int = 256, accuracy: int = 10000
) -> DataFrame:
    """Adds ``name``: the 1-based position of each row by ``column`` ascending.

    ``column`` must be non-null and unique. Rows are split into about
    ``ranges`` value ranges cut at approximate quantiles (one mergeable sketch
    pass; at most ``ranges`` cut points reach the driver), so ranges hold
    similar row counts however the values cluster. The per-range counts are
    prefix-summed and broadcast back, and each range is numbered by its own
    window, so no task ever holds more than one range. The cut points only
    decide which rows share a window; positions are exact.
    """
    fractions = [i / ranges for i in range(1, ranges)]
    cuts = df.select(F.percentile_approx(column, fractions, accuracy)).first()[0] if fractions else None
    bounds = sorted(set(cuts or []))
    with_range = df.withColumn("__range", range_index(F.col(column), bounds))
    sizes = with_range.groupBy("__range").agg(F.count(F.lit(1)).alias("__size"))
    offsets = sizes.withColumn(
        "__offset",
        F.sum("__size").over(Window.orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)),
    ).select("__range", F.coalesce("__offset", F.lit(0)).alias("__offset"))
    local = Window.partitionBy("__range").orderBy(F.col(column).asc())
    return (
        with_range.join(F.broadcast(offsets), "__range")
        .withColumn(name, F.row_number().over(local) + F.col("__offset"))
        .drop("__range", "__offset")
    )


def value_at_rank(df: DataFrame, column: str, rank: int, ranges: int = 256) -> tuple[object, int]:
    """The value of the row at ``rank`` (from 1) by ``column`` descending, nulls last, and how many rows have a higher one.

    Each pass counts the rows at and between approximate quantiles, which is a plain aggregation to
    at most ``2 * ranges`` rows, and goes on inside the one range that holds the rank. A range
    between two quantiles has about a ``ranges``-th of the rows, so a few passes do for any table.
    """
    part, above = df.select(column).filter(F.col(column).isNotNull()), 0
    while True:
        cuts = part.select(F.percentile_approx(column, [i / ranges for i in range(ranges + 1)])).first()[0]
        if not cuts:
            return None, above
        bounds = sorted(set(cuts))
        place = 2 * range_index(F.col(column), bounds) - F.col(column).isin(bounds).cast("int")
        sizes = part.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")).collect()
        for r in sorted(sizes, key=lambda r: -r["place"]):
            if above + r["n"] >= rank:
                break
            above += r["n"]
        else:
            return None, above
        if r["low"] == r["high"]:
            return r["low"], above
        part = part.filter(F.col(column).between(r["low"], r["high"]))
