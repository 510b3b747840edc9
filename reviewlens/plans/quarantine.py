"""The raw rows that cleaning rejects, kept with the reason so that dropped counts can be explained."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.columns import NOT_BLANK, created_date
from reviewlens.operators import cleaning
from reviewlens.sources.files import write_table
from reviewlens.sources.workspace import stored


def _missing(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def _rejected(raw: DataFrame, invalid: Column, values: list[Column], key: str, preference: list[Column]) -> DataFrame:
    """Rows with an ``invalid`` reason, and valid ones that another row with their ``key`` displaced.

    Valid rows compete inside their input partition first and only its winners meet across
    partitions, so a key that repeats in very many rows never gathers in one task. Rows that clean to
    the same values are told apart by their raw columns; whole copies are interchangeable.
    """
    rows = raw.select(F.struct(*raw.columns).alias("__raw"), invalid.alias("reason"), *values)
    valid = rows.filter(F.col("reason").isNull()).withColumn("__part", F.spark_partition_id())
    order = [*preference, F.col("__raw")]

    def ranked(df: DataFrame, *keys: str) -> DataFrame:
        return df.withColumn("__rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))

    local = stored(ranked(valid, key, "__part"))  # read twice below, and a partition's number may differ between runs
    winners = ranked(local.filter(F.col("__rank") == 1), key)
    repeated = [df.filter(F.col("__rank") > 1).select("__raw", F.lit("repeated_id").alias("reason")) for df in (local, winners)]
    found = rows.filter(F.col("reason").isNotNull()).select("__raw", "reason")
    return reduce(DataFrame.unionByName, repeated, found).select("__raw.*", "reason")


def rejected_reviews(raw: DataFrame) -> DataFrame:
    """Raw reviews that ``clean_reviews`` doesn't keep, unchanged, with the first ``reason`` that applies."""
    invalid = F.when(_missing(cleaning.REVIEW_REQUIRED), "missing_value").when(created_date().isNull(), "invalid_date")
    return _rejected(raw, invalid, cleaning.review_values(), "recommendationid", cleaning.review_preference())


def rejected_apps(raw: DataFrame) -> DataFrame:
    """Raw catalogue rows that ``clean_apps`` doesn't keep, unchanged, with the first ``reason`` that applies."""
    invalid = (
        F.when(_missing(cleaning.APP_REQUIRED), "missing_value")
        .when(~F.col("type").eqNullSafe(F.lit("game")), "not_a_game")
        .when(~F.col("name").rlike(NOT_BLANK), "blank_name")
    )
    return _rejected(raw, invalid, cleaning.app_values(), "appid", cleaning.app_preference())


def quarantine_rejected(raw_reviews: DataFrame, raw_apps: DataFrame, out_dir: str) -> DataFrame:
    """Writes both rejected sets under ``out_dir`` and counts them per data set, id and reason."""
    spark = raw_reviews.sparkSession
    counts = []
    for name, key, rows in (
        ("reviews", "recommendationid", rejected_reviews(raw_reviews)),
        ("applications", "appid", rejected_apps(raw_apps)),
    ):
        path = f"{out_dir.rstrip('/')}/rejected_{name}"
        write_table(rows, path)
        stored = spark.read.schema(rows.schema).parquet(path)
        counts.append(
            stored.groupBy(F.col(key).alias("id"), "reason")
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("dataset"), "id", "reason", "rows")
        )
    return counts[0].unionByName(counts[1])


# A DuckDB statement stating the same counts over the raw tables.

REJECTED_RECORDS_SQL = r"""
WITH judged AS (
  SELECT 'reviews' AS dataset, recommendationid AS id,
         CASE WHEN appid IS NULL OR author_steamid IS NULL OR voted_up IS NULL OR timestamp_created IS NULL
                THEN 'missing_value'
              WHEN NOT regexp_full_match(timestamp_created, '[0-9]+')
                   AND (NOT regexp_full_match(timestamp_created, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                        OR TRY_CAST(substr(timestamp_created, 1, 10) AS DATE) IS NULL)
                THEN 'invalid_date' END AS reason
  FROM reviews
  UNION ALL
  SELECT 'applications', appid,
         CASE WHEN appid IS NULL OR name IS NULL THEN 'missing_value'
              WHEN type IS DISTINCT FROM 'game' THEN 'not_a_game'
              WHEN NOT regexp_matches(name, '[^\s\pZ\x{0B}\x{1C}-\x{1F}\x{85}]') THEN 'blank_name' END
  FROM applications
), counted AS (SELECT dataset, id, reason, count(*) AS rows FROM judged GROUP BY ALL)
SELECT dataset, id, coalesce(reason, 'repeated_id') AS reason,
       CASE WHEN reason IS NULL THEN rows - 1 ELSE rows END AS rows
FROM counted WHERE reason IS NOT NULL OR rows > 1
"""
