"""The nightly refresh: raw exports in; cleaned tables, four marts and two reports out.

CSV exports are first staged as Parquet (a multi-line CSV is parsed once,
and counts come from Parquet footers). Cleaning runs once: both cleaned
tables are written first and every mart is built from the written tables, which also cuts the lineage so that a lost
executor never re-runs the de-duplication. Each run writes a new set of outputs and makes it
live in one step at its end (see ``published``), so running again, also after a
stop part way, leaves the same outputs as one clean run, and readers never see
marts of two runs together. Errors propagate: a failed step fails the run.
Reviewers on the list of erased ones (see ``erasure``) are left out of everything from the start.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.operators import catalogue, cleaning, keywords, quality, review_marts
from reviewlens.plans import published
from reviewlens.plans.convert import convert_raw_export
from reviewlens.schemas import (
    APP_CATEGORIES_SCHEMA,
    APP_GENRES_SCHEMA,
    CLEANED_APPS_SCHEMA,
    CLEANED_REVIEWS_SCHEMA,
    GENRES_SCHEMA,
    QUALITY_LOG_SCHEMA,
    RAW_APPS_SCHEMA,
    RAW_REVIEWS_SCHEMA,
    RAW_SCHEMAS,
    SUMMARY_SCHEMA,
)
from reviewlens.sources.files import (
    path_exists,
    read_lookup_csv,
    read_raw,
    read_report,
    table_path,
    write_csv_export,
    write_mart,
    write_report,
    write_table,
)

MART_OUTPUTS = ["daily_reviews", "top_games", "common_words", "games_analytics"]
REPORT_OUTPUTS = ["summary", "data_quality_log"]


def nightly_refresh(
    spark: SparkSession,
    raw: dict[str, str],
    out_dir: str,
    as_of: _dt.datetime | None = None,
    raw_format: str = "csv",
    games_limit: int | None = 5000,
) -> DataFrame:
    """Runs the full refresh and returns one row per output with its row count.

    ``raw`` maps ``reviews``, ``applications`` and, optionally, ``genres``,
    ``application_genres`` and ``application_categories`` to their paths. The
    outputs are in the folder that ``published.live_set(spark, out_dir)`` names.
    """
    out = published.new_set(out_dir)
    if path_exists(spark, erased_path(out_dir)):
        raw = {**raw, "reviews": _without_erased(spark, raw["reviews"], out_dir, f"{out}/export", raw_format)}
    if raw_format == "csv":
        raw_reviews = _staged(spark, raw["reviews"], f"{out}/raw_reviews", RAW_REVIEWS_SCHEMA)
        raw_apps = _staged(spark, raw["applications"], f"{out}/raw_apps", RAW_APPS_SCHEMA)
    else:
        raw_reviews = read_raw(spark, raw["reviews"], RAW_REVIEWS_SCHEMA, raw_format)
        raw_apps = read_raw(spark, raw["applications"], RAW_APPS_SCHEMA, raw_format)

    write_table(cleaning.clean_reviews(raw_reviews), f"{out}/cleaned_reviews")
    write_table(cleaning.clean_apps(raw_apps), f"{out}/cleaned_apps")
    reviews = spark.read.schema(CLEANED_REVIEWS_SCHEMA).parquet(f"{out}/cleaned_reviews")
    apps = spark.read.schema(CLEANED_APPS_SCHEMA).parquet(f"{out}/cleaned_apps")

    read_lookup = read_lookup_csv if raw_format == "csv" else (lambda s, path, schema: read_raw(s, path, schema, raw_format))
    lookups = {
        name: read_lookup(spark, raw[name], schema) if raw.get(name) else None
        for name, schema in (
            ("genres", GENRES_SCHEMA),
            ("application_genres", APP_GENRES_SCHEMA),
            ("application_categories", APP_CATEGORIES_SCHEMA),
        )
    }

    write_mart(review_marts.daily_review_summary(reviews), f"{out}/daily_reviews")
    write_mart(review_marts.top_games(reviews, apps), f"{out}/top_games")
    write_mart(keywords.common_words(reviews), f"{out}/common_words")
    games = catalogue.games_analytics(
        reviews,
        apps,
        lookups["application_genres"],
        lookups["genres"],
        lookups["application_categories"],
        limit=games_limit,
    )
    if games_limit is None:
        write_table(games, f"{out}/games_analytics")
    else:
        write_mart(games, f"{out}/games_analytics")

    write_report(review_marts.global_summary(reviews, apps, as_of), f"{out}/summary")
    sizes = quality.storage_footprint(
        spark,
        {
            "reviews_raw": raw["reviews"],
            "reviews_cleaned": f"{out}/cleaned_reviews",
            "apps_raw": raw["applications"],
            "apps_cleaned": f"{out}/cleaned_apps",
        },
    )
    size_of = {r["dataset"]: r["size_mb"] for r in sizes.collect()}
    log = quality.quality_report(
        spark,
        raw_reviews.count(),
        reviews.count(),
        raw_apps.count(),
        apps.count(),
        size_of,
    )
    write_report(log, f"{out}/data_quality_log")
    published.publish(spark, out_dir, out)
    return output_counts(spark, out)


def erased_path(out_dir: str) -> str:
    """The list (``author_steamid``) of reviewers whom no refresh into ``out_dir`` may bring back."""
    return f"{out_dir.rstrip('/')}/erased"


def _without_erased(spark: SparkSession, source: str, out_dir: str, target: str, raw_format: str) -> str:
    """A copy of the review export, in its own format, without the erased reviewers' rows."""
    erased = spark.read.parquet(erased_path(out_dir)).distinct()
    kept = read_raw(spark, source, RAW_REVIEWS_SCHEMA, raw_format).join(erased, "author_steamid", "left_anti")
    kept = kept.select(*RAW_REVIEWS_SCHEMA.names)
    if raw_format == "csv":
        write_csv_export(kept, target)
    else:
        kept.write.format(raw_format).save(target)
    return target


def _staged(spark: SparkSession, source: str, target: str, schema) -> DataFrame:
    """The CSV export converted to Parquet once; cleaning and counting then read the Parquet.

    A multi-line CSV cannot be split inside a file, so it is parsed exactly
    once, and the scanned-row count comes from Parquet footers.
    """
    return convert_raw_export(spark, source, target, schema)


def output_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Row count of every output of a refresh, read back from what was written."""
    parts = [
        spark.read.parquet(f"{out_dir}/{name}").agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("output"), "rows"
        )
        for name in ["cleaned_reviews", "cleaned_apps", *MART_OUTPUTS]
    ]
    for name, schema in zip(REPORT_OUTPUTS, (SUMMARY_SCHEMA, QUALITY_LOG_SCHEMA)):
        parts.append(
            read_report(spark, f"{out_dir}/{name}", schema)
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(name).alias("output"), "rows")
        )
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def raw_tables(data_dir: str) -> dict[str, str]:
    """The paths of the five input tables in a folder."""
    return {name: table_path(data_dir, name) for name in RAW_SCHEMAS}


def nightly_refresh_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """The refresh over a folder of Parquet input tables, writing under the shared folder."""
    return nightly_refresh(spark, raw_tables(data_dir), published.output_root(spark, "nightly_refresh"), as_of, raw_format="parquet")
