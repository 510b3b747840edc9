"""The two JSON reports: the data-quality log and the KPI summary, written and served.

Serving never fails for a missing report: the quality panel falls back to
zero counters and the KPI cards to an all-null row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import cleaning, quality, review_marts
from reviewlens.schemas import (
    CLEANED_APPS_SCHEMA,
    CLEANED_REVIEWS_SCHEMA,
    QUALITY_LOG_SCHEMA,
    SUMMARY_SCHEMA,
)
from reviewlens.plans import published
from reviewlens.sources.files import read_input, read_report, table_path, write_report, write_table


def build_quality_log(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Cleans both inputs into ``out_dir``, then writes and returns the quality log.

    Counts come from the written tables and the raw inputs (Parquet footers
    answer a plain count without decoding rows); sizes count data files only.
    """
    out = out_dir.rstrip("/")
    raw_reviews = read_input(spark, data_dir, "reviews")
    raw_apps = read_input(spark, data_dir, "applications")
    write_table(cleaning.clean_reviews(raw_reviews), f"{out}/cleaned_reviews")
    write_table(cleaning.clean_apps(raw_apps), f"{out}/cleaned_apps")
    sizes = quality.storage_footprint(
        spark,
        {
            "reviews_raw": table_path(data_dir, "reviews"),
            "reviews_cleaned": f"{out}/cleaned_reviews",
            "apps_raw": table_path(data_dir, "applications"),
            "apps_cleaned": f"{out}/cleaned_apps",
        },
    )
    size_of = {r["dataset"]: r["size_mb"] for r in sizes.collect()}
    log = quality.quality_report(
        spark,
        raw_reviews.count(),
        spark.read.schema(CLEANED_REVIEWS_SCHEMA).parquet(f"{out}/cleaned_reviews").count(),
        raw_apps.count(),
        spark.read.schema(CLEANED_APPS_SCHEMA).parquet(f"{out}/cleaned_apps").count(),
        size_of,
    )
    write_report(log, f"{out}/data_quality_log")
    return read_report(spark, f"{out}/data_quality_log", QUALITY_LOG_SCHEMA)


def quality_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = published.output_root(spark, "data_quality_log")
    folder = published.new_set(root)
    log = build_quality_log(spark, data_dir, folder)
    published.publish(spark, root, folder)
    return log


def served_quality_report(spark: SparkSession, path: str) -> DataFrame:
    """The stored quality log, or zero counters (sizes null) when none has been written."""
    return read_report(spark, path, QUALITY_LOG_SCHEMA, default=quality.empty_quality_log(spark))


def served_summary(spark: SparkSession, path: str) -> DataFrame:
    """The stored KPI summary, or one all-null row when none has been written."""
    empty = spark.createDataFrame([(None, None, None, None, None)], SUMMARY_SCHEMA)
    return read_report(spark, path, SUMMARY_SCHEMA, default=empty)


def served_quality_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    quality_log_job(spark, data_dir)
    live = published.live_set(spark, published.output_root(spark, "data_quality_log"))
    return served_quality_report(spark, f"{live}/data_quality_log")


def served_summary_job(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    root = published.output_root(spark, "summary")
    out = published.new_set(root)
    reviews = cleaning.clean_reviews(read_input(spark, data_dir, "reviews"))
    apps = cleaning.clean_apps(read_input(spark, data_dir, "applications"))
    write_report(review_marts.global_summary(reviews, apps, as_of), f"{out}/summary")
    published.publish(spark, root, out)
    return served_summary(spark, f"{published.live_set(spark, root)}/summary")
