"""Data-quality figures: row counts before and after cleaning, and storage footprints."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.schemas import QUALITY_LOG_SCHEMA
from reviewlens.sources.files import path_exists

MIB = float(1 << 20)


def storage_footprint(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Per named data set: total bytes of its data files, in MiB to two decimals.

    Files are listed with the ``binaryFile`` source, recursively; only
    ``length`` is selected, so file contents are never read. Hidden and
    bookkeeping files (``_SUCCESS``, ``.crc``) are skipped; a missing path is 0.
    """
    parts = []
    for name, path in paths.items():
        if path_exists(spark, path):
            sizes = (
                spark.read.format("binaryFile")
                .option("recursiveFileLookup", "true")
                .load(path)
                .select(F.lit(name).alias("dataset"), F.col("length"))
            )
        else:
            sizes = spark.createDataFrame([(name, 0)], "dataset string, length bigint")
        parts.append(sizes)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy("dataset").agg(
        F.round(F.coalesce(F.sum("length"), F.lit(0)) / F.lit(MIB), 2).alias("size_mb")
    )


def quality_report(
    spark: SparkSession,
    reviews_scanned: int,
    reviews_cleaned: int,
    apps_scanned: int,
    apps_cleaned: int,
    sizes: dict[str, float] | None = None,
) -> DataFrame:
    """The one-row quality log from counts and sizes (MiB); dropped = scanned - cleaned."""
    s = sizes or {}
    row = (
        reviews_scanned,
        reviews_scanned,
        reviews_cleaned,
        reviews_scanned - reviews_cleaned,
        float(s.get("reviews_raw", 0.0)),
        float(s.get("reviews_cleaned", 0.0)),
        apps_scanned,
        apps_cleaned,
        apps_scanned - apps_cleaned,
        float(s.get("apps_raw", 0.0)),
        float(s.get("apps_cleaned", 0.0)),
    )
    return spark.createDataFrame([row], QUALITY_LOG_SCHEMA)


def empty_quality_log(spark: SparkSession) -> DataFrame:
    """Zero counters and null sizes: what the panel shows before any log exists."""
    return spark.createDataFrame([(0, 0, 0, 0, None, None, 0, 0, 0, None, None)], QUALITY_LOG_SCHEMA)
