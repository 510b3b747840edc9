"""Readers and writers at the edges of the jobs.

Raw exports are read against declared schemas (no inference pass, unless asked for). Cleaned
tables are Snappy Parquet; marts small enough to be bounded by construction
(top-k results, one row per date) are written as a single file; reports are
one-row JSON.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import RAW_SCHEMAS

# CSV dialect of the exports: header row, quoted multi-line values, quotes
# escaped by doubling, white space kept as it is. Null is written as \N and an
# empty string as "", so the two stay apart through a round trip.
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the five input tables stored as ``<folder>/<name>.parquet``, with its declared schema."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(folder, name))


def read_raw_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, mode: str = "DROPMALFORMED"
) -> DataFrame:
    """A CSV export with the declared schema; malformed records are dropped by default.

    Without a schema the types are inferred, which reads the export twice; all files must then have
    their columns in the same order.
    """
    if schema is None:
        return spark.read.options(**CSV_OPTIONS).options(inferSchema="true", enforceSchema="false", mode=mode).csv(path)
    return _read_by_name(spark, path, schema, CSV_OPTIONS, mode)


def _read_by_name(spark: SparkSession, path: str, schema: T.StructType, options: dict, mode: str) -> DataFrame:
    """The columns of ``schema``, found by their names in each file's header, in whatever order it has them.

    Other columns are ignored, a missing one is an error. A value that its column's type cannot
    hold makes the record malformed: it is dropped or, in other modes than DROPMALFORMED, null.
    """
    options = {**options, "header": "true"}
    files = [unquote(f) for f in spark.read.text(path).inputFiles()]
    with ThreadPoolExecutor(16) as pool:  # each call reads the start of one file
        headers = list(pool.map(lambda f: tuple(spark.read.options(**options).csv(f).columns), files))
    filled = [(h, f) for h, f in zip(headers, files, strict=True) if h]
    for header, file in filled:
        if missing := [f.name for f in schema if f.name not in header]:
            raise ValueError(f"{file} has no column {', '.join(missing)}")
    reader = spark.read.options(**options).options(enforceSchema="false", columnPruning="false", mode=mode)
    types = {f.name: f.dataType for f in schema}
    typed = [name for name in schema.names if types[name] != T.StringType()] or schema.names
    out = None
    for header in sorted({h for h, _ in filled}):
        own = T.StructType([T.StructField(name, types.get(name, T.StringType())) for name in header])
        part = reader.schema(own).csv([f for h, f in filled if h == header]).select(*schema.names)
        # Always true. It makes every query convert all typed columns, so that none lets a record with a bad value pass.
        part = part.where(F.hash(*typed) >= -(2**31))
        out = part if out is None else out.unionAll(part)
    return spark.createDataFrame([], schema) if out is None else out


def read_raw(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """A raw export in CSV (the export format) or Parquet, with the declared schema."""
    if fmt == "csv":
        return read_raw_csv(spark, path, schema)
    return spark.read.schema(schema).format(fmt).load(path)


def read_lookup_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A single-line lookup CSV (genres, bridges) with a header and a declared schema."""
    return _read_by_name(spark, path, schema, {}, "DROPMALFORMED")


def write_csv_export(df: DataFrame, path: str) -> None:
    """Writes a table in the export dialect, so that it reads back unchanged."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_table(
    spark: SparkSession, path: str, schema: T.StructType | None = None, missing_ok: bool = False
) -> DataFrame:
    """A Parquet table; with ``missing_ok`` an absent table is an empty frame of ``schema``."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    if missing_ok:
        if schema is None:
            raise ValueError("missing_ok needs a schema")
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
    return reader.parquet(path)


def write_table(df: DataFrame, path: str, partitions: int | None = None) -> None:
    """Overwrites a Snappy Parquet table."""
    out = df.repartition(partitions) if partitions else df
    out.write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_mart(df: DataFrame, path: str) -> None:
    """Overwrites a bounded result as exactly one Parquet file.

    Only for results whose size is bounded by construction (top-k tables, one
    row per calendar date, one row per report); large marts use ``write_table``.
    """
    df.coalesce(1).write.mode("overwrite").option("compression", "snappy").parquet(path)


def write_report(df: DataFrame, path: str) -> None:
    """Overwrites a one-row report as a JSON Lines directory."""
    df.coalesce(1).write.mode("overwrite").json(path)


def read_report(
    spark: SparkSession, path: str, schema: T.StructType, default: DataFrame | None = None
) -> DataFrame:
    """A stored report read with its declared schema; ``default`` when it is missing or empty."""
    fallback = default if default is not None else spark.createDataFrame([], schema)
    if not path_exists(spark, path):
        return fallback
    stored = spark.read.schema(schema).option("mode", "DROPMALFORMED").json(path)
    if stored.isEmpty():
        return fallback
    return stored


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop-compatible file system."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it is absent)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str) -> None:
    """Writes an empty file, with the folders above it."""
    fs, p = _fs_path(spark, path)
    fs.create(p, True).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a folder and its contents. Callers pass only folders they wrote themselves."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
