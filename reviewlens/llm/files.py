"""Files that tasks write and read themselves, in folders that all executors share."""

from __future__ import annotations

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder's URI and the folder's path in it."""
    files, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    return files, path.rstrip("/")


def publish(files: fs.FileSystem, to: str, write: Callable[[pa.NativeFile], None]) -> None:
    """Write a file under a passing name, then give it its own, so that a lost task leaves no half file."""
    passing = f"{to}.{uuid.uuid4().hex}"
    with files.open_output_stream(passing) as out:
        write(out)
    files.move(passing, to)


def saver(spark: SparkSession, folder: str) -> Callable[[DataFrame, str], DataFrame]:
    """A function that stores a table in ``folder`` under a name and gives it back as read from there."""

    def save(df: DataFrame, name: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    return save
