"""Outputs that readers see all at once: a set of tables is written aside, then one pointer switches to it.

Every run writes a new set under ``<root>/sets`` and, when all of it is there, an empty file under
``<root>/live`` that names it. The newest such file tells which set is live, so a run that stops part
way leaves readers on the set before it, and a query that still reads an older set is not disturbed.
Replaced sets stay until ``remove_replaced``, which deletes only those that this process made; remove
others that nobody reads any more by their age.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from reviewlens.sources.files import list_children, remove_folder, write_marker, write_table
from reviewlens.sources.workspace import shared_dir

_made: set[str] = set()  # sets that this process began to write


def new_set(root: str) -> str:
    """A folder for the next set's tables, not yet live."""
    folder = f"{root.rstrip('/')}/sets/{uuid.uuid4().hex}"
    _made.add(folder)
    return folder


def publish(spark: SparkSession, root: str, folder: str) -> None:
    """Makes the set in ``folder``, which ``new_set`` named, the live one."""
    pointers = list_children(spark, f"{root.rstrip('/')}/live")
    number = int(pointers[-1].split("-")[0]) + 1 if pointers else 0
    write_marker(spark, f"{root.rstrip('/')}/live/{number:012d}-{folder.rsplit('/', 1)[1]}")


def live_set(spark: SparkSession, root: str) -> str | None:
    """The folder of the live set, or ``None`` before the first one."""
    pointers = list_children(spark, f"{root.rstrip('/')}/live")
    return f"{root.rstrip('/')}/sets/{pointers[-1].split('-')[1]}" if pointers else None


def remove_replaced(spark: SparkSession, root: str) -> list[str]:
    """Deletes this process's sets under ``root`` that are not live; returns the folders of other replaced sets."""
    live, sets = live_set(spark, root), f"{root.rstrip('/')}/sets"
    replaced = {f"{sets}/{name}" for name in list_children(spark, sets)} - {live}
    for folder in replaced & _made:
        remove_folder(spark, folder)
        _made.discard(folder)
        replaced.discard(folder)
    return sorted(replaced)


def output_root(spark: SparkSession, job: str) -> str:
    """Where ``job`` keeps its published output under the shared folder, the same in every run."""
    return f"{shared_dir(spark)}/reviewlens/published/{job}"


def publish_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as the live table ``name`` of the shared folder and returns what was written."""
    spark = df.sparkSession
    root = output_root(spark, name)
    folder = new_set(root)
    write_table(df, f"{folder}/{name}")
    publish(spark, root, folder)
    return spark.read.schema(df.schema).parquet(f"{folder}/{name}")
