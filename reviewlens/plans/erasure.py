"""Erasing reviewers from everything that the nightly refresh stored.

The reviewers go on a list beside the outputs, which every later refresh leaves out, so no later
export brings them back. Then all outputs are built anew from the raw exports without them: a review
that an erased one had displaced under the same id returns, and each mart and report counts only who
is left. Readers see the old outputs until the new ones are complete. The raw exports themselves
belong to whoever delivers them and are not changed.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import nightly, published
from reviewlens.sources.files import read_input, write_mart
from reviewlens.sources.workspace import run_dir

OUTPUTS = ["cleaned_reviews", "cleaned_apps", *nightly.MART_OUTPUTS]
COUNTS = ["rows_before", "rows_after", "rows_removed", "rows_added"]


def changed_rows(spark: SparkSession, old: str, new: str, outputs: list[str]) -> DataFrame:
    """Per output, its rows in the sets ``old`` and ``new``, and how many each has that the other lacks.

    Rows are compared by a digest of all their columns, so that no text is exchanged. Repeated rows
    count as often as they occur.
    """

    def digests(folder: str, output: str, before: int) -> DataFrame:
        rows = spark.read.parquet(f"{folder}/{output}")
        digest = F.sha2(F.to_json(F.struct(*rows.columns)), 256)
        return rows.select(F.lit(output).alias("output"), digest.alias("digest"), F.lit(before).alias("before"), F.lit(1 - before).alias("after"))

    both = reduce(DataFrame.unionAll, [digests(folder, o, before) for o in outputs for folder, before in ((old, 1), (new, 0))])
    same = both.groupBy("output", "digest").agg(F.sum("before").alias("before"), F.sum("after").alias("after"))
    gone = F.col("before") - F.col("after")
    counted = same.groupBy("output").agg(
        F.sum("before").alias("rows_before"),
        F.sum("after").alias("rows_after"),
        F.sum(F.greatest(gone, F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(-gone, F.lit(0))).alias("rows_added"),
    )
    every = spark.createDataFrame([(o,) for o in outputs], "output string")
    return every.join(counted, "output", "left").fillna(0).select("output", *COUNTS)


def erase_reviewers(
    spark: SparkSession,
    raw: dict[str, str],
    out_dir: str,
    reviewers: DataFrame,
    as_of: _dt.datetime | None = None,
    raw_format: str = "csv",
    games_limit: int | None = 5000,
) -> DataFrame:
    """Erases ``reviewers`` (``author_steamid``) from the outputs in ``out_dir``; one row per table with what changed.

    The other parameters are those of ``nightly_refresh``. Unknown reviewers change nothing, nor does
    erasing the same ones again. A run that stopped part way is finished by running it again.
    Earlier sets of outputs that this process wrote are deleted. A warning names those of other
    processes, which still hold the erased reviews: delete them.
    """
    before = published.live_set(spark, out_dir)
    if before is None:
        raise ValueError(f"{out_dir} has no outputs of a refresh")
    reviewers.select(F.col("author_steamid").cast("bigint")).dropna().distinct().write.mode("append").parquet(nightly.erased_path(out_dir))
    nightly.nightly_refresh(spark, raw, out_dir, as_of, raw_format, games_limit)
    after = published.live_set(spark, out_dir)
    write_mart(changed_rows(spark, before, after, OUTPUTS), f"{after}/erasure")
    if left := published.remove_replaced(spark, out_dir):
        warnings.warn(f"These earlier outputs still hold erased reviews; delete them: {', '.join(left)}", stacklevel=2)
    return spark.read.parquet(f"{after}/erasure")


def erase_reviewers_job(spark: SparkSession, data_dir: str, every: int = 50) -> DataFrame:
    """Refreshes into a new folder, then erases the reviewers whose id is divisible by ``every`` from it."""
    raw, out = nightly.raw_tables(data_dir), run_dir(spark, "erase_reviewers")
    nightly.nightly_refresh(spark, raw, out, raw_format="parquet")
    asked = read_input(spark, data_dir, "reviews").select("author_steamid").filter(F.col("author_steamid") % every == 0)
    return erase_reviewers(spark, raw, out, asked, raw_format="parquet")
