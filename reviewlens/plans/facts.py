"""Cleaned reviews for jobs that don't read the text, made without exchanging it.

Text is most of a review table, but the choice among rows of one id depends on it only if they agree
on everything that is compared before it. So rows are chosen by the other columns first, and text is
read again only for ids that are still tied between different results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ordering import ascending_nulls_last
from reviewlens.operators.cleaning import pick_reviews, review_candidates
from reviewlens.schemas import CLEANED_REVIEW_COLUMNS
from reviewlens.sources.files import write_table
from reviewlens.sources.workspace import run_dir

#: Up to this many tied ids (8 MB) go to every task; more are joined by exchanging both sides.
MOST_SENT = 1_000_000

_TEXT = CLEANED_REVIEW_COLUMNS.index("review_text")
_BEFORE_TEXT = ["review_date", *CLEANED_REVIEW_COLUMNS[:_TEXT]]


def clean_review_facts(raw: DataFrame, columns: list[str], most_sent: int = MOST_SENT) -> DataFrame:
    """``columns`` of the cleaned reviews; ``review_text`` can't be one of them.

    The chosen rows are stored under the shared folder, so that a job may read them several times.
    """
    spark, candidates = raw.sparkSession, review_candidates(raw)
    known = [c for c in columns if c in _BEFORE_TEXT]
    open_ = [c for c in columns if c not in _BEFORE_TEXT]
    first = Window.partitionBy("recommendationid").orderBy(
        F.col("review_date").desc_nulls_last(), *ascending_nulls_last(_BEFORE_TEXT[1:])
    )
    rest = F.struct(F.lit(0).alias("_"), *open_)
    chosen = (
        candidates.select(*_BEFORE_TEXT, *open_)
        .withColumn("_rank", F.rank().over(first))
        .filter(F.col("_rank") == 1)
        .groupBy("recommendationid")
        .agg(F.first(F.struct(F.lit(0).alias("_"), *known)).alias("known"), F.min(rest).alias("low"), F.max(rest).alias("high"))
        .withColumn("tied", ~F.col("low").eqNullSafe(F.col("high")))
    )
    folder = run_dir(spark, "review_facts")
    write_table(chosen, folder)
    chosen = spark.read.schema(chosen.schema).parquet(folder)
    settled = chosen.filter(~F.col("tied")).select(*[F.col(f"{'known' if c in known else 'low'}.{c}").alias(c) for c in columns])
    tied = chosen.filter("tied").select(F.col("recommendationid").alias("tied_id"))
    if not (number := tied.count()):
        return settled
    again = candidates.join(
        F.broadcast(tied) if number <= most_sent else tied, F.col("recommendationid").eqNullSafe(F.col("tied_id")), "left_semi"
    )
    return settled.unionAll(pick_reviews(again).select(*columns))
