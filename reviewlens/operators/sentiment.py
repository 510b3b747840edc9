"""Predicting a review's recommendation from its text.

The model is naive Bayes over word presence, written as DataFrame
aggregations so that training and scoring are ordinary distributed jobs:

* Tokens are the lower-cased letter-and-digit runs of any script (``\\p{L}``
  and ``\\p{N}``), so Chinese, Cyrillic or emoji-laden text never fails.
* Training counts, per word, the positive and negative training reviews that
  contain it (a partial/final aggregation keyed by word).
* A word's weight is its smoothed log-ratio of presence rates, drawn towards
  zero for rare words, whose ratios are mostly chance; a review's
  log-odds are the class prior plus the weights of its distinct words, and
  the probability is their logistic transform.

Only words present in a review contribute, so review length does not tilt
the prediction toward either class.

Training is eager: the labelled texts and the per-word counts are each
checkpointed to the shared folder once, so the class totals, the weights and
the scoring pass read stored rows instead of re-running upstream cleaning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.columns import NOT_BLANK
from reviewlens.sources.workspace import stored

HELD_OUT_EVERY = 10
#: A word seen in this many reviews counts half as much as its counts alone say.
HALF_TRUST = 10.0
TOKEN_PATTERN = r"[\p{L}\p{N}]+"


def labelled_texts(reviews: DataFrame) -> DataFrame:
    """Cleaned reviews with non-blank text, labelled by their vote."""
    return reviews.filter(F.col("review_text").rlike(NOT_BLANK)).select(
        "recommendationid", "review_text", "is_positive"
    )


def distinct_words(texts: DataFrame, keep: list[str]) -> DataFrame:
    """One row per (review, distinct word)."""
    words = F.array_distinct(F.regexp_extract_all(F.lower(F.col("review_text")), F.lit(TOKEN_PATTERN), 0))
    return texts.select(*keep, F.explode(words).alias("word"))


def fit_word_weights(
    train: DataFrame, half_trust: float = HALF_TRUST, smoothing: float = 1.0
) -> tuple[DataFrame, Column]:
    """Per-word log-ratio weights and the prior log-odds (a scalar subquery column).

    Each training review also contributes one empty-string token, which no
    real token can be, so the same aggregation yields the class totals.
    """
    with_total = distinct_words(train, ["is_positive"]).unionByName(
        train.select("is_positive", F.lit("").alias("word"))
    )
    counts = (
        with_total.groupBy("word")
        .agg(F.count_if(F.col("is_positive")).alias("__a"), F.count_if(~F.col("is_positive")).alias("__b"))
    )
    counts = stored(counts)
    totals = counts.filter(F.col("word") == F.lit(""))
    # No training review at all, or none of one kind, leaves the counts at zero.
    positives = F.coalesce(totals.select("__a").scalar(), F.lit(0))
    negatives = F.coalesce(totals.select("__b").scalar(), F.lit(0))
    s = F.lit(smoothing)
    weight = F.log((F.col("__a") + s) / (positives + s * 2)) - F.log((F.col("__b") + s) / (negatives + s * 2))
    prior = F.log((positives + s) / (negatives + s))
    seen = F.col("__a") + F.col("__b")
    weight = weight * seen / (seen + F.lit(half_trust))
    words = counts.filter(F.col("word") != F.lit("")).select("word", weight.alias("weight"))
    return words, prior


def review_sentiment(
    reviews: DataFrame, held_out_every: int = HELD_OUT_EVERY, half_trust: float = HALF_TRUST
) -> DataFrame:
    """Trains on reviews whose id is not a multiple of ``held_out_every`` and scores the rest.

    Returns one row per held-out review: its label, the predicted probability
    of a positive vote and the prediction (probability >= 0.5).
    """
    data = stored(labelled_texts(reviews))
    held_out = F.pmod(F.col("recommendationid"), F.lit(held_out_every)) == 0
    train = data.filter(F.col("recommendationid").isNotNull() & ~held_out)
    test = data.filter(held_out)
    weights, prior = fit_word_weights(train, half_trust)
    evidence = (
        distinct_words(test, ["recommendationid"])
        .join(weights, "word")
        .groupBy("recommendationid")
        .agg(F.sum("weight").alias("__evidence"))
    )
    log_odds = prior + F.coalesce(F.col("__evidence"), F.lit(0.0))
    probability = F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))
    return (
        test.select("recommendationid", "is_positive")
        .join(evidence, "recommendationid", "left")
        .select(
            "recommendationid",
            "is_positive",
            probability.alias("probability"),
            (probability >= F.lit(0.5)).alias("predicted"),
        )
    )
