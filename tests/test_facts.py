"""Reviews cleaned without their text are the cleaned reviews."""

import itertools
import random

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import cleaning
from reviewlens.plans.facts import clean_review_facts
from reviewlens.schemas import CLEANED_REVIEW_COLUMNS, RAW_REVIEWS_SCHEMA
from tests.helpers import normalized

COLUMNS = [c for c in CLEANED_REVIEW_COLUMNS if c != "review_text"]


def rows(df):
    return normalized(tuple(r) for r in df.collect())


@pytest.mark.parametrize("most_sent", [0, 1000])
def test_ties_that_only_the_text_decides(spark, most_sent):
    # Made-up reviews: ids with up to three rows that differ in text, vote and number of votes.
    texts, votes = [None, "", "a", "b"], ["True", "False"]
    mixed = random.Random(1).sample(list(itertools.product(texts, votes, [None, 1, 2])), 24)
    given = [
        {"recommendationid": i // 3 or None, "appid": 1, "author_steamid": 2, "voted_up": vote, "timestamp_created": "2024-01-01",
         "review_text": text, "votes_up": n}
        for i, (text, vote, n) in enumerate(mixed)
    ]
    raw = spark.createDataFrame([tuple(r.get(c) for c in RAW_REVIEWS_SCHEMA.names) for r in given], RAW_REVIEWS_SCHEMA)
    expected = cleaning.clean_reviews(raw)
    for columns in (COLUMNS, ["is_positive"], ["appid", "review_date"], ["votes_up", "recommendationid"]):
        assert rows(clean_review_facts(raw, columns, most_sent)) == rows(expected.select(columns))
    assert clean_review_facts(raw.limit(0), COLUMNS).count() == 0


def test_given_reviews(spark, data_root):
    raw = spark.read.schema(RAW_REVIEWS_SCHEMA).parquet(f"{data_root}/sf0.01/reviews.parquet")
    assert rows(clean_review_facts(raw, COLUMNS)) == rows(cleaning.clean_reviews(raw).select(COLUMNS))


def test_daily_summary_reads_no_text(spark, data_root):
    plan = jobs.daily_review_summary(spark, f"{data_root}/sf0.001")._jdf.queryExecution().toString()
    assert "review_text" not in plan
