"""Reports, refresh, estimates and the sentiment model against exact or held-out answers."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reviewlens import jobs
from reviewlens.operators import approx, cleaning, quality
from reviewlens.plans import nightly, published, quarantine, reports
from reviewlens.sources.files import read_input, table_path


def folder_of(data_root, scale):
    path = os.path.join(data_root, scale)
    if not os.path.isdir(path):
        pytest.skip(f"no {scale} tables")
    return path


def scratch(spark) -> str:
    base = spark.conf.get("spark.checkpoint.dir")
    return tempfile.mkdtemp(prefix="reports-", dir=base.replace("file:", ""))


def test_quality_log_balances(spark, data_root):
    row = jobs.data_quality_log(spark, folder_of(data_root, "sf0.01")).collect()[0]
    assert row.reviews_total_scanned == row.reviews_cleaned_count + row.reviews_dropped
    assert row.apps_total == row.apps_cleaned + row.apps_dropped
    assert row.reviews_processed_limit == row.reviews_total_scanned
    assert min(row.reviews_raw_size_mb, row.reviews_cleaned_size_mb, row.apps_raw_size_mb) >= 0


def test_missing_reports_fall_back(spark):
    missing = f"{scratch(spark)}/none"
    log = reports.served_quality_report(spark, missing).collect()[0]
    assert [log[c] for c in quality.QUALITY_LOG_SCHEMA.fieldNames()[:4]] == [0, 0, 0, 0]
    assert log.reviews_raw_size_mb is None
    summary = reports.served_summary(spark, missing).collect()
    assert len(summary) == 1 and all(v is None for v in summary[0])


def test_storage_footprint_counts_data_files(spark):
    root = scratch(spark)
    with open(os.path.join(root, "part-0"), "wb") as f:
        f.write(b"x" * (1 << 20))
    with open(os.path.join(root, "_SUCCESS"), "wb") as f:
        f.write(b"y" * 1000)
    sizes = {r.dataset: r.size_mb for r in quality.storage_footprint(spark, {"a": root, "b": f"{root}/absent"}).collect()}
    assert sizes == {"a": 1.0, "b": 0.0}


def test_refresh_is_repeatable(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    raw = {n: table_path(folder, n) for n in ("reviews", "applications", "genres", "application_genres", "application_categories")}
    out = f"{scratch(spark)}/refresh"
    first = {r.output: r.rows for r in nightly.nightly_refresh(spark, raw, out, raw_format="parquet").collect()}
    second = {r.output: r.rows for r in nightly.nightly_refresh(spark, raw, out, raw_format="parquet").collect()}
    assert first == second
    assert first["cleaned_reviews"] == jobs.clean_reviews(spark, folder).count()
    assert first["summary"] == 1 and first["data_quality_log"] == 1


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_estimates_within_bounds(spark, data_root, scale):
    folder = folder_of(data_root, scale)
    reviews = cleaning.clean_reviews(read_input(spark, folder, "reviews")).cache()
    est = approx.approx_game_unique_reviewers(reviews)
    exact = reviews.groupBy("appid").agg(F.count_distinct("author_steamid").alias("exact"))
    rows = est.join(exact, "appid").collect()
    assert rows
    for r in rows:
        if r.exact <= 100:
            assert r.unique_reviewers == r.exact
        assert abs(r.unique_reviewers - r.exact) <= 0.05 * r.exact
    by_lang = approx.approx_unique_reviewers_by_language(reviews).collect()
    assert sum(r.reviews for r in by_lang if r.scope == "language") == reviews.count()
    assert [r.reviews for r in by_lang if r.scope == "all"] == [reviews.count()]
    exact = {r.language: r.n for r in reviews.groupBy("language").agg(F.count_distinct("author_steamid").alias("n")).collect()}
    everyone = reviews.select("author_steamid").distinct().count()
    for r in by_lang:
        n = exact[r.language] if r.scope == "language" else everyone
        assert abs(r.unique_reviewers - n) <= (0.05 * n if n > 100 else 0)


def test_daily_estimates_match_the_exact_summary(spark, data_root):
    folder = folder_of(data_root, "sf0.01")
    exact = {r.review_date: r for r in jobs.daily_review_summary(spark, folder).collect()}
    rows = jobs.approx_daily_unique_reviewers(spark, folder).collect()
    assert [r.review_date for r in rows] == sorted(exact)
    for r in rows:
        e = exact[r.review_date]
        assert r[:4] == e[:4] and r.negative_reviews == e.negative_reviews
        for n, true in ((r.unique_games, e.unique_games), (r.unique_reviewers, e.unique_reviewers)):
            assert abs(n - true) <= (0.15 * true if true > 100 else 0)


def test_sketched_counts_on_a_large_group(spark):
    df = spark.range(0, 200000).select(F.lit(1).alias("g"), (F.col("id") % 50000).alias("who"))
    row = df.groupBy("g").agg(approx.estimated_distinct("who").alias("n")).collect()[0]
    assert abs(row.n - 50000) <= 0.05 * 50000


def test_sentiment_beats_majority_on_held_out_reviews(spark, data_root):
    folder = folder_of(data_root, "sf0.1")
    scored = jobs.review_sentiment_classifier(spark, folder)
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((F.col("predicted") == F.col("is_positive")).cast("double")).alias("accuracy"),
        F.avg(F.col("is_positive").cast("double")).alias("positive"),
    ).collect()[0]
    assert row.n >= 1000
    assert row.accuracy - max(row.positive, 1 - row.positive) >= 0.03
    assert scored.filter((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0


def test_refresh_from_csv_exports(spark, data_root):
    from reviewlens.sources.files import write_csv_export

    folder = folder_of(data_root, "sf0.001")
    root = scratch(spark)
    raw = {}
    for name in ("reviews", "applications", "genres", "application_genres", "application_categories"):
        write_csv_export(read_input(spark, folder, name), f"{root}/csv/{name}")
        raw[name] = f"{root}/csv/{name}"
    counts = {r.output: r.rows for r in nightly.nightly_refresh(spark, raw, f"{root}/out").collect()}
    from_parquet = jobs.clean_reviews(spark, folder)
    assert counts["cleaned_reviews"] == from_parquet.count()
    live = published.live_set(spark, f"{root}/out")
    written = spark.read.parquet(f"{live}/cleaned_reviews")
    assert written.exceptAll(from_parquet).count() == 0 and from_parquet.exceptAll(written).count() == 0
    log = spark.read.json(f"{live}/data_quality_log").collect()[0]
    assert log.reviews_total_scanned == read_input(spark, folder, "reviews").count()


def test_rejected_rows_are_kept_unchanged_and_complete(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    for name, reject, clean in (
        ("reviews", quarantine.rejected_reviews, cleaning.clean_reviews),
        ("applications", quarantine.rejected_apps, cleaning.clean_apps),
    ):
        raw = read_input(spark, folder, name).repartition(5)
        rejected = reject(raw)
        assert rejected.count() == raw.count() - clean(raw).count()
        assert rejected.drop("reason").exceptAll(raw).isEmpty()
        kept = raw.exceptAll(rejected.drop("reason"))
        assert sorted(map(str, clean(kept).collect())) == sorted(map(str, clean(raw).collect()))


def test_daily_trend_takes_open_ends_and_splits(spark, data_root):
    folder = folder_of(data_root, "sf0.001")
    whole = jobs.daily_review_summary(spark, folder).collect()
    before = jobs.daily_trend_between(spark, folder, None, "2021-06-30").collect()
    after = jobs.daily_trend_between(spark, folder, "2021-07-01", None).collect()
    assert before + after == whole
    assert jobs.daily_trend_between(spark, folder, "2021-02-01", "2021-01-01").collect() == []
    assert jobs.daily_trend_between(spark, folder, None, None).collect() == jobs.recent_daily_trend(spark, folder).collect()


def test_served_games_take_slicers_as_text(spark, data_root):
    # as the command line passes them
    folder = folder_of(data_root, "sf0.01")
    rows = jobs.served_games(spark, folder, genre="Action", min_price="1", max_price="20", year="2020").collect()
    every = jobs.served_games(spark, folder).collect()
    wanted = [r for r in every if r.genre == "Action" and 1 <= r.price <= 20 and r.release_year == 2020]
    assert wanted and sorted(r.appid for r in rows) == sorted(r.appid for r in wanted)


@pytest.mark.parametrize("votes", [["true"], ["false"], []])
def test_sentiment_takes_one_sided_or_missing_votes(spark, votes):
    from reviewlens.operators.sentiment import review_sentiment
    from reviewlens.schemas import CLEANED_REVIEWS_SCHEMA

    # reviews made up for the test; ids divisible by 10 are held out
    rows = [(i, v, f"made up text {i}") for v in votes for i in range(1, 20)] + [(20, "true", "made up text")]
    frame = spark.createDataFrame(rows, "recommendationid bigint, vote string, review_text string")
    reviews = frame.withColumn("is_positive", F.col("vote") == "true")
    for f in CLEANED_REVIEWS_SCHEMA.fields:
        if f.name not in reviews.columns:
            reviews = reviews.withColumn(f.name, F.lit(None).cast(f.dataType))
    scored = review_sentiment(reviews.select(*CLEANED_REVIEWS_SCHEMA.fieldNames())).collect()
    assert scored and all(0 <= r.probability <= 1 for r in scored)
