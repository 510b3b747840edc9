"""Distributed ranking and row choice checked against plain-Python brute force on random inputs."""

import bisect
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Row
from pyspark.sql import functions as F

from reviewlens.functions.ordering import exact_positions, range_index, value_at_rank
from reviewlens.operators import cleaning, dashboard
from reviewlens.schemas import RAW_REVIEWS_SCHEMA

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def brute_force_trim(totals: list[int]) -> set[int]:
    n = len(totals)
    order = sorted(range(n), key=lambda i: (-totals[i], i + 1))
    cut = math.ceil(n / 100) if n > 20 else 0
    return {i + 1 for i in order[cut:]}


@SETTINGS
@given(st.lists(st.integers(min_value=0, max_value=6), min_size=1, max_size=260))
def test_trim_matches_a_global_sort(spark, totals):
    games = spark.createDataFrame([Row(appid=i + 1, total_reviews=t) for i, t in enumerate(totals)])
    kept = {r.appid for r in dashboard.trim_top_reviewed(games).collect()}
    assert kept == brute_force_trim(totals)


@SETTINGS
@given(
    st.sets(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=200),
    st.integers(min_value=1, max_value=40),
)
def test_exact_positions_match_sorting(spark, values, ranges):
    df = spark.createDataFrame([(v,) for v in values], "appid bigint")
    got = {r.appid: r.position for r in exact_positions(df, "appid", ranges=ranges).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}


@SETTINGS
@given(
    st.lists(st.integers(min_value=-50, max_value=50), max_size=30),
    st.sets(st.integers(min_value=-40, max_value=40), max_size=20),
)
def test_range_index_is_a_binary_search(spark, values, bounds):
    ordered = sorted(bounds)
    df = spark.createDataFrame([(v,) for v in values], "v bigint")
    got = [r.i for r in df.select("v", range_index(F.col("v"), ordered).alias("i")).orderBy("v").collect()]
    assert got == [bisect.bisect_right(ordered, v) for v in sorted(values)]


def test_exact_positions_with_clustered_values(spark):
    # a dense run of small ids and a few huge outliers: equal-width ranges would put
    # nearly every row in one range, quantile cuts keep them spread
    values = list(range(1, 3001)) + [10**15, 10**15 + 7, 2 * 10**15]
    df = spark.createDataFrame([(v,) for v in values], "appid bigint")
    got = {r.appid: r.position for r in exact_positions(df, "appid", ranges=16).collect()}
    assert got == {v: i + 1 for i, v in enumerate(sorted(values))}
    cuts = df.select(F.percentile_approx("appid", [i / 16 for i in range(1, 16)], 10000)).first()[0]
    sizes = df.groupBy(range_index(F.col("appid"), sorted(set(cuts))).alias("r")).count().collect()
    assert max(r["count"] for r in sizes) <= 2 * len(values) / 16


def _raw(rid, date_text, vote, minutes, text):
    row = dict.fromkeys(f.name for f in RAW_REVIEWS_SCHEMA.fields)
    row.update(
        recommendationid=rid,
        appid=7,
        author_steamid=1,
        timestamp_created=date_text,
        voted_up=vote,
        author_playtime_forever=minutes,
        review_text=text,
    )
    return tuple(row[f.name] for f in RAW_REVIEWS_SCHEMA.fields)


review_rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(min_value=1, max_value=4)),
        st.sampled_from(["1700000000", "1700090000", "2023-11-14", "n/a", ""]),
        st.sampled_from(["true", "False", " TRUE ", "1"]),
        st.one_of(st.none(), st.sampled_from([0.0, 9.0, 60.0, 61.0])),
        st.one_of(st.none(), st.sampled_from(["", "a", "b", "é", "z"])),
    ),
    min_size=1,
    max_size=30,
)


def brute_force_clean(rows):
    def date_of(text):
        if text.isdigit():
            return int(text) // 86400
        if text == "2023-11-14":
            return 19675
        return None

    best = {}
    for rid, text_date, vote, minutes, text in rows:
        day = date_of(text_date)
        if day is None:
            continue
        hours = math.floor((minutes or 0.0) * 10 / 60 + 0.5) / 10 if minutes is not None else 0.0
        positive = vote.strip().lower() == "true"
        key = (-day, hours, text is None, text or "", positive)
        if rid not in best or key < best[rid][0]:
            best[rid] = (key, (rid, day, hours, text, positive))
    return sorted((v[1] for v in best.values()), key=str)


@SETTINGS
@given(review_rows)
def test_cleaning_matches_brute_force(spark, rows):
    raw = spark.createDataFrame([_raw(*r) for r in rows], RAW_REVIEWS_SCHEMA)
    cleaned = cleaning.clean_reviews(raw.repartition(3)).collect()
    got = sorted(
        (
            (r.recommendationid, (r.review_date.toordinal() - 719163), r.playtime_hours, r.review_text, r.is_positive)
            for r in cleaned
        ),
        key=str,
    )
    assert got == brute_force_clean(rows)


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 6), st.just(10**12)), max_size=40), data=st.data())
def test_value_at_rank(spark, values, data):
    rank = data.draw(st.integers(1, len(values) + 1))
    present = sorted((v for v in values if v is not None), reverse=True)
    value = present[rank - 1] if rank <= len(present) else None
    above = len(present) if value is None else sum(v > value for v in present)
    # Few ranges, so that narrowing takes several passes.
    assert value_at_rank(spark.createDataFrame([(v,) for v in values], "v long"), "v", rank, ranges=2) == (value, above)
