"""Erased reviewers leave every stored output, and later refreshes don't bring them back."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from reviewlens.plans import erasure, nightly, published
from reviewlens.sources.files import list_children, write_csv_export
from tests.helpers import normalized

AS_OF = dt.datetime(2025, 1, 1)


def rows(df):
    return normalized(tuple(r) for r in df.collect())


def contents(spark, root):
    live = published.live_set(spark, root)
    tables = {o: rows(spark.read.parquet(f"{live}/{o}")) for o in erasure.OUTPUTS}
    for report in nightly.REPORT_OUTPUTS:
        stored = spark.read.json(f"{live}/{report}")
        tables[report] = rows(stored.select([c for c in stored.columns if "size" not in c and "time" not in c]))
    return tables


@pytest.mark.parametrize("raw_format", ["parquet", "csv"])
def test_outputs_equal_a_refresh_without_the_reviewers(spark, data_root, tmp_path, raw_format):
    raw = nightly.raw_tables(f"{data_root}/sf0.001")
    reviews = spark.read.parquet(raw["reviews"])
    if raw_format == "csv":
        raw = {name: str(tmp_path / name) for name in raw}
        for name, path in nightly.raw_tables(f"{data_root}/sf0.001").items():
            table = spark.read.parquet(path)
            if name in ("reviews", "applications"):
                write_csv_export(table, raw[name])
            else:
                table.write.option("header", True).csv(raw[name])
    gone = F.coalesce(F.col("author_steamid") % 5 == 0, F.lit(False))

    # Made up: a later row of an erased reviewer displaces another one's review.
    kept_raw, root, other = {**raw, "reviews": str(tmp_path / "kept")}, str(tmp_path / "out"), str(tmp_path / "other")
    write = write_csv_export if raw_format == "csv" else lambda df, path: df.write.mode("overwrite").parquet(path)
    stolen = reviews.filter(~gone).dropna(subset=["author_steamid"]).limit(5).withColumns(
        {"author_steamid": F.lit(76561190000000000), "timestamp_created": F.lit("2025-06-30"), "voted_up": F.lit("True")}
    )
    full_raw = {**raw, "reviews": str(tmp_path / "full")}
    write(reviews.unionAll(stolen), full_raw["reviews"])
    write(reviews.filter(~gone), kept_raw["reviews"])

    nightly.nightly_refresh(spark, full_raw, root, AS_OF, raw_format)
    nightly.nightly_refresh(spark, kept_raw, other, AS_OF, raw_format)
    first = contents(spark, root)
    asked = reviews.unionAll(stolen).filter(gone)
    changes = {r["output"]: r for r in erasure.erase_reviewers(spark, full_raw, root, asked, AS_OF, raw_format).collect()}
    expected = contents(spark, other)
    assert contents(spark, root) == expected
    assert len(list_children(spark, f"{root}/sets")) == 1

    assert set(changes) == set(erasure.OUTPUTS)
    for output, r in changes.items():
        old, new = first[output], expected[output]
        assert (r["rows_before"], r["rows_after"]) == (len(old), len(new))
        assert (r["rows_removed"], r["rows_added"]) == (len(set(old) - set(new)), len(set(new) - set(old)))
    assert changes["cleaned_reviews"]["rows_added"] > 0 and changes["cleaned_apps"]["rows_removed"] == 0

    again = erasure.erase_reviewers(spark, full_raw, root, asked, AS_OF, raw_format).collect()
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in again)
    nightly.nightly_refresh(spark, full_raw, root, AS_OF, raw_format)
    assert contents(spark, root) == expected


def test_sets_of_other_processes_are_named_and_kept(spark, data_root, tmp_path, monkeypatch):
    raw, root = nightly.raw_tables(f"{data_root}/sf0.001"), str(tmp_path)
    with pytest.raises(ValueError, match="no outputs"):
        erasure.erase_reviewers(spark, raw, root, spark.range(0).toDF("author_steamid"), raw_format="parquet")
    nightly.nightly_refresh(spark, raw, root, raw_format="parquet")
    earlier = published.live_set(spark, root)
    monkeypatch.setattr(published, "_made", set())
    with pytest.warns(UserWarning, match=earlier):
        changes = erasure.erase_reviewers(spark, raw, root, spark.range(3).toDF("author_steamid"), raw_format="parquet").collect()
    assert earlier.rsplit("/", 1)[1] in list_children(spark, f"{root}/sets")
    assert all(r["rows_removed"] == r["rows_added"] == 0 for r in changes)
