"""Readers see whole sets of outputs; a new run replaces the set before it."""

import pytest

from reviewlens import jobs
from reviewlens.plans import nightly, published
from reviewlens.sources.files import table_path


def test_a_refresh_stopped_half_way_leaves_the_earlier_set_live(spark, data_root, tmp_path, monkeypatch):
    names = ("reviews", "applications", "genres", "application_genres", "application_categories")
    raw = {name: table_path(f"{data_root}/sf0.001", name) for name in names}
    root = str(tmp_path)
    assert published.live_set(spark, root) is None
    nightly.nightly_refresh(spark, raw, root, raw_format="parquet")
    first = published.live_set(spark, root)

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(nightly.keywords, "common_words", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            nightly.nightly_refresh(spark, raw, root, raw_format="parquet")
    assert published.live_set(spark, root) == first
    assert spark.read.parquet(f"{first}/daily_reviews").count() > 0


def test_a_second_run_replaces_the_stored_table(spark, data_root):
    earlier = jobs.clean_apps(spark, f"{data_root}/sf0.01")
    later = jobs.clean_apps(spark, f"{data_root}/sf0.001")
    live = published.live_set(spark, published.output_root(spark, "cleaned_apps"))
    assert spark.read.parquet(f"{live}/cleaned_apps").count() == later.count() < earlier.count()
