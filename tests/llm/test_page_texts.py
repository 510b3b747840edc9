"""An article's text does not depend on how many pages its host has."""

import pytest

from reviewlens.llm import pages


def recipe(i: int) -> str:
    """An invented recipe with headings that all of its host's pages share, and sources on other hosts."""
    return (
        f"<html><body><nav><a href=/>Home</a></nav><article><h1>Soup {i}</h1><h2>Ingredients</h2><ul><li>{i + 2} onions</li><li>salt {i}</li></ul>"
        f"<h2>Method</h2><p>Cook number {i} for {i * 7 + 3} minutes and stir it well.</p><h2>Sources</h2>"
        f"<ul><li><a href='https://cook.example/{i}'>The book of soup {i}</a></li><li><a href='//b.example/x'>Another cook {i}</a></li></ul>"
        f"</article><footer>Printed by hand</footer></body></html>"
    )


@pytest.mark.parametrize("size", [1, 2, 5, 12, 40])
def test_headings_and_sources_stay_on_hosts_of_any_size(spark, size):
    given = [(i, f"https://a.example/{i}", recipe(i)) for i in range(size)]
    found = pages.extract(spark.createDataFrame(given, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"].split("\n") for r in found} == {
        i: [
            f"Soup {i}", "Ingredients", f"{i + 2} onions", f"salt {i}", "Method", f"Cook number {i} for {i * 7 + 3} minutes and stir it well.",
            "Sources", f"The book of soup {i}", f"Another cook {i}",
        ]
        for i in range(size)
    }
