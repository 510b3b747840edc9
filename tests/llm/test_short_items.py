"""Short benchmark items are found where a text has them unchanged, and nowhere else."""

import re

from reviewlens.llm import decontaminate

ITEMS = ["What is 2+2?", "red panda", "yes", "  Blue\nwhale ", "ananana ananana", "éclair au café", "42", "", " ", "the capital of peru is lima, not cusco"]


def holds(text, item):
    text, item = (" ".join(t.lower().split()) for t in (text or "", item))
    if len(item) < 8:
        return bool(item) and text == item
    return re.search(rf"(?<![^\W_]){re.escape(item)}(?![^\W_])", text) is not None


def test_short_items_equal_a_plain_search(spark):
    texts = [
        None, "", "yes", "YES ", "yes, 42", "42", "A red  panda sat.", "red pandas", "infrared panda", "redpanda red panda", "red pandas and a red panda",
        "so what is 2+2? Four", "what is 2 + 2?", "blue whale", "bananana ananana ananana", "ananana ananananana", "un éclair au café.", "un eclair au cafe",
        "The capital of Peru is Lima, not Cusco!", "The capital of Peru is Lina, not Cusco!", "clean words " * 500 + "red panda" + " clean words" * 500,
    ]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    expected = {(d, i) for d, text in enumerate(texts) for i, item in enumerate(ITEMS) if holds(text, item)}
    for chosen in (range(len(ITEMS)), [2, 6]):  # the second benchmark has no item with a q-gram
        benchmark = spark.createDataFrame([(i, ITEMS[i]) for i in chosen], "item_id long, text string")
        found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(docs, benchmark).collect()}
        wanted = {(d, i) for d, i in expected if i in chosen}
        assert found == wanted
        kept = {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()}
        assert kept == set(range(len(texts))) - {d for d, _ in wanted}
