"""Balanced windows: every id once, no gaps, no padding, and near-equal sums before anything is cut."""

import collections
import itertools
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from reviewlens.llm import balance, tokens

SCHEMA = "doc_id long, text string, length string, offset long"  # the last two clash with output columns


@pytest.fixture(scope="module")
def file():
    return tokens.default_file("word_bpe_49k.json")


def texts(n: int) -> list[str | None]:
    """Made-up texts of many lengths, with null, empty, blank, repeated and special ones."""
    rng = random.Random(5)
    made = [" ".join(rng.choice(["Hello", "wörld", "it's", "42", "…", "a\nb"]) for _ in range(rng.randint(0, 80))) for _ in range(n)]
    return [*made, None, "", " \n ", made[0], made[0], "one <|endoftext|> two", "long " * 700]


@pytest.mark.parametrize("partitions,capacity,group", [(1, 64, 4), (3, 64, 128), (2, 1000, 2)])
def test_windows_hold_every_id_once_without_padding(spark, file, partitions, capacity, group):
    given = list(enumerate(texts(150)))
    docs = spark.createDataFrame([(i, t, "x", 7) for i, t in given], SCHEMA).repartition(partitions)
    found = balance.pack_evenly(docs, file, capacity, group=group).collect()
    plain = Tokenizer.from_file(file)
    of_doc, of_window = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        of_doc[r["doc_id"]].append(r)
        of_window[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, text in given:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, balance.END_ID], "<u4")
        at = 0
        for r in sorted(of_doc[i], key=lambda r: r["start"]):
            assert (r["start"], r["doc_tokens"]) == (at, len(ids)) and r["length"] > 0
            at += r["length"]
            assert r["ids_crc32"] == zlib.crc32(ids[r["start"] : at].tobytes())
        assert at == len(ids)
    for places in of_window.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at == capacity or at < capacity and at & (at - 1) == 0


def test_repeated_rows_null_ids_and_empty_tables(spark, file):
    docs = spark.createDataFrame([(1, "same", "", 0), (1, "same", "", 0), (None, "lost id", "", 0), (None, None, None, None)], SCHEMA)
    found = balance.pack_evenly(docs, file).collect()
    assert sum(r["length"] for r in found) == 2 + 2 + 3 + 1
    assert {r["doc_id"] for r in found} == {1, None}
    assert balance.pack_evenly(docs.limit(0), file).count() == 0


def test_spread_is_close_to_the_best_partition():
    rng = random.Random(2)
    for _ in range(30):
        sizes = [rng.randint(1, 60) for _ in range(8)]
        sums = np.bincount(balance.spread(sizes, 3), sizes, 3)
        best = min(
            max(np.bincount(np.array(p), sizes, 3)) for p in itertools.product(range(3), repeat=8)
        )
        assert sums.sum() == sum(sizes) and max(sums) <= 1.15 * best
    many = [rng.randint(1, 300) for _ in range(2000)]
    sums = np.bincount(balance.spread(many, 50), many, 50)
    assert max(sums) - min(sums) <= 5
