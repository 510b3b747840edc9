"""Conversation repair against a search over all edits, on made-up messages."""

import collections
import hashlib
import itertools
import random
import re

import pytest

from reviewlens.llm import repair

SCHEMA = "conv_id long, turn int, role string, text string, edit string, fault long"  # the last two clash
SPACE = "\x20\x09\x0a\x0b\x0c\x0d"


def expected(rows):
    """Faults, cost, audit and text of one conversation, by trying every edit of every message."""
    rows = sorted(
        ((t, r if r is not None else " ", x if x is not None else " ") for t, r, x in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]),
    )
    seen, found = set(), []
    for _, role, text in rows:
        bare = text.strip(SPACE)
        found.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    best = None
    least = {"K": 0, "R": 1, "D": 2}
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, found)):
            continue
        base = sum(least[e] + (5 if e != "D" and f == "truncated" else 0) for e, f in zip(edits, found))
        for places in itertools.chain.from_iterable(itertools.combinations(range(len(rows) + 1), n) for n in range(4)):
            if best is not None and base + 5 * len(places) > best[0]:
                continue
            for new in itertools.product(("user", "assistant"), repeat=len(places) + edits.count("R")):
                roles, out, letters = iter(new), [], []
                for i in range(len(rows) + 1):
                    if i in places:
                        out.append((next(roles), ""))
                        letters.append("I")
                    if i < len(rows):
                        letters.append(edits[i])
                        if edits[i] != "D":
                            out.append((next(roles) if edits[i] == "R" else rows[i][1], rows[i][2]))
                if re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
                    this = (base + 5 * len(places), "".join(letters), "\n".join(f"{r}:{t}" for r, t in out))
                    best = this if best is None else min(best, this)
    turns = [t for t, *_ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    count = collections.Counter(found)
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(rows))
    digest = hashlib.sha256(best[2].encode()).hexdigest()
    return (gaps, count["blank"], count["duplicate"], count["truncated"], illegal, best[0], best[1], digest)


@pytest.fixture(scope="module")
def made():
    rng = random.Random(9)
    out = []
    for conv in range(150):
        for _ in range(rng.randint(1, 5)):
            turn = rng.choice([None, 0, 1, 2, 3, 4, 7, 9])
            role = rng.choice(["system", "user", "assistant", "user", "assistant", "tool", None])
            out.append((conv, turn, role, rng.choice(["Yes.", "No!", "Why?\n", "cut off", "", " \t", None, "é.", "Yes."]), "x", 1))
    return out + out[:7]  # some rows are repeated


def test_repairs_are_the_cheapest(spark, made):
    by_conv = collections.defaultdict(list)
    for conv, turn, role, text, *_ in made:
        by_conv[conv].append((turn, role, text))
    by_conv = {c: rows for c, rows in by_conv.items() if len(rows) <= 6}
    kept = [r for r in made if r[0] in by_conv]
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(spark.createDataFrame(kept, SCHEMA).repartition(5)).collect()}
    assert found == {conv: expected(rows) for conv, rows in by_conv.items()}


def test_state_is_carried_across_batches(spark, made):
    rows = [(1, i, "user" if i % 2 else "assistant", f"Message {i}.", "", 0) for i in range(999)]
    whole = repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        assert repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect() == whole
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert whole[0]["cost"] == 2 and whole[0]["audit"] == "D" + "K" * 998


def test_null_ids_and_empty_tables(spark):
    rows = [(None, 1, "user", "Hello.", "", 0), (None, None, None, None, None, None)]
    found = repair.repair_report(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r["conv_id"], r["blank"], r["audit"]) for r in found] == [(None, 1, "DD")]
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
