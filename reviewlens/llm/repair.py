"""Repairing the structure of conversations with the cheapest edits.

A whole conversation is an optional system message and then user and assistant messages in turn.
Each message can be kept, get another role or be deleted, and empty messages can be inserted.

Rows are dealt by conversation and sorted by turn, so a task streams through them and holds a few
numbers, however long a conversation is. Two sweeps find the cheapest edits:

1. From the last message to the first, a dynamic programme keeps the cost of the rest for each of
   four states. Each message gets one byte: the best edit from each state. These bytes stay with
   their rows, so Spark's own sort spills them.
2. From the first message on, the state says which of the four edits applies.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DELETE, INSERT, KEEP, REROLE = EDITS = "DIKR"  # in byte order: the first of equally cheap edits is taken
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATED = 5  # added where a truncated message stays

# States: nothing yet, after the system message, after a user's, after an assistant's.
AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
NEEDED = {0: 2, 1: 2, 2: 3, 3: 2}  # the state after the user or assistant message that fits next
ROLE = {2: "user", 3: "assistant"}
WHOLE = (0, 3)
NEVER = 1 << 30


def _with_inserts(costs: list[int]) -> list[int]:
    for _ in range(2):
        costs = [min(c, COST[INSERT] + costs[NEEDED[q]]) for q, c in enumerate(costs)]
    return costs


END = tuple(_with_inserts([0 if q in WHOLE else NEVER for q in range(4)]))


@lru_cache(maxsize=1 << 16)
def best_edits(rest: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """The costs from before a message on, given those after it, and the best edit from each state.

    Costs are relative to the least. The edits are numbers in ``EDITS``, two bits for each state.
    """
    stays = TRUNCATED if fault == "truncated" else 0
    options = []
    for q in range(4):
        here = {DELETE: COST[DELETE] + rest[q]}
        if fault not in ("blank", "duplicate"):
            here[REROLE] = COST[REROLE] + stays + rest[NEEDED[q]]
            if q in AFTER.get(initial, ()):
                here[KEEP] = stays + rest[AFTER[initial][q]]
        options.append(here)
    costs = _with_inserts([min(here.values()) for here in options])
    edits = 0
    for q, here in enumerate(options):
        here[INSERT] = COST[INSERT] + costs[NEEDED[q]]
        edits |= next(i for i, e in enumerate(EDITS) if here.get(e, NEVER) == costs[q]) << 2 * q
    least = min(costs)
    return tuple(c - least for c in costs), edits


def faults(text: Column, copy: Column) -> Column:
    """A message's first fault: ``blank``, ``duplicate`` (not the first ``copy``) or ``truncated``; empty if it has none."""
    return (
        F.when(~text.rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(copy > 1, "duplicate")
        .when(~text.rlike(r"[.!?][\x20\x09-\x0D]*\z"), "truncated")
        .otherwise("")
    )


def _look_back(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, rest = None, END
    for batch in batches:
        out = []
        for key, role, fault in zip(batch["conv_key"], batch["given_role"], batch["fault"], strict=True):
            if key != conversation:
                conversation, rest = key, END
            rest, edits = best_edits(rest, role[:1], fault)
            out.append(edits)
        yield batch.assign(edits=out)


EDITED = "conv_key string, position long, turn string, given_role string, fault string, edit string, role string, text string"


def _edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    conversation, state, at = None, 0, 0
    names = [c.split()[0] for c in EDITED.split(", ")]
    out: list[tuple] = []

    def insert() -> None:
        nonlocal state, at
        state = NEEDED[state]
        out.append((conversation, at, None, None, "", INSERT, ROLE[state], ""))
        at += 1

    for batch in batches:
        for row in zip(*(batch[c] for c in ("conv_key", "turn", "given_role", "text", "fault", "edits")), strict=True):
            key, turn, role, text, fault, edits = row
            if key != conversation:
                while state not in WHOLE:
                    insert()
                conversation, state, at = key, 0, 0
            while (edit := EDITS[edits >> 2 * state & 3]) == INSERT:
                insert()
            new = role
            if edit == REROLE:
                state = NEEDED[state]
                new = ROLE[state]
            elif edit == KEEP:
                state = AFTER[role[:1]][state]
            out.append((key, at, turn, role, fault, edit, new, text))
            at += 1
        yield pd.DataFrame(out, columns=names)
        out.clear()
    while state not in WHOLE:
        insert()
    yield pd.DataFrame(out, columns=names)


def edit_conversations(messages: DataFrame) -> DataFrame:
    """Every message of ``conv_id, turn, role, text`` with the edit that repairs its conversation.

    Messages are taken by turn (null first), then role and text. A null role or text counts as one
    space, null ids form one conversation, and repeated rows are repeated messages. Roles are judged by
    their first letter; one that is not s, u or a never fits. ``edit`` is D
    (delete), I (an inserted, empty message), K (keep) or R (new role); the edits cost the least,
    and their letters in ``position`` order are the first in byte order among equally cheap ones.
    The rows without D, in that order, are the repaired conversation. ``conv_key`` is the id as text.
    """
    given = messages.select(
        F.col("conv_id").cast("string").alias("conv_key"),
        F.col("turn").cast("long").alias("_turn"),
        F.coalesce(F.col("role").cast("string"), F.lit(" ")).alias("given_role"),
        F.coalesce(F.col("text").cast("string"), F.lit(" ")).alias("text"),
    ).repartition("conv_key")
    same = Window.partitionBy("conv_key", "given_role", "text").orderBy(F.col("_turn").asc_nulls_first())
    marked = given.withColumn("_copy", F.row_number().over(same)).withColumn(
        "fault", faults(F.col("text"), F.col("_copy"))
    )
    order = ["_turn", "given_role", "text", "_copy"]
    backwards = marked.sortWithinPartitions("conv_key", *(F.col(c).desc_nulls_last() for c in order))
    with_edits = T.StructType([*backwards.schema.fields, T.StructField("edits", T.IntegerType())])
    looked = backwards.mapInPandas(_look_back, with_edits)
    # A conversation's rows stay in the task that they were dealt to, so sorting there is enough.
    forwards = looked.sortWithinPartitions("conv_key", *(F.col(c).asc_nulls_first() for c in order))
    return forwards.withColumn("turn", F.col("_turn").cast("string")).mapInPandas(_edit, EDITED)


REPORT = (
    "conv_key string, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
    "audit string, repaired_sha256 string"
)


def _report(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names = [c.split()[0] for c in REPORT.split(", ")]
    conversation: tuple[str | None] | None = None  # a tuple, as an id can be null
    out: list[tuple] = []

    def close() -> None:
        gaps = last - first + 1 - turns if turns else 0
        out.append((*conversation, gaps, *counts.values(), illegal, cost, "".join(audit), digest.hexdigest()))

    for batch in batches:
        for row in zip(*(batch[c] for c in ("conv_key", "turn", "given_role", "fault", "edit", "role", "text")), strict=True):
            key, turn, given, fault, edit, role, text = row
            if (key,) != conversation:
                if conversation is not None:
                    close()
                conversation, counts = (key,), {"blank": 0, "duplicate": 0, "truncated": 0}
                first = last = None
                turns = illegal = cost = 0
                audit, digest, before, messages = [], hashlib.sha256(), None, 0
            audit.append(edit)
            cost += COST[edit]
            if edit != INSERT:
                if fault:
                    counts[fault] += 1
                if before is not None and before + given[:1] not in ("su", "ua", "au"):
                    illegal += 1
                before = given[:1]
                if turn is not None and int(turn) != last:
                    last, turns = int(turn), turns + 1
                    first = last if first is None else first
            if edit != DELETE:
                cost += TRUNCATED if fault == "truncated" else 0
                digest.update(f"{chr(10) if messages else ''}{role}:{text}".encode())
                messages += 1
        yield pd.DataFrame(out, columns=names)
        out.clear()
    if conversation is not None:
        close()
    yield pd.DataFrame(out, columns=names)


def repair_report(messages: DataFrame) -> DataFrame:
    """Per conversation with messages: what was wrong, the edits and a digest of the repaired text.

    ``gaps`` counts the turn numbers missing between the first and the last. ``blank``,
    ``duplicate`` and ``truncated`` count messages by their first fault, ``illegal`` neighbours
    whose roles can't follow each other. ``audit`` holds the edits' letters, ``cost`` their sum,
    ``repaired_sha256`` the hash of the repaired ``role:text`` lines.
    """
    report = edit_conversations(messages).mapInPandas(_report, REPORT)
    conv_id = F.col("conv_key").cast(messages.schema["conv_id"].dataType).alias("conv_id")
    return report.select(conv_id, *report.columns[1:])
