"""Preference data from paired conversations, with DataFrame functions only.

A pair is a chosen and a rejected conversation. Their longest common run of turns from the start
is the prompt, rendered once; what follows on either side is a completion. Of a completion, only
what the assistant says is trained on; its role headers and the other roles' turns are masked.

The result has one row per rendered turn, not one string per pair. No task has to hold a whole
conversation, and a reader of the rows in order (prompt, then either side) has the full text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TRAINED_ROLE = "assistant"

PROMPT, CHOSEN, REJECTED = "prompt", "chosen", "rejected"


def header(role: Column) -> Column:
    """What stands before a turn's text."""
    return F.concat(F.lit("<|"), role, F.lit("|>\n"))


def _turns(side: DataFrame, trained_role: str) -> DataFrame:
    """The distinct messages of ``side``, numbered within their turn."""
    turn = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    keyed = side.select(F.col("pair_id"), F.coalesce(F.col("turn").cast("long"), F.lit(-1)).alias("turn"), turn.alias("said"))
    order = Window.partitionBy("pair_id", "turn").orderBy(F.col("said.role") == trained_role, "said")
    return keyed.withColumn("message", F.dense_rank().over(order) - 1).distinct()


def format_preferences(chosen: DataFrame, rejected: DataFrame, trained_role: str = TRAINED_ROLE) -> DataFrame:
    """Prompt and completions of each pair, from two tables of (pair_id, turn, role, text).

    Rows: ``pair_id``, ``part`` (prompt, chosen or rejected), ``turn``, ``message`` (its number
    within the turn, from 0), ``rendered`` (role header, text and an end mark), and ``train_from`` and ``train_to``, the characters of ``rendered`` to
    train on (from 0, end excluded); both are null where the whole turn is masked.

    The prompt is every message before the first that differs in role or text, or that only one side
    has. Turns count in the order of ``turn``, null first. Messages that share a pair and a turn are
    all rendered, in the order of role and text, but the trained role's last, as it replies to the
    others; equal ones count once. A null role is the user's, a null text is empty. A pair
    with only one side has no prompt; one whose sides are equal has only a prompt. Pairs without
    an id are left out, as nothing tells which rows belong together. Other columns are ignored.
    """
    sides = _turns(chosen.where("pair_id IS NOT NULL"), trained_role).withColumnRenamed("said", "c").join(
        _turns(rejected.where("pair_id IS NOT NULL"), trained_role).withColumnRenamed("said", "r"), ["pair_id", "turn", "message"], "full")
    place = F.struct("turn", "message")
    differs = ~F.col("c").eqNullSafe(F.col("r"))
    splits = sides.groupBy("pair_id").agg(F.min(F.when(differs, place)).alias("_split"))
    placed = sides.join(splits, "pair_id")
    in_prompt = F.col("_split").isNull() | (place < F.col("_split"))
    part = lambda name, said: F.struct(F.lit(name).alias("part"), said.alias("said"))
    parts = F.when(in_prompt, F.array(part(PROMPT, F.col("c")))).otherwise(
        F.filter(F.array(part(CHOSEN, F.col("c")), part(REJECTED, F.col("r"))), lambda x: x["said"].isNotNull()))
    rows = placed.select("pair_id", "turn", "message", F.inline(parts))
    head, text = header(F.col("said.role")), F.col("said.text")
    trained = (F.col("part") != PROMPT) & (F.col("said.role") == trained_role)
    end = "<|end|>\n"
    return rows.select(
        "pair_id", "part", "turn", "message", F.concat(head, text, F.lit(end)).alias("rendered"),
        F.when(trained, F.char_length(head)).alias("train_from"),
        # The end mark is trained on too, so that the model learns to stop; its line feed is not.
        F.when(trained, F.char_length(head) + F.char_length(text) + len(end) - 1).alias("train_to"),
    )


#: The same result over tables ``chosen`` and ``rejected`` without nulls, for tests.
PREFERENCES_SQL = r"""
WITH c AS (
    SELECT *, row_number() OVER (PARTITION BY pair_id, turn ORDER BY role = 'assistant', role, text) - 1 AS message
    FROM (SELECT DISTINCT pair_id, turn, role, text FROM chosen)
), r AS (
    SELECT *, row_number() OVER (PARTITION BY pair_id, turn ORDER BY role = 'assistant', role, text) - 1 AS message
    FROM (SELECT DISTINCT pair_id, turn, role, text FROM rejected)
), sides AS (
    SELECT pair_id, turn, message, c.role AS c_role, c.text AS c_text, r.role AS r_role, r.text AS r_text
    FROM c FULL JOIN r USING (pair_id, turn, message)
), splits AS (
    SELECT pair_id, min((turn, message)) FILTER (c_role IS DISTINCT FROM r_role OR c_text IS DISTINCT FROM r_text) AS split
    FROM sides GROUP BY pair_id
), parts AS (
    SELECT s.pair_id, 'prompt' AS part, turn, message, c_role AS role, c_text AS text
    FROM sides s JOIN splits p ON s.pair_id = p.pair_id WHERE split IS NULL OR (turn, message) < split
    UNION ALL
    SELECT s.pair_id, 'chosen', turn, message, c_role, c_text
    FROM sides s JOIN splits p ON s.pair_id = p.pair_id WHERE (turn, message) >= split AND c_role IS NOT NULL
    UNION ALL
    SELECT s.pair_id, 'rejected', turn, message, r_role, r_text
    FROM sides s JOIN splits p ON s.pair_id = p.pair_id WHERE (turn, message) >= split AND r_role IS NOT NULL
)
SELECT pair_id, part, turn, message, '<|' || role || '|>' || chr(10) || text || '<|end|>' || chr(10) AS rendered,
       CASE WHEN part <> 'prompt' AND role = 'assistant' THEN length(role) + 5 END AS train_from,
       CASE WHEN part <> 'prompt' AND role = 'assistant' THEN length(role) + 5 + length(text) + 7 END AS train_to
FROM parts
"""
