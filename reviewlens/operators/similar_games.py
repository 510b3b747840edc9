"""Games that the same reviewers like: an exact top-k similarity join of the games' reviewer sets.

A reviewer who likes a thousand games links half a million pairs of them. Those pairs are never
rows: games are dealt into blocks, a reviewer gives one row per pair of blocks with the liked games
of each, and the task that owns a pair of blocks adds the rows up in a matrix of fixed size. Its
best ``k`` per game are all that leaves the task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.functions.ordering import exact_positions
from reviewlens.operators.review_marts import ENRICHED_REVIEWS_SQL
from reviewlens.sources.workspace import stored

#: Games in a block. A task's matrix has the square of it as cells.
BLOCK = 1024
#: Reviewers whose long lists are multiplied together.
DENSE_ROWS = 256

_LINKS = "appid long, similar_appid long, shared_reviewers long, similarity double"


def likes(enriched: DataFrame) -> DataFrame:
    """Each reviewer and game with a positive review between them, once."""
    return enriched.where("is_positive AND author_steamid IS NOT NULL AND appid IS NOT NULL").select("author_steamid", "appid").distinct()


class _Shared:
    """Reviewers shared by each game of one block and each of another."""

    def __init__(self, left: int, right: int, block: int):
        self.left, self.right, self.block = left, right, block
        self.counts = np.zeros((block, block), np.int64)
        self.games: dict[int, tuple[np.ndarray, np.ndarray]] = {}  # by block: appids and numbers of reviewers

    def add(self, lefts: pa.ListArray, rights: pa.ListArray) -> None:
        (a, a_at), (b, b_at) = ((x.flatten().to_numpy(), x.offsets.to_numpy() - x.offsets[0].as_py()) for x in (lefts, rights))
        n, m = np.diff(a_at), np.diff(b_at)
        size = self.block
        few = n * m <= size
        row = np.flatnonzero(few)
        pairs = n[row] * m[row]
        of, at = np.repeat(row, pairs), np.arange(pairs.sum()) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        cells = a[a_at[of] + at // m[of]].astype(np.int64) * size + b[b_at[of] + at % m[of]]
        self.counts += np.bincount(cells, minlength=size * size).reshape(size, size)
        many = np.flatnonzero(~few)
        for i in range(0, len(many), DENSE_ROWS):
            own = many[i : i + DENSE_ROWS]
            x, y = np.zeros((2, len(own), size), np.float32)
            for k, r in enumerate(own.tolist()):
                x[k, a[a_at[r] : a_at[r + 1]]] = 1
                y[k, b[b_at[r] : b_at[r + 1]]] = 1
            self.counts += np.rint(x.T @ y).astype(np.int64)

    def best(self, k: int) -> Iterator[pa.RecordBatch]:
        sides = [(self.left, self.right, self.counts)]
        if self.left == self.right:
            np.fill_diagonal(self.counts, 0)
        else:
            sides.append((self.right, self.left, self.counts.T))
        for one, other, counts in sides:
            (appids, sizes), (others, other_sizes) = self.games[one], self.games[other]
            a, b = np.nonzero(counts)
            shared = counts[a, b]
            similarity = shared / (sizes[a] + other_sizes[b] - shared)
            order = np.lexsort((others[b], -similarity, a))
            place = np.arange(len(order)) - np.searchsorted(a[order], a[order])
            top = order[place < k]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (appids[a[top]], others[b[top]], shared[top], similarity[top])],
                [c.split()[0] for c in _LINKS.split(", ")],
            )


def _links(k: int, block: int):
    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: _Shared | None = None
        for batch in batches:
            if not len(batch):
                continue
            pair = np.stack([batch.column(c).to_numpy() for c in ("i", "j", "kind")])
            cuts = [0, *(np.flatnonzero((pair[:, 1:] != pair[:, :-1]).any(0)) + 1).tolist(), len(batch)]
            for start, end in zip(cuts, cuts[1:], strict=False):
                i, j, kind = pair[:, start].tolist()
                if now is None or (now.left, now.right) != (i, j):
                    if now is not None:
                        yield from now.best(k)
                    now = _Shared(i, j, block)
                rows = batch.slice(start, end - start)
                if kind < 2:  # the games of the two blocks come first
                    for appids, sizes in zip(rows["lefts"], rows["rights"], strict=True):
                        now.games[(i, j)[kind]] = tuple(x.values.to_numpy() for x in (appids, sizes))
                else:
                    now.add(rows["lefts"], rows["rights"])
        if now is not None:
            yield from now.best(k)

    return link


def games_liked_together(enriched: DataFrame, apps: DataFrame, k: int = 10, block: int = BLOCK) -> DataFrame:
    """For each game, the ``k`` other games with the most similar sets of reviewers who like them.

    Similarity is the number of reviewers who like both games over the number who like at least
    one. Ties go to the smaller ``similar_appid``; games that share no reviewer are not listed.
    """
    liked = stored(likes(enriched))
    sizes = liked.groupBy("appid").agg(F.count(F.lit(1)).alias("size"))
    numbered = stored(exact_positions(sizes, "appid", "number", ranges=32))
    blocks = max(1, -(-numbered.count() // block))
    # Neighbours go to different blocks, so that blocks get similar numbers of popular games.
    placed = numbered.select("appid", "size", (F.col("number") % blocks).cast("int").alias("block"), F.expr(f"cast((number - 1) div {blocks} AS int)").alias("place"))
    own = liked.join(placed, "appid").groupBy("author_steamid", "block").agg(F.collect_list("place").alias("games"))
    left = own.select("author_steamid", F.col("block").alias("i"), F.col("games").cast("array<long>").alias("lefts"))
    right = own.select("author_steamid", F.col("block").alias("j"), F.col("games").cast("array<long>").alias("rights"))
    both = left.join(right, "author_steamid").where("i < j OR i = j AND size(lefts) > 1")
    pairs = both.select("i", "j", F.lit(2).alias("kind"), "lefts", "rights")

    listed = placed.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "appid", "size"))).alias("g"))
    listed = listed.select("block", F.col("g.appid").alias("lefts"), F.col("g.size").alias("rights"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    headers = listed.select(F.col("block").alias("i"), every.alias("j"), F.lit(0).alias("kind"), "lefts", "rights").unionByName(
        listed.select(every.alias("i"), F.col("block").alias("j"), F.lit(1).alias("kind"), "lefts", "rights")
    ).where("i <= j")

    dealt = headers.unionByName(pairs).repartition("i", "j").sortWithinPartitions("i", "j", "kind")
    order = Window.partitionBy("appid").orderBy(F.col("similarity").desc(), F.col("similar_appid"))
    top = dealt.mapInArrow(_links(k, block), _LINKS).withColumn("position", F.row_number().over(order)).where(F.col("position") <= k)
    names = apps.select(F.col("appid").alias("similar_appid"), F.col("name").alias("similar_name"))
    return top.join(names, "similar_appid").select(
        "appid", "position", "similar_appid", "similar_name", "shared_reviewers", "similarity"
    )


def recommend_games(enriched: DataFrame, similar: DataFrame, k: int = 10) -> DataFrame:
    """For each reviewer, ``k`` games to try next, from ``similar``, the result of ``games_liked_together``.

    A game counts for the reviewers who like a game that lists it and haven't reviewed it
    themselves. ``score`` adds up its similarity to their games, half-up to nine decimals;
    ``liked_games`` is how many of them list it. Ties go to the smaller appid.
    """
    listed = similar.select("appid", F.col("similar_appid").alias("candidate"), F.col("similar_name").alias("name"), "similarity")
    found = likes(enriched).join(listed, "appid").groupBy("author_steamid", F.col("candidate").alias("appid")).agg(
        F.count(F.lit(1)).alias("liked_games"), F.first("name").alias("name"),
        F.round(F.sum(F.col("similarity").cast("decimal(24,18)")), 9).cast("double").alias("score"),
    )
    reviewed = enriched.select("author_steamid", "appid").distinct()
    order = Window.partitionBy("author_steamid").orderBy(F.col("score").desc(), F.col("appid"))
    return (
        found.join(reviewed, ["author_steamid", "appid"], "left_anti")
        .withColumn("position", F.row_number().over(order))
        .where(F.col("position") <= k)
        .select("author_steamid", "position", "appid", "name", "liked_games", "score")
    )


# DuckDB statements stating the same results over the raw tables.

GAMES_LIKED_TOGETHER_SQL = f"""
WITH enriched AS ({ENRICHED_REVIEWS_SQL}),
liked AS (SELECT DISTINCT author_steamid, appid, name FROM enriched WHERE is_positive),
sizes AS (SELECT appid, any_value(name) AS name, count(*) AS size FROM liked GROUP BY appid),
shared AS (
  SELECT a.appid, b.appid AS similar_appid, count(*) AS shared_reviewers
  FROM liked a JOIN liked b ON a.author_steamid = b.author_steamid AND a.appid <> b.appid GROUP BY ALL
),
compared AS (
  SELECT s.appid, s.similar_appid, y.name AS similar_name, shared_reviewers,
         shared_reviewers / (x.size + y.size - shared_reviewers) AS similarity
  FROM shared s JOIN sizes x ON x.appid = s.appid JOIN sizes y ON y.appid = s.similar_appid
)
SELECT appid, CAST(row_number() OVER (PARTITION BY appid ORDER BY similarity DESC, similar_appid) AS INTEGER) AS position,
       similar_appid, similar_name, shared_reviewers, similarity
FROM compared QUALIFY position <= 10
"""

RECOMMEND_GAMES_SQL = f"""
WITH similar_games AS ({GAMES_LIKED_TOGETHER_SQL}),
enriched AS ({ENRICHED_REVIEWS_SQL}),
liked AS (SELECT DISTINCT author_steamid, appid FROM enriched WHERE is_positive),
scored AS (
  SELECT author_steamid, similar_appid AS appid, any_value(similar_name) AS name, count(*) AS liked_games,
         CAST(round(sum(CAST(similarity AS DECIMAL(24, 18))), 9) AS DOUBLE) AS score
  FROM liked JOIN similar_games USING (appid) GROUP BY author_steamid, similar_appid
)
SELECT author_steamid, CAST(row_number() OVER (PARTITION BY author_steamid ORDER BY score DESC, appid) AS INTEGER) AS position,
       appid, name, liked_games, score
FROM scored s WHERE NOT EXISTS (SELECT 1 FROM enriched e WHERE e.author_steamid = s.author_steamid AND e.appid = s.appid)
QUALIFY position <= 10
"""
