"""Similar games with prolific reviewers and several blocks, against sets of reviewers."""

import random

from reviewlens.operators.similar_games import games_liked_together


def test_prolific_reviewers_and_blocks(spark):
    rng = random.Random(1)  # made-up reviews: a few people like most games, some rows are repeated or negative
    games = [10 * g + 3 for g in range(90)]
    rows = [(author, game, True) for author in range(6) for game in rng.sample(games, 70)]
    rows += [(author, rng.choice(games), rng.random() < 0.8) for author in range(100, 700) for _ in range(2)]
    rows += [*rows[:50], (None, 3, True), (5, None, True), (5, 13, None)]
    likes = {g: {a for a, game, good in rows if game == g and good and a is not None} for g in games}
    expected = set()
    for g in games:
        shared = [(len(likes[g] & likes[o]), o) for o in games if o != g and likes[g] & likes[o]]
        ranked = sorted((-n / len(likes[g] | likes[o]), o, n) for n, o in shared)[:4]
        expected |= {(g, i, o, f"game {o}", n, -s) for i, (s, o, n) in enumerate(ranked, 1)}
    reviews = spark.createDataFrame(rows, "author_steamid long, appid long, is_positive boolean")
    apps = spark.createDataFrame([(g, f"game {g}") for g in games], "appid long, name string")
    for block in (16, 32, 1024):
        found = games_liked_together(reviews, apps, k=4, block=block).collect()
        assert {tuple(r) for r in found} == expected
    assert games_liked_together(reviews.limit(0), apps).count() == 0
