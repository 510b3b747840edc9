"""Corpus operators against brute force, on small tables that the tests make up, odd rows included."""

import collections
import hashlib
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reviewlens.llm import decontaminate, language, linededup, packing, pages, preferences, quality, scoring, similarity, tokenfiles, tokens, trie

WORD = re.compile(r"[^\x20\x09-\x0D]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n_lines string"  # the last clashes with an output column


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: prose, copies, near copies, shared lines, very long, empty, blank and null ones."""
    rng = random.Random(3)
    vocabulary = ["".join(rng.choice("abcdeéfghiß") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    shared = ["A line that Many documents hold", "Another line that is shared by some of them"]
    texts = ["\n".join(rng.sample([prose(30), prose(40), prose(25), rng.choice(shared), "short"], 5)) for _ in range(60)]
    texts += [texts[0], texts[1], texts[2].replace(" ", "  ", 1), texts[3] + " more words", prose(6000), "", " \t\n", None, "12 34", "one two", "one two"]
    return [(i, t, "xx" if i % 2 else "yy", "clash") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="module")
def odd(spark, rows):
    """Repeated rows, null ids and nulls everywhere."""
    return spark.createDataFrame([*rows[:5], *rows[:5], (None, rows[0][1], None, None), (None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer():
    out = Tokenizer.from_file(tokens.default_file())
    return lambda text, end: [*out.encode(text or "", add_special_tokens=False).ids, end]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_fill_sequences_without_gaps(docs, odd, empty, rows, tokenizer):
    found = packing.pack(packing.token_pieces(docs, tokens.default_file(), 64), 64).collect()
    sequences, whole = collections.defaultdict(list), collections.defaultdict(list)
    for r in found:
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append(r)
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    for i, text, *_ in rows:
        ids, at = tokenizer(text, packing.END_ID), 0
        for r in sorted(whole[i], key=lambda r: r["piece"]):
            assert r["start"] == at and r["ids_crc32"] == crc(ids[at : at + r["length"]])
            assert r["piece"] == 0 or r["length"] == 64
            at += r["length"]
        assert at == len(ids)
    assert len(sequences) <= 1.02 * sum(r["length"] for r in found) / 64 + 1
    assert packing.pack(packing.token_pieces(odd, tokens.default_file())).count() == 12
    assert packing.pack(packing.token_pieces(empty, tokens.default_file())).count() == 0


def test_token_files_give_back_every_id(spark, docs, odd, empty, rows, tokenizer, tmp_path):
    for given, name in ((docs, "a"), (odd, "b"), (empty, "c")):
        shards = tokenfiles.write_token_files(given, f"{tmp_path}/{name}", tokens.default_file())
        found = tokenfiles.read_token_files(spark, f"{tmp_path}/{name}", shards).collect()
        assert len(found) == given.count()
        if name == "a":
            start = 0
            for r, (i, text, *_) in zip(sorted(found, key=lambda r: r["doc_id"]), rows, strict=True):
                ids = tokenizer(text, tokenfiles.END_ID)
                assert tuple(r) == (i, start, len(ids), crc(ids))
                start += len(ids)


def test_numbers_survive_the_byte_code():
    values = np.array([0, 1, 255, 256, 65535, 65536, 2**24 - 1, 2**24, 2**32 - 1], np.uint32)
    for n in range(len(values) + 1):
        assert (tokenfiles.from_bytes(*tokenfiles.to_bytes(values[:n]), n) == values[:n]).all()


def test_repeated_lines_stay_in_the_last_document(docs, odd, empty, rows):
    holders = collections.defaultdict(set)
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(FOLD)
    for i, text, *_ in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    found = {r["doc_id"]: r for r in linededup.drop_repeated_lines(docs).collect()}
    for i, text, *_ in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 20 or len(holders[key(x)]) < 3 or max(holders[key(x)]) == i]
        assert (found[i]["n_lines"], found[i]["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert (found[i]["text"] or "") == "\n".join(kept)
    assert linededup.drop_repeated_lines(odd).count() == 12
    assert linededup.drop_repeated_lines(empty).count() == 0


def test_line_dedup_equals_its_statement(spark, data_root):
    import duckdb

    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{data_root}/sf0.001/documents.parquet')")
    expected = sorted(con.execute(linededup.KEPT_LINES_SQL).fetchall())
    assert sorted(map(tuple, linededup.kept_lines(spark, f"{data_root}/sf0.001").collect())) == expected


def test_quality_counts(docs, odd, empty, rows):
    found = {r["doc_id"]: r for r in quality.quality(docs).collect()}
    for i, text, *_ in rows:
        words, seen, repeated = WORD.findall(text or ""), set(), 0
        for line in (text or "").split("\n"):
            repeated += bool(WORD.search(line)) and line in seen
            seen.add(line)
        triples = collections.Counter(zip(words, words[1:], words[2:], strict=False))
        again = {k + j for k in range(len(words) - 2) if triples[tuple(words[k : k + 3])] > 1 for j in range(3)}
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(again))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected
        assert r["base_failed"] == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (r["base_failed"] and r["kept"])
    assert quality.quality(odd).count() == 12 and quality.quality(empty).count() == 0


def test_quality_rejects_what_compresses_unlike_prose(spark):
    # Made-up prose of many lengths: the limits of a length come from the texts around it.
    rng = random.Random(1)
    vocabulary = ["".join(rng.choice("abcdeéfghiß") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    prose = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(60, 900)))) for i in range(80)]
    noise = " ".join("".join(chr(rng.randrange(33, 0x3000)) for _ in range(8)) for _ in range(200))
    numbered = "\n".join(f"Item {i} costs the same amount as it did in the year before" for i in range(100, 180))
    given = [*prose, (100, noise), (101, numbered)]
    kept = {r["doc_id"]: r["kept"] for r in quality.quality(spark.createDataFrame(given, "doc_id long, text string")).collect()}
    assert not kept[100] and not kept[101] and sum(kept.values()) >= 77


def test_the_end_of_a_text_is_in_a_chunk(spark):
    # Made-up texts: a chunk and a half, the last part of it one repeated letter; and one byte less than a chunk.
    rng = random.Random(8)
    mixed = " ".join("".join(rng.choice("abcdefgh") for _ in range(7)) for _ in range(512)) + " " + "a" * 4000
    given = [(1, mixed), (2, mixed[:4095]), (3, mixed[:4096]), (4, mixed[:4097])]
    chunks = {r["doc_id"]: r["chunks"] for r in quality.measure(spark.createDataFrame(given, "doc_id long, text string")).collect()}
    assert [len(chunks[i]) for i in (1, 2, 3, 4)] == [2, 0, 1, 2] and chunks[1][1] > 10 * chunks[1][0]


def test_languages_are_learned_from_bounded_text(spark):
    # Made-up text: one language has far more than is learned, the other a single text.
    rng = random.Random(7)
    words = {"xx": "the of and that with from this have", "yy": "der und nicht mit von einer ist auch"}
    text = lambda lang: " ".join(rng.choice(words[lang].split()) for _ in range(40))
    given = spark.createDataFrame([(text("xx"), "xx") for _ in range(2000)] + [(text("yy"), "yy")], "text string, lang string")
    sampled = {r["lang"]: r["n"] for r in language._sample(given, 20_000).groupBy("lang").agg(F.count("*").alias("n")).collect()}
    assert 50 < sampled["xx"] < 250 and sampled["yy"] == 1
    found = language.identify(given, language.learn(given, most_bytes=20_000))
    assert found.where("lang = lang_pred").count() == 2001
    assert language.table_size(10**12) == language.MOST_SLOTS


def test_languages_of_held_out_texts(spark, empty, odd):
    own = {"xx": "the of and that with from this have", "yy": "der und nicht mit von einer ist auch"}
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(own[lang].split()) for _ in range(12)), lang) for i in range(200) for lang in own]
    given = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    filters = language.learn(given.where("doc_id < 150"), 1 << 12)
    found = language.identify(given.where("doc_id >= 150"), filters).collect()
    assert all(r["lang_pred"] == r["lang"] and 0 <= r["score"] <= 1 for r in found)
    strange = spark.createDataFrame([(1, None), (2, ""), (3, "12 !"), (4, "и")], "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language.identify(strange, filters).orderBy("doc_id").collect()] == [True, True, True, False]
    assert {r["lang_pred"] for r in language.identify(odd, language.learn(empty)).collect()} == {"und"}


def test_language_filter_grows_with_its_ngrams(spark):
    # Made-up text of random characters, nearly each of its n-grams another one.
    rng = random.Random(6)
    texts = [("".join(map(chr, rng.choices(range(33, 127), k=50_000))), "xx") for _ in range(8)]
    filters = language.learn(spark.createDataFrame(texts, "text string, lang string"))
    assert 0 < filters.false_rates.max() <= language.FALSE_RATE


def test_similarity_join_finds_every_link(docs, odd, empty, rows):
    sets = {i: {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set() for i, t, *_ in rows for w in [WORD.findall(t or "")]}
    linked = {i: {j for j in sets if j != i and len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j]) > 0} for i in sets}

    def members(i, seen):
        for j in linked[i] - seen:
            members(j, seen | {j}) if j in seen else seen.add(j) or members(j, seen)
        return seen

    found = {r["doc_id"]: (r["class_id"], r["n_links"]) for r in similarity.near_duplicates(docs).collect()}
    assert found == {i: (min(members(i, {i})), len(linked[i])) for i in sets}
    assert {r["doc_id"] for r in similarity.near_duplicates(odd).collect()} == set(range(5))
    assert similarity.near_duplicates(empty).count() == 0


def test_leaks_are_found_with_edits(spark, rows, odd, empty):
    rng = random.Random(4)
    prose = [t for _, t, *_ in rows[:60]]
    items = [" ".join("".join(rng.choice("klmnopqrstu") for _ in range(6)) for _ in range(n)) for n in (12, 20, 60)]
    given = []
    for i in range(30):
        item = list(items[i % 3])
        for _ in range(rng.randrange(0, int(0.08 * min(len(item), 160)) + 1)):
            at = rng.randrange(len(item))
            item[at : at + 1] = rng.choice([["x"], [], [item[at], "y"]])
        given.append((i, f"{prose[i]} {''.join(item).upper()} {prose[i + 20]}"))
    given += [(100 + i, t) for i, t in enumerate(prose)]
    texts = spark.createDataFrame(given, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items), (7, None), (8, "too short"), (9, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(texts, benchmark).collect()}
    assert found == {(i, i % 3) for i in range(30)}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(texts, benchmark).collect()} == {100 + i for i in range(60)}
    assert decontaminate.find_leaks(odd, benchmark).count() == 0 and decontaminate.find_leaks(texts, benchmark.limit(0)).count() == 0
    assert decontaminate.drop_leaks(empty, benchmark).count() == 0


def test_short_quotes_are_found_from_every_start(spark, rows):
    # Made-up items, one of them short, and every verbatim quote of the shortest length that counts.
    rng = random.Random(5)
    items = [" ".join("".join(rng.choice("klmnopqrstu") for _ in range(6)) for _ in range(n)) for n in (17, 56)]
    size, prose = decontaminate.SHORTEST_QUOTE, [t for _, t, *_ in rows[:60]]
    quotes = [(i, item[at : at + size]) for i, item in enumerate(items) for at in range(len(item) - size + 1)]
    given = [(k, f"{prose[k % 60]} {quote} {prose[(k + 20) % 60]}") for k, (_, quote) in enumerate(quotes)]
    given += [(1000 + k, t) for k, t in enumerate(prose)]
    texts = spark.createDataFrame(given, "doc_id long, text string")
    benchmark = spark.createDataFrame([*enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontaminate.find_leaks(texts, benchmark).collect()}
    assert found == {(k, i) for k, (i, _) in enumerate(quotes)}


def test_scores_follow_the_counts(docs, odd, empty, rows):
    texts = {i: [*WORD.findall((t or "").translate(FOLD)), None] for i, t, *_ in rows}
    words, pairs = collections.Counter(), collections.Counter()
    for i, w in texts.items():
        if i % 5:
            words.update(w)
            pairs.update(zip([None, *w[:-1]], w, strict=True))
    n, v = sum(words.values()), len(words)
    for r in scoring.score_texts(docs, F.col("doc_id") % 5 == 0).collect():
        w = texts[r["doc_id"]]
        alone = [(words[x] + 1) / (n + v + 1) for x in w]
        model = [(pairs[a, x] + scoring.PRIOR * p) / (words[a] + scoring.PRIOR) for a, x, p in zip([None, *w[:-1]], w, alone, strict=True)]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(w), sum(words[x] > 0 for x in w), n)
        assert math.isclose(r["base_score"], sum(map(math.log10, alone)), rel_tol=1e-9)
        assert abs(r["score"] - sum(map(math.log10, model))) <= 0.02 * len(w)  # bigrams are quantised
    assert scoring.score_texts(odd, F.lit(False)).count() == 12 and scoring.score_texts(empty, F.lit(False)).count() == 0


def test_rising_numbers_survive_elias_fano():
    rng = np.random.default_rng(1)
    for n, universe in ((0, 10), (1, 1), (5, 5), (1000, 10**13), (1000, 1200)):
        values = np.unique(rng.integers(0, universe, n))
        data = np.frombuffer(trie.encode(values, universe) + b"rest", np.uint8)
        found, size = trie.decode(data)
        assert (found == values).all() and size == len(data) - 4


def test_preferences_equal_their_statement(spark):
    import duckdb
    import pandas as pd

    # Invented chat turns.
    turns = [(p, t, "assistant" if t % 2 else "user", f"turn {t} of {p}") for p in range(6) for t in range(4)]
    other = [(p, t, r, x + "!" * (t > p)) for p, t, r, x in turns if (p, t) != (5, 3)]
    turns.append((4, 2, "system", "another of the same turn"))
    columns = ["pair_id", "turn", "role", "text"]
    con = duckdb.connect()
    con.register("chosen", pd.DataFrame(turns, columns=columns))
    con.register("rejected", pd.DataFrame(other, columns=columns))
    expected = sorted(con.execute(preferences.PREFERENCES_SQL).fetchall(), key=str)
    found = preferences.format_preferences(spark.createDataFrame(turns, columns), spark.createDataFrame(other, columns))
    assert sorted(map(tuple, found.collect()), key=str) == expected
    # Invented odd turns: nulls everywhere, a repeated one, a pair with one side.
    strange = spark.createDataFrame([(1, None, None, None), (1, None, None, None), (None, 1, "user", "x"), (2, 0, "user", "y")], "pair_id long, turn long, role string, text string")
    assert sorted((r["pair_id"], r["part"]) for r in preferences.format_preferences(strange, strange.where("pair_id = 1")).collect()) == [(1, "prompt"), (2, "chosen")]


def test_messages_that_share_a_turn_are_all_rendered(spark):
    # Invented chat turns: two messages share turn 0, two have no turn, and one row is repeated.
    said = [(1, 0, "user", "hello"), (1, 0, "system", "be kind"), (1, 1, "assistant", "hi"), (1, 1, "user", "well?"), (1, 1, "user", "well?"), (2, None, "user", "a"), (2, None, "user", "b")]
    other = [(p, t, r, "no" if x == "hi" else x) for p, t, r, x in said]
    chosen, rejected = (spark.createDataFrame(x, "pair_id long, turn long, role string, text string") for x in (said, other))
    found = sorted((r["pair_id"], r["turn"], r["message"], r["part"], r["rendered"].split("\n")[1][: -len("<|end|>")]) for r in preferences.format_preferences(chosen, rejected).collect())
    assert found == [
        (1, 0, 0, "prompt", "be kind"), (1, 0, 1, "prompt", "hello"), (1, 1, 0, "prompt", "well?"), (1, 1, 1, "chosen", "hi"), (1, 1, 1, "rejected", "no"),
        (2, -1, 0, "prompt", "a"), (2, -1, 1, "prompt", "b"),
    ]


def test_page_text_with_and_without_an_article(spark):
    # Invented pages of two hosts: one marks its article, the other has nothing but divs.
    body = lambda i: f"<h1>Title &amp; {i}</h1><p>First   words<br>of {i}<p>Second <b>part</b> {i}</p>"
    marked = lambda i: f"<html><head><title>T</title></head><body><nav>Menu</nav><div class=ad>Buy</div><article>{body(i)}<div class='comments'>Nice {i}</div></article><footer>End</footer>"
    plain = lambda i: f"<body><div class=a><a href=x>Home</a></div><div class=b><h1>Title {i}</h1><div>Long text {i} of a good many words {i * 7}</div><div>and more {i}</div></div><div class=c>Odd {i}</div><script>x='</div>'</script>"
    given = [(i, f"https://a.example/{i}", marked(i)) for i in range(4)] + [(10 + i, f"https://b.example/{i}", plain(i)) for i in range(12)]
    given += [(50, None, marked(5)), (51, "https://a.example/n", None), (52, "https://a.example/e", ""), (53, "x", "<nav>Menu</nav>"), (1, "https://a.example/1", marked(1))]
    found = {r["page_id"]: r for r in pages.extract(spark.createDataFrame(given, "page_id long, url string, html string")).collect()}
    for i in (0, 1, 2, 3):
        assert found[i]["text"] == f"Title & {i}\nFirst words of {i}\nSecond part {i}" and found[i]["n_chars"] == len(found[i]["text"])
    assert found[13]["text"] == "Title 3\nLong text 3 of a good many words 21\nand more 3"
    assert [found[i]["text"] for i in (51, 52, 53)] == ["", "", ""] and found[50]["text"].startswith("Title & 5")
    assert pages.extract(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_template_text_inside_an_article_is_left_out(spark):
    # Invented pages: the host puts a line of its own and a list of links into each article.
    page = lambda i: (
        f"<body><article><h1>Title {i}</h1><div class=x1>Read by many people every day</div><div class=x2><p>Text {i} of a good many words {i * 7}</p><p>and more {i}</p></div>"
        f"<div class=x3><a href=x>Another story {i * 3}</a></div></article></body>")
    given = [(i, f"https://a.example/{i}", page(i)) for i in range(12)]
    found = pages.extract(spark.createDataFrame(given, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {i}\nText {i} of a good many words {i * 7}\nand more {i}" for i in range(12)}


def test_each_kind_of_page_has_its_own_frame(spark):
    # Invented pages of one host: posts, products and a few events, each kind with side texts of its own.
    def page(i):
        kind = "event" if i % 20 == 0 else "post" if i % 5 < 3 else "product"
        return (
            f"<html><body><div class={kind}-x1><div>Offer {i * 3} of today</div></div><div class={kind}-x2><h1>Title {i}</h1><p>Text {i} of a good many words {i * 7}</p><p>and more {i}</p></div>"
            f"<div class={kind}-x3><div>Seen {i * 11} times</div></div></body></html>")

    given = [(i, f"https://a.example/{i}", page(i)) for i in range(80)]
    found = pages.extract(spark.createDataFrame(given, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {i: f"Title {i}\nText {i} of a good many words {i * 7}\nand more {i}" for i in range(80)}


def test_tokenizer_folder_is_set():
    assert os.path.exists(tokens.default_file())
