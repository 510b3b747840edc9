"""Each stage of the corpus pipeline on odd rows, and near duplicates where ids and rows repeat. All texts are made up."""

import random

import pytest

import corpus_pipeline
from reviewlens.llm import similarity

# All but the first two clash with columns that some operator adds.
SCHEMA = "doc_id long, text string, lang string, score string, lang_pred long, n_lines string, n_dropped string, _doc string, class_id string"
OWN = ("own score", 7, "own lines", "own dropped", "own doc", "own class")


def prose(rng, n, letters="abcdefghi"):
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(300)]
    return " ".join(rng.choice(words) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [prose(rng, 60) for _ in range(12)]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pipeline"))
    spark.createDataFrame([(1, texts[3])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def table(spark, rows):
    return spark.createDataFrame([(i, t, lang, *OWN) for i, t, lang in rows], SCHEMA)


def kept(stage, spark, docs, data_dir):
    found = stage(spark, docs, data_dir)
    assert found.schema.names == docs.schema.names and [f.dataType for f in found.schema] == [f.dataType for f in docs.schema]
    rows = found.collect()
    assert all(tuple(r)[3:] == OWN for r in rows)
    return {r["doc_id"]: r["text"] for r in rows}


def test_language_stage(spark, texts, data_dir):
    strange = "".join(map(chr, random.Random(1).choices(range(0x4E00, 0x9FFF), k=500)))
    rows = [(i, t, "xx") for i, t in enumerate(texts)] + [(20, None, "xx"), (21, "", None), (22, "12 !", None), (23, strange, None), (24, "Oh", None)]
    found = kept(corpus_pipeline.keep_known_languages, spark, table(spark, rows), data_dir)
    assert found == {**dict(enumerate(texts)), 24: "Oh"}  # two letters say too little to reject them


def test_line_stage(spark, texts, data_dir):
    line = "This line is in all of the documents"
    rows = [(i, f"{line}\n{t}", "xx") for i, t in enumerate(texts)] + [(20, None, None), (21, "", None)]
    found = kept(corpus_pipeline.drop_repeated_lines, spark, table(spark, rows), data_dir)
    assert found == {**dict(enumerate(texts)), 11: f"{line}\n{texts[11]}", 20: None, 21: ""}


def test_near_duplicate_stage(spark, texts, data_dir):
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(20, texts[0], None), (21, texts[1] + " more", None), (22, None, None), (None, texts[0], None)]
    found = kept(corpus_pipeline.keep_one_of_each_class, spark, table(spark, rows), data_dir)
    assert found == {**dict(enumerate(texts)), 22: None, None: texts[0]}


def test_benchmark_stage(spark, texts, data_dir):
    rows = [(i, t, None) for i, t in enumerate(texts)] + [(20, f"so {texts[3]} it is", None), (21, None, None)]
    found = kept(corpus_pipeline.drop_benchmark_passages, spark, table(spark, rows), data_dir)
    assert found == {**{i: t for i, t in enumerate(texts) if i != 3}, 21: None}


def test_all_stages_take_an_empty_table(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, table(spark, []), data_dir).count() == 0


def test_repeated_rows_and_ids(spark, texts):
    near = texts[1] + " more"
    rows = [(1, texts[0]), (1, texts[0]), (3, texts[2]), (5, texts[2]), (5, texts[1]), (9, near), (9, near), (10, texts[4])]
    found = {tuple(r) for r in similarity.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    # 5 has two texts, which connect 3 and 9.
    assert found == {(1, 1, 0), (3, 3, 1), (5, 3, 1), (9, 3, 1), (10, 10, 0)}


def test_large_groups_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(4)
    words = prose(rng, 250).split()
    texts = []
    for _ in range(60):
        own = list(words)
        for at in rng.sample(range(len(own)), rng.randint(1, 4)):
            own[at] = "".join(rng.choice("xyz") for _ in range(9))
        texts.append(" ".join(own))
    sets = [{tuple(w[k : k + 5]) for k in range(len(w) - 4)} for w in map(str.split, texts)]
    links = [sum(len(a & b) >= 0.8 * len(a | b) for b in sets) - 1 for a in sets]
    assert 0 < min(links) < max(links)
    monkeypatch.setattr(similarity, "BUCKET", 8)
    found = similarity.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["class_id"], r["n_links"]) for r in found} == {(i, 0, n) for i, n in enumerate(links)}
