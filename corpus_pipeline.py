"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before it kept, written as Parquet in between, so that a stage can
be run again on its own and a lost executor costs no more than its share of one stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import decontaminate, language, linededup, packing, similarity, tokens
from reviewlens.sources.workspace import run_dir

#: A text is in no known language if fewer of its n-grams are, by more than chance explains.
LEAST_SCORE = 0.25


def _set_apart(docs: DataFrame) -> tuple[DataFrame, list[Column]]:
    """``docs`` with only the id and the text under their names, and the columns that restore the others.

    So no column of the documents can clash with one that an operator adds.
    """
    names = {c: f"_column{i}" for i, c in enumerate(docs.columns) if c not in ("doc_id", "text")}
    return docs.select([F.col(f"`{c}`").alias(names.get(c, c)) for c in docs.columns]), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones have; those without a letter go.

    The share of known n-grams may fall short of ``LEAST_SCORE`` by two standard errors, which is
    much for a few words and next to nothing for a long text.
    """
    apart, restored = _set_apart(docs)
    found = language.identify(apart, language.learn(docs))
    error = F.sqrt(LEAST_SCORE * (1 - LEAST_SCORE) / F.greatest(F.octet_length("text") - 3, F.lit(1)))
    return found.where((F.col("lang_pred") != language.UNDETERMINED) & (F.col("score") + 2 * error >= LEAST_SCORE)).select(restored)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the lines that many of them repeat; ``n_chars``, if they have it, follows the text."""
    apart, restored = _set_apart(docs)
    kept = linededup.drop_repeated_lines(apart).select(restored)
    return kept.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else kept


def keep_one_of_each_class(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near duplicates, the document with the smallest id. Rows that share an id stay or go together."""
    others = similarity.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``."""
    return decontaminate.drop_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' pieces and their places in sequences of 1,024 tokens."""
    return packing.pack(packing.token_pieces(docs, tokens.default_file()))


STAGES = [
    ("language", keep_known_languages),
    ("line_dedup", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_class),
    ("decontamination", drop_benchmark_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is stored in a new folder under the shared one."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
