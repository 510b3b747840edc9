"""Language identification by n-gram membership in bit-sliced Bloom filters.

All languages share one table of bit masks, one bit per language, so a look-up of an n-gram
returns every language that has it at once. A text's language is the one that has most of its
n-grams, after taking off what the filter's false positives add for each language.

The table grows with the distinct n-grams that are learned, so that false positives stay rare; their
rate is known from how many bits are set. What is learned from each language is bounded, so the
table is too: every task gets a copy of it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import IS_SPACE, LOWER, Run, mix, runs
from reviewlens.sources.workspace import stored

#: Masks in the smallest table, and how many of them an n-gram sets and reads.
SLOTS = 1 << 20
#: Masks in the largest one: 64 MiB for each 64 languages, enough for 1.2 million n-grams in a language.
MOST_SLOTS = 1 << 23
#: About as many bytes of labelled text are learned from each language, or all that it has.
LABELLED_BYTES = 4 << 20
HASHES = 3
#: False positives of a language, at most, as a share of the n-grams that it doesn't have.
FALSE_RATE = 0.05
#: An n-gram belongs to a language whose rate of it is at least this share of the highest rate.
LEAST_SHARE = 0.2
UNDETERMINED = "und"

_FOLDED = np.where(IS_SPACE, 0x20, LOWER).astype(np.uint8)
_IS_LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])


def grams(run: Run) -> tuple[np.ndarray, np.ndarray]:
    """Every four-byte gram of each text, case and kind of white space aside, and each text's first."""
    data = _FOLDED[run.data].astype(np.uint32)
    counts = np.maximum(np.diff(run.offsets) - 3, 0)
    starts = np.concatenate([[0], np.cumsum(counts)])
    if not starts[-1]:
        return np.empty(0, np.uint32), starts
    packed = data[:-3] | data[1:-2] << 8 | data[2:-1] << 16 | data[3:] << 24
    inside = np.ones(len(packed), bool)
    for k in range(1, 4):  # those that reach over a text's end
        at = run.offsets[1:-1] - k
        inside[at[(at >= 0) & (at < len(packed))]] = False
    return packed[inside], starts


def slots(found: np.ndarray, size: int) -> list[np.ndarray]:
    """The places of n-grams in the table, one array for each hash function."""
    return [(mix(found.astype(np.uint64) + np.uint64(k << 32)) & np.uint64(size - 1)).astype(np.int64) for k in range(1, HASHES + 1)]


def table_size(distinct: int) -> int:
    """Masks, a power of two up to ``MOST_SLOTS``, that keep ``FALSE_RATE`` with so many distinct n-grams in a language."""
    needed = -HASHES * distinct / math.log1p(-(FALSE_RATE ** (1 / HASHES)))
    return min(max(SLOTS, 1 << math.ceil(math.log2(max(needed, 1)))), MOST_SLOTS)


@dataclass
class Filters:
    """``table[slot, i // 64]`` has bit ``i % 64`` set where language ``i`` may have an n-gram."""

    languages: list[str]
    table: np.ndarray

    def __post_init__(self) -> None:
        self.false_rates = np.array([((self.table[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1)).mean() ** HASHES for i in range(len(self.languages))])

    def rates(self, run: Run) -> np.ndarray:
        """Per text and language, the share of the text's n-grams that the language has."""
        found, starts = grams(run)
        masks = np.bitwise_and.reduce([self.table[at] for at in slots(found, len(self.table))])
        out = np.empty((len(run), len(self.languages)))
        for i, false in enumerate(self.false_rates):
            hits = np.concatenate([[0], np.cumsum((masks[:, i // 64] >> np.uint64(i % 64)) & np.uint64(1))])
            share = np.diff(hits[starts].astype(np.int64)) / np.maximum(np.diff(starts), 1)
            out[:, i] = np.clip((share - false) / (1 - false), 0, 1) if false < 1 else 0
        return out


def _sample(labelled: DataFrame, most_bytes: int) -> DataFrame:
    """Of each language with more than ``most_bytes`` of text, a share of its texts that comes to about as much.

    The text's hash decides, so a task that runs again reads the same texts.
    """
    sizes = labelled.groupBy("lang").agg(F.sum(F.octet_length("text").cast("long")).alias("bytes")).where(F.col("bytes") > most_bytes)
    share = F.least(F.lit(1.0), most_bytes / F.col("bytes"))
    joined = labelled.join(F.broadcast(sizes), "lang", "left")  # a row per language
    return joined.where(F.col("bytes").isNull() | (F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30))).select("lang", "text")


def learn(docs: DataFrame, size: int | None = None, most_bytes: int = LABELLED_BYTES) -> Filters:
    """Filters from the rows of ``docs`` (text, lang) that have a language.

    N-grams are counted per language, over about ``most_bytes`` of its texts. Texts quote other languages, so an
    n-gram enters the filter only of languages that use it often, compared with the one that uses
    it most. The table has ``size`` masks, a power of two, by default as many as ``FALSE_RATE`` needs.
    """
    labelled = _sample(docs.where("lang IS NOT NULL").select(F.col("lang").cast("string"), F.col("text").cast("string")), most_bytes)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coded = batch.column(0).dictionary_encode()
            names, codes = coded.dictionary, coded.indices.to_numpy()
            keys = []
            for run in runs(batch.column(1)):
                found, starts = grams(run)
                of = np.repeat(codes[run.first : run.first + len(run)].astype(np.uint64), np.diff(starts))
                keys.append(np.unique(of << np.uint64(32) | found, return_counts=True))
            keys, n = (np.concatenate(x) for x in zip(*keys, strict=True)) if keys else (np.empty(0, np.uint64), np.empty(0))
            keys, at = np.unique(keys, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [names.take(pa.array((keys >> np.uint64(32)).astype(np.int64))), pa.array((keys & np.uint64(0xFFFFFFFF)).astype(np.int64)), pa.array(np.bincount(at, n, len(keys)).astype(np.int64))],
                ["lang", "gram", "n"],
            )

    counts = stored(labelled.mapInArrow(count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"), F.count("*").alias("distinct")).orderBy(F.desc("total"), "lang").collect()
    languages = [r["lang"] for r in totals]
    size = size or table_size(max((r["distinct"] for r in totals), default=0))
    codes = {r["lang"]: (i, r["total"]) for i, r in enumerate(totals)}
    if not languages:
        return Filters([], np.zeros((size, 1), np.uint64))

    rate = F.struct((F.col("n") / F.create_map(*(F.lit(x) for k, v in codes.items() for x in (k, v[1])))[F.col("lang")]).alias("rate"),
                    F.create_map(*(F.lit(x) for k, v in codes.items() for x in (k, v[0])))[F.col("lang")].alias("lang"))
    by_gram = counts.groupBy("gram").agg(F.collect_list(rate).alias("rates"), F.max(rate["rate"]).alias("most"))  # a row per language
    home = by_gram.select("gram", F.explode(F.filter("rates", lambda r: r["rate"] >= F.col("most") * LEAST_SHARE)["lang"]).alias("lang"))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((size, -(-len(languages) // 64)), np.uint64)
        for batch in batches:
            lang = batch.column(1).to_numpy()
            for at in slots(batch.column(0).to_numpy(), size):
                np.bitwise_or.at(table, (at, lang // 64), np.uint64(1) << (lang % 64).astype(np.uint64))
        slot, word = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(word), pa.array(table[slot, word].view(np.int64))], ["slot", "word", "mask"])

    masks = home.mapInArrow(fill, "slot long, word long, mask long").groupBy("slot", "word").agg(F.bit_or("mask").alias("mask")).toArrow()
    table = np.zeros((size, -(-len(languages) // 64)), np.uint64)
    slot, word, mask = (masks.column(c).to_numpy() for c in ("slot", "word", "mask"))
    table[slot, word] = mask.view(np.uint64)
    return Filters(languages, table)


def identify(docs: DataFrame, filters: Filters) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``; columns of those names are replaced.

    ``score`` is the share of the text's n-grams that the predicted language has, from 0 to 1. Ties
    go to the language with more text in training, also where no n-gram is known. A null text and
    one without a letter is ``und`` with score 0, as is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)
    docs = docs.drop("lang_pred", "score")
    place = docs.columns.index("text")

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        names = np.array([*known.languages, UNDETERMINED], object)
        for batch in batches:
            texts, best, score = batch.column(place), [], []
            for run in runs(texts):
                letters = np.concatenate([[0], np.cumsum(_IS_LETTER[run.data])])
                worded = np.diff(letters[run.offsets]) > 0
                for k in np.flatnonzero(~worded):
                    worded[k] = any(map(str.isalpha, texts[run.first + int(k)].as_py() or ""))
                rates = known.rates(run) if known.languages else np.zeros((len(run), 1))
                worded &= bool(known.languages)
                best.append(np.where(worded, rates.argmax(axis=1), len(known.languages)))
                score.append(np.where(worded, rates.max(axis=1), 0.0))
            if best:
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(score))],
                    [*batch.schema.names, "lang_pred", "score"],
                )

    return docs.mapInArrow(predict, docs.select("*").schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled three quarters that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    filters = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), filters).drop("text")
