"""Quality rules: text that compresses too well repeats itself, text that hardly compresses is not prose.

How well prose compresses depends on its length, as the start of a text has nothing to refer to.
So the limits depend on the length too, and come from the corpus: a smooth curve through the
median ratio of each length, and a band around it as wide as the ratios of most documents ask for.
Fixed chunks are held against the other chunks of their size; they show a text that is part prose,
part junk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import IS_SPACE, Run, mix, runs, windows
from reviewlens.sources.workspace import stored

LEVEL = 3
CHUNK_BYTES = 4096

#: How far a ratio may lie above and below the usual one, in spreads (the range of the middle half).
ABOVE, BELOW = 3.5, 6.0
#: The spread counts as this much at least, so that many copies of one text don't narrow the band.
LEAST_SPREAD = 0.025

MEASURES = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, bytes long, ratio double, chunks array<double>"
)

_IS_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_IS_FIRST_BYTE = np.arange(256) & 0xC0 != 0x80


def _per_text(flags: np.ndarray, run: Run) -> np.ndarray:
    return np.diff(np.concatenate([[0], np.cumsum(flags)])[run.offsets])


def _own(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hashes made different between texts, and the text of each."""
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), text


def repeated_lines(run: Run) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    starts, ends, offsets = run.spans(run.data != 0x0A)
    keys, text = _own(run.hashes(starts, ends), offsets)
    words = np.concatenate([[0], np.cumsum(~IS_SPACE[run.data])])
    worded = words[ends] > words[starts]
    keys, text = keys[worded], text[worded]
    first = np.unique(keys, return_index=True)[1]
    return np.bincount(text, minlength=len(run)) - np.bincount(text[first], minlength=len(run))


def repeated_words(hashes: np.ndarray, offsets: np.ndarray, width: int = 3) -> np.ndarray:
    """Per text, the words in a ``width``-word window that the text has at least twice."""
    found, starts = windows(hashes, offsets, width)
    keys, text = _own(found, starts)
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    again = np.zeros(len(keys), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    at = (np.arange(len(keys)) + (offsets[:-1] - starts[:-1])[text])[again]
    covered = np.zeros(len(hashes) + 1, np.int64)
    for k in range(width):
        covered[at + k + 1] = 1
    return np.diff(np.cumsum(covered)[offsets])


def measure(docs: DataFrame) -> DataFrame:
    """Counts of each row of ``docs`` (doc_id, text), its compression ratio and those of its chunks.

    Chunks follow each other from the text's start; the last one ends with the text and may overlap
    the one before it. A text shorter than a chunk has none, as its own ratio says the same.

    Texts that fail the base rules are not compressed; their ratios are null.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=LEVEL).compress
        for batch in batches:
            for run in runs(batch.column(1)):
                hashes, offsets = run.words()
                n_words, repeats = np.diff(offsets), repeated_words(hashes, offsets)
                failed = (n_words < 50) | (100 * repeats > 50 * n_words)
                raw, ratios, chunks = run.data.tobytes(), [], []
                for k, (a, b) in enumerate(zip(run.offsets[:-1].tolist(), run.offsets[1:].tolist(), strict=True)):
                    ratios.append(None if failed[k] else (b - a) / len(compress(raw[a:b])))
                    starts = [*range(a, b - CHUNK_BYTES, CHUNK_BYTES), b - CHUNK_BYTES] if b - a >= CHUNK_BYTES else []
                    chunks.append(None if failed[k] else [CHUNK_BYTES / len(compress(raw[i : i + CHUNK_BYTES])) for i in starts])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(run.first, len(run)), pa.array(n_words),
                        pa.array(_per_text(~IS_SPACE[run.data] & _IS_FIRST_BYTE[run.data], run)),
                        pa.array(_per_text(_IS_SYMBOL[run.data], run)),
                        pa.array(repeated_lines(run)), pa.array(repeats), pa.array(failed),
                        pa.array(np.diff(run.offsets)), pa.array(ratios, pa.float64()), pa.array(chunks, pa.list_(pa.float64())),
                    ],
                    [field.split()[0] for field in MEASURES.split(", ")],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, MEASURES)


def usual_ratio(measured: DataFrame) -> Column:
    """The ratio to expect of a text of ``bytes`` length: a curve through the medians of all lengths."""
    length = F.log2("bytes")
    bands = measured.where("ratio IS NOT NULL").groupBy(F.floor(4 * length).alias("band")).agg(
        F.avg(length).alias("length"), F.percentile_approx("ratio", 0.5, 1000).alias("ratio"), F.count("*").alias("n")).collect()
    if not bands:
        return F.lit(1.0)
    x, y, n = (np.array([r[c] for r in bands], float) for c in ("length", "ratio", "n"))
    curve = F.lit(0.0)
    for factor in np.polyfit(x, y, min(2, len(bands) - 1), w=np.sqrt(n)):
        curve = curve * length + F.lit(float(factor))
    return F.greatest(curve, F.lit(0.1))


def _limits(ratios: DataFrame) -> tuple[float, float]:
    quartiles = ratios.agg(F.percentile_approx(ratios.columns[0], [0.25, 0.5, 0.75], 10_000)).first()[0]
    low, middle, high = quartiles or (1.0, 1.0, 1.0)
    spread = max(high - low, LEAST_SPREAD * middle)
    return middle - BELOW * spread, middle + ABOVE * spread


def quality(docs: DataFrame) -> DataFrame:
    """Counts and verdict for each row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows. Of
    the others, those are ``kept`` whose ``ratio`` (size to compressed size) over the ``usual`` one
    for their length lies within the limits, unless most of their chunks lie outside theirs
    (``bad_chunks`` is that share). Null and empty texts have no words and fail. Each row counts
    for itself; other columns are ignored. In a tiny corpus, a text far longer or shorter than all
    others sets the expectation for its own length and so passes.
    """
    measured = stored(measure(docs))
    rated = measured.withColumn("usual", usual_ratio(measured))
    relative = F.col("ratio") / F.col("usual")
    least, most = _limits(rated.where("ratio IS NOT NULL").select(relative))
    chunk_least, chunk_most = _limits(measured.select(F.explode("chunks")))
    outside = F.size(F.filter("chunks", lambda r: ~r.between(chunk_least, chunk_most)))
    bad = F.when(F.size("chunks") > 0, outside / F.size("chunks")).otherwise(0.0)
    kept = ~F.col("base_failed") & relative.between(least, most) & (bad <= 0.5)
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        F.coalesce(kept, F.lit(False)).alias("kept"), "ratio", "usual", F.when(~F.col("base_failed"), bad).alias("bad_chunks"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, line and repetition counts of every document, and whether the rules keep it."""
    return quality(spark.read.parquet(f"{data_dir}/documents.parquet"))
