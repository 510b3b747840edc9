"""Best-fit packing: whole documents side by side in as few fixed-length token sequences as possible.

Work goes in bulk rounds, one per document length, longest first. Documents are range-sorted by
length, so every document knows its rank among those of its length. A round sweeps the sorted
gaps of open sequences for the successor of the length, the smallest gap that holds it. Where
more documents want a gap size than there are gaps, rank decides who gets in; the others go on
to the next gap size or to new sequences. Filled gaps then shrink, and the next round begins.

Documents of one length, like gaps of one size, are interchangeable. The sweeps therefore run on
counts per length (at most ``capacity`` of them, however large the corpus), and each document
finds its place from its length and rank without another shuffle.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import tokens
from reviewlens.llm.arrays import runs
from reviewlens.llm.files import saver
from reviewlens.sources.workspace import run_dir

CAPACITY = 1024
END_ID = 2

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID) -> DataFrame:
    """Every document's ids and an end id, cut into pieces of at most ``capacity`` ids.

    Only longer documents are cut; their first piece takes the remainder, the others are full.
    Null and empty texts consist of the end id. Each row, repeated or not, is a document.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_file).ids
        end = np.array([end_id], "<u4").tobytes()
        for batch in batches:
            doc_ids = batch.column(0)
            for run in runs(batch.column(1), 8 << 20):
                ids, lengths = encode(run)
                raw, rows, at = memoryview(ids.astype("<u4", copy=False)).cast("B"), [], 0
                for k, n in enumerate(lengths.tolist()):
                    total, start, piece = n + 1, 0, 0
                    upto = total % capacity or capacity
                    while start < total:
                        crc = zlib.crc32(raw[4 * (at + start) : 4 * (at + min(upto, n))])
                        if upto == total:
                            crc = zlib.crc32(end, crc)
                        rows.append((k, piece, start, upto - start, crc))
                        start, upto, piece = upto, upto + capacity, piece + 1
                    at += n
                of, *rest = (np.array(x) for x in zip(*rows, strict=True))
                rest[0] = rest[0].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [doc_ids.take(pa.array(of + run.first)), *map(pa.array, rest)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, PIECES)


def plan(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Where documents go, from how many there are of each length.

    Rows of (length, first rank, first sequence, offset): from that rank on, documents of the
    length go to consecutive sequences at that offset, until the next row of the same length.
    """
    gaps: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # by size: first sequence, how many
    there = 0  # bit g is set if there are gaps of size g
    sequences, out = 0, []
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fitting = there >> length
            if fitting:
                gap = length + (fitting & -fitting).bit_length() - 1
                first, n = gaps[gap].pop()
            else:
                gap, first, n = capacity, sequences, -(-left // (capacity // length))
                sequences += n
            taken = min(n, left)
            out.append((length, rank, first, capacity - gap))
            if taken < n:
                gaps[gap].append((first + taken, n - taken))
            gaps[gap - length].append((first, taken))
            for g in (gap, gap - length):
                there = there | 1 << g if gaps[g] and g else there & ~(1 << g)
            rank, left = rank + taken, left - taken
    return np.array(sorted(out), np.int64).reshape(-1, 4)


def pack(pieces: DataFrame, capacity: int = CAPACITY, folder: str | None = None) -> DataFrame:
    """``pieces`` (doc_id, piece, length and any others) with a ``sequence_id`` and a gapless ``offset`` in it.

    Lengths must lie between 1 and ``capacity``. The pieces are stored in
    ``folder``, by default a new one under the shared folder.
    """
    spark = pieces.sparkSession
    save = saver(spark, folder or run_dir(spark, "packing"))
    pieces = save(pieces, "pieces")  # range partitioning reads them twice
    order = [F.col("length").desc(), F.col("doc_id"), F.col("piece")]
    ranged = pieces.repartitionByRange(*order).sortWithinPartitions(*order)
    stored = save(ranged.withColumn("_at", F.monotonically_increasing_id()), "ranged").withColumn("_part", F.shiftright("_at", 33))

    # Ranges hold neighbouring lengths: one row per range and length, hardly more than there are ranges and lengths.
    shares = stored.groupBy("_part", "length").agg(F.count("*").alias("_n"), F.min("_at").alias("_first"))
    counts = {r["length"]: r["n"] for r in shares.groupBy("length").agg(F.sum("_n").alias("n")).collect()}
    steps = plan(counts, capacity)

    before = "sum(_n) OVER (PARTITION BY length ORDER BY _part ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    ranks = shares.select("_part", "length", (F.col("_first") - F.coalesce(F.expr(before), F.lit(0))).alias("_zero"))
    ranked = stored.join(ranks, ["_part", "length"]).withColumn("_rank", F.col("_at") - F.col("_zero"))
    return _placed(ranked.select(*pieces.columns, "_rank"), steps)


def _placed(ranked: DataFrame, steps: np.ndarray) -> DataFrame:
    width = int(steps[:, 1].max(initial=0)) + 1
    keys = steps[:, 0] * width + steps[:, 1]  # by length, then rank

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            step = steps[np.searchsorted(keys, length * width + np.minimum(rank, width - 1), "right") - 1]
            kept = batch.drop_columns(["_rank"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(step[:, 2] + rank - step[:, 1]), pa.array(step[:, 3])],
                [*kept.schema.names, "sequence_id", "offset"],
            )

    schema = ranked.drop("_rank").schema.add("sequence_id", "long").add("offset", "long")
    return ranked.mapInArrow(place, schema)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` packed into sequences of 1,024 tokens; one row per piece of a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack(token_pieces(docs, tokens.default_file()))
