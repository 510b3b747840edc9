"""Token files: a corpus as frequency-ranked ids in a byte-aligned code, in ascending document order.

A folder holds ``vocabulary.u32`` (the token id of each rank, most frequent first) and one
``<shard>.tok`` file per range of document ids. A file is a row of blocks, each with

* a header of four little-endian 64-bit numbers: documents, ids, data bytes, and a check value,
* the documents' ids (64 bits each; a null id is the smallest number) and token counts (64 bits each),
* the control bytes: two bits per token id, its rank's length in bytes less one, four ids to a byte,
* the data bytes: each rank, little-endian, without its leading zero bytes.

Frequent tokens have small ranks, so most take one data byte. Keeping lengths apart from data
lets numpy decode a block by table lookup, with no loop over ids.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm import tokens
from reviewlens.llm.arrays import runs
from reviewlens.llm.files import open_folder, publish
from reviewlens.sources.workspace import run_dir

END_ID = 0
MAGIC = int.from_bytes(b"tokfile1", "little")
NULL_ID = np.iinfo(np.int64).min

#: For each control byte, the data bytes of the four ids that it describes.
LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1


def to_bytes(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Control bytes and data bytes of unsigned 32-bit numbers."""
    lengths = 1 + (values > 0xFF).astype(np.uint8) + (values > 0xFFFF) + (values > 0xFFFFFF)
    control = np.zeros(-(-len(values) // 4) * 4, np.uint8)
    control[: len(values)] = lengths - 1
    control = (control.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    raw = values.astype("<u4").view(np.uint8).reshape(-1, 4)
    return control, raw[np.arange(4) < lengths[:, None]]


def from_bytes(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``to_bytes`` encoded."""
    lengths = LENGTHS[control].reshape(-1)[:n]
    raw = np.zeros((n, 4), np.uint8)
    raw[np.arange(4) < lengths[:, None]] = data
    return raw.view("<u4").reshape(-1)


def write_block(file: BinaryIO, doc_ids: np.ndarray, counts: np.ndarray, ranks: np.ndarray) -> None:
    control, data = to_bytes(ranks)
    file.write(np.array([len(doc_ids), len(ranks), len(data), MAGIC], "<i8").tobytes())
    for part, kind in ((doc_ids, "<i8"), (counts, "<i8"), (control, "u1"), (data, "u1")):
        file.write(part.astype(kind, copy=False).tobytes())


def read_blocks(file: BinaryIO, vocabulary: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, token counts and token ids of each block."""
    while head := file.read(32):
        docs, n, size, magic = np.frombuffer(head, "<i8").tolist()
        if magic != MAGIC:
            raise ValueError("not a block of a token file")
        doc_ids, counts = (np.frombuffer(file.read(8 * docs), "<i8") for _ in range(2))
        control, data = (np.frombuffer(file.read(k), np.uint8) for k in (-(-n // 4), size))
        yield doc_ids, counts, vocabulary[from_bytes(control, data, n)]


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = END_ID) -> int:
    """Encode ``docs`` (doc_id, text) into token files in ``folder``, an end id after each; returns the number of shards.

    Null and empty texts consist of the end id. Null document ids come first; rows with the same
    id follow each other. ``folder`` is a URI that every executor can write to.
    """
    spark = docs.sparkSession
    files, path = open_folder(folder)
    files.create_dir(path, recursive=True)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, seen = TaskContext.get().partitionId(), np.zeros(0, np.int64)
        ids_of = tokens.encoder(tokenizer_file).ids
        files, path = open_folder(folder)

        def write(out) -> None:
            nonlocal seen
            with pa.CompressedOutputStream(out, "zstd") as raw:
                for batch in batches:
                    names = batch.column(0).fill_null(int(NULL_ID)).to_numpy()
                    for run in runs(batch.column(1), 8 << 20):
                        ids, lengths = ids_of(run)
                        ids = np.insert(ids, np.cumsum(lengths), end_id)
                        found = np.bincount(ids, minlength=len(seen))
                        found[: len(seen)] += seen
                        seen = found
                        kind = "<u2" if ids.max() < 1 << 16 else "<u4"
                        raw.write(np.array([len(run), len(ids), int(kind[2])], "<i8").tobytes())
                        for part, as_kind in ((names[run.first : run.first + len(run)], "<i8"), (lengths + 1, "<i8"), (ids, kind)):
                            raw.write(part.astype(as_kind).tobytes())

        publish(files, f"{path}/{shard:06d}.raw", write)
        token = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"shard": np.full(len(token), shard), "token": token, "n": seen[token]})

    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(encode, "shard long, token long, n long").write.parquet(f"{folder}/counts")

    counts = spark.read.parquet(f"{folder}/counts")
    shards = counts.agg(F.max("shard")).first()[0]
    shards = 0 if shards is None else shards + 1
    by_rank = [r["token"] for r in counts.groupBy("token").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "token").collect()]
    vocabulary = np.array(by_rank, "<u4")  # no more than the tokenizer has
    publish(files, f"{path}/vocabulary.u32", lambda out: out.write(vocabulary.tobytes()))

    def recode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        rank = np.zeros(int(vocabulary.max()) + 1, np.uint32)
        rank[vocabulary] = np.arange(len(vocabulary), dtype=np.uint32)
        for shard in (s for batch in batches for s in batch.column(0).to_pylist()):
            raw, final = f"{path}/{shard:06d}.raw", f"{path}/{shard:06d}.tok"
            if files.get_file_info(final).type != fs.FileType.File:  # else a lost task has already done it

                def write(out, raw=raw) -> None:
                    with files.open_input_stream(raw, compression="zstd") as given:
                        while head := given.read(24):
                            docs, n, width = np.frombuffer(head, "<i8").tolist()
                            names, lengths = (np.frombuffer(given.read(8 * docs), "<i8") for _ in range(2))
                            write_block(out, names, lengths, rank[np.frombuffer(given.read(width * n), f"<u{width}")])

                if files.get_file_info(raw).type == fs.FileType.File:  # an empty range has no file
                    publish(files, final, write)
            if files.get_file_info(raw).type == fs.FileType.File:
                files.delete_file(raw)
            yield pa.RecordBatch.from_pydict({"shard": [shard]})

    if shards:
        spark.range(0, shards, 1, shards).mapInArrow(recode, "shard long").count()
    return shards


def read_token_files(spark: SparkSession, folder: str, shards: int) -> DataFrame:
    """Per document of the files: doc_id, start (ids before it), n_tokens, and the CRC-32 of its 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        with files.open_input_stream(f"{path}/vocabulary.u32") as file:
            vocabulary = np.frombuffer(file.read(), "<u4")
        for shard in (s for batch in batches for s in batch.column(0).to_pylist()):
            start = 0
            if files.get_file_info(f"{path}/{shard:06d}.tok").type != fs.FileType.File:
                continue
            with files.open_input_stream(f"{path}/{shard:06d}.tok") as file:
                for doc_ids, counts, ids in read_blocks(file, vocabulary):
                    ends = np.cumsum(counts)
                    raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                    crcs = [zlib.crc32(raw[4 * (b - n) : 4 * b]) for b, n in zip(ends.tolist(), counts.tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(counts), shard)), pa.array(doc_ids, mask=doc_ids == NULL_ID), pa.array(start + ends - counts), pa.array(counts), pa.array(crcs, pa.int64())],
                        ["shard", "doc_id", "within", "n_tokens", "ids_crc32"],
                    )
                    start += int(ends[-1])

    docs = spark.range(0, shards, 1, max(shards, 1)).mapInArrow(read, "shard long, doc_id long, within long, n_tokens long, ids_crc32 long")
    sizes = spark.read.parquet(f"{folder}/counts").groupBy("shard").agg(F.sum("n").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    starts = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    # Without the hint Spark would broadcast the documents, as it knows only how few files there are.
    return docs.join(F.broadcast(starts), "shard").select("doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write ``documents`` as token files and read them back: where each document lies and its ids' checksum."""
    folder = f"{run_dir(spark, 'tokenfiles')}/corpus"
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    shards = write_token_files(docs, folder, tokens.default_file())
    return read_token_files(spark, folder, shards)
