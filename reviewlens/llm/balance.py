"""Packing documents into token windows of nearly equal fill, by multiway differencing.

Each task works through its documents in groups that fill about ``GROUP`` windows. In a group,
Karmarkar-Karp differencing spreads the documents over the windows: every document starts as a
partial partition of its own, and the two partial partitions with the largest imbalance are
merged again and again, the fullest window of one with the emptiest of the other. The windows
come out nearly equal. What lies above the capacity is cut off and fills the windows that have
room; what finds no room opens further windows.

Nothing is shuffled, and a task holds the tokens of one group and of one run of texts at a time.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import tokens
from reviewlens.llm.arrays import runs

CAPACITY = 2048
END_ID = 1
#: Windows that are balanced together. More give longer merges and no less padding.
GROUP = 128

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
])


def spread(sizes: list[int], windows: int) -> np.ndarray:
    """The window of each size, so that the windows' sums are nearly equal."""
    sums, merged, heap = [], [], []
    for i, size in enumerate(sizes):
        alone = np.zeros(windows, np.int64)
        alone[0] = size
        sums.append(alone)  # a partial partition's sums, largest first
        heap.append((-size, i))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, a), (_, b) = heapq.heappop(heap), heapq.heappop(heap)
        both = sums[a] + sums[b][::-1]
        order = np.argsort(-both, kind="stable")
        both = both[order]
        merged.append((a, b, order))
        heapq.heappush(heap, (int(both[-1] - both[0]), len(sums)))
        sums.append(both)
        sums[a] = sums[b] = None
    place = {len(sums) - 1: np.arange(windows)}  # which window each sum of a partial partition ends up in
    for node in range(len(sums) - 1, len(sizes) - 1, -1):
        a, b, order = merged[node - len(sizes)]
        own = np.empty(windows, np.int64)
        own[order] = place.pop(node)
        place[a], place[b] = own, own[::-1]
    return np.array([place[i][0] for i in range(len(sizes))], np.int64)


Piece = tuple[int, int, int]  # which document, its ids before the piece, length


def fill(pieces: list[Piece], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """As many full windows as the pieces fill, and the pieces left over, shorter than one window together."""
    windows: list[list[Piece]] = [[] for _ in range(sum(p[2] for p in pieces) // capacity)]
    if not windows:
        return [], pieces
    for piece, window in zip(pieces, spread([p[2] for p in pieces], len(windows)).tolist(), strict=True):
        windows[window].append(piece)
    over, room = [], []
    for window in windows:
        window.sort(key=lambda p: p[2])  # the longest is cut, so that few are
        above = sum(p[2] for p in window) - capacity
        while above > 0:
            doc, start, length = window.pop()
            cut = min(above, length)
            if cut < length:
                window.append((doc, start, length - cut))
            over.append((doc, start + length - cut, cut))
            above -= cut
        if above:
            room.append((-above, window))
    over.sort(key=lambda p: p[2])
    for free, window in sorted(room, key=lambda r: -r[0]):
        while free:
            doc, start, length = over.pop()
            taken = min(free, length)
            window.append((doc, start, taken))
            if taken < length:
                over.append((doc, start + taken, length - taken))
            free -= taken
    return windows, over


def last_windows(pieces: list[Piece]) -> list[list[Piece]]:
    """Windows as long as the powers of two that make up the pieces' length: none of them needs padding."""
    out, rest = [], pieces[::-1]
    left = sum(p[2] for p in pieces)
    while left:
        free, window = 1 << left.bit_length() - 1, []
        left -= free
        while free:
            doc, start, length = rest.pop()
            taken = min(free, length)
            window.append((doc, start, taken))
            if taken < length:
                rest.append((doc, start + taken, length - taken))
            free -= taken
        out.append(window)
    return out


def pack_evenly(
    docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY, end_id: int = END_ID, group: int = GROUP
) -> DataFrame:
    """Places the ids of every document, and an end id after them, in windows of ``capacity`` ids.

    One row per piece: ``doc_id``, ``start`` (its document's ids before it), ``length``,
    ``ids_crc32``, ``doc_tokens`` (with the end id), ``sequence_id`` and ``offset``. Every window
    is full but for a task's last ones, whose lengths are powers of two. A null or empty text is
    its end id alone; each row, repeated or not, is a document; other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tokens.encoder(tokenizer_file).ids
        sequence = TaskContext.get().partitionId() << 33
        ids: list[np.ndarray] = []  # of the documents in hand
        names: list[int | None] = []
        waiting: list[Piece] = []

        def rows(windows: list[list[Piece]]) -> pa.RecordBatch:
            nonlocal sequence
            out = []
            for window in windows:
                at = 0
                for doc, start, length in window:
                    crc = zlib.crc32(ids[doc][start : start + length])
                    out.append((names[doc], start, length, crc, len(ids[doc]), sequence, at))
                    at += length
                sequence += 1
            return pa.RecordBatch.from_arrays(
                [pa.array(c, f.type) for c, f in zip(zip(*out, strict=True), PIECES, strict=True)], schema=PIECES
            )

        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for run in runs(batch.column(1), 4 << 20):
                found, lengths = encode(run)
                ends = np.cumsum(lengths)
                held = sum(p[2] for p in waiting)
                for k, (start, end) in enumerate(zip((ends - lengths).tolist(), ends.tolist(), strict=True)):
                    names.append(doc_ids[run.first + k])
                    ids.append(np.append(found[start:end], np.uint32(end_id)).astype("<u4"))
                    doc, total = len(ids) - 1, end - start + 1
                    whole = total - total % capacity
                    if whole:
                        yield rows([[(doc, at, capacity)] for at in range(0, whole, capacity)])
                    if total > whole:
                        waiting.append((doc, whole, total - whole))
                        held += total - whole
                    if held >= group * capacity:
                        windows, waiting = fill(waiting, capacity)
                        yield rows(windows)
                        kept = sorted({p[0] for p in waiting})
                        ids, names = [ids[d] for d in kept], [names[d] for d in kept]
                        waiting = [(kept.index(d), s, n) for d, s, n in waiting]
                        held = sum(p[2] for p in waiting)
        windows, waiting = fill(waiting, capacity)
        windows += last_windows(waiting)
        if windows:
            yield rows(windows)

    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, schema)


def balanced_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All of ``documents`` in sequences of 2,048 tokens; one row per piece of a document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return pack_evenly(docs, tokens.default_file("word_bpe_49k.json"))
