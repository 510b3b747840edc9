"""Finding benchmark passages in documents, also with edits, by the q-gram lemma.

If a passage of ``m`` characters occurs in a text with at most ``k`` edits, the two share at least
``m + 1 - q - k * q`` of the passage's q-grams, close to one diagonal of the alignment. So

1. only stretches of a text with that many q-grams of any passage are looked at,
2. their q-grams are counted per passage and diagonal band; bands overlap by half, so that every
   match lies in one of them as a whole,
3. bands that reach a passage's bound are verified by an alignment inside the band.

Every text is searched where it is read; nothing is shuffled. The passages go to all tasks in
blocks of a fixed size, and a larger benchmark takes more passes over the documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import runs

Q = 8
#: Edits allowed, as a share of a passage's characters.
EDITS = 0.08
#: Longer items are searched for in overlapping passages of this length, edits included.
PASSAGE = 160
#: Every verbatim quote of so many characters is found, wherever in an item it starts: one of the
#: item's parts of ``PART`` characters lies in it as a whole.
SHORTEST_QUOTE = 80
PART = 50
#: Shorter items say little, so only texts that have them unchanged and as whole words hold them.
LEAST_EDITED = 40
#: Characters of passages that tasks hold at once.
BLOCK_CHARS = 4_000_000

_FILTER_BITS = 23

LEAKS = "doc_id long, item_id long, edits long, start long, length long"


def normalize(text: str) -> str:
    """Lower case, each stretch of white space as one space."""
    return " ".join(text.lower().split())


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")


def qgrams(points: np.ndarray) -> np.ndarray:
    """Hash of the eight characters from each position on: their sum with a factor for each place."""
    h = points.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    for width, factor in ((1, 0x9E3779B97F4A7C15), (2, 0xC2B2AE3D27D4EB4F), (4, 0x165667B19E3779F9)):
        if len(h) <= width:
            return np.empty(0, np.uint64)
        h = h[:-width] * np.uint64(factor) + h[width:]
    return h


def windows(length: int, width: int, step: int) -> list[int]:
    """Where windows over ``length`` characters start, at most ``step`` apart and the last one at the end."""
    last = length - width
    return [0] if last <= 0 else sorted({*range(0, last, step), last})


class Passages:
    """Passages of benchmark items, found by their q-grams."""

    def __init__(self, items: list[tuple[int | None, str]]):
        self.items, self.points = [], []
        for item, text in items:
            points = _code_points(text)
            places = [(at, PASSAGE) for at in windows(len(points), PASSAGE, PASSAGE // 2)]
            if len(points) >= SHORTEST_QUOTE:
                places += [(at, PART) for at in windows(len(points), PART, SHORTEST_QUOTE - PART + 1)]
            for at, width in places:
                self.items.append(item)
                self.points.append(points[at : at + width])
        lengths = np.array([len(p) for p in self.points])
        self.budgets = np.where(lengths < LEAST_EDITED, 0, lengths * EDITS).astype(np.int64)
        self.tiny: dict[str, list[int]] = {}  # passages without a q-gram
        for p in np.flatnonzero(lengths < Q).tolist():
            self.tiny.setdefault("".join(map(chr, self.points[p])), []).append(p)
        self.bounds = lengths + 1 - Q - self.budgets * Q
        hashes = [qgrams(p) for p in self.points]
        of = np.repeat(np.arange(len(hashes)), [len(h) for h in hashes])
        at = np.concatenate([np.arange(len(h)) for h in hashes])
        flat = np.concatenate(hashes)
        order = np.argsort(flat, kind="stable")
        self.of, self.at = of[order], at[order]
        self.hashes, first = np.unique(flat[order], return_index=True)
        self.first = np.append(first, len(flat))
        self.filter = np.zeros(1 << _FILTER_BITS, bool)
        self.filter[self.hashes >> np.uint64(64 - _FILTER_BITS)] = True
        # Stretches that can hold a passage, for passages of about the same length together.
        groups = np.ceil(np.log(lengths) / np.log(1.25)).astype(int)
        self.stretches = sorted({(int((lengths + self.budgets)[groups == g].max()), int(self.bounds[(groups == g) & (lengths >= Q)].min())) for g in set(groups[lengths >= Q].tolist())})

    def near(self, hit: np.ndarray) -> np.ndarray:
        """The hits in stretches that have enough of them for some passage."""
        sums = np.zeros(len(hit) + 1, np.int32)
        np.cumsum(hit, out=sums[1:])
        change = np.zeros(len(hit) + 1, np.int32)
        for width, bound in self.stretches:
            width = min(width, len(hit))
            full = np.flatnonzero(sums[width:] - sums[:-width] >= bound)
            np.add.at(change, full, 1)
            np.add.at(change, full + width, -1)
        return np.flatnonzero(hit & (np.cumsum(change[:-1]) > 0))

    def search(self, points: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Matches in texts that line feeds separate: passage, edits, start and length."""
        grams = qgrams(points)
        if not len(grams) or not len(self.hashes):
            return
        at = self.near(self.filter[grams >> np.uint64(64 - _FILTER_BITS)])
        found = np.searchsorted(self.hashes, grams[at])
        known = self.hashes[np.minimum(found, len(self.hashes) - 1)] == grams[at]
        at, found = at[known], found[known]
        for part in range(0, len(at), 1 << 16):  # a common q-gram stands in many passages
            yield from self._search_hits(points, at[part : part + (1 << 16) + 2 * PASSAGE], found[part : part + (1 << 16) + 2 * PASSAGE])

    def _search_hits(self, points: np.ndarray, at: np.ndarray, found: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        n = self.first[found + 1] - self.first[found]
        ends = np.cumsum(n)
        if not len(ends):
            return
        entry = np.arange(ends[-1]) + np.repeat(self.first[found] - ends + n, n)
        passage, diagonal = self.of[entry], np.repeat(at, n) - self.at[entry] + PASSAGE
        width = self.budgets[passage] + 1
        band = diagonal // width
        key = np.concatenate([passage << 40 | band, passage << 40 | (band - 1)])  # bands are two widths wide
        keys, counts = np.unique(key, return_counts=True)
        passage, band = keys >> 40, keys & ((1 << 40) - 1)
        enough = counts >= self.bounds[passage]
        for p, b in zip(passage[enough].tolist(), band[enough].tolist(), strict=True):
            width = int(self.budgets[p]) + 1
            low = b * width - PASSAGE
            match = align(self.points[p], points, low, low + 2 * width - 1, int(self.budgets[p]))
            if match and (len(self.points[p]) >= LEAST_EDITED or stands_alone(points, *match[1:])):
                yield p, *match


def stands_alone(text: np.ndarray, start: int, length: int) -> bool:
    """Whether no letter or digit touches the stretch of ``text``."""
    around = [*text[max(start - 1, 0) : start], *text[start + length : start + length + 1]]
    return not any(chr(c).isalnum() for c in around)


def align(passage: np.ndarray, text: np.ndarray, low: int, high: int, budget: int) -> tuple[int, int, int] | None:
    """The best occurrence of ``passage`` in ``text`` that starts between ``low`` and ``high``: edits, start, length.

    None if it takes more than ``budget`` edits. Only diagonals within ``budget`` of the band count.
    """
    for at in range(max(low, 0), min(high, len(text) - len(passage)) + 1):  # most are copied as they are
        if text[at] == passage[0] and np.array_equal(text[at : at + len(passage)], passage):
            return 0, at, len(passage)
    first, last = low - budget, high + budget
    diagonals = np.arange(first, last + 1)
    # cost[d]: fewest edits to have read the passage so far and the text up to row + d.
    cost = np.where((diagonals >= max(low, 0)) & (diagonals <= high), 0, budget + 1)
    start = diagonals.copy()
    width = len(diagonals)
    padded = np.full(len(passage) + width, np.uint32(0x0A))
    a, b = max(first, 0), min(first + len(padded), len(text))
    if a < b:
        padded[a - first : b - first] = text[a:b]
    order = np.arange(width)
    for row, wanted in enumerate(passage):
        changed = cost + (padded[row : row + width] != wanted)
        dropped = np.append(cost[1:] + 1, budget + 1)
        better = dropped < changed
        cost, start = np.where(better, dropped, changed), np.where(better, np.append(start[1:], 0), start)
        # Characters that only the text has: the cheapest cell to the left, and one edit for each step.
        best = np.minimum.accumulate((cost - order) * width + order)
        source = best % width
        cost, start = cost[source] + order - source, start[source]
        if cost.min() > budget:
            return None
    end = int(cost.argmin())
    at = max(int(start[end]), 0)
    return int(cost[end]), at, int(diagonals[end]) + len(passage) - at


def blocks(benchmark: DataFrame, size: int = BLOCK_CHARS) -> Iterator[Passages]:
    """The items of ``benchmark`` (item_id, text) as passages, about ``size`` characters at a time."""
    items, chars = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).where("text IS NOT NULL").distinct().toLocalIterator():
        text = normalize(row["text"])
        if text:
            items.append((row["item_id"], text))
            chars += len(text)
        if chars >= size:
            yield Passages(items)
            items, chars = [], 0
    if items:
        yield Passages(items)


def _matches(known: Passages, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
    """Row, passage, edits, start and length of every match."""
    for run in runs(texts):
        clean = [normalize(t or "") for t in texts.slice(run.first, len(run)).to_pylist()]
        for row, text in enumerate(clean if known.tiny else []):
            yield from ((run.first + row, p, 0, 0, len(text)) for p in known.tiny.get(text, []))
        borders = np.cumsum([0, *(len(t) + 1 for t in clean)])
        for p, edits, start, length in known.search(_code_points("\n".join(clean))):
            row = int(np.searchsorted(borders, start, "right")) - 1
            yield run.first + row, p, edits, start - int(borders[row]), length


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Each document and benchmark item that it holds, whole or in part.

    ``edits``, ``start`` and ``length`` describe the closest match of the longest passage found, in
    characters of the text in lower case with single spaces. Items (or passages of 160 characters of
    longer ones) count as held with edits of up to 8% of their length, and so do parts of 50
    characters; every verbatim quote of 80 characters holds such a part. Items under 40 characters must
    stand in the text unchanged, as whole words, and those under 8 must be all of it. Null and blank items and null
    texts match nothing. Each row of ``docs`` counts for itself; repeated items count once.
    """
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    out = None
    for block in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            known = shared.value
            for batch in batches:
                best: dict[tuple[int, int | None], tuple[int, int, int, int]] = {}
                for row, p, *match in _matches(known, batch.column(1)):
                    key, found = (row, known.items[p]), (-len(known.points[p]), *match)
                    best[key] = min(best.get(key, found), found)
                if best:
                    rows, items = zip(*best, strict=True)
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(0).take(pa.array(rows)), pa.array(items, pa.int64()), *(pa.array(x, pa.int64()) for x in list(zip(*best.values(), strict=True))[1:])],
                        [field.split()[0] for field in LEAKS.split(", ")],
                    )

        found = source.mapInArrow(search, LEAKS)
        out = found if out is None else out.unionAll(found)
    return docs.sparkSession.createDataFrame([], LEAKS) if out is None else out


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item (see ``find_leaks``)."""
    place = docs.columns.index("text")
    for block in blocks(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def clean(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[row for row, *_ in _matches(shared.value, batch.column(place))]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a ``benchmark`` item that it holds."""
    docs, benchmark = (spark.read.parquet(f"{data_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return find_leaks(docs, benchmark)


