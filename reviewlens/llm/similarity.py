"""Near-duplicate documents: a Jaccard join on word shingles by chosen paths.

Equal texts are one item from the start, however many documents share them. Every item gets a
sketch of 64 minimum hashes. A run then splits all items by the value of a chosen minimum, that is
by a shared shingle, and splits large buckets again by other choices. Similar items take the same
path with a probability known from the similarity and the depth, which gives the number of runs
that the wanted recall takes. Small buckets are compared item by item: sketches first, then the
whole shingle sets.

Buckets that stay large hold texts that really are alike. They are compared in blocks, so that no
task holds more than a bucket's size, and links are counted inside the tasks, never listed.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm.arrays import groups, mix, runs, windows
from reviewlens.llm.files import saver
from reviewlens.sources.workspace import run_dir

WORDS = 5
SIMILARITY = 0.8
RECALL = 0.9999
#: Items that are compared with each other in one bucket.
BUCKET = 1024
#: Splits of a bucket that is still larger.
DEPTH = 3
#: Minimum hashes in a sketch, and how far a sketch may fall short of the wanted similarity: four
#: standard deviations.
MINIMA = 64
SLACK = 0.2
#: Bits of the filter that picks the texts to compare in full. A fuller filter only lets more texts pass.
FILTER_BITS = 1 << 24


def runs_needed(recall: float = RECALL, similarity: float = SIMILARITY, depth: int = DEPTH) -> int:
    """Runs after which a pair of the least similarity has met in some bucket with probability ``recall``.

    A bucket is split by one choice, in a quarter of the cases by a second one as well.
    """
    meet = 1.0
    for _ in range(depth):
        part = 1 - similarity * meet
        meet = 1 - ((2 - 1 / similarity) * part + (1 / similarity - 1) * part * part)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def shingles(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``WORDS`` consecutive words; a shorter text is one shingle, an empty one none."""
    found, starts = windows(hashes, offsets, WORDS)
    counts, words = np.diff(starts), np.diff(offsets)
    short = np.flatnonzero((counts == 0) & (words > 0))
    if len(short):
        whole = np.array([np.bitwise_xor.reduce(mix(hashes[offsets[i] : offsets[i + 1]] + np.arange(words[i], dtype=np.uint64))) for i in short], np.uint64)
        found = np.insert(found, starts[short], whole)
        counts[short] = 1
    return found, np.concatenate([[0], np.cumsum(counts)])


def _text_keys(hashes: np.ndarray, offsets: np.ndarray, full: np.ndarray) -> np.ndarray:
    """A hash of each text in ``full``, those with words, as a sequence of words."""
    order = np.arange(len(hashes)) - np.repeat(offsets[:-1], np.diff(offsets))
    placed = mix(hashes + order.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return np.add.reduceat(placed, offsets[full]).view(np.int64)


def _sketches(docs: DataFrame) -> DataFrame:
    factors = mix(np.arange(1, MINIMA + 1, dtype=np.uint64)) | np.uint64(1)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs(batch.column(1)):
                hashes, offsets = run.words()
                found, starts = shingles(hashes, offsets)
                full = np.flatnonzero(np.diff(starts))
                if not len(full):
                    continue
                at = starts[full]
                minima = np.empty((len(full), MINIMA), np.uint32)
                for k, factor in enumerate(factors):
                    minima[:, k] = np.minimum.reduceat((found * factor) >> np.uint64(32), at)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(pa.array(full + run.first)), pa.array(_text_keys(hashes, offsets, full)),
                        pa.FixedSizeListArray.from_arrays(pa.array(minima.view(np.int32).reshape(-1)), MINIMA).cast(pa.list_(pa.int32())),
                    ],
                    ["doc_id", "text", "sketch"],
                )

    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return named.mapInArrow(sketch, "doc_id long, text long, sketch array<int>")


def _split(rows: DataFrame) -> DataFrame:
    """Rows of (path, item, sketch) moved to the buckets of the next level."""
    second = F.pmod(F.xxhash64("path", F.lit("more")), F.lit(1000)) < int(1000 * (1 / SIMILARITY - 1))
    choices = F.when(second, F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))
    chosen = rows.withColumn("_choice", F.explode(choices))
    minimum = F.get("sketch", F.pmod(F.xxhash64("path", "_choice"), F.lit(MINIMA)).cast("int"))
    return chosen.select(F.xxhash64("path", "_choice", minimum).alias("path"), "item", "sketch")


def _buckets(items: DataFrame, save) -> DataFrame:
    """Rows of (path, item) for every bucket of at most ``BUCKET`` items."""
    n = runs_needed()
    level = items.select(F.explode(F.expr(f"sequence(1L, {n}L)")).alias("path"), "item", "sketch")
    done = []
    for depth in range(1, DEPTH + 1):
        split = _split(level).select("path", "item")
        sizes = split.groupBy("path").agg(F.count("*").alias("size")).where("size > 1")
        split = save(split.join(sizes, "path"), f"level{depth}")
        done.append(split.where(F.col("size") <= BUCKET).select("path", "item"))
        large = split.where(F.col("size") > BUCKET)
        if depth < DEPTH:
            level = large.select("path", "item").join(items, "item")
    # Still large: every two of its blocks meet in a bucket of their own.
    parts = F.ceil(F.col("size") / (BUCKET // 2)).cast("int")
    blocks = large.select("path", "item", parts.alias("_n"), F.pmod(F.xxhash64("item"), parts).cast("int").alias("_a"))
    blocks = blocks.withColumn("_b", F.explode(F.sequence(F.lit(0), F.col("_n") - 1)))
    done.append(blocks.select(F.xxhash64("path", F.least("_a", "_b"), F.greatest("_a", "_b")).alias("path"), "item"))
    out = done[0]
    for more in done[1:]:
        out = out.unionAll(more)
    return out


def _components(linked: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix of links, the first row that it is connected with."""
    linked = linked | np.eye(len(linked), dtype=bool)
    label = np.arange(len(linked))
    while True:
        least = np.where(linked, label, len(label)).min(axis=1)
        if (least == label).all():
            return label
        label = least


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (path, item, sketch): groups of items in a bucket whose sketches are alike, named by their members."""
    for batch, cuts in groups(batches):
        items = batch.column(1).to_numpy()
        sketches = batch.column(2).flatten().to_numpy().reshape(-1, MINIMA)
        found, members = [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own = sketches[a:b]
            if b - a == 2:
                label = np.zeros(2, int) if (own[0] == own[1]).mean() >= SIMILARITY - SLACK else np.arange(2)
            else:
                label = _components(np.stack([(own == row).mean(axis=1) for row in own]) >= SIMILARITY - SLACK)
            for k in np.flatnonzero(np.bincount(label) > 1):
                group = np.sort(items[a:b][label == k])
                found.append(np.full(len(group), np.add.reduce(mix(group.view(np.uint64) * np.uint64(3)))))
                members.append(group)
        if found:
            yield pa.RecordBatch.from_pydict({"group": np.concatenate(found).view(np.int64), "item": np.concatenate(members)})


def _bits(items: np.ndarray) -> np.ndarray:
    return (mix(items.view(np.uint64)) % np.uint64(FILTER_BITS)).astype(np.int64)


def _item_filter(items: DataFrame) -> np.ndarray:
    """A bit array of fixed size that is true at the bit of every item."""

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            bits[_bits(batch.column(0).to_numpy())] = True
        words = np.packbits(bits).view(np.int64)
        yield pa.RecordBatch.from_pydict({"word": np.flatnonzero(words), "bits": words[words != 0]})

    words = items.mapInArrow(fill, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    out = np.zeros(FILTER_BITS // 64, np.int64)
    out[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return np.unpackbits(out.view(np.uint8)).view(bool)


def _shared(sets: list[np.ndarray]) -> np.ndarray:
    """How many elements every two sets have in common."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, element, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    both = counts[element] > 1
    element, owner = np.unique(element[both], return_inverse=True)[1], owner[both]
    order = np.argsort(element, kind="stable")
    element, owner = element[order], owner[order]
    common = np.diag([float(len(s)) for s in sets])
    off = ~np.eye(len(sets), dtype=bool)
    for low in range(0, int(element[-1]) + 1 if len(element) else 0, 4096):
        a, b = np.searchsorted(element, [low, low + 4096])
        has = np.zeros((len(sets), 4096), np.float32)
        has[owner[a:b], element[a:b] - low] = 1
        common += (has @ has.T) * off
    return common


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (group, item, copies, groups, shingles): exact links. A pair counts in the first group that both are in."""
    for batch, cuts in groups(batches):
        items, copies = (batch.column(k).to_numpy() for k in (1, 2))
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            group = batch.column(0)[a].as_py()
            sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(4).slice(a, b - a)]
            common, size = _shared(sets), np.array([len(s) for s in sets], float)
            linked = common >= SIMILARITY * (size[:, None] + size - common) - 1e-9
            np.fill_diagonal(linked, False)
            root = _components(linked)
            earlier: dict[int, list[int]] = {}
            for k, others in enumerate(batch.column(3).slice(a, b - a).to_pylist()):
                for other in others:
                    if other < group:
                        earlier.setdefault(other, []).append(k)
            for together in earlier.values():
                linked[np.ix_(together, together)] = False
            least = np.full(b - a, np.iinfo(np.int64).max)
            np.minimum.at(least, root, items[a:b])
            yield pa.RecordBatch.from_pydict({"item": items[a:b], "root": least[root], "links": linked @ copies[a:b]})


def connected(edges: DataFrame, save) -> DataFrame:
    """The smallest member of each item's component, from links (item, root): rows (item, root).

    Alternates two steps until nothing changes: an item's larger, then its smaller neighbours, are
    linked to the smallest one around it. Every component ends as a star.
    """
    edges, seen, turn = edges.where("item <> root").select(F.greatest("item", "root").alias("item"), F.least("item", "root").alias("root")).distinct(), None, 0
    while True:
        both = edges.unionAll(edges.select(F.col("root").alias("item"), F.col("item").alias("root")))
        least = both.groupBy("item").agg(F.min("root").alias("_least")).select("item", F.least("item", "_least").alias("_least"))
        large = both.join(least, "item").where("root > item").select(F.col("root").alias("item"), F.col("_least").alias("root")).distinct()
        least = large.groupBy("item").agg(F.min("root").alias("_least"))
        small = large.join(least, "item").select(F.explode(F.array(F.struct("item", F.col("_least").alias("root")), F.struct(F.col("root").alias("item"), F.col("_least").alias("root")))).alias("e"))
        edges = save(small.select("e.*").where("item <> root").distinct(), f"stars{turn}")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("item", "root"))).first()
        if state == seen:
            return edges
        seen, turn = state, turn + 1


def near_duplicates(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """Per document id: ``class_id``, the smallest id of its near-duplicate group, and ``n_links``.

    Two documents are linked if the sets of their five-word shingles have a Jaccard similarity of
    0.8 or more; a class is what links connect. ``n_links`` counts the other documents that a
    document is linked with, copies included. Texts of fewer words are one shingle. Null, empty and
    blank texts have none and are linked with nothing. Rows without an id are left out, equal rows
    count once. Rows that share an id but not the text are one document with several texts: its
    class joins those of all its texts, it counts once for each of them as a link of others, and its
    own ``n_links`` is that of the text with most. Tables are kept in ``folder``, by default a new
    one under the shared folder.
    """
    spark = docs.sparkSession
    save = saver(spark, folder or run_dir(spark, "similarity"))
    texts = save(_sketches(docs), "texts")
    held = texts.select(F.col("text").alias("item"), "doc_id").distinct()
    holders = held.groupBy("item").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    sketches = texts.groupBy(F.col("text").alias("item")).agg(F.any_value("sketch").alias("sketch"))
    items = save(holders.join(sketches, "item"), "items")

    buckets = _buckets(items.select("item", "sketch"), save).join(items.select("item", "sketch"), "item").select("path", "item", "sketch")
    alike = buckets.repartition("path").sortWithinPartitions("path").mapInArrow(_alike, "group long, item long")
    members = save(alike.distinct(), "members")

    of_item = members.groupBy("item").agg(F.sort_array(F.collect_set("group")).alias("groups"))  # one per run and split at most
    known = save(of_item.join(items.select("item", "first", "copies"), "item"), "known")
    wanted = spark.sparkContext.broadcast(np.packbits(_item_filter(known.select("first"))))

    def to_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(wanted.value).view(bool)
        for batch in batches:
            batch = batch.filter(pa.array(bits[_bits(batch.column(0).to_numpy())]))
            for run in runs(batch.column(1)):
                hashes, offsets = run.words()
                found, starts = shingles(hashes, offsets)
                full = np.flatnonzero(np.diff(starts))
                if len(full):
                    sets = [np.unique(found[starts[k] : starts[k + 1]]).tobytes() for k in full]
                    yield pa.RecordBatch.from_arrays([pa.array(_text_keys(hashes, offsets, full)), pa.array(sets, pa.binary())], ["item", "shingles"])

    # Only the few texts with a likely partner leave the tasks that read them.
    named = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sets = named.mapInArrow(to_sets, "item long, shingles binary").groupBy("item").agg(F.min("shingles").alias("shingles"))
    ready = members.join(known.join(sets, "item"), "item").select("group", "item", "copies", "groups", "shingles")
    links = save(ready.repartition("group").sortWithinPartitions("group").mapInArrow(_verify, "item long, root long, links long"), "links")

    several = held.groupBy("doc_id").agg(F.min("item").alias("root"), F.max("item").alias("_last")).where("root < _last")
    same_id = held.join(several, "doc_id").select("item", "root")
    stars = connected(links.select("item", "root").unionAll(same_id), save)
    stars = stars.unionAll(stars.select(F.col("root").alias("item"), "root").distinct())
    least = stars.join(items.select("item", "first"), "item").groupBy("root").agg(F.min("first").alias("class_id"))
    classes = stars.join(least, "root").select("item", "class_id")
    counts = links.groupBy("item").agg(F.sum("links").alias("links"))
    by_text = items.select("item", "first", "copies").join(counts, "item", "left").join(classes, "item", "left").select(
        "item", F.coalesce("class_id", "first").alias("class_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    linked = texts.select("doc_id", F.col("text").alias("item")).join(by_text, "item").select("doc_id", "class_id", "n_links")
    alone = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), F.col("doc_id").cast("long").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return linked.unionAll(alone).groupBy("doc_id").agg(F.min("class_id").alias("class_id"), F.max("n_links").alias("n_links"))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate class of every document and how many other documents it is linked with."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"))
