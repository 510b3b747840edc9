"""How probable each text is under a word bigram model of the corpus.

The corpus is read once, into blocks that hold each text's words as numbers into the block's own
word list. From then on tasks exchange only what is distinct in a block:

1. Every word goes to the shard of its hash, which counts it over all blocks and gives it an id.
2. Every bigram goes to the shard of its context; very common contexts have several. The shard
   sums the counts of all blocks into a trie (see ``trie``), kept as a file, and answers each
   block from it with one byte per bigram.
3. Each block adds up the scores of its texts.

So no task holds the model, which may be far larger than any machine's memory. Counts are
smoothed with the word's own probability, as if each context had been seen ``PRIOR`` times more.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.llm import trie
from reviewlens.llm.arrays import groups, mix, runs
from reviewlens.llm.files import open_folder, publish, saver
from reviewlens.sources.workspace import run_dir

PRIOR = 100.0
BLOCK_BYTES = 5 << 20
#: Blocks whose distinct words and bigrams come to about one shard.
BLOCKS_PER_SHARD = 4

_END = np.uint64(0)  # the hash of the token that ends a text, and stands before the next one

SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def _write_arrays(files: fs.FileSystem, to: str, *arrays: np.ndarray) -> None:
    """Arrays as one compressed file; bytes of equal weight stand together, as they are alike."""

    def write(out: pa.NativeFile) -> None:
        with pa.CompressedOutputStream(out, "zstd") as packed:
            for x in arrays:
                packed.write(np.array([len(x), x.dtype.itemsize], "<i8").tobytes())
                packed.write(np.ascontiguousarray(x.view(np.uint8).reshape(len(x), -1).T).tobytes())

    publish(files, to, write)


def _read_arrays(files: fs.FileSystem, path: str, *kinds: str) -> list[np.ndarray]:
    out = []
    with files.open_input_stream(path, compression="zstd") as packed:
        for kind in kinds:
            n, size = np.frombuffer(packed.read(16), "<i8").tolist()
            planes = np.frombuffer(packed.read(n * size), np.uint8).reshape(size, n)
            out.append(np.ascontiguousarray(planes.T).view(kind).reshape(-1))
    return out


def _bytes(column: pa.Array, kind: str) -> list[np.ndarray]:
    return [np.frombuffer(x.as_buffer(), kind) for x in column]


def _blocks(docs: DataFrame, folder: str) -> DataFrame:
    """Write the blocks' files; rows (block, words, counts): distinct words and how often training texts have them."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = open_folder(folder)
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            doc_ids, held_out = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint8)
            for run in runs(batch.column(2), BLOCK_BYTES):
                hashes, offsets = run.words(lower=True)
                tokens = np.insert(hashes, offsets[1:], _END)
                lengths, own = np.diff(offsets) + 1, slice(run.first, run.first + len(run))
                words, index = np.unique(tokens, return_inverse=True)
                counts = np.bincount(index, np.repeat(held_out[own] == 0, lengths), len(words)).astype(np.uint32)
                ids = doc_ids.slice(run.first, len(run))
                _write_arrays(files, f"{path}/{block}.texts", ids.fill_null(0).to_numpy(), np.asarray(ids.is_null()).astype(np.uint8), held_out[own], lengths, index.astype(np.uint32))
                _write_arrays(files, f"{path}/{block}.words", words.astype(np.uint32))
                yield pa.RecordBatch.from_pydict({"block": [block], "words": [words.tobytes()], "counts": [counts.tobytes()]})
                block += 1

    return docs.mapInArrow(write, "block long, words binary, counts binary")


def _read_texts(files: fs.FileSystem, path: str, block: int) -> list[np.ndarray]:
    return _read_arrays(files, f"{path}/{block}.texts", "<i8", "u1", "u1", "<i8", "<u4")


def _shard(words: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each word, from the low half of its hash."""
    return words.astype(np.uint32).astype(np.int64) % shards


def _to_word_shards(shards: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, words, counts in zip(batch.column(0).to_pylist(), _bytes(batch.column(1), "<u8"), _bytes(batch.column(2), "<u4"), strict=True):
                of = _shard(words, shards)
                for shard in np.unique(of).tolist():
                    yield pa.RecordBatch.from_pydict({"shard": [shard], "block": [block], "words": [words[of == shard].tobytes()], "counts": [counts[of == shard].tobytes()]})

    return split


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shard's answers: per block the ranks and counts of its words; in a row without a block, its totals."""
    schema = pa.schema([("block", pa.int64()), ("shard", pa.int64()), ("ranks", pa.binary()), ("counts", pa.binary()), ("tokens", pa.int64()), ("known", pa.int64()), ("distinct", pa.int64())])
    for batch, cuts in groups(batches):
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            part = batch.slice(a, b - a)
            words, counts = _bytes(part.column(2), "<u8"), _bytes(part.column(3), "<u4")
            distinct, index = np.unique(np.concatenate(words), return_inverse=True)
            total = np.bincount(index, np.concatenate(counts), len(distinct)).astype(np.int64)
            shard, ends = part.column(0)[0].as_py(), np.cumsum([len(w) for w in words])
            yield pa.RecordBatch.from_pylist([{"shard": shard, "tokens": int(total.sum()), "known": int((total > 0).sum()), "distinct": len(distinct)}], schema)
            for block, ranks in zip(part.column(1).to_pylist(), np.split(index, ends[:-1]), strict=True):
                yield pa.RecordBatch.from_pylist([{"block": block, "shard": shard, "ranks": ranks.astype("<u4").tobytes(), "counts": total[ranks].tobytes()}], schema)


class _Exchange:
    """Steps between blocks and bigram shards, which share the corpus's totals."""

    def __init__(self, folder: str, shards: int, tokens: int, known: int, distinct: int):
        self.folder, self.shards, self.tokens, self.known = folder, shards, tokens, known
        self.universe = distinct * shards  # word ids are rank * shards + shard
        if self.universe**2 > np.iinfo(np.int64).max:
            raise OverflowError(f"{self.universe} word ids are too many: a pair of them must fit into 64 bits")

    def bigrams(self, index: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each token's context and itself as one number, sorted and distinct, and where each token's is."""
        words = ids[index]
        end = words[-1]
        return np.unique(np.concatenate([[end], words[:-1]]) * self.universe + words, return_inverse=True)

    def place(self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The shard of each bigram, -1 if training has not seen both words, and its context's count."""
        order = np.argsort(ids)
        seen = lambda of: counts[order[np.searchsorted(ids, of, sorter=order)]]
        context, word = np.divmod(keys, self.universe)
        before = seen(context)
        parts = 1 + before * self.shards // max(self.tokens, 1)  # of a context, by its share of the corpus
        hashed = mix(context.astype(np.uint64)) + mix(word.astype(np.uint64)) % parts.astype(np.uint64)
        return np.where((before > 0) & (seen(word) > 0), (hashed % np.uint64(self.shards)).astype(np.int64), -1), before

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """From each block's word answers to its bigrams for each shard."""
        files, path = open_folder(self.folder)
        for batch, cuts in groups(batches):
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                block, shard = part.column(0)[0].as_py(), part.column(1).to_pylist()
                words = _read_arrays(files, f"{path}/{block}.words", "<u4")[0]
                ids, counts, of = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64), _shard(words, self.shards)
                for s, ranks, n in zip(shard, _bytes(part.column(2), "<u4"), _bytes(part.column(3), "<i8"), strict=True):
                    ids[of == s], counts[of == s] = ranks.astype(np.int64) * self.shards + s, n
                _write_arrays(files, f"{path}/{block}.known", ids, counts)
                _, _, held_out, lengths, index = _read_texts(files, path, block)
                keys, at = self.bigrams(index, ids)
                trained = np.bincount(at, np.repeat(held_out == 0, lengths), len(keys)).astype("<u4")
                shard, before = self.place(keys, ids, counts)
                order = np.argsort(shard, kind="stable")
                edges = np.searchsorted(shard[order], np.arange(self.shards + 1))
                for s, (x, y) in enumerate(zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True)):
                    if x < y:
                        mine = order[x:y]
                        first = np.unique(keys[mine] // self.universe, return_index=True)[1]
                        yield pa.RecordBatch.from_pydict({
                            "shard": [s], "block": [block], "keys": [trie.encode(keys[mine], self.universe**2)],
                            "trained": [trained[mine].tobytes()], "before": [before[mine][first].tobytes()],
                        })

    def answer(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Build each shard's trie from all blocks' counts and look every block's bigrams up in it."""
        files, path = open_folder(self.folder)
        for batch, cuts in groups(batches):
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                asked = [trie.decode(x)[0] for x in _bytes(part.column(2), "u1")]
                keys, at = np.unique(np.concatenate(asked), return_inverse=True)
                counts = np.bincount(at, np.concatenate(_bytes(part.column(3), "<u4")), len(keys))
                own, first = np.unique(np.concatenate([np.unique(x // self.universe) for x in asked]), return_index=True)
                before = np.concatenate(_bytes(part.column(4), "<i8"))[first]
                context, word = np.divmod(keys[counts > 0], self.universe)
                share = counts[counts > 0] / (before[np.searchsorted(own, context)] + PRIOR)
                file = f"{path}/{part.column(0)[0].as_py()}.trie"
                levels = trie.build(context, word, share, self.universe)
                publish(files, file, lambda out, levels=levels: out.write(levels))
                with files.open_input_file(file) if not isinstance(files, fs.LocalFileSystem) else pa.memory_map(file) as stored:
                    model = trie.Trie(np.frombuffer(stored.read_buffer(), np.uint8))
                    for block, of in zip(part.column(1).to_pylist(), asked, strict=True):
                        codes = model.find(*np.divmod(of, self.universe))
                        yield pa.RecordBatch.from_pydict({"block": [block], "shard": [part.column(0)[0].as_py()], "codes": [codes.tobytes()]})
                    del model

    def add_up(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each block's scores, from its bigrams' answers; rows without codes only name a block."""
        files, path = open_folder(self.folder)
        for batch, cuts in groups(batches):
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
                part = batch.slice(a, b - a)
                block = part.column(0)[0].as_py()
                doc_ids, no_id, held_out, lengths, index = _read_texts(files, path, block)
                ids, counts = _read_arrays(files, f"{path}/{block}.known", "<i8", "<i8")
                keys, at = self.bigrams(index, ids)
                shard, before = self.place(keys, ids, counts)
                codes = np.zeros(len(keys), np.uint8)
                for s, found in zip(part.column(1).to_pylist(), part.column(2), strict=True):
                    if found.is_valid:
                        codes[shard == s] = np.frombuffer(found.as_buffer(), np.uint8)
                alone = (counts + 1) / (self.tokens + self.known + 1)
                share, weight = trie.restore(codes), PRIOR / (before + PRIOR)
                starts = np.cumsum(lengths) - lengths
                each = lambda x: np.add.reduceat(x, starts)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc_ids, mask=no_id.astype(bool)), pa.array(held_out.astype(bool)), pa.array(lengths),
                        pa.array(each((counts > 0)[index].astype(np.int64))), pa.array(np.full(len(lengths), self.tokens)),
                        pa.array(each(np.log10(alone)[index])), pa.array(each(np.log10(share[at] + weight[at] * alone[index]))),
                    ],
                    [field.split()[0] for field in SCORES.split(", ")],
                )


def score_texts(docs: DataFrame, held_out: Column, folder: str | None = None) -> DataFrame:
    """Scores of all rows of ``docs`` (doc_id, text) under a model of those where ``held_out`` is not true.

    Tokens are words between ASCII white space, A-Z in lower case, and one end per text; null and
    empty texts are only an end. ``n_known`` counts tokens that training has, ``train_tokens`` all
    training tokens. ``base_score`` is the text's log10 probability by word counts alone, each
    raised by one; ``score`` is the bigram model's. Each row counts for itself, repeated or not.
    """
    spark = docs.sparkSession
    folder = folder or run_dir(spark, "scoring")
    files, path = open_folder(f"{folder}/model")
    files.create_dir(path, recursive=True)
    save = saver(spark, folder)

    def by(df: DataFrame, key: str) -> DataFrame:
        return df.repartition(key).sortWithinPartitions(key, "shard" if key == "block" else "block")

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col("text").cast("string"))
    blocks = save(_blocks(rows, f"{folder}/model"), "blocks")
    shards = max(1, blocks.count() // BLOCKS_PER_SHARD)
    asked = blocks.mapInArrow(_to_word_shards(shards), "shard long, block long, words binary, counts binary")
    words = save(by(asked, "shard").mapInArrow(_count_words, "block long, shard long, ranks binary, counts binary, tokens long, known long, distinct long"), "words")
    totals = words.agg(F.sum("tokens"), F.sum("known"), F.max("distinct")).first()
    steps = _Exchange(f"{folder}/model", shards, *(x or 0 for x in totals))
    bigrams = by(words.where("block IS NOT NULL").select("block", "shard", "ranks", "counts"), "block").mapInArrow(
        steps.ask, "shard long, block long, keys binary, trained binary, before binary")
    codes = by(bigrams, "shard").mapInArrow(steps.answer, "block long, shard long, codes binary")
    every = blocks.select("block", F.lit(-1).cast("long").alias("shard"), F.lit(None).cast("binary").alias("codes"))
    return by(save(codes, "codes").unionAll(every), "block").mapInArrow(steps.add_up, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document, learned from the six sevenths that are not held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return score_texts(docs, F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 7 == 2)
