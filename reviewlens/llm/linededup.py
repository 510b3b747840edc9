"""Dropping lines that many documents repeat, with DataFrame functions only.

Each line's key is hashed, and hashes are range-partitioned with a secondary sort by document and
position. In that order one pass tells where a key occurs first in each document, and so in how
many documents it occurs and which is the last to hold it. A very common key would put a large
share of all lines into one range, so ranges are cut inside a hash as well, by a stripe of its
documents; each stripe gives one row to the count over all stripes.

What goes back to the documents is no text but a compressed bitmap per document: 64 lines to a
word, and only words with a line to drop. The text is then filtered where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewlens.llm.files import saver
from reviewlens.sources.workspace import run_dir

MIN_CHARS = 20
MIN_DOCS = 3
#: Parts that the documents of one key are spread over.
STRIPES = 256

_BLANKS = " \t\n\x0b\x0c\r"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def line_key(line: Column) -> Column:
    """The line without blanks at its ends, A-Z in lower case."""
    bare = F.btrim(line, F.lit(_BLANKS))
    only_ascii = F.octet_length(bare) == F.char_length(bare)  # then lower(), which is faster, changes nothing else
    return F.when(only_ascii, F.lower(bare)).otherwise(F.translate(bare, _UPPER, _UPPER.lower()))


def drop_bitmaps(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS, folder: str | None = None) -> DataFrame:
    """Per text with lines to drop: ``_doc``, ``_text`` (its hash) and ``_drop``, a map of word index to bits.

    Bit ``i % 64`` of word ``i div 64`` stands for line ``i``. The lines' hashes are kept in
    ``folder``, by default a new one under the shared folder.
    """
    spark = docs.sparkSession
    save = saver(spark, folder or run_dir(spark, "linededup"))
    # The split comes first, so that the text's hash is taken once, not for each line.
    texts = docs.select(F.col("doc_id").alias("_doc"), F.xxhash64("text").alias("_text"), F.split("text", "\n", -1).alias("_lines"))
    lines = texts.select("_doc", "_text", F.posexplode("_lines").alias("_line", "_key"))
    lines = lines.withColumn("_key", line_key(F.col("_key"))).where(F.char_length("_key") >= min_chars)
    hashed = save(lines.select(
        "_doc", "_text", "_line",
        F.xxhash64("_key").alias("_h1"), F.xxhash64(F.lit("line"), "_key").alias("_h2"),
        F.pmod(F.xxhash64("_doc"), F.lit(STRIPES)).alias("_stripe"),
    ), "lines")
    key, stripe = ["_h1", "_h2"], ["_h1", "_h2", "_stripe"]
    in_order = Window.partitionBy(*stripe).orderBy("_doc", "_line")
    earlier = F.lag(F.struct("_doc")).over(in_order)
    firsts = hashed.repartitionByRange(*stripe).select(*stripe, "_doc", (earlier.isNull() | ~earlier["_doc"].eqNullSafe(F.col("_doc"))).alias("_first"))
    by_stripe = firsts.where("_first").groupBy(*stripe).agg(F.count("*").alias("_docs"), F.max("_doc").alias("_last"))
    common = by_stripe.groupBy(*key).agg(F.sum("_docs").alias("_docs"), F.max("_last").alias("_last")).where(F.col("_docs") >= min_docs)
    # Stored, so that the join deals out both sides itself and can split a very common key.
    dropped = hashed.join(save(common.select(*key, "_last"), "common"), key).where(~F.col("_doc").eqNullSafe(F.col("_last")))
    bit = F.expr("shiftleft(1L, _line % 64)")
    words = dropped.groupBy("_doc", "_text", F.expr("_line div 64").cast("int").alias("_word")).agg(F.bit_or(bit).alias("_bits"))
    return words.groupBy("_doc", "_text").agg(F.map_from_entries(F.collect_list(F.struct("_word", "_bits"))).alias("_drop"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_docs: int = MIN_DOCS) -> DataFrame:
    """``docs`` with ``text`` reduced to the lines that stay, and ``n_lines`` and ``n_dropped`` added.

    A key (see ``line_key``) of at least ``min_chars`` characters that at least ``min_docs``
    documents hold loses its lines everywhere but in the document with the largest id. Null and
    empty texts are one empty line and stay as they are. A null id counts as one document,
    smaller than any other; so do rows that share an id. Other columns pass through, except that
    columns called ``n_lines`` or ``n_dropped`` are replaced.
    """
    marked = docs.withColumns({"_doc": F.col("doc_id"), "_text": F.xxhash64("text")}).alias("d")
    bitmaps = drop_bitmaps(docs, min_chars, min_docs).alias("b")
    same = F.col("d._doc").eqNullSafe(F.col("b._doc")) & (F.col("d._text") == F.col("b._text"))
    joined = marked.join(bitmaps, same, "left").select("d.*", "b._drop").drop("_doc", "_text")
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    # One look-up for each 64 lines, then one bit for each line.
    bits = F.expr("transform(sequence(0, (_n - 1) div 64), w -> coalesce(_drop[w], 0L))")
    kept = F.expr("filter(_lines, (line, i) -> getbit(_words[i div 64], i % 64) = 0)")
    out = joined.withColumn("_lines", F.when(F.col("_drop").isNotNull(), lines))
    out = out.withColumn("_n", F.size(lines)).withColumn("_words", F.when(F.col("_drop").isNotNull(), bits))
    out = out.withColumn("_kept", F.when(F.col("_drop").isNotNull(), kept))
    return out.withColumns({
        "text": F.when(F.col("_drop").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")),
        "n_lines": F.col("_n").cast("long"),
        "n_dropped": F.when(F.col("_drop").isNull(), F.lit(0)).otherwise(F.col("_n") - F.size("_kept")).cast("long"),
    }).drop("_drop", "_lines", "_n", "_words", "_kept")


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: its lines, how many were dropped as repeated elsewhere, and a SHA-256 of what stays."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    kept = F.sha2(F.encode(F.coalesce("text", F.lit("")), "UTF-8"), 256)
    return drop_repeated_lines(docs).select("doc_id", "n_lines", "n_dropped", kept.alias("kept_sha256"))


#: The same result over ``documents``, for tests.
KEPT_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS i
    FROM documents
), keyed AS (
    SELECT *, translate(trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), common AS (
    SELECT key, max(doc_id) AS last FROM keyed WHERE length(key) >= 20
    GROUP BY key HAVING count(DISTINCT doc_id) >= 3
), marked AS (
    SELECT k.*, c.key IS NOT NULL AND k.doc_id <> c.last AS dropped FROM keyed k LEFT JOIN common c USING (key)
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY i) FILTER (NOT dropped), '')) AS kept_sha256
FROM marked GROUP BY doc_id
"""
