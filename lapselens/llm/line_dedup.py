"""Drop lines that repeat across documents, keeping one document's copy.

Lines are reduced to 128-bit hashes with their document and position.  The
hashes are range-partitioned and sorted by document and position, so each
task streams a hash's occurrences in order: the first document keeps its
lines, the later ones lose theirs.  What comes back is not text but a small
bitmap per document that loses lines; ``keep_lines`` applies it.

A line that fills a large part of a corpus would put all its occurrences in
one range.  Such hashes (a bounded number, found by a sketch) are counted by
ordinary aggregates, which spread over all tasks; the outcome is the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.llm.common import ascii_lower, heavy_values, written

SPACES = " \t\n\x0b\x0c\r"
# Lines per word of a bitmap.
WORD = 64


def split_lines(text: Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def line_key(line: Column) -> Column:
    """What makes two lines equal: no space at the ends, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(SPACES)))


def repeated_lines(
    docs: DataFrame, min_chars: int = 40, min_docs: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep bitmaps of the documents that lose lines.

    A key of at least ``min_chars`` characters found in at least ``min_docs``
    documents keeps its lines only in the largest ``id_col``.  Returns
    ``id_col`` and ``keep``, an array of (word, bits): bit ``i`` of a word is
    line ``64 * word + i`` and is 0 when the line goes.  Words without a
    dropped line are left out, so a document that loses nothing has no row.

    Rows without an id take no part.  Rows that repeat an id count as one
    document, and a position dropped in one of them is dropped in each.
    """
    line = F.col("line")
    found = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("doc"), F.posexplode(split_lines(F.col(text_col))).alias("pos", "line"))
        .where(F.char_length(line) >= min_chars)
        .withColumn("line", line_key(line))
        .where(F.char_length(line) >= min_chars)
        .select(F.xxhash64(line).alias("key"), F.xxhash64(F.lit(1), line).alias("key2"), "doc", "pos")
    )
    found = written(found, "lines")
    heavy = heavy_values(found, "key")
    keys = ["key", "key2"]

    common = found.where(F.col("key").isin(heavy))
    holders = common.groupBy(*keys).agg(F.countDistinct("doc").alias("docs"), F.max("doc").alias("first"))
    # At most a few hundred keys are heavy, whatever the size of the corpus.
    common = common.join(F.broadcast(holders), keys)

    same = Window.partitionBy(*keys)
    ordered = same.orderBy(F.desc("doc"), "pos")
    streamed = (
        found.where(~F.col("key").isin(heavy))
        .repartitionByRange("key")
        .withColumn("before", F.lag("doc").over(ordered))
        .withColumn("first", F.first("doc").over(ordered))
        .withColumn("docs", F.count_if(~F.col("doc").eqNullSafe(F.col("before"))).over(same))
    )
    columns = ["doc", "pos", "first", "docs"]
    dropped = streamed.select(*columns).unionByName(common.select(*columns)).where(
        (F.col("docs") >= min_docs) & (F.col("doc") != F.col("first"))
    )
    bit = F.expr(f"shiftleft(1L, pos % {WORD})")
    return (
        dropped.groupBy("doc", F.expr(f"pos div {WORD}").cast("int").alias("word"))
        .agg(F.bitwise_not(F.bit_or(bit)).alias("bits"))
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list(F.struct("word", "bits"))).alias("keep"))
        .select(F.col("doc").alias(id_col), "keep")
    )


def keep_lines(docs: DataFrame, bitmaps: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Apply keep bitmaps: the remaining lines joined by newlines, in ``text_col``.

    Adds ``n_lines`` (before dropping) and ``n_dropped``; all other columns
    and rows stay.  A text that loses nothing is returned as it was, nulls
    included.
    """
    for name in ("n_lines", "n_dropped"):
        docs = docs.drop(name)
    bits = bitmaps.select(F.col(id_col).alias("_id"), F.map_from_entries("keep").alias("_keep"))
    joined = docs.join(bits, docs[id_col] == bits["_id"], "left")
    lines = split_lines(F.col(text_col))

    def stays(_: Column, i: Column) -> Column:
        word = F.element_at("_keep", F.floor(i / WORD).cast("int"))
        return F.coalesce(F.getbit(word, i % WORD), F.lit(1)) == 1

    kept = F.when(F.col("_keep").isNotNull(), F.filter(lines, stays))
    joined = joined.withColumn("n_lines", F.size(lines).cast("long")).withColumn("_kept", kept)
    left = F.col("_kept").isNotNull()
    return (
        joined.withColumn("n_dropped", F.when(left, F.col("n_lines") - F.size("_kept")).otherwise(0).cast("long"))
        .withColumn(text_col, F.when(left, F.array_join("_kept", "\n")).otherwise(F.col(text_col)))
        .drop("_id", "_keep", "_kept")
    )
