"""Group texts whose sets of word shingles are nearly equal, exactly.

Two texts link when their shingle sets have a Jaccard similarity of at least
a given percentage.  The join never meets all pairs:

1. Texts with equal sets are one class; its smallest id stands for it.
2. Linked sets differ in few shingles.  Their hash range is cut into more
   parts than that, so some parts must be equal in both; a hash of each part
   is a signature.  Sizes are banded, since linked sets have similar sizes
   and the number of parts follows the size.  There are some parts to spare,
   so each text drops its most common signatures, which is what texts have
   in common that merely share a passage.
3. Texts joined by signatures, directly or through others, are a cluster.
   Clusters are cut into tiles: two size bands, a bounded number of texts
   from each.  In a tile, hashed bitmaps bound the overlap of two sets from
   above; only pairs that pass are intersected.  Pairs that are already
   connected are skipped, so a tile returns a few links, not all pairs.
4. Groups are the connected components of the links.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapselens.llm.common import written
from lapselens.llm.components import components
from lapselens.llm.shingles import mix, shingle_sets
from lapselens.runtime import ship_library, small_side

# Ratio of the largest to the smallest size in a band of signatures.
BAND = 1.5
# Texts of one side of a tile.
TILE = 128
# Rows of a batch whose texts are hashed together.
BATCH_ROWS = 1000


def max_difference(size: int, percent: int) -> int:
    """Most shingles by which a set can differ from a linked one when the smaller has ``size``."""
    return size * (100 - percent) // percent


def band_edges(percent: int) -> np.ndarray:
    """Smallest sizes of the bands; sets below the first link only with equal ones."""
    edges = [-(-percent // (100 - percent))]
    while edges[-1] < 2**40:
        edges.append(math.ceil(edges[-1] * max(BAND, 100 / percent) + 1))
    return np.array(edges)


def signatures(shingles: np.ndarray, percent: int, edges: np.ndarray) -> tuple[np.ndarray, int]:
    """Signatures of a sorted set, and how many of each band's it may drop.

    With ``d`` the most differences in a band there are ``d + 1 + spare``
    parts, so linked sets agree in ``spare + 1`` at least.  Empty parts say
    little: up to ``spare`` of them are left out, and each of the two sets may
    drop half of what then remains to spare.
    """
    size = len(shingles)
    own = int(np.searchsorted(edges, size, "right")) - 1
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles))])
    found, may_drop = [], []
    for band in (own, own - 1):
        if band < 0:
            continue
        largest = int(edges[band + 1]) - 1
        if band < own and -(-size * percent // 100) > largest:
            continue
        most = max_difference(largest, percent)
        spare = most // 5 + 2
        parts = most + 1 + spare
        cuts = np.searchsorted(shingles, np.arange(1, parts, dtype=np.uint64) * np.uint64(2**64 // parts))
        cuts = np.concatenate([[0], cuts, [size]])
        number = np.arange(parts, dtype=np.uint64) + np.uint64(band << 40)
        signature = mix(sums[cuts[1:]] - sums[cuts[:-1]] + mix(number))
        empty = cuts[1:] == cuts[:-1]
        n_empty = int(empty.sum())
        found.append(signature if n_empty > spare else signature[~empty])
        may_drop.append(max(spare - n_empty, 0) // 2)
    # The last bit tells the two bands of one text apart.
    bands = np.repeat(np.arange(own, own - len(found), -1) % 2, [len(f) for f in found]).astype(np.uint64)
    joined = np.concatenate(found) if found else np.empty(0, np.uint64)
    return (joined & ~np.uint64(1)) | bands, min(may_drop, default=0)


def _row_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(at, BATCH_ROWS)


def _sketcher(words: int, percent: int) -> Callable:
    edges = band_edges(percent)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            sizes, names, marks, drops = [], [], [], []
            for shingles in shingle_sets(batch.column(1), words):
                own, drop = signatures(shingles, percent, edges)
                sizes.append(len(shingles))
                names.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                marks.append(own.view(np.int64))
                drops.append(drop)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()),
                 pa.array(marks, pa.list_(pa.int64())), pa.array(drops, pa.int32())],
                ["id", "n_shingles", "set", "signatures", "may_drop"])

    return sketch


def _set_maker(words: int) -> Callable:
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _row_slices(batches):
            found = [s.tobytes() for s in shingle_sets(batch.column(1), words)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array([len(s) // 8 for s in found], pa.int64()),
                 pa.array(found, pa.binary())], ["id", "cluster", "size", "shingles"])

    return sets


def bitmaps(sets: list[np.ndarray], width: int) -> np.ndarray:
    """Per set a row of 64-bit words in which each shingle sets one of ``width`` bits."""
    out = np.zeros((len(sets), width), bool)
    for row, shingles in zip(out, sets):
        row[(shingles % np.uint64(width)).astype(np.int64)] = True
    return np.packbits(out, axis=1).view(np.uint64)


def tile_links(left: list[np.ndarray], right: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is linked in a tile.

    Positions count through ``left`` and then ``right``; without ``right``
    the pairs within ``left`` are compared.
    """
    sets = left + (right or [])
    sizes = np.array([len(s) for s in sets])
    marks = bitmaps(sets, max(512, 1 << int(4 * max(sizes.max(initial=1), 1)).bit_length()))
    group = list(range(len(sets)))

    def root(x: int) -> int:
        while group[x] != x:
            group[x] = group[group[x]]
            x = group[x]
        return x

    links = []
    for i in range(len(left)):
        first = len(left) if right is not None else i + 1
        # Bits of one set that the other lacks are shingles outside the overlap.
        missing = np.bitwise_count(marks[i] & ~marks[first:]).sum(1, dtype=np.int64)
        most = np.minimum(sizes[i] - missing, sizes[first:])
        passing = np.flatnonzero(100 * most >= percent * (sizes[i] + sizes[first:] - most))
        for j in (passing[np.argsort(-most[passing], kind="stable")] + first).tolist():
            a, b = root(i), root(j)
            if a != b:
                overlap = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * overlap >= percent * (sizes[i] + sizes[j] - overlap):
                    group[max(a, b)] = min(a, b)
                    links.append((i, j))
    return links


def _tile_joiner(percent: int) -> Callable:
    def join(tile: pa.Table) -> pa.Table:
        side = tile["side"].to_numpy()
        ids = tile["id"].to_numpy()
        shingles = np.array([np.frombuffer(s, np.uint64) for s in tile["shingles"].to_pylist()] + [None], object)[:-1]
        left, right = np.flatnonzero(side != 1), np.flatnonzero(side == 1)
        order = np.concatenate([left, right])
        found = tile_links(list(shingles[left]), list(shingles[right]) if (side != 2).any() else None, percent)
        pairs = ids[order[np.array(found, np.int64).reshape(-1, 2)]]
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return join


def _tiled(members: DataFrame, percent: int) -> DataFrame:
    """Members of clusters with the ``tile`` and ``side`` of each comparison they take part in.

    ``side`` is 2 where a block is compared with itself, else 0 or 1.
    """
    band = F.floor(F.log(F.col("size")) / (1.0001 * math.log(100 / percent)) + 1e-9)
    whole = members.groupBy("cluster").count().select("cluster", (F.col("count") <= TILE).alias("one_tile"))
    members = members.join(small_side(whole), "cluster").withColumn(
        "band", F.when(F.col("one_tile"), 0).otherwise(band).cast("int"))
    counts = members.groupBy("cluster", "band").count().select(
        "cluster", "band", F.ceil(F.col("count") / TILE).cast("int").alias("slices"))
    counts = small_side(counts)
    blocks = counts.select("cluster", "band", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    a, b = blocks.alias("a"), blocks.alias("b")
    near = (F.col("b.band") == F.col("a.band")) & (F.col("b.slice") >= F.col("a.slice"))
    tiles = a.join(b, F.col("a.cluster") == F.col("b.cluster")).where(near | (F.col("b.band") == F.col("a.band") + 1))
    keys = [F.col(f"{t}.{c}") for t in "ab" for c in ("cluster", "band", "slice")]
    tiles = tiles.withColumn("tile", F.xxhash64(*keys))
    alone = (F.col("a.band") == F.col("b.band")) & (F.col("a.slice") == F.col("b.slice"))
    sides = tiles.select("a.cluster", "a.band", "a.slice", "tile", F.when(alone, 2).otherwise(0).alias("side")).union(
        tiles.where(~alone).select("b.cluster", "b.band", "b.slice", "tile", F.lit(1)))
    place = F.pmod(F.xxhash64("id", F.lit("slice")), F.col("slices")).cast("int")
    return members.join(counts, ["cluster", "band"]).withColumn("slice", place).join(
        sides, ["cluster", "band", "slice"]).select("tile", "side", "id", "shingles")


def candidate_clusters(sketched: DataFrame, copies: DataFrame) -> DataFrame:
    """``id`` and ``cluster`` of the classes that share enough signatures with another.

    ``copies`` has the ``class_id`` of every ``set`` that several texts share;
    only that text takes part for its class.
    """
    heads = sketched.join(copies, "set", "left").where(F.coalesce("class_id", "id") == F.col("id"))
    same = Window.partitionBy("signature")
    shared = (
        heads.select("id", "may_drop", F.explode("signatures").alias("signature"))
        .withColumn("texts", F.count("*").over(same))
        .where(F.col("texts") > 1)
    )
    common_first = Window.partitionBy("id", F.col("signature") % 2).orderBy(F.desc("texts"), "signature")
    kept = shared.withColumn("nth", F.row_number().over(common_first)).where(F.col("nth") > F.col("may_drop"))
    links = kept.withColumn("b", F.min("id").over(same)).select(F.col("id").alias("a"), "b")
    return components(links).select(F.col("node").alias("id"), F.col("component").alias("cluster"))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group every text with the texts it reaches through links.

    Returns ``id_col``, ``n_shingles`` (size of its set of ``words``-word
    shingles) and ``component_id``, the smallest id of its group.  A text of
    fewer words is one shingle; one without words has none and is alone.
    Ids are integers; rows that repeat an id are one text in the links, and
    rows without an id are left out.
    """
    ship_library(docs.sparkSession)
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketched = written(texts.mapInArrow(
        _sketcher(words, percent),
        "id long, n_shingles long, set binary, signatures array<long>, may_drop int"), "sketches")
    classes = (
        sketched.where(F.col("n_shingles") > 0).groupBy("set").agg(F.min("id").alias("class_id"), F.count("*").alias("texts"))
    )
    copies = small_side(classes.where(F.col("texts") > 1).select("set", "class_id"))
    clusters = small_side(candidate_clusters(sketched, copies))
    members = texts.join(clusters, "id").mapInArrow(
        _set_maker(words), "id long, cluster long, size long, shingles binary")
    tiles = _tiled(written(members, "members"), percent)
    links = tiles.groupBy("tile").applyInArrow(_tile_joiner(percent), "a long, b long")
    groups = small_side(components(links))
    own = F.coalesce("class_id", "id")
    return (
        sketched.select("id", "n_shingles", "set").join(copies, "set", "left").withColumn("node", own)
        .join(groups, "node", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "node").alias("component_id"))
    )
