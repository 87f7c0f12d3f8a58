"""Find training texts that hold passages of benchmark items, edited ones included.

Benchmark items are few next to a corpus, so they travel to the texts, a
bounded block of items at a time.  Each task looks up the word n-grams of its
texts among those of the items (the seeds), and where a seed is found aligns
the item with the words around it by the Smith-Waterman method.  The score
says how much of the item the text repeats, in order, allowing for changed,
missing and added words.

Every n-gram is a seed, common ones included, so an item is found however many
texts repeat it.  Most places where a common seed stands need no alignment:
where too few of the item's words are near, no alignment can reach the score.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lapselens.runtime import ship_library

# Words in a seed, and items that travel together.
SEED_WORDS = 3
ITEMS_PER_BLOCK = 20_000
# Share of an item that a text must repeat.
MIN_SCORE = 0.5
MATCH, MISMATCH, GAP = 1.0, -0.5, -0.5
_MARKS = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~«»¿¡…–—“”‘’"
# Bytes of text searched at once; the arrays made for them are about ten times as large.
BATCH_BYTES = 2_000_000
# Seeds, and words of items, that are looked at together.
BLOCK = 500_000


class Items(NamedTuple):
    """A block of items: word numbers of each, and the seeds as sorted codes with item and place.

    ``joined`` has the words of all items in a row; ``start`` and ``size`` say where each item stands there.
    """

    ids: list
    vocabulary: pa.Array
    words: list[np.ndarray]
    codes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    size: np.ndarray
    start: np.ndarray
    joined: np.ndarray


def text_words(texts: pa.Array, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word numbers of all texts (-1 for words not in the vocabulary) and where each text starts.

    Words are the runs between spaces, without marks at their ends and in lower case.
    """
    lists = pc.ascii_split_whitespace(texts)
    words = lists.flatten().dictionary_encode()
    plain = pc.utf8_trim(pc.utf8_lower(words.dictionary), characters=_MARKS)
    known = pc.fill_null(pc.index_in(plain, value_set=vocabulary), -1).to_numpy(zero_copy_only=False)
    known = np.where(pc.equal(plain, "").to_numpy(zero_copy_only=False), -2, known)
    numbers = known[words.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.int64)
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    held = numbers != -2  # runs of marks alone are no words
    return numbers[held].astype(np.int64), np.concatenate([[0], np.cumsum(held)])[bounds]


def ngram_codes(words: np.ndarray, size: int) -> np.ndarray:
    """One number per n-gram start; -1 where the n-gram has an unknown word."""
    count = len(words) - SEED_WORDS + 1
    if count <= 0:
        return np.empty(0, np.int64)
    code, known = np.zeros(count, np.int64), np.ones(count, bool)
    for k in range(SEED_WORDS):
        part = words[k : k + count]
        code = code * size + part
        known &= part >= 0
    return np.where(known, code, -1)


def index_items(ids: list, texts: list[str]) -> Items:
    """Vocabulary and seeds of the items; an item of fewer words than a seed has none."""
    array = pa.array(texts, pa.string())
    plain = pc.utf8_trim(pc.utf8_lower(pc.ascii_split_whitespace(array).flatten()), characters=_MARKS)
    vocabulary = pc.unique(plain.filter(pc.not_equal(plain, "")))
    if len(vocabulary) ** SEED_WORDS >= 2**63:
        raise ValueError("too many different words in one block of items")
    words, starts = text_words(array, vocabulary)
    own = [words[a:b] for a, b in zip(starts, starts[1:])]
    codes = [ngram_codes(w, len(vocabulary)) for w in own]
    item = np.repeat(np.arange(len(own)), [len(c) for c in codes])
    place = np.concatenate([np.arange(len(c)) for c in codes] or [np.empty(0, np.int64)])
    code = np.concatenate(codes or [np.empty(0, np.int64)])
    order = np.argsort(code, kind="stable")
    return Items(ids, vocabulary, own, code[order], item[order], place[order], np.diff(starts), starts[:-1], words)


def align(item: np.ndarray, text: np.ndarray) -> tuple[float, int]:
    """Best local alignment score of two word sequences, and the place in ``text`` where it ends."""
    steps = np.arange(len(text)) * -GAP
    row, best, end = np.zeros(len(text) + 1), 0.0, 0
    for word in item:
        reached = np.maximum(row[:-1] + np.where(text == word, MATCH, MISMATCH), row[1:] + GAP)
        reached = np.maximum(reached, 0)
        row[1:] = np.maximum.accumulate(reached + steps) - steps
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def _seeds(items: Items, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of seeds in a word sequence; for each, the first of its numbers in the items' sorted codes and how many."""
    codes = ngram_codes(words, len(items.vocabulary))
    at = np.flatnonzero(codes >= 0)
    first = np.searchsorted(items.codes, codes[at])
    n = np.searchsorted(items.codes, codes[at], "right") - first
    return at[n > 0], first[n > 0], n[n > 0]


def _ranges(first: np.ndarray, n: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` on, ``n`` of them, in a row."""
    return np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())


def _blocks(n: np.ndarray) -> Iterator[slice]:
    """Slices of ``n`` that sum to about ``BLOCK``, one element at least."""
    cuts = np.flatnonzero(np.diff(np.cumsum(n) // BLOCK)) + 1
    yield from map(slice, [0, *cuts.tolist()], [*cuts.tolist(), len(n)])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BATCH_BYTES`` of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def possible_windows(items: Items, words: np.ndarray, min_score: float) -> dict[int, set[int]]:
    """Items with a seed in a text, and the starts of windows that hold enough of their words for ``min_score``.

    An item's score is at most the share of its words that stand in the window.
    """
    windows: dict[int, set[int]] = defaultdict(set)
    at, first, n = _seeds(items, words)
    if not len(at):
        return windows
    known, length = np.flatnonzero(words >= 0), len(words) + 1
    stands = np.sort(words[known] * length + known)  # by word, then place
    most = 2 * int(items.size.max())
    for some in _blocks(n):
        seeds = _ranges(first[some], n[some])
        # Seeds of one passage start it at nearly the same word: one window for them all.
        half = items.size[items.item[seeds]] // 2 + 1
        start = (np.repeat(at[some], n[some]) - items.place[seeds]) // half * half
        item, start = np.divmod(np.unique(items.item[seeds] * (length + most) + start + most), length + most)
        start -= most
        for part in _blocks(items.size[item]):
            own, begin, size = item[part], start[part], items.size[item[part]]
            low, high = np.maximum(0, begin - size // 2), np.minimum(len(words), begin + 2 * size + 2)
            word = items.joined[_ranges(items.start[own], size)] * length
            near = np.searchsorted(stands, word + np.repeat(low, size)) < np.searchsorted(stands, word + np.repeat(high, size))
            share = np.add.reduceat(near.astype(np.int64), np.cumsum(size) - size) / size
            for k in np.flatnonzero(share >= min_score).tolist():
                windows[int(own[k])].add(int(begin[k]))
    return windows


def best_alignments(items: Items, words: np.ndarray, min_score: float) -> Iterator[tuple[int, float, int]]:
    """(item, score, end word) of the items that a text repeats to ``min_score`` at least."""
    for item, starts in possible_windows(items, words, min_score).items():
        own = items.words[item]
        best, seen = (0.0, 0), set()
        for start in sorted(starts):
            low = max(0, start - len(own) // 2)
            part = words[low : start + 2 * len(own) + 2]
            if (key := part.tobytes()) not in seen:  # long texts may repeat a line many times
                seen.add(key)
                score, end = align(own, part)
                best = max(best, (score / (MATCH * len(own)), low + end))
        if best[0] >= min_score:
            yield item, *best


def _matcher(items: Items, min_score: float, schema: pa.Schema) -> Callable:
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in _slices(whole)):
            words, starts = text_words(pc.fill_null(batch.column(1), ""), items.vocabulary)
            places, _, _ = _seeds(items, words)
            rows, found = [], []
            for row in np.unique(np.searchsorted(starts, places, "right") - 1).tolist():
                for item, score, end in best_alignments(items, words[starts[row] : starts[row + 1]], min_score):
                    rows.append(row)
                    found.append((items.ids[item], score, end))
            columns = list(zip(*found)) or [[], [], []]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows, pa.int64())),
                 *(pa.array(c, t) for c, t in zip(columns, schema.types[1:]))], schema=schema)

    return match


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id",
    text_col: str = "text", item_col: str = "item_id",
) -> DataFrame:
    """Pairs of a text and a benchmark item that it repeats.

    Returns ``id_col``, ``item_col``, ``score`` (share of the item's words
    repeated in order, less the edits) and ``end_word`` (where the best match
    ends).  Null and empty texts hold nothing; null or very short items (fewer
    words than a seed) are never found; repeated rows give repeated pairs.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    tests = benchmark.where(F.col("text").isNotNull()).select(item_col, "text").distinct()
    n_blocks = max(1, -(-tests.count() // ITEMS_PER_BLOCK))
    fields = T.StructType([
        T.StructField(id_col, docs.schema[id_col].dataType), T.StructField(item_col, benchmark.schema[item_col].dataType),
        T.StructField("score", T.DoubleType()), T.StructField("end_word", T.LongType()),
    ])
    parts = []
    for block in range(n_blocks):
        rows = tests.where(F.pmod(F.xxhash64(item_col, "text"), F.lit(n_blocks)) == block).collect()
        rows.sort(key=lambda r: (str(r[0]), r[1]))
        items = index_items([r[0] for r in rows], [r[1] for r in rows])
        matcher = _matcher(items, min_score, to_arrow_schema(fields))
        parts.append(source.mapInArrow(matcher, fields))
    return reduce(DataFrame.unionByName, parts)
