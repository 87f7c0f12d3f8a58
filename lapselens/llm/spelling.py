"""Group spelling variants: words one letter apart, led by the most frequent form.

Two words that differ by one inserted, deleted or replaced character share
their left or their right half.  Words are therefore compared only with words
of the same half, many at once: for every position and letter a bit set says
which words have that letter there.  Reading a word letter by letter, a few
bit operations keep track of all words that agree so far and of all that
differ in one place, with the bit sets one position further on or back where a
letter was inserted or deleted.

All work on texts is one count of words; what follows grows with the
vocabulary.  Halves that more words share than fit one comparison are split
into blocks, and every word of the half is compared with each block.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapselens.llm.common import ascii_lower, written
from lapselens.runtime import ship_library, small_side

LETTERS = "[A-Za-zÀ-ÿ]+"
# Words compared at once, and characters they may have together.
TILE_WORDS = 1024
TILE_CHARS = 1 << 20


def count_words(
    docs: DataFrame, text_col: str = "text", letters: str = LETTERS, min_length: int = 5, min_count: int = 3,
) -> DataFrame:
    """``word`` and ``n`` for the runs of letters in all texts, with A-Z in lower case.

    Shorter and rarer words are left out.  Null and empty texts have no words.
    """
    text = ascii_lower(F.col(text_col).cast("string"))
    found = docs.select(F.explode(F.regexp_extract_all(text, F.lit(letters), F.lit(0))).alias("word"))
    counts = found.where(F.char_length("word") >= min_length).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= min_count)


def _half_groups(words: DataFrame) -> DataFrame:
    """Every word once for each half and length under which others can be near it.

    ``band`` is the shorter length of a pair, so a word is in two bands.
    Words that share their half with no other are gone.  ``tile`` numbers the
    comparisons; ``indexed`` marks the one block that a word belongs to.
    """
    length = F.char_length("word")
    sides = words.withColumn("band", F.explode(F.array(length, length - 1))).withColumn(
        "side", F.explode(F.array(F.lit("left"), F.lit("right"))))
    half = F.floor(F.col("band") / 2).cast("int")
    part = F.when(F.col("side") == "left", F.substring("word", F.lit(1), half)).otherwise(
        F.substring("word", length - half + 1, half))
    keyed = sides.withColumn("half", F.xxhash64("side", "band", part))
    room = F.greatest(F.lit(1), F.least(F.lit(TILE_WORDS), F.floor(F.lit(TILE_CHARS) / F.col("band")))).cast("long")
    shared = keyed.groupBy("band", "side", "half").agg(F.count("*").alias("size")).where(F.col("size") > 1)
    shared = written(shared.withColumn("blocks", F.ceil(F.col("size") / room)), "halves")
    tiles = shared.where(F.col("blocks") == 1).groupBy("band", "side").agg(
        F.ceil(F.sum("size") / F.first(room)).alias("tiles"))
    # Two rows per word length.
    shared = shared.join(small_side(tiles), ["band", "side"], "left")
    split = keyed.join(shared, ["band", "side", "half"]).withColumn(
        "block", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return split.select(
        "word", "n", "band", "side",
        F.when(F.col("blocks") == 1, F.pmod("half", "tiles")).otherwise(-F.abs(F.xxhash64("half", "block")) - 1).alias("tile"),
        (F.pmod(F.xxhash64("word"), F.col("blocks")) == F.col("block")).alias("indexed"),
    )


class LetterIndex:
    """Bit sets of the words that have a letter at a position.

    ``letters`` holds one row of character codes per word, 0 beyond its end.
    """

    def __init__(self, letters: np.ndarray) -> None:
        self.count, self.width = len(letters), -(-len(letters) // 64)
        word, position = np.nonzero(letters)
        self.places, row = np.unique(self._place(position, letters[word, position]), return_inverse=True)
        # The last row is the empty set, for a letter that no word has there.
        self.bits = np.zeros((len(self.places) + 1, self.width), np.uint64)
        np.bitwise_or.at(self.bits, (row, word // 64), np.uint64(1) << (word % 64).astype(np.uint64))

    @staticmethod
    def _place(position: np.ndarray | int, letter: np.ndarray) -> np.ndarray:
        return np.asarray(position, np.int64) * 0x200000 + letter

    def at(self, position: int, letters: np.ndarray) -> np.ndarray:
        """For each letter the set of words that have it at ``position``."""
        wanted = self._place(position, letters)
        row = np.searchsorted(self.places, wanted)
        found = row < len(self.places)
        found[found] = self.places[row[found]] == wanted[found]
        return self.bits[np.where(found, row, len(self.places))]

    def subset(self, chosen: np.ndarray) -> np.ndarray:
        """Bit set of the words for which ``chosen`` is true."""
        packed = np.zeros(self.width * 8, np.uint8)
        some = np.packbits(chosen, bitorder="little")
        packed[: len(some)] = some
        return packed.view(np.uint64)

    def members(self, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Row and word of every set bit."""
        return np.nonzero(np.unpackbits(sets.view(np.uint8), axis=1, bitorder="little")[:, : self.count])


def one_apart(letters: np.ndarray, lengths: np.ndarray, indexed: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (word, indexed word) that differ by exactly one character.

    All words have ``band`` characters or one more; of pairs with equal length
    only those with ``band`` characters are found.
    """
    targets = np.flatnonzero(indexed)
    index = LetterIndex(letters[targets])
    shorter = index.subset(lengths[targets] == band)
    longer = index.subset(lengths[targets] == band + 1)
    pairs = []
    queries = np.flatnonzero(lengths == band)
    if len(queries):
        agree = np.full((len(queries), index.width), ~np.uint64(0))
        replaced, inserted = np.zeros_like(agree), np.zeros_like(agree)
        for i in range(band):
            own = letters[queries, i]
            here = index.at(i, own)
            inserted = (inserted | agree) & index.at(i + 1, own)
            replaced = (replaced & here) | (agree & ~here)
            agree &= here
        row, word = index.members((replaced & shorter) | ((inserted | agree) & longer))
        pairs.append((queries[row], targets[word]))
    queries = np.flatnonzero(lengths == band + 1)
    if len(queries):
        agree = np.full((len(queries), index.width), ~np.uint64(0))
        deleted = np.zeros_like(agree)
        for i in range(band + 1):
            own = letters[queries, i]
            deleted = (deleted & index.at(i - 1, own)) | agree
            agree &= index.at(i, own)
        row, word = index.members(deleted & shorter)
        pairs.append((queries[row], targets[word]))
    return tuple(np.concatenate(x) for x in zip(*pairs))


def _compare(tile: pd.DataFrame) -> pd.DataFrame:
    """Per word of one tile: how many words are near it, and the most frequent of them."""
    band, left = int(tile["band"].iloc[0]), tile["side"].iloc[0] == "left"
    words, n = tile["word"].to_numpy(), tile["n"].to_numpy()
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    letters = np.zeros((len(words), band + 1), np.uint32)
    letters[np.arange(band + 1) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
    word, near = one_apart(letters, lengths, tile["indexed"].to_numpy(), band)
    # Pairs that share both halves count on the left only.
    half = band // 2
    _, start = np.unique(letters[:, :half], axis=0, return_inverse=True)
    keep = (start.ravel()[word] == start.ravel()[near]) == left
    word, near = word[keep], near[keep]
    place = np.empty(len(words), np.int64)
    place[np.argsort(words, kind="stable")] = np.arange(len(words))
    order = np.lexsort((place[near], -n[near], word))
    word, near = word[order], near[order]
    some, first, count = np.unique(word, return_index=True, return_counts=True)
    return pd.DataFrame({"word": words[some], "n_near": count, "form": words[near[first]], "form_n": n[near[first]]})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``n_near``, and the most frequent near word with its count (``form``, ``form_n``).

    ``words`` holds distinct words of at least two characters with their
    counts ``n``.  Words without a near one are left out.  Equal counts go to
    the word that comes first in code-point order.
    """
    ship_library(words.sparkSession)
    found = _half_groups(words).groupBy("band", "side", "tile").applyInPandas(
        _compare, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("order"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.order")).alias("form_n"))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: the word reached from ``word`` when every ``form`` is followed to its end.

    ``forms`` must lead to no word twice, as when counts grow at each step.
    Each round doubles the steps taken, so their number is the logarithm of
    the longest chain.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(roots.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, ratio: int = 2) -> DataFrame:
    """Spelling variants among distinct ``word`` with counts ``n``.

    A word's ``form`` is its most frequent near word (see ``near_words``) if
    that one occurs at least ``ratio`` times as often, with ``form_n`` its
    count; ``root`` is the last form of the chain, or the word itself.
    ``ratio`` must be above 1, so that chains end.
    """
    words = written(words.select("word", "n"), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("form_n") >= ratio * F.col("n")
    near = written(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("form")).alias("form"), F.when(is_form, F.col("form_n")).alias("form_n")), "variants")
    roots = follow_forms(near.where(F.col("form").isNotNull()))
    return near.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
