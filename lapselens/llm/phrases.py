"""Mine phrases whose words occur together more often than apart.

Every task turns its texts into a weighted automaton: a state is a run of
words, an arc adds a word, and the weight of a state is how often its run
occurs.  Automata are built one word deeper at a time from the sorted runs
before.  Each is cut into ranges of the hashed first words and sent to the
task of the range, which unites them by adding weights.  What remains is a
table of frequent runs, where the parts of each phrase are looked up.

Runs that occur often cross the network once per batch of texts, not once per
occurrence, and no task holds more than one range.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapselens.llm.common import text_slices, written
from lapselens.llm.shingles import mix
from lapselens.runtime import ship_library, small_side

UNKNOWN_LANGUAGE = "und"
# Bytes of text counted in one automaton, and bytes of text whose runs make up one range.
SHARD_BYTES = 8_000_000
RANGE_BYTES = 8_000_000
# The first words that decide on a run's range: its language and two words.
RANGE_DEPTH = 3


def _small(x: np.ndarray) -> np.ndarray:
    """The same numbers in the narrowest type that holds them."""
    return x.astype(np.min_scalar_type(int(x.max()) if len(x) else 0))


def _merge_arcs(parent: np.ndarray, label: np.ndarray, weight: np.ndarray | None, n_labels: int) -> tuple:
    """Distinct arcs in order with their weights added up, and each old arc's place among them."""
    codes, place, counts = np.unique(parent * n_labels + label, return_inverse=True, return_counts=True)
    if weight is not None:
        counts = np.zeros(len(codes), np.int64)
        np.add.at(counts, place, weight)
    return (codes // max(n_labels, 1), codes % max(n_labels, 1), counts), place


@dataclass
class CountAutomaton:
    """Runs of labels with their counts.

    ``levels`` holds, for each length of run, the arcs into its states: the
    state before (by its place in the level before), the label added, and the
    weight.  Arcs are sorted, so the states follow the order of their labels.
    """

    labels: pa.Array
    levels: list[tuple[np.ndarray, np.ndarray, np.ndarray]]

    @staticmethod
    def of_texts(texts: pa.Array, groups: pa.Array, breaks: str, max_words: int) -> CountAutomaton:
        """Counts of all runs of up to ``max_words`` words, each below its text's group.

        Runs do not reach over characters of ``breaks``.
        """
        spaced = pc.replace_substring_regex(pc.ascii_lower(texts), f"[{breaks}]+", " . ")
        lists = pc.ascii_split_whitespace(spaced)
        flat, bounds = lists.flatten(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
        words, groups = flat.dictionary_encode(), groups.dictionary_encode()
        ids = words.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        gap = pc.equal(flat, ".").to_numpy(zero_copy_only=False)
        text = np.repeat(np.arange(len(texts)), np.diff(bounds))
        piece = np.cumsum(gap) + text
        used = ~gap & pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
        ids, piece = ids[used], piece[used]
        n_words = len(words.dictionary)
        labels = pa.concat_arrays([words.dictionary, groups.dictionary])
        group = groups.indices.to_numpy(zero_copy_only=False).astype(np.int64)[text[used]] + n_words
        level, state = _merge_arcs(np.zeros(len(ids), np.int64), group, None, len(labels))
        levels = [level]
        for size in range(1, max_words + 1):
            if size > 1:
                # The states of all runs that one more word of the same piece follows.
                state = state[:-1] if len(state) else state
                follows = piece[size - 1 :] == piece[: len(piece) - size + 1]
            else:
                follows = np.ones(len(ids), bool)
            places = np.flatnonzero(follows)
            level, found = _merge_arcs(state[places], ids[places + size - 1], None, len(labels))
            levels.append(level)
            state = np.zeros(len(follows), np.int64)
            state[places] = found
        return CountAutomaton(labels, levels)

    def union(self, other: CountAutomaton) -> CountAutomaton:
        """The runs of both, with the weights of common ones added."""
        both = pa.concat_arrays([self.labels, other.labels]).dictionary_encode()
        label_of = both.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        levels, mine, others = [], np.zeros(1, np.int64), np.zeros(1, np.int64)
        for (p1, l1, w1), (p2, l2, w2) in zip(self.levels, other.levels):
            level, place = _merge_arcs(
                np.concatenate([mine[p1], others[p2]]), label_of[np.concatenate([l1, l2 + len(self.labels)])],
                np.concatenate([w1, w2]), len(both.dictionary))
            levels.append(level)
            mine, others = place[: len(p1)], place[len(p1) :]
        return CountAutomaton(both.dictionary, levels)

    def split(self, ranges: int) -> Iterator[tuple[int, CountAutomaton]]:
        """One automaton per range; each run keeps its weight in exactly one of them."""
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, self.labels.to_pylist()), np.uint64, len(self.labels))
        path, home, homes = np.zeros(1, np.uint64), np.zeros(1, np.int64), []
        for depth, (parent, label, _) in enumerate(self.levels):
            path = mix(path[parent] * np.uint64(0x9E3779B97F4A7C15) + hashes[label] + np.uint64(1))
            home = (path % np.uint64(ranges)).astype(np.int64) if depth < RANGE_DEPTH else home[parent]
            homes.append(home)
        orders = [np.argsort(home, kind="stable") for home in homes]
        starts = [np.searchsorted(home[order], np.arange(ranges + 1)) for home, order in zip(homes, orders)]
        for r in range(ranges):
            kept, needed = [], np.empty(0, np.int64)
            for order, start, (parent, _, _) in zip(orders[::-1], starts[::-1], self.levels[::-1]):
                states = np.union1d(order[start[r] : start[r + 1]], needed)
                kept.append(states)
                needed = parent[states]
            kept.reverse()
            if not len(kept[0]):
                continue
            used = np.unique(np.concatenate([label[states] for states, (_, label, _) in zip(kept, self.levels)]))
            levels, before = [], np.zeros(1, np.int64)
            for states, home, (parent, label, weight) in zip(kept, homes, self.levels):
                levels.append((np.searchsorted(before, parent[states]), np.searchsorted(used, label[states]),
                               np.where(home[states] == r, weight[states], 0)))
                before = states
            yield r, CountAutomaton(self.labels.take(pa.array(used)), levels)

    def frequent(self, min_count: int) -> Iterator[tuple[pa.Array, int, pa.Array, np.ndarray]]:
        """(groups, words in a run, runs, counts): all groups, and runs of ``min_count`` or more."""
        group = run = None
        for size, (parent, label, weight) in enumerate(self.levels):
            own = self.labels.take(pa.array(label))
            if size == 0:
                group, run = own, pa.array([""] * len(own), pa.string())
                yield group, 0, run, weight
                continue
            group, before = group.take(pa.array(parent)), run.take(pa.array(parent))
            run = own if size == 1 else pc.binary_join_element_wise(before, own, " ")
            keep = weight >= min_count
            yield group.filter(pa.array(keep)), size, run.filter(pa.array(keep)), weight[keep]

    def to_bytes(self) -> bytes:
        packed = [(_small(np.diff(parent, prepend=0)), _small(label), _small(weight)) for parent, label, weight in self.levels]
        return pickle.dumps((self.labels, packed), protocol=5)

    @staticmethod
    def from_bytes(data: bytes) -> CountAutomaton:
        labels, packed = pickle.loads(data)
        return CountAutomaton(labels, [
            (np.cumsum(parent, dtype=np.int64), label.astype(np.int64), weight.astype(np.int64))
            for parent, label, weight in packed])


def count_runs(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, breaks: str = r".,;:!?\n\v\f\r",
    text_col: str = "text", group_col: str = "lang",
) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n``: runs of up to ``max_words`` words and how often they occur.

    Counts are per value of ``group_col`` (null: ``und``).  Words end at white
    space, A-Z count as lower case, and no run reaches over ``breaks``, which
    must hold the full stop and all white space but blank and tab.  Runs below
    ``min_count`` are left out.  A row of size 0 has the number of all words.
    Null and empty texts add nothing.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(
        F.coalesce(F.col(group_col).cast("string"), F.lit(UNKNOWN_LANGUAGE)).alias("lang"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    ranges = math.ceil((texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 1) / RANGE_BYTES)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in text_slices(whole, size=SHARD_BYTES)):
            shard = CountAutomaton.of_texts(batch.column(1).cast(pa.string()), batch.column(0).cast(pa.string()), breaks, max_words)
            for number, part in shard.split(ranges):
                yield pa.RecordBatch.from_pydict({"range": pa.array([number], pa.int64()), "runs": [part.to_bytes()]})

    def unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Automata of like size are united first, as in a merge sort.
        waiting: list[tuple[int, CountAutomaton]] = []
        for data in (x.as_py() for batch in batches for x in batch.column("runs")):
            waiting.append((0, CountAutomaton.from_bytes(data)))
            while len(waiting) > 1 and waiting[-1][0] == waiting[-2][0]:
                (rank, last), (_, before) = waiting.pop(), waiting.pop()
                waiting.append((rank + 1, before.union(last)))
        while len(waiting) > 1:
            (_, last), (rank, before) = waiting.pop(), waiting.pop()
            waiting.append((rank, before.union(last)))
        for lang, size, phrase, n in waiting[0][1].frequent(min_count):
            yield pa.RecordBatch.from_pydict(
                {"lang": lang, "size": pa.array(np.full(len(n), size, np.int32)), "phrase": phrase, "n": pa.array(n)})

    unite.__annotations__ = {"batches": Iterator[pa.RecordBatch], "return": Iterator[pa.RecordBatch]}
    # A partition per range keeps tasks alike at any size.
    shards = texts.mapInArrow(build, "range long, runs binary").repartition(ranges, "range")
    counts = shards.groupBy("range").applyInArrow(unite, "lang string, size int, phrase string, n long")
    counts = written(counts, "runs")
    totals = counts.where(F.col("size") == 0).groupBy("lang", "size", "phrase").agg(F.sum("n").alias("n"))
    return counts.where(F.col("size") > 0).union(totals.where(F.col("n") > 0))


def _part(words: Column, start: Column, size: Column) -> Column:
    return F.array_join(F.slice(words, start, size), " ")


def mine_phrases(
    docs: DataFrame, max_words: int = 3, min_count: int = 10, inside_percent: int = 50, top: int = 2000, **columns: str,
) -> DataFrame:
    """The phrases of each language that hold together best.

    A phrase has 2 to ``max_words`` words and occurs ``a >= min_count`` times.
    Cut in two parts that occur ``l`` and ``r`` times, it scores
    ``1000000 * a * a / (l * r)``, rounded down; its weakest cut counts, the
    first of equal ones.  Phrases that lie inside a longer one with at least
    ``inside_percent`` of their occurrences are left out.  Returns ``lang``,
    ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language)
    and ``score`` for the first ``top`` phrases of each language.
    """
    counts = count_runs(docs, max_words, min_count, **columns)
    runs = counts.where(F.col("size") > 0).select("lang", "size", "phrase", F.col("n").alias("a"))
    phrases = runs.where(F.col("size") > 1)
    words = F.split("phrase", " ")
    longer = phrases.where(F.col("size") > 2).withColumn("inner", F.explode(F.sequence(F.lit(2), F.col("size") - 1))).withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("inner") + 1)))
    longer = longer.groupBy("lang", _part(words, F.col("start"), F.col("inner")).alias("phrase")).agg(F.max("a").alias("around"))
    alone = phrases.join(longer, ["lang", "phrase"], "left").where(
        F.col("around").isNull() | (100 * F.col("around") < inside_percent * F.col("a")))
    cuts = alone.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "lang", "phrase", "a", "k", _part(words, F.lit(1), F.col("k")).alias("first"),
        _part(words, F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    parts = runs.select("lang", "phrase", "a")
    cuts = cuts.join(parts.toDF("lang", "first", "l"), ["lang", "first"]).join(parts.toDF("lang", "rest", "r"), ["lang", "rest"])
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact["a"] * exact["a"]), exact["l"] * exact["r"])
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    best = scored.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("bucket"))
    order = F.desc("score"), F.desc("a"), F.col("phrase")
    # The first phrases of each bucket, then of the language, so that one language is not sorted by one task.
    for groups in (["lang", "bucket"], ["lang"]):
        best = best.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).where(F.col("rank") <= top)
    totals = counts.where(F.col("size") == 0).select("lang", "n")
    return best.join(small_side(totals), "lang").select(
        "lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))
