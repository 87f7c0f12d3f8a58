"""Spelling variants and phrases against brute-force versions; all texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest

from lapselens.llm import phrases, spelling

DOCS = "doc_id long, lang string, text string, word int, n string"


def near_sets(words) -> dict[str, set[str]]:
    """Words that differ by one character, found by leaving characters out."""
    near, masked = defaultdict(set), defaultdict(set)
    for w in words:
        for i in range(len(w)):
            shorter = w[:i] + w[i + 1 :]
            masked[w[:i], w[i + 1 :]].add(w)
            if shorter in words:
                near[w].add(shorter)
                near[shorter].add(w)
    for group in masked.values():
        for w in group:
            near[w] |= group - {w}
    return near


def random_words(rng, count: int, letters: str = "abcé", longest: int = 12) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(4, longest))) for _ in range(count)]


@pytest.mark.parametrize("tile_words", [16, 1024])
def test_variants_equal_brute_force(spark, monkeypatch, tile_words):
    monkeypatch.setattr(spelling, "TILE_WORDS", tile_words)
    rng = random.Random(5)
    counts = {w: rng.choice([3, 4, 6, 8, 12, 24, 50]) for w in random_words(rng, 1500) if len(w) > 4}
    near, form = near_sets(counts), {}
    for w, n in counts.items():
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        if best is not None and counts[best] >= 2 * n:
            form[w] = best

    def root(w):
        while w in form:
            w = form[w]
        return w

    words = spark.createDataFrame(pd.DataFrame({"word": list(counts), "n": list(counts.values())}))
    found = {r.word: tuple(r) for r in spelling.group_variants(words).collect()}
    assert found == {w: (w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def test_words_of_odd_texts(spark):
    long_text = "repeated " * 300_000 + "x" * 2_000_000
    rows = [(1, None, "Étage ÉTAGE étage, x9étage", 1, ""), (2, None, None, 1, ""), (3, None, "", 1, ""), (4, None, long_text, 1, "")]
    docs = spark.createDataFrame([*rows, rows[0]], DOCS)
    found = {r.word: r.n for r in spelling.count_words(docs).collect()}
    assert found == {"Étage": 4, "étage": 4, "repeated": 300_000}
    assert {r.word: r.form for r in spelling.group_variants(spark.createDataFrame(
        [("colour", 9), ("color", 3), ("c" * 5000, 3), ("c" * 4999, 9)], "word string, n long")).collect()} == {
        "colour": None, "color": "colour", "c" * 5000: "c" * 4999, "c" * 4999: None}
    empty = spark.createDataFrame([], DOCS)
    assert spelling.group_variants(spelling.count_words(empty)).collect() == []


def best_phrases(rows, max_words=3, min_count=10, top=2000):
    """Phrases of (lang, text) rows, counted one by one."""
    f, n, out = Counter(), Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n-\r]", text):
            words = re.findall("[^ \t]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[i : i + k]) for k in range(1, max_words + 1) for i in range(len(words) - k + 1))
    common = {run: a for run, a in f.items() if len(run) > 2 and a >= min_count}
    around = Counter()
    for (lang, *words), a in common.items():
        for k in range(2, len(words)):
            for i in range(len(words) - k + 1):
                around[lang, *words[i : i + k]] = max(a, around[lang, *words[i : i + k]])
    scored = defaultdict(list)
    for (lang, *words), a in common.items():
        if 100 * around[lang, *words] < 50 * a:
            score, k = min((10**6 * a * a // (f[lang, *words[:k]] * f[lang, *words[k:]]), k) for k in range(1, len(words)))
            phrase = " ".join(words)
            scored[lang].append((-score, -a, phrase.encode(), phrase, f[lang, *words[:k]], f[lang, *words[k:]]))
    for lang, found in scored.items():
        out += [(lang, i, p, -a, l, r, n[lang], -s) for i, (s, a, _, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("max_words", [2, 3, 4])
def test_phrases_equal_brute_force(spark, monkeypatch, max_words):
    monkeypatch.setattr(phrases, "SHARD_BYTES", 2000)
    monkeypatch.setattr(phrases, "RANGE_BYTES", 5000)
    rng = random.Random(6)
    words = ["The", "the", "of", "état", "ÉTAT", "new", "York", "a.", "b", "c,d", "|", "\n", "und", "en", "\t", "字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    rows = [(rng.choice(["en", "fr", None, "und"]), " ".join(rng.choices(words, weights, k=rng.randint(0, 60)))) for _ in range(400)]
    rows += [("en", None), ("en", ""), (None, ". ,"), rows[0]]
    docs = spark.createDataFrame([(i, *r, 1, "x") for i, r in enumerate(rows)], DOCS)
    found = phrases.mine_phrases(docs, max_words=max_words)
    assert found.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in found.collect()) == best_phrases(rows, max_words)


def test_phrases_of_one_long_text_and_of_none(spark):
    text = "one two three. " * 400_000
    docs = spark.createDataFrame([(1, "en", text, 1, "x")], DOCS)
    assert [tuple(r) for r in phrases.mine_phrases(docs).collect()] == [
        ("en", 1, "one two three", 400_000, 400_000, 400_000, 1_200_000, 1_000_000)]
    assert phrases.mine_phrases(docs.limit(0)).collect() == []
    assert phrases.mine_phrases(docs.withColumn("text", docs.text.substr(1, 0))).collect() == []


def test_automata_keep_their_counts_when_cut_united_and_written():
    import pyarrow as pa

    rng = random.Random(7)
    texts = [" ".join(rng.choices("abcdefg", k=40)) for _ in range(30)]
    whole = phrases.CountAutomaton.of_texts(pa.array(texts), pa.array(["x"] * 30), ".", 3)
    united = None
    for _, part in whole.split(5):
        part = phrases.CountAutomaton.from_bytes(part.to_bytes())
        united = part if united is None else united.union(part)

    def runs(automaton):
        return {(g, run): int(c) for groups, _, names, n in automaton.frequent(1)
                for g, run, c in zip(groups.to_pylist(), names.to_pylist(), np.asarray(n)) if c}

    assert runs(united) == runs(whole)
