"""Language identification with a small convolutional network over bytes.

A text is read as fixed-length windows of its UTF-8 bytes.  Filters of
several widths slide over a window, each filter keeps its strongest response
(max pooling), and a softmax layer turns the responses into one probability
per language.  A text's probabilities are the byte-weighted mean over all of
its windows, so long texts count in full.

The network is trained with NumPy on a bounded sample of labelled texts and
sent to the tasks, which apply it to Arrow batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.runtime import ship_library

WINDOW = 256
WIDTHS = (2, 3, 4)  # the widest is even, as bytes are looked up in pairs
FILTERS = 8
# Texts per language, about, that the network learns from; one window of each.
SAMPLE_PER_LANGUAGE = 800
# Windows that are scored together.
CHUNK = 32
# Texts that are taken out of an Arrow batch together.
ROWS = 500
UNDETERMINED = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SPACE = ord(" ")


class ByteNetwork(NamedTuple):
    """Fitted weights.

    ``filters`` (place, byte, filter) holds ``FILTERS`` filters of each width
    side by side; a filter narrower than the widest has zeros at its last places.
    """

    languages: list[str]
    filters: np.ndarray
    bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    def pair_tables(self) -> list[np.ndarray]:
        """Summed weights of two neighbouring bytes, by the number 256 * first + second."""
        first, second = self.filters[0::2, :, None], self.filters[1::2, None]
        return [(a + b).reshape(256 * 256, -1) for a, b in zip(first, second)]

    def probabilities(self, windows: np.ndarray, pairs: list[np.ndarray]) -> np.ndarray:
        """One row of language probabilities per window, by the tables of ``pair_tables``."""
        span = windows.shape[1] - len(self.filters) + 1
        codes = windows[:, :-1].astype(np.intp) * 256 + windows[:, 1:]
        response = pairs[0].take(codes[:, :span], axis=0)
        for i, table in enumerate(pairs[1:], 1):
            response += table.take(codes[:, 2 * i : 2 * i + span], axis=0)
        return self.classify(response.max(1))

    def classify(self, strongest: np.ndarray) -> np.ndarray:
        """Probabilities from every filter's strongest response."""
        return softmax(np.maximum(strongest + self.bias, 0) @ self.out + self.out_bias)


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(1, keepdims=True))
    return powers / powers.sum(1, keepdims=True)


def text_windows(data: bytes) -> np.ndarray:
    """All bytes of a text in rows of ``WINDOW``, A-Z in lower case, the last row filled with spaces."""
    codes = _LOWER[np.frombuffer(data, np.uint8)]
    rows = np.full((max(1, -(-len(codes) // WINDOW)), WINDOW), _SPACE, np.uint8)
    rows.reshape(-1)[: len(codes)] = codes
    return rows


def train_network(
    windows: np.ndarray, labels: np.ndarray, languages: list[str], epochs: int = 6, rate: float = 0.01, seed: int = 5
) -> ByteNetwork:
    """Fit the network by Adam on cross-entropy, every language with equal weight."""
    random = np.random.default_rng(seed)
    n_out, n_filters, widest = len(languages), FILTERS * len(WIDTHS), max(WIDTHS)
    # 1 where a filter has a weight: the first places of each width's filters.
    inside = (np.arange(widest)[:, None] < np.repeat(WIDTHS, FILTERS)).astype(np.float32)[:, None]
    net = ByteNetwork(
        languages,
        random.normal(0, 0.1, (widest, 256, n_filters)).astype(np.float32) * inside,
        np.zeros(n_filters, np.float32),
        random.normal(0, 0.1, (n_filters, n_out)).astype(np.float32),
        np.zeros(n_out, np.float32),
    )
    weights = [net.filters, net.bias, net.out, net.out_bias]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    share = 1 / np.maximum(np.bincount(labels, minlength=n_out), 1)
    row_weight = share[labels] * len(labels) / max(share[labels].sum(), 1e-12)
    step = 0
    for _ in range(epochs):
        order = random.permutation(len(windows))
        for at in range(0, len(order), 64):
            rows = order[at : at + 64]
            batch = windows[rows]
            span = batch.shape[1] - widest + 1
            response = sum(net.filters[k][batch[:, k : k + span]] for k in range(widest))
            place, strongest = response.argmax(1), response.max(1)
            pooled = np.maximum(strongest + net.bias, 0)
            error = net.classify(strongest)
            error[np.arange(len(rows)), labels[rows]] -= 1
            error *= (row_weight[rows] / len(rows))[:, None]
            back = (error @ net.out.T) * (pooled > 0)
            slope = np.zeros_like(net.filters)
            for k in range(widest):  # only the winning place of a filter learns
                np.add.at(slope[k], (np.take_along_axis(batch, place + k, 1), np.arange(n_filters)), back)
            slopes = [slope * inside, back.sum(0), pooled.T @ error, error.sum(0)]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return net


def has_letter(text: Column) -> Column:
    """Whether a text holds any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def fit_language_model(
    labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> ByteNetwork:
    """Train on about ``per_language`` texts of each language, one window of each text.

    Rows without a language, or whose text has no letter, are left out.  The
    sample is drawn by a hash of the id, so it is the same on every run.
    Without any labelled text the network knows no language.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & has_letter(F.col(text_col)))
    counts = {r[0]: r[1] for r in usable.groupBy(lang_col).count().collect()}
    if not counts:
        return train_network(np.zeros((0, WINDOW), np.uint8), np.zeros(0, np.int64), [], epochs=0)
    shares = F.create_map(*[F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, per_language / n))])
    draw = F.xxhash64(F.col(id_col), F.lit("sample"))
    start = F.pmod(F.xxhash64(F.col(id_col), F.lit("window")), F.greatest(F.char_length(text_col) - WINDOW, F.lit(1)))
    sample = (
        usable.where(F.pmod(draw, F.lit(1_000_000)) < F.element_at(shares, F.col(lang_col)) * 1_000_000)
        .select(F.col(lang_col).alias("lang"), F.substring(text_col, start + 1, F.lit(WINDOW)).alias("text"),
                draw.alias("draw"))
        .toPandas().sort_values(["draw", "text"])
    )
    languages = sorted(counts)
    windows = np.stack([text_windows(t.encode())[0] for t in sample["text"]])
    labels = sample["lang"].map({lang: i for i, lang in enumerate(languages)}).to_numpy()
    return train_network(windows, labels, languages)


def _scorer(network: ByteNetwork, kept: list[int]) -> Callable:
    """Scorer of batches (has a letter, text, others), which returns the columns ``kept`` by position."""

    def probabilities(texts: list[bytes | None], pairs: list[np.ndarray]) -> np.ndarray:
        """Byte-weighted mean probabilities of each text; texts without windows get zeros."""
        total = np.zeros((len(texts), len(network.languages)))
        held: list[tuple[int, np.ndarray, np.ndarray]] = []
        n_held = 0

        def flush() -> None:
            nonlocal n_held
            if held:
                found = network.probabilities(np.concatenate([w for _, w, _ in held]), pairs)
                owner = np.concatenate([np.full(len(w), i) for i, w, _ in held])
                np.add.at(total, owner, found * np.concatenate([s for _, _, s in held])[:, None])
            held.clear()
            n_held = 0

        for i, data in enumerate(texts):
            if data is None:
                continue
            step = CHUNK * WINDOW
            for at in range(0, max(len(data), 1), step):
                part = data[at : at + step]
                windows = text_windows(part)
                sizes = np.full(len(windows), WINDOW)
                sizes[-1] = max(1, len(part) - (len(windows) - 1) * WINDOW)
                held.append((i, windows, sizes / max(len(data), 1)))
                n_held += len(windows)
                if n_held >= CHUNK:
                    flush()
        flush()
        return total

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array(network.languages, dtype=object)
        pairs = network.pair_tables()
        for batch in batches:
            known = batch.column(0).to_numpy(zero_copy_only=False)
            texts = batch.column(1).cast(pa.binary())
            found = np.concatenate([
                probabilities([t if k else None for t, k in zip(texts[at : at + ROWS].to_pylist(), known[at : at + ROWS])], pairs)
                for at in range(0, batch.num_rows, ROWS)
            ] or [np.zeros((0, len(names)))])
            best = found.argmax(1)
            value = np.minimum(found[np.arange(len(found)), best], 1.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept),
                 pa.array(np.where(known, names[best], UNDETERMINED), pa.string()),
                 pa.array(np.where(known, value, 0.0), pa.float64())],
                [*(batch.schema.names[i] for i in kept), "lang_pred", "score"],
            )

    return score


def predict_language(
    docs: DataFrame, network: ByteNetwork, text_col: str = "text", keep: tuple[str, ...] = ("doc_id",)
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (probability, 0 to 1) to the columns ``keep``.

    A null text or one without a letter gets ``und`` and score 0, and so does
    every text when the network knows no language.  Only the text is an input
    of the prediction.  Columns of these names in ``keep``
    are replaced.
    """
    ship_library(docs.sparkSession)
    keep = tuple(c for c in keep if c not in ("lang_pred", "score"))
    if not network.languages:
        return docs.select(*keep, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    # The text travels once, also where it is kept.
    others = [c for c in keep if c != text_col]
    source = docs.select(has_letter(F.col(text_col)).alias("_known"), F.col(text_col), *others)
    kept = [1 if c == text_col else 2 + others.index(c) for c in keep]
    schema = T.StructType([
        *(T.StructField(c, docs.schema[c].dataType) for c in keep),
        T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
    ])
    return source.mapInArrow(_scorer(network, kept), schema)
