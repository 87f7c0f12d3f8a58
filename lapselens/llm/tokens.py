"""Cut documents into token pieces with a public tokenizer, in Arrow batches.

Tokenizers of this kind encode each run of characters between spaces on its
own, and natural text repeats its words.  Each Python worker therefore keeps
the ids of the words it has met and encodes only new ones; the ids of a text
are then put together by array operations.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.runtime import ship_library

# Words whose ids one worker remembers, and bytes of text it encodes at once.
MAX_WORDS = 300_000
BATCH_BYTES = 8_000_000
# End punctuation is looked up apart from its word, which keeps the memory small.
END_MARKS = ".,!?;:#$%&*"

_encoders: dict[str, "WordEncoder"] = {}


def tokenizer_file(name: str = "word_bpe_49k.json", folder: str | None = None) -> str:
    """Text of a tokenizer file, read where the job is planned and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


class WordEncoder:
    """Token ids of many texts, equal to the tokenizer's own for each text.

    Holds for tokenizers that drop white space and treat the runs between as
    independent, with letters and end punctuation in separate tokens.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.words: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch(texts, add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        stems, ends = [], []
        for word in words:
            stem = word.rstrip(END_MARKS)
            # Some letters end in a mark in lower case, which joins what follows.
            if len(stem) < len(word) and not stem[-1:].lower()[-1:].isalnum():
                stem = word
            stems.append(stem)
            ends.append(word[len(stem):])
        if len(self.words) > MAX_WORDS:
            self.words.clear()
        known = self.words
        new = list({w for part in (stems, ends) for w in part if w not in known})
        for at in range(0, len(new), 10_000):
            some = new[at : at + 10_000]
            known.update(zip(some, self._encode(some)))
        return [known[s] + known[e] if e else known[s] for s, e in zip(stems, ends)]

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and the number of ids of each text."""
        if len(texts) == 0:
            return np.empty(0, np.uint32), np.empty(0, np.int64)
        lists = pc.ascii_split_whitespace(texts)
        words = lists.flatten().dictionary_encode()
        ids = self._word_ids(words.dictionary.to_pylist())
        # An Arrow text array has less than 2^31 bytes, so 32 bits hold every position.
        lengths = np.fromiter(map(len, ids), np.int32, len(ids)) // 4
        starts = np.cumsum(lengths, dtype=np.int32) - lengths
        pool = np.frombuffer(b"".join(ids), np.uint32)
        codes = words.indices.to_numpy(zero_copy_only=False)
        per_word = lengths[codes]
        ends = np.cumsum(per_word, dtype=np.int32)
        at = np.repeat(starts[codes] - ends + per_word, per_word)
        at += np.arange(len(at), dtype=np.int32)
        bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        return pool[at], np.diff(np.concatenate([[0], ends])[bounds])


def _encoder(definition: str) -> WordEncoder:
    if definition not in _encoders:
        _encoders[definition] = WordEncoder(definition)
    return _encoders[definition]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with about ``BATCH_BYTES`` of text, one row at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + BATCH_BYTES, "right")))
        yield batch.slice(start, end - start)
        start = end


def _piece_maker(definition: str, capacity: int, end_id: int, with_ids: bool) -> Callable:
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition)
        for batch in (part for whole in batches for part in _slices(whole)):
            ids, counts = encoder.encode(pc.fill_null(batch.column(1), "").cast(pa.string()))
            rows, number, start, length, crc, own = [], [], [], [], [], []
            at = 0
            for row, count in enumerate(counts.tolist()):
                text_ids = np.append(ids[at : at + count], np.uint32(end_id))
                at += count
                for piece, first in enumerate(range(0, count + 1, capacity)):
                    part = text_ids[first : first + capacity]
                    rows.append(row)
                    number.append(piece)
                    start.append(first)
                    length.append(len(part))
                    crc.append(zlib.crc32(part.astype("<u4", copy=False).tobytes()))
                    if with_ids:
                        own.append(part.astype(np.int32))
            columns = [batch.column(0).take(pa.array(rows, pa.int64())), pa.array(number, pa.int32()),
                       *(pa.array(x, pa.int64()) for x in (start, length, crc))]
            names = ["id", "piece", "start", "length", "ids_crc32"]
            if with_ids:
                columns.append(pa.array(own, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return pieces


def token_pieces(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Token pieces of every document, each followed by ``end_id``.

    Only documents longer than ``capacity`` are cut.  Returns ``id_col``,
    ``piece`` (from 0), ``start`` (ids before it), ``length``, ``ids_crc32``
    (of its little-endian 32-bit ids) and, with ``with_ids``, ``ids``.  A null
    or empty text has the end id alone.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = [T.StructField("id", docs.schema[id_col].dataType), T.StructField("piece", T.IntegerType()),
              *(T.StructField(c, T.LongType()) for c in ("start", "length", "ids_crc32"))]
    if with_ids:
        fields.append(T.StructField("ids", T.ArrayType(T.IntegerType())))
    made = source.mapInArrow(_piece_maker(definition, capacity, end_id, with_ids), T.StructType(fields))
    return made.withColumnRenamed("id", id_col)
