"""Encode texts with a byte-level BPE vocabulary, and decode token ids.

The encoder walks the bytes of each piece once and stores for every prefix
the last token of its encoding.  That token is unique: of all tokens that end
a prefix, exactly one stands next to the last token of the shorter prefix
without a merge across the border.  A stored prefix never changes when bytes
are appended, and an edit only affects the prefixes that reach beyond it.

Natural text repeats its pieces, so each Python worker remembers the ids of
pieces it has met.  Texts are encoded and decoded where they are read, without
a shuffle.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lapselens.llm.common import text_slices
from lapselens.runtime import ship_library

# How texts are cut into pieces that are encoded apart from each other.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Pieces and token pairs that one worker remembers, and the longest piece it keeps.
MAX_PIECES = 400_000
MAX_PAIRS = 1_000_000
MAX_PIECE_CHARS = 64

_NEVER = 1 << 62
_START = -1


def rank_file(name: str = "byte_bpe_multi_50k.tiktoken", folder: str | None = None) -> bytes:
    """Content of a rank file, read where the job is planned and sent to the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


class ByteVocabulary:
    """Tokens with their ranks, and which of them may stand side by side."""

    def __init__(self, ranks: bytes) -> None:
        lines = (line.split() for line in ranks.splitlines() if line)
        self.ids = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ids.items()}
        self.longest = max(map(len, self.ids))
        # Every ending of a token, with the token's id where the ending is one itself.
        self.endings: dict[bytes, int] = {}
        for token in self.ids:
            for at in range(len(token)):
                self.endings.setdefault(token[at:], self.ids.get(token[at:], _START))
        self._merges: dict[int, tuple | None] = {}
        self._neighbours: dict[int, bool] = {}

    def _merged(self, token: int) -> tuple[list[int], list[bytes], list[bytes]] | None:
        """How a token forms from its bytes: rank of each merge, and what stands at its two ends before it.

        None for a token that merging never makes of its own bytes.
        """
        if token not in self._merges:
            parts = [bytes([b]) for b in self.tokens[token]]
            ranks, first, last = [], [parts[0]], [parts[-1]]
            while len(parts) > 1:
                rank, at = min((self.ids.get(a + b, _NEVER), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == _NEVER:
                    break
                parts[at : at + 2] = [parts[at] + parts[at + 1]]
                ranks.append(rank)
                first.append(parts[0])
                last.append(parts[-1])
            self._merges[token] = (ranks + [_NEVER], first, last) if len(parts) == 1 else None
        return self._merges[token]

    def fits(self, before: int, token: int) -> bool:
        """Whether merging leaves the border between two tokens alone (``before`` is -1 at the start)."""
        key = before * 0x1000000 + token
        known = self._neighbours.get(key)
        if known is None:
            if len(self._neighbours) >= MAX_PAIRS:
                self._neighbours.clear()
            known = self._neighbours[key] = self._border_stays(before, token)
        return known

    def _border_stays(self, before: int, token: int) -> bool:
        right = self._merged(token)
        if before == _START or right is None:
            return right is not None
        left_ranks, _, left_ends = self._merged(before)
        right_ranks, right_ends, _ = right
        i = j = 0
        while True:
            across = self.ids.get(left_ends[i] + right_ends[j], _NEVER)
            # Of equal ranks the leftmost merge comes first.
            if across < left_ranks[i] and across <= right_ranks[j]:
                return False
            if left_ranks[i] == right_ranks[j] == _NEVER:
                return True
            if left_ranks[i] <= right_ranks[j]:
                i += 1
            else:
                j += 1


class PrefixTokens:
    """The encoding of one piece, with the last token of each of its prefixes."""

    def __init__(self, vocabulary: ByteVocabulary, data: bytes = b"") -> None:
        self.vocabulary = vocabulary
        self.data = b""
        self.last = [_START]
        self.append(data)

    def append(self, data: bytes) -> None:
        """Add bytes at the end; what is stored for the bytes before them stays."""
        self.data += data
        self._extend(len(self.data))

    def _extend(self, end: int) -> None:
        data, last = self.data, self.last
        endings, fits, known = self.vocabulary.endings, self.vocabulary.fits, self.vocabulary._neighbours
        for i in range(len(last), end + 1):
            j = i - 1
            while True:
                token = endings[data[j:i]]
                if token >= 0:
                    before = last[j]
                    good = known.get(before * 0x1000000 + token)
                    if good or good is None and fits(before, token):
                        last.append(token)
                        break
                j -= 1

    def replace(self, start: int, end: int, data: bytes) -> None:
        """Put ``data`` in place of the bytes from ``start`` to ``end``.

        Prefixes up to ``start`` stay.  After the edit, prefixes are encoded
        anew until as many in a row as the longest token has bytes end with
        the same token as before; all later ones then do so too.
        """
        old, tail = self.last, self.data[end:]
        self.last = old[: start + 1]
        self.data = self.data[:start] + data + tail
        shift, same = start + len(data) - end, 0
        self._extend(start + len(data))
        while len(self.last) <= len(self.data):
            if same > self.vocabulary.longest:
                self.last += old[len(self.last) - shift :]
                return
            self._extend(len(self.last))
            same = same + 1 if self.last[-1] == old[len(self.last) - 1 - shift] else 0

    def ids(self) -> list[int]:
        """Token ids of the whole piece."""
        whole = self.vocabulary.ids.get(self.data)
        if whole is not None:
            return [whole]
        found, at = [], len(self.data)
        while at:
            found.append(self.last[at])
            at -= len(self.vocabulary.tokens[self.last[at]])
        return found[::-1]


class ByteEncoder(dict):
    """Ids of pieces of text as 32-bit words; a piece met for the first time is encoded."""

    def __init__(self, ranks: bytes, pattern: str = SPLIT_PATTERN) -> None:
        super().__init__()
        self.vocabulary = ByteVocabulary(ranks)
        self.pieces = regex.compile(pattern).findall
        sizes = np.zeros(max(self.vocabulary.tokens) + 2, np.int64)
        for token, data in self.vocabulary.tokens.items():
            sizes[token + 1] = len(data)
        self.sizes, self.starts = sizes[1:], np.cumsum(sizes)
        self.pool = np.frombuffer(b"".join(self.vocabulary.tokens[t] for t in sorted(self.vocabulary.tokens)), np.uint8)

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(PrefixTokens(self.vocabulary, piece.encode()).ids(), np.int32).tobytes()
        if len(piece) <= MAX_PIECE_CHARS:
            if len(self) >= MAX_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of one text."""
        return np.frombuffer(b"".join(map(self.__getitem__, self.pieces(text))), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of a list of token ids."""
        sizes = self.sizes[ids]
        ends = np.cumsum(sizes)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.arange(total) + np.repeat(self.starts[ids] - ends + sizes, sizes)].tobytes()


_encoders: dict[tuple[bytes, str], ByteEncoder] = {}


def _encoder(ranks: bytes, pattern: str) -> ByteEncoder:
    if (ranks, pattern) not in _encoders:
        _encoders[ranks, pattern] = ByteEncoder(ranks, pattern)
    return _encoders[ranks, pattern]


def encode_texts(
    docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``id_col`` and ``ids`` (token ids) of every row; other columns are left out.

    Each match of ``pattern`` is encoded by itself and no special tokens are
    added.  A null or empty text has no ids; repeated rows stay repeated.
    """
    ship_library(docs.sparkSession)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("ids", T.ArrayType(T.IntegerType()))])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks, pattern)
        for batch in (part for whole in batches for part in text_slices(whole)):
            found = [encoder.encode(text.as_py() or "") for text in batch.column(1)]
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in found])]).astype(np.int32)
            values = np.concatenate([np.empty(0, np.int32), *found])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))], ["id", "ids"])

    return source.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def decode_ids(
    encoded: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, ids_col: str = "ids", out_col: str = "decoded",
) -> DataFrame:
    """Add ``out_col``: the bytes that the token ids of ``ids_col`` stand for.

    Null ids give null, no ids no bytes.  Ids that end within a character give
    bytes that are no valid text, so the column is binary.
    """
    ship_library(encoded.sparkSession)
    schema = T.StructType([*encoded.schema.fields, T.StructField(out_col, T.BinaryType())])
    place = encoded.columns.index(ids_col)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = _encoder(ranks, pattern)
        for batch in batches:
            lists = batch.column(place)
            values, offsets = pc.fill_null(lists.values, 0).to_numpy(zero_copy_only=False), lists.offsets.to_numpy()
            data = [decoder.decode(values[a:b]) if there else None
                    for a, b, there in zip(offsets, offsets[1:], lists.is_valid().to_pylist())]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(data, pa.binary())], schema.names)

    return encoded.mapInArrow(decode, schema)
