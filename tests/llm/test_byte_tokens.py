"""Byte-level encoding against the reference implementation of the file format; all texts are made up."""

from __future__ import annotations

import random

import pytest
import tiktoken
from pyspark.sql import Row

from lapselens.llm import byte_tokens

PARTS = ["a", "b", "e", "th", "in", "ing", "tion", " ", "  ", "\n", "\t", "\x85", "é", "漢", "字", "を", "😀", "'", "'s", "1", "23",
         "-", "==", "Ω", "и", "‍", "İ", "א", "क", "्"]


@pytest.fixture(scope="module")
def ranks():
    return byte_tokens.rank_file()


@pytest.fixture(scope="module")
def encoder(ranks):
    return byte_tokens.ByteEncoder(ranks)


@pytest.fixture(scope="module")
def reference(encoder):
    return tiktoken.Encoding("test", pat_str=byte_tokens.SPLIT_PATTERN, mergeable_ranks=encoder.vocabulary.ids, special_tokens={})


def test_random_texts_encode_as_the_reference_does(encoder, reference):
    rng = random.Random(3)
    for _ in range(5000):
        text = "".join(rng.choices(PARTS, k=rng.randint(0, 30)))
        ids = encoder.encode(text)
        assert ids.tolist() == reference.encode_ordinary(text), text
        assert encoder.decode(ids) == text.encode()


def test_appends_and_edits_equal_a_new_encoding(encoder, reference):
    rng = random.Random(4)
    vocabulary = encoder.vocabulary
    for _ in range(300):
        piece = byte_tokens.PrefixTokens(vocabulary)
        data = b""
        for _ in range(12):
            more = "".join(rng.choices("abeinghorst", k=rng.randint(0, 60))).encode()
            if rng.random() < 0.5:
                piece.append(more)
                data += more
            else:
                start = rng.randint(0, len(data))
                end = rng.randint(start, min(len(data), start + 5))
                piece.replace(start, end, more[:4])
                data = data[:start] + more[:4] + data[end:]
            fresh = byte_tokens.PrefixTokens(vocabulary, data)
            assert (piece.data, piece.last) == (data, fresh.last)
            assert piece.ids() == reference.encode_ordinary(data.decode())


def test_table_of_odd_rows(spark, ranks, reference):
    long_text = "many words of a very long text. " * 100_000 + "x" * 1_000_000 + " " * 1_000_000
    texts = {1: "Plain text, twice.", 2: None, 3: "", 4: long_text, 5: "\x00\x1c"}
    rows = [Row(doc_id=i, text=t, ids="other", decoded=1) for i, t in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id long, text string, ids string, decoded int")
    encoded = byte_tokens.encode_texts(docs, ranks)
    assert encoded.columns == ["doc_id", "ids"]
    found = byte_tokens.decode_ids(encoded, ranks).collect()
    assert sorted(r.doc_id for r in found) == [1, 1, 2, 3, 4, 5]
    for r in found:
        text = texts[r.doc_id] or ""
        assert bytes(r.decoded) == text.encode()
        if r.doc_id != 4:
            assert r.ids == reference.encode_ordinary(text)


def test_null_ids_and_empty_tables(spark, ranks):
    encoded = spark.createDataFrame([(1, [72, None]), (2, None), (3, [])], "doc_id long, ids array<int>")
    found = {r.doc_id: r.decoded for r in byte_tokens.decode_ids(encoded.where("doc_id > 1"), ranks).collect()}
    assert found == {2: None, 3: b""}
    assert byte_tokens.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []
