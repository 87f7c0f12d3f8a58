"""Hashed word shingles of many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Odd multipliers that mix 64-bit words.
_MIX = tuple(np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit words."""
    x = (x ^ (x >> np.uint64(32))) * _MIX[3]
    return x ^ (x >> np.uint64(29))


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text the sorted, distinct hashes of its runs of ``words`` words.

    A-Z count as lower case and words end at ASCII white space.  A text with
    fewer words has its whole sequence as one shingle; an empty or null text
    has none.
    """
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    there = pc.not_equal(flat, "").to_numpy(zero_copy_only=False)
    coded = flat.dictionary_encode()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, coded.dictionary.to_pylist()), np.uint64, len(coded.dictionary))
    flat_hashes = hashes[coded.indices.to_numpy(zero_copy_only=False)] if len(flat) else np.empty(0, np.uint64)
    own = flat_hashes[there]
    starts = np.concatenate([[0], np.cumsum(there)])[bounds]
    count = max(len(own) - words + 1, 0)
    runs = np.zeros(count, np.uint64)
    for k in range(words):
        runs = mix(runs * _MIX[0] + own[k : k + count])
    for start, end in zip(starts[:-1].tolist(), starts[1:].tolist()):
        if end - start >= words:
            yield np.unique(runs[start : end - words + 1])
        elif end > start:
            whole = np.uint64(end - start)
            for h in own[start:end]:
                whole = mix(np.atleast_1d(whole) * _MIX[1] + h)[0]
            yield np.array([whole], np.uint64)
        else:
            yield np.empty(0, np.uint64)
