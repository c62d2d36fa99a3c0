"""Vectorised tokenisation, hashing and character mapping for batches of texts, using Arrow buffers.

A word is a run of characters other than the space and U+0009 to U+000D. Words and word n-grams are compared by
64-bit hashes.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from manyfit.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    concat_ranges,
    mix64,
    shift_values,
    sums,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word `i` is `data[starts[i]:ends[i]]`, and text `j` contains the words from `offsets[j]` to `offsets[j + 1]`."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the per-text offsets."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def append_suffix(texts: pa.Array, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(texts, suffix, "")


def split_words(texts: pa.Array) -> Words:
    data, text_offsets = utf8_bytes(append_suffix(texts, " "))
    is_word_byte = (data != 0x20) & (data - 0x09 > 0x0D - 0x09)
    starts, ends = (
        np.flatnonzero(is_word_byte != shift_values(is_word_byte, 1))
        .reshape(-1, 2)
        .T.copy()
    )
    return Words(data, starts, ends, np.searchsorted(starts, text_offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each byte span in full, reading it in 8-byte chunks."""
    chunks = np.ndarray(
        len(data) + 1,
        "<u8",
        np.concatenate([data, np.zeros(8, np.uint8)]),
        strides=(1,),
    )
    lengths = ends - starts
    hashes = chunks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]

    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_tail_chunks)
    byte_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = (
        chunks[starts[span_ids] + byte_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_ids] - byte_offsets, 8)]
    )
    hashes[long_spans] += sums(
        mix64(tail_chunks + byte_offsets.view(np.uint64) * HASH_MULTIPLIER),
        lengths_to_offsets(n_tail_chunks),
    )
    return mix64(hashes + (lengths + 1).view(np.uint64) * HASH_MULTIPLIER)


def hash_windows(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Hash every complete sliding window of `window_size` items."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= HASH_MULTIPLIER
        window_hashes += hashes[offset : offset + n_windows]
    return mix64(window_hashes)


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated Unicode code points of all texts and the per-text offsets."""
    strings = texts.to_pylist()
    return np.frombuffer(
        "".join(strings).encode("utf-32-le"), np.uint32
    ), lengths_to_offsets(list(map(len, strings)))


def map_characters(codes: np.ndarray, func, dtype) -> np.ndarray:
    """Apply `func` to every character through a lookup table, calling it once per distinct character."""
    lookup = np.zeros(max(int(codes.max(initial=0)) + 1, 0x80), dtype)
    lookup_codes = [
        *range(0x80),
        *np.flatnonzero(np.bincount(codes[codes >= 0x80])).tolist(),
    ]
    lookup[lookup_codes] = [func(chr(code)) for code in lookup_codes]
    return lookup.take(codes)
