"""Words of whole texts as numpy arrays: positions, owners and 64-bit hashes.

A word is a longest run of bytes other than space, tab, line feed, vertical
tab, form feed and carriage return, in the UTF-8 form of a text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = b"\x20\x09\x0a\x0b\x0c\x0d"

_IN_WORD = np.ones(256, bool)
_IN_WORD[list(SPACES)] = False
_MASK = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_K1, _K2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S29, _S32 = np.uint64(29), np.uint64(32)


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One 64-bit hash of two, in this order."""
    h = (a ^ (a >> _S32)) * _K1 + b
    h ^= h >> _S29
    h *= _K2
    h ^= h >> _S32
    return h


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and where each begins (and the last ends); a null is empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
        if isinstance(texts, pa.ChunkedArray):
            texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], pa.string())
    if texts.null_count:
        texts = texts.fill_null("")
    large = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64 if large else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8)[at[0] : at[-1]] if data else np.zeros(0, np.uint8)
    return raw, at - at[0]


def word_spans(raw: np.ndarray, at: np.ndarray, in_word: np.ndarray = _IN_WORD) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the number of words in each text. in_word: the bytes that words are made of."""
    inside = in_word[raw]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < raw.size)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.diff(np.searchsorted(starts, at))


def hash_words(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word's bytes, read eight at a time."""
    padded = np.concatenate([raw, np.zeros(8, np.uint8)])
    eight = np.ndarray((raw.size + 1,), "<u8", padded, strides=(1,))
    left = ends - starts
    h = mix(left.astype(np.uint64), eight[starts] & _MASK[np.minimum(left, 8)])
    open_, done = np.flatnonzero(left > 8), 8
    while open_.size:
        rest = left[open_] - done
        h[open_] = mix(h[open_], eight[starts[open_] + done] & _MASK[np.minimum(rest, 8)])
        open_, done = open_[rest > 8], done + 8
    return h


def slices(texts: pa.Array, size: int = 4 << 20) -> list[slice]:
    """Rows of a batch cut so that the texts of each part take about size bytes, a longer text by itself."""
    part = np.cumsum(text_lengths(texts)) // size
    cut = np.flatnonzero(np.diff(part)) + 1
    return [slice(a, b) for a, b in zip([0, *cut.tolist()], [*cut.tolist(), len(texts)]) if a < b]


def text_lengths(texts: pa.Array) -> np.ndarray:
    """UTF-8 bytes of each text; a null has none."""
    return pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
