"""Removing passages that an earlier document, or the same one, already holds.

Windows of words are compared level by level. At the first level every window
of the full length is stood for by one short window inside it (the one with
the smallest hash, so equal windows are stood for by equal short ones). Only
windows whose short window occurs more than once are looked at again at twice
that length, and so on up to the full length, where the first occurrence of
each repeated window stays and the words of all others go. Longer repeated
passages are made of repeated windows of the full length, so no level above it
could remove another word.

Documents are dealt into chunks of bounded size. Each chunk sends every hash
once, however often it occurs there, so a passage that a third of all
documents share costs one entry per chunk. Texts are shuffled once; the levels
reuse that exchange.
"""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.schema import extended
from terrapulse.llm.words import hash_words, mix, text_bytes, word_spans

CHUNK_BYTES = 8 << 20
_MESSAGE = "bucket int, chunk int, hashes binary, docs binary"
_REPLY = "chunk int, hashes binary"


def level_lengths(window_words: int, base_words: int) -> list[int]:
    """Window lengths from the first level to the full one, each at most twice the one before."""
    lengths = [window_words]
    while lengths[0] > base_words:
        lengths.insert(0, (lengths[0] + 1) // 2)
    return lengths


class _Chunk:
    """The words of a chunk's documents, in order of document id."""

    def __init__(self, table: pa.Table, window: int):
        self.table = table.take(pa.array(np.lexsort((np.arange(len(table)), _ids(table)))))
        self.ids = _ids(self.table)
        raw, at = text_bytes(self.table["_text"])
        starts, ends, self.n_words = word_spans(raw, at)
        self.hash = hash_words(raw, starts, ends)
        self.doc = np.repeat(np.arange(len(self.ids)), self.n_words)
        self.window = window
        n = max(0, self.hash.size - window + 1)
        #: Words at which a window of the full length starts that lies in one document.
        self.at = np.flatnonzero(self.doc[:n] == self.doc[window - 1 : window - 1 + n])

    def hashes(self, lengths: list[int]) -> np.ndarray:
        """Hash of the window of the last of these lengths at each word, made from the levels below."""
        h = self.hash
        for k in range(1, lengths[0]):
            h = mix(h[:-1], self.hash[k:]) if h.size > 1 else h[:0]
        for short, long in zip(lengths, lengths[1:]):
            step = long - short
            h = mix(h[:-step], h[step:]) if h.size > step else h[:0]
        return h

    def stand_ins(self, lengths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """For each full window, where the window that stands for it starts, and all hashes of that length."""
        h, room = self.hashes(lengths), self.window - lengths[-1] + 1
        if room == 1 or not self.at.size:
            return self.at, h
        best = np.zeros(h.size - room + 1, np.int64)
        low = h[: best.size].copy()
        for k in range(1, room):
            here = h[k : k + best.size]
            less = here < low
            best[less] = k
            np.minimum(low, here, out=low)
        return self.at + best[self.at], h


def _ids(table: pa.Table) -> np.ndarray:
    """Document ids; a missing one comes last."""
    return table["_id"].fill_null(np.iinfo(np.int64).max).to_numpy()


def _received(replies: pa.Table) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(replies["hashes"].to_pylist()), np.uint64))


def _messages(chunk: int, hashes: np.ndarray, docs: np.ndarray | None, n_buckets: int) -> pa.Table:
    """Sorted hashes cut into buckets by their upper half."""
    bucket = ((hashes >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(np.int64)
    which, cut = np.unique(bucket, return_index=True)
    cut = np.append(cut, hashes.size)
    parts = [slice(a, b) for a, b in zip(cut, cut[1:])]
    return pa.table(
        [
            pa.array(which, pa.int32()),
            pa.array(np.full(which.size, chunk), pa.int32()),
            pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
            pa.array([b"" if docs is None else docs[p].tobytes() for p in parts], pa.binary()),
        ],
        ["bucket", "chunk", "hashes", "docs"],
    )


def _send(lengths: list[int], level: int, window: int, n_buckets: int):
    """What a chunk tells of its candidates at a level; from the second level on, it gets what repeats below."""

    def tell(texts: pa.Table, below: np.ndarray | None) -> pa.Table:
        if not len(texts):
            return _messages(0, np.zeros(0, np.uint64), None, n_buckets)
        chunk, number = _Chunk(texts, window), texts["_chunk"][0].as_py()
        starts = chunk.at
        if below is not None:
            at, h = chunk.stand_ins(lengths[:level])
            chunk.at = starts = starts[np.isin(h[at], below)]
        at, h = chunk.stand_ins(lengths[: level + 1])
        if lengths[level] == window:
            found, first = np.unique(h[starts], return_index=True)
            return _messages(number, found, chunk.ids[chunk.doc[starts[first]]], n_buckets)
        at = at[np.diff(at, prepend=-1) != 0]
        found, times = np.unique(h[at], return_counts=True)
        return _messages(number, np.repeat(found, np.minimum(times, 2)), None, n_buckets)

    if level == 0:
        return lambda texts: tell(texts, None)
    return lambda texts, replies: tell(texts, _received(replies))


def _answer(final: bool):
    """A bucket's answer to each chunk: the hashes that occur elsewhere too, or at the last level that start earlier elsewhere."""

    def answer(sent: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x, np.uint64) for x in sent["hashes"].to_pylist()]
        chunk = np.repeat(sent["chunk"].to_numpy(), [p.size for p in parts])
        h = np.concatenate(parts)
        if final:
            doc = np.frombuffer(b"".join(sent["docs"].to_pylist()), np.int64)
            order = np.argsort(h, kind="stable")
            same = h[order][1:] == h[order][:-1]
            order = order[np.append(same, False) | np.append(False, same)]
            order = order[np.lexsort((chunk[order], doc[order], h[order]))]
            late = np.append(False, h[order][1:] == h[order][:-1])[: order.size]
            order = order[late]
        else:
            order = np.argsort(h, kind="stable")
            same = h[order][1:] == h[order][:-1]
            order = order[np.append(same, False) | np.append(False, same)]
        order = order[np.argsort(chunk[order], kind="stable")]
        which, cut = np.unique(chunk[order], return_index=True)
        ends = np.append(cut, order.size)[1:]
        return pa.table(
            [pa.array(which, pa.int32()), pa.array([np.unique(h[order[a:b]]).tobytes() for a, b in zip(cut, ends)], pa.binary())],
            ["chunk", "hashes"],
        )

    return answer


def _cleaner(lengths: list[int], window: int, keep: list[str]):
    def clean(texts: pa.Table, replies: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table({c: texts[c] for c in keep} | {"text": pa.array([], pa.string()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64())})
        chunk = _Chunk(texts, window)
        h = chunk.hashes(lengths)[chunk.at] if chunk.at.size else np.zeros(0, np.uint64)
        _, first = np.unique(h, return_index=True)
        gone = np.ones(h.size, bool)
        gone[first] = np.isin(h[first], _received(replies))
        cover = np.zeros(chunk.hash.size + 1, np.int64)
        cover[chunk.at[gone]] += 1
        np.subtract.at(cover, chunk.at[gone] + window, 1)
        kept = np.cumsum(cover[:-1]) == 0
        begins = np.append(0, np.cumsum(chunk.n_words))
        n_kept = np.diff(np.append(0, np.cumsum(kept))[begins])
        out = []
        for text, a, b, n in zip(chunk.table["_text"], begins.tolist(), begins[1:].tolist(), n_kept.tolist()):
            words = (text.as_py() or "").encode().split() if n else []
            out.append(b" ".join(words if n == b - a else compress(words, kept[a:b].tolist())))
        columns = {c: chunk.table[c] for c in keep}
        columns["text"] = pa.array(out, pa.binary()).cast(pa.string())
        columns["n_words"] = pa.array(chunk.n_words, pa.int64())
        columns["n_removed"] = pa.array(chunk.n_words - n_kept, pa.int64())
        return pa.table(columns)

    return clean


def remove_repeated_passages(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: tuple[str, ...] = (),
    window_words: int = 20,
    base_words: int = 10,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Each document without the words of windows that occur earlier.

    A window is window_words consecutive words of one document. All words of a
    window go if the same words also start earlier: in a document with a
    smaller id, or before it in the same one. What is removed elsewhere does
    not matter. Returns id_col, the columns named in keep, text (kept words
    joined by one space), n_words and n_removed, one row per input row.

    A null or empty text has no words. Rows of one id are ordered arbitrarily
    but once; a null id comes after all others. Other columns are ignored,
    whatever they are called. Windows are told apart by a 64-bit hash.

    chunk_bytes bounds the text that one task holds at a time, apart from a
    single longer document.
    """
    columns = list(dict.fromkeys([id_col, *keep]))
    clash = {"text", "n_words", "n_removed"} & set(columns)
    if clash:
        raise ValueError(f"columns to keep may not be called {sorted(clash)}")
    size = docs.agg(F.sum(F.octet_length(F.col(text_col).cast("string")))).first()[0] or 0
    n_chunks = size // chunk_bytes + 1
    n_buckets = size // (2 * chunk_bytes) + 1
    texts = docs.select(
        *[F.col(c) for c in columns],
        F.col(id_col).cast("long").alias("_id"),
        F.col(text_col).cast("string").alias("_text"),
        F.pmod(F.xxhash64(F.col(id_col), F.col(text_col)), F.lit(n_chunks)).cast("int").alias("_chunk"),
    )
    lengths = level_lengths(window_words, base_words)
    replies = None
    for level, length in enumerate(lengths):
        send = _send(lengths, level, window_words, n_buckets)
        if replies is None:
            sent = texts.groupBy("_chunk").applyInArrow(send, _MESSAGE)
        else:
            sent = texts.groupBy("_chunk").cogroup(replies.groupBy("chunk")).applyInArrow(send, _MESSAGE)
        replies = sent.groupBy("bucket").applyInArrow(_answer(length == window_words), _REPLY)
    schema = extended(docs.select(*columns), "text string, n_words long, n_removed long")
    return (
        texts.groupBy("_chunk")
        .cogroup(replies.groupBy("chunk"))
        .applyInArrow(_cleaner(lengths, window_words, columns), schema)
    )
