"""What Python workers keep in memory: bounded while a task runs, and handed back after it.

Workers live on after a task and share their machine with the next stages and
with the JVM, so what one task leaves behind is missing elsewhere.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator

import pyarrow as pa

#: Longest word that is remembered, in characters, and words in each generation: about 200 bytes a word, 100 MB in all.
LONGEST_WORD, GENERATION_WORDS = 40, 250_000


class WordMemory:
    """Results for words seen lately. Those not asked for since the last change of generations are forgotten."""

    def __init__(self):
        self.new: dict = {}
        self.old: dict = {}

    def all(self, words: list[str], work_out: Callable[[str], object]) -> list:
        """The result for each word, worked out where it isn't remembered."""
        found = list(map(self.new.get, words))
        if None in found:
            for k, known in enumerate(found):
                if known is None:
                    found[k] = self.one(words[k], work_out)
        return found

    def one(self, word: str, work_out: Callable[[str], object]) -> object:
        """The result for one word."""
        known = self.new.get(word)
        if known is None:
            known = self.old.get(word)
            if known is None:
                known = work_out(word)
            if len(word) <= LONGEST_WORD:
                if len(self.new) >= GENERATION_WORDS:
                    self.old, self.new = self.new, {}
                self.new[word] = known
        return known


Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def frugal(run: Run) -> Run:
    """A function over batches that hands back the memory it no longer needs when its task ends."""

    def wrapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        release_memory()

    return wrapped


def release_memory() -> None:
    """Gives unused memory of Arrow and, where it can be asked, of the C library back to the system."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
