"""Token ids of many texts by the tokenizers library, word by word.

The library's own normalisation and splitting cost more than the merging, and
most words of a corpus are seen again and again. Where a tokenizer never
merges across white space, a text's tokens are those of its words in a row, so
each word is encoded once by the library's model and remembered. Whatever
could break that rule (special strings, unusual white space or characters)
goes to the library whole.
"""

from __future__ import annotations

import json
import re
from array import array

import numpy as np
from tokenizers import Tokenizer

from terrapulse.llm.memory import WordMemory

#: Characters at which Python splits a text but the tokenizers don't.
_SEPARATORS = re.compile("[\x1c-\x1f]")
#: White space that isn't among the six ASCII characters.
_ODD_SPACE = re.compile("[\x1c-\x1f\x85\xa0  -     　]")


def _byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte: printable ones themselves, the others from U+0100 on."""
    plain = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b) if b in plain else chr(next(rest)) for b in range(256)]


class DroppedSpaceEncoder:
    """Ids for tokenizers that lower-case, drop white space and encode each run of letters by itself."""

    #: A run of letters that the tokenizer neither cuts nor changes but for case, and a run of marks after it.
    _PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]) or r"(?!)")
        self.letters = _byte_letters()
        self.known = WordMemory()

    def _library(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _letters(self, run: str) -> bytes:
        piece = run if run.isascii() else "".join([self.letters[b] for b in run.encode()])
        return array("I", [t.id for t in self.tokenizer.model.tokenize(piece)]).tobytes()

    def _word(self, word: str) -> bytes:
        if m := self._PLAIN.fullmatch(word):
            letters = self.known.one(m[1].lower(), self._letters)
            return letters + self.known.one(m[2], self._library) if m[2] else letters
        return self._library(word)

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        if self.special.search(text) or _SEPARATORS.search(text):
            return self._library(text)
        return b"".join(self.known.all(text.split(), self._word))


class SpacedEncoder:
    """Token counts and token ends for byte-level tokenizers that keep white space with the word after it."""

    #: A line break or nothing, a run of letters with the space before it, and a run of marks after it.
    _PLAIN = re.compile(r"(\n?)( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
    _UNIT = re.compile(r"\s*\S+|\s+", re.ASCII)

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in json.loads(definition)["added_tokens"]) or r"(?!)")
        self.letters = _byte_letters()
        self.known = WordMemory()

    def _library(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False))

    def _letters(self, run: str) -> int:
        return len(self.tokenizer.model.tokenize("".join([self.letters[b] for b in run.encode()])))

    def _unit(self, unit: str) -> int:
        if m := self._PLAIN.fullmatch(unit):
            return len(m[1]) + self.known.one(m[2], self._letters) + (self.known.one(m[3], self._library) if m[3] else 0)
        return self._library(unit)

    def count(self, text: str) -> int:
        """The number of tokens of a text, special strings in it counted as the library does."""
        if self.special.search(text) or _ODD_SPACE.search(text):
            return self._library(text)
        return sum(self.known.all(self._UNIT.findall(text), self._unit))

    def ends(self, text: str) -> np.ndarray:
        """Where each token of a text ends, in characters."""
        return np.array([b for _, b in self.tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)
