"""Encoding and decoding with merge-type SentencePiece models.

A text is encoded without running its merges. An Aho-Corasick automaton finds
all pieces that a word holds. From the left, the longest piece is taken that
may follow the one before it; two pieces may stand side by side if merging
their joined text anew gives the same two. Where none fits, the piece before
is taken back and the position is marked as failed, so it is never tried
again. The result is the one that merging gives.

No piece goes on over the start of a run of spaces, so a text is encoded word
by word, and words are remembered.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from terrapulse.llm.memory import WordMemory, frugal
from terrapulse.llm.words import slices

SPACE = "▁"
#: Pairs of pieces remembered at a time, about 100 bytes each; a full memory is begun anew.
CACHE_PAIRS = 300_000


class PieceEncoder:
    """Encodes texts exactly as the model's own library, for models of merge type with byte fallback."""

    def __init__(self, model: bytes):
        self.library = sp = SentencePieceProcessor(model_proto=model)
        self.pieces = {}
        for k in range(sp.get_piece_size()):
            if not (sp.is_control(k) or sp.is_unknown(k) or sp.is_byte(k)):
                self.pieces[sp.id_to_piece(k)] = k
        if any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("pieces that go on after a space are not supported")
        if sp.normalize(" a  ") != f"{SPACE}{SPACE}a{SPACE}{SPACE}":
            raise ValueError("models that change a text before encoding it are not supported")
        self.score = {p: sp.get_score(k) for p, k in self.pieces.items()}
        self.text = {k: p for p, k in self.pieces.items()}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.found = ahocorasick.Automaton()
        for p, k in self.pieces.items():
            self.found.add_word(p, (len(p), k))
        self.found.make_automaton()
        self.words = WordMemory()
        self.pairs: dict[tuple[int, int], bool] = {}

    def merged(self, text: str) -> list[str]:
        """The pieces that merging gives: always the pair of the highest score, the first of equals."""
        parts, score = list(text), self.score
        while len(parts) > 1:
            best, at = None, -1
            for k in range(len(parts) - 1):
                s = score.get(parts[k] + parts[k + 1])
                if s is not None and (best is None or s > best):
                    best, at = s, k
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _fits(self, last: int, piece: int) -> bool:
        """Whether piece may follow last (-1: nothing); a piece that merging never makes fits nowhere."""
        fits = self.pairs.get((last, piece))
        if fits is None:
            if len(self.pairs) >= CACHE_PAIRS:
                self.pairs.clear()
            own = [self.text[k] for k in (last, piece) if k >= 0]
            fits = self.pairs[last, piece] = self.merged("".join(own)) == own
        return fits

    def _word(self, word: str) -> list[int]:
        """Ids of a text whose tokens depend on nothing around it."""
        size = len(word)
        starts: list[list[tuple[int, int]]] = [[] for _ in range(size + 1)]
        for end, match in self.found.iter(word):
            starts[end + 1 - match[0]].append(match)  # shorter ones come first
        out: list[int] = []
        taken: list[tuple[int, int, int]] = []  # start, index among the matches there, piece
        failed = 0  # bit field of positions
        at, k, base, pairs = 0, len(starts[0]) - 1, 0, self.pairs
        while at < size:
            if not starts[at]:
                # A character without a piece: what stands before it is final.
                out += [t[2] for t in taken]
                out += [self.bytes[b] for b in word[at].encode()]
                taken, at = [], at + 1
                base, k = at, len(starts[at]) - 1
                continue
            last = taken[-1][2] if taken else -1
            here = starts[at]
            while k >= 0:
                length, piece = here[k]
                if not failed >> (at + length) & 1:
                    fits = pairs.get((last, piece))
                    if fits or fits is None and self._fits(last, piece):
                        break
                k -= 1
            if k >= 0:
                taken.append((at, k, piece))
                at += length
                k = len(starts[at]) - 1
            elif taken:
                failed |= 1 << at
                at, k, _ = taken.pop()
                k -= 1
            else:
                raise ValueError(f"no encoding from position {base} of {word[:50]!r}")
        return out + [t[2] for t in taken]

    def encode(self, text: str) -> bytes:
        """Ids of a whole text with begin and end, as little-endian unsigned 32-bit integers."""
        begin, end = (array("I", [k]).tobytes() for k in (self.library.bos_id(), self.library.eos_id()))
        if not text:
            return begin + end
        words = re.findall(f"{SPACE}*[^{SPACE}]+|{SPACE}+", SPACE + text.replace(" ", SPACE))
        return b"".join([begin, *self.words.all(words, lambda word: array("I", self._word(word)).tobytes()), end])

    def decode(self, ids: bytes) -> str:
        """The text of such ids, by the library's own decoder."""
        return self.library.decode(array("I", ids).tolist())


def encode_pieces(docs: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text and the text that they decode to: id_col, ids, decoded.

    model is the content of a model file. ids holds begin, the pieces and end
    as little-endian unsigned 32-bit integers. A null text counts as empty.
    Rows keep their number; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for part in slices(batch[1]):
                ids = [encoder.encode(t.as_py() or "") for t in batch[1][part]]
                decoded = [encoder.decode(x) for x in ids]
                yield pa.RecordBatch.from_arrays([batch[0][part], pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], [id_col, "ids", "decoded"])

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(frugal(run), f"`{id_col}` {kind}, ids binary, decoded string")
