"""Language of whole texts by prediction by partial matching.

For each language, trees of byte contexts say how often each byte followed.
A byte's code length is that under the longest context known; a byte that has
not followed there costs an escape and is looked up one context shorter, and at
last counts as one of 256. The counts are frozen after training, so every cost
is fixed. Each tree is kept as sorted runs of bytes with their costs, so a model
takes room for the contexts that its languages have and no others. A text's
language is the one that codes it in the fewest bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.memory import frugal
from terrapulse.llm.sampling import about
from terrapulse.llm.schema import extended
from terrapulse.llm.words import slices, text_bytes, text_lengths

UNDETERMINED = "und"
#: Bytes of a text that are coded at once.
PIECE_BYTES = 1 << 20
#: Bytes of context.
ORDER = 3
#: Documents of each language that the trees are made from.
TRAINING_DOCS = 2_000

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


@dataclass
class Level:
    """Costs under the contexts of one length: runs are a context and the byte after it, as one number, sorted."""

    runs: np.ndarray
    bits: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray


def _found(known: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of numbers in a sorted array that isn't empty, and whether they are there."""
    at = np.minimum(np.searchsorted(known, wanted), known.size - 1)
    return at, known[at] == wanted


@dataclass
class LanguageModel:
    """Frozen costs of each language, from the longest contexts to the empty one."""

    languages: list[str]
    levels: list[list[Level]]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each text's bytes take in each language: one row a text. Long texts are coded piece by piece."""
        raw, at = text_bytes(texts)
        total = np.zeros((len(texts), len(self.languages)))
        for start in range(0, raw.size, PIECE_BYTES):
            end = min(start + PIECE_BYTES, raw.size)
            doc = np.repeat(np.arange(len(texts)), np.diff(np.clip(at, start, end)))
            place = np.arange(start, end)
            run = _LOWER[raw[start:end]].astype(np.uint32)
            for k in range(1, ORDER + 1):
                before = np.where(place - at[doc] >= k, _LOWER[raw[place - k]], 32)
                run |= before.astype(np.uint32) << np.uint32(8 * k)
            run, which = np.unique(run, return_inverse=True)
            for k, levels in enumerate(self.levels):
                total[:, k] += np.bincount(doc, _costs(levels, run)[which], len(texts))
        return total


def _costs(levels: list[Level], runs: np.ndarray) -> np.ndarray:
    """Bits of the last byte of each run of ORDER + 1 bytes."""
    cost = np.zeros(runs.size)
    left = np.arange(runs.size)
    for order, level in zip(range(ORDER, -1, -1), levels):
        run = runs[left] & np.uint32(256 ** (order + 1) - 1)
        at, hit = _found(level.runs, run)
        cost[left[hit]] += level.bits[at[hit]]
        left = left[~hit]
        at, known = _found(level.contexts, run[~hit] >> np.uint32(8))
        cost[left[known]] += level.escapes[at[known]]
    cost[left] += 8
    return cost


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each run of ORDER + 1 bytes occurs, by language and batch."""
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for lang in set(langs.tolist()):
            found = []
            for text in batch["text"].filter(pa.array(langs == lang)):
                b = np.concatenate([np.full(ORDER, 32, np.uint8), _LOWER[np.frombuffer(text.as_py().encode(), np.uint8)]]).astype(np.int64)
                code = b[: b.size - ORDER]
                for k in range(1, ORDER + 1):
                    code = code * 256 + b[k : b.size - ORDER + k]
                found.append(code)
            gram, n = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * gram.size, pa.string()), pa.array(gram), pa.array(n)], ["lang", "gram", "n"])


def _tree(runs: np.ndarray, n: np.ndarray) -> list[Level]:
    """A language's costs from its runs of ORDER + 1 bytes and their numbers."""
    levels = []
    for order in range(ORDER, -1, -1):
        run, which = np.unique(runs.astype(np.uint32) & np.uint32(256 ** (order + 1) - 1), return_inverse=True)
        seen = np.bincount(which, n)
        context, first, kinds = np.unique(run >> np.uint32(8), return_index=True, return_counts=True)
        whole = np.log2(np.add.reduceat(seen, first) + kinds)
        bits = np.repeat(whole, kinds) - np.log2(seen)
        levels.append(Level(run, bits.astype(np.float32), context, (whole - np.log2(kinds)).astype(np.float32)))
    return levels


def fit_languages(
    docs: DataFrame,
    training: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    training_docs: int = TRAINING_DOCS,
) -> LanguageModel | None:
    """Trees of byte contexts from about training_docs documents of each language.

    training picks the rows to learn from; rows without text or language never
    count. Returns None if no row is left.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), F.col(lang_col).cast("string").alias("lang"), (F.lit(True) if training is None else training).alias("learn"))
    rows = rows.where("learn and lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return None
    size = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("lang"))
    sample = rows.where(about(training_docs, size, "id")).select("text", "lang")
    found = sample.mapInArrow(_grams, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n")).toArrow()
    langs = np.array(found["lang"].to_pylist(), object)
    runs, n = found["gram"].to_numpy(), found["n"].to_numpy()
    languages = sorted(set(langs.tolist()))
    return LanguageModel(languages, [_tree(runs[langs == x], n[langs == x]) for x in languages]) if languages else None


def identify_language(docs: DataFrame, model: LanguageModel | None, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """Language of every whole text: id_col, columns named in keep, lang_pred, score and bits_per_byte.

    score is the chance, from 0 to 1, of the language given the code lengths,
    all languages being as likely before. Texts that are null or hold no letter
    are `und` with score 0 and no bits_per_byte; so are all if model is None.
    Ties go to the first language by name. Other columns are ignored.
    """
    columns = list(dict.fromkeys([id_col, *keep]))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            texts = batch["_text"]
            langs, scores, rates = [], [], []
            for part in slices(texts):
                sizes = text_lengths(texts[part])
                costs = known.code_lengths(texts[part]) if known else [None] * sizes.size
                for text, size, bits in zip(texts[part], sizes, costs):
                    if known is None or not any(map(str.isalpha, text.as_py() or "")):
                        langs.append(UNDETERMINED)
                        scores.append(0.0)
                        rates.append(None)
                        continue
                    best = int(bits.argmin())
                    langs.append(known.languages[best])
                    scores.append(float(1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()))
                    rates.append(float(bits[best] / size))
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(rates, pa.float64())],
                [*columns, "lang_pred", "score", "bits_per_byte"],
            )

    schema = extended(docs.select(*columns), "lang_pred string, score double, bits_per_byte double")
    return docs.select(*columns, F.col(text_col).cast("string").alias("_text")).mapInArrow(frugal(run), schema)
