"""Token counts of whole documents, huge ones by overlapping chunks.

A document longer than a chunk is encoded piece by piece. Neighbouring chunks
overlap, and both say where their tokens end. They are spliced where both end
a token and white space follows a word: there the tokenizer starts afresh
whatever came before, so the tokens on either side are those of the whole
text. Where the overlap holds no such place, it is widened.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.memory import frugal
from terrapulse.llm.token_cache import SpacedEncoder

CHUNK_CHARS = 1 << 16
OVERLAP_CHARS = 256


def _splice(text: str, left: np.ndarray, right: np.ndarray) -> int | None:
    """The last common token end of two chunks at which a word ends and white space begins."""
    for at in np.intersect1d(left, right)[::-1].tolist():
        if at < len(text) and text[at] in " \t\n\r\v\f" and not text[at - 1].isspace():
            return at
    return None


def count_tokens(text: str, encoder: SpacedEncoder, chunk_chars: int = CHUNK_CHARS, overlap_chars: int = OVERLAP_CHARS) -> int:
    """The number of tokens of a whole text, as encoding it in one go gives it."""
    if len(text) <= chunk_chars:
        return encoder.count(text)
    total, done, end = 0, 0, chunk_chars
    ends = encoder.ends(text[:end])
    while end < len(text):
        overlap, size = overlap_chars, chunk_chars
        while True:
            begin = max(done, end - overlap)
            stop = min(len(text), begin + max(size, 2 * overlap))
            following = encoder.ends(text[begin:stop]) + begin
            if begin == done:
                # The overlap is all that is open: the new chunk replaces the last one.
                ends, end = following, stop
                break
            at = _splice(text, ends[ends > begin], following)
            if at is not None:
                total += int(np.count_nonzero((ends > done) & (ends <= at)))
                ends, done, end = following[following > at], at, stop
                break
            overlap *= 2
    return total + int(np.count_nonzero(ends > done))


def token_counts(
    docs: DataFrame,
    tokenizer_json: str,
    limit: int = 512,
    id_col: str = "doc_id",
    text_col: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Size of each whole text: id_col, n_bytes (UTF-8), n_tokens, over_limit (more than limit tokens).

    tokenizer_json is the definition of a byte-level tokenizer that keeps white
    space. No begin, end or other token is added; special strings inside a text
    count as the library takes them. A null text counts as empty. Rows keep
    their number; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = SpacedEncoder(tokenizer_json)
        for batch in batches:
            counts = [count_tokens(t.as_py() or "", encoder, chunk_chars) for t in batch[1]]
            yield pa.RecordBatch.from_arrays([batch[0], batch[2], pa.array(counts, pa.int64())], [id_col, "n_bytes", "n_tokens"])

    text = F.col(text_col).cast("string")
    texts = docs.select(F.col(id_col), text.alias("text"), F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"))
    kind = docs.schema[id_col].dataType.simpleString()
    counted = texts.mapInArrow(frugal(run), f"`{id_col}` {kind}, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
