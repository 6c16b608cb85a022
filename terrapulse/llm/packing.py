"""Packing documents into training sequences with as few of them as possible.

How well pieces fit depends on their lengths alone, and there are no more
lengths than a sequence has tokens. So the plan is made from the number of
pieces of each length: pieces over a third of a sequence are matched first, at
most two to a sequence, each with the longest that fits beside it; smaller
ones then go, longest first, to the fullest sequence with room. The plan moves
whole runs of equal pieces, so its size depends on the sequence length, not on
the number of documents. Spark numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.memory import frugal
from terrapulse.llm.store import stored
from terrapulse.llm.token_cache import DroppedSpaceEncoder
from terrapulse.llm.words import slices

#: Pieces that are numbered together; there are as many parts as this needs.
PART_ROWS = 500_000


def token_pieces(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokens of each whole text and end_id after them, cut into pieces of at most capacity tokens.

    tokenizer_json is the definition of a tokenizer that drops white space.
    Returns id_col, piece (from 0), start (tokens of the document before it),
    length and ids (unsigned 32-bit integers, little-endian). Only documents
    longer than capacity are cut; a null or empty text is end_id alone. Rows
    with equal ids are cut separately; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = DroppedSpaceEncoder(tokenizer_json)
        for batch in batches:
            for part in slices(batch[1]):
                rows, piece, start, ids = [], [], [], []
                for row, text in enumerate(batch[1][part], part.start):
                    tokens = encoder.encode(text.as_py() or "") + end
                    for k, at in enumerate(range(0, len(tokens), 4 * capacity)):
                        rows.append(row)
                        piece.append(k)
                        start.append(at // 4)
                        ids.append(tokens[at : at + 4 * capacity])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch[0].take(pa.array(rows, pa.int64())),
                        pa.array(piece, pa.int32()),
                        pa.array(start, pa.int64()),
                        pa.array([len(x) // 4 for x in ids], pa.int64()),
                        pa.array(ids, pa.binary()),
                    ],
                    [id_col, "piece", "start", "length", "ids"],
                )

    texts = docs.select(F.col(id_col), F.col(text_col).cast("string").alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.mapInArrow(frugal(run), f"`{id_col}` {kind}, piece int, start long, length long, ids binary")


class _Plan:
    """Runs of equal sequences, by their free room, and the runs of pieces placed in them."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.rooms: list[int] = []
        self.runs: dict[int, list[tuple[int, int]]] = {}  # room: (first sequence, number)
        self.placed: dict[int, int] = {}  # length: pieces placed so far
        self.sequences = 0
        self.rows: list[tuple[int, int, int, int, int]] = []

    def _leave(self, room: int, first: int, n: int) -> None:
        if room and n:
            if room not in self.runs:
                insort(self.rooms, room)
                self.runs[room] = []
            self.runs[room].append((first, n))

    def _put(self, length: int, n: int, first: int, room: int) -> None:
        done = self.placed.get(length, 0)
        self.rows.append((length, done, n, first, self.capacity - room))
        self.placed[length] = done + n

    def open(self, lengths: tuple[int, ...], n: int) -> None:
        """n new sequences, each with pieces of these lengths."""
        room = self.capacity
        for length in lengths:
            self._put(length, n, self.sequences, room)
            room -= length
        self._leave(room, self.sequences, n)
        self.sequences += n

    def fill(self, length: int, n: int) -> int:
        """Places up to n pieces in the fullest sequences with room; returns how many are left."""
        while n and (k := bisect_left(self.rooms, length)) < len(self.rooms):
            room = self.rooms[k]
            first, several = self.runs[room].pop()
            if not self.runs[room]:
                del self.runs[room], self.rooms[k]
            # A sequence may take several equal pieces, one at a time.
            used = min(n, several)
            self._put(length, used, first, room)
            self._leave(room - length, first, used)
            self._leave(room, first + used, several - used)
            n -= used
        return n


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Places for so many pieces of each length: rows (length, first piece, pieces, first sequence, offset).

    Pieces of a length are numbered from 0; the pieces of a row go to as many
    sequences in a row, one each, at the same offset.
    """
    left = {length: n for length, n in counts.items() if n}
    if any(not 0 < length <= capacity for length in left):
        raise ValueError(f"lengths must be from 1 to {capacity}")
    plan = _Plan(capacity)
    large = sorted(x for x in left if 3 * x > capacity)
    while large:
        length = large[-1]
        k = bisect_left(large, capacity - length + 1) - 1
        if k < 0:
            plan.open((length,), left.pop(length))
            large.pop()
            continue
        mate = large[k]
        n = left[length] // 2 if mate == length else min(left[length], left[mate])
        if n:
            plan.open((length, mate), n)
        for x in (length, mate):
            left[x] -= n
        if mate == length and left[length]:
            # One is over; it takes the next shorter one, if any.
            mate = large[k - 1] if k else None
            plan.open((length,) if mate is None else (length, mate), 1)
            left[length] -= 1
            if mate is not None:
                left[mate] -= 1
        large = [x for x in large if left[x]]
    for length in sorted((x for x in left if 3 * x <= capacity), reverse=True):
        n = left[length]
        while n := plan.fill(length, n):
            each = capacity // length
            new = max(1, n // each)
            plan.open((length,), new)
            n -= new
            if not n:
                break
    return plan.rows


def pack_pieces(pieces: DataFrame, capacity: int = 4096, part_rows: int = PART_ROWS) -> DataFrame:
    """Adds sequence_id and offset to pieces with a length column, so that each sequence holds at most capacity tokens.

    Offsets are gapless from 0 within a sequence. The other columns stay; they
    may not be called sequence_id or offset, nor begin with an underscore. No
    piece is left out, cut or reordered within itself. An empty table stays
    empty.
    """
    rows = pieces.count()
    parts = rows // part_rows + 1
    columns = pieces.columns
    salted = pieces.withColumn("_part", F.pmod(F.xxhash64(*[c for c in columns if c != "ids"]), F.lit(parts)).cast("int"))
    sizes = salted.groupBy("length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("length", "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    order = Window.partitionBy("length", "_part").orderBy(*[c for c in columns if c not in ("ids", "length")])
    numbered = salted.withColumn("_row", F.row_number().over(order) - 1).join(sizes, ["length", "_part"])
    counts = {r[0]: r[1] for r in pieces.groupBy("length").count().collect()}  # capacity rows at most
    plan = np.array(plan_sequences(counts, capacity), np.int64).reshape(-1, 5)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    starts = np.searchsorted(plan[:, 0], np.arange(capacity + 2))

    # Only lengths and numbers go to Python, not the tokens.
    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        length, number = lengths.to_numpy(), numbers.to_numpy()
        at = np.empty(length.size, np.int64)
        for x in np.unique(length):
            mine, own = length == x, plan[starts[x] : starts[x + 1]]
            at[mine] = starts[x] + np.searchsorted(own[:, 1], number[mine], "right") - 1
        return pa.StructArray.from_arrays([pa.array(plan[at, 3] + number - plan[at, 1]), pa.array(plan[at, 4])], ["sequence_id", "offset"])

    placed = numbered.withColumn("_place", place("length", F.col("_row") + F.col("_before")))
    return placed.select(*columns, "_place.sequence_id", "_place.offset")


def pack_documents(
    docs: DataFrame,
    tokenizer_json: str,
    end_id: int,
    capacity: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep_ids: bool = True,
) -> DataFrame:
    """Tokenises whole documents (see token_pieces) and packs all pieces (see pack_pieces).

    The pieces are stored once on shared storage, so texts are encoded once.
    Without keep_ids the tokens themselves are reduced to ids_crc32, their
    checksum.
    """
    pieces = token_pieces(docs, tokenizer_json, end_id, capacity, id_col, text_col)
    if not keep_ids:
        pieces = pieces.select(*[c for c in pieces.columns if c != "ids"], F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(pieces, "token-pieces"), capacity)
