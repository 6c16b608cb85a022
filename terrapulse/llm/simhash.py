"""Near-duplicate documents by SimHash fingerprints a few bits apart.

Equal fingerprints are reduced to one first. If two fingerprints differ in at
most n bits, one of n + 1 blocks of their bits is equal; so fingerprints are
grouped by each block in turn. In a group they form a binary trie, which is
joined with itself from the top: pairs of nodes are followed down together,
the bits in which they differ are added up, and a pair beyond the allowance is
dropped with all below it. Very large groups are first cut along the upper
levels of the trie into pairs of nodes, each a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.components import connected_components
from terrapulse.llm.memory import frugal
from terrapulse.llm.schema import extended
from terrapulse.llm.store import stored

SEED = 42
#: Fingerprints of one group that a task takes at once; a larger group is cut.
GROUP_ROWS = 50_000
#: Pairs of trie nodes that are followed at once.
FRONTIER = 1 << 20

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of a whole text as a signed 64-bit number.

    A-Z count as a-z; words are parted by ASCII white space. Every shingle of
    consecutive words counts as often as it occurs; a shorter text is one
    shingle; a text without words has fingerprint 0. A bit is set if more than
    half of the shingles' XXH64 hashes have it set.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    digest = xxhash.xxh64_digest
    columns = np.frombuffer(b"".join([digest(s, SEED) for s in shingles]), np.uint8).reshape(n, 8)
    ones = np.concatenate([np.bincount(columns[:, k], minlength=256) @ _BITS for k in range(8)])
    return int.from_bytes(np.packbits(2 * ones > n).tobytes(), "big", signed=True)


def _union(label: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """label: the smallest known member of each one's component; now i and j are linked too."""
    while True:
        a, b = label[i], label[j]
        new = a != b
        if not new.any():
            return label
        i, j = i[new], j[new]
        np.minimum.at(label, np.maximum(a, b)[new], np.minimum(a, b)[new])
        while True:
            up = label[label]
            if np.array_equal(up, label):
                break
            label = up


def trie_components(values: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """Components of sorted distinct 64-bit values that differ in max_bits bits or fewer.

    Groups begin at starts; values of different groups aren't compared. Returns
    the index of the first member of each value's component.
    """
    label = np.arange(values.size)
    ends = np.append(starts, values.size)[1:]
    several = ends - starts > 1
    a, b = starts[several], ends[several]
    work = [(63, np.stack([a, b, a, b, np.zeros_like(a)]))]
    ones = {}
    while work:
        bit, pairs = work.pop()
        if pairs.shape[1] > FRONTIER:
            half = pairs.shape[1] // 2
            work += [(bit, pairs[:, :half]), (bit, pairs[:, half:])]
            continue
        a0, a1, b0, b1, used = pairs
        single = (a1 - a0 == 1) & (b1 - b0 == 1) | (bit < 0)
        if single.any():
            i, j = a0[single], b0[single]
            near = np.bitwise_count(values[i] ^ values[j]) <= max_bits
            label = _union(label, i[near], j[near])
            a0, a1, b0, b1, used = pairs[:, ~single]
        if not a0.size:
            continue
        if bit not in ones:
            ones[bit] = np.append(0, np.cumsum(values >> np.uint64(bit) & np.uint64(1), dtype=np.int64))
        n = ones[bit]
        am, bm = a1 - (n[a1] - n[a0]), b1 - (n[b1] - n[b0])
        apart = a0 != b0
        new = np.concatenate(
            [
                np.stack([a0, am, b0, bm, used]),
                np.stack([am, a1, bm, b1, used]),
                np.stack([a0, am, bm, b1, used + 1]),
                np.stack([am, a1, b0, bm, used + 1])[:, apart],
            ],
            axis=1,
        )
        new = new[:, (new[0] < new[1]) & (new[2] < new[3]) & (new[4] <= max_bits)]
        work.append((bit - 1, new[:, (new[0] != new[2]) | (new[1] - new[0] > 1)]))
    return label


def _links(max_bits: int, widths: list[int]):
    """Links from each fingerprint to the first of its component within its group."""

    def solve(block, part, value):
        top = value >> (np.uint64(64) - np.array(widths, np.uint64)[block])
        edge = (np.diff(block) != 0) | (np.diff(part) != 0) | (np.diff(top.view(np.int64)) != 0)
        starts = np.append(0, np.flatnonzero(edge) + 1)
        # Sorted by value within a group; the same value is in a group once.
        label = trie_components(value, starts, max_bits)
        moved = np.flatnonzero(label != np.arange(label.size))
        turn = np.append(0, np.cumsum(widths))[block].astype(np.uint64)
        back = (value >> turn) | np.where(turn > 0, value << (np.uint64(64) - turn) % np.uint64(64), np.uint64(0))
        return pa.RecordBatch.from_arrays([pa.array(back[label[moved]].view(np.int64)), pa.array(back[moved].view(np.int64))], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)]
        for batch in batches:
            new = [batch["block"].to_numpy(), batch["part"].to_numpy(), batch["value"].to_numpy().view(np.uint64)]
            held = [np.concatenate(x) for x in zip(held, new)]
            if not held[0].size:
                continue
            block, part, value = held
            top = value >> (np.uint64(64) - np.array(widths, np.uint64)[block])
            same = (block == block[-1]) & (part == part[-1]) & (top == top[-1])
            cut = int(np.flatnonzero(~same)[-1]) + 1 if not same.all() else 0
            if cut:
                yield solve(*(x[:cut] for x in held))
                held = [x[cut:] for x in held]
        if held[0].size:
            yield solve(*held)

    return run


def near_fingerprints(prints: DataFrame, max_bits: int, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Links a, b between distinct fingerprints (long column print), enough to reach all within max_bits of each other."""
    n = max_bits + 1
    widths = [64 * (k + 1) // n - 64 * k // n for k in range(n)]
    shifts = [sum(widths[:k]) for k in range(n)]
    turned = F.array(*[F.shiftleft("print", s).bitwiseOR(F.shiftrightunsigned("print", 64 - s)) if s else F.col("print") for s in shifts])
    keyed = prints.select(F.posexplode(turned).alias("block", "value"))
    width = F.element_at(F.array(*map(F.lit, widths)), F.col("block") + 1)
    keyed = keyed.withColumn("w", width).select(
        F.col("block").cast("long").alias("block"), "value", F.expr("shiftrightunsigned(value, 64 - w)").alias("top"), "w"
    )
    # Levels of the trie at which a group is cut: none up to group_rows, then one for each doubling.
    levels = 12
    masks = [[0] + [sum(1 << b for b in c) for k in range(1, max_bits + 1) for c in combinations(range(d), k)] for d in range(levels + 1)]
    large = (
        keyed.groupBy("block", "top")
        .count()
        .where(F.col("count") > group_rows)
        .select("block", "top", F.least(F.lit(levels), F.ceil(F.log2(F.col("count") / group_rows)) + 2).cast("int").alias("depth"))
    )
    keyed = keyed.join(large, ["block", "top"], "left").withColumn("depth", F.coalesce("depth", F.lit(0)))
    node = F.expr("shiftrightunsigned(shiftleft(value, w), 64 - depth)")
    node = F.when(F.col("depth") == 0, F.lit(0).cast("long")).otherwise(node)
    choice = F.element_at(F.array(*[F.array(*[F.lit(m).cast("long") for m in row]) for row in masks]), F.col("depth") + 1)
    keyed = keyed.withColumn("node", node).withColumn("mask", F.explode(choice))
    other = F.col("node").bitwiseXOR(F.col("mask"))
    keyed = keyed.select("block", "top", (F.least("node", other) * (1 << levels) + F.greatest("node", other)).alias("part"), "value")
    partitions = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = keyed.repartition(partitions, "block", "top", "part").sortWithinPartitions("block", "part", "top", "value")
    return dealt.select("block", "part", "value").mapInArrow(_links(max_bits, widths), "a long, b long")


def simhash_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = 3,
    max_bits: int = 2,
    group_rows: int = GROUP_ROWS,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Fingerprint and group of each document: id_col, columns named in keep, fingerprint (long), component_id, group.

    Documents are linked if their fingerprints differ in max_bits bits or
    fewer; component_id is the smallest id that links reach, the document's own
    included. group is one of the fingerprints that links reach, the same for all
    of them. Texts without words have fingerprint 0 and are linked like any
    other. Rows that share an id are each fingerprinted; a null id stays null
    and names no group unless its group has no other. Other columns are ignored.
    """
    names = [f"_keep{k}" for k in range(len(keep))]

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.int64())], ["id", *names, "print"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), *[F.col(c).alias(n) for c, n in zip(keep, names)], F.col(text_col).cast("string").alias("text"))
    found = stored(texts.mapInArrow(frugal(prints), extended(texts.drop("text"), "print long")), "fingerprints")
    distinct = found.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_fingerprints(distinct.select("print"), max_bits, group_rows))
    placed = distinct.join(roots, F.col("print") == F.col("node"), "left").select("print", "first", F.coalesce("root", "print").alias("root"))
    smallest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    named = placed.join(smallest, "root").select("print", "component_id", F.col("root").alias("group"))
    kept = [F.col(n).alias(c) for c, n in zip(keep, names)]
    return found.join(named, "print").select(F.col("id").alias(id_col), *kept, F.col("print").alias("fingerprint"), "component_id", "group")
