"""Hard negatives: rows of another label that come close to an anchor, but not too close.

Vectors are cut in two halves, each with a codebook of its own; a pair of codes
is a cell of the index. The inner product of an anchor with a half is at most
that with the code's centre plus the anchor half's length times the code's
radius, so the sum of two such bounds holds for a whole cell. A heap walks
through the cells from the highest sum down (the multi-sequence algorithm) and
stops as soon as no later cell can change the result.

Vectors are dealt into shards of bounded size, each with its own index over
the shared codebooks, and anchors into batches that visit every shard twice:
first for the anchor's positives, whose scores then set the windows in which
its negatives are sought.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from terrapulse.llm.store import stored
from terrapulse.llm.vectors import deal

SHARD_ROWS = 16_384
BATCH_ANCHORS = 4096
#: Codes for each half, and rows that the codebooks are fitted on at most. Every row is in the index.
CODES, SAMPLE_ROWS = 16, 20_000
#: Cells that are scored together.
CELLS = 8


def fit_codebook(half: np.ndarray, codes: int = CODES, rounds: int = 8) -> np.ndarray:
    """Centres of half vectors by k-means."""
    centres = half[np.linspace(0, len(half) - 1, min(codes, len(half))).astype(int)]
    for _ in range(rounds):
        own = nearest_code(half, centres)
        centres = np.stack([half[own == k].mean(axis=0) if (own == k).any() else centres[k] for k in range(len(centres))])
    return centres


def nearest_code(half: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(axis=1) - 2 * half @ centres.T).argmin(axis=1)


class MultiIndex:
    """Vectors in the order of their cells, with the radius of every code of either half."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vecs: np.ndarray, books: tuple[np.ndarray, np.ndarray]):
        cut, self.books = books[0].shape[1], books
        halves = vecs[:, :cut], vecs[:, cut:]
        codes = [nearest_code(h, b) for h, b in zip(halves, books)]
        self.radius = []
        for half, book, code in zip(halves, books, codes):
            away = np.sqrt(((half - book[code]) ** 2).sum(axis=1))
            self.radius.append(np.array([away[code == k].max(initial=-np.inf) for k in range(len(book))]))
        cell = codes[0] * len(books[1]) + codes[1]
        order = np.argsort(cell, kind="stable")
        self.ids, self.labels, self.vecs = ids[order], labels[order], vecs[order]
        self.starts = np.searchsorted(cell[order], np.arange(len(books[0]) * len(books[1]) + 1))

    def cells(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Filled cells from the highest bound down: bound on the anchor's inner products there, first and last row."""
        cut, bounds, orders = self.books[0].shape[1], [], []
        for half, book, radius in zip((anchor[:cut], anchor[cut:]), self.books, self.radius):
            # A little more than the exact bound, for rounding.
            bound = book @ half + np.linalg.norm(half) * radius
            bound += 1e-9 * (np.abs(book) @ np.abs(half) + 1)
            orders.append(np.argsort(-bound)[: int(np.isfinite(radius).sum())])
            bounds.append(bound[orders[-1]].tolist())
        rows, columns = bounds
        waiting, codes = [(-rows[0] - columns[0], 0, 0)], len(self.books[1])
        while waiting:
            bound, i, j = heapq.heappop(waiting)
            if j + 1 < len(columns):
                heapq.heappush(waiting, (-rows[i] - columns[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(rows):
                heapq.heappush(waiting, (-rows[i + 1] - columns[0], i + 1, 0))
            cell = orders[0][i] * codes + orders[1][j]
            if self.starts[cell] < self.starts[cell + 1]:
                yield -bound, self.starts[cell], self.starts[cell + 1]

    def search(self, own: int, label: int, anchor: np.ndarray, same: bool, windows: list[tuple[float, float]], k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """For each window (lowest and highest hundredfold score) the k best rows in it whose label is the anchor's (same) or another."""
        ids, scores = [np.zeros(0, np.int64)], [np.zeros(0)]
        found = [(ids[0], scores[0])] * len(windows)
        least = [low for low, _ in windows]  # what a later row must reach to matter to each window
        cells = self.cells(anchor)
        while True:
            taken = list(islice(cells, CELLS))
            # Equal scores go on: a smaller id may win the tie.
            taken = [c for c in taken if 100 * c[0] >= min(least)]
            if not taken:
                return found
            rows = np.concatenate([np.arange(a, b) for _, a, b in taken])
            score = self.vecs[rows] @ anchor
            fits = ((self.labels[rows] == label) == same) & (self.ids[rows] != own) & (100 * score >= min(least))
            rows, score = rows[fits], score[fits]
            if not rows.size:
                continue
            for w, (low, high) in enumerate(windows):
                inside = (100 * score >= low) & (100 * score <= high)
                if inside.any():
                    i, s = np.append(found[w][0], self.ids[rows[inside]]), np.append(found[w][1], score[inside])
                    order = np.lexsort((i, -s))[:k]
                    found[w] = i[order], s[order]
                    if order.size == k:
                        least[w] = max(low, 100 * float(s[order[-1]]))


_FOUND = "anchor_id bigint, window int, vec_id bigint, score double"
_FOUND_NAMES = ["anchor_id", "window", "vec_id", "score"]


def _visit(shards: DataFrame, anchors: DataFrame, n_shards: int, same: bool, k: int) -> DataFrame:
    """The k best rows of every shard for each window of each anchor: anchor_id, window, vec_id, score."""
    n_batches = anchors.count() // BATCH_ANCHORS + 1
    lists = deal(anchors, "batch", n_batches, "batch").groupBy("batch").agg(F.collect_list(F.struct("id", "label", "vec", "windows")).alias("anchors"))
    lists = lists.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
    pairs = lists.join(shards, "shard").repartition(n_batches * n_shards, "shard", "batch")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k_row in range(len(batch)):
                index = pickle.loads(batch["index"][k_row].as_py())
                for a in batch["anchors"][k_row]:
                    windows = [(w["low"], w["high"]) for w in a["windows"].as_py()]
                    found = index.search(a["id"].as_py(), a["label"].as_py(), a["vec"].values.to_numpy(), same, windows, k)
                    sizes = [i.size for i, _ in found]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(sum(sizes), a["id"].as_py())), pa.array(np.repeat(np.arange(len(found), dtype=np.int32), sizes)),
                        pa.array(np.concatenate([i for i, _ in found])), pa.array(np.concatenate([s for _, s in found])),
                    ], _FOUND_NAMES)

    return pairs.select("index", "anchors").mapInArrow(run, _FOUND)


def _best(found: DataFrame, k: int) -> DataFrame:
    """The k best of each anchor's window over all shards, with their rank; ties go to the smaller vec_id."""
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, low_percent: int = 30, high_percent: int = 90,
                        shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Hard negatives of every anchor: anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Both tables have id, label and vec (an array of doubles, all of one length);
    ids are unique. An anchor's positives are the rows of its label with the
    highest inner products, itself apart. The negatives for a positive are the
    best rows of other labels whose score lies between low_percent and
    high_percent of the positive's, both included. Ties go to the smaller id; with
    fewer candidates all are returned. Scores are exact for whole numbers up to
    2**46. Other columns are ignored; rows with a null must be left out before.
    """
    rows = vectors.select("id", "label", "vec")
    n_shards = rows.count() // shard_rows + 1
    sample = [r.vec for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vec").collect()]
    if not sample:
        return rows.sparkSession.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score double, negative_score double")
    sample = np.array(sample)
    cut = max(1, sample.shape[1] // 2)
    books = fit_codebook(sample[:, :cut]), fit_codebook(sample[:, cut:])

    def build(group: pa.Table) -> pa.Table:
        vecs = group["vec"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        index = MultiIndex(group["id"].to_numpy(), group["label"].to_numpy(), vecs, books)
        return pa.table({"shard": group["shard"][:1], "index": pa.array([pickle.dumps(index)], pa.binary())})

    shards = stored(deal(rows, "shard", n_shards, "shard").groupBy("shard").applyInArrow(build, "shard int, index binary"), "multi-index")

    anywhere = F.array(F.struct(F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    asking = anchors.select("id", "label", "vec")
    near = stored(_best(_visit(shards, asking.withColumn("windows", anywhere), n_shards, True, positives), positives), "positives")
    own = F.struct("rank", (F.col("score") * low_percent).alias("low"), (F.col("score") * high_percent).alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(own)).alias("windows"))
    found = _best(_visit(shards, asking.join(windows, "id"), n_shards, False, negatives), negatives)
    positive = near.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
