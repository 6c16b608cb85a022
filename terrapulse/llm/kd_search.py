"""Exact nearest vectors by inner product with a KD-tree for each shard.

A tree halves its vectors at the median of their widest component and keeps the
tight box around each node. The largest inner product that a query can have with
anything in a box bounds what a node is worth, so nodes are opened best first,
until the best one left can't reach the query's k-th score. That score travels:
each query searches one shard first and takes its k-th score to all others.
"""

from __future__ import annotations

import heapq
import pickle

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.store import stored
from terrapulse.llm.vectors import deal, first_copies, matrix, query_blocks, ranked, usable_vectors, visit

SHARD_ROWS = 16_384
LEAF_ROWS = 256


class Tree:
    """Vectors in the order of the leaves; for each node its box, rows and children (-1: a leaf)."""

    def __init__(self, ids: np.ndarray, vecs: np.ndarray, leaf_rows: int = LEAF_ROWS):
        order = np.arange(ids.size)
        low, high, rows, child = [], [], [], []
        work = [(0, ids.size, -1)]
        while work:
            a, b, parent = work.pop()
            here, node = vecs[order[a:b]], len(rows)
            low.append(here.min(axis=0))
            high.append(here.max(axis=0))
            rows.append((a, b))
            child.append([])
            if parent >= 0:
                child[parent].append(node)
            width = high[-1] - low[-1]
            if b - a > leaf_rows and width.max() > 0:
                half = (b - a) // 2
                order[a:b] = order[a:b][np.argpartition(here[:, width.argmax()], half)]
                work += [(a, a + half, node), (a + half, b, node)]
        self.ids, self.vecs = ids[order], vecs[order]
        self.low, self.high, self.rows = np.array(low), np.array(high), rows
        self.child = [c or None for c in child]

    def search(self, ids: np.ndarray, queries: np.ndarray, kth: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each query the k best of this tree that reach its bound, its own id apart: row, id, score."""
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        out = []
        for row, (own, query, least) in enumerate(zip(ids.tolist(), queries, kth.tolist())):
            worth = bound[row].tolist()
            best_ids, best = np.zeros(0, np.int64), np.zeros(0)
            waiting = [(-worth[0], 0)]
            # Equal scores go on: a smaller id may win the tie.
            while waiting and -waiting[0][0] >= least:
                _, node = heapq.heappop(waiting)
                if self.child[node]:
                    for c in self.child[node]:
                        if worth[c] >= least:
                            heapq.heappush(waiting, (-worth[c], c))
                    continue
                a, b = self.rows[node]
                score = self.vecs[a:b] @ query
                reach = np.flatnonzero((score >= least) & (self.ids[a:b] != own))
                if reach.size:
                    best_ids, best = np.append(best_ids, self.ids[a:b][reach]), np.append(best, score[reach])
                    order = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[order], best[order]
                    if best.size == k:
                        least = max(least, float(best[-1]))
            out.append((best_ids, best))
        return np.repeat(np.arange(ids.size), [x.size for x, _ in out]), np.concatenate([x for x, _ in out]), np.concatenate([s for _, s in out])


def exact_top_k(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The k rows of vectors with the highest inner product to each query: query_id, rank (from 1), vec_id, score.

    Both tables have id_col and vector_col. A row is no answer to a query of its
    own id. Ties go to the smaller id; with fewer than k candidates all are
    returned. Scores are sums of doubles, exact for whole numbers below 2**53.
    Vectors that are null or hold null or non-finite components take no part;
    others must all have one length. Repeated rows of one id count once. Other
    columns are ignored.
    """
    rows = first_copies(usable_vectors(vectors, id_col, vector_col, zero=True), k + 1)
    n_shards = rows.count() // shard_rows + 1
    asking = usable_vectors(queries, id_col, vector_col, zero=True)

    def build(group: pa.Table) -> pa.Table:
        return pa.table({"shard": group["shard"][:1], "index": pa.array([pickle.dumps(Tree(*matrix(group)))], pa.binary())})

    trees = stored(deal(rows, "shard", n_shards, "shard").groupBy("shard").applyInArrow(build, "shard int, index binary"), "kd-trees")

    def open_tree(index: bytes):
        tree = pickle.loads(index)
        return lambda ids, vecs, kth: tree.search(ids, vecs, kth, k)

    home = F.pmod(F.col("block"), F.lit(n_shards)).cast("int")
    first = stored(visit(trees, query_blocks(asking, asking.count()).withColumn("shard", home), n_shards, k, open_tree), "first-visits")
    others = first.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))).where(F.col("shard") != home)
    return ranked(first.union(visit(trees, others, n_shards, k, open_tree)), k)
