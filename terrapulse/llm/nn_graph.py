"""Approximate nearest neighbours by inner product over a neighbour graph.

Vectors are dealt into shards of bounded size. In each shard NN-descent starts
from random neighbours; every round is a Spark join of the shard's graph with
itself: parts of its nodes meet the neighbours of their neighbours, in either
direction, and keep the nearest. Queries go to every shard in blocks and walk
its graph greedily, from the nearest of many nodes that are spread over the
shard: the best nodes met so far are followed until none of them leads on.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.store import stored
from terrapulse.llm.vectors import deal, first_copies, matrix, query_blocks, ranked, usable_vectors, visit

SHARD_ROWS = 16_384
#: Rounds of NN-descent, and parts of a shard's graph that are improved side by side.
ROUNDS, PARTS = 5, 4
#: Nodes that a walk keeps in view, and spread-out nodes that it may start from.
WIDTH, STARTS = 160, 1024
#: Neighbours that a node keeps, and neighbours taken from each of them in a round.
NEIGHBOURS = 32
STEPS_ON = 12


def _reverse(graph: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """For each node, up to as many nodes that name it as it names itself; its own neighbours fill the rest."""
    n, k = graph.shape
    to, by = graph.ravel(), np.repeat(np.arange(n), k)
    order = rng.permutation(to.size)
    order = order[np.argsort(to[order], kind="stable")]
    to, by = to[order], by[order]
    place = np.arange(to.size) - np.searchsorted(to, to)
    out = graph.copy()
    kept = place < k
    out[to[kept], place[kept]] = by[kept]
    return out


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest of each row, each id once."""
    order = np.argsort(ids, axis=1, kind="stable")
    ids, scores = np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)
    scores[:, 1:][ids[:, 1:] == ids[:, :-1]] = -np.inf
    top = np.argpartition(-scores, k - 1, axis=1)[:, :k] if k < scores.shape[1] else np.argsort(-scores, axis=1)
    return np.take_along_axis(ids, top, 1), np.take_along_axis(scores, top, 1)


def improve(vectors: np.ndarray, graph: np.ndarray, nodes: np.ndarray, seed: int) -> np.ndarray:
    """Better neighbours for some nodes, from those of their neighbours."""
    rng = np.random.default_rng(seed)
    k = graph.shape[1]
    around = np.concatenate([graph, _reverse(graph, rng)], axis=1)
    out = np.empty((nodes.size, k), graph.dtype)
    for at in range(0, nodes.size, 128):
        own = nodes[at : at + 128]
        near = around[own]
        on = around[near[:, :, None], rng.integers(0, 2 * k, (own.size, 2 * k, STEPS_ON))]
        ids = np.concatenate([near, on.reshape(own.size, -1)], axis=1)
        scores = np.matmul(vectors[ids], vectors[own][:, :, None])[:, :, 0]
        scores[ids == own[:, None]] = -np.inf
        out[at : at + 128] = _best(ids, scores, k)[0]
    return out


def spread_nodes(vectors: np.ndarray, n: int) -> np.ndarray:
    """n nodes that lie far from each other: each next one is the farthest from those before it."""
    length = (vectors**2).sum(axis=1)
    picked = np.zeros(min(n, len(vectors)), np.int32)
    away = np.full(len(vectors), np.inf)
    for k in range(1, picked.size):
        last = picked[k - 1]
        away = np.minimum(away, length + length[last] - 2 * (vectors @ vectors[last]))
        away[last] = -np.inf
        picked[k] = away.argmax()
    return picked


def walk(vectors: np.ndarray, graph: np.ndarray, starts: np.ndarray, queries: np.ndarray, width: int, seed: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Greedy search from the best of the starts: for each query, the width best nodes met and their scores, best first.

    Tight groups of vectors have no links between them, so there must be a start in each.
    """
    rng = np.random.default_rng(seed)
    n, m = len(vectors), len(queries)
    width = min(width, starts.size)
    around = np.concatenate([graph, _reverse(graph, rng)], axis=1)
    ids, scores = _best(np.tile(starts, (m, 1)), queries @ vectors[starts].T, width)
    seen = np.zeros((m, n), bool)
    seen[:, starts] = True
    done = np.zeros((m, n), bool)
    rows = np.arange(m)
    while rows.size:
        # The best nodes of each query that weren't followed yet.
        waiting = np.where(done[rows[:, None], ids[rows]], -np.inf, scores[rows])
        lead = np.argpartition(-waiting, min(7, width - 1), axis=1)[:, :8]
        open_ = np.take_along_axis(waiting, lead, 1) > -np.inf
        more = open_.any(axis=1)
        rows, lead, open_ = rows[more], lead[more], open_[more]
        if not rows.size:
            break
        lead = np.take_along_axis(ids[rows], lead, 1)
        done[rows[:, None], lead] = True
        new = around[lead].reshape(rows.size, -1)
        old = seen[rows[:, None], new] | ~np.repeat(open_, around.shape[1], axis=1)
        seen[rows[:, None], new] = True
        found = np.matmul(vectors[new], queries[rows][:, :, None])[:, :, 0]
        found[old] = -np.inf
        ids[rows], scores[rows] = _best(np.concatenate([ids[rows], new], 1), np.concatenate([scores[rows], found], 1), width)
    order = np.argsort(-scores, axis=1)
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def neighbour_graph(shards: DataFrame, n_shards: int, rounds: int = ROUNDS) -> DataFrame:
    """Shards (shard, ids, vecs) with their neighbour graphs: shard, graph."""

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            graphs = []
            for shard, ids in zip(batch["shard"].to_pylist(), batch["ids"].to_pylist()):
                n = len(ids) // 8
                graphs.append(np.random.default_rng(shard).integers(0, n, (n, min(NEIGHBOURS, n)), np.int32).tobytes())
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(graphs, pa.binary())], ["shard", "graph"])

    schema = pa.schema([("shard", pa.int32()), ("part", pa.int32()), ("k", pa.int32()), ("graph", pa.binary())])

    def better(seed: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    n = len(row["ids"]) // 8
                    vecs = np.frombuffer(row["vecs"], np.float64).reshape(n, -1).astype(np.float32)
                    graph = np.frombuffer(row["graph"], np.int32).reshape(n, -1)
                    nodes = np.arange(n)[row["part"] :: PARTS]
                    found = improve(vecs, graph, nodes, seed * PARTS + row["part"]).astype(np.int32)
                    yield pa.RecordBatch.from_pylist([{"shard": row["shard"], "part": row["part"], "k": graph.shape[1], "graph": found.tobytes()}], schema)

        return run

    def merge(parts: pa.Table) -> pa.Table:
        own = {p["part"]: p["graph"] for p in parts.to_pylist()}
        k = parts["k"][0].as_py()
        graph = np.empty((sum(map(len, own.values())) // (4 * k), k), np.int32)
        for part, found in own.items():
            graph[part::PARTS] = np.frombuffer(found, np.int32).reshape(-1, k)
        return pa.table({"shard": parts["shard"][:1], "graph": pa.array([graph.tobytes()], pa.binary())})

    graph = shards.select("shard", "ids").mapInArrow(start, "shard int, graph binary")
    for seed in range(1, rounds + 1):
        parts = shards.join(graph, "shard").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
        found = parts.repartition(2 * PARTS * n_shards, "shard", "part").mapInArrow(better(seed), "shard int, part int, k int, graph binary")
        graph = found.groupBy("shard").applyInArrow(merge, "shard int, graph binary")
    return graph


def nearest_by_graph(vectors: DataFrame, queries: DataFrame, k: int, id_col: str = "vec_id", vector_col: str = "embedding", shard_rows: int = SHARD_ROWS, width: int = WIDTH) -> DataFrame:
    """About the k rows of vectors with the highest inner product to each query: query_id, rank, vec_id, score.

    Both tables have id_col and vector_col. Every vector is in the graph of one
    shard. A row is no answer to a query of its own id; ties go to the smaller id;
    with few candidates all are returned. Scores are exact, in double precision.
    Vectors that are null or zero or hold null or non-finite components take no
    part; others must all have one length. Repeated rows of one id count once.
    Other columns are ignored. A larger width
    finds more of the true neighbours and takes longer.
    """
    rows = first_copies(usable_vectors(vectors, id_col, vector_col, zero=False), k + 1)
    n_shards = rows.count() // shard_rows + 1
    asking = usable_vectors(queries, id_col, vector_col, zero=False)

    def pack(group: pa.Table) -> pa.Table:
        ids, vecs = matrix(group)
        return pa.table({"shard": group["shard"][:1], "ids": pa.array([ids.tobytes()], pa.binary()), "vecs": pa.array([vecs.tobytes()], pa.binary())})

    shards = stored(deal(rows, "shard", n_shards, "shard").groupBy("shard").applyInArrow(pack, "shard int, ids binary, vecs binary"), "vector-shards")

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = []
            for r in batch.to_pylist():
                vecs = np.frombuffer(r["vecs"], np.float64).reshape(len(r["ids"]) // 8, -1).astype(np.float32)
                index.append(pickle.dumps((r["ids"], r["vecs"], r["graph"], spread_nodes(vecs, max(STARTS, width, k + 1)))))
            yield pa.RecordBatch.from_arrays([batch["shard"], pa.array(index, pa.binary())], ["shard", "index"])

    graphs = shards.join(neighbour_graph(shards, n_shards), "shard").mapInArrow(join_up, "shard int, index binary")

    def open_graph(index: bytes):
        ids, vecs, graph, starts = pickle.loads(index)
        ids = np.frombuffer(ids, np.int64)
        vecs = np.frombuffer(vecs, np.float64).reshape(ids.size, -1)
        short, graph = vecs.astype(np.float32), np.frombuffer(graph, np.int32).reshape(ids.size, -1)

        def search(own: np.ndarray, asked: np.ndarray, kth: np.ndarray):
            rows, found, scores = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
            for at in range(0, own.size, 256):
                part = slice(at, at + 256)
                near, _ = walk(short, graph, starts, asked[part].astype(np.float32), max(width, k + 1))
                score = np.matmul(vecs[near], asked[part][:, :, None])[:, :, 0]
                score[ids[near] == own[part][:, None]] = -np.inf
                order = np.lexsort((ids[near], -score))[:, :k]
                score, near = np.take_along_axis(score, order, 1), np.take_along_axis(near, order, 1)
                row, place = np.nonzero(score > -np.inf)
                rows.append(row + at)
                found.append(ids[near[row, place]])
                scores.append(score[row, place])
            return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)

        return search

    everywhere = F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    return ranked(visit(stored(graphs, "graphs"), query_blocks(asking, asking.count()).withColumn("shard", everywhere), n_shards, k, open_graph), k)
