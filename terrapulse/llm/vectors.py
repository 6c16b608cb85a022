"""Vectors packed into shards, and blocks of queries that visit them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Queries that search a shard together.
BLOCK_QUERIES = 1024
HITS = "hits array<struct<query_id: bigint, vec_id: bigint, score: double>>"
_BLOCK = "block int, ids binary, vecs binary, kth binary, " + HITS


def usable_vectors(vectors: DataFrame, id_col: str, vector_col: str, zero: bool) -> DataFrame:
    """id and vec (doubles) of the rows that take part in a search.

    Left out are vectors that are null or hold null, NaN or infinite components
    and, unless zero, those of zeros only. Repeated rows of one id count once;
    vectors of different lengths are an error.
    """
    vec = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vec.alias("vec"))
    fine = F.forall("vec", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.col("vec").isNotNull() & fine & F.col("id").isNotNull())
    if not zero:
        rows = rows.where(F.exists("vec", lambda x: x != 0))
    short, long = rows.agg(F.min(F.size("vec")), F.max(F.size("vec"))).first()
    if short != long:
        raise ValueError(f"vectors have from {short} to {long} components; all must have as many")
    # Dealt by vector, as first_copies needs them.
    return rows.repartition("vec").dropDuplicates(["id", "vec"])


def first_copies(rows: DataFrame, n: int) -> DataFrame:
    """The n smallest ids of each vector. A result of fewer than n rows that breaks ties by id can't hold any other copy."""
    order = Window.partitionBy("vec").orderBy("id")
    return rows.withColumn("_copy", F.row_number().over(order)).where(F.col("_copy") <= n).drop("_copy")


def matrix(table: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """ids and vectors of rows with columns id and vec."""
    ids, vec = table["id"].to_numpy(), table["vec"]
    if isinstance(vec, pa.ChunkedArray):
        vec = vec.combine_chunks()
    return ids, vec.flatten().to_numpy(zero_copy_only=False).reshape(len(ids), -1)


def deal(rows: DataFrame, name: str, n: int, salt: str) -> DataFrame:
    """A column that deals rows into n groups by id."""
    return rows.withColumn(name, F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int"))


def query_blocks(queries: DataFrame, n_queries: int) -> DataFrame:
    """Queries packed into blocks: block, ids, vecs, kth (no bound yet), hits (none yet)."""

    def pack(group: pa.Table) -> pa.Table:
        ids, vecs = matrix(group)
        order = np.argsort(ids, kind="stable")
        none = np.full(ids.size, -np.inf)
        row = {"block": group["block"][0].as_py(), "ids": ids[order].tobytes(), "vecs": vecs[order].tobytes(), "kth": none.tobytes(), "hits": []}
        return pa.Table.from_pylist([row], _SCHEMA)

    return deal(queries, "block", n_queries // BLOCK_QUERIES + 1, "block").groupBy("block").applyInArrow(pack, _BLOCK)


_SCHEMA = pa.schema(
    [
        ("block", pa.int32()),
        ("ids", pa.binary()),
        ("vecs", pa.binary()),
        ("kth", pa.binary()),
        ("hits", pa.list_(pa.struct([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))),
    ]
)

#: Opens a shard's index; the result finds (row of the query, vec_id, score) for ids, vectors and bounds.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def visit(shards: DataFrame, blocks: DataFrame, n_shards: int, k: int, open_shard: Callable[[bytes], Search]) -> DataFrame:
    """Searches shard (shard, index) for the blocks sent to it (with a column shard).

    Returns the blocks with their hits and, as kth, the k-th score of each
    query so far. A shard's index is moved once, whatever the number of blocks.
    """
    parts = 3 * n_shards
    pairs = blocks.drop("hits").repartition(parts, "shard").join(shards.repartition(parts, "shard"), "shard")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, search = None, None
        for batch in batches:
            for row in range(len(batch)):
                shard = batch["shard"][row].as_py()
                if shard != at:
                    at, search = shard, open_shard(batch["index"][row].as_py())
                ids = np.frombuffer(batch["ids"][row].as_buffer(), np.int64)
                vecs = np.frombuffer(batch["vecs"][row].as_buffer(), np.float64).reshape(ids.size, -1)
                kth = np.frombuffer(batch["kth"][row].as_buffer(), np.float64)
                query, found, score = search(ids, vecs, kth)
                order = np.lexsort((-score, query))
                place = np.arange(query.size) - np.searchsorted(query[order], query[order])
                last = order[place == k - 1]
                kth = kth.copy()
                kth[query[last]] = np.maximum(kth[query[last]], score[last])
                hits = pa.StructArray.from_arrays([pa.array(ids[query]), pa.array(found), pa.array(score)], ["query_id", "vec_id", "score"])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["block"][row : row + 1],
                        batch["ids"][row : row + 1],
                        batch["vecs"][row : row + 1],
                        pa.array([kth.tobytes()], pa.binary()),
                        pa.ListArray.from_arrays(pa.array([0, len(hits)], pa.int32()), hits),
                    ],
                    _SCHEMA.names,
                )

    return pairs.select("shard", "index", "block", "ids", "vecs", "kth").mapInArrow(run, _BLOCK)


def ranked(visits: DataFrame, k: int) -> DataFrame:
    """The k best hits of each query over all shards: query_id, rank, vec_id, score; ties to the smaller vec_id."""
    hits = visits.select(F.explode("hits").alias("h")).select("h.*")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    best = hits.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.select("query_id", "rank", "vec_id", "score")
