"""Vector searches against brute force, and page rules against a plain reading of them."""

import re

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from terrapulse.llm import nn_graph
from terrapulse.llm.kd_search import exact_top_k
from terrapulse.llm.nn_graph import nearest_by_graph
from terrapulse.llm.url_filter import filter_urls, index_bytes

VECTORS = "vec_id long, embedding array<double>, rank string, score string, vec string"


def _rows(whole):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(900, 12))
    x = np.floor(6 * x) if whole else x / np.linalg.norm(x, axis=1, keepdims=True)
    x[100:300] = x[7]  # many copies, so ties
    return [(k, v.tolist(), "r", "s", "v") for k, v in enumerate(x)]


ODD = [(9000, None), (9001, [None] * 12), (9002, [float("nan")] * 12), (9003, [float("inf")] * 12), (9010, [0.0] * 12)]


def _brute(rows, asked, k):
    ids, x = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    out = {}
    for q in asked:
        score = x @ x[np.flatnonzero(ids == q)[0]]
        score[ids == q] = -np.inf
        out[q] = [(int(ids[j]), score[j]) for j in np.lexsort((ids, -score))[:k]]
    return out


def _found(df):
    out = {}
    for r in df.orderBy("query_id", "rank").collect():
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


@pytest.mark.parametrize("shard_rows", [100, 10_000])
def test_exact_top_k(spark, shard_rows):
    rows = _rows(whole=True)
    df = spark.createDataFrame(rows + [(k, v, None, None, None) for k, v in ODD], VECTORS)
    asked = [k for k in range(0, 900, 50)]
    want = _brute(rows + [(9010, [0.0] * 12)], asked, 5)
    assert _found(exact_top_k(df, df.where(df.vec_id.isin(asked + [9000, 9002])), 5, shard_rows=shard_rows)) == want


def test_small_and_empty_tables(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0], "", "", ""), (2, [0.5, 0.0], "", "", "")], VECTORS)
    for search in (exact_top_k, nearest_by_graph):
        assert _found(search(df, df, 5)) == {1: [(2, 0.5)], 2: [(1, 0.5)]}
        assert search(df.limit(0), df.limit(0), 5).count() == 0


def test_repeated_rows_and_mixed_lengths(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [0.5, 0.0]), (2, [0.5, 0.0]), (3, [1.0, 0.0])], "vec_id long, embedding array<double>")
    for search in (exact_top_k, nearest_by_graph):
        assert _found(search(df, df.where("vec_id = 1"), 2)) == {1: [(3, 1.0), (2, 0.5)]}
        with pytest.raises(ValueError, match="from 1 to 2 components"):
            search(df.union(spark.createDataFrame([(4, [1.0])], df.schema)), df, 2)


def _vectors(kind, n=16_384):
    """Made-up vectors of length one: random, or in 200 tight groups."""
    rng = np.random.default_rng(6)
    x = rng.normal(size=(n, 32))
    if kind == "grouped":
        x = rng.normal(size=(200, 32))[rng.integers(0, 200, n)] + 0.05 * x
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _recall(spark, x, shard_rows):
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(x)), "embedding": list(x)}))
    asked = list(range(0, len(x), 100))
    got = _found(nearest_by_graph(df, df.where("vec_id % 100 = 0"), 20, shard_rows=shard_rows))
    assert sorted(got) == asked and all(len(near) == 20 for near in got.values())
    scores = x[asked] @ x.T
    scores[np.arange(len(asked)), asked] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    return np.mean([len({v for v, _ in got[q]} & set(t.tolist())) / 20 for q, t in zip(asked, true)])


@pytest.mark.parametrize("kind, shard_rows", [("random", 20_000), ("grouped", 20_000), ("grouped", 5_000)])
def test_graph_search_recall(spark, kind, shard_rows):
    assert _recall(spark, _vectors(kind), shard_rows) >= 0.9


def test_recall_comes_from_the_graph(spark, monkeypatch):
    """Without any round of NN-descent the neighbours are random, and the walks miss most of what is near."""
    monkeypatch.setattr(nn_graph.neighbour_graph, "__defaults__", (0,))
    assert _recall(spark, _vectors("random"), 20_000) < 0.8


def test_page_rules(spark):
    rules = [("block", "net/"), ("allow", "example.net/en/"), ("block", "example.com/de"), ("allow", "org/fr/"), ("block", "xn--é.org")]
    urls = [None, "", "no scheme", "http://", "https://A.Example.NET/en/x?q#f", "http://example.net/EN/", "x://example.com/default",
            "http://notexample.com/de/", "http://b.org/fr/a://c.net/", "http://xn--é.org", "http://net", "http://net/", "http://a.net?x/", "http://..net/\n"]
    df = spark.createDataFrame([(k, u, "h", "r") for k, u in enumerate(urls)], "page_id long, url string, host string, rule string")
    got = {r.page_id: tuple(r)[1:] for r in filter_urls(df, rules).collect()}
    for k, url in enumerate(urls):
        m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
        fits = [(r, v) for v, r in rules if f".{host}".endswith("." + r.split("/")[0]) and path.startswith(r[len(r.split("/")[0]):])]
        assert got[k] == (host, path, *max(fits, key=lambda f: len(f[0]), default=(None, "allow"))), url
    assert filter_urls(df.limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(df, []).collect()} == {"allow"}


def test_strings_that_share_a_key_are_told_apart(monkeypatch, tmp_path):
    from terrapulse.llm.url_filter import RuleIndex

    monkeypatch.setattr(xxhash, "xxh64_intdigest", lambda s: 7)
    (tmp_path / "rules").write_bytes(index_bytes([("block", "a.com"), ("allow", "b.com/x")]))
    rules, verdicts = RuleIndex(str(tmp_path / "rules")).judge(["a.com", "b.com", "c.com"], ["/", "/x", "/"])
    assert rules == ["a.com", "b.com/x", None] and verdicts == ["block", "allow", "allow"]
