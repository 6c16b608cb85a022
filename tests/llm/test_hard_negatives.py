"""Mined negatives against a check of all rows."""

import numpy as np
import pytest

from terrapulse.llm.hard_negatives import MultiIndex, fit_codebook, mine_hard_negatives

SCHEMA = "id long, label long, vec array<double>, rank string, score string, windows string, index string"


def _rows(n=700):
    """Made-up vectors of whole numbers around a few centres, with many copies, so ties."""
    rng = np.random.default_rng(8)
    x = np.floor(6 * rng.normal(size=(12, 10)))[rng.integers(0, 12, n)] + rng.integers(-3, 4, (n, 10))
    x[100:160] = x[7]
    x[650:] = 0
    return [(k, int(rng.integers(0, 4)), v.tolist()) for k, v in enumerate(x)]


def _plain(rows, anchors, positives=5, negatives=10):
    ids, labels, x = (np.array(c) for c in zip(*rows))
    out = set()
    for q in anchors:
        at = np.flatnonzero(ids == q)[0]
        score = x @ x[at]
        order = np.lexsort((ids, -score))
        order = order[order != at]
        same = labels[order] == labels[at]
        for p in order[same][:positives]:
            fits = (30 * score[p] <= 100 * score[order]) & (100 * score[order] <= 90 * score[p]) & ~same
            out |= {(q, int(ids[p]), k, int(ids[n]), score[p], score[n]) for k, n in enumerate(order[fits][:negatives], 1)}
    return out


@pytest.mark.parametrize("shard_rows", [90, 10_000])
def test_negatives_equal_a_check_of_all_rows(spark, shard_rows):
    rows = _rows()
    df = spark.createDataFrame([(*r, "a", "b", "c", "d") for r in rows], SCHEMA)
    asked = [0, 7, 50, 101, 333, 660, 699]
    found = mine_hard_negatives(df, df.where(df.id.isin(asked)), shard_rows=shard_rows).collect()
    want = _plain(rows, asked)
    assert len(found) == len(want) > 0 and {tuple(r) for r in found} == want


def test_few_rows(spark):
    def mined(rows):
        df = spark.createDataFrame(rows, "id long, label long, vec array<double>")
        return sorted(tuple(r) for r in mine_hard_negatives(df, df).collect())

    assert mined([]) == [] and mined([(1, 1, [1.0])]) == []
    assert mined([(1, 1, [2.0, 0.0]), (2, 1, [2.0, 0.0]), (3, 2, [1.0, 5.0])]) == [(1, 2, 1, 3, 4.0, 2.0), (2, 1, 1, 3, 4.0, 2.0)]
    assert mined([(1, 1, [1.0]), (2, 2, [1.0])]) == []  # no positives


def test_cells_come_in_the_order_of_bounds_that_hold():
    rows = _rows()
    ids, labels, x = (np.array(c) for c in zip(*rows))
    index = MultiIndex(ids, labels, x, (fit_codebook(x[:, :5]), fit_codebook(x[:, 5:])))
    seen, last = 0, np.inf
    for bound, a, b in index.cells(x[3]):
        assert bound <= last and (index.vecs[a:b] @ x[3]).max() <= bound
        seen, last = seen + b - a, bound
    assert seen == len(rows)
    # A search for the best row leaves most cells out.
    scored = []
    monkey = index.cells
    index.cells = lambda anchor: (scored.append(c) or c for c in monkey(anchor))
    index.search(3, int(labels[3]), x[3], True, [(-np.inf, np.inf)], 1)
    assert len(scored) < 0.6 * sum(1 for _ in monkey(x[3]))
