"""Dropped lines against a plain reading of the rule."""

import re

import pytest

from terrapulse.llm.line_dedup import kept_lines, repeated_line_bitmaps

A, B, C = "the same line in many texts", "another line that is repeated", "é" * 20
DOCS = "doc_id long, text string, id string, keep string, n_lines string, part string, h1 string"


def _key(line):
    return re.sub("[A-Z]", lambda c: c[0].lower(), line.strip(" \t\n\v\f\r"))


def _plain(rows, min_docs, min_chars):
    holders = {}
    for doc, text in rows:
        for line in (text or "").split("\n"):
            holders.setdefault(_key(line), set()).add(doc)
    top = lambda docs: max((d for d in docs if d is not None), default=None)
    goes = lambda doc, key: len(key) >= min_chars and len(holders[key]) >= min_docs and doc != top(holders[key])
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if not goes(doc, _key(x))]
        out.append((doc, "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=str)


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_lines_of_odd_texts(spark, partitions):
    rows = [
        (1, f"{A}\nown\n{B}"), (2, f"  {A.upper()}\t\r\n{B}\n"), (3, f"{A}\n{A}\nx\n{C}"), (4, f"{B}\n{C}\n{C[:-1]}É"), (5, f"{C}\n\n"),
        (6, None), (7, ""), (8, "\n"), (None, f"{A}\nno id"), (9, f" {A}"), (10, A[:19]), (11, A[:19]), (12, A[:19]),
        (20, "\n".join([B, *(f"line {k} of a long text, unlike others" for k in range(5000)), B, "end", A])),
        (1, f"{A}\nown\n{B}"), (1, "another text of the same id\n" + A),  # a repeated row, and a repeated id
    ]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    try:
        df = spark.createDataFrame([(*r, "a", "b", "c", "d", "e") for r in rows], DOCS)
        got = sorted((tuple(r) for r in kept_lines(df, repeated_line_bitmaps(df)).collect()), key=str)
        assert got == _plain(rows, 3, 20)
        assert kept_lines(df.limit(0), repeated_line_bitmaps(df.limit(0))).count() == 0
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_bitmaps_hold_no_text_and_only_documents_that_lose_lines(spark):
    df = spark.createDataFrame([(k, f"{A}\n{k}") for k in range(100)], "doc_id long, text string")
    rows = repeated_line_bitmaps(df).collect()
    assert sorted(r.id for r in rows) == list(range(99)) and {tuple(r.keep) for r in rows} == {(-2,)}


def test_the_main_path_stays_in_the_jvm(spark):
    df = spark.createDataFrame([(1, A)], "doc_id long, text string")
    plan = kept_lines(df, repeated_line_bitmaps(df))._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)
