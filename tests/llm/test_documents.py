"""Text operators against brute force, the tokenizers' own libraries and held-out rows.

All texts here are made up for the tests.
"""

import os
import random
import re
from array import array

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from terrapulse.llm.language_id import fit_languages, identify_language
from terrapulse.llm.packing import pack_documents, plan_sequences
from terrapulse.llm.piece_encoding import PieceEncoder, encode_pieces
from terrapulse.llm.queries import tokenizer_file
from terrapulse.llm.simhash import simhash_groups
from terrapulse.llm.substring_dedup import remove_repeated_passages
from terrapulse.llm.token_cache import SpacedEncoder
from terrapulse.llm.token_counts import count_tokens, token_counts
from terrapulse.llm.toxicity import fit_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, lang string, score string, length string, ids string, ends string"
needs_tokenizers = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def _texts(seed=1, n=60):
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["É", "ß!", "日本"]
    passage = [rng.choice(words) for _ in range(30)]
    out = [None, "", " \n\t", "one", "One", "x " * 50, "a" * 9000]
    for _ in range(n):
        text = [rng.choice(words) for _ in range(rng.randrange(80))]
        if rng.random() < 0.4:
            at = rng.randrange(len(text) + 1)
            text[at:at] = passage[rng.randrange(8):]
        out.append(rng.choice(" \n").join(text))
    return out + out[-9:] + [t.upper() for t in out[-5:]]


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with nulls, repeats and columns whose names results use too."""
    rows = [(k * 3, t, None, "s", "l", "i", "e") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("window, base, chunk", [(20, 10, 1 << 20), (20, 5, 2000), (7, 2, 3000)])
def test_repeated_passages_match_brute_force(docs, empty, window, base, chunk):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in
           remove_repeated_passages(docs, window_words=window, base_words=base, chunk_bytes=chunk).collect()}
    seen, want = set(), {}
    for r in docs.orderBy("doc_id").collect():
        words = _words(r.text)
        gone = [False] * len(words)
        for k in range(len(words) - window + 1):
            if (w := tuple(words[k : k + window])) in seen:
                gone[k : k + window] = [True] * window
            seen.add(w)
        want[r.doc_id] = (len(words), sum(gone), " ".join(w for w, g in zip(words, gone) if not g))
    assert got == want and sum(w[1] for w in want.values()) > 0
    assert remove_repeated_passages(empty).count() == 0


@pytest.mark.parametrize("bits, group", [(2, 50_000), (6, 4)])
def test_simhash_groups_match_brute_force(docs, empty, bits, group):
    rows = docs.orderBy("doc_id").collect()

    def fingerprint(text):
        words = _words(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        if not words:
            return 0
        parts = [" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))]
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [fingerprint(r.text) for r in rows]
    root = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= bits:
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = [new if x == old else x for x in root]
    want = {r.doc_id: (p, rows[c].doc_id) for r, p, c in zip(rows, prints, root)}
    got = {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in simhash_groups(docs, max_bits=bits, group_rows=group).collect()}
    assert got == want
    assert simhash_groups(empty).count() == 0


@needs_tokenizers
def test_pieces_equal_the_library(docs, empty):
    model = tokenizer_file("piece_bpe_32k.model")
    library = PieceEncoder(model).library
    for r in encode_pieces(docs, model).join(docs.select("doc_id", "text"), "doc_id").collect():
        ids = [library.bos_id(), *library.encode(r.text or ""), library.eos_id()]
        assert array("I", bytes(r.ids)).tolist() == ids and r.decoded == library.decode(ids)
    encoder, rng = PieceEncoder(model), random.Random(2)
    for _ in range(2000):
        text = "".join(rng.choice(" \n\taeéßinthser.,01▁日") for _ in range(rng.randrange(30)))
        assert array("I", encoder.encode(text)).tolist()[1:-1] == library.encode(text)
    assert encode_pieces(empty, model).count() == 0


@needs_tokenizers
def test_token_counts_equal_the_library(docs, empty):
    definition = tokenizer_file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(definition)
    for r in token_counts(docs, definition, limit=40, chunk_chars=300).join(docs.select("doc_id", "text"), "doc_id").collect():
        n = len(library.encode(r.text or "", add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len((r.text or "").encode()), n > 40)
    encoder = SpacedEncoder(definition)
    for text in ("no_gap" * 900, " " * 3000, "a  b\n\n c " * 300, "x<|endoftext|>y " * 99, "\xa0 a\x1c b " * 200):
        for chunk in (50, 700):
            assert count_tokens(text, encoder, chunk, 8) == len(library.encode(text, add_special_tokens=False))
    assert token_counts(empty, definition).count() == 0


@needs_tokenizers
def test_packed_sequences_hold_every_token_once(docs, empty):
    definition, capacity = tokenizer_file("word_bpe_49k.json").decode(), 64
    rows = pack_documents(docs, definition, 1, capacity).orderBy("doc_id", "piece").collect()
    library, whole = Tokenizer.from_str(definition), {}
    for r in rows:
        assert len(r.ids) == 4 * r.length <= 4 * capacity and r.start == len(whole.get(r.doc_id, b"")) // 4
        whole[r.doc_id] = whole.get(r.doc_id, b"") + bytes(r.ids)
    for r in docs.collect():
        assert array("I", whole[r.doc_id]).tolist() == [*library.encode(r.text or "", add_special_tokens=False).ids, 1]
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= capacity and len(filled) <= 1.1 * sum(filled.values()) / capacity + 1
    assert pack_documents(empty, definition, 1).count() == 0


def test_plans_place_every_piece(spark):
    rng = np.random.default_rng(3)
    for capacity, n in ((10, 60), (4096, 3000), (7, 1)):
        counts = dict(zip(*(x.tolist() for x in np.unique(rng.integers(1, capacity + 1, n), return_counts=True))))
        filled, placed = {}, {}
        for length, first, pieces, sequence, offset in plan_sequences(counts, capacity):
            assert first == placed.get(length, 0)
            placed[length] = first + pieces
            for s in range(sequence, sequence + pieces):
                assert filled.get(s, 0) == offset
                filled[s] = offset + length
        assert placed == counts and max(filled.values()) <= capacity


def test_languages_of_held_out_rows(spark, data_root, docs, empty):
    rows = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_languages(rows, ~held)
    right, n = identify_language(rows.where(held), model, keep=("lang",)).agg(F.count_if(F.col("lang") == F.col("lang_pred")), F.count("*")).first()
    assert right >= 0.97 * n
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_language(docs, model).collect()}
    assert found[0] == found[3] == found[6] == ("und", 0.0) and all(0 <= s <= 1 for _, s in found.values())
    assert fit_languages(empty) is None and identify_language(empty, None).count() == 0


def test_toxicity_of_held_out_rows(spark, data_root, docs, empty):
    rows = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet")
    held = F.pmod("doc_id", F.lit(4)) == 0
    model = fit_toxicity(rows, labels, ~held)
    scored = score_toxicity(rows.where(held), model).join(labels, "doc_id")
    rates = {r.toxic: r.share for r in scored.groupBy("toxic").agg(F.avg("predicted").alias("share")).collect()}
    assert rates[1] > 0.75 and rates[0] < 0.03
    assert all(0 <= r.score <= 1 for r in score_toxicity(docs, model).collect())
    assert {r.predicted for r in score_toxicity(docs, fit_toxicity(empty, labels)).collect()} == {0}
