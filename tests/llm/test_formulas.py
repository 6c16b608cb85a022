"""Language costs, the toxicity risk and sequence plans against plain versions of their definitions."""

import math
import random
from collections import Counter, defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa

from terrapulse.llm import language_id
from terrapulse.llm.language_id import fit_languages
from terrapulse.llm.packing import plan_sequences
from terrapulse.llm.toxicity import train


def test_code_lengths_follow_the_escape_rule(spark, monkeypatch):
    """Made-up texts of two languages; a text's bits are worked out context by context."""
    texts = {"a": ["banana bandana", "an ant"], "b": ["kirkkoko", "ikkuna kukka"]}
    rows = [(k, t, lang) for k, (lang, t) in enumerate((lang, t) for lang, ts in texts.items() for t in ts)]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))

    def bits(text, lang):
        counts = defaultdict(Counter)
        for t in texts[lang]:
            t = "   " + t
            for k in range(3, len(t)):
                for order in range(4):
                    counts[t[k - order : k]][t[k]] += 1

        def chance(context, letter):
            seen = counts[context]
            shorter = chance(context[1:], letter) if context else 1 / 256
            if not seen:
                return shorter
            whole = sum(seen.values()) + len(seen)
            return seen[letter] / whole if letter in seen else len(seen) / whole * shorter

        t = "   " + text
        return sum(-math.log2(chance(t[k - 3 : k], t[k])) for k in range(3, len(t)))

    coded = ["banana", "kukka ja banaani", "", "x", "an ant kirkko" * 20]
    wanted = [[bits(text, lang) for lang in model.languages] for text in coded]
    assert np.allclose(model.code_lengths(pa.array(coded)), wanted, rtol=1e-4)
    monkeypatch.setattr(language_id, "PIECE_BYTES", 7)
    assert np.allclose(model.code_lengths(pa.array(coded)), wanted, rtol=1e-4)


def test_many_languages_keep_all_contexts(spark):
    """Made-up languages of random words: each one's costs are the same alone and beside 59 others."""
    rng = random.Random(2)
    rows = [(k, " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(400)), f"x{k:02}") for k in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    texts = pa.array([text for _, text, _ in rows[:3]])
    alone = fit_languages(docs.where("doc_id = 0")).code_lengths(texts)[:, 0]
    together = fit_languages(docs).code_lengths(texts)
    assert together.shape == (3, 60) and np.allclose(together[:, 0], alone) and together.argmin(axis=1).tolist() == [0, 1, 2]


def test_training_lowers_the_corrected_risk():
    """Made-up features: with a third of the unlabelled rows toxic, the weights come near the least risk found by trying."""
    rng = np.random.default_rng(1)
    toxic, clean = (rng.random((n, 2)) < p for n, p in ((300, (0.8, 0.3)), (600, (0.1, 0.3))))
    known, rest = toxic[:150].astype(float), np.vstack([toxic[150:], clean[:300]]).astype(float)
    prior = 1 / 3

    def risk(w0, w1, bias):
        s_known, s_rest = known @ [w0, w1] + bias, rest @ [w0, w1] + bias
        return prior * np.logaddexp(0, -s_known).mean() + max(0, np.logaddexp(0, s_rest).mean() - prior * np.logaddexp(0, s_known).mean())

    weight, bias = train(known, rest, prior)
    tried = min(risk(a, b, c) for a in np.arange(0, 8, 0.5) for b in np.arange(-2, 2.5, 0.5) for c in np.arange(-6, 1, 0.5))
    assert risk(*weight, bias) <= tried + 0.02 and weight[0] > 2 > abs(weight[1])


def test_small_plans_need_no_more_sequences_than_the_best_by_more_than_one():
    @lru_cache(None)
    def best(pieces, rooms):
        if not pieces:
            return len(rooms)
        first, rest = pieces[0], pieces[1:]
        put = {tuple(sorted((*rooms[:k], room - first, *rooms[k + 1 :]))) for k, room in enumerate(rooms) if room >= first}
        return min(best(rest, rooms) for rooms in put | {tuple(sorted((*rooms, 10 - first)))})

    rng, exact = random.Random(4), 0
    for _ in range(60):
        pieces = tuple(sorted((rng.randint(1, 10) for _ in range(rng.randint(1, 7))), reverse=True))
        used = max(first + n for _, _, n, first, _ in plan_sequences(Counter(pieces), 10))
        assert used <= best(pieces, ()) + 1
        exact += used == best(pieces, ())
    assert exact >= 57
