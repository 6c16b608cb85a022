"""Near words and spellings against a check of every pair."""

import random
import re
import zlib
from collections import Counter

from terrapulse.llm import spelling
from terrapulse.llm.spelling import drop_letter, frequent_grams, near_words, spelling_groups, word_counts


def _apart(a, b):
    """Edit distance by its definition."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def _words(n=500, letters="abé", size=(5, 9), seed=3):
    """Made-up words over few letters, so that many are near each other."""
    rng = random.Random(seed)
    return {"".join(rng.choice(letters) for _ in range(rng.randint(*size))): rng.randint(3, 40) for _ in range(n)}


def _plain(words):
    near = {a: [b for b in words if abs(len(a) - len(b)) < 2 and _apart(a, b) == 1] for a in words}
    best = {a: min(near[a], key=lambda b: (-words[b], b), default=None) for a in words}
    form = {a: b if b and words[b] >= 2 * words[a] else None for a, b in best.items()}

    def root(a):
        return root(form[a]) if form[a] else a

    return {(a, form[a], root(a), n, len(near[a]), words.get(form[a])) for a, n in words.items()}


def test_groups_equal_a_check_of_all_pairs(spark, monkeypatch):
    words = _words() | {"zzzzz": 3, "yyyyyy": 9}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    want = _plain(words)
    for frequent in (48, 4, 0):  # from few long keys to none but those of both sides
        monkeypatch.setattr(spelling, "FREQUENT", frequent)
        rows = spelling_groups(df).collect()
        assert len(rows) == len(words) and {tuple(r) for r in rows} == want
    assert spelling_groups(df.limit(0)).count() == 0


def test_lists_stay_short(spark):
    """Thousands of words with the same ending: no gram that stands alone is shared by more than the bound."""
    words = {f"{w}tion": 3 for w in _words(4000, "abcdefghij", (4, 5))}
    df = spark.createDataFrame(list(words.items()), "word string, n long")
    frequent = frequent_grams(df)
    lists = Counter(k for w in words for k in spelling.word_keys(w, frequent))
    assert max(lists.values()) <= spelling.FREQUENT and "<tion" not in lists
    some = sorted(words)[:30]
    found = near_words(df)
    assert found.where(found.word.isin(some)).count() == sum(_apart(a, b) == 1 for a in some for b in words)


def test_words_of_odd_texts(spark):
    texts = [None, "", "Hello hello HELLO wörld Wörld WÖRLD wörld-wide x×y÷z aaaaa1aaaaa_aaaaa", "hello " * 2000, "hello", "hello"]
    df = spark.createDataFrame([(k % 5, t, "w", 1) for k, t in enumerate(texts)], "doc_id long, text string, word string, n long")
    want = Counter()
    for k, text in enumerate(texts):
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = re.sub("[A-Z]", lambda c: c[0].lower(), run)
            h = zlib.crc32(f"{k % 5}:{word}".encode())
            want[word if h % 3 else word[: h % len(word)] + word[h % len(word) + 1 :]] += 1
    got = {r.word: r.n for r in word_counts(df, lambda doc, word: drop_letter(doc, word, 3)).collect()}
    assert got == {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    assert word_counts(df.limit(0)).count() == 0
