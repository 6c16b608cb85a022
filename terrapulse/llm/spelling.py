"""Words that differ by one letter, grouped under their most frequent spelling.

Near words are found by variable-length grams. A gram is a beginning or an
ending of a word, as long as it must be to be rare: a dictionary that is pruned
by frequency knows the beginnings and endings that too many words share, and
those are extended letter by letter. One edit can't reach a word's first gram if
it comes after it, nor its last gram if it comes before. So at every place where
a word may be edited, at least one of three things is the same in both words:
the first gram, the last gram, or, where the edit would hit both of them, all
that is left of the place together with all that is right of it. Words are
listed by these and the lists merged, and what they bring together is verified.
No list grows with the number of words: rare grams are rare, and words that
agree but for one place differ in one letter there.

The dictionary is a bit set of fixed size in which different grams may fall
together. That makes some rare ones look frequent, which costs a longer key but
loses nothing.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.store import stored
from terrapulse.llm.words import slices

#: Bits of the dictionary, and the number of words from which a gram is frequent.
DICTIONARY_BITS = 1 << 23
FREQUENT = 48
#: Different words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
_BITMAP_BITS = 32_768

LETTERS = "A-Za-zÀ-ÿ"


def word_counts(docs: DataFrame, spell: Callable[[object, str], str] = lambda doc, word: word, min_chars: int = 5, min_count: int = 3,
                id_col: str = "doc_id", text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """Words of whole texts and how often they occur: word, n.

    A word is a longest run of letters with A-Z lower-cased. spell gets the
    document's id and a word and returns the word to count instead. Shorter and
    rarer words are left out. A null text has no words.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find, total = re.compile(f"[{letters}]+").findall, Counter()

        def counted() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(total.keys(), pa.string()), pa.array(total.values(), pa.int64())], ["word", "n"])
            total.clear()
            return out

        for batch in batches:
            for part in slices(batch["text"]):
                rows = batch.slice(part.start, part.stop - part.start)
                for doc, text in zip(rows["id"].to_pylist(), rows["text"].to_pylist()):
                    # Lower-casing bytes changes A-Z only.
                    for word, n in Counter(find((text or "").encode().lower().decode())).items():
                        word = spell(doc, word)
                        if len(word) >= min_chars:
                            total[word] += n
                    if len(total) > COUNTED_WORDS:
                        yield counted()
        yield counted()

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def drop_letter(doc: object, word: str, one_in: int = 97) -> str:
    """The word with a letter missing in one of one_in documents and words, picked by a hash of both."""
    h = zlib.crc32(f"{doc}:{word}".encode())
    return word if h % one_in else word[: h % len(word)] + word[h % len(word) + 1 :]


def _slot(gram: str, at_end: bool) -> int:
    return zlib.crc32(gram.encode(), at_end) % DICTIONARY_BITS


def frequent_grams(words: DataFrame) -> bytes:
    """The dictionary: a bit for every slot whose beginnings or endings more than FREQUENT words have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [_slot(g, e) for w in batch["word"].to_pylist() for k in range(len(w)) for g, e in ((w[: k + 1], False), (w[k:], True))]
            found, n = np.unique(np.array(grams, np.int64), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["slot", "n"])

    slots = words.select("word").mapInArrow(run, "slot bigint, n bigint").groupBy("slot").agg(F.sum("n").alias("n")).where(F.col("n") > FREQUENT)
    # One bitmap of 4 KB for each 32768 slots: their number is fixed.
    maps = slots.groupBy(F.floor(F.col("slot") / _BITMAP_BITS).alias("k")).agg(F.bitmap_construct_agg(F.col("slot") % _BITMAP_BITS).alias("bits"))
    found = np.zeros((DICTIONARY_BITS // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for row in maps.toLocalIterator():
        found[row.k] = np.frombuffer(row.bits, np.uint8)
    return found.tobytes()


def word_keys(word: str, frequent: bytes) -> list[str]:
    """What near words have in common with a word: its first gram, its last gram, and both sides of places in between."""
    size = len(word)

    def rare(gram: str, at_end: bool) -> bool:
        slot = _slot(gram, at_end)
        return not frequent[slot >> 3] >> (slot & 7) & 1

    # Where the first gram ends and the last one begins.
    first = next((k for k in range(1, size + 1) if rare(word[:k], False)), size + 1)
    last = next((k for k in range(size - 1, -1, -1) if rare(word[k:], True)), -1)
    keys = []
    if first <= size:
        keys.append(f"{word[:first]}>")
    if last >= 0:
        keys.append(f"<{word[last:]}")
    # A place at k is reached by neither if the first gram ends at k or before, or the last begins after it.
    for k in range(size + 1):
        if k < first:
            if k < size and k + 1 > last:
                keys.append(f"{word[:k]}|{word[k + 1:]}")  # the letter at k is replaced or deleted
            if k > last:
                keys.append(f"{word[:k]}|{word[k:]}")  # a letter is inserted at k
    return keys


def _near(a: Column, b: Column) -> Column:
    """Whether two different words are one insertion, deletion or replacement apart."""
    return F.levenshtein(a, b, 1) == 1


def near_words(words: DataFrame) -> DataFrame:
    """All ordered pairs of words one edit apart: word, near and its n."""
    frequent = frequent_grams(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [word_keys(w, frequent) for w in batch["word"].to_pylist()]
            own = np.repeat(np.arange(len(batch)), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array([x for k in keys for x in k], pa.string()), batch["word"].take(pa.array(own)), batch["n"].take(pa.array(own))], ["key", "word", "n"])

    listed = words.select("word", "n").mapInArrow(run, "key string, word string, n bigint")
    lists = listed.groupBy("key").agg(F.collect_list(F.struct("word", "n")).alias("list")).where(F.size("list") > 1)
    pairs = lists.select("list", F.explode("list").alias("a")).select("a", F.explode("list").alias("b"))
    return pairs.where(_near(F.col("a.word"), F.col("b.word"))).select(F.col("a.word").alias("word"), F.col("b.word").alias("near"), F.col("b.n").alias("n")).distinct()


def spelling_groups(words: DataFrame, times: int = 2) -> DataFrame:
    """For each word (word, n) its near words and the spelling it belongs to: word, form, root, n, n_near, form_n.

    form is the most frequent word one edit away, the first in code-point order
    of equals, if it is at least times as frequent as the word; else null. root is
    where following forms ends, the word itself if it has none. words holds each
    word once; an empty table gives an empty result.
    """
    words = stored(words.select("word", "n"), "words")
    found = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), "near")).alias("best"))
    rows = words.join(found, "word", "left").withColumn("form_n", -F.col("best.less"))
    leads = F.col("form_n") >= times * F.col("n")
    rows = rows.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(leads, F.col("best.near")).alias("form"), F.when(leads, F.col("form_n")).alias("form_n"))
    rows = stored(rows, "word-forms")

    # Every step of a chain at least doubles n, so its length is the logarithm of the largest n, and the
    # number of rounds, each of which doubles the steps taken, the logarithm of that.
    roots = rows.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return rows.join(roots.drop("moved"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
