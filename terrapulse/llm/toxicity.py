"""Toxicity of whole texts, learned from confirmed examples and unlabelled text.

Only toxic examples are confirmed; any other text may be toxic too. With the
share of toxic texts (the class prior) known, the risk on clean texts is
estimated as that of all unlabelled texts taken as clean, less the part that
toxic ones among them cause. That difference can't be negative; where a
classifier pushes it below zero it has begun to learn the sample by heart,
and the step is taken back (non-negative positive-unlabelled learning).

A text is seen as the set of its words and of their beginnings, by hash, as a
vector of length one, so that long texts don't add up weak signs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from terrapulse.llm.memory import frugal
from terrapulse.llm.sampling import about
from terrapulse.llm.schema import extended
from terrapulse.llm.store import stored
from terrapulse.llm.words import hash_words, mix, slices, text_bytes, word_spans

#: Texts that the classifier is fitted on: confirmed toxic ones, and unlabelled ones.
POSITIVES, UNLABELLED = 2_000, 8_000
#: Bytes of a word's beginnings that are features by themselves.
BEGINNINGS = (4, 5)
#: Share of the toxic examples that must have a feature.
LEAST_SHARE = 0.01
THRESHOLD = 0.7

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LETTER = np.zeros(256, bool)
_LETTER[[*range(97, 123), *range(128, 256)]] = True


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the features in texts, and the number of the text that each is in; repeats included."""
    raw, at = text_bytes(texts)
    raw = _LOWER[raw]
    starts, ends, n = word_spans(raw, at, _LETTER)
    doc = np.repeat(np.arange(n.size), n)
    found, docs = [hash_words(raw, starts, ends)], [doc]
    for size in BEGINNINGS:
        long = ends - starts > size
        h = hash_words(raw, starts[long], starts[long] + size)
        found.append(mix(h, np.full(h.size, size, np.uint64)))
        docs.append(doc[long])
    return np.concatenate(found).view(np.int64), np.concatenate(docs)


@dataclass
class ToxicityModel:
    """A linear classifier: sorted feature hashes, their weights, and the bias."""

    feature: np.ndarray
    weight: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Chance that each text is toxic; an empty or null one gets that of a text without known features."""
        total = np.full(len(texts), self.bias)
        if self.feature.size:
            h, doc = features(texts)
            at = np.minimum(np.searchsorted(self.feature, h), self.feature.size - 1)
            hit = self.feature[at] == h
            pairs = np.unique(doc[hit] * self.feature.size + at[hit])
            doc = pairs // self.feature.size
            sums = np.bincount(doc, self.weight[pairs % self.feature.size], len(texts))
            total += sums / np.sqrt(np.maximum(np.bincount(doc, minlength=len(texts)), 1))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def train(x_pos: np.ndarray, x_all: np.ndarray, prior: float, steps: int = 1500, rate: float = 0.1, shrink: float = 1e-6) -> tuple[np.ndarray, float]:
    """Weights and bias of a logistic classifier by the non-negative risk of positive and unlabelled rows."""
    w = np.zeros(x_pos.shape[1] + 1)
    w[-1] = np.log(prior / (1 - prior))
    x_pos, x_all = (np.hstack([x, np.ones((len(x), 1))]) for x in (x_pos, x_all))
    m, v = np.zeros_like(w), np.zeros_like(w)

    def sigmoid(s):
        return 1 / (1 + np.exp(-np.clip(s, -50, 50)))

    for step in range(1, steps + 1):
        s_pos, s_all = x_pos @ w, x_all @ w
        clean_risk = np.logaddexp(0, s_all).mean() - prior * np.logaddexp(0, s_pos).mean()
        clean = sigmoid(s_all) @ x_all / len(x_all) - prior * (sigmoid(s_pos) @ x_pos) / len(x_pos)
        toxic = -prior * (sigmoid(-s_pos) @ x_pos) / len(x_pos)
        g = toxic + clean if clean_risk >= 0 else -clean
        g[:-1] += shrink * w[:-1]
        m, v = 0.9 * m + 0.1 * g, 0.999 * v + 0.001 * g * g
        w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    training: Column | None = None,
    prior: float | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    positives: int = POSITIVES,
    unlabelled: int = UNLABELLED,
) -> ToxicityModel:
    """A classifier from about so many toxic examples and unlabelled texts.

    labels holds id_col and label_col, 1 for toxic; training picks the
    documents to learn from, by columns of docs. prior is the share of toxic
    texts among all; if None, their share among the labelled ones. Without toxic
    examples every text scores 0.
    """
    if prior is not None and not 0 < prior < 1:
        raise ValueError(f"the share of toxic texts must lie between 0 and 1, not at {prior}")
    learn = F.lit(True) if training is None else training
    texts = docs.where(learn).select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    marked = labels.where(F.col(label_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(F.max(label_col).alias("label"))
    marked = texts.select("id").distinct().join(marked, "id")
    n_marked, n_toxic = marked.agg(F.count("*"), F.count_if(F.col("label") == 1)).first()
    n_texts = texts.count()
    if not n_toxic:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -500.0)
    if prior is None:
        prior = n_toxic / (n_marked + 1)  # less than 1, even if all are toxic
    chosen = marked.where((F.col("label") == 1) & about(positives, n_toxic, "id")).select("id")
    # The chosen ids are about as many as positives, so they go to the texts and not the texts to them.
    toxic = stored(texts.join(F.broadcast(chosen), "id").select("text"), "toxic-examples")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch[0]):
                h, doc = features(batch[0][part])
                order = np.lexsort((doc, h))
                h, doc = h[order], doc[order]
                new = np.append(True, (np.diff(h) != 0) | (np.diff(doc) != 0))[: h.size]
                found, n = np.unique(h[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(n)], ["feature", "n"])

    often = toxic.mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))
    least = max(2, LEAST_SHARE * min(positives, n_toxic))
    known = np.sort(often.where(F.col("n") >= least).select("feature").toArrow()["feature"].to_numpy())

    def present(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch[0]):
                h, doc = features(batch[0][part])
                at = np.minimum(np.searchsorted(known, h), max(known.size - 1, 0))
                hit = known[at] == h if known.size else np.zeros(h.size, bool)
                pairs = np.unique(doc[hit] * known.size + at[hit])
                cut = np.searchsorted(pairs, np.arange(part.stop - part.start + 1) * known.size)
                own = (pairs % max(known.size, 1)).astype("<i4")
                yield pa.RecordBatch.from_arrays([pa.array([own[a:b].tobytes() for a, b in zip(cut, cut[1:])], pa.binary())], ["has"])

    sample = texts.where(about(unlabelled, n_texts, "id")).select("text")
    seen = [[np.frombuffer(x, "<i4") for x in rows.mapInArrow(present, "has binary").toArrow()["has"].to_pylist()] for rows in (toxic, sample)]
    share = [np.bincount(np.concatenate([*x, np.zeros(0, "<i4")]), minlength=known.size) / max(len(x), 1) for x in seen]
    # What speaks for toxicity: most texts with it are toxic by the class prior, give or take one standard error.
    error = [np.sqrt(s / max(len(x), 1)) for s, x in zip(share, seen)]
    telling = np.flatnonzero(2 * prior * (share[0] - error[0]) > share[1] - error[1])
    column = np.full(known.size, -1)
    column[telling] = np.arange(telling.size)
    tables = []
    for rows in seen:
        x = np.zeros((len(rows), telling.size))
        for k, has in enumerate(rows):
            x[k, column[has][column[has] >= 0]] = 1
        tables.append(x / np.sqrt(np.maximum(x.sum(axis=1, keepdims=True), 1)))
    if not len(tables[0]) or not len(tables[1]):
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -500.0)
    weight, bias = train(*tables, prior)
    return ToxicityModel(known[telling], weight, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text", keep: tuple[str, ...] = (), threshold: float = THRESHOLD) -> DataFrame:
    """Toxicity of every whole text: id_col, columns named in keep, score from 0 to 1, predicted (1 from threshold on).

    A null or empty text is scored like one without any telling word. Rows keep
    their number; other columns are ignored.
    """
    columns = list(dict.fromkeys([id_col, *keep]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["_text"]
            score = np.concatenate([np.zeros(0), *(model.scores(texts[part]) for part in slices(texts))])
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(score)], [*columns, "score"])

    schema = extended(docs.select(*columns), "score double")
    scored = docs.select(*columns, F.col(text_col).cast("string").alias("_text")).mapInArrow(frugal(run), schema)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
