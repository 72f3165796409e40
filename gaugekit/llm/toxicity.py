"""Toxicity scores from bags of character n-grams.

A word is the mean of the embeddings of its character n-grams, so a misspelling or a new form of a
known insult lands near it. The words of a short span are averaged and a linear softmax tells toxic
from clean. A document is as toxic as its worst span, so a remark in a long text is not diluted.
Embeddings and softmax are trained together in numpy on a bounded labelled sample. Labels are
given per document; each round of training takes the worst span of each toxic document as its
example, and random and worst spans of clean ones as counter-examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm import text_arrays as ta
from gaugekit.llm.labels import in_fold, labelled_sample

#: Labelled documents of each class that training uses at most.
SAMPLE_PER_CLASS = 2_500
SPAN_WORDS = 5
NGRAMS = (3, 4, 5)
BUCKET_BITS = 18
DIMENSIONS = 8
ROUNDS = 16
#: In the first rounds any span of a toxic document serves as an example, later its worst one.
RANDOM_ROUNDS = 4
RATE = 0.3
INITIAL = 0.01
THRESHOLD = 0.7

_NGRAM_BASE = np.uint32(0x85EBCA6B)
_BUCKET_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class ToxicityModel:
    """weight: each n-gram bucket's part of the logit (its embedding times the softmax difference)."""

    weight: np.ndarray
    slope: float
    intercept: float
    empty_score: float


def _marked(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Folded code points of all words with one 0 before, between and after them; words of each text."""
    codes, inside = ta.fold(ta.code_points("\n".join(texts)))
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate([[0], np.searchsorted(np.flatnonzero(first), ends)])
    after = np.zeros_like(inside)
    after[1:] = inside[:-1] & ~inside[1:]
    kept = np.where(inside, codes + np.uint32(1), np.uint32(0))[inside | after]
    tail = [0] if len(inside) and inside[-1] else []
    return np.concatenate([[0], kept, tail]).astype(np.uint32), bounds


def _ngrams(marked: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Where each word begins in marked, how many n-grams it has, and bucket and validity by n-gram start."""
    zeros = np.flatnonzero(marked == 0)
    starts, lengths = zeros[:-1], np.diff(zeros)
    left = np.repeat(zeros[1:].astype(np.int32), lengths)
    left -= np.arange(len(marked) - 1, dtype=np.int32)
    padded = np.concatenate([marked, np.zeros(max(NGRAMS), np.uint32)])
    rolled = np.zeros(len(left), np.uint32)
    found, counts = [], np.zeros(len(starts), np.int64)
    for j in range(max(NGRAMS)):
        rolled *= _NGRAM_BASE
        rolled += padded[j : j + len(left)]
        if (n := j + 1) in NGRAMS:
            buckets = rolled ^ (rolled >> np.uint32(15))
            buckets *= _BUCKET_FACTOR
            buckets >>= np.uint32(32 - BUCKET_BITS)
            found.append((buckets, left >= n - 1))
            counts += np.maximum(0, lengths + 2 - n)
    return starts, counts, found


def _span_logits(texts: list[str], weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Logit of every span, the number of spans of each text, and each span's first word in the batch."""
    marked, bounds = _marked(texts)
    words = np.diff(bounds)
    spans = -(-words // SPAN_WORDS)
    if not bounds[-1]:
        return np.empty(0), spans, np.empty(0, np.int64)
    starts, counts, found = _ngrams(marked)
    parts = np.zeros(len(marked) - 1, np.float32)
    for buckets, valid in found:
        parts += weight[buckets] * valid
    scores = np.add.reduceat(parts, starts) / counts
    offsets = np.concatenate([[0], np.cumsum(spans)])
    first = (np.arange(offsets[-1]) - np.repeat(offsets[:-1], spans)) * SPAN_WORDS + np.repeat(bounds[:-1], spans)
    return np.add.reduceat(scores, first) / np.diff(first, append=bounds[-1]), spans, first


def _worst(logits: np.ndarray, spans: np.ndarray, empty: float) -> np.ndarray:
    out = np.full(len(spans), empty)
    some = spans > 0
    if some.any():
        out[some] = np.maximum.reduceat(logits, (np.cumsum(spans) - spans)[some])
    return out


class _Sample:
    """Training texts as marked code points, so that any span can be taken out again."""

    def __init__(self, texts: list[str]):
        self.texts = texts
        self.parts, self.word_starts = [], []
        for text in texts:
            marked, _ = _marked([text])
            self.parts.append(marked)
            self.word_starts.append(np.flatnonzero(marked == 0))

    def take(self, chosen: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Marked code points of (text, span) choices, and how many words each has."""
        pieces, words = [np.zeros(1, np.uint32)], []
        for text, span in chosen:
            starts = self.word_starts[text]
            a, b = span * SPAN_WORDS, min((span + 1) * SPAN_WORDS, len(starts) - 1)
            pieces.append(self.parts[text][starts[a] + 1 : starts[b] + 1])
            words.append(b - a)
        return np.concatenate(pieces), np.array(words)


def train(texts: list[str], toxic: np.ndarray, seed: int = 7) -> ToxicityModel:
    """Fit the model. Without examples of both classes every text scores the share of toxic ones, or 0."""
    share = float(toxic.mean()) if len(toxic) else 0.0
    rng = np.random.default_rng(seed)
    embedding = rng.normal(0, INITIAL, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    softmax = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    filled = [i for i, t in enumerate(texts) if _marked([t])[1][-1]]
    if len({int(toxic[i]) for i in filled}) < 2:
        return ToxicityModel(np.zeros(1 << BUCKET_BITS, np.float32), 0.0, float(np.log((share + 1e-3) / (1 - share + 1e-3))), share)
    texts, toxic = [texts[i] for i in filled], toxic[filled]
    fit = rng.random(len(texts)) < 0.8
    if len(set(toxic[fit])) < 2 or len(set(toxic[~fit])) < 2:
        fit[:] = True
    sample = _Sample(texts)
    squares_e, squares_s, squares_b = np.full(len(embedding), 1e-6, np.float32), np.full_like(softmax, 1e-6), np.full(2, 1e-6)

    def worst_spans() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        weight = embedding @ (softmax[:, 1] - softmax[:, 0])
        tops, worst, counts = [], [], []
        for start in range(0, len(texts), 50):
            logits, spans, _ = _span_logits(texts[start : start + 50], weight)
            for part in np.split(logits, np.cumsum(spans)[:-1]):
                tops.append(int(part.argmax()))
                worst.append(part.max())
            counts += list(spans)
        return np.array(tops), np.array(worst), np.array(counts)

    for done in range(ROUNDS):
        if done == 0 or done >= RANDOM_ROUNDS:
            tops, _, counts = worst_spans()
        chosen = []
        for i in np.flatnonzero(fit):
            drawn = [int(k) for k in rng.integers(0, counts[i], 3)]
            if toxic[i]:
                chosen += [(i, k) for k in set(drawn)] if done < RANDOM_ROUNDS else [(i, int(tops[i]))]
            else:
                chosen += [(i, k) for k in {int(tops[i]), *drawn}]
        rng.shuffle(chosen)
        share_toxic = np.mean([toxic[i] for i, _ in chosen])
        size = min(256, max(16, len(chosen) // 32))
        for start in range(0, len(chosen), size):
            part = chosen[start : start + size]
            marked, words = sample.take(part)
            starts, counts_w, found = _ngrams(marked)
            word_of = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(marked) - 1))
            span_of = np.repeat(np.arange(len(part)), words)
            ids = np.concatenate([b[v] for b, v in found])
            owner = np.concatenate([word_of[v] for _, v in found])
            factor = (1 / (counts_w * words[span_of]))[owner].astype(np.float32)
            where = span_of[owner]
            gathered = embedding[ids] * factor[:, None]
            mean = np.stack([np.bincount(where, gathered[:, d], len(part)) for d in range(DIMENSIONS)], 1).astype(np.float32)
            logits = mean @ softmax + bias
            logits -= logits.max(1, keepdims=True)
            p = np.exp(logits)
            p /= p.sum(1, keepdims=True)
            truth = np.array([toxic[i] for i, _ in part], np.int64)
            balance = np.where(truth == 1, 0.5 / share_toxic, 0.5 / (1 - share_toxic)).astype(np.float32)
            error = (p - np.eye(2, dtype=np.float32)[truth]) * balance[:, None]
            to_mean = error @ softmax.T
            touched, place = np.unique(ids, return_inverse=True)
            step = np.stack([np.bincount(place, factor * to_mean[where, d], len(touched)) for d in range(DIMENSIONS)], 1).astype(np.float32)
            squares_e[touched] += (step**2).mean(1)
            embedding[touched] -= RATE * step / np.sqrt(squares_e[touched])[:, None]
            for value, gradient, squares in ((softmax, mean.T @ error / len(part), squares_s), (bias, error.mean(0), squares_b)):
                squares += gradient**2
                value -= (0.05 * gradient / np.sqrt(squares)).astype(np.float32)
    _, worst, _ = worst_spans()
    slope, intercept = _calibrate(worst[~fit] if not fit.all() else worst, toxic[~fit] if not fit.all() else toxic)
    weight = (embedding @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    return ToxicityModel(weight, slope, intercept, float(1 / (1 + np.exp(-intercept))))


def _calibrate(logits: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Logistic curve from a document's worst logit to its probability, both classes counting alike."""
    scale = float(logits.std()) or 1.0
    x = np.stack([logits / scale, np.ones(len(logits))], 1)
    truth = np.where(toxic == 1, 0.98, 0.02)
    share = np.clip(toxic.mean(), 0.01, 0.99)
    balance = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (balance * p * (1 - p))[:, None]).T @ x + np.diag([1e-2, 1e-3])
        beta += np.clip(np.linalg.solve(hessian, x.T @ (balance * (truth - p)) - beta * [1e-2, 1e-3]), -3, 3)
    return float(beta[0] / scale), float(beta[1])


def predict(texts: list[str], model: ToxicityModel) -> np.ndarray:
    """Probability that each text is toxic. Texts without words score as the model's empty ones."""
    logits, spans, _ = _span_logits(texts, model.weight)
    worst = _worst(logits, spans, 0.0)
    scores = 1 / (1 + np.exp(-np.clip(model.slope * worst + model.intercept, -30, 30)))
    return np.where(spans > 0, scores, model.empty_score)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic", per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most per_class labelled documents of each class, none of them held out."""
    sample = labelled_sample(docs, labels, label, per_class).toPandas().sort_values(["doc_id", "text"])
    return train(sample["text"].tolist(), sample["label"].to_numpy())


def score_toxicity(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of docs, from its whole text.

    A null text counts as empty. Repeated rows are scored each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in ta.text_slices(batch, "text"):
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(predict(texts, model), pa.float64())], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
