"""Quality scores of documents from a regularised quadratic discriminant.

Statistics of the text (how much of it is symbols, capitals, repeated words and so on) are
transformed to be roughly normal. Each class gets a mean and a covariance that is shrunk towards
the one of both classes and towards its diagonal. The score is the difference of the two
log-densities, computed from Mahalanobis distances with the Cholesky factors kept in the model.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm import text_arrays as ta
from gaugekit.llm.labels import in_fold, labelled_sample, usable_labels

#: Labelled documents of each class that training uses at most.
SAMPLE_PER_CLASS = 5_000
POOLING = 0.4
DIAGONAL = 0.1
THRESHOLD = 0.5
FEATURES = (
    "log_words", "word_length", "word_length_spread", "capitals", "symbols", "punctuation", "digits",
    "distinct_words", "repeated_neighbours", "repeated_shingles", "words_per_line",
)

_PUNCTUATION = ".,;:'\"!?()-’“”¿¡"


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return (total[bounds[1:]] - total[bounds[:-1]]).astype(float)


def _repeats(found: ta.Words) -> np.ndarray:
    """How many hashes of each text occurred in it before."""
    owners = found.owners()
    order = np.lexsort((found.hashes, owners))
    same = np.zeros(len(order), bool)
    same[1:] = (found.hashes[order][1:] == found.hashes[order][:-1]) & (owners[order][1:] == owners[order][:-1])
    return np.bincount(owners[order][same], minlength=len(found.bounds) - 1).astype(float)


def statistics(texts: list[str]) -> np.ndarray:
    """One row of FEATURES for each text; shares are smoothed and on a log scale. An empty text has defined values too."""
    codes = ta.code_points("\n".join(texts))
    ends = np.cumsum([len(t) + 1 for t in texts])
    chars = np.concatenate([[0], np.minimum(ends, len(codes))])
    lower, inside = ta.fold(codes)
    hashes, starts = ta.hash_runs(lower, inside)
    found = ta.Words(hashes, np.concatenate([[0], np.searchsorted(starts, ends)]))
    n = np.diff(found.bounds).astype(float)
    letters = _sums(inside, chars)
    some = np.maximum(n, 1)
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    lengths = np.flatnonzero(closes) - starts + 1
    mean = letters / some
    spread = np.sqrt(np.maximum(_sums(lengths.astype(float) ** 2, found.bounds) / some - mean**2, 0))
    digits = (codes >= 48) & (codes <= 57)
    space = (codes == 32) | ((codes >= 9) & (codes <= 13))
    marks = np.isin(codes, [ord(c) for c in _PUNCTUATION])
    neighbours = np.zeros(len(hashes), bool)
    neighbours[1:] = hashes[1:] == hashes[:-1]
    neighbours[found.bounds[:-1][n > 0]] = False
    shingles = ta.shingles(found)
    lines = _sums(codes == 10, chars) + 1

    def share(part: np.ndarray, of: np.ndarray) -> np.ndarray:
        return np.log((part + 0.5) / (of + 50))

    return np.stack(
        [
            np.log1p(n), np.log1p(mean), np.log1p(spread),
            share(_sums(inside & (lower != codes), chars), letters),
            share(_sums(~(inside | space | marks), chars), letters),
            share(_sums(marks, chars), letters),
            share(_sums(digits, chars), letters),
            np.log((n - _repeats(found) + 1) / (some**0.8 + 1)),
            share(_sums(neighbours, found.bounds), n),
            share(_repeats(shingles), n),
            np.log1p(n / lines),
        ],
        axis=1,
    )


@dataclass(frozen=True)
class QualityModel:
    """Class 0 (poor) and 1 (good): means, inverse Cholesky factors, and constants of the log-densities."""

    centre: np.ndarray
    scale: np.ndarray
    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray


def train(values: np.ndarray, good: np.ndarray, sizes: np.ndarray | None = None) -> QualityModel:
    """Fit both classes. One without examples takes the other's place, so all documents then score 0.5.

    sizes: how many documents each class has, if values are only a sample of them.
    """
    size = len(FEATURES)
    if not len(values):
        values, good = np.zeros((1, size)), np.zeros(1, int)
    centre, scale = values.mean(0), values.std(0) + 1e-3
    x = (values - centre) / scale
    groups = [x[good == k] if (good == k).any() else x for k in (0, 1)]
    if sizes is None or len(np.unique(good)) < 2:
        sizes = [len(g) for g in groups]
    own = [np.cov(g.T, bias=True) if len(g) > 1 else np.eye(size) for g in groups]
    pooled = sum(len(g) * c for g, c in zip(groups, own, strict=True)) / sum(map(len, groups))
    means, factors, constants = [], [], []
    for group, cov, n in zip(groups, own, sizes, strict=True):
        cov = (1 - POOLING) * cov + POOLING * pooled
        cov = (1 - DIAGONAL) * cov + DIAGONAL * (np.diag(np.diag(cov)) + 0.1 * np.eye(size))
        factor = np.linalg.cholesky(cov)
        means.append(group.mean(0))
        factors.append(np.linalg.inv(factor))
        constants.append(np.log(n) - np.log(np.diag(factor)).sum())
    return QualityModel(centre, scale, np.array(means), np.array(factors), np.array(constants))


def predict(values: np.ndarray, model: QualityModel) -> np.ndarray:
    """Probability of class 1 for each row of statistics."""
    x = (values - model.centre) / model.scale
    density = [c - 0.5 * (((x - m) @ f.T) ** 2).sum(1) for m, f, c in zip(model.means, model.factors, model.constants, strict=True)]
    return 1 / (1 + np.exp(-np.clip(density[1] - density[0], -50, 50)))


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityModel:
    """Train on at most per_class labelled documents of each class, none of them held out.

    How likely each class is beforehand comes from all labels and not from the sample. Only statistics reach the driver; texts are read by the executors.
    """
    schema = "label int, " + ", ".join(f"{f} double" for f in FEATURES)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in ta.text_slices(batch, "text"):
                label_part = batch.column(batch.schema.get_field_index("label")).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([label_part, *map(pa.array, statistics(texts).T)], names=["label", *FEATURES])

    rows = labelled_sample(docs, labels, label, per_class).mapInArrow(run, schema).toPandas().sort_values(["label", *FEATURES])
    sizes = dict(usable_labels(labels, label).groupBy("label").count().collect())
    return train(rows[list(FEATURES)].to_numpy(), rows["label"].to_numpy(), np.array([sizes.get(k, 0) for k in (0, 1)]))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """doc_id, held_out, score and predicted for every row of docs, from its whole text.

    A null text counts as empty. Repeated rows are scored each; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in ta.text_slices(batch, "text"):
                ids = batch.column(0).slice(start, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(predict(statistics(texts), model))], names=["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", in_fold(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
