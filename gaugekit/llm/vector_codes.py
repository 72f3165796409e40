"""Compress vectors to one byte for each part, with codebooks fitted to all of them.

Components become integers, so every step is exact and repeats bit by bit. A part is coded by the
nearest of up to 256 codebook entries. To find it, the entries' coordinates are kept sorted in each
dimension, and each place in that order has a bit mask of the entries before it. A radius around a
part's coordinate selects a range of entries in each dimension; the two masks at its ends differ in
exactly these entries, and the AND over all dimensions leaves the candidates. If the nearest candidate
is within the radius, no other entry can be nearer. Otherwise the radius grows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.storage import discard, materialize

PARTS = 4
ENTRIES = 256
ROUNDS = 4
SCALE = 1024

#: Scaled components stay below this, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
_BATCH_ROWS = 512


class Codebook:
    """The entries of one part, prepared for exact search."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        count, dimensions = entries.shape
        order = np.argsort(entries, axis=0, kind="stable")
        self._sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.zeros((count, -(-count // 64)), np.uint64)
        bits[np.arange(count), np.arange(count) // 64] = np.uint64(1) << (np.arange(count) % 64).astype(np.uint64)
        self._before = np.zeros((dimensions, count + 1, bits.shape[1]), np.uint64)
        for d in range(dimensions):
            np.bitwise_or.accumulate(bits[order[:, d]], axis=0, out=self._before[d, 1:])
        # A usual distance between neighbours is a good first radius.
        apart = ((entries[: min(count, 64), None] - entries[None]) ** 2).sum(-1)
        self._radius = int(np.sqrt(np.median(np.where(apart == 0, apart.max(), apart).min(axis=1)))) + 1

    def candidates(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row, which entries are within its radius in every dimension."""
        masks = np.full((len(parts), self._before.shape[2]), ~np.uint64(0))
        for d, ordered in enumerate(self._sorted.T):
            low = np.searchsorted(ordered, parts[:, d] - radius, "left")
            high = np.searchsorted(ordered, parts[:, d] + radius, "right")
            masks &= self._before[d, high] ^ self._before[d, low]
        return np.unpackbits(masks.astype("<u8").view(np.uint8), axis=1, bitorder="little")[:, : len(self.entries)].view(bool)

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of each row's nearest entry, the lower one if two are equally near, and the squared distance."""
        found, distance = np.zeros(len(parts), np.int64), np.zeros(len(parts), np.int64)
        open_rows, radius = np.arange(len(parts)), np.full(len(parts), self._radius)
        while len(open_rows):
            row, entry = np.nonzero(self.candidates(parts[open_rows], radius))
            away = parts[open_rows[row]] - self.entries[entry]
            squares = np.full((len(open_rows), len(self.entries)), np.iinfo(np.int64).max)
            squares[row, entry] = np.einsum("ij,ij->i", away, away)
            best = squares.argmin(axis=1)
            least = squares[np.arange(len(best)), best]
            found[open_rows], distance[open_rows] = best, least
            wider = least > radius**2
            met = np.sqrt(least[wider].astype(float)).astype(np.int64) + 1
            open_rows, radius = open_rows[wider], np.where(least[wider] == np.iinfo(np.int64).max, 2 * radius[wider], met)
        return found, distance


def whole_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """vec_id, label and vector as integers floor(scale * x), without unusable rows.

    Vectors that are null, empty or hold a null, NaN or infinite component are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.filter(F.size("embedding") > 0).filter(~bad).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def _matrices(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of some hundred rows with their vectors; the last column of a batch holds these."""
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH_ROWS):
            part = batch.slice(at, _BATCH_ROWS)
            values = part.column(part.num_columns - 1).flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
            if np.abs(values).max() >= LARGEST:
                raise ValueError(f"scaled vector components must be below {LARGEST}")
            yield part, values


def fit_codebooks(whole: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> list[np.ndarray]:
    """One array of entries for each part, fitted to all vectors of whole_vectors().

    Each codebook starts as the parts of the vectors with the smallest ids. In every round each part goes
    to its nearest entry, and each entry becomes the mean of its parts, rounded down; an unused one stays.
    Tasks send one row of sums for each entry. There are fewer entries if there are fewer vectors.
    """
    first = np.array([r["vector"] for r in whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).collect()], np.int64)
    if not len(first):
        return []
    size = first.shape[1]
    if size % parts:
        raise ValueError(f"vectors of {size} components have no {parts} equal parts")
    width = size // parts
    codebooks = [first[:, p * width : (p + 1) * width] for p in range(parts)]
    sums = [f"sum_{i}" for i in range(width)]

    for _ in range(rounds):

        def run(batches: Iterator[pa.RecordBatch], codebooks: list[np.ndarray] = codebooks) -> Iterator[pa.RecordBatch]:
            search = [Codebook(c) for c in codebooks]
            totals = np.zeros((parts, len(codebooks[0]), width + 1), np.int64)
            for _, values in _matrices(batches, size):
                for p, codebook in enumerate(search):
                    own = values[:, p * width : (p + 1) * width]
                    np.add.at(totals[p], codebook.nearest(own)[0], np.hstack([np.ones((len(own), 1), np.int64), own]))
            part, entry = np.nonzero(totals[:, :, 0])
            used = totals[part, entry]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), *map(pa.array, used.T)], names=["part", "entry", "count", *sums])

        added = whole.select("vector").mapInArrow(run, ", ".join(f"{c} long" for c in ("part", "entry", "count", *sums)))
        codebooks = [c.copy() for c in codebooks]
        for r in added.groupBy("part", "entry").agg(*(F.sum(c).alias(c) for c in ("count", *sums))).collect():
            codebooks[r["part"]][r["entry"]] = np.array([r[c] for c in sums]) // r["count"]
    return codebooks


def encode_vectors(whole: DataFrame, codebooks: list[np.ndarray]) -> DataFrame:
    """vec_id, label, code (a byte for each part) and error, the squared distance to the entries of the code."""
    size = sum(c.shape[1] for c in codebooks)
    cuts = np.cumsum([c.shape[1] for c in codebooks])[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = [Codebook(c) for c in codebooks]
        for part, values in _matrices(batches, size):
            found = [c.nearest(own) for c, own in zip(search, np.split(values, cuts, axis=1), strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), part.column(1), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(sum(d for _, d in found))],
                names=["vec_id", "label", "code", "error"],
            )

    types = dict(whole.dtypes)
    return whole.select("vec_id", "label", "vector").mapInArrow(run, f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal text, by part, entry and place."""
    return hashlib.sha256(",".join(str(x) for c in codebooks for x in c.ravel().tolist()).encode()).hexdigest()


def coded_vectors(vectors: DataFrame) -> DataFrame:
    """Each usable vector's code in hexadecimal digits, its error and the error of all vectors of its label.

    Null labels count as one. Rows repeated in the input stay and count each time; of vectors of several
    lengths, only those as long as the one with the smallest id are coded. An empty table gives no rows.
    """
    whole = materialize(whole_vectors(vectors), "vectors")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    alike = whole.filter(F.size("vector") == F.lit(first[0] if first else 0))
    codebooks = fit_codebooks(alike)
    types = dict(whole.dtypes)
    if codebooks:
        coded = materialize(encode_vectors(alike, codebooks), "codes")
    else:
        coded = vectors.sparkSession.createDataFrame([], f"vec_id {types['vec_id']}, label {types['label']}, code binary, error long")
    discard(whole)
    by_label = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    by_label = materialize(by_label, "label-errors")  # its size is then known, so a small one is not shuffled
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
