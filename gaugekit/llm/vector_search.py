"""Nearest vectors by inner product, through balanced posting lists.

Vectors are grouped around centroids fitted on a sample, with a penalty on large groups. A vector
near a boundary is put on several lists. Centroids are few enough for every task to hold, linked to
a graph of neighbours that is searched greedily. A query reads only the lists whose centroids are
hardly farther than its nearest one. Lists, and the queries for one list, are cut into blocks of
bounded size, so a crowded region is spread over many tasks.

For the lists only, vectors get one more coordinate that gives them all the same length; the largest
inner product is then the smallest distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm.storage import materialize

NEAREST = 20
#: Vectors that the centroids are fitted on at most, and the usual length of a list.
SAMPLE = 20_000
LIST_LENGTH = 250
#: Lists of one vector, and how much farther than the nearest centroid the others may be.
COPIES = 4
COPY_RATIO = 1.15
#: Lists that a query reads at least and at most, and how much farther the centroids of the further ones may be.
LEAST_PROBES = 8
PROBES = 24
PROBE_RATIO = 1.5
VECTOR_BLOCK = 4_000
QUERY_BLOCK = 2_000

_LINKS = 16
_BEAM = 40


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * a @ b.T, 0)


def balanced_centroids(sample: np.ndarray, lists: int, rounds: int = 10) -> np.ndarray:
    """k-means whose groups repel further vectors the larger they are."""
    rng = np.random.default_rng(11)
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    load = np.ones(lists)
    for _ in range(rounds):
        near = np.empty(len(sample), np.int64)
        for start in range(0, len(sample), 2_000):
            d = _distances(sample[start : start + 2_000], centres)
            near[start : start + 2_000] = (d * (1 + 0.1 * np.log(load))).argmin(1)
        n = np.bincount(near, minlength=lists)
        total = np.zeros_like(centres)
        np.add.at(total, near, sample)
        centres = np.where(n[:, None] > 0, total / np.maximum(n, 1)[:, None], sample[rng.choice(len(sample), lists)])
        load = np.maximum(n * lists / len(sample), 0.1)
    return centres


@dataclass
class CentroidGraph:
    """Centroids, each linked to its nearest ones and to a few at random."""

    centres: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, centres: np.ndarray) -> CentroidGraph:
        n, rng = len(centres), np.random.default_rng(5)
        near = np.empty((n, min(_LINKS, n)), np.int64)
        for start in range(0, n, 1_000):
            near[start : start + 1_000] = np.argsort(_distances(centres[start : start + 1_000], centres), 1)[:, : near.shape[1]]
        return cls(centres, np.hstack([near, rng.integers(0, n, (n, 4))]))

    def search(self, x: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest centroids found for each row of x, and their squared distances, nearest first."""
        n, rows = len(self.centres), np.arange(len(x))[:, None]
        entries = np.unique(np.linspace(0, n - 1, min(n, _BEAM)).astype(np.int64))
        found = np.tile(entries, (len(x), 1))
        distance = ((self.centres[found] - x[:, None, :]) ** 2).sum(2)
        done = np.zeros_like(found, bool)
        while True:
            open_distance = np.where(done, np.inf, distance)
            best = open_distance.argmin(1)
            if not np.isfinite(open_distance[rows[:, 0], best]).any():
                break
            done[rows[:, 0], best] = True
            more = self.links[found[rows[:, 0], best]]
            far = ((self.centres[more] - x[:, None, :]) ** 2).sum(2)
            found, distance = np.hstack([found, more]), np.hstack([distance, far])
            done = np.hstack([done, np.zeros_like(more, bool)])
            order = np.lexsort((~done, distance, found), axis=1)
            found, distance, done = found[rows, order], distance[rows, order], done[rows, order]
            distance[:, 1:][found[:, 1:] == found[:, :-1]] = np.inf
            order = np.argsort(distance, 1, kind="stable")[:, :_BEAM]
            found, distance, done = found[rows, order], distance[rows, order], done[rows, order]
            done |= ~np.isfinite(distance)
        k = min(k, found.shape[1])
        return found[:, :k], distance[:, :k]


def _usable(embedding: Column) -> Column:
    finite = F.forall(embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return finite & F.exists(embedding, lambda x: x != 0)


def _matrix(column: pa.Array) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def _lists(vectors: DataFrame, graph: CentroidGraph, longest: float, queries: bool) -> DataFrame:
    """Each vector with the lists it is on, or for queries those to read."""
    least, most, ratio = (LEAST_PROBES, PROBES, PROBE_RATIO) if queries else (1, COPIES, COPY_RATIO)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                x = _matrix(part.column(1))
                length = np.linalg.norm(x, axis=1, keepdims=True)
                last = np.zeros_like(length) if queries else np.sqrt(np.maximum(longest**2 - length**2, 0))
                x = np.hstack([x * longest / length if queries else x, last])
                found, distance = graph.search(x, most)
                near = (distance <= distance[:, :1] * ratio**2 + 1e-12) | (np.arange(found.shape[1]) < least)
                row, place = np.nonzero(near & np.isfinite(distance))
                taken = pa.array(row)
                yield pa.RecordBatch.from_arrays([pa.array(found[row, place]), part.column(0).take(taken), part.column(1).take(taken)], names=["list", "vec_id", "embedding"])

    return vectors.mapInArrow(run, "list long, vec_id long, embedding array<float>")


def _best(queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """The nearest vectors of a block for each query of a block, ties to the smaller vec_id."""
    ids, found = vectors["vec_id"].to_numpy(), []
    if len(ids) and queries.num_rows:
        order = np.argsort(ids, kind="stable")
        ids, x = ids[order], _matrix(vectors["embedding"])[order]
        for start in range(0, queries.num_rows, 200):
            part = queries.slice(start, 200)
            for query, q, near in zip(part["vec_id"].to_pylist(), y := _matrix(part["embedding"]), y @ x.T, strict=True):
                near[ids == query] = -np.inf
                k = min(NEAREST, int(np.isfinite(near).sum()))
                if not k:
                    continue
                least = np.partition(near, -k)[-k]
                chosen = np.flatnonzero(near >= least - 1e-9 * max(1.0, abs(least)))
                exact = (x[chosen] * q).sum(1)
                top = np.argsort(-exact, kind="stable")[:k]
                found.append((np.full(k, query), ids[chosen[top]], exact[top]))
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
    return pa.table({"query_id": columns[0], "vec_id": columns[1], "score": columns[2]})


def nearest_vectors(vectors: DataFrame, is_query: Column) -> DataFrame:
    """query_id, rank (from 1), vec_id and score: the NEAREST vectors found for each query.

    vectors has vec_id and embedding; other columns are ignored. Left out are vectors that are null,
    all zero, of another length than most, or hold a null or non-finite number, and null ids. A
    repeated row counts once. A query is not its own neighbour.
    """
    clean = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding"), is_query.alias("is_query"))
    clean = materialize(clean.filter(F.col("vec_id").isNotNull() & _usable(F.col("embedding"))), "vectors")
    usual = clean.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    empty = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return vectors.sparkSession.createDataFrame([], empty)
    clean = clean.filter(F.size("embedding") == usual["size"])
    squares = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    longest = float(np.sqrt(clean.agg(F.max(squares)).first()[0]))
    sample = np.array(clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"].tolist(), np.float64)
    sample = np.hstack([sample, np.sqrt(np.maximum(longest**2 - (sample**2).sum(1, keepdims=True), 0))])
    lists = int(max(1, min(usual["count"] // LIST_LENGTH, len(sample) // 8)))
    graph = CentroidGraph.build(balanced_centroids(sample, lists))

    postings = materialize(_lists(clean.drop("is_query"), graph, longest, False), "postings")
    asked = materialize(_lists(clean.filter("is_query").drop("is_query"), graph, longest, True), "queries")
    blocks = np.ones((2, lists), np.int64)
    for row, table, size in ((0, postings, VECTOR_BLOCK), (1, asked, QUERY_BLOCK)):
        for n in table.groupBy("list").count().collect():
            blocks[row, n["list"]] = -(-n["count"] // size)
    cuts = [F.element_at(F.array(*map(F.lit, row.tolist())), (F.col("list") + 1).cast("int")) for row in blocks]

    def dealt(table: DataFrame, own: int) -> DataFrame:
        """A row goes to one block of its own kind, and there to each block of the other."""
        names = ("vectors", "queries")
        with_own = table.withColumn(names[own], F.pmod(F.xxhash64("vec_id", "list"), cuts[own]))
        return with_own.withColumn(names[1 - own], F.explode(F.sequence(F.lit(0).cast("long"), cuts[1 - own] - 1)))

    key = ["list", "vectors", "queries"]
    pairs = dealt(asked, 1).groupBy(key).cogroup(dealt(postings, 0).groupBy(key)).applyInArrow(_best, "query_id long, vec_id long, score double")
    once = pairs.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranked = once.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")))
    return ranked.filter(F.col("rank") <= NEAREST).select("query_id", "rank", "vec_id", "score")
