"""Find benchmark items inside documents.

For each item, windows of the item's own length slide over every document. A window's SimHash
fingerprint is looked up in a multi-index: fingerprints are cut into one block more than the
allowed number of differing bits, so any two within that radius agree on at least one block and
no such pair is missed. Candidates are then confirmed by the exact weighted similarity of their
word shingles. Windows whose shingles mostly occur in no item cannot reach that similarity, so
they are passed over before fingerprinting.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm import text_arrays as ta

SIMILARITY = 0.8
RADIUS = 16
#: Items searched for in one pass over the documents, which bounds what each task holds.
ITEMS_PER_PASS = 20_000

MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words int, similarity double"

_FILTER_BITS = 22


@dataclass
class _Size:
    """Items of one length in words, all compared by shingles of `shingle` words."""

    words: int
    shingle: int
    ids: list[int]
    hashes: list[np.ndarray]
    prints: np.ndarray


@dataclass
class ItemIndex:
    """Shingle weights and fingerprints of a set of items, by item length."""

    known: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]
    sizes: list[_Size]


def _bits(hashes: np.ndarray) -> np.ndarray:
    """The 64 bits of each hash as -1 and 1."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).ravel()


def build_index(items: list[tuple[int, str]]) -> ItemIndex:
    """Index items given as (id, text). An item without words is left out, as nothing can match it.

    A shingle weighs less the more items have it, so stock phrases count little.
    """
    found = ta.words([text or "" for _, text in items])
    lengths = np.diff(found.bounds)
    known, sizes = {}, []
    for size in sorted({min(int(n), ta.SHINGLE_WORDS) for n in lengths if n}):
        rolled = ta.shingles(found, size)
        rows = [i for i, n in enumerate(lengths) if n and min(n, ta.SHINGLE_WORDS) == size]
        own = [rolled.hashes[rolled.bounds[i] : rolled.bounds[i + 1]] for i in rows]
        hashes, seen = np.unique(np.concatenate([np.unique(h) for h in own]), return_counts=True)
        weights = ((1 + np.log(len(items) / seen)) / (1 + np.log(len(items)))).astype(np.float64)
        coarse = np.zeros(1 << _FILTER_BITS, bool)
        coarse[(hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True
        known[size] = (hashes, weights, coarse)
        for n in sorted({int(lengths[i]) for i in rows}):
            same = [k for k, i in enumerate(rows) if lengths[i] == n]
            prints = [(_bits(own[k]) * weights[np.searchsorted(hashes, own[k])][:, None]).sum(0) for k in same]
            sizes.append(_Size(n, size, [items[rows[k]][0] for k in same], [own[k] for k in same], _fingerprints(np.array(prints))))
    return ItemIndex(known, sizes)


def _blocks(prints: np.ndarray, radius: int) -> np.ndarray:
    """Cut each fingerprint into radius + 1 blocks; one row of block values for each."""
    edges = np.linspace(0, 64, radius + 2).astype(int)
    return np.stack([(prints >> np.uint64(a)) & np.uint64((1 << int(b - a)) - 1) for a, b in zip(edges, edges[1:], strict=False)], 1)


def near_prints(windows: np.ndarray, items: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """All pairs (window, item) of fingerprints that differ in at most radius bits."""
    of_window, of_item = _blocks(windows, radius), _blocks(items, radius)
    pairs = []
    for k in range(radius + 1):
        order = np.argsort(of_item[:, k], kind="stable")
        values = of_item[order, k]
        low, high = np.searchsorted(values, of_window[:, k]), np.searchsorted(values, of_window[:, k], "right")
        n = high - low
        places = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(low, n)
        pairs.append(np.repeat(np.arange(len(windows)), n) * len(items) + order[places])
    both = np.unique(np.concatenate(pairs))
    w, i = both // len(items), both % len(items)
    close = np.bitwise_count(windows[w] ^ items[i]) <= radius
    return w[close], i[close]


def _weighted_similarity(a: np.ndarray, b: np.ndarray, hashes: np.ndarray, weights: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle lists, counting repeats; unknown shingles weigh 1."""
    keys, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = np.bincount(place[: len(a)], minlength=len(keys)), np.bincount(place[len(a) :], minlength=len(keys))
    at = np.minimum(np.searchsorted(hashes, keys), len(hashes) - 1)
    weight = np.where(hashes[at] == keys, weights[at], 1.0)
    return float((weight * np.minimum(left, right)).sum() / (weight * np.maximum(left, right)).sum())


def find_in_text(rolled: dict[int, np.ndarray], index: ItemIndex, similarity: float, radius: int) -> list[tuple[int, int, int, float]]:
    """Items found in one text: (item id, first word, number of words, similarity), the best window of each.

    rolled: the text's shingle hashes by shingle size.
    """
    best: dict[int, tuple[int, int, float]] = {}
    prepared = {}
    for size, hashes in rolled.items():
        known, weights, _ = index.known[size]
        at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
        hit = known[at] == hashes
        weight = np.where(hit, weights[at], 1.0)
        prepared[size] = hashes, weight, np.concatenate([[0], np.cumsum(weight * hit)]), np.concatenate([[0], np.cumsum(weight)])
    for group in index.sizes:
        if group.shingle not in prepared:
            continue
        hashes, weight, shared, total = prepared[group.shingle]
        n = group.words - group.shingle + 1
        if len(hashes) < n:
            continue
        starts = np.flatnonzero(shared[n:] - shared[:-n] >= similarity * (total[n:] - total[:-n]) - 1e-9)
        for part in np.array_split(starts, -(-len(starts) // 2_000) or 1):
            if not len(part):
                continue
            low, high = part[0], part[-1] + n
            sums = np.concatenate([np.zeros((1, 64)), np.cumsum(_bits(hashes[low:high]) * weight[low:high, None], axis=0, dtype=np.float64)])
            prints = _fingerprints(np.round(sums[part - low + n] - sums[part - low], 6))
            for w, i in zip(*near_prints(prints, group.prints, radius), strict=True):
                start = int(part[w])
                score = _weighted_similarity(hashes[start : start + n], group.hashes[i], *index.known[group.shingle][:2])
                item = group.ids[i]
                if score >= similarity and (item not in best or score > best[item][2]):
                    best[item] = (start, group.words, score)
    return [(item, *where) for item, where in best.items()]


def find_items(docs: DataFrame, items: DataFrame, similarity: float = SIMILARITY, radius: int = RADIUS) -> DataFrame:
    """Each benchmark item found in each document, with the best matching place.

    docs has doc_id and text, items has item_id and text; other columns are ignored. Texts that
    are null or hold no words match nothing, nor does a null item_id. Repeated items are searched
    once for each different text; repeated documents are reported each. Items are taken in passes
    of ITEMS_PER_PASS, so a large benchmark costs more passes and not more memory.
    """
    spark = docs.sparkSession
    usable = items.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
    rows = usable.dropna().distinct().orderBy("item_id", "text").toLocalIterator()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = spark.createDataFrame([], MATCH_SCHEMA)
    while part := [(r["item_id"], r["text"]) for _, r in zip(range(ITEMS_PER_PASS), rows, strict=False)]:
        index = build_index(part)
        if index.sizes:
            found = found.unionAll(texts.mapInArrow(_searcher(index, similarity, radius), MATCH_SCHEMA))
    return found


def _searcher(index: ItemIndex, similarity: float, radius: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_pylist()
            matches = []
            for start, texts in ta.text_slices(batch, "text"):
                found = ta.words(texts)
                by_size, hits = {}, np.zeros(len(texts), bool)
                for size, (known, _, coarse) in index.known.items():
                    rolled = by_size[size] = ta.shingles(found, size)
                    near = np.flatnonzero(coarse[(rolled.hashes >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)])
                    near = near[np.isin(rolled.hashes[near], known)]
                    hits[np.searchsorted(rolled.bounds, near, "right") - 1] = True
                for i in np.flatnonzero(hits):
                    own = {size: r.hashes[r.bounds[i] : r.bounds[i + 1]] for size, r in by_size.items()}
                    matches += [(ids[start + i], *m) for m in find_in_text(own, index, similarity, radius)]
            if matches:
                types = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.float64())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*matches, strict=True), types, strict=True)],
                    names=["doc_id", "item_id", "first_word", "n_words", "similarity"],
                )

    return run


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents in which no benchmark item is found, with all their columns.

    Rows with a null doc_id stay.
    """
    found = find_items(docs, items).select(F.col("doc_id").alias("_found_id")).distinct()
    return docs.join(found, docs["doc_id"] == found["_found_id"], "left_anti")
