"""Groups of near-duplicate documents by consistent weighted sampling.

A document is its five-word shingles weighted by TF-IDF. Improved consistent weighted sampling draws
samples such that two documents share one with a probability equal to their weighted Jaccard
similarity. Samples are banded; documents that agree on a band are candidates. Exact copies are set
aside first. Small buckets are compared in full. In larger ones every document first meets a few
leaders, which joins most copies of one text. What is then still apart is split by rare shingles: two
documents can only be alike if they share one of their rarest, so a passage that many texts have in
common does not bring them together. Within these parts all pairs from different groups are compared.
Every link is confirmed by the exact weighted Jaccard similarity.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugekit.llm import text_arrays as ta
from gaugekit.llm.graph import components
from gaugekit.llm.storage import discard, materialize

SIMILARITY = 0.8
BANDS = 14
ROWS = 3
#: A shingle weighs less only if it is in more than this share of all documents. Copies of one
#: document can be many, and their shingles must not lose weight against those that tell them apart.
COMMON_SHARE = 1 / 3
#: Documents without any given shingle that are imagined beside the real ones, so that a shingle
#: shared in a handful of documents does not count as common.
PRIOR_DOCUMENTS = 1_000
#: Pairs with more differing samples are not worth an exact comparison: at the similarity bound about
#: 7 of the 42 differ.
MOST_DIFFERING = 21

#: Documents of a bucket that all others in it are compared with at first. Buckets of up to one more
#: are compared in full at once.
LEADERS = 16
#: The same for larger buckets of documents that share a band.
FIRST_LEADERS = 4

_SKETCH_BITS = 16
_SKETCH_ROWS = 2
_SKETCH_STRIPS = 64
_SEEDS = ta.mix(np.arange(1, 2 * BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def _counted(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, how often each occurs in it, and the texts' bounds."""
    found = ta.shingles(ta.words(texts))
    owners = found.owners()
    order = np.lexsort((found.hashes, owners))
    hashes, owners = found.hashes[order], owners[order]
    first = np.ones(len(hashes), bool)
    first[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    at = np.flatnonzero(first)
    return hashes[at], np.diff(at, append=len(hashes)), np.searchsorted(owners[at], np.arange(len(texts) + 1))


def _cells(hashes: np.ndarray) -> list[np.ndarray]:
    return [((hashes >> np.uint64(16 * k)) & np.uint64((1 << _SKETCH_BITS) - 1)).astype(np.int64) for k in range(_SKETCH_ROWS)]


def common_shingles(docs: DataFrame) -> tuple[np.ndarray, int]:
    """Document frequencies of all shingles in a count-min sketch of fixed size, and the number of documents.

    Each task's sketch is cut into strips that are added up by different tasks, so no task and not the
    driver receives many sketches.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, n = np.zeros((_SKETCH_ROWS, 1 << _SKETCH_BITS), np.int64), 0
        for batch in batches:
            n += batch.num_rows
            for _, texts in ta.text_slices(batch, "text"):
                for row, cells in zip(sketch, _cells(_counted(texts)[0]), strict=True):
                    row += np.bincount(cells, minlength=len(row))
        if n:
            strips = [x.tobytes() for x in np.split(sketch.ravel(), _SKETCH_STRIPS)]
            yield pa.RecordBatch.from_arrays([pa.array(range(_SKETCH_STRIPS), pa.int32()), pa.array([n] * _SKETCH_STRIPS), pa.array(strips)], names=["strip", "n", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, list] = {}
        for batch in batches:
            for strip, n, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                total = totals.setdefault(strip, [0, 0])
                total[0], total[1] = total[0] + n, total[1] + np.frombuffer(counts, np.int64)
        columns = list(totals), [n for n, _ in totals.values()], [x.tobytes() for _, x in totals.values()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.binary()), strict=True)], names=["strip", "n", "counts"])

    schema = "strip int, n long, counts binary"
    rows = docs.select("text").mapInArrow(count, schema).repartition("strip").mapInArrow(add, schema).collect()
    if not rows:
        return np.zeros((_SKETCH_ROWS, 1 << _SKETCH_BITS), np.int64), 0
    counts = b"".join(bytes(r["counts"]) for r in sorted(rows, key=lambda r: r["strip"]))
    return np.frombuffer(counts, np.int64).reshape(_SKETCH_ROWS, -1), rows[0]["n"]


class Weights:
    """TF-IDF weight of a shingle: 1 + ln(its count) times 1 + ln(documents / documents that have it)."""

    def __init__(self, sketch: np.ndarray, documents: int):
        total = documents + PRIOR_DOCUMENTS
        self._documents = sketch
        self._idf = (1 - np.log(np.maximum(sketch / total, COMMON_SHARE))).astype(np.float32)

    def __call__(self, hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        idf = np.maximum.reduce([row[cells] for row, cells in zip(self._idf, _cells(hashes), strict=True)])
        return idf * (1 + np.log(counts)).astype(np.float32)

    def documents(self, hashes: np.ndarray) -> np.ndarray:
        """About how many documents have each shingle, and never fewer than do."""
        return np.minimum.reduce([row[cells] for row, cells in zip(self._documents, _cells(hashes), strict=True)])


def _uniform(bits: np.ndarray) -> np.ndarray:
    """Low 24 bits as a number between 0 and 1, neither included."""
    return ((bits & np.uint64(0xFFFFFF)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-24)


def samples(hashes: np.ndarray, weights: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """BANDS * ROWS consistent weighted samples of each text; equal samples are equal numbers.

    A sample is the smallest log-value over the text's shingles. It depends only on the shingle and
    the sampled level below its weight, so it identifies both. A text without shingles has zeros.
    """
    out = np.zeros((len(bounds) - 1, BANDS * ROWS), np.float32)
    some = np.flatnonzero(np.diff(bounds))
    if not len(some):
        return out
    log_weight = np.log(weights)
    for k in range(BANDS * ROWS):
        a = hashes * _SEEDS[2 * k]
        a ^= a >> np.uint64(32)
        b = a * _SEEDS[2 * k + 1]
        b ^= b >> np.uint64(29)
        r = -np.log(_uniform(a) * _uniform(a >> np.uint64(24)))
        beta = ((a >> np.uint64(48)).astype(np.float32) + np.float32(0.5)) * np.float32(2.0**-16)
        c = -np.log(_uniform(b) * _uniform(b >> np.uint64(24)))
        level = np.floor(log_weight / r + beta)
        out[some, k] = np.minimum.reduceat(np.log(c) - r * (level - beta + 1), bounds[some])
    return out


def sketch(drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Three bits of each sample, in two integers: equal samples stay equal, and others seldom become so."""
    bits = (drawn.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(29)).astype(np.int64)
    half = BANDS * ROWS // 2
    places = 3 * np.arange(half)
    return (bits[:, :half] << places).sum(1), (bits[:, half:] << places).sum(1)


def differing(a: str, b: str) -> str:
    """SQL for the number of samples in which two integers of sketch() differ."""
    bits = f"({a} ^ {b})"
    lowest = sum(1 << 3 * k for k in range(BANDS * ROWS // 2))
    return f"bit_count(({bits} | shiftrightunsigned({bits}, 1) | shiftrightunsigned({bits}, 2)) & {lowest}L)"


def _signatures(texts: DataFrame, weights: Weights) -> DataFrame:
    """doc_id, version, digest of the text, its sketch, and band keys (none for a text without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in ta.text_slices(batch, "text"):
                hashes, counts, bounds = _counted(part)
                drawn = samples(hashes, weights(hashes, counts), bounds)
                keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(part), BANDS)).copy()
                for row in range(ROWS):
                    keys = ta.mix(keys * np.uint64(31) + drawn[:, row::ROWS].copy().view(np.uint32))
                bands = [k if full else [] for k, full in zip(keys.view(np.int64).tolist(), np.diff(bounds) > 0, strict=True)]
                low, high = sketch(drawn)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("doc_id").slice(start, len(part)),
                        batch.column("version").slice(start, len(part)),
                        pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in part]),
                        pa.array(low),
                        pa.array(high),
                        pa.array(bands, pa.list_(pa.int64())),
                    ],
                    names=["doc_id", "version", "digest", "low", "high", "bands"],
                )

    return texts.mapInArrow(run, "doc_id long, version long, digest binary, low long, high long, bands array<long>")


_ITEM = np.dtype([("hash", np.uint32), ("weight", np.float16)])


def _shingle_sets(texts: DataFrame, weights: Weights) -> DataFrame:
    """text_id and its weighted shingles, sorted by a 32-bit hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in ta.text_slices(batch, "text"):
                hashes, counts, bounds = _counted(part)
                items = np.empty(len(hashes), _ITEM)
                items["hash"], items["weight"] = hashes >> np.uint64(32), weights(hashes, counts)
                sets = [items[a:b].tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_arrays([batch.column("text_id").slice(start, len(part)), pa.array(sets)], names=["text_id", "items"])

    return texts.mapInArrow(run, "text_id long, items binary")


def weighted_jaccard(a: bytes, b: bytes) -> float:
    left, right = np.frombuffer(a, _ITEM), np.frombuffer(b, _ITEM)
    at = np.minimum(np.searchsorted(right["hash"], left["hash"]), len(right) - 1)
    both = right["hash"][at] == left["hash"]
    shared = np.minimum(left["weight"][both], right["weight"][at[both]]).sum(dtype=np.float64)
    return float(shared / (left["weight"].sum(dtype=np.float64) + right["weight"].sum(dtype=np.float64) - shared))


def _rare_shingles(texts: DataFrame, weights: Weights, similarity: float) -> DataFrame:
    """bucket, text_id, sketch, total weight and core for the rarest shingles of each text.

    Alike texts share at least `similarity` of the heavier one's weight and 2 * similarity /
    (1 + similarity) of the lighter one's. Their rarest common shingle has all that at or after it in
    the order of rarity, so it is among the heavier one's rows and among the lighter one's core rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in ta.text_slices(batch, "text"):
                hashes, counts, bounds = _counted(part)
                owners = np.repeat(np.arange(len(part)), np.diff(bounds))
                order = np.lexsort((hashes, weights.documents(hashes), owners))
                own = weights(hashes, counts).astype(np.float16).astype(float)[order]
                before = np.concatenate([[0], np.cumsum(own)])
                total = (before[bounds[1:]] - before[bounds[:-1]])[owners]
                rest = (before[bounds[1:]][owners] - before[:-1]) / total + 1e-6
                rare = np.flatnonzero(rest >= similarity)
                carried = [batch.column(c).slice(start, len(part)).take(pa.array(owners[rare])) for c in ("text_id", "low", "high")]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[order][rare].view(np.int64)), *carried, pa.array(total[rare]), pa.array(rest[rare] >= 2 * similarity / (1 + similarity))],
                    names=["bucket", "text_id", "low", "high", "weight", "core"],
                )

    return texts.mapInArrow(run, "bucket long, text_id long, low long, high long, weight double, core boolean")


def _alike(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of texts with at least the given weighted Jaccard similarity."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("text_id").alias(end), F.col("items").alias(f"items_{end}")), end)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = [weighted_jaccard(x.as_buffer(), y.as_buffer()) >= similarity for x, y in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(near, pa.bool_()))

    return pairs.select("a", "b", "items_a", "items_b").mapInArrow(run, "a long, b long")


def _grouped(rows: DataFrame, groups: DataFrame | None) -> DataFrame:
    """rows with the group that each text is in so far."""
    if groups is None:
        return rows.withColumn("group", F.col("text_id"))
    return rows.join(groups, rows["text_id"] == groups["node"], "left").select(*rows.columns, F.coalesce("component", "text_id").alias("group"))


def _undecided(rows: DataFrame, possible: Column | None = None) -> DataFrame:
    """Rows of buckets with texts of several groups, and n, the bucket's rows; possible is an aggregate that must hold."""
    several = F.min("group") < F.max("group")
    found = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), (several if possible is None else several & possible).alias("open"))
    return rows.drop("n").join(found.filter("open").drop("open"), "bucket")


def _leaders(rows: DataFrame, of_large: int) -> DataFrame:
    """So many rows of each large bucket, and all but one at most of the others."""
    place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("text_id"), "text_id"))
    most = F.when(F.col("n") > LEADERS + 1, of_large).otherwise(LEADERS)
    return rows.withColumn("place", place).filter((F.col("place") <= LEADERS) & (F.col("place") <= most)).drop("place")


def _outside_largest_group(rows: DataFrame) -> DataFrame:
    """Rows that are not in the largest group of their bucket. Any two from different groups include one."""
    sizes = rows.groupBy("bucket", "group").agg(F.count(F.lit(1)).alias("size"))
    largest = sizes.groupBy("bucket").agg(F.max_by("group", F.struct("size", "group")).alias("largest"))
    return rows.join(largest, "bucket").filter("group <> largest").drop("largest")


def _pairs(rows: DataFrame, leaders: DataFrame, possible: str = "true") -> DataFrame:
    """Pairs (a, b) of a row and a leader of its bucket that are in different groups and have similar sketches."""
    leading = leaders.select("bucket", *(F.col(c).alias(f"leading_{c}") for c in leaders.columns if c != "bucket"))
    similar = f"{differing('low', 'leading_low')} + {differing('high', 'leading_high')} <= {MOST_DIFFERING}"
    met = rows.join(leading, "bucket").filter("group <> leading_group").filter(possible).filter(similar)
    return met.select(F.least("text_id", "leading_text_id").alias("a"), F.greatest("text_id", "leading_text_id").alias("b")).distinct()


_LIGHTER_IS_CORE = "if(weight <= leading_weight, core, leading_core)"


def _versions(docs: DataFrame) -> DataFrame:
    """doc_id, text and version, which tells texts with the same doc_id apart."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("version"))


def _members(docs: DataFrame, similarity: float) -> DataFrame:
    """doc_id and version of every text, and those of the first one of its group as `first`."""
    texts = _versions(docs).filter(F.col("doc_id").isNotNull())
    weights = Weights(*common_shingles(texts))
    signed = materialize(_signatures(texts, weights), "signatures")
    own = F.struct("doc_id", "version")
    distinct = materialize(signed.groupBy("digest").agg(F.min(own).alias("first")).withColumn("text_id", F.monotonically_increasing_id()), "texts")
    members = materialize(signed.select("doc_id", "version", "digest").join(distinct, "digest").select("doc_id", "version", "first", "text_id").distinct(), "members")
    discard(distinct)
    originals = members.filter(F.col("first") == own).select("doc_id", "version", "text_id")
    rows = signed.join(originals, ["doc_id", "version"]).dropDuplicates(["text_id"]).select(F.explode(F.array_distinct("bands")).alias("bucket"), "text_id", "low", "high")
    shared = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    rows = materialize(rows.join(shared, "bucket"), "buckets")
    discard(signed)

    def whole(wanted: DataFrame) -> DataFrame:
        """wanted with its texts."""
        return texts.join(originals.join(wanted, "text_id"), ["doc_id", "version"])

    sets = materialize(_shingle_sets(whole(rows.select("text_id").distinct()), weights), "shingles")
    links, groups = None, None

    def link(pairs: DataFrame) -> None:
        nonlocal links, groups
        found = materialize(_alike(pairs, sets, similarity), "links")
        if not found.isEmpty():
            links = found if links is None else links.unionAll(found)
            groups = components(links)

    told = _grouped(rows, None)
    link(_pairs(told, _leaders(told, FIRST_LEADERS)))
    apart = _undecided(_grouped(rows.filter(F.col("n") > LEADERS + 1), groups)).select("text_id", "low", "high").distinct()
    rare = materialize(_rare_shingles(whole(apart), weights, similarity), "rare")
    parts = materialize(_undecided(_grouped(rare, groups), F.max("core")), "parts")
    discard(rare)
    if not parts.isEmpty():
        link(_pairs(parts, _leaders(parts, LEADERS), _LIGHTER_IS_CORE))
        rest = materialize(_undecided(_grouped(parts.filter(F.col("n") > LEADERS + 1).drop("group"), groups), F.max("core")), "parts")
        if not rest.isEmpty():
            link(_pairs(rest, _outside_largest_group(rest), _LIGHTER_IS_CORE))
        discard(rest)
    discard(parts)
    discard(sets)
    discard(rows)
    if groups is None:
        return members.select("doc_id", "version", "first")
    linked = groups.join(members.filter(F.col("first") == own).select("text_id", "first"), groups["node"] == F.col("text_id"))
    leading = linked.groupBy("component").agg(F.min("first").alias("leading"))
    leading = groups.join(leading, "component").select("node", "leading")
    return members.join(leading, members["text_id"] == leading["node"], "left").select("doc_id", "version", F.coalesce("leading", "first").alias("first"))


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and group_id, the smallest doc_id of its group, for every document.

    Copies of one text share a group, and so do all documents joined by a chain of links of at least
    the given weighted Jaccard similarity. A document like no other is a group of its own. Null and
    empty texts are copies of each other; texts without any word match only exact copies. Rows with a
    null doc_id are left out. Rows with the same doc_id and text are one document; different texts with
    the same doc_id are documents of their own and have a row each.
    """
    return _members(docs, similarity).select("doc_id", F.col("first.doc_id").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group, that with the smallest doc_id, with all columns of docs.

    Rows with a null doc_id stay, and so does each row of a document that is there several times with
    the same doc_id and text.
    """
    extra = _members(docs, SIMILARITY).filter(F.struct("doc_id", "version") != F.col("first")).select(F.col("doc_id").alias("_extra_id"), F.col("version").alias("_extra_version"))
    version = F.xxhash64(F.coalesce(docs["text"].cast("string"), F.lit("")))
    return docs.join(extra, (docs["doc_id"] == extra["_extra_id"]) & (version == extra["_extra_version"]), "left_anti")
