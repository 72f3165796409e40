"""Score texts with a class-based bigram language model.

Exchange clustering puts words into classes so that a class says most about the next one. A word's
probability is that of its class after the class before, times that of the word within its class.
Clustered are the most frequent words, and groups of all others by their ending. Then every other
word of the training texts gets the class that fits the classes around it best; only unseen words
keep that of their ending. Classes and counts of rare words are looked up in a join; only tables of
a fixed largest size are sent to the tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm import text_arrays as ta
from gaugekit.llm.labels import in_fold
from gaugekit.llm.storage import materialize

FOLDS = 5
#: Words that are clustered one by one, groups of other words by ending, and classes.
CLUSTERED_WORDS = 2_500
ENDING_GROUPS = 500
CLASSES = 64
SWEEPS = 5
#: About how many words' classes and counts every task holds; the others are joined.
HELD_WORDS = 300_000

_END = CLUSTERED_WORDS + ENDING_GROUPS
_ITEMS = _END + 1


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and ending group of each word, and the texts' bounds. Words are what white space divides."""
    codes = ta.code_points("\n".join(texts))
    inside = ~((codes == 32) | ((codes >= 9) & (codes <= 13)))
    codes = codes + ((codes >= 65) & (codes <= 90)) * np.uint32(32)
    hashes, starts = ta.hash_runs(codes, inside)
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    ends = np.flatnonzero(last)
    ending = np.zeros(len(ends), np.uint32)
    for back in range(3):
        ending = ending * np.uint32(1_000_003) + np.where(ends - back >= starts, codes[np.maximum(ends - back, 0)], 0).astype(np.uint32)
    bounds = np.concatenate([[0], np.searchsorted(starts, np.cumsum([len(t) + 1 for t in texts]))])
    return hashes, ((ending ^ (ending >> np.uint32(15))) % ENDING_GROUPS).astype(np.int64), bounds


def _word_counts(texts: DataFrame) -> DataFrame:
    """hash and count of every distinct word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [tokens(part)[0] for _, part in ta.text_slices(batch, "text")]
            distinct, n = np.unique(np.concatenate([np.empty(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n.astype(np.int64))], names=["hash", "n"])

    return texts.mapInArrow(run, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n"))


class _Lexicon:
    """Words that every task holds, each with a number (its item or class) and its count."""

    def __init__(self, hashes: np.ndarray, numbers: np.ndarray, counts: np.ndarray):
        order = np.argsort(hashes.view(np.uint64))
        self.hashes, self.numbers, self.counts = hashes.view(np.uint64)[order], numbers[order], counts[order]

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and count of each word, both -1 if it is not held."""
        if not len(self.hashes):
            return np.full(len(hashes), -1), np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        held = self.hashes[at] == hashes
        return np.where(held, self.numbers[at], -1), np.where(held, self.counts[at], -1)


def _items(texts: list[str], lexicon: _Lexicon) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash and item of each word, and the texts' bounds."""
    hashes, groups, bounds = tokens(texts)
    items = lexicon.find(hashes)[0]
    return hashes, np.where(items >= 0, items, CLUSTERED_WORDS + groups), bounds


def _with_ends(items: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Items of all texts, one end after each, and where the ends are."""
    ends = bounds[1:] + np.arange(len(bounds) - 1)
    out = np.full(len(items) + len(ends), _END)
    out[np.delete(np.arange(len(out)), ends)] = items
    return out, ends


def _pair_counts(texts: DataFrame, lexicon: _Lexicon) -> DataFrame:
    """How often each item follows each other one; a text begins after an end."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = []
            for _, part in ta.text_slices(batch, "text"):
                _, items, bounds = _items(part, lexicon)
                items, _ = _with_ends(items, bounds)
                parts.append(np.concatenate([[_END], items[:-1]]) * _ITEMS + items)
            pairs, n = np.unique(np.concatenate(parts), return_counts=True) if parts else (np.empty(0, np.int64),) * 2
            yield pa.RecordBatch.from_arrays([pa.array(pairs.astype(np.int64)), pa.array(n.astype(np.int64))], names=["pair", "n"])

    return texts.mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))


def _follow_matrix(pairs: DataFrame) -> np.ndarray:
    """The counts of all pairs as a matrix. It is fetched as one compact row for each first item, one partition at a time."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(r.values.field(0).to_numpy().astype(np.uint16).tobytes(), r.values.field(1).to_numpy().astype(np.float32).tobytes()) for r in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r[0] for r in rows], pa.binary()), pa.array([r[1] for r in rows], pa.binary())], names=["item", "next", "n"])

    follow = np.zeros((_ITEMS, _ITEMS), np.float32)
    cells = pairs.select(F.expr(f"int(pair div {_ITEMS})").alias("item"), F.struct(F.expr(f"int(pair % {_ITEMS})").alias("next"), "n").alias("cell"))
    rows = cells.groupBy("item").agg(F.collect_list("cell").alias("cells")).mapInArrow(pack, "item int, next binary, n binary")
    for row in rows.toLocalIterator():
        follow[row["item"], np.frombuffer(row["next"], np.uint16)] = np.frombuffer(row["n"], np.float32)
    return follow


def _most_frequent(words: DataFrame, about: int) -> DataFrame:
    """About so many of the most frequent words, or all if there are fewer, chosen by a histogram of their counts.

    Of the words at the border, with nearly equal counts, those with the smallest hashes are taken.
    """
    size = F.floor(F.log2("n") * 4)
    left, border, share = about, -1, 1.0
    for at, n in sorted(words.groupBy(size.alias("size")).agg(F.count(F.lit(1))).collect(), reverse=True):
        if n > left:
            border, share = at, left / n
            break
        left -= n
    return words.filter((size > border) | ((size == border) & (F.pmod("hash", F.lit(1_000_003)) < share * 1_000_003)))


def exchange_clusters(counts: np.ndarray, classes: int, sweeps: int = SWEEPS) -> np.ndarray:
    """A class for each item: items move, one at a time, to where the class bigrams become most likely.

    counts[a, b] is how often b follows a. Items begin dealt out by frequency.
    """

    def gain(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-12))

    n = len(counts)
    order = np.argsort(-counts.sum(1), kind="stable")
    of = np.empty(n, np.int64)
    of[order] = np.arange(n) % classes
    member = np.eye(classes, dtype=counts.dtype)[of]
    table = (member.T @ counts @ member).astype(float)
    for _ in range(sweeps):
        moved = 0
        for item in order:
            after, before = np.bincount(of, counts[item], classes), np.bincount(of, counts[:, item], classes)
            own, old = counts[item, item], of[item]
            if not (after.any() or before.any()):
                continue
            after[old] -= own
            before[old] -= own
            table[old] -= after
            table[:, old] -= before
            table[old, old] -= own
            rows, columns = table.sum(1), table.sum(0)
            row_gain = gain(table + after) - gain(table)
            column_gain = gain(table + before[:, None]) - gain(table)
            corner = np.diag(table)
            score = row_gain.sum(1) + column_gain.sum(0) - np.diag(row_gain) - np.diag(column_gain) + gain(corner + after + before + own) - gain(corner)
            score -= gain(rows + after.sum() + own) - gain(rows) + gain(columns + before.sum() + own) - gain(columns)
            new = int(score.argmax())
            if score[new] <= score[old] + 1e-9:
                new = old
            of[item] = new
            table[new] += after
            table[:, new] += before
            table[new, new] += own
            moved += new != old
        if not moved:
            break
    return of


def _fitting_classes(training: DataFrame, lexicon: _Lexicon, classes: np.ndarray, table: np.ndarray) -> DataFrame:
    """hash, n and class of every word that is not clustered: the class most likely between its neighbours' classes.

    classes has that of each item, and table[a, b] is how often class b follows class a.
    """

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in ta.text_slices(batch, "text"):
                hashes, items, bounds = _items(part, lexicon)
                every, ends = _with_ends(items, bounds)
                of = classes[every]
                place = np.delete(np.arange(len(every)), ends)
                pair = np.where(place > 0, of[place - 1], classes[_END]) * CLASSES + of[place + 1]
                rest = items >= CLUSTERED_WORDS
                order = np.lexsort((pair[rest], hashes[rest]))
                h, p = hashes[rest][order], pair[rest][order]
                first = np.flatnonzero(np.concatenate([[True], (h[1:] != h[:-1]) | (p[1:] != p[:-1])])) if len(h) else np.empty(0, np.int64)
                n = np.diff(first, append=len(h))
                yield pa.RecordBatch.from_arrays([pa.array(h[first].view(np.int64)), pa.array(p[first].astype(np.int32)), pa.array(n.astype(np.int64))], names=["hash", "pair", "n"])

    follows = np.log(_follows(table))
    size = np.log(table.sum(0) + 0.5)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(1)
            owner, cells = lists.value_parent_indices().to_numpy(), lists.flatten()
            pair, n = (cells.field(k).to_numpy() for k in (0, 1))
            before, after = (np.bincount(owner * CLASSES + c, n, len(lists) * CLASSES).reshape(-1, CLASSES) for c in (pair // CLASSES, pair % CLASSES))
            total = before.sum(1)
            best = (before @ follows + after @ follows.T - total[:, None] * size).argmax(1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total.astype(np.int64)), pa.array(best.astype(np.int32))], names=["hash", "n", "class"])

    pairs = training.mapInArrow(around, "hash long, pair int, n long").groupBy("hash", "pair").agg(F.sum("n").alias("n"))
    return pairs.groupBy("hash").agg(F.collect_list(F.struct("pair", "n")).alias("around")).mapInArrow(choose, "hash long, n long, class int")


def _follows(table: np.ndarray) -> np.ndarray:
    """Smoothed probability of each class after each other one."""
    share = (table.sum(0) + 0.5) / (table.sum() + 0.5 * CLASSES)
    return (table + 5 * share) / (table.sum(1, keepdims=True) + 5)


@dataclass
class WordClasses:
    """Held words with their classes, all words that are not clustered, and what the score of a word needs of its class."""

    lexicon: _Lexicon
    words: DataFrame
    endings: np.ndarray
    end: int
    #: log10 of each class's count and of that of all words, both with room for unseen ones.
    class_total: np.ndarray
    base_total: float
    end_count: int
    train_tokens: int


def fit(training: DataFrame) -> WordClasses:
    """Put the words of the training texts into classes."""
    counts = materialize(_word_counts(training), "words")
    top = counts.orderBy(F.desc("n"), "hash").limit(CLUSTERED_WORDS).toPandas()
    top_hashes, top_counts = top["hash"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
    lexicon = _Lexicon(top_hashes, np.arange(len(top)), top_counts)
    texts = training.count()
    follow = _follow_matrix(_pair_counts(training, lexicon))
    classes = exchange_clusters(follow, CLASSES)
    member = np.eye(CLASSES, dtype=np.float32)[classes]
    words = materialize(_fitting_classes(training, lexicon, classes, (member.T @ (follow @ member)).astype(float)), "words")
    held = _most_frequent(words, HELD_WORDS - CLUSTERED_WORDS).toPandas()
    lexicon = _Lexicon(*(np.concatenate([a, held[c].to_numpy(np.int64)]) for a, c in ((top_hashes, "hash"), (classes[: len(top)], "class"), (top_counts, "n"))))
    endings, end = classes[CLUSTERED_WORDS:_END], int(classes[_END])
    total = np.bincount(classes[: len(top)], top_counts + 0.5, CLASSES) + 0.5 * np.bincount(endings, minlength=CLASSES)
    total[end] += texts + 0.5
    for of, n, distinct in words.groupBy("class").agg(F.sum("n"), F.count(F.lit(1))).collect():
        total[of] += n + 0.5 * distinct
    everything = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    tokens_all, distinct = everything[0] + texts, everything[1] + (texts > 0)
    return WordClasses(lexicon, words, endings, end, np.log10(np.maximum(total, 0.5)), float(np.log10(tokens_all + 0.5 * (distinct + 1))), texts, tokens_all)


_RARE = 128


def _encoded(docs: DataFrame, model: WordClasses) -> DataFrame:
    """The classes of each text's words and its end, what held words add to its score, and its other words in order.

    Those have the class of their ending for now, plus _RARE.
    """
    lexicon, endings, end, end_count = model.lexicon, model.endings, model.end, model.end_count

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in ta.text_slices(batch, "text"):
                hashes, groups, bounds = tokens(texts)
                of, counts = lexicon.find(hashes)
                held = counts >= 0
                owner = np.repeat(np.arange(len(texts)), np.diff(bounds))
                own = np.bincount(owner, np.where(held, np.log10(np.maximum(counts, 0) + 0.5), 0), len(texts)) + np.log10(end_count + 0.5)
                known = np.bincount(owner[held], minlength=len(texts)) + (end_count > 0)
                every, ends = _with_ends(np.where(held, of, endings[groups] + _RARE), bounds)
                every[ends] = end
                every = every.astype(np.uint8)
                rare = np.concatenate([[0], np.cumsum(~held)])[bounds].astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)), pa.array(known.astype(np.int64)), pa.array(own),
                        pa.array([every[a:b].tobytes() for a, b in zip(np.concatenate([[0], ends[:-1] + 1]), ends + 1, strict=True)], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(rare), pa.array(hashes[~held].view(np.int64))),
                    ],
                    names=["doc_id", "n_held", "own", "classes", "rare"],
                )

    return docs.mapInArrow(run, "doc_id long, n_held long, own double, classes binary, rare array<long>")


def _class_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Class before * CLASSES + class of every word and end, and where each text begins. A text begins after an end."""
    texts = [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("classes")]
    of = np.concatenate(texts).astype(np.int64)
    return np.concatenate([of[-1:], of[:-1]]) * CLASSES + of, np.cumsum([0, *map(len, texts[:-1])])


def _with_rare_classes(parts: DataFrame, words: DataFrame) -> DataFrame:
    """parts with the classes and counts of rare words, as far as the training texts have them."""
    rare = parts.select("row", F.posexplode("rare").alias("place", "hash")).join(words, "hash", "left").groupBy("row").agg(
        F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_own"),
        F.count("n").alias("n_rare"),
        F.collect_list(F.when(F.col("n").isNotNull(), F.struct("place", "class"))).alias("found"),
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for classes, found in zip(batch.column("classes"), batch.column("found"), strict=True):
                of = np.frombuffer(classes.as_buffer(), np.uint8).copy()
                if found.is_valid and len(found.values):
                    place, known = (found.values.field(k).to_numpy() for k in (0, 1))
                    of[np.flatnonzero(of >= _RARE)[place]] = known
                out.append((of % _RARE).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(out, pa.binary())], names=["doc_id", "n_known", "own", "classes"])

    joined = parts.join(rare, "row", "left").select(
        "doc_id", (F.col("n_held") + F.coalesce("n_rare", F.lit(0))).alias("n_known"), (F.col("own") + F.coalesce("rare_own", F.lit(0.0))).alias("own"), "classes", "found"
    )
    return joined.mapInArrow(run, "doc_id long, n_known long, own double, classes binary")


def _class_table(encoded: DataFrame) -> np.ndarray:
    """How often each class follows each other one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount(_class_pairs(batch)[0], minlength=len(total))
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], names=["pair", "n"])

    table = np.zeros(CLASSES * CLASSES)
    for pair, n in encoded.select("classes").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n")).collect():
        table[pair] = n
    return table.reshape(CLASSES, CLASSES)


def score_texts(docs: DataFrame) -> DataFrame:
    """Log10 probability of every text under the model and under a smoothed unigram baseline.

    The model learns from the documents outside the held-out fold. A null text counts as empty, and
    an empty one still has its end. Repeated rows count and are scored each. perplexity is per token.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    model = fit(texts.filter(~in_fold(F.col("doc_id"), FOLDS)))
    parts = materialize(_encoded(texts, model).withColumn("row", F.monotonically_increasing_id()), "scores")
    encoded = materialize(_with_rare_classes(parts, model.words), "scores")
    steps = (np.log10(_follows(_class_table(encoded.filter(~in_fold(F.col("doc_id"), FOLDS))))) - model.class_total).ravel()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                pairs, starts = _class_pairs(batch)
                n = np.diff(starts, append=len(pairs))
                yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(n), pa.array(np.add.reduceat(steps[pairs], starts))], names=["doc_id", "n_known", "own", "n_tokens", "steps"])

    score = F.col("own") + F.col("steps")
    return encoded.mapInArrow(run, "doc_id long, n_known long, own double, n_tokens long, steps double").select(
        "doc_id",
        in_fold(F.col("doc_id"), FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("long").alias("train_tokens"),
        (F.col("own") - F.col("n_tokens") * F.lit(model.base_total)).alias("base_score"),
        score.alias("score"),
        F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"),
    )
