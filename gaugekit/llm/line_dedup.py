"""Remove lines that an earlier document, or the same one, already has.

Two lines are the same if their words differ by at most one inserted, deleted or replaced word, or by
one in twenty in long lines; case and punctuation do not count. The earliest line stays. Equal lines are found by one hash. For the
others the deletion neighbourhood is joined: each line emits a hashed key for every variant with one
word left out, and lines with an equal variant are neighbours. Keys name the place of the missing
word, so the lines of a key are all one replacement apart, and each needs to be linked only to the
earliest. A variant that is itself a line gives the insertions and deletions.

Only lines that share their first or last half with another line emit variants: one edit leaves one
of the halves as it was, so no neighbour is missed.

Long lines with several edits are found by their rarest five-word runs: so many that the allowed edits
cannot change all of them. Lines that only have a common passage in them do not meet this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from gaugekit.llm import text_arrays as ta
from gaugekit.llm.near_duplicates import Weights, common_shingles
from gaugekit.llm.storage import discard, materialize

#: Shorter lines are left alone; they repeat by chance.
LEAST_WORDS = 5
#: From this length on, a line with one other word is the same line.
LEAST_WORDS_EDITED = 10
#: A long line may have one edit for so many words.
WORDS_PER_EDIT = 20

_BASE = 0xA0761D6478BD642F
_INVERSE = np.uint64(pow(_BASE, -1, 1 << 64))
#: Where texts share a doc_id, the bits of a line's number above these tell the texts apart.
_LINE_BITS = 27
_LINE = (1 << _LINE_BITS) - 1
_ROLES = {"replaced": 0, "whole": 1, "shortened": 2}
_PARITIES = [f"parity_{k}" for k in range(8)]


def _prefixes(found: ta.Words) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of word hashes times powers of their place, line by line, and each line's first sum.

    Line i with n words has n + 1 sums, the first of them 0.
    """
    n = np.diff(found.bounds)
    power = ta.powers(_BASE, 1 << int(n.max(initial=1)).bit_length())
    terms = found.hashes * power[np.arange(len(found.hashes)) - np.repeat(found.bounds[:-1], n)]
    running = np.concatenate([np.zeros(1, np.uint64), np.cumsum(terms, dtype=np.uint64)])
    starts = found.bounds[:-1] + np.arange(len(n))
    places = np.arange(len(terms) + len(n)) - np.repeat(np.arange(len(n)), n + 1)
    return running[places] - np.repeat(running[found.bounds[:-1]], n + 1), starts


def _halves(sums: np.ndarray, starts: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Four keys of each line: its first and its last words, as many as half its words rounded down and up."""
    keys = []
    for m in (n // 2, (n + 1) // 2):
        inverse = ta.powers(int(_INVERSE), 1 << int(n.max(initial=1)).bit_length())
        size = m.astype(np.uint64)
        keys.append(ta.mix(sums[starts + m] + size))
        keys.append(~ta.mix((sums[starts + n] - sums[starts + n - m]) * inverse[n - m] + size))
    return np.stack(keys, 1)


def _lines(docs: DataFrame) -> DataFrame:
    """One row per line with at least LEAST_WORDS words: doc_id, line, its hash, and halves if it may be edited."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, texts in ta.text_slices(batch, "text"):
                lines = [t.split("\n") for t in texts]
                counts = np.array([len(x) for x in lines])
                found = ta.words([line for x in lines for line in x])
                n = np.diff(found.bounds)
                sums, starts = _prefixes(found)
                kept = np.flatnonzero(n >= LEAST_WORDS)
                halves = _halves(sums, starts, n)[kept]
                owner = np.repeat(np.arange(len(texts)), counts)[kept]
                place = np.arange(len(n)) - np.repeat(np.cumsum(counts) - counts, counts)
                edited = n[kept] >= LEAST_WORDS_EDITED
                flat = halves[edited].view(np.int64).ravel()
                offsets = np.concatenate([[0], np.cumsum(edited * 4)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(start, len(texts)).take(pa.array(owner)),
                        pa.array(place[kept] + batch.column("version").slice(start, len(texts)).to_numpy()[owner]),
                        pa.array(ta.mix(sums[starts + n] + n.astype(np.uint64))[kept].view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat)),
                    ],
                    names=["doc_id", "line", "hash", "halves"],
                )

    return docs.mapInArrow(run, "doc_id long, line long, hash long, halves array<long>")


def _line_words(texts: DataFrame) -> DataFrame:
    """Word hashes of the chosen lines and parity() of these; texts has doc_id, text and chosen, an array of line and halved."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in ta.text_slices(batch, "text"):
                chosen = batch.column(2).slice(start, len(part)).to_pylist()
                ids = batch.column(0).slice(start, len(part)).to_pylist()
                rows = [(i, c["line"], c["halved"], x[c["line"] & _LINE]) for i, text, own in zip(ids, part, chosen, strict=True) for x in [text.split("\n")] for c in own]
                found = ta.words([r[3] for r in rows])
                words = [found.hashes[a:b].tobytes() for a, b in zip(found.bounds, found.bounds[1:], strict=False)]
                places = [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int64(), pa.bool_()))]
                yield pa.RecordBatch.from_arrays(
                    [*places, pa.array(words, pa.binary()), *(pa.array(x.view(np.int64)) for x in parity(found))],
                    names=["doc_id", "line", "halved", "words", *_PARITIES],
                )

    return texts.mapInArrow(run, f"doc_id long, line long, halved boolean, words binary, {' long, '.join(_PARITIES)} long")


def parity(found: ta.Words) -> np.ndarray:
    """512 bits of each line, in eight integers: whether the number of its words with a certain 9-bit hash is odd.

    One inserted or deleted word changes one bit and a replaced one at most two, so lines that differ in
    more bits than that are surely further apart.
    """
    bits = np.uint64(1) << (found.hashes >> np.uint64(55) & np.uint64(63))
    part = found.hashes >> np.uint64(61)
    some = np.flatnonzero(np.diff(found.bounds))
    out = np.zeros((len(_PARITIES), len(found.bounds) - 1), np.uint64)
    if len(some):
        for k, row in enumerate(out):
            row[some] = np.bitwise_xor.reduceat(np.where(part == k, bits, np.uint64(0)), found.bounds[some])
    return out


def _variants(lines: DataFrame) -> DataFrame:
    """Hashed keys of each line's variants with one word left out, and of the whole line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1_000):
                part = batch.slice(at, 1_000)
                own = [np.frombuffer(w.as_buffer(), np.uint64) for w in part.column(2)]
                n = np.array([len(w) for w in own])
                found = ta.Words(np.concatenate(own), np.concatenate([[0], np.cumsum(n)]))
                sums, starts = _prefixes(found)
                line = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(line)) - np.repeat(found.bounds[:-1], n)
                at_word = starts[line] + place
                left_out = sums[at_word] + (sums[starts + n][line] - sums[at_word + 1]) * _INVERSE
                size = n.astype(np.uint64)
                keys = np.concatenate([
                    ta.mix(left_out + ta.mix((size[line] << np.uint64(32)) + place.astype(np.uint64))),
                    ~ta.mix(sums[starts + n] + size),
                    ~ta.mix(left_out + size[line] - np.uint64(1)),
                ])
                roles = np.repeat(np.array(list(_ROLES.values()), np.int8), [len(line), len(n), len(line)])
                rows = pa.array(np.concatenate([line, np.arange(len(n)), line]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys.view(np.int64)), pa.array(roles), part.column(0).take(rows), part.column(1).take(rows)],
                    names=["key", "role", "doc_id", "line"],
                )

    return lines.mapInArrow(run, "key long, role byte, doc_id long, line long")


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether one inserted, deleted or replaced item, or none, turns a into b."""
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1:
        return False
    differ = np.flatnonzero(a != b[: len(a)])
    if not len(differ):
        return True
    first = differ[0]
    return bool((a[first + (len(a) == len(b)) :] == b[first + 1 :]).all())


def _confirmed(pairs: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same = [one_edit_apart(*(np.frombuffer(w.as_buffer(), np.uint64) for w in pair)) for pair in zip(batch.column(2), batch.column(3), strict=True)]
            yield batch.select([0, 1]).filter(pa.array(same, pa.bool_()))

    return pairs.select("doc_id", "line", "words", "first_words").mapInArrow(run, "doc_id long, line long")


def within_edits(a: np.ndarray, b: np.ndarray, most: int) -> bool:
    """Whether at most so many inserted, deleted or replaced items turn a into b.

    With every further edit, all shifts of b against a that can still end in time advance together.
    """
    goal = len(b) - len(a)
    if abs(goal) > most:
        return False
    if not goal and np.count_nonzero(a != b) <= most:
        return True
    ahead = np.arange(16)
    codes = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    left, right = (np.concatenate([x, np.full(len(ahead), end)]) for x, end in ((codes[: len(a)], -1), (codes[len(a) :], -2)))

    def slide(i: np.ndarray, shifts: np.ndarray) -> np.ndarray:
        """The first places from i on where a differs from b shifted, or where one of them ends."""
        going = np.arange(len(i))
        while len(going):
            places = i[going][:, None] + ahead
            differ = left[places] != right[places + shifts[going][:, None]]
            some = differ.any(1)
            i[going] += np.where(some, differ.argmax(1), len(ahead))
            going = going[~some]
        return i

    reached = np.full(2 * most + 3, -len(a) - 2)
    reached[most + 1] = slide(np.zeros(1, int), np.zeros(1, int))[0]
    for edits in range(1, most + 1):
        if reached[goal + most + 1] >= len(a):
            return True
        shifts = np.arange(max(-edits, goal - most + edits), min(edits, goal + most - edits) + 1)
        at = shifts + most + 1
        i = np.minimum(np.maximum(np.maximum(reached[at], reached[at + 1]) + 1, reached[at - 1]), np.minimum(len(a), len(b) - shifts))
        possible = i >= np.maximum(0, -shifts)
        reached[at[possible]] = slide(i[possible], shifts[possible])
    return bool(reached[goal + most + 1] >= len(a))


def rarest_runs(runs: ta.Words, common: np.ndarray, edits: np.ndarray) -> np.ndarray:
    """Which runs are among the rarest of their line, so many that the line's edits cannot change all of them.

    Runs are taken from the rarest on until more than ``edits`` of them are disjoint. Every step takes the
    next run of all lines that need more.
    """
    reach = ta.SHINGLE_WORDS - 1
    owners, sizes = runs.owners(), np.diff(runs.bounds)
    order = np.lexsort((runs.hashes, common, owners))
    overlapped = np.zeros(len(owners) + reach * (len(sizes) + 2), bool)
    taken, disjoint = np.zeros(len(owners), bool), np.zeros(len(sizes), np.int64)
    lines, step = np.flatnonzero(sizes), 0
    while len(lines):
        at = order[runs.bounds[lines] + step]
        taken[at] = True
        apart = at + reach * (lines + 1)
        free = ~overlapped[apart]
        disjoint[lines] += free
        overlapped[apart[free][:, None] + np.arange(-reach, reach + 1)] = True
        step += 1
        lines = lines[(disjoint[lines] <= edits[lines]) & (step < sizes[lines])]
    return taken


def _run_keys(texts: DataFrame, weights: Weights) -> DataFrame:
    """The rarest runs of every line that may have more than one edit, with the line's hash, doc_id and line."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, part in ta.text_slices(batch, "text"):
                versions = batch.column("version").slice(start, len(part)).to_pylist()
                lines = [(i, k, x) for i, (version, text) in enumerate(zip(versions, part, strict=True)) for k, x in enumerate(text.split("\n"), version) if len(x) >= 4 * WORDS_PER_EDIT - 1]
                found = ta.words([x for _, _, x in lines])
                n = np.diff(found.bounds)
                long = n >= 2 * WORDS_PER_EDIT
                found = ta.Words(found.hashes[np.repeat(long, n)], np.concatenate([[0], np.cumsum(n[long])]))
                sums, starts = _prefixes(found)
                runs, n = ta.shingles(found), n[long]
                taken = rarest_runs(runs, weights.documents(runs.hashes), n // WORDS_PER_EDIT)
                line = runs.owners()[taken]
                text, number = (np.array([x[k] for x in lines], np.int64)[long][line] for k in (0, 1))
                whole = ta.mix(sums[starts + n] + n.astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(runs.hashes[taken].view(np.int64)), pa.array(whole.view(np.int64)[line]), batch.column("doc_id").slice(start, len(part)).take(pa.array(text)), pa.array(number)],
                    names=["run", "hash", "doc_id", "line"],
                )

    return texts.mapInArrow(run, "run long, hash long, doc_id long, line long")


def _shared_runs(texts: DataFrame) -> DataFrame:
    """run, doc_id and line of the rarest runs that several different long lines have; of equal lines only the first."""
    keyed = materialize(_run_keys(texts, Weights(*common_shingles(texts))), "runs")
    shared = keyed.groupBy("run").agg(F.min("hash").alias("least"), F.max("hash").alias("most")).filter("least < most").select("run")
    first = keyed.join(shared, "run").groupBy("run", "hash").agg(F.min(F.struct("doc_id", "line")).alias("first"))
    found = materialize(first.select("run", "first.doc_id", "first.line"), "runs")
    discard(keyed)
    return found


def _long_repeats(runs: DataFrame, words: DataFrame, known: DataFrame) -> DataFrame:
    """Long lines that repeat an earlier one with several edits. runs has the lines to compare, known those already found.

    A line first meets the earliest one of each of its runs, which settles most copies; only the others meet all.
    """
    place = ["doc_id", "line"]
    own = ["n", *_PARITIES]
    sized = words.select(*place, (F.octet_length("words") / 8).cast("int").alias("n"), *_PARITIES)
    keyed = materialize(runs.join(sized, place), "runs")
    earlier = words.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
    differing = " + ".join(f"bit_count({c} ^ first_{c})" for c in _PARITIES)
    possible = f"{differing} <= 2 * floor(least(n, first_n) / {WORDS_PER_EDIT})"

    def same(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = ([np.frombuffer(w.as_buffer(), np.uint64) for w in pair] for pair in zip(batch.column(2), batch.column(3), strict=True))
            yield batch.select([0, 1]).filter(pa.array([within_edits(a, b, min(len(a), len(b)) // WORDS_PER_EDIT) for a, b in pairs], pa.bool_()))

    def confirmed(lines: DataFrame, others: DataFrame) -> DataFrame:
        pairs = lines.join(others, "run").filter("struct(first_doc, first_line) < struct(doc_id, line)").filter(possible)
        # Comparing a pair takes far longer than its few bytes suggest, so pairs are dealt out to all cores.
        pairs = pairs.select(*place, "first_doc", "first_line").distinct().repartition(4 * words.sparkSession.sparkContext.defaultParallelism)
        pairs = pairs.join(words.select(*place, "words"), place).join(earlier, ["first_doc", "first_line"])
        return materialize(pairs.select(*place, "words", "first_words").mapInArrow(same, "doc_id long, line long").distinct(), "lines")

    def renamed(line: str) -> list[Column]:
        return [F.col(f"{line}{c}").alias(f"first_{'doc' if c == 'doc_id' else c}") for c in (*place, *own)]

    open_lines = keyed.join(known, place, "left_anti")
    earliest = keyed.groupBy("run").agg(F.min(F.struct(*place, *own)).alias("f")).select("run", *renamed("f."))
    near = confirmed(open_lines, earliest)
    rest = confirmed(open_lines.join(near, place, "left_anti"), keyed.select("run", *renamed("")))
    discard(keyed)
    return near.unionAll(rest)


def _version(docs: DataFrame) -> Column:
    """What to add to the line numbers of a text so that texts with the same doc_id differ; 0 where no id repeats."""
    if docs.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").isEmpty():
        return F.lit(0).cast("long")
    text = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    return F.shiftleft(text.bitwiseAND(F.lit((1 << 63 - _LINE_BITS) - 1)), _LINE_BITS)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line (its place from 0) of every line that repeats an earlier one.

    Earlier means a smaller doc_id, or the same document and further up. A line is repeated also if
    the earlier one is itself a repetition. Rows with a null doc_id are left out. Rows with the same
    doc_id and text are one document; different texts with the same doc_id are documents of their own,
    in a fixed order.
    """
    return _repeated(docs, _version(docs)).select("doc_id", F.col("line").bitwiseAND(F.lit(_LINE)).cast("int").alias("line"))


def _repeated(docs: DataFrame, version: Column) -> DataFrame:
    """doc_id and number of every line that repeats an earlier one: its place plus the version of its text."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), version.alias("version")).filter("doc_id IS NOT NULL")
    lines = materialize(_lines(texts), "lines")
    first = lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("first"), F.min_by("halves", F.struct("doc_id", "line")).alias("halves"))
    first = materialize(first, "lines")
    copies = materialize(lines.join(first.select("hash", "first"), "hash").filter(F.struct("doc_id", "line") > F.col("first")).select("doc_id", "line"), "lines")
    discard(lines)

    halves = first.select(F.explode(F.array_distinct("halves")).alias("half"), "first")
    shared = halves.groupBy("half").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("half")
    halved = halves.join(shared, "half", "left_semi").select("first.doc_id", "first.line", F.lit(True).alias("halved"))
    runs = _shared_runs(texts.filter("text IS NOT NULL"))
    maybe = halved.unionAll(runs.select("doc_id", "line", F.lit(False))).groupBy("doc_id", "line").agg(F.max("halved").alias("halved"))
    chosen = maybe.groupBy("doc_id", F.col("line").bitwiseAND(F.lit(~_LINE)).alias("version")).agg(F.collect_list(F.struct("line", "halved")).alias("chosen"))
    chosen = materialize(chosen, "lines")
    discard(first)
    words = materialize(_line_words(texts.join(chosen, ["doc_id", "version"]).select("doc_id", "text", "chosen")).dropDuplicates(["doc_id", "line"]), "lines")
    discard(chosen)

    keyed = materialize(_variants(words.filter("halved").select("doc_id", "line", "words")), "variants")
    place = F.struct("doc_id", "line")
    earliest = keyed.groupBy("key").agg(*(F.min(F.when(F.col("role") == code, place)).alias(role) for role, code in _ROLES.items()), F.count(F.lit(1)).alias("n"))
    linked = keyed.join(earliest.filter("n > 1"), "key").select(
        "doc_id", "line",
        F.when(F.col("role") == _ROLES["replaced"], F.col("replaced"))
        .when(F.col("role") == _ROLES["whole"], F.col("shortened"))
        .otherwise(F.col("whole")).alias("first"),
    )
    linked = linked.filter(F.col("first") < place).select("doc_id", "line", F.col("first.doc_id").alias("first_doc"), F.col("first.line").alias("first_line")).distinct()
    earlier = words.select(F.col("doc_id").alias("first_doc"), F.col("line").alias("first_line"), F.col("words").alias("first_words"))
    edited = _confirmed(linked.join(words, ["doc_id", "line"]).join(earlier, ["first_doc", "first_line"]))
    edited = materialize(edited.distinct(), "lines")
    discard(keyed)
    repeats = _long_repeats(runs, words, edited)
    discard(runs)
    discard(words)
    return copies.unionAll(edited).unionAll(repeats).distinct()


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """docs with every repeated line taken out of text; all rows, columns and other lines stay as they are.

    A document whose lines all occur earlier keeps its row with an empty text. A null text stays null.
    n_chars, where docs has it, is counted anew for changed texts. Rows with the same doc_id and text are
    one document and stay equal.
    """
    version = _version(docs)
    number = F.col("line")
    gone = _repeated(docs, version).groupBy("doc_id", number.bitwiseAND(F.lit(~_LINE)).alias("version")).agg(F.collect_set(number.bitwiseAND(F.lit(_LINE))).alias("gone"))
    own, taken, changed = ("_" * (max(map(len, docs.columns)) + k) for k in (1, 2, 3))
    known = docs.withColumn(own, version)
    joined = known.join(gone, (known["doc_id"] == gone["doc_id"]) & (known[own] == gone["version"]), "left").select(*(known[c] for c in docs.columns), gone["gone"].alias(taken))
    at, gone_at = docs.columns.index("text"), len(docs.columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for text, lines in zip(batch.column(at).to_pylist(), batch.column(gone_at).to_pylist(), strict=True):
                if lines and text is not None:
                    out = set(lines)
                    text = "\n".join(x for i, x in enumerate(text.split("\n")) if i not in out)
                texts.append(text)
            columns = batch.columns[:gone_at]
            columns[at] = pa.array(texts, pa.string())
            columns.append(pa.array([bool(x) for x in batch.column(gone_at).to_pylist()]))
            yield pa.RecordBatch.from_arrays(columns, names=[*batch.schema.names[:gone_at], changed])

    out = joined.mapInArrow(run, StructType([*docs.schema.fields, StructField(changed, BooleanType())]))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.col(changed), F.char_length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
    return out.drop(changed)

