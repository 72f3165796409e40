"""Tokenise documents and pack them into training sequences of a fixed token capacity.

Packing is vector best-fit: a sequence has three capacities (tokens, documents and attention
cost, the sum of squared piece lengths), and each piece goes to the open sequence that it fits
best under all of them. Pieces are dealt out evenly to blocks of a fixed size that are packed
independently, so no task grows with the corpus; a block leaves only a few sequences half empty.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugekit.llm.storage import materialize

#: Pieces packed together by one task.
BLOCK_PIECES = 20_000
#: Distinct words whose ids a worker remembers.
WORD_CACHE = 1_500_000

PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

_UNEVEN_SPACE = re.compile(r"\s\s|^\s|\s$")
_WORD_BREAK = re.compile(r"(?<=\S) (?=\S)")


@dataclass(frozen=True)
class Capacity:
    """What one sequence can hold, and how much each measure counts when a sequence is chosen.

    None means that the measure is limited by the number of tokens alone.
    """

    tokens: int = 2048
    documents: int | None = None
    attention: float | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: str = "norm"

    def limits(self) -> np.ndarray:
        return np.array([self.tokens, self.documents or self.tokens, self.attention or float(self.tokens) ** 2])


class WordEncoder:
    """Token ids of whole texts for a byte-level BPE tokenizer, word by word with a memory.

    Such a tokenizer never joins characters across the start of a word that follows a single
    space, so texts are cut there and each distinct word is encoded once. Names of special tokens in a
    text become those tokens, as in a plain call of the tokenizer.
    """

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._inner: dict[str, bytes] = {}
        self._first: dict[str, bytes] = {}

    def _learn(self, known: dict[str, bytes], words: set[str], before: str) -> None:
        new = [w for w in words if w not in known]
        if len(known) + len(new) > WORD_CACHE:
            known.clear()
            new = list(words)
        if new:
            found = self._tokenizer.encode_batch_fast([before + w for w in new], add_special_tokens=False)
            known.update((w, array("I", e.ids).tobytes()) for w, e in zip(new, found, strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        parts = [_WORD_BREAK.split(t) if _UNEVEN_SPACE.search(t) else t.split(" ") for t in texts]
        self._learn(self._first, {p[0] for p in parts}, "")
        self._learn(self._inner, {w for p in parts for w in p[1:]}, " ")
        return [self._first[p[0]] + b"".join([self._inner[w] for w in p[1:]]) for p in parts]


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder for each tokenizer and worker process, kept from task to task."""
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def tokenize(docs: DataFrame, tokenizer_json: str, tokens: int = 2048, end_id: int = 0) -> DataFrame:
    """Token ids of each document followed by end_id, in pieces of at most `tokens` ids.

    Only documents longer than that are cut; all their pieces but the first are full. A null text
    counts as empty, so every row of docs gives at least one piece. ids holds little-endian
    unsigned 32-bit integers. Other columns of docs are not carried along.
    """
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_json)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = []
                part = batch.slice(at, 500)
                encoded = encoder.encode([t or "" for t in part.column(1).to_pylist()])
                for doc_id, ids in zip(part.column(0).to_pylist(), encoded, strict=True):
                    ids += end
                    n = len(ids) // 4
                    cuts = [0, *range(n % tokens or tokens, n + 1, tokens)]
                    rows += [(doc_id, k, a, b - a, ids[4 * a : 4 * b]) for k, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()), strict=True)],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, PIECES_SCHEMA)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, longest pieces first.

    Among the open sequences with room in every measure, "norm" takes the one that leaves the
    smallest weighted residual, "dot" the one whose residual is best aligned with the piece's
    demand. Equal ones: the oldest. A piece that no open sequence can take opens a new one.
    """
    limits, weights = capacity.limits(), np.array(capacity.weights)
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free = np.empty((3, 1024))
    number = np.empty(1024, np.int64)
    n_open = n_all = 0
    shortest = lengths.min() if len(lengths) else 0
    for i in np.argsort(-lengths, kind="stable"):
        length = lengths[i]
        demand = np.array([length, 1.0, float(length) ** 2])
        best = -1
        if n_open:
            left = free[:, :n_open] - demand[:, None]
            fits = (left >= 0).all(axis=0)
            if capacity.rule == "dot":
                score = -((weights * demand / limits**2) @ free[:, :n_open])
            else:
                score = (weights / limits**2) @ left**2
            at = int(np.where(fits, score, np.inf).argmin())
            best = at if fits[at] else -1
        if best < 0:
            if n_open == free.shape[1]:
                free, number = np.hstack([free, np.empty_like(free)]), np.hstack([number, np.empty_like(number)])
            best, n_open, n_all = n_open, n_open + 1, n_all + 1
            free[:, best], number[best] = limits, n_all - 1
        sequence[i], offset[i] = number[best], capacity.tokens - free[0, best]
        free[:, best] -= demand
        if free[0, best] < shortest or free[1, best] < 1:
            free[:, best : n_open - 1] = free[:, best + 1 : n_open]
            number[best : n_open - 1] = number[best + 1 : n_open]
            n_open -= 1
    return sequence, offset


def place(pieces: DataFrame, capacity: Capacity = Capacity(), block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Give each piece (a row with its length) a sequence_id and an offset in that sequence.

    Offsets of a sequence start at 0 and leave no gaps. All columns of pieces are kept, but for
    earlier ones named sequence_id or offset. No piece may be longer than the capacity.
    """
    stored = materialize(pieces.drop("sequence_id", "offset"))
    blocks = -(-stored.count() // block_pieces) or 1
    at = stored.columns.index("length")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        lengths = np.concatenate([b.column(at).to_numpy(zero_copy_only=False) for b in held])
        if lengths.max() > capacity.tokens or (float(lengths.max()) ** 2 > capacity.limits()[2]):
            raise ValueError("a piece exceeds the capacity of a sequence")
        sequence, offset = best_fit(lengths, capacity)
        sequence += TaskContext.get().partitionId() << 32
        start = 0
        for b in held:
            end = start + b.num_rows
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(sequence[start:end]), pa.array(offset[start:end])], names=[*b.schema.names, "sequence_id", "offset"]
            )
            start = end

    schema = stored.schema.add("sequence_id", "long").add("offset", "long")
    return stored.repartition(blocks).mapInArrow(run, schema)


def default_tokenizer(folder: str | None = None) -> str:
    """The byte-level BPE tokenizer definition of a folder, by default the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()
