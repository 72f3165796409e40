"""Encode texts as byte-pair tokens and decode them again, with recursive queries in each task.

A text is cut into pieces by a pattern, and each piece starts as one token for every byte. A recursive
query over rows (piece, position, token) joins neighbouring tokens with the merge table and, in every
piece, contracts the leftmost pair of the lowest rank, until no pair can be merged. Decoding joins the
token rows with the vocabulary and puts the bytes together in order.

The queries run inside Spark tasks, each on the rows of its own partition, so nothing is shuffled.
A worker remembers the tokens of short strings that it has met; its memory for them is bounded.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contractions, words, numbers and other signs, each with one space before it, and runs of white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Strings whose tokens a worker remembers, and the longest of them in characters.
REMEMBERED = 1_200_000
REMEMBERED_CHARS = 64
#: Longer runs of bytes contract all pairs of the lowest rank at once instead of the leftmost.
LONG_BYTES = 64
#: Sizes of the tables given to one query, if texts and pieces are shorter than that.
BATCH_CHARS = 2_000_000
BATCH_PIECE_CHARS = 250_000
BATCH_TOKENS = 400_000

#: A space between two words. The split pattern always starts a new piece there.
_BREAK = re.compile(r"(?<=\S)(?= \S)")

# A pair's key orders by rank and then by position, and also holds the length of its left token.
_CONTRACT_LEFTMOST = """
WITH RECURSIVE tokens(step, run, pos, next_pos, token, next_token) AS (
    SELECT 0, run, pos, pos + 1, token, next_token FROM start
    UNION ALL
    (
        WITH lowest AS (
            SELECT run, min((merged::BIGINT << 43) | (pos::BIGINT << 8) | left_bytes) AS key
            FROM tokens JOIN merges ON left_token = token AND right_token = next_token
            GROUP BY run
        ), pair AS (
            SELECT run, (key >> 43)::INTEGER AS merged, ((key >> 8) & 34359738367)::INTEGER AS left_pos,
                (((key >> 8) & 34359738367) + (key & 255))::INTEGER AS right_pos
            FROM lowest
        ), pair_end AS (
            SELECT pair.*, next_pos AS after_pos, next_token AS after_token
            FROM tokens JOIN pair ON tokens.run = pair.run AND pos = right_pos
        )
        SELECT step + 1, tokens.run, pos,
            CASE WHEN pos = left_pos THEN after_pos ELSE next_pos END,
            CASE WHEN pos = left_pos THEN merged ELSE token END,
            CASE WHEN pos = left_pos THEN after_token WHEN next_pos = left_pos THEN merged ELSE next_token END
        FROM tokens JOIN pair_end ON tokens.run = pair_end.run
        WHERE pos <> right_pos
    )
)
SELECT pos, token FROM tokens JOIN (SELECT run, max(step) AS step FROM tokens GROUP BY run) USING (run, step)
"""

# Pairs of one rank overlap only in repeats of one token; there every second one from the left counts.
_CONTRACT_ALL = """
WITH RECURSIVE tokens(run, pos, token) USING KEY (pos) AS (
    SELECT run, pos, token FROM start
    UNION ALL
    SELECT run, pos, CASE WHEN taken THEN -1 WHEN chosen THEN merged ELSE token END
    FROM (
        SELECT *, coalesce(lag(chosen) OVER (PARTITION BY run ORDER BY pos), false) AS taken
        FROM (
            SELECT *, lowest AND row_number() OVER (PARTITION BY run, lowest, repeats ORDER BY pos) % 2 = 1 AS chosen
            FROM (
                SELECT *, place - row_number() OVER (PARTITION BY run, lowest ORDER BY pos) AS repeats
                FROM (
                    SELECT *, coalesce(merged = min(merged) OVER (PARTITION BY run), false) AS lowest,
                        min(merged) OVER (PARTITION BY run) IS NOT NULL AS open
                    FROM (
                        SELECT run, pos, token, lead(token) OVER along AS next_token, row_number() OVER along AS place
                        FROM tokens WHERE token >= 0 WINDOW along AS (PARTITION BY run ORDER BY pos)
                    ) LEFT JOIN merges ON left_token = token AND right_token = next_token
                )
                WHERE open
            )
        )
    )
)
SELECT pos, token FROM tokens WHERE token >= 0
"""

# Text here stands for bytes: one character up to U+00FF for each.
_DECODE = """
SELECT row, string_agg(bytes, '' ORDER BY pos) AS bytes FROM tokens JOIN vocabulary USING (token) GROUP BY row
"""


def _words(text: str) -> list[str]:
    """The text cut before spaces, only where the split pattern starts a new piece too."""
    if text.replace("\n", "").isprintable() and "  " not in text and "\n \n" not in text + "\n":
        return text.replace(" ", "\0 ").split("\0")
    return _BREAK.split(text)


def read_ranks(path: str | None = None) -> bytes:
    """A file with one token in base64 and its rank on each line; by default that of the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        return file.read()


def _last_pair(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    """The two tokens that a token is merged from, when only lower ranks have been merged before."""
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        found = [(r, i) for i in range(len(parts) - 1) if (r := ranks.get(parts[i] + parts[i + 1])) is not None and r < ranks[token]]
        if not found:
            raise ValueError(f"token {token!r} can't be merged from tokens of lower rank")
        at = min(found)[1]
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def _read(ranks_file: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in ranks_file.splitlines() if line)}


class _Queries:
    """A small in-memory database of one worker, with one table that stays."""

    def __init__(self, table: str, rows: pa.Table):
        self._db = duckdb.connect(config={"threads": 1, "memory_limit": "600MB", "temp_directory": ""})
        self._db.register("given", rows)
        self._db.execute(f"CREATE TABLE {table} AS FROM given")
        self._db.unregister("given")

    def ask(self, sql: str, table: str, rows: pa.Table) -> pa.Table:
        self._db.register(table, rows)
        found = self._db.sql(sql).to_arrow_table()
        self._db.unregister(table)
        return found


class Encoder:
    """Encodes texts in one process; ranks_file is the content of a file as read_ranks() returns it."""

    def __init__(self, ranks_file: bytes, pattern: str = SPLIT_PATTERN):
        ranks = _read(ranks_file)
        self._find = regex.compile(pattern).findall
        self._byte_tokens = np.array([ranks[bytes([i])] for i in range(256)], np.int32)
        self._joined = np.zeros((256, 256), bool)  # pairs of bytes that occur inside a token
        for token in ranks:
            b = np.frombuffer(token, np.uint8)
            self._joined[b[:-1], b[1:]] = True
        self._known: dict[str, bytes] = {}

        merges = [(ranks[a], ranks[b], rank, len(a)) for token, rank in ranks.items() if len(token) > 1 for a, b in [_last_pair(token, ranks)]]
        columns = np.array(merges, np.int32).reshape(-1, 4).T
        if columns[3].max(initial=0) > 255:
            raise ValueError("tokens may have 255 bytes before their last merge")
        self._queries = _Queries("merges", pa.table(dict(zip(("left_token", "right_token", "merged", "left_bytes"), columns, strict=True))))

    def contract(self, pieces: list[bytes]) -> list[bytes]:
        """Tokens of each piece, as little-endian unsigned 32-bit integers."""
        sizes = np.array([len(p) for p in pieces])
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(pieces), np.uint8)
        # Nothing is ever merged across two bytes that no token has side by side: runs end there.
        first = np.ones(len(codes), bool)
        first[1:] = ~self._joined[codes[:-1], codes[1:]]
        first[starts] = True
        run = np.cumsum(first, dtype=np.int32) - 1
        token = self._byte_tokens[codes]
        following = np.append(token[1:], np.int32(-1))
        following[np.append(first[1:], True)] = -1
        long = (np.bincount(run) > LONG_BYTES)[run]
        found = []
        for sql, part in ((_CONTRACT_LEFTMOST, ~long), (_CONTRACT_ALL, long)):
            if part.any():
                start = pa.table({"run": run[part], "pos": np.flatnonzero(part).astype(np.int32), "token": token[part], "next_token": following[part]})
                found.append(self._queries.ask(sql, "start", start))
        pos, token = (np.concatenate([t.column(c).to_numpy() for t in found]) for c in ("pos", "token"))
        order = np.argsort(pos)
        ids = token[order].astype("<u4").tobytes()
        cuts = [*(4 * np.searchsorted(pos[order], starts)).tolist(), len(ids)]
        return [ids[a:b] for a, b in zip(cuts, cuts[1:], strict=False)]

    def _learn(self, strings: Iterable[str]) -> None:
        parts = {s: [s] if s[:1] == " " and s[1:].isalpha() else self._find(s) for s in strings}
        new = [p for p in dict.fromkeys(p for found in parts.values() for p in found) if p not in self._known]
        for group in _groups([len(p) for p in new], BATCH_PIECE_CHARS):
            self._known.update(zip(new[group], self.contract([p.encode() for p in new[group]]), strict=True))
        self._known.update((s, b"".join([self._known[p] for p in found])) for s, found in parts.items() if len(found) != 1)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Tokens of each text, as little-endian unsigned 32-bit integers."""
        words = [_words(t) for t in texts]
        met = set().union(*words)
        new = met - self._known.keys()
        if len(self._known) + len(new) > REMEMBERED:
            self._known.clear()
            new = met
        self._learn(new)
        encoded = [b"".join([self._known[w] for w in of_text]) for of_text in words]
        if any(len(s) > REMEMBERED_CHARS for s in new):
            self._known = {s: ids for s, ids in self._known.items() if len(s) <= REMEMBERED_CHARS}
        return encoded


class Decoder:
    """Decodes tokens in one process."""

    def __init__(self, ranks_file: bytes):
        ranks = _read(ranks_file)
        vocabulary = {"token": pa.array(ranks.values(), pa.int32()), "bytes": pa.array([t.decode("latin-1") for t in ranks])}
        self._queries = _Queries("vocabulary", pa.table(vocabulary))

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each row of tokens stands for. Tokens outside the vocabulary stand for none."""
        sizes = np.array([len(ids) // 4 for ids in encoded], np.int64)
        token = np.frombuffer(b"".join(encoded), "<i4")
        rows = pa.table({"row": np.repeat(np.arange(len(sizes), dtype=np.int32), sizes), "pos": np.arange(len(token), dtype=np.int32), "token": token})
        found = self._queries.ask(_DECODE, "tokens", rows)
        texts = dict(zip(found.column("row").to_pylist(), (t.encode("latin-1") for t in found.column("bytes").to_pylist()), strict=True))
        return [texts.get(i, b"") for i in range(len(encoded))]


def _groups(sizes: list[int], most: int) -> Iterator[slice]:
    """Consecutive items of so much size together; a larger one comes alone."""
    start = size = 0
    for i, n in enumerate(sizes):
        if size and size + n > most:
            yield slice(start, i)
            start, size = i, 0
        size += n
    if start < len(sizes):
        yield slice(start, len(sizes))


def _parts(batch: pa.RecordBatch, most: int) -> Iterator[tuple[pa.RecordBatch, list]]:
    """Slices of a batch with the values of its second column, so many bytes at a time."""
    for rows in _groups(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), most):
        part = batch.slice(rows.start, rows.stop - rows.start)
        yield part, part.column(1).to_pylist()


@lru_cache(maxsize=1)
def _encoder(ranks_file: bytes, pattern: str) -> Encoder:
    """One for each worker process, kept from task to task."""
    return Encoder(ranks_file, pattern)


@lru_cache(maxsize=1)
def _decoder(ranks_file: bytes) -> Decoder:
    return Decoder(ranks_file)


def encode(docs: DataFrame, ranks_file: bytes, pattern: str = SPLIT_PATTERN, decoded: bool = False) -> DataFrame:
    """doc_id and ids (little-endian unsigned 32-bit integers) of every row's whole text.

    Equal to applying the ranks to each match of the pattern on its own; strings that name special
    tokens are ordinary text. A null text counts as empty and gives no ids. Repeated rows stay, and
    other columns of docs are not carried along. With decoded, a column bytes holds what the ids stand
    for, so that texts can be verified in the same pass, by the same workers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks_file, pattern)
        for batch in batches:
            for part, texts in _parts(batch, BATCH_CHARS):
                ids = encoder.encode([t or "" for t in texts])
                columns = {"doc_id": part.column(0), "ids": pa.array(ids, pa.binary())}
                if decoded:
                    columns["bytes"] = pa.array(_decode(ids, ranks_file), pa.binary())
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, ids binary" + ", bytes binary" * decoded)


def _decode(rows: list[bytes], ranks_file: bytes) -> list[bytes]:
    decoder = _decoder(ranks_file)
    return [text for group in _groups([len(ids) // 4 for ids in rows], BATCH_TOKENS) for text in decoder.decode(rows[group])]


def decode(encoded: DataFrame, ranks_file: bytes) -> DataFrame:
    """doc_id, ids and bytes: what the ids of every row stand for. Null ids count as none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows in _parts(batch, 4 * BATCH_TOKENS):
                texts = _decode([ids or b"" for ids in rows], ranks_file)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids binary, bytes binary")


def round_trip_digests(docs: DataFrame, ranks_file: bytes) -> DataFrame:
    """Number and checksum of each text's tokens, and the checksum of what they decode to."""
    return encode(docs, ranks_file, decoded=True).select(
        "doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256")
    )
