"""Byte-pair encoding against the tiktoken library on made-up texts."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from gaugekit.llm import byte_pairs

STRINGS = ["a", "the", " ", " ", "  ", "\n", "\t", "'s", "'S", "ü", "ß", "012", "\x1c", "\x85", "\xa0", "\0", "<|endoftext|>", "🙂", "中文", "=", "-", "x" * 70]


@pytest.fixture(scope="module")
def ranks_file():
    return byte_pairs.read_ranks()


@pytest.fixture(scope="module")
def reference(ranks_file):
    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary


def test_tokens_equal_the_library_and_decode_to_the_text(ranks_file, reference):
    rng = random.Random(5)
    texts = ["".join(rng.choices(STRINGS, k=rng.randrange(40))) for _ in range(2000)]
    texts += ["", "a" * 9001, " " * 3000 + "b", "".join(rng.choices("abcdefghij", k=2000))]  # long runs without any break
    coder = byte_pairs.Encoder(ranks_file)
    encoded = coder.encode(texts)
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [reference(t) for t in texts]
    assert coder.encode(texts) == encoded
    assert byte_pairs.Decoder(ranks_file).decode(encoded) == [t.encode() for t in texts]


def test_every_token_is_encoded_as_itself(ranks_file):
    coder = byte_pairs.Encoder(ranks_file)
    tokens = [(base64.b64decode(t), int(r)) for t, r in map(bytes.split, ranks_file.splitlines())]
    assert coder.contract([t for t, _ in tokens]) == [np.array([r], "<u4").tobytes() for _, r in tokens]


def test_documents_keep_their_rows(spark, ranks_file, reference):
    rows = [(1, "One text.", "x"), (1, "One text.", "x"), (2, None, "x"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    found = byte_pairs.decode(byte_pairs.encode(docs, ranks_file), ranks_file).collect()
    assert sorted((r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist(), bytes(r["bytes"]).decode()) for r in found) == sorted((i, reference(t or ""), t or "") for i, t, _ in rows)
    assert sorted(byte_pairs.encode(docs, ranks_file, decoded=True).collect()) == sorted(found)
    assert byte_pairs.round_trip_digests(docs.limit(0), ranks_file).collect() == []
