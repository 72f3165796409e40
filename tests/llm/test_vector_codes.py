"""Vector compression against exhaustive search on made-up vectors."""

import numpy as np
import pytest

from gaugekit.llm import vector_codes

VECTORS = "vec_id long, embedding array<float>, label int, code string"


def exhaustive(rows, parts=4):
    """Ids, codes and errors with every entry compared with every part."""
    rows = sorted((r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])), key=lambda r: r[0])
    whole = np.floor(np.array([r[1] for r in rows], np.float32).astype(float) * 1024).astype(np.int64)
    codes, errors = [], 0
    for own in np.split(whole, parts, axis=1):
        book = own[:256].copy()
        for last in (False, False, False, False, True):
            away = ((own[:, None] - book[None]) ** 2).sum(-1)
            nearest = away.argmin(axis=1)
            for k in set() if last else set(nearest.tolist()):
                book[k] = own[nearest == k].sum(axis=0) // (nearest == k).sum()
        codes.append(nearest)
        errors = errors + away.min(axis=1)
    return {r[0]: ("".join(f"{c:02x}" for c in code), int(e), r[2]) for r, code, e in zip(rows, zip(*codes, strict=True), errors, strict=True)}


@pytest.mark.parametrize("n", [5, 900])
def test_codes_equal_exhaustive_search(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, rng.normal(0, 0.2, 8).round(1 + i % 2).tolist(), None if i % 7 == 0 else i % 3, "x") for i in range(n)]
    rows += [(n, None, 1, None), (n + 1, [None] * 8, 1, None), (n + 2, [float("nan")] * 8, 1, None), (n + 3, [float("inf")] * 8, 1, None), (n + 4, rows[2][1], 2, None)]
    found = vector_codes.coded_vectors(spark.createDataFrame(rows, VECTORS)).collect()
    want = exhaustive(rows)
    assert {r["vec_id"]: (r["code"], r["error"]) for r in found} == {i: w[:2] for i, w in want.items()}
    assert {r["vec_id"]: r["label_error"] for r in found} == {i: sum(e for _, e, other in want.values() if other == label) for i, (_, _, label) in want.items()}
    assert len({r["codebooks_sha256"] for r in found}) == 1


def test_search_is_exact_when_parts_lie_far_from_all_entries():
    rng = np.random.default_rng(2)
    book = vector_codes.Codebook(np.repeat(rng.integers(-50, 50, (70, 3)), 2, axis=0))
    parts = rng.integers(-100_000, 100_000, (300, 3))
    away = ((parts[:, None] - book.entries[None]) ** 2).sum(-1)
    found, distance = book.nearest(parts)
    assert (found == away.argmin(axis=1)).all() and (distance == away.min(axis=1)).all()


def test_no_usable_vectors_give_no_codes(spark):
    assert vector_codes.coded_vectors(spark.createDataFrame([(1, None, 1, None)], VECTORS)).collect() == []


def test_vectors_of_another_length_are_left_out(spark):
    rows = [(1, [0.5] * 8, 1, None), (2, [0.5] * 4, 1, None), (3, [], 1, None)]
    assert [r["vec_id"] for r in vector_codes.coded_vectors(spark.createDataFrame(rows, VECTORS)).collect()] == [1]
