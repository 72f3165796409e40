"""Near-duplicate groups against a comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from gaugekit.llm import near_duplicates as nd

WORDS = [f"w{i}" for i in range(3_000)]


def changed(rng, text, n):
    words = text.split()
    for at in rng.sample(range(len(words)), n):
        words[at] = rng.choice(WORDS)
    return " ".join(words)


def all_pairs_groups(rows, weights):
    """The smallest id that each text is linked to, comparing every text with every other one."""
    hashes, counts, bounds = nd._counted([t for _, t in rows])
    sets = [dict(zip(hashes[a:b].tolist(), weights(hashes[a:b], counts[a:b]).tolist(), strict=True)) for a, b in zip(bounds, bounds[1:], strict=False)]
    group = list(range(len(rows)))
    for i, x in enumerate(sets):
        for j, y in enumerate(sets[:i]):
            shared = sum(min(w, y[h]) for h, w in x.items() if h in y)
            if shared >= nd.SIMILARITY * (sum(x.values()) + sum(y.values()) - shared):
                group = [group[j] if g == group[i] else g for g in group]
    first = {}
    for (doc_id, _), g in zip(rows, group, strict=True):
        first[g] = min(first.get(g, doc_id), doc_id)
    return {(doc_id, first[g]) for (doc_id, _), g in zip(rows, group, strict=True)}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(8)
    template = " ".join(rng.choices(WORDS, k=150))
    texts = [f"{template} {' '.join(rng.choices(WORDS, k=60))}" for _ in range(60)]
    texts += [changed(rng, rng.choice(texts), rng.randint(0, 8)) for _ in range(120)]
    rows = [(7 * i % 1_009, t) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    weights = nd.Weights(*nd.common_shingles(table))
    assert {tuple(r) for r in nd.near_duplicate_groups(table).collect()} == all_pairs_groups(rows, weights)


def test_different_texts_with_one_id_are_documents_of_their_own(spark):
    rng = random.Random(9)
    a, b, c = (" ".join(rng.choices(WORDS, k=80)) for _ in range(3))
    rows = [(1, a), (2, b), (2, c), (3, c), (4, a), (4, a), (5, None), (None, a), (6, b), (6, changed(rng, b, 1))]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumn("version", F.lit("own column"))
    kept = nd.drop_near_duplicates(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, a), (2, b), (2, c), (5, ""), (0, a)])
    assert nd.near_duplicate_groups(table.limit(0)).count() == 0


def test_sketches_count_differing_samples(spark):
    drawn = np.random.default_rng(1).normal(size=(2, nd.BANDS * nd.ROWS)).astype(np.float32)
    drawn[1, ::3] = drawn[0, ::3]
    low, high = nd.sketch(drawn)
    bits = drawn.view(np.uint32) * np.uint32(0x9E3779B1) >> np.uint32(29)
    row = spark.createDataFrame([(*low.tolist(), *high.tolist())], "a long, b long, c long, d long")
    assert row.select(F.expr(f"{nd.differing('a', 'b')} + {nd.differing('c', 'd')}")).first()[0] == (bits[0] != bits[1]).sum()
