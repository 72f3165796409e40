"""Repeated lines in tables with odd rows. All texts are made up for the tests."""

import random

import numpy as np
from pyspark.sql import functions as F

from gaugekit.llm import line_dedup, text_arrays

A, B, C = (" ".join(f"{c}{i}" for i in range(12)) for c in "abc")
A_EDITED = A.replace("a5", "other")


def test_a_line_stays_in_the_text_where_it_is_the_first(spark):
    rows = [(1, A), (2, f"{B}\n{A_EDITED}"), (2, f"{C}\n{C}"), (3, f"x\n{B}"), (3, f"x\n{B}"), (4, None), (5, ""), (None, A)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("_id", "_gone", "_changed", "line", "version", "gone"):
        table = table.withColumn(name, F.lit("own column"))
    kept = line_dedup.drop_repeated_lines(table)
    assert kept.columns == table.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == sorted([(1, A), (2, B), (2, C), (3, "x"), (3, "x"), (4, ""), (5, ""), (0, A)])
    assert kept.filter("_id = 'own column' AND _changed = 'own column'").count() == len(rows)
    assert sorted(tuple(r) for r in line_dedup.repeated_lines(table).collect()) == [(2, 1), (2, 1), (3, 1)]


def test_an_empty_table_has_no_repeated_lines(spark):
    assert line_dedup.drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string, n_chars int")).count() == 0


def _edited(rng, line, edits):
    line = list(line)
    for at in rng.sample(range(len(line)), edits):
        line[at] = f"new{rng.randrange(10**9)}"
    return line


def test_rarest_runs_outlast_all_edits_and_parity_never_parts_alike_lines():
    rng = random.Random(5)
    for n in (40, 87, 200, 640):
        line = [f"w{rng.randrange(10**6)}" for _ in range(n)]
        most = n // line_dedup.WORDS_PER_EDIT
        found = text_arrays.words([" ".join(line), *(" ".join(_edited(rng, line, most)) for _ in range(20))])
        runs = text_arrays.shingles(found)
        taken = line_dedup.rarest_runs(runs, runs.hashes % np.uint64(3), np.full(21, most))
        first, *others = (set(runs.hashes[a:b][taken[a:b]]) for a, b in zip(runs.bounds, runs.bounds[1:]))
        assert all(first & other for other in others) and len(first) < n // 2
        bits = line_dedup.parity(found)
        assert max(int(np.bitwise_count(bits[:, 0] ^ bits[:, k]).sum()) for k in range(1, 21)) <= 2 * most


def test_only_lines_that_share_a_rare_run_are_read_again(spark, monkeypatch):
    rng = random.Random(6)
    lines = [[f"w{rng.randrange(10**6)}" for _ in range(60)] for _ in range(50)]
    texts = [" ".join(x) for x in [*lines, _edited(rng, lines[7], 3), _edited(rng, lines[9], 20)]]
    stored, materialize = {}, line_dedup.materialize

    def counted(rows, purpose):
        table = materialize(rows, purpose)
        if "words" in rows.columns:
            stored["words"] = table.count()
        return table

    monkeypatch.setattr(line_dedup, "materialize", counted)
    found = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [tuple(r) for r in found] == [(50, 0)] and stored["words"] <= 4
