"""Text operators on small tables. All texts, pages and turns here are made up for the tests."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugekit.llm import (
    chat_format,
    class_language_model,
    decontamination,
    html_extraction,
    line_dedup,
    near_duplicates,
    packing,
    quality,
    sample_pages,
    text_arrays,
    toxicity,
    vector_search,
)

DOCS = "doc_id long, text string, source string, score string"


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(3, 8))) for _ in range(n))


def docs(spark, *rows):
    return spark.createDataFrame([(i, t, None, "kept") for i, t in rows], DOCS)


def test_words_ignore_case_and_punctuation():
    a, b = text_arrays.words(["Élan, vital!"]), text_arrays.words(["élan vital"])
    assert (a.hashes == b.hashes).all() and list(text_arrays.words(["", "..", "x y"]).bounds) == [0, 0, 0, 2]


def test_packing_is_gapless_and_restores_ids(spark):
    from tokenizers import Tokenizer

    texts = {1: prose(1, 900), 2: "", 3: None, 4: "two  spaces \n and lines", 5: prose(5, 40), 6: "a <|endoftext|> b<|endoftext|>  c <|endoftext|>"}
    definition = packing.default_tokenizer()
    rows = packing.place(packing.tokenize(docs(spark, *texts.items()), definition, tokens=256), packing.Capacity(256)).collect()
    whole = Tokenizer.from_str(definition)
    for doc, text in texts.items():
        own = sorted((r for r in rows if r.doc_id == doc), key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in own), "<u4").tolist()
        assert ids == [*whole.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(r.length == 256 for r in own[1:])
    for sequence in {r.sequence_id for r in rows}:
        end = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 256


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    lengths = np.random.default_rng(3).integers(1, 90, 300)
    sequence, _ = packing.best_fit(lengths, packing.Capacity(100, documents=3, attention=6_000.0 + 90**2, rule=rule))
    for s in set(sequence):
        own = lengths[sequence == s]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 6_000 + 90**2


def test_repeated_lines_match_pairwise_comparison(spark):
    base = prose(7, 14).split()
    lines = [" ".join(base), " ".join(base[:3] + ["other"] + base[4:]), " ".join(base[1:]), " ".join(base[2:]), "short line", prose(8, 12)]
    table = docs(spark, (1, "\n".join(lines[:1])), (2, "\n".join(lines[1:])), (3, "short line\n" + lines[0].upper()), (4, None), (None, lines[0]))
    assert {(r.doc_id, r.line) for r in line_dedup.repeated_lines(table).collect()} == {(2, 0), (2, 1), (2, 2), (3, 1)}
    kept = line_dedup.drop_repeated_lines(table)
    assert kept.columns == table.columns
    assert {r.doc_id: r.text for r in kept.collect()} == {1: lines[0], 2: "\n".join(lines[4:]), 3: "short line", 4: None, None: lines[0]}


def test_long_lines_may_have_an_edit_for_every_twenty_words(spark):
    line = prose(30, 106).split()
    two, five, six = (" ".join("changed" if i % (100 // n) == 7 and i < 100 // n * n else w for i, w in enumerate(line)) for n in (2, 5, 6))
    shifted = " ".join([*line[:20], "new", *line[20:70], *line[71:]])
    other = " ".join([*line[:50], prose(31, 56)])
    table = docs(spark, *enumerate([" ".join(line), two, five, six, shifted, other]))
    found = {r.doc_id for r in line_dedup.repeated_lines(table).collect()}
    words = [text_arrays.words([t]).hashes for t in (" ".join(line), two, five, six, shifted, other)]

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            last, row[0] = row[0], i
            for j, y in enumerate(b, 1):
                last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        return row[-1]

    assert found == {i for i in range(6) if any(distance(words[i], words[j]) <= 5 for j in range(i))} >= {1, 2, 4}
    assert all(line_dedup.within_edits(a, b, k) == (distance(a, b) <= k) for a in words for b in words for k in (0, 1, 2, 5, 7))


def test_near_duplicates_share_a_group(spark):
    text = prose(9, 300)
    words = text.split()
    near, far = " ".join(words[:100] + ["changed"] + words[101:]), " ".join(words[:150]) + " " + prose(10, 150)
    table = docs(spark, (5, text), (3, near), (8, text), (9, far), (10, None), (11, ""), (None, text))
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(table).collect()}
    assert groups == {5: 3, 3: 3, 8: 3, 9: 9, 10: 10, 11: 10}


def test_near_duplicates_are_found_among_many_texts_on_one_template(spark):
    template = prose(20, 352)
    texts = {i: f"{template} {prose(100 + i, 48)}" for i in range(200)}
    texts |= {1_000 + i: " ".join([*texts[i].split()[:367], prose(900 + i, 33)]) for i in range(40)}
    groups = {r.doc_id: r.group_id for r in near_duplicates.near_duplicate_groups(docs(spark, *texts.items())).collect()}
    assert groups == {i: i % 1_000 for i in texts}


def test_benchmark_item_is_found_inside_a_text(spark):
    item = prose(11, 30)
    items = spark.createDataFrame([(1, item), (2, prose(12, 25)), (3, ""), (4, None)], "item_id long, text string")
    table = docs(spark, (1, prose(13, 80) + " " + item.upper() + ", " + prose(14, 50)), (2, prose(15, 200)), (3, None))
    (match,) = decontamination.find_items(table, items).collect()
    assert (match.doc_id, match.item_id, match.first_word, match.n_words, match.similarity) == (1, 1, 80, 30, 1.0)
    assert {r.doc_id for r in decontamination.drop_contaminated(table, items).collect()} == {2, 3}


def test_hamming_index_finds_every_print_within_the_radius():
    rng = np.random.default_rng(2)
    items = rng.integers(0, 2**63, 40, dtype=np.uint64)
    windows = np.concatenate([items ^ np.uint64((1 << k) - 1) for k in (0, 5, 10, 11)])
    found = set(zip(*(x.tolist() for x in decontamination.near_prints(windows, items, 10)), strict=True))
    assert found == {(w, i) for w in range(len(windows)) for i in range(40) if int(windows[w] ^ items[i]).bit_count() <= 10}


def test_classifiers_tell_made_up_classes_apart():
    rng, vocabulary = random.Random(1), prose(1, 300).split()
    clean = [" ".join(rng.choices(vocabulary, k=60)) for _ in range(240)]
    endings = ["ab", "ec", "id", "of", "uge"]
    rude = [" ".join([*rng.choices(vocabulary, k=30), "zzqrk" + endings[i % 4], *rng.choices(vocabulary, k=30)]) for i in range(120)]
    unseen = [t.replace("zzqrk" + endings[i % 4], "zzqrk" + endings[4]) for i, t in enumerate(rude)]
    model = toxicity.train(clean[:120] + rude, np.repeat([0, 1], 120))
    assert toxicity.predict(unseen, model).mean() > toxicity.predict(clean[120:], model).mean() + 0.4
    poor = [t.replace(" ", "$$$ ") for t in clean]
    fitted = quality.train(quality.statistics(clean[:80] + poor[:80]), np.repeat([1, 0], 80))
    scores = quality.predict(quality.statistics(clean[80:120] + poor[80:120] + [""]), fitted)
    assert (scores[:40] > 0.5).all() and (scores[40:80] < 0.5).all() and 0 <= scores[80] <= 1


def test_quality_prior_counts_all_labels_and_not_the_sample(spark):
    table = docs(spark, *((i, prose(i, 40)) for i in range(80)))
    labels = spark.createDataFrame([(i, int(i % 8 > 0)) for i in range(80)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels, per_class=5)
    n = [sum(zlib.crc32(str(i).encode()) % 3 != 1 for i in range(80) if (i % 8 > 0) == k) for k in (False, True)]
    prior = [c - np.log(np.diag(f)).sum() for c, f in zip(model.constants, model.factors, strict=True)]
    assert np.exp(prior[1] - prior[0]) == pytest.approx(n[1] / n[0])


def test_main_text_leaves_out_what_surrounds_it():
    model = html_extraction.train(sample_pages.labelled_pages())
    page = "<body><nav><a href=/>Home</a></nav><article><h1>A &amp; B</h1><p>One\n two <b>three</b></p></article><div class=comments><p>Nice words</p></div><footer>End</foo"
    assert html_extraction.main_texts([page, ""], model) == ["A & B\nOne two three", ""]


def test_language_model_beats_single_words(spark):
    rows = [(i, " ".join(["red green blue" if i % 2 else "uno dos tres"] * 30)) for i in range(60)]
    scored = class_language_model.score_texts(docs(spark, *rows, (100, None))).collect()
    assert len(scored) == 61 and all(r.score > r.base_score for r in scored if r.n_tokens > 1)
    assert next(r for r in scored if r.doc_id == 100).n_tokens == 1
    counts = Counter(w for i, t in [*rows, (100, "")] if zlib.crc32(str(i).encode()) % 5 != 1 for w in [*t.split(), "\n"])
    total, distinct = sum(counts.values()), len(counts)
    for r in scored:
        own = [*dict(rows).get(r.doc_id, "").split(), "\n"]
        base = sum(np.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in own)
        assert (r.n_known, r.train_tokens, r.n_tokens) == (sum(w in counts for w in own), total, len(own)) and r.base_score == pytest.approx(base)


def test_rare_words_have_the_class_of_their_context_and_not_of_their_ending(spark):
    first, second = ([f"{c}{i}ing" for i in range(100)] for c in "xy")
    lines = [" ".join(f"filler{i}" for i in range(k, k + 100)) for k in range(0, 2_600, 100)] * 3
    lines += [f"alpha {a} gamma beta {b} delta" for a, b in zip(first, second, strict=True)] * 2 + ["alpha gamma " * 20, "beta delta " * 20] * 50
    held_out, training = ([i for i in range(2_000) if (zlib.crc32(str(i).encode()) % 5 == 1) == k] for k in (True, False))
    usual, swapped = (" ".join(f"alpha {a} gamma beta {b} delta" for a, b in zip(x, y, strict=True)) for x, y in ((first, second), (second, first)))
    table = docs(spark, *zip(training, lines, strict=False), (held_out[0], usual), (held_out[1], swapped))
    scores = {r.doc_id: r.score for r in class_language_model.score_texts(table).filter("held_out").collect()}
    assert scores[held_out[0]] > scores[held_out[1]] + 10


def test_chat_round_trip_and_order(spark):
    text = "a <|end|> <\\|end|> </s>[INST] \\"
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text), (2, 0, "assistant", None)], "conv_id long, turn long, role string, text string")
    told = chat_format.format_conversations(turns).withColumn("formatted", chat_format.formatted_text(F.col("segments")))
    rows = {r.conv_id: r for r in told.withColumn("turns", chat_format.read_turns(F.col("formatted"))).collect()}
    assert rows[1].turns == ["user\n" + text, "assistant\n" + text] and rows[1].in_order
    assert rows[1].formatted.count("<|end|>") == 2 and "</s>" not in rows[1].formatted
    assert rows[2].first_misplaced == 0 and rows[2].turns == ["assistant\n"]


def test_nearest_vectors_match_brute_force(spark):
    x = np.random.default_rng(4).normal(size=(400, 8)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(1_000, None), (1_020, [0.0] * 8), (1_040, [float("nan")] * 8)]
    found = vector_search.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    for q in range(0, 400, 20):
        scores = x.astype(float) @ x[q].astype(float)
        scores[q] = -np.inf
        assert [r.vec_id for r in sorted((r for r in found if r.query_id == q), key=lambda r: r["rank"])] == np.argsort(-scores)[:20].tolist()
    assert len(found) == 400
