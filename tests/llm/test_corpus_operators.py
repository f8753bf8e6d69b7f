"""The corpus operators against plain versions of what they compute.

All texts are made up for the tests.
"""

import gc
import hashlib
import os
import random
import re
import sys
import textwrap
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from shipshape.llm import exact_copies as copies
from shipshape.llm import repeats
from shipshape.llm.components import connected_components
from shipshape.llm.conversations import format_chats
from shipshape.llm.jaccard_join import jaccard_components
from shipshape.llm.language import fit_language_model, forward_backward, label_languages, learn_languages
from shipshape.llm.licenses import NOTICES, NoticeScanner, find_licenses, word_spans
from shipshape.llm.mixing import mix_sources, word_count
from shipshape.llm.pieces import SPACE, PieceEncoder, Vocabulary, encode_pieces
from shipshape.llm.quality import _feature_rows, fit_quality, score_quality
from shipshape.llm.repeats import remove_repeats, suffix_array
from shipshape.llm.top_k import DEPTHS, SortedLists, top_k
from shipshape.llm.work import possible_rows, without_ids

DOC = "doc_id long, text string, source string, id string, size string"
WORDS = "the of and river stone light walks over under green house little seven morning window paper".split()


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ed", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    """Null, empty, blank, short, repeated, similar and very long texts."""
    rng = random.Random(4)
    long = prose(rng, 30_000)
    base = [prose(rng, rng.choice([3, 9, 40, 200])) for _ in range(25)]
    near = [f"{b} {rng.choice(WORDS)}" for b in base[:8]] + [base[3].upper(), "x" + base[9][5:]]
    odd = [None, "", " \n\t ", "one", "One", "é" * 300, "a" * 900, "日本語 " * 60, long, long + " end", "ab " * 200]
    return base + near + odd + base[:5]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts as documents with further columns whose names the operators use themselves."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOC)


def lowered(text: str | None) -> bytes:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()


@pytest.mark.parametrize("prime", [copies.PRIME, 3])
def test_equal_texts_form_groups_even_when_fingerprints_collide(docs, texts, prime):
    groups = defaultdict(list)
    for i, text in enumerate(texts):
        groups[lowered(text)].append(i)
    want = {i: (max(g), len(g), i == max(g), hashlib.sha256(t).hexdigest()) for t, g in groups.items() for i in g}
    assert {r[0]: tuple(r)[1:] for r in copies.exact_copies(docs, prime=prime).collect()} == want


def test_fingerprints_of_parts_combine():
    data = np.random.default_rng(1).integers(0, 256, 3 * copies.CHUNK + 17).astype(np.uint8)
    for cut in (1, 500, copies.CHUNK):
        left, right = copies.fingerprint(data[:cut]), copies.fingerprint(data[cut:])
        assert copies.combine(left, right, len(data) - cut) == copies.fingerprint(data)


def test_mix_meets_the_targets(spark):
    rng = random.Random(2)
    rows = [(i, rng.choice(["a", "a", "a", "b", "c", None]), rng.choice([0, 5, 80, 300])) for i in range(6000)]
    mixed = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, size long")).collect()
    assert len(mixed) == len(rows)
    source, total = {r[0]: r[1] for r in rows}, sum(r[2] for r in rows)
    sizes = Counter()
    for _, s, size in rows:
        sizes[s] += size
    # Share by weight; what exceeds three times a source's size is shared again.
    weights, targets = dict(zip(["a", "b", "c", None], [5, 2, 1, 5], strict=True)), {}
    while True:
        free = {s: w for s, w in weights.items() if s not in targets}
        level = (total - sum(targets.values())) / sum(free.values())
        full = {s: 3 * sizes[s] for s, w in free.items() if level * w > 3 * sizes[s]}
        targets |= full or {s: level * w for s, w in free.items()}
        if not full:
            break
    taken = Counter()
    for r in mixed:
        taken[source[r["doc_id"]]] += r["taken"]
        assert r["taken"] <= 3 * r["size"] and r["source_size"] == sizes[source[r["doc_id"]]]
        assert r["target"] == pytest.approx(targets[source[r["doc_id"]]])
    assert all(abs(taken[s] - t) <= 1 for s, t in targets.items())


def test_mix_prefers_heavier_documents_and_repeats_itself(spark):
    from pyspark.sql import functions as F

    rows = [(i, "ab"[i % 2], 10, 4.0 if i % 4 < 2 else 1.0) for i in range(4000)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, w double")
    first = {r["doc_id"]: r["taken"] for r in mix_sources(df, quality=F.col("w"), weights=(1, 3)).collect()}
    assert first == {r["doc_id"]: r["taken"] for r in mix_sources(df.repartition(5), quality=F.col("w"), weights=(1, 3)).collect()}
    heavy, light = (sum(first[i] for i in range(0, 4000, 2) if (i % 4 < 2) == h) for h in (True, False))
    assert heavy > 1.5 * light


def test_word_count(spark):
    rows = spark.createDataFrame([("a b\n\nc",), ("  ",), (None,), ("é x y",)], "text string")
    assert [r[0] for r in rows.select(word_count(rows["text"])).collect()] == [3, 0, 0, 2]


def test_only_the_longest_snapshots_are_rendered(spark):
    # Made-up chat turns.
    turns = [(1, 0, "user", "hi"), (2, 0, "user", "hi"), (2, 1, "assistant", "hello"), (3, 0, "user", "hi"), (3, 1, "assistant", "hello")]
    turns += [(4, 0, "user", "ho"), (5, 0, None, "hi"), (6, 0, "user", None), (7, 0, "user", "<|im_end|>"), (4, 0, "user", "ho"), (None, 0, "user", "x")]
    rows = format_chats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
    got = {r["conv_id"]: (r["n_turns"], r["n_snapshots"], r["chat"]) for r in rows}
    assert set(got) == {2, 4, 5, 6, 7}
    assert got[2] == (2, 2, "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n")
    assert got[7][2].count("<|im_end|>") == 1


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(0, 0.2, 12).tolist()) for i in range(700)]
    vectors += [(i, vectors[5][1]) for i in range(700, 730)] + [(800, None), (801, [None] * 12), (802, [float("nan")] * 12), (803, [0.1])]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    usable = {i: np.pad(np.floor(np.array(v) * 1024).astype(int), (0, 12 - len(v))) for i, v in vectors if i not in (800, 801, 802)}
    want = []
    for q in range(0, 810, 100):
        if q in usable:
            order = sorted((-int(v @ usable[q]), i) for i, v in usable.items() if i != q)[:10]
            want += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(order)]
    assert sorted(map(tuple, top_k(df, df.where("vec_id % 100 = 0")).collect())) == want
    assert top_k(df.limit(0), df.limit(0)).count() == 0


def best_by_sorting(matrix, queries, k):
    """Rows of the form (query, vector, score); ids are places in the matrix."""
    scores = matrix[:queries] @ matrix.T
    found = []
    for q, row in enumerate(scores.tolist()):
        found += [(q, i, -s) for s, i in sorted((-s, i) for i, s in enumerate(row) if i != q)[:k]]
    return found


def test_queries_of_a_block_read_its_lists_together():
    matrix = np.random.default_rng(4).integers(-500, 500, (4000, 16))
    lists, reads = SortedLists(np.arange(4000), matrix), []
    bounds = lists._bounds
    lists._bounds = lambda *args: reads.append(len(args[0])) or bounds(*args)
    got = lists.top(np.arange(1000), matrix[:1000], 10)
    assert sorted(zip(*(column.tolist() for column in got), strict=True)) == sorted(best_by_sorting(matrix, 1000, 10))
    assert len(reads) <= 12


def test_lists_are_read_no_deeper_than_needed():
    matrix = (np.random.default_rng(5).normal(0, 1, (4000, 4)) * [100_000, 100, 1, 1]).astype(np.int64)
    lists = SortedLists(np.arange(4000), matrix)
    got = lists.top(np.arange(300), matrix[:300], 10)
    assert sorted(zip(*(column.tolist() for column in got), strict=True)) == sorted(best_by_sorting(matrix, 300, 10))
    assert np.mean(np.array(lists.depths) < len(DEPTHS) - 1) > 0.9


def jaccard_by_hand(texts: list[str | None], n: int, percent: int) -> list[tuple[int, int, int]]:
    sets = []
    for text in texts:
        words = re.findall(rb"[^\x20\x09-\x0D]+", lowered(text))
        sets.append({tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    return [(i, len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))]


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (1, 60)])
def test_jaccard_groups_equal_brute_force(spark, docs, texts, n, percent):
    assert sorted(map(tuple, jaccard_components(docs, n, percent).collect())) == jaccard_by_hand(texts, n, percent)


def test_jaccard_join_splits_a_large_group(spark, monkeypatch):
    rng = random.Random(8)
    base = [prose(rng, 60).split() for _ in range(3)]
    made = []
    for i in range(240):
        words = list(base[i % 3])
        for _ in range(rng.choice([1, 2, 4])):
            words[rng.randrange(60)] = f"w{rng.randrange(10**6)}"
        made.append(" ".join(words))
    monkeypatch.setattr("shipshape.llm.jaccard_join.BLOCK_GRAMS", 2500)
    df = spark.createDataFrame(list(enumerate(made)), "doc_id long, text string")
    assert sorted(map(tuple, jaccard_components(df, 2, 80).collect())) == jaccard_by_hand(made, 2, 80)


@pytest.mark.parametrize("longs", [1, 1 << 19])
def test_rows_are_kept_or_dropped_by_id(spark, monkeypatch, longs):
    monkeypatch.setattr("shipshape.llm.work.BITMAP_LONGS", longs)
    df = spark.createDataFrame([(None, "a"), *((i, "b") for i in range(-50, 500)), (3, "c")], "doc_id long, id string")
    gone = [-7, 3, 64, 499, 10**12]
    ids = spark.createDataFrame([(i,) for i in gone], "doc_id long")
    rows = sorted(map(tuple, df.collect()), key=str)
    assert sorted(map(tuple, without_ids(df, ids, "doc_id").collect()), key=str) == [r for r in rows if r[0] not in gone]
    possible = {r[0] for r in possible_rows(df, ids, "doc_id").collect()}
    assert possible >= {-7, 3, 64, 499} and len(possible) < (551 if longs == 1 else 9)
    assert without_ids(df, ids.limit(0), "doc_id").count() == len(rows)


def test_components_of_a_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(90, 120)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {**dict.fromkeys(range(10, 41), 10), **dict.fromkeys(range(90, 120), 90)}


def test_suffix_array_sorts_all_suffixes():
    rng = np.random.default_rng(5)
    for letters in (1, 2, 30):
        text = rng.integers(1, 1 + letters, 700).astype(np.uint8)
        order = suffix_array(text, 100)
        starts = [text.tobytes()[i : i + 100] for i in order]
        assert sorted(order.tolist()) == list(range(700)) and starts == sorted(starts)


def without_repeats(texts: list[str | None]) -> dict[int, tuple]:
    seen, want = set(), {}
    for i, text in enumerate(texts):
        data, removed = (text or "").encode(), bytearray(len((text or "").encode()))
        for p in range(len(data) - 99):
            window = data[p : p + 100]
            if window in seen:
                removed[p : p + 100] = b"\1" * 100
            seen.add(window)
        spans = [m.span() for m in re.finditer(b"\1+", removed)]
        want[i] = (len(data), spans, bytes(b for b, r in zip(data, removed, strict=True) if not r))
    return want


def kept_parts(df) -> dict[int, tuple]:
    return {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in df.collect()}


def test_repeats_equal_brute_force(docs, texts):
    assert kept_parts(remove_repeats(docs)) == without_repeats(texts)


def test_a_passage_in_many_surroundings_is_not_sorted_at_once(spark, monkeypatch):
    rng = random.Random(8)
    passage = prose(rng, 30)
    texts = [prose(rng, 20) + passage[: rng.choice([60, 97, 99, 130])] + prose(rng, 20) for _ in range(400)]
    sort = repeats.repeated_windows

    def small_sort(*columns):
        assert sum(map(len, columns[-2])) < 20_000
        return sort(*columns)

    monkeypatch.setattr(repeats, "repeated_windows", small_sort)
    monkeypatch.setattr(repeats, "SORT_BYTES", 2_000)
    monkeypatch.setattr(repeats, "GRAM_BYTES", 2_000, raising=False)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    assert kept_parts(remove_repeats(docs)) == without_repeats(texts)


@pytest.fixture(scope="module")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_rows_without_an_id_or_with_a_shared_one_are_documents_too(spark):
    rng = random.Random(9)
    passage, other, short = prose(rng, 40), prose(rng, 60), "Only a few words."
    rows = [(None, passage), (None, None), (None, short), (None, short), (1, "x" + passage), (2, other), (2, other), (2, other + "!")]
    rows += [(2, None), (3, short), (-(2**63), passage + "?")]
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    size = {text: len(text or "") for _, text in rows}
    assert sorted((str(r["doc_id"]), r["n_bytes"]) for r in got) == sorted((str(i), size[t]) for i, t in rows)
    assert all(r["n_bytes"] == len(r["kept"]) + sum(b - a for a, b in r["spans"]) for r in got)
    kept = [(r["doc_id"], bytes(r["kept"]).decode()) for r in got]
    assert (None, passage) in kept and (1, "x") in kept and (-(2**63), "?") in kept
    assert kept.count((None, short)) == 2 and (3, short) in kept
    # One of the three long texts under id 2 keeps the passage that they share.
    assert sorted(t for i, t in kept if i == 2) in (["", "", "!", other], ["", "", "", other + "!"])


def test_pieces_equal_the_public_encoder_and_restore_the_text(vocabulary, texts):
    import sentencepiece

    rng, pieces = random.Random(6), list(vocabulary.ranks)
    mixed = [t or "" for t in texts] + ["".join(rng.choices(pieces, k=8)).replace(SPACE, " ") for _ in range(500)]
    public = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    encoder = PieceEncoder(vocabulary)
    ids = encoder.encode(mixed)
    assert ids == public.encode(mixed)
    assert [encoder.decode(i) for i in ids] == mixed
    assert encoder.decode(encoder.encode([f"a {SPACE} b"])[0]) == f"a {SPACE} b"


def test_neighbours_fit_if_merging_their_joined_text_gives_them(vocabulary):
    rng, ids = np.random.default_rng(15), np.array(list(vocabulary.ids.values()))
    left, right = rng.choice(ids, (2, 5000))
    merged = [list(vocabulary.merges(vocabulary.pieces[a] + vocabulary.pieces[b]))[-1][1] for a, b in zip(left, right, strict=True)]
    want = [parts == [vocabulary.pieces[a], vocabulary.pieces[b]] for parts, a, b in zip(merged, left, right, strict=True)]
    assert vocabulary.fitting(left, right).tolist() == want and 0 < sum(want) < len(want)


def test_words_of_all_lengths_advance_together(vocabulary, monkeypatch):
    calls, viterbi = [], PieceEncoder._viterbi
    monkeypatch.setattr(PieceEncoder, "_viterbi", lambda *args: calls.append(args) or viterbi(*args))
    text = " ".join("wordsofmanylengths"[:n] for n in range(1, 19))
    encoder = PieceEncoder(vocabulary)
    assert encoder.decode(encoder.encode([text])[0]) == text
    assert len(calls) == 1


def test_encoder_remembers_a_bounded_number_of_characters(vocabulary, monkeypatch):
    monkeypatch.setattr("shipshape.llm.pieces.REMEMBERED_CHARS", 20_000)
    rng, encoder = random.Random(12), PieceEncoder(vocabulary)
    fresh = PieceEncoder(vocabulary)
    for _ in range(30):
        # Made up for the test: texts without spaces, each one long word, and many short words.
        batch = ["".join(rng.choices("日本語の文章はひとつ", k=rng.choice([5, 60, 3000]))) for _ in range(5)]
        batch.append(" ".join(f"w{rng.randrange(10**9)}" for _ in range(100)))
        fresh.words.clear()
        assert encoder.encode(batch) == fresh.encode(batch)
        assert sum(map(len, encoder.words)) <= 20_000 and max(map(len, encoder.words), default=0) <= 64


def test_encoder_holds_few_megabytes_of_words(vocabulary):
    encoder, most = PieceEncoder(vocabulary), 0
    for start in range(0, 120_000, 20_000):
        encoder.encode([" ".join(f"w{i}" for i in range(start, start + 20_000))])
        most = max(most, sum(map(sys.getsizeof, (encoder.words, *encoder.words, *encoder.words.values()))))
    assert most < 15 << 20


def test_features_of_many_texts_take_little_memory_at_once():
    text = prose(random.Random(21), 400)
    batch = pa.RecordBatch.from_arrays([pa.array([True] * 1500), pa.array([text] * 1500)], names=["trusted", "text"])
    tracemalloc.start()
    try:
        rows = sum(len(part) for part in _feature_rows(iter([batch])))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == 1500
    assert peak < 40 << 20


def test_later_jobs_get_the_encoders_memory_back(spark, docs, vocabulary):
    def encoders(batches):
        gc.collect()
        held = sum(isinstance(x, PieceEncoder) for x in gc.get_objects())
        yield from (pa.RecordBatch.from_pydict({"n": [held] * len(batch)}) for batch in batches)

    encode_pieces(docs.repartition(8), vocabulary).write.format("noop").mode("overwrite").save()
    assert spark.range(0, 8, 1, 8).mapInArrow(encoders, "n long").agg({"n": "max"}).first()[0] == 0


def test_every_document_is_encoded(docs, texts, vocabulary):
    rows = encode_pieces(docs, vocabulary).collect()
    assert len(rows) == len(texts) and all(r["restored"] and r["n_tokens"] == len(r["ids"]) for r in rows)


def test_forward_backward_equals_enumeration():
    import itertools

    rng = np.random.default_rng(7)
    evidence, transitions = rng.normal(size=(5, 2)), rng.normal(size=(2, 2))
    chances = np.zeros((5, 2))
    for path in itertools.product(range(2), repeat=5):
        weight = np.exp(sum(evidence[t, y] for t, y in enumerate(path)) + sum(transitions[a, b] for a, b in itertools.pairwise(path)))
        # Before the first word all labels are equally likely.
        chances[np.arange(5), path] += weight * np.exp(transitions[:, path[0]]).sum()
    got, _ = forward_backward(evidence, transitions, np.zeros(5, int))
    assert np.allclose(got, chances / chances.sum(1, keepdims=True))


def test_words_of_mixed_languages_are_labelled(spark):
    rng = random.Random(9)
    make = {"aa": lambda: "".join(rng.choices("bdgou", k=5)), "zz": lambda: "".join(rng.choices("kstie", k=5))}
    text = lambda lang, n: " ".join(make[lang]() for _ in range(n))
    model = fit_language_model([(text(lang, 30), lang) for lang in make for _ in range(60)])
    rows = [(1, f"{text('aa', 70)} {text('zz', 30)}"), (2, None), (3, "12 !"), (4, ""), (5, text("zz", 400))]
    got = {r["doc_id"]: r for r in label_languages(spark.createDataFrame(rows, "doc_id long, text string"), model).collect()}
    assert [tuple(s) for s in got[1]["spans"]] == [("aa", 70), ("zz", 30)] and got[1]["lang"] == "aa"
    assert [got[i]["lang"] for i in (2, 3, 4, 5)] == ["und", "und", "und", "zz"]


def test_quality_is_learned_from_good_and_unmarked_texts(spark):
    rng = random.Random(10)
    bad = lambda: " ".join([rng.choice(WORDS).upper() + "!!"] * 40)
    truth = {i: int(rng.random() < 0.7) for i in range(1500)}
    df = spark.createDataFrame([(i, prose(rng, 60) if good else bad()) for i, good in truth.items()] + [(9000, None)], "doc_id long, text string")
    marks = spark.createDataFrame([(i, truth[i]) for i in range(0, 1500, 3)], "doc_id long, quality int")
    scores = {r["doc_id"]: r["score"] for r in score_quality(df, fit_quality(df, marks)).collect()}
    assert sum((scores[i] >= 0.5) == good for i, good in truth.items()) > 0.97 * len(truth)
    assert 0 <= scores[9000] <= 1


def test_nothing_to_learn_from_gives_neutral_results(docs, nothing, texts, spark):
    marks = spark.createDataFrame([(1, 0), (10**9, 1), (2, None)], "doc_id long, quality int")
    for marked in (marks, marks.limit(0)):
        assert {r["score"] for r in score_quality(docs, fit_quality(docs, marked)).collect()} == {0.5}
    assert score_quality(nothing, fit_quality(nothing, marks)).count() == 0
    langs = docs.withColumn("lang", docs["source"])
    for learned in (langs.limit(0), langs.where("doc_id < 0")):
        rows = label_languages(docs, learn_languages(learned)).collect()
        assert len(rows) == len(texts) and {(r["lang"], r["score"], len(r["spans"])) for r in rows} == {("und", 0.0, 0)}


def test_license_notices_need_the_exact_wording(spark):
    texts = [
        "Some text.\nLicensed under CC BY-NC 4.0.\nMore text.",
        "Licensed under CC BY-XX 9.0.",
        "A driving license is needed.",
        "Made by hand. Released  under the\nMIT license. This work is licensed under the GNU General Public License, version 2.",
        None,
        "",
    ]
    found = find_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license"]) for r in found) == [(0, "CC-BY-NC-4.0"), (3, "GPL-2.0"), (3, "MIT")]
    first = next(r for r in found if r["doc_id"] == 0)
    assert texts[0][first["start"] :][: first["length"]] == "Licensed under CC BY-NC 4.0."


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("# SPDX-License-Identifier: MIT\nimport os", "MIT"),
        ("/*\n * Licensed under the Apache License, Version 2.0.\n */", "Apache-2.0"),
        ("<!--SPDX-License-Identifier: Apache-2.0-->", "Apache-2.0"),
        ("Released under the MIT License", "MIT"),
        ("The code, made by hand, is released under the MIT License, as always", "MIT"),
        ("\n".join(f"// {line}" for line in textwrap.wrap(NOTICES[3][1], 40)), "MIT"),
        ("// SPDX-License-Identifier: MIT OR Apache-2.0", "MIT OR Apache-2.0"),
        ("SPDX-License-Identifier: (MIT OR Apache-2.0) AND BSD-3-Clause", "(MIT OR Apache-2.0) AND BSD-3-Clause"),
        ("SPDX-License-Identifier: GPL-2.0-only WITH Classpath-exception-2.0", "GPL-2.0 WITH Classpath-exception-2.0"),
        ("SPDX-License-Identifier: BSD-2-Clause", "BSD-2-Clause"),
        ("SPDX-License-Identifier: MPL-2.0", "MPL-2.0"),
        ("License: MIT", "MIT"),
        ('"license": "MIT-0",', "MIT-0"),
        ("Licensed under MIT.", "MIT"),
        ("Licensed under MIT/Apache-2.0", "MIT OR Apache-2.0"),
        ("Licensed under the Apache License 2.0.", "Apache-2.0"),
        ("Distributed under the Apache License, Version 2.0.", "Apache-2.0"),
        ("Released under the GNU GPLv3.", "GPL-3.0"),
        ("licensed under the terms of the\n# GNU Lesser General Public License v2.1 or later.", "LGPL-2.1"),
        ("licensed under version 3 of the GNU General Public License", "GPL-3.0"),
        ("Released under the 3-clause BSD license", "BSD-3-Clause"),
    ],
)
def test_license_notices_in_comments_and_sentences(text, license):
    assert [found[2] for found in NoticeScanner(NOTICES, 0.1).find(text)] == [license]


@pytest.mark.parametrize("text", ["License: mittens", "Licensed under the GPL 9.", "available under a bridge", "Licensed under ", "license: ("])
def test_other_words_after_licensed_under_name_no_license(text):
    assert not list(NoticeScanner(NOTICES, 0.1).find(text))


def test_cue_words_lead_to_every_notice_that_a_search_from_every_word_finds():
    rng, scanner = random.Random(3), NoticeScanner(NOTICES, 0.1)
    for license, notice in NOTICES:
        words = notice.split()
        if len(words) > 30:  # a changed word, as in edited notices, but none that names the license
            words[rng.choice([k for k in range(1, 20) if words[k].islower()])] = "thing"
        text = f"{prose(rng, 12)}. {' '.join(words)} {prose(rng, 12)}"
        everywhere = {found[:3] for a, _ in word_spans(text) if (found := scanner.best(text, a))}
        assert {found[2] for found in scanner.find(text)} == {license} == {name for _, _, name in everywhere}


def test_clauses_tell_the_bsd_licenses_apart():
    """The numbered lists are laid out as in source files."""
    for name, notice in NOTICES:
        if name.startswith("BSD") and len(notice) > 99:
            first, *clauses = notice.replace("met: ", "met:|").replace("disclaimer. ", "disclaimer.|").replace("distribution. ", "distribution.|").split("|")
            text = "\n".join([f" * {first}", *(f" * {n}. {clause}" for n, clause in enumerate(clauses, 1))])
            assert [found[2] for found in NoticeScanner(NOTICES, 0.1).find(text)] == [name]


def test_license_search_takes_odd_tables(spark, docs, nothing):
    assert find_licenses(nothing).count() == find_licenses(docs).count() == 0
    long = "word " * 200_000 + "License: MIT"
    rows = [(1, long, "x"), (1, "License: MIT", "x"), (1, "License: MIT", "x"), (None, "License: ISC", "x")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string, license string")).collect()
    assert sorted((r["doc_id"] or 0, r["start"], r["license"]) for r in found) == [(0, 0, "ISC"), (1, 0, "MIT"), (1, 0, "MIT"), (1, 1_000_000, "MIT")]


@pytest.mark.parametrize(
    ("kind", "version", "license"),
    [
        ("", "3", "GPL-3.0"),
        ("", "2", "GPL-2.0"),
        ("Affero ", "3", "AGPL-3.0"),
        ("Lesser ", "3", "LGPL-3.0"),
        ("Lesser ", "2.1", "LGPL-2.1"),
        ("Library ", "2", "LGPL-2.0"),
        ("", "9", None),
        ("Other ", "3", None),
    ],
)
def test_license_names_and_versions_must_match(kind, version, license):
    text = (
        f"# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU {kind}General Public License as\n"
        f"# published by the Free Software Foundation, either version {version} of the\n# License, or (at your option) any later version.\n"
    )
    assert [found[2] for found in NoticeScanner(NOTICES, 0.1).find(text)] == ([license] if license else [])


def test_empty_tables_give_empty_results(nothing, vocabulary):
    for result in (
        copies.exact_copies(nothing),
        mix_sources(nothing),
        jaccard_components(nothing),
        remove_repeats(nothing),
        encode_pieces(nothing, vocabulary),
        find_licenses(nothing),
    ):
        assert result.count() == 0
