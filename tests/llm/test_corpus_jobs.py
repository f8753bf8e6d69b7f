"""The corpus jobs over whole tables: columns, types, folds and hashes."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shipshape.llm import jobs
from shipshape.sources.tables import read_table


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r["doc_id"]: r for r in read_table(spark, sf001, "documents").collect()}


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def test_quality_is_learned_from_two_thirds_and_holds_on_the_rest(spark, sf01):
    scored = jobs.document_quality(spark, sf01)
    assert scored.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("score", "double"), ("predicted", "int")]
    rows = {r["doc_id"]: r for r in scored.collect()}
    assert len(rows) == read_table(spark, sf01, "documents").count()
    assert all(r["held_out"] == held_out(i) and 0 <= r["score"] <= 1 and r["predicted"] == (r["score"] >= 0.5) for i, r in rows.items())
    marks = {r["doc_id"]: r["quality"] for r in read_table(spark, sf01, "labels").where("quality IS NOT NULL").collect()}
    tested = [rows[i]["predicted"] == mark for i, mark in marks.items() if i in rows and held_out(i)]
    assert sum(tested) >= 0.9 * len(tested) > 0


def test_languages_are_learned_from_two_thirds_and_hold_on_the_rest(spark, sf01):
    labelled = jobs.document_languages(spark, sf01)
    assert labelled.dtypes == [("doc_id", "bigint"), ("held_out", "boolean"), ("lang_pred", "string"), ("score", "double")]
    rows = {r["doc_id"]: r for r in labelled.collect()}
    documents = read_table(spark, sf01, "documents").collect()
    assert len(rows) == len(documents)
    assert all(r["held_out"] == held_out(i) and 0 <= r["score"] <= 1 for i, r in rows.items())
    tested = [rows[d["doc_id"]]["lang_pred"] == d["lang"] for d in documents if held_out(d["doc_id"]) and d["lang"] and re.search(r"[^\W\d_]", d["text"] or "")]
    assert sum(tested) >= 0.95 * len(tested) > 0


def test_repeated_passages_leave_the_first_of_each(spark, sf001, documents):
    kept = jobs.repeated_passages(spark, sf001)
    assert kept.dtypes == [("doc_id", "bigint"), ("n_bytes", "bigint"), ("n_removed", "bigint"), ("n_spans", "bigint"), ("kept_sha256", "string")]
    seen, want = set(), []
    for doc_id in sorted(documents):
        data = (documents[doc_id]["text"] or "").encode()
        removed = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                removed[start : start + 100] = b"\1" * 100
            seen.add(window)
        rest = bytes(b for b, gone in zip(data, removed, strict=True) if not gone)
        want.append((doc_id, len(data), sum(removed), len(re.findall(b"\1+", removed)), hashlib.sha256(rest).hexdigest()))
    assert sorted(map(tuple, kept.collect())) == want


def test_exact_copies_keep_the_latest(spark, sf001, documents):
    found = jobs.exact_document_copies(spark, sf001).select("doc_id", "keep_id", "group_size", "kept", "text_sha256").collect()
    groups = defaultdict(list)
    for doc_id, row in documents.items():
        groups[re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or "")].append(doc_id)
    want = [(i, max(g), len(g), i == max(g), hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for i in g]
    assert sorted(map(tuple, found)) == sorted(want)


def test_similar_documents_share_nine_tenths_of_their_shingles(spark, sf001, documents):
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jobs.similar_documents(spark, sf001).collect()}
    shingles = {}
    for doc_id, row in documents.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), row["text"] or ""))
        shingles[doc_id] = {tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))} if words else set()
    component = {i: i for i in documents}
    holders = defaultdict(list)
    for i, grams in shingles.items():
        for gram in grams:
            holders[gram].append(i)
    for i in sorted(documents):
        shared = Counter(other for gram in shingles[i] for other in holders[gram] if other < i)
        for other, n in shared.items():
            if 100 * n >= 90 * (len(shingles[i]) + len(shingles[other]) - n):
                old, new = sorted((component[i], component[other]), reverse=True)
                component = {k: new if v == old else v for k, v in component.items()}
    assert found == {i: (len(shingles[i]), component[i]) for i in documents}


def test_nearest_vectors_by_whole_number_scores(spark, sf001):
    found = jobs.nearest_vectors(spark, sf001).select("query_id", "rank", "vec_id", "score")
    assert [kind for _, kind in found.dtypes] == ["bigint", "int", "bigint", "bigint"]
    rows = read_table(spark, sf001, "embeddings").collect()
    vector_col = next(name for name, value in rows[0].asDict().items() if isinstance(value, list))
    whole = {r["vec_id"]: [int(1024 * float(x) // 1) for x in r[vector_col]] for r in rows if r[vector_col] and None not in r[vector_col]}
    want = []
    for query in (i for i in whole if i % 100 == 0):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:10], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(want)


def test_mix_takes_whole_epochs_and_a_part(spark, sf001, documents):
    rows = jobs.source_mix(spark, sf001).collect()
    assert {r["doc_id"] for r in rows} == set(documents)
    assert all(0 <= r["taken"] <= 3 * r["size"] and r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", documents[r["doc_id"]]["text"] or "")) for r in rows)


def test_texts_survive_their_pieces_and_chats_keep_their_turns(spark, sf001, documents):
    assert jobs.document_pieces(spark, sf001).count() == len(documents)
    assert jobs.chat_texts(spark, sf001).count() > 0
