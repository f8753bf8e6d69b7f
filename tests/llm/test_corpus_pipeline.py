"""The stages of the corpus pipeline on small tables with odd rows. All texts are made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

WORDS = "the of and river stone light walks over under green house little seven morning window paper".split()
#: The last columns have names that stages might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies int, kept boolean, id string, quality_score double"


def prose(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + rng.choice(["", "s", "ed", ","]) for _ in range(n))


def frame(spark, rows):
    """Documents of (doc_id, text, source)."""
    return spark.createDataFrame([(i, t, None, s, None, 7, None, "x", 0.1) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture
def tables(spark, tmp_path):
    """A folder whose ``labels`` mark no document."""
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def kept(df) -> list[tuple]:
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_bad_texts_go_and_clean_ones_stay(spark, tmp_path):
    good = [(i, prose(i), "web") for i in range(0, 900)]
    bad = [(i, " ".join([WORDS[i % 16].upper() + "!!"] * 40), "web") for i in range(900, 1200)]
    marks = [(i, int(i < 900), 0) for i in range(0, 1200, 3)]
    spark.createDataFrame(marks, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    rest = pipeline.keep_good_texts(spark, frame(spark, good + bad), str(tmp_path))
    ids = {r["doc_id"] for r in rest.collect()}
    assert len(ids & set(range(900))) > 880 and len(ids & set(range(900, 1200))) < 10


def test_one_row_of_each_text_stays(spark, tables):
    rows = [(1, "A b"), (2, "a B"), (3, "c"), (3, "c"), (3, "a b"), (4, None), (5, ""), (6, "d"), (7, "e"), (7, "f"), (None, "d"), (8, "F")]
    result = pipeline.drop_exact_copies(spark, frame(spark, [(i, t, "s") for i, t in rows]), tables)
    assert kept(result) == sorted([(3, "a b"), (3, "c"), (5, ""), (6, "d"), (7, "e"), (8, "F"), (None, "d")], key=str)


def test_one_document_of_each_near_group_stays(spark, tables):
    text = prose(1)
    rows = [(1, text), (2, text + " more"), (3, prose(2)), (4, None), (5, " "), (6, "one"), (None, text)]
    result = pipeline.drop_near_copies(spark, frame(spark, [(i, t, "s") for i, t in rows]), tables)
    assert kept(result) == sorted([r for r in rows if r[0] != 2], key=str)


def test_mix_repeats_whole_documents(spark, tables):
    rows = [(i, prose(i, 10), "ab"[i % 4 == 0]) for i in range(400)] + [(400, None, "a"), (401, "", None), (None, "x y", None), (8, prose(8, 10), "b")]
    result = pipeline.mix(spark, frame(spark, rows), tables)
    times = Counter(kept(result))
    texts = {(i, t) for i, t, _ in rows}
    assert set(times) <= texts and (400, None) not in times and (401, "") not in times
    assert times[None, "x y"] >= 1 and times[8, prose(8, 10)] % 2 == 0
    # Source a has 3,000 of about 4,000 words and is to have 5/7 of them, b the rest.
    words = Counter()
    for (i, text), n in times.items():
        words["b" if i is not None and i % 4 == 0 else "a"] += n * len(text.split())
    assert words["a"] == pytest.approx(5 / 7 * 4012, rel=0.02) and words["b"] == pytest.approx(2 / 7 * 4012, rel=0.02)


@pytest.mark.parametrize("n", [0, 30])
def test_the_whole_pipeline_runs(spark, tables, n):
    texts = [None, "", prose(1, 3000), prose(2), prose(2), *(prose(i) for i in range(3, 28))][:n]
    rows = [(i, t, None if i % 5 == 0 else "web") for i, t in enumerate(texts)]
    frame(spark, rows).write.parquet(f"{tables}/documents.parquet")
    result = pipeline.run(spark, tables).collect()
    assert bool(result) == bool(n) and all(r["restored"] and r["n_tokens"] for r in result)
    assert not {3, 4} <= {r["doc_id"] for r in result}
    columns = frame(spark, rows).columns
    for _, stage in pipeline.STAGES[:-1]:
        assert stage(spark, frame(spark, rows), tables).columns == columns
