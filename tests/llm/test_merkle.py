"""The dataset manifest against a tree that is built and folded in plain Python.

All rows are made up for the tests.
"""

from collections import defaultdict
from hashlib import sha256

from shipshape.llm.merkle import BLOCK, dataset_manifest

COLUMNS = ["doc_id", "source", "text"]
SCHEMA = "doc_id long, source string, text string, got string, digest string, pos long, tree string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values) -> str:
    texts = [None if v is None else str(v) for v in values]
    return digest(*["-" if t is None else f"{len(t.encode())}:{t}" for t in texts])


def prove(nodes: list[str]) -> tuple[str, list[list[list[str]]]]:
    """The root, and for each node the runs on its way up with its own place left empty."""
    ways, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for way, i in zip(ways, at, strict=True):
            run = nodes[i - i % 3 : i - i % 3 + 3]
            way.append(run[: i % 3] + [None] + run[i % 3 + 1 :])
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
        at = [i // 3 for i in at]
    return nodes[0], ways


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    groups = defaultdict(list)
    for doc_id, source, text, got, *_ in rows:
        entry = (doc_id is not None, doc_id or 0, leaf(doc_id, source, text), leaf(doc_id, source, got))
        groups[(source is not None, (source or "").encode())].append(entry)
    if not rows:
        return []
    trees = [(key, sorted(group)) for key, group in sorted(groups.items())]
    subtrees = [prove([e[2] for e in group]) for _, group in trees]
    root, upper = prove([subroot for subroot, _ in subtrees])
    out = []
    for (_, group), (subroot, ways), above in zip(trees, subtrees, upper, strict=True):
        for (known, doc_id, own, received), way in zip(group, ways, strict=True):
            folded, siblings = received, []
            for run in way + above:
                siblings += [s for s in run if s]
                folded = digest(*[s or folded for s in run])
            out.append((doc_id if known else None, own, subroot, root, digest(*siblings), folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows):
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = dataset_manifest(df, COLUMNS, "source", "doc_id", {"text": "got"})
    assert got.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows)


def row(doc_id, source, text, got=None):
    return (doc_id, source, text, text if got is None else got, "x", 5, "y")


def test_groups_of_every_small_size_and_odd_rows(spark):
    rows = [row(100 * n + i, f"s{n}", f"text {i}", "other" if i % 4 == 1 else None) for n in range(1, 12) for i in range(n)]
    rows += [row(5, None, None), row(None, None, "no id"), row(7, None, ""), row(8, "", "é\n日本"), row(9, "é", "x" * 100_000)]
    rows += [row(7, None, "same id"), row(7, None, "same id"), row(None, "Z", None)]
    check(spark, rows)


def test_a_group_of_several_blocks(spark):
    check(spark, [row(i, "big" if i % 50 else "small", f"t{i}", "changed" if i % 1000 == 3 else None) for i in range(BLOCK + 200)])


def test_one_row_and_no_rows(spark):
    check(spark, [row(1, "a", "alone")])
    check(spark, [])
    plain = dataset_manifest(spark.createDataFrame([row(1, "a", "alone"), row(2, "a", None)], SCHEMA), COLUMNS, "source", "doc_id")
    assert [r.verified for r in plain.collect()] == [True, True]
