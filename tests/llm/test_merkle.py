"""The manifest's roots and proofs against trees built by plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from rentstar.llm import merkle


def digest(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes: list[str], fan_out: int) -> tuple[str, list[list[str]]]:
    """The root of a tree, and each leaf's siblings from leaf to root."""
    siblings, at, level = [[] for _ in nodes], list(range(len(nodes))), nodes
    while len(level) > 1:
        for leaf, k in enumerate(at):
            run = range(k - k % fan_out, min(len(level), k - k % fan_out + fan_out))
            siblings[leaf] += [level[j] for j in run if j != k]
        level = [digest(*level[k : k + fan_out]) for k in range(0, len(level), fan_out)]
        at = [k // fan_out for k in at]
    return level[0], siblings


@pytest.mark.parametrize(("fan_out", "small_level"), [(2, 20_000), (2, 5), (3, 5)])
def test_roots_and_proofs_are_those_of_plain_trees(spark, monkeypatch, fan_out, small_level):
    monkeypatch.setattr(merkle, "SMALL_LEVEL", small_level)
    rows = [(i * 7 % 101, ["en", "en", "de", "é"][i % 4], f"text {i} ü") for i in range(101)]
    rows += [(500, None, "alone"), (501, "", None), (502, "zz", "a"), (503, "zz", ""), (None, "en", "x"), (None, "en", "y"), rows[0], rows[0]]
    columns = "doc_id long, lang string, text string, root string, tree int, place int, node int, size int, id int, key int, row int, part int"
    table = spark.createDataFrame([(*r, "old", *[1] * 8) for r in rows], columns)
    table = table.withColumn("leaf", merkle.digest_of("doc_id", "lang", "text"))
    proved = merkle.prove(table, "lang", "doc_id", "leaf", fan_out)
    assert set(proved.columns) == {*table.columns, "subroot", "proof"}
    found = proved.select(
        "doc_id", "lang", "text", "leaf", "subroot", "root", merkle.digest_of_proof("proof"), merkle.fold("leaf", "proof"),
        merkle.fold(merkle.digest_of("doc_id", "lang", F.lit("other")), "proof"),
    ).collect()

    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(row)
    trees = {lang: climb([leaf_of(r) for r in leaves], fan_out) for lang, leaves in groups.items()}
    root, upper = climb([t[0] for t in trees.values()], fan_out)
    expected = [
        (*row, leaf_of(row), subroot, root, digest(*own, *above), root)
        for (lang, leaves), above in zip(groups.items(), upper, strict=True)
        for subroot, siblings in [trees[lang]]
        for row, own in zip(leaves, siblings, strict=True)
    ]
    assert sorted(map(str, expected)) == sorted(str(tuple(r)[:-1]) for r in found)
    assert all(r[-1] != root for r in found)


def test_one_row_is_the_root_and_no_rows_have_none(spark):
    table = spark.createDataFrame([(1, "en", "ab")], "k long, g string, leaf string")
    assert [tuple(r) for r in merkle.prove(table, "g", "k", "leaf").collect()] == [(1, "en", "ab", "ab", "ab", "")]
    assert merkle.prove(table.limit(0), "g", "k", "leaf").collect() == []
