"""Quality judgements: the counts against plain Python, the verdict against made-up junk and labelled texts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentstar.llm import quality_rules

WORDS = "the a of to it river stone green walks under bright moon slow quiet tree house wind over cold water".split()


def counts_of(text: str | None) -> tuple:
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    dup = sum(line in lines[:k] for k, line in enumerate(lines))
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated), failed


def prose(draw: random.Random, n: int) -> str:
    return "".join(w + draw.choice([" "] * 9 + [". ", ",\n"]) for w in draw.choices(WORDS, k=n))


def test_counts_are_those_of_plain_python(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "日本語 日本語\x85 x", "a b c d e", "a b c d e a b c d e", "\r\n".join(["x y", "x y", " ", " ", "z"]), "a " * 3000]
    texts += ["".join(draw.choices(["a", "b", " ", "\n", "#", "é", "\x1c", "😀", "<"], k=draw.randint(1, 120))) for _ in range(150)]
    texts += [prose(draw, 80) + (again := prose(draw, 12)) + again for _ in range(10)]
    rows = spark.createDataFrame([(None if k == 3 else k, t, 1, 2) for k, t in enumerate(texts)], "doc_id long, text string, votes int, quality int")
    found = [tuple(r) for r in quality_rules.judge(rows).drop("doc_id", "kept", "quality").collect()]
    assert sorted(found) == sorted(map(counts_of, texts))
    assert quality_rules.judge(rows.limit(0)).collect() == []


def test_rules_are_weighed_by_how_they_agree():
    """Votes drawn at random: two good rules, and one that says nothing."""
    draw = np.random.default_rng(2)
    good = draw.random(20_000) < 0.7
    rules = len(quality_rules.RULES)
    votes = np.full((len(good), rules), quality_rules.ABSTAIN)
    for k, accuracy in enumerate((0.95, 0.9, 0.9, 0.5)):
        votes[:, k] = np.where(draw.random(len(good)) < accuracy, good, ~good)
    quality, right = quality_rules.weigh(votes, np.ones(len(good)))
    assert right[:, :3] == pytest.approx(np.array([[0.95, 0.9, 0.9]] * 2), abs=0.03)
    assert right[:, 3].sum() == pytest.approx(1, abs=0.05)
    assert ((quality >= 0.5) == good).mean() > 0.95


def test_junk_goes_and_clean_texts_stay(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    judged = quality_rules.judge(docs).join(labels, "doc_id").where("NOT base_failed")
    shares = {r.label: r.kept for r in judged.groupBy("label").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert shares[1] > 0.99 and shares[0] < 0.1
