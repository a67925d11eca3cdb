"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest

from rentstar.llm import spelling

SYLLABLES = ["the", "an", "er", "tion", "ß", "é", "st", "on", "qu", "zz"]


def made_up_words(n: int, seed: int = 3) -> list[str]:
    draw = random.Random(seed)
    words = {"".join(draw.choices(SYLLABLES, k=draw.randint(2, 5))) for _ in range(n)}
    for word in list(words)[: n // 2]:
        at = draw.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + draw.choice("aexé") + word[at + 1 :], word[:at] + draw.choice("aexé") + word[at:]}
    long = "lettersofaverylongword" * 20
    return sorted(w for w in words | {long, long[1:], long[:300] + "x" + long[301:], long + "ab"} if len(w) >= 6)


def near(a: str, b: str) -> bool:
    """One edit apart, by trying every edit's outcome."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def brute_force(docs: list[tuple]) -> set[tuple]:
    counts: Counter = Counter()
    for doc_id, text in docs:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            word = "".join(c.lower() if c.isascii() else c for c in run)
            h = zlib.crc32(f"{'' if doc_id is None else doc_id}:{word}".encode())
            if h % 199 == 0:
                word = word[: h % len(word)] + word[h % len(word) + 1 :]
            counts[word] += 1
    n = {w: c for w, c in counts.items() if len(w) >= 6 and c >= 5}
    by_size: dict = {}
    for w in n:
        by_size.setdefault(len(w), []).append(w)
    all_near = {w: [v for size in (len(w) - 1, len(w), len(w) + 1) for v in by_size.get(size, []) if near(w, v)] for w in n}
    forms = {w: min(vs, key=lambda v: (-n[v], v)) for w, vs in all_near.items() if vs}
    forms = {w: f for w, f in forms.items() if n[f] >= 5 * n[w]}

    def root(w: str) -> str:
        return root(forms[w]) if w in forms else w

    return {(w, forms.get(w), root(w), n[w], len(all_near[w]), n.get(forms.get(w))) for w in n}


@pytest.mark.parametrize("subtree_words", [8192, 20])
def test_variants_are_those_of_comparing_all_pairs(spark, monkeypatch, subtree_words):
    monkeypatch.setattr(spelling, "SUBTREE_WORDS", subtree_words)
    draw = random.Random(4)
    words = made_up_words(300)
    docs = [(i, " ".join(w.upper() if draw.random() < 0.1 else w for w in draw.choices(words, [k % 7 + 1 for k in range(len(words))], k=200))) for i in range(60)]
    # Chains of forms: each word is far more frequent than the one before.
    docs += [(70 + k, " ".join([word] * 6**k * 5)) for k, word in enumerate(["chainaaa", "chainaab", "chainabb", "chainbbb", "chbinbbb"])]
    docs += [(None, "abcdefg, " * 9), (99, None), (98, ""), (97, "日本語 12 x×÷y " * 9), docs[0], docs[0]]
    rows = spark.createDataFrame([(i, t, "w", 1) for i, t in docs], "doc_id long, text string, word string, n int")
    found = [tuple(r) for r in spelling.group_variants(rows).collect()]
    assert len(found) == len(set(found)) and set(found) == brute_force(docs)
    assert {r[0]: r[2] for r in found}["chainaaa"] == "chbinbbb"


def test_no_documents_have_no_words(spark):
    assert spelling.group_variants(spark.createDataFrame([], "doc_id long, text string")).collect() == []
