"""Judge the quality of texts by rules that are weighed against each other.

Each rule votes for or against a text, or abstains where the text tells it nothing.  No rule decides alone: how often each is right
is estimated from how the rules agree over all texts, by expectation-maximisation, and a text is kept if it is more likely good than bad.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import checkpoint, prepare, shingle_hashes

FEWEST_WORDS = 10
MOST_REPEATED = 20  # percent
WINDOW = 5

SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
WHITE = np.frombuffer(b" \t\n\x0b\x0c\r", np.uint8)
# ASCII that is neither a letter nor white space.
NO_LETTER = bytes(b for b in range(0x80) if not chr(b).isalpha() and b not in WHITE)

GOOD, BAD, ABSTAIN = 1, 0, 2

# Shares of fewer words tell little, and so do the lengths of words where most letters aren't Latin.
TELLING_WORDS = 20
OTHER_SCRIPT = 0.5


class Measures:
    """What the rules look at: counts of a text's bytes, words and lines."""

    def __init__(self, text: str | None):
        data = (text or "").encode("utf-8", "surrogatepass")
        words = data.split()
        lines = [line for line in data.split(b"\n") if line.strip()]
        count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
        self.n_words, self.n_lines = len(words), len(lines)
        self.n_dup_lines = len(lines) - len(set(lines))
        self.n_repeat_words = repeated_words(words)
        self.word_chars = int(len(data) - count[0x80:0xC0].sum() - count[WHITE].sum())
        self.n_symbols = int(count[SYMBOLS].sum())
        self.upper, self.lower = int(count[0x41:0x5B].sum()), int(count[0x61:0x7B].sum())
        self.other_letters = int(count[0xC2:].sum())
        self.marks = int(count[0x21:0x30].sum() + count[0x3A:0x41].sum() + count[0x5B:0x61].sum() + count[0x7B:0x7F].sum())
        self.short_words = int((np.fromiter(map(len, words), np.int64, len(words)) <= 3).sum())
        self.lettered_words = len(data.translate(None, NO_LETTER).split())
        latin = self.other_letters <= OTHER_SCRIPT * self.word_chars
        self.telling = self.n_words >= TELLING_WORDS and latin


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in runs of WINDOW words that occur more than once."""
    if len(words) <= WINDOW:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    _, first, times = np.unique(runs := shingle_hashes(hashes, WINDOW), return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[first] > 1)
    edges = np.zeros(len(runs) + WINDOW, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges)))


def _beyond(bad: float, good: float, value: float) -> int:
    """A vote for values on the side of ``good``, against those past ``bad``, and none between."""
    if (value >= bad) if bad > good else (value <= bad):
        return BAD
    return GOOD if (value <= good if bad > good else value >= good) else ABSTAIN


# By name, how each rule votes on a text that has words.
RULES: dict[str, Callable[[Measures], int]] = {
    "symbols": lambda m: _beyond(0.1, 0.02, m.n_symbols / m.n_words),
    "punctuation": lambda m: _beyond(0.6, 0.35, m.marks / m.n_words) if m.n_words >= TELLING_WORDS else ABSTAIN,
    "letters": lambda m: _beyond(0.75, 0.9, m.lettered_words / m.n_words) if m.n_words >= TELLING_WORDS else ABSTAIN,
    "capitals": lambda m: _beyond(0.4, 0.15, m.upper / (m.upper + m.lower)) if m.upper + m.lower >= TELLING_WORDS else ABSTAIN,
    "repeated words": lambda m: _beyond(MOST_REPEATED / 200, 0.02, m.n_repeat_words / m.n_words) if m.n_words >= TELLING_WORDS else ABSTAIN,
    "repeated lines": lambda m: _beyond(0.3, 0.05, m.n_dup_lines / m.n_lines) if m.n_lines > 1 else ABSTAIN,
    "short words": lambda m: _beyond(0.08, 0.15, m.short_words / m.n_words) if m.telling else ABSTAIN,
    "word length": lambda m: max(_beyond(10, 8, m.word_chars / m.n_words), _beyond(3, 3.5, m.word_chars / m.n_words), key=(GOOD, ABSTAIN, BAD).index)
    if m.telling else ABSTAIN,
}

# Steps of expectation-maximisation, and the votes that each estimate starts from: right ones and wrong ones.
STEPS = 200
START_RIGHT, START_WRONG = 8.0, 2.0


def votes_of(measures: Measures) -> int:
    """The rules' votes as the digits of one number, base 3."""
    number = 0
    for rule in RULES.values():
        number = number * 3 + (rule(measures) if measures.n_words else ABSTAIN)
    return number


def split_votes(numbers: np.ndarray) -> np.ndarray:
    """The votes of each number, one column a rule."""
    return numbers[:, None] // 3 ** np.arange(len(RULES) - 1, -1, -1) % 3


def weigh(votes: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimate the rules from how many ``texts`` got each combination of ``votes``.

    Returns the probability that texts with each combination are good, and the rules' accuracies: row BAD
    has the share of bad texts that a rule votes against, of those that it votes on, and row GOOD that of good texts it votes for.
    """
    good = np.clip((votes == GOOD).sum(axis=1) / np.maximum((votes != ABSTAIN).sum(axis=1), 1), 0.01, 0.99)
    # A text with a vote against it starts as bad as good: few rules see any one fault.
    good = np.where((votes == BAD).any(axis=1), np.minimum(good, 0.5), good)
    right = np.empty((2, votes.shape[1]))
    for _ in range(STEPS):
        for kind, share in ((BAD, 1 - good), (GOOD, good)):
            agree, differ = ((share * texts) @ (votes == v) for v in (kind, 1 - kind))
            right[kind] = (START_RIGHT + agree) / (START_RIGHT + START_WRONG + agree + differ)
        prior = (START_RIGHT + good @ texts) / (START_RIGHT + START_WRONG + texts.sum())
        odds = np.log(prior / (1 - prior)) + (votes == GOOD) @ np.log(right[GOOD] / (1 - right[BAD])) + (votes == BAD) @ np.log((1 - right[GOOD]) / right[BAD])
        good = 1 / (1 + np.exp(-odds))
    return good, right


COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def _measured(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        m = Measures(text)
        rows.append((*(getattr(m, c) for c in COUNTS), votes_of(m)))
    return pd.DataFrame(rows, columns=[*COUNTS, "votes"])


def judge(docs: DataFrame) -> DataFrame:
    """Whether each text of ``docs`` (``doc_id``, ``text``) is worth keeping, and the counts that the rules look at.

    Returns for each row ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines with a word that
    equal an earlier one) and ``n_repeat_words`` (words in runs of WINDOW that occur more than once); ``base_failed`` for texts with
    fewer than FEWEST_WORDS words or more than MOST_REPEATED percent of them repeated; ``quality``, the probability that the text is good by the
    rules' votes; and ``kept``, if the base didn't fail and that is at least a half.

    Null and empty texts have no words, and fail the base.  Repeated rows are judged each; an empty table has no rows.
    """
    prepare(docs.sparkSession)
    measure = F.pandas_udf(_measured, ", ".join(f"{c} long" for c in (*COUNTS, "votes")))
    measured = checkpoint(docs.select("doc_id", measure("text").alias("m")).select("doc_id", "m.*"))
    # There are at most 3 to the number of rules combinations of votes.
    combinations = measured.groupBy("votes").count().toPandas()
    numbers = combinations["votes"].to_numpy(np.int64)
    quality, _ = weigh(split_votes(numbers), combinations["count"].to_numpy(np.float64))
    known = docs.sparkSession.createDataFrame(pd.DataFrame({"votes": numbers, "quality": quality}), "votes long, quality double")
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.join(F.broadcast(known), "votes").select(
        "doc_id", *COUNTS, failed.alias("base_failed"),
        (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality",
    )
