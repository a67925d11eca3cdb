"""Language identification by words first, then by ever shorter character n-grams.

A known word is scored by its log frequency in each language.  An unseen word is
scored by its character n-grams, the longest ones of which any is known.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import checkpoint, prepare, small

UNDETERMINED = "und"

# The model is fit on about this many labelled documents of each language, chosen by a
# hash of their ids, and keeps the most frequent words and n-grams of each.  With many
# languages each keeps fewer, so that the model has about MOST_TERMS of either kind.
SAMPLE_DOCS = 500
MOST_WORDS = 20_000
MOST_GRAMS = 20_000
MOST_TERMS = 2_000_000
LONGEST_GRAM = 4

# Scores that each task remembers: one for each word met and each language.
REMEMBERED = 8_000_000

LETTERS = re.compile(r"[^\W\d_]+")


@dataclass
class LanguageModel:
    """Log frequencies of words and n-grams.

    A term with n occurrences in a language has there the log frequency log(n + 1) plus the
    language's ``floors`` for terms of that kind: row 0 is for words, row k for n-grams of k
    letters.  Only terms that a language has are listed: those of term t are at ``starts[t]``
    up to ``starts[t + 1]`` in ``columns`` (the languages) and ``gains`` (log(n + 1)).
    """

    languages: list[str]
    words: dict[str, int]
    grams: dict[str, int]
    floors: np.ndarray
    starts: np.ndarray
    columns: np.ndarray
    gains: np.ndarray

    @classmethod
    def build(cls, languages: list[str], words: pd.DataFrame, grams: pd.DataFrame) -> LanguageModel:
        """A model from counts ``n`` by ``lang`` and ``term``."""
        kinds, place = LONGEST_GRAM + 1, {lang: i for i, lang in enumerate(languages)}
        terms, counts = [], []
        for table, first in ((words, 0), (grams, len(words["term"].unique()))):
            number, names = pd.factorize(table["term"], sort=True)
            kind = table["term"].str.len().to_numpy(int) if table is grams else np.zeros(len(table), int)
            terms.append({name: i for i, name in enumerate(names, first)})
            counts.append(pd.DataFrame({"term": number + first, "kind": kind, "lang": table["lang"].map(place).to_numpy(int), "n": table["n"]}))
        found = pd.concat(counts).sort_values(["term", "lang"])
        # One is added to each count, so every language's total grows by the number of terms of the kind.
        distinct_terms = np.bincount(found.drop_duplicates("term")["kind"], minlength=kinds)
        totals = np.zeros((kinds, len(languages)))
        np.add.at(totals, (found["kind"], found["lang"]), found["n"])
        floors = -np.log(np.maximum(totals + distinct_terms[:, None], 1))
        starts = np.searchsorted(found["term"], np.arange(len(terms[0]) + len(terms[1]) + 1))
        return cls(languages, *terms, floors, starts, found["lang"].to_numpy(np.int32), np.log(found["n"].to_numpy(float) + 1))

    def word_scores(self, words: list[str]) -> np.ndarray:
        """For each word its log frequencies, or the mean of those of its longest known n-grams (0 without any)."""
        rows, sizes, kinds, at = [], [], [], []
        for i, word in enumerate(words):
            known = self.words.get(word)
            kind, found = (0, [known]) if known is not None else self._gram_rows(f"<{word}>")
            if found:
                at.append(i)
                kinds.append(kind)
                sizes.append(len(found))
                rows += found
        out = np.zeros((len(words), len(self.languages)))
        if rows:
            first, listed = self.starts[rows], self.starts[np.array(rows) + 1] - self.starts[rows]
            entries = np.arange(listed.sum()) + np.repeat(first - (listed.cumsum() - listed), listed)
            word = np.repeat(np.repeat(np.arange(len(at)), sizes), listed)
            cells = word * len(self.languages) + self.columns[entries]
            gains = np.bincount(cells, self.gains[entries], minlength=len(at) * len(self.languages))
            out[at] = self.floors[kinds] + gains.reshape(len(at), -1) / np.array(sizes)[:, None]
        return out

    def _gram_rows(self, framed: str) -> tuple[int, list[int]]:
        known = self.grams.get
        for n in range(LONGEST_GRAM, 0, -1):
            if found := [r for i in range(len(framed) - n + 1) if (r := known(framed[i : i + n])) is not None]:
                return n, found
        return 0, []

    def predict(self, text: str | None, memory: WordMemory) -> tuple[str, float, bool]:
        """The most probable language, its share of the probability, and whether any letter was known."""
        words = Counter(LETTERS.findall(text.lower())) if text else {}
        if not self.languages or not any(c.isalpha() for w in words for c in w):
            return UNDETERMINED, 0.0, False
        total = memory.total(words)
        odds = np.exp(total - total.max())
        return self.languages[int(total.argmax())], float(1 / odds.sum()), bool(total.any())


class WordMemory:
    """The scores of the words that a task has met."""

    def __init__(self, model: LanguageModel):
        self.model, self.rows = model, {}
        self.most = max(1, REMEMBERED // max(1, len(model.languages)))
        self.scores = np.empty((self.most, len(model.languages)))

    def total(self, counts: dict[str, int]) -> np.ndarray:
        """The sum of the scores of all words, each as often as it occurs."""
        words, total = list(counts), np.zeros(len(self.model.languages))
        for at in range(0, len(words), self.most):
            part = words[at : at + self.most]
            total += np.fromiter(map(counts.__getitem__, part), float, len(part)) @ self._scores_of(part)
        return total

    def _scores_of(self, words: list[str]) -> np.ndarray:
        if len(self.rows) + len(words) > self.most:
            self.rows.clear()
        rows = self.rows
        if new := [w for w in words if w not in rows]:
            self.scores[len(rows) : len(rows) + len(new)] = self.model.word_scores(new)
            rows.update(zip(new, range(len(rows), len(rows) + len(new)), strict=True))
        return self.scores[np.fromiter(map(rows.__getitem__, words), np.int64, len(words))]


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The words and n-grams of texts by language."""
    for batch in batches:
        rows = []
        for lang, texts in batch.groupby("lang")["text"]:
            words = Counter(w for t in texts for w in LETTERS.findall(t.lower()))
            grams: Counter = Counter()
            for word, times in words.items():
                framed = f"<{word}>"
                for n in range(1, LONGEST_GRAM + 1):
                    for i in range(len(framed) - n + 1):
                        grams[framed[i : i + n]] += times
            # The marks of a word's ends alone say nothing.
            for marks in ("<", ">"):
                grams.pop(marks, None)
            rows += [(lang, True, *item) for item in words.items()] + [(lang, False, *item) for item in grams.items()]
        yield pd.DataFrame(rows, columns=["lang", "word", "term", "n"])


def fit(labelled: DataFrame) -> LanguageModel:
    """A model of the languages in ``labelled`` (``doc_id``, ``text``, ``lang``).

    Rows with a null text or language are ignored.  With no labelled rows the model knows
    no language and predicts ``und``.
    """
    prepare(labelled.sparkSession)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    docs = checkpoint(labelled.groupBy("lang").agg(F.count("*").alias("docs")))
    languages = sorted(r.lang for r in docs.select("lang").toLocalIterator())
    draw = F.pmod(F.xxhash64(F.col("doc_id"), F.lit("language")), F.lit(1_000_000)) / 1_000_000
    sample = labelled.join(small(docs), "lang").where(draw < SAMPLE_DOCS / F.col("docs")).select("lang", "text")
    counts = sample.mapInPandas(_term_counts, "lang string, word boolean, term string, n long")
    counts = checkpoint(counts.groupBy("lang", "word", "term").agg(F.sum("n").alias("n")))
    most = MOST_TERMS // max(1, len(languages))
    words = _most_frequent(counts.where("word AND n > 1"), min(MOST_WORDS, most)).toPandas()
    grams = _most_frequent(counts.where("NOT word"), min(MOST_GRAMS, most)).toPandas()
    return LanguageModel.build(languages, words, grams)


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "term"))
    return counts.withColumn("rank", rank).where(F.col("rank") <= most).select("lang", "term", "n")


def predict(model: LanguageModel, text: Column | str) -> Column:
    """Struct of ``lang_pred``, ``score`` (0 to 1) and ``known`` for whole texts.

    A text that is null or has no letter is ``und`` with score 0.  ``known`` is false for these
    and for texts of which the model knows no letter, as in a script it never saw: their
    ``lang_pred`` is a mere guess.
    """

    @F.pandas_udf("lang_pred string, score double, known boolean")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        memory = WordMemory(model)
        for texts in batches:
            yield pd.DataFrame([model.predict(t, memory) for t in texts], columns=["lang_pred", "score", "known"])

    return predicted(text)
