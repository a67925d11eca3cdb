"""A probabilistic suffix tree: a language model with contexts of variable length.

The model spells a text letter by letter.  A state is a context, the last letters of the
text so far, and is kept only where the letters after it differ enough from those after the
context without its first letter.  A letter is scored in the longest context that was kept.

The tree grows with the texts, so it is never in one place: every gram (DEPTH letters and the
next) that the texts hold is scored once, where all contexts with the same last two letters meet.  The
scores of frequent grams are broadcast, and those of all others joined.

Letters are small numbers, and a context or gram is one integer: a leading one and LETTER_BITS for
each letter, the latest one last.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import checkpoint, prepare

# Letters of the longest context.
DEPTH = 5

# A context is kept if its own next-letter distribution gives what was seen after it a
# log likelihood that is higher by this much (its count times the divergence), in nats.
LEAST_GAIN = 4.0

# The alphabet: a space between words, the end of a text, the 256 bytes, and the most frequent letters outside
# ASCII.  All other letters are spelled as their UTF-8 bytes.
LETTER_BITS = 10
LETTERS = 1 << LETTER_BITS
SPACE, END_LETTER, FIRST_BYTE = 0, 1, 2
FIRST_FREQUENT = FIRST_BYTE + 256
SPELLED = LETTERS
CODE_POINTS = 0x110000

# Places for the scores that are broadcast (a prime number): each has the most frequent of the grams that fall on it.
PLACES = 2_097_143

# A word is frequent if it makes up more than one in so many, so no more words can be.
# The frequent words are broadcast; the others are joined by a shuffle.
FREQUENT = 1_000_000

# The end of a text as a token: no word can hold it.
END = b"\r"
PSEUDO_COUNT = 0.1

# Words and grams that a task counts before it sums up.
MOST_HELD_WORDS = 1_000_000
HELD = 1 << 23

# Grams that are scored together, or as many as have the same last two letters in their contexts.
SCORED = 1 << 20


def letter_numbers(frequent: list[str]) -> np.ndarray:
    """By code point: the number of each letter, or SPELLED."""
    numbers = np.full(CODE_POINTS, SPELLED, np.uint16)
    for number, letter in enumerate(frequent[: LETTERS - FIRST_FREQUENT], FIRST_FREQUENT):
        numbers[ord(letter)] = number
    numbers[:0x80] = np.arange(0x80) + FIRST_BYTE
    numbers[[0x20, *range(0x09, 0x0E)]] = SPACE
    numbers[ord("A") : ord("Z") + 1] = numbers[ord("a") : ord("z") + 1]
    return numbers


def spell(text: str | None, numbers: np.ndarray) -> np.ndarray:
    """A text's letters with one space between words, an end, and DEPTH ends before them as the first context."""
    points = np.frombuffer((text or "").encode("utf-32-le", "surrogatepass"), np.uint32)
    letters = numbers[points]
    if len(others := points[letters == SPELLED]):
        spelled = others.tobytes().decode("utf-32-le", "surrogatepass").encode("utf-8", "surrogatepass")
        letters = np.repeat(letters, np.where(letters == SPELLED, 2 + (points > 0x7FF) + (points > 0xFFFF), 1))
        letters[letters == SPELLED] = np.frombuffer(spelled, np.uint8).astype(np.uint16) + FIRST_BYTE
    letters = letters[(letters != SPACE) | (np.concatenate([[SPACE], letters[:-1]]) != SPACE)] if len(letters) else letters
    if len(letters) and letters[-1] == SPACE:
        letters = letters[:-1]
    ends = np.full(DEPTH, END_LETTER, np.uint16)
    return np.concatenate([ends, letters, ends[:1]])


def grams_of(text: str | None, numbers: np.ndarray) -> np.ndarray:
    """Each letter of a text with the DEPTH letters before it."""
    letters = spell(text, numbers).astype(np.int64)
    grams = np.ones(len(letters) - DEPTH, np.int64)
    for k in range(DEPTH + 1):
        grams = grams << LETTER_BITS | letters[k : k + len(grams)]
    return grams


def count_grams(texts: DataFrame, numbers: np.ndarray) -> DataFrame:
    """The grams of ``texts`` (``text``, ``learn``): ``gram``, how often it is there (``times``), and in texts to learn from (``n``).

    Grams whose contexts have the same last two letters (``ending``) are in one partition.
    """

    def summed(found: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
        grams, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
        return grams, *(np.bincount(at, np.concatenate([f[k] for f in found])).astype(np.int64) for k in (1, 2))

    def frame(counts: tuple[np.ndarray, ...]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(("gram", "times", "n"), counts, strict=True)))

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list = []
        for batch in batches:
            for learn, part in batch.groupby("learn")["text"]:
                grams, times = np.unique(np.concatenate([grams_of(t, numbers) for t in part]), return_counts=True)
                found.append((grams, times, times * int(learn)))
            if sum(len(f[0]) for f in found) > HELD:
                found = [summed(found)]
                if len(found[0][0]) > HELD // 2:
                    yield frame(found.pop())
        if found:
            yield frame(summed(found))

    counts = texts.select("text", "learn").mapInPandas(counted, "gram long, times long, n long")
    ending = F.shiftright(_last_letters_column(3), LETTER_BITS).alias("ending")
    return counts.select("*", ending).repartition("ending").groupBy("ending", "gram").agg(F.sum("times").alias("times"), F.sum("n").alias("n"))


def _last_letters(grams, letters: int):
    """The grams of the last letters of longer ones."""
    return grams & ((1 << LETTER_BITS * letters) - 1) | 1 << LETTER_BITS * letters


def _deepen(context: np.ndarray, n: np.ndarray, outer_share: np.ndarray, outer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shares and probabilities of letters in their contexts, from those in the next shorter contexts.

    ``context`` is sorted.  A context that isn't kept has the probabilities of the shorter one.
    """
    starts = np.flatnonzero(np.concatenate([[True], context[1:] != context[:-1]]))
    sizes = np.diff([*starts, len(context)])
    total, kinds = np.add.reduceat(n, starts), np.add.reduceat((n > 0).astype(np.int64), starts)
    share = n / np.repeat(np.maximum(total, 1), sizes)
    seen = n > 0
    gain = np.zeros(len(n))
    gain[seen] = n[seen] * np.log(share[seen] / outer_share[seen])
    kept = np.repeat(np.add.reduceat(gain, starts) > LEAST_GAIN, sizes)
    kinds, total = np.repeat(kinds, sizes), np.repeat(total, sizes)
    return share, np.where(kept, (kinds * outer + n) / np.maximum(kinds + total, 1), outer)


@dataclass
class ShortContexts:
    """Shares and probabilities of letters after each single letter, by both."""

    shares: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(cls, pairs: np.ndarray, counts: np.ndarray) -> ShortContexts:
        n = np.zeros(LETTERS * LETTERS, np.int64)
        n[pairs & (LETTERS * LETTERS - 1)] = counts
        single = n.reshape(LETTERS, LETTERS).sum(axis=0)
        kinds, total = np.count_nonzero(single), single.sum()
        root = (kinds / LETTERS + single) / (kinds + total) if total else np.full(LETTERS, 1 / LETTERS)
        context = np.repeat(np.arange(LETTERS), LETTERS)
        return cls(*_deepen(context, n, np.tile(single / max(total, 1), LETTERS), np.tile(root, LETTERS)))

    def score(self, grams: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Log10 probabilities of the last letters of ``grams``, with all others whose contexts end with the same two letters."""
        levels = [(grams, n, np.arange(len(grams)))]
        for size in range(DEPTH, 2, -1):
            shorter, at = np.unique(_last_letters(levels[-1][0], size), return_inverse=True)
            levels.append((shorter, np.bincount(at, levels[-1][1]).astype(np.int64), at))
        pair = levels[-1][0] & (LETTERS * LETTERS - 1)
        share, score = self.shares[pair], self.scores[pair]
        for k in range(len(levels) - 1, -1, -1):
            level, count, _ = levels[k]
            share, score = _deepen(level >> LETTER_BITS, count, share, score)
            if k:
                share, score = share[levels[k][2]], score[levels[k][2]]
        return np.log10(score)


def score_grams(counts: DataFrame) -> DataFrame:
    """``counts`` (of ``count_grams``, stored) with the log10 probability of each gram's last letter: ``gram``, ``times``, ``score``."""
    pairs = counts.where("n > 0").groupBy(_last_letters_column(2).alias("pair")).agg(F.sum("n").alias("n")).toArrow()
    short = counts.sparkSession.sparkContext.broadcast(ShortContexts.build(pairs["pair"].to_numpy(), pairs["n"].to_numpy()))

    def score(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("gram")
        return rows[["gram", "times"]].assign(score=short.value.score(rows["gram"].to_numpy(), rows["n"].to_numpy()))

    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size, most = [], 0, SCORED
        for batch in batches:
            held.append(batch)
            size += len(batch)
            if size > most:
                rows = pd.concat(held)
                whole = int(np.searchsorted(rows["ending"], rows["ending"].iloc[-1]))
                if whole:
                    yield score(rows[:whole])
                held, size = [rows[whole:]], size - whole
                most = max(SCORED, 2 * size)
        if size:
            yield score(pd.concat(held))

    # Stored rows are read in the partitions that they were written in.
    return counts.sortWithinPartitions("ending").mapInPandas(scored, "gram long, times long, score double")


def _last_letters_column(letters: int) -> Column:
    return F.col("gram").bitwiseAND(F.lit((1 << LETTER_BITS * letters) - 1)).bitwiseOR(F.lit(1 << LETTER_BITS * letters))


@dataclass
class FrequentGrams:
    """The scores of frequent grams, each at its place."""

    numbers: np.ndarray
    grams: np.ndarray
    scores: np.ndarray

    @classmethod
    def build(cls, scores: DataFrame, numbers: np.ndarray) -> FrequentGrams:
        best = scores.groupBy((F.col("gram") % PLACES).alias("place")).agg(F.max_by(F.struct("gram", "score"), F.struct("times", "gram")).alias("g"))
        rows = best.select("g.gram", "g.score").toArrow()
        grams = rows["gram"].to_numpy()
        out = cls(numbers, np.zeros(PLACES, np.int64), np.zeros(PLACES))
        out.grams[grams % PLACES], out.scores[grams % PLACES] = grams, rows["score"].to_numpy()
        return out

    def score(self, text: str | None) -> tuple[float, np.ndarray]:
        """The summed scores of a text's frequent grams, and its other grams."""
        grams = grams_of(text, self.numbers)
        place = grams % len(self.grams)
        known = self.grams[place] == grams
        return float(self.scores[place[known]].sum()), grams[~known]


def _word_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    counts: Counter = Counter()
    for batch in batches:
        for text in batch["text"]:
            counts.update(tokens_of(text))
        if len(counts) > MOST_HELD_WORDS:
            yield pd.DataFrame(counts.items(), columns=["word", "n"])
            counts.clear()
    yield pd.DataFrame(counts.items(), columns=["word", "n"])


def tokens_of(text: bytes | None) -> list[bytes]:
    """A text's words (lowering and splitting bytes only touches ASCII letters and white space), and its end."""
    return [*(text or b"").lower().split(), END]


def _text_scores(tree, frequent):
    """For each text: sums over its frequent words and grams, and its other words and grams."""

    @F.pandas_udf("n long, known long, base double, spelled double, others array<struct<word: binary, times: long>>, grams array<long>")
    def scored(texts: pd.Series) -> pd.DataFrame:
        known, rows = frequent.value, []
        for text in texts:
            tokens, base, n, others = Counter(tokens_of(text)), 0.0, 0, []
            for word, times in tokens.items():
                if (score := known.get(word)) is not None:
                    base += times * score
                    n += times
                else:
                    others.append({"word": word, "times": times})
            rows.append((tokens.total(), n, base, others))
        out = pd.DataFrame(rows, columns=["n", "known", "base", "others"])
        spelled = [tree.value.score(t.decode("utf-8", "replace") if t else None) for t in texts]
        out.insert(3, "spelled", [score for score, _ in spelled])
        out["grams"] = [grams for _, grams in spelled]
        return out

    return scored(F.col("text").cast("binary"))


def score_texts(docs: DataFrame, learn: Column) -> DataFrame:
    """Log10 probabilities of whole texts by a suffix tree and by word frequencies.

    The tree and the frequencies are learnt from the rows where ``learn`` is true.  A text's tokens are
    its words (runs of characters other than ASCII white space, A-Z lowered) and one end.

    Returns one row for each of ``docs``: ``doc_id``, with ``n_tokens``, ``n_known`` (tokens
    that were learnt), ``train_tokens``, ``base_score`` (by smoothed word
    frequencies) and ``score`` (by the tree).  A null text counts as empty.
    """
    prepare(docs.sparkSession)
    context = docs.sparkSession.sparkContext
    learnt_docs = docs.where(F.coalesce(learn, F.lit(False)))
    words = learnt_docs.select(F.col("text").cast("binary").alias("text")).mapInPandas(_word_counts, "word binary, n long")
    words = checkpoint(words.groupBy("word").agg(F.sum("n").alias("n")))
    size = words.agg(F.sum("n").alias("learnt"), F.count("*").alias("kinds")).first()
    learnt = size.learnt or 0

    letters = (
        words.where(F.col("word") != F.lit(END)).select("n", F.explode(F.split(F.col("word").cast("string"), "")).alias("letter"))
        .where("letter > '\\u007f'").groupBy("letter").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "letter").limit(LETTERS)
    )
    numbers = letter_numbers([r.letter for r in letters.collect() if len(r.letter) == 1])
    scores = checkpoint(score_grams(checkpoint(count_grams(docs.select("text", F.coalesce(learn, F.lit(False)).alias("learn")), numbers))))
    tree = context.broadcast(FrequentGrams.build(scores, numbers))

    base = F.log10((F.coalesce("n", F.lit(0)) + PSEUDO_COUNT) / (learnt + PSEUDO_COUNT * (size.kinds + 1)))
    is_frequent = F.col("n") > learnt / FREQUENT
    common = words.where(is_frequent).select("word", base.alias("base")).toPandas()
    frequent = context.broadcast(dict(zip(map(bytes, common["word"]), common["base"], strict=True)))

    # Ids may repeat, so rows are told apart by a number of their own.
    rows = docs.select("doc_id", _text_scores(tree, frequent).alias("s"))
    rows = checkpoint(rows.select(F.monotonically_increasing_id().alias("row"), "doc_id", "s.*"))
    nothing = {"doc_id": F.lit(None).cast(rows.schema["doc_id"].dataType), "n": F.lit(None).cast("long")}
    others = rows.select("row", F.explode("others").alias("o")).select("row", "o.word", "o.times").join(words.where(~is_frequent), "word", "left").select(
        "row", F.when(F.col("n") > 0, F.col("times")).alias("known"), (F.col("times") * base).alias("base"), F.lit(None).cast("double").alias("spelled"),
    )
    spelled = rows.select("row", F.explode("grams").alias("gram")).join(scores.select("gram", "score"), "gram").select(
        "row", F.lit(None).cast("long").alias("known"), F.lit(None).cast("double").alias("base"), F.col("score").alias("spelled"),
    )
    parts = rows.select("row", "known", "base", "spelled", "doc_id", "n").unionByName(others.unionByName(spelled).withColumns(nothing))
    # Each row's own part alone has its id.
    each = parts.groupBy("row").agg(F.max("doc_id").alias("doc_id"), *[F.sum(c).alias(c) for c in ("n", "known", "base", "spelled")])
    return each.select(
        "doc_id", F.col("n").alias("n_tokens"), F.col("known").alias("n_known"),
        F.lit(learnt).cast("long").alias("train_tokens"), F.col("base").alias("base_score"), F.col("spelled").alias("score"),
    )
