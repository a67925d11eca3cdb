"""Group words with their spelling variants: those that differ by one inserted, deleted or replaced letter.

Words are arranged in a trie by how often they hold each letter group: its first level branches by
the count of the first group, the next by that of the second, and so on.  One edit adds at most one
letter to one group and takes at most one from another, so a search for near words goes down the trie
with a budget of one letter more (surplus) and one letter less (deficit), and leaves every branch that
would need more.  The words that it reaches are compared letter by letter.

The trie is spread over the cluster.  Nodes that hold too many words are split into their branches; a
small directory of those nodes tells every word which subtrees to search.  Each subtree is held by one task
at a time, which the words that search it pass through in blocks.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from .common import checkpoint, prepare, small

# Words are runs of these letters, one byte each in Latin-1; A-Z are lowered.
RUN = re.compile(rb"[a-z\xc0-\xff]+")
LEAST_LETTERS = 6
LEAST_COUNT = 5

# A word's form is a near word that is this many times as frequent.
FORM_RATIO = 5

# One occurrence in so many loses a letter, so that the misspellings are known.
TYPO_EVERY = 199

# The levels of the trie: frequent letters by themselves, then all others.
LETTER_GROUPS = ("e", "a", "i", "n", "t", "r", "o", "s", "h", "d", "l", "u", "c", "g", "m", "b", "")
LEVELS = len(LETTER_GROUPS)
GROUP_OF = np.full(256, LEVELS - 1)
GROUP_OF[[ord(letter) for letter in LETTER_GROUPS[:-1]]] = np.arange(LEVELS - 1)

# A node with more words is split, and searching words pass in blocks of as many.
SUBTREE_WORDS = 8192

# Branches with so few words are compared at once.
FEW = 16

# Letters compared in one step; longer words are compared one by one.
WIDTH = 48

# Words that a task counts before it hands them on.
HELD_WORDS = 1_000_000


def words_with_typos(doc_id: int | None, text: str | None) -> Counter:
    """How often a text holds each word, with letters lost where the hash of id and word says so.

    A null text has no words; a null id counts as an empty one.
    """
    found: Counter = Counter()
    start = zlib.crc32(b"%s:" % (b"" if doc_id is None else str(doc_id).encode()))
    runs = Counter(RUN.findall((text or "").encode("latin-1", "replace").lower()))
    for word, n in runs.items():
        spelled = word if word.isascii() else word.decode("latin-1").encode()
        draw = zlib.crc32(spelled, start)
        if draw % TYPO_EVERY == 0:
            lost = draw % len(word)
            word = word[:lost] + word[lost + 1 :]
        if len(word) >= LEAST_LETTERS:
            found[word] += n
    return found


def count_words(docs: DataFrame) -> DataFrame:
    """The words of ``docs`` (``doc_id``, ``text``) that are frequent and long enough: ``word``, ``n``."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                counts.update(words_with_typos(doc_id, text))
            if len(counts) > HELD_WORDS:
                yield _frame(counts)
                counts.clear()
        yield _frame(counts)

    docs = docs.select(F.col("doc_id").cast("string"), "text")
    counts = docs.mapInPandas(counted, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def _frame(counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"word": _text(counts), "n": np.fromiter(counts.values(), np.int64, len(counts))})


def group_counts(words: list[bytes]) -> np.ndarray:
    """How often each word holds each letter group, one row a word.  More than 255 count as 255."""
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    letters = GROUP_OF[np.frombuffer(b"".join(words), np.uint8)]
    places = np.repeat(np.arange(len(words)) * LEVELS, sizes) + letters
    return np.minimum(np.bincount(places, minlength=len(words) * LEVELS), 255).astype(np.uint8).reshape(-1, LEVELS)


def subtrees_to_search(counts: bytes, split: set[bytes]) -> list[bytes]:
    """The subtrees, named by their counts so far, that a word with these counts has to search, its own last.

    The first difference must be a surplus, so that of two near words one finds the other.
    """
    found, open_nodes = [], [(b"", False, False)]
    # The word's own branch is opened first and so followed last: its own subtree ends the list.
    while open_nodes:
        node, surplus, deficit = open_nodes.pop()
        if node not in split:
            found.append(node)
            continue
        own = counts[len(node)]
        open_nodes.append((node + bytes([own]), surplus, deficit))
        if not surplus and own < 255:
            open_nodes.append((node + bytes([own + 1]), True, False))
        if surplus and not deficit and own:
            open_nodes.append((node + bytes([own - 1]), True, True))
    return found


class Words:
    """Words with their letter group counts, and their letters from both ends."""

    def __init__(self, words: list[bytes], n: np.ndarray):
        self.words, self.n = np.array(words, object), n
        self.counts = group_counts(words).astype(np.int16)
        self.sizes = np.fromiter(map(len, words), np.int64, len(words))
        self.heads = _letters(words)
        self.tails = _letters([w[::-1] for w in words])

    def sorted(self) -> Words:
        """The same words in the order of the trie."""
        order = np.lexsort(self.counts.T[::-1])
        return Words(list(self.words[order]), self.n[order])


def _letters(words: list[bytes]) -> np.ndarray:
    return np.array(words, f"S{WIDTH}").view(np.uint8).reshape(-1, WIDTH)


def _shared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many letters two rows share from the start."""
    differ = a != b
    return np.where(differ.any(axis=1), differ.argmax(axis=1), WIDTH)


def one_edit_apart(a: bytes, b: bytes) -> bool:
    """Whether two different words are one inserted, deleted or replaced letter apart."""
    if len(a) > len(b):
        a, b = b, a
    at = next((k for k, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return a[at + (len(a) == len(b)) :] == b[at + 1 :]


def near_words(tree: Words, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of ``words`` and sorted words of a ``tree`` that are one edit apart, as row numbers.

    The tree's word has the first surplus; of words with equal counts it is the greater one.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def search(start: int, end: int, level: int, who: np.ndarray, surplus: np.ndarray, deficit: np.ndarray) -> None:
        if not len(who):
            return
        if level == LEVELS or end - start <= FEW:
            for first in range(start, end, FEW):
                compare(np.arange(first, min(end, first + FEW)), who)
            return
        counts, own = tree.counts[start:end, level], words.counts[who, level]
        edges = [0, *(np.flatnonzero(np.diff(counts)) + 1), end - start]
        for first, last in zip(edges, edges[1:], strict=False):
            more = counts[first] - own
            ok = (more == 0) | ((more == 1) & ~surplus) | ((more == -1) & surplus & ~deficit)
            search(start + first, start + last, level + 1, who[ok], (surplus | (more == 1))[ok], (deficit | (more == -1))[ok])

    def compare(rows: np.ndarray, who: np.ndarray) -> None:
        more = tree.counts[rows][:, None] - words.counts[who][None]
        within = (np.abs(more).sum(axis=2) <= 2) & (np.abs(tree.sizes[rows][:, None] - words.sizes[who][None]) <= 1)
        at, by = np.nonzero(within)
        row, word, more = rows[at], who[by], more[at, by]
        first = more[np.arange(len(more)), (more != 0).argmax(axis=1)] if len(more) else np.zeros(0)
        ok = first > 0
        equal = np.flatnonzero(first == 0)
        ok[equal] = tree.words[row[equal]] > words.words[word[equal]]
        row, word = row[ok], word[ok]
        size = np.maximum(tree.sizes[row], words.sizes[word])
        near = _shared(tree.heads[row], words.heads[word]) + _shared(tree.tails[row], words.tails[word]) >= size - 1
        for k in np.flatnonzero(size > WIDTH):
            near[k] = one_edit_apart(tree.words[row[k]], words.words[word[k]])
        found.append((word[near], row[near]))

    nobody = np.zeros(len(words.words), bool)
    search(0, len(tree.words), 0, np.arange(len(nobody)), nobody, nobody)
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _placed(split):
    """For each word, the subtree that keeps it and all that it searches."""

    @F.pandas_udf("array<struct<subtree: binary, searches: boolean>>")
    def placed(counts: pd.Series) -> pd.Series:
        found = (subtrees_to_search(c, split.value) for c in counts)
        return pd.Series([[{"subtree": f[-1], "searches": False}] + [{"subtree": s, "searches": True} for s in f] for f in found])

    return placed("counts")


@F.pandas_udf(BinaryType())
def _counts(words: pd.Series) -> pd.Series:
    return pd.Series([row.tobytes() for row in group_counts([w.encode("latin-1") for w in words])])


def _search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Near words, both ways, from rows sorted by subtree, with its own words before those that search it."""
    subtree, kept, tree, waiting, n_waiting = None, [], None, [], 0

    def read(parts: list[pd.DataFrame]) -> Words:
        rows = pd.concat(parts)
        return Words([w.encode("latin-1") for w in rows["word"]], rows["n"].to_numpy())

    def pairs() -> Iterator[pd.DataFrame]:
        nonlocal tree, waiting, n_waiting
        if kept and waiting:
            tree = tree or read(kept).sorted()
            words = read(waiting)
            at, found = near_words(tree, words)
            for (a, i), (b, j) in (((words, at), (tree, found)), ((tree, found), (words, at))):
                yield pd.DataFrame({"word": _text(a.words[i]), "near": _text(b.words[j]), "near_n": b.n[j]})
        waiting, n_waiting = [], 0

    for batch in batches:
        for (name, searches), rows in batch.groupby(["subtree", "searches"]):
            if name != subtree:
                yield from pairs()
                subtree, kept, tree = name, [], None
            if not searches:
                kept.append(rows)
                continue
            waiting.append(rows)
            n_waiting += len(rows)
            if n_waiting >= SUBTREE_WORDS:
                yield from pairs()
    yield from pairs()


def _text(words: Iterable[bytes]) -> pd.Series:
    return pd.Series([w.decode("latin-1") for w in words], dtype=object)


def find_near_words(words: DataFrame) -> DataFrame:
    """Every pair of ``words`` (``word``, ``n``; stored, of Latin-1 letters) one edit apart, both ways: ``word``, ``near``, ``near_n``."""
    placed = words.select("word", "n", _counts("word").alias("counts"))
    nodes = placed.groupBy("counts").count().select("count", F.explode(F.sequence(F.lit(0), F.lit(LEVELS - 1))).alias("level"), "counts")
    full = nodes.groupBy(F.expr("substring(counts, 1, level)").alias("node")).agg(F.sum("count").alias("words")).where(F.col("words") > SUBTREE_WORDS)
    # A level has at most one full node for every SUBTREE_WORDS words.
    split = words.sparkSession.sparkContext.broadcast({bytes(r.node) for r in full.collect()})
    tasks = words.count() // SUBTREE_WORDS + 1
    visits = placed.select("word", "n", F.explode(_placed(split)).alias("p")).select("p.*", "word", "n")
    return visits.repartition(tasks, "subtree").sortWithinPartitions("subtree", "searches").mapInPandas(_search, "word string, near string, near_n long")


def last_forms(forms: DataFrame, most: int) -> DataFrame:
    """The end of every chain of ``forms`` (``word``, ``form``), whose words are at most ``most`` times as frequent as its first: ``word``, ``root``.

    Each form is FORM_RATIO times as frequent as its word, so a chain is short, and every step doubles what is followed.
    """
    ends, followed = checkpoint(forms.select("word", F.col("form").alias("root"))), 1
    while FORM_RATIO**followed < most:
        further = ends.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ends = checkpoint(ends.join(small(further), "root", "left").select("word", F.coalesce("further", "root").alias("root")))
        followed *= 2
    return ends


def group_variants(docs: DataFrame) -> DataFrame:
    """The spelling variants among the words of ``docs`` (``doc_id``, ``text``).

    Returns one row for each word of at least LEAST_LETTERS letters and LEAST_COUNT occurrences (``n``):
    ``n_near``, the number of such words one edit away; ``form``, the most frequent of them (of equal ones the
    first by code points) if it is FORM_RATIO times as frequent as the word, with its count ``form_n``; and ``root``,
    the last word reached by following forms, or the word itself.

    Null and empty texts have no words, repeated rows count again, and an empty table has no words.  Other columns aren't read.
    """
    prepare(docs.sparkSession)
    words = checkpoint(count_words(docs))
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near"))
    near = find_near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    is_form = -F.col("best.less") >= FORM_RATIO * F.col("n")
    found = checkpoint(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(is_form, F.col("best.near")).alias("form"), F.when(is_form, -F.col("best.less")).alias("form_n"),
    ))
    most = (found.agg(F.max("n")).first()[0] or 0) // LEAST_COUNT
    roots = last_forms(found.where("form IS NOT NULL"), most)
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
