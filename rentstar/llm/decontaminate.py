"""Find benchmark items inside documents.

Windows as long as an item slide over each document.  A window's SimHash is looked up
in a multi-index over the items' SimHashes: of two fingerprints that differ in at
most RADIUS bits, some block differs in no more bits than BLOCK_LIMITS allows it, so
looking up all blocks finds every item within the radius.  The items found are
then compared exactly, by the weighted Jaccard similarity of their shingles.

Items too short for a shingle are looked up among whole lines instead.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import SHINGLE_WORDS, WORD, distinct, prepare, shingle_hashes, word_hashes

SIMILARITY = 0.8
RADIUS = 16
BLOCKS = 8
BLOCK_BITS = 64 // BLOCKS

# Bits in which each block may differ.  If every block differed in more, the fingerprints would in over RADIUS.
_SPARE = RADIUS - BLOCKS + 1
BLOCK_LIMITS = np.array([_SPARE // BLOCKS + (b < _SPARE % BLOCKS) for b in range(BLOCKS)])

# Items compared in one pass over the documents.  More items take more passes.
ITEMS_A_PASS = 20_000

# Bits of the hash by which a document's shingles are first looked up among the items'.
FILTER_BITS = 22

# Windows fingerprinted together, and pairs of a window and an item looked up together.
WINDOWS_AT_ONCE = 4096
PAIRS_AT_ONCE = 500_000

# Thai to Lao, Burmese, Khmer, kana and ideographs are written without spaces: each letter counts as a word.
_UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff"
_ANY_WORD = re.compile(f"[{_UNSPACED}]|[^\\W{_UNSPACED}]+")

_BITS = np.arange(64, dtype=np.uint64)
_BYTES = np.arange(1 << BLOCK_BITS)
# By block and two values of it: whether they differ in few enough bits.
_NEAR = np.bitwise_count(_BYTES[:, None] ^ _BYTES[None, :]) <= BLOCK_LIMITS[:, None, None]


def words_in(text: str) -> list[str]:
    """The lower-cased words of a text, and each letter of the scripts that put no spaces between words."""
    return (WORD if text.isascii() else _ANY_WORD).findall(text.lower())


def bit_votes(hashes: np.ndarray) -> np.ndarray:
    """For each word, 1 or -1 for each bit of its hash."""
    return ((hashes[:, None] >> _BITS) & np.uint64(1)).astype(np.int32) * 2 - 1


def fingerprints(votes: np.ndarray) -> np.ndarray:
    """SimHashes from rows of summed votes."""
    return np.packbits(votes > 0, axis=1, bitorder="little").view("<u8")[:, 0]


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles by all shingles, each weighing as often as it occurs."""
    both = np.unique(np.concatenate([a, b]), return_inverse=True)[1]
    size = int(both.max()) + 1
    x, y = np.bincount(both[: len(a)], minlength=size), np.bincount(both[len(a) :], minlength=size)
    return float(np.minimum(x, y).sum() / np.maximum(x, y).sum())


@dataclass
class _SameLength:
    """The items with one number of words."""

    items: list[int] = field(default_factory=list)
    prints: np.ndarray | None = None
    near: np.ndarray | None = None  # by block, block value and item

    def lookup(self, prints: np.ndarray) -> Iterator[tuple[int, int]]:
        """Each window, in order, with each item within the radius of its fingerprint."""
        step = max(1, PAIRS_AT_ONCE // len(self.items))
        for at in range(0, len(prints), step):
            part = prints[at : at + step]
            values = part[:, None].view(np.uint8).reshape(-1, BLOCKS)
            found = self.near[0][values[:, 0]]
            for b in range(1, BLOCKS):
                found |= self.near[b][values[:, b]]
            found &= np.bitwise_count(part[:, None] ^ self.prints) <= RADIUS
            window, item = np.divmod(np.flatnonzero(found), len(self.items))
            yield from zip((window + at).tolist(), item.tolist(), strict=True)


@dataclass
class ItemIndex:
    """Benchmark items by length, ready to be looked up."""

    ids: list[int]
    shingles: list[np.ndarray]
    lengths: dict[int, _SameLength]
    lines: dict[tuple[str, ...], list[int]]  # the ids of items too short for a shingle, by their words
    filter: np.ndarray
    known: np.ndarray

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> ItemIndex:
        ids, shingles, lengths, lines = [], [], {}, {}
        votes: dict[int, list[np.ndarray]] = {}
        for item_id, text in items:
            words = words_in(text)
            if len(words) < SHINGLE_WORDS:
                if words:
                    lines.setdefault(tuple(words), []).append(item_id)
                continue
            hashes = word_hashes(words)
            lengths.setdefault(len(words), _SameLength()).items.append(len(ids))
            votes.setdefault(len(words), []).append(bit_votes(hashes).sum(axis=0))
            ids.append(item_id)
            shingles.append(shingle_hashes(hashes))
        for length, group in lengths.items():
            group.prints = fingerprints(np.stack(votes[length]))
            values = group.prints[:, None].view(np.uint8).reshape(-1, BLOCKS)
            group.near = np.stack([_NEAR[b][:, values[:, b]] for b in range(BLOCKS)])
        known = distinct(np.concatenate(shingles)) if shingles else np.zeros(0, np.uint64)
        present = np.zeros(1 << FILTER_BITS, bool)
        present[known >> np.uint64(64 - FILTER_BITS)] = True
        return cls(ids, shingles, lengths, lines, present, known)

    def matches(self, text: str | None) -> list[tuple[int, float, int]]:
        """The items in a text: id, similarity and first word of the best window."""
        if not text:
            return []
        found = self._whole_lines(text) if self.lines else []
        words = words_in(text)
        if len(words) < SHINGLE_WORDS or not self.ids:
            return found
        hashes = word_hashes(words)
        shingles = shingle_hashes(hashes)
        # A window without any shingle of an item can't be similar: only those around one are fingerprinted.
        seeds = np.flatnonzero(self.filter[shingles >> np.uint64(64 - FILTER_BITS)])
        place = np.searchsorted(self.known, shingles[seeds])
        seeds = seeds[self.known[np.minimum(place, len(self.known) - 1)] == shingles[seeds]]
        if not len(seeds):
            return found
        best: dict[int, tuple[float, int]] = {}
        longest, fewest = max(self.lengths), self._least_shared(min(self.lengths))
        # Seeds further apart than the longest item share no window.
        for run in np.split(seeds, np.flatnonzero(np.diff(seeds) > longest) + 1):
            if len(run) >= fewest:
                first, last = max(0, run[0] - longest), min(len(words), run[-1] + SHINGLE_WORDS + longest)
                for at in range(first, last, WINDOWS_AT_ONCE):
                    self._compare(hashes, shingles, run, at, min(last, at + WINDOWS_AT_ONCE + longest - 1), best)
        return found + [(self.ids[n], *best[n]) for n in sorted(best)]

    @staticmethod
    def _least_shared(length: int) -> float:
        """How many shingles a window shares at least with a similar item of ``length`` words."""
        return SIMILARITY * (length - SHINGLE_WORDS + 1) - 1e-9

    def _compare(self, hashes: np.ndarray, shingles: np.ndarray, seeds: np.ndarray, first: int, last: int, best: dict) -> None:
        """Compare the windows that start at ``first`` or up to WINDOWS_AT_ONCE words on; keep each item's best in ``best``."""
        seeds = seeds[np.searchsorted(seeds, first) : np.searchsorted(seeds, last)] - first
        shared = np.zeros(last - first + 1, np.int64)
        shared[seeds + 1] = 1
        shared = shared.cumsum()
        sums = None
        for length, group in self.lengths.items():
            least = self._least_shared(length)
            if len(seeds) < least:
                continue
            size = min(length, len(hashes))
            starts = np.arange(min(WINDOWS_AT_ONCE, last - first - size + 1))
            starts = starts[shared[starts + size - SHINGLE_WORDS + 1] - shared[starts] >= least]
            if not len(starts):
                continue
            if sums is None:
                sums = np.zeros((last - first + 1, 64), np.int32)
                np.cumsum(bit_votes(hashes[first:last]), axis=0, out=sums[1:])
            for window, i in group.lookup(fingerprints(sums[starts + size] - sums[starts])):
                number, start = group.items[i], int(starts[window]) + first
                so_far = best.get(number, (0.0, 0))[0]
                if so_far < 1:
                    similarity = weighted_jaccard(shingles[start : start + size - SHINGLE_WORDS + 1], self.shingles[number])
                    if similarity >= SIMILARITY and similarity > so_far:
                        best[number] = (similarity, start)

    def _whole_lines(self, text: str) -> list[tuple[int, float, int]]:
        first, at = {}, 0
        for line in text.split("\n"):
            words = words_in(line)
            if len(words) < SHINGLE_WORDS:
                for item_id in self.lines.get(tuple(words), ()):
                    first.setdefault(item_id, at)
            at += len(words)
        return [(item_id, 1.0, at) for item_id, at in first.items()]


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    """Indexes over ITEMS_A_PASS items at most."""
    items = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", "text").distinct()
    passes = -(-items.count() // ITEMS_A_PASS) or 1
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k) if passes > 1 else items
        yield ItemIndex.build(sorted((r.item_id, r.text) for r in part.toLocalIterator()))


def _matches(index: ItemIndex, text: Column | str) -> Column:
    shared = SparkContext.getOrCreate().broadcast(index)

    @F.pandas_udf("array<struct<item_id: long, similarity: double, first_word: long>>")
    def matched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        found = shared.value
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "similarity", "first_word"), m, strict=True)) for m in found.matches(t)] for t in texts])

    return matched(text)


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item found in it.

    Returns ``doc_id``, ``item_id``, ``similarity`` (SIMILARITY to 1) and
    ``first_word``, the position of the most similar window (the first of equals).
    ``benchmark`` holds ``item_id`` and ``text``.

    Letter case and punctuation don't matter.  In scripts without spaces each letter is a
    word.  Items of fewer than SHINGLE_WORDS words, which ordinary prose may hold, are found
    only where they are a whole line.  Null texts match nothing, nor do null item ids.
    Repeated documents are each reported; repeated items once per text.
    """
    prepare(docs.sparkSession)
    found = None
    for index in _indexes(benchmark):
        part = docs.select("doc_id", F.explode(_matches(index, "text")).alias("m")).select("doc_id", "m.*")
        found = part if found is None else found.unionByName(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the rows that hold a benchmark item, by the rules of ``find_leaks``."""
    prepare(docs.sparkSession)
    for index in _indexes(benchmark):
        docs = docs.where(F.size(_matches(index, "text")) == 0)
    return docs
