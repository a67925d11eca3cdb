"""Exact token counts of texts and of all their prefixes, without encoding a text whole.

The tokens of a piece vocabulary never cross certain places: before a space that
follows another character, around a line break, and mostly between a word and the
punctuation after it.  So the count at a prefix is the
count up to the last such place plus that of the started segment.  Each
segment is counted once and remembered, and the sums along a text answer
how long it is, where a budget ends and what a cut costs.

Inside a segment the last token of each prefix is found from those of shorter ones, in
one pass.  An automaton names the pieces that end at a character, and the vocabulary's
order of merges tells which of them can follow the token before it.
"""

from __future__ import annotations

import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import inf

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql import functions as F

TOKEN_LIMIT = 4096
PIECE_MODEL = "piece_bpe_32k.model"

# The vocabulary's sign for a space, which texts may also hold themselves.
SPACE = "▁"

# Segments whose counts, pairs of tokens, and steps of the automaton that each task remembers.
REMEMBERED = 500_000

LATIN = "A-Za-zÀ-ÖØ-öø-ɏ"


def _segment_pattern(pieces: list[str]) -> re.Pattern:
    """Matches the segments of a text: a word ends before any character that follows no letter in a piece."""
    follow = {b for p in pieces for b in re.findall(f"(?<=[{LATIN}])[^{LATIN}]", p)}
    follow = "".join(map(re.escape, sorted(follow)))
    ends = f"(?![{follow}])" if follow else ""
    return re.compile(rf"\n| *[{LATIN}]++{ends}| *[^ \n]+| +")


class TokenCounter:
    """Counts tokens as ``sentencepiece`` encodes them, without begin or end tokens."""

    def __init__(self, model_file: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        # Segments are independent only if no piece spans two of them.
        if any("\n" in p or SPACE in p.lstrip(SPACE) for p in pieces):
            raise ValueError(f"{model_file} has pieces that cross spaces or line breaks")
        if self.model.encode("a  b \n", out_type=str)[0] != f"{SPACE}a" or self.model.normalize(" A  ﬁ ") != f"{SPACE * 2}A{SPACE * 2}ﬁ{SPACE}":
            raise ValueError(f"{model_file} rewrites texts before it encodes them")
        self.segment = _segment_pattern(pieces)
        self.lead = len(self.model.encode("\n"))
        self.known: dict[str, int] = {}
        odd = (self.model.is_control, self.model.is_unknown, self.model.is_byte, self.model.is_unused)
        scores = {p: self.model.get_score(i) for i, p in enumerate(pieces) if not any(is_odd(i) for is_odd in odd)}
        self.pieces = set(scores)
        self.longest = max(map(len, self.pieces))
        self.starts = {p[:k] for p in self.pieces for k in range(len(p) + 1)}
        self.steps: dict[tuple[str, str], tuple[str, list[str]]] = {}
        self.pairs: dict[tuple[str, str], bool] = {}
        self.merges: dict[str, tuple[float, str, str]] = {}
        self._learn_merges(scores)

    def _learn_merges(self, scores: dict[str, float]) -> None:
        """Finds when each piece is merged, and from which two; the highest score is merged first."""
        for piece in sorted((p for p in scores if len(p) > 1), key=lambda p: (-scores[p], len(p))):
            for k in range(1, len(piece)):
                left, right = piece[:k], piece[k:]
                if all(len(p) == 1 or p in self.merges for p in (left, right)) and self._stay_apart(left, right):
                    self.merges[piece] = -scores[piece], left, right
                    break
            else:
                raise ValueError(f"no merge of two pieces makes the piece {piece!r}")

    def _segments(self, text: str) -> list[str]:
        # The library puts a space before every text.
        return self.segment.findall(" " + text.replace(SPACE, " ")) if text else []

    def _counts(self, segments: list[str]) -> list[int]:
        known = self.known
        if new := [s for s in dict.fromkeys(segments) if s not in known]:
            if len(known) + len(new) > REMEMBERED:
                known.clear()
                new = list(dict.fromkeys(segments))
            for s in new:
                for known[s] in self._prefixes(s):
                    pass
        return [known[s] for s in segments]

    def count(self, text: str | None) -> int:
        """Number of tokens of a text (null: 0)."""
        return sum(self._counts(self._segments(text))) if text else 0

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether no merge ever joins the end of one piece to the start of the next.

        Merges are undone from the last to the first.  Before each, the two pieces that
        touch must not have had an earlier merge of their own.
        """
        merges, before = self.merges, (inf, 0)
        while True:
            if (joined := merges.get(left + right)) and (joined[0], 0) < before:
                return False
            made_left, made_right = merges.get(left), merges.get(right)
            if not (made_left or made_right):
                return True
            # Of equal merges, the one further left comes first.
            if not made_right or (made_left and made_left[0] > made_right[0]):
                before, left = (made_left[0], 0), made_left[2]
            else:
                before, right = (made_right[0], 1), made_right[1]

    def _follows(self, before: str, piece: str) -> bool:
        """Whether a piece can be the token after another one (or the first, after none)."""
        pair = before, piece
        if (known := self.pairs.get(pair)) is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[pair] = not before or self._stay_apart(before, piece)
        return known

    def _step(self, state: str, char: str) -> tuple[str, list[str]]:
        """The longest end of a text that starts a piece, after one more character, and the pieces that end there, longest first."""
        if (step := self.steps.get((state, char))) is None:
            if len(self.steps) >= REMEMBERED:
                self.steps.clear()
            end = state + char
            while end not in self.starts:
                end = end[1:]
            step = self.steps[state, char] = end, [end[k:] for k in range(len(end)) if end[k:] in self.pieces]
        return step

    def _prefixes(self, segment: str) -> Iterator[int]:
        """Number of tokens of each prefix of a segment, from its first character to the whole.

        No merge crosses the start of a prefix's last token, so what is before it is encoded as
        if it stood alone.  Tokens are encoded as such in a row if each two neighbours are.
        """
        counts, last, state = [0], [""], ""
        for end, char in enumerate(segment.replace(" ", SPACE), 1):
            state, pieces = self._step(state, char)
            for piece in pieces:
                start = end - len(piece)
                if self._follows(last[start], piece):
                    counts.append(counts[start] + 1)
                    break
            else:  # A character that is in no piece joins nothing.
                piece = ""
                counts.append(counts[-1] + len(self.model.encode("\n" + char)) - self.lead)
            last.append(piece)
            yield counts[-1]

    def prefix_counts(self, text: str) -> list[int]:
        """Number of tokens of each prefix of a text, from the empty one to the whole."""
        counts, before = [0], 0
        for i, segment in enumerate(self._segments(text)):
            counts += [before + n for n in self._prefixes(segment)][i == 0 :]
            before = counts[-1] if len(counts) > 1 else 1
        return counts

    def fit(self, text: str | None, budget: int) -> tuple[int, int]:
        """The token count of a text, and the length of its longest prefix within a budget."""
        if not text:
            return 0, 0
        segments = self._segments(text)
        sums = list(accumulate(self._counts(segments)))
        if sums[-1] <= budget:
            return sums[-1], len(text)
        # Every prefix that ends in a later segment has more tokens than the budget.
        last = bisect_left(sums, budget)
        if sums[last] == budget:
            last += 1
        before, start = (sums[last - 1], sum(map(len, segments[:last]))) if last else (0, 0)
        fits = over = 0
        for k, n in enumerate(self._prefixes(segments[last]), 1):
            if before + n <= budget:
                fits = k
            # A prefix has more tokens than the one without its last token, which is no longer than a piece.
            over = over + 1 if before + n >= budget else 0
            if over > self.longest:
                break
        return sums[-1], max(start + fits - 1, 0)


def count_tokens(text: Column | str, model_file: str | None = None, limit: int = TOKEN_LIMIT) -> Column:
    """Struct of a whole text's ``n_tokens`` and ``kept_chars``.

    ``kept_chars`` is the length in characters of the longest prefix with at most ``limit``
    tokens.  A null or empty text has 0 of both.  ``model_file`` must be readable at the same
    path on every executor; it defaults to PIECE_MODEL in the folder TOKENIZER_DIR.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)

    @F.pandas_udf("n_tokens long, kept_chars long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        counter = TokenCounter(path)
        for texts in batches:
            yield pd.DataFrame([counter.fit(t, limit) for t in texts], columns=["n_tokens", "kept_chars"])

    return counted(text)
