"""A bidirectional FM-index over word numbers, which lists every short phrase of a text with its count."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


def numbering() -> dict:
    """A table that gives each new key the next number, from zero."""
    numbers: dict = defaultdict()
    numbers.default_factory = numbers.__len__
    return numbers


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Places of ``text``, sorted by the ``depth`` numbers that follow from each.

    Ranks of twice the depth come from pairs of ranks.  Places that agree in all of
    these numbers stay in any order, as no phrase of the index tells them apart.
    """
    rank, known = text.astype(np.int64), 1
    while known < depth:
        step = min(known, depth - known)
        rank, known = rank << 32 | np.append(rank[step:], np.zeros(step, np.int64)), known + step
        if known < depth:
            rank = np.unique(rank, return_inverse=True)[1]
    return np.argsort(rank)


@dataclass
class Side:
    """The index of one reading direction.

    ``near`` is the number before each place in sorted order (its Burrows-Wheeler
    transform); ``ranks`` packs these numbers with their positions, sorted, so that a
    binary search gives the rank of a number up to a position.
    """

    near: np.ndarray
    ranks: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, depth: int) -> Side:
        near = text[suffix_order(text, depth) - 1].astype(np.int64)
        return cls(near, np.sort(near << 32 | np.arange(len(near))))


@dataclass
class Phrases:
    """Different phrases of one length: a row of word numbers, the count and an interval in each direction.

    ``extended`` tells from which phrase each one was made.
    """

    words: np.ndarray
    counts: np.ndarray
    starts: tuple[np.ndarray, np.ndarray]
    extended: np.ndarray | None = None


class PhraseIndex:
    """Phrases of up to ``longest`` words in ``text``, an array of word numbers above zero.

    Zeros separate the pieces that no phrase crosses.
    """

    def __init__(self, text: np.ndarray, longest: int):
        text = np.append(text, 0)
        self.longest = longest
        depth = max(1, longest - 1)  # intervals of the longest phrases are never extended
        self.sides = Side.of(text, depth), Side.of(text[::-1], depth)
        numbers, counts = np.unique(text, return_counts=True)
        starts = np.cumsum(counts) - counts
        self.single = Phrases(numbers[1:, None], counts[1:], (starts[1:], starts[1:]))

    def extend(self, phrases: Phrases, side: int) -> Phrases:
        """All phrases with one more word on the left (``side`` 0) or on the right (1)."""
        index, n = self.sides[side], phrases.counts
        owner = np.repeat(np.arange(len(n)), n)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(n) - n, n)
        near = index.near[phrases.starts[side][owner] + within]
        found, counts = np.unique(owner << 32 | near, return_counts=True)
        owner, word = found >> 32, found & 0xFFFFFFFF
        # On the other side the longer phrases divide the old interval in the order of their new words.
        before = np.cumsum(counts) - counts
        other = phrases.starts[1 - side][owner] + before - (np.cumsum(n) - n)[owner]
        real = word > 0
        owner, word, other = owner[real], word[real], other[real]
        words = phrases.words[owner]
        # This side is extended next but one, if at all.
        used = words.shape[1] + 3 <= self.longest
        same = np.searchsorted(index.ranks, word << 32 | phrases.starts[side][owner]) if used else other
        words = np.column_stack((words, word) if side else (word, words))
        return Phrases(words, counts[real], (other, same) if side else (same, other), owner)

    def all(self) -> Iterator[Phrases]:
        """Phrases of one word, two words and so on; they grow on the left and the right in turn, last on the right."""
        phrases = self.single
        for length in range(1, self.longest + 1):
            yield phrases
            if length < self.longest:
                phrases = self.extend(phrases, (self.longest - length) % 2)
