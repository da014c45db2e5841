"""A few texts at a time as flat NumPy arrays of characters and words, for use inside tasks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from numpy.typing import DTypeLike

WHITE_SPACE = " \t\n\v\f\r"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Map integers one-to-one to evenly spread unsigned 64-bit ones, with the constants of SplitMix64."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def run_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each run begins when runs of these lengths are laid end to end."""
    return np.cumsum(lengths) - lengths


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Each item's place within its run: lengths 2 and 3 give 0, 1, 0, 1, 2."""
    return np.arange(lengths.sum()) - np.repeat(run_offsets(lengths), lengths)


@dataclass(frozen=True)
class Bags:
    """One weighted set per text: the `weights` of its distinct `elements`, ordered by `owner` and element."""

    size: int
    owner: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self, values: np.ndarray | None = None) -> np.ndarray:
        """Per text, the sum of one value per element; by default the number of elements."""
        return np.bincount(self.owner, values, self.size)

    def split(self, values: np.ndarray) -> list[np.ndarray]:
        """One value per element, as one array per text."""
        return np.split(values, np.cumsum(self.totals())[:-1])

    def entropy(self) -> np.ndarray:
        """Per text, the entropy in bits of its elements drawn by weight."""
        shares = self.weights / self.totals(self.weights)[self.owner]
        return self.totals(shares * np.log2(1 / shares))


def count_elements(size: int, owner: np.ndarray, elements: np.ndarray) -> Bags:
    """Count how often each of `size` texts holds each element. `owner` must be in ascending order."""
    ordered = elements.copy()
    for own in np.split(ordered, np.searchsorted(owner, np.arange(1, size))):
        own.sort()
    is_new = np.ones(len(ordered), bool)
    is_new[1:] = (ordered[1:] != ordered[:-1]) | (owner[1:] != owner[:-1])
    firsts = np.flatnonzero(is_new)
    return Bags(
        size, owner[firsts], ordered[firsts], np.diff(firsts, append=len(ordered))
    )


@dataclass(frozen=True)
class Words:
    """The words of some texts in reading order. `running` sums a hash of each of their characters and its place."""

    counts: np.ndarray
    owner: np.ndarray
    lengths: np.ndarray
    running: np.ndarray

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.stems(self.lengths)

    def stems(self, length: int | np.ndarray) -> np.ndarray:
        """A 64-bit hash of each word's first characters."""
        starts = run_offsets(self.lengths)
        return (
            self.running[starts + np.minimum(self.lengths, length)]
            - self.running[starts]
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one integer or flag per word."""
        return np.bincount(self.owner, values, len(self.counts)).astype(np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the hash of every run of `width` words. A shorter text is one run."""
        place = positions_in_runs(self.counts)
        remaining = self.counts[self.owner] - place
        firsts = np.flatnonzero((remaining >= width) | (place == 0))
        remaining = remaining[firsts]
        hashes = np.zeros(len(firsts), np.uint64)
        for step in range(width):
            hashes = splitmix64(
                hashes
                + self.hashes.take(firsts + step, mode="clip") * (step < remaining)
            )
        return firsts, hashes


class Characters:
    """The code points of one or more texts in one array, with a line break added after each text."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = run_offsets(self.lengths + 1)
        self.codes = np.frombuffer(
            "\n".join([*texts, ""]).encode("utf-32-le"), np.uint32
        ).astype(np.intp)
        self._alphabet = np.flatnonzero(np.bincount(self.codes))

    def map(
        self, function: Callable[[str], int], dtype: DTypeLike = bool
    ) -> np.ndarray:
        """Apply `function` to every character, calling it only once for each distinct one."""
        table = np.zeros(self._alphabet[-1] + 1, dtype)
        table[self._alphabet] = [function(chr(code)) for code in self._alphabet]
        return table.take(self.codes)

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Per text, the sum of one value per character."""
        return np.add.reduceat(values, self.starts)

    def words(
        self, is_inside: Callable[[str], bool] = lambda char: char not in WHITE_SPACE
    ) -> Words:
        """The longest runs of characters that pass `is_inside`, which a line break must not."""
        inside = self.map(is_inside)
        edges = np.flatnonzero(np.diff(inside, prepend=False))
        firsts = edges[::2]
        lengths = edges[1::2] - edges[::2]
        counts = np.diff(np.searchsorted(firsts, self.starts), append=len(firsts))
        placed_codes = self.codes[inside] | (positions_in_runs(lengths) << 21)
        running = np.cumulative_sum(splitmix64(placed_codes), include_initial=True)
        return Words(
            counts, np.repeat(np.arange(len(counts)), counts), lengths, running
        )
