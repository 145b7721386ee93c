"""Word-level sequence comparison: local alignment and chaining of exact matches."""

from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

# Smith-Waterman scores: an alignment breaks even when one word in three matches.
MATCH, MISMATCH, GAP = 2, -1, -1
# Chaining penalty per word skipped in either text; each matched word scores 1.
CHAIN_GAP_COST = 0.25


class Anchor(NamedTuple):
    """An exact match of `length` words at `start` in the text and `source_start` in the source.

    Seeds start at the first `core` positions. The next anchor in a chain may overlap the rest.
    """

    start: int
    source_start: int
    length: int
    core: int

    @property
    def end(self) -> int:
        """Exclusive end offset in the text."""
        return self.start + self.length

    @property
    def source_end(self) -> int:
        """Exclusive end offset in the source."""
        return self.source_start + self.length


def smith_waterman(query: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """Return the best local alignment's score and its exclusive end offset in `text`.

    Only one row of the scoring matrix is kept in memory. Ties are broken by the earliest end
    in `query`, then by the earliest end in `text`.
    """
    gap_costs = -GAP * np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, np.int64)
    best_score = best_end = 0
    for word in query:
        row[1:] = np.maximum(
            row[:-1] + np.where(text == word, MATCH, MISMATCH), row[1:] + GAP
        )
        # Adding the cumulative gap cost to each cell reduces horizontal gaps to a running maximum.
        row = np.maximum.accumulate(np.maximum(row, 0) + gap_costs) - gap_costs
        column = row.argmax()
        if row[column] > best_score:
            best_score = int(row[column])
            best_end = int(column)
    return best_score, best_end


def _edit_rows(left: Sequence[int], right: Sequence[int]) -> Iterator[list[int]]:
    """Yield edit distance matrix rows; row `i` compares `left[:i]` to each prefix of `right`."""
    row = list(range(len(right) + 1))
    yield row
    for left_word in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
        yield row


def edit_distance(left: Sequence[int], right: Sequence[int]) -> int:
    """Return the word-level Levenshtein distance between two short sequences."""
    *_, last_row = _edit_rows(left, right)
    return last_row[-1]


def extension(left: Sequence[int], right: Sequence[int]) -> tuple[int, int, int]:
    """Return the lengths and edit distance of the best-aligned prefixes of two short sequences.

    The alignment is only extended if matching words outnumber edits.
    """
    best_score, best_extension = 0, (0, 0, 0)
    if not set(left).isdisjoint(right):
        for i, row in enumerate(_edit_rows(left, right)):
            for j, edits in enumerate(row):
                if (score := max(i, j) - 2 * edits) > best_score:
                    best_score, best_extension = score, (i, j, edits)
    return best_extension


class PrefixMaximum:
    """A Fenwick tree for prefix maximum queries in logarithmic time."""

    def __init__(self, size: int, min_value: tuple) -> None:
        self._least = min_value
        self._tree = [min_value] * (size + 1)

    def offer(self, index: int, value: tuple) -> None:
        """Update the entry at zero-based `index` if `value` is greater."""
        node = index + 1
        while node < len(self._tree):
            self._tree[node] = max(self._tree[node], value)
            node += node & -node

    def best(self, prefix_length: int) -> tuple:
        """Return the maximum of the first `prefix_length` entries."""
        max_value = self._least
        while prefix_length:
            max_value = max(max_value, self._tree[prefix_length])
            prefix_length -= prefix_length & -prefix_length
        return max_value


def extend_alignment(
    anchors: Sequence[Anchor], gap_allowance: int = 0
) -> Iterator[list[Anchor]]:
    """Group anchors into collinear chains, yielding the highest-scoring chain first.

    Anchor cores must be disjoint and sorted by text position. The gap penalty is linear, so it
    splits into one term for each adjacent anchor, and the best predecessor is a prefix maximum
    over source positions (Abouelhoda and Ohlebusch, 2005). Each anchor scores its length plus a
    bonus equal to the penalty for skipping `gap_allowance` words in both texts.
    """
    core_ends = sorted({anchor.source_start + anchor.core for anchor in anchors})
    tree = PrefixMaximum(len(core_ends), (-np.inf, -1))
    scores, predecessors = [], []
    for index, anchor in enumerate(anchors):
        priority, predecessor = tree.best(bisect_right(core_ends, anchor.source_start))
        prefix_score = priority - CHAIN_GAP_COST * (anchor.start + anchor.source_start)
        scores.append(
            anchor.length + 2 * CHAIN_GAP_COST * gap_allowance + max(prefix_score, 0)
        )
        predecessors.append(predecessor if prefix_score > 0 else None)
        priority = scores[-1] + CHAIN_GAP_COST * (anchor.end + anchor.source_end)
        tree.offer(
            bisect_left(core_ends, anchor.source_start + anchor.core), (priority, index)
        )

    unassigned = set(range(len(anchors)))
    for chain_end in sorted(unassigned, key=lambda index: (-scores[index], index)):
        chain, index = [], chain_end
        while index in unassigned:
            unassigned.remove(index)
            chain.append(anchors[index])
            index = predecessors[index]
        if chain:
            yield chain[::-1]
