"""Task-local index-level and answer-level skipping for the Jaccard similarity join.

Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (VLDB
2017).
"""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
from pyspark.sql import Column

Number = TypeVar("Number", int, np.ndarray, Column)


@dataclass(frozen=True)
class Threshold:
    """Minimum Jaccard similarity, stored as ``part / whole`` for exact integer comparisons."""

    part: int
    whole: int

    @classmethod
    def of(cls, similarity: float) -> "Threshold":
        fraction = Fraction(similarity).limit_denominator(1_000_000)
        if not 0 < fraction <= 1:
            raise ValueError("The similarity must be above 0 and at most 1")
        return cls(fraction.numerator, fraction.denominator)

    def surplus(self, overlap: Number, size_sum: Number) -> Number:
        """Return a margin that is non-negative if and only if the two sets meet the threshold."""
        return (self.part + self.whole) * overlap - self.part * size_sum


class Entry(NamedTuple):
    """Posting list entry: a set's size, the token's 0-based position in it, and its family id."""

    size: int
    position: int
    family: int


class Member(NamedTuple):
    """A set, delta-encoded as the shared tokens added to or removed from its family's leader."""

    size: int
    added: Sequence[int]
    removed: Sequence[int]


def probe_list(
    probes: Sequence[Entry], postings: Sequence[Entry], threshold: Threshold
) -> Iterator[tuple[int, int]]:
    """Yield candidate family pairs, assuming this posting list's token is the first they share.

    Postings are grouped into blocks by set size, each sorted by token position. A probe scans only
    the blocks that pass the length filter, and skips the rest of a block at the first entry with
    too few remaining tokens (the positional filter).
    """
    blocks: dict[int, list[Entry]] = defaultdict(list)
    for entry in sorted(postings):
        blocks[entry.size].append(entry)
    sizes = list(blocks)
    for size, position, family in probes:
        min_size = -(-threshold.part * size // threshold.whole)
        for other_size in sizes[
            bisect_left(sizes, min_size) : bisect_right(sizes, size)
        ]:
            min_overlap = -(
                -threshold.part
                * (size + other_size)
                // (threshold.part + threshold.whole)
            )
            if size - position < min_overlap:
                break
            for other in blocks[other_size]:
                if other_size - other.position < min_overlap:
                    break
                if other.family != family:
                    yield min(family, other.family), max(family, other.family)


def derive_overlaps(
    left_leader: set[int],
    left: Sequence[Member],
    right_leader: set[int],
    right: Sequence[Member],
) -> np.ndarray:
    """Compute pairwise overlaps between two families incrementally from their leaders' overlap.

    Only the members' deltas are read: each side's deltas are compared with the opposite leader,
    then a correction is applied for the few tokens that changed on both sides.
    """
    deltas = np.add.outer(
        _overlap_deltas(left, right_leader), _overlap_deltas(right, left_leader)
    )
    overlaps = len(left_leader & right_leader) + deltas
    left_changes = _index_token_changes(left)
    right_changes = _index_token_changes(right)
    for token in left_changes.keys() & right_changes.keys():
        rows, left_signs = zip(*left_changes[token])
        columns, right_signs = zip(*right_changes[token])
        overlaps[np.ix_(rows, columns)] += np.outer(left_signs, right_signs)
    return overlaps


def _overlap_deltas(members: Sequence[Member], tokens: set[int]) -> list[int]:
    return [
        len(tokens.intersection(member.added))
        - len(tokens.intersection(member.removed))
        for member in members
    ]


def _index_token_changes(members: Sequence[Member]) -> dict[int, list[tuple[int, int]]]:
    """Map each token to (member index, sign) pairs, where 1 means added and -1 means removed."""
    changes = defaultdict(list)
    for index, member in enumerate(members):
        for sign, tokens in ((1, member.added), (-1, member.removed)):
            for token in tokens:
                changes[token].append((index, sign))
    return changes
