"""Byte-pair merging of many words at once.

Each round merges, in every word, the pair that comes first in the merge order, at all
its places; this gives the same pieces as taking merges one by one from an agenda,
because a merged piece only takes part in later merges.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from inkdex.llm.textarrays import HashTable

NEVER = np.int32(2**31 - 1)


class Merges:
    """Pairs of pieces that may merge. ``rank`` is the place in the merge order of the
    piece that a pair makes, ``made`` that piece for each rank."""

    def __init__(self, left: list[int], right: list[int], rank: list[int], made: list[int]):
        self.table = HashTable(self._key(np.array(left), np.array(right)))
        # One more entry answers for pairs that never merge (position -1).
        self.rank = np.append(np.array(rank, np.int32), NEVER)
        self.made = np.array(made, np.int32)

    @staticmethod
    def _key(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64)

    def apply(self, pieces: np.ndarray, first: np.ndarray,
              skip: Callable[[np.ndarray, np.ndarray], np.ndarray] | None = None) -> np.ndarray:
        """Merge within words; ``first`` has the start of each word (with the end of the last).

        Returns an array as long as ``pieces`` with the final pieces where they begin and
        -1 elsewhere. ``skip(place, rank)`` says which candidate merges are left out.
        Pieces below -1 stand for themselves and never merge.
        """
        out = pieces.astype(np.int32)
        piece, place = out.copy(), np.arange(len(out), dtype=np.int32)
        last = np.zeros(len(out), bool)
        last[first[1:] - 1] = True

        def ranks(at: np.ndarray) -> np.ndarray:
            """Ranks of the pairs that begin at ``at``."""
            left, right = piece[at], piece[np.minimum(at + 1, len(piece) - 1)]
            found = self.rank[self.table.find(self._key(left, right))]
            found[last[at] | (left < 0) | (right < 0)] = NEVER
            if skip is not None:
                some = np.flatnonzero(found < NEVER)
                found[some[skip(place[at[some]], found[some])]] = NEVER
            return found

        rank = ranks(np.arange(len(piece), dtype=np.int32))
        while len(piece):
            end = np.flatnonzero(last)
            size = np.diff(end, prepend=-1)
            best = np.minimum.reduceat(rank, end - size + 1)
            best[best == NEVER] = -1
            best = np.repeat(best, size)
            at, keep = np.flatnonzero(rank == best), best >= 0
            if (at[1:] - at[:-1] == 1).any():  # overlapping places, as in "aaa": every other one
                fresh = np.concatenate(([True], at[1:] - at[:-1] > 1))
                at = at[(at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0]
            made = self.made[rank[at]]
            piece[at] = out[place[at]] = made
            out[place[at + 1]] = -1
            last[at] = last[at + 1]
            keep[at + 1] = False
            merged = np.zeros(len(piece), bool)
            merged[at] = True
            piece, place, last, rank, merged = piece[keep], place[keep], last[keep], rank[keep], merged[keep]
            at = np.flatnonzero(merged)
            rank[at] = ranks(at)
            before = at[at > 0] - 1
            before = before[~last[before]]
            rank[before] = ranks(before)
        return out
