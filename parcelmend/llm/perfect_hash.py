"""A minimal perfect hash function: numbers a fixed set of keys from 0, without gaps."""

from __future__ import annotations

import numpy as np

from parcelmend.llm.bits import RankedBits
from parcelmend.llm.shingles import mixed


class PerfectHash:
    """Keys are thrown into twice as many places. Those alone in theirs are numbered by the set bits
    before it; the others go on to the next level. It takes about four bits a key."""

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[int, int, RankedBits]] = []
        left, numbered = keys.astype(np.uint64), 0
        while len(left):
            places = 2 * len(left) + 1
            at = self._place(left, places)
            alone = np.bincount(at, minlength=places) == 1
            self.levels.append((places, numbered, RankedBits(alone)))
            numbered += int(np.count_nonzero(alone))
            left = left[~alone[at]]

    def _place(self, keys: np.ndarray, places: int, level: int | None = None) -> np.ndarray:
        turn = np.uint64(len(self.levels) if level is None else level)
        return (mixed(mixed(keys) + turn) % np.uint64(places)).astype(np.int64)

    def index(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number. A key outside the set gets the number of another one, or -1."""
        keys = keys.astype(np.uint64)
        out = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (places, numbered, bits) in enumerate(self.levels):
            at = self._place(keys[left], places, level)
            alone = bits.at(at)
            out[left[alone]] = numbered + bits.rank(at[alone])
            left = left[~alone]
        return out
