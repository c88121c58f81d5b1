"""An FM-index over numbered words: find and locate phrases without keeping the suffixes."""

from __future__ import annotations

import numpy as np

from parcelmend.llm.bits import RankedBits

# Every so many words, a suffix's position is kept.
SAMPLED_EVERY = 8


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The starts of all suffixes in their order; symbols are positive numbers.

    Suffixes are sorted by as many first symbols as fit a 64-bit number. Each further round
    doubles that length, and looks only at those still tied.
    """
    n = len(symbols)
    width = int(symbols.max(initial=1)).bit_length()
    ahead = max(1, 62 // width)
    padded = np.concatenate([symbols.astype(np.int64), np.zeros(ahead, np.int64)])
    key = np.zeros(n, np.int64)
    for k in range(ahead):
        key = (key << width) | padded[k: k + n]
    order, rank = np.zeros(n, np.int64), np.zeros(n, np.int64)
    tied = np.arange(n)
    while len(tied):
        by_key = np.argsort(key, kind="stable")
        tied, key = tied[by_key], key[by_key]
        slot = np.arange(len(tied))
        group = rank[tied]  # where the group of each starts; it keeps its place among the others
        first = np.concatenate([[True], group[1:] != group[:-1]])
        slot += (group - slot)[first][np.cumsum(first) - 1]
        order[slot] = tied
        new = np.concatenate([[True], key[1:] != key[:-1]])
        rank[tied] = slot[new][np.cumsum(new) - 1]
        open_ = ~(new & np.concatenate([new[1:], [True]]))
        tied = tied[open_]
        later = tied + ahead
        key = rank[tied] * (n + 1) + np.where(later < n, rank[np.minimum(later, n - 1)] + 1, 0)
        ahead *= 2
    return order


class FmIndex:
    """Texts as one row of words; word 0 stands between texts and can't be searched for.

    The words before the suffixes, in the suffixes' order, are held as a wavelet tree whose levels
    are rows of ranked bits. Separators differ from each other when suffixes are sorted, so no
    comparison runs on into the next text.
    """

    def __init__(self, words: np.ndarray):
        n = len(words)
        breaks = np.flatnonzero(words == 0)
        symbols = words.astype(np.int64) + len(breaks)
        symbols[breaks] = np.arange(1, len(breaks) + 1)
        order = suffix_order(symbols)
        before = words[order - 1]
        before[order == 0] = 0
        counts = np.bincount(words, minlength=1)
        self.starts = np.concatenate([[0], np.cumsum(counts)])
        # Positions right after a separator are kept too, so that no walk crosses one.
        kept = (order % SAMPLED_EVERY == 0) | (before == 0)
        self.sampled, self.positions = RankedBits(kept), order[kept]
        self.levels, self.zeros = [], []
        for bit in reversed(range(max(1, (len(counts) - 1).bit_length()))):
            ones = (before >> bit) & 1 == 1
            self.levels.append(RankedBits(ones))
            self.zeros.append(n - int(np.count_nonzero(ones)))
            before = np.concatenate([before[~ones], before[ones]])
        self.ends = np.zeros(len(counts), np.int64)  # where each word begins below the last level
        first = np.flatnonzero(np.concatenate([[True], before[1:] != before[:-1]])) if n else []
        self.ends[before[first]] = first

    def _rank(self, word: np.ndarray, i: np.ndarray) -> np.ndarray:
        """How often each word stands before the first i suffixes."""
        for depth, (level, zeros) in enumerate(zip(self.levels, self.zeros)):
            ones = level.rank(i)
            one = (word >> (len(self.levels) - 1 - depth)) & 1 == 1
            i = np.where(one, zeros + ones, i - ones)
        return i - self.ends[word]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that start with each phrase (a row of known words), by backward
        search."""
        last = phrases[:, -1]
        low, high = self.starts[last], self.starts[last + 1]
        alive = np.arange(len(phrases))
        for column in range(phrases.shape[1] - 2, -1, -1):
            word = phrases[alive, column]
            a = self.starts[word] + self._rank(word, low[alive])
            b = self.starts[word] + self._rank(word, high[alive])
            low[alive], high[alive] = a, b
            alive = alive[a < b]
        return low, np.maximum(low, high)

    def locate(self, suffixes: np.ndarray) -> np.ndarray:
        """The position of each suffix: a walk back through the text to the next kept one."""
        at, place = suffixes.copy(), np.zeros(len(suffixes), np.int64)
        walking = np.arange(len(suffixes))
        steps = 0
        while len(walking):
            i = at[walking]
            found = self.sampled.at(i)
            place[walking[found]] = self.positions[self.sampled.rank(i[found])] + steps
            walking, i = walking[~found], i[~found]
            word = np.zeros(len(i), np.int64)
            for level, zeros in zip(self.levels, self.zeros):
                one, ones = level.at(i), level.rank(i)
                i = np.where(one, zeros + ones, i - ones)
                word = (word << 1) | one
            at[walking] = self.starts[word] + i - self.ends[word]
            steps += 1
        return place
