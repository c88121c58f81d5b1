"""Sets of word shingles as hashes, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Odd multipliers and random values, fixed so that every task hashes alike.
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2 ** 64))
_LETTER = np.random.default_rng(20240501).integers(1, 2 ** 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]  # A-Z count as a-z
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
# Bytes of text hashed at a time; a longer text is a piece of its own.
PIECE_BYTES = 1 << 21


def mixed(x: np.ndarray) -> np.ndarray:
    """Every bit of the result depends on every bit of x."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _hashed_words(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each word, and the text each word belongs to."""
    letter = ~_SPACE[data]
    text_begins = np.zeros(len(data) + 1, bool)
    text_begins[starts] = True
    first = letter.copy()
    first[1:] &= ~letter[:-1] | text_begins[1:-1]
    last = letter.copy()
    last[:-1] &= ~letter[1:] | text_begins[1:-1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    # A word's hash is a polynomial of its letters, taken from the running sum over all letters.
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_LETTER[data] * _powers(_BASE, len(data)))])
    words = (total[end] - total[begin]) * _powers(_INVERSE, len(data) + 1)[begin]
    return mixed(words), np.searchsorted(starts, begin, "right") - 1


def _shingled(words: np.ndarray, size: int) -> np.ndarray:
    if len(words) <= size:
        size = len(words)
    out = words[: len(words) - size + 1].copy()
    for k in range(1, size):
        out = mixed(out * _BASE + words[k: len(words) - size + 1 + k])
    return out


def shingle_sets(texts: list[bytes | None], size: int) -> Iterator[np.ndarray]:
    """For each UTF-8 text, the sorted distinct hashes of its runs of `size` words.

    Words are the runs between ASCII white space, with A-Z in lower case. A text with fewer words
    is one shingle; one without words, or null, has none.
    """
    at = 0
    while at < len(texts):
        upto, held = at, 0
        while upto < len(texts) and (upto == at or held + len(texts[upto] or b"") <= PIECE_BYTES):
            held += len(texts[upto] or b"")
            upto += 1
        piece = [t or b"" for t in texts[at:upto]]
        data = np.frombuffer(b"".join(piece), np.uint8)
        starts = np.concatenate([[0], np.cumsum([len(t) for t in piece])])
        if len(data):
            words, owner = _hashed_words(data, starts)
        else:
            words, owner = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        cuts = np.searchsorted(owner, np.arange(len(piece) + 1))
        for i in range(len(piece)):
            own = words[cuts[i]: cuts[i + 1]]
            yield np.unique(_shingled(own, size)) if len(own) else own
        at = upto
