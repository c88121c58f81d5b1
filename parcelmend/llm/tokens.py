"""Byte-level BPE tokenizers read from a tokenizer file."""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import tiktoken

# How byte-level tokenizers of this family cut a text before they merge bytes.
WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_of_letter() -> dict[str, int]:
    """Vocabularies write each byte as a visible letter: Latin-1's visible ones stand for
    themselves, the others take the letters from U+0100 on in order."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """A byte-level BPE tokenizer whose ids follow the order of its merges."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, cut = spec["model"], spec["pre_tokenizer"]
        merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
        ids = [model["vocab"][m] for m in merged]
        if cut["type"] != "ByteLevel" or cut.get("add_prefix_space") or spec.get("normalizer") or ids != sorted(ids):
            raise ValueError(f"{path} is no byte-level tokenizer with ids in the order of its merges")
        letters = _byte_of_letter()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.token_bytes = {i: bytes(map(letters.__getitem__, t)) for t, i in model["vocab"].items() if t not in special}
        self._model = tiktoken.Encoding(
            "byte level", pat_str=WORD_PATTERN, special_tokens=special,
            mergeable_ranks={b: i for i, b in self.token_bytes.items()})

    def encode(self, text: str, special: bool = True) -> np.ndarray:
        """The text's ids as unsigned 32-bit numbers. Strings of special tokens become these tokens,
        or are plain text if `special` is false."""
        return self._model.encode_to_numpy(text, allowed_special="all" if special else set(), disallowed_special=())


@cache
def byte_tokenizer(path: str) -> ByteTokenizer:
    """The tokenizer at `path`, loaded once per process."""
    return ByteTokenizer(path)
