import os
import random
from collections import defaultdict

import numpy as np
import pytest

from parcelmend.llm import packing
from parcelmend.llm.tokens import byte_tokenizer
from tests.llm.corpora import documents, odd_texts, prose


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def uneven_texts():
    return odd_texts() + [" a", "a ", "a  b", "a \n b", "it's we'll  ", "x  y  z", "a <|endoftext|> b",
                          "1234 5678,90 !? Ġ Ġa", "你好 世界", "tab\there \tthere", "é ́x"]


def test_ids_equal_those_of_the_tokenizers_library(tokenizer_path):
    from tokenizers import Tokenizer

    ours, plain = byte_tokenizer(tokenizer_path), Tokenizer.from_file(tokenizer_path)
    rng = random.Random(3)
    parts = ["<|endoftext|>", " ", "\n", "\t", "a", "'s", "é", "1", "\xa0", "\u3000", "\U0001f600", "Don't", "_", "\x00", "\x85"]
    texts = [t or "" for t in uneven_texts()] + ["".join(rng.choices(parts, k=20)) for _ in range(500)]
    for special in (True, False):
        plain.encode_special_tokens = not special
        for text in texts:
            assert ours.encode(text, special).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_documents_come_back_whole(spark, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(packing, "OPEN_PER_TASK", 12)
    rng = random.Random(13)
    texts = uneven_texts() + [prose(rng, rng.randrange(1, 900)) for _ in range(300)]
    rows = packing.packed_documents(documents(spark, texts).repartition(6), tokenizer_path).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.id].append(r)
        sequences[r.sequence_id].append(r)
    plain = Tokenizer.from_file(tokenizer_path)
    for i, text in enumerate(texts):
        own = sorted(pieces[i], key=lambda r: r.piece)
        ids = plain.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in own), "<u4").tolist() == ids
        assert [r.start for r in own] == [sum(x.length for x in own[:k]) for k in range(len(own))]
        assert all(r.length == 1024 for r in own[1:])
    for parts in sequences.values():
        end = 0
        for r in sorted(parts, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 1024
    total = sum(r.length for r in rows)
    assert len(sequences) <= 1.02 * total / 1024 + 1


def test_best_fit_fills_the_tightest_room():
    bins, offsets, fill = packing.best_fit(np.array([3, 7, 6, 4, 10, 1]), 10)
    assert sorted(fill) == [1, 10, 10, 10] and bins[0] == bins[1] and bins[2] == bins[3]


def test_empty_table(spark, tokenizer_path):
    assert packing.packed_documents(documents(spark, ["a"]).limit(0), tokenizer_path).collect() == []
