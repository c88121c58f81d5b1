import os
import random
from collections import Counter

import numpy as np
import pytest

from parcelmend.llm import token_alignment
from parcelmend.llm.perfect_hash import PerfectHash
from parcelmend.llm.token_alignment import aligned_tokens
from tests.llm.corpora import documents, odd_texts, prose


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def spans(ids, token_bytes):
    at, out = 0, []
    for i in ids:
        out.append((i, at, at + len(token_bytes(i))))
        at = out[-1][2]
    return out, b"".join(map(token_bytes, ids))


def plain_alignment(texts, paths):
    """Per text its tokens, groups and links, by comparing all pairs of tokens near each other."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer
    from tokenizers.pre_tokenizers import ByteLevel

    first, second = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    letters = {ByteLevel(False, use_regex=False).pre_tokenize_str(bytes([b]).decode())[0][0]: b for b in range(128)}
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters |= {chr(b): b for b in shown}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}

    def piece(i):
        p = second.id_to_piece(i)
        return bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode()

    for text in texts:
        a, raw_a = spans(first.encode(f" {text}", add_special_tokens=False).ids, lambda i: bytes(letters[c] for c in first.id_to_token(i)))
        b, raw_b = spans(second.encode(text or ""), piece)
        if not text or not raw_a == raw_b == f" {text}".encode():
            yield [], [], [], []
            continue
        common = sorted({end for *_, end in a} & {end for *_, end in b})
        groups = [([i for i, s, e in a if low <= s and e <= high], [i for i, s, e in b if low <= s and e <= high])
                  for low, high in zip([0] + common, common)]
        links = [(i, j) for i, s, e in a for j, t, f in b if s < f and t < e]
        yield a, b, groups, links


def test_alignment_equals_all_pairs(spark, paths, monkeypatch):
    rng = random.Random(14)
    texts = [t for t in odd_texts() if len(t or "") < 2000]
    texts += ["<s> a</s> <|endoftext|> <unk>", "▁x", "  two  spaces ", "naïve café ½ ﬁ \x00", "日本語 текст 😀😀", "It's we'll 12345"]
    texts += [prose(rng, 40) for _ in range(20)] * 2 + ["Straightforwardly misunderstood internationalisation " * 5]
    wanted = list(plain_alignment(texts, paths))
    counts = Counter(pair for *_, links in wanted for pair in links)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    docs = documents(spark, texts).withColumnRenamed("lang", "a").repartition(20)
    for part in (1 << 21, 100):  # the second needs several parts
        monkeypatch.setattr(token_alignment, "PART_PAIRS", part)
        got = {r.id: r for r in aligned_tokens(docs, *paths).collect()}
        assert len(got) == len(texts)
        for i, (a, b, groups, links) in enumerate(wanted):
            r = got[i]
            assert (r.n_a, r.n_b, r.n_groups, r.n_links) == (len(a), len(b), len(groups), len(links)), texts[i]
            assert r.groups == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
            assert r.count_sum == sum(counts[p] for p in links)
            assert r.n_best == sum(counts[p] == best[p[1]] for p in links)


def test_empty_table(spark, paths):
    assert aligned_tokens(documents(spark, ["a"]).limit(0), *paths).collect() == []
    assert [r.n_a for r in aligned_tokens(documents(spark, [None, ""]), *paths).collect()] == [0, 0]


def test_every_key_has_a_number_of_its_own():
    rng = np.random.default_rng(3)
    for n in (0, 1, 2, 1000, 50_000):
        keys = np.unique(rng.integers(0, 1 << 40, n))
        assert sorted(PerfectHash(keys).index(keys)) == list(range(len(keys)))
