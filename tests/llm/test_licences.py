import random

from parcelmend.llm.licence_texts import TEXTS
from parcelmend.llm.licences import licence_notices
from tests.llm.corpora import documents, odd_texts, prose


def test_notices(spark):
    texts = ["Some text.\nReleased under the MIT license", "licensed under CC BY-NC 4.0", "This work is LICENSED under the GNU"
             " General Public License, version 3.\nLicensed under the Apache License, Version 2.0.",
             "The license of the car was under the seat.", *odd_texts()]
    docs = documents(spark, texts)
    got = {r.doc_id: r.licences for r in licence_notices(docs).collect()}
    assert [got[i] for i in range(4)] == [["MIT"], ["CC-BY-NC-4.0"], ["Apache-2.0", "GPL-3.0"], []]
    assert len(got) == len(texts) and not any(got[i] for i in range(4, len(texts)))
    assert licence_notices(docs.limit(0)).collect() == []


def test_full_texts_and_notices_inside_documents(spark):
    rng = random.Random(7)
    around = lambda x: f"{prose(rng, 50)}\n{x}\n{prose(rng, 300)}"
    commented = lambda x: "\n".join(f" * {line}" for line in x.strip().split("\n"))
    cases = [(around(commented(t)), [name]) for name, t in TEXTS]
    cases += [(" ".join(t.split()), [name]) for name, t in TEXTS]
    cases += [(around("This work is licensed under the GNU General\nPublic License, version 2."), ["GPL-2.0"]),
              (f"{prose(rng, 20)} Released under the MIT License. {prose(rng, 20)}", ["MIT"]),
              (around("\n\n".join(t for name, t in TEXTS if name in ("MIT", "BSD-3-Clause")) * 3), ["BSD-3-Clause", "MIT"])]
    got = {r.doc_id: r.licences for r in licence_notices(documents(spark, [t for t, _ in cases])).collect()}
    assert [got[i] for i in range(len(cases))] == [names for _, names in cases]
