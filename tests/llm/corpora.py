"""Small document tables, made up for the tests."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, sources=None):
    rows = [(i, t, "en", sources[i] if sources else f"s{i % 3}", None if t is None else len(t))
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def prose(rng: random.Random, n_words: int, vocabulary: int = 400) -> str:
    words = [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]
    return " ".join(words).capitalize() + "."


def odd_texts():
    """Nulls, empty and blank texts, unusual white space, wide characters and repeats."""
    rng = random.Random(5)
    loop = "one two three four five six seven eight nine"
    return [None, "", " ", "\n", "\n\n a \n", "word", "\x0bone\x0ctwo\r\nthree four five",
            "\U0001f600 \U0001f600\U0001f601 ée É É", f"{loop} {loop} {loop}", f"{loop}\n{loop}\nother",
            "a " * 40, prose(rng, 9), prose(rng, 30), prose(rng, 30000), f"{loop} " * 2000,
            "Same line.\nSame line.\n Same line. ", "<a> & b | c # d $ e % *"]
