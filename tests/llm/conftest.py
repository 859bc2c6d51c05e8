import os
import random

import pytest

SYLLABLES = "ka lo mi ter sun vel or an qui bra".split()


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def words():
    """Function that makes ``n`` words from a seed; the text is made up for the tests."""

    def make(n, seed):
        rng = random.Random(seed)
        return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(n)]

    return make


@pytest.fixture(scope="session")
def texts(words):
    """Odd and ordinary texts, made up for the tests."""
    base = words(300, 1)
    near = [*base[:150], "other", *base[151:]]
    odd = ["", " ", "\n", "x", "  two  spaces \n\n and\tlines ", "a<|endoftext|>b", "don't I'LL", "日本語 ΣΑΣ é é 👩‍👧", "\x00 \x1c"]
    long = " ".join(words(20_000, 2))
    return [None, *odd, " ".join(base), " ".join(base), " ".join(near), " ".join(base).upper(), long, "Same line of text\nkept " + long[:50], "same LINE of text \nother"]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as documents, with columns whose names clash with results."""
    rows = [(i, t, "xx", 1, "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, component string, n int, digest string")


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)
