import os

import pytest

#: Odd texts that every operator has to take: (doc_id, text).
ODD_TEXTS = [
    (1, None), (2, ""), (3, "   \n\t "), (4, "word"), (5, "é"), (6, "the the the the the the the"),
    (7, "the quick brown fox " * 2000), (8, "x" * 50_000), (9, "日本語 ２３４ \U0001f642 a\x00b"), (10, "word"),
]


@pytest.fixture(scope="session")
def odd(spark):
    """Odd documents with columns whose names clash with those of results."""
    rows = [(i, t, None if i % 3 == 0 else "en", "s", "clash", -1.0, i) for i, t in ODD_TEXTS]
    schema = "doc_id long, text string, lang string, source string, n_tokens string, score double, key long"
    return spark.createDataFrame(rows, schema)


@pytest.fixture(scope="session")
def no_documents(odd):
    return odd.where("false")


@pytest.fixture(scope="session")
def definitions():
    def read(name):
        with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
            return file.read()

    return read
