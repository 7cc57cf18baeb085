"""Small corpora, made up for the tests, with odd rows."""

from __future__ import annotations

import os
import random

import pytest

WORDS = "the of and river stone light walks under seven green paper clock winter salt north".split()


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(40)) for _ in range(words))


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Null ids and texts, blanks, repeated rows and ids, one very long text, one very long word."""
    long_text = prose(5, 30_000)
    return [(1, None), (2, ""), (3, " \t\n"), (4, "one"), (4, "one"), (4, "two words"), (None, "no id here"),
            (5, long_text), (6, "x" * 5000), (7, "Ünïcode。  spaces \n \n end "), (8, prose(8, 300)),
            (9, prose(8, 300)), (-3, "it's <|endoftext|> a, b. c")]


@pytest.fixture(scope="session")
def odd_documents(spark, odd_rows):
    """The odd rows with columns whose names the operators use themselves."""
    return spark.createDataFrame(
        [(i, t, None if k % 3 else "en", f"s{k % 2}", k, "kept") for k, (i, t) in enumerate(odd_rows)],
        "doc_id long, text string, lang string, source string, n_words long, kept string")


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.limit(0)
