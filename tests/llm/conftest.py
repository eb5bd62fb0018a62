"""Small tables of invented texts, with odd rows, for the corpus operators."""

import os
import random

import pytest

WORDS = ["of", "the", "Anre", "thion", "ë", "ßen", "x1", "don't", "état", "|", "!!", "日本"]


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def invented_texts() -> list[str | None]:
    """Invented for the tests: random words, copies, odd white space, and texts
    that are null, empty, very long or a single run of one letter."""
    rng = random.Random(4)

    def words(n):
        return rng.choice([" ", " ", "\n"]).join(rng.choice(WORDS) + rng.choice(["", "a", "le", "ng"])
                                                 for _ in range(n))

    passage = words(60)
    texts = [words(rng.randrange(1, 120)) for _ in range(40)]
    texts += [words(20) + " " + passage + " " + words(9) for _ in range(8)]
    texts += [texts[0], texts[0], texts[3] + " more", None, "", " ", "\n\n", "a" * 900,
              "  two  spaces \t", "of " * 300, words(9000), "Released under the MIT License.",
              "no-break ideographic　x\x1c", "<|endoftext|> <s> a▁b"]
    return texts


@pytest.fixture(scope="session")
def texts():
    return invented_texts()


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with ids from 0, and columns that no operator should stumble over."""
    rows = [(i, t, f"src{i % 3}" if i % 7 else None, "en", 1, "x", 0.5) for i, t in enumerate(texts)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, n long, word string, score double"
    ).repartition(5)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.where("false")
