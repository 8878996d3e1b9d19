"""Documents made up for the tests: prose, junk, copies, and odd rows."""

from __future__ import annotations

import os
import random

import pytest

DOCS = "doc_id long, text string, source string, kept string, size string, ids string, slot string"
WORDS = ["river", "stone", "letter", "window", "garden", "music", "answer", "winter", "market", "bridge", "paper", "field"]


def prose(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(rng.choices(WORDS, k=8)).capitalize() + "." for _ in range(words // 8))


def junk(seed: int, words: int = 80) -> str:
    rng = random.Random(seed)
    return "\n".join(" ".join(w + rng.choice(["***", "$$$", "###"]) for w in rng.choices(WORDS, k=8))
                     for _ in range(words // 8))


@pytest.fixture(scope="session")
def rows() -> list[tuple]:
    """Columns besides doc_id, text and source have names that operators use themselves."""
    texts = [prose(i) for i in range(60)] + [junk(i) for i in range(30)]
    texts += [texts[0], texts[0] + " Coda", None, "", " \n ", "Ünïcode 文字 🙂  two  spaces", "word " * 20_000]
    found = [(i, text, f"s{i % 3}" if i % 7 else None) for i, text in enumerate(texts)]
    found += [found[1], (None, prose(900), "s1"), (None, None, None)]
    return [(*row, "x", "x", "x", "x") for row in found]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


@pytest.fixture(scope="session")
def labels(spark):
    found = [(i, int(i < 60), 0) for i in range(90) if i % 3] + [(None, 1, 0), (2, 1, None), (5, None, 0)]
    return spark.createDataFrame(found, "doc_id long, quality int, toxic int")


@pytest.fixture(scope="session")
def tokenizers() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder
