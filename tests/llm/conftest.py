import random

import pytest

SYLLABLES = ["an", "re", "ti", "on", "the", "es", "ou", "é", "zü", "st"]


@pytest.fixture
def prose():
    """A maker of invented prose: prose(n) gives n words."""
    rng = random.Random(7)

    def make(n: int) -> str:
        return " ".join("".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n))

    return make


@pytest.fixture
def documents(spark):
    """Builds a documents table from (doc_id, text) pairs."""

    def make(rows):
        return spark.createDataFrame(
            [(i, t, None, None, None if t is None else len(t)) for i, t in rows],
            "doc_id long, text string, lang string, source string, n_chars long",
        ).repartition(3)

    return make
