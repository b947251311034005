"""Made-up rows with the cases that real text tables hold."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, keys string, label string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(["tide", "moss", "lamp", "Iron", "vowel", "été", "north", "quiet", "seven"]) + str(rng.randrange(40)) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Copies in other case, near copies, null, empty, blank, one-word and long texts, null sources, extra columns."""
    rng = random.Random(3)
    texts = [None, "", " \n ", "word", "WORD", "É", "é", None]
    for _ in range(25):
        text = sentence(rng, rng.choice([4, 30, 120]))
        texts += [text, text.upper().lower() if rng.random() < 0.3 else text, text + " end", text.replace("tide", "TIDE")]
    texts.append(sentence(rng, 30_000))
    return [(k, t, "en", rng.choice([None, "a", "b", "ç"]), 1, "x", "y") for k, t in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
