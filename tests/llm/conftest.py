"""Documents with everything that can be odd about them, made up for the tests."""

from __future__ import annotations

import random

import pytest

ODD_TYPES = (
    "doc_id long, text string, lang string, source string, fingerprint string, digest string, words int, "
    "start int, item_id int, label int, stratum string, id long, mark long, component_id long"
)


def sentence(seed: int, n: int = 60) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abdeilnorstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


def documents(spark, rows):
    """(doc_id, text, lang) rows, with further columns whose names operators might use themselves."""
    extra = ("src", "x", "y", 1, 2, 3, 4, "z", 5, 6, 7)
    return spark.createDataFrame([(*row, *extra) for row in rows], ODD_TYPES)


@pytest.fixture(scope="session")
def odd_documents(spark):
    long = "\n".join(sentence(i, 200) for i in range(100))
    return documents(spark, [
        (1, None, "en"), (2, "", "en"), (3, " \n\t ", None), (4, "!!! ???", "en"), (5, "word", "en"),
        (6, long, "en"), (7, long, "fr"), (7, long, "fr"), (None, sentence(1), "en"), (8, sentence(1), None),
        (9, sentence(1) + " more", "en"), (10, "Ünï ☃ 語 \x00 \x1c", "de"), (11, "a b c d", "en"), (11, "e f g h", "en"),
    ])


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
