import random

import pytest

COLUMNS = "doc_id long, text string, lang string, source string, bucket int, size string, `limits` string"


def invented(rng: random.Random, n: int) -> str:
    """Text of made-up words for the tests."""
    return " ".join("".join(rng.choice("abdefghilmnoprstu") for _ in range(rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_rows():
    """Nulls, blanks, one-word texts, repeated rows, repeated ids, a long text and columns that operators use themselves."""
    rng = random.Random(5)
    long_text = "\n".join(invented(rng, 12) + "." for _ in range(900))
    shared = invented(rng, 90)
    rows = [(1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "word", None, "a"), (5, long_text, "en", "b"),
            (6, shared, "en", "b"), (6, shared, "en", "b"), (7, shared + " " + invented(rng, 80), "de", None),
            (7, invented(rng, 60), "de", "a"), (None, invented(rng, 70), "en", "a"), (8, "😀 é \x00 ñ", "es", "a"),
            (9, invented(rng, 50) + " " + shared, "en", "c")]
    return [(*r, 1, "x", "y") for r in rows]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
