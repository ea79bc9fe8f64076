import random

import pytest
from pyspark.sql import functions as F


def words(n: int, seed: int) -> str:
    """Made-up prose: n words from a small vocabulary."""
    pick = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ter", "sun") for b in ("ra", "den", "vis", "po", "lun", "é")]
    return " ".join(pick.choice(vocabulary) for _ in range(n))


#: Rows that pipelines trip over. All are made up for the tests.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, words(40_000, 1)), (6, words(120, 2)), (6, words(120, 2)),
    (7, words(120, 2)), (8, words(120, 2) + " changed"), (None, words(60, 3)), (None, None), (9, "a " * 3000), (10, "9" * 20_000),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd rows with extra columns named like those that operators make."""
    rows = spark.createDataFrame(ODD, "doc_id long, text string")
    names = ("key", "n_words", "kept", "spans", "score", "bands", "shard", "length", "rank", "label", "words")
    return rows.select("*", *(F.lit("other").alias(name) for name in names))


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
