import random

import pytest
from pyspark import cloudpickle

import castellan.llm

# Python workers may start in another folder, where the package cannot be imported.
cloudpickle.register_pickle_by_value(castellan.llm)

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, size STRING, row INT, rank INT, spans INT, task INT"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdeé") for _ in range(rng.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    """Made-up documents: plain, empty, blank and long ones, copies, near copies and shared passages."""
    rng = random.Random(5)
    out: dict[int, str | None] = {k: sentence(rng, rng.randint(1, 150)) for k in range(0, 60)}
    shared = sentence(rng, 40)
    for k in range(60, 70):
        out[k] = f"{sentence(rng, 10)}\n{shared}\n{sentence(rng, 12)}"
    for k in range(70, 80):
        out[k] = out[k - 60]
    long = sentence(rng, 9000)
    out |= {80: long, 81: long + " end", 82: long.replace("a", "b", 1), 83: None, 84: "", 85: " \t\n", 86: "one", 87: "One two", 88: "ab" * 300}
    return out


@pytest.fixture(scope="session")
def odd_docs(spark, texts):
    """The documents with nulls, a repeated row and columns named like those that operators add."""
    rows = [(k, t, None if k % 9 == 0 else "en", None if k % 7 == 0 else f"s{k % 4}", k, "x", 1, 2, 3, 4) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
