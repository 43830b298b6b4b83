"""Rows for the corpus tests."""

import pytest

from invented_prose import prose


@pytest.fixture(scope="session")
def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, Unicode and very long texts."""
    return [None, "", " \n\t ", "one", "one", "two words", prose(60), prose(60), prose(61), prose(60, 5),
            "don't  stop\n\n  now 12345 !!", "naïve café 東京タワー  　 x", "ab" * 9000, "x " * 9000, prose(9000, 3), "\x1c \x85 a b"]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The odd texts as documents, with further columns whose names an operator might use itself."""
    rows = [(i * 3 % 50, t, None if i % 4 == 0 else f"s{i % 3}", "x", i) for i, t in enumerate(odd_texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, key string, fingerprint long").repartition(4)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
