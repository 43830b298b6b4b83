"""Repeated strings against a plain search of all windows."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bracketeer.llm import suffix_arrays
from bracketeer.llm.suffix_arrays import common_prefixes, remove_repeated_strings, suffix_array
from invented_prose import prose


def plain_search(docs: dict[int, str | None], least: int) -> dict[int, tuple[bytes, list[int]]]:
    """What is left of each text, and the removed runs, by a set of all windows seen so far."""
    seen, out = set(), {}
    for key in sorted(docs):
        text = (docs[key] or "").encode()
        gone = np.zeros(len(text) + 2, np.int8)
        for at in range(len(text) - least + 1):
            if text[at:at + least] in seen:
                gone[at + 1:at + least + 1] = 1
            seen.add(text[at:at + least])
        out[key] = bytes(b for b, g in zip(text, gone[1:]) if not g), np.flatnonzero(np.diff(gone)).tolist()
    return out


def found(spark, docs, least=100):
    rows = spark.createDataFrame(list(docs.items()), "doc_id long, text string").repartition(3)
    return {r.doc_id: (bytes(r.kept), r.removed) for r in remove_repeated_strings(rows, least=least).collect()}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_array_is_sorted(numbers):
    text = np.array(numbers, np.uint8)
    order = suffix_array(text, len(text))
    assert order.tolist() == sorted(range(len(text)), key=lambda i: numbers[i:])
    shared = [next((k for k, (x, y) in enumerate(zip(numbers[a:], numbers[b:])) if x != y), min(len(text) - a, len(text) - b))
              for a, b in zip(order, order[1:])]
    assert common_prefixes(text, order, 7).tolist() == [0, *(min(x, 7) for x in shared)][:len(text)]


def test_long_arrays_sort_by_pairs_of_columns():
    rng = np.random.default_rng(1)
    first, second = rng.integers(0, 9, 500), rng.integers(0, 9, 500)
    fast, slow = (suffix_arrays._ranked(first, second, most) for most in (500, 1 << 40))
    assert (fast[0] == slow[0]).all() and (fast[1] == slow[1]).all()


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared, edge = prose(40, 77), "é" * 49 + "!"
    made = [None, "", "x " * 900, "ab" * 40, prose(300, 1), prose(300, 1), prose(120, 2) + shared + prose(50, 3), shared + prose(80, 4),
            prose(90, 5) + "\n" + shared[7:], prose(60, 6) + prose(60, 6), edge + "a" + edge + "b", prose(3000, 8), prose(3000, 8)[40:9000] + "end", "a" * 101]
    return {i * 7 % 97: t for i, t in enumerate(made)}


def test_same_as_a_plain_search(spark, texts):
    assert found(spark, texts) == plain_search(texts, 100)


def test_very_common_marks_and_small_tasks(spark, texts, monkeypatch):
    monkeypatch.setattr(suffix_arrays, "MOST_PLACES", 2)
    monkeypatch.setattr(suffix_arrays, "HELD_BYTES", 4000)
    monkeypatch.setattr(suffix_arrays, "SORTED_BYTES", 2000)
    assert found(spark, texts) == plain_search(texts, 100)


def test_documents(spark, small_dir):
    docs = {r[0]: r[1] for r in spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()}
    assert found(spark, docs) == plain_search(docs, 100)


def test_missing_and_repeated_ids(spark):
    text, other = prose(50, 1), prose(50, 2)
    rows = spark.createDataFrame([(None, text), (None, text), (1, text), (1, text), (2, text), (3, text), (3, other), (4, other)], "doc_id long, text string")
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in remove_repeated_strings(rows).collect())
    assert kept == sorted([(0, text), (0, text), (1, text), (1, text), (2, ""), (3, text), (3, other), (4, other)])


def test_no_documents(no_docs):
    assert remove_repeated_strings(no_docs).collect() == []
