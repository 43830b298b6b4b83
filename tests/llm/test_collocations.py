"""Collocations against DuckDB, which counts every phrase on its own."""

import os

import duckdb
import numpy as np
import pytest

from bracketeer.llm import collocations as mining
from bracketeer.llm.collocations import PhraseTrie, collocations, strongest

SQL = os.path.join(os.path.dirname(mining.__file__), "collocations.sql")


def same(spark, docs):
    con = duckdb.connect()
    con.register("documents", docs.select("lang", "text").toPandas())
    with open(SQL, encoding="utf-8") as f:
        expected = con.execute(f.read()).fetchall()
    found = [tuple(r) for r in strongest(collocations(docs), 2000).collect()]
    assert sorted(found) == sorted(expected)
    return found


def odd_rows(spark, odd_texts):
    more = ["New York. new  york, New\tYork", "a b c a b c", "it's 100% it's", "\x1c\x85 new york\r\nnew york", "ЖУК жук. Жук жук"]
    return spark.createDataFrame([(lang, t) for lang in ("en", None, "de") for t in [*odd_texts, *more * 4]], "lang string, text string").repartition(3)


def test_odd_texts(spark, odd_texts):
    assert same(spark, odd_rows(spark, odd_texts))


def test_small_containers_and_vocabularies(spark, odd_texts, monkeypatch):
    for name, value in (("BURST", 5), ("MOST_HELD", 40), ("WORDS_AT_ONCE", 7), ("BYTES_AT_ONCE", 100), ("ROWS_AT_ONCE", 3)):
        monkeypatch.setattr(mining, name, value)
    rows = odd_rows(spark, odd_texts).where("length(text) < 500")
    assert same(spark, rows)


@pytest.mark.parametrize("sf", ["sf0.001", "sf0.01"])
def test_documents(spark, data_root, sf):
    assert same(spark, spark.read.parquet(os.path.join(data_root, sf, "documents.parquet")))


def test_no_documents(spark):
    assert strongest(collocations(spark.createDataFrame([], "lang string, text string")), 5).collect() == []


def test_trie_bursts_and_spills_whole_subtrees(monkeypatch):
    monkeypatch.setattr(mining, "BURST", 10)
    trie, rng, total = PhraseTrie(), np.random.default_rng(0), {}
    for _ in range(20):
        keys = rng.integers(1, 400, 300) << 2 * mining.BITS | rng.integers(0, 3, 300)
        trie.add(keys)
        for key in keys.tolist():
            total[key] = total.get(key, 0) + 1
        spilled, counts = trie.spill(200)
        assert trie.size <= 200
        for key, n in zip(spilled.tolist(), counts.tolist()):
            total[key] -= n
    for key, n in zip(*(x.tolist() for x in trie.spill(0))):
        total[key] -= n
    assert trie.size == 0 and not any(total.values())
