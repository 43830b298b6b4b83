"""Mixing sources to target weights."""

import os
import re

import pytest
from pyspark.sql import functions as F

from bracketeer.llm.jobs import mix_shares, source_mix
from bracketeer.llm.mixing import source_targets


def poured(sizes, weights, budget, most):
    """Targets by repeated capping, one source at a time."""
    target, open_ = {}, dict(weights)
    while open_:
        level = budget / sum(open_.values())
        full = [s for s in open_ if most * sizes[s] < level * open_[s]]
        if not full:
            return target | {s: level * w for s, w in open_.items()}
        for s in full:
            target[s] = most * sizes[s]
            budget -= target[s]
            del open_[s]
    return target


def test_targets_are_capped_and_the_excess_is_shared(spark):
    sizes = {"a": 10, "b": 4000, "c": 300, "d": 77, "e": 0}
    weights = {"a": 5.0, "b": 2.0, "c": 1.0, "d": 5.0, "e": 2.0}
    frame = spark.createDataFrame([(s, sizes[s], weights[s]) for s in sizes], "source string, source_size long, weight double")
    budget = 1.5 * sum(sizes.values())
    got = {r.source: r.target for r in source_targets(frame, budget, 2.0).collect()}
    assert got == pytest.approx(poured(sizes, weights, budget, 2.0))
    assert sum(got.values()) == pytest.approx(budget)


def test_documents_are_taken_near_the_rate(spark, odd_docs, no_docs):
    rows = {r.doc_id: r for r in mix_shares(odd_docs).collect()}
    for r in odd_docs.collect():
        size = len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert rows[r.doc_id].size == size
        rate = rows[r.doc_id].target / max(rows[r.doc_id].source_size, 1)
        assert rows[r.doc_id].copies in (int(rate), int(rate) + 1) and rows[r.doc_id].copies <= 2
    many = spark.range(3000).selectExpr("id as doc_id", "repeat('w ', 1 + cast(id % 7 as int)) as text",
                                        "if(id % 3 = 0, null, concat('s', id % 3)) as source")
    taken = mix_shares(many).groupBy("source").agg({"target": "max", "size": "sum"}).collect()
    sums = {r.source: r.taken for r in mix_shares(many).groupBy("source").agg({"size": "sum"}).withColumnRenamed("sum(size)", "taken").collect()}
    words = {r.source: r.taken for r in mix_shares(many).selectExpr("source", "size * copies as w").groupBy("source").sum("w").toDF("source", "taken").collect()}
    for r in taken:
        assert words[r.source] == pytest.approx(r["max(target)"], rel=0.1) and words[r.source] <= 2 * sums[r.source]
    assert mix_shares(no_docs).count() == 0


def test_reruns_agree(odd_docs):
    once, again = ({(r.doc_id, r.copies) for r in mix_shares(d).collect()} for d in (odd_docs, odd_docs.repartition(7)))
    assert once == again


@pytest.mark.parametrize("sf", ["sf0.01", "sf0.1"])
def test_every_source_comes_near_its_target(spark, data_root, sf):
    sources = source_mix(spark, os.path.join(data_root, sf)).groupBy("source").agg(F.sum("taken").alias("taken"), F.max("target").alias("target")).collect()
    assert len(sources) > 1 and all(r.taken == pytest.approx(r.target, rel=0.05) for r in sources)
