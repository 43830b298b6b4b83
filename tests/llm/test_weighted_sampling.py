"""Fingerprints against exact generalised Jaccard similarities."""

from collections import Counter
from itertools import combinations

import numpy as np
from pyspark.sql import functions as F

from bracketeer.llm.weighted_sampling import DIGITS, SAMPLES, fingerprints, likeness, word_weights


def prints_of(docs):
    return fingerprints(word_weights(docs, ["doc_id"], "text"), ["doc_id"])


def test_equal_word_counts_give_equal_fingerprints(odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    got = dict(prints_of(odd_docs).collect())
    assert got.keys() == texts.keys() and {len(p) for p in got.values()} == {SAMPLES * DIGITS}
    for a, b in combinations(texts, 2):
        if texts[a].split() == texts[b].split():
            assert got[a] == got[b]
    assert set(got[0]) == {"0"}  # a null text
    assert prints_of(no_docs).count() == 0


def test_collision_rate_is_the_generalised_jaccard_similarity(spark):
    """Each pair has words of its own, so that the pairs' errors are independent."""
    rng = np.random.default_rng(3)
    weights = [Counter({f"t{i // 2}_{j}": int(rng.integers(1, 9)) for j in rng.choice(90, 60, replace=False)}) for i in range(1200)]
    docs = spark.createDataFrame([(i, " ".join(w.elements())) for i, w in enumerate(weights)], "doc_id long, text string")
    prints = prints_of(docs)
    pairs = prints.toDF("a", "x").where("a % 2 = 0").join(prints.selectExpr("doc_id - 1 as a", "fingerprint as y"), "a")
    error = []
    for a, near in pairs.select("a", likeness("x", "y")).collect():
        x, y = weights[a], weights[a + 1]
        error.append(near - sum((x & y).values()) / sum((x | y).values()))
    assert len(error) == 600 and abs(np.mean(error)) < 0.02 and np.std(error) < 0.15


def test_scaling_all_weights_of_a_document_lowers_the_likeness(spark):
    terms = spark.range(2000).select(F.explode(F.array(F.lit(1), F.lit(2))).alias("doc"), F.xxhash64("id").alias("term")).withColumn(
        "weight", F.when(F.col("doc") == 1, 1.0).otherwise(2.0))
    a, b = (r.fingerprint for r in fingerprints(terms, ["doc"]).orderBy("doc").collect())
    same = sum(a[i:i + DIGITS] == b[i:i + DIGITS] for i in range(0, len(a), DIGITS)) / SAMPLES
    assert 0.2 < same < 0.8
