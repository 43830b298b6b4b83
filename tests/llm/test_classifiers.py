"""Held-out accuracy of the two classifiers, and texts that leave them little to go by."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bracketeer.llm import jobs
from bracketeer.llm.additive_model import fit, fit_quality, score_quality
from bracketeer.llm.kneser_ney import fit_toxicity, grams, log_ratios, score_toxicity


def test_tables_learn_an_effect_that_needs_two_features():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit(x[:3000], y[:3000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.9


@pytest.mark.parametrize("job, label, least", [(jobs.text_quality, "quality", 0.97), (jobs.text_toxicity, "toxic", 0.92)])
def test_held_out_accuracy(spark, data_root, job, label, least):
    base = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{base}/labels.parquet").select("doc_id", F.col(label).alias("label"))
    rows = job(spark, base).where("held_out").join(labels, "doc_id").collect()
    assert len(rows) > 500 and np.mean([r.predicted == r.label for r in rows]) > least


@pytest.mark.parametrize("fit_model, score", [(fit_quality, score_quality), (fit_toxicity, score_toxicity)])
def test_odd_texts_and_labels(spark, odd_docs, no_docs, fit_model, score):
    labels = odd_docs.select("doc_id", F.when(F.col("doc_id") % 5 != 0, F.col("doc_id") % 2).alias("label"))
    for own in (labels, labels.where("label = 1"), labels.where("false")):
        model = fit_model(odd_docs, own)
        rows = score(odd_docs, model).collect()
        assert len(rows) == odd_docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(no_docs, model).count() == 0


def test_ratios_match_a_count_by_hand(spark):
    texts = [("so bad bad", 1), ("so good", 0), ("so good day", 0), (None, 0)]
    got = {r.gram: r.ratio for r in log_ratios(spark.createDataFrame(texts, "text string, label int")).collect()}
    count = {c: {} for c in (0, 1)}
    for text, label in texts:
        for g in grams(text or "").tolist():
            count[label][g] = count[label].get(g, 0) + 1
    seen, sizes = count[0].keys() | count[1].keys(), [sum(count[c].values()) for c in (0, 1)]
    for g in seen:
        shared = 0.75 * len({x for x in seen if x % (1 << 40) == g % (1 << 40)})
        p0, p1 = (max(count[c].get(g, 0) - 0.75, 0) * sum(sizes) / sizes[c] + shared for c in (0, 1))
        assert got[g] == pytest.approx(np.log(p1 / p0))
    assert got.keys() == seen


def test_a_toxic_passage_counts_in_a_text_of_any_length(spark):
    """The words are made up for the test."""
    rng = np.random.default_rng(0)
    words = ["".join(rng.choice(list("abcdefghijklm"), 7)) for _ in range(300)]
    bad = ["".join(rng.choice(list("nopqrstuvwxyz"), 7)) for _ in range(20)]
    texts = [" ".join(rng.choice(words, 60)) for _ in range(200)]
    toxic = [" ".join([*rng.choice(words, 30), *rng.choice(bad, 6), *rng.choice(words, 30)]) for _ in range(100)]
    docs = spark.createDataFrame([(i, t, int(i >= 200)) for i, t in enumerate([*texts, *toxic])], "doc_id long, text string, label int")
    model = fit_toxicity(docs, docs.select("doc_id", "label"))
    long = " ".join(rng.choice(words, 8000))
    tried = spark.createDataFrame([(0, long), (1, long + " " + toxic[0]), (2, toxic[1] + " " + long), (3, toxic[2])], "doc_id long, text string")
    scores = {r.doc_id: r.score for r in score_toxicity(tried, model).collect()}
    assert scores[0] < 0.3 < min(scores[1], scores[2], scores[3])
