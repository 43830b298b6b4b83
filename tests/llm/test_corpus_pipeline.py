"""The stages one after another, over odd documents."""

from collections import Counter

import corpus_pipeline
from bracketeer.llm.jobs import mix_shares


def test_stages_keep_what_they_should(spark, odd_docs, tmp_path):
    odd_docs.selectExpr("doc_id", "1 as quality", "0 as toxic").write.parquet(str(tmp_path / "labels.parquet"))
    docs = odd_docs.union(odd_docs.limit(3)).cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        shares = {r.doc_id: r.copies for r in mix_shares(docs).collect() if r.copies} if name == "source mix" else None
        kept = stage(spark, docs, str(tmp_path)).cache()
        assert kept.columns == docs.columns
        if name == "exact duplicates":
            assert kept.count() == docs.selectExpr("coalesce(text, '')").distinct().count()
        if shares is not None:
            assert Counter(r.doc_id for r in kept.collect()) == shares
        docs = kept
    assert corpus_pipeline.tokenize(spark, docs, str(tmp_path)).count() == docs.count()


def test_run_reads_the_documents(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.columns == ["doc_id", "n_tokens", "ids"] and result.count() > 20
