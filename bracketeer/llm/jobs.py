"""Corpus jobs: each takes the session and the folder that holds the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.llm import (additive_model, bpe, collocations, exact, kneser_ney, line_alignment, mixing, simhash, suffix_arrays, surrogates,
                            tokenizer_spans, warc)
from bracketeer.operators.folds import positional_index
from bracketeer.session import checkpoint_root, run_path


ACCEPTED = 0.3  # the least score for a predicted label of 1


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document's label is kept from training, by the CRC-32 of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def _judged(scores: DataFrame, kept: Column) -> DataFrame:
    return scores.select("doc_id", kept.alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted"))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document, how likely its text is good, learnt from the labels that are not held out."""
    kept = held_out(5, 0)
    model = additive_model.fit_quality(docs, labels.where(~kept).select("doc_id", F.col("quality").alias("label")))
    return _judged(additive_model.score_quality(docs, model), kept)


def text_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the probability that its text is good."""
    return judge_quality(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def text_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the probability that its text is toxic."""
    docs, kept = _table(spark, base_dir, "documents"), held_out(4, 2)
    labels = _table(spark, base_dir, "labels").where(~kept).select("doc_id", F.col("toxic").alias("label"))
    return _judged(kneser_ney.score_toxicity(docs, kneser_ney.fit_toxicity(docs, labels)), kept)


def exact_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the copy of its text that stays, the size of its group and the text's digest."""
    docs = _table(spark, base_dir, "documents").withColumn("text_sha256", F.sha2(F.coalesce("text", F.lit("")), 256))
    return exact.exact_copies(docs, also=["text_sha256"])


def near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and the group of near copies that it belongs to."""
    found = simhash.near_copies(_table(spark, base_dir, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def mix_shares(docs: DataFrame) -> DataFrame:
    """How often each document is taken when sources, in code-point order, weigh 5, 2, 1 and so on.

    The mix holds half as many words again as the documents; no source is
    taken more than twice over.
    """
    checkpoint_root(docs.sparkSession)
    sizes = docs.select(F.col("doc_id").alias("id"), "source", mixing.word_count(F.col("text")).alias("size")).checkpoint()
    order = positional_index(sizes.select("source").distinct(), [F.asc_nulls_last("source")], "at")
    weights = order.select("source", F.element_at(F.array(F.lit(5), F.lit(2), F.lit(1)), (F.col("at") % 3 + 1).cast("int"))
                           .alias("weight"))
    return mixing.mix(sizes, weights, share=1.5).withColumnRenamed("id", "doc_id")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the words that a mix of the sources takes from it, beside its source's target."""
    return mix_shares(_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source", "copies")


def token_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, the number and digest of its token ids and the digest of the text they decode to."""
    found = bpe.tokenize(_table(spark, base_dir, "documents"), bpe.read_ranks(), decode=True)
    return found.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, read the archives back and list their records."""
    path = run_path(spark, "page_archives")
    warc.write_archives(_table(spark, base_dir, "pages"), path, "page_id", "url", "html")
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"), F.col("target_uri").alias("url"), "problem")


def private_data_replaced(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its text with surrogates for personal data and secrets.

    The environment's SURROGATE_KEY is the secret that surrogates follow from.
    Without it a fixed key is used, which is for trials only.
    """
    key = os.environ.get("SURROGATE_KEY", "surrogates").encode()
    return surrogates.replace_entities(_table(spark, base_dir, "documents"), key)


def shared_passages_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, its text without the passages that an earlier document has."""
    return line_alignment.remove_shared_passages(_table(spark, base_dir, "documents"))


def phrase_collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of two or three words of each language."""
    found = collocations.collocations(_table(spark, base_dir, "documents"))
    return collocations.strongest(found, 2000).withColumn("rank", F.col("rank").cast("long"))


def repeated_strings_removed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how much of it repeats earlier strings of a hundred bytes, and the digest of what is left."""
    found = suffix_arrays.remove_repeated_strings(_table(spark, base_dir, "documents"))
    removed = F.aggregate(F.transform("removed", lambda at, i: F.when(i % 2 == 0, -at).otherwise(at)), F.lit(0).cast("long"), lambda x, y: x + y)
    return found.select("doc_id", (F.octet_length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                        F.floor(F.size("removed") / 2).alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def token_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document, how the tokens of a byte-level and a piece tokenizer fit together."""
    return tokenizer_spans.align_tokens(_table(spark, base_dir, "documents"), tokenizer_spans.read_vocabularies())
