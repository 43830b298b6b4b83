"""From raw documents to token ids: each stage reads what the one before it kept.

Documents without an id are dropped by the first stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.llm import bpe, jobs
from bracketeer.llm.exact import exact_copies
from bracketeer.llm.simhash import near_copies
from bracketeer.session import run_path


def _only(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    return docs.join(chosen.select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return _only(docs, jobs.judge_quality(docs, labels).where("predicted = 1"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text, and one row where a document is repeated."""
    return _only(docs, exact_copies(docs).where("kept")).dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of linked fingerprints."""
    return _only(docs, near_copies(docs).where("doc_id = component_id"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that each source comes near its target."""
    copies = jobs.mix_shares(docs).select("doc_id", F.array_repeat(F.lit(True), F.col("copies").cast("int")).alias("_copies"))
    return docs.join(copies, "doc_id").select(*docs.columns, F.explode("_copies").alias("_copy")).select(docs.columns)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return bpe.tokenize(docs, bpe.read_ranks())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("exact duplicates", drop_exact_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is written to the shared folder and read again."""
    docs, path = spark.read.parquet(f"{sf_dir}/documents.parquet"), run_path(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{at}")
        docs = spark.read.parquet(f"{path}/{at}")
    return docs
