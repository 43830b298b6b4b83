"""Exact duplicates by progressive refinement: length, then a prefix hash, then a full hash.

Each step leaves out texts that cannot have a copy, so the full hash is only
taken of texts that share both their length and their prefix with another.
What survives a step is remembered as a bitmap of fixed size that every task
of the next scan can hold; texts are never shuffled.  A bit shared by chance
costs one more hash and never changes a result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.bitmaps import bitmap, mark
from bracketeer.session import checkpoint_root


def _repeated(keys: DataFrame) -> DataFrame:
    """A bitmap of the keys that occur more than once."""
    return bitmap(keys.groupBy("key").count().where("count > 1"))


def _among(rows: DataFrame, key: str, bits: DataFrame) -> DataFrame:
    """The rows, with ``key`` set to null where the bitmap says that it occurs once."""
    return mark(rows, key, bits, "_shared").withColumn(key, F.when(F.col("_shared"), F.col(key))).drop("_shared")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = 64, also: Sequence[str] = ()) -> DataFrame:
    """Group rows with byte-identical texts and name the row of each group that stays.

    Returns, for every row, the id, ``keep_id`` (largest id of the group),
    ``group_size``, ``kept`` and the columns of ``docs`` named in ``also``.  A null text counts as empty.  Of rows that
    repeat the largest id as well, one is kept.  A group whose ids are all
    null keeps one row, with a null ``keep_id``.
    """
    checkpoint_root(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"),
                       F.struct(F.lit(None).alias("_"), *also).alias("also"))
    sized = rows.withColumn("size", F.octet_length("text"))
    by_size = _among(sized, "size", _repeated(sized.select(F.col("size").alias("key"))))
    prefixed = by_size.withColumn(
        "prefix", F.when(F.col("size").isNotNull(), F.xxhash64("size", F.substring("text", 1, prefix_chars))))
    repeated = _repeated(prefixed.where("prefix is not null").select(F.col("prefix").alias("key")))
    hashed = _among(prefixed, "prefix", repeated).select(
        "id", F.when(F.col("prefix").isNotNull(), F.unhex(F.sha2("text", 256))).alias("digest"),
        F.monotonically_increasing_id().alias("row"), "also").checkpoint()

    groups = (
        hashed.where("digest is not null").groupBy("digest")
        .agg(F.max(F.struct("id", "row")).alias("stays"), F.count(F.lit(1)).alias("group_size"))
        .where("group_size > 1").checkpoint()
    )
    alone = hashed.where("digest is null").select(
        "id", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "also")
    grouped = hashed.where("digest is not null").join(groups, "digest", "left").select(
        "id", F.when(F.col("stays").isNull(), F.col("id")).otherwise(F.col("stays.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("stays.row") == F.col("row"), F.lit(True)).alias("kept"), "also")
    return alone.unionByName(grouped).select(
        F.col("id").alias(id_col), "keep_id", "group_size", "kept", *[F.col("also")[c].alias(c) for c in also])
