"""Mixing sources to target weights by repeating whole documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root


def word_count(text: Column) -> Column:
    """Runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, budget: float, most: float) -> DataFrame:
    """Add ``target``: each source's share of ``budget`` by its ``weight``, at most ``most`` times its ``source_size``.

    What a capped source leaves is shared among the others by weight, until
    none is above its cap.  That is one level of words per unit of weight for
    all sources below their cap; each pass over the sources raises it.
    """
    cap, weight = F.col("source_size") * most, F.col("weight")
    capped_before, level = -1, 0.0
    while True:
        full = cap <= weight * level
        capped, n, free = sources.agg(
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)), F.count(F.when(full, 1)),
            F.coalesce(F.sum(F.when(~full, weight)), F.lit(0.0))).first()
        if n == capped_before or not free:
            return sources.withColumn("target", F.least(cap, weight * level).cast("double"))
        capped_before, level = n, (budget - capped) / free


def mix(sizes: DataFrame, weights: DataFrame, share: float, most: float = 2.0, seeds: int = 64) -> DataFrame:
    """How often the mix takes each document.

    ``sizes`` has ``id``, ``source`` and ``size``; ``weights`` has ``source``
    and ``weight``.  All sources together get ``share`` times the sum of
    sizes.  A source's rate is its target over its size: each document is
    taken floor(rate) times, and once more if a draw from the hash of its id
    and a seed falls below the fraction.  A few long documents can draw a
    small source far from its target, so ``seeds`` seeds are tried and each
    source keeps the one that comes nearest.  Reruns agree.  Adds
    ``source_size``, ``target`` and ``copies``.  Null sources are one source; a
    source without a weight, or with empty texts only, is not taken.  Rows that
    repeat an id draw alike.
    """
    checkpoint_root(sizes.sparkSession)
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = by_source.join(weights.select(F.col("source").alias("_source"), "weight"),
                             F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "source", "source_size", F.coalesce("weight", F.lit(0)).cast("double").alias("weight")).checkpoint()
    total = sources.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = source_targets(sources, share * total, most).select(
        F.col("source").alias("_source"), "source_size", "target").checkpoint()
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    rated = sizes.join(targets, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    def copies(seed: Column) -> Column:
        draw = F.shiftrightunsigned(F.xxhash64("id", seed), 11) * F.lit(2.0 ** -53)
        return F.floor(rate) + (draw < rate - F.floor(rate)).cast("long")

    tried = rated.groupBy("source", "target").agg(*[F.sum(copies(F.lit(i)) * F.col("size")).alias(f"taken{i}") for i in range(seeds)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"taken{i}") - F.col("target")), F.lit(i).alias("seed")) for i in range(seeds)]))
    best = tried.select(F.col("source").alias("_source"), nearest["seed"].alias("_seed")).checkpoint()
    return rated.join(best, F.col("source").eqNullSafe(F.col("_source"))).withColumn("copies", copies(F.col("_seed"))).drop("_source", "_seed")
