"""Document fingerprints by consistent weighted sampling.

A document is a set of terms, each with a weight: here its words, weighted by
how often they occur.  For every term and sample, gamma-distributed draws that
depend on nothing but the two turn the weight into a quantised weight ``t``
and a race time; the term with the smallest time is the sample.  Two documents
draw the same term and ``t`` with a probability equal to their generalised
Jaccard similarity, the sum of the smaller weights over that of the larger.

With r and c from Gamma(2, 1) and b uniform, a term of weight w has
t = floor(ln(w) / r + b) and the time c * exp(-r * (t - b + 1)).  Samples come
in groups that share r and b and differ in c.  That leaves each sample's
collision rate as it is and spares most of the logarithms.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLES, GROUPS = 32, 16
DIGITS = 4  # hexadecimal digits a sample
DRAWS = 1 << 4 * DIGITS


def _uniform(hashed: Column | str, shift: int, bits: int) -> Column:
    """A number between 0 and 1, both excluded, from some bits of a hash."""
    part = F.shiftrightunsigned(hashed, shift).bitwiseAND(F.lit((1 << bits) - 1))
    return (part + 0.5) * F.lit(2.0 ** -bits)


def word_weights(texts: DataFrame, keys: Sequence[str], text_col: str) -> DataFrame:
    """Columns ``keys``, ``term`` (a word's hash) and ``weight`` (how often it occurs).

    A text without words has one row with a null term.
    """
    words = F.array_remove(F.split(F.coalesce(F.col(text_col), F.lit("")), "[\\x20\\x09-\\x0D]+"), "")
    return (
        texts.select(*keys, F.explode_outer(words).alias("word"))
        .select(*keys, F.when(F.col("word").isNotNull(), F.xxhash64("word")).alias("term"))
        .groupBy(*keys, "term").agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )


def fingerprints(terms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Columns ``keys`` and ``fingerprint``, 32 samples of four hexadecimal digits.

    ``terms`` has one row per key and term, with a long ``term`` and a positive
    ``weight``.  Rows with a null term or weight draw nothing; without others,
    the fingerprint is all zeros.  If ``terms`` is already partitioned by some
    of the keys, nothing is shuffled.
    """
    draws = (
        terms.select(*keys, "term", F.when(F.col("term").isNotNull(), F.ln("weight")).alias("log"),
                     F.explode(F.sequence(F.lit(0), F.lit(GROUPS - 1))).alias("group"))
        .withColumn("seed", F.xxhash64("term", "group"))
        .select("*", (-F.ln(_uniform("seed", 0, 21) * _uniform("seed", 21, 21))).alias("r"), _uniform("seed", 42, 22).alias("b"))
        .withColumn("t", F.floor(F.col("log") / F.col("r") + F.col("b")))
        .select(*keys, "group", "seed", F.exp(-F.col("r") * (F.col("t") - F.col("b") + 1)).alias("scale"),
                F.xxhash64("term", "t").bitwiseAND(F.lit(DRAWS - 1)).alias("draw"))
    )

    def sample(k: int) -> Column:
        """The draw of the term that comes first, found as the smallest of numbers that hold a time above a draw."""
        h = F.xxhash64("seed", F.lit(k))
        time = -F.ln(_uniform(h, 0, 32) * _uniform(h, 32, 32)) * F.col("scale")
        first = F.shiftleft((time / (time + 1) * F.lit(2.0 ** (63 - 4 * DIGITS))).cast("long"), 4 * DIGITS)
        return F.min(first.bitwiseOR(F.col("draw")))

    samples = [F.lpad(F.hex(F.coalesce(sample(k).bitwiseAND(F.lit(DRAWS - 1)), F.lit(0))), DIGITS, "0")
               for k in range(SAMPLES // GROUPS)]
    parts = draws.groupBy(*keys, "group").agg(F.concat(*samples).alias("part"))
    return parts.groupBy(*keys).agg(F.array_join(F.transform(
        F.array_sort(F.collect_list(F.struct("group", "part"))), lambda x: x["part"]), "").alias("fingerprint"))


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of equal samples in two fingerprints, an estimate of their documents' similarity."""
    a, b = (F.col(x) if isinstance(x, str) else x for x in (a, b))
    same = F.filter(F.sequence(F.lit(0), F.lit(SAMPLES - 1)), lambda k: F.substring(a, k * DIGITS + 1, DIGITS) == F.substring(
        b, k * DIGITS + 1, DIGITS))
    return F.size(same) / F.lit(float(SAMPLES))
