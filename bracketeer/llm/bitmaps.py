"""Sets of keys as bitmaps of fixed size, to leave out rows early without a shuffle.

A bitmap can be sent to every task, whatever the size of the data.  A key that
shares its bit with another is taken to be in the set, so what a bitmap lets
through needs an exact check after it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 16  # of 64 bits each


def _word(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(WORDS))


def _bit(key: Column) -> Column:
    return F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(64)).cast("int")


def bitmap(keys: DataFrame) -> DataFrame:
    """The set of values in the column ``key``, as at most ``WORDS`` rows."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), _bit(F.col("key")))
    return keys.groupBy(_word(F.col("key")).alias("_word")).agg(F.bit_or(bit).alias("_bits"))


def mark(rows: DataFrame, key: str, bits: DataFrame, name: str) -> DataFrame:
    """Add ``name``: whether the row's key may be in the set."""
    marked = rows.join(F.broadcast(bits), _word(F.col(key)) == F.col("_word"), "left")
    return marked.withColumn(name, F.coalesce(F.getbit("_bits", _bit(F.col(key))), F.lit(0)) == 1).drop("_word", "_bits")
