"""What changed between two versions of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, name: str = "Change") -> DataFrame:
    """The rows of which the versions hold different numbers, with ``removed`` or ``added`` in the column ``name``.

    A row that one version holds more often comes once for each copy too many.
    So the old version without the removed rows and with the added ones is the
    new version.  Nulls equal nulls.  Both versions need the same columns; map
    columns cannot be compared.  Equal rows are counted before the shuffle.
    """
    columns = new.columns
    both = new.withColumn("_n", F.lit(1)).unionByName(old.withColumn("_n", F.lit(-1)))
    differ = both.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    copies = F.array_repeat(F.when(F.col("_n") > 0, F.lit("added")).otherwise(F.lit("removed")), F.abs("_n").cast("int"))
    return differ.select(F.explode(copies).alias(name), *columns)
