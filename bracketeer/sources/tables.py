"""Read the raw tables with a fixed schema, binding columns by name.

Parquet and CSV readers both select every expected column by name and cast
it to the declared type, so column order in the files never matters and a
missing column fails loudly.  Filters and projections applied later are
pushed into the Parquet scan by Catalyst.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.schemas import SCHEMAS


def bind(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the columns of table ``name`` by name."""
    missing = [c for c, _ in SCHEMAS[name] if c not in df.columns]
    if missing:
        raise ValueError(f"table {name!r} lacks columns {missing}")
    return df.select([F.col(c).cast(t).alias(c) for c, t in SCHEMAS[name]])


def table_path(base_dir: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(base_dir, f"{name}.{fmt}")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with the fixed schema of ``name``."""
    return bind(spark.read.parquet(table_path(base_dir, name)), name)


def read_csv_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a CSV file with a header: every column as text, then cast by name.

    A supplied CSV schema would bind by position, so the header is read as
    strings and each expected column is selected and cast explicitly.
    """
    raw = spark.read.option("header", True).option("inferSchema", False).csv(path)
    return bind(raw, name)


def write_predictions_csv(df: DataFrame, path: str) -> str:
    """Write ``ID,Pred`` as CSV with a header into a new folder (an existing one is never replaced)."""
    df.select("ID", "Pred").write.option("header", True).csv(path)
    return path
