"""Per-key row picks, group filters and grouped imputation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_PARTITION = 250_000  # some hundred bytes each while they are sorted


def dealt_by(df: DataFrame, rows: int, *key: str) -> DataFrame:
    """``df`` hash-partitioned by ``key``, with more partitions for more ``rows``, so that a task's share does not grow with the table."""
    parts = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // ROWS_PER_PARTITION))
    return df.repartition(parts, *key)


def latest_version(df: DataFrame, key: Sequence[str], version: str, columns: Sequence[str] | None = None,
                   rows: int | None = None) -> DataFrame:
    """Keep, per ``key``, the row with the greatest ``version``; only ``columns`` of it, by default all.

    Rows equal in key and version must be copies.  ``max_by`` over a struct
    of the columns sorts the rows of a task by key, so the number of partitions
    follows from ``rows``, by default those of ``df``.  Columns left out are
    neither read nor shuffled.
    """
    cols = columns or df.columns
    dealt = dealt_by(df.select(*dict.fromkeys([*key, version, *cols])), df.count() if rows is None else rows, *key)
    picked = dealt.groupBy(*key).agg(F.max_by(F.struct(*cols), F.col(version)).alias("_row"))
    return picked.select("_row.*").select(*cols)


def first_by_order(order: Column, payload: Sequence[Column | str], when: Column | None = None) -> Column:
    """Aggregate: the payload of the first row by ``order`` (optionally among rows matching ``when``).

    ``order`` must be unique within a group.  The result is a struct
    ``(o, <payload fields>)``; NULL payload values on the chosen row are kept,
    rows outside ``when`` are skipped.  ``min`` of such structs merges across
    partial aggregates, so it is safe to pre-aggregate.
    """
    row = F.struct(order.alias("o"), *[F.col(p) if isinstance(p, str) else p for p in payload])
    if when is not None:
        row = F.when(when, row)
    return F.min(row)


def keep_groups(df: DataFrame, key: Sequence[str], predicate_of_aggregate: Column, agg: Column) -> DataFrame:
    """Keep all rows of the groups whose aggregate satisfies a predicate.

    ``agg`` is computed per key (one small row per group), filtered with
    ``predicate_of_aggregate`` (which refers to the alias ``_agg``) and joined
    back as a broadcast left-semi join, so the rows themselves are not
    shuffled by a key that may be hot.  Use it where few groups exist, such as
    ranking systems.
    """
    groups = df.groupBy(*key).agg(agg.alias("_agg")).where(predicate_of_aggregate).select(*key)
    return df.join(F.broadcast(groups), list(key), "left_semi")


def fill_with_group_mean(df: DataFrame, group: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Replace NULLs in ``cols`` by that column's mean within its group.

    The means are one row per group and are broadcast, so rows are not
    shuffled by a group that may hold most of them; use it where few groups
    exist, such as seasons.  A column that is NULL on a whole group stays NULL.
    """
    means = df.groupBy(*group).agg(*[F.avg(c).alias(f"_m_{c}") for c in cols])
    out = df.join(F.broadcast(means), list(group), "left")
    return out.select(
        *[F.coalesce(F.col(c), F.col(f"_m_{c}")).alias(c) if c in cols else F.col(c) for c in df.columns]
    )
