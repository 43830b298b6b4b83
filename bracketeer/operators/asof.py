"""As-of join: for each left row, the latest right row at or before its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def asof_join(left: DataFrame, right: DataFrame, left_key: Sequence[str], on: Sequence[tuple[str, str]],
              left_time: str, right_time: str, by: Sequence[str] = (),
              values: Sequence[str] = ()) -> DataFrame:
    """Per left row (identified by ``left_key``) and ``by`` group of the right
    side, the ``values`` and time of the right row with the largest
    ``right_time`` not after ``left_time``.

    ``on`` pairs equal columns (left name, right name).  The equi-join runs on
    those keys; the time bound is a filter on the joined rows, and the pick is
    a ``max_by`` aggregate, so later right rows never affect a result.
    """
    r = right.select(*[F.col(rc).alias(f"_r_{lc}") for lc, rc in on], *by, right_time, *values)
    cond = [F.col(lc) == F.col(f"_r_{lc}") for lc, _ in on]
    joined = left.select(*left_key, *[lc for lc, _ in on if lc not in left_key], left_time).join(r, cond)
    joined = joined.where(F.col(right_time) <= F.col(left_time))
    picked = joined.groupBy(*left_key, *by).agg(
        F.max_by(F.struct(F.col(right_time).alias("_t"), *values), F.col(right_time)).alias("_p")
    )
    return picked.select(*left_key, *by, *[F.col(f"_p.{v}").alias(v) for v in values],
                         F.col("_p._t").alias(right_time))
