"""Global row positions and stratified, unshuffled cross-validation folds.

A global position needs a total order over the whole table.  Rather than an
unpartitioned window (one task sorts everything), the table is range-sorted
across all partitions, each partition counts its rows, and a small table of
per-partition offsets (one row per partition) is broadcast back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.session import checkpoint_root


def positional_index(df: DataFrame, order: Sequence[Column | str], name: str = "_index") -> DataFrame:
    """Append the 0-based position of each row in ``order`` (which must be a total order).

    The sorted, tagged table is checkpointed to the shared folder so that the
    positions stay fixed if a stage is recomputed after an executor loss.
    """
    checkpoint_root(df.sparkSession)
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_pid"),
                F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    per_part = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    return (
        tagged.join(F.broadcast(offsets), "_pid")
        .withColumn(name, F.col("_off") + local)
        .drop("_pid", "_mid", "_off")
    )


def fold_allocation(class_counts: Sequence[int], k: int) -> list[list[int]]:
    """Rows per fold for each class, as an unshuffled stratified K-fold assigns them.

    Classes occupy consecutive positions of the label-sorted table; fold i of
    class c receives the positions j of that class's range with j mod k = i.
    """
    out, start = [], 0
    for n in class_counts:
        end = start + n
        out.append([len(range(start + ((i - start) % k), end, k)) for i in range(k)])
        start = end
    return out


def stratified_folds(df: DataFrame, label: str, order: Sequence[Column | str], k: int = 5,
                     name: str = "Fold") -> DataFrame:
    """Assign each row a fold 0..k-1: per label value, rows in ``order`` fill
    fold 0 first, then 1, and so on, in contiguous runs whose lengths follow
    :func:`fold_allocation`."""
    counts = sorted(
        (r[0], r[1]) for r in df.groupBy(label).agg(F.count(F.lit(1))).collect()
    )  # one row per label value
    labels = [c[0] for c in counts]
    alloc = fold_allocation([c[1] for c in counts], k)
    indexed = positional_index(df, [F.col(label)] + list(order), "_pos")
    fold = None
    start = 0
    for lab, sizes, (_, n) in zip(labels, alloc, counts):
        r = F.col("_pos") - F.lit(start)
        cum = 0
        case = None
        for i in range(k):
            lo = cum
            cum += sizes[i]
            cond = (r >= lo) & (r < cum)
            case = F.when(cond, F.lit(i)) if case is None else case.when(cond, F.lit(i))
        cond_label = F.col(label) == F.lit(lab)
        fold = F.when(cond_label, case) if fold is None else fold.when(cond_label, case)
        start += n
    return indexed.withColumn(name, fold.cast("int")).drop("_pos")
