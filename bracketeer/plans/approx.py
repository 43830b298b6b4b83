"""Approximate aggregates: opponent counts (HyperLogLog++) and rank or metric
quantiles (Greenwald-Khanna sketches via ``percentile_approx``).  Both are
mergeable partial aggregates, so a hot key never gathers its raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.metrics import add_box_score_metrics
from bracketeer.plans.history import history_of
from bracketeer.plans.ingest import clean_games, full_rank_ordinals
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.reports import RESULT_COLUMNS, team_lines

# Accuracy of the quantile sketch.
QUANTILE_ACCURACY = 10000


def approx_distinct_opponents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and team: exact game count and approximate distinct opponents."""
    lines = team_lines(clean_games(Inputs(spark, base_dir), RESULT_COLUMNS))
    return lines.groupBy("Season", "TeamID").agg(
        F.count(F.lit(1)).alias("Games"), F.hll_sketch_estimate(F.hll_sketch_agg("OppID")).alias("Opponents"))


def approx_median_consensus_rank(spark: SparkSession, base_dir: str, full_rank: int = 351) -> DataFrame:
    """Per season and team: approximate median of its ranks over full systems, and the exact count."""
    r = full_rank_ordinals(Inputs(spark, base_dir).ordinals, full_rank)
    return r.groupBy("Season", "TeamID").agg(
        F.percentile_approx("OrdinalRank", 0.5, QUANTILE_ACCURACY).cast("int").alias("MedianRank"),
        F.count(F.lit(1)).alias("Ranks"))


def approx_metric_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season: approximate 10th, 50th and 90th percentiles of Team1 points and impact share."""
    h = add_box_score_metrics(history_of(Inputs(spark, base_dir)), ["Pts", "PIE"])
    qs = [0.1, 0.5, 0.9]
    g = h.groupBy("Season").agg(
        F.count(F.lit(1)).alias("Rows"),
        F.percentile_approx("Team1_Pts", qs, QUANTILE_ACCURACY).alias("_pts"),
        F.percentile_approx("Team1_PIE", qs, QUANTILE_ACCURACY).alias("_pie"))
    cols = ["Season", "Rows"]
    for name, arr in (("Pts", "_pts"), ("PIE", "_pie")):
        for i, q in enumerate(qs):
            cols.append(F.col(arr)[i].alias(f"{name}_p{int(q * 100)}"))
    return g.select(*cols)
