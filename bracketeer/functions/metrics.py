"""The fourteen box-score efficiency metrics, as column expressions.

Each metric is computed for both sides of a history row (``Team1_*`` and
``Team2_*``); the opponent's counts come from the other side of the same row.
A NULL count or a zero denominator yields NULL rather than an error or an
infinity.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Metric names in output order; possessions are published as Pos1/Pos2.
METRICS = ["Pts", "Pos", "OffRtg", "DefRtg", "NetRtg", "AstR", "TOR", "TSP",
           "eFGP", "FTAR", "ORP", "DRP", "RP", "PIE"]


def _div(num: Column, den: Column) -> Column:
    return F.try_divide(num.cast("double"), den.cast("double"))


def metric_columns(me: str = "Team1_", opp: str = "Team2_") -> dict[str, Column]:
    """Metric expressions for the side with prefix ``me`` against ``opp``."""

    def c(side: str, name: str) -> Column:
        return F.col(side + name).cast("double")

    def pts(side: str) -> Column:
        return 2 * c(side, "FGM") + c(side, "FGM3") + c(side, "FTM")

    def raw_pos(side: str) -> Column:
        return 0.96 * (c(side, "FGA") + c(side, "TO") + F.lit(0.44) * c(side, "FTA") - c(side, "OR"))

    def off(side: str, other: str) -> Column:
        pos = (raw_pos(side) + raw_pos(other)) / 2
        return 100 * _div(pts(side), pos)

    def impact(side: str) -> Column:
        return (pts(side) + c(side, "FGM") + c(side, "FTM") - c(side, "FGA") - c(side, "FTA")
                + c(side, "DR") + 0.5 * c(side, "OR") + c(side, "Ast") + c(side, "Stl")
                + 0.5 * c(side, "Blk") - c(side, "PF") - c(side, "TO"))

    usage = c(me, "FGA") + F.lit(0.44) * c(me, "FTA") + c(me, "Ast") + c(me, "TO")
    my_off, opp_off = off(me, opp), off(opp, me)
    return {
        "Pts": pts(me),
        "Pos": (raw_pos(me) + raw_pos(opp)) / 2,
        "OffRtg": my_off,
        "DefRtg": opp_off,
        "NetRtg": my_off - opp_off,
        "AstR": 100 * _div(c(me, "Ast"), usage),
        "TOR": 100 * _div(c(me, "TO"), usage),
        "TSP": 100 * _div(pts(me), 2 * (c(me, "FGA") + F.lit(0.44) * c(me, "FTA"))),
        "eFGP": _div(c(me, "FGM") + 0.5 * c(me, "FGM3"), c(me, "FGA")),
        "FTAR": _div(c(me, "FTA"), c(me, "FGA")),
        "ORP": _div(c(me, "OR"), c(me, "OR") + c(opp, "DR")),
        "DRP": _div(c(me, "DR"), c(me, "DR") + c(opp, "OR")),
        "RP": _div(c(me, "DR") + c(me, "OR"),
                   c(me, "DR") + c(me, "OR") + c(opp, "DR") + c(opp, "OR")),
        "PIE": _div(impact(me), impact(me) + impact(opp)),
    }


def metric_name(side: int, metric: str) -> str:
    return f"Pos{side}" if metric == "Pos" else f"Team{side}_{metric}"


def add_box_score_metrics(history: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Append the chosen metrics (all 14 by default) for both sides of each row."""
    wanted = METRICS if metrics is None else metrics
    one = metric_columns("Team1_", "Team2_")
    two = metric_columns("Team2_", "Team1_")
    cols = {}
    for m in wanted:
        cols[metric_name(1, m)] = one[m]
        cols[metric_name(2, m)] = two[m]
    return history.withColumns(cols)
