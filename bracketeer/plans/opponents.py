"""How two teams compare by the opponents that both have met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.codes import matchup_id_parts
from bracketeer.plans.ingest import clean_games
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.reports import RESULT_COLUMNS, team_lines


def compare_by_opponents(matchups: DataFrame, games: DataFrame) -> DataFrame:
    """Each matchup with both teams' games and wins against common opponents, and ``Edge``.

    ``matchups`` has ``ID``, ``Season``, ``TeamID1`` and ``TeamID2``.  ``Edge``
    is how many points better the first team did against a common opponent, on
    average over these opponents; null without any.

    Games are summed up per pair of teams first.  A matchup then meets a
    team's few dozen opponents, not its games.
    """
    met = team_lines(games).groupBy("Season", "TeamID", "OppID").agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("Win"), 1)).alias("Wins"),
        F.avg(F.col("PointsFor") - F.col("PointsAgainst")).alias("Margin"))
    one, two = (met.select("Season", "OppID", *[F.col(c).alias(c + n) for c in ("TeamID", "Games", "Wins", "Margin")]) for n in "12")
    common = (
        matchups.join(one, ["Season", "TeamID1"]).where("OppID <> TeamID2").join(two, ["Season", "TeamID2", "OppID"])
        .groupBy("ID").agg(
            F.count(F.lit(1)).alias("Opponents"), *[F.sum(c + n).alias(c + n) for n in "12" for c in ("Games", "Wins")],
            F.avg(F.col("Margin1") - F.col("Margin2")).alias("Edge"))
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("Opponents", "Games1", "Wins1", "Games2", "Wins2")]
    return matchups.join(common, "ID", "left").select("ID", "Season", "TeamID1", "TeamID2", *counts, "Edge")


def common_opponents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every matchup to score, with how its teams did against the opponents that both have met this season."""
    inputs, parts = Inputs(spark, base_dir), matchup_id_parts(F.col("ID"))
    matchups = inputs.submission.where(parts["ok"]).select(*[parts[c].alias(c) for c in ("ID", "Season", "TeamID1", "TeamID2")]).distinct()
    return compare_by_opponents(matchups, clean_games(inputs, RESULT_COLUMNS))
