"""Team ratings from scoring margins, adjusted for the opponents met."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.plans.ingest import clean_regular_games
from bracketeer.plans.inputs import Inputs
from bracketeer.session import checkpoint_root

PRECISION = 1e-22  # a season is done when the squares of its unexplained margins add up to this share of all


def _over_opponents(pairs: DataFrame, teams: DataFrame, column: str) -> DataFrame:
    """Append ``met``: the sum of ``column`` over each team's opponents, one met twice counting twice."""
    theirs = teams.select("Season", F.col("TeamID").alias("OpponentID"), F.col(column).alias("_theirs"))
    met = pairs.join(theirs, ["Season", "OpponentID"]).groupBy("Season", "TeamID").agg(F.sum(F.col("Meetings") * F.col("_theirs")).alias("met"))
    return teams.join(met, ["Season", "TeamID"])


def _dot(a: str, b: str) -> F.Column:
    return F.sum(F.col(a) * F.col(b))


def rate_teams(pairs: DataFrame) -> DataFrame:
    """Least-squares ratings of every season's teams: ``Season``, ``TeamID``, ``Games``, ``Margin``, ``Rating``.

    ``pairs`` has, per season, team and opponent, the ``Meetings`` and the
    team's summed ``Margin``.  The best ratings satisfy, for every team, games
    * rating - sum of its opponents' ratings = sum of its margins.  Conjugate
    gradients solve this for all seasons together: each step is one join of
    the pairs with the teams, and only two numbers a season reach the driver.
    As they start at zero, the ratings of every group of linked teams sum to zero.
    """
    teams = pairs.groupBy("Season", "TeamID").agg(F.sum("Meetings").alias("Games"), F.sum("Margin").cast("double").alias("Margin")).select(
        "*", F.lit(0.0).alias("Rating"), F.col("Margin").alias("rest"), F.col("Margin").alias("step"))
    while True:
        teams = _over_opponents(pairs, teams, "step").withColumn("ahead", F.col("Games") * F.col("step") - F.col("met")).drop("met").checkpoint()
        size, far = F.col("size"), F.try_divide("size", "along")
        left = size - 2 * far * F.col("both") + far * far * F.col("square")
        moves = (
            teams.groupBy("Season").agg(
                _dot("rest", "rest").alias("size"), _dot("step", "ahead").alias("along"), _dot("rest", "ahead").alias("both"),
                _dot("ahead", "ahead").alias("square"), _dot("Margin", "Margin").alias("all"))
            .where((size > PRECISION * F.col("all")) & (F.col("along") > 0))
            .select("Season", far.alias("far"), F.greatest(left / size, F.lit(0.0)).alias("keep")).collect()
        )
        if not moves:
            return teams.select("Season", "TeamID", "Games", "Margin", "Rating")
        moves = F.broadcast(pairs.sparkSession.createDataFrame(moves, "Season int, far double, keep double"))
        far, rest = F.coalesce("far", F.lit(0.0)), F.col("rest") - F.coalesce("far", F.lit(0.0)) * F.col("ahead")
        teams = teams.join(moves, "Season", "left").select(
            "Season", "TeamID", "Games", "Margin", (F.col("Rating") + far * F.col("step")).alias("Rating"), rest.alias("rest"),
            (rest + F.coalesce("keep", F.lit(0.0)) * F.col("step")).alias("step"))


def opponent_adjusted_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and team: games, mean margin, rating in points, and the mean rating of its opponents."""
    checkpoint_root(spark)
    margin = F.col("WScore") - F.col("LScore")
    sides = F.explode(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.col("LTeamID").alias("OpponentID"), margin.alias("Margin")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.col("WTeamID").alias("OpponentID"), (-margin).alias("Margin"))))
    games = clean_regular_games(Inputs(spark, base_dir), ["Season", "WTeamID", "LTeamID", "WScore", "LScore"])
    pairs = games.select("Season", sides.alias("s")).select("Season", "s.*").groupBy("Season", "TeamID", "OpponentID").agg(
        F.count(F.lit(1)).alias("Meetings"), F.sum("Margin").alias("Margin")).checkpoint()
    return _over_opponents(pairs, rate_teams(pairs), "Rating").select(
        "Season", "TeamID", "Games", (F.col("Margin") / F.col("Games")).alias("AvgMargin"), "Rating",
        (F.col("met") / F.col("Games")).alias("ScheduleStrength"))
