"""Data-quality reports over the raw feeds: contradictory box scores, repeated
deliveries, orphan team references, late arrivals and games lost to missing seeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.operators.groups import latest_version
from bracketeer.plans.ingest import GAME_COLUMNS, current_games, seed_numbers, tag_kind
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import BOX_COUNTS


def box_score_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current game records whose raw box score contradicts itself, with sorted issue codes."""
    inputs = Inputs(spark, base_dir)
    # The two feeds share no GameID, so the kind rides along with the latest version.
    games = latest_version(tag_kind(inputs.regular_games, inputs.tourney_games), ["GameID"], "LoadedAt")
    issues = []
    for x in ("W", "L"):
        c = {n: F.col(x + n) for n in BOX_COUNTS}
        pts = 2 * c["FGM"] + c["FGM3"] + c["FTM"]
        made = (c["FGM"] > c["FGA"]) | (c["FGM3"] > c["FGA3"]) | (c["FTM"] > c["FTA"]) | (c["FGM3"] > c["FGM"])
        issues += [
            F.when(F.col(x + "Score") != pts, F.lit(f"score_{x}")),
            F.when(made, F.lit(f"made_{x}")),
            F.when(F.greatest(*[v.isNull() for v in c.values()]), F.lit(f"null_{x}")),
            F.when(c["FGA"] == 0, F.lit(f"zero_{x}")),
        ]
    issues.append(F.when(~F.coalesce(F.col("WLoc").isin("H", "A", "N"), F.lit(False)), F.lit("venue")))
    found = games.select("GameID", "Kind", F.array_sort(F.array_compact(F.array(*issues))).alias("Issues"))
    return found.where(F.size("Issues") > 0)


def duplicate_game_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games delivered more than once: record and version counts, repeats, and changed columns."""
    inputs = Inputs(spark, base_dir)
    raw = tag_kind(inputs.regular_games, inputs.tourney_games)
    compared = [c for c in GAME_COLUMNS if c not in ("LoadedAt",)]
    row = F.struct(*[F.col(c) for c in compared])
    g = raw.groupBy("GameID", "Kind").agg(
        F.count(F.lit(1)).alias("Records"),
        F.count_distinct("LoadedAt").alias("Versions"),
        F.min("LoadedAt").alias("FirstLoadedAt"), F.max("LoadedAt").alias("LastLoadedAt"),
        F.min_by(row, F.col("LoadedAt")).alias("_first"), F.max_by(row, F.col("LoadedAt")).alias("_last"),
    ).where(F.col("Records") > 1)
    changed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.col(f"_first.{c}").eqNullSafe(F.col(f"_last.{c}")), F.lit(c)) for c in compared])))
    # Records equal in GameID and LoadedAt are copies, so distinct records = versions.
    return g.select("GameID", "Kind", "Records", "Versions",
                    (F.col("Records") - F.col("Versions")).alias("ExactRepeats"),
                    "FirstLoadedAt", "LastLoadedAt", changed.alias("Changed"))


def orphan_team_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Team references to unknown teams, or to seasons outside a team's active years."""
    inputs = Inputs(spark, base_dir)
    refs = (inputs.seeds.select(F.lit("seeds").alias("Source"), "TeamID", "Season")
            .unionByName(inputs.ordinals.select(F.lit("ordinals").alias("Source"), "TeamID", "Season")))
    for table in ("regular_games", "tourney_games"):
        g = getattr(inputs, table)
        for side in ("WTeamID", "LTeamID"):
            refs = refs.unionByName(g.select(F.lit(table).alias("Source"), F.col(side).alias("TeamID"), "Season"))
    # Collapse references first: the join then sees one row per (source, team, season).
    counted = refs.groupBy("Source", "TeamID", "Season").agg(F.count(F.lit(1)).alias("Rows"))
    teams = inputs.teams.select("TeamID", "FirstD1Season", "LastD1Season")
    j = counted.join(teams, "TeamID", "left")
    problem = (F.when(F.col("FirstD1Season").isNull(), F.lit("unknown"))
               .when(~F.col("Season").between(F.col("FirstD1Season"), F.col("LastD1Season")), F.lit("inactive")))
    return j.select("Source", "TeamID", "Season", problem.alias("Problem"), "Rows").where(F.col("Problem").isNotNull())


def game_instant(season_start: F.Column, day: F.Column) -> F.Column:
    """00:00 UTC of ``season_start`` + ``day`` days, independent of the session time zone."""
    return F.timestamp_seconds((F.unix_date(season_start) + day).cast("long") * 86400)


def late_records(games: DataFrame, seasons: DataFrame, max_days: int = 7) -> DataFrame:
    """Records (with ``Kind``) that arrived more than ``max_days`` days after their game."""
    s = F.broadcast(seasons.select("Season", "DayZero"))  # one row per season: a fixed-size table
    j = games.join(s, "Season").withColumn("_at", game_instant(F.col("DayZero"), F.col("DayNum")))
    delay_us = F.unix_micros("LoadedAt") - F.unix_micros("_at")
    late = j.where(delay_us > F.lit(max_days * 86400 * 1_000_000))
    return late.select("GameID", "Kind", "Season", "DayNum", "LoadedAt",
                       F.floor(delay_us / F.lit(86400 * 1_000_000)).cast("int").alias("DelayDays"))


def late_game_arrivals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game records that arrived more than seven days after the game (repeats once)."""
    inputs = Inputs(spark, base_dir)
    raw = tag_kind(inputs.regular_games, inputs.tourney_games).select("GameID", "Kind", "Season", "DayNum",
                                                                      "LoadedAt")
    return late_records(raw.dropDuplicates(["GameID", "LoadedAt"]), inputs.seasons)


def unseeded_game_losses(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and kind: current games, games dropped for an unseeded loser, kept games with an unseeded winner."""
    inputs = Inputs(spark, base_dir)
    seeds = seed_numbers(inputs.seeds)
    ws = seeds.select("Season", F.col("TeamID").alias("WTeamID"), F.lit(True).alias("_ws"))
    ls = seeds.select("Season", F.col("TeamID").alias("LTeamID"), F.lit(True).alias("_ls"))
    out = None
    for kind, table in (("tourney", "tourney_games"), ("regular", "regular_games")):
        g = current_games(getattr(inputs, table), ["GameID", "Season", "WTeamID", "LTeamID"])
        j = g.join(ws, ["Season", "WTeamID"], "left").join(ls, ["Season", "LTeamID"], "left")
        agg = j.groupBy("Season").agg(
            F.count(F.lit(1)).alias("Games"),
            F.count(F.when(F.col("_ls").isNull(), 1)).alias("Dropped"),
            F.count(F.when(F.col("_ls").isNotNull() & F.col("_ws").isNull(), 1)).alias("UnseededWinners"),
        ).withColumn("Kind", F.lit(kind))
        out = agg if out is None else out.unionByName(agg)
    return out.select("Season", "Kind", "Games", "Dropped", "UnseededWinners")
