"""Season, team, seed and ranking analytics over the clean games table.

Games are the current valid version of each game (see :mod:`bracketeer.plans.ingest`).
Per-team figures come from ``team_lines``: each game as two team rows (the
winner's and the loser's line) produced in one pass with ``inline``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bracketeer.functions.codes import opposite_venue
from bracketeer.operators.asof import asof_join
from bracketeer.plans.features import consensus_rank
from bracketeer.plans.ingest import clean_games, clean_tourney_games, distinct_ranks, full_rank_ordinals, seed_numbers
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import BOX_COUNTS, CLEAN_GAME_COLUMNS


# What team_lines needs when no box counts are asked for.
RESULT_COLUMNS = ["GameID", "Season", "Kind", "DayNum", "WTeamID", "LTeamID", "WScore", "LScore", "WLoc"]
# What a net rating needs.
RATING_COLUMNS = ["GameID", "Season", "Kind", "DayNum", "WTeamID", "LTeamID",
                  *[side + c for side in "WL" for c in ("FGM", "FGM3", "FGA", "FTM", "FTA", "OR", "TO")]]


def team_lines(games: DataFrame, counts: Sequence[str] = ()) -> DataFrame:
    """One row per team and game: Season, GameID, Kind, DayNum, TeamID, OppID, Win,
    PointsFor, PointsAgainst, Venue and those of the team's own box counts in ``counts``."""

    def line(me: str, opp: str, win: bool, venue: F.Column) -> F.Column:
        return F.struct(F.col(f"{me}TeamID").alias("TeamID"), F.col(f"{opp}TeamID").alias("OppID"),
                        F.lit(win).alias("Win"), F.col(f"{me}Score").alias("PointsFor"),
                        F.col(f"{opp}Score").alias("PointsAgainst"), venue.alias("Venue"),
                        *[F.col(me + c).alias(c) for c in counts])

    both = F.array(line("W", "L", True, F.col("WLoc")), line("L", "W", False, opposite_venue(F.col("WLoc"))))
    return games.select("Season", "GameID", "Kind", "DayNum", F.inline(both))


def _games(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    return clean_games(Inputs(spark, base_dir), columns)


def team_season_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, wins, losses, points and venue splits per season and team."""
    return records_from_games(_games(spark, base_dir, RESULT_COLUMNS))


def records_from_games(games: DataFrame) -> DataFrame:
    lines = team_lines(games)

    def n(cond: F.Column) -> F.Column:
        return F.count(F.when(cond, 1))

    win, loss = F.col("Win"), ~F.col("Win")
    v = F.col("Venue")
    return lines.groupBy("Season", "TeamID").agg(
        F.count(F.lit(1)).alias("Games"), n(win).alias("Wins"), n(loss).alias("Losses"),
        F.sum("PointsFor").cast("bigint").alias("PointsFor"),
        F.sum("PointsAgainst").cast("bigint").alias("PointsAgainst"),
        n(win & (v == "H")).alias("HomeWins"), n(loss & (v == "H")).alias("HomeLosses"),
        n(win & (v == "A")).alias("AwayWins"), n(loss & (v == "A")).alias("AwayLosses"),
        n(win & (v == "N")).alias("NeutralWins"), n(loss & (v == "N")).alias("NeutralLosses"),
    )


def team_season_box_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean of each of a team's own box counts per season (NULLs skipped)."""
    lines = team_lines(_games(spark, base_dir, CLEAN_GAME_COLUMNS), BOX_COUNTS)
    return lines.groupBy("Season", "TeamID").agg(
        F.count(F.lit(1)).alias("Games"), *[F.avg(c).alias(f"avg_{c}") for c in BOX_COUNTS])


def venue_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wins, points and margins by season, kind of game and venue, with every subtotal; a column summed over is NULL.

    Lines are summed up by all three columns first, so the subtotals are made
    from a few rows instead of eight copies of every line.
    """
    lines = team_lines(_games(spark, base_dir, RESULT_COLUMNS))
    venue = F.coalesce(F.element_at(F.create_map(*map(F.lit, ("H", "home", "A", "away", "N", "neutral"))), F.col("Venue")), F.lit("unknown"))
    full = lines.groupBy("Season", "Kind", venue.alias("Venue")).agg(
        F.count(F.lit(1)).alias("Lines"), F.count(F.when(F.col("Win"), 1)).alias("Wins"), F.sum("PointsFor").alias("Points"),
        F.sum(F.col("PointsFor") - F.col("PointsAgainst")).alias("Margin"))
    return full.cube("Season", "Kind", "Venue").agg(
        F.sum("Lines").alias("Lines"), F.sum("Wins").alias("Wins"), (F.sum("Wins") / F.sum("Lines")).alias("WinRate"),
        (F.sum("Points") / F.sum("Lines")).alias("AvgPoints"), (F.sum("Margin") / F.sum("Lines")).alias("AvgMargin")).where(F.col("Lines").isNotNull())


def pair_season_series(spark: SparkSession, base_dir: str, games: DataFrame | None = None) -> DataFrame:
    """Per season and unordered pair: meetings, wins of each, and whether the series was split."""
    g = games if games is not None else _games(spark, base_dir, ["Season", "WTeamID", "LTeamID"])
    a = F.least("WTeamID", "LTeamID")
    return series_from(g.select("Season", a.alias("TeamA"), F.greatest("WTeamID", "LTeamID").alias("TeamB"),
                                (F.col("WTeamID") == a).alias("_a_won")))


def series_from(pairs: DataFrame) -> DataFrame:
    s = pairs.groupBy("Season", "TeamA", "TeamB").agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("_a_won"), 1)).alias("WinsA"),
        F.count(F.when(~F.col("_a_won"), 1)).alias("WinsB"))
    return s.withColumn("Split", (F.col("WinsA") > 0) & (F.col("WinsB") > 0))


def top_teams_by_net_rating(spark: SparkSession, base_dir: str, k: int = 10, min_games: int = 10) -> DataFrame:
    """Per season, the ``k`` teams with the best mean net rating (at least ``min_games`` rated games)."""
    g = _games(spark, base_dir, RATING_COLUMNS)

    def c(side: str, n: str) -> F.Column:
        return F.col(side + n).cast("double")

    def raw_pos(side: str) -> F.Column:
        return 0.96 * (c(side, "FGA") + c(side, "TO") + F.lit(0.44) * c(side, "FTA") - c(side, "OR"))

    pos = (raw_pos("W") + raw_pos("L")) / 2
    off_w = 100 * F.try_divide(2 * c("W", "FGM") + c("W", "FGM3") + c("W", "FTM"), pos)
    off_l = 100 * F.try_divide(2 * c("L", "FGM") + c("L", "FGM3") + c("L", "FTM"), pos)
    rated = g.select("Season", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), (off_w - off_l).alias("NetRtg")),
        F.struct(F.col("LTeamID").alias("TeamID"), (off_l - off_w).alias("NetRtg")))))
    per = rated.where(F.col("NetRtg").isNotNull()).groupBy("Season", "TeamID").agg(
        F.count(F.lit(1)).alias("Games"), F.avg("NetRtg").alias("NetRtg")).where(F.col("Games") >= min_games)
    w = Window.partitionBy("Season").orderBy(F.col("NetRtg").desc(), F.col("TeamID").asc())
    # row_number <= k plans a per-partition group limit before the shuffle.
    ranked = per.withColumn("Rank", F.row_number().over(w)).where(F.col("Rank") <= k)
    return ranked.select("Season", "Rank", "TeamID", "Games", "NetRtg")


def tourney_champions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams that won tournament games in a season and lost none."""
    lines = team_lines(clean_tourney_games(Inputs(spark, base_dir)))
    per = lines.groupBy("Season", "TeamID").agg(
        F.count(F.when(F.col("Win"), 1)).alias("Wins"), F.count(F.when(~F.col("Win"), 1)).alias("_losses"))
    return per.where((F.col("Wins") > 0) & (F.col("_losses") == 0)).select("Season", "TeamID", "Wins")


def tourney_team_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per seeded team: seasons seeded, best seed, first and last seeded season, tournament games and wins."""
    inputs = Inputs(spark, base_dir)
    seeds = seed_numbers(inputs.seeds).groupBy("TeamID").agg(
        F.count(F.lit(1)).alias("Appearances"), F.min("SeedNum").alias("BestSeed"),
        F.min("Season").alias("FirstSeason"), F.max("Season").alias("LastSeason"))
    lines = team_lines(clean_tourney_games(inputs))
    played = lines.groupBy("TeamID").agg(F.count(F.lit(1)).alias("TourneyGames"),
                                         F.count(F.when(F.col("Win"), 1)).alias("TourneyWins"))
    return seeds.join(played, "TeamID", "left").select(
        "TeamID", "Appearances", "BestSeed", "FirstSeason", "LastSeason",
        F.coalesce("TourneyGames", F.lit(0)).cast("bigint").alias("TourneyGames"),
        F.coalesce("TourneyWins", F.lit(0)).cast("bigint").alias("TourneyWins"))


def _seeded_tourney(spark: SparkSession, base_dir: str) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    seeds = seed_numbers(inputs.seeds)
    g = clean_tourney_games(inputs).select("GameID", "Season", "WTeamID", "LTeamID")
    return (g.join(seeds.select("Season", F.col("TeamID").alias("WTeamID"), F.col("SeedNum").alias("WSeed")),
                   ["Season", "WTeamID"])
            .join(seeds.select("Season", F.col("TeamID").alias("LTeamID"), F.col("SeedNum").alias("LSeed")),
                  ["Season", "LTeamID"])
            .where(F.col("WSeed") != F.col("LSeed")))


def seed_matchup_win_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournament win rate of each better seed line against each worse one, over all seasons."""
    g = _seeded_tourney(spark, base_dir)
    better = F.least("WSeed", "LSeed")
    return g.groupBy(better.alias("BetterSeed"), F.greatest("WSeed", "LSeed").alias("WorseSeed")).agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("WSeed") < F.col("LSeed"), 1)).alias("BetterWins"),
    ).withColumn("BetterWinRate", F.col("BetterWins") / F.col("Games"))


def upset_rate_by_seed_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of tournament games won by the worse seed, per season and seed gap."""
    g = _seeded_tourney(spark, base_dir)
    return g.groupBy("Season", F.abs(F.col("WSeed") - F.col("LSeed")).alias("Gap")).agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("WSeed") > F.col("LSeed"), 1)).alias("Upsets"),
    ).withColumn("UpsetRate", F.col("Upsets") / F.col("Games"))


def rank_as_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per tournament game and ranking system: each team's latest rank on or before the game day."""
    inputs = Inputs(spark, base_dir)
    games = clean_tourney_games(inputs).select("GameID", "Season", "DayNum",
                                                                         "WTeamID", "LTeamID")
    # Only ranks of teams in those games matter; exact repeats need no removal
    # here, because copies of the latest row carry the same rank.
    players = games.select("Season", F.col("WTeamID").alias("TeamID")).unionByName(
        games.select("Season", F.col("LTeamID").alias("TeamID"))).distinct()
    ranks = inputs.ordinals.join(players, ["Season", "TeamID"], "left_semi")
    sides = []
    for side in ("W", "L"):
        left = games.select("GameID", "Season", "DayNum", F.col(f"{side}TeamID").alias("TeamID"))
        a = asof_join(left, ranks, ["GameID"], [("Season", "Season"), ("TeamID", "TeamID")],
                      "DayNum", "RankingDayNum", by=["SystemName"], values=["OrdinalRank"])
        sides.append(a.select("GameID", "SystemName", F.col("OrdinalRank").alias(f"{side}Rank"),
                              F.col("RankingDayNum").alias(f"{side}RankDay")))
    both = sides[0].join(sides[1], ["GameID", "SystemName"], "full")
    return both.join(games.select("GameID", "Season"), "GameID")


def rank_as_of_game(spark: SparkSession, base_dir: str) -> DataFrame:
    return rank_as_of(spark, base_dir).select("GameID", "SystemName", "WRank", "WRankDay", "LRank", "LRankDay")


def ranking_system_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each system's better-ranked team won, using only ranks published before the game."""
    r = rank_as_of(spark, base_dir).where(
        F.col("WRank").isNotNull() & F.col("LRank").isNotNull() & (F.col("WRank") != F.col("LRank")))
    return r.groupBy("SystemName").agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("WRank") < F.col("LRank"), 1)).alias("Correct"),
        F.count_distinct("Season").alias("Seasons"),
    ).withColumn("Accuracy", F.col("Correct") / F.col("Games")) \
        .select("SystemName", "Games", "Correct", "Accuracy", "Seasons")


def rank_weighted_consensus(spark: SparkSession, base_dir: str, full_rank: int = 351) -> DataFrame:
    """Consensus rank in which a system weighs as much as it was right about earlier seasons' tournaments.

    The weight is the share of decided games that the system's better-ranked
    team won, over all seasons before; a system without such games weighs 0.5.
    """
    ranks = full_rank_ordinals(Inputs(spark, base_dir).ordinals, full_rank)
    calls = rank_as_of(spark, base_dir).where("WRank != LRank").groupBy("SystemName", "Season").agg(
        F.count(F.lit(1)).alias("games"), F.count(F.when(F.col("WRank") < F.col("LRank"), 1)).alias("right")).checkpoint()
    last = Inputs(spark, base_dir).ordinals.agg(F.max("Season")).first()[0] or 0
    weights = calls.where(F.col("Season") < last).select(
        "SystemName", F.explode(F.sequence(F.col("Season") + 1, F.lit(last))).alias("Season"), "games", "right",
    ).groupBy("SystemName", "Season").agg((F.sum("right") / F.sum("games")).alias("weight"))
    rank, weight = F.col("OrdinalRank").cast("double"), F.coalesce("weight", F.lit(0.5))
    # One row per system and season, so the weights are small whatever the number of teams.
    return ranks.join(F.broadcast(weights), ["SystemName", "Season"], "left").groupBy("Season", "TeamID").agg(
        F.coalesce(F.try_divide(F.sum(weight * rank), F.sum(weight)), F.avg(rank)).alias("OrdinalRank"),
        F.count(F.lit(1)).alias("Ranks"))


def rank_seed_agreement(spark: SparkSession, base_dir: str, full_rank: int = 351) -> DataFrame:
    """Per season: how closely seeds agree with the consensus rank of the seeded teams."""
    inputs = Inputs(spark, base_dir)
    ranks = consensus_rank(full_rank_ordinals(inputs.ordinals, full_rank))
    j = seed_numbers(inputs.seeds).join(ranks, ["Season", "TeamID"])
    x, y = F.col("SeedNum").cast("double"), F.col("OrdinalRank")
    g = j.groupBy("Season").agg(
        F.count(F.lit(1)).alias("Teams"), F.corr(x, y).alias("_corr"),
        F.var_pop(x).alias("_vx"), F.var_pop(y).alias("_vy"),
        F.avg(F.when(F.col("SeedNum") == 1, y)).alias("MeanRankBySeed1"))
    ok = (F.col("Teams") >= 2) & (F.col("_vx") > 0) & (F.col("_vy") > 0)
    return g.select("Season", "Teams", F.when(ok, F.col("_corr")).alias("Correlation"), "MeanRankBySeed1")


def team_rank_trajectory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season, system and team: publications, first and last rank, best and worst rank."""
    r = distinct_ranks(Inputs(spark, base_dir).ordinals)
    return r.groupBy("Season", "SystemName", "TeamID").agg(
        F.count(F.lit(1)).alias("Publications"),
        F.min("RankingDayNum").alias("FirstDay"), F.min_by("OrdinalRank", "RankingDayNum").alias("FirstRank"),
        F.max("RankingDayNum").alias("LastDay"), F.max_by("OrdinalRank", "RankingDayNum").alias("LastRank"),
        F.min("OrdinalRank").alias("BestRank"), F.max("OrdinalRank").alias("WorstRank"))


def rank_publication_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per season and system: publication days, teams ranked, rows, largest rank and unknown teams."""
    inputs = Inputs(spark, base_dir)
    r = distinct_ranks(inputs.ordinals)
    per_team = r.groupBy("Season", "SystemName", "TeamID").agg(
        F.count(F.lit(1)).alias("_rows"), F.max("OrdinalRank").alias("_max"))
    known = inputs.teams.select("TeamID", F.lit(True).alias("_known"))
    per_team = per_team.join(known, "TeamID", "left")
    teams = per_team.groupBy("Season", "SystemName").agg(
        F.count(F.lit(1)).alias("Teams"), F.sum("_rows").alias("Rows"), F.max("_max").alias("MaxRank"),
        F.count(F.when(F.col("_known").isNull(), 1)).alias("Unknown"))
    days = r.groupBy("Season", "SystemName", "RankingDayNum").agg(F.count(F.lit(1)).alias("_n")) \
        .groupBy("Season", "SystemName").agg(F.count(F.lit(1)).alias("Days"))
    return teams.join(days, ["Season", "SystemName"]).select(
        "Season", "SystemName", "Days", "Teams", F.col("Rows").cast("bigint"), "MaxRank", "Unknown")


def season_data_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per season: clean game counts by kind, teams playing, seeded teams, rank rows, systems."""
    inputs = Inputs(spark, base_dir)
    g = clean_games(inputs, RESULT_COLUMNS)
    games = g.groupBy("Season").agg(
        F.count(F.when(F.col("Kind") == "regular", 1)).alias("RegularGames"),
        F.count(F.when(F.col("Kind") == "tourney", 1)).alias("TourneyGames"))
    teams = team_lines(g).select("Season", "TeamID").distinct().groupBy("Season").agg(
        F.count(F.lit(1)).alias("Teams"))
    seeded = seed_numbers(inputs.seeds).groupBy("Season").agg(F.count(F.lit(1)).alias("SeededTeams"))
    r = distinct_ranks(inputs.ordinals)
    rank_rows = r.groupBy("Season", "SystemName").agg(F.count(F.lit(1)).alias("_n")).groupBy("Season").agg(
        F.sum("_n").alias("RankRows"), F.count(F.lit(1)).alias("Systems"))
    out = inputs.seasons.select("Season")
    for t in (games, teams, seeded, rank_rows):
        out = out.join(t, "Season", "left")
    counts = ["RegularGames", "TourneyGames", "Teams", "SeededTeams", "RankRows", "Systems"]
    return out.select("Season", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])


def recent_form(spark: SparkSession, base_dir: str, last_games: int = 10, last_day: int = 132) -> DataFrame:
    """Each team's form going into the tournament: its last ``last_games`` regular-season
    games up to ``last_day`` (latest first, ties by GameID): games, wins, win rate, mean net
    rating (games with a rating) and the day of its last game."""
    g = _games(spark, base_dir, RATING_COLUMNS).where((F.col("Kind") == "regular") & (F.col("DayNum") <= last_day))

    def c(side: str, n: str) -> F.Column:
        return F.col(side + n).cast("double")

    def raw_pos(side: str) -> F.Column:
        return 0.96 * (c(side, "FGA") + c(side, "TO") + F.lit(0.44) * c(side, "FTA") - c(side, "OR"))

    pos = (raw_pos("W") + raw_pos("L")) / 2
    off_w = 100 * F.try_divide(2 * c("W", "FGM") + c("W", "FGM3") + c("W", "FTM"), pos)
    off_l = 100 * F.try_divide(2 * c("L", "FGM") + c("L", "FGM3") + c("L", "FTM"), pos)
    lines = g.select("Season", "GameID", "DayNum", F.inline(F.array(
        F.struct(F.col("WTeamID").alias("TeamID"), F.lit(True).alias("Win"), (off_w - off_l).alias("NetRtg")),
        F.struct(F.col("LTeamID").alias("TeamID"), F.lit(False).alias("Win"), (off_l - off_w).alias("NetRtg")))))
    w = Window.partitionBy("Season", "TeamID").orderBy(F.col("DayNum").desc(), F.col("GameID").desc())
    # row_number <= k plans a partial group limit before the shuffle.
    recent = lines.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= last_games)
    return recent.groupBy("Season", "TeamID").agg(
        F.count(F.lit(1)).alias("Games"), F.count(F.when(F.col("Win"), 1)).alias("Wins"),
        (F.count(F.when(F.col("Win"), 1)) / F.count(F.lit(1))).alias("WinRate"),
        F.avg("NetRtg").alias("NetRtg"), F.max("DayNum").alias("LastDay"))
