"""Ingest jobs: validate raw feeds, keep current versions, write clean tables.

* games: per GameID the valid record with the latest ``LoadedAt``; invalid
  records go to a quarantine table with a reason.
* seeds: codes parsed and normalised; unreadable codes are quarantined.
* ranks: only "full" ranking systems (largest rank ever equal to 351).
* matchups: IDs split into season and teams, seeds attached, malformed IDs
  quarantined.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.codes import clean_venue, matchup_id_parts, seed_parts
from bracketeer.operators.groups import keep_groups, latest_version
from bracketeer.options import Options
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import CLEAN_GAME_COLUMNS, GAME_FIELDS, struct_type
from bracketeer.session import run_path
from bracketeer.sources.upsert import read_partitions, upsert, write_partitions

GAME_COLUMNS = [c for c, _ in GAME_FIELDS]
KINDS = (("tourney", "tourney_games"), ("regular", "regular_games"))
RANKS_PER_PARTITION = 1_000_000  # some hundred bytes each while repeats are removed


# ---------------------------------------------------------------- games

def tag_kind(regular: DataFrame, tourney: DataFrame) -> DataFrame:
    """Both raw game feeds as one frame with a ``Kind`` column."""
    return (tourney.select(*GAME_COLUMNS).withColumn("Kind", F.lit("tourney"))
            .unionByName(regular.select(*GAME_COLUMNS).withColumn("Kind", F.lit("regular"))))


def game_problems(games: DataFrame, teams: DataFrame) -> DataFrame:
    """Append ``Reason``: NULL for a valid record, else why it is invalid."""
    # TeamID is unique in teams, so the lookups cannot multiply game rows.
    known = teams.select(F.col("TeamID").alias("_tid"))
    w = known.select(F.col("_tid").alias("_w_known"))
    l_ = known.select(F.col("_tid").alias("_l_known"))
    j = (games.join(w, games["WTeamID"] == w["_w_known"], "left")
         .join(l_, games["LTeamID"] == l_["_l_known"], "left"))
    reason = (F.when(F.col("_w_known").isNull(), F.lit("unknown_winner"))
              .when(F.col("_l_known").isNull(), F.lit("unknown_loser"))
              .when(F.col("WTeamID") == F.col("LTeamID"), F.lit("same_team"))
              .when(F.col("WScore") <= F.col("LScore"), F.lit("winner_not_ahead")))
    return j.withColumn("Reason", reason).drop("_w_known", "_l_known")


def clean_games_from(tagged: DataFrame, teams: DataFrame, columns: Sequence[str] = CLEAN_GAME_COLUMNS) -> DataFrame:
    """Current valid version of every game, ``WLoc`` cleaned; only ``columns``, so that others are not read."""
    valid = game_problems(tagged, teams).where(F.col("Reason").isNull()).drop("Reason")
    current = latest_version(valid, ["GameID"], "LoadedAt", columns, tagged.count())
    return current.select(*[clean_venue(F.col(c)).alias(c) if c == "WLoc" else c for c in columns])


def clean_games(inputs: Inputs, columns: Sequence[str] = CLEAN_GAME_COLUMNS) -> DataFrame:
    return clean_games_from(tag_kind(inputs.regular_games, inputs.tourney_games), inputs.teams, columns)


def clean_tourney_games(inputs: Inputs) -> DataFrame:
    """The clean tournament games; the far larger regular-season feed is not read."""
    return clean_games_from(inputs.tourney_games.select(*GAME_COLUMNS).withColumn("Kind", F.lit("tourney")), inputs.teams)


def clean_regular_games(inputs: Inputs, columns: Sequence[str] = CLEAN_GAME_COLUMNS) -> DataFrame:
    """The clean regular-season games alone."""
    return clean_games_from(inputs.regular_games.select(*GAME_COLUMNS).withColumn("Kind", F.lit("regular")), inputs.teams, columns)


def current_games(raw: DataFrame, columns: Sequence[str] = GAME_COLUMNS) -> DataFrame:
    """``columns`` of the record with the latest ``LoadedAt`` per GameID (no validity check)."""
    return latest_version(raw, ["GameID"], "LoadedAt", columns)


def read_clean_games(spark: SparkSession, path: str) -> DataFrame:
    """Read a written clean games table with its fixed column order and types."""
    return spark.read.parquet(path).select(
        *[F.col(c).cast(t).alias(c) for c, t in GAME_FIELDS], F.col("Kind"))


def read_kept_games(spark: SparkSession, path: str) -> DataFrame:
    """The clean games table at ``path`` that batches are merged into, as it stands now."""
    return read_partitions(spark, path, struct_type("regular_games").add("Kind", "string"))


def ingest_game_results(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Write the clean games table (partitioned by Season) and the quarantine.

    Each run writes a new folder (``out`` must not exist yet); a rerun, or a
    rerun after a stop, yields the same table from the same inputs.
    """
    inputs = Inputs(spark, base_dir)
    out = out or run_path(spark, "games")
    tagged = tag_kind(inputs.regular_games, inputs.tourney_games)
    # Each output scans the feeds for itself: that is cheaper than keeping all raw records.
    problems = game_problems(tagged, inputs.teams)
    problems.where(F.col("Reason").isNotNull()).write.partitionBy("Season").parquet(out + "_quarantine")
    clean_games_from(tagged, inputs.teams).write.partitionBy("Season").parquet(out)
    return read_clean_games(spark, out)


def upsert_game_corrections(spark: SparkSession, base_dir: str, cutoff: str = "2018-01-01 00:00:00",
                            out: str | None = None) -> DataFrame:
    """Store the games known at ``cutoff``, then merge every later record into that table.

    Only the Season partitions touched by the batch are rewritten.  Inserted
    and replaced counts are written next to the table as a one-row log.
    """
    inputs = Inputs(spark, base_dir)
    out = out or run_path(spark, "games_upsert")
    tagged = tag_kind(inputs.regular_games, inputs.tourney_games)
    # The cutoff is a UTC instant, whatever the session time zone.
    instant = dt.datetime.fromisoformat(cutoff).replace(tzinfo=dt.timezone.utc)
    t = F.timestamp_micros(F.lit(int(instant.timestamp() * 1_000_000)))
    write_partitions(clean_games_from(tagged.where(F.col("LoadedAt") <= t), inputs.teams), out, "Season")
    merge_batch_into(spark, out, tagged.where(F.col("LoadedAt") > t), inputs.teams)
    return read_kept_games(spark, out)


def merge_batch_into(spark: SparkSession, path: str, batch: DataFrame, teams: DataFrame) -> None:
    """Upsert raw ``batch`` records into the clean games table at ``path``.

    Only the seasons the batch touches are rewritten; the inserted and
    replaced game counts are logged next to the table.
    """
    new = clean_games_from(batch, teams)
    old = read_kept_games(spark, path).select("GameID", F.col("LoadedAt").alias("_stored"))
    log = new.join(old, "GameID", "left").agg(
        F.count(F.when(F.col("_stored").isNull(), 1)).alias("Inserted"),
        F.count(F.when(F.col("LoadedAt") > F.col("_stored"), 1)).alias("Replaced"))
    log.write.json(f"{path}_merge_log/{uuid.uuid4().hex}")
    upsert(new, path, ["GameID"], "Season", "LoadedAt")


# ---------------------------------------------------------------- seeds

def clean_seeds(seeds: DataFrame) -> DataFrame:
    """One row per (Season, TeamID) with a readable seed: Seed, Region, SeedNum, PlayIn."""
    p = seed_parts(F.col("Seed"))
    parsed = seeds.select("Season", "TeamID", p["Seed"].alias("Seed"), p["Region"].alias("Region"),
                          p["SeedNum"].alias("SeedNum"), p["PlayIn"].alias("PlayIn"))
    readable = parsed.where(F.col("SeedNum").isNotNull())
    # Rows of one (Season, TeamID) are copies, so any aggregate picks the same values.
    return readable.groupBy("Season", "TeamID").agg(
        F.min("Seed").alias("Seed"), F.min("Region").alias("Region"),
        F.min("SeedNum").alias("SeedNum"), F.bool_or("PlayIn").alias("PlayIn"))


def unreadable_seeds(seeds: DataFrame) -> DataFrame:
    """The rows whose seed code cannot be read, with the code as it came."""
    bad = seeds.where(seed_parts(F.col("Seed"))["SeedNum"].isNull())
    return bad.select("Season", "TeamID", F.col("Seed").alias("RawSeed"))


def ingest_tourney_seeds(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    out = out or run_path(spark, "seeds")
    unreadable_seeds(inputs.seeds).write.parquet(out + "_quarantine")
    clean_seeds(inputs.seeds).write.parquet(out)
    return spark.read.parquet(out).select(
        F.col("Season").cast("int"), F.col("TeamID").cast("bigint"), "Seed", "Region",
        F.col("SeedNum").cast("int"), F.col("PlayIn").cast("boolean"))


def seed_numbers(seeds: DataFrame) -> DataFrame:
    """(Season, TeamID, SeedNum) of readable seeds."""
    return clean_seeds(seeds).select("Season", "TeamID", "SeedNum")


# ---------------------------------------------------------------- ranks

def distinct_ranks(ordinals: DataFrame, rows: int | None = None) -> DataFrame:
    """Published ranks with exact repeats counted once.

    The result is hash-partitioned by (Season, TeamID): repeats are removed
    inside that one shuffle, and an aggregation per team, or per team and
    system, needs no further one.  A (Season, TeamID) holds at most one rank per
    system and day, so no partition key can grow with the data.  A task removes
    repeats in memory, so the number of partitions follows from ``rows``, by
    default those of ``ordinals``.
    """
    rows = ordinals.count() if rows is None else rows
    parts = max(ordinals.sparkSession.sparkContext.defaultParallelism, -(-rows // RANKS_PER_PARTITION))
    return ordinals.repartition(parts, "Season", "TeamID").dropDuplicates(["Season", "RankingDayNum", "SystemName", "TeamID"])


def full_rank_ordinals(ordinals: DataFrame, full_rank: int = 351) -> DataFrame:
    """Ranks of systems whose largest rank over all seasons equals ``full_rank``, partitioned as by :func:`distinct_ranks`."""
    kept = keep_groups(ordinals, ["SystemName"], F.col("_agg") == F.lit(full_rank), F.max("OrdinalRank"))
    return distinct_ranks(kept, ordinals.count())


def ingest_rank_ordinals(spark: SparkSession, base_dir: str, out: str | None = None,
                         opts: Options = Options()) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    out = out or run_path(spark, "ranks")
    full_rank_ordinals(inputs.ordinals, opts.full_rank).write \
        .partitionBy("Season").parquet(out)
    return spark.read.parquet(out).select(
        F.col("Season").cast("int"), F.col("RankingDayNum").cast("int"), "SystemName",
        F.col("TeamID").cast("bigint"), F.col("OrdinalRank").cast("int"))


# ---------------------------------------------------------------- matchups

def parse_matchups(submission: DataFrame, seed_nums: DataFrame) -> DataFrame:
    """Well-formed matchup rows (repeats kept) with both teams' seed numbers."""
    p = matchup_id_parts(F.col("ID"))
    parsed = submission.select(p["ID"].alias("ID"), p["ok"].alias("_ok"), p["Season"].alias("Season"),
                               p["TeamID1"].alias("TeamID1"), p["TeamID2"].alias("TeamID2"))
    good = parsed.where(F.col("_ok")).drop("_ok")
    s1 = seed_nums.select("Season", F.col("TeamID").alias("TeamID1"), F.col("SeedNum").alias("Team1_Seed"))
    s2 = seed_nums.select("Season", F.col("TeamID").alias("TeamID2"), F.col("SeedNum").alias("Team2_Seed"))
    return (good.join(s1, ["Season", "TeamID1"], "left").join(s2, ["Season", "TeamID2"], "left")
            .select("ID", "Season", "TeamID1", "TeamID2", "Team1_Seed", "Team2_Seed"))


def malformed_matchups(submission: DataFrame) -> DataFrame:
    p = matchup_id_parts(F.col("ID"))
    return submission.where(~p["ok"]).select(F.col("ID").alias("RawID"))


def parse_matchup_list(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    out = out or run_path(spark, "matchups")
    malformed_matchups(inputs.submission).write.parquet(out + "_quarantine")
    return parse_matchups(inputs.submission, seed_numbers(inputs.seeds))
