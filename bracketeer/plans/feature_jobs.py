"""Jobs over the history and feature plans; each takes (spark, base_dir).

Target seasons, first year and presets come from :class:`Options`; the jobs
that persist results write below the session's shared work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.functions.metrics import METRICS, add_box_score_metrics, metric_name
from bracketeer.operators.scaling import min_max_scale
from bracketeer.options import CORRECTED, Options
from bracketeer.plans.features import (
    TRAINING_COLUMNS,
    FeatureBuilder,
    consensus_rank,
    head_to_head,
    history_matchups,
    matchup_features_for,
    pair_season_summary,
    training_set,
)
from bracketeer.plans.history import HISTORY_COLUMNS, attach_seeds, history_of
from bracketeer.plans.ingest import (
    current_games,
    distinct_ranks,
    full_rank_ordinals,
    seed_numbers,
)
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import FEATURES, IMPUTED
from bracketeer.session import run_path
from bracketeer.sources.upsert import read_partitions, write_partitions

FIRST_TARGET = 2004  # the first season with any earlier history
LAST_TARGET = 2018
TRAINING_SCHEMA = ", ".join(
    f"{c} {'bigint' if c == 'GameID' else 'int' if c in ('Block', 'target_season') else 'double'}" for c in TRAINING_COLUMNS)


def _write_read(spark: SparkSession, df: DataFrame, name: str, partition: str) -> DataFrame:
    path = run_path(spark, name)
    df.write.partitionBy(partition).parquet(path)
    back = spark.read.parquet(path)
    return back.select(*[F.col(c).cast(df.schema[c].dataType) for c in df.columns])


# ---------------------------------------------------------------- history

def build_game_history(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Write the labelled two-view history (partitioned by Season) and return it."""
    hist = history_of(Inputs(spark, base_dir), opts).select(*HISTORY_COLUMNS)
    return _write_read(spark, hist, f"history_{opts.preset}", "Season")


def build_game_history_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return history_of(Inputs(spark, base_dir), CORRECTED).select(*HISTORY_COLUMNS)


def _seeded(spark: SparkSession, base_dir: str, table: str, kind: str, fill: int | None = None) -> DataFrame:
    inputs = Inputs(spark, base_dir)
    games = current_games(getattr(inputs, table), ["GameID", "Season", "WTeamID", "LTeamID"])
    seeded = attach_seeds(games, seed_numbers(inputs.seeds), kind, Options(), unseeded_winner=fill, rows=getattr(inputs, table).count())
    return seeded.select("GameID", "Season", "WTeamID", "LTeamID",
                         F.col("WSeed").cast("int"), F.col("LSeed").cast("int"))


def seeded_tourney_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tournament games with both seeds; games with an unseeded loser are dropped."""
    return _seeded(spark, base_dir, "tourney_games", "tourney")


def seeded_regular_games(spark: SparkSession, base_dir: str) -> DataFrame:
    """Regular games with both seeds; unseeded winners get the default seed."""
    return _seeded(spark, base_dir, "regular_games", "regular")


def worst_seed_fill(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`seeded_regular_games`, but an unseeded winner gets the worst seed plus one."""
    worst = seed_numbers(Inputs(spark, base_dir).seeds).agg(F.max("SeedNum")).collect()[0][0]
    return _seeded(spark, base_dir, "regular_games", "regular", fill=(worst or 0) + 1)


def box_score_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """All 14 metrics for both sides of every history row."""
    hist = add_box_score_metrics(history_of(Inputs(spark, base_dir)))
    cols = ["GameID", "Block", "Pos1", "Pos2"]
    for side in (1, 2):
        cols += [metric_name(side, m) for m in METRICS if m != "Pos"]
    return hist.select(*cols)


# ---------------------------------------------------------------- head-to-head and profiles

def _builder(spark: SparkSession, base_dir: str, opts: Options, first: int = FIRST_TARGET,
             last: int = LAST_TARGET, **kw) -> FeatureBuilder:
    return FeatureBuilder(Inputs(spark, base_dir), opts, first, last, **kw)


def _pair_records(spark: SparkSession, base_dir: str, opts: Options, first: int) -> DataFrame:
    """Head-to-head records for target seasons from ``first``; no box score is read."""
    inputs = Inputs(spark, base_dir)
    rows = 2 * (inputs.regular_games.count() + inputs.tourney_games.count())  # two views of every game
    summary = pair_season_summary(history_of(inputs, opts, counts=()), [], opts.first_year, rows)
    return head_to_head(summary, first, LAST_TARGET, opts.corrected)


def head_to_head_record(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Per target season and ordered pair: past meetings, win rate and last-season result."""
    h2h = _pair_records(spark, base_dir, opts, FIRST_TARGET)
    return h2h.select(F.col("target_season").cast("int"), "TeamID1", "TeamID2",
                      F.col("Games").cast("bigint"), "Result_mean", "Result_last")


def head_to_head_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return head_to_head_record(spark, base_dir, CORRECTED)


def first_row_per_pair(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """The first history row (in history order) of each ordered pair before the last target."""
    h2h = _pair_records(spark, base_dir, opts, LAST_TARGET)
    return h2h.select("TeamID1", "TeamID2", F.col("F.o.GameID").alias("GameID"),
                      F.col("F.o.Block").alias("Block"), F.col("F.o.Season").alias("Season"))


def _profiles(spark: SparkSession, base_dir: str, metrics, windows) -> DataFrame:
    b = _builder(spark, base_dir, Options(), metrics=metrics, windows=windows)
    p = b.profiles()
    return (p[1].withColumn("Side", F.lit(1)).unionByName(p[2].withColumn("Side", F.lit(2))))


def team_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per target season, side and team: history means and single recent picks of Pts and PIE."""
    p = _profiles(spark, base_dir, ["Pts", "PIE"], {"_last": 1, "_mean2": 2})
    return p.select(F.col("target_season").cast("int"), F.col("Side").cast("int"), "TeamID",
                    F.col("Rows").cast("bigint"), "Pts_mean", "PIE_mean", "Pts_last", "PIE_last",
                    "Pts_mean2", "PIE_mean2")


def team_profiles_all_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _profiles(spark, base_dir, METRICS, {"_last": 1, "_mean2": 2})
    cols = [F.col("target_season").cast("int"), F.col("Side").cast("int"), "TeamID"]
    for m in METRICS:
        cols += [f"{m}_mean", f"{m}_last", f"{m}_mean2"]
    return p.select(*cols)


def team_profiles_three_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _profiles(spark, base_dir, ["Pts", "PIE"], {"_mean3": 3})
    return p.select(F.col("target_season").cast("int"), F.col("Side").cast("int"), "TeamID",
                    "Pts_mean3", "PIE_mean3")


def team_profiles_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _builder(spark, base_dir, CORRECTED).profiles()[1]
    return p.select(F.col("target_season").cast("int"), "TeamID", F.col("Rows").cast("bigint"),
                    "Pts_mean", "PIE_mean", "Pts_last", "PIE_last", "Pts_mean2", "PIE_mean2")


# ---------------------------------------------------------------- ranks

def consensus_rank_job(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Per season and team: mean rank over all full systems and days, and the row count."""
    ranks = consensus_rank(full_rank_ordinals(Inputs(spark, base_dir).ordinals, opts.full_rank))
    return ranks.select("Season", "TeamID", "OrdinalRank", F.col("Ranks").cast("bigint"))


def system_max_ranks(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Every ranking system with its largest rank, active seasons, row count and whether it is kept."""
    d = distinct_ranks(Inputs(spark, base_dir).ordinals)
    return d.groupBy("SystemName").agg(
        F.max("OrdinalRank").alias("MaxRank"), F.min("Season").alias("FirstSeason"),
        F.max("Season").alias("LastSeason"), F.count(F.lit(1)).alias("Rows"),
    ).withColumn("Kept", F.col("MaxRank") == F.lit(opts.full_rank))


def ranked_teams_without_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Teams with a consensus rank that the features drop because the side has no profile."""
    b = _builder(spark, base_dir, Options())
    ranks = b.ranks().where(F.col("Season").between(FIRST_TARGET, LAST_TARGET))
    p = b.profiles()
    out = None
    for side in (1, 2):
        missing = ranks.join(
            p[side].select(F.col("target_season").alias("Season"), "TeamID"), ["Season", "TeamID"], "left_anti")
        part = missing.select(F.col("Season").alias("target_season"), F.lit(side).alias("Side"), "TeamID",
                              "OrdinalRank")
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- feature sets

def matchup_features(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """The 18 features of every listed matchup of the predicted season."""
    t = opts.predict_year
    b = _builder(spark, base_dir, opts, t, t)
    return matchup_features_for(b, t)


def matchup_features_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    return matchup_features(spark, base_dir, CORRECTED)


def tourney_only_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Matchup features from tournament history alone."""
    opts = Options()
    t = opts.predict_year
    hist = history_of(Inputs(spark, base_dir), opts).where(F.col("Block") < 2)
    return matchup_features_for(_builder(spark, base_dir, opts, t, t, history=hist), t)


def _training(spark: SparkSession, base_dir: str, opts: Options, first: int, last: int,
              keep_order: bool = False) -> DataFrame:
    return training_set(_builder(spark, base_dir, opts, first, last), first, last, keep_order)


def walk_forward_training_set(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Write and return the walk-forward training set (partitioned by target season)."""
    first, last = opts.train_seasons
    rows = _training(spark, base_dir, opts, first, last)
    return _write_read(spark, rows, f"training_{opts.preset}_{first}_{last}", "target_season")


def all_seasons_training_set(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training rows for every season from the first year on (the first has no history)."""
    opts = Options()
    return _training(spark, base_dir, opts, opts.first_year, opts.predict_year - 1)


def store_training_set(spark: SparkSession, base_dir: str, path: str, first: int, last: int, opts: Options = Options()) -> None:
    """Write the training rows of some target seasons to the table at ``path``; its other seasons stay as they are."""
    write_partitions(_training(spark, base_dir, opts, first, last), path, "target_season")


def append_training_season(spark: SparkSession, base_dir: str, path: str, season: int = LAST_TARGET - 1,
                           opts: Options = Options()) -> DataFrame:
    """Add one target season to the stored training set at ``path`` and return the set.

    Only that season's rows are built and written; repeating the append
    replaces them.
    """
    store_training_set(spark, base_dir, path, season, season, opts)
    return read_partitions(spark, path, TRAINING_SCHEMA)


def season_feature_means(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Per training target season: the mean of each profile and rank feature before gap filling."""
    first, last = opts.train_seasons
    b = _builder(spark, base_dir, opts, first, last)
    raw = b.raw_features(history_matchups(b.history, first, last))
    return raw.groupBy(F.col("target_season").cast("int").alias("target_season")).agg(
        *[F.avg(c).alias(c) for c in IMPUTED])


def feature_ranges(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Minimum and maximum of each feature over the training set: the scaling bounds."""
    first, last = opts.train_seasons
    rows = _training(spark, base_dir, opts, first, last)
    stats = rows.agg(*[F.struct(F.min(c).cast("double").alias("mn"), F.max(c).cast("double").alias("mx")).alias(c)
                       for c in FEATURES])
    stack = F.inline(F.array(*[F.struct(F.lit(c).alias("Feature"), F.col(f"{c}.mn").alias("MinValue"),
                                        F.col(f"{c}.mx").alias("MaxValue")) for c in FEATURES]))
    return stats.select(stack)


def scale_features(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """The training set min-max scaled by its own bounds."""
    first, last = opts.train_seasons
    rows = _training(spark, base_dir, opts, first, last)
    return min_max_scale(rows, FEATURES, eps=opts.eps).select(*TRAINING_COLUMNS)
