"""Physical-plan checks: no Python in the hot path, pruned and filtered scans."""

import re

import pytest

from bracketeer.operators.groups import fill_with_group_mean
from bracketeer.options import Options
from bracketeer.plans import reports
from bracketeer.plans.features import FeatureBuilder
from bracketeer.plans.feature_jobs import consensus_rank_job, first_row_per_pair, head_to_head_corrected, head_to_head_record
from bracketeer.plans.inputs import Inputs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plan_has_no_python(spark, small_dir):
    b = FeatureBuilder(Inputs(spark, small_dir), Options(), 2007, 2018)
    plan = _plan(b.raw_features(b.history.select(
        "Season", "TeamID1", "TeamID2", "Team1_Seed", "Team2_Seed").withColumnRenamed("Season", "target_season")))
    assert "Python" not in plan and "ArrowEval" not in plan and "BatchEval" not in plan


def test_rank_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(consensus_rank_job(spark, small_dir))
    read = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    # One scan finds each system's largest rank, the other reads the ranks.
    assert {tuple(c.split(":")[0] for c in r.split(",")) for r in read} == {
        ("SystemName", "OrdinalRank"), ("Season", "RankingDayNum", "SystemName", "TeamID", "OrdinalRank")}


@pytest.mark.parametrize("report, more", [
    (reports.pair_season_series, {"TeamID"}),
    *[(job, {"DayNum", "TeamID", "Seed"}) for job in (head_to_head_record, head_to_head_corrected, first_row_per_pair)]])
def test_game_reports_read_only_needed_columns(spark, small_dir, report, more):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # shows long schemas whole
    try:
        plan = _plan(report(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    read = {c.split(":")[0] for r in re.findall(r"ReadSchema: struct<([^>]*)>", plan) for c in r.split(",")}
    needed = {"GameID", "Season", "WTeamID", "LTeamID", "LoadedAt"} | more
    assert needed <= read <= needed | {"WScore", "LScore"}


def test_season_filter_reaches_rank_scan(spark, small_dir):
    b = FeatureBuilder(Inputs(spark, small_dir), Options(), 2018, 2018)
    plan = _plan(b.rank_plan())
    assert "PushedFilters: [IsNotNull(Season), GreaterThanOrEqual(Season,2018), LessThanOrEqual(Season,2018)" in plan


def test_hot_groups_are_not_shuffled(spark, small_dir):
    """With automatic broadcasts off, feature rows stay put by season and ranks by system."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        rows = spark.range(100).selectExpr("2018 as target_season", "cast(id as double) as x")
        assert "SortMergeJoin" not in _plan(fill_with_group_mean(rows, ["target_season"], ["x"]))
        assert "SortMergeJoin" not in _plan(consensus_rank_job(spark, small_dir))
    finally:
        spark.conf.set(key, before)


@pytest.mark.parametrize("report", [
    reports.tourney_champions, reports.tourney_team_history, reports.seed_matchup_win_rates,
    reports.upset_rate_by_seed_gap, reports.rank_as_of_game, reports.ranking_system_accuracy])
def test_tournament_reports_leave_regular_games_alone(spark, small_dir, report):
    assert not [f for f in report(spark, small_dir).inputFiles() if "regular_games" in f]
