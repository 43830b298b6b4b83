"""Plans that must stay sound when games and ranks grow."""

import re

import pytest

from bracketeer.operators import groups
from bracketeer.options import CORRECTED, Options
from bracketeer.plans import feature_jobs, ingest, reports
from bracketeer.plans.features import FeatureBuilder, head_to_head, submission_matchups
from bracketeer.plans.inputs import Inputs
from builders import hand_case, write_tables


@pytest.fixture(scope="module")
def hand_dir(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("hand")), hand_case())


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("opts", [Options(), CORRECTED], ids=lambda o: o.preset)
def test_pair_records_are_not_broadcast(spark, hand_dir, opts):
    builder = FeatureBuilder(Inputs(spark, hand_dir), opts, 2018, 2018)
    found = plan(builder.raw_features(submission_matchups(builder.inputs, 2018)))
    assert re.search(r"SortMergeJoin \[[^]]*TeamID1#\w+, TeamID2#\w+\]", found)


@pytest.mark.parametrize("opts", [Options(), CORRECTED], ids=lambda o: o.preset)
def test_pair_records_are_repeated_last(spark, hand_dir, opts):
    """Records repeated for their target seasons are many times as large, so no task may have to sort or shuffle them."""
    found = plan(head_to_head(FeatureBuilder(Inputs(spark, hand_dir), opts, 2004, 2018).summary(), 2004, 2018, opts.corrected))
    assert not re.search("Exchange|Sort|Aggregate", found[:found.index("Generate explode")])


def test_pair_partitions_follow_from_the_history(spark, hand_dir, monkeypatch):
    def records():
        builder = FeatureBuilder(Inputs(spark, hand_dir), CORRECTED, 2004, 2018)
        return builder.history.count(), head_to_head(builder.summary(), 2004, 2018, True)

    whole = sorted(records()[1].collect())
    monkeypatch.setattr(groups, "ROWS_PER_PARTITION", 1)
    rows, found = records()
    assert found.rdd.getNumPartitions() == max(rows, spark.sparkContext.defaultParallelism)
    assert sorted(found.collect()) == whole


def test_version_partitions_follow_from_the_records(spark, monkeypatch):
    records = [(game, version, f"{game}-{version}") for game in range(20) for version in range(5)]
    df = spark.createDataFrame(records * 2, "GameID long, LoadedAt int, Score string")
    monkeypatch.setattr(groups, "ROWS_PER_PARTITION", 4)
    found = groups.latest_version(df, ["GameID"], "LoadedAt", ["Score"])
    assert found.rdd.getNumPartitions() == 50
    assert sorted(r.Score for r in found.collect()) == sorted(f"{game}-4" for game in range(20))


def test_feature_partitions_follow_from_the_matchups(spark, hand_dir, monkeypatch):
    """Profiles that are too large to broadcast must not leave each task a growing share of the matchups."""
    builder = FeatureBuilder(Inputs(spark, hand_dir), CORRECTED, 2018, 2018)
    four = submission_matchups(builder.inputs, 2018)
    matchups = four.crossJoin(spark.range(10))
    whole = sorted(builder.raw_features(matchups).collect())
    monkeypatch.setattr(groups, "ROWS_PER_PARTITION", 1)
    dealt = builder.raw_features(matchups)
    assert len(re.findall(r"hashpartitioning\(target_season#\w+, TeamID[12]#\w+, 40\), REPARTITION_BY_NUM", plan(dealt))) == 4
    assert len(whole) == 40 and sorted(dealt.collect()) == whole


@pytest.mark.parametrize("ranks", [ingest.distinct_ranks, ingest.full_rank_ordinals])
def test_rank_partitions_follow_from_the_rows(spark, monkeypatch, ranks):
    rows = [(2018, day, "AAA", 1000 + team, 351 - team) for day in range(10) for team in range(20)]
    ordinals = spark.createDataFrame(rows * 2, "Season int, RankingDayNum int, SystemName string, TeamID long, OrdinalRank int")
    monkeypatch.setattr(ingest, "RANKS_PER_PARTITION", 4)
    found = ranks(ordinals)
    assert found.rdd.getNumPartitions() == 100
    assert sorted(map(tuple, found.select(ordinals.columns).collect())) == sorted(rows)


@pytest.mark.parametrize("job", [reports.team_rank_trajectory, feature_jobs.consensus_rank_job])
def test_ranks_are_shuffled_once(spark, hand_dir, job):
    assert len(re.findall(r"Exchange hashpartitioning\(Season", plan(job(spark, hand_dir)))) == 1
