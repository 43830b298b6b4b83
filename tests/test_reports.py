"""Reports on crafted rows and approximate aggregates against exact answers."""

import datetime as dt
import os

import pytest
from builders import A, B, C, D, game, hand_case, write_tables
from oracle import duck
from pyspark.sql import functions as F

from bracketeer.plans import approx, feature_jobs, quality, reports
from bracketeer.plans.ingest import clean_games, full_rank_ordinals
from bracketeer.plans.inputs import Inputs


@pytest.fixture(scope="module")
def crafted(spark, tmp_path_factory):
    t = hand_case()
    day0 = dt.datetime(2016, 11, 1)  # DayZero of season 2017 in the built seasons table
    t["regular_games"] = [
        game(10, 2017, 3, A, B, 28, 24, loaded=day0 + dt.timedelta(days=10)),                      # on time
        game(11, 2017, 3, A, C, 28, 24, loaded=day0 + dt.timedelta(days=10, microseconds=1)),      # late by 1 us
        game(12, 2017, 4, B, C, 28, 24, WScore=99, loaded=day0 + dt.timedelta(days=5)),            # score_W
        game(13, 2017, 5, C, A, 28, 24, LFGM=70, WLoc="h", loaded=day0 + dt.timedelta(days=6)),    # made_L, venue
        game(14, 2017, 6, A, D, 28, 24, WAst=None, loaded=day0 + dt.timedelta(days=7)),            # null_W
        game(15, 2017, 7, B, D, 0, 24, WFGA=0, WFGM3=0, WFTM=0, WScore=0, LScore=-1,
             loaded=day0 + dt.timedelta(days=8)),                                                  # zero_W (score kept)
        game(16, 2017, 8, B, A, 28, 24, loaded=day0 + dt.timedelta(days=9)),
        game(16, 2017, 8, B, A, 28, 24, loaded=day0 + dt.timedelta(days=9)),                       # exact repeat
        game(16, 2017, 8, B, A, 28, 24, WAst=3, loaded=day0 + dt.timedelta(days=30)),              # late correction
    ]
    t["tourney_games"] = []
    return write_tables(spark, str(tmp_path_factory.mktemp("crafted")), t)


def test_box_score_consistency(spark, crafted):
    got = {r.GameID: list(r.Issues) for r in quality.box_score_consistency(spark, crafted).collect()}
    assert got[12] == ["score_W"]
    assert got[13] == ["made_L", "score_L", "venue"]
    assert got[14] == ["null_W"]
    assert "zero_W" in got[15]
    assert 10 not in got and 11 not in got and 16 not in got


def test_late_arrivals_boundary(spark, crafted):
    got = {(r.GameID, r.DelayDays) for r in quality.late_game_arrivals(spark, crafted).collect()}
    assert (11, 7) in got and not any(g == 10 for g, _ in got)
    assert (16, 22) in got  # the correction is late, its on-time first version is not
    assert len([g for g, _ in got if g == 16]) == 1


def test_duplicate_report(spark, crafted):
    (r,) = quality.duplicate_game_report(spark, crafted).collect()
    assert (r.GameID, r.Records, r.Versions, r.ExactRepeats, list(r.Changed)) == (16, 3, 2, 1, ["WAst"])


def test_team_records_laws(spark, small_dir):
    rec = reports.team_season_records(spark, small_dir)
    bad = rec.where("Wins + Losses <> Games").count()
    per_season = rec.groupBy("Season").agg({"Wins": "sum", "Losses": "sum"}).collect()
    assert bad == 0 and all(r["sum(Wins)"] == r["sum(Losses)"] for r in per_season)


def test_approx_distinct_opponents_within_five_percent(spark, small_dir):
    got = {(r.Season, r.TeamID): (r.Games, r.Opponents) for r in approx.approx_distinct_opponents(spark, small_dir).collect()}
    exact = reports.team_lines(reports.clean_games(reports.Inputs(spark, small_dir))) \
        .groupBy("Season", "TeamID").agg({"OppID": "count"}).collect()
    opp = reports.team_lines(reports.clean_games(reports.Inputs(spark, small_dir))) \
        .select("Season", "TeamID", "OppID").distinct().groupBy("Season", "TeamID").count().collect()
    distinct = {(r.Season, r.TeamID): r["count"] for r in opp}
    for r in exact:
        g, o = got[(r.Season, r.TeamID)]
        assert g == r["count(OppID)"]
        assert abs(o - distinct[(r.Season, r.TeamID)]) <= 0.05 * distinct[(r.Season, r.TeamID)]


def test_approx_median_rank_rule(spark, small_dir):
    got = approx.approx_median_consensus_rank(spark, small_dir).toPandas()
    ranks = duck(small_dir, """
        WITH k AS (SELECT SystemName FROM ordinals GROUP BY 1 HAVING max(OrdinalRank) = 351)
        SELECT DISTINCT Season, RankingDayNum, SystemName, TeamID, OrdinalRank FROM ordinals
        WHERE SystemName IN (SELECT SystemName FROM k)""")
    groups = ranks.groupby(["Season", "TeamID"])["OrdinalRank"]
    for row in got.itertuples():
        vals = groups.get_group((row.Season, row.TeamID)).to_numpy()
        n, v = len(vals), row.MedianRank
        assert row.Ranks == n and v in vals
        assert (vals < v).sum() <= 0.51 * n + 1 and (vals <= v).sum() >= 0.49 * n


def test_approx_metric_quantiles_rule(spark, small_dir):
    from bracketeer.functions.metrics import add_box_score_metrics
    from bracketeer.plans.history import history_of

    got = {r.Season: r for r in approx.approx_metric_quantiles(spark, small_dir).collect()}
    h = add_box_score_metrics(history_of(reports.Inputs(spark, small_dir)), ["Pts", "PIE"]) \
        .select("Season", "Team1_Pts", "Team1_PIE").toPandas()
    for season, grp in h.groupby("Season"):
        r = got[season]
        assert r.Rows == len(grp)
        for name, col in (("Pts", "Team1_Pts"), ("PIE", "Team1_PIE")):
            vals = grp[col].dropna().to_numpy()
            n = len(vals)
            for q in (0.1, 0.5, 0.9):
                v = getattr(r, f"{name}_p{int(q * 100)}")
                assert v in vals
                assert (vals < v).sum() <= (q + 0.01) * n + 1 and (vals <= v).sum() >= (q - 0.01) * n


def test_distinct_opponents_are_within_five_percent(spark, data_root):
    base = os.path.join(data_root, "sf0.1")
    exact = reports.team_lines(clean_games(Inputs(spark, base))).groupBy("Season", "TeamID").agg(
        F.count_distinct("OppID").alias("Exact"))
    both = approx.approx_distinct_opponents(spark, base).join(exact, ["Season", "TeamID"])
    assert both.where("abs(Opponents - Exact) > 0.05 * Exact").count() == 0 and both.count() > 1000


def test_weighted_consensus_keeps_rows_and_uses_earlier_seasons_only(spark, small_dir):
    plain = {(r.Season, r.TeamID): r for r in feature_jobs.consensus_rank_job(spark, small_dir).collect()}
    got = {(r.Season, r.TeamID): r for r in reports.rank_weighted_consensus(spark, small_dir).collect()}
    assert {k: r.Ranks for k, r in got.items()} == {k: r.Ranks for k, r in plain.items()}
    first = min(s for s, _ in got)  # no tournament before it, so all systems weigh the same
    assert all(abs(r.OrdinalRank - plain[k].OrdinalRank) < 1e-9 for k, r in got.items() if k[0] == first)
    last, calls = max(s for s, _ in got), {}
    for r in reports.rank_as_of(spark, small_dir).where("WRank != LRank").collect():
        if r.Season < last:
            calls.setdefault(r.SystemName, []).append(r.WRank < r.LRank)
    total = {}
    for r in full_rank_ordinals(Inputs(spark, small_dir).ordinals).where(F.col("Season") == last).collect():
        own = calls.get(r.SystemName, [True, False])
        weight = sum(own) / len(own)
        a, b = total.get(r.TeamID, (0, 0))
        total[r.TeamID] = a + weight * r.OrdinalRank, b + weight
    assert total and all(abs(got[last, t].OrdinalRank - a / b) < 1e-9 for t, (a, b) in total.items() if b)
