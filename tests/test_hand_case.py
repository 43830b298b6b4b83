"""The worked example: expected values derived by hand from the job's rules."""

import pytest
from pyspark.sql import functions as F

from builders import A, B, C, D, hand_case, write_tables

from bracketeer.options import CORRECTED, Options
from bracketeer.plans.features import FeatureBuilder, matchup_features_for
from bracketeer.plans.history import history_of
from bracketeer.plans.inputs import Inputs

OPTS = Options(first_year=2015)


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    folder = write_tables(spark, str(tmp_path_factory.mktemp("hand")), hand_case())
    return Inputs(spark, folder)


def _ordered(hist):
    rows = hist.orderBy("Block", "Season", "DayNum", "WTeamID", "LTeamID", "GameID").collect()
    return [(r.TeamID1, r.TeamID2, r.GameID) for r in rows]


def test_history_rows_and_order(inputs):
    hist = history_of(inputs, OPTS)
    assert _ordered(hist) == [(B, C, 5), (C, B, 5), (A, B, 1), (C, A, 2), (B, A, 3), (A, B, 4),
                              (B, A, 1), (A, C, 2), (A, B, 3), (B, A, 4)]
    seeds = {(r.GameID, r.Block): (r.Team1_Seed, r.Team2_Seed) for r in hist.collect()}
    assert seeds[(2, 2)] == (8, 1)  # C unseeded in 2016: default seed on a regular game
    assert all(r.Team1_PF is None for r in hist.where("Block % 2 = 1").collect())


def test_corrected_history_keeps_every_game(inputs):
    hist = history_of(inputs, CORRECTED)
    assert hist.count() == 12
    assert hist.where("Block % 2 = 1 AND Team1_PF IS NULL").count() == 0


def test_head_to_head(inputs):
    h = FeatureBuilder(inputs, OPTS, 2018, 2018).head_to_head()
    got = {(r.TeamID1, r.TeamID2): (r.Result_mean, r.Result_last) for r in h.collect()}
    assert got[(A, B)] == pytest.approx((2 / 3, 1.0))
    assert got[(B, A)] == pytest.approx((1 / 3, 1.0))
    assert got[(A, C)] == pytest.approx((0.0, 0.0))
    assert got[(B, C)] == pytest.approx((1.0, 1.0))
    assert (A, D) not in got


def test_first_row_per_pair(inputs):
    h = FeatureBuilder(inputs, OPTS, 2018, 2018).head_to_head()
    firsts = {(r.TeamID1, r.TeamID2): r.F.o.GameID for r in h.collect()}
    assert firsts == {(B, C): 5, (C, B): 5, (A, B): 1, (C, A): 2, (B, A): 3, (A, C): 2}


N = None
PROFILES = {  # (side, team): Pts_mean, Pts_mean2, Pts_last, PIE_mean, PIE_mean2, PIE_last
    (1, A): (70.5, 63, N, 0.665072, N, N), (1, B): (78, 80, 80, 0.637565, 0.638767, 0.638767),
    (1, C): (75.5, 69, 69, 0.702326, N, N), (2, A): (65, 63, 67, 0.330655, 0.297674, 0.363636),
    (2, B): (72.5, 80, 80, 0.334928, N, N), (2, C): (75.5, 69, 69, 0.361233, 0.361233, 0.361233),
}


def test_profiles(inputs):
    p = FeatureBuilder(inputs, OPTS, 2018, 2018).profiles()
    for side in (1, 2):
        got = {r.TeamID: r for r in p[side].collect()}
        assert D not in got
        for (s, team), exp in PROFILES.items():
            if s != side:
                continue
            r = got[team]
            vals = (r.Pts_mean, r.Pts_mean2, r.Pts_last, r.PIE_mean, r.PIE_mean2, r.PIE_last)
            for v, e in zip(vals, exp):
                assert (v is None) if e is None else v == pytest.approx(e, abs=1e-6), (side, team, vals)


def test_matchup_features(inputs):
    f = {r.ID: r for r in matchup_features_for(FeatureBuilder(inputs, OPTS, 2018, 2018), 2018).collect()}
    ad = f[f"2018_{A}_{D}"]
    assert (ad.Result_mean, ad.Result_last) == (0.5, 0.5)
    # D has no profile, so its rank is lost and takes the mean Team2 rank over the
    # other output rows: B (10), C (20) and C (20).
    assert ad.Team2_OrdinalRank == pytest.approx((10 + 20 + 20) / 3)
    assert ad.Team2_Seed == 4.0
    # A has no side-1 pick from 2017; the only output row with one is B-C (80).
    assert ad.Team1_Pts_last == 80.0


def test_corrected_ranks_reach_teams_without_history(inputs):
    b = FeatureBuilder(inputs, CORRECTED.with_(first_year=2015), 2018, 2018)
    f = {r.ID: r for r in matchup_features_for(b, 2018).collect()}
    assert f[f"2018_{A}_{D}"].Team2_OrdinalRank == 351.0


def test_features_ignore_later_games(spark, inputs, tmp_path):
    """Adding games in the target season leaves that season's features unchanged."""
    tables = hand_case()
    from builders import game
    tables["regular_games"] = tables["regular_games"] + [game(99, 2018, 5, D, A, 40, 20)]
    other = Inputs(spark, write_tables(spark, str(tmp_path), tables))
    a = matchup_features_for(FeatureBuilder(inputs, OPTS, 2018, 2018), 2018).orderBy("ID").collect()
    b = matchup_features_for(FeatureBuilder(other, OPTS, 2018, 2018), 2018).orderBy("ID").collect()
    assert a == b
