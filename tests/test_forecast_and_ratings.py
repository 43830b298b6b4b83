"""Tournament forecasts and opponent-adjusted ratings against direct computations."""

import numpy as np
import pytest
from bracketeer.plans.ingest import clean_regular_games
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.ratings import opponent_adjusted_ratings


def test_ratings_match_least_squares(spark, small_dir):
    games = clean_regular_games(Inputs(spark, small_dir)).select("Season", "WTeamID", "LTeamID", "WScore", "LScore").toPandas()
    got = opponent_adjusted_ratings(spark, small_dir).toPandas().set_index(["Season", "TeamID"]).sort_index()
    assert len(got) == sum(len(np.union1d(g.WTeamID, g.LTeamID)) for _, g in games.groupby("Season"))
    for season, g in games.groupby("Season"):
        teams = np.union1d(g.WTeamID, g.LTeamID)
        design = (g.WTeamID.to_numpy()[:, None] == teams).astype(float) - (g.LTeamID.to_numpy()[:, None] == teams)
        # The shortest solution is the one whose linked groups sum to zero.
        exact = np.linalg.lstsq(design, (g.WScore - g.LScore).to_numpy(float), rcond=None)[0]
        own = got.loc[season]
        assert np.abs(own.Rating.to_numpy() - exact).max() < 1e-6
        assert np.abs(own.AvgMargin + own.ScheduleStrength - own.Rating).max() < 1e-6
        assert (own.Games.to_numpy() == np.abs(design).sum(0)).all()
