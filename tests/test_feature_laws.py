"""Laws that hold between feature tables, whatever the games."""

import os

import numpy as np
import pytest
from builders import hand_case, write_tables

from bracketeer.plans import feature_jobs as fj
from bracketeer.plans.features import FEATURES
from bracketeer.plans.ingest import clean_games, upsert_game_corrections
from bracketeer.plans.inputs import Inputs


def sorted_rows(df, columns):
    return df.select(*columns).toPandas().sort_values(list(columns)).reset_index(drop=True)


@pytest.fixture(scope="module")
def training(spark, small_dir):
    return fj.walk_forward_training_set(spark, small_dir).toPandas()


def test_all_seasons_hold_the_same_rows_for_the_last_ones(spark, small_dir, training):
    rows = fj.all_seasons_training_set(spark, small_dir).toPandas()
    assert rows.target_season.min() < training.target_season.min()
    columns = ["target_season", *FEATURES]
    same = rows[rows.target_season >= training.target_season.min()]
    a, b = (t[columns].round(9).sort_values(columns).to_numpy(float) for t in (same, training))
    assert a.shape == b.shape and np.allclose(a, b, atol=1e-8, equal_nan=True)


def test_ranges_and_scaled_features_follow_from_the_training_set(spark, small_dir, training):
    ranges = {r.Feature: (r.MinValue, r.MaxValue) for r in fj.feature_ranges(spark, small_dir).collect()}
    scaled = fj.scale_features(spark, small_dir).toPandas()
    assert list(ranges) == list(FEATURES) and len(scaled) == len(training)
    for name in FEATURES:
        low, high = training[name].min(), training[name].max()
        assert ranges[name] == pytest.approx((low, high))
        want = (training[name] - low) / (high - low) if high - low > 1e-9 else training[name] * 0
        assert np.allclose(np.sort(scaled[name]), np.sort(want), atol=1e-9, equal_nan=True)


def test_tournament_history_is_that_without_regular_games(spark, tmp_path):
    tables = hand_case()
    whole = write_tables(spark, str(tmp_path / "whole"), tables)
    bare = write_tables(spark, str(tmp_path / "bare"), tables | {"regular_games": []})
    got, want = (sorted_rows(df, df.columns) for df in (fj.tourney_only_history(spark, whole), fj.matchup_features(spark, bare)))
    assert len(got) == len(tables["submission"]) and got.equals(want)
    assert not got.equals(sorted_rows(fj.matchup_features(spark, whole), got.columns))


def test_merged_corrections_equal_a_fresh_ingest(spark, data_root, tmp_path):
    odd = os.path.join(data_root, "odd")
    base = odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")
    fresh = clean_games(Inputs(spark, base))
    merged = upsert_game_corrections(spark, base, cutoff="2012-01-01 00:00:00", out=str(tmp_path / "games")).select(fresh.columns)
    assert fresh.count() == merged.count() > 0
    assert fresh.exceptAll(merged).count() == merged.exceptAll(fresh).count() == 0
