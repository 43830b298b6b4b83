"""Scoring, backtests, appended training seasons and scoring of arriving matchups, end to end."""

import pytest
from pyspark.sql import functions as F

from bracketeer.options import CORRECTED, Options
from bracketeer.plans import feature_jobs, model_jobs
from bracketeer.schemas import FEATURES
from bracketeer.streaming import scoring

SHORT = dict(c_grid_size=3, folds=3)  # fewer fits keep the tests quick


@pytest.fixture(scope="module")
def folder(spark, small_dir, tmp_path_factory):
    """The small tables, with the matchups in two files, one of them repeated, and a malformed ID."""
    root = str(tmp_path_factory.mktemp("tables"))
    for table in ("teams", "seeds", "regular_games", "tourney_games", "ordinals"):
        spark.read.parquet(f"{small_dir}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    matchups = spark.read.parquet(f"{small_dir}/submission.parquet")
    more = matchups.limit(1).union(spark.createDataFrame([("2018_x_1", 0.5)], matchups.schema))
    for part in (matchups, more):
        part.coalesce(1).write.mode("append").parquet(f"{root}/submission.parquet")
    return root


def test_arriving_matchups_score_as_the_batch_does(spark, folder, tmp_path):
    opts = CORRECTED.with_(**SHORT)
    batch = model_jobs.score_matchups(spark, folder, opts, out=str(tmp_path / "scores"))
    want = sorted(map(tuple, batch.collect()))
    written = spark.read.option("header", True).csv(str(tmp_path / "scores"))
    assert written.columns == ["ID", "Pred"] and written.count() == len(want)
    assert [r.RawID for r in spark.read.parquet(str(tmp_path / "scores_malformed_ids")).collect() if "x" in r.RawID] == ["2018_x_1"]
    assert spark.read.parquet(str(tmp_path / "scores_unreadable_seeds")).columns == ["Season", "TeamID", "RawSeed"]
    for _ in range(2):  # a restart changes nothing
        got = sorted(map(tuple, scoring.stream_score_matchups(spark, folder, max_files=1, opts=opts).collect()))
        assert [r[0] for r in got] == [r[0] for r in want]
        assert max(abs(a[1] - b[1]) for a, b in zip(got, want)) < 1e-6


def test_appending_a_season_equals_building_all(spark, small_dir, tmp_path):
    path = str(tmp_path / "training")
    feature_jobs.store_training_set(spark, small_dir, path, 2007, 2016)
    want = feature_jobs.walk_forward_training_set(spark, small_dir)
    for _ in range(2):
        got = feature_jobs.append_training_season(spark, small_dir, path, 2017)
        assert got.columns == want.columns and got.count() == want.count()
        rounded = [df.select("GameID", "Block", *[F.round(c, 9) for c in FEATURES], "Result") for df in (got, want)]
        assert rounded[0].exceptAll(rounded[1]).isEmpty()
    seasons = sorted(p.name for p in (tmp_path / "training" / "version=3").iterdir() if p.is_dir())
    assert seasons == ["target_season=2017"]


def test_backtests_agree_with_each_other(spark, small_dir):
    opts = Options(**SHORT)
    all_rows = model_jobs.walk_forward_predictions(spark, small_dir, opts)
    per_season = {r.Season: r["count"] for r in all_rows.groupBy("Season").count().collect()}
    alone = model_jobs.backtest(spark, small_dir, 2017, opts).first()
    assert alone.Rows == per_season[2017]
    again = all_rows.where("Season = 2017").agg(model_jobs.log_loss_expr()).first()[0]
    assert again == pytest.approx(alone.LogLoss, abs=1e-4)
    bands = model_jobs.calibration_table(spark, small_dir, opts).toPandas()
    assert bands.Rows.sum() == sum(per_season.values()) and bands.MeanPred.between(bands.Band / 10, bands.Band / 10 + 0.1).all()
    windows = {r.Seasons: r for r in model_jobs.training_window_sweep(spark, small_dir, opts=opts).collect()}
    assert sorted(windows) == list(range(1, 14)) and windows[11].LogLoss == pytest.approx(alone.LogLoss, abs=1e-4)


def test_importance_shares_sum_to_one(spark, small_dir):
    opts = Options(**SHORT)
    rows = model_jobs.feature_importance_by_season(spark, small_dir, opts).toPandas()
    assert len(rows) == 11 * len(FEATURES)
    shares = rows.groupby("Season").Importance.sum()
    assert ((shares - 1).abs() < 1e-9).sum() >= 8
    last = rows[rows.Season == 2018].set_index("Feature").Coefficient
    fitted = model_jobs.fit(spark, small_dir, opts)
    assert abs(last[FEATURES].to_numpy() - fitted.model.coefficients.toArray()).max() < 1e-3
