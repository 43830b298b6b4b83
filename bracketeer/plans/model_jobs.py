"""Model jobs: scoring, backtests, penalty search, calibration; each takes (spark, base_dir).

Training rows come from the walk-forward training set; test rows of a
held-out season are the two views of its tournament games with features
built from earlier seasons only.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.options import CORRECTED, Options
from bracketeer.plans.features import (
    PREDICTION_COLUMNS,
    TRAINING_COLUMNS,
    FeatureBuilder,
    history_matchups,
    matchup_features_for,
    matchup_rows,
    training_set,
)
from bracketeer.plans.ingest import malformed_matchups, unreadable_seeds
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.model import (
    FittedModel,
    accuracy_expr,
    coefficients,
    fit_matchup_model,
    folds_for,
    log_loss_expr,
    predict,
)
from bracketeer.schemas import FEATURES
from bracketeer.session import run_path
from bracketeer.sources.tables import write_predictions_csv

FIRST_BACKTEST = 2008
LAST_BACKTEST = 2017

T, R = TypeVar("T"), TypeVar("R")


def _builder(spark: SparkSession, base_dir: str, opts: Options, first: int, last: int) -> FeatureBuilder:
    return FeatureBuilder(Inputs(spark, base_dir), opts, first, last)


TRAIN_ORDER = ["DayNum", "WTeamID", "LTeamID"]


def _train_rows(builder: FeatureBuilder, opts: Options) -> DataFrame:
    return training_set(builder, *opts.train_seasons, keep_order=True)


def fit(spark: SparkSession, base_dir: str, opts: Options = Options()) -> FittedModel:
    """Fit on the walk-forward seasons."""
    return fit_matchup_model(_train_rows(_builder(spark, base_dir, opts, *opts.train_seasons), opts), opts)


def fit_and_rows(spark: SparkSession, base_dir: str, opts: Options,
                 matchups: DataFrame | None = None) -> tuple[FittedModel, DataFrame]:
    """Fit on the walk-forward seasons; also return the prediction rows, built in the same plan.

    They are those of the IDs in ``matchups``, by default the submission list."""
    first, last = opts.train_seasons
    b = _builder(spark, base_dir, opts, first, opts.predict_year)
    sets = b.feature_sets({"train": history_matchups(b.history, first, last),
                           "predict": matchup_rows(b.inputs.submission if matchups is None else matchups, b.inputs, opts.predict_year)},
                          with_gaps=["predict"] if opts.corrected else [])
    train = sets["train"].select(*TRAINING_COLUMNS, *TRAIN_ORDER)
    return fit_matchup_model(train, opts), sets["predict"].select(*PREDICTION_COLUMNS)


# ---------------------------------------------------------------- scoring

def score_matchups(spark: SparkSession, base_dir: str, opts: Options = Options(),
                   out: str | None = None) -> DataFrame:
    """Train on the walk-forward seasons and score every listed matchup.

    Writes ``ID,Pred`` as CSV with a header into a new folder per run, with
    the malformed IDs and unreadable seed codes beside it, and returns the
    scored rows.  With ``opts.predict_year`` before the competition year this
    is a validation run instead; see :func:`backtest`.
    """
    if opts.is_validation:
        return backtest(spark, base_dir, opts.predict_year, opts)
    out = out or run_path(spark, f"predictions_{opts.preset}")
    inputs = Inputs(spark, base_dir)
    malformed_matchups(inputs.submission).write.parquet(f"{out}_malformed_ids")
    unreadable_seeds(inputs.seeds).write.parquet(f"{out}_unreadable_seeds")
    fitted, rows = fit_and_rows(spark, base_dir, opts)
    scored = predict(fitted, rows, opts).select("ID", F.col("P1").alias("Pred")).checkpoint()
    write_predictions_csv(scored, out)
    return scored


def score_tournament_matchups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The chance that the first team wins, for every listed matchup."""
    return score_matchups(spark, base_dir, Options())


def score_matchups_corrected(spark: SparkSession, base_dir: str) -> DataFrame:
    """As :func:`score_tournament_matchups` by the corrected rules; no prediction depends on another."""
    return score_matchups(spark, base_dir, CORRECTED)


def prediction_preview(spark: SparkSession, base_dir: str) -> DataFrame:
    """The first twenty scored matchups in ID order."""
    return score_tournament_matchups(spark, base_dir).orderBy("ID").limit(20)


def fit_model_job(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Coefficient per scaled feature plus the intercept and the chosen C; the model is saved for scoring."""
    fitted = fit(spark, base_dir, opts)
    fitted.save(run_path(spark, f"model_{opts.preset}"))
    return coefficients(fitted, spark)


def penalty_search_job(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Mean fold accuracy of each candidate C and the chosen one."""
    train = _train_rows(_builder(spark, base_dir, opts, *opts.train_seasons), opts)
    fitted = fit_matchup_model(train, opts, cv_only=True)
    return spark.createDataFrame(
        [(float(C), float(acc), C == fitted.C) for C, acc in fitted.cv],
        "C double, MeanAccuracy double, Chosen boolean")


def stratified_folds_job(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Fold (0-4) of every training row."""
    return folds_for(_train_rows(_builder(spark, base_dir, opts, *opts.train_seasons), opts), opts).select("GameID", "Block", "Fold")


# ---------------------------------------------------------------- backtests

class Backtester:
    """Walk-forward backtests sharing one feature plan.

    Training rows for every target season and the test rows of every
    held-out season are built once and checkpointed; each experiment then
    filters its seasons, scales, searches C and fits.
    """

    def __init__(self, spark: SparkSession, base_dir: str, opts: Options, first_target: int,
                 first_test: int, last_test: int):
        self.spark, self.opts = spark, opts
        b = _builder(spark, base_dir, opts, first_target, last_test)
        # Test rows: both views of each tournament game, gaps filled over the test rows of that season.
        sets = b.feature_sets({
            "train": history_matchups(b.history, first_target, last_test - 1),
            "test": history_matchups(b.history, first_test, last_test, blocks=[0, 1])},
            with_gaps=["test"] if opts.corrected else [])
        self.train_all = sets["train"].select(*TRAINING_COLUMNS, *TRAIN_ORDER).checkpoint(eager=True)
        self.tests = sets["test"].checkpoint(eager=True)

    def fit(self, held_out: int, first_train: int) -> FittedModel:
        train = self.train_all.where(F.col("target_season").between(first_train, held_out - 1))
        return fit_matchup_model(train, self.opts)

    def run(self, held_out: int, first_train: int) -> DataFrame:
        fitted = self.fit(held_out, first_train)
        test = self.tests.where(F.col("target_season") == held_out)
        return predict(fitted, test, self.opts).withColumn("Season", F.lit(held_out)) \
            .withColumn("TrainRows", F.lit(fitted.train_rows))


def _default_first(v: int, opts: Options) -> int:
    return v - 1 - opts.train_offset


def backtest_predictions(spark: SparkSession, base_dir: str, held_out: int = 2017,
                         opts: Options = Options()) -> DataFrame:
    first = _default_first(held_out, opts)
    return Backtester(spark, base_dir, opts, first, held_out, held_out).run(held_out, first)


def backtest(spark: SparkSession, base_dir: str, held_out: int = 2017, opts: Options = Options()) -> DataFrame:
    """Log loss on both views of the held-out season's tournament games."""
    return backtest_predictions(spark, base_dir, held_out, opts).agg(
        F.lit(held_out).alias("Season"), F.count(F.lit(1)).alias("Rows"), log_loss_expr().alias("LogLoss"))


def backtest_tournament_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest(spark, base_dir, 2017)


def heldout_accuracy(spark: SparkSession, base_dir: str, held_out: int = 2017) -> DataFrame:
    return backtest_predictions(spark, base_dir, held_out).agg(
        F.lit(held_out).alias("Season"), F.count(F.lit(1)).alias("Rows"), accuracy_expr().alias("Accuracy"))


def backtest_prediction_preview(spark: SparkSession, base_dir: str, held_out: int = 2017) -> DataFrame:
    """Rows 2-20 of the held-out predictions in game order, with both class probabilities."""
    p = backtest_predictions(spark, base_dir, held_out)
    ordered = p.orderBy("Block", "DayNum", "WTeamID", "LTeamID", "GameID")
    return ordered.offset(1).limit(19).select("GameID", "Block", "Result", "P0", "P1")


def _concurrently(runs: list[T], one: Callable[[T], R], opts: Options) -> list[R]:
    """Several model fits at once."""
    with ThreadPoolExecutor(max_workers=opts.parallelism) as pool:
        return list(pool.map(one, runs))


def _walk_forward(spark: SparkSession, base_dir: str, opts: Options, last: int) -> tuple[Backtester, list[tuple[int, int]]]:
    """The backtester, and each season up to ``last`` with the first season of its training window."""
    first_target = opts.first_year + 1
    bt = Backtester(spark, base_dir, opts, first_target, FIRST_BACKTEST, last)
    return bt, [(v, max(first_target, _default_first(v, opts))) for v in range(FIRST_BACKTEST, last + 1)]


def walk_forward_predictions(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Predictions for both views of every tournament game, each season's from a model of earlier seasons."""
    bt, runs = _walk_forward(spark, base_dir, opts, LAST_BACKTEST)
    return reduce(DataFrame.unionByName, _concurrently(runs, lambda run: bt.run(*run).checkpoint(), opts))


def walk_forward_backtest_all_seasons(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Log loss and accuracy of every tournament season, each trained on earlier seasons only."""
    seasons = spark.range(FIRST_BACKTEST, LAST_BACKTEST + 1).select(F.col("id").cast("int").alias("Season"))
    scored = walk_forward_predictions(spark, base_dir, opts).groupBy("Season").agg(
        F.count(F.lit(1)).alias("Rows"), log_loss_expr().alias("LogLoss"), accuracy_expr().alias("Accuracy"))
    return seasons.join(scored, "Season", "left").select("Season", F.coalesce("Rows", F.lit(0)).alias("Rows"), "LogLoss", "Accuracy")


def calibration_table(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Per probability band: rows, mean prediction and observed win rate of all backtest rows."""
    band = F.least(F.floor(F.col("P1") * 10), F.lit(9)).cast("int")
    return walk_forward_predictions(spark, base_dir, opts).groupBy(band.alias("Band")).agg(
        F.count(F.lit(1)).alias("Rows"), F.avg("P1").alias("MeanPred"), F.avg("Result").alias("WinRate"))


def training_window_sweep(spark: SparkSession, base_dir: str, held_out: int = 2017,
                          opts: Options = Options()) -> DataFrame:
    """Held-out log loss for training windows of 1 to 13 seasons."""
    first_target = opts.first_year + 1
    bt = Backtester(spark, base_dir, opts, first_target, held_out, held_out)

    def one(k: int) -> tuple:
        fitted = bt.fit(held_out, held_out - k)
        return k, held_out - k, fitted.train_rows, predict(fitted, bt.tests, opts).agg(log_loss_expr()).first()[0]

    return spark.createDataFrame(_concurrently(list(range(1, held_out - first_target + 1)), one, opts),
                                 "Seasons int, FirstSeason int, Rows long, LogLoss double")


def feature_importance_by_season(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """The model's coefficients refit for every season, and each feature's share of their total size."""
    bt, runs = _walk_forward(spark, base_dir, opts, opts.predict_year)

    def one(run: tuple[int, int]) -> list[tuple]:
        fitted = bt.fit(*run)
        weights = [0.0] * len(FEATURES) if fitted.model is None else fitted.model.coefficients.toArray().tolist()
        size = sum(map(abs, weights))
        return [(run[0], f, w, abs(w) / size if size else None, fitted.C, fitted.train_rows) for f, w in zip(FEATURES, weights)]

    return spark.createDataFrame([row for rows in _concurrently(runs, one, opts) for row in rows],
                                 "Season int, Feature string, Coefficient double, Importance double, C double, Rows long")


def feature_drift_train_vs_predict(spark: SparkSession, base_dir: str, opts: Options = Options()) -> DataFrame:
    """Mean, minimum and maximum of each feature in the training and prediction sets."""
    first, last = opts.train_seasons
    b = _builder(spark, base_dir, opts, first, opts.predict_year)
    train = training_set(b, first, last)
    pred = matchup_features_for(b, opts.predict_year)

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        aggs = df.agg(*[F.struct(F.avg(c).alias("a"), F.min(c).alias("mn"), F.max(c).alias("mx")).alias(c)
                        for c in FEATURES])
        return aggs.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("Feature"), F.col(f"{c}.a").alias(f"{prefix}Mean"),
                     F.col(f"{c}.mn").cast("double").alias(f"{prefix}Min"),
                     F.col(f"{c}.mx").cast("double").alias(f"{prefix}Max")) for c in FEATURES])))

    return stats(train, "Train").join(stats(pred, "Predict"), "Feature")
