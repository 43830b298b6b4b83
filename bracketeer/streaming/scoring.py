"""Scoring matchups as they arrive, with a model that is fitted once and saved."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bracketeer.options import CORRECTED, Options
from bracketeer.plans.features import FeatureBuilder, matchup_rows
from bracketeer.plans.ingest import malformed_matchups
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.model import FittedModel, predict
from bracketeer.plans.model_jobs import fit
from bracketeer.sources.upsert import matching_paths, read_partitions, write_partitions
from bracketeer.streaming.jobs import feed_of, run_available, state_folder

SCORES = "ID string, Pred double, Batch long"


def saved_model(spark: SparkSession, base_dir: str, folder: str, opts: Options) -> FittedModel:
    """The model saved below ``folder``; fitted and saved first if there is none."""
    if not (found := matching_paths(spark, f"{folder}/*/inputs/_SUCCESS")):
        fit(spark, base_dir, opts).save(f"{folder}/{uuid.uuid4().hex}")
        found = matching_paths(spark, f"{folder}/*/inputs/_SUCCESS")
    return FittedModel.load(spark, min(found).removesuffix("/inputs/_SUCCESS"))


class MatchupScorer:
    """Appends the scores of each batch to ``<root>/scores`` and malformed IDs to ``<root>/malformed_ids``.

    Rows are stored by batch, so one that runs again after a stop replaces
    its own rows.
    """

    def __init__(self, root: str, model: FittedModel, builder: FeatureBuilder, opts: Options):
        self.root, self.model, self.builder, self.opts = root, model, builder, opts

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long").alias("Batch")
        write_partitions(malformed_matchups(batch).select("RawID", number), f"{self.root}/malformed_ids", "Batch")
        rows = self.builder.raw_features(matchup_rows(batch, self.builder.inputs, self.opts.predict_year))
        scored = predict(self.model, rows, self.opts).select("ID", F.col("P1").alias("Pred"), number)
        write_partitions(scored, f"{self.root}/scores", "Batch")

    def scores(self, spark: SparkSession) -> DataFrame:
        return read_partitions(spark, f"{self.root}/scores", SCORES).drop("Batch")


def stream_score_matchups(spark: SparkSession, base_dir: str, max_files: int | None = None, opts: Options = CORRECTED) -> DataFrame:
    """The chance that the first team wins, for every matchup that has arrived."""
    root = state_folder(spark, "score_matchups", base_dir)
    model = saved_model(spark, base_dir, f"{root}/models", opts)
    builder = FeatureBuilder(Inputs(spark, base_dir), opts, opts.predict_year, opts.predict_year)
    job = MatchupScorer(root, model, builder, opts)
    run_available(feed_of(spark, base_dir, "submission").read(spark, "submission", max_files), job.handle, f"{root}/_checkpoints/matchups")
    return job.scores(spark)
