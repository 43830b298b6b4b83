"""Head-to-head records, team profiles, consensus ranks and the 18 model features.

Every target season is computed in one plan, with no loop over seasons:

1. History is aggregated once per (pair, Season): row count, wins, and the
   pair's first row of that season in history order (a struct ``min``, which
   merges across partial aggregates).
2. Running totals over a pair's few seasons merge the summaries: counts and
   wins add up, and the first row of all seasons so far is the ``min`` of the
   per-season first rows, because the order starts with Block and Season.
3. Each (pair, Season) is then repeated for the target seasons up to the pair's
   next one.  So a target season gets its row as it is, and repeated rows are
   neither sorted nor shuffled.

Profiles and ranks are aggregated per (target, team), so no stage ever holds
more than one key's pre-aggregated rows, and no window or loop runs over game
rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bracketeer.functions.metrics import add_box_score_metrics, metric_name
from bracketeer.operators.groups import dealt_by, fill_with_group_mean, first_by_order
from bracketeer.options import Options
from bracketeer.plans.history import ORDER_FIELDS, history_of, order_key
from bracketeer.plans.ingest import full_rank_ordinals, parse_matchups, seed_numbers
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import FEATURES, IMPUTED

# Recent-form windows: suffix -> number of seasons before the target.
WINDOWS = {"_last": 1, "_mean2": 2}


def expand_to_targets(df: DataFrame, first_target: int, last_target: int) -> DataFrame:
    """Repeat each per-Season row for every target season after it (within range)."""
    start = F.greatest(F.col("Season") + 1, F.lit(first_target))
    return (df.where(F.col("Season") < F.lit(last_target))
            .withColumn("target_season", F.explode(F.sequence(start, F.lit(last_target)))))


def pair_season_summary(history: DataFrame, metrics: Sequence[str], first_year: int, rows: int) -> DataFrame:
    """Per (TeamID1, TeamID2, Season): rows, wins and the first row (order key,
    Result and both sides' metric values).

    All seasons of a pair are in one partition.  ``rows`` is the size of the
    history, from which the number of partitions follows.
    """
    h = add_box_score_metrics(history.where(F.col("Season") >= first_year), list(metrics))
    payload = ["Result"] + [metric_name(s, m) for s in (1, 2) for m in metrics]
    h = dealt_by(h.select("TeamID1", "TeamID2", *ORDER_FIELDS, *payload), rows, "TeamID1", "TeamID2")
    return h.groupBy("TeamID1", "TeamID2", "Season").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Result").alias("wins"),
        first_by_order(order_key(), payload).alias("first"))


def head_to_head(summary: DataFrame, first_target: int, last_target: int, corrected: bool = False) -> DataFrame:
    """Per (target_season, TeamID1, TeamID2) with earlier meetings: Games,
    Result_mean, Result_last and ``F``, the pair's first earlier history row.

    ``Result_last`` is the result of the pair's first meeting of the season
    before the target (classic) or the mean over that season (corrected),
    falling back to ``Result_mean`` when they did not meet that season.
    """
    pair = Window.partitionBy("TeamID1", "TeamID2").orderBy("Season")
    so_far = pair.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    season = F.try_divide("wins", "n") if corrected else F.col("first.Result")
    known = summary.where(F.col("Season") < F.lit(last_target)).select(
        "TeamID1", "TeamID2", "Season", F.sum("n").over(so_far).alias("Games"), F.sum("wins").over(so_far).alias("_wins"),
        F.min("first").over(so_far).alias("F"), season.alias("_season"),
        F.greatest(F.col("Season") + 1, F.lit(first_target)).alias("_from"),
        F.coalesce(F.lead("Season").over(pair), F.lit(last_target)).alias("_to"))
    mean = F.try_divide("_wins", "Games")
    return known.where("_from <= _to").withColumn("target_season", F.explode(F.sequence("_from", "_to"))).select(
        "target_season", "TeamID1", "TeamID2", "Games", mean.alias("Result_mean"), "F",
        F.coalesce(F.when(F.col("Season") == F.col("target_season") - 1, F.col("_season")), mean).alias("Result_last"))


def side_profiles(h2h: DataFrame, side: int, metrics: Sequence[str],
                  windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """Classic profiles of one side from the first row ``F`` of each pair.

    Per (target_season, team on ``side``): Rows (pairs), ``m_mean`` over the
    pairs' first rows (NULLs skipped), and for each window the value on the
    team's first such row within the last k seasons (a NULL there is kept).
    """
    vals = {m: F.col(f"F.{metric_name(side, m)}") for m in metrics}
    aggs = [F.count(F.lit(1)).alias("Rows")] + [F.avg(v).alias(f"{m}_mean") for m, v in vals.items()]
    for suffix, k in windows.items():
        recent = F.col("F.o.Season") >= F.col("target_season") - k
        aggs.append(first_by_order(F.col("F.o"), [v.alias(m) for m, v in vals.items()], recent).alias(f"_w{suffix}"))
    g = h2h.groupBy("target_season", F.col(f"TeamID{side}").alias("TeamID")).agg(*aggs)
    cols = [F.col("target_season"), F.col("TeamID"), F.col("Rows")]
    for m in metrics:
        cols.append(F.col(f"{m}_mean"))
        for suffix in windows:
            cols.append(F.col(f"_w{suffix}.{m}").alias(f"{m}{suffix}"))
    return g.select(*cols)


def corrected_profiles(history: DataFrame, metrics: Sequence[str], first_year: int, first_target: int,
                       last_target: int, windows: Mapping[str, int] = WINDOWS) -> DataFrame:
    """Profiles over all of a team's games: per (target_season, TeamID) the mean
    of each metric over all earlier seasons and over each recent window."""
    h = add_box_score_metrics(history.where(F.col("Season") >= first_year), list(metrics))
    aggs = [F.count(F.lit(1)).alias("rows")]
    for m in metrics:
        v = F.col(metric_name(1, m))
        aggs += [F.sum(v).alias(f"s_{m}"), F.count(v).alias(f"c_{m}")]
    per = h.groupBy(F.col("TeamID1").alias("TeamID"), "Season").agg(*aggs)
    e = expand_to_targets(per, first_target, last_target)
    out = [F.sum("rows").alias("Rows")]
    for m in metrics:
        out.append(F.try_divide(F.sum(f"s_{m}"), F.sum(f"c_{m}")).alias(f"{m}_mean"))
        for suffix, k in windows.items():
            recent = F.col("Season") >= F.col("target_season") - k
            out.append(F.try_divide(F.sum(F.when(recent, F.col(f"s_{m}"))),
                                    F.sum(F.when(recent, F.col(f"c_{m}")))).alias(f"{m}{suffix}"))
    return e.groupBy("target_season", "TeamID").agg(*out)


def consensus_rank(full_ranks: DataFrame) -> DataFrame:
    """Per (Season, TeamID): mean rank over all kept rows and the row count."""
    return full_ranks.groupBy("Season", "TeamID").agg(
        F.avg(F.col("OrdinalRank").cast("double")).alias("OrdinalRank"), F.count(F.lit(1)).alias("Ranks"))


def _side_columns(profile: DataFrame, side: int, metrics: Sequence[str], windows: Mapping[str, int]) -> DataFrame:
    cols = [F.col("target_season"), F.col("TeamID").alias(f"TeamID{side}")]
    for m in metrics:
        for suffix in ["_mean", *windows]:
            cols.append(F.col(f"{m}{suffix}").alias(f"Team{side}_{m}{suffix}"))
    return profile.select(*cols)


def _rank_columns(ranks: DataFrame, side: int) -> DataFrame:
    return ranks.select(F.col("Season").alias("target_season"), F.col("TeamID").alias(f"TeamID{side}"),
                        F.col("OrdinalRank").alias(f"Team{side}_OrdinalRank"))


class FeatureBuilder:
    """Shared pieces for every target season in ``[first_target, last_target]``.

    ``history`` defaults to the preset's history of ``inputs``; the pieces are
    lazy DataFrames, so only what a query uses is computed.
    """

    def __init__(self, inputs: Inputs, opts: Options, first_target: int, last_target: int,
                 history: DataFrame | None = None, metrics: Sequence[str] | None = None,
                 windows: Mapping[str, int] = WINDOWS):
        self.inputs, self.opts = inputs, opts
        self.first_target, self.last_target = first_target, last_target
        self.metrics = list(metrics or opts.metrics)
        self.windows = dict(windows)
        self._history = history
        self._cache: dict[str, DataFrame] = {}

    def _shared(self, name: str, build) -> DataFrame:
        """Build a piece several branches read, and checkpoint it once.

        Column pruning makes each branch's copy of the plan differ, so Spark
        cannot reuse their shuffles; a checkpoint in the shared folder is
        computed once and also cuts the lineage.
        """
        if name not in self._cache:
            self._cache[name] = build().checkpoint(eager=True)
        return self._cache[name]

    @property
    def history(self) -> DataFrame:
        return self._shared("history", lambda: self._history if self._history is not None
                            else history_of(self.inputs, self.opts))

    def summary(self) -> DataFrame:
        # The corrected profiles come from all games, not from each pair's first one.
        metrics = [] if self.opts.corrected else self.metrics
        return pair_season_summary(self.history, metrics, self.opts.first_year, self.history.count())

    def head_to_head(self) -> DataFrame:
        return self._shared("h2h", lambda: head_to_head(self.summary(), self.first_target, self.last_target,
                                                        self.opts.corrected))

    def profiles(self, h2h: DataFrame | None = None) -> dict[int, DataFrame]:
        if self.opts.corrected:
            p = corrected_profiles(self.history, self.metrics, self.opts.first_year,
                                   self.first_target, self.last_target, self.windows)
            return {1: p, 2: p}
        h2h = h2h if h2h is not None else self.head_to_head()
        return {s: side_profiles(h2h, s, self.metrics, self.windows) for s in (1, 2)}

    def rank_plan(self) -> DataFrame:
        """Consensus ranks of the target seasons only.  Systems are still judged
        on all seasons; the season filter reaches the Parquet scan of the ranks."""
        full = full_rank_ordinals(self.inputs.ordinals, self.opts.full_rank)
        return consensus_rank(full.where(F.col("Season").between(self.first_target, self.last_target)))

    def ranks(self) -> DataFrame:
        return self._shared("ranks", self.rank_plan)

    def raw_features(self, matchups: DataFrame) -> DataFrame:
        """Features before gap filling for rows with ``target_season``,
        ``TeamID1``, ``TeamID2``, ``Team1_Seed`` and ``Team2_Seed``; other
        columns pass through."""
        h2h = self.head_to_head()
        # Pairs grow with the games and are repeated for each target season: too many to send whole to every task.
        pair = ["target_season", "TeamID1", "TeamID2"]
        hh = dealt_by(h2h.select(*pair, "Result_last", "Result_mean"), h2h.count(), *pair).hint("merge")
        out = matchups.join(hh, pair, "left").withColumns({
            "Result_last": F.coalesce(F.col("Result_last"), F.lit(self.opts.prior)),
            "Result_mean": F.coalesce(F.col("Result_mean"), F.lit(self.opts.prior)),
        })
        profiles = self.profiles(h2h)
        ranks, rows = self.ranks(), matchups.count()
        for side in (1, 2):
            prof = _side_columns(profiles[side], side, self.metrics, self.windows)
            key = ["target_season", f"TeamID{side}"]
            if not self.opts.corrected:
                # Ranks ride on the profile: a ranked team without history loses its rank.
                prof = prof.join(_rank_columns(ranks, side), key, "left")
            # Too large to broadcast, profiles are joined by sorting: then each task gets a fixed share of the matchups.
            out = out.join(dealt_by(prof, rows, *key), key, "left")
            if self.opts.corrected:
                out = out.join(dealt_by(_rank_columns(ranks, side), rows, *key), key, "left")
        return out.withColumns({
            "Team1_Seed": F.col("Team1_Seed").cast("double"),
            "Team2_Seed": F.col("Team2_Seed").cast("double"),
        })

    def features(self, matchups: DataFrame, group: Sequence[str] = ("target_season",)) -> DataFrame:
        """Features with profile and rank gaps filled by their mean within ``group``.

        The raw features are checkpointed first: the group means and the
        fill both read them, and the checkpoint keeps the feature plan from
        running twice (and survives the loss of an executor).
        """
        raw = self.raw_features(matchups).checkpoint(eager=True)
        return fill_with_group_mean(raw, list(group), [c for c in IMPUTED if c in raw.columns])


    def feature_sets(self, sets: Mapping[str, DataFrame], with_gaps: Sequence[str] = ()) -> dict[str, DataFrame]:
        """Features of several matchup sets from one shared plan.

        The sets are stacked with a ``_set`` tag, their raw features are
        computed and checkpointed once, and gaps are filled per set and
        target season, exactly as :meth:`features` would for each set alone.
        Sets named in ``with_gaps`` keep theirs.
        """
        stacked = None
        for name, rows in sets.items():
            tagged = rows.withColumn("_set", F.lit(name))
            stacked = tagged if stacked is None else stacked.unionByName(tagged, allowMissingColumns=True)
        raw = self.raw_features(stacked).checkpoint(eager=True)
        filled = fill_with_group_mean(raw, ["_set", "target_season"], [c for c in IMPUTED if c in raw.columns])
        return {name: (raw if name in with_gaps else filled).where(F.col("_set") == name).select(*[c for c in rows.columns if c in filled.columns],
                                                                 *[c for c in filled.columns if c not in rows.columns
                                                                   and c != "_set"])
                for name, rows in sets.items()}


# ---------------------------------------------------------------- matchup sets

def history_matchups(history: DataFrame, first_season: int, last_season: int,
                     blocks: Sequence[int] | None = None) -> DataFrame:
    """History rows of the given seasons as matchups of their own season."""
    h = history.where(F.col("Season").between(first_season, last_season))
    if blocks is not None:
        h = h.where(F.col("Block").isin(*blocks))
    return h.select("GameID", "Block", F.col("Season").alias("target_season"), "DayNum", "WTeamID", "LTeamID",
                    "TeamID1", "TeamID2", "Team1_Seed", "Team2_Seed", "Result")


def matchup_rows(matchups: DataFrame, inputs: Inputs, target: int) -> DataFrame:
    """The well-formed IDs of ``matchups`` as matchups of the target season, with both seeds."""
    return parse_matchups(matchups, seed_numbers(inputs.seeds)).withColumn("target_season", F.lit(target))


def submission_matchups(inputs: Inputs, target: int) -> DataFrame:
    return matchup_rows(inputs.submission, inputs, target)


TRAINING_COLUMNS = ["GameID", "Block", "target_season", *FEATURES, "Result"]
PREDICTION_COLUMNS = ["ID", *FEATURES]


def training_set(builder: FeatureBuilder, first_target: int, last_target: int, keep_order: bool = False) -> DataFrame:
    """Walk-forward training rows: every history row of the target seasons
    with features from earlier seasons only, gaps filled per target season."""
    rows = builder.features(history_matchups(builder.history, first_target, last_target))
    extra = ["DayNum", "WTeamID", "LTeamID"] if keep_order else []
    return rows.select(*TRAINING_COLUMNS, *extra)


def matchup_features_for(builder: FeatureBuilder, target: int) -> DataFrame:
    return builder.features(submission_matchups(builder.inputs, target)).select(*PREDICTION_COLUMNS)
