"""Seeded games and the labelled two-view game history.

Every kept game becomes two rows: the winner's view (``Block`` 0 for a
tournament game, 2 for a regular one, ``Result`` 1.0) and the loser's view
(``Block`` 1 or 3, ``Result`` 0.0).  Both views come out of one pass over the
games with ``inline(array(winner_view, loser_view))``.

The ``classic`` preset follows the established rules: the loser's seed is
attached with an inner join (games with an unseeded loser vanish) and the
loser view has no ``Team1_PF``.  The ``corrected`` preset keeps every game and
maps ``LPF`` on the loser view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bracketeer.operators.groups import dealt_by
from bracketeer.options import Options
from bracketeer.plans.ingest import current_games, seed_numbers
from bracketeer.plans.inputs import Inputs
from bracketeer.schemas import BOX_COUNTS

HISTORY_COLUMNS = (
    ["GameID", "Season", "DayNum", "Block", "TeamID1", "TeamID2", "Team1_Seed", "Team2_Seed",
     "Team1_Score", "Team2_Score"]
    + [f"Team1_{c}" for c in BOX_COUNTS] + [f"Team2_{c}" for c in BOX_COUNTS] + ["Result"]
)
# The history row order: tournament before regular, winner views before
# loser views, then oldest first.
ORDER_FIELDS = ["Block", "Season", "DayNum", "WTeamID", "LTeamID", "GameID"]


def attach_seeds(games: DataFrame, seed_nums: DataFrame, kind: str, opts: Options = Options(),
                 unseeded_winner: int | None = None, rows: int = 0) -> DataFrame:
    """Append ``WSeed`` and ``LSeed`` (seed numbers that Season).

    The loser's seed is an inner join in the classic preset, a left join
    when corrected.  Regular-season gaps take ``unseeded_winner`` (default:
    the default seed); tournament gaps stay NULL.  ``rows`` is about the number
    of games, from which the number of partitions follows.
    """
    ws = seed_nums.select("Season", F.col("TeamID").alias("WTeamID"), F.col("SeedNum").alias("WSeed"))
    ls = seed_nums.select("Season", F.col("TeamID").alias("LTeamID"), F.col("SeedNum").alias("LSeed"))
    out = games.join(dealt_by(ws, rows, "Season", "WTeamID"), ["Season", "WTeamID"], "left").join(
        dealt_by(ls, rows, "Season", "LTeamID"), ["Season", "LTeamID"], "left" if opts.corrected else "inner")
    if kind == "regular":
        fill = F.lit(opts.default_seed if unseeded_winner is None else unseeded_winner)
        out = out.withColumn("WSeed", F.coalesce("WSeed", fill)).withColumn("LSeed", F.coalesce("LSeed", fill))
    return out


def _views(block_win: int, opts: Options, counts: Sequence[str]) -> F.Column:
    def view(me: str, opp: str, block: int, result: float) -> F.Column:
        fields = [F.lit(block).alias("Block"),
                  F.col(f"{me}TeamID").alias("TeamID1"), F.col(f"{opp}TeamID").alias("TeamID2"),
                  F.col(f"{me}Seed").alias("Team1_Seed"), F.col(f"{opp}Seed").alias("Team2_Seed"),
                  F.col(f"{me}Score").alias("Team1_Score"), F.col(f"{opp}Score").alias("Team2_Score")]
        for c in counts:
            v = F.col(me + c)
            if me == "L" and c == "PF" and not opts.corrected:
                # Classic rule: the loser view carries no Team1_PF (LPF is not mapped).
                v = F.lit(None).cast("int")
            fields.append(v.alias(f"Team1_{c}"))
        for c in counts:
            fields.append(F.col(opp + c).alias(f"Team2_{c}"))
        fields.append(F.lit(result).alias("Result"))
        return F.struct(*fields)

    return F.array(view("W", "L", block_win, 1.0), view("L", "W", block_win + 1, 0.0))


def two_views(seeded: DataFrame, block_win: int, opts: Options, counts: Sequence[str] = BOX_COUNTS) -> DataFrame:
    keep = ["GameID", "Season", "DayNum", "WTeamID", "LTeamID"]
    return seeded.select(*keep, F.inline(_views(block_win, opts, counts)))


def build_history(tourney_current: DataFrame, regular_current: DataFrame, seed_nums: DataFrame,
                  opts: Options = Options(), counts: Sequence[str] = BOX_COUNTS, rows: int = 0) -> DataFrame:
    """History rows of both kinds: ``HISTORY_COLUMNS`` plus ``WTeamID``/``LTeamID``
    (the game's winner and loser, for ordering).  Of the box score only ``counts``.
    ``rows`` is about the number of regular games."""
    t = two_views(attach_seeds(tourney_current, seed_nums, "tourney", opts), 0, opts, counts)
    r = two_views(attach_seeds(regular_current, seed_nums, "regular", opts, rows=rows), 2, opts, counts)
    left_out = {f"Team{side}_{c}" for side in (1, 2) for c in BOX_COUNTS if c not in counts}
    cols = [c for c in HISTORY_COLUMNS if c not in left_out] + ["WTeamID", "LTeamID"]
    return t.select(*cols).unionByName(r.select(*cols))


def history_of(inputs: Inputs, opts: Options = Options(), counts: Sequence[str] = BOX_COUNTS) -> DataFrame:
    """The history of the current games; box counts other than ``counts`` are not read."""
    columns = ["GameID", "Season", "DayNum"] + [f"{side}{c}" for side in "WL" for c in ("TeamID", "Score", *counts)]
    return build_history(current_games(inputs.tourney_games, columns), current_games(inputs.regular_games, columns),
                         seed_numbers(inputs.seeds), opts, counts, inputs.regular_games.count())


def order_key() -> F.Column:
    """The history row order as one comparable struct (unique per row)."""
    return F.struct(*[F.col(c) for c in ORDER_FIELDS])
