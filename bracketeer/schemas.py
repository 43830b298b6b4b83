"""Fixed schemas of the raw input tables, bound by column name."""

from __future__ import annotations

from pyspark.sql import types as T

# The 13 box-score counts recorded per team and game, in feed order.
BOX_COUNTS = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]

GAME_FIELDS = (
    [("GameID", T.LongType()), ("Season", T.IntegerType()), ("DayNum", T.IntegerType()),
     ("WTeamID", T.LongType()), ("WScore", T.IntegerType()),
     ("LTeamID", T.LongType()), ("LScore", T.IntegerType()),
     ("WLoc", T.StringType()), ("NumOT", T.IntegerType())]
    + [("W" + c, T.IntegerType()) for c in BOX_COUNTS]
    + [("L" + c, T.IntegerType()) for c in BOX_COUNTS]
    + [("LoadedAt", T.TimestampType())]
)

SCHEMAS: dict[str, list[tuple[str, T.DataType]]] = {
    "seasons": [("Season", T.IntegerType()), ("DayZero", T.DateType()),
                ("RegionW", T.StringType()), ("RegionX", T.StringType()),
                ("RegionY", T.StringType()), ("RegionZ", T.StringType())],
    "teams": [("TeamID", T.LongType()), ("TeamName", T.StringType()),
              ("FirstD1Season", T.IntegerType()), ("LastD1Season", T.IntegerType())],
    "seeds": [("Season", T.IntegerType()), ("Seed", T.StringType()), ("TeamID", T.LongType())],
    "regular_games": GAME_FIELDS,
    "tourney_games": GAME_FIELDS,
    "ordinals": [("Season", T.IntegerType()), ("RankingDayNum", T.IntegerType()),
                 ("SystemName", T.StringType()), ("TeamID", T.LongType()),
                 ("OrdinalRank", T.IntegerType())],
    "schedule": [("BracketID", T.LongType()), ("Season", T.IntegerType()), ("DayNum", T.IntegerType()),
                 ("Round", T.IntegerType()), ("GameNum", T.IntegerType()),
                 ("TeamID1", T.LongType()), ("TeamID2", T.LongType())],
    "submission": [("ID", T.StringType()), ("Pred", T.DoubleType())],
}


def struct_type(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in SCHEMAS[name]])


def columns(name: str) -> list[str]:
    return [c for c, _ in SCHEMAS[name]]


# The clean games table: raw game columns plus the source kind.
CLEAN_GAME_COLUMNS = [c for c, _ in GAME_FIELDS] + ["Kind"]

# Model features, in the order the model sees them.
FEATURES = [
    "Team1_Seed", "Team2_Seed", "Result_last", "Result_mean",
    "Team1_Pts_mean", "Team1_PIE_mean", "Team1_Pts_last", "Team1_PIE_last",
    "Team1_Pts_mean2", "Team1_PIE_mean2", "Team1_OrdinalRank",
    "Team2_Pts_mean", "Team2_PIE_mean", "Team2_Pts_last", "Team2_PIE_last",
    "Team2_Pts_mean2", "Team2_PIE_mean2", "Team2_OrdinalRank",
]
# The 14 profile and rank features whose gaps are filled with a season mean.
IMPUTED = FEATURES[4:]
