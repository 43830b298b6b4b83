import pytest
from pyspark.sql import functions as F

from bracketeer.functions.codes import clean_venue, matchup_id_parts, seed_parts
from bracketeer.functions.metrics import add_box_score_metrics


@pytest.mark.parametrize("code,expected", [
    ("W01", ("W01", "W", 1, False)), ("X16a", ("X16a", "X", 16, True)), (" x7", ("X07", "X", 7, False)),
    ("w16B", ("W16b", "W", 16, True)), ("Z1", ("Z01", "Z", 1, False)), ("Y07 ", ("Y07", "Y", 7, False)),
    ("Wxx", None), ("", None), ("??", None), ("R07", None), ("X1 6", None), ("X00", None), ("X17", None),
    ("W", None), ("X016", None),
])
def test_seed_codes(spark, code, expected):
    p = seed_parts(F.col("c"))
    row = spark.createDataFrame([(code,)], "c string").select(
        p["Seed"], p["Region"], p["SeedNum"], p["PlayIn"]).collect()[0]
    assert (tuple(row) if row[0] is not None else None) == expected
    if expected is None:
        assert all(v is None for v in row)


@pytest.mark.parametrize("raw,expected", [
    ("2018_1101_1102", ("2018_1101_1102", 2018, 1101, 1102)), ("2018_1101_1102 ", ("2018_1101_1102", 2018, 1101, 1102)),
    ("2018_1101", None), ("2018-1101-1102", None), ("2018_1101_1102_0", None), ("", None),
])
def test_matchup_ids(spark, raw, expected):
    p = matchup_id_parts(F.col("c"))
    row = spark.createDataFrame([(raw,)], "c string").select(
        *[p[k].alias(k) for k in ("ID", "ok", "Season", "TeamID1", "TeamID2")]).collect()[0]
    if expected is None:
        assert row["ok"] is False and row["Season"] is None
    else:
        assert (row["ID"], row["Season"], row["TeamID1"], row["TeamID2"]) == expected


@pytest.mark.parametrize("raw,expected", [("H", "H"), ("h", "H"), (" A", "A"), ("N ", "N"), ("Home", "H"),
                                          ("x", None), (None, None), ("", None)])
def test_venue(spark, raw, expected):
    assert spark.createDataFrame([(raw,)], "c string").select(clean_venue(F.col("c"))).collect()[0][0] == expected


def _row(spark, one: dict, two: dict):
    cols = {f"Team1_{k}": v for k, v in one.items()} | {f"Team2_{k}": v for k, v in two.items()}
    names = sorted(cols)
    df = spark.createDataFrame([tuple(cols[n] for n in names)], ", ".join(f"{n} int" for n in names))
    return add_box_score_metrics(df).collect()[0]


W1 = dict(FGM=28, FGA=58, FGM3=7, FGA3=18, FTM=15, FTA=20, OR=11, DR=25, Ast=16, TO=12, Stl=7, Blk=4, PF=17)
L1 = dict(FGM=24, FGA=60, FGM3=6, FGA3=21, FTM=11, FTA=16, OR=12, DR=21, Ast=11, TO=14, Stl=5, Blk=2, PF=19)


def test_metrics_of_worked_game(spark):
    r = _row(spark, W1, L1)
    expected = {  # winner as Team1, values worked by hand
        "Team1_Pts": 78, "Team2_Pts": 65, "Pos1": 65.6832, "Pos2": 65.6832,
        "Team1_OffRtg": 118.751827, "Team2_OffRtg": 98.959856, "Team1_DefRtg": 98.959856,
        "Team1_NetRtg": 19.791971, "Team2_NetRtg": -19.791971, "Team1_AstR": 16.877637, "Team2_AstR": 11.951326,
        "Team1_TOR": 12.658228, "Team2_TOR": 15.210778, "Team1_TSP": 58.383234, "Team2_TSP": 48.478520,
        "Team1_eFGP": 0.543103, "Team2_eFGP": 0.45, "Team1_FTAR": 0.344828, "Team2_FTAR": 0.266667,
        "Team1_ORP": 0.34375, "Team2_ORP": 0.324324, "Team1_DRP": 0.675676, "Team2_DRP": 0.65625,
        "Team1_RP": 0.521739, "Team2_RP": 0.478261, "Team1_PIE": 0.665072, "Team2_PIE": 0.334928,
    }
    for k, v in expected.items():
        assert r[k] == pytest.approx(v, abs=1e-6), k


def test_zero_and_null_denominators(spark):
    zero = dict(W1, FGA=0, FGM=0, FGM3=0)
    r = _row(spark, zero, L1)
    assert r["Team1_eFGP"] is None and r["Team1_FTAR"] is None
    r = _row(spark, dict(W1, PF=None), L1)
    assert r["Team1_PIE"] is None and r["Team2_PIE"] is None and r["Team1_Pts"] == 78
