"""Readers bind columns by name; the prediction CSV round-trips exactly."""

import os

from builders import hand_case, write_tables

from bracketeer.plans.inputs import Inputs
from bracketeer.sources.tables import read_csv_table, write_predictions_csv


def test_csv_columns_bind_by_name(spark, tmp_path):
    path = str(tmp_path / "seeds.csv")
    with open(path, "w") as f:
        # Columns deliberately out of order, plus an extra one.
        f.write("TeamID,Extra,Seed,Season\n1101,x,W01,2018\n1102,y,X16a,2018\n")
    rows = sorted(read_csv_table(spark, path, "seeds").collect())
    assert [tuple(r) for r in rows] == [(2018, "W01", 1101), (2018, "X16a", 1102)]


def test_prediction_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame([("2018_1101_1102", 0.25), ("2018_1101_1103", 0.123456789012345678)],
                               "ID string, Pred double")
    out = write_predictions_csv(df, str(tmp_path / "pred"))
    back = read_csv_table(spark, out, "submission")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))


def test_inputs_take_another_rankings_path(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "main"), hand_case())
    other = hand_case()
    other["ordinals"] = other["ordinals"][:2]
    alt = write_tables(spark, str(tmp_path / "alt"), {"ordinals": other["ordinals"]})
    inputs = Inputs(spark, folder, paths={"ordinals": os.path.join(alt, "ordinals.parquet")})
    assert inputs.ordinals.count() == 2 and Inputs(spark, folder).ordinals.count() == 8
