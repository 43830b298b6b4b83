"""Jobs against independent DuckDB formulations over the same tables (with repeats and nulls)."""

import os

import pytest
from oracle import diff

from bracketeer.plans import  quality


@pytest.fixture(scope="module")
def odd_dir(data_root):
    odd = os.path.join(data_root, "odd")
    return odd if os.path.isdir(odd) else os.path.join(data_root, "sf0.001")


def test_duplicate_report_counts(spark, odd_dir):
    from oracle import duck
    got = quality.duplicate_game_report(spark, odd_dir).select("GameID", "Records", "Versions", "ExactRepeats")
    exp = duck(odd_dir, """
        WITH raw AS (SELECT * FROM tourney_games UNION ALL SELECT * FROM regular_games)
        SELECT GameID, count(*) AS Records, count(DISTINCT LoadedAt) AS Versions,
               count(*) - count(DISTINCT LoadedAt) AS ExactRepeats FROM raw GROUP BY 1 HAVING count(*) > 1""")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, exp.itertuples(index=False, name=None)))
