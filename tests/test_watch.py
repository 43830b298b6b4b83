"""Watching jobs: any batches, stops and arrival order give what a plain query over all records gives."""

import os
from collections import Counter

import pytest
from builders import A, C
from pyspark.sql import functions as F

from bracketeer.operators.changes import table_changes
from bracketeer.plans.check_sql import CLEAN_GAMES
from bracketeer.plans.ingest import clean_games
from bracketeer.plans.inputs import Inputs
from bracketeer.plans.quality import late_game_arrivals

TABLES = ("regular_games", "tourney_games", "ordinals")

# Every system's latest rank in the week before a game, one correlated look-up per game and side.
UPSETS = f"""
WITH {CLEAN_GAMES.strip()},
systems AS (SELECT DISTINCT Season, SystemName FROM ordinals),
ranked AS (
  SELECT g.GameID, g.Season, g.DayNum, g.WTeamID, g.LTeamID,
    (SELECT max_by(OrdinalRank, RankingDayNum) FROM ordinals o WHERE o.Season = g.Season AND o.SystemName = s.SystemName AND o.TeamID = g.WTeamID
       AND RankingDayNum BETWEEN g.DayNum - 7 AND g.DayNum - 1) AS w,
    (SELECT max_by(OrdinalRank, RankingDayNum) FROM ordinals o WHERE o.Season = g.Season AND o.SystemName = s.SystemName AND o.TeamID = g.LTeamID
       AND RankingDayNum BETWEEN g.DayNum - 7 AND g.DayNum - 1) AS l
  FROM clean_games g JOIN systems s ON s.Season = g.Season)
SELECT GameID, Season, DayNum, WTeamID, LTeamID, count(*) FILTER (w <> l) AS Systems, count(*) FILTER (w > l) AS Wrong
FROM ranked GROUP BY ALL HAVING 2 * Wrong > Systems
"""


@pytest.fixture(scope="module")
def fed(spark, small_dir, tmp_path_factory):
    """A data folder that gets the records of a few seasons in four parts; parts 0 and 1 are there at first."""
    folder, inputs = str(tmp_path_factory.mktemp("fed")), Inputs(spark, small_dir)
    for name in ("teams", "seasons"):
        getattr(inputs, name).write.parquet(os.path.join(folder, f"{name}.parquet"))
    rows = {name: getattr(inputs, name).where("Season >= 2017").withColumn("_part", F.pmod(F.xxhash64("TeamID" if name == "ordinals" else "GameID"), F.lit(4)))
            for name in TABLES}

    def deliver(*parts):
        for name in TABLES:
            for part in parts:
                rows[name].where(F.col("_part") == part).drop("_part").coalesce(1).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))

    deliver(0, 1)
    return folder, deliver


def test_changes_turn_one_version_into_the_other(spark):
    old = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c"), (3, "c")], "id int, name string")
    new = spark.createDataFrame([(1, "a"), (2, None), (3, "d"), (4, None)], "id int, name string")
    change = Counter(map(tuple, table_changes(old, new).collect()))
    assert change == Counter({("removed", 1, "a"): 1, ("removed", 3, "c"): 2, ("added", 3, "d"): 1, ("added", 4, None): 1})
    swap = {"removed": "added", "added": "removed"}
    assert Counter((swap[c], *row) for c, *row in map(tuple, table_changes(new, old).collect())) == change
    assert table_changes(old, old).count() == 0
