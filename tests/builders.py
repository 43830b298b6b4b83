"""Small input tables built by the tests, written as Parquet folders the jobs can read."""

from __future__ import annotations

import datetime as dt
import os

from bracketeer.schemas import BOX_COUNTS, columns, struct_type

# Box scores shared by every hand-built game; only FGM varies.
W_BOX = dict(FGA=58, FGM3=7, FGA3=18, FTM=15, FTA=20, OR=11, DR=25, Ast=16, TO=12, Stl=7, Blk=4, PF=17)
L_BOX = dict(FGA=60, FGM3=6, FGA3=21, FTM=11, FTA=16, OR=12, DR=21, Ast=11, TO=14, Stl=5, Blk=2, PF=19)
A, B, C, D = 1101, 1102, 1103, 1104


def game(gid, season, day, w, l_, wfgm, lfgm, loaded=None, **over):
    row = {"GameID": gid, "Season": season, "DayNum": day, "WTeamID": w, "LTeamID": l_, "WLoc": "N",
           "NumOT": 0, "LoadedAt": loaded or dt.datetime(season, 1, 1) + dt.timedelta(days=day)}
    for c in BOX_COUNTS:
        row["W" + c] = wfgm if c == "FGM" else W_BOX[c]
        row["L" + c] = lfgm if c == "FGM" else L_BOX[c]
    row["WScore"] = 2 * row["WFGM"] + row["WFGM3"] + row["WFTM"]
    row["LScore"] = 2 * row["LFGM"] + row["LFGM3"] + row["LFTM"]
    row.update(over)
    return row


def hand_case():
    """The worked example: four teams, six games over 2015-2017, seeds for 2015-2018."""
    regular = [game(1, 2015, 10, A, B, 28, 24), game(2, 2016, 20, C, A, 30, 23), game(3, 2017, 30, B, A, 27, 25),
               game(4, 2017, 40, A, B, 31, 22), game(6, 2017, 50, A, D, 35, 20)]
    tourney = [game(5, 2017, 136, B, C, 29, 26)]
    seeds = []
    for season in range(2015, 2019):
        seeds += [(season, "W01", A), (season, "X02", B)]
        if season != 2016:
            seeds.append((season, "Y03", C))
    seeds.append((2018, "Z04", D))
    return {
        "regular_games": regular, "tourney_games": tourney,
        "seeds": [dict(Season=s, Seed=c, TeamID=t) for s, c, t in seeds],
        "teams": [dict(TeamID=t, TeamName=f"T{t}", FirstD1Season=2003, LastD1Season=2018) for t in (A, B, C, D)],
        "ordinals": [dict(Season=2018, RankingDayNum=d, SystemName="AAA", TeamID=t, OrdinalRank=r)
                     for d in (30, 60) for t, r in ((A, 5), (B, 10), (C, 20), (D, 351))],
        "submission": [dict(ID=f"2018_{x}_{y}", Pred=0.5) for x, y in ((A, B), (A, C), (A, D), (B, C))],
        "seasons": [dict(Season=s, DayZero=dt.date(s - 1, 11, 1), RegionW="W", RegionX="X", RegionY="Y",
                         RegionZ="Z") for s in range(2003, 2019)],
    }


def write_tables(spark, folder: str, tables: dict) -> str:
    """Write each table as ``<folder>/<name>.parquet`` with the fixed schema."""
    for name, rows in tables.items():
        cols = columns(name)
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, struct_type(name)).coalesce(1).write.mode("overwrite") \
            .parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
