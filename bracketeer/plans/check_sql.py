"""DuckDB SQL stating what the jobs return, used to check them.

Each constant is a self-contained query over views named after the input
tables.  The formulations are deliberately naive (per-target cross joins and
window ``row_number`` picks) so they check the aggregated Spark plans by a
different route.  Doubles are computed as DOUBLE on both sides.
"""

from __future__ import annotations

BOX = ["FGM", "FGA", "FGM3", "FGA3", "FTM", "FTA", "OR", "DR", "Ast", "TO", "Stl", "Blk", "PF"]
ORDER = "Block, Season, DayNum, WTeamID, LTeamID, GameID"


def _q(c: str) -> str:
    return f'"{c}"'


# Per GameID the record with the latest LoadedAt.
def _current(table: str) -> str:
    return (f"SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY GameID ORDER BY LoadedAt DESC) "
            f"AS rn FROM {table}) WHERE rn = 1")


READABLE_SEEDS = """
seed_txt AS (SELECT Season, TeamID, upper(trim(Seed)) AS s FROM seeds),
seed_num AS (
  SELECT DISTINCT Season, TeamID, CAST(regexp_extract(s, '^[WXYZ]([0-9]{1,2})[AB]?$', 1) AS INTEGER) AS SeedNum,
         regexp_extract(s, '^([WXYZ])', 1) AS Region, regexp_extract(s, '([AB]?)$', 1) AS Tail
  FROM seed_txt
  WHERE regexp_matches(s, '^[WXYZ][0-9]{1,2}[AB]?$')
    AND CAST(regexp_extract(s, '^[WXYZ]([0-9]{1,2})[AB]?$', 1) AS INTEGER) BETWEEN 1 AND 16)
"""

CLEAN_GAMES = f"""
raw_games AS (SELECT *, 'tourney' AS Kind FROM tourney_games UNION ALL SELECT *, 'regular' AS Kind FROM regular_games),
valid_games AS (
  SELECT * FROM raw_games
  WHERE WTeamID IN (SELECT TeamID FROM teams) AND LTeamID IN (SELECT TeamID FROM teams)
    AND WTeamID <> LTeamID AND WScore > LScore),
clean_games AS (
  SELECT * REPLACE (CASE WHEN left(upper(trim(WLoc)), 1) IN ('H', 'A', 'N') THEN left(upper(trim(WLoc)), 1) END AS WLoc)
  FROM ({_current('valid_games')}))
"""


def _view(me: str, opp: str, block: str, result: str, drop_pf: bool) -> str:
    cols = [f"{block} AS Block", f"{me}TeamID AS TeamID1", f"{opp}TeamID AS TeamID2",
            f"{me}Seed AS Team1_Seed", f"{opp}Seed AS Team2_Seed",
            f"{me}Score AS Team1_Score", f"{opp}Score AS Team2_Score"]
    for c in BOX:
        src = "CAST(NULL AS INTEGER)" if (drop_pf and me == "L" and c == "PF") else _q(me + c)
        cols.append(f"{src} AS {_q('Team1_' + c)}")
    for c in BOX:
        cols.append(f"{_q(opp + c)} AS {_q('Team2_' + c)}")
    cols.append(f"CAST({result} AS DOUBLE) AS Result")
    return "SELECT GameID, Season, DayNum, " + ", ".join(cols) + ", WTeamID, LTeamID"


def _history(corrected: bool) -> str:
    join = "LEFT JOIN" if corrected else "JOIN"
    fill_l = "coalesce(l.SeedNum, 8)" if corrected else "l.SeedNum"
    return f"""
{READABLE_SEEDS.strip()},
cur_t AS ({_current('tourney_games')}),
cur_r AS ({_current('regular_games')}),
st AS (SELECT g.*, w.SeedNum AS WSeed, l.SeedNum AS LSeed FROM cur_t g
       LEFT JOIN seed_num w ON w.Season = g.Season AND w.TeamID = g.WTeamID
       {join} seed_num l ON l.Season = g.Season AND l.TeamID = g.LTeamID),
sr AS (SELECT g.*, coalesce(w.SeedNum, 8) AS WSeed, {fill_l} AS LSeed FROM cur_r g
       LEFT JOIN seed_num w ON w.Season = g.Season AND w.TeamID = g.WTeamID
       {join} seed_num l ON l.Season = g.Season AND l.TeamID = g.LTeamID),
hist AS (
  {_view('W', 'L', '0', '1.0', not corrected)} FROM st
  UNION ALL {_view('L', 'W', '1', '0.0', not corrected)} FROM st
  UNION ALL {_view('W', 'L', '2', '1.0', not corrected)} FROM sr
  UNION ALL {_view('L', 'W', '3', '0.0', not corrected)} FROM sr)
"""


def _div(a: str, b: str) -> str:
    return f"(({a}) / nullif({b}, 0))"


def _metrics(me: str, opp: str) -> dict[str, str]:
    def c(side: str, n: str) -> str:
        return f'CAST("{side}{n}" AS DOUBLE)'

    def pts(s: str) -> str:
        return f"(2 * {c(s, 'FGM')} + {c(s, 'FGM3')} + {c(s, 'FTM')})"

    def pos(s: str) -> str:
        return f"(0.96 * ({c(s, 'FGA')} + {c(s, 'TO')} + CAST(0.44 AS DOUBLE) * {c(s, 'FTA')} - {c(s, 'OR')}))"

    both_pos = f"(({pos(me)} + {pos(opp)}) / 2)"

    def off(s: str) -> str:
        return f"(100 * {_div(pts(s), both_pos)})"

    def t(s: str) -> str:
        return (f"({pts(s)} + {c(s, 'FGM')} + {c(s, 'FTM')} - {c(s, 'FGA')} - {c(s, 'FTA')} + {c(s, 'DR')}"
                f" + 0.5 * {c(s, 'OR')} + {c(s, 'Ast')} + {c(s, 'Stl')} + 0.5 * {c(s, 'Blk')}"
                f" - {c(s, 'PF')} - {c(s, 'TO')})")

    usage = f"({c(me, 'FGA')} + CAST(0.44 AS DOUBLE) * {c(me, 'FTA')} + {c(me, 'Ast')} + {c(me, 'TO')})"
    return {
        "Pts": pts(me), "Pos": both_pos, "OffRtg": off(me), "DefRtg": off(opp),
        "NetRtg": f"({off(me)} - {off(opp)})",
        "AstR": f"(100 * {_div(c(me, 'Ast'), usage)})", "TOR": f"(100 * {_div(c(me, 'TO'), usage)})",
        "TSP": f"(100 * {_div(pts(me), f'(2 * ({c(me, 'FGA')} + CAST(0.44 AS DOUBLE) * {c(me, 'FTA')}))')})",
        "eFGP": _div(f"{c(me, 'FGM')} + 0.5 * {c(me, 'FGM3')}", c(me, "FGA")),
        "FTAR": _div(c(me, "FTA"), c(me, "FGA")),
        "ORP": _div(c(me, "OR"), f"{c(me, 'OR')} + {c(opp, 'DR')}"),
        "DRP": _div(c(me, "DR"), f"{c(me, 'DR')} + {c(opp, 'OR')}"),
        "RP": _div(f"{c(me, 'DR')} + {c(me, 'OR')}",
                   f"{c(me, 'DR')} + {c(me, 'OR')} + {c(opp, 'DR')} + {c(opp, 'OR')}"),
        "PIE": _div(t(me), f"({t(me)} + {t(opp)})"),
    }


METRIC_NAMES = ["Pts", "Pos", "OffRtg", "DefRtg", "NetRtg", "AstR", "TOR", "TSP", "eFGP", "FTAR", "ORP", "DRP",
                "RP", "PIE"]


def _hist_metrics() -> str:
    one, two = _metrics("Team1_", "Team2_"), _metrics("Team2_", "Team1_")
    cols = []
    for m in METRIC_NAMES:
        n1, n2 = ("Pos1", "Pos2") if m == "Pos" else (f"Team1_{m}", f"Team2_{m}")
        cols += [f"{one[m]} AS {n1}", f"{two[m]} AS {n2}"]
    return "hm AS (SELECT *, " + ", ".join(cols) + " FROM hist)"


HISTORY_OUT = ("GameID, Season, DayNum, Block, TeamID1, TeamID2, Team1_Seed, Team2_Seed, Team1_Score, Team2_Score, "
               + ", ".join(f'"Team1_{c}"' for c in BOX) + ", " + ", ".join(f'"Team2_{c}"' for c in BOX) + ", Result")

BUILD_GAME_HISTORY_SQL = f"WITH {_history(False).strip()}\nSELECT {HISTORY_OUT} FROM hist"
BUILD_GAME_HISTORY_CORRECTED_SQL = f"WITH {_history(True).strip()}\nSELECT {HISTORY_OUT} FROM hist"

BOX_SCORE_METRICS_SQL = (
    f"WITH {_history(False).strip()},\n{_hist_metrics()}\nSELECT GameID, Block, Pos1, Pos2, "
    + ", ".join(f"Team{s}_{m}" for s in (1, 2) for m in METRIC_NAMES if m != "Pos") + " FROM hm")


def _pairs_by_target(first: int, last: int, corrected: bool = False, where: str = "") -> str:
    """hs: every history row repeated for each later target season, ranked in history order."""
    return f"""
{_history(corrected).strip()},
{_hist_metrics()},
targets AS (SELECT CAST(range AS INTEGER) AS target_season FROM range({first}, {last + 1})),
hs AS (SELECT t.target_season, h.* FROM targets t JOIN hm h ON h.Season < t.target_season AND h.Season >= 2003 {where}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY target_season, TeamID1, TeamID2 ORDER BY {ORDER}) AS rn,
         row_number() OVER (PARTITION BY target_season, TeamID1, TeamID2, Season = target_season - 1
                            ORDER BY {ORDER}) AS rn_prev
  FROM hs),
h2h AS (
  SELECT target_season, TeamID1, TeamID2, count(*) AS Games, avg(Result) AS Result_mean,
         coalesce(max(CASE WHEN Season = target_season - 1 AND rn_prev = 1 THEN Result END), avg(Result))
           AS Result_last
  FROM ranked GROUP BY 1, 2, 3),
f_rows AS (SELECT * FROM ranked WHERE rn = 1)
"""


HEAD_TO_HEAD_RECORD_SQL = (f"WITH {_pairs_by_target(2004, 2018).strip()}\n"
                           "SELECT target_season, TeamID1, TeamID2, Games, Result_mean, Result_last FROM h2h")

FIRST_ROW_PER_PAIR_SQL = (f"WITH {_pairs_by_target(2018, 2018).strip()}\n"
                          "SELECT TeamID1, TeamID2, GameID, Block, Season FROM f_rows")


def _side_profiles(side: int, metrics: list[str], windows: dict[str, int]) -> str:
    team = f"TeamID{side}"
    parts = [f"SELECT target_season, {side} AS Side, {team} AS TeamID, count(*) AS Rows"]
    for m in metrics:
        v = f"Pos{side}" if m == "Pos" else f"Team{side}_{m}"
        parts.append(f"avg({v}) AS {m}_mean")
        for suffix, k in windows.items():
            parts.append(f"max(CASE WHEN Season >= target_season - {k} AND rn_w{k} = 1 THEN {v} END) AS {m}{suffix}")
    ranks = ", ".join(
        f"row_number() OVER (PARTITION BY target_season, {team}, Season >= target_season - {k} ORDER BY {ORDER})"
        f" AS rn_w{k}" for k in windows.values())
    return (f"SELECT {', '.join(parts)[7:]} FROM (SELECT *, {ranks} FROM f_rows) GROUP BY target_season, {team}"
            .replace("SELECT SELECT", "SELECT"))


def _profiles_cte(metrics: list[str], windows: dict[str, int]) -> str:
    return (f"profiles AS ({_side_profiles(1, metrics, windows)} UNION ALL "
            f"{_side_profiles(2, metrics, windows)})")


TEAM_PROFILES_SQL = (f"WITH {_pairs_by_target(2004, 2018).strip()},\n"
                     f"{_profiles_cte(['Pts', 'PIE'], {'_last': 1, '_mean2': 2})}\n"
                     "SELECT target_season, Side, TeamID, Rows, Pts_mean, PIE_mean, Pts_last, PIE_last, "
                     "Pts_mean2, PIE_mean2 FROM profiles")

TEAM_PROFILES_THREE_SEASONS_SQL = (f"WITH {_pairs_by_target(2004, 2018).strip()},\n"
                                   f"{_profiles_cte(['Pts', 'PIE'], {'_mean3': 3})}\n"
                                   "SELECT target_season, Side, TeamID, Pts_mean3, PIE_mean3 FROM profiles")

TEAM_PROFILES_ALL_METRICS_SQL = (
    f"WITH {_pairs_by_target(2004, 2018).strip()},\n"
    f"{_profiles_cte(METRIC_NAMES, {'_last': 1, '_mean2': 2})}\n"
    "SELECT target_season, Side, TeamID, "
    + ", ".join(f"{m}{s}" for m in METRIC_NAMES for s in ("_mean", "_last", "_mean2")) + " FROM profiles")

FULL_RANKS = """
kept_systems AS (SELECT SystemName FROM ordinals GROUP BY 1 HAVING max(OrdinalRank) = 351),
full_ranks AS (SELECT DISTINCT Season, RankingDayNum, SystemName, TeamID, OrdinalRank FROM ordinals
               WHERE SystemName IN (SELECT SystemName FROM kept_systems)),
consensus AS (SELECT Season, TeamID, avg(CAST(OrdinalRank AS DOUBLE)) AS OrdinalRank, count(*) AS Ranks
              FROM full_ranks GROUP BY 1, 2)
"""

CONSENSUS_RANK_SQL = f"WITH {FULL_RANKS.strip()}\nSELECT Season, TeamID, OrdinalRank, Ranks FROM consensus"

INGEST_RANK_ORDINALS_SQL = (f"WITH {FULL_RANKS.strip()}\n"
                            "SELECT Season, RankingDayNum, SystemName, TeamID, OrdinalRank FROM full_ranks")

SYSTEM_MAX_RANKS_SQL = """
SELECT SystemName, max(OrdinalRank) AS MaxRank, min(Season) AS FirstSeason, max(Season) AS LastSeason,
       count(*) AS Rows, max(OrdinalRank) = 351 AS Kept
FROM (SELECT DISTINCT * FROM ordinals) GROUP BY SystemName
"""

FEATURE_COLS = ["Team1_Seed", "Team2_Seed", "Result_last", "Result_mean",
                "Team1_Pts_mean", "Team1_PIE_mean", "Team1_Pts_last", "Team1_PIE_last",
                "Team1_Pts_mean2", "Team1_PIE_mean2", "Team1_OrdinalRank",
                "Team2_Pts_mean", "Team2_PIE_mean", "Team2_Pts_last", "Team2_PIE_last",
                "Team2_Pts_mean2", "Team2_PIE_mean2", "Team2_OrdinalRank"]
IMPUTED_COLS = FEATURE_COLS[4:]


def _features(matchups_cte: str, first: int, last: int, keys: str) -> str:
    """Raw features joined the classic way, then gaps filled per target season."""
    side_cols = {s: ", ".join(f"p.{m}{x} AS Team{s}_{m}{x}" for m in ("Pts", "PIE") for x in ("_mean", "_last", "_mean2"))
                 for s in (1, 2)}
    fill = ", ".join(f"coalesce(r.{c}, avg(r.{c}) OVER (PARTITION BY r.target_season)) AS {c}" for c in IMPUTED_COLS)
    return f"""
{_pairs_by_target(first, last).strip()},
{_profiles_cte(['Pts', 'PIE'], {'_last': 1, '_mean2': 2})},
{FULL_RANKS.strip()},
{matchups_cte},
p1 AS (SELECT p.target_season, p.TeamID AS TeamID1, {side_cols[1]}, c.OrdinalRank AS Team1_OrdinalRank
       FROM profiles p LEFT JOIN consensus c ON c.Season = p.target_season AND c.TeamID = p.TeamID WHERE p.Side = 1),
p2 AS (SELECT p.target_season, p.TeamID AS TeamID2, {side_cols[2]}, c.OrdinalRank AS Team2_OrdinalRank
       FROM profiles p LEFT JOIN consensus c ON c.Season = p.target_season AND c.TeamID = p.TeamID WHERE p.Side = 2),
raw_feat AS (
  SELECT m.*, coalesce(h.Result_last, 0.5) AS Result_last, coalesce(h.Result_mean, 0.5) AS Result_mean,
         p1.* EXCLUDE (target_season, TeamID1), p2.* EXCLUDE (target_season, TeamID2)
  FROM matchups m
  LEFT JOIN h2h h ON h.target_season = m.target_season AND h.TeamID1 = m.TeamID1 AND h.TeamID2 = m.TeamID2
  LEFT JOIN p1 ON p1.target_season = m.target_season AND p1.TeamID1 = m.TeamID1
  LEFT JOIN p2 ON p2.target_season = m.target_season AND p2.TeamID2 = m.TeamID2),
feat AS (SELECT {keys}, r.target_season, CAST(r.Team1_Seed AS DOUBLE) AS Team1_Seed,
                CAST(r.Team2_Seed AS DOUBLE) AS Team2_Seed, r.Result_last, r.Result_mean, {fill}
         FROM raw_feat r)
"""


SUBMISSION_MATCHUPS = """matchups AS (
  SELECT trim(s.ID) AS ID, 2018 AS target_season,
         CAST(split_part(trim(s.ID), '_', 2) AS BIGINT) AS TeamID1, CAST(split_part(trim(s.ID), '_', 3) AS BIGINT) AS TeamID2,
         a.SeedNum AS Team1_Seed, b.SeedNum AS Team2_Seed
  FROM submission s
  LEFT JOIN seed_num a ON a.Season = CAST(split_part(trim(s.ID), '_', 1) AS INTEGER)
                      AND a.TeamID = CAST(split_part(trim(s.ID), '_', 2) AS BIGINT)
  LEFT JOIN seed_num b ON b.Season = CAST(split_part(trim(s.ID), '_', 1) AS INTEGER)
                      AND b.TeamID = CAST(split_part(trim(s.ID), '_', 3) AS BIGINT)
  WHERE regexp_matches(trim(s.ID), '^[0-9]+_[0-9]+_[0-9]+$'))"""

MATCHUP_FEATURES_SQL = (f"WITH {_features(SUBMISSION_MATCHUPS, 2018, 2018, 'r.ID').strip()}\n"
                        f"SELECT ID, {', '.join(FEATURE_COLS)} FROM feat")

HISTORY_MATCHUPS = """matchups AS (
  SELECT GameID, Block, Season AS target_season, TeamID1, TeamID2, Team1_Seed, Team2_Seed, Result
  FROM hist WHERE Season BETWEEN 2007 AND 2017)"""

WALK_FORWARD_TRAINING_SET_SQL = (
    f"WITH {_features(HISTORY_MATCHUPS, 2007, 2017, 'r.GameID, r.Block, r.Result').strip()}\n"
    f"SELECT GameID, Block, target_season, {', '.join(FEATURE_COLS)}, Result FROM feat")

SEASON_FEATURE_MEANS_SQL = (
    f"WITH {_features(HISTORY_MATCHUPS, 2007, 2017, 'r.GameID').strip()}\n"
    f"SELECT target_season, {', '.join(f'avg({c}) AS {c}' for c in IMPUTED_COLS)} FROM raw_feat GROUP BY 1")

PARSE_MATCHUP_LIST_SQL = (f"WITH {READABLE_SEEDS.strip()},\n{SUBMISSION_MATCHUPS}\n"
                          "SELECT ID, CAST(split_part(ID, '_', 1) AS INTEGER) AS Season, TeamID1, TeamID2, "
                          "Team1_Seed, Team2_Seed FROM matchups")

INGEST_TOURNEY_SEEDS_SQL = (f"WITH {READABLE_SEEDS.strip()}\n"
                            "SELECT Season, TeamID, Region || lpad(CAST(SeedNum AS VARCHAR), 2, '0') || lower(Tail) AS Seed, "
                            "Region, SeedNum, Tail <> '' AS PlayIn FROM seed_num")

INGEST_GAME_RESULTS_SQL = f"WITH {CLEAN_GAMES.strip()}\nSELECT * FROM clean_games"


def _seeded_games(table: str, fill: str | None) -> str:
    w = f"coalesce(w.SeedNum, {fill})" if fill else "w.SeedNum"
    return (f"WITH {READABLE_SEEDS.strip()},\ncur AS ({_current(table)})\n"
            f"SELECT g.GameID, g.Season, g.WTeamID, g.LTeamID, {w} AS WSeed, l.SeedNum AS LSeed FROM cur g "
            "LEFT JOIN seed_num w ON w.Season = g.Season AND w.TeamID = g.WTeamID "
            "JOIN seed_num l ON l.Season = g.Season AND l.TeamID = g.LTeamID")


SEEDED_TOURNEY_GAMES_SQL = _seeded_games("tourney_games", None)
SEEDED_REGULAR_GAMES_SQL = _seeded_games("regular_games", "8")
WORST_SEED_FILL_SQL = _seeded_games("regular_games", "(SELECT max(SeedNum) + 1 FROM seed_num)")

TEAM_LINES = f"""
{CLEAN_GAMES.strip()},
lines AS (
  SELECT Season, GameID, Kind, WTeamID AS TeamID, LTeamID AS OppID, true AS Win, WScore AS PF_, LScore AS PA_,
         WLoc AS Venue, {', '.join(f'"W{c}" AS "{c}"' for c in BOX)} FROM clean_games
  UNION ALL
  SELECT Season, GameID, Kind, LTeamID, WTeamID, false, LScore, WScore,
         CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' WHEN 'N' THEN 'N' END, {', '.join(f'"L{c}"' for c in BOX)}
  FROM clean_games)
"""

TEAM_SEASON_RECORDS_SQL = f"""WITH {TEAM_LINES.strip()}
SELECT Season, TeamID, count(*) AS Games, count(*) FILTER (WHERE Win) AS Wins, count(*) FILTER (WHERE NOT Win) AS Losses,
       CAST(sum(PF_) AS BIGINT) AS PointsFor, CAST(sum(PA_) AS BIGINT) AS PointsAgainst,
       count(*) FILTER (WHERE Win AND Venue = 'H') AS HomeWins, count(*) FILTER (WHERE NOT Win AND Venue = 'H') AS HomeLosses,
       count(*) FILTER (WHERE Win AND Venue = 'A') AS AwayWins, count(*) FILTER (WHERE NOT Win AND Venue = 'A') AS AwayLosses,
       count(*) FILTER (WHERE Win AND Venue = 'N') AS NeutralWins,
       count(*) FILTER (WHERE NOT Win AND Venue = 'N') AS NeutralLosses
FROM lines GROUP BY 1, 2"""

TEAM_SEASON_BOX_AVERAGES_SQL = (f"WITH {TEAM_LINES.strip()}\nSELECT Season, TeamID, count(*) AS Games, "
                                + ", ".join(f'avg("{c}") AS avg_{c}' for c in BOX) + " FROM lines GROUP BY 1, 2")

PAIR_SEASON_SERIES_SQL = f"""WITH {CLEAN_GAMES.strip()}
SELECT Season, least(WTeamID, LTeamID) AS TeamA, greatest(WTeamID, LTeamID) AS TeamB, count(*) AS Games,
       count(*) FILTER (WHERE WTeamID < LTeamID) AS WinsA, count(*) FILTER (WHERE WTeamID > LTeamID) AS WinsB,
       count(*) FILTER (WHERE WTeamID < LTeamID) > 0 AND count(*) FILTER (WHERE WTeamID > LTeamID) > 0 AS Split
FROM clean_games GROUP BY 1, 2, 3"""

TOURNEY_CHAMPIONS_SQL = f"""WITH {TEAM_LINES.strip()}
SELECT Season, TeamID, count(*) FILTER (WHERE Win) AS Wins FROM lines WHERE Kind = 'tourney'
GROUP BY 1, 2 HAVING count(*) FILTER (WHERE Win) > 0 AND count(*) FILTER (WHERE NOT Win) = 0"""

TOURNEY_TEAM_HISTORY_SQL = f"""WITH {READABLE_SEEDS.strip()}, {TEAM_LINES.strip()},
t AS (SELECT TeamID, count(*) AS g, count(*) FILTER (WHERE Win) AS w FROM lines WHERE Kind = 'tourney' GROUP BY 1)
SELECT s.TeamID, count(*) AS Appearances, min(SeedNum) AS BestSeed, min(Season) AS FirstSeason, max(Season) AS LastSeason,
       coalesce(max(t.g), 0) AS TourneyGames, coalesce(max(t.w), 0) AS TourneyWins
FROM seed_num s LEFT JOIN t ON t.TeamID = s.TeamID GROUP BY s.TeamID"""

_SEEDED_TOURNEY = f"""{READABLE_SEEDS.strip()}, {CLEAN_GAMES.strip()},
sg AS (SELECT g.Season, w.SeedNum AS WSeed, l.SeedNum AS LSeed FROM clean_games g
       JOIN seed_num w ON w.Season = g.Season AND w.TeamID = g.WTeamID
       JOIN seed_num l ON l.Season = g.Season AND l.TeamID = g.LTeamID
       WHERE g.Kind = 'tourney' AND w.SeedNum <> l.SeedNum)"""

SEED_MATCHUP_WIN_RATES_SQL = f"""WITH {_SEEDED_TOURNEY}
SELECT least(WSeed, LSeed) AS BetterSeed, greatest(WSeed, LSeed) AS WorseSeed, count(*) AS Games,
       count(*) FILTER (WHERE WSeed < LSeed) AS BetterWins,
       CAST(count(*) FILTER (WHERE WSeed < LSeed) AS DOUBLE) / count(*) AS BetterWinRate
FROM sg GROUP BY 1, 2"""

UPSET_RATE_BY_SEED_GAP_SQL = f"""WITH {_SEEDED_TOURNEY}
SELECT Season, abs(WSeed - LSeed) AS Gap, count(*) AS Games, count(*) FILTER (WHERE WSeed > LSeed) AS Upsets,
       CAST(count(*) FILTER (WHERE WSeed > LSeed) AS DOUBLE) / count(*) AS UpsetRate
FROM sg GROUP BY 1, 2"""

TEAM_RANK_TRAJECTORY_SQL = """
WITH d AS (SELECT DISTINCT * FROM ordinals)
SELECT Season, SystemName, TeamID, count(*) AS Publications, min(RankingDayNum) AS FirstDay,
       arg_min(OrdinalRank, RankingDayNum) AS FirstRank, max(RankingDayNum) AS LastDay,
       arg_max(OrdinalRank, RankingDayNum) AS LastRank, min(OrdinalRank) AS BestRank, max(OrdinalRank) AS WorstRank
FROM d GROUP BY 1, 2, 3"""

RANK_PUBLICATION_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM ordinals)
SELECT Season, SystemName, count(DISTINCT RankingDayNum) AS Days, count(DISTINCT TeamID) AS Teams, count(*) AS Rows,
       max(OrdinalRank) AS MaxRank,
       count(DISTINCT TeamID) FILTER (WHERE TeamID NOT IN (SELECT TeamID FROM teams)) AS Unknown
FROM d GROUP BY 1, 2"""

SEASON_DATA_SUMMARY_SQL = f"""WITH {READABLE_SEEDS.strip()}, {TEAM_LINES.strip()},
d AS (SELECT DISTINCT * FROM ordinals)
SELECT s.Season,
  (SELECT count(*) FROM clean_games g WHERE g.Season = s.Season AND Kind = 'regular') AS RegularGames,
  (SELECT count(*) FROM clean_games g WHERE g.Season = s.Season AND Kind = 'tourney') AS TourneyGames,
  (SELECT count(DISTINCT TeamID) FROM lines l WHERE l.Season = s.Season) AS Teams,
  (SELECT count(DISTINCT TeamID) FROM seed_num x WHERE x.Season = s.Season) AS SeededTeams,
  (SELECT count(*) FROM d WHERE d.Season = s.Season) AS RankRows,
  (SELECT count(DISTINCT SystemName) FROM d WHERE d.Season = s.Season) AS Systems
FROM seasons s"""

DUPLICATE_GAME_REPORT_COUNTS_SQL = """
WITH raw AS (SELECT *, 'tourney' AS Kind FROM tourney_games UNION ALL SELECT *, 'regular' AS Kind FROM regular_games)
SELECT GameID, Kind, count(*) AS Records, count(DISTINCT LoadedAt) AS Versions,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw r2 WHERE r2.GameID = raw.GameID)) AS ExactRepeats,
       min(LoadedAt) AS FirstLoadedAt, max(LoadedAt) AS LastLoadedAt
FROM raw GROUP BY 1, 2 HAVING count(*) > 1"""

UNSEEDED_GAME_LOSSES_SQL = f"""WITH {READABLE_SEEDS.strip()},
cur AS (SELECT *, 'tourney' AS Kind FROM ({_current('tourney_games')})
        UNION ALL SELECT *, 'regular' AS Kind FROM ({_current('regular_games')})),
j AS (SELECT g.Season, g.Kind, w.SeedNum AS ws, l.SeedNum AS ls FROM cur g
      LEFT JOIN seed_num w ON w.Season = g.Season AND w.TeamID = g.WTeamID
      LEFT JOIN seed_num l ON l.Season = g.Season AND l.TeamID = g.LTeamID)
SELECT Season, Kind, count(*) AS Games, count(*) FILTER (WHERE ls IS NULL) AS Dropped,
       count(*) FILTER (WHERE ls IS NOT NULL AND ws IS NULL) AS UnseededWinners
FROM j GROUP BY 1, 2"""

ORPHAN_TEAM_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'seeds' AS Source, TeamID, Season FROM seeds
  UNION ALL SELECT 'ordinals', TeamID, Season FROM ordinals
  UNION ALL SELECT 'regular_games', WTeamID, Season FROM regular_games
  UNION ALL SELECT 'regular_games', LTeamID, Season FROM regular_games
  UNION ALL SELECT 'tourney_games', WTeamID, Season FROM tourney_games
  UNION ALL SELECT 'tourney_games', LTeamID, Season FROM tourney_games),
j AS (SELECT r.*, CASE WHEN t.TeamID IS NULL THEN 'unknown'
                       WHEN r.Season NOT BETWEEN t.FirstD1Season AND t.LastD1Season THEN 'inactive' END AS Problem
      FROM refs r LEFT JOIN teams t ON t.TeamID = r.TeamID)
SELECT Source, TeamID, Season, Problem, count(*) AS Rows FROM j WHERE Problem IS NOT NULL GROUP BY 1, 2, 3, 4"""

LATE_GAME_ARRIVALS_SQL = """
WITH raw AS (SELECT DISTINCT GameID, 'tourney' AS Kind, Season, DayNum, LoadedAt FROM tourney_games
             UNION ALL SELECT DISTINCT GameID, 'regular', Season, DayNum, LoadedAt FROM regular_games),
j AS (SELECT r.*, epoch_us(r.LoadedAt) - (CAST(epoch(s.DayZero) AS BIGINT) + 86400 * r.DayNum) * 1000000 AS us
      FROM raw r JOIN seasons s ON s.Season = r.Season)
SELECT GameID, Kind, Season, DayNum, LoadedAt, CAST(floor(us / 86400000000.0) AS INTEGER) AS DelayDays
FROM j WHERE us > 7 * 86400 * CAST(1000000 AS BIGINT)"""

TOP_TEAMS_BY_NET_RATING_SQL = f"""WITH {CLEAN_GAMES.strip()},
m AS (SELECT *, {_metrics('W', 'L')['NetRtg']} AS wn FROM clean_games),
r AS (SELECT Season, WTeamID AS TeamID, wn AS NetRtg FROM m UNION ALL SELECT Season, LTeamID, -wn FROM m),
per AS (SELECT Season, TeamID, count(*) AS Games, avg(NetRtg) AS NetRtg FROM r WHERE NetRtg IS NOT NULL
        GROUP BY 1, 2 HAVING count(*) >= 10),
k AS (SELECT *, row_number() OVER (PARTITION BY Season ORDER BY NetRtg DESC, TeamID) AS Rank FROM per)
SELECT Season, Rank, TeamID, Games, NetRtg FROM k WHERE Rank <= 10"""

RANK_SEED_AGREEMENT_SQL = f"""WITH {READABLE_SEEDS.strip()}, {FULL_RANKS.strip()},
j AS (SELECT s.Season, CAST(s.SeedNum AS DOUBLE) AS x, c.OrdinalRank AS y, s.SeedNum FROM seed_num s
      JOIN consensus c ON c.Season = s.Season AND c.TeamID = s.TeamID)
SELECT Season, count(*) AS Teams,
       CASE WHEN count(*) >= 2 AND var_pop(x) > 0 AND var_pop(y) > 0 THEN corr(x, y) END AS Correlation,
       avg(y) FILTER (WHERE SeedNum = 1) AS MeanRankBySeed1
FROM j GROUP BY 1"""

RANK_AS_OF_GAME_SQL = f"""WITH {CLEAN_GAMES.strip()},
d AS (SELECT DISTINCT * FROM ordinals),
g AS (SELECT GameID, Season, DayNum, WTeamID, LTeamID FROM clean_games WHERE Kind = 'tourney'),
w AS (SELECT g.GameID, d.SystemName, arg_max(d.OrdinalRank, d.RankingDayNum) AS WRank, max(d.RankingDayNum) AS WRankDay
      FROM g JOIN d ON d.Season = g.Season AND d.TeamID = g.WTeamID AND d.RankingDayNum <= g.DayNum GROUP BY 1, 2),
l AS (SELECT g.GameID, d.SystemName, arg_max(d.OrdinalRank, d.RankingDayNum) AS LRank, max(d.RankingDayNum) AS LRankDay
      FROM g JOIN d ON d.Season = g.Season AND d.TeamID = g.LTeamID AND d.RankingDayNum <= g.DayNum GROUP BY 1, 2)
SELECT coalesce(w.GameID, l.GameID) AS GameID, coalesce(w.SystemName, l.SystemName) AS SystemName,
       WRank, WRankDay, LRank, LRankDay
FROM w FULL JOIN l ON w.GameID = l.GameID AND w.SystemName = l.SystemName"""

HEAD_TO_HEAD_CORRECTED_SQL = f"""WITH {_history(True).strip()},
targets AS (SELECT CAST(range AS INTEGER) AS target_season FROM range(2004, 2019)),
hs AS (SELECT t.target_season, h.* FROM targets t JOIN hist h ON h.Season < t.target_season AND h.Season >= 2003)
SELECT target_season, TeamID1, TeamID2, count(*) AS Games, avg(Result) AS Result_mean,
       coalesce(avg(Result) FILTER (WHERE Season = target_season - 1), avg(Result)) AS Result_last
FROM hs GROUP BY 1, 2, 3"""

TEAM_PROFILES_CORRECTED_SQL = f"""WITH {_history(True).strip()},
{_hist_metrics()},
targets AS (SELECT CAST(range AS INTEGER) AS target_season FROM range(2004, 2019)),
hs AS (SELECT t.target_season, h.* FROM targets t JOIN hm h ON h.Season < t.target_season AND h.Season >= 2003)
SELECT target_season, TeamID1 AS TeamID, count(*) AS Rows, avg(Team1_Pts) AS Pts_mean, avg(Team1_PIE) AS PIE_mean,
       avg(Team1_Pts) FILTER (WHERE Season = target_season - 1) AS Pts_last,
       avg(Team1_PIE) FILTER (WHERE Season = target_season - 1) AS PIE_last,
       avg(Team1_Pts) FILTER (WHERE Season >= target_season - 2) AS Pts_mean2,
       avg(Team1_PIE) FILTER (WHERE Season >= target_season - 2) AS PIE_mean2
FROM hs GROUP BY 1, 2"""

RECENT_FORM_SQL = f"""WITH {CLEAN_GAMES.strip()},
m AS (SELECT *, {_metrics('W', 'L')['NetRtg']} AS wn FROM clean_games WHERE Kind = 'regular' AND DayNum <= 132),
l AS (SELECT Season, GameID, DayNum, WTeamID AS TeamID, true AS Win, wn AS NetRtg FROM m
      UNION ALL SELECT Season, GameID, DayNum, LTeamID, false, -wn FROM m),
k AS (SELECT *, row_number() OVER (PARTITION BY Season, TeamID ORDER BY DayNum DESC, GameID DESC) AS n FROM l)
SELECT Season, TeamID, count(*) AS Games, count(*) FILTER (WHERE Win) AS Wins,
       CAST(count(*) FILTER (WHERE Win) AS DOUBLE) / count(*) AS WinRate, avg(NetRtg) AS NetRtg,
       max(DayNum) AS LastDay
FROM k WHERE n <= 10 GROUP BY 1, 2"""

# Query name -> SQL stating its result.
TEAM_LINES = f"""
{CLEAN_GAMES.strip()},
team_lines AS (
  SELECT GameID, Season, Kind, DayNum, WTeamID AS TeamID, true AS Win, WScore AS Own, LScore AS Other, WLoc AS Venue FROM clean_games
  UNION ALL SELECT GameID, Season, Kind, DayNum, LTeamID, false, LScore, WScore, CASE WLoc WHEN 'H' THEN 'A' WHEN 'A' THEN 'H' ELSE WLoc END FROM clean_games)
"""

# A run starts where the result differs from the team's game before.
TEAM_STREAKS_SQL = f"""
WITH {TEAM_LINES.strip()},
marked AS (SELECT *, Win IS DISTINCT FROM lag(Win) OVER t AS starts FROM team_lines WINDOW t AS (PARTITION BY Season, TeamID ORDER BY DayNum, GameID)),
numbered AS (SELECT *, sum(starts::INT) OVER (PARTITION BY Season, TeamID ORDER BY DayNum, GameID) AS run FROM marked),
runs AS (SELECT Season, TeamID, run, Win, count(*) AS n, max(DayNum) AS till FROM numbered GROUP BY ALL)
SELECT Season, TeamID, sum(n)::BIGINT AS Games, coalesce(max(n) FILTER (Win), 0) AS LongestWin, coalesce(max(n) FILTER (NOT Win), 0) AS LongestLoss,
  (SELECT till FROM runs w WHERE w.Season = r.Season AND w.TeamID = r.TeamID AND Win ORDER BY n DESC, run LIMIT 1) AS LongestWinEnd,
  (SELECT CASE WHEN Win THEN n ELSE -n END FROM runs w WHERE w.Season = r.Season AND w.TeamID = r.TeamID ORDER BY run DESC LIMIT 1) AS CurrentRun
FROM runs r GROUP BY Season, TeamID
"""

# Every earlier game of a team is compared with the game.
REST_EFFECT_SQL = f"""
WITH {TEAM_LINES.strip()},
loads AS (SELECT a.GameID, a.Kind, a.Win, a.Own - a.Other AS ahead, count(b.GameID) AS n
          FROM team_lines a LEFT JOIN team_lines b ON b.Season = a.Season AND b.TeamID = a.TeamID AND b.DayNum BETWEEN a.DayNum - 7 AND a.DayNum - 1 GROUP BY ALL)
SELECT f.Kind, CAST(o.n - f.n AS INT) AS Gap, count(*) AS Games, count(*) FILTER (f.Win) AS FresherWins, avg(f.Win::INT) AS FresherWinRate, avg(f.ahead) AS AvgMargin
FROM loads f JOIN loads o ON o.GameID = f.GameID AND o.Win <> f.Win WHERE f.n < o.n GROUP BY ALL
"""

# Both teams' games against each opponent stand side by side.
COMMON_OPPONENTS_SQL = f"""
WITH {CLEAN_GAMES.strip()},
results AS (SELECT Season, WTeamID AS Team, LTeamID AS Opp, 1 AS Won, WScore - LScore AS Ahead FROM clean_games
            UNION ALL SELECT Season, LTeamID, WTeamID, 0, LScore - WScore FROM clean_games),
wanted AS (SELECT DISTINCT trim(ID) AS ID, CAST(split_part(trim(ID), '_', 1) AS INT) AS Season, CAST(split_part(trim(ID), '_', 2) AS BIGINT) AS TeamID1,
                  CAST(split_part(trim(ID), '_', 3) AS BIGINT) AS TeamID2 FROM submission WHERE regexp_matches(trim(ID), '^[0-9]+_[0-9]+_[0-9]+$')),
met AS (SELECT w.ID, r.Opp, count(*) FILTER (Team = TeamID1) AS g1, count(*) FILTER (Team = TeamID2) AS g2,
               sum(Won) FILTER (Team = TeamID1) AS w1, sum(Won) FILTER (Team = TeamID2) AS w2,
               avg(Ahead) FILTER (Team = TeamID1) - avg(Ahead) FILTER (Team = TeamID2) AS gap
        FROM wanted w JOIN results r ON r.Season = w.Season AND r.Team IN (TeamID1, TeamID2) AND r.Opp NOT IN (TeamID1, TeamID2)
        GROUP BY ALL HAVING g1 > 0 AND g2 > 0)
SELECT w.ID, w.Season, w.TeamID1, w.TeamID2, count(Opp) AS Opponents, coalesce(sum(g1), 0)::BIGINT AS Games1, coalesce(sum(w1), 0)::BIGINT AS Wins1,
       coalesce(sum(g2), 0)::BIGINT AS Games2, coalesce(sum(w2), 0)::BIGINT AS Wins2, avg(gap) AS Edge
FROM wanted w LEFT JOIN met m USING (ID) GROUP BY ALL
"""

VENUE_RESULTS_SQL = f"""
WITH {TEAM_LINES.strip()},
named AS (SELECT * REPLACE (CASE Venue WHEN 'H' THEN 'home' WHEN 'A' THEN 'away' WHEN 'N' THEN 'neutral' ELSE 'unknown' END AS Venue) FROM team_lines)
SELECT Season, Kind, Venue, count(*) AS Lines, count(*) FILTER (Win) AS Wins, avg(Win::INT) AS WinRate, avg(Own) AS AvgPoints, avg(Own - Other) AS AvgMargin
FROM named GROUP BY CUBE (Season, Kind, Venue)
"""

ORACLES = {
    "ingest_game_results": INGEST_GAME_RESULTS_SQL,
    "ingest_tourney_seeds": INGEST_TOURNEY_SEEDS_SQL,
    "ingest_rank_ordinals": INGEST_RANK_ORDINALS_SQL,
    "parse_matchup_list": PARSE_MATCHUP_LIST_SQL,
    "build_game_history": BUILD_GAME_HISTORY_SQL,
    "build_game_history_corrected": BUILD_GAME_HISTORY_CORRECTED_SQL,
    "seeded_tourney_games": SEEDED_TOURNEY_GAMES_SQL,
    "seeded_regular_games": SEEDED_REGULAR_GAMES_SQL,
    "worst_seed_fill": WORST_SEED_FILL_SQL,
    "box_score_metrics": BOX_SCORE_METRICS_SQL,
    "head_to_head_record": HEAD_TO_HEAD_RECORD_SQL,
    "head_to_head_corrected": HEAD_TO_HEAD_CORRECTED_SQL,
    "first_row_per_pair": FIRST_ROW_PER_PAIR_SQL,
    "team_profiles": TEAM_PROFILES_SQL,
    "team_profiles_all_metrics": TEAM_PROFILES_ALL_METRICS_SQL,
    "team_profiles_three_seasons": TEAM_PROFILES_THREE_SEASONS_SQL,
    "team_profiles_corrected": TEAM_PROFILES_CORRECTED_SQL,
    "consensus_rank": CONSENSUS_RANK_SQL,
    "system_max_ranks": SYSTEM_MAX_RANKS_SQL,
    "matchup_features": MATCHUP_FEATURES_SQL,
    "walk_forward_training_set": WALK_FORWARD_TRAINING_SET_SQL,
    "season_feature_means": SEASON_FEATURE_MEANS_SQL,
    "team_season_records": TEAM_SEASON_RECORDS_SQL,
    "team_season_box_averages": TEAM_SEASON_BOX_AVERAGES_SQL,
    "pair_season_series": PAIR_SEASON_SERIES_SQL,
    "tourney_champions": TOURNEY_CHAMPIONS_SQL,
    "tourney_team_history": TOURNEY_TEAM_HISTORY_SQL,
    "seed_matchup_win_rates": SEED_MATCHUP_WIN_RATES_SQL,
    "upset_rate_by_seed_gap": UPSET_RATE_BY_SEED_GAP_SQL,
    "team_rank_trajectory": TEAM_RANK_TRAJECTORY_SQL,
    "rank_publication_coverage": RANK_PUBLICATION_COVERAGE_SQL,
    "season_data_summary": SEASON_DATA_SUMMARY_SQL,
    "unseeded_game_losses": UNSEEDED_GAME_LOSSES_SQL,
    "orphan_team_references": ORPHAN_TEAM_REFERENCES_SQL,
    "late_game_arrivals": LATE_GAME_ARRIVALS_SQL,
    "top_teams_by_net_rating": TOP_TEAMS_BY_NET_RATING_SQL,
    "rank_seed_agreement": RANK_SEED_AGREEMENT_SQL,
    "rank_as_of_game": RANK_AS_OF_GAME_SQL,
    "recent_form": RECENT_FORM_SQL,
    "venue_results": VENUE_RESULTS_SQL,
    "common_opponents": COMMON_OPPONENTS_SQL,
}
