"""DuckDB SQL stating what each job returns, used to test the jobs.

Each constant states what one job returns, written independently of the
Spark code: tags and plies are parsed with DuckDB's own regular expressions,
the "previous ply of the same colour" is a window ``lag``, and percentiles
are taken by rank from the sorted values (the value at position
ceil(p * n)). The SQL runs over views named after the tables
(``pgn_games``, ``pgn_lines``, ``moves``).
"""

from __future__ import annotations

# Patterns of the record format, in RE2 syntax.
_TAG = r'(?m)^\[{name} "([^"\r\n]*)"\]'
_PLY = r"[0-9]+\.+\s\S+\s\{\s\[%eval -?[0-9]+(?:\.[0-9]+)?\]\s\[%clk [0-9]+:[0-9]+:[0-9]+\]\s\}"
_INT = "[+-]?[0-9]+"


def _tag(name: str) -> str:
    return "regexp_extract(pgn, '" + _TAG.format(name=name) + "', 1)"


def _int(expr: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{_INT}') THEN TRY_CAST({expr} AS INTEGER) END"


def _games(source: str, key: str) -> str:
    """CTEs ``tagged`` (every record) and ``games`` (records with movetext)."""
    return f"""
tagged AS (
  SELECT {key} AS game_key, *,
         string_split({_tag('Site')}, '/')[-1] AS ID,
         {_tag('White')} AS White,
         {_tag('Black')} AS Black,
         {_tag('Result')} AS Result,
         {_int(_tag('WhiteElo'))} AS WhiteElo,
         {_int(_tag('BlackElo'))} AS BlackElo,
         coalesce({_int(_tag('WhiteRatingDiff'))}, 0) AS WhiteRatingDiff,
         coalesce({_int(_tag('BlackRatingDiff'))}, 0) AS BlackRatingDiff,
         {_tag('TimeControl')} AS TimeControl,
         nullif(regexp_extract(pgn, '(?m)^(1\\.[^\\r\\n]*)', 1), '') AS Movetext
  FROM {source}
),
games AS (SELECT * FROM tagged WHERE Movetext IS NOT NULL)"""


_TIMED = """
timed AS (
  SELECT *,
         CASE WHEN regexp_full_match(TimeControl, '[0-9]+\\+[0-9]+')
              THEN TRY_CAST(split_part(TimeControl, '+', 1) AS INTEGER) END AS StartingTime,
         CASE WHEN regexp_full_match(TimeControl, '[0-9]+\\+[0-9]+')
              THEN TRY_CAST(split_part(TimeControl, '+', 2) AS INTEGER) END AS Increment
  FROM games
)"""

_MOVE_COHORT = f"""
cohort AS (
  SELECT * FROM timed
  WHERE WhiteElo IS NOT NULL AND BlackElo IS NOT NULL AND StartingTime IS NOT NULL
    AND abs(WhiteElo - BlackElo) <= 200
    AND floor((WhiteElo + BlackElo) / 2) BETWEEN 1000 AND 2000
    AND StartingTime >= 600
),
plies AS (
  SELECT *, unnest(regexp_extract_all(Movetext, '{_PLY}', 0)) AS m,
         generate_subscripts(regexp_extract_all(Movetext, '{_PLY}', 0), 1) AS ply_index
  FROM cohort
),
decoded AS (
  SELECT *,
         CAST(regexp_extract(m, '^([0-9]+)', 1) AS INTEGER) AS MoveNumber,
         CASE WHEN regexp_extract(m, '^[0-9]+(\\.+)', 1) = '.' THEN 'White' ELSE 'Black' END AS MoveColor,
         regexp_extract(m, '^[0-9]+\\.+\\s(\\S+)', 1) AS Move,
         CAST(regexp_extract(m, '%eval (-?[0-9]+(?:\\.[0-9]+)?)\\]', 1) AS DOUBLE) AS ev,
         CAST(regexp_extract(m, '%clk ([0-9]+):', 1) AS BIGINT) * 3600
           + CAST(regexp_extract(m, '%clk [0-9]+:([0-9]+):', 1) AS BIGINT) * 60
           + CAST(regexp_extract(m, '%clk [0-9]+:[0-9]+:([0-9]+)\\]', 1) AS BIGINT) AS clock
  FROM plies
),
moves_out AS (
  SELECT ID, false AS MarkAsDeleted, White, Black, Result, WhiteElo, BlackElo,
         CASE WHEN StartingTime IN (600, 900) THEN 'Rapid' WHEN StartingTime = 1800 THEN 'Classical'
              ELSE '' END AS Type,
         StartingTime, Increment,
         CAST(coalesce(lag(clock) OVER w, StartingTime) + Increment - clock AS INTEGER) AS ThinkingTime,
         CAST(clock AS INTEGER) AS TimePressure, MoveNumber, Move, MoveColor,
         CAST(ev AS FLOAT) AS Centipawns,
         CAST(ev - coalesce(lag(ev) OVER w, 0.0) AS FLOAT) AS CentipawnsGain
  FROM decoded
  WINDOW w AS (PARTITION BY game_key, MoveColor ORDER BY ply_index)
)"""

_FRAMED = """
framed_lines AS (
  SELECT source_file, line_no, value,
         max(CASE WHEN starts_with(value, '[Event "') THEN line_no END)
           OVER (PARTITION BY source_file ORDER BY line_no ROWS UNBOUNDED PRECEDING) AS first_line
  FROM pgn_lines
),
records AS (
  SELECT source_file, CAST(first_line AS INTEGER) AS first_line, CAST(count(*) AS INTEGER) AS n_lines,
         string_agg(value, chr(10) ORDER BY line_no) AS pgn
  FROM framed_lines WHERE first_line IS NOT NULL
  GROUP BY source_file, first_line
)"""

_PLAYER_COHORT = """
bucketed AS (
  SELECT *, CAST(floor(WhiteElo / 100) AS INTEGER) AS WhiteEloRange,
         CAST(floor(BlackElo / 100) AS INTEGER) AS BlackEloRange
  FROM games
),
player_games AS (
  SELECT * FROM bucketed
  WHERE WhiteEloRange IS NOT NULL AND BlackEloRange IS NOT NULL
    AND abs(WhiteEloRange - BlackEloRange) <= 2
    AND floor((WhiteEloRange + BlackEloRange) / 2) BETWEEN 8 AND 22
),
plays AS (
  SELECT game_key, 'White' AS color, White AS player, WhiteEloRange AS eloRange,
         WhiteRatingDiff AS ratingDiff, CASE WHEN Result = '1-0' THEN 1 ELSE 0 END AS win
  FROM player_games
  UNION ALL
  SELECT game_key, 'Black', Black, BlackEloRange, BlackRatingDiff,
         CASE WHEN Result = '0-1' THEN 1 ELSE 0 END
  FROM player_games
),
player_stats AS (
  SELECT player, CAST(floor(avg(eloRange)) AS BIGINT) AS average_elo_range,
         CAST(sum(ratingDiff) AS BIGINT) AS total_rating_diff
  FROM plays GROUP BY player
)"""

_WIN_RATES = """
SELECT eloRange, count(*) AS total_games, CAST(sum(win) AS BIGINT) AS total_wins,
       sum(win) / count(*) AS winRate
FROM plays GROUP BY eloRange ORDER BY eloRange"""


def _pct(values: str, p: float) -> str:
    return f"list_sort(list({values}))[CAST(ceil({p} * count(*)) AS BIGINT)]"


_RATING_PROGRESS = f"""
SELECT average_elo_range, avg(total_rating_diff) AS average_rating_diff,
       stddev_samp(total_rating_diff) AS stddev_rating_diff,
       CAST({_pct('total_rating_diff', 0.95)} AS BIGINT) AS "95th_percentile_rating_diff",
       CAST({_pct('total_rating_diff', 0.05)} AS BIGINT) AS "5th_percentile_rating_diff"
FROM player_stats GROUP BY average_elo_range ORDER BY average_elo_range"""


def _thinking_stats(keys: str, source: str = "moves", extremes: bool = False) -> str:
    extra = (",\n       max(ThinkingTime) AS MaxThinkingTime, min(ThinkingTime) AS MinThinkingTime"
             if extremes else "")
    return f"""
SELECT {keys}, avg(ThinkingTime) AS AverageThinkingTime,
       CAST({_pct('ThinkingTime', 0.9)} AS INTEGER) AS "90thPercentileThinkingTime",
       CAST({_pct('ThinkingTime', 0.1)} AS INTEGER) AS "10thPercentileThinkingTime",
       stddev_samp(ThinkingTime) AS StdDevThinkingTime{extra}
FROM {source} GROUP BY {keys}"""


_FEED_GAMES = _games("pgn_games", "game_seq")
_LINE_GAMES = _FRAMED + "," + _games("records", "source_file || ':' || CAST(first_line AS VARCHAR)")
_STATS_KEYS = "MoveNumber, MoveColor, StartingTime"

# ---------------------------------------------------------------- feed and games

FRAME_PGN_LINES_SQL = "WITH " + _FRAMED + "\nSELECT source_file, first_line, n_lines, pgn FROM records"

EXTRACT_GAMES_SQL = "WITH " + _FEED_GAMES + """
SELECT game_seq, ID, White, Black, Result, WhiteElo, BlackElo, WhiteRatingDiff, BlackRatingDiff,
       TimeControl, Movetext
FROM games"""

ANNOTATED_PLIES_SQL = "WITH " + _FEED_GAMES + f""",
plies AS (
  SELECT game_seq, unnest(regexp_extract_all(Movetext, '{_PLY}', 0)) AS m,
         generate_subscripts(regexp_extract_all(Movetext, '{_PLY}', 0), 1) AS ply_index
  FROM games
)
SELECT game_seq, CAST(ply_index AS INTEGER) AS ply_index,
       CAST(regexp_extract(m, '^([0-9]+)', 1) AS INTEGER) AS MoveNumber,
       CASE WHEN regexp_extract(m, '^[0-9]+(\\.+)', 1) = '.' THEN 'White' ELSE 'Black' END AS MoveColor,
       regexp_extract(m, '^[0-9]+\\.+\\s(\\S+)', 1) AS Move,
       CAST(regexp_extract(m, '%eval (-?[0-9]+(?:\\.[0-9]+)?)\\]', 1) AS DOUBLE) AS Centipawns,
       CAST(CAST(regexp_extract(m, '%clk ([0-9]+):', 1) AS BIGINT) * 3600
         + CAST(regexp_extract(m, '%clk [0-9]+:([0-9]+):', 1) AS BIGINT) * 60
         + CAST(regexp_extract(m, '%clk [0-9]+:[0-9]+:([0-9]+)\\]', 1) AS BIGINT) AS INTEGER) AS TimePressure
FROM plies"""

MOVE_COHORT_FLAGS_SQL = "WITH " + _FEED_GAMES + "," + _TIMED + f"""
SELECT game_seq, ID,
       NOT coalesce(WhiteElo IS NOT NULL AND BlackElo IS NOT NULL AND StartingTime IS NOT NULL
                    AND abs(WhiteElo - BlackElo) <= 200
                    AND floor((WhiteElo + BlackElo) / 2) BETWEEN 1000 AND 2000
                    AND StartingTime >= 600
                    AND regexp_matches(Movetext, '{_PLY}'), false) AS MarkAsDeleted
FROM timed"""

PLY_COVERAGE_SQL = "WITH " + _FEED_GAMES + f"""
SELECT game_seq,
       CAST((length(Movetext) - length(replace(Movetext, '[%clk ', ''))) / 6 AS INTEGER) AS clock_comments,
       CAST((length(Movetext) - length(replace(Movetext, '[%eval ', ''))) / 7 AS INTEGER) AS eval_comments,
       CAST((length(Movetext) - length(replace(Movetext, '[%eval #', ''))) / 8 AS INTEGER) AS mate_evals,
       CAST(len(regexp_extract_all(Movetext, '{_PLY}', 0)) AS INTEGER) AS annotated
FROM games"""

GAMES_BY_TIME_CONTROL_SQL = "WITH " + _FEED_GAMES + "," + _TIMED + """
SELECT TimeControl, StartingTime, Increment,
       CASE WHEN StartingTime IN (600, 900) THEN 'Rapid' WHEN StartingTime = 1800 THEN 'Classical'
            WHEN StartingTime IS NOT NULL THEN '' END AS Type,
       count(*) AS games
FROM timed GROUP BY TimeControl, StartingTime, Increment"""

COHORT_FUNNEL_SQL = "WITH " + _games("pgn_games", "game_seq").replace(
    "games AS (SELECT * FROM tagged WHERE Movetext IS NOT NULL)", "games AS (SELECT * FROM tagged)"
) + "," + _TIMED + f""",
steps AS (
  SELECT Movetext IS NOT NULL AS s2,
         WhiteElo IS NOT NULL AND BlackElo IS NOT NULL AS s3,
         StartingTime IS NOT NULL AS s4,
         coalesce(abs(WhiteElo - BlackElo) <= 200, false) AS s5,
         coalesce(floor((WhiteElo + BlackElo) / 2) BETWEEN 1000 AND 2000, false) AS s6,
         coalesce(StartingTime >= 600, false) AS s7,
         coalesce(regexp_matches(Movetext, '{_PLY}'), false) AS s8
  FROM timed
)
SELECT * FROM (VALUES ('records', 1), ('movetext', 2), ('rated', 3), ('timed', 4), ('gap', 5),
                      ('mean', 6), ('slow', 7), ('annotated', 8)) AS t(step, step_no)
CROSS JOIN LATERAL (
  SELECT CAST(count(*) FILTER (WHERE (step_no <= 1 OR s2) AND (step_no <= 2 OR s3) AND (step_no <= 3 OR s4)
                     AND (step_no <= 4 OR s5) AND (step_no <= 5 OR s6) AND (step_no <= 6 OR s7)
                     AND (step_no <= 7 OR s8)) AS BIGINT) AS games
  FROM steps
)"""

QUARANTINE_PGN_RECORDS_SQL = "WITH " + _FEED_GAMES + """
SELECT game_seq, reason FROM (
  SELECT game_seq, 'no_movetext' AS reason FROM tagged WHERE Movetext IS NULL
  UNION ALL
  SELECT game_seq, 'no_site' FROM tagged WHERE NOT regexp_matches(pgn, '(?m)^\\[Site "[^"\\r\\n]*"\\]')
  UNION ALL
  SELECT game_seq, 'bad_rating' FROM tagged WHERE WhiteElo IS NULL OR BlackElo IS NULL
  UNION ALL
  SELECT game_seq, 'bad_time_control' FROM tagged
  WHERE NOT regexp_matches(pgn, '(?m)^\\[TimeControl "[^"\\r\\n]*"\\]')
     OR NOT (TimeControl = '-' OR regexp_full_match(TimeControl, '[0-9]+\\+[0-9]+'))
)"""

# ---------------------------------------------------------------- moves job

PGN_TO_MOVES_SQL = "WITH " + _FEED_GAMES + "," + _TIMED + "," + _MOVE_COHORT + "\nSELECT * FROM moves_out"

PGN_LINES_TO_MOVES_SQL = (
    "WITH " + _LINE_GAMES + "," + _TIMED + "," + _MOVE_COHORT + "\nSELECT * FROM moves_out"
)

PGN_TO_THINKING_TIME_STATS_SQL = (
    "WITH " + _FEED_GAMES + "," + _TIMED + "," + _MOVE_COHORT
    + _thinking_stats(_STATS_KEYS, "moves_out") + f" ORDER BY {_STATS_KEYS}"
)

# ---------------------------------------------------------------- player job

PLAYER_COHORT_FLAGS_SQL = "WITH " + _FEED_GAMES + """
SELECT game_seq, ID,
       NOT coalesce(WhiteElo IS NOT NULL AND BlackElo IS NOT NULL
                    AND abs(floor(WhiteElo / 100) - floor(BlackElo / 100)) <= 2
                    AND floor((floor(WhiteElo / 100) + floor(BlackElo / 100)) / 2) BETWEEN 8 AND 22,
                    false) AS MarkAsDeleted
FROM games"""

PLAYER_GAMES_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + """
SELECT game_seq, ID, false AS MarkAsDeleted, White, Black, Result, WhiteEloRange, BlackEloRange,
       WhiteRatingDiff, BlackRatingDiff
FROM player_games"""

PLAYER_APPEARANCES_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + """
SELECT game_key AS game_seq, color, player, eloRange, ratingDiff, win FROM plays"""

PLAYER_STATS_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + "\nSELECT * FROM player_stats"

PGN_TO_WIN_RATES_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + _WIN_RATES

WIN_RATES_HEAD_SQL = PGN_TO_WIN_RATES_SQL + " LIMIT 50"

WIN_RATES_BY_COLOR_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + """
SELECT eloRange, color, count(*) AS total_games, CAST(sum(win) AS BIGINT) AS total_wins,
       sum(win) / count(*) AS winRate
FROM plays GROUP BY eloRange, color"""

PGN_TO_RATING_PROGRESS_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + _RATING_PROGRESS

RATING_PROGRESS_HEAD_SQL = PGN_TO_RATING_PROGRESS_SQL + " LIMIT 30"

PLAYER_COHORT_FUNNEL_SQL = "WITH " + _games("pgn_games", "game_seq").replace(
    "games AS (SELECT * FROM tagged WHERE Movetext IS NOT NULL)", "games AS (SELECT * FROM tagged)"
) + """,
steps AS (
  SELECT Movetext IS NOT NULL AS s2,
         WhiteElo IS NOT NULL AND BlackElo IS NOT NULL AS s3,
         coalesce(abs(floor(WhiteElo / 100) - floor(BlackElo / 100)) <= 2, false) AS s4,
         coalesce(floor((floor(WhiteElo / 100) + floor(BlackElo / 100)) / 2) BETWEEN 8 AND 22, false) AS s5
  FROM games
)
SELECT * FROM (VALUES ('records', 1), ('movetext', 2), ('rated', 3), ('bucket_gap', 4),
                      ('bucket_mean', 5)) AS t(step, step_no)
CROSS JOIN LATERAL (
  SELECT CAST(count(*) FILTER (WHERE (step_no <= 1 OR s2) AND (step_no <= 2 OR s3)
                     AND (step_no <= 3 OR s4) AND (step_no <= 4 OR s5)) AS BIGINT) AS games
  FROM steps
)"""

PGN_LINES_TO_WIN_RATES_SQL = "WITH " + _LINE_GAMES + "," + _PLAYER_COHORT + _WIN_RATES

PGN_LINES_TO_RATING_PROGRESS_SQL = "WITH " + _LINE_GAMES + "," + _PLAYER_COHORT + _RATING_PROGRESS

# ---------------------------------------------------------------- per-move table

THINKING_TIME_REPORT_SQL = _thinking_stats(_STATS_KEYS) + f" ORDER BY {_STATS_KEYS}"

THINKING_TIME_EXTREMES_SQL = _thinking_stats(_STATS_KEYS, extremes=True)

THINKING_TIME_BY_SPEED_CLASS_SQL = _thinking_stats(
    "MoveNumber, MoveColor, Type", "(SELECT * REPLACE (nullif(Type, '') AS Type) FROM moves)"
)

THINKING_TIME_BY_ELO_BAND_SQL = _thinking_stats(
    "MoveNumber, MoveColor, StartingTime, EloRange",
    "(SELECT *, CAST(floor(WhiteElo / 200) * 200 AS INTEGER) AS EloRange FROM moves)",
)

THINKING_TIME_CHART_SERIES_SQL = "WITH stats AS (" + _thinking_stats(_STATS_KEYS) + """)
SELECT MoveNumber,
       max(AverageThinkingTime) FILTER (WHERE MoveColor = 'White') AS WhiteAverage,
       max("10thPercentileThinkingTime") FILTER (WHERE MoveColor = 'White') AS White10th,
       max("90thPercentileThinkingTime") FILTER (WHERE MoveColor = 'White') AS White90th,
       max(StdDevThinkingTime) FILTER (WHERE MoveColor = 'White') AS WhiteStdDev,
       max(AverageThinkingTime) FILTER (WHERE MoveColor = 'Black') AS BlackAverage,
       max("10thPercentileThinkingTime") FILTER (WHERE MoveColor = 'Black') AS Black10th,
       max("90thPercentileThinkingTime") FILTER (WHERE MoveColor = 'Black') AS Black90th,
       max(StdDevThinkingTime) FILTER (WHERE MoveColor = 'Black') AS BlackStdDev
FROM stats WHERE StartingTime = 900 AND MoveNumber <= 80
GROUP BY MoveNumber"""

RESULT_SHAPE_SQL = "SELECT count(*) AS n_rows, 17 AS n_columns FROM moves"

DEDUPE_MOVES_SQL = "SELECT DISTINCT * FROM moves"

MOVES_CSV_ROUND_TRIP_SQL = "SELECT * FROM moves"

VALIDATE_MOVES_SQL = """
WITH checked AS (
  SELECT *,
         CASE WHEN StartingTime IN (600, 900) THEN 'Rapid' WHEN StartingTime = 1800 THEN 'Classical'
              ELSE '' END AS implied
  FROM moves
)
SELECT * EXCLUDE (implied, ord) FROM (
  SELECT *, 'missing_id' AS reason, 1 AS ord FROM checked WHERE ID IS NULL OR ID = ''
  UNION ALL SELECT *, 'bad_color', 2 FROM checked WHERE MoveColor IS NULL OR MoveColor NOT IN ('White', 'Black')
  UNION ALL SELECT *, 'bad_move_number', 3 FROM checked WHERE MoveNumber < 1
  UNION ALL SELECT *, 'negative_clock', 4 FROM checked WHERE TimePressure < 0
  UNION ALL SELECT *, 'type_mismatch', 5 FROM checked WHERE coalesce(Type, '') <> implied
  UNION ALL SELECT *, 'uneven', 6 FROM checked WHERE abs(WhiteElo - BlackElo) > 200
  UNION ALL SELECT *, 'negative_thinking_time', 7 FROM checked WHERE ThinkingTime < 0
)"""

MOVES_CLOCK_AUDIT_SQL = """
WITH last AS (
  SELECT ID, MoveColor, TimePressure,
         row_number() OVER (PARTITION BY ID, MoveColor ORDER BY MoveNumber DESC, TimePressure ASC) AS rn
  FROM moves WHERE ID IS NOT NULL
),
g AS (
  SELECT ID, MoveColor, count(*) AS plies, CAST(sum(ThinkingTime) AS BIGINT) AS thinking_sum,
         CAST(max(StartingTime) AS BIGINT) AS base, CAST(max(Increment) AS BIGINT) AS inc
  FROM moves WHERE ID IS NOT NULL GROUP BY ID, MoveColor
)
SELECT g.ID, g.MoveColor, g.plies, g.thinking_sum, l.TimePressure AS last_clock,
       g.base + g.plies * g.inc - l.TimePressure AS expected,
       g.thinking_sum = g.base + g.plies * g.inc - l.TimePressure AS consistent
FROM g JOIN last l ON l.ID = g.ID AND l.MoveColor = g.MoveColor AND l.rn = 1"""

SCALED_FEATURES_SQL = """
WITH r AS (
  SELECT min(WhiteElo) AS a0, max(WhiteElo) AS a1, min(CAST(Centipawns AS DOUBLE)) AS b0,
         max(CAST(Centipawns AS DOUBLE)) AS b1, min(ThinkingTime) AS c0, max(ThinkingTime) AS c1
  FROM moves
)
SELECT WhiteElo, Centipawns, ThinkingTime,
       CAST(CASE WHEN a1 = a0 THEN 0.5 ELSE (WhiteElo - a0) / (a1 - a0) END AS FLOAT) AS scaled_WhiteElo,
       CAST(CASE WHEN b1 = b0 THEN 0.5 ELSE (CAST(Centipawns AS DOUBLE) - b0) / (b1 - b0) END AS FLOAT)
         AS scaled_Centipawns,
       CAST(CASE WHEN c1 = c0 THEN 0.5 ELSE (ThinkingTime - c0) / (c1 - c0) END AS FLOAT)
         AS scaled_ThinkingTime
FROM moves, r"""

# ---------------------------------------------------------------- incremental and streams

UPSERT_GAMES_SQL = "WITH " + _FEED_GAMES + """
SELECT ID, game_seq, arrived_at, White, Black, Result, WhiteElo, BlackElo, WhiteRatingDiff,
       BlackRatingDiff, TimeControl, Movetext
FROM games WHERE ID <> ''
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY arrived_at DESC NULLS LAST, game_seq DESC) = 1"""

STREAM_DEDUPE_GAMES_SQL = """
WITH ids AS (
  SELECT game_seq, string_split(regexp_extract(pgn, '(?m)^\\[Site "([^"\\r\\n]*)"\\]', 1), '/')[-1] AS ID,
         arrived_at, pgn
  FROM pgn_games
)
SELECT game_seq, ID, arrived_at, pgn FROM ids WHERE ID <> ''
QUALIFY row_number() OVER (PARTITION BY ID ORDER BY game_seq) = 1
UNION ALL
SELECT game_seq, ID, arrived_at, pgn FROM ids WHERE ID = ''"""

STREAM_QUARANTINE_RECORDS_SQL = (
    "WITH q AS (" + QUARANTINE_PGN_RECORDS_SQL + ")\n"
    "SELECT q.game_seq, q.reason, p.arrived_at FROM q JOIN pgn_games p USING (game_seq)"
)

HOURLY_GAMES_WITH_LATENESS_SQL = """
WITH ev AS (
  SELECT arrived_at,
         try_strptime(regexp_extract(pgn, '(?m)^\\[UTCDate "([^"\\r\\n]*)"\\]', 1) || ' '
                      || regexp_extract(pgn, '(?m)^\\[UTCTime "([^"\\r\\n]*)"\\]', 1),
                      '%Y.%m.%d %H:%M:%S') AS t
  FROM pgn_games
),
w AS (
  SELECT date_trunc('hour', t) AS window_start, date_trunc('hour', t) + INTERVAL 1 HOUR AS window_end,
         arrived_at
  FROM ev WHERE t IS NOT NULL AND arrived_at IS NOT NULL
)
SELECT window_start, window_end,
       count(*) FILTER (WHERE arrived_at <= timezone('UTC', window_end + INTERVAL 6 HOUR)) AS games,
       count(*) FILTER (WHERE arrived_at > timezone('UTC', window_end + INTERVAL 6 HOUR)) AS late
FROM w GROUP BY window_start, window_end"""

MONTHLY_BATCH_RUN_SQL = "WITH " + _FEED_GAMES + "," + _TIMED + "," + _MOVE_COHORT + "," + _PLAYER_COHORT + f""",
stats AS ({_thinking_stats(_STATS_KEYS, "moves_out")}),
rates AS ({_WIN_RATES.replace(" ORDER BY eloRange", "")}),
progress AS ({_RATING_PROGRESS.replace(" ORDER BY average_elo_range", "")})
SELECT 'moves' AS table_name, (SELECT count(*) FROM moves_out) AS rows
UNION ALL SELECT 'thinking_time_stats', (SELECT count(*) FROM stats)
UNION ALL SELECT 'win_rates', (SELECT count(*) FROM rates)
UNION ALL SELECT 'player_stats', (SELECT count(*) FROM player_stats)
UNION ALL SELECT 'rating_progress', (SELECT count(*) FROM progress)"""

GAIN_BY_THINKING_TIME_SQL = """
WITH m AS (
  SELECT MoveColor,
         CASE WHEN ThinkingTime >= 300 THEN 300 WHEN ThinkingTime >= 120 THEN 120
              WHEN ThinkingTime >= 60 THEN 60 WHEN ThinkingTime >= 30 THEN 30
              WHEN ThinkingTime >= 10 THEN 10 WHEN ThinkingTime >= 5 THEN 5 ELSE 0 END AS ThinkingBand,
         CASE WHEN MoveColor = 'Black' THEN -CAST(CentipawnsGain AS DOUBLE)
              ELSE CAST(CentipawnsGain AS DOUBLE) END AS g
  FROM moves
)
SELECT CAST(ThinkingBand AS INTEGER) AS ThinkingBand, MoveColor, count(*) AS moves,
       avg(g) AS AverageMoverGain, avg(CASE WHEN g <= -1.0 THEN 1.0 ELSE 0.0 END) AS LossShare
FROM m GROUP BY ThinkingBand, MoveColor"""

GAIN_BY_TIME_PRESSURE_SQL = """
WITH m AS (
  SELECT MoveColor,
         CASE WHEN TimePressure >= 600 THEN 600 WHEN TimePressure >= 300 THEN 300
              WHEN TimePressure >= 120 THEN 120 WHEN TimePressure >= 60 THEN 60
              WHEN TimePressure >= 30 THEN 30 WHEN TimePressure >= 10 THEN 10 ELSE 0 END AS PressureBand,
         CASE WHEN MoveColor = 'Black' THEN -CAST(CentipawnsGain AS DOUBLE)
              ELSE CAST(CentipawnsGain AS DOUBLE) END AS g
  FROM moves
)
SELECT CAST(PressureBand AS INTEGER) AS PressureBand, MoveColor, count(*) AS moves,
       avg(g) AS AverageMoverGain, avg(CASE WHEN g <= -1.0 THEN 1.0 ELSE 0.0 END) AS LossShare
FROM m GROUP BY PressureBand, MoveColor"""

# ---------------------------------------------------------------- openings, histories and ratings

OPENING_WIN_RATES_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + f""",
opened AS (SELECT game_key, {_tag('ECO')} AS ECO, Result FROM player_games)
SELECT ECO, eloRange, count(*) AS total_games, CAST(sum(win) AS BIGINT) AS total_wins,
       count(*) FILTER (WHERE Result = '1/2-1/2') AS total_draws, avg(win) AS winRate,
       avg(CASE WHEN Result = '1/2-1/2' THEN 1 ELSE 0 END) AS drawRate,
       avg(win) FILTER (WHERE color = 'White') AS whiteWinRate, avg(win) FILTER (WHERE color = 'Black') AS blackWinRate
FROM plays JOIN opened USING (game_key) GROUP BY ECO, eloRange"""

BUSIEST_PLAYERS_SQL = "WITH " + _FEED_GAMES + "," + _PLAYER_COHORT + """
SELECT player, count(*) AS games, count(*) / sum(count(*)) OVER () AS share,
       rank() OVER (ORDER BY count(*) DESC) AS place
FROM plays GROUP BY player"""

TERMINATION_BY_SPEED_CLASS_SQL = "WITH " + _FEED_GAMES + f""",
ended AS (
  SELECT {_tag('Termination')} AS Termination, TimeControl, TRY_CAST(split_part(TimeControl, '+', 1) AS INTEGER) AS base
  FROM tagged
)
SELECT Termination,
       CASE WHEN regexp_full_match(TimeControl, '[0-9]+\\+[0-9]+') THEN
         CASE WHEN base IN (600, 900) THEN 'Rapid' WHEN base = 1800 THEN 'Classical' ELSE '' END END AS Type,
       count(*) AS games
FROM ended GROUP BY ALL"""

UPSET_RATE_BY_GAP_SQL = "WITH " + _FEED_GAMES + f"""
SELECT CAST(abs(WhiteElo - BlackElo) // 50 * 50 AS BIGINT) AS ratingGap, count(*) AS total_games,
       count(*) FILTER (WHERE Result = CASE WHEN WhiteElo < BlackElo THEN '1-0' ELSE '0-1' END) AS total_upsets,
       avg(CASE WHEN Result = CASE WHEN WhiteElo < BlackElo THEN '1-0' ELSE '0-1' END THEN 1 ELSE 0 END) AS upsetRate
FROM games WHERE WhiteElo <> BlackElo AND NOT starts_with({_tag('Event')}, 'Casual')
GROUP BY 1"""

PLAYER_ACCURACY_SQL = "WITH p AS (" + ANNOTATED_PLIES_SQL + "), " + _FEED_GAMES + """,
lagged AS (
  SELECT *, lag(MoveNumber) OVER w AS number, lag(MoveColor) OVER w AS color, lag(Centipawns) OVER w AS eval
  FROM p WINDOW w AS (PARTITION BY game_seq ORDER BY ply_index)
),
scored AS (
  SELECT game_seq, CASE WHEN l.MoveColor = 'White' THEN White ELSE Black END AS player,
         greatest(CASE WHEN l.MoveColor = 'White' THEN eval - Centipawns ELSE Centipawns - eval END, 0) AS loss
  FROM lagged l JOIN games USING (game_seq)
  WHERE (l.MoveColor = 'White' AND color = 'Black' AND number = l.MoveNumber - 1)
     OR (l.MoveColor = 'Black' AND color = 'White' AND number = l.MoveNumber)
)
SELECT player, count(DISTINCT game_seq) AS games, count(*) AS scored_moves, avg(loss) AS average_loss
FROM scored GROUP BY player"""

RATING_POOLS_SQL = "WITH RECURSIVE " + _FEED_GAMES + "," + _PLAYER_COHORT + """,
handles AS (SELECT DISTINCT player FROM plays WHERE player <> ''),
links AS (
  SELECT White AS a, Black AS b FROM player_games WHERE White <> '' AND Black <> ''
  UNION SELECT Black, White FROM player_games WHERE White <> '' AND Black <> ''
),
reach AS (
  SELECT player AS a, player AS b FROM handles
  UNION SELECT reach.a, links.b FROM reach JOIN links ON reach.b = links.a
)
SELECT a AS player, min(b) AS pool, count(*) AS pool_size FROM reach GROUP BY a"""

_TIMED_PLAYS = f""",
latest AS (
  SELECT *, try_strptime({_tag('UTCDate')} || ' ' || {_tag('UTCTime')}, '%Y.%m.%d %H:%M:%S') AS t
  FROM games WHERE ID <> ''
  QUALIFY row_number() OVER (PARTITION BY ID ORDER BY arrived_at DESC NULLS LAST, game_seq DESC) = 1
),
history AS (
  SELECT ID, t, 0 AS side, White AS handle, WhiteElo AS elo, WhiteRatingDiff AS diff, WhiteElo, BlackElo,
         CASE Result WHEN '1-0' THEN 'win' WHEN '0-1' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' ELSE 'other' END AS outcome
  FROM latest WHERE t IS NOT NULL AND White <> ''
  UNION ALL
  SELECT ID, t, 1, Black, BlackElo, BlackRatingDiff, WhiteElo, BlackElo,
         CASE Result WHEN '0-1' THEN 'win' WHEN '1-0' THEN 'loss' WHEN '1/2-1/2' THEN 'draw' ELSE 'other' END
  FROM latest WHERE t IS NOT NULL AND Black <> ''
)"""

WIN_RATE_AFTER_RESULT_SQL = "WITH " + _FEED_GAMES + _TIMED_PLAYS + """,
followed AS (
  SELECT *, coalesce(lag(outcome) OVER (PARTITION BY handle ORDER BY t, ID, side), 'first') AS previous FROM history
)
SELECT CAST(floor(elo / 100) AS INTEGER) AS eloRange, previous, count(*) AS total_games,
       count(*) FILTER (WHERE outcome = 'win') AS total_wins,
       count(*) FILTER (WHERE outcome = 'win') / count(*) AS winRate
FROM followed
WHERE abs(floor(WhiteElo / 100) - floor(BlackElo / 100)) <= 2
  AND floor((floor(WhiteElo / 100) + floor(BlackElo / 100)) / 2) BETWEEN 8 AND 22
GROUP BY ALL"""

PLAYING_SESSIONS_SQL = "WITH " + _FEED_GAMES + _TIMED_PLAYS + """,
gaps AS (
  SELECT *, CASE WHEN t - lag(t) OVER w <= INTERVAL 60 MINUTE THEN 0 ELSE 1 END AS opens
  FROM history WINDOW w AS (PARTITION BY handle ORDER BY t, ID, side)
),
sittings AS (SELECT *, sum(opens) OVER (PARTITION BY handle ORDER BY t, ID, side) AS sitting FROM gaps),
placed AS (SELECT *, row_number() OVER (PARTITION BY handle, sitting ORDER BY t, ID, side) AS place FROM sittings)
SELECT place, count(*) AS total_games, count(*) FILTER (WHERE outcome = 'win') AS total_wins,
       count(*) FILTER (WHERE outcome = 'win') / count(*) AS winRate, avg(diff) AS average_rating_diff
FROM placed GROUP BY place"""

OPENING_TREE_SQL = "WITH " + _FEED_GAMES + _TIMED_PLAYS + """,
split AS (
  SELECT Result, regexp_split_to_array(regexp_replace(Movetext, '\\{[^}]*\\}?', '', 'g'), '[ \\t]') AS tokens FROM latest
),
played AS (
  SELECT Result, list_filter(list_transform(list_filter(tokens, lambda t: t NOT IN ('1-0', '0-1', '1/2-1/2', '*')),
         lambda t: regexp_replace(regexp_replace(t, '^[0-9]+\\.+', ''), '[!?]+$', '')), lambda t: t <> '') AS m
  FROM split
),
begun AS (SELECT Result, unnest(range(1, len(m) + 1)) AS ply, m FROM played)
SELECT array_to_string(m[1:ply], ' ') AS moves, CAST(ply AS INTEGER) AS ply, count(*) AS total_games,
       avg(CASE WHEN Result = '1-0' THEN 1 ELSE 0 END) AS whiteWinRate,
       avg(CASE WHEN Result = '0-1' THEN 1 ELSE 0 END) AS blackWinRate,
       avg(CASE WHEN Result = '1/2-1/2' THEN 1 ELSE 0 END) AS drawRate
FROM begun GROUP BY 1, 2 HAVING count(*) > 1"""

EXACT_THINKING_TIME_PERCENTILES_SQL = f"""
SELECT {_STATS_KEYS}, count(ThinkingTime) AS rows, {_pct('ThinkingTime', 0.1)} AS p10,
       {_pct('ThinkingTime', 0.5)} AS p50, {_pct('ThinkingTime', 0.9)} AS p90
FROM moves GROUP BY {_STATS_KEYS}"""

PARALLEL_GAMES_SQL = "WITH " + _FEED_GAMES + _TIMED_PLAYS + """,
clocks AS (
  SELECT ID, t, White, Black, TRY_CAST(split_part(TimeControl, '+', 1) AS BIGINT) AS base, TRY_CAST(split_part(TimeControl, '+', 2) AS BIGINT) AS inc,
         list_transform(regexp_extract_all(Movetext, '\\[%clk ([0-9]+:[0-9]+:[0-9]+)\\]', 1), lambda c:
           CAST(split_part(c, ':', 1) AS BIGINT) * 3600 + CAST(split_part(c, ':', 2) AS BIGINT) * 60 + CAST(split_part(c, ':', 3) AS BIGINT)) AS r
  FROM latest WHERE t IS NOT NULL AND regexp_full_match(TimeControl, '[0-9]+\\+[0-9]+')
),
used AS (
  SELECT ID, t, White, Black,
         base + inc * ((len(r) + 1) // 2) - r[(len(r) + 1) // 2 * 2 - 1]
         + CASE WHEN len(r) > 1 THEN base + inc * (len(r) // 2) - r[len(r) // 2 * 2] ELSE 0 END AS seconds
  FROM clocks WHERE len(r) > 0
),
sides AS (
  SELECT ID, 'White' AS color, White AS player, seconds, t, t + to_seconds(seconds) AS e FROM used WHERE White <> '' AND seconds > 0
  UNION ALL SELECT ID, 'Black', Black, seconds, t, t + to_seconds(seconds) FROM used WHERE Black <> '' AND seconds > 0
)
SELECT a.ID, a.color, a.player, a.seconds,
       (SELECT count(DISTINCT b.ID) FROM sides b WHERE b.player = a.player AND b.ID <> a.ID AND b.t < a.e AND b.e > a.t) AS parallel_games
FROM sides a"""
