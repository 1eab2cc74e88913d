"""Game-level filters and the game dimension.

A game row is seen from its tracked player (``username``): which colour they
played, their result and rating, and the opponent's rating.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_AS_OF, STANDARD_START, Params, window_start
from ..functions.labels import rating_range, simplify_result, surrogate_key
from ..sources.games import INGESTED, RAW_GAME_COLUMNS
from ..sql import with_ctes


def processable(params: Params = DEFAULT) -> Column:
    """Standard rules, non-empty clock-annotated movetext, standard or empty start position."""
    pgn = F.col("pgn")
    setup = F.col("initial_setup")
    return ((F.col("rules") == "chess") & pgn.isNotNull() & (F.length(pgn) > 0) & pgn.contains("[%clk ")
            & ((setup == "") | (setup == STANDARD_START)))


def filter_processable(games: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Keep games whose movetext can be analysed; NULL rules, pgn or setup fail."""
    return games.filter(F.coalesce(processable(params), F.lit(False)))


def in_scope(as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT) -> Column:
    start = window_start(as_of, params.months_back)
    return (F.col("rated") & F.col("time_class").isin(*params.time_classes)
            & (F.col("end_time") >= F.lit(start)))


def filter_scope(games: DataFrame, as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT) -> DataFrame:
    """Rated games of the analysed time classes that ended on or after the window start; no upper bound."""
    return games.filter(F.coalesce(in_scope(as_of, params), F.lit(False)))


def add_calendar(games: DataFrame) -> DataFrame:
    """``end_time_date`` (UTC date) and ``end_time_month`` ('YYYY-MM'), independent of the session zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(F.col("end_time")) / 86400).cast("int"))
    return games.withColumns({"end_time_date": day, "end_time_month": F.date_format(day, "yyyy-MM")})


def player_side() -> Column:
    """'White' or 'Black' by case-insensitive name match, White first; NULL when on neither side."""
    me = F.lower(F.col("username"))
    return (F.when(F.lower(F.col("white__username")) == me, F.lit("White"))
            .when(F.lower(F.col("black__username")) == me, F.lit("Black")))


def add_player_perspective(games: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Colour, result, ratings, rating bands and simplified result of the tracked player."""
    side = F.col("playing_as")
    white = side == "White"
    black = side == "Black"
    g = games.withColumn("playing_as", player_side())
    return g.withColumns({
        "playing_result_detailed": F.when(white, F.col("white__result")).when(black, F.col("black__result")),
        "playing_rating": F.when(white, F.col("white__rating")).when(black, F.col("black__rating")),
        "opponent_rating": F.when(white, F.col("black__rating")).when(black, F.col("white__rating")),
    }).withColumns({
        "playing_rating_range": rating_range(F.col("playing_rating"), params),
        "opponent_rating_range": rating_range(F.col("opponent_rating"), params),
        "playing_result": simplify_result(F.col("playing_result_detailed")),
    })


def add_game_keys(df: DataFrame) -> DataFrame:
    """``games_sk`` from (uuid, username) and ``players_sk`` from username."""
    return df.withColumns({
        "games_sk": surrogate_key("uuid", "username"),
        "players_sk": surrogate_key("username"),
    })


# Keys, every column of the raw row, then what the jobs derive from it.
DERIVED_COLUMNS = ["end_time_date", "end_time_month", "playing_as", "playing_result", "playing_result_detailed",
                   "playing_rating", "playing_rating_range", "opponent_rating", "opponent_rating_range"]
DIM_GAMES_COLUMNS = ["games_sk", "players_sk", *RAW_GAME_COLUMNS, *DERIVED_COLUMNS]


def dim_games(raw_games: DataFrame, as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Game dimension: processable, in-scope games from the tracked player's side, one row per game view.

    Columns named in ``carry`` are kept too.
    """
    g = filter_scope(filter_processable(raw_games, params), as_of, params)
    g = add_game_keys(add_player_perspective(add_calendar(g), params))
    return g.select(*DIM_GAMES_COLUMNS, *carry)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

PROCESSABLE = r"""
processable AS (
    SELECT * FROM ingested
    WHERE rules = 'chess' AND pgn IS NOT NULL AND length(pgn) > 0 AND strpos(pgn, '[%clk ') > 0
      AND (initial_setup = '' OR initial_setup = 'rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1')
)"""

SCOPED = r"""
scoped AS (
    SELECT * FROM ingested
    WHERE rated AND time_class IN ('blitz', 'rapid', 'bullet') AND end_time >= TIMESTAMP '2026-01-01 00:00:00'
)"""

DIM = r"""
sided AS (
    SELECT p.*,
           CASE WHEN lower(white__username) = lower(username) THEN 'White'
                WHEN lower(black__username) = lower(username) THEN 'Black' END AS playing_as
    FROM processable p
    WHERE rated AND time_class IN ('blitz', 'rapid', 'bullet') AND end_time >= TIMESTAMP '2026-01-01 00:00:00'
),
viewed AS (
    SELECT *,
           CASE playing_as WHEN 'White' THEN white__result WHEN 'Black' THEN black__result END AS playing_result_detailed,
           CASE playing_as WHEN 'White' THEN white__rating WHEN 'Black' THEN black__rating END AS playing_rating,
           CASE playing_as WHEN 'White' THEN black__rating WHEN 'Black' THEN white__rating END AS opponent_rating
    FROM sided
),
dim AS (
    SELECT md5(uuid || '-' || username) AS games_sk, md5(username) AS players_sk, uuid, username, url, eco,
           end_time, CAST(end_time AS DATE) AS end_time_date, strftime(end_time, '%Y-%m') AS end_time_month,
           time_class, time_control, playing_as, playing_result_detailed,
           CASE WHEN playing_result_detailed = 'win' THEN 'Win'
                WHEN playing_result_detailed IN ('checkmated', 'resigned', 'abandoned', 'timeout') THEN 'Lose'
                WHEN playing_result_detailed IN ('stalemate', 'repetition', 'agreed', 'timevsinsufficient',
                                                 'insufficient', '50move') THEN 'Draw' END AS playing_result,
           playing_rating, opponent_rating,
           CASE WHEN playing_rating < 400 THEN '0000-0400' WHEN playing_rating < 600 THEN '0400-0600'
                WHEN playing_rating < 800 THEN '0600-0800' WHEN playing_rating < 1000 THEN '0800-1000'
                WHEN playing_rating < 1200 THEN '1000-1200' WHEN playing_rating < 1400 THEN '1200-1400'
                WHEN playing_rating < 1600 THEN '1400-1600' WHEN playing_rating < 1800 THEN '1600-1800'
                ELSE '1800+' END AS playing_rating_range,
           CASE WHEN opponent_rating < 400 THEN '0000-0400' WHEN opponent_rating < 600 THEN '0400-0600'
                WHEN opponent_rating < 800 THEN '0600-0800' WHEN opponent_rating < 1000 THEN '0800-1000'
                WHEN opponent_rating < 1200 THEN '1000-1200' WHEN opponent_rating < 1400 THEN '1200-1400'
                WHEN opponent_rating < 1600 THEN '1400-1600' WHEN opponent_rating < 1800 THEN '1600-1800'
                ELSE '1800+' END AS opponent_rating_range
    FROM viewed
)"""

GAMES_CHAIN = (INGESTED, PROCESSABLE, DIM)

FILTER_PROCESSABLE_SQL = with_ctes(INGESTED, PROCESSABLE) + """
SELECT uuid, username, rules, initial_setup, end_time, time_class, rated FROM processable"""

FILTER_SCOPE_SQL = with_ctes(INGESTED, SCOPED) + """
SELECT uuid, username, rated, time_class, end_time FROM scoped"""

DIM_GAMES_SQL = with_ctes(*GAMES_CHAIN) + """
SELECT games_sk, players_sk, uuid, username, url, eco, end_time, end_time_date, end_time_month, time_class,
       time_control, playing_as, playing_result_detailed, playing_result, playing_rating, opponent_rating,
       playing_rating_range, opponent_rating_range FROM dim"""
