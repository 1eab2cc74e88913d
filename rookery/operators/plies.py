"""Plies: clock readings and moves from game text, scored plies, and their enrichment.

A ply row is keyed by ``(uuid, move_number)``; the enriched rows add the
tracked player, so a game between two tracked players has two views of the
same plies with mirrored scores. Every input is hashed on ``uuid`` once, so
the joins, the ``lag`` window and the per-game aggregates that follow need no
further shuffle.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_AS_OF, Params
from ..functions.labels import game_phase, miss_category, miss_context, position_status, surrogate_key
from ..functions.pgn import clock_seconds, clock_texts, move_tokens
from ..sources.games import INGESTED, by_game
from ..sql import with_ctes
from .games import GAMES_CHAIN


def game_texts(raw_games: DataFrame) -> DataFrame:
    """One ``(uuid, pgn)`` per game: both views share the text; if they differ the greatest is used."""
    return raw_games.select("uuid", "pgn").groupBy("uuid").agg(F.max("pgn").alias("pgn"))


def extract_clock_times(texts: DataFrame) -> DataFrame:
    """One row per clock tag: ``move_number`` is its position among the well-formed tags."""
    return number_clocks(texts.select("uuid", clock_texts(F.col("pgn")).alias("clocks")))


def number_clocks(games: DataFrame) -> DataFrame:
    """One row per entry of each game's ``clocks``, numbered from 1."""
    exploded = games.select("uuid", F.posexplode("clocks").alias("pos", "time_remaining"))
    return exploded.select(
        "uuid",
        (F.col("pos") + 1).cast("long").alias("move_number"),
        clock_seconds(F.col("time_remaining")).alias("time_remaining_seconds"),
        "time_remaining",
    )


def extract_moves(texts: DataFrame) -> DataFrame:
    """Main-line plies in the notation as written, numbered from 1; legality is not checked."""
    exploded = texts.select("uuid", F.posexplode(move_tokens(F.col("pgn"))).alias("pos", "move"))
    return exploded.select("uuid", (F.col("pos") + 1).cast("long").alias("move_number"), "move")


def latest_scores(scored: DataFrame, parts: int | None = None, games: DataFrame | None = None) -> DataFrame:
    """One scored row per ``(uuid, move_number)``: the latest scoring batch, then the greatest score.

    With ``games`` only the scores of their ``uuid`` are taken, in the same shuffle.
    """
    s = by_game(scored, parts)
    if games is not None:
        s = s.join(games.select("uuid"), "uuid", "left_semi")
    picked = s.groupBy("uuid", "move_number").agg(
        F.max_by(F.struct("move", "score_white", "log_timestamp"),
                 F.struct(F.col("log_timestamp"), F.col("score_white").isNotNull(), F.col("score_white"))
                 ).alias("r"))
    return picked.select("uuid", "move_number", "r.move", "r.score_white", "r.log_timestamp")


def enrich_plies(games: DataFrame, scores: DataFrame, clocks: DataFrame, params: Params = DEFAULT,
                 carry: tuple[str, ...] = ()) -> DataFrame:
    """Join scoped game views to their scored plies and clocks and derive the ply's perspective.

    ``games`` needs ``uuid, username, playing_as``; ``scores`` one row per ply
    (see ``latest_scores``); ``clocks`` the output of ``extract_clock_times``.
    Plies lacking a score or a clock row are dropped; ``lag`` then spans the gap.
    Columns named in ``carry`` are copied from the game rows.
    """
    g = games.select("uuid", "username", "playing_as", *carry)
    s = scores.select("uuid", "move_number", "move", "score_white")
    c = clocks.select("uuid", "move_number", "time_remaining_seconds")
    j = g.join(s, "uuid").join(c, ["uuid", "move_number"])  # scores of other games go first

    colour = F.when(F.col("move_number") % 2 == 1, F.lit("White")).otherwise(F.lit("Black"))
    j = j.withColumns({
        "player_color_turn": colour,
        "game_phase": game_phase(F.col("move_number"), params),
    })
    j = j.withColumns({
        "is_playing_turn": F.when(F.col("playing_as").isNotNull(), F.col("player_color_turn") == F.col("playing_as")),
        "score_playing": (F.when(F.col("playing_as") == "White", F.col("score_white"))
                          .when(F.col("playing_as") == "Black", -F.col("score_white"))),
    })
    w = Window.partitionBy("uuid", "username").orderBy("move_number")
    t = F.col("time_remaining_seconds")
    white_first = F.first(F.when(F.col("player_color_turn") == "White", t), ignorenulls=True).over(w)
    black_first = F.first(F.when(F.col("player_color_turn") == "Black", t), ignorenulls=True).over(w)
    base = F.when(F.col("player_color_turn") == "White", white_first).otherwise(black_first)
    prev = F.lag("score_playing").over(w)
    j = j.withColumns({
        "playing_turn_name": F.when(F.col("is_playing_turn"), F.lit("Playing Turn")).otherwise(F.lit("Opponent Turn")),
        "prev_score_playing": prev,
        "prct_time_remaining": F.when(base != 0, t / base),
    })
    j = j.withColumn("variance_score_playing", F.col("score_playing") - F.col("prev_score_playing"))
    return j.select(
        "uuid", "username", "move_number", "move", "score_white", "player_color_turn", "game_phase",
        "is_playing_turn", "playing_turn_name", "score_playing", "prev_score_playing", "variance_score_playing",
        "time_remaining_seconds", "prct_time_remaining", "playing_as", *carry,
    )


def classify_misses(plies: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Grade both sides' moves and give blunders their context.

    The player's own plies are graded on the drop of their score; the
    opponent's plies on the rise of the player's score, i.e. the same rule on
    negated scores. A ply's status is its side's position label; the context
    of a blunder is 'Throw' from an even or worse position and 'Missed
    Opportunity' from an advantage, judged one ply earlier.
    """
    s, p, d = F.col("score_playing"), F.col("prev_score_playing"), F.col("variance_score_playing")
    own = F.col("is_playing_turn")
    cat_playing = F.when(own & d.isNotNull(), miss_category(d, p, s, params))
    cat_opponent = F.when((~own) & d.isNotNull(), miss_category(-d, -p, -s, params))
    out = plies.withColumns({
        "miss_category_playing": cat_playing,
        "miss_category_opponent": cat_opponent,
        "position_status_playing": position_status(s, params),
        "position_status_opponent": position_status(-s, params),
        "prev_position_status_playing": position_status(p, params),
        "prev_position_status_opponent": position_status(-p, params),
    })
    mn = F.col("move_number")
    return out.withColumns({
        "miss_move_number_playing": F.when(F.col("miss_category_playing").isNotNull(), mn),
        "massive_blunder_move_number_playing": F.when(F.col("miss_category_playing") == "Massive Blunder", mn),
        "miss_move_number_opponent": F.when(F.col("miss_category_opponent").isNotNull(), mn),
        "miss_context_playing": miss_context(F.col("miss_category_playing"), F.col("prev_position_status_playing")),
        "miss_context_opponent": miss_context(F.col("miss_category_opponent"), F.col("prev_position_status_opponent")),
    })


FCT_GAME_MOVES_COLUMNS = [
    "games_sk", "players_sk", "uuid", "username", "move_number", "move", "score_white", "player_color_turn",
    "game_phase", "is_playing_turn", "playing_turn_name", "score_playing", "prev_score_playing",
    "variance_score_playing", "time_remaining_seconds", "prct_time_remaining", "miss_category_playing",
    "miss_move_number_playing", "massive_blunder_move_number_playing", "miss_category_opponent",
    "miss_move_number_opponent", "position_status_playing", "position_status_opponent",
    "prev_position_status_playing", "prev_position_status_opponent", "miss_context_playing",
    "miss_context_opponent", "run_timestamp",
]


def fct_game_moves(dim: DataFrame, scores: DataFrame, clocks: DataFrame, as_of: datetime = DEFAULT_AS_OF,
                   params: Params = DEFAULT, carry: tuple[str, ...] = ()) -> DataFrame:
    """Move fact: every classified ply of every game view of the game dimension."""
    plies = classify_misses(enrich_plies(dim, scores, clocks, params, carry), params)
    plies = plies.withColumns({
        "games_sk": surrogate_key("uuid", "username"),
        "players_sk": surrogate_key("username"),
        "run_timestamp": F.lit(as_of).cast("timestamp"),
    })
    return plies.select(*FCT_GAME_MOVES_COLUMNS, *carry)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

CLOCKS = r"""
texts AS (SELECT uuid, max(pgn) AS pgn FROM ingested GROUP BY uuid),
tags AS (SELECT uuid, regexp_extract_all(pgn, '\[%clk (\d+:\d{2}:\d{2}(?:\.\d)?)\]', 1) AS t FROM texts),
clocks AS (
    SELECT uuid, CAST(i AS BIGINT) AS move_number,
           CAST(split_part(x, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(x, ':', 2) AS DOUBLE) * 60
               + CAST(split_part(x, ':', 3) AS DOUBLE) AS time_remaining_seconds,
           x AS time_remaining
    FROM (SELECT uuid, unnest(t) AS x, unnest(range(1, len(t) + 1)) AS i FROM tags WHERE len(t) > 0)
)"""

SCORES = r"""
scores AS (
    SELECT uuid, move_number, move, score_white FROM (
        SELECT *, row_number() OVER (PARTITION BY uuid, move_number
                                     ORDER BY log_timestamp DESC, score_white DESC NULLS LAST) AS rn
        FROM scored_plies) WHERE rn = 1
)"""

ENRICHED = r"""
joined AS (
    SELECT d.uuid, d.username, d.playing_as, s.move_number, s.move, s.score_white, c.time_remaining_seconds,
           CASE WHEN s.move_number % 2 = 1 THEN 'White' ELSE 'Black' END AS player_color_turn
    FROM dim d JOIN scores s ON s.uuid = d.uuid
    JOIN clocks c ON c.uuid = s.uuid AND c.move_number = s.move_number
),
perspective AS (
    SELECT *,
           CASE WHEN move_number <= 15 THEN '1-Early Game' WHEN move_number <= 35 THEN '2-Mid Game'
                WHEN move_number <= 65 THEN '3-Late Game' ELSE '4-Very Late Game' END AS game_phase,
           CASE WHEN playing_as IS NULL THEN NULL ELSE player_color_turn = playing_as END AS is_playing_turn,
           CASE playing_as WHEN 'White' THEN score_white WHEN 'Black' THEN -score_white END AS score_playing
    FROM joined
),
enriched AS (
    SELECT uuid, username, move_number, move, score_white, player_color_turn, game_phase, is_playing_turn,
           CASE WHEN is_playing_turn THEN 'Playing Turn' ELSE 'Opponent Turn' END AS playing_turn_name,
           score_playing,
           lag(score_playing) OVER (PARTITION BY uuid, username ORDER BY move_number) AS prev_score_playing,
           score_playing - lag(score_playing) OVER (PARTITION BY uuid, username ORDER BY move_number)
               AS variance_score_playing,
           time_remaining_seconds,
           time_remaining_seconds / NULLIF(first_value(time_remaining_seconds) OVER (
               PARTITION BY uuid, username, player_color_turn ORDER BY move_number), 0) AS prct_time_remaining
    FROM perspective
)"""

CLASSIFIED = r"""
graded AS (
    SELECT *,
           CASE WHEN is_playing_turn AND variance_score_playing IS NOT NULL THEN
               CASE WHEN variance_score_playing <= -600 AND prev_score_playing > -200 AND score_playing < 200
                        THEN 'Massive Blunder'
                    WHEN variance_score_playing <= -250 AND prev_score_playing > -200 AND score_playing < 200
                        THEN 'Blunder'
                    WHEN variance_score_playing <= -100 THEN 'Mistake' END END AS miss_category_playing,
           CASE WHEN NOT is_playing_turn AND variance_score_playing IS NOT NULL THEN
               CASE WHEN variance_score_playing >= 600 AND prev_score_playing < 200 AND score_playing > -200
                        THEN 'Massive Blunder'
                    WHEN variance_score_playing >= 250 AND prev_score_playing < 200 AND score_playing > -200
                        THEN 'Blunder'
                    WHEN variance_score_playing >= 100 THEN 'Mistake' END END AS miss_category_opponent,
           CASE WHEN abs(score_playing) <= 150 THEN 'Even' WHEN score_playing > 150 THEN 'Advantage'
                WHEN score_playing < -150 THEN 'Disadvantage' END AS position_status_playing,
           CASE WHEN abs(score_playing) <= 150 THEN 'Even' WHEN score_playing < -150 THEN 'Advantage'
                WHEN score_playing > 150 THEN 'Disadvantage' END AS position_status_opponent,
           CASE WHEN abs(prev_score_playing) <= 150 THEN 'Even' WHEN prev_score_playing > 150 THEN 'Advantage'
                WHEN prev_score_playing < -150 THEN 'Disadvantage' END AS prev_position_status_playing,
           CASE WHEN abs(prev_score_playing) <= 150 THEN 'Even' WHEN prev_score_playing < -150 THEN 'Advantage'
                WHEN prev_score_playing > 150 THEN 'Disadvantage' END AS prev_position_status_opponent
    FROM enriched
),
moves AS (
    SELECT *,
           CASE WHEN miss_category_playing IS NOT NULL THEN move_number END AS miss_move_number_playing,
           CASE WHEN miss_category_playing = 'Massive Blunder' THEN move_number END
               AS massive_blunder_move_number_playing,
           CASE WHEN miss_category_opponent IS NOT NULL THEN move_number END AS miss_move_number_opponent,
           CASE WHEN miss_category_playing IN ('Blunder', 'Massive Blunder') THEN
               CASE WHEN prev_position_status_playing IN ('Even', 'Disadvantage') THEN 'Throw'
                    WHEN prev_position_status_playing = 'Advantage' THEN 'Missed Opportunity' END
           END AS miss_context_playing,
           CASE WHEN miss_category_opponent IN ('Blunder', 'Massive Blunder') THEN
               CASE WHEN prev_position_status_opponent IN ('Even', 'Disadvantage') THEN 'Throw'
                    WHEN prev_position_status_opponent = 'Advantage' THEN 'Missed Opportunity' END
           END AS miss_context_opponent
    FROM graded
)"""

PLY_CHAIN = GAMES_CHAIN + (CLOCKS, SCORES, ENRICHED, CLASSIFIED)

EXTRACT_CLOCK_TIMES_SQL = with_ctes(INGESTED, CLOCKS) + """
SELECT uuid, move_number, time_remaining_seconds, time_remaining FROM clocks"""

ENRICH_PLIES_SQL = with_ctes(*GAMES_CHAIN, CLOCKS, SCORES, ENRICHED) + """
SELECT * FROM enriched"""

CLASSIFY_PLAYER_MISSES_SQL = with_ctes(*PLY_CHAIN) + """
SELECT uuid, username, move_number, miss_category_playing, miss_move_number_playing,
       massive_blunder_move_number_playing FROM moves"""

CLASSIFY_OPPONENT_MISSES_SQL = with_ctes(*PLY_CHAIN) + """
SELECT uuid, username, move_number, miss_category_opponent, miss_move_number_opponent FROM moves"""

ADD_MISS_CONTEXT_SQL = with_ctes(*PLY_CHAIN) + """
SELECT uuid, username, move_number, position_status_playing, position_status_opponent,
       prev_position_status_playing, prev_position_status_opponent, miss_context_playing,
       miss_context_opponent FROM moves"""
