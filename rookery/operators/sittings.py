"""Whether players win less and blunder more the longer they play in one sitting, and right after a loss.

A busy player may own a third of all games, so no task orders all games of a
player. Games are ordered within an hour. What passes from one hour to the
next (how long the sitting is, when its last game ended and how) is worked out
on one row per player and hour, of which the calendar bounds the number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from ..sql import with_ctes
from .analytics import PLAYER
from .players import PLAYERS
from .stats import STATS_CHAIN

BREAK_MINUTES = 30


def _goes_on(start: Column, previous_end: Column, minutes: int) -> Column:
    """Whether a game belongs to the sitting of the one before; not if there is none or its start is unknown."""
    return F.coalesce(start <= previous_end + 60 * minutes, F.lit(False))


def place_in_sitting(games: DataFrame, minutes: int = BREAK_MINUTES) -> DataFrame:
    """Add ``game_in_sitting`` (from 1) and ``after_loss``, by ``end_time`` and then ``games_sk``.

    A game goes on with the sitting if it starts at most ``minutes`` after the
    end of the player's game before it. ``start_time`` is in epoch seconds.
    """
    hour = [PLAYER, "hour"]
    in_hour = Window.partitionBy(*hour).orderBy("end_time", "games_sk")
    rows = games.withColumn("ended", F.unix_seconds("end_time")).withColumn("hour", F.floor(F.col("ended") / 3600))
    rows = rows.withColumns({"place": F.row_number().over(in_hour), "result_before": F.lag("playing_result").over(in_hour),
                             "goes_on": _goes_on(F.col("start_time"), F.lag("ended").over(in_hour), minutes)})
    opener = F.when((F.col("place") > 1) & ~F.col("goes_on"), F.col("place"))
    rows = materialize(rows.withColumn("opened_at", F.max(opener).over(in_hour)), "games-by-hour")

    hours = rows.groupBy(*hour).agg(F.count("*").alias("n"), F.max("opened_at").alias("opened_at"), F.min_by("start_time", "place").alias("start"),
                                    F.max("ended").alias("ended"), F.max_by("playing_result", "place").alias("result"))
    by_hour = Window.partitionBy(PLAYER).orderBy("hour")
    hours = hours.withColumn("continued", _goes_on(F.col("start"), F.lag("ended").over(by_hour), minutes))
    # Hours that one sitting spans without a break inside share a number with the hour that it began in.
    hours = hours.withColumn("stretch", F.count_if(~F.col("continued") | F.col("opened_at").isNotNull()).over(by_hour))
    open_games = F.col("n") - F.coalesce("opened_at", F.lit(1)) + 1
    hours = hours.withColumn("length", F.sum(open_games).over(Window.partitionBy(PLAYER, "stretch").orderBy("hour")))
    carried = hours.select(*hour, "continued", F.when(F.col("continued"), F.lag("length").over(by_hour)).otherwise(0).alias("carried"),
                           F.lag("result").over(by_hour).alias("carried_result"))

    first = F.col("place") == 1
    goes_on = F.when(first, F.col("continued")).otherwise(F.col("goes_on"))
    before = F.when(first, F.col("carried_result")).otherwise(F.col("result_before"))
    number = F.when(F.col("opened_at").isNull(), F.col("place") + F.col("carried")).otherwise(F.col("place") - F.col("opened_at") + 1)
    return rows.join(carried, hour).select(*games.columns, number.cast("long").alias("game_in_sitting"),
                                           (goes_on & F.coalesce(before == "Lose", F.lit(False))).alias("after_loss"))


def session_form(games: DataFrame, move_counts: DataFrame, minutes: int = BREAK_MINUTES) -> DataFrame:
    """Win rate and blunders by a game's number in its sitting and by whether it follows a loss there.

    ``games`` is the game dimension with ``username_global``. Games without
    ``move_counts`` count in everything but the blunders.
    """
    counts = move_counts.select("uuid", "username", F.col("nb_blunder_massive_blunder_playing").alias("blunders"))
    known = games.select("uuid", "username", PLAYER, "games_sk", "start_time", "end_time", "playing_result").join(counts, ["uuid", "username"], "left")
    won = F.when(F.col("playing_result").isin("Win", "Lose"), (F.col("playing_result") == "Win").cast("int"))
    return place_in_sitting(known, minutes).groupBy(PLAYER, "game_in_sitting", "after_loss").agg(
        F.count("*").alias("n_games"), F.avg(won).alias("win_rate"), F.avg("blunders").alias("blunders_per_game"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark job with it.

SITTINGS = r"""
timed AS (
    SELECT d.games_sk, d.playing_result, d.end_time, i.start_time, p.username_global, s.nb_blunder_massive_blunder_playing AS blunders
    FROM dim d JOIN ingested i USING (uuid, username) JOIN dim_players p USING (username) LEFT JOIN stats s USING (uuid, username)
),
followed AS (
    SELECT *, lag(playing_result) OVER w AS result_before, coalesce(start_time <= epoch(lag(end_time) OVER w) + 1800, false) AS goes_on
    FROM timed WINDOW w AS (PARTITION BY username_global ORDER BY end_time, games_sk)
),
numbered AS (
    SELECT *, count(*) FILTER (NOT goes_on) OVER (PARTITION BY username_global ORDER BY end_time, games_sk) AS sitting FROM followed
),
placed AS (
    SELECT *, row_number() OVER (PARTITION BY username_global, sitting ORDER BY end_time, games_sk) AS game_in_sitting,
           goes_on AND coalesce(result_before = 'Lose', false) AS after_loss
    FROM numbered
)"""

SESSION_FORM_SQL = with_ctes(*STATS_CHAIN, PLAYERS, SITTINGS) + """
SELECT username_global, game_in_sitting, after_loss, count(*) AS n_games,
       count(*) FILTER (playing_result = 'Win') / nullif(count(*) FILTER (playing_result IN ('Win', 'Lose')), 0) AS win_rate,
       avg(blunders) AS blunders_per_game
FROM placed GROUP BY ALL"""
