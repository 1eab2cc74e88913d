"""Where players lose games and whether they improve: months, clock pressure and game phases.

Accounts are counted first and joined to their owners afterwards, so a busy
account is a few rows by the time players meet.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize
from .ranking import exact_percentiles

BLUNDERS = ("Blunder", "Massive Blunder")


def monthly_progress(games: DataFrame, move_counts: DataFrame) -> DataFrame:
    """Per account, time class and month: last rating and its change, results against stronger players, blunders.

    ``games`` is the game dimension; games without ``move_counts`` count in everything but the blunders.
    """
    stronger = F.coalesce((F.col("opponent_rating") > F.col("playing_rating")) & F.col("playing_result").isin("Win", "Lose"), F.lit(False))
    newest = F.when(F.col("playing_rating").isNotNull(), F.struct(-F.unix_micros("end_time"), F.col("games_sk")))
    counts = move_counts.select("uuid", "username", "nb_blunder_massive_blunder_playing")
    months = games.join(counts, ["uuid", "username"], "left").groupBy("username", "time_class", "end_time_month").agg(
        F.count("*").alias("n_games"), F.min_by("playing_rating", newest).cast("long").alias("last_rating"),
        F.count_if(stronger).alias("stronger_games"),
        F.avg(F.when(stronger, (F.col("playing_result") == "Win").cast("int"))).alias("stronger_win_rate"),
        F.avg("nb_blunder_massive_blunder_playing").alias("blunders_per_game"))
    before = F.lag("last_rating").over(Window.partitionBy("username", "time_class").orderBy("end_time_month"))
    return months.select("username", "time_class", "end_time_month", "n_games", "last_rating", (F.col("last_rating") - before).alias("rating_change"),
                         "stronger_games", "stronger_win_rate", "blunders_per_game")


def time_pressure_blunders(plies: DataFrame, players: DataFrame) -> DataFrame:
    """Blunder rates per player, time class and tenth of the clock left, beside the player's usual rate.

    ``plies`` are the move fact of decided games with their ``time_class``.
    """
    left = F.col("prct_time_remaining")
    band = reduce(lambda a, b: a + b, [(left >= tenth / 10).cast("int") for tenth in range(1, 11)])
    accounts = plies.filter(F.col("is_playing_turn") & left.isNotNull()).groupBy("username", "time_class", band.alias("clock_band")).agg(
        F.count("*").alias("own_plies"), F.count_if(F.col("miss_category_playing").isin(*BLUNDERS)).alias("blunders"),
        F.count_if(F.col("miss_category_playing") == "Massive Blunder").alias("massive_blunders"))
    owned = accounts.join(players.select("username", "username_global"), "username").groupBy("username_global", "time_class", "clock_band").agg(
        *[F.sum(c).alias(c) for c in ("own_plies", "blunders", "massive_blunders")])
    whole = Window.partitionBy("username_global", "time_class")
    return owned.withColumns({"blunder_rate": F.col("blunders") / F.col("own_plies"),
                              "usual_rate": F.sum("blunders").over(whole) / F.sum("own_plies").over(whole)})


def phase_blunder_rates(plies: DataFrame, players: DataFrame, min_games: int = 10) -> DataFrame:
    """Blunder rates per player and game phase beside the exact quartiles of the cohort.

    A cohort is a time control and a rating band; its members have at least
    ``min_games`` games in it. ``plies`` are the move fact of decided games
    with ``time_control`` and ``playing_rating_range``.
    """
    cohort = ["time_control", "playing_rating_range"]
    games = plies.filter("is_playing_turn").groupBy("uuid", "username", *cohort, "game_phase").agg(
        F.count("*").alias("own_plies"), F.count_if(F.col("miss_category_playing").isin(*BLUNDERS)).alias("blunders"))
    first = F.col("game_phase") == F.min("game_phase").over(Window.partitionBy("uuid", "username"))
    accounts = games.withColumn("games", first.cast("int")).groupBy("username", *cohort, "game_phase").agg(
        *[F.sum(c).alias(c) for c in ("own_plies", "blunders", "games")])
    owned = accounts.join(players.select("username", "username_global"), "username").groupBy(*cohort, "username_global", "game_phase").agg(
        *[F.sum(c).alias(c) for c in ("own_plies", "blunders", "games")])
    in_cohort = F.sum("games").over(Window.partitionBy(*cohort, "username_global"))
    members = owned.withColumn("games", in_cohort).filter(F.col("games") >= min_games).drop("games").withColumn("blunder_rate", F.col("blunders") / F.col("own_plies"))
    members = materialize(members, "cohort-rates")  # read twice below; the plies behind them are not
    quartiles = {"peer_q1": 0.25, "peer_median": 0.5, "peer_q3": 0.75}
    peers = exact_percentiles(members, [*cohort, "game_phase"], "blunder_rate", quartiles, count_name="n_peers")
    return members.join(peers, [*cohort, "game_phase"]).select(*cohort, "username_global", "game_phase", "own_plies", "blunders", "blunder_rate", "n_peers", *quartiles)
