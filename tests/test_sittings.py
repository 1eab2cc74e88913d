"""Sittings and model games on small frames: worked out by hand, and against a plain walk over each player's games."""

import random

from pyspark.sql import functions as F

from rookery.operators import sittings, study

GAMES = "username_global string, games_sk string, start_time long, ended long, playing_result string"


def placed(spark, games):
    frame = spark.createDataFrame(games, GAMES).withColumn("end_time", F.timestamp_seconds("ended")).drop("ended")
    return {r.games_sk: (r.game_in_sitting, r.after_loss) for r in sittings.place_in_sitting(frame).collect()}


def walked(games):
    """Number each player's games one after the other."""
    found, last = {}, {}
    for player, key, start, end, result in sorted(games, key=lambda g: (g[3], g[1])):
        number, ended, before = last.get(player, (0, None, None))
        goes_on = ended is not None and start is not None and start <= ended + 1800
        found[key] = (number + 1 if goes_on else 1, goes_on and before == "Lose")
        last[player] = (found[key][0], end, result)
    return found


def test_sittings_by_hand(spark):
    games = [("Ann", "a", 0, 600, "Lose"), ("Ann", "b", 2400, 3000, "Lose"), ("Ann", "c", 4801, 5000, "Win"), ("Ann", "d", None, 5100, None),
             ("Ann", "e", 5000, 7300, "Lose"), ("Ann", "f", 9000, 11000, "Win"), ("Bea", "g", 600, 700, "Win")]
    # b starts 30 minutes after a; c a second too late; d has no start; e overlaps it; f is in the hour after e.
    assert placed(spark, games) == {"a": (1, False), "b": (2, True), "c": (1, False), "d": (1, False), "e": (2, False), "f": (3, True), "g": (1, False)}
    assert placed(spark, []) == {}


def test_sittings_over_many_hours(spark):
    draw = random.Random(5)
    games, clock = [], {"Ann": 0, "Bea": 0}
    for n in range(600):
        player = draw.choice(["Ann", "Ann", "Bea"])
        start = clock[player] + draw.choice([-60, 0, 5, 900, 1800, 1801, 9000] if player == "Bea" else [0, 10, 60, 1700, 1800, 1801])
        clock[player] = max(clock[player], start + draw.choice([0, 60, 600, 5000]))
        games.append((player, f"{draw.random():.9f}", draw.choice([start] * 30 + [None]), clock[player], draw.choice(["Win", "Lose", "Draw", None])))
    found = walked(games)
    assert max(number for number, _ in found.values()) > 10
    assert placed(spark, games) == found


def test_win_that_followed_a_loss_longest(spark):
    games = spark.createDataFrame(
        [("l1", "1", "ann", 1000, "Lose", 1), ("w2", "2", "bea", 1500, "Win", 1), ("w3", "3", "cy", 1400, "Win", 2), ("w4", "4", "cy", 1500, "Win", 2),
         ("w5", "5", "dee", 900, "Win", 3), ("l6", "6", "eve", 1500, "Lose", 3), ("w1", "1", "Ann", 2000, "Win", 1), ("l7", "7", "ann", None, "Lose", 3)],
        "games_sk string, uuid string, username string, playing_rating long, playing_result string, day int").selectExpr(
        "*", "'u' || games_sk AS url", "make_timestamp(2026, 1, day, 0, 0, 0) AS end_time", "'blitz' AS time_class", "'White' AS playing_as")
    positions = spark.createDataFrame(
        [("1", 1, "P"), ("1", 1, "P"), ("1", 2, "Q"), ("1", 3, "R"), ("1", 4, None), ("2", 1, "P"), ("2", 8, "Q"), ("3", 2, "Q"), ("4", 2, "Q"), ("4", 5, None),
         ("5", 3, "R"), ("6", 1, "P"), ("7", 1, "P")], "uuid string, move_number long, epd string")
    got = {r.games_sk: tuple(r)[3:] for r in study.model_games(games, positions).collect()}
    # Only a weaker player shares R. Of the two best wins through Q the newer one counts; l1's own game, seen by another account, never does.
    # It does serve l6, which shares only the first position with it.
    assert got == {"l1": (2, "w4", "uw4", 1500), "l6": (1, "w1", "uw1", 2000), "l7": (None, None, None, None)}
    assert study.model_games(games.limit(0), positions).isEmpty()
