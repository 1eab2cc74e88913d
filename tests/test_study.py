"""Study reports on small frames with results worked out by hand."""

import numpy as np
import pytest

from rookery.operators import study

MOVES = ("uuid string, username string, move_number long, score_playing long, prev_score_playing long, is_playing_turn boolean, game_phase string, "
         "miss_category_playing string, miss_category_opponent string, miss_context_opponent string, playing_result string, playing_rating_range string")


@pytest.fixture(scope="module")
def owners(spark):
    return spark.createDataFrame([("ann", "Ann"), ("anna", "Ann"), ("bea", "Bea")], "username string, username_global string")


def plies(spark, *rows):
    """Rows of (uuid, username, ply, score, score before, phase, own miss, opponent's miss, its context, result)."""
    return spark.createDataFrame([(*r[:5], r[2] % 2 == 1, *r[5:], "0800-1000") for r in rows], MOVES)


def test_advantages_converted(spark, owners):
    late, mid = "3-Late Game", "2-Mid Game"
    rows = [("1", "ann", 20, 301, None, mid, None, "Massive Blunder", "Throw", "Win"), ("1", "ann", 36, None, None, late, None, None, None, "Win"),
            ("1", "ann", 37, 300, None, late, None, None, None, "Win"), ("1", "ann", 38, 900, None, late, None, None, None, "Win"),
            ("2", "anna", 36, 301, None, late, None, "Blunder", "Throw", "Lose"), ("3", "bea", 36, -1, None, late, None, None, None, "Win"), ("4", "bea", 36, 0, None, late, None, None, None, "Lose")]
    got = {(r.username_global, r.situation): tuple(r)[2:] for r in study.advantage_conversion(plies(spark, *rows), owners, 2).collect()}
    assert got == {("Ann", "opponent throw"): (1, 1, 1.0, 1, 1.0), ("Ann", "winning peak"): (2, 1, 0.5, 1, 0.5), ("Ann", "late advantage"): (1, 0, 0.0, 1, 0.0),
                   ("Ann", "late balance"): (1, 1, 1.0, 2, 0.5), ("Bea", "late balance"): (1, 0, 0.0, 2, 0.5)}
    assert study.advantage_conversion(plies(spark, *rows), owners, 3).isEmpty()


def test_games_that_show_the_widest_gap(spark):
    obt = spark.createDataFrame([("k2", "Ann", 1, 1, 5), ("k1", "Ann", 0, 1, 5), ("k3", "Ann", 1, 0, 9), ("k4", "Ann", None, 1, 7), ("k5", "Bea", 1, 1, 7)],
                                "games_sk string, username_global string, has_a int, has_b int, day int").selectExpr("*", "'u' AS url", "make_timestamp(2026, 1, day, 0, 0, 0) AS end_time")
    rates = spark.createDataFrame([("Ann", 0.5, 0.3), ("Bea", 0.4, 0.1), ("Cy", 0.5, 0.2)], "username_global string, has_a double, has_b double")
    spread = spark.createDataFrame([("has_a", 0.4), ("has_b", 0.1)], "metric string, median_value double")
    got = sorted((r.username_global, r.review_rank, r.games_sk, r.issue, r.gap) for r in study.games_to_review(obt, rates, spread, ["has_a", "has_b"]).collect())
    assert got == [("Ann", 1, "k4", "has_b", 0.2), ("Ann", 2, "k1", "has_b", 0.2), ("Ann", 3, "k2", "has_b", 0.2)]


def test_moves_that_a_better_one_beats(spark, owners):
    played = [("1", "ann", "a", -50), ("2", "anna", "a", -30), ("3", "bea", "b", 10), ("4", "bea", "b", 30), ("5", "bea", "c", 500), ("6", "ann", "d", 20), ("7", "bea", "d", 20)]
    moves = plies(spark, *[(g, who, 1, score, None, "1-Early Game", None, None, None, "Win") for g, who, _, score in played], ("1", "ann", 3, -9, None, "1-Early Game", None, None, None, "Win"))
    positions = spark.createDataFrame([(g, n, uci, "P") for g, _, uci, _ in played for n in (1, 1)] + [("1", 3, "z", "Q")], "uuid string, move_number long, uci string, epd string")
    got = [tuple(r) for r in study.opening_leaks(moves, positions, owners, 2).collect()]
    # c was played once only; b and d score alike, and b comes first.
    assert [(r[0], r[2], *r[3:]) for r in got] == [("Ann", "a", 2, -40.0, "b", 20.0)]


def test_means_that_never_fall():
    assert study.rising_means(np.array([0, 1, 0.5]), np.array([1, 1, 1])).tolist() == [0, 0.75, 0.75]
    assert study.rising_means(np.array([1.0, 0.0, 0.0, 2.0]), np.array([1, 1, 2, 5])).tolist() == [0.25, 0.25, 0.25, 2]


def test_chances_given_away(spark, owners):
    phase = "1-Early Game"
    rows = [("1", "ann", 1, 0, None, phase, None, None, None, "Lose"), ("2", "ann", 1, 100, 0, phase, None, None, None, "Win"), ("3", "anna", 1, 200, None, phase, None, None, None, "Draw"),
            ("4", "ann", 3, 0, 200, phase, "Blunder", None, None, "Lose"), ("5", "ann", 2, 0, 200, phase, "Blunder", None, None, "Lose"), ("6", "bea", 1, 0, 100, phase, "Mistake", None, None, None)]
    moves = plies(spark, *rows).withColumnRenamed("uuid", "games_sk")
    got = [tuple(r) for r in study.win_chance_lost(moves, owners).collect()]
    assert got == [("Ann", phase, 2, 2, 0.75, 0.75)]  # one rise that costs nothing, one fall from 0.75 to 0
