"""Position and progress reports on small frames with results worked out by hand."""

from datetime import datetime

import pytest

from rookery.operators import positions, progress

PLIES = "uuid string, move_number long, uci string, epd string"


def test_openings_by_position(spark):
    played = [("same", 1, "a", "P1"), ("same", 2, "b", "P2"), ("same", 2, "b", "P2"), ("same", 3, "x", None),
              ("other", 1, "b", "Q"), ("other", 2, "a", "P2"), ("gap", 2, "b", "P2"), ("none", 1, "z", "Q")]
    book = [("a", "P1", "Z line", "A00"), ("a b", "P2", "M line", "B01"), ("c d", "P2", "K line", "B02")]
    got = {r.uuid: tuple(r)[1:] for r in positions.opening_transpositions(
        spark.createDataFrame(played, PLIES), spark.createDataFrame(book, "uci string, epd string, name string, eco string")).collect()}
    assert got == {"same": (2, "P2", "B02", "K line", False), "other": (2, "P2", "B02", "K line", True),
                   "gap": (2, "P2", "B02", "K line", None), "none": (None,) * 5}


def test_moves_from_a_position(spark):
    # The first game comes back to the start position and leaves it by another move.
    start = positions.START_POSITION
    played = [("g1", 1, "a", "P"), ("g1", 2, "b", start), ("g1", 3, "c", None), ("g1", 4, "d", "R"), ("g2", 1, "a", "P"), ("g3", 2, "b", "P")]
    games = [("g1", "ann", "win", "resigned"), ("g1", "bea", "resigned", "win"), ("g2", "ann", "agreed", "agreed")]
    got = {(r.epd, r.uci): tuple(r)[2:] for r in positions.position_explorer(
        spark.createDataFrame(played, PLIES), spark.createDataFrame(games, "uuid string, username string, white__result string, black__result string"), 2).collect()}
    assert got == {(start, "a"): (2, 2, 1, 1, 0), (start, "c"): (2, 1, 1, 0, 0)}


def test_monthly_progress(spark):
    games = [("1", "ann", "k2", "2026-01", datetime(2026, 1, 5), 900, 950, "Win"), ("2", "ann", "k1", "2026-01", datetime(2026, 1, 5), 910, 950, "Lose"),
             ("3", "ann", "k3", "2026-01", datetime(2026, 1, 9), None, 950, "Win"), ("4", "ann", "k4", "2026-03", datetime(2026, 3, 1), 940, 900, "Win")]
    dim = spark.createDataFrame([(*g, "blitz") for g in games], "uuid string, username string, games_sk string, end_time_month string, end_time timestamp, "
                                "playing_rating long, opponent_rating long, playing_result string, time_class string")
    counts = spark.createDataFrame([("1", "ann", 3), ("2", "ann", 0)], "uuid string, username string, nb_blunder_massive_blunder_playing long")
    got = {r.end_time_month: tuple(r)[3:] for r in progress.monthly_progress(dim, counts).collect()}
    assert got == {"2026-01": (3, 910, None, 2, 0.5, 1.5), "2026-03": (1, 940, 30, 0, None, None)}


@pytest.fixture(scope="module")
def plies(spark):
    rows = [("1", "ann", "1-Early", 0.3, "Blunder"), ("1", "ann", "2-Mid", 0.29, None), ("2", "anna", "1-Early", 1.2, "Massive Blunder"),
            ("2", "anna", "1-Early", None, "Mistake"), ("3", "bea", "1-Early", 0.05, None), ("4", "bea", "1-Early", 0.05, None), ("5", "cy", "1-Early", 0.5, "Blunder")]
    return spark.createDataFrame([(*r, True, "blitz", "180", "0800-1000") for r in rows], "uuid string, username string, game_phase string, prct_time_remaining double, "
                                 "miss_category_playing string, is_playing_turn boolean, time_class string, time_control string, playing_rating_range string")


@pytest.fixture(scope="module")
def owners(spark):
    return spark.createDataFrame([("ann", "Ann"), ("anna", "Ann"), ("bea", "Bea"), ("cy", "Cy")], "username string, username_global string")


def test_blunders_by_clock(plies, owners):
    got = {(r.username_global, r.clock_band): (r.own_plies, r.blunders, r.massive_blunders, r.blunder_rate, r.usual_rate) for r in progress.time_pressure_blunders(plies, owners).collect()}
    assert got == {("Ann", 3): (1, 1, 0, 1.0, 2 / 3), ("Ann", 2): (1, 0, 0, 0.0, 2 / 3), ("Ann", 10): (1, 1, 1, 1.0, 2 / 3),
                   ("Bea", 0): (2, 0, 0, 0.0, 0.0), ("Cy", 5): (1, 1, 0, 1.0, 1.0)}


def test_blunders_by_phase(plies, owners):
    got = {(r.username_global, r.game_phase): tuple(r)[4:] for r in progress.phase_blunder_rates(plies, owners, min_games=2).collect()}
    rate = 2 / 3
    assert got[("Ann", "1-Early")] == pytest.approx((3, 2, rate, 2, rate / 4, rate / 2, 3 * rate / 4))
    assert got[("Bea", "1-Early")][:4] == (2, 0, 0.0, 2) and got[("Ann", "2-Mid")][3] == 1
    assert len(got) == 3
