"""Hand-worked cases: every threshold at its edge, the opening hierarchy, and small operator cases."""

from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rookery.config import DEFAULT
from rookery.functions.labels import rating_range
from rookery.operators import games as games_ops
from rookery.operators import openings as open_ops
from rookery.operators import players as player_ops
from rookery.operators import plies as ply_ops
from rookery.operators import stats as stats_ops
from rookery.sources import archives as arch_src

UTC = timezone.utc

# One game with the tracked player as White: (ply, score_white, clock seconds).
THRESHOLD_GAME = [
    (1, 20, 180.0), (2, 30, 180.0), (3, -70, 171.0), (4, 180, 189.0), (5, -420, 99.0), (6, 150, 162.0),
    (7, -100, 90.0), (8, -200, 144.0), (9, -900, 45.0), (10, 500, 135.0), (11, 200, 36.0),
]


@pytest.fixture(scope="module")
def threshold_moves(spark):
    games = spark.createDataFrame([("g1", "ann", "White")], "uuid string, username string, playing_as string")
    scores = spark.createDataFrame([("g1", p, f"m{p}", s) for p, s, _ in THRESHOLD_GAME],
                                   "uuid string, move_number long, move string, score_white long")
    clocks = spark.createDataFrame([("g1", p, c) for p, _, c in THRESHOLD_GAME],
                                   "uuid string, move_number long, time_remaining_seconds double")
    return ply_ops.fct_game_moves(games, scores, clocks)


def test_threshold_game_plies(threshold_moves):
    rows = {r.move_number: r for r in threshold_moves.collect()}
    cat = {p: r.miss_category_playing or r.miss_category_opponent for p, r in rows.items()}
    ctx = {p: r.miss_context_playing or r.miss_context_opponent for p, r in rows.items()}
    assert cat == {1: None, 2: None, 3: "Mistake", 4: "Blunder", 5: "Massive Blunder", 6: "Blunder",
                   7: "Blunder", 8: None, 9: "Mistake", 10: "Massive Blunder", 11: "Mistake"}
    assert ctx == {1: None, 2: None, 3: None, 4: "Throw", 5: "Missed Opportunity", 6: "Missed Opportunity",
                   7: "Throw", 8: None, 9: None, 10: "Missed Opportunity", 11: None}
    ratios = {p: round(r.prct_time_remaining, 2) for p, r in rows.items()}
    assert ratios == {1: 1.0, 2: 1.0, 3: 0.95, 4: 1.05, 5: 0.55, 6: 0.9, 7: 0.5, 8: 0.8, 9: 0.25,
                      10: 0.75, 11: 0.2}
    status = {p: r.position_status_playing for p, r in rows.items()}
    assert status[4] == "Advantage" and status[5] == "Disadvantage" and status[6] == "Even"
    assert rows[1].variance_score_playing is None and rows[2].variance_score_playing == 10


def test_threshold_game_stats(threshold_moves):
    s = stats_ops.fct_games_stats(threshold_moves).collect()[0]
    assert (s.nb_moves, s.nb_blunder_massive_blunder_playing, s.nb_massive_blunder_playing) == (11, 2, 1)
    assert s.massive_blunder_move_number_playing == "5"
    assert s.nb_moves_above_decisive_advantage == 0
    assert (s.score_playing_turn_5, s.score_playing_turn_10, s.score_playing_turn_15, s.score_playing_turn_50) \
        == (-420, 500, 200, 200)
    assert s.prct_time_remaining_playing_early is None and s.prct_time_remaining_playing_late is None
    assert (s.median_score_playing, s.min_score_playing, s.max_score_playing) == (20.0, -900, 500)
    assert (s.max_score_playing_range, s.max_score_playing_type) == ("500+", "No decisive advantage")
    assert s.first_blunder_massive_blunder_playing_prct_time_remaining == pytest.approx(0.5)
    assert s.first_massive_blunder_playing_prct_time_remaining == pytest.approx(0.55)
    assert s.first_missed_opp_massive_blunder_playing_prct_time_remaining == pytest.approx(0.55)
    assert s.first_throw_massive_blunder_playing_prct_time_remaining is None
    assert s.has_throw_blunder_playing == 1 and s.has_missed_opportunity_massive_blunder_playing == 1
    assert s.has_throw_massive_blunder_playing == 0
    # Throws plus missed opportunities equal blunders plus massive blunders.
    assert s.nb_throw_playing + s.nb_missed_opportunity_playing == s.nb_blunder_massive_blunder_playing


def test_two_views_mirror(spark):
    games = spark.createDataFrame([("g", "ann", "White"), ("g", "bob", "Black")],
                                  "uuid string, username string, playing_as string")
    scores = spark.createDataFrame([("g", p, "x", s) for p, s, _ in THRESHOLD_GAME],
                                   "uuid string, move_number long, move string, score_white long")
    clocks = spark.createDataFrame([("g", p, c) for p, _, c in THRESHOLD_GAME],
                                   "uuid string, move_number long, time_remaining_seconds double")
    m = ply_ops.fct_game_moves(games, scores, clocks)
    a = {r.move_number: r for r in m.filter("username = 'ann'").collect()}
    b = {r.move_number: r for r in m.filter("username = 'bob'").collect()}
    for p in a:
        assert a[p].score_playing == -b[p].score_playing
        assert a[p].miss_category_playing == b[p].miss_category_opponent
        assert a[p].miss_category_opponent == b[p].miss_category_playing


BOOK = [("e2e4", "A"), ("e2e4 e7e5", "B"), ("e2e4 e7e5 g1f3 b8c6 f1b5", "C"), ("d2d4 d7d5", "D")]


def test_opening_cases(spark):
    book = spark.createDataFrame([(u, "X00", n) for u, n in BOOK], "uci string, eco string, name string")
    hier = open_ops.build_opening_hierarchy(book)
    games = {"g1": "e2e4 e7e5 g1f3 b8c6 f1b5 a7a6", "g2": "e2e4 c7c5", "g3": "d2d4 d7d5 c2c4",
             "g4": "g1f3 b8c6 e2e4 e7e5 f1b5"}
    moves = spark.createDataFrame([(g, "ann", i + 1, mv) for g, line in games.items()
                                   for i, mv in enumerate(line.split())],
                                  "uuid string, username string, move_number long, move string")
    named = open_ops.match_game_openings(open_ops.game_opening_prefixes(moves), hier)
    got = {r.uuid: [r[f"uci_hierarchy_level_{i}_name"] for i in range(1, 11)] for r in named.collect()}
    assert got["g1"] == list("ABBBCCCCCC")
    assert got["g2"] == ["A"] * 10
    assert got["g3"] == [None] + ["D"] * 9
    assert got["g4"] == [None] * 10
    pre = {r.uuid: r for r in named.collect()}
    assert pre["g2"].opener_10_moves == "e2e4 c7c5" and pre["g1"].opener_3_moves == "e2e4 e7e5 g1f3"


def test_openings_in_either_notation(spark):
    book = spark.createDataFrame([("e2e4", "1. e4", "A"), ("e2e4 e7e5", "1. e4 e5", "B"), ("d2d4", None, "D")],
                                 "uci string, pgn string, name string").withColumn("eco", F.lit("X00"))
    hier = open_ops.build_opening_hierarchy(open_ops.in_both_notations(book), 3)
    games = {"squares": "e2e4 e7e5 g1f3", "written": "e4 e5 Nf3", "no text": "d4 d5"}
    moves = spark.createDataFrame([(g, "ann", i + 1, mv) for g, line in games.items() for i, mv in enumerate(line.split())],
                                  "uuid string, username string, move_number long, move string")
    named = open_ops.match_game_openings(open_ops.game_opening_prefixes(moves, 3), hier, 3)
    got = {r.uuid: [r[f"uci_hierarchy_level_{i}_name"] for i in range(1, 4)] for r in named.collect()}
    assert got == {"squares": list("ABB"), "written": list("ABB"), "no text": [None] * 3}


def test_hierarchy_levels_inherit(spark):
    book = spark.createDataFrame([(u, "X00", n) for u, n in BOOK], "uci string, eco string, name string")
    rows = {r.uci: r for r in open_ops.build_opening_hierarchy(book, levels=10).collect()}
    c = rows["e2e4 e7e5 g1f3 b8c6 f1b5"]
    assert [c[f"uci_hierarchy_level_{i}_name"] for i in range(1, 11)] == list("ABBBCCCCCC")
    assert rows["d2d4 d7d5"].uci_hierarchy_level_1_name is None
    assert rows["d2d4 d7d5"].uci_moves_depth == 2


def test_clock_tags(spark):
    # Made-up movetext for the test.
    pgn = "1. e4 {[%clk 0:03:00]} 1... e5 {[%clk 0:02:58.7]} 2. Nf3 {[%clk 0:02:55.25]}"
    texts = spark.createDataFrame([("g", pgn), ("h", None), ("i", "1. e4 e5")], "uuid string, pgn string")
    rows = ply_ops.extract_clock_times(texts).orderBy("uuid", "move_number").collect()
    assert [(r.uuid, r.move_number, r.time_remaining_seconds, r.time_remaining) for r in rows] == [
        ("g", 1, 180.0, "0:03:00"), ("g", 2, 178.7, "0:02:58.7")]


def test_extract_moves(spark):
    # Made-up movetext for the test.
    pgn = '[Event "x"]\n[Site "y"]\n\n1. e4 {[%clk 0:03:00]} 1... e5 (1... c5 2. Nf3) 2. Nf3+ 2... Nc6# 1-0'
    texts = spark.createDataFrame([("g", pgn), ("e", "")], "uuid string, pgn string")
    rows = ply_ops.extract_moves(texts).orderBy("move_number").collect()
    assert [(r.move_number, r.move) for r in rows] == [(1, "e4"), (2, "e5"), (3, "Nf3"), (4, "Nc6")]


def test_processable_filter(spark):
    std = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"
    rows = [("variant", "chess960", "x [%clk 0:01:00]", ""), ("empty", "chess", "", ""),
            ("noclock", "chess", "1. e4", ""), ("custom", "chess", "x [%clk 0:01:00]", "8/8/8/8/8/8/8/K6k w - - 0 1"),
            ("nullsetup", "chess", "x [%clk 0:01:00]", None), ("ok_empty", "chess", "x [%clk 0:01:00]", ""),
            ("ok_std", "chess", "x [%clk 0:01:00]", std)]
    df = spark.createDataFrame(rows, "uuid string, rules string, pgn string, initial_setup string")
    kept = sorted(r.uuid for r in games_ops.filter_processable(df).collect())
    assert kept == ["ok_empty", "ok_std"]


def test_scope_window(spark):
    as_of = datetime(2024, 2, 15, tzinfo=UTC)
    t0 = datetime(2023, 2, 1, tzinfo=UTC)
    df = spark.createDataFrame([("in", True, "blitz", t0), ("early", True, "blitz", datetime(2023, 1, 31, 23, 59, 59, tzinfo=UTC)),
                                ("daily", True, "daily", t0), ("unrated", False, "blitz", t0)],
                               "uuid string, rated boolean, time_class string, end_time timestamp")
    assert [r.uuid for r in games_ops.filter_scope(df, as_of).collect()] == ["in"]


def test_rating_bands(spark):
    df = spark.createDataFrame([(399,), (400,), (1799,), (1800,), (None,)], "r long")
    got = [r[0] for r in df.select(rating_range(F.col("r"))).collect()]
    assert got == ["0000-0400", "0400-0600", "1600-1800", "1800+", "1800+"]


def test_alias_lookup(spark):
    players = spark.createDataFrame([("ann2",), ("bob",)], "username string")
    aliases = spark.createDataFrame([("Ann2", "Ann"), ("ghost", "Nobody")], "username string, target_username string")
    got = {r.username: r.username_global for r in player_ops.dim_players(players, aliases).collect()}
    assert got == {"ann2": "Ann", "bob": "bob"}


def test_plan_archive_loads(spark):
    base = "https://api.example.org/pub/player/ann/games/"
    listed = spark.createDataFrame([("ann", base + m, m) for m in ["2023/12", "2024/01", "2024/02", "2024/03"]],
                                   "username string, archive_url string, month string")
    checked = spark.createDataFrame([(base + "2024/01",), (base + "2024/02",)], "archive_url string")
    got = sorted(r.month for r in arch_src.plan_archive_loads(listed, checked, "2024/01", "2024/12").collect())
    assert got == ["2024/02", "2024/03"]
    empty = spark.createDataFrame([], "archive_url string")
    got = sorted(r.month for r in arch_src.plan_archive_loads(listed, empty, "2024/01", "2024/12").collect())
    assert got == ["2024/01", "2024/02", "2024/03"]
