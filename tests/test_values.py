"""Reports, checks and source tables on small frames with results worked out by hand."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rookery.operators import analytics as an
from rookery.operators import stats
from rookery.session import new_work_dir
from rookery.sources import profiles
from rookery.sources.tables import read_table


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def scores(spark):
    """Ann's three games of A, two of B and one without an opening; Bea's one of A."""
    games = [("1", "ann", "A", 10, 0), ("2", "ann", "A", 20, None), ("3", "ann", "A", 60, None), ("4", "ann", "B", -5, 1), ("5", "ann", "B", 5, 1), ("6", "ann", None, 9, 9), ("7", "bea", "A", 0, 0)]
    frame = spark.createDataFrame(games, "games_sk string, username_global string, uci_hierarchy_level_2_name string, score_playing_turn_5 long, score_playing_turn_10 long")
    frame = frame.withColumns({f"score_playing_turn_{n}": F.lit(None).cast("long") for n in range(15, 55, 5)})
    return an.opening_score_distribution(frame, min_games=2)


def test_scores_of_openings_played_often(scores):
    assert rows(scores) == [("1", "ann", "A", 10, 0, 3), ("1", "ann", "A", 5, 10, 3), ("2", "ann", "A", 5, 20, 3), ("3", "ann", "A", 5, 60, 3),
                            ("4", "ann", "B", 10, 1, 2), ("4", "ann", "B", 5, -5, 2), ("5", "ann", "B", 10, 1, 2), ("5", "ann", "B", 5, 5, 2)]


def test_score_bands_and_quartiles(scores):
    band = {(r.opening, r.turn): tuple(r)[3:] for r in an.opening_score_progression(scores).collect()}
    assert band[("A", 5)] == pytest.approx((30, 12, 52, 3)) and band[("A", 10)] == (0, 0, 0, 3) and band[("B", 5)] == pytest.approx((0, -4, 4, 2))
    quartiles = {(r.opening, r.turn): tuple(r)[3:] for r in an.opening_score_quartiles(scores).collect()}
    assert quartiles[("A", 5)] == (15, 20, 40, 3) and quartiles[("B", 10)] == (1, 1, 1, 2)


def test_openings_are_ranked_by_games(scores):
    tied = scores.unionByName(scores.filter("opening = 'B'").withColumn("opening", F.lit("AB")))
    assert rows(an.rank_openings(tied)) == [("ann", "A", 3, 1), ("ann", "AB", 2, 2), ("ann", "B", 2, 3)]


def decided(spark, *games):
    """Rows of (key, player, day, result, opening)."""
    frame = spark.createDataFrame(games, "games_sk string, username_global string, day int, playing_result string, uci_hierarchy_level_1_name string")
    return frame.selectExpr("*", "'u' AS url", "make_timestamp(2026, 1, day, 0, 0, 0) AS end_time", "'White' AS playing_as", "'blitz' AS time_class")


def test_games_behind_the_most_played_opening(spark):
    obt = decided(spark, ("b", "ann", 1, "Win", "X"), ("a", "ann", 1, "Lose", "X"), ("c", "bea", 3, "Win", "X"), ("d", "ann", 9, "Win", "Y"), ("e", "ann", 9, "Win", None), ("f", "ann", 9, "Win", None))
    listed = {r.list_position: r.games_sk for r in an.list_games(obt).collect()}
    assert listed == {1: "c", 2: "a", 3: "b"}
    assert [r.games_sk for r in an.list_games(obt, opening="Y").collect()] == ["d"]


def test_choices_follow_earlier_ones(spark):
    obt = decided(spark, ("a", "bea", 1, "Win", "X"), ("b", "ann", 1, "Lose", None), ("c", "ann", 1, "Win", "Y"))
    every = {(r.field, r.position): r.value for r in an.facet_options(obt).collect()}
    assert (every[(an.PLAYER, 1)], every[(an.PLAYER, 2)], every[("uci_hierarchy_level_1_name", 1)], len(every)) == ("ann", "bea", "X", 8)
    ann = {(r.field, r.position): r.value for r in an.facet_options(obt, selections={an.PLAYER: "ann"}).collect()}
    assert (ann[(an.PLAYER, 2)], ann[("uci_hierarchy_level_1_name", 1)]) == ("bea", "Y")


def test_players_beside_their_peers(spark):
    games = [("ann", 0, 1), ("ann", 1, 2), ("ann", 1, 3), ("bea", 0, 1), ("bea", 0, 2), ("cy", 1, 1)]
    obt = spark.createDataFrame([(f"{who}{day}", who, flag, day) for who, flag, day in games], "games_sk string, username_global string, has_error int, day int").selectExpr("*", "make_timestamp(2026, 1, day, 0, 0, 0) AS end_time")
    assert rows(an.peer_game_counts(obt, 2)) == [("ann", 3), ("bea", 2)]
    found = {r.username_global: tuple(r)[1:] for r in an.player_benchmark(obt, last_n=2, min_games=2, metrics={"has_error": "mean"}).collect()}
    third = 2 / 3
    assert found["ann"] == ("has_error", pytest.approx(third), 1.0, 0.0, pytest.approx(third / 4), pytest.approx(third / 2), pytest.approx(third * 3 / 4), pytest.approx(third))
    assert found["bea"][1:3] == (0.0, 0.0) and set(found) == {"ann", "bea"}


def test_source_tables(spark):
    root = new_work_dir(spark, "sources")
    columns = "username string, player_id long, url string, title string, status string, country string, followers long, joined long, last_online long, is_streamer boolean, fetched_at timestamp"
    for followers in (1, 2):  # the later snapshot replaces the earlier one
        profiles.load_player_profiles(spark.createDataFrame([("ann", 1, "u", None, "basic", None, followers, 86400, 0, False, datetime(2026, 1, 1))], columns), root)
    profile = read_table(spark, root, "player_profiles").withColumn("day", F.unix_date(F.col("joined").cast("date"))).collect()
    assert [(r.followers, r.day) for r in profile] == [(2, 1)]
    check = spark.createDataFrame([("ann", None, 60, datetime(2026, 1, 1))], "username string, onlineStatus string, lastLoginDate long, check_time timestamp")
    for _ in range(2):  # repeats are kept
        profiles.append_online_status(check, root)
    seen = read_table(spark, root, "online_status").select("username", "online_status", F.unix_seconds("last_login_date").alias("at")).collect()
    assert [tuple(r) for r in seen] == [("ann", None, 60)] * 2
    book = spark.createDataFrame([("A", "<svg>")], "name string, img string")
    assert profiles.load_openings(book, root) and not profiles.load_openings(book.union(book), root)
    assert rows(read_table(spark, root, "opening_book")) == [("A",)]


def test_opponents_errors_are_counted_by_phase(spark):
    plies = [(1, "White", 0, None), (2, "Black", 700, 0), (3, "White", 0, 700), (40, "Black", 300, 0)]
    frame = spark.createDataFrame([("g", "ann", n, score, before, n % 2 == 1, "1-Early Game" if n < 16 else "3-Late Game", None, None if n != 2 and n != 40 else "Massive Blunder" if n == 2 else "Blunder", None, "Throw" if n in (2, 40) else None, None, None)
                                   for n, _, score, before in plies], "uuid string, username string, move_number long, score_playing long, prev_score_playing long, is_playing_turn boolean, game_phase string, miss_category_playing string, "
                                  "miss_category_opponent string, miss_context_playing string, miss_context_opponent string, prct_time_remaining double, massive_blunder_move_number_playing long")
    row = stats.game_stats(frame).first()
    assert (row.nb_throw_massive_blunder_opponent_early, row.nb_throw_blunder_opponent_late, row.nb_throw_opponent, row.nb_blunder_massive_blunder_opponent_early) == (1, 1, 2, 1)
    assert row.nb_throw_massive_blunder_playing_early == 0
