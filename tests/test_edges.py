"""Edge cases: nested variations, wrapped comments, late plies, empty pairs and reloads in another month."""

from pyspark.sql import functions as F

from rookery.functions.pgn import move_tokens
from rookery.operators.openings import game_opening_prefixes, movetext_openings


def moves(spark, pgn):
    return spark.createDataFrame([(pgn,)], "pgn string").select(move_tokens(F.col("pgn"))).first()[0]


def test_variations_of_any_depth_are_left_out(spark):
    assert moves(spark, "1. e4 (1. d4 (1. c4 (1. b3 (1. a3 a6) b6) c5) d5) 1... e5+ 2. Nf3 *") == ["e4", "e5", "Nf3"]


def test_a_comment_may_wrap_onto_a_bracket(spark):
    assert moves(spark, '[Event "x"]\n\n1. e4 {a note\n[still a note]} 1... e5 2. Nf3 1-0') == ["e4", "e5", "Nf3"]


def test_a_header_may_hold_a_brace(spark):
    assert moves(spark, '[Event "Club {A"]\n[Site "B}"]\n\n1. e4 {[%clk 0:03:00]} 1... e5 1-0') == ["e4", "e5"]
    assert moves(spark, '[Event "Club {A"]\n1. e4 e5') == ["e4", "e5"] and moves(spark, '[Event "no moves {"]') == []


def test_written_moves_name_openings_of_any_depth(spark):
    long = " ".join(f"{n}. Nf{n} Nc{n}" for n in range(1, 10))  # 18 plies
    book = spark.createDataFrame([("1. e4", "B", "late"), ("1. e4", "A", "late"), ("1. e4", "A", "early"), (long, "Deep", "X"), ("", "empty", "X")], "pgn string, name string, eco string")
    games = spark.createDataFrame([("g1", "1. e4+ e5"), ("g2", f"{long} 10. b4"), ("g3", "1. Nf1 Nc1 2. Nf2"), ("g4", "1. b4"), ("g5", "*"), ("g6", None)], "uuid string, pgn string").selectExpr("uuid", "'ann' AS username", "pgn")
    scored = spark.createDataFrame([("g1",), ("g1",)], "uuid string")
    for rows in (5, 10**9):  # as a broadcast and as a shuffled join
        found = {r.uuid: (r.book_plies, r.eco, r.name, r.scored) for r in movetext_openings(games, book, scored, book_rows=rows).collect()}
        assert found == {"g1": (1, "early", "A", True), "g2": (18, "X", "Deep", False), **dict.fromkeys(("g3", "g4", "g5", "g6"), (None, None, None, False))}


def test_a_view_without_early_plies_keeps_its_row(spark):
    late = spark.createDataFrame([("g", "u", 11, "e2e4")], "uuid string, username string, move_number long, move string")
    row = game_opening_prefixes(late).first()
    assert (row.uuid, row.opener_10_moves) == ("g", None)
