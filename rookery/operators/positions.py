"""Opening positions of replayed games: naming openings by position, and what was played from each position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DRAW_CODES, STANDARD_START, Params
from .joins import broadcast_if_small

# The start position without its move counters.
START_POSITION = " ".join(STANDARD_START.split()[:4])


def opening_transpositions(positions: DataFrame, book: DataFrame, params: Params = DEFAULT, book_rows: int | None = None) -> DataFrame:
    """Name each game by the last book position it reaches, whatever the order of moves.

    ``transposed`` tells that no book line to this position has the game's own
    moves; it is NULL if one of these moves is missing. Games that reach no
    book position keep a row without a name.
    """
    plies = positions.select("uuid", "move_number", "uci", "epd").dropDuplicates(["uuid", "move_number"])
    named = book.filter("epd IS NOT NULL").groupBy(F.col("epd").alias("book_epd")).agg(F.min(F.struct("name", "eco")).alias("named"), F.collect_set("uci").alias("lines"))
    reached = F.when(F.col("book_epd").isNotNull(), F.col("move_number"))
    games = plies.join(broadcast_if_small(named, params, book_rows), F.col("epd") == F.col("book_epd"), "left").groupBy("uuid").agg(
        F.max(reached).alias("matched_ply"), F.max_by(F.struct("epd", "named", "lines"), reached).alias("book"),
        F.array_sort(F.collect_list(F.struct("move_number", "uci"))).alias("moves"))
    games = games.withColumn("moves", F.filter("moves", lambda m: m["move_number"] <= F.col("matched_ply")))
    own_line = F.array_join(F.transform("moves", lambda m: m["uci"]), " ")
    return games.select("uuid", "matched_ply", "book.epd", "book.named.eco", "book.named.name",
                        F.when(F.size("moves") == F.col("matched_ply"), ~F.array_contains("book.lines", own_line)).alias("transposed"))


def moves_from_positions(positions: DataFrame) -> DataFrame:
    """Every ply with ``epd``, the position before its move; plies whose position is not known are left out."""
    plies = positions.select("uuid", "move_number", "uci", "epd").dropDuplicates(["uuid", "move_number"])
    game = Window.partitionBy("uuid").orderBy("move_number")
    before = F.when(F.col("move_number") == 1, F.lit(START_POSITION)).when(F.lag("move_number").over(game) == F.col("move_number") - 1, F.lag("epd").over(game))
    return plies.withColumn("epd", before).filter("epd IS NOT NULL")


def position_explorer(positions: DataFrame, raw_games: DataFrame, min_games: int = 10) -> DataFrame:
    """For each position that ``min_games`` games moved on from: the moves played and how these games ended.

    Every game starts in one position, so games are counted per task before positions meet.
    """
    played = moves_from_positions(positions).groupBy("uuid", "epd", "uci").agg(F.min("move_number").alias("at"))
    first_visit = F.col("at") == F.min("at").over(Window.partitionBy("uuid", "epd"))
    results = raw_games.groupBy("uuid").agg(F.min_by(F.struct(F.col("white__result").alias("white"), F.col("black__result").alias("black")), "username").alias("result"))
    moves = played.withColumn("first_visit", first_visit).join(results, "uuid", "left").groupBy("epd", "uci").agg(
        F.count_if("first_visit").alias("visits"), F.count("*").alias("n_games"),
        F.count_if(F.col("result.white") == "win").alias("white_wins"),
        F.count_if(F.col("result.white").isin(*DRAW_CODES) & F.col("result.black").isin(*DRAW_CODES)).alias("draws"),
        F.count_if(F.col("result.black") == "win").alias("black_wins"))
    moves = moves.withColumn("position_games", F.sum("visits").over(Window.partitionBy("epd"))).filter(F.col("position_games") >= min_games)
    return moves.select("epd", "uci", "position_games", "n_games", "white_wins", "draws", "black_wins")
