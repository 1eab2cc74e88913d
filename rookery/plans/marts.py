"""Build every mart from the raw tables as one lazy plan.

``Marts`` names each stage once; stages are built on first use, so a report
pulls in only what it needs and Catalyst plans it end to end (filters and
column pruning reach the Parquet scans). Shared inputs are hashed on ``uuid``
once, so the ply joins, the per-ply window and the per-game aggregates reuse
that partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_AS_OF, Params
from ..functions.pgn import clock_texts
from ..operators import games as games_ops
from ..operators import obt as obt_ops
from ..operators import openings as open_ops
from ..operators import players as player_ops
from ..operators import plies as ply_ops
from ..operators import stats as stats_ops
from ..session import share_game_shuffles
from ..sources import games as game_src
from ..sources.tables import materialize, read_table


@dataclass
class RawTables:
    """The loaded inputs: archive rows (nested sides, epoch end time), scored plies, book, aliases."""
    archive_rows: DataFrame
    scored_plies: DataFrame
    opening_book: DataFrame
    aliases: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "RawTables":
        return cls(read_table(spark, root, "archive_games"), read_table(spark, root, "scored_plies"),
                   read_table(spark, root, "opening_book"), read_table(spark, root, "username_aliases"))


class Marts:
    def __init__(self, raw: RawTables, as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT):
        self.raw = raw
        self.as_of = as_of
        self.params = params
        share_game_shuffles(raw.archive_rows.sparkSession)

    @classmethod
    def from_root(cls, spark: SparkSession, root: str, as_of: datetime = DEFAULT_AS_OF,
                  params: Params = DEFAULT) -> "Marts":
        return cls(RawTables.read(spark, root), as_of, params)

    @cached_property
    def parts(self) -> int | None:
        """Into how many parts games and their plies are dealt."""
        return game_src.game_parts(self.raw.scored_plies)

    @cached_property
    def raw_games(self) -> DataFrame:
        return game_src.ingest_game_archives(self.raw.archive_rows, self.parts)

    @cached_property
    def texts(self) -> DataFrame:
        return ply_ops.game_texts(self.raw_games)

    @cached_property
    def clocks(self) -> DataFrame:
        return ply_ops.extract_clock_times(self.texts)

    @cached_property
    def scores(self) -> DataFrame:
        return ply_ops.latest_scores(self.raw.scored_plies, self.parts)

    @cached_property
    def dim_games(self) -> DataFrame:
        return games_ops.dim_games(self.raw_games, self.as_of, self.params)

    @cached_property
    def enriched(self) -> DataFrame:
        return ply_ops.enrich_plies(self.dim_games, self.scores, self.clocks, self.params)

    @cached_property
    def fct_game_moves(self) -> DataFrame:
        return ply_ops.fct_game_moves(self.dim_games, self.scores, self.clocks, self.as_of, self.params)

    @cached_property
    def game_stats(self) -> DataFrame:
        return stats_ops.game_stats(self.fct_game_moves, self.params)

    @cached_property
    def fct_games_stats(self) -> DataFrame:
        return stats_ops.fct_games_stats(self.fct_game_moves, self.params)

    @cached_property
    def book_rows(self) -> int:
        """Rows of the stored opening book (from the Parquet footers); bounds every book lookup."""
        return self.raw.opening_book.count()

    @cached_property
    def alias_rows(self) -> int:
        return self.raw.aliases.count()

    @cached_property
    def hierarchy(self) -> DataFrame:
        return open_ops.build_opening_hierarchy(self.raw.opening_book, self.params.opening_levels, self.params,
                                                self.book_rows)

    @cached_property
    def game_lines(self) -> DataFrame:
        """The book lines that games are matched with: scored plies carry either notation."""
        return open_ops.in_both_notations(self.raw.opening_book)

    @cached_property
    def prefixes(self) -> DataFrame:
        return open_ops.game_opening_prefixes(self.fct_game_moves, self.params.opening_levels)

    @cached_property
    def dim_games_openings(self) -> DataFrame:
        return open_ops.dim_games_openings(self.fct_game_moves, self.game_lines, self.as_of,
                                           self.params.opening_levels, self.params, 2 * self.book_rows)

    @cached_property
    def players(self) -> DataFrame:
        return player_ops.players_last_seen(self.raw.archive_rows)

    @cached_property
    def dim_players(self) -> DataFrame:
        return player_ops.dim_players(self.players, self.raw.aliases, self.params, self.alias_rows)

    @cached_property
    def named_view_stats(self) -> DataFrame:
        """Per-game facts with opening prefixes and names, from one pass over the move fact.

        The stats aggregate also gathers each view's first plies, which then
        follow the opening book on the same rows, so the analytics table reads
        the plies once instead of once per mart.
        """
        levels = self.params.opening_levels
        views = stats_ops.game_stats(self.fct_game_moves, self.params,
                                     {"_opening_plies": open_ops.opening_plies(levels)})
        views = views.select("*", *open_ops.prefix_exprs("_opening_plies", levels)).drop("_opening_plies")
        named = open_ops.match_game_openings(views, self.game_lines, levels, self.params, 2 * self.book_rows)
        return stats_ops.stats_fact(named, self.params, keep=tuple(obt_ops.OPENING_ATTRS))

    @cached_property
    def timed_games(self) -> DataFrame:
        """What the analytics table takes from each game of the dimension, with its clock readings, from one scan of the archives."""
        text = F.max("pgn").over(Window.partitionBy("uuid"))  # both views of a game share its text
        games = games_ops.dim_games(self.raw_games.withColumn("game_text", text), self.as_of, self.params, carry=("game_text",))
        return games.select("games_sk", "uuid", "username", *obt_ops.GAME_ATTRS, clock_texts(F.col("game_text")).alias("clocks"))

    @cached_property
    def obt(self) -> DataFrame:
        """The analytics table. Games and clocks are stored first, so that the texts are not read once for each."""
        games = materialize(self.timed_games, "timed-games")
        stored = Marts(self.raw, self.as_of, self.params)
        stored.__dict__["parts"] = self.parts
        stored.__dict__["dim_games"] = games
        stored.__dict__["clocks"] = ply_ops.number_clocks(game_src.by_game(games.select("uuid", "clocks"), self.parts).dropDuplicates(["uuid"]))
        return obt_ops.build_obt(stored.named_view_stats, None, games, self.raw.aliases, self.params, self.alias_rows)

    @cached_property
    def obt_flags(self) -> DataFrame:
        return obt_ops.add_result_flags(self.obt)
