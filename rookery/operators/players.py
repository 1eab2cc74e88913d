"""Tracked players and the player dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.labels import surrogate_key
from ..sql import with_ctes
from .joins import broadcast_if_small


def players_last_seen(games: DataFrame) -> DataFrame:
    """One row per tracked ``username`` with its latest ``log_timestamp``.

    A partial aggregate: the busiest account is folded per input split before
    the shuffle, so its size does not matter.
    """
    return (games.filter(F.col("username").isNotNull())
            .groupBy("username").agg(F.max("log_timestamp").alias("log_timestamp")))


def merge_players(existing: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Upsert players seen in ``new_rows``: new names are added, known ones keep the later stamp."""
    seen = players_last_seen(new_rows)
    if existing is None:
        return seen
    return players_last_seen(existing.select("username", "log_timestamp").unionByName(seen))


def username_mapping(aliases: DataFrame) -> DataFrame:
    """Alias rows with a lower-cased lookup name: username, username_normalized, username_global."""
    return aliases.select("username", F.lower("username").alias("username_normalized"),
                          F.col("target_username").alias("username_global"))


def add_global_name(rows: DataFrame, aliases: DataFrame, params: Params = DEFAULT,
                    alias_rows: int | None = None) -> DataFrame:
    """Add ``username_global``, the main name of each row's ``username`` by the alias list.

    The alias match ignores case; several matches take the least target name;
    no match keeps the username. ``alias_rows``, the alias list's row count
    when known, bounds the broadcast lookup.
    """
    lookup = (username_mapping(aliases).groupBy("username_normalized")
              .agg(F.min("username_global").alias("_global")))
    named = rows.join(broadcast_if_small(lookup, params, alias_rows), F.lower("username") == F.col("username_normalized"), "left")
    return named.select(*rows.columns, F.coalesce("_global", "username").alias("username_global"))


def dim_players(players: DataFrame, aliases: DataFrame, params: Params = DEFAULT,
                alias_rows: int | None = None) -> DataFrame:
    """Each tracked player with ``players_sk`` and the global name; aliases naming no player add no row."""
    named = add_global_name(players.select("username"), aliases, params, alias_rows)
    return named.select(surrogate_key("username").alias("players_sk"), "username", "username_global")


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

PLAYERS = r"""
players AS (SELECT username, max(timezone('UTC', log_timestamp)) AS log_timestamp FROM archive_games
            WHERE username IS NOT NULL GROUP BY username),
dim_players AS (
    SELECT md5(p.username) AS players_sk, p.username,
           coalesce((SELECT min(a.target_username) FROM username_aliases a
                     WHERE lower(a.username) = lower(p.username)), p.username) AS username_global
    FROM players p
)"""

PLAYERS_LAST_SEEN_SQL = with_ctes(PLAYERS) + """
SELECT username, log_timestamp FROM players"""

DIM_PLAYERS_SQL = with_ctes(PLAYERS) + """
SELECT players_sk, username, username_global FROM dim_players"""
