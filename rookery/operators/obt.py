"""The wide analytics table: decided games with their stats, opening and player attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, OPENING_PATH, Params
from .openings import HIERARCHY, MATCHED, PREFIXES
from .players import PLAYERS, add_global_name
from .plies import PLY_CHAIN
from .stats import STATS, clock_at_blunder_names, flag_names

# What the table takes from the game and opening dimensions.
GAME_ATTRS = ["url", "eco", "end_time", "time_class", "time_control", "playing_as", "playing_result",
              *(f"{side}_rating{part}" for side in ("playing", "opponent") for part in ("", "_range"))]
OPENING_ATTRS = list(OPENING_PATH)


def measures(params: Params = DEFAULT) -> list[str]:
    """Its columns from the game-stats fact: counts, a flag per kind of blunder, clock shares and score snapshots."""
    return ["nb_moves", "nb_massive_blunder_playing", *flag_names(params), *clock_at_blunder_names(),
            *(f"prct_time_remaining_playing_{phase.key}" for phase in params.bounded_phases),
            *(f"score_playing_turn_{ply}" for ply in params.snapshots)]


OBT_COLUMNS = ["games_sk", "players_sk", "uuid", "username_global", "run_timestamp", *GAME_ATTRS, *OPENING_ATTRS, *measures()]

# The dashboard reads every column but these two.
ANALYTICS_COLUMNS = [c for c in OBT_COLUMNS if c not in ("nb_moves", "nb_massive_blunder_playing")]


def build_obt(stats: DataFrame, openings: DataFrame | None, games: DataFrame, aliases: DataFrame,
              params: Params = DEFAULT, alias_rows: int | None = None) -> DataFrame:
    """Game-stats fact joined to the opening and game dimensions on the game key, with each player's main
    name; only wins and losses are kept, so a win rate here is wins / (wins + losses).

    The game and opening dimensions share the fact's grain, so they are joined
    on ``(uuid, username)`` as well as the key: all three arrive hashed on
    ``uuid`` and meet without a further shuffle. The main name comes from the
    small alias list, so the rows are never shuffled by player, where one
    account can own a large part of them. With ``openings`` None the stats rows
    already carry the opening columns (named in the same pass).
    """
    carried = OPENING_ATTRS if openings is None else []
    s_cols = [c for c in OBT_COLUMNS if c in stats.columns and c not in GAME_ATTRS + OPENING_ATTRS
              and c not in ("username_global",)]
    s = stats.select(*s_cols, "username", *carried)
    g = games.filter(F.col("playing_result").isin("Win", "Lose")).select("games_sk", "uuid", "username", *GAME_ATTRS)
    j = s.join(g, ["games_sk", "uuid", "username"], "inner")
    if openings is not None:
        o = openings.select("games_sk", "uuid", "username", *OPENING_ATTRS)
        j = j.join(o, ["games_sk", "uuid", "username"], "left")
    return add_global_name(j, aliases, params, alias_rows).select(*OBT_COLUMNS)


def add_result_flags(obt: DataFrame) -> DataFrame:
    """0/1 ``is_win``, ``is_loss``, ``is_draw``; a NULL result gives zeros."""
    r = F.col("playing_result")
    return obt.withColumns({
        "is_win": r.eqNullSafe("Win").cast("int"),
        "is_loss": r.eqNullSafe("Lose").cast("int"),
        "is_draw": r.eqNullSafe("Draw").cast("int"),
    })


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

OBT = r"""
obt AS (
    SELECT f.*, d.url, d.eco, d.end_time, d.time_class, d.time_control, d.playing_as, d.playing_rating,
           d.playing_rating_range, d.opponent_rating, d.opponent_rating_range, d.playing_result,
           m.uci_hierarchy_level_1_name, m.uci_hierarchy_level_2_name, m.uci_hierarchy_level_7_name,
           m.opener_7_moves, dp.username_global, md5(f.uuid || '-' || f.username) AS games_sk,
           CAST(d.playing_result = 'Win' AS INTEGER) AS is_win
    FROM flags f
    JOIN dim d ON d.uuid = f.uuid AND d.username = f.username
    LEFT JOIN matched m ON m.uuid = f.uuid AND m.username = f.username
    LEFT JOIN dim_players dp ON dp.username = f.username
    WHERE d.playing_result IN ('Win', 'Lose')
)"""

OBT_CHAIN = PLY_CHAIN + (STATS, HIERARCHY, PREFIXES, MATCHED, PLAYERS, OBT)
