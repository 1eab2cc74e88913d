"""Parameters of the analytics model.

Every threshold, label and list that shapes a result lives in one frozen
object, so that generated column lists (phases, snapshots, rating bands) are
built from a single place and a job can be re-run with other rules by passing
another ``Params``.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

# The standard chess start position; a game with another setup is not analysed.
STANDARD_START = "rnbqkbnr/pppppppp/8/8/8/8/PPPPPPPP/RNBQKBNR w KQkq - 0 1"

# Result codes of a side, grouped into the simplified result.
WIN_CODES = ("win",)
LOSS_CODES = ("checkmated", "resigned", "abandoned", "timeout")
DRAW_CODES = ("stalemate", "repetition", "agreed", "timevsinsufficient", "insufficient", "50move")

# Text written for a NULL value inside a surrogate key, so NULL and '' differ.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"


@dataclass(frozen=True)
class Phase:
    key: str
    label: str
    last_ply: int | None  # None: open-ended last phase


@dataclass(frozen=True)
class Params:
    # Game phases by last ply, in order; the last one is open-ended.
    phases: tuple[Phase, ...] = (
        Phase("early", "1-Early Game", 15),
        Phase("mid", "2-Mid Game", 35),
        Phase("late", "3-Late Game", 65),
        Phase("very_late", "4-Very Late Game", None),
    )
    # Plies at which the player's score is sampled.
    snapshots: tuple[int, ...] = (5, 10, 15, 20, 25, 30, 35, 40, 45, 50)
    # Edges of the rating bands.
    rating_edges: tuple[int, ...] = (400, 600, 800, 1000, 1200, 1400, 1600, 1800)
    # Centipawn swings that make a move a massive blunder, a blunder, a mistake.
    massive_blunder: int = 600
    blunder: int = 250
    mistake: int = 100
    # Guard on the position around a blunder, and the band called even.
    balanced_limit: int = 200
    even_limit: int = 150
    # Peak-advantage bands; above ``winning_mid`` is decisive.
    winning_low: int = 300
    winning_mid: int = 500
    # Analysis scope.
    months_back: int = 12
    time_classes: tuple[str, ...] = ("blitz", "rapid", "bullet")
    # Opening levels named per game.
    opening_levels: int = 10
    # Reports.
    min_games: int = 10
    recent_games: int = 30
    # Row-count bound under which a side is broadcast.
    broadcast_rows: int = 50_000

    @property
    def bounded_phases(self) -> tuple[Phase, ...]:
        return tuple(p for p in self.phases if p.last_ply is not None)


DEFAULT = Params()

# Reference instant used when a job is not given one.
DEFAULT_AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)

# The 22 per-player metrics of the benchmark and how each is aggregated over a player's games.
PLAYER_METRICS: dict[str, str] = {
    "has_throw_blunder_playing": "mean",
    "has_throw_blunder_playing_early": "mean",
    "has_throw_blunder_playing_mid": "mean",
    "has_throw_blunder_playing_late": "mean",
    "has_throw_massive_blunder_playing": "mean",
    "has_throw_massive_blunder_playing_early": "mean",
    "has_throw_massive_blunder_playing_mid": "mean",
    "has_throw_massive_blunder_playing_late": "mean",
    "has_missed_opportunity_blunder_playing": "mean",
    "has_missed_opportunity_blunder_playing_early": "mean",
    "has_missed_opportunity_blunder_playing_mid": "mean",
    "has_missed_opportunity_blunder_playing_late": "mean",
    "has_missed_opportunity_massive_blunder_playing": "mean",
    "has_missed_opportunity_massive_blunder_playing_early": "mean",
    "has_missed_opportunity_massive_blunder_playing_mid": "mean",
    "has_missed_opportunity_massive_blunder_playing_late": "mean",
    "prct_time_remaining_playing_early": "median",
    "prct_time_remaining_playing_mid": "median",
    "prct_time_remaining_playing_late": "median",
    "first_massive_blunder_playing_prct_time_remaining": "median",
    "first_throw_massive_blunder_playing_prct_time_remaining": "median",
    "first_missed_opp_massive_blunder_playing_prct_time_remaining": "median",
}

# The opening path of the reports, from the broadest name to the 7-ply line.
OPENING_PATH = (
    "uci_hierarchy_level_1_name",
    "uci_hierarchy_level_2_name",
    "uci_hierarchy_level_7_name",
    "opener_7_moves",
)


def rating_labels(params: Params = DEFAULT) -> list[tuple[int | None, str]]:
    """(upper edge, label) pairs: '0000-0400', '0400-0600', ..., then (None, '1800+')."""
    out: list[tuple[int | None, str]] = []
    lower = 0
    for edge in params.rating_edges:
        out.append((edge, f"{lower:04d}-{edge:04d}"))
        lower = edge
    out.append((None, f"{lower}+"))
    return out


def window_start(as_of: datetime, months_back: int) -> datetime:
    """First instant of the calendar month ``months_back`` months before ``as_of`` (UTC)."""
    if as_of.tzinfo is None:
        as_of = as_of.replace(tzinfo=timezone.utc)
    as_of = as_of.astimezone(timezone.utc)
    total = as_of.year * 12 + (as_of.month - 1) - months_back
    return datetime(total // 12, total % 12 + 1, 1, tzinfo=timezone.utc)
