"""Ready-to-run jobs: each reads the warehouse's raw tables under ``root`` and returns one result.

Every job takes ``(spark, root)``, where ``root`` holds the raw Parquet tables
(``archive_games``, ``scored_plies``, ``opening_book``, ``username_aliases``,
``archive_listings``, ``checked_archives``, ``player_profiles``,
``online_status``), and uses the default parameters: analysis as of
2027-01-01 UTC, the last 30 games as recent form, 10 games to qualify, and the
blitz cohort rated 800 to 1600 for peer comparisons. Jobs that write tables
write under a fresh folder of the session's checkpoint folder and return what
they wrote, read back; reports that read their rows several times write those
rows and columns there once, so the session needs a checkpoint folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_AS_OF, OPENING_PATH
from ..operators import analytics as an
from ..operators import games as games_ops
from ..operators import obt as obt_ops
from ..operators import openings as open_ops
from ..operators import players as player_ops
from ..operators import plies as ply_ops
from ..operators import positions as position_ops
from ..operators import progress
from ..operators import quality as q
from ..operators import scoring as scoring_ops
from ..operators import sittings
from ..operators import stats as stats_ops
from ..operators import study
from ..session import new_work_dir
from ..sources import archives as arch_src
from ..sources import profiles as prof_src
from ..sources.games import RAW_GAME_COLUMNS, ingest_game_archives as ingest_rows
from ..sources.tables import materialize, read_table, table_exists, write_table
from . import audit, publish, refresh
from .marts import Marts, RawTables

AS_OF = DEFAULT_AS_OF
LAST_N = DEFAULT.recent_games
MIN_GAMES = DEFAULT.min_games
COHORT = {"time_class": "blitz"}
COHORT_RATINGS = (800, 1600)
ARCHIVE_START, ARCHIVE_END = "2025/01", "2026/12"


def _marts(spark: SparkSession, root: str) -> Marts:
    return Marts.from_root(spark, root, AS_OF)


# ---------------------------------------------------------------- sources

def ingest_game_archives(spark: SparkSession, root: str) -> DataFrame:
    """Merge every landed archive row into a new raw games table (latest load wins) and read it back."""
    work = new_work_dir(spark, "ingest")
    refresh.merge_raw_games(read_table(spark, root, "archive_games"), work)
    return read_table(spark, work, refresh.RAW_GAMES_TABLE).select(*RAW_GAME_COLUMNS)


def list_archives(spark: SparkSession, root: str) -> DataFrame:
    """Monthly archive URLs from each player's latest listing."""
    return arch_src.list_archives(read_table(spark, root, "archive_listings"))


def plan_archive_loads(spark: SparkSession, root: str) -> DataFrame:
    """Archives of 2025/01 to 2026/12 to fetch; the chosen URLs are added to a copy of the checked set."""
    listed = arch_src.list_archives(read_table(spark, root, "archive_listings"))
    checked = read_table(spark, root, "checked_archives")
    chosen = arch_src.plan_archive_loads(listed, checked, ARCHIVE_START, ARCHIVE_END)
    work = new_work_dir(spark, "archives")
    write_table(chosen, work, "planned")
    chosen = read_table(spark, work, "planned")
    write_table(checked, work, "checked_archives")
    refresh.append_rows(arch_src.mark_checked(chosen, AS_OF), work, "checked_archives")
    return chosen


GROUP_STARTS = {"friends": "2025/01", "default_users": "2026/04"}


def plan_group_loads(spark: SparkSession, root: str) -> DataFrame:
    """Archives to fetch for the players on the alias list, and for all others from a later month on."""
    work = new_work_dir(spark, "archives")
    write_table(read_table(spark, root, "checked_archives"), work, "checked_archives")
    listed = arch_src.list_archives(read_table(spark, root, "archive_listings"))
    known = read_table(spark, root, "username_aliases").select(F.lower("username").alias("alias")).distinct()
    grouped = listed.join(known, F.lower("username") == F.col("alias"), "left").withColumn(
        "group_name", F.when(F.col("alias").isNull(), "default_users").otherwise("friends"))
    return arch_src.plan_group_loads(grouped, work, GROUP_STARTS, AS_OF)


def audit_source_layers(spark: SparkSession, root: str) -> DataFrame:
    """Store the analysable games, the scores and the clock readings, and check the stored tables."""
    m = _marts(spark, root)
    games = games_ops.add_player_perspective(games_ops.filter_processable(m.raw_games), m.params)
    return audit.audit_layers({"games": games, "scores": m.raw.scored_plies, "clocks": m.clocks}, new_work_dir(spark, "layers"))


def load_player_profiles(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "profiles")
    prof_src.load_player_profiles(read_table(spark, root, "player_profiles"), work)
    return read_table(spark, work, "player_profiles")


def append_online_status(spark: SparkSession, root: str) -> DataFrame:
    work = new_work_dir(spark, "status")
    prof_src.append_online_status(read_table(spark, root, "online_status"), work)
    return read_table(spark, work, "online_status")


def load_openings(spark: SparkSession, root: str) -> DataFrame:
    """Write the book once; a second load leaves the table as it is."""
    work = new_work_dir(spark, "openings")
    book = read_table(spark, root, "opening_book")
    prof_src.load_openings(book, work)
    prof_src.load_openings(book, work)
    return read_table(spark, work, "opening_book").select(*prof_src.BOOK_COLUMNS)


def load_username_mapping(spark: SparkSession, root: str) -> DataFrame:
    return player_ops.username_mapping(read_table(spark, root, "username_aliases"))


def extract_clock_times(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).clocks


def extract_moves(spark: SparkSession, root: str) -> DataFrame:
    return ply_ops.extract_moves(_marts(spark, root).texts)


def read_analytics_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the analytics table and read the dashboard's 53 columns of it back."""
    work = new_work_dir(spark, "analytics")
    write_table(_marts(spark, root).obt, work, "obt_games_stats_filtered")
    return read_table(spark, work, "obt_games_stats_filtered").select(*obt_ops.ANALYTICS_COLUMNS)


# ---------------------------------------------------------------- games and plies

def filter_processable(spark: SparkSession, root: str) -> DataFrame:
    return games_ops.filter_processable(_marts(spark, root).raw_games)


def filter_scope(spark: SparkSession, root: str) -> DataFrame:
    return games_ops.filter_scope(_marts(spark, root).raw_games, AS_OF)


DIM_GAMES_COLUMNS = ["games_sk", "players_sk", "uuid", "username", "url", "eco", "end_time", "end_time_date",
                     "end_time_month", "time_class", "time_control", "playing_as", "playing_result_detailed",
                     "playing_result", "playing_rating", "opponent_rating", "playing_rating_range",
                     "opponent_rating_range"]


def dim_games(spark: SparkSession, root: str) -> DataFrame:
    """The game dimension's key, calendar, result and rating columns."""
    return _marts(spark, root).dim_games.select(*DIM_GAMES_COLUMNS)


def enrich_plies(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).enriched.drop("playing_as")


def _classified(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).fct_game_moves


def classify_player_misses(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select("uuid", "username", "move_number", "miss_category_playing",
                                           "miss_move_number_playing", "massive_blunder_move_number_playing")


def classify_opponent_misses(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select("uuid", "username", "move_number", "miss_category_opponent",
                                           "miss_move_number_opponent")


def add_miss_context(spark: SparkSession, root: str) -> DataFrame:
    return _classified(spark, root).select(
        "uuid", "username", "move_number", "position_status_playing", "position_status_opponent",
        "prev_position_status_playing", "prev_position_status_opponent", "miss_context_playing",
        "miss_context_opponent")


def fct_game_moves(spark: SparkSession, root: str) -> DataFrame:
    """Write the move fact and read it back."""
    work = new_work_dir(spark, "moves")
    write_table(_marts(spark, root).fct_game_moves, work, "fct_game_moves")
    return read_table(spark, work, "fct_game_moves")


# ---------------------------------------------------------------- per-game measures

def _stats(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).game_stats


def game_move_counts(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username", "nb_moves", "nb_blunder_massive_blunder_playing",
                                      "nb_massive_blunder_playing", "nb_moves_above_decisive_advantage")


def game_score_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username",
                                      *[f"score_playing_turn_{n}" for n in DEFAULT.snapshots])


def game_massive_blunder_list(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username", "massive_blunder_move_number_playing")


def game_clock_at_blunder(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select(
        "uuid", "username", "first_blunder_massive_blunder_playing_prct_time_remaining",
        "first_massive_blunder_playing_prct_time_remaining",
        "first_missed_opp_massive_blunder_playing_prct_time_remaining",
        "first_throw_massive_blunder_playing_prct_time_remaining")


def game_clock_at_phase_end(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username", "prct_time_remaining_playing_early",
                                      "prct_time_remaining_playing_mid", "prct_time_remaining_playing_late")


def game_score_summary(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username", "median_score_playing", "max_score_playing",
                                      "min_score_playing", "std_score_playing", "max_score_playing_range",
                                      "max_score_playing_type")


def add_miss_flags(spark: SparkSession, root: str) -> DataFrame:
    return _stats(spark, root).select("uuid", "username", *stats_ops.flag_names(DEFAULT))


def fct_games_stats(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).fct_games_stats


# ---------------------------------------------------------------- openings, players, star

def build_opening_hierarchy(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).hierarchy


def game_opening_prefixes(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).prefixes


def match_game_openings(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    named = open_ops.match_game_openings(m.prefixes, m.game_lines, DEFAULT.opening_levels, m.params, 2 * m.book_rows)
    return named.select("uuid", "username", *open_ops.level_columns(DEFAULT.opening_levels))


def movetext_openings(spark: SparkSession, root: str) -> DataFrame:
    """The opening of every analysable game by its written moves, whether or not the engine has scored it."""
    m = _marts(spark, root)
    return open_ops.movetext_openings(games_ops.filter_processable(m.raw_games), m.raw.opening_book, m.raw.scored_plies, m.params, m.book_rows)


def dim_games_openings(spark: SparkSession, root: str) -> DataFrame:
    """Write the opening dimension and read it back."""
    work = new_work_dir(spark, "openings-dim")
    write_table(_marts(spark, root).dim_games_openings, work, "dim_games_openings")
    return read_table(spark, work, "dim_games_openings")


def players_last_seen(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).players


def dim_players(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).dim_players


def build_obt(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).obt


def add_result_flags(spark: SparkSession, root: str) -> DataFrame:
    return _marts(spark, root).obt_flags.select("games_sk", "is_win", "is_loss", "is_draw")


def pending_games(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return scoring_ops.pending_games(m.raw_games, m.raw.scored_plies, 100)


# ---------------------------------------------------------------- reports

METRICS = tuple(an.PLAYER_METRICS)
RECENCY = ("games_sk", "end_time")


def _obt(spark: SparkSession, root: str) -> DataFrame:
    """The analytics table with result flags: the stored one where ``root`` is a refreshed warehouse, else as a plan."""
    if table_exists(spark, root, publish.ANALYTICS):
        return obt_ops.add_result_flags(read_table(spark, root, publish.ANALYTICS))
    return _marts(spark, root).obt_flags


def _stored(rows: DataFrame, *columns: str) -> DataFrame:
    """The columns and rows of one report, written under the checkpoint folder.

    For reports that read them in several branches (all games and recent ones,
    players and peers), so that no branch re-runs the per-ply work behind them.
    """
    return materialize(rows.select(*dict.fromkeys((an.PLAYER, *columns))), "analytics")


def apply_selections(spark: SparkSession, root: str) -> DataFrame:
    rows = an.apply_selections(_obt(spark, root), {"time_class": "blitz", "playing_as": "White",
                                                   "playing_result": "All"}, COHORT_RATINGS)
    return rows.select("games_sk")


def recent_games(spark: SparkSession, root: str) -> DataFrame:
    rows = _obt(spark, root).select(an.PLAYER, *RECENCY)
    return an.recent_games(rows, LAST_N).select("games_sk", an.PLAYER, "end_time", "recent_rank")


def player_aggregates(spark: SparkSession, root: str) -> DataFrame:
    return an.player_aggregates(_stored(_obt(spark, root), *METRICS), min_games=MIN_GAMES)


def peer_game_counts(spark: SparkSession, root: str) -> DataFrame:
    return an.peer_game_counts(an.apply_selections(_obt(spark, root), COHORT), MIN_GAMES)


def metric_all_vs_recent(spark: SparkSession, root: str) -> DataFrame:
    rows = _stored(_obt(spark, root), *RECENCY, "playing_as", "is_win")
    return an.metric_all_vs_recent(rows, "is_win", "mean", LAST_N, "playing_as")


def summary_kpis(spark: SparkSession, root: str) -> DataFrame:
    return an.summary_kpis(_stored(_obt(spark, root), *RECENCY, "playing_as", "playing_result"), LAST_N)


def peer_metric_distribution(spark: SparkSession, root: str) -> DataFrame:
    return an.peer_metric_distribution(player_aggregates(spark, root))


def player_benchmark(spark: SparkSession, root: str) -> DataFrame:
    cohort = an.apply_selections(_obt(spark, root), COHORT, COHORT_RATINGS)
    return an.player_benchmark(_stored(cohort, *RECENCY, *METRICS), last_n=LAST_N, min_games=MIN_GAMES)


def opening_win_rates(spark: SparkSession, root: str) -> DataFrame:
    return an.opening_win_rates(_obt(spark, root), OPENING_PATH)


def opening_win_rate_tree(spark: SparkSession, root: str) -> DataFrame:
    return an.opening_win_rate_tree(_obt(spark, root), OPENING_PATH)


def opening_score_distribution(spark: SparkSession, root: str) -> DataFrame:
    opening = "uci_hierarchy_level_2_name"
    scores = [f"score_playing_turn_{n}" for n in DEFAULT.snapshots]
    return an.opening_score_distribution(_stored(_obt(spark, root), "games_sk", opening, *scores), opening, MIN_GAMES)


def opening_score_progression(spark: SparkSession, root: str) -> DataFrame:
    return an.opening_score_progression(opening_score_distribution(spark, root))


def opening_score_quartiles(spark: SparkSession, root: str) -> DataFrame:
    return an.opening_score_quartiles(opening_score_distribution(spark, root))


def rank_openings(spark: SparkSession, root: str) -> DataFrame:
    return an.rank_openings(opening_score_distribution(spark, root))


def list_games(spark: SparkSession, root: str) -> DataFrame:
    opening = "uci_hierarchy_level_1_name"
    chosen = an.apply_selections(_obt(spark, root), {"time_class": "blitz", "playing_as": "White"})
    return an.list_games(_stored(chosen, *RECENCY, "url", "playing_result", opening), opening_col=opening)


def facet_options(spark: SparkSession, root: str) -> DataFrame:
    return an.facet_options(_obt(spark, root))


def rating_bounds(spark: SparkSession, root: str) -> DataFrame:
    return an.rating_bounds(_obt(spark, root))


def player_report(spark: SparkSession, root: str, player: str | None = None) -> DataFrame:
    """The dashboard's three sections for one player (default: the most active in the cohort)."""
    from .report import player_report as build
    cohort = an.apply_selections(_obt(spark, root), COHORT, COHORT_RATINGS)
    rows = _stored(cohort, *RECENCY, "playing_as", "playing_result", *METRICS, *OPENING_PATH)
    return build(rows, player, {}, None, LAST_N, MIN_GAMES)


def publish_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """Store the analytics table, then publish the headline, benchmark and opening figures of all players from it."""
    work = new_work_dir(spark, "dashboard")
    write_table(_marts(spark, root).obt, work, publish.ANALYTICS)
    return publish.publish(spark, work, {"headline": summary_kpis(spark, work), "benchmark": player_benchmark(spark, work),
                                         "openings": opening_win_rates(spark, work)})


# ---------------------------------------------------------------- positions and progress

def opening_transpositions(spark: SparkSession, root: str) -> DataFrame:
    """Each game's opening by the positions it reaches."""
    book = read_table(spark, root, "opening_book")
    return position_ops.opening_transpositions(read_table(spark, root, "game_positions"), book, book_rows=book.count())


def position_explorer(spark: SparkSession, root: str) -> DataFrame:
    """Moves and results from every position that ten games moved on from."""
    return position_ops.position_explorer(read_table(spark, root, "game_positions"), _marts(spark, root).raw_games)


def monthly_progress(spark: SparkSession, root: str) -> DataFrame:
    """Rating, results against stronger players and blunders per account and month."""
    m = _marts(spark, root)
    return progress.monthly_progress(m.dim_games, m.game_stats)


def _decided_plies(m: Marts, *carry: str) -> DataFrame:
    """The move fact of won and lost games, with columns of the game dimension."""
    decided = m.dim_games.filter(F.col("playing_result").isin("Win", "Lose"))
    return ply_ops.fct_game_moves(decided, m.scores, m.clocks, AS_OF, m.params, carry)


def time_pressure_blunders(spark: SparkSession, root: str) -> DataFrame:
    """Blunder rates by the share of the clock that is left."""
    m = _marts(spark, root)
    return progress.time_pressure_blunders(_decided_plies(m, "time_class"), m.dim_players)


def phase_blunder_rates(spark: SparkSession, root: str) -> DataFrame:
    """Blunder rates by game phase, beside players of the same time control and rating band."""
    m = _marts(spark, root)
    return progress.phase_blunder_rates(_decided_plies(m, "time_control", "playing_rating_range"), m.dim_players, MIN_GAMES)


def session_form(spark: SparkSession, root: str) -> DataFrame:
    """Win rates and blunders by how long a player has been playing, and right after a loss."""
    m = _marts(spark, root)
    return sittings.session_form(player_ops.add_global_name(m.dim_games, m.raw.aliases, m.params, m.alias_rows), m.game_stats)


# ---------------------------------------------------------------- what to work on

def advantage_conversion(spark: SparkSession, root: str) -> DataFrame:
    """Wins from good positions, beside the peer median."""
    m = _marts(spark, root)
    return study.advantage_conversion(_decided_plies(m, "playing_result"), m.dim_players, MIN_GAMES, m.params)


def games_to_review(spark: SparkSession, root: str) -> DataFrame:
    """Each player's most unusual error and the games that show it."""
    rows = _stored(_obt(spark, root), *RECENCY, "url", *METRICS)
    players = materialize(an.player_aggregates(rows, min_games=MIN_GAMES), "player-metrics")
    return study.games_to_review(rows, players, an.peer_metric_distribution(players), stats_ops.flag_names(DEFAULT))


def opening_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Opening moves that players repeat although another one scores better."""
    m = _marts(spark, root)
    return study.opening_leaks(m.fct_game_moves, read_table(spark, root, "game_positions"), m.dim_players, MIN_GAMES)


def win_chance_lost(spark: SparkSession, root: str) -> DataFrame:
    """Winning chance given away per player and game phase."""
    m = _marts(spark, root)
    plies = ply_ops.fct_game_moves(m.dim_games, m.scores, m.clocks, AS_OF, m.params, ("playing_result", "playing_rating_range"))
    return study.win_chance_lost(plies, m.dim_players, m.params)


def model_games(spark: SparkSession, root: str) -> DataFrame:
    """A stronger player's win to study beside every lost game."""
    return study.model_games(_marts(spark, root).dim_games, read_table(spark, root, "game_positions"))


# ---------------------------------------------------------------- quality

def _quality_inputs(spark: SparkSession, root: str):
    """The marts for the checks: games and moves are written once, everything else derives from them lazily.

    Several checks read them and the marts built on them; reading the written
    rows keeps each check from shuffling the game texts and plies again.
    After a refresh, ``refresh.run_quality`` runs the same checks over the
    written tables instead.
    """
    m = _marts(spark, root)
    m.__dict__["dim_games"] = materialize(m.dim_games, "checked-games")
    m.__dict__["fct_game_moves"] = materialize(m.fct_game_moves, "checked-moves")
    tables = {"dim_games": m.dim_games, "fct_game_moves": m.fct_game_moves, "fct_games_stats": m.fct_games_stats,
              "dim_games_openings": m.dim_games_openings, "dim_players": m.dim_players,
              "load_openings": m.raw.opening_book}
    # From the written plies too, where ``m.obt`` would start from the archives.
    tables["obt_games_stats_filtered"] = obt_ops.build_obt(m.named_view_stats, None, m.dim_games, m.raw.aliases, m.params, m.alias_rows)
    return m, tables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return q.check_not_null(_quality_inputs(spark, root)[1])


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return q.check_unique(_quality_inputs(spark, root)[1])


def check_relationship(spark: SparkSession, root: str) -> DataFrame:
    return q.check_relationship(_quality_inputs(spark, root)[1])


def check_row_counts(spark: SparkSession, root: str) -> DataFrame:
    _, t = _quality_inputs(spark, root)
    return q.check_row_counts(q.row_count_pairs(t["dim_games"], t["fct_game_moves"], t["fct_games_stats"],
                                                t["dim_games_openings"], t["obt_games_stats_filtered"]))


def check_move_numbers(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return q.check_move_numbers(m.dim_games, m.raw.scored_plies, m.clocks)


def check_scoring_complete(spark: SparkSession, root: str) -> DataFrame:
    m = _marts(spark, root)
    return q.check_scoring_complete(m.dim_games, m.texts, m.raw.scored_plies)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    m, t = _quality_inputs(spark, root)
    return refresh.run_quality({k: v for k, v in t.items() if k != "load_openings"}, m.raw.opening_book,
                               m.raw.scored_plies, m.clocks, m.texts)


# ---------------------------------------------------------------- refresh

def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild every table into a fresh warehouse folder; returns rows per table."""
    work = new_work_dir(spark, "warehouse")
    return refresh.full_refresh(RawTables.read(spark, root), work, AS_OF, DEFAULT)


def append_clock_batch(spark: SparkSession, root: str) -> DataFrame:
    """Two clock runs into an empty clock table; the second finds nothing new."""
    work = new_work_dir(spark, "clocks")
    games = _marts(spark, root).raw_games
    refresh.append_clock_batch(games, work, AS_OF)
    refresh.append_clock_batch(games, work, AS_OF)
    return read_table(spark, work, refresh.CLOCK_TABLE)
