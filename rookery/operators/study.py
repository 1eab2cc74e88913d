"""What a player should work on: advantages not converted, games to review, weak opening moves, chances given away, wins to learn from.

Accounts are counted first and joined to their owners afterwards, so a busy
account is a few rows by the time players meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..sources.tables import materialize
from ..sql import with_ctes
from .analytics import PLAYER, recent_order
from .games import GAMES_CHAIN
from .joins import broadcast_if_small
from .positions import moves_from_positions
from .progress import BLUNDERS
from .ranking import exact_percentiles, row_numbers

EVERY_GAME = "every game"


def advantage_conversion(plies: DataFrame, players: DataFrame, min_games: int = 10, params: Params = DEFAULT) -> DataFrame:
    """How often players win after an opponent's throw, a winning peak or a late edge, beside the median of their peers.

    ``plies`` are the move fact of decided games with ``playing_result``. A game
    can count in several situations. Players need ``min_games`` games.
    """
    score, throw = F.col("score_playing"), (F.col("miss_category_opponent") == "Massive Blunder") & (F.col("miss_context_opponent") == "Throw")
    late = (F.col("game_phase") == params.phases[2].label) & score.isNotNull()
    games = plies.groupBy("uuid", "username", "playing_result").agg(F.max(throw).alias("throw"), F.max(score).alias("peak"), F.min_by(score, F.when(late, F.col("move_number"))).alias("late"))
    edge = params.winning_low
    situations = {EVERY_GAME: F.lit(True), "opponent throw": F.col("throw"), "winning peak": F.col("peak") > edge,
                  "late advantage": F.col("late") > edge, "late balance": F.col("late").between(0, edge)}
    found = games.withColumn("situation", F.explode(F.array_compact(F.array(*[F.when(holds, F.lit(name)) for name, holds in situations.items()]))))
    accounts = found.groupBy("username", "situation").agg(F.count("*").alias("n_games"), F.count_if(F.col("playing_result") == "Win").alias("wins"))
    owned = accounts.join(players.select("username", PLAYER), "username").groupBy(PLAYER, "situation").agg(F.sum("n_games").alias("n_games"), F.sum("wins").alias("wins"))
    whole = F.max(F.when(F.col("situation") == EVERY_GAME, F.col("n_games"))).over(Window.partitionBy(PLAYER))
    members = owned.withColumn("whole", whole).filter((F.col("whole") >= min_games) & (F.col("situation") != EVERY_GAME)).drop("whole")
    members = materialize(members.withColumn("win_rate", F.col("wins") / F.col("n_games")), "win-rates")  # read twice below; the plies behind them are not
    peers = exact_percentiles(members, ["situation"], "win_rate", {"peer_median": 0.5}, count_name="n_peers")
    return members.join(peers, "situation").select(PLAYER, "situation", "n_games", "wins", "win_rate", "n_peers", "peer_median")


def games_to_review(obt: DataFrame, player_aggs: DataFrame, spread: DataFrame, flags: list[str]) -> DataFrame:
    """For each player the error they make more often than the median peer by the widest margin, and all their games with it, newest first.

    ``player_aggs`` and ``spread`` are the players' metrics and the peers' spread
    of each. Players who trail in nothing have no rows.
    """
    rates = player_aggs.select(PLAYER, F.inline(F.array(*[F.struct(F.lit(name).alias("metric"), F.col(name).alias("rate")) for name in flags])))
    gaps = rates.join(F.broadcast(spread.select("metric", "median_value")), "metric").withColumn("gap", F.round(F.col("rate") - F.col("median_value"), 6))
    issues = gaps.filter("gap > 0").groupBy(PLAYER).agg(F.min_by(F.struct("metric", "gap"), F.struct(-F.col("gap"), F.col("metric"))).alias("issue"))
    shown = F.array_compact(F.array(*[F.when(F.col(name) == 1, F.lit(name)) for name in flags]))
    games = obt.withColumn("shown", shown).join(issues, PLAYER).filter(F.array_contains("shown", F.col("issue.metric")))
    games = games.select("games_sk", PLAYER, F.col("issue.metric").alias("issue"), "issue.gap", "url", "end_time")
    return row_numbers(games, [PLAYER], recent_order(), "review_rank")


def opening_leaks(plies: DataFrame, positions: DataFrame, players: DataFrame, least: int = 10) -> DataFrame:
    """Moves that a player chose at least ``least`` times in a position where another move scores better on average.

    Scores are those right after the move, over all players. A better move needs ``least`` plies too.
    """
    own = plies.filter(F.col("is_playing_turn") & F.col("score_playing").isNotNull()).select("uuid", "username", "move_number", "score_playing")
    move = ["epd", "uci"]
    accounts = own.join(moves_from_positions(positions), ["uuid", "move_number"]).groupBy("username", *move).agg(F.count("*").alias("n"), F.sum("score_playing").alias("total"))
    accounts = materialize(accounts, "moves-chosen")
    moves = accounts.groupBy(*move).agg(F.sum("n").alias("plies"), (F.sum("total") / F.sum("n")).alias("move_score"))
    best = moves.filter(F.col("plies") >= least).groupBy("epd").agg(F.min(F.struct((-F.col("move_score")).alias("low"), F.col("uci"))).alias("best"))
    chosen = accounts.join(players.select("username", PLAYER), "username").groupBy(PLAYER, *move).agg(F.sum("n").alias("times_played")).filter(F.col("times_played") >= least)
    found = chosen.join(moves, move).join(best, "epd").withColumn("best_score", -F.col("best.low")).filter("move_score < best_score")
    return found.select(PLAYER, *move, "times_played", "move_score", F.col("best.uci").alias("best_uci"), "best_score")


def rising_means(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The sequence that never falls and is closest to ``values`` by weighted squares: neighbours that fall are pooled."""
    pools: list[list[float]] = []  # mean, weight, members
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            mean, size, members = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + mean * size) / (last[1] + size)
            last[1] += size
            last[2] += members
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])


def win_chances(plies: DataFrame) -> DataFrame:
    """The chance to win by rating band and score, from how all games with such a score ended; it never falls as the score rises.

    ``plies`` have ``score_playing``, ``points`` and ``playing_rating_range``. Plies are
    summed by score first, so a band's task holds one row per different score.
    """
    def fit(table: pa.Table) -> pa.Table:
        table = table.sort_by("score_playing")
        plies, points = (table.column(name).to_numpy() for name in ("plies", "points"))
        return table.select(["playing_rating_range", "score_playing"]).append_column("chance", pa.array(rising_means(points / plies, plies)))

    scores = plies.groupBy("playing_rating_range", "score_playing").agg(F.count("*").alias("plies"), F.sum("points").alias("points"))
    return scores.groupBy("playing_rating_range").applyInArrow(fit, "playing_rating_range string, score_playing long, chance double")


def win_chance_lost(plies: DataFrame, players: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """How much winning chance each player's own moves gave away per game phase, and how much of it by blunders.

    ``plies`` are the move fact with ``playing_result`` and ``playing_rating_range``.
    """
    points = F.when(F.col("playing_result") == "Win", 1.0).when(F.col("playing_result") == "Draw", 0.5).when(F.col("playing_result") == "Lose", 0.0)
    columns = ["games_sk", "username", "game_phase", "is_playing_turn", "score_playing", "prev_score_playing", "miss_category_playing", "playing_rating_range"]
    known = materialize(plies.select(*columns, points.alias("points")).filter("points IS NOT NULL AND score_playing IS NOT NULL"), "scored-plies")
    chances = broadcast_if_small(materialize(win_chances(known), "chances"), params)

    def chance(score: str) -> DataFrame:
        return chances.withColumnsRenamed({"score_playing": score, "chance": f"chance_{score}"})

    own = known.filter("is_playing_turn AND prev_score_playing IS NOT NULL")
    for score in ("score_playing", "prev_score_playing"):
        own = own.join(chance(score), ["playing_rating_range", score])
    lost = F.greatest(F.col("chance_prev_score_playing") - F.col("chance_score_playing"), F.lit(0.0))
    by_blunders = F.when(F.col("miss_category_playing").isin(*BLUNDERS), lost).otherwise(0.0)
    games = own.groupBy("games_sk", "username", "game_phase").agg(F.count("*").alias("own_plies"), F.sum(lost).alias("lost"), F.sum(by_blunders).alias("by_blunders"))
    accounts = games.groupBy("username", "game_phase").agg(F.count("*").alias("n_games"), *[F.sum(name).alias(name) for name in ("own_plies", "lost", "by_blunders")])
    return accounts.join(players.select("username", PLAYER), "username").groupBy(PLAYER, "game_phase").agg(
        F.sum("n_games").alias("n_games"), F.sum("own_plies").alias("own_plies"), F.round(F.sum("lost"), 6).alias("chance_lost"),
        F.round(F.sum("by_blunders"), 6).alias("blunder_chance_lost"))


def model_games(games: DataFrame, positions: DataFrame) -> DataFrame:
    """For every lost game, the win of a stronger player that followed it longest, whatever the order of moves.

    A model has the lost game's time class and colour and a higher rating; of
    several that share the latest position, the strongest player's newest win
    is chosen. Half of all games may share a position, so wins are cut down to
    the best two games of each position before lost games meet them: the second
    one serves where the best is the lost game itself, seen from another account.
    """
    kind = ["time_class", "playing_as"]
    games = materialize(games.filter(F.col("playing_result").isin("Win", "Lose")).select(
        "games_sk", "uuid", "username", "url", "end_time", "playing_result", "playing_rating", *kind), "decided-games")
    visits = positions.filter("epd IS NOT NULL").select("uuid", "move_number", "epd")
    # Least first: the highest rating, then the latest end.
    model = F.struct((-F.col("playing_rating")).alias("rating"), (-F.unix_micros("end_time")).alias("ended"), "games_sk", "url")
    wins = games.filter("playing_result = 'Win' AND playing_rating IS NOT NULL").groupBy("uuid", *kind).agg(F.min(model).alias("model"))
    reached = wins.join(visits.drop("move_number"), "uuid").distinct()
    place = F.row_number().over(Window.partitionBy(*kind, "epd").orderBy("model"))
    models = reached.withColumn("place", place).filter("place <= 2").groupBy(*kind, "epd").agg(
        F.array_sort(F.collect_list(F.struct("model", F.col("uuid").alias("game")))).alias("models"))

    lost = games.filter("playing_result = 'Lose'")
    other = F.get(F.filter("models", lambda m: m["game"] != F.col("uuid")), F.lit(0))["model"]
    shared = lost.select("games_sk", "uuid", "playing_rating", *kind).join(visits, "uuid").join(models, [*kind, "epd"]).withColumn("model", other)
    found = shared.filter(-F.col("model.rating") > F.col("playing_rating")).groupBy("games_sk").agg(
        F.min(F.struct((-F.col("move_number")).alias("ply"), "model")).alias("found"))
    return lost.join(found, "games_sk", "left").select(
        "games_sk", "username", "url", (-F.col("found.ply")).cast("long").alias("shared_ply"), F.col("found.model.games_sk").alias("model_games_sk"),
        F.col("found.model.url").alias("model_url"), (-F.col("found.model.rating")).cast("long").alias("model_rating"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark job with it. It looks at every pair of games that share a position.

MODELS = r"""
visits AS (SELECT DISTINCT uuid, move_number, epd FROM game_positions WHERE epd IS NOT NULL),
models AS (
    SELECT l.games_sk, lv.move_number, w.games_sk AS model_games_sk, w.url AS model_url, w.playing_rating AS model_rating,
           row_number() OVER (PARTITION BY l.games_sk ORDER BY lv.move_number DESC, w.playing_rating DESC, w.end_time DESC, w.games_sk) AS place
    FROM dim l JOIN visits lv ON lv.uuid = l.uuid JOIN visits wv ON wv.epd = lv.epd AND wv.uuid <> lv.uuid
    JOIN dim w ON w.uuid = wv.uuid AND w.time_class = l.time_class AND w.playing_as = l.playing_as AND w.playing_rating > l.playing_rating
    WHERE l.playing_result = 'Lose' AND w.playing_result = 'Win'
)"""

MODEL_GAMES_SQL = with_ctes(*GAMES_CHAIN, MODELS) + """
SELECT d.games_sk, d.username, d.url, m.move_number AS shared_ply, m.model_games_sk, m.model_url, m.model_rating
FROM dim d LEFT JOIN models m ON m.games_sk = d.games_sk AND m.place = 1 WHERE d.playing_result = 'Lose'"""
