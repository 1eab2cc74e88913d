"""Per-game measures of a game view, computed in one aggregation over the move fact.

Groups are single game views (a few hundred plies at most), so exact medians
and ordered lists stay small; the move fact arrives hashed on ``uuid``, which
already clusters ``(uuid, username)``, so the aggregation adds no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params
from ..functions.labels import peak_range, peak_type, surrogate_key
from ..sql import with_ctes
from .plies import PLY_CHAIN

CTX = {"throw": "Throw", "missed_opportunity": "Missed Opportunity"}
SEV = {"blunder": "Blunder", "massive_blunder": "Massive Blunder"}
SIDES = ("playing", "opponent")


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def move_count_exprs(params: Params = DEFAULT) -> list[Column]:
    cat = F.col("miss_category_playing")
    return [
        F.count("move_number").alias("nb_moves"),
        _count_if(cat.isin("Blunder", "Massive Blunder")).alias("nb_blunder_massive_blunder_playing"),
        _count_if(cat == "Massive Blunder").alias("nb_massive_blunder_playing"),
        _count_if(F.col("score_playing") > params.winning_mid).alias("nb_moves_above_decisive_advantage"),
    ]


def snapshot_exprs(params: Params = DEFAULT) -> list[Column]:
    """Score at ply n: the latest non-NULL score at or before n, so short games carry their last score."""
    s, mn = F.col("score_playing"), F.col("move_number")
    return [F.max_by(s, F.when((mn <= n) & s.isNotNull(), mn)).alias(f"score_playing_turn_{n}")
            for n in params.snapshots]


def massive_blunder_list_expr() -> Column:
    plies = F.array_sort(F.collect_list("massive_blunder_move_number_playing"))
    text = F.array_join(F.transform(plies, lambda x: x.cast("string")), ", ")
    return F.when(F.size(plies) > 0, text).alias("massive_blunder_move_number_playing")


def miss_matrix_exprs(params: Params = DEFAULT) -> list[Column]:
    """Counts of throws and missed opportunities per side, whole game and per phase."""
    out: list[Column] = []
    for side in SIDES:
        cat, ctx = F.col(f"miss_category_{side}"), F.col(f"miss_context_{side}")
        for ck, cv in CTX.items():
            out.append(_count_if(ctx == cv).alias(f"nb_{ck}_{side}"))
            for sk, sv in SEV.items():
                out.append(_count_if((ctx == cv) & (cat == sv)).alias(f"nb_{ck}_{sk}_{side}"))
        for ph in params.phases:
            in_ph = F.col("game_phase") == ph.label
            out.append(_count_if(in_ph & (cat == "Massive Blunder")).alias(f"nb_massive_blunder_{side}_{ph.key}"))
            out.append(_count_if(in_ph & cat.isin("Blunder", "Massive Blunder"))
                       .alias(f"nb_blunder_massive_blunder_{side}_{ph.key}"))
            for ck, cv in CTX.items():
                for sk, sv in SEV.items():
                    out.append(_count_if(in_ph & (ctx == cv) & (cat == sv)).alias(f"nb_{ck}_{sk}_{side}_{ph.key}"))
    return out


# The kinds of blunder whose clock is reported, with the context they need.
CLOCK_AT_BLUNDER = {"blunder_massive_blunder": None, "massive_blunder": None,
                    "missed_opp_massive_blunder": "Missed Opportunity", "throw_massive_blunder": "Throw"}


def clock_at_blunder_names() -> list[str]:
    return [f"first_{kind}_playing_prct_time_remaining" for kind in CLOCK_AT_BLUNDER]


def clock_at_blunder_exprs() -> list[Column]:
    """Lowest clock fraction over the player's blunders of each kind.

    Named 'first' after the dashboard's wording, but the minimum is intended:
    clocks mostly fall, so it usually reflects the latest such ply.
    """
    out = []
    for name, (kind, context) in zip(clock_at_blunder_names(), CLOCK_AT_BLUNDER.items()):
        fits = F.col("miss_category_playing").isin("Massive Blunder", *(["Blunder"] if kind.startswith("blunder") else []))
        if context:
            fits &= F.col("miss_context_playing") == context
        out.append(F.min(F.when(fits, F.col("prct_time_remaining"))).alias(name))
    return out


def clock_at_phase_end_exprs(params: Params = DEFAULT) -> list[Column]:
    """The player's clock fraction on the last or second-last ply of each bounded phase."""
    own = F.coalesce(F.col("is_playing_turn"), F.lit(False))
    mn = F.col("move_number")
    return [F.min(F.when(own & mn.isin(ph.last_ply - 1, ph.last_ply), F.col("prct_time_remaining")))
            .alias(f"prct_time_remaining_playing_{ph.key}") for ph in params.bounded_phases]


def score_summary_exprs() -> list[Column]:
    s = F.col("score_playing")
    return [F.median(s).cast("double").alias("median_score_playing"), F.max(s).alias("max_score_playing"),
            F.min(s).alias("min_score_playing"), F.stddev_samp(s).alias("std_score_playing")]


def flag_names(params: Params = DEFAULT) -> list[str]:
    names = []
    for ck in CTX:
        for sk in SEV:
            base = f"has_{ck}_{sk}_playing"
            names.append(base)
            names.extend(f"{base}_{ph.key}" for ph in params.bounded_phases)
    return names


def flag_exprs(params: Params = DEFAULT) -> list[Column]:
    """0/1 per kind of throw or missed opportunity of the player, whole game and per bounded phase."""
    return [(F.coalesce(F.col(n.replace("has_", "nb_", 1)), F.lit(0)) > 0).cast("int").alias(n)
            for n in flag_names(params)]


# Column order of the game-stats fact after its keys and load stamp.
def stats_measure_columns(params: Params = DEFAULT) -> list[str]:
    cols = ["nb_moves", "nb_blunder_massive_blunder_playing", "nb_massive_blunder_playing",
            "nb_moves_above_decisive_advantage"]
    cols += [f"score_playing_turn_{n}" for n in params.snapshots]
    cols += ["massive_blunder_move_number_playing"]
    for side in SIDES:
        for ck in CTX:
            cols.append(f"nb_{ck}_{side}")
            cols += [f"nb_{ck}_{sk}_{side}" for sk in SEV]
        for ph in params.phases:
            cols += [f"nb_massive_blunder_{side}_{ph.key}", f"nb_blunder_massive_blunder_{side}_{ph.key}",
                     f"nb_missed_opportunity_blunder_{side}_{ph.key}",
                     f"nb_missed_opportunity_massive_blunder_{side}_{ph.key}",
                     f"nb_throw_blunder_{side}_{ph.key}", f"nb_throw_massive_blunder_{side}_{ph.key}"]
    cols += clock_at_blunder_names()
    cols += [f"prct_time_remaining_playing_{ph.key}" for ph in params.bounded_phases]
    cols += ["median_score_playing", "max_score_playing", "min_score_playing", "std_score_playing",
             "max_score_playing_range", "max_score_playing_type"]
    cols += flag_names(params)
    return cols


def game_stats(moves: DataFrame, params: Params = DEFAULT, extra: dict[str, Column] | None = None) -> DataFrame:
    """Every per-game measure of each ``(uuid, username)`` view in a single ``groupBy().agg()``.

    ``extra`` adds named aggregates to the same pass (the opening plies, for one).
    """
    exprs = (move_count_exprs(params) + snapshot_exprs(params) + [massive_blunder_list_expr()]
             + miss_matrix_exprs(params) + clock_at_blunder_exprs() + clock_at_phase_end_exprs(params)
             + score_summary_exprs() + [e.alias(n) for n, e in (extra or {}).items()])
    if "run_timestamp" in moves.columns:
        exprs.append(F.max("run_timestamp").alias("run_timestamp"))
    agg = moves.groupBy("uuid", "username").agg(*exprs)
    agg = agg.withColumns({
        "max_score_playing_range": peak_range(F.col("max_score_playing"), params),
        "max_score_playing_type": peak_type(F.col("max_score_playing"), params),
    })
    return agg.select("*", *flag_exprs(params))


def stats_fact(stats: DataFrame, params: Params = DEFAULT, keep: tuple[str, ...] = ()) -> DataFrame:
    """Keys, latest load stamp and every per-game measure of ``game_stats`` rows, plus ``keep``."""
    g = stats.withColumns({"players_sk": surrogate_key("username"), "games_sk": surrogate_key("uuid", "username")})
    return g.select("players_sk", "games_sk", "username", "uuid", "run_timestamp", *stats_measure_columns(params),
                    *keep)


def fct_games_stats(moves: DataFrame, params: Params = DEFAULT) -> DataFrame:
    """Game-stats fact: keys, latest load stamp and every per-game measure (109 columns)."""
    return stats_fact(game_stats(moves, params), params)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

STATS = r"""
stats AS (
    SELECT uuid, username,
           count(*) AS nb_moves,
           count(*) FILTER (WHERE miss_category_playing IN ('Blunder', 'Massive Blunder'))
               AS nb_blunder_massive_blunder_playing,
           count(*) FILTER (WHERE miss_category_playing = 'Massive Blunder') AS nb_massive_blunder_playing,
           count(*) FILTER (WHERE score_playing > 500) AS nb_moves_above_decisive_advantage,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 5 AND score_playing IS NOT NULL) AS score_playing_turn_5,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 10 AND score_playing IS NOT NULL) AS score_playing_turn_10,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 15 AND score_playing IS NOT NULL) AS score_playing_turn_15,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 20 AND score_playing IS NOT NULL) AS score_playing_turn_20,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 25 AND score_playing IS NOT NULL) AS score_playing_turn_25,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 30 AND score_playing IS NOT NULL) AS score_playing_turn_30,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 35 AND score_playing IS NOT NULL) AS score_playing_turn_35,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 40 AND score_playing IS NOT NULL) AS score_playing_turn_40,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 45 AND score_playing IS NOT NULL) AS score_playing_turn_45,
           arg_max(score_playing, move_number) FILTER (WHERE move_number <= 50 AND score_playing IS NOT NULL) AS score_playing_turn_50,
           string_agg(CAST(move_number AS VARCHAR), ', ' ORDER BY move_number)
               FILTER (WHERE miss_category_playing = 'Massive Blunder') AS massive_blunder_move_number_playing,
           min(prct_time_remaining) FILTER (WHERE miss_category_playing IN ('Blunder', 'Massive Blunder'))
               AS first_blunder_massive_blunder_playing_prct_time_remaining,
           min(prct_time_remaining) FILTER (WHERE miss_category_playing = 'Massive Blunder')
               AS first_massive_blunder_playing_prct_time_remaining,
           min(prct_time_remaining) FILTER (WHERE miss_category_playing = 'Massive Blunder'
                                            AND miss_context_playing = 'Missed Opportunity')
               AS first_missed_opp_massive_blunder_playing_prct_time_remaining,
           min(prct_time_remaining) FILTER (WHERE miss_category_playing = 'Massive Blunder'
                                            AND miss_context_playing = 'Throw')
               AS first_throw_massive_blunder_playing_prct_time_remaining,
           min(prct_time_remaining) FILTER (WHERE is_playing_turn AND move_number IN (14, 15))
               AS prct_time_remaining_playing_early,
           min(prct_time_remaining) FILTER (WHERE is_playing_turn AND move_number IN (34, 35))
               AS prct_time_remaining_playing_mid,
           min(prct_time_remaining) FILTER (WHERE is_playing_turn AND move_number IN (64, 65))
               AS prct_time_remaining_playing_late,
           quantile_cont(score_playing, 0.5) AS median_score_playing,
           max(score_playing) AS max_score_playing, min(score_playing) AS min_score_playing,
           stddev_samp(score_playing) AS std_score_playing,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Blunder') AS tb,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Blunder' AND game_phase = '1-Early Game') AS tb_e,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Blunder' AND game_phase = '2-Mid Game') AS tb_m,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Blunder' AND game_phase = '3-Late Game') AS tb_l,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Massive Blunder') AS tm,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Massive Blunder' AND game_phase = '1-Early Game') AS tm_e,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Massive Blunder' AND game_phase = '2-Mid Game') AS tm_m,
           count(*) FILTER (WHERE miss_context_playing = 'Throw' AND miss_category_playing = 'Massive Blunder' AND game_phase = '3-Late Game') AS tm_l,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Blunder') AS mb,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Blunder' AND game_phase = '1-Early Game') AS mb_e,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Blunder' AND game_phase = '2-Mid Game') AS mb_m,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Blunder' AND game_phase = '3-Late Game') AS mb_l,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Massive Blunder') AS mm,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Massive Blunder' AND game_phase = '1-Early Game') AS mm_e,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Massive Blunder' AND game_phase = '2-Mid Game') AS mm_m,
           count(*) FILTER (WHERE miss_context_playing = 'Missed Opportunity' AND miss_category_playing = 'Massive Blunder' AND game_phase = '3-Late Game') AS mm_l
    FROM moves GROUP BY uuid, username
),
flags AS (
    SELECT *,
           CAST(tb > 0 AS INTEGER) AS has_throw_blunder_playing,
           CAST(tb_e > 0 AS INTEGER) AS has_throw_blunder_playing_early,
           CAST(tb_m > 0 AS INTEGER) AS has_throw_blunder_playing_mid,
           CAST(tb_l > 0 AS INTEGER) AS has_throw_blunder_playing_late,
           CAST(tm > 0 AS INTEGER) AS has_throw_massive_blunder_playing,
           CAST(tm_e > 0 AS INTEGER) AS has_throw_massive_blunder_playing_early,
           CAST(tm_m > 0 AS INTEGER) AS has_throw_massive_blunder_playing_mid,
           CAST(tm_l > 0 AS INTEGER) AS has_throw_massive_blunder_playing_late,
           CAST(mb > 0 AS INTEGER) AS has_missed_opportunity_blunder_playing,
           CAST(mb_e > 0 AS INTEGER) AS has_missed_opportunity_blunder_playing_early,
           CAST(mb_m > 0 AS INTEGER) AS has_missed_opportunity_blunder_playing_mid,
           CAST(mb_l > 0 AS INTEGER) AS has_missed_opportunity_blunder_playing_late,
           CAST(mm > 0 AS INTEGER) AS has_missed_opportunity_massive_blunder_playing,
           CAST(mm_e > 0 AS INTEGER) AS has_missed_opportunity_massive_blunder_playing_early,
           CAST(mm_m > 0 AS INTEGER) AS has_missed_opportunity_massive_blunder_playing_mid,
           CAST(mm_l > 0 AS INTEGER) AS has_missed_opportunity_massive_blunder_playing_late
    FROM stats
)"""

STATS_CHAIN = PLY_CHAIN + (STATS,)

GAME_MOVE_COUNTS_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, nb_moves, nb_blunder_massive_blunder_playing, nb_massive_blunder_playing,
       nb_moves_above_decisive_advantage FROM stats"""

GAME_SCORE_SNAPSHOTS_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, score_playing_turn_5, score_playing_turn_10, score_playing_turn_15,
       score_playing_turn_20, score_playing_turn_25, score_playing_turn_30, score_playing_turn_35,
       score_playing_turn_40, score_playing_turn_45, score_playing_turn_50 FROM stats"""

GAME_MASSIVE_BLUNDER_LIST_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, massive_blunder_move_number_playing FROM stats"""

GAME_CLOCK_AT_BLUNDER_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, first_blunder_massive_blunder_playing_prct_time_remaining,
       first_massive_blunder_playing_prct_time_remaining,
       first_missed_opp_massive_blunder_playing_prct_time_remaining,
       first_throw_massive_blunder_playing_prct_time_remaining FROM stats"""

GAME_CLOCK_AT_PHASE_END_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, prct_time_remaining_playing_early, prct_time_remaining_playing_mid,
       prct_time_remaining_playing_late FROM stats"""

GAME_SCORE_SUMMARY_SQL = with_ctes(*STATS_CHAIN) + """
SELECT uuid, username, median_score_playing, max_score_playing, min_score_playing, std_score_playing,
       CASE WHEN max_score_playing < 300 THEN '0-300' WHEN max_score_playing < 500 THEN '300-500'
            ELSE '500+' END AS max_score_playing_range,
       CASE WHEN max_score_playing > 500 THEN 'Decisive advantage' ELSE 'No decisive advantage' END
           AS max_score_playing_type
FROM stats"""

FLAG_COLUMNS = """has_throw_blunder_playing, has_throw_blunder_playing_early, has_throw_blunder_playing_mid,
       has_throw_blunder_playing_late, has_throw_massive_blunder_playing, has_throw_massive_blunder_playing_early,
       has_throw_massive_blunder_playing_mid, has_throw_massive_blunder_playing_late,
       has_missed_opportunity_blunder_playing, has_missed_opportunity_blunder_playing_early,
       has_missed_opportunity_blunder_playing_mid, has_missed_opportunity_blunder_playing_late,
       has_missed_opportunity_massive_blunder_playing, has_missed_opportunity_massive_blunder_playing_early,
       has_missed_opportunity_massive_blunder_playing_mid, has_missed_opportunity_massive_blunder_playing_late"""

ADD_MISS_FLAGS_SQL = with_ctes(*STATS_CHAIN) + f"""
SELECT uuid, username, {FLAG_COLUMNS} FROM flags"""
