"""Reports over the analytics table: selections, recent form, per-player profiles, peer
benchmarks, opening win rates and score progressions.

Every report runs for all players at once; asking about one player is a filter
on ``username_global``. Group sizes are not assumed small: ranks, top-N and
medians go through ``ranking``, which never gathers a group in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, OPENING_PATH, PLAYER_METRICS, Params
from .obt import add_result_flags
from .ranking import exact_percentiles, row_numbers, top_n_per_group
from ..sql import with_ctes
from .obt import OBT_CHAIN
from .stats import FLAG_COLUMNS

PLAYER = "username_global"

# Aggregates a metric can be summarised with, by name.
SIMPLE_AGGS = {
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.count,
    "std": F.stddev_samp,
}
AGG_NAMES = tuple(SIMPLE_AGGS) + ("median",)

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def check_agg(name: str) -> None:
    if name not in AGG_NAMES:
        raise ValueError(f"unknown aggregate {name!r}; expected one of {', '.join(AGG_NAMES)}")


def _join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as a value; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_k_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    return out.drop(*[f"_k_{k}" for k in keys])


def apply_selections(obt: DataFrame, selections: dict | None = None,
                     rating_range: tuple[int, int] | None = None) -> DataFrame:
    """AND of exact equality choices (empty and 'All' are skipped) and, for a ``(lo, hi)`` range,
    both ratings within it inclusive; a NULL rating fails the range."""
    conds: list[Column] = []
    for col, val in (selections or {}).items():
        if val is None or val == "" or val == "All":
            continue
        conds.append(F.col(col) == F.lit(val))
    if rating_range is not None:
        lo, hi = rating_range
        conds.append(F.col("playing_rating").between(lo, hi) & F.col("opponent_rating").between(lo, hi))
    if not conds:
        return obt
    return obt.filter(F.coalesce(reduce(lambda a, b: a & b, conds), F.lit(False)))


def recent_order() -> list[Column]:
    return [F.col("end_time").desc_nulls_last(), F.col("games_sk").asc()]


def recent_games(obt: DataFrame, last_n: int = 30, name: str = "recent_rank") -> DataFrame:
    """Each player's last ``last_n`` games by end time (ties by game key), with their rank."""
    return top_n_per_group(obt, [PLAYER], recent_order(), last_n, name)


def aggregate_metrics(rows: DataFrame, keys: list[str], metrics: dict[str, str],
                      count_name: str = "n_games") -> DataFrame:
    """One row per group: the row count and one named aggregate per metric.

    Simple aggregates share one ``groupBy``; medians are exact and computed in
    long form, one group per (keys, metric).
    """
    if not keys:
        raise ValueError("aggregate_metrics needs at least one group key")
    for agg in metrics.values():
        check_agg(agg)
    simple = {m: a for m, a in metrics.items() if a != "median"}
    base = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias(count_name),
        *[SIMPLE_AGGS[a](F.col(m)).cast("double").alias(m) for m, a in simple.items()])
    medians = [m for m, a in metrics.items() if a == "median"]
    if medians:
        long = rows.select(*keys, F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in medians]))
            .alias("_x")).select(*keys, "_x.metric", "_x.value")
        med = exact_percentiles(long, keys + ["metric"], "value", {"value": 0.5})
        wide = med.groupBy(*keys).pivot("metric", medians).agg(F.first("value"))
        for m in medians:
            if m not in wide.columns:
                wide = wide.withColumn(m, F.lit(None).cast("double"))
        base = _join_on_keys(base, wide, keys)
    return base.select(*keys, count_name, *[F.col(m).cast("double").alias(m) for m in metrics])


def player_aggregates(obt: DataFrame, metrics: dict[str, str] | None = None, min_games: int = 10,
                      group_by: str = PLAYER) -> DataFrame:
    """Per-player aggregates of each metric over all decided games, for players with enough games."""
    metrics = PLAYER_METRICS if metrics is None else metrics
    out = aggregate_metrics(obt, [group_by], metrics, "n_games")
    return out.filter(F.col("n_games") >= min_games)


def peer_game_counts(obt: DataFrame, min_games: int = 10) -> DataFrame:
    """Decided games of each player with at least ``min_games`` rows (apply the cohort first)."""
    return (obt.groupBy(PLAYER).agg(F.count(F.lit(1)).alias("n_games"))
            .filter(F.col("n_games") >= min_games))


def metric_all_vs_recent(obt: DataFrame, metric: str, agg: str, last_n: int = 30,
                         dimension: str | None = "playing_as") -> DataFrame:
    """A metric's aggregate over all of a player's games and over the last ``last_n`` of them.

    The last games are taken before the split by ``dimension``; a split value
    with no recent game has a NULL recent value. Unknown aggregates raise.
    """
    check_agg(agg)
    keys = [PLAYER] + ([dimension] if dimension else [])
    all_ = aggregate_metrics(obt, keys, {metric: agg}, "_n").select(*keys, F.col(metric).alias("value_all"))
    rec = aggregate_metrics(recent_games(obt, last_n), keys, {metric: agg}, "_n").select(
        *keys, F.col(metric).alias("value_recent"))
    return _join_on_keys(all_, rec, keys)


def summary_kpis(obt: DataFrame, last_n: int = 30) -> DataFrame:
    """Games and win rate (0-100) per player and colour, overall and over the player's last games."""
    flags = add_result_flags(obt)
    keys = [PLAYER, "playing_as"]
    all_ = flags.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_games"),
        (F.sum("is_win") * 100.0 / F.count(F.lit(1))).alias("win_rate_overall"))
    rec = recent_games(flags, last_n).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_recent_n"), (F.sum("is_win") * 100.0 / F.count(F.lit(1))).alias("_recent_rate"))
    j = _join_on_keys(all_, rec, keys)
    return j.select(
        *keys, "total_games", "win_rate_overall",
        F.coalesce("_recent_n", F.lit(0)).cast("long").alias("total_recent_games"),
        F.coalesce("_recent_rate", F.lit(0.0)).alias("win_rate_recent"),
        (F.coalesce("_recent_rate", F.lit(0.0)) - F.col("win_rate_overall")).alias("delta_vs_overall"))


def _long_metrics(wide: DataFrame, keys: list[str], metrics: list[str], value: str) -> DataFrame:
    return wide.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias(value)) for m in metrics])).alias("_x")
    ).select(*keys, "_x.metric", f"_x.{value}")


def metric_spread(long: DataFrame, value: str, prefix: str = "", count_name: str | None = None) -> DataFrame:
    """Per metric, the spread of ``value`` across rows (players): min, quartiles, max; NULLs skipped."""
    names = {"q1": f"{prefix}q1", "median": f"{prefix}median", "q3": f"{prefix}q3"}
    basic = long.groupBy("metric").agg(
        *([F.count(value).alias(count_name)] if count_name else []),
        F.min(value).alias(f"{prefix}min"), F.max(value).alias(f"{prefix}max"))
    qs = exact_percentiles(long, ["metric"], value, {names[k]: p for k, p in QUARTILES.items()})
    return basic.join(qs, "metric", "left")


def peer_metric_distribution(player_aggs: DataFrame, metrics: list[str] | None = None) -> DataFrame:
    """Spread of each metric across players, each player once: count, min, quartiles, max."""
    metrics = list(PLAYER_METRICS) if metrics is None else metrics
    long = _long_metrics(player_aggs, [PLAYER], metrics, "value")
    names = player_aggs.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    s = names.join(metric_spread(long, "value", "", "n_players"), "metric", "left")
    return s.select("metric", F.coalesce("n_players", F.lit(0)).cast("long").alias("n_players"), F.col("min").alias("min_value"), "q1",
                    F.col("median").alias("median_value"), "q3", F.col("max").alias("max_value"))


def player_benchmark(obt: DataFrame, selections: dict | None = None, rating_range: tuple[int, int] | None = None,
                     last_n: int = 30, min_games: int = 10, metrics: dict[str, str] | None = None) -> DataFrame:
    """Every peer's metrics, over all cohort games and the last ``last_n``, beside the peer spread.

    Peers are the cohort's players with at least ``min_games`` cohort games;
    the spread is over their all-games values, each peer once.
    """
    metrics = PLAYER_METRICS if metrics is None else metrics
    cohort = apply_selections(obt, selections, rating_range)
    peers = peer_game_counts(cohort, min_games).select(PLAYER)
    rows = cohort.join(peers, PLAYER, "left_semi")
    names = list(metrics)
    all_ = _long_metrics(aggregate_metrics(rows, [PLAYER], metrics, "_n"), [PLAYER], names, "value_all")
    rec = _long_metrics(aggregate_metrics(recent_games(rows, last_n), [PLAYER], metrics, "_n"),
                        [PLAYER], names, "value_specific")
    spread = metric_spread(all_, "value_all", "peer_", None)
    # The spread has one row per metric name: len(metrics) rows, known before the job runs.
    j = _join_on_keys(all_, rec, [PLAYER, "metric"]).join(F.broadcast(spread), "metric", "left")
    return j.select(PLAYER, "metric", "value_all", "value_specific", "peer_min", "peer_q1", "peer_median",
                    "peer_q3", "peer_max")


def _opening_rows(obt: DataFrame, dims, last_n: int | None) -> DataFrame:
    rows = obt if last_n is None else recent_games(obt, last_n)
    return rows.dropna(subset=list(dims))


def opening_win_rates(obt: DataFrame, dims=OPENING_PATH, last_n: int | None = None) -> DataFrame:
    """Games, wins and win rate (0-1) per player, colour and opening path; games whose path has a
    NULL are dropped after the last-N cut."""
    rows = _opening_rows(obt, dims, last_n)
    g = rows.groupBy(PLAYER, "playing_as", *dims).agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("playing_result") == "Win").alias("wins"))
    return g.withColumn("winrate", F.col("wins") / F.col("total_games"))


def opening_win_rate_tree(obt: DataFrame, dims=OPENING_PATH, last_n: int | None = None) -> DataFrame:
    """Win rates with a subtotal for every prefix of the opening path, per player and colour."""
    dims = list(dims)
    rows = _opening_rows(obt, dims, last_n)
    g = rows.rollup(PLAYER, "playing_as", *dims).agg(
        F.count(F.lit(1)).alias("total_games"),
        F.count_if(F.col("playing_result") == "Win").alias("wins"),
        F.grouping(PLAYER).alias("_gp"), F.grouping("playing_as").alias("_gc"),
        *[F.grouping(d).alias(f"_g{i}") for i, d in enumerate(dims)])
    depth = reduce(lambda a, b: a + b, [1 - F.col(f"_g{i}") for i in range(len(dims))])
    g = g.filter((F.col("_gp") == 0) & (F.col("_gc") == 0) & (F.col("_g0") == 0))
    return g.select(PLAYER, "playing_as", depth.cast("int").alias("depth"), *dims, "total_games", "wins",
                    (F.col("wins") / F.col("total_games")).alias("winrate"))


def opening_score_distribution(obt: DataFrame, opening_col: str = "uci_hierarchy_level_2_name",
                               min_games: int = 10, params: Params = DEFAULT) -> DataFrame:
    """Snapshot scores in long form for (player, opening) pairs with at least ``min_games`` games."""
    rows = obt.filter(F.col(opening_col).isNotNull())
    counts = (rows.groupBy(PLAYER, opening_col).agg(F.count(F.lit(1)).alias("n_games"))
              .filter(F.col("n_games") >= min_games))
    kept = rows.join(counts, [PLAYER, opening_col], "inner")
    snaps = F.array(*[F.struct(F.lit(n).alias("turn"), F.col(f"score_playing_turn_{n}").alias("score"))
                      for n in params.snapshots])
    long = kept.select("games_sk", PLAYER, F.col(opening_col).alias("opening"), "n_games",
                       F.explode(snaps).alias("_s"))
    return long.filter(F.col("_s.score").isNotNull()).select(
        "games_sk", PLAYER, "opening", F.col("_s.turn").cast("int").alias("turn"),
        F.col("_s.score").cast("long").alias("score"), F.col("n_games").cast("long"))


def opening_score_progression(dist: DataFrame) -> DataFrame:
    """Mean score and the 10th-90th percentile band per player, opening and snapshot ply."""
    keys = [PLAYER, "opening", "turn"]
    base = dist.groupBy(*keys).agg(F.avg("score").alias("score_mean"), F.max("n_games").alias("n_games"))
    band = exact_percentiles(dist, keys, "score", {"score_lower": 0.1, "score_upper": 0.9})
    j = _join_on_keys(base, band, keys)
    return j.select(*keys, "score_mean", "score_lower", "score_upper", "n_games")


def opening_score_quartiles(dist: DataFrame) -> DataFrame:
    """Median and quartiles of snapshot scores per player, opening and ply, for box plots."""
    keys = [PLAYER, "opening", "turn"]
    q = exact_percentiles(dist, keys, "score", {"q1": 0.25, "median_score": 0.5, "q3": 0.75},
                          count_name="n_values")
    return q.select(*keys, "q1", "median_score", "q3", F.col("n_values").cast("long"))


def rank_openings(dist: DataFrame) -> DataFrame:
    """Each player's qualifying openings ranked by games, most played first, ties by name."""
    per = dist.select(PLAYER, "opening", "n_games").distinct()
    return row_numbers(per, [PLAYER], [F.col("n_games").desc(), F.col("opening").asc()], "opening_rank")


def most_frequent(rows: DataFrame, col: str) -> DataFrame:
    """One-row frame with the most frequent non-NULL value of ``col`` (ties: least value)."""
    return (rows.filter(F.col(col).isNotNull()).groupBy(col).count()
            .orderBy(F.col("count").desc(), F.col(col).asc()).limit(1).select(col))


def list_games(obt: DataFrame, selections: dict | None = None, opening_col: str = "uci_hierarchy_level_1_name",
               opening: str | None = None) -> DataFrame:
    """The decided games behind one selection and opening, newest first, with their position.

    Without an ``opening`` the most played one under the selection is used.
    """
    rows = apply_selections(obt, selections)
    if opening is None:
        rows = rows.join(most_frequent(rows, opening_col), opening_col, "inner")
    else:
        rows = rows.filter(F.col(opening_col) == opening)
    out = row_numbers(rows, [], recent_order(), "list_position")
    return out.select("games_sk", PLAYER, "url", "end_time", "playing_result", "list_position")


FACET_FIELDS = (PLAYER, "time_class", "playing_as", "playing_result", "uci_hierarchy_level_1_name")


def facet_options(obt: DataFrame, fields=FACET_FIELDS, selections: dict | None = None,
                  cascade: bool = True) -> DataFrame:
    """Sorted distinct non-NULL values offered for each filter field.

    With ``cascade`` each field lists only values among rows that pass the
    choices made in the fields before it.
    """
    selections = selections or {}
    entries = []
    passed = F.lit(True)
    for f in fields:
        entries.append(F.struct(F.lit(f).alias("field"), F.col(f).cast("string").alias("value"),
                                passed.alias("ok")))
        val = selections.get(f)
        if cascade and val not in (None, "", "All"):
            passed = passed & F.coalesce(F.col(f) == F.lit(val), F.lit(False))
    long = obt.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")
    vals = long.filter(F.col("ok") & F.col("value").isNotNull()).select("field", "value").distinct()
    return row_numbers(vals, ["field"], [F.col("value").asc()], "position")


def rating_bounds(obt: DataFrame, floor: int = 100, ceiling: int = 2000) -> DataFrame:
    """Default cohort range: max(floor, lowest rating) to min(ceiling, highest), over both ratings."""
    agg = obt.agg(F.min(F.least("playing_rating", "opponent_rating")).alias("_lo"),
                  F.max(F.greatest("playing_rating", "opponent_rating")).alias("_hi"))
    return agg.select(
        F.when(F.col("_lo").isNull(), F.lit(floor)).otherwise(F.greatest(F.lit(floor), F.col("_lo")))
        .cast("long").alias("rating_low"),
        F.when(F.col("_hi").isNull(), F.lit(ceiling)).otherwise(F.least(F.lit(ceiling), F.col("_hi")))
        .cast("long").alias("rating_high"))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

PLAYER_AGGREGATES_SQL = with_ctes(*OBT_CHAIN) + f"""
SELECT username_global, count(*) AS n_games,
       {", ".join(f"avg({c.strip()}) AS {c.strip()}" for c in FLAG_COLUMNS.split(","))},
       quantile_cont(prct_time_remaining_playing_early, 0.5) AS prct_time_remaining_playing_early,
       quantile_cont(prct_time_remaining_playing_mid, 0.5) AS prct_time_remaining_playing_mid,
       quantile_cont(prct_time_remaining_playing_late, 0.5) AS prct_time_remaining_playing_late,
       quantile_cont(first_massive_blunder_playing_prct_time_remaining, 0.5)
           AS first_massive_blunder_playing_prct_time_remaining,
       quantile_cont(first_throw_massive_blunder_playing_prct_time_remaining, 0.5)
           AS first_throw_massive_blunder_playing_prct_time_remaining,
       quantile_cont(first_missed_opp_massive_blunder_playing_prct_time_remaining, 0.5)
           AS first_missed_opp_massive_blunder_playing_prct_time_remaining
FROM obt GROUP BY username_global HAVING count(*) >= 10"""

RECENT = """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY username_global ORDER BY end_time DESC NULLS LAST, games_sk)
        AS recent_rank FROM obt
)"""

RECENT_GAMES_SQL = with_ctes(*OBT_CHAIN) + RECENT + """
SELECT games_sk, username_global, end_time, recent_rank FROM ranked WHERE recent_rank <= 30"""

SUMMARY_KPIS_SQL = with_ctes(*OBT_CHAIN) + RECENT + """
SELECT username_global, playing_as, count(*) AS total_games,
       100.0 * sum(is_win) / count(*) AS win_rate_overall,
       count(*) FILTER (WHERE recent_rank <= 30) AS total_recent_games,
       coalesce(100.0 * sum(is_win) FILTER (WHERE recent_rank <= 30)
                / nullif(count(*) FILTER (WHERE recent_rank <= 30), 0), 0) AS win_rate_recent,
       coalesce(100.0 * sum(is_win) FILTER (WHERE recent_rank <= 30)
                / nullif(count(*) FILTER (WHERE recent_rank <= 30), 0), 0) - 100.0 * sum(is_win) / count(*)
           AS delta_vs_overall
FROM ranked GROUP BY username_global, playing_as"""

OPENING_WIN_RATES_SQL = with_ctes(*OBT_CHAIN) + """
SELECT username_global, playing_as, uci_hierarchy_level_1_name, uci_hierarchy_level_2_name,
       uci_hierarchy_level_7_name, opener_7_moves, count(*) AS total_games, sum(is_win) AS wins,
       sum(is_win) / count(*) AS winrate
FROM obt
WHERE uci_hierarchy_level_1_name IS NOT NULL AND uci_hierarchy_level_2_name IS NOT NULL
  AND uci_hierarchy_level_7_name IS NOT NULL AND opener_7_moves IS NOT NULL
GROUP BY ALL"""

RATING_BOUNDS_SQL = with_ctes(*OBT_CHAIN) + """
SELECT CAST(CASE WHEN lo IS NULL THEN 100 ELSE greatest(100, lo) END AS BIGINT) AS rating_low,
       CAST(CASE WHEN hi IS NULL THEN 2000 ELSE least(2000, hi) END AS BIGINT) AS rating_high
FROM (SELECT min(least(coalesce(playing_rating, opponent_rating), coalesce(opponent_rating, playing_rating))) AS lo,
             max(greatest(coalesce(playing_rating, opponent_rating), coalesce(opponent_rating, playing_rating))) AS hi
      FROM obt)"""
