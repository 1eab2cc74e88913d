"""A full dashboard request for one player under one set of selections.

The headline (games and win rate per colour, overall and recent), the peer
benchmark of every metric and the opening win rates come back as one long
frame with a ``section`` column, so a client renders it without further work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import OPENING_PATH
from ..operators import analytics as an

REPORT_COLUMNS = ["section", "username_global", "playing_as", "item", "value", "value_recent", "n_games",
                  "peer_min", "peer_q1", "peer_median", "peer_q3", "peer_max"]


def _pad(df: DataFrame) -> DataFrame:
    for c in REPORT_COLUMNS:
        if c not in df.columns:
            kind = "long" if c == "n_games" else "double" if c.startswith(("value", "peer")) else "string"
            df = df.withColumn(c, F.lit(None).cast(kind))
    return df.select(*[F.col(c).cast("long") if c == "n_games" else
                       F.col(c).cast("double") if c.startswith(("value", "peer")) else F.col(c).cast("string")
                       for c in REPORT_COLUMNS])


def player_report(obt: DataFrame, player: str | None, selections: dict, rating_range, last_n: int,
                  min_games: int) -> DataFrame:
    """Headline, benchmark and opening sections for ``player`` (default: most games in the cohort)."""
    cohort = an.apply_selections(obt, selections, rating_range)
    if player is None:
        who = an.most_frequent(cohort, an.PLAYER)
    else:
        who = cohort.select(an.PLAYER).filter(F.col(an.PLAYER) == player).distinct()
    mine = cohort.join(who, an.PLAYER, "left_semi")

    head = an.summary_kpis(mine, last_n).select(
        F.lit("headline").alias("section"), an.PLAYER, "playing_as", F.lit("win_rate").alias("item"),
        F.col("win_rate_overall").alias("value"), F.col("win_rate_recent").alias("value_recent"),
        F.col("total_games").alias("n_games"))
    bench = an.player_benchmark(obt, selections, rating_range, last_n, min_games).join(who, an.PLAYER, "left_semi")
    bench = bench.select(F.lit("benchmark").alias("section"), an.PLAYER, F.col("metric").alias("item"),
                         F.col("value_all").alias("value"), F.col("value_specific").alias("value_recent"),
                         "peer_min", "peer_q1", "peer_median", "peer_q3", "peer_max")
    opens = an.opening_win_rate_tree(mine, OPENING_PATH).select(
        F.lit("openings").alias("section"), an.PLAYER, "playing_as",
        F.concat_ws(" > ", *[F.col(c) for c in OPENING_PATH]).alias("item"),
        F.col("winrate").alias("value"), F.col("total_games").alias("n_games"))
    return _pad(head).unionByName(_pad(bench)).unionByName(_pad(opens))
