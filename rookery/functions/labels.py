"""Column expressions that label games and plies.

All are built-in Spark expressions, so they stay inside whole-stage code
generation; thresholds come from ``Params``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT, DRAW_CODES, LOSS_CODES, NULL_KEY_TEXT, WIN_CODES, Params, rating_labels


def surrogate_key(*cols: str | Column) -> Column:
    """Lower-case hex MD5 of the values as text joined by '-', NULL written as a fixed marker."""
    parts = [F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"), F.lit(NULL_KEY_TEXT))
             for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def game_phase(ply: Column, params: Params = DEFAULT) -> Column:
    """Phase label of a ply: the first phase whose last ply is not below it."""
    expr = None
    for phase in params.phases:
        if phase.last_ply is None:
            expr = expr.otherwise(F.lit(phase.label)) if expr is not None else F.lit(phase.label)
            break
        cond = ply <= phase.last_ply
        expr = F.when(cond, F.lit(phase.label)) if expr is None else expr.when(cond, F.lit(phase.label))
    return expr


def rating_range(rating: Column, params: Params = DEFAULT) -> Column:
    """Rating band: '0000-0400' below 400, ..., '1600-1800', else '1800+' (NULL included)."""
    labels = rating_labels(params)
    expr = None
    for edge, label in labels:
        if edge is None:
            return expr.otherwise(F.lit(label))
        expr = F.when(rating < edge, F.lit(label)) if expr is None else expr.when(rating < edge, F.lit(label))
    return expr


def simplify_result(detailed: Column) -> Column:
    """'Win', 'Lose' or 'Draw' from a side's result code; NULL for other codes."""
    return (F.when(detailed.isin(*WIN_CODES), F.lit("Win"))
            .when(detailed.isin(*LOSS_CODES), F.lit("Lose"))
            .when(detailed.isin(*DRAW_CODES), F.lit("Draw")))


def position_status(score: Column, params: Params = DEFAULT) -> Column:
    """'Even' within the even band, else 'Advantage' or 'Disadvantage' by sign; NULL stays NULL."""
    return (F.when(F.abs(score) <= params.even_limit, F.lit("Even"))
            .when(score > params.even_limit, F.lit("Advantage"))
            .when(score < -params.even_limit, F.lit("Disadvantage")))


def miss_category(change: Column, prev: Column, score: Column, params: Params = DEFAULT) -> Column:
    """Grade a drop of ``change`` centipawns for the side whose scores are given.

    The first matching grade wins. Blunders need the position before to be
    above ``-balanced_limit`` and after to be below ``balanced_limit``; a large
    drop that fails those guards is only a mistake.
    """
    guarded = (prev > -params.balanced_limit) & (score < params.balanced_limit)
    return (F.when(change.isNull(), F.lit(None).cast("string"))
            .when((change <= -params.massive_blunder) & guarded, F.lit("Massive Blunder"))
            .when((change <= -params.blunder) & guarded, F.lit("Blunder"))
            .when(change <= -params.mistake, F.lit("Mistake")))


def miss_context(category: Column, prev_status: Column) -> Column:
    """For blunders only: 'Throw' from an even or worse position, 'Missed Opportunity' from an advantage."""
    is_blunder = category.isin("Blunder", "Massive Blunder")
    return (F.when(is_blunder & prev_status.isin("Even", "Disadvantage"), F.lit("Throw"))
            .when(is_blunder & (prev_status == "Advantage"), F.lit("Missed Opportunity")))


def peak_range(peak: Column, params: Params = DEFAULT) -> Column:
    """Band of the best score: '0-300', '300-500', else '500+' (NULL included)."""
    lo, mid = params.winning_low, params.winning_mid
    return (F.when(peak < lo, F.lit(f"0-{lo}"))
            .when(peak < mid, F.lit(f"{lo}-{mid}"))
            .otherwise(F.lit(f"{mid}+")))


def peak_type(peak: Column, params: Params = DEFAULT) -> Column:
    return F.when(peak > params.winning_mid, F.lit("Decisive advantage")).otherwise(F.lit("No decisive advantage"))
