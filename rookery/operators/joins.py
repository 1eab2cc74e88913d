"""Join helpers: broadcast a side only when its size is checked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Params


def broadcast_if_small(df: DataFrame, params: Params = DEFAULT, rows: int | None = None) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``params.broadcast_rows`` rows.

    Used for the bounded lookup tables (opening book, alias list). ``rows`` is
    a proven upper bound on ``df``'s row count, such as the row count of the
    stored table it was grouped from; without it ``df`` itself is counted. A
    larger side is left to the planner, which shuffles it or, with adaptive
    execution, broadcasts it once its real size is known.
    """
    if rows is None:
        rows = df.limit(params.broadcast_rows + 1).count()
    if rows <= params.broadcast_rows:
        return F.broadcast(df)
    return df
