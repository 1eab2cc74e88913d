"""Joins that stay even when one key holds a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach(rows: DataFrame, facts: DataFrame, key: str, most: int = 1000) -> DataFrame:
    """Add to each row the other columns of the one row of ``facts`` that has its ``key``.

    Keys that hold more than one in ``most`` of all rows would each fill a task
    of the join. There are fewer than ``most`` of them, whatever the size of the
    table, so their facts are broadcast. All other rows meet theirs in a shuffle.
    Null keys get no row. ``rows`` is read several times: pass a stored table.
    """
    limit = rows.count() / most
    frequent = rows.groupBy(key).count().filter(F.col("count") > limit).select(key)
    spread = rows.join(F.broadcast(frequent), key, "left_anti").hint("merge").join(facts, key)
    return rows.join(F.broadcast(facts.join(F.broadcast(frequent), key, "left_semi")), key).unionByName(spread)
