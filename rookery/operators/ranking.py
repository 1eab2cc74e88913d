"""Ranks, top-N and exact percentiles that hold up when one group is huge.

One player may own a third of all games, so no group is gathered in one task:

* ranks come from a range-partitioned sort by group and order. Each partition
  counts its own rows, and a group's offset there is the sum of its counts in
  earlier partitions (a table with at most partitions + groups rows);
* exact percentiles first fold equal values of a group into one row with their
  number, then read the values at the interpolation positions from the same
  running counts. A value that many rows share is one row by then.

The sorted rows are written once under the session's checkpoint folder, so the
positions are fixed even if executors are lost and tasks re-run. Top-N uses
``row_number() <= N``, which Spark plans with a partial group limit before the
shuffle, so no task sees more than N rows per group per input split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import materialize


def _running_counts(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Add ``_upto``, the sum of ``_n`` over the group's rows up to this one, and ``_size``, that of the whole group.

    NULL key values form their own group.
    """
    by_group = [*[F.col(k).asc_nulls_first() for k in keys], *order]
    placed = df.repartitionByRange(*by_group).sortWithinPartitions(*by_group).withColumn("_pos", F.monotonically_increasing_id())
    placed = materialize(placed, "ranked").withColumn("_part", F.shiftright("_pos", 33))
    within = Window.partitionBy("_part", *keys).orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group = Window.partitionBy(*keys)  # over one row per partition that the group reaches
    runs = placed.groupBy("_part", *keys).agg(F.sum("_n").alias("_in_part"))
    runs = runs.select(
        *[F.col(c).alias(f"_r_{c}") for c in ["_part", *keys]], F.sum("_in_part").over(group).alias("_size"),
        (F.sum("_in_part").over(group.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_in_part")).alias("_before"))
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_r_{c}")) for c in ["_part", *keys]])
    counted = placed.withColumn("_within", F.sum("_n").over(within)).join(runs, same)
    return counted.select(*df.columns, (F.col("_before") + F.col("_within")).alias("_upto"), "_size")


def row_numbers(df: DataFrame, keys: list[str], order: list[Column], name: str = "row_number") -> DataFrame:
    """1-based position of every row within its group under ``order`` (make it a total order).

    NULL key values form their own group.
    """
    ranked = _running_counts(df.withColumn("_n", F.lit(1)), keys, order)
    return ranked.select(*df.columns, F.col("_upto").cast("int").alias(name))


def top_n_per_group(df: DataFrame, keys: list[str], order: list[Column], n: int,
                    name: str = "rank") -> DataFrame:
    """Rows ranked 1..n within each group, with their rank; ties must be broken by ``order``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).filter(F.col(name) <= n)


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float],
                      count_name: str | None = None) -> DataFrame:
    """Exact percentiles of ``value`` per group, interpolating linearly at position p * (n - 1).

    NULL values are skipped; groups with no value are absent. One output row
    per group with one column per entry of ``probs`` (and the value count if
    ``count_name`` is given).
    """
    values = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    ranked = _running_counts(values.groupBy(*keys, "_v").agg(F.count("*").alias("_n")), keys, [F.col("_v").asc()])

    def place(p: float) -> Column:
        return F.lit(float(p)) * (F.col("_size") - 1)

    def at(index: Column) -> Column:
        """Whether the row's value stands at this place of the sorted group, counted from 0."""
        return (index < F.col("_upto")) & (index >= F.col("_upto") - F.col("_n"))

    ends = {name: (F.floor(place(p)), F.ceil(place(p))) for name, p in probs.items()}
    picked = ranked.filter(reduce(lambda a, b: a | b, [at(i) for pair in ends.values() for i in pair]))
    found = picked.groupBy(*keys, "_size").agg(
        *[F.max(F.when(at(index), F.col("_v"))).alias(f"_{side}_{name}") for name, pair in ends.items() for side, index in zip(("low", "high"), pair)])
    out = []
    for name, p in probs.items():
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        share = place(p) - F.floor(place(p))
        out.append(F.when(low == high, low).otherwise((1 - share) * low + share * high).alias(name))
    return found.select(*keys, *out, *([F.col("_size").alias(count_name)] if count_name else []))
