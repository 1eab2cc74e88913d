"""Store the source layers of the marts and check the stored copies.

Rows are counted while they are written, so that the stored number can be held
against the number that was meant to be stored without computing a layer twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ..sources.tables import read_written, write_table

# Each layer's key and the columns that must have a value.
LAYERS = {
    "games": (("uuid", "username"), ("username", "uuid", "playing_as", "playing_result_detailed", "playing_rating", "opponent_rating")),
    "scores": (("uuid", "move_number"), ("uuid", "move_number", "score_white")),
    "clocks": (("uuid", "move_number"), ("uuid",)),
}


def store_counted(rows: DataFrame, root: str, name: str) -> tuple[DataFrame, int]:
    """Write a table; returns it read back and how many rows went into the write."""
    counted = Observation(name)
    write_table(rows.observe(counted, F.count(F.lit(1)).alias("rows")), root, name)
    return read_written(rows, root, name), counted.get["rows"]


def check_layer(stored: DataFrame, name: str, meant: int, key: tuple[str, ...], required: tuple[str, ...]) -> DataFrame:
    """The layer's checks, one row each: repeated keys, missing values per column, lost or extra rows."""
    def row(check: str, columns: str, failures: Column) -> Column:
        return F.struct(F.lit(check).alias("check_name"), F.lit(columns).alias("column_names"), failures.cast("long").alias("failures"))

    repeated = stored.groupBy(*key).count().agg(F.count_if(F.col("count") > 1).alias("n")).select(row("unique", ",".join(key), F.col("n")).alias("found"))
    counts = stored.agg(F.count(F.lit(1)).alias("stored"), *[F.count_if(F.col(column).isNull()).alias(f"no_{column}") for column in required])
    others = [row("row_count", "", F.abs(F.col("stored") - F.lit(meant))), *[row("not_null", column, F.col(f"no_{column}")) for column in required]]
    found = repeated.unionByName(counts.select(F.explode(F.array(*others)).alias("found")))
    status = F.when(F.col("failures") == 0, "pass").otherwise("error")
    return found.select(F.lit(name).alias("table_name"), "found.*").withColumn("status", status)


def audit_layers(layers: dict[str, DataFrame], root: str) -> DataFrame:
    """Store each layer and report on the stored copy. Failures are reported, never repaired, and stop nothing."""
    reports = []
    for name, rows in layers.items():
        stored, meant = store_counted(rows, root, name)
        reports.append(check_layer(stored, name, meant, *LAYERS[name]))
    return reduce(DataFrame.unionByName, reports)
