"""Publish the dashboard's figures as one long table, from an analytics table that is stored once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import OPENING_PATH
from ..operators.analytics import PLAYER
from ..sources.tables import read_table, write_table

ANALYTICS, FIGURES = "obt_games_stats_filtered", "dashboard_figures"

# What names an item in each section's report; all its other columns are figures.
ITEMS = {"headline": ("playing_as",), "benchmark": ("metric",), "openings": ("playing_as", *OPENING_PATH)}


def long_form(report: DataFrame, section: str) -> DataFrame:
    """One row per figure of a report, also where it has no value."""
    figures = [name for name in report.columns if name not in (PLAYER, *ITEMS[section])]
    pairs = F.array(*[F.struct(F.lit(name).alias("measure"), F.col(name).cast("double").alias("value")) for name in figures])
    return report.select(F.lit(section).alias("section"), PLAYER, F.concat_ws(" | ", *ITEMS[section]).alias("item"), F.inline(pairs))


def publish(spark: SparkSession, root: str, reports: dict[str, DataFrame]) -> DataFrame:
    """Write the figures of all sections in place of those published before; returns them read back."""
    write_table(reduce(DataFrame.unionByName, [long_form(report, section) for section, report in reports.items()]), root, FIGURES)
    return read_table(spark, root, FIGURES)
