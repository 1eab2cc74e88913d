"""Archive listings: which monthly archives exist, and which to fetch next."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import append_rows, materialize, read_table


def archive_month(url) -> F.Column:
    """'YYYY/MM': the last seven characters of an archive URL."""
    return F.substring(url, -7, 7)


def list_archives(listings: DataFrame) -> DataFrame:
    """One row per (username, archive URL) from each player's latest listing.

    Only the rows with a player's latest ``fetched_at`` are used (all of them
    if tied); NULL or empty lists give nothing and NULL elements are skipped.
    """
    latest = listings.groupBy("username").agg(F.max("fetched_at").alias("_latest"))
    rows = listings.join(latest, (listings["username"] == latest["username"])
                         & (listings["fetched_at"] == latest["_latest"]), "left_semi")
    urls = rows.select("username", F.explode("archives").alias("archive_url")).filter(F.col("archive_url").isNotNull())
    return urls.distinct().select("username", "archive_url", archive_month(F.col("archive_url")).alias("month"))


def plan_archive_loads(archives: DataFrame, checked: DataFrame, start_month: str, end_month: str | None = None) -> DataFrame:
    """Archives in the inclusive month range that were never checked or belong to the latest checked month.

    The latest checked month is one value over the whole checked set; an
    empty set keeps every archive in range. Months compare as 'YYYY/MM' text.
    """
    seen = checked.select("archive_url").distinct()
    latest = seen.agg(F.max(archive_month(F.col("archive_url"))).alias("_latest_month"))
    in_range = archives.filter(F.col("month") >= start_month)
    if end_month:
        in_range = in_range.filter(F.col("month") <= end_month)
    marked = in_range.join(seen.withColumn("_seen", F.lit(True)), "archive_url", "left")
    keep = F.col("_seen").isNull() | F.coalesce(F.col("month") == latest.scalar(), F.lit(False))
    return marked.filter(keep).select("username", "archive_url", "month")


def mark_checked(selected: DataFrame, checked_at) -> DataFrame:
    """Rows to add to the checked set for the archives just selected."""
    return selected.select("archive_url", F.lit(checked_at).cast("timestamp").alias("checked_at")).distinct()


def plan_group_loads(archives: DataFrame, root: str, start_months: dict[str, str], checked_at) -> DataFrame:
    """Choose archives for groups of players one after another, each with its own start month.

    ``archives`` carries ``group_name``; ``start_months`` gives the order of the
    groups. What a group is given joins the stored ``checked_archives`` table of
    ``root`` before the next group is planned, which can so see a later month as
    the latest one. Returns the selection of all groups.
    """
    spark, plans = archives.sparkSession, []
    for group, start in start_months.items():
        own = archives.filter(F.col("group_name") == group)
        chosen = materialize(plan_archive_loads(own, read_table(spark, root, "checked_archives"), start), "planned")
        append_rows(mark_checked(chosen, checked_at), root, "checked_archives")
        plans.append(chosen.select(F.lit(group).alias("group_name"), "username", "archive_url", "month"))
    return reduce(DataFrame.unionByName, plans)


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

LIST_ARCHIVES_SQL = """
WITH latest AS (
    SELECT * FROM archive_listings l
    WHERE fetched_at = (SELECT max(fetched_at) FROM archive_listings m WHERE m.username = l.username)
)
SELECT DISTINCT username, url AS archive_url, right(url, 7) AS month
FROM (SELECT username, unnest(archives) AS url FROM latest) WHERE url IS NOT NULL"""
