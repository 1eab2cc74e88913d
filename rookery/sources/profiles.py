"""Player profiles, online-status checks, the opening book and the alias list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import append_rows, read_table, write_if_absent, write_table

PROFILE_COLUMNS = ["username", "player_id", "url", "title", "status", "country", "followers", "joined",
                   "last_online", "is_streamer", "fetched_at"]

ALIAS_SCHEMA = T.StructType([T.StructField("username", T.StringType()),
                             T.StructField("target_username", T.StringType())])


def profile_snapshot(profiles: DataFrame) -> DataFrame:
    """Profiles with ``joined`` and ``last_online`` as UTC timestamps; other columns unchanged."""
    return profiles.select(*[F.timestamp_seconds(F.col(c)).alias(c) if c in ("joined", "last_online") else F.col(c)
                             for c in PROFILE_COLUMNS])


def load_player_profiles(profiles: DataFrame, root: str, name: str = "player_profiles") -> None:
    """Replace the profile table with this snapshot."""
    write_table(profile_snapshot(profiles), root, name, "overwrite")


def online_status_rows(checks: DataFrame) -> DataFrame:
    return checks.select("username", F.col("onlineStatus").alias("online_status"),
                         F.timestamp_seconds(F.col("lastLoginDate")).alias("last_login_date"), "check_time")


def append_online_status(checks: DataFrame, root: str, name: str = "online_status") -> None:
    """Append status checks as they come; nothing is deduplicated."""
    append_rows(online_status_rows(checks), root, name)


BOOK_COLUMNS = ["eco_volume", "eco", "name", "pgn", "uci", "epd", "log_timestamp"]


def load_openings(book: DataFrame, root: str, name: str = "opening_book") -> bool:
    """Write the opening book once: an existing table is left as it is. Returns whether it wrote."""
    cols = [c for c in book.columns if c != "img"]
    return write_if_absent(book.select(*cols), root, name)


def read_username_mapping_csv(spark: SparkSession, path: str) -> DataFrame:
    """The alias CSV (header ``username,target_username``)."""
    return spark.read.csv(path, header=True, schema=ALIAS_SCHEMA)


def read_openings(spark: SparkSession, root: str, name: str = "opening_book") -> DataFrame:
    return read_table(spark, root, name)
