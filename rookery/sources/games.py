"""Raw game archives: read landed monthly archives, flatten them and merge them.

A monthly archive holds ``games[]`` for one tracked player. Each element
becomes one row keyed by ``(uuid, username)``, where ``username`` is the
tracked player named in the archive URL. Loading the same month again, or a
later load with filled-in fields, replaces the row: the latest load wins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

SIDE = T.StructType([
    T.StructField("username", T.StringType()),
    T.StructField("rating", T.LongType()),
    T.StructField("result", T.StringType()),
    T.StructField("@id", T.StringType()),
    T.StructField("uuid", T.StringType()),
])

GAME_FIELDS = T.StructType([
    T.StructField("uuid", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("pgn", T.StringType()),
    T.StructField("tcn", T.StringType()),
    T.StructField("fen", T.StringType()),
    T.StructField("initial_setup", T.StringType()),
    T.StructField("rules", T.StringType()),
    T.StructField("rated", T.BooleanType()),
    T.StructField("time_class", T.StringType()),
    T.StructField("time_control", T.StringType()),
    T.StructField("eco", T.StringType()),
    T.StructField("tournament", T.StringType()),
    T.StructField("start_time", T.LongType()),
    T.StructField("end_time", T.LongType()),
    T.StructField("white", SIDE),
    T.StructField("black", SIDE),
    T.StructField("accuracies", T.StructType([
        T.StructField("white", T.DoubleType()),
        T.StructField("black", T.DoubleType()),
    ])),
])

# One landed archive file: the game list of one player and month.
ARCHIVE_SCHEMA = T.StructType([T.StructField("games", T.ArrayType(GAME_FIELDS))])

# Columns of the raw games table, in order.
RAW_GAME_COLUMNS = [
    "uuid", "username", "url", "archive_url", "pgn", "tcn", "fen", "initial_setup", "rules", "rated",
    "time_class", "time_control", "eco", "tournament", "start_time", "end_time", "log_timestamp",
    "accuracies__white", "accuracies__black",
    "white__username", "white__rating", "white__result", "white__aid", "white__uuid",
    "black__username", "black__rating", "black__result", "black__aid", "black__uuid",
]


def read_game_archives(spark: SparkSession, path: str, log_timestamp=None) -> DataFrame:
    """One row per game of every landed archive file under ``path``.

    ``archive_url`` is the landed file's URL path ending ``.../{username}/games/{YYYY}/{MM}``
    (the file is named ``MM.json`` under ``.../games/YYYY/``); the tracked
    ``username`` is the segment after ``player``. ``log_timestamp`` defaults to
    the file's modification time.
    """
    raw = spark.read.schema(ARCHIVE_SCHEMA).json(path).select(
        F.explode("games").alias("g"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_modification_time").alias("_mtime"))
    archive_url = F.regexp_replace(F.regexp_extract("_file", r"(/pub/player/.*)$", 1), r"\.json$", "")
    stamp = F.col("_mtime") if log_timestamp is None else F.lit(log_timestamp).cast("timestamp")
    return raw.select(
        "g.*",
        F.lower(F.regexp_extract("_file", r"/player/([^/]+)/games/", 1)).alias("username"),
        archive_url.alias("archive_url"),
        stamp.alias("log_timestamp"),
    )


def flatten_games(games: DataFrame) -> DataFrame:
    """Nested sides and accuracies become ``white__rating`` and so on; ``end_time`` becomes a timestamp."""
    def side(name: str) -> list:
        s = F.col(name)
        return [s["username"].alias(f"{name}__username"), s["rating"].alias(f"{name}__rating"),
                s["result"].alias(f"{name}__result"), s["@id"].alias(f"{name}__aid"),
                s["uuid"].alias(f"{name}__uuid")]

    return games.select(
        "uuid", "username", "url", "archive_url", "pgn", "tcn", "fen", "initial_setup", "rules", "rated",
        "time_class", "time_control", "eco", "tournament", "start_time",
        F.timestamp_seconds(F.col("end_time")).alias("end_time"),
        F.col("log_timestamp").cast("timestamp").alias("log_timestamp"),
        F.col("accuracies")["white"].alias("accuracies__white"),
        F.col("accuracies")["black"].alias("accuracies__black"),
        *side("white"), *side("black"),
    )


PLIES_PER_PART = 250_000


def game_parts(plies: DataFrame) -> int | None:
    """Into how many parts to deal games whose plies these are; None for few plies, which Spark deals well by itself.

    Plies compress to a few bytes each in a shuffle, so parts that look small
    there can outgrow a task's memory once they are joined and sorted.
    """
    parts = plies.count() // PLIES_PER_PART
    return parts if parts > plies.sparkSession.sparkContext.defaultParallelism else None


def by_game(rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Rows hashed on ``uuid``, into ``parts`` parts if given (see ``game_parts``)."""
    return rows.repartition(parts, "uuid") if parts else rows.repartition("uuid")


def latest_per_key(flat: DataFrame, parts: int | None = None) -> DataFrame:
    """One row per ``(uuid, username)``: the latest load, then the greatest pgn (NULL lowest).

    Rows are hashed on ``uuid`` once, so that both views of a game and its
    plies and clocks share a partition downstream; the pick is a
    ``row_number`` over that partitioning, which lets Catalyst prune the
    columns a consumer does not read (``tcn``, ``fen``, ...) from the scan.
    """
    keyed = by_game(flat.filter(F.col("uuid").isNotNull() & F.col("username").isNotNull()), parts)
    w = Window.partitionBy("uuid", "username").orderBy(
        F.col("log_timestamp").desc_nulls_last(), F.col("pgn").desc_nulls_last())
    return keyed.withColumn("_pick", F.row_number().over(w)).filter(F.col("_pick") == 1).select(*RAW_GAME_COLUMNS)


def ingest_game_archives(archive_rows: DataFrame, parts: int | None = None) -> DataFrame:
    """Landed archive rows (nested sides, epoch end time) to the merged raw games table."""
    return latest_per_key(flatten_games(archive_rows), parts)


def merge_games(existing: DataFrame | None, batch_flat: DataFrame) -> DataFrame:
    """Upsert flattened rows into an existing raw table: per key, the later load wins.

    Merging the same batch twice, or any batch already merged, gives the same table.
    """
    if existing is None:
        return latest_per_key(batch_flat)
    return latest_per_key(existing.select(*RAW_GAME_COLUMNS).unionByName(batch_flat.select(*RAW_GAME_COLUMNS)))


# Reference SQL (DuckDB dialect) over the raw tables registered as views under their own
# names; the tests compare the Spark jobs with it.

# Raw games merged per (uuid, username): the latest load, then the greatest pgn.
INGESTED = r"""
ingested AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT uuid, username, url, archive_url, pgn, tcn, fen, initial_setup, rules, rated, time_class,
               time_control, eco, tournament, start_time,
               make_timestamp(end_time * 1000000) AS end_time,
               timezone('UTC', log_timestamp) AS log_timestamp,
               accuracies.white AS accuracies__white, accuracies.black AS accuracies__black,
               white.username AS white__username, white.rating AS white__rating, white.result AS white__result,
               white."@id" AS white__aid, white.uuid AS white__uuid,
               black.username AS black__username, black.rating AS black__rating, black.result AS black__result,
               black."@id" AS black__aid, black.uuid AS black__uuid,
               row_number() OVER (PARTITION BY uuid, username
                                  ORDER BY log_timestamp DESC, pgn DESC NULLS LAST) AS rn
        FROM archive_games
        WHERE uuid IS NOT NULL AND username IS NOT NULL
    ) WHERE rn = 1
)"""
