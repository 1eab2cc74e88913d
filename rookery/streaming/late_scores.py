"""Let games wait for their engine scores, and load each one into the marts when it can be.

The engine lags behind the archives and delivers a game's scores in any order,
in several parts, or a second time. Every batch of scores is added to the stored
scores; the games it touches, and those that still wait, are then computed anew
from all that is stored.

Tables only grow. What a batch finds out about a game is written under a new
version, and the game's status row, written last, names the version that counts.
A batch that stopped halfway has no status rows, so its remains are never read,
and a batch that runs again gives the same values.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..config import DEFAULT, DEFAULT_AS_OF, Params
from ..operators import plies as ply_ops
from ..operators import stats as stats_ops
from ..plans.refresh import CLOCK_TABLE, SCORE_TABLE
from ..session import share_game_shuffles
from ..sources.games import by_game, game_parts
from ..sources.tables import materialize, read_table, table_exists, table_path

MOVES, STATS, STATUS = "fct_game_moves", "fct_games_stats", "score_status"
LOADED, NO_SCORES, NO_CLOCKS, NO_COMMON_PLY = "loaded", "no scores", "no clocks", "no common ply"


def _append(rows: DataFrame, warehouse: str, name: str, version: str) -> DataFrame:
    """Add rows as one version of their games; returns what was written."""
    path = f"{table_path(warehouse, name)}/version={version}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def latest_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """The status of each game view that has been looked at, and the version of its rows."""
    columns = "games_sk string, uuid string, status string, version string"
    if not table_exists(spark, warehouse, STATUS):
        return spark.createDataFrame([], columns)
    rows = spark.read.schema(columns).parquet(table_path(warehouse, STATUS))
    return rows.groupBy("games_sk", "uuid").agg(F.max(F.struct("version", "status")).alias("last")).select("games_sk", "uuid", "last.status", "last.version")


def loaded_rows(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """The rows of a fact table that count: each game's latest version."""
    current = latest_status(spark, warehouse).filter(F.col("status") == LOADED).select("games_sk", "version")
    return read_table(spark, warehouse, name).join(current, ["games_sk", "version"], "left_semi").drop("version")


def load_scores(batch: DataFrame, warehouse: str, as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT) -> None:
    """Store a batch of scored plies and load the games that it completes, changes or that waited for something else."""
    spark = batch.sparkSession
    share_game_shuffles(spark)
    version = f"v{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    scores = _append(batch, warehouse, SCORE_TABLE, version)
    waiting = latest_status(spark, warehouse).filter(F.col("status") != LOADED).select("uuid")
    touched = materialize(scores.select("uuid").unionByName(waiting).distinct(), "touched-games")
    games = read_table(spark, warehouse, "dim_games").join(touched, "uuid", "left_semi").select("games_sk", "uuid", "username", "playing_as")
    stored = spark.read.schema(batch.schema).parquet(table_path(warehouse, SCORE_TABLE))
    parts = game_parts(stored)
    clocks = by_game(read_table(spark, warehouse, CLOCK_TABLE), parts).join(touched, "uuid", "left_semi")
    moves = _append(ply_ops.fct_game_moves(games, ply_ops.latest_scores(stored, parts, touched), clocks, as_of, params), warehouse, MOVES, version)
    _append(stats_ops.fct_games_stats(moves, params), warehouse, STATS, version)
    loaded = moves.select("games_sk").distinct().withColumn("loaded", F.lit(True))
    timed = clocks.select("uuid").distinct().withColumn("timed", F.lit(True))
    status = F.when(F.col("loaded"), LOADED).when(F.col("timed"), NO_COMMON_PLY).otherwise(NO_CLOCKS)
    found = games.join(loaded, "games_sk", "left").join(timed, "uuid", "left")
    _append(found.select("games_sk", "uuid", status.alias("status")), warehouse, STATUS, version)


def late_score_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, schema, as_of: datetime = DEFAULT_AS_OF,
                      params: Params = DEFAULT, available_now: bool = True, interval: str = "10 minutes",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start loading scored plies that land as Parquet files.

    The warehouse holds the game dimension (``dim_games``) and the clock
    readings (``players_games_times``); both are read anew with every batch.
    """
    def each(batch: DataFrame, batch_id: int) -> None:
        if not batch.isEmpty():
            load_scores(batch, warehouse, as_of, params)

    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.parquet(landing).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()


def score_status(spark: SparkSession, warehouse: str) -> DataFrame:
    """Every game view of the dimension: whether it is loaded or what it waits for, and its plies and blunders once loaded."""
    games = read_table(spark, warehouse, "dim_games").select("games_sk", "uuid", "username")
    status = latest_status(spark, warehouse).select("games_sk", "status")
    figures = ["nb_moves", "nb_blunder_massive_blunder_playing"]
    out = games.join(status, "games_sk", "left").withColumn("status", F.coalesce("status", F.lit(NO_SCORES)))
    if not table_exists(spark, warehouse, STATS):
        return out.select("*", *[F.lit(None).cast("long").alias(name) for name in figures])
    return out.join(loaded_rows(spark, warehouse, STATS).select("games_sk", *figures), "games_sk", "left")
