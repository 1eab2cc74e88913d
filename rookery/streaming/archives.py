"""Keep the raw games table merged with monthly archive documents as they land.

A document is one JSON object with its ``archive_url`` and a list of ``games``;
the tracked player's name is part of the URL. Documents can come in any order
and more than once: of a game's rows the latest load wins, so each order and
each repeat give the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ..plans.refresh import merge_raw_games
from ..sources.games import GAME_FIELDS
from ..sources.tables import materialize

DOCUMENT = T.StructType([
    T.StructField("archive_url", T.StringType()),
    T.StructField("games", T.ArrayType(T.StructType([*GAME_FIELDS.fields, T.StructField("log_timestamp", T.TimestampType())]))),
])
# Load times keep their microseconds.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}


def document_games(documents: DataFrame) -> DataFrame:
    """One archive row per listed game; the player is the sixth part of the URL, ``https://host/pub/player/{username}/games/...``."""
    rows = documents.select("archive_url", F.explode("games").alias("game"))
    username = F.get(F.split("archive_url", "/"), F.lit(5))
    return rows.select("game.*", "archive_url", username.alias("username")).filter("uuid IS NOT NULL AND username IS NOT NULL")


def json_archive_stream(spark: SparkSession, landing: str, warehouse: str, checkpoint: str, available_now: bool = True,
                        interval: str = "10 minutes", max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start merging landed documents, one JSON object per line, into the warehouse's raw games table."""
    def each(batch: DataFrame, batch_id: int) -> None:
        games = materialize(document_games(batch), "landed")
        if not games.isEmpty():
            merge_raw_games(games, warehouse)

    reader = spark.readStream.schema(DOCUMENT).options(**JSON_OPTIONS).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = reader.json(landing).writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)).start()
