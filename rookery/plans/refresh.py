"""Writing the warehouse: full refresh and the incremental jobs.

A warehouse is a folder of Parquet tables (see ``sources.tables``). The full
refresh rebuilds every derived table from the raw ones; the incremental jobs
append only what is new:

* ``append_above_high_water`` appends source rows strictly above the target's
  largest value of a column (late or tied rows wait for a full refresh);
* ``append_unseen_games`` appends the plies of game views not yet in the move
  fact, once both scores and clocks exist;
* ``append_clock_batch`` extracts clocks for games that have none yet;
* ``merge_players`` upserts the players table from newly loaded rows.

Where a table is rewritten from itself, the new version is first written to a
fresh folder under the shared checkpoint folder (``materialize``),
so the write never reads the files it replaces.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, DEFAULT_AS_OF, Params
from ..operators import obt as obt_ops
from ..operators import openings as open_ops
from ..operators import players as player_ops
from ..operators import plies as ply_ops
from ..operators import quality as q
from ..operators import stats as stats_ops
from ..operators.games import filter_processable
from ..operators.scoring import score_games
from ..sources.games import RAW_GAME_COLUMNS, flatten_games, merge_games
from ..sources.tables import (append_rows, finish_swaps, materialize, read_table, read_written, replace_partitions,
                              swap_partitions, table_exists, write_table)
from .marts import Marts, RawTables

CLOCK_TABLE = "players_games_times"
SCORE_TABLE = "players_games_moves"
RAW_GAMES_TABLE = "players_games"


def high_water(spark: SparkSession, root: str, name: str, column: str):
    """Largest ``column`` of an existing table, or None when the table is absent or empty."""
    if not table_exists(spark, root, name):
        return None
    return read_table(spark, root, name).agg(F.max(column)).collect()[0][0]


def append_above_high_water(source: DataFrame, root: str, name: str, column: str) -> DataFrame:
    """Append the source rows strictly above the target's high-water mark; an absent or empty target
    takes everything. Returns the appended rows."""
    spark = source.sparkSession
    mark = high_water(spark, root, name, column)
    batch = materialize(source if mark is None else source.filter(F.col(column) > F.lit(mark)), "above-mark")
    append_rows(batch, root, name)
    return batch


def append_unseen_games(marts: Marts, root: str, name: str = "fct_game_moves") -> DataFrame:
    """Append the move-fact rows of game views absent from the target (matched on uuid and username).

    A view waits until both its scores and clocks exist, since the fact only
    has rows for plies with both; later scores bring it in with a later run.
    The unseen views are found first, so only their plies are grouped and only
    their texts are parsed. Returns the appended rows.
    """
    spark = marts.raw.archive_rows.sparkSession
    views = marts.dim_games.select("uuid", "username", "playing_as")
    if table_exists(spark, root, name):
        known = read_table(spark, root, name).select("uuid", "username").distinct()
        views = views.join(known, ["uuid", "username"], "left_anti")
    views = materialize(views, "unseen-views")
    ids = views.select("uuid").distinct()
    scores = ply_ops.latest_scores(marts.raw.scored_plies, marts.parts, ids)
    clocks = marts.clocks.join(ids, "uuid", "left_semi")
    fresh = materialize(ply_ops.fct_game_moves(views, scores, clocks, marts.as_of, marts.params), "unseen-plies")
    append_rows(fresh, root, name)
    return fresh


def append_clock_batch(raw_games: DataFrame, root: str, as_of: datetime, name: str = CLOCK_TABLE,
                       params: Params = DEFAULT) -> int:
    """Extract clocks of processable games with none yet and append them with one batch stamp.

    Returns the number of rows appended; an empty batch writes nothing.
    """
    spark = raw_games.sparkSession
    games = filter_processable(raw_games, params)
    if table_exists(spark, root, name):
        done = read_table(spark, root, name).select("uuid").distinct()
        games = games.join(done, "uuid", "left_anti")
    clocks = ply_ops.extract_clock_times(ply_ops.game_texts(games))
    batch = materialize(clocks.withColumn("log_timestamp", F.lit(as_of).cast("timestamp")), "clock-batch")
    n = batch.count()
    if n:
        append_rows(batch, root, name)
    return n


def score_in_slices(pending: DataFrame, make_evaluator: Callable, root: str, as_of: datetime, games_per_slice: int = 10_000,
                    name: str = SCORE_TABLE) -> None:
    """Score games slice by slice and append each finished slice to the score table.

    Engine time is the dearest input of the marts: when a run stops, the slices
    it finished stay, and the next run scores only games that have no ply yet.
    """
    spark = pending.sparkSession
    todo = pending.select("uuid", "pgn")
    if table_exists(spark, root, name):
        todo = todo.join(read_table(spark, root, name).select("uuid").distinct(), "uuid", "left_anti")
    todo = materialize(todo, "to-score")
    slices = -(-todo.count() // games_per_slice)
    for number in range(slices):
        own = todo.filter(F.pmod(F.xxhash64("uuid"), F.lit(slices)) == number)
        append_rows(score_games(own, make_evaluator).withColumn("log_timestamp", F.lit(as_of).cast("timestamp")), root, name)


def merge_players(new_rows: DataFrame, root: str, name: str = "players", after_high_water: bool = True) -> DataFrame:
    """Upsert players seen in new rows; by default only rows logged after the table's latest
    ``log_timestamp`` are read (pass ``after_high_water=False`` when batches may arrive out of order)."""
    spark = new_rows.sparkSession
    mark = high_water(spark, root, name, "log_timestamp")
    rows = new_rows if mark is None or not after_high_water else new_rows.filter(F.col("log_timestamp") > F.lit(mark))
    existing = read_table(spark, root, name) if mark is not None or table_exists(spark, root, name) else None
    merged = materialize(player_ops.merge_players(existing, rows), "players")
    write_table(merged, root, name, "overwrite")
    return read_table(spark, root, name)


# Every per-game table is partitioned by the game's end month, so a refresh replaces only the months it touched.
MONTH = "end_month"


def end_month(col: str = "end_time"):
    return F.coalesce(F.date_format(F.col(col), "yyyy-MM"), F.lit("unknown"))


def merge_raw_games(batch_rows: DataFrame, root: str, name: str = RAW_GAMES_TABLE) -> list[str]:
    """Merge landed archive rows into the raw games table: per (uuid, username) the later load wins.

    Only the end-month partitions that hold the batch's rows, or earlier loads
    of the same views, are read, merged and replaced; the merged rows are
    materialized first, so the write never reads the files it replaces, and a
    replacement that was cut off is completed by the next merge. When a
    view's move to another month leaves a partition empty, the whole table is
    written anew. Returns the touched months (a short list).
    """
    spark = batch_rows.sparkSession
    finish_swaps(spark, root)
    flat = flatten_games(batch_rows)
    months = [r[0] for r in flat.select(end_month().alias(MONTH)).distinct().collect()]
    existing = None
    if table_exists(spark, root, name):
        stored = read_table(spark, root, name)
        earlier = stored.select("uuid", "username", MONTH).join(flat.select("uuid", "username"), ["uuid", "username"], "left_semi")
        months = sorted({*months, *(r[0] for r in earlier.select(MONTH).distinct().collect())})
        existing = stored.filter(F.col(MONTH).isin(months)).select(*RAW_GAME_COLUMNS)
    merged = materialize(merge_games(existing, flat).withColumn(MONTH, end_month()), "raw-games")
    if {r[0] for r in merged.select(MONTH).distinct().collect()} >= set(months):
        swap_partitions(merged, root, name, MONTH)
    else:
        others = stored.filter(~F.col(MONTH).isin(months)).select(*merged.columns)
        write_table(materialize(merged.unionByName(others), "raw-games"), root, name, partition_by=[MONTH])
    return months


MART_TABLES = ("dim_games", "fct_game_moves", "fct_games_stats", "dim_games_openings", "dim_players",
               "obt_games_stats_filtered")


def _months_of(df: DataFrame, months: list[str] | None) -> DataFrame:
    return df if months is None else df.filter(F.col(MONTH).isin(months))


def derive_marts(games: DataFrame, marts: Marts, put: Callable[[DataFrame, str], DataFrame], run_at: datetime | None = None) -> dict[str, DataFrame]:
    """The per-game marts of these rows of the game dimension, each handed to ``put`` before the next one reads what that returns."""
    run_at = run_at or marts.as_of
    moves = put(ply_ops.fct_game_moves(games, marts.scores, marts.clocks, run_at, marts.params, carry=(MONTH,)), "fct_game_moves")
    view_months = games.select("uuid", "username", MONTH)
    stats = put(stats_ops.fct_games_stats(moves, marts.params).join(view_months, ["uuid", "username"]), "fct_games_stats")
    opened = open_ops.dim_games_openings(moves, marts.game_lines, run_at, marts.params.opening_levels, marts.params, 2 * marts.book_rows)
    opened = put(opened.join(view_months, ["uuid", "username"]), "dim_games_openings")
    obt = obt_ops.build_obt(stats, opened, games, marts.raw.aliases, marts.params, marts.alias_rows)
    obt = put(obt.withColumn(MONTH, end_month()), "obt_games_stats_filtered")
    return {"fct_game_moves": moves, "fct_games_stats": stats, "dim_games_openings": opened, "obt_games_stats_filtered": obt}


def write_marts(marts: Marts, root: str, months: list[str] | None = None) -> dict[str, DataFrame]:
    """Write every mart partitioned by end month, each read back before the next stage uses it.

    With ``months`` only those partitions are recomputed and replaced (the
    raw games given to ``marts`` must cover them); otherwise all are rewritten.
    Rows are gathered by month first, and large months split, so that a month
    gets few files however many tasks computed it.
    """
    def put(df: DataFrame, name: str) -> DataFrame:
        gathered = df.hint("rebalance", MONTH)
        if months is None:
            write_table(gathered, root, name, "overwrite", partition_by=[MONTH])
        else:
            replace_partitions(gathered, root, name, MONTH)
        return _months_of(read_written(df, root, name), months)

    dim = put(marts.dim_games.withColumn(MONTH, end_month()), "dim_games")
    tables = derive_marts(dim, marts, put)
    write_table(marts.hierarchy, root, "int_openings_hierarchy")
    write_table(marts.dim_players, root, "dim_players")
    return {"dim_games": dim, **tables, "dim_players": read_written(marts.dim_players, root, "dim_players")}


def run_quality(marts_tables: dict[str, DataFrame], book: DataFrame, scored: DataFrame, clocks: DataFrame,
                texts: DataFrame) -> DataFrame:
    """All checks over written marts, as the one-line-per-check report."""
    tables = dict(marts_tables)
    tables["load_openings"] = book
    dim = tables["dim_games"]
    checks = {
        "not_null": q.check_not_null(tables),
        "unique": q.check_unique(tables),
        "relationship": q.check_relationship(tables),
        "row_counts": q.check_row_counts(q.row_count_pairs(
            dim, tables["fct_game_moves"], tables["fct_games_stats"], tables["dim_games_openings"],
            tables["obt_games_stats_filtered"])),
        "move_numbers": q.check_move_numbers(dim, scored, clocks),
        "scoring_complete": q.check_scoring_complete(dim, texts, scored),
    }
    return q.quality_report(checks)


def full_refresh(raw: RawTables, root: str, as_of: datetime = DEFAULT_AS_OF, params: Params = DEFAULT) -> DataFrame:
    """Rebuild every derived table from the raw ones and report row counts per table.

    This backfills late games, applies changed rules and drops games that left
    the analysis window; engine scores are inputs and are never recomputed.
    """
    spark = raw.archive_rows.sparkSession
    marts = Marts(raw, as_of, params)
    write_table(marts.raw_games.withColumn(MONTH, end_month()), root, RAW_GAMES_TABLE, partition_by=[MONTH])
    games = read_table(spark, root, RAW_GAMES_TABLE)
    texts = ply_ops.game_texts(games)
    write_table(ply_ops.extract_clock_times(texts).withColumn("log_timestamp", F.lit(as_of).cast("timestamp")),
                root, CLOCK_TABLE)
    rebuilt = Marts(raw, as_of, params)
    rebuilt.__dict__["parts"] = marts.parts
    rebuilt.__dict__["raw_games"] = games
    rebuilt.__dict__["clocks"] = read_table(spark, root, CLOCK_TABLE)
    tables = write_marts(rebuilt, root)
    report = run_quality(tables, raw.opening_book, raw.scored_plies, rebuilt.clocks, texts)
    write_table(report, root, "quality_report")
    counts = [read_table(spark, root, n).select(F.lit(n).alias("table_name"))
              for n in (RAW_GAMES_TABLE, CLOCK_TABLE, *MART_TABLES, "int_openings_hierarchy", "quality_report")]
    return (reduce(lambda a, b: a.unionByName(b), counts)
            .groupBy("table_name").agg(F.count(F.lit(1)).alias("n_rows")))


__all__ = ["append_above_high_water", "append_unseen_games", "append_clock_batch", "merge_players",
           "merge_raw_games", "write_marts", "run_quality", "full_refresh", "RAW_GAME_COLUMNS"]
