"""What arrives late, twice, in parts or out of order: scores, archive documents, archive plans, engine runs, published figures."""

from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from rookery.functions.labels import surrogate_key
from rookery.plans import audit, jobs, publish, refresh
from rookery.plans.marts import Marts
from rookery.session import new_work_dir
from rookery.sources import tables
from rookery.sources.archives import plan_group_loads
from rookery.sources.tables import read_table, write_table
from rookery.streaming import archives, late_scores

AS_OF = datetime(2027, 1, 1, tzinfo=timezone.utc)
SCORES = "uuid string, move_number long, move string, score_white long, log_timestamp timestamp"


@pytest.fixture
def warehouse(spark):
    """Three games with clocks for two plies each, one without clocks, and one seen by both of its players."""
    root = new_work_dir(spark, "warehouse")
    views = [("g1", "ann", "White"), ("g2", "ann", "White"), ("g2", "bob", "Black"), ("g3", "ann", "Black"), ("g4", "ann", "White")]
    games = spark.createDataFrame(views, "uuid string, username string, playing_as string").withColumn("games_sk", surrogate_key("uuid", "username"))
    write_table(games, root, "dim_games")
    write_table(spark.createDataFrame([(g, n, 60.0) for g in ("g1", "g2", "g3") for n in (1, 2)], "uuid string, move_number long, time_remaining_seconds double"), root, refresh.CLOCK_TABLE)
    return root


def land(spark, root, *rows):
    late_scores.load_scores(spark.createDataFrame([(g, n, "m", score, datetime(2026, 1, day)) for g, n, score, day in rows], SCORES), root)


def status(spark, root):
    return {r.uuid + r.username: (r.status, r.nb_moves, r.nb_blunder_massive_blunder_playing) for r in late_scores.score_status(spark, root).collect()}


def test_games_wait_for_their_scores(spark, warehouse):
    assert set(status(spark, warehouse).values()) == {("no scores", None, None)}
    land(spark, warehouse, ("g1", 1, 0, 1), ("g3", 5, 0, 1), ("g4", 1, 0, 1), ("none", 1, 0, 1))
    assert status(spark, warehouse) == {"g1ann": ("loaded", 1, 0), "g2ann": ("no scores", None, None), "g2bob": ("no scores", None, None),
                                        "g3ann": ("no common ply", None, None), "g4ann": ("no clocks", None, None)}
    # Clocks that arrive later free a waiting game with the next batch, whatever that brings.
    more = spark.createDataFrame([("g4", 1, 60.0)], "uuid string, move_number long, time_remaining_seconds double")
    refresh.append_rows(more, warehouse, refresh.CLOCK_TABLE)
    land(spark, warehouse, ("g1", 2, -700, 1))
    found = status(spark, warehouse)
    assert found["g1ann"] == ("loaded", 2, 0) and found["g4ann"] == ("loaded", 1, 0)


def test_any_order_of_scores_gives_the_same_marts(spark, warehouse):
    other = new_work_dir(spark, "warehouse")
    for name in ("dim_games", refresh.CLOCK_TABLE):
        write_table(read_table(spark, warehouse, name), other, name)
    # g2 is split between batches and scored again later: its second ply becomes a blunder of Black.
    rows = [("g2", 1, 0, 1), ("g2", 2, 10, 1), ("g2", 2, 300, 2), ("g1", 1, 5, 1)]
    for row in rows:
        land(spark, warehouse, row)
    for batch in (rows[2:], rows[:2], rows[2:]):  # the last one is a repeat
        land(spark, other, *batch)
    assert status(spark, warehouse) == status(spark, other)
    assert status(spark, other)["g2bob"] == ("loaded", 2, 1) and status(spark, other)["g2ann"] == ("loaded", 2, 0)
    plies = [Counter((r.uuid, r.username, r.move_number, r.score_playing) for r in late_scores.loaded_rows(spark, root, late_scores.MOVES).collect()) for root in (warehouse, other)]
    assert plies[0] == plies[1] and sum(plies[0].values()) == 5


def test_a_batch_that_stopped_halfway_is_not_read(spark, warehouse):
    land(spark, warehouse, ("g1", 1, 5, 1))
    before = status(spark, warehouse)
    rest = read_table(spark, warehouse, late_scores.STATS).drop("version").withColumn("nb_moves", F.lit(99).cast("long"))
    late_scores._append(rest, warehouse, late_scores.STATS, "v9")  # facts without status rows
    assert status(spark, warehouse) == before


def test_documents_read_twice_and_out_of_order(spark):
    games = read_table(spark, data_dir("sf0.001"), "archive_games")
    fields = F.struct(*[name for name in games.columns if name not in ("username", "archive_url")])
    documents = games.groupBy("archive_url").agg(F.collect_list(fields).alias("games"))
    empty = spark.createDataFrame([("https://x/pub/player/nobody/games/2026/01", None)], archives.DOCUMENT)
    work = new_work_dir(spark, "documents")
    for number, part in enumerate((documents.orderBy(F.desc("archive_url")), empty, documents.limit(5))):
        part.write.options(**archives.JSON_OPTIONS).json(f"{work}/landing/{number}")
        archives.json_archive_stream(spark, f"{work}/landing", f"{work}/warehouse", f"{work}/checkpoint").awaitTermination()
    columns = ["uuid", "username", "pgn", "end_time", "log_timestamp", "white__rating", "accuracies__black"]
    merged = read_table(spark, f"{work}/warehouse", refresh.RAW_GAMES_TABLE).select(*columns).collect()
    assert Counter(map(tuple, merged)) == Counter(map(tuple, jobs.ingest_game_archives(spark, data_dir("sf0.001")).select(*columns).collect()))


def test_a_reload_in_another_month_moves_the_game(spark):
    games, work = read_table(spark, data_dir("sf0.001"), "archive_games"), new_work_dir(spark, "reload")
    one = games.orderBy("uuid").limit(1)
    refresh.merge_raw_games(one, work)
    later = one.withColumns({"end_time": F.col("end_time") + 40 * 86400, "log_timestamp": F.col("log_timestamp") + F.expr("INTERVAL 1 DAY")})
    refresh.merge_raw_games(later, work)
    refresh.merge_raw_games(one, work)  # the older load again
    rows = read_table(spark, work, refresh.RAW_GAMES_TABLE).collect()
    assert len(rows) == 1 and rows[0].log_timestamp == later.first().log_timestamp


def test_the_second_group_sees_the_months_of_the_first(spark):
    root = new_work_dir(spark, "plan")
    url = lambda name, month: f"https://x/pub/player/{name}/games/{month}"
    write_table(spark.createDataFrame([(url("bob", "2026/05"), AS_OF), (url("bob", "2026/05"), AS_OF)], "archive_url string, checked_at timestamp"), root, "checked_archives")
    listed = [("early", "ann", m) for m in ("2025/01", "2026/05", "2026/06")] + [("late", "bob", m) for m in ("2026/03", "2026/05", "2026/06")]
    archives_ = spark.createDataFrame([(g, u, url(u, m), m) for g, u, m in listed], "group_name string, username string, archive_url string, month string")
    chosen = plan_group_loads(archives_, root, {"early": "2025/02", "late": "2026/04"}, AS_OF).collect()
    # 2026/05 of bob was checked and is no longer the latest month once ann's 2026/06 is in the checked set.
    assert sorted((r.group_name, r.month) for r in chosen) == [("early", "2026/05"), ("early", "2026/06"), ("late", "2026/06")]
    assert read_table(spark, root, "checked_archives").distinct().count() == 4
    again = plan_group_loads(archives_, root, {"early": "2025/02", "late": "2026/04"}, AS_OF).collect()
    assert {r.month for r in again} == {"2026/06"}  # the latest month is always fetched again


def test_audit_finds_planted_defects(spark):
    clocks = spark.createDataFrame([("g1", 1), ("g1", 1), ("g1", 2), (None, 3), ("", 4)], "uuid string, move_number long")
    found = {(r.check_name, r.column_names): (r.failures, r.status) for r in audit.audit_layers({"clocks": clocks}, new_work_dir(spark, "audit")).collect()}
    assert found == {("unique", "uuid,move_number"): (1, "error"), ("not_null", "uuid"): (1, "error"), ("row_count", ""): (0, "pass")}
    lost = audit.check_layer(clocks.limit(3), "clocks", 5, *audit.LAYERS["clocks"]).filter("check_name = 'row_count'").first()
    assert (lost.failures, lost.status) == (2, "error")
    nothing = audit.audit_layers({"clocks": clocks.limit(0)}, new_work_dir(spark, "audit")).collect()
    assert {r.failures for r in nothing} == {0} and len(nothing) == 3


def test_scoring_resumes_after_a_failure(spark):
    pending = spark.createDataFrame([(f"g{i}", f"{i}", i) for i in range(12)], "uuid string, pgn string, end_time long")
    work, seen = new_work_dir(spark, "scores"), spark.sparkContext.accumulator(0)

    def evaluator(broken: bool):
        def evaluate(pgn: str):
            if broken and pgn == "7":
                raise RuntimeError("the engine stopped")
            seen.add(1)
            return [("e4", int(pgn)), ("e5", None)]
        return lambda: evaluate

    with pytest.raises(Exception, match="the engine stopped"):
        refresh.score_in_slices(pending, evaluator(True), work, AS_OF, games_per_slice=2)
    done = read_table(spark, work, refresh.SCORE_TABLE).select("uuid").distinct().count()
    before = seen.value
    assert 0 < done < 12
    refresh.score_in_slices(pending, evaluator(False), work, AS_OF, games_per_slice=2)
    rows = read_table(spark, work, refresh.SCORE_TABLE).collect()
    assert seen.value - before == 12 - done
    assert sorted((r.uuid, r.move_number, r.score_white) for r in rows if r.move_number == 1) == sorted((f"g{i}", 1, i) for i in range(12)) and len(rows) == 24


def test_publishing_again_replaces_the_figures(spark):
    root, work = data_dir("sf0.001"), new_work_dir(spark, "dashboard")
    write_table(Marts.from_root(spark, root).obt, work, publish.ANALYTICS)
    kpis = jobs.summary_kpis(spark, work)
    assert sorted(map(tuple, kpis.collect())) == sorted(map(tuple, jobs.summary_kpis(spark, root).collect()))
    for _ in range(2):
        figures = publish.publish(spark, work, {"headline": kpis}).collect()
        assert len(figures) == 5 * kpis.count()
    one = kpis.first()
    assert {(r.measure, r.value) for r in figures if (r.username_global, r.item) == (one.username_global, one.playing_as)} == {(k, float(v)) for k, v in one.asDict().items() if k not in ("username_global", "playing_as")}
    empty = spark.createDataFrame([("ann", "m", None)], "username_global string, metric string, value_all double")
    assert [tuple(r) for r in publish.long_form(empty, "benchmark").collect()] == [("benchmark", "ann", "m", "value_all", None)]


def test_a_swap_that_was_cut_off_is_completed(spark, monkeypatch):
    root = new_work_dir(spark, "swap")
    rows = lambda *values: spark.createDataFrame(values, "id long, month string")
    write_table(rows((1, "a"), (2, "b")), root, "games", partition_by=["month"])

    def stop(*_):
        raise RuntimeError("cut off")

    with monkeypatch.context() as patched, pytest.raises(RuntimeError):
        patched.setattr(tables, "_move_in", stop)
        tables.swap_partitions(rows((1, "a"), (3, "a")), root, "games", "month")
    for _ in range(2):  # the second time there is nothing to do
        tables.finish_swaps(spark, root)
        assert sorted(map(tuple, read_table(spark, root, "games").select("id", "month").collect())) == [(1, "a"), (2, "b"), (3, "a")]
