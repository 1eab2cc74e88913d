"""Plan shape: the per-game pipeline shuffles its inputs once on uuid, prunes columns, and runs no Python."""

import re

import pytest

from conftest import data_dir
from rookery.plans import jobs


@pytest.fixture()
def static_plans(spark):
    """Plan as a large cluster would: no runtime re-planning, no size-based broadcast."""
    old = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield spark
    for k, v in old.items():
        spark.conf.set(k, v)


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_game_stats_plan_shuffles_once_per_input(static_plans):
    plan = plan_text(jobs.fct_games_stats(static_plans, data_dir("sf0.01")))
    exchanges = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    assert len(exchanges) == 3, exchanges
    assert all(e.startswith("uuid#") and e.count("#") == 1 for e in exchanges), exchanges
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_any_session_shuffles_plies_once(static_plans):
    """A session with Spark's own defaults gets the same plan as one from ``build_session``."""
    static_plans.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "true")
    plan = plan_text(jobs.enrich_plies(static_plans, data_dir("sf0.001")))
    assert len(re.findall(r"Exchange hashpartitioning", plan)) == 3


def test_many_plies_are_dealt_by_their_number(spark, monkeypatch):
    """Parts follow the number of plies, whatever size they compress to."""
    from rookery.sources import games
    monkeypatch.setattr(games, "PLIES_PER_PART", 10)
    plies = spark.range(200).selectExpr("CAST(id AS STRING) AS uuid")
    parts = games.game_parts(plies)
    assert parts == 20 and games.by_game(plies, parts).rdd.getNumPartitions() == 20
    assert games.game_parts(plies.limit(30)) is None


def test_game_scan_prunes_unread_columns(static_plans):
    plan = plan_text(jobs.dim_games(static_plans, data_dir("sf0.01")))
    scans = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert scans and all("tcn" not in s and "fen" not in s and "accuracies" not in s for s in scans), scans


def test_reports_have_no_cartesian_product(static_plans):
    for job in (jobs.player_benchmark, jobs.summary_kpis, jobs.opening_score_progression, jobs.quality_report):
        plan = plan_text(job(static_plans, data_dir("sf0.01")))
        assert "CartesianProduct" not in plan, job.__name__
        assert "PythonUDF" not in plan, job.__name__


def test_analytics_table_reads_scored_plies_once(static_plans):
    """Stats and opening names come from one pass: one scan of the plies, one lookup in the book."""
    plan = plan_text(jobs.build_obt(static_plans, data_dir("sf0.01")))
    ply_scans = re.findall(r"FileScan parquet \[[^\]]*score_white[^\]]*\]", plan)
    assert len(ply_scans) == 1, ply_scans
    assert len(re.findall(r"BroadcastHashJoin \[[^\n]*first_move", plan)) == 1
    assert "hashpartitioning(players_sk" not in plan  # one account can own a large part of the rows


@pytest.mark.parametrize("report", ["phase_blunder_rates", "advantage_conversion"])
def test_peer_reports_compute_their_plies_once(static_plans, report):
    """Players and peers are compared on stored figures, so neither branch goes back to the plies."""
    assert "score_white" not in plan_text(getattr(jobs, report)(static_plans, data_dir("sf0.001")))


def test_analytics_table_reads_game_texts_once(static_plans):
    with_text = lambda df: re.findall(r"FileScan parquet \[[^\]]*pgn[^\]]*\][^\n]*archive_games", plan_text(df))
    marts = jobs._marts(static_plans, data_dir("sf0.01"))
    assert len(with_text(marts.timed_games)) == 1 and len(with_text(marts.obt)) == 0


def test_checks_read_stored_games(static_plans):
    """No check goes back to the archives' texts for the game dimension."""
    plan = plan_text(jobs.check_unique(static_plans, data_dir("sf0.001")))
    assert "archive_games" in plan and not re.findall(r"FileScan parquet \[[^\]]*pgn[^\]]*\][^\n]*archive_games", plan)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_one_pass_opening_names_equal_the_opening_dimension(spark, scale):
    from rookery.operators import obt as obt_ops
    m = jobs._marts(spark, data_dir(scale))
    cols = ["games_sk", *obt_ops.OPENING_ATTRS]
    one_pass = m.named_view_stats.select(*cols)
    separate = m.dim_games_openings.select(*cols)
    assert one_pass.count() == separate.count()
    assert one_pass.exceptAll(separate).count() == 0
    assert separate.exceptAll(one_pass).count() == 0
