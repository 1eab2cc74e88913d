"""Report operators on a small hand-made frame, and ranks and percentiles against the built-in functions."""

import random
from datetime import datetime

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rookery.operators import analytics as an
from rookery.operators import ranking

# Seven decided games of three players, made up for the test.
FRAME = [
    ("ada", "White", 0, 1400, datetime(2024, 5, 1)),
    ("ada", "White", 1, 1410, datetime(2024, 5, 2)),
    ("ada", "Black", 1, 1425, datetime(2024, 5, 3)),
    ("ada", "Black", 1, 1440, datetime(2024, 5, 4)),
    ("bo", "White", 0, 900, datetime(2024, 5, 1)),
    ("bo", "White", 0, 905, datetime(2024, 5, 5)),
    ("cy", "Black", 1, 2000, datetime(2024, 5, 2)),
]


@pytest.fixture(scope="module")
def frame(spark):
    rows = [(f"g{i}", u, c, w, e, t, "Win" if w else "Lose") for i, (u, c, w, e, t) in enumerate(FRAME)]
    return spark.createDataFrame(rows, "games_sk string, username_global string, playing_as string, is_win long, "
                                       "elo long, end_time timestamp, playing_result string")


def test_player_aggregates_minimum(frame):
    got = {r.username_global: (r.is_win, r.elo) for r in
           an.player_aggregates(frame, {"is_win": "mean", "elo": "max"}, min_games=3).collect()}
    assert got == {"ada": (0.75, 1440.0)}
    assert an.player_aggregates(frame, {"is_win": "mean"}, min_games=1).count() == 3
    assert an.player_aggregates(frame.limit(0), {"is_win": "mean"}, min_games=1).count() == 0


def test_spread_has_a_row_per_metric_without_players(frame):
    none = an.player_aggregates(frame, {"is_win": "mean", "elo": "max"}, min_games=10)
    got = {r.metric: (r.n_players, r.median_value) for r in an.peer_metric_distribution(none, ["is_win", "elo"]).collect()}
    assert got == {"is_win": (0, None), "elo": (0, None)}


def test_metric_all_vs_recent(frame):
    rows = {(r.username_global, r.playing_as): (r.value_all, r.value_recent)
            for r in an.metric_all_vs_recent(frame, "is_win", "mean", last_n=2).collect()}
    assert rows == {("ada", "White"): (0.5, None), ("ada", "Black"): (1.0, 1.0), ("bo", "White"): (0.0, 0.0),
                    ("cy", "Black"): (1.0, 1.0)}
    total = {r.username_global: (r.value_all, r.value_recent)
             for r in an.metric_all_vs_recent(frame, "is_win", "mean", last_n=2, dimension=None).collect()}
    assert total["ada"] == (0.75, 1.0)
    with pytest.raises(ValueError):
        an.metric_all_vs_recent(frame, "is_win", "mode", last_n=2)


def test_summary_kpis(frame):
    rows = {(r.username_global, r.playing_as): tuple(r)[2:] for r in an.summary_kpis(frame, last_n=3).collect()}
    assert rows["ada", "White"] == (2, 50.0, 1, 100.0, 50.0)
    assert rows["ada", "Black"] == (2, 100.0, 2, 100.0, 0.0)
    last = {(r.username_global, r.playing_as): tuple(r)[2:] for r in an.summary_kpis(frame, last_n=1).collect()}
    assert last["ada", "White"] == (2, 50.0, 0, 0.0, -50.0)


def test_recent_games_ties_and_nulls(spark):
    rows = [("b", "p", datetime(2024, 1, 2)), ("a", "p", datetime(2024, 1, 2)), ("c", "p", None),
            ("d", "p", datetime(2024, 1, 1)), ("e", None, datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "games_sk string, username_global string, end_time timestamp")
    got = {r.games_sk: r.recent_rank for r in an.recent_games(df, 3).collect()}
    assert got == {"a": 1, "b": 2, "d": 3, "e": 1}


def test_apply_selections(spark):
    df = spark.createDataFrame([("a", "blitz", 800, 1600), ("b", "blitz", 799, 1000), ("c", "rapid", 900, 900),
                                ("d", "blitz", None, 900)],
                               "games_sk string, time_class string, playing_rating long, opponent_rating long")
    got = sorted(r.games_sk for r in an.apply_selections(df, {"time_class": "blitz", "x": "All"}, (800, 1600))
                 .collect())
    assert got == ["a"]


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.4 else f"p{rnd.randint(0, 40)}", rnd.choice([None, rnd.uniform(-5, 5)]))
            for _ in range(n)]
    rows += [("single", 1.0), ("allnull", None)]
    return spark.createDataFrame(rows, "k string, v double")


def test_percentiles_equal_the_builtin(spark):
    """One key holds two fifths of the rows, and half of those share one value."""
    df = _skewed(spark).withColumn("v", F.when((F.col("k") == "hot") & (F.col("v") > 0), 1.5).otherwise(F.col("v")))
    probs = {"p10": 0.1, "q1": 0.25, "med": 0.5, "p90": 0.9}
    expected = df.filter("v IS NOT NULL").groupBy("k").agg(*[F.percentile("v", F.lit(p)).alias(c) for c, p in probs.items()], F.count("v").alias("n"))
    expected = {r.k: r for r in expected.collect()}
    found = {r.k: r for r in ranking.exact_percentiles(df, ["k"], "v", probs, count_name="n").collect()}
    assert set(found) == set(expected) and "allnull" not in found
    for k in found:
        assert tuple(found[k]) == pytest.approx(tuple(expected[k])), k


def test_row_numbers_equal_the_window(spark):
    df = _skewed(spark).withColumn("k", F.nullif("k", F.lit("p3"))).withColumn("id", F.monotonically_increasing_id())
    order = [F.col("v").desc_nulls_last(), F.col("id")]
    expected = {r.id: r.rn for r in df.withColumn("rn", F.row_number().over(Window.partitionBy("k").orderBy(*order))).collect()}
    assert {r.id: r.rn for r in ranking.row_numbers(df, ["k"], order, "rn").collect()} == expected
    overall = [r.rn for r in ranking.row_numbers(df, [], order, "rn").collect()]
    assert sorted(overall) == list(range(1, df.count() + 1))


def test_opening_tree_subtotals(spark):
    rows = [("u", "White", "A", "B", "C", "x", "Win"), ("u", "White", "A", "B", "C", "y", "Lose"),
            ("u", "White", "A", "E", "F", "z", "Win"), ("u", "White", None, "B", "C", "x", "Win")]
    df = spark.createDataFrame(rows, "username_global string, playing_as string, uci_hierarchy_level_1_name string, "
                                     "uci_hierarchy_level_2_name string, uci_hierarchy_level_7_name string, "
                                     "opener_7_moves string, playing_result string")
    out = an.opening_win_rate_tree(df).collect()
    tree = {(r.depth, r.uci_hierarchy_level_1_name, r.uci_hierarchy_level_2_name): (r.total_games, r.wins)
            for r in out if r.depth <= 2}
    assert tree[(1, "A", None)] == (3, 2)
    assert tree[(2, "A", "B")] == (2, 1)
    assert sum(1 for r in out if r.depth == 4) == 3
    assert sum(1 for r in out if r.depth == 1) == 1
    flat = an.opening_win_rates(df).collect()
    assert sum(r.total_games for r in flat) == 3
