"""Test single-task and join-based graph rating solvers against dense linear algebra."""

import itertools
import math
import random
import re
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.graphs.islands import rating_islands
from matchlytics.graphs.prestige import win_graph_pagerank
from matchlytics.graphs.strengths import goal_margin_ratings, bradley_terry_ratings
from matchlytics.models.expected_goals import fit_goal_model
from matchlytics.operators.matches import contested
from matchlytics.plans.inputs import raw_matches
from matchlytics.scaling.arrays import solve_by_pool_size
from matchlytics.sources.scratch import LoopState, materialize
from tests import samples
from tests.compare import assert_same_rows, to_sorted_rows

TRIANGLE = [
    ("2020-01-01", "A", "B", 2, 0),
    ("2020-01-02", "B", "C", 1, 1),
    ("2020-01-03", "C", "A", 0, 1),
    ("2020-01-04", "A", "B", 3, 1),
    ("2020-01-05", "C", "C", 5, 0),
    ("2020-01-06", "A", "D", None, 0),
]


@pytest.fixture(params=["in a task", "by joins"])
def results(request, spark, mixed_dir, limit_groups):
    if request.param == "in a task":
        return raw_matches(spark, mixed_dir)
    limit_groups(2)
    return create_skewed_pools(spark)


def create_skewed_pools(spark):
    """Create three pools: a triangle with invalid rows, a pair, and a five-team league.

    The league is skewed towards one team and includes some neutral-venue matches.
    """
    rng = random.Random(4)
    pairs = [rng.sample("AAAABCDE", 2) for _ in range(60)]
    league = [
        ("2020-01-01", *pair, rng.randrange(5), rng.randrange(3)) for pair in pairs
    ]
    pool_dfs = (
        samples.results(spark, matches).withColumn(
            "pool_id", F.lit(pool_id).cast("long")
        )
        for pool_id, matches in enumerate([TRIANGLE, TRIANGLE[:1], league])
    )
    is_neutral = (F.col("pool_id") == 2) & (F.col("match_id") % 4 == 0)
    return materialize(
        reduce(DataFrame.union, pool_dfs).withColumn("neutral", is_neutral).coalesce(1)
    )


def split_by_pool(results_df):
    """Yield each pool's ID, teams, matches, and one-hot home and away team matrices."""
    for pool_id, matches_pdf in (
        contested(results_df).toArrow().to_pandas().groupby("pool_id")
    ):
        teams = sorted({*matches_pdf.home_team, *matches_pdf.away_team})
        home, away = (
            np.array([[float(name == team) for team in teams] for name in side])
            for side in (matches_pdf.home_team, matches_pdf.away_team)
        )
        margin = matches_pdf.home_score.to_numpy(
            float
        ) - matches_pdf.away_score.to_numpy(float)
        matches_pdf = matches_pdf.assign(margin=margin, score=(np.sign(margin) + 1) / 2)
        yield pool_id, teams, matches_pdf, home, away


def test_bradley_terry_expected_scores_match_actual_scores(results):
    fitted = {row[:2]: row for row in bradley_terry_ratings(results).collect()}
    for pool_id, teams, matches_pdf, home, away in split_by_pool(results):
        n_matches, rating = np.array(
            [fitted.pop((pool_id, team))[2:] for team in teams]
        ).T
        expected = 1 / (1 + 10 ** ((away - home) @ rating / 400))
        prior_residual = 2 * (0.5 - 1 / (1 + 10 ** ((1500 - rating) / 400)))
        residual = (home - away).T @ (matches_pdf.score - expected) + prior_residual
        assert np.abs(residual).max() < 1e-9
        assert n_matches.tolist() == (home + away).sum(axis=0).tolist()
    assert not fitted


def test_unbeaten_team_has_finite_rating(spark):
    results_df = samples.results(spark, [("2020-01-01", "A", "B", 1, 0)] * 5000)
    (*_, winner_rating), (*_, loser_rating) = to_sorted_rows(
        bradley_terry_ratings(results_df)
    )
    assert (
        2000 < winner_rating < 3000
        and winner_rating + loser_rating == pytest.approx(3000)
    )


def test_goal_margin_ratings_match_ridge_regression(results):
    expected = []
    for pool_id, teams, matches_pdf, home, away in split_by_pool(results):
        design = np.column_stack([home - away, ~matches_pdf.neutral.isin([True])])
        normal_matrix = design.T @ design + np.eye(len(teams) + 1)
        *ratings, home_advantage = np.linalg.solve(
            normal_matrix, design.T @ matches_pdf.margin
        ).tolist()
        n_matches = (home + away).sum(axis=0).astype(int).tolist()
        expected += [
            (pool_id, *row, home_advantage) for row in zip(teams, n_matches, ratings)
        ]
    assert_same_rows(goal_margin_ratings(results), expected, tolerance=1e-4)


@pytest.mark.parametrize("limit", [1000, 2])
def test_goal_model_matches_dense_poisson_regression(spark, limit_groups, limit):
    limit_groups(limit)
    results_df = create_skewed_pools(spark)
    expected = []
    for pool_id, teams, matches_pdf, home, away in split_by_pool(results_df):
        goals = np.concatenate([matches_pdf.home_score, matches_pdf.away_score])
        sides = np.repeat(["home", "away"], len(matches_pdf))
        row_venues = np.where(np.tile(matches_pdf.neutral, 2), "neutral", sides)
        venues = sorted(set(row_venues.tolist()))
        design = np.block([[home, -away], [away, -home]])
        design = np.hstack([design, row_venues[:, None] == venues])
        mean_goals, coefs = (goals.sum() + 1) / (len(goals) + 1), np.zeros(
            design.shape[1]
        )
        for _ in range(30):
            rate = np.exp(design @ coefs)
            gradient = design.T @ (goals / mean_goals - rate) + 4 * (1 - np.exp(coefs))
            hessian = design.T * rate @ design + np.diag(4 * np.exp(coefs))
            coefs += np.linalg.solve(hessian, gradient)
        coef_keys = [
            *itertools.product(["attack", "defence"], teams),
            *(("venue", v) for v in venues),
        ]
        expected += [
            (pool_id, *key, coef) for key, coef in zip(coef_keys, coefs.tolist())
        ]
        expected.append((pool_id, "venue", "level", math.log(mean_goals)))
    fitted_df = fit_goal_model(results_df, 2022, half_life_years=math.inf)
    assert_same_rows(fitted_df.where("pool_id IS NOT NULL"), expected, tolerance=1e-5)


def test_pagerank_matches_stationary_distribution(results):
    expected = []
    for pool_id, teams, matches_pdf, home, away in split_by_pool(results):
        score = matches_pdf.score.to_numpy()
        n = len(teams)
        adjacency = (away.T * score) @ home + (home.T * (1 - score)) @ away
        adjacency[adjacency.sum(axis=1) == 0] = 1
        transition_matrix = adjacency / adjacency.sum(axis=1, keepdims=True)
        pagerank = np.linalg.solve(
            np.eye(n) - 0.85 * transition_matrix.T, np.full(n, 0.15 / n)
        )
        expected += [(pool_id, *row) for row in zip(teams, pagerank.tolist())]
    assert_same_rows(win_graph_pagerank(results), expected, tolerance=1e-9)


def test_pool_with_few_rows_but_long_names_is_not_solved_in_single_task(
    spark, limit_groups
):
    limit_groups(20)
    schema = "pool_id long, team string"
    teams_df = spark.createDataFrame([(1, "A"), (1, "B"), (2, "C" * 3000)], schema)
    solved_df = solve_by_pool_size(
        teams_df, lambda pool: pool, lambda df: df.limit(0), schema, at_most=2
    )
    assert to_sorted_rows(solved_df) == [(1, "A"), (1, "B")]


@pytest.mark.parametrize("limit", [1000, 10])
def test_long_chain_is_one_connected_component(spark, limit_groups, limit):
    limit_groups(limit)
    chain = random.Random(2).sample([f"t{i:02}" for i in range(40)], 40)
    edges = [*zip(chain, chain[1:]), ("x", "y"), ("y", "x"), ("z", "z")]
    results_df = samples.results(spark, [("2020-01-01", *pair, 0, 0) for pair in edges])
    assert to_sorted_rows(
        rating_islands(results_df).groupBy("island", "n_teams", "n_matches").count()
    ) == [
        ("t00", 40, 39, 40),
        ("x", 2, 2, 2),
        ("z", 1, 1, 1),
    ]


def broadcast_columns(monkeypatch, compute):
    """Return the broadcast join key names found in the physical plan of any iteration."""
    original_store, join_keys = LoopState.store, set()

    def spy_store(state, df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for key_exprs in re.findall(r"BroadcastHashJoin \[(.*?)\]", plan):
            join_keys.update(re.findall(r"(\w+)#", key_exprs))
        return original_store(state, df)

    monkeypatch.setattr(LoopState, "store", spy_store)
    assert compute().count() == 3
    return join_keys


def test_join_based_fit_never_broadcasts_team_parameters(
    spark, limit_groups, monkeypatch
):
    limit_groups(2)
    results_df = samples.results(spark, TRIANGLE)
    join_keys = broadcast_columns(monkeypatch, lambda: goal_margin_ratings(results_df))
    assert join_keys == set()


def test_join_based_pagerank_never_broadcasts_team_values(
    spark, limit_groups, monkeypatch
):
    limit_groups(2)
    results_df = samples.results(spark, TRIANGLE)
    join_keys = broadcast_columns(
        monkeypatch, lambda: win_graph_pagerank(results_df, tolerance=0.1)
    )
    assert join_keys == {"pool_id"}
