"""Tests for the Elo baseline, per-pool models and expected goals model."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlytics.jobs import train
from matchlytics.models.boosting import Boosting
from matchlytics.models.elo_baseline import elo_baseline
from matchlytics.models.expected_goals import expected_goals
from matchlytics.models.lift import lift_over_elo
from matchlytics.models.per_pool import (
    fit_pool_models,
    load_pool_models,
    predict_by_pool,
)
from matchlytics.operators.elo import elo_ratings
from matchlytics.operators.matches import filter_usable
from matchlytics.plans import models
from matchlytics.plans.inputs import labelled_matches, raw_matches
from matchlytics.schemas import PROBABILITIES, SCORES
from tests import samples
from tests.compare import assert_same_rows
from tests.scoring import (
    assert_beats_constant_baseline,
    assert_probabilities,
    to_pandas,
)

EXPECTED_GOALS_COLUMNS = ["home_expected_goals", "away_expected_goals"]


def test_lift_compares_models_on_the_same_played_matches(spark, mixed_dir):
    results = raw_matches(spark, mixed_dir)
    report = lift_over_elo(results, 2022, Boosting(rounds=3, depth=2))
    lifts = to_pandas(report).set_index("model")

    train_df = (
        filter_usable(results)
        .where("year(match_date) BETWEEN 2002 AND 2021")
        .dropna(subset=SCORES)
    )
    margins = np.array(
        [home - away for home, away in train_df.select(*SCORES).collect()]
    )
    holdout = to_pandas(elo_baseline(results, 2022).where("played"))
    priors = np.tile(
        np.bincount(np.sign(margins) + 1) / len(margins), (len(holdout), 1)
    )
    probs = {"class_shares": priors, "elo_only": holdout[PROBABILITIES].to_numpy()}
    losses = {
        name: -np.log(p[range(len(holdout)), holdout.result])
        for name, p in probs.items()
    }
    for name, loss in losses.items():
        lift = losses["elo_only"] - loss
        correct = probs[name].argmax(axis=1) == holdout.result
        expected = [
            correct.mean(),
            loss.mean(),
            lift.mean(),
            lift.std() / len(holdout) ** 0.5,
        ]
        assert lifts.loc[name].tolist() == pytest.approx(
            [len(margins), len(holdout), *expected]
        )

    full = lifts.loc["full"]
    assert len(lifts) == 3 and (full.n_train, full.n_test) == (
        len(margins),
        len(holdout),
    )
    assert full.lift == pytest.approx(lifts.log_loss["elo_only"] - full.log_loss)
    assert full.log_loss != lifts.log_loss["class_shares"] and full.lift_error > 0


def test_full_model_beats_class_priors_on_holdout_years(spark, data_root):
    lifts = to_pandas(
        models.model_lift_over_elo(spark, f"{data_root}/sf0.01")
    ).set_index("model")
    assert lifts.n_train["full"] >= 10_000
    assert lifts.log_loss["full"] <= 0.98 * lifts.log_loss["class_shares"]


@pytest.mark.parametrize("from_year", [2002, 2030])
def test_lift_is_empty_when_train_or_test_split_is_empty(spark, from_year):
    assert (
        lift_over_elo(samples.results(spark, samples.TEN_MATCHES), from_year).collect()
        == []
    )


def test_elo_baseline_matches_maximum_likelihood_fit(spark, mixed_dir):
    rated = to_pandas(
        elo_ratings(raw_matches(spark, mixed_dir))
        .where("year(match_date) BETWEEN 2002 AND 2021")
        .dropna(subset=SCORES)
    )
    margin = rated.home_score.astype(int) - rated.away_score
    one_hot_labels = np.eye(3)[np.sign(margin) + 1]

    def predict_probs(gap, weights):
        exp_logits = np.exp(weights[0] + np.outer(gap / 50, weights[1]))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)

    gap, weights = (rated.home_elo - rated.away_elo).to_numpy(), np.zeros((2, 3))
    for _ in range(2000):
        residuals = one_hot_labels - predict_probs(gap, weights)
        weights += (
            0.5 * np.stack([residuals.sum(axis=0), gap / 50 @ residuals]) / len(gap)
        )

    predicted = to_pandas(models.elo_baseline_model(spark, mixed_dir))
    assert (
        np.abs(
            predicted[PROBABILITIES] - predict_probs(predicted.elo_gap, weights)
        ).max(None)
        < 1e-6
    )


def test_pool_models_beat_class_priors(spark, data_root):
    scored = to_pandas(models.per_pool_outcome_models(spark, f"{data_root}/sf0.01"))
    assert_beats_constant_baseline(scored, by=0.02)
    n_pool, n_shared = (
        scored.n_train[scored.model_scope == scope] for scope in ("pool", "shared")
    )
    assert (
        n_pool.min() >= 500
        and n_shared.nunique() == 1
        and n_shared.min() > n_pool.max()
    )


def test_pool_model_is_independent_of_other_pools(spark, awkward_dir, mixed_dir, store):
    isolated, mixed = (
        labelled_matches(spark, directory) for directory in (awkward_dir, mixed_dir)
    )
    store.replace(train.POOL_MODELS, fit_pool_models(mixed, min_matches=100))
    loaded = load_pool_models(spark, store.path(train.POOL_MODELS), pool_id=-7)
    assert {row.pool_id for row in loaded.collect()} == {-7, None}

    assert_probabilities(to_pandas(predict_by_pool(loaded, mixed)))
    pool = isolated.where("pool_id = -7")
    refitted = fit_pool_models(pool, min_matches=100)
    assert_same_rows(predict_by_pool(loaded, pool), predict_by_pool(refitted, pool))


@pytest.mark.parametrize("factor, extra", [(1, 0), (3, 20)])
def test_expected_goals_beat_training_mean_baseline(spark, data_root, factor, extra):
    scaled = {name: factor * F.col(name) + extra for name in SCORES}
    results = raw_matches(spark, f"{data_root}/sf0.01").withColumns(scaled)
    played = filter_usable(results).where("home_score >= 0 AND away_score >= 0")
    means = played.where("year(match_date) < 2022").agg(*map(F.avg, SCORES)).first()
    holdout = to_pandas(expected_goals(results, 2022).join(played, "match_id"))
    scores = holdout[SCORES].to_numpy()
    mse = [
        ((scores - pred) ** 2).mean()
        for pred in (holdout[EXPECTED_GOALS_COLUMNS].to_numpy(), list(means))
    ]
    assert mse[0] < 0.97 * mse[1]


def test_expected_goals_ignore_holdout_scores_and_handle_cold_start(spark):
    train_rows = [
        ("2020-01-01", "A", "B", 3, 0),
        ("2021-01-01", "B", "A", 0, 2**31 - 1),
    ] * 5
    train_rows += [("2021-01-01", "C", "A", -1, 0), ("2021-01-01", "C", "C", 1, 1)]

    def predict(*scores):
        holdout_rows = [
            ("2022-01-01", *pair, *scores) for pair in ("AB", "BA", "AC", "DE")
        ]
        predictions = expected_goals(
            samples.results(spark, train_rows + holdout_rows), 2022
        )
        return to_pandas(predictions.orderBy("match_id"))

    unplayed = predict(None, None)
    played = predict(0, 9)
    assert unplayed[EXPECTED_GOALS_COLUMNS].to_numpy() == pytest.approx(
        played[EXPECTED_GOALS_COLUMNS].to_numpy()
    )
    assert played.cold_start.tolist() == [False, False, True, True]
    assert (
        (played[EXPECTED_GOALS_COLUMNS] > 0)
        & np.isfinite(played[EXPECTED_GOALS_COLUMNS])
    ).all(axis=None)
    assert played[EXPECTED_GOALS_COLUMNS[1]][1] > 2**29
    assert (
        played[EXPECTED_GOALS_COLUMNS[0]] > played[EXPECTED_GOALS_COLUMNS[1]]
    ).tolist()[:2] == [True, False]
