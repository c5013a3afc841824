"""Queries that run a single job step over a full table, for inspecting intermediate results."""

from pyspark.sql import Column, DataFrame, SparkSession

from matchlytics.functions import probability, results
from matchlytics.jobs import train
from matchlytics.models import outcome
from matchlytics.operators import (
    brackets,
    elo,
    evaluation,
    features,
    form,
    knockout,
    matches,
    ranks,
    requests,
    tips,
)
from matchlytics.plans import inputs
from matchlytics.plans.features import latest_form
from matchlytics.plans.inputs import ranked_matches, raw_matches
from matchlytics.schemas import FEATURES, SCORES
from matchlytics.sources import csv_files, tables
from matchlytics.sources.scratch import materialize, new_scratch_path
from matchlytics.sources.tables import load_table


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full ranked matches table."""
    return tables.scan_table(spark, tables.table_path(data_dir, "ranked_matches"))


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the usable ranked matches to a table and read them back."""
    usable = matches.filter_usable(ranked_matches(spark, data_dir))
    return tables.replace_table(usable, new_scratch_path(spark, "matches"))


def write_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ranked matches to CSV and read them back."""
    ranked = ranked_matches(spark, data_dir)
    path = new_scratch_path(spark, "export")
    csv_files.write_csv(ranked, path)
    return csv_files.read_csv(spark, path, ranked.schema)


def since_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to matches in or after the first training year."""
    return matches.filter_since_year(raw_matches(spark, data_dir))


def chronological(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort usable matches into the chronological order used for rating."""
    return matches.sort_chronologically(
        matches.filter_usable(raw_matches(spark, data_dir))
    )


def match_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the calendar year of each match."""
    return raw_matches(spark, data_dir).select("match_id", results.match_year())


def actual_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the home team's actual Elo score for each match."""
    score = results.actual_score(*SCORES).alias("actual_score")
    return raw_matches(spark, data_dir).select("match_id", score)


def outcome_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome class label of each match."""
    label = results.outcome_label(*SCORES).alias("result")
    return raw_matches(spark, data_dir).select("match_id", label)


def elo_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's expected Elo score per match."""
    rated = elo.elo_ratings(raw_matches(spark, data_dir), keep=["match_id"])
    expected = probability.elo_expected("team_elo", "opponent_elo").alias("expected")
    return matches.team_perspectives(rated).select(*form.LOG_KEY, expected)


def yearly_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add pre-match ratings and the derived yearly ranks to the full match history."""
    history = raw_matches(spark, data_dir)
    max_sizes = matches.max_group_sizes(history)
    rated = elo.elo_ratings(history, at_most=max_sizes.pool).drop(
        "elo_shift", "replay_no"
    )
    return ranks.yearly_rank(rated, max_sizes.pool_year)


def conform_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the full ranked match history to the schema of the prepared match file."""
    return matches.conform_matches(yearly_rank(spark, data_dir))


def rank_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the away rank minus the home rank for each ranked match."""
    gap = results.rank_gap("home_rank", "away_rank").alias("rank_gap")
    return ranked_matches(spark, data_dir).select("match_id", gap)


def team_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each usable ranked match into one row per team."""
    return matches.team_perspectives(
        matches.filter_usable(ranked_matches(spark, data_dir))
    )


def match_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's points per ranked match."""
    points = results.match_points("goals_for", "goals_against").alias("points")
    return team_perspectives(spark, data_dir).select(*form.LOG_KEY, points)


def goal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's goal difference per ranked match."""
    difference = results.goal_diff("goals_for", "goals_against").alias("goal_diff")
    return team_perspectives(spark, data_dir).select(*form.LOG_KEY, difference)


def team_match_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the team feature table without storing it."""
    return form.team_match_log(ranked_matches(spark, data_dir))


def team_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's results in the order used by the rolling form window."""
    return form.team_timeline(form.team_results(ranked_matches(spark, data_dir)))


def rolling_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean points over its previous five matches."""
    return team_match_log(spark, data_dir).select(*form.LOG_KEY, "form_pts_last5")


def rolling_goal_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's mean goal difference over its previous five matches."""
    return team_match_log(spark, data_dir).select(*form.LOG_KEY, "avg_goal_diff_last5")


def side_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return home team form with columns renamed to the model's feature names."""
    return features.side_features(team_match_log(spark, data_dir), "home")


def _load_matches_and_team_log(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    usable = matches.filter_usable(ranked_matches(spark, data_dir))
    return usable, materialize(form.team_match_log(usable))


def attach_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the ranked matches to home and away form on date and team."""
    return features.attach_form(*_load_matches_and_team_log(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dataset used to train and test the outcome model."""
    return features.training_set(
        *_load_matches_and_team_log(spark, data_dir), on="match_id"
    )


def fill_cold_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both teams' form per ranked match, with cold-start defaults for new teams."""
    raw_features = features.match_features(ranked_matches(spark, data_dir))
    return features.fill_cold_start(raw_features).select(
        "match_id", *features.COLD_START_DEFAULTS
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five features per ranked match as finite values, with missing values imputed."""
    raw_features = features.match_features(ranked_matches(spark, data_dir))
    return raw_features.select("match_id", *features.assemble_features())


def fit_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all ranked matches and return its tree nodes."""
    path = new_scratch_path(spark, "model")
    outcome.save_model(
        outcome.fit_outcome_model(inputs.labelled_matches(spark, data_dir)), path
    )
    return outcome.saved_trees(spark, path)


def save_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a copy of the trained model, verify that it loads and return the saved tree nodes."""
    model = train.load_saved_model(inputs.trained_store(spark, data_dir))
    path = new_scratch_path(spark, "model")
    outcome.save_model(model, path)
    outcome.load_model(spark, path)
    return outcome.saved_trees(spark, path)


def predict_proba(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on all ranked matches and return them with in-sample probabilities."""
    labelled = inputs.labelled_matches(spark, data_dir)
    return outcome.predict_proba(
        outcome.fit_outcome_model(labelled).in_bulk(), labelled
    )


def train_and_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test classification report with overall accuracy and log-loss on each row."""
    store = inputs.evaluated_store(spark, data_dir)

    def get_metric(name: str) -> Column:
        return store.read(train.TEST_SCORES).select(name).scalar().alias(name)

    return store.read(train.TEST_CLASS_REPORT).select(
        "*", get_metric("accuracy"), get_metric("log_loss")
    )


def predict_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest-probability outcome for each tip."""
    unique_tips = tips.deduplicate_tips(load_table(spark, data_dir, "match_tips"))
    return evaluation.predict_outcome(unique_tips).select("tip_id", "prediction")


def accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy over all settled tips."""
    return inputs.scored_tips(spark, data_dir).agg(evaluation.accuracy())


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-loss over all settled tips."""
    return inputs.scored_tips(spark, data_dir).agg(evaluation.log_loss())


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the classification report for all settled tips."""
    return evaluation.classification_report(inputs.scored_tips(spark, data_dir))


def outcome_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the outcome of each played match as text."""
    played = matches.contested(raw_matches(spark, data_dir))
    winner = results.by_result(*SCORES, played["home_team"], None, played["away_team"])
    return played.select("match_id", probability.outcome_text(winner).alias("outcome"))


def valid_matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated requests that name two different teams."""
    matchups = requests.deduplicate_requests(load_table(spark, data_dir, "matchups"))
    return requests.valid_matchups(matchups)


def matchup_features_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each valid request, using default form and rank for unknown teams."""
    matchups = valid_matchups(spark, data_dir)
    team_form = materialize(latest_form(spark, data_dir))
    return features.matchup_features_with_defaults(matchups, team_form).select(
        "request_id", *FEATURES
    )


def bracket_entrants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per slot of each valid bracket."""
    return brackets.bracket_entrants(load_table(spark, data_dir, "brackets"))


def pair_next_round(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each round's ties per valid bracket, assuming the bookmaker's favourites win."""
    advancing_teams = knockout.surviving_favourites(
        *inputs.priced_entrants(spark, data_dir)
    )
    return knockout.pair_next_round(advancing_teams)


def knockout_prob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that the lower slot advances for each tie with valid odds."""
    return knockout.bookmaker_probabilities(
        load_table(spark, data_dir, "tie_odds")
    ).distinct()


def as_percent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the ``knockout_prob`` probabilities to percentages for reporting."""
    percent = probability.as_percent("p").alias("pct")
    return knockout_prob(spark, data_dir).select(*brackets.TIE_KEY, percent)


def advancement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each slot's percentage chance of reaching the late stages, from bookmaker odds."""
    report = knockout.advancement_report(*inputs.priced_entrants(spark, data_dir))
    return report.select(*brackets.ENTRANT_KEY, "team", *knockout.STAGES)
