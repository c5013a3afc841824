"""Input DataFrames and stores shared by multiple queries."""

from pyspark.sql import DataFrame, SparkSession

from matchlytics.jobs.prepare import LATEST_FORM, build_feature_tables
from matchlytics.jobs.train import MODEL, train_and_evaluate, train_model
from matchlytics.operators.brackets import bracket_entrants
from matchlytics.operators.features import match_features
from matchlytics.operators.knockout import bookmaker_probabilities
from matchlytics.operators.tips import settled_tips
from matchlytics.sources.folders import copy_folder, fingerprint, has_marker
from matchlytics.sources.scratch import materialize
from matchlytics.sources.store import Store
from matchlytics.sources.tables import load_table, table_path

# Per-process cache: ranked_matches fingerprint -> root of the store holding the trained model.
_trained_stores: dict[str, str] = {}


def raw_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the historical match results."""
    return load_table(spark, data_dir, "raw_matches")


def ranked_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the match results that include published team ranks."""
    return load_table(spark, data_dir, "ranked_matches")


def labelled_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the features and result label of each ranked match."""
    return materialize(match_features(ranked_matches(spark, data_dir)))


def feature_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with match and team feature tables built from the ranked matches."""
    store = Store.temporary(spark)
    build_feature_tables(table_path(data_dir, "ranked_matches"), store)
    return store


def evaluated_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a ``feature_store``, then train, save and evaluate the outcome model in it."""
    store = feature_store(spark, data_dir)
    train_and_evaluate(store)
    _trained_stores[fingerprint(spark, table_path(data_dir, "ranked_matches"))] = (
        store.root
    )
    return store


def trained_store(spark: SparkSession, data_dir: str) -> Store:
    """Return a ``feature_store`` with the saved outcome model, shared by inference-only queries.

    Training is slow and deterministic, so the store is cached per process for the same input files.
    """
    cache_key = fingerprint(spark, table_path(data_dir, "ranked_matches"))
    root = _trained_stores.get(cache_key)
    if not (root and has_marker(spark, Store(spark, root).path(MODEL))):
        store = feature_store(spark, data_dir)
        train_model(store)
        root = _trained_stores[cache_key] = store.root
    return Store(spark, root)


def model_store(spark: SparkSession, data_dir: str) -> Store:
    """Copy the model and latest form from ``trained_store`` to a new store for a streaming job."""
    source_store = trained_store(spark, data_dir)
    store = Store.temporary(spark)
    store.replace(LATEST_FORM, source_store.read(LATEST_FORM))
    copy_folder(spark, source_store.path(MODEL), store.path(MODEL))
    return store


def priced_entrants(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Return the entrants of valid brackets and the bookmaker probabilities for their ties."""
    entrants = materialize(bracket_entrants(load_table(spark, data_dir, "brackets")))
    return entrants, bookmaker_probabilities(load_table(spark, data_dir, "tie_odds"))


def tips_and_results(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Load the forecasters' tips and the historical match results."""
    return load_table(spark, data_dir, "match_tips"), raw_matches(spark, data_dir)


def scored_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid, deduplicated tips joined to the results of played matches."""
    return settled_tips(*tips_and_results(spark, data_dir))
