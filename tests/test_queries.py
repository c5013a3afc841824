"""Tests comparing built-in queries with their reference SQL on sample data with edge cases."""

import importlib
import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

from matchlytics import plans
from tests.compare import assert_matches_sql


def _find_queries() -> dict:
    """Map each query name to its function and matching SQL constant (None if absent)."""
    modules = {
        module.name: importlib.import_module(f"{plans.__name__}.{module.name}")
        for module in pkgutil.iter_modules(plans.__path__)
    }
    return {
        name: (function, getattr(modules.get(f"{module_name}_sql"), name.upper(), None))
        for module_name, module in modules.items()
        if module_name != "inputs" and not module_name.endswith("_sql")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _find_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark, mixed_dir):
    """Run the selected comparisons on four threads, since small queries are latency-bound."""

    def compare_with_sql(name):
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, mixed_dir), sql, mixed_dir)

    selected_tests = [
        test for test in request.session.items if "comparisons" in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(4) as executor:
        return {name: executor.submit(compare_with_sql, name) for name in query_names}


@pytest.mark.parametrize("name", [name for name, (_, sql) in QUERIES.items() if sql])
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize(
    ("name", "limit"),
    [
        ("current_team_form", 80),
        ("point_in_time_ranks", 120),
        ("resume_elo_from_snapshot", 70),
        ("elo_k_sweep", 120),
        ("form_horizons", 48),
        ("team_streaks", 48),
        ("season_standings", 3),
        ("team_list", 5),
        ("rating_islands", 10),
    ],
)
def test_splitting_skewed_groups_preserves_results(
    spark, awkward_dir, limit_groups, name, limit
):
    limit_groups(limit)
    query, sql = QUERIES[name]
    assert_matches_sql(query(spark, awkward_dir), sql, awkward_dir)
