"""Tests for source mixing: hand-computed token budgets and the documents sampled under them."""

import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from matchlytics.llm.mixing import MixtureConfig, mix_sources, plan_mixture
from tests.llm.corpus import documents, generate_text, with_conflicting_columns

RECIPE = MixtureConfig(
    domains={"novels": "books"},
    domain_weights={"web": 3},
    source_weights={"spam": 0},
    tokens=4000,
    max_epochs=2,
)
# Document count per (lang, source) leaf. Each document counts as ten tokens.
SIZES = {
    ("en", "blogs"): 10,
    ("en", "news"): 400,
    ("en", "spam"): 50,
    ("de", "news"): 40,
    ("en", "novels"): 80,
}


@pytest.fixture(scope="module")
def docs(spark):
    leaves = [leaf for leaf, size in SIZES.items() for _ in range(size)]
    return documents(
        spark, [(i, generate_text(i, 9), *leaf) for i, leaf in enumerate(leaves)]
    )


def test_shortfall_is_redistributed_to_siblings_first(docs):
    # Web is allocated 3000 tokens. German supplies only 800 of its 1500, and blogs only 200 of
    # the 2200 allocated to English.
    budgets = {
        ("en", "blogs"): 200,
        ("en", "news"): 2000,
        ("de", "news"): 800,
        ("en", "novels"): 1000,
    }
    rows = mix_sources(docs, RECIPE).collect()
    assert Counter((row.lang, row.source) for row in rows * 10) == budgets
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows)
    assert Counter(row.epoch for row in rows if row.source == "novels") == {
        0: 80,
        1: 20,
    }


@pytest.mark.parametrize("tokens, news", [(8000, 5400), (10**9, 8000)])
def test_exhausted_domain_shortfall_is_redistributed(docs, tokens, news):
    plan = plan_mixture(docs, replace(RECIPE, tokens=tokens)).collect()
    budgets = {tuple(row.leaf[1:]): row.budget for row in plan}
    assert budgets == dict(zip(SIZES, [200, news, 0, 800, 1600]))


def brute_force_budget_allocation(budget, leaf_capacities, weights, path=()):
    """Compute each leaf's budget by iterative water-filling over children with spare capacity."""
    if len(path) == 3:
        return {path: budget}
    capacities = Counter()
    for leaf, capacity in leaf_capacities.items():
        capacities[leaf[len(path)]] += capacity * (leaf[: len(path)] == path)
    allocated = dict.fromkeys(+capacities, 0.0)
    for _ in allocated:
        active_weights = {
            child: weights.get(child, 1)
            for child in allocated
            if allocated[child] < capacities[child]
        }
        remaining = budget - sum(allocated.values())
        for child, weight in active_weights.items():
            allocated[child] = min(
                capacities[child],
                allocated[child] + remaining * weight / sum(active_weights.values()),
            )
    subtree_budgets = (
        brute_force_budget_allocation(share, leaf_capacities, weights, (*path, child))
        for child, share in allocated.items()
    )
    return {leaf: share for shares in subtree_budgets for leaf, share in shares.items()}


def test_random_tree_budgets_match_brute_force(spark):
    rng = random.Random(3)
    domains = {f"s{i}": f"d{i % 4}" for i in range(12)}
    weights = {
        name: rng.uniform(0.2, 5)
        for name in [*domains, *domains.values(), "x", "y", "z"]
    }
    leaves = [(domains[source], lang, source) for source in domains for lang in "xyz"]
    sizes = {leaf: rng.randrange(2, 400) for leaf in rng.sample(leaves, 28)}
    docs = documents(
        spark,
        [(0, generate_text(0, size - 1), *leaf[1:]) for leaf, size in sizes.items()],
    )
    config = MixtureConfig(
        domains, "web", weights, weights, weights, tokens=8000, max_epochs=2
    )
    budgets = {
        tuple(row.leaf): row.budget for row in plan_mixture(docs, config).collect()
    }
    capacities = {leaf: 2 * size for leaf, size in sizes.items()}
    assert budgets == pytest.approx(
        brute_force_budget_allocation(8000, capacities, weights), abs=2
    )
    assert (
        sum(budgets.values()) == 8000
        and 3 < len(budgets.items() & capacities.items()) < 25
    )


def test_drops_duplicates_at_cutoff_together_and_overwrites_epoch_column(spark):
    docs = with_conflicting_columns(documents(spark, [(1, "a b c d")] * 4))
    mixed_df = mix_sources(docs, MixtureConfig(tokens=39, max_epochs=3))
    assert mixed_df.columns == docs.columns
    assert [row.epoch for row in mixed_df.collect()] == [0] * 4


def test_leaf_selects_longest_prefix_of_seeded_order_within_budget(spark):
    docs = documents(spark, [(i, generate_text(i, i % 37)) for i in range(300)])
    total_tokens = sum(i % 37 + 1 for i in range(300))
    sort_key = F.shiftrightunsigned(
        F.xxhash64(F.lit(7), F.lit(1), F.xxhash64("doc_id", "text")), 11
    )
    expected, remaining_budget = set(), 2000
    for row in docs.orderBy(sort_key).collect():
        remaining_budget -= row.doc_id % 37 + 1
        if remaining_budget >= 0:
            expected.add(row.doc_id)

    config = MixtureConfig(tokens=total_tokens + 2000, max_epochs=3, seed=7)
    rows = mix_sources(docs.repartition(5), config).collect()
    assert {row.doc_id for row in rows if row.epoch == 1} == expected
    assert len(rows) == 300 + len(expected)


def test_handles_edge_case_rows(spark):
    rows = [(1, None), (2, ""), (3, "a b"), (3, "a b"), (None, "c", None, None)]
    rows.append((4, "x " * 300_000))
    docs = with_conflicting_columns(documents(spark, rows))
    mixed_df = mix_sources(docs, MixtureConfig(share=2, max_epochs=2), epoch=None)
    assert mixed_df.columns == docs.columns
    assert Counter(mixed_df.collect()) == Counter(docs.collect() * 2)


def test_handles_empty_input(spark):
    assert mix_sources(documents(spark, []), RECIPE).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError):
        MixtureConfig(lang_weights={"en": -1})
