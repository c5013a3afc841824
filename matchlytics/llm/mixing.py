"""Weighted source mixing over a domain, language and source hierarchy.

A token budget is allocated top-down and split among siblings by weight. A node that cannot fill its
allocation contributes all its tokens, and the shortfall is redistributed to its siblings; it moves
to an ancestor's siblings only when that whole subtree is exhausted. Each leaf then orders its
documents pseudorandomly, reseeded per epoch, and takes the longest prefix that fits its budget.

Only DataFrame operations are used. The prefix cutoff is found from a histogram of the sampling
order, so no leaf requires a full sort, however skewed the corpus is.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.scaling.joins import broadcast_if_small
from matchlytics.sources.scratch import materialize, materialize_and_cleanup

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Mixture settings. Weights are relative among siblings and default to 1; 0 excludes a node.

    ``domains`` maps sources to domains, and unmapped sources use ``default_domain``. The budget is
    ``tokens`` if set, otherwise ``share`` times the input's total token count. No document is used
    more than ``max_epochs`` times.
    """

    domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    lang_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self) -> None:
        values = [weight for level in self.weights for weight in level.values()]
        values += [self.share, self.tokens or 0, self.max_epochs - 1]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights and budgets must be finite and not negative, with an epoch."
            )

    @property
    def weights(self) -> tuple[Mapping[str, float], ...]:
        """The weight mappings, in ``LEVELS`` order."""
        return self.domain_weights, self.lang_weights, self.source_weights

    def leaf(self) -> Column:
        """Return a document's ``[domain, lang, source]`` path in the hierarchy."""
        lang = F.col("lang").cast("string")
        source = F.col("source").cast("string")
        return F.array(
            _lookup_or_default(source, self.domains, self.default_domain), lang, source
        )


def word_tokens() -> Column:
    """Count a document's whitespace-separated words, plus one end-of-document token."""
    return F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long") + 1


def plan_mixture(
    docs: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each ``leaf`` with its ``tokens``, its ``budget``, the ``full_epochs`` the budget
    covers, and the sampling ``cutoff`` for the final partial epoch.

    The ``tokens`` argument is the per-document token count. It defaults to ``word_tokens()`` and
    is clamped to at least 1.
    """

    def build_plan() -> DataFrame:
        token_count = F.greatest(
            word_tokens() if tokens is None else tokens.cast("long"), F.lit(1)
        )
        doc_tokens = materialize(docs.select(*_keys(config), token_count.alias("cost")))
        leaf_sizes = doc_tokens.groupBy("leaf").agg(
            F.sum("cost").alias("tokens"), F.count("*").alias("documents")
        )
        return _with_cutoffs(
            doc_tokens,
            materialize(_leaf_budgets(materialize(leaf_sizes), config)),
            config,
        )

    return materialize_and_cleanup(docs.sparkSession, build_plan)


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    tokens: Column | None = None,
    epoch: str | None = "epoch",
) -> DataFrame:
    """Return each sampled row, with all its columns, once per epoch in which it is used.

    The zero-based epoch is written to the column named by ``epoch``, replacing any existing one.
    Each leaf falls short of its budget by less than one document. If the whole corpus cannot fill
    the budget, every document not excluded by a zero weight is used ``max_epochs`` times.

    A null language or source is a separate node with weight 1, and a null or empty text counts as
    one token. Rows with the same id and text tie in the sampling order, and are kept or dropped
    together. Texts are never truncated, so the first that does not fit ends its leaf's partial
    epoch. Empty input produces no rows. The result does not depend on input partitioning.
    """
    plan = plan_mixture(docs, config, tokens).select("leaf", "full_epochs", "cutoff")
    n_epochs = F.col("full_epochs") + (
        _sampling_position(config) < F.col("cutoff")
    ).cast("int")
    row = F.col("row").withField(epoch, F.col("epoch")) if epoch else F.col("row")
    return (
        docs.select(F.struct("*").alias("row"), *_keys(config))
        .join(broadcast_if_small(plan, plan.count()), "leaf")
        .withColumn(
            "epoch", F.explode(F.when(n_epochs > 0, F.sequence(F.lit(0), n_epochs - 1)))
        )
        .select(row.alias("row"))
        .select("row.*")
    )


def _lookup_or_default(key: Column, mapping: Mapping, default: str | float) -> Column:
    if not mapping:
        return F.lit(default)
    map_col = F.create_map(
        *(F.lit(item) for entry in mapping.items() for item in entry)
    )
    return F.coalesce(F.try_element_at(map_col, key), F.lit(default))


def _keys(config: MixtureConfig) -> list[Column]:
    return [config.leaf().alias("leaf"), F.xxhash64("doc_id", "text").alias("digest")]


def _sampling_position(config: MixtureConfig) -> Column:
    """Return a document's sampling position in [0, 1) for its leaf's final partial epoch."""
    hash_value = F.xxhash64(F.lit(config.seed), "full_epochs", "digest")
    return F.shiftrightunsigned(hash_value, 11) / 2.0**53


def _leaf_budgets(leaf_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    leaf = F.col("leaf")
    weights = [
        _lookup_or_default(leaf[depth], mapping, 1.0)
        for depth, mapping in enumerate(config.weights)
    ]
    capacity = F.when(
        F.least(*weights) > 0, F.col("tokens") * config.max_epochs
    ).otherwise(0)
    leaves = leaf_sizes.withColumn("supply", capacity)

    target_tokens = (
        F.floor(F.sum("tokens") * config.share)
        if config.tokens is None
        else config.tokens
    )
    [root_budget] = leaves.agg(F.least(F.lit(target_tokens), F.sum("supply"))).first()
    budgets = None
    for depth, weight in enumerate(weights):
        nodes = (
            leaves.filter(F.col("supply") > 0)
            .groupBy(F.slice(leaf, 1, depth + 1).alias("node"), weight.alias("weight"))
            .agg(F.sum("supply").alias("supply"))
            .withColumn("parent", F.slice("node", 1, depth))
        )
        if budgets is None:
            budgets = _allocate_budget(
                nodes.withColumn("available", F.lit(root_budget).cast("long"))
            )
        else:
            budgets = _allocate_budget(
                nodes.join(budgets.toDF("parent", "available"), "parent")
            )

    return (
        leaf_sizes.join(budgets.toDF("leaf", "budget"), "leaf", "left")
        .fillna({"budget": 0})
        .withColumn("full_epochs", F.expr("budget div tokens").cast("int"))
    )


def _allocate_budget(nodes: DataFrame) -> DataFrame:
    """Allocate each parent's ``available`` budget among its children by water-filling.

    Siblings are ordered by ``supply / weight``. Each gives a candidate water level, assuming that
    earlier siblings are exhausted and the rest share the remaining budget by weight; the highest
    candidate is the true level. Rounding the running total keeps the sum exact.
    """
    parent_window = Window.partitionBy("parent")
    asc_window = parent_window.orderBy(F.col("supply") / F.col("weight"), "node")
    desc_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.desc("node")
    )
    remaining_budget = (
        F.col("available") - F.sum("supply").over(asc_window) + F.col("supply")
    )
    exact_budget = F.least(
        F.col("supply"), F.max("level").over(parent_window) * F.col("weight")
    )
    budget = F.col("through") - F.lag("through", 1, 0).over(asc_window)
    return (
        nodes.withColumn("level", remaining_budget / F.sum("weight").over(desc_window))
        .withColumn("exact", exact_budget)
        .withColumn("through", F.round(F.sum("exact").over(asc_window)).cast("long"))
        .select("node", F.least(budget, F.col("supply")).alias("budget"))
    )


def _with_cutoffs(
    doc_tokens: DataFrame, budgets: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Add ``cutoff``, the first sampling position at which each leaf exceeds its budget.

    A leaf of n documents is split into sqrt(n) bins. One window runs over the bins, and another
    over the documents in the bin where the budget runs out.
    """

    def find_first_over_budget(df: DataFrame, order_col: str) -> DataFrame:
        preceding_tokens = F.sum("cost").over(
            Window.partitionBy("leaf").orderBy(order_col)
        ) - F.col("cost")
        return (
            df.groupBy("leaf", "left", order_col)
            .agg(F.sum("cost").alias("cost"))
            .withColumn("left", F.col("left") - preceding_tokens)
            .filter(F.col("left").between(0, F.col("cost") - 1))
            .select("leaf", order_col, "left")
        )

    n_leaves = budgets.count()
    binned_docs = doc_tokens.join(broadcast_if_small(budgets, n_leaves), "leaf").select(
        "leaf",
        "cost",
        _sampling_position(config).alias("cutoff"),
        F.floor(_sampling_position(config) * F.sqrt("documents")).alias("bin"),
        (F.col("budget") % F.col("tokens")).alias("left"),
    )
    cutoff_bins = broadcast_if_small(
        materialize(find_first_over_budget(binned_docs, "bin")), n_leaves
    )
    cutoffs = find_first_over_budget(
        binned_docs.drop("left").join(cutoff_bins, ["leaf", "bin"]), "cutoff"
    )
    return budgets.join(cutoffs.drop("left"), "leaf")
