"""Fuzzy matching and canonicalization of team names."""

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchlytics.operators.matches import team_appearances, team_perspectives
from matchlytics.scaling.joins import lookup
from matchlytics.scaling.similarity import find_similar_names
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.schemas import POOL, SIDES, TEAM
from matchlytics.sources.scratch import materialize

# A typo candidate must be this many times rarer than both its pool's average spelling and the
# name it resembles, and long enough for the edit distance to be meaningful.
_TYPO_FREQUENCY_RATIO = 5
_TYPO_MIN_LENGTH = 4


def unknown_entrant_suggestions(brackets: DataFrame, matches: DataFrame) -> DataFrame:
    """Suggest the closest known team within edit distance 2 for entrants with no exact match.

    The distance ignores case and leading or trailing spaces. Ties go to the most frequent name.
    """
    teams = materialize(
        team_appearances(matches).withColumn("known", F.lower(F.trim("team")))
    )
    unmatched = materialize(
        brackets.withColumn("team", F.explode(F.array("team_a", "team_b")))
        .where(F.isnotnull("team"))
        .groupBy(*TEAM)
        .agg(F.count_distinct("bracket_id").alias("n_brackets"))
        .join(teams, TEAM, "anti")
        .withColumn("asked", F.lower(F.trim("team")))
        .withColumnRenamed("team", "entrant")
    )
    similar = find_similar_names(unmatched, teams).join(teams, [*POOL, "known"])
    best = top_n_per_group(
        similar, [*POOL, "asked"], ["distance", F.desc("appearances"), "team"]
    )
    return unmatched.join(best, [*POOL, "asked"], "left").select(
        *POOL, "entrant", "n_brackets", F.col("team").alias("suggestion"), "distance"
    )


def unify_team_spellings(results: DataFrame) -> DataFrame:
    """Map every team name in the history to a ``canonical_team``, with a ``reason``.

    Names that differ only in case, whitespace or Unicode form are a ``variant`` of their most
    frequent spelling. A rare spelling one edit or transposition from a common one is a ``typo``,
    unless the two have played each other or their digits differ. The rest are ``canonical``.
    """
    sides = team_perspectives(results.select(*POOL, *SIDES)).where(F.isnotnull("team"))
    names = sides.groupBy(*TEAM).agg(F.count("*").alias("appearances"))
    names = materialize(
        names.withColumn("spelling", F.pandas_udf(_normalize_names, "string")("team"))
    )
    spellings = materialize(
        names.groupBy(*POOL, "spelling").agg(
            F.min_by("team", F.struct(-F.col("appearances"), "team")).alias("usual"),
            F.sum("appearances").alias("uses"),
        )
    )
    corrections = _typo_corrections(spellings, names, sides)
    reason = (
        F.when(F.isnotnull("intended"), "typo")
        .when(F.col("team") != F.col("usual"), "variant")
        .otherwise("canonical")
    )
    return (
        names.join(spellings, [*POOL, "spelling"])
        .join(corrections, [*POOL, "spelling"], "left")
        .select(
            *TEAM,
            F.coalesce("intended", "usual").alias("canonical_team"),
            reason.alias("reason"),
            "appearances",
        )
    )


def apply_spellings(matches: DataFrame, mapping: DataFrame) -> DataFrame:
    """Canonicalize both team names using a materialized ``unify_team_spellings`` mapping."""
    renamed = matches
    for side in SIDES:
        replacements = mapping.where(F.col("team") != F.col("canonical_team")).select(
            *POOL, F.col("team").alias(side), "canonical_team"
        )
        renamed = renamed.join(replacements, [*POOL, side], "left")
        renamed = renamed.withColumn(side, F.coalesce("canonical_team", side))
        renamed = renamed.select(*matches.columns)
    return renamed


def _normalize_names(names: pd.Series) -> pd.Series:
    """Normalize Unicode form, case and whitespace."""
    casefolded = names.str.normalize("NFKD").str.casefold().str.normalize("NFKC")
    return casefolded.str.split().str.join(" ")


def _typo_corrections(
    spellings: DataFrame, names: DataFrame, sides: DataFrame
) -> DataFrame:
    """Map each typo to its ``intended`` name. Only common names qualify as corrections."""
    pool_averages = spellings.groupBy(*POOL).agg(F.avg("uses").alias("typical"))
    frequencies = lookup(spellings, pool_averages, POOL)
    is_rare = (F.col("uses") == 1) | (
        F.col("uses") * _TYPO_FREQUENCY_RATIO <= F.col("typical")
    )
    rare = frequencies.where(
        is_rare & (F.length("spelling") >= _TYPO_MIN_LENGTH)
    ).select(*POOL, F.col("spelling").alias("asked"), F.col("uses").alias("rare_uses"))
    common = frequencies.where(~is_rare).select(
        *POOL,
        F.col("spelling").alias("known"),
        F.col("usual").alias("intended"),
        "uses",
    )

    def sort_chars(column: str) -> Column:
        return F.sort_array(F.split(column, ""))

    def extract_digits(column: str) -> Column:
        return F.regexp_replace(column, r"\D", "")

    is_near_match = (F.col("distance") == 1) | (
        sort_chars("asked") == sort_chars("known")
    )
    candidates = (
        find_similar_names(rare, common)
        .where(is_near_match & (extract_digits("asked") == extract_digits("known")))
        .join(rare, [*POOL, "asked"])
        .join(common, [*POOL, "known"])
        .where(F.col("rare_uses") * _TYPO_FREQUENCY_RATIO <= F.col("uses"))
    )
    rare_names = names.withColumnRenamed("spelling", "asked").join(
        rare, [*POOL, "asked"], "semi"
    )
    opponents = names.select(*TEAM, "spelling").toDF(*POOL, "opponent", "known")
    played_pairs = sides.join(rare_names, TEAM).join(opponents, [*POOL, "opponent"])
    eligible = candidates.join(
        played_pairs.select(*POOL, "asked", "known").distinct(),
        [*POOL, "asked", "known"],
        "anti",
    )
    best = top_n_per_group(eligible, [*POOL, "asked"], [F.desc("uses"), "known"])
    return best.select(*POOL, F.col("asked").alias("spelling"), "intended")
