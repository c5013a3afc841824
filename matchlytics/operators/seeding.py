"""Seeding of knockout brackets from final standings.

A *stage* is one pool's tournament in one calendar year.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.results import match_year
from matchlytics.operators.matches import has_scores
from matchlytics.operators.records import points_tables, standings_sort_keys
from matchlytics.scaling.windows import top_n_per_group
from matchlytics.schemas import POOL, SCORES

STAGE_KEY = [*POOL, "tournament", "match_year"]

# The low bits of a bracket id are reserved for resolving hash collisions between stages.
_SPARE_BITS = 8


def seed_order(size: int) -> list[int]:
    """Return the seed for each bracket slot, so that top seeds meet as late as possible."""
    if size < 1 or size.bit_count() != 1:
        raise ValueError("A bracket's size must be a power of two")
    if size == 1:
        return [1]
    return [
        seed
        for top_seed in seed_order(size // 2)
        for seed in (top_seed, size + 1 - top_seed)
    ]


def concluded_stages(results: DataFrame) -> DataFrame:
    """Return stages that have standings and no unplayed match after their last contested one.

    A match is unplayed if both scores are null. Earlier unplayed matches are treated as abandoned.
    """
    is_contested = has_scores() & (F.col("home_team") != F.col("away_team"))
    match_date = F.col("match_date")
    return (
        results.dropna(subset=["tournament", "match_date"])
        .groupBy(*POOL, "tournament", match_year())
        .agg(
            F.max(F.when(is_contested, match_date)).alias("last_counted"),
            F.max(F.when(F.coalesce(*SCORES).isNull(), match_date)).alias(
                "last_unplayed"
            ),
        )
        .filter("last_counted >= coalesce(last_unplayed, last_counted)")
        .select(*STAGE_KEY)
    )


def seeded_brackets(results: DataFrame, max_size: int = 16) -> DataFrame:
    """Build first-round pairs per concluded stage, with ``bracket_id``, ``seed_a`` and ``seed_b``.

    Teams are seeded from 1 by standings, with ties broken by name. The bracket size is the largest
    power of two the teams can fill, up to ``max_size``, and the top seed plays the bottom seed. A
    stage's bracket id is stable across runs, regardless of changes to other stages.
    """
    if max_size < 2:
        raise ValueError("A bracket needs two entrants")
    standings_order = [*map(F.desc, standings_sort_keys()), "team"]
    stage_teams = (
        top_n_per_group(
            points_tables(results), STAGE_KEY, standings_order, max_size, "seed"
        )
        .groupBy(*STAGE_KEY)
        .agg(F.expr("sort_array(collect_list(struct(seed, team))).team AS teams"))
        .join(concluded_stages(results), STAGE_KEY, "semi")
    )
    bracket_size = F.expr("shiftleft(1, length(bin(size(teams))) - 1)")
    seeds = F.filter(F.lit(seed_order(max_size)), lambda seed: seed <= bracket_size)
    return (
        _with_bracket_ids(stage_teams)
        .withColumn("seeds", seeds)
        .selectExpr("*", "explode(sequence(0, int(size(seeds) div 2) - 1)) AS pair_no")
        .selectExpr(
            "*", "seeds[2 * pair_no] AS seed_a", "seeds[2 * pair_no + 1] AS seed_b"
        )
        .selectExpr(
            *("bracket_id", *STAGE_KEY, "pair_no"),
            *(
                "teams[seed_a - 1] AS team_a",
                "teams[seed_b - 1] AS team_b",
                "seed_a",
                "seed_b",
            ),
        )
    )


def _with_bracket_ids(stages: DataFrame) -> DataFrame:
    digest = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(*STAGE_KEY), _SPARE_BITS + 1), _SPARE_BITS
    )
    collision_offset = (
        F.row_number().over(Window.partitionBy(digest).orderBy(*STAGE_KEY)) - 1
    )
    return stages.withColumn("bracket_id", digest + collision_offset)
