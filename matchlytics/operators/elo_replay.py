"""Compute Elo ratings on Spark by replaying matches sequentially.

Each match depends on the ratings after earlier matches, so a pool is replayed in order: Spark
sorts it, and a task streams through it with one rating per team as state. Pools run in parallel.
Pools too large for one task are handled by ``elo_segments``.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.functions.probability import ELO_SCALE
from matchlytics.operators.matches import team_perspectives
from matchlytics.scaling.groups import SEGMENT
from matchlytics.schemas import SIDES

# The home side's actual score in the Elo update.
AMOUNT_COL = "_amount"

_OPENING_COL = "_opening"
_RATED_SCHEMA = (
    "home_elo double, away_elo double, elo_shift double, replay_no long, elo_k double"
)


@dataclass(frozen=True)
class EloReplay:
    """Replays each ``ladder`` group (a pool or pool segment) independently, once per K-factor."""

    ladder: Sequence[str]
    order: Sequence[str]
    keep: Sequence[str]
    steps: Sequence[float]
    start: float

    def whole(self, df: DataFrame, saved_ratings: DataFrame | None) -> DataFrame:
        """Rate each group in one task, resuming from ``saved_ratings`` if provided."""
        if saved_ratings is None:
            return self.run(df, None)
        ratings_per_k = F.array_repeat("rating", len(self.steps))
        return self.run(
            df, self.openings(df, saved_ratings).withColumn("ratings", ratings_per_k)
        )

    def openings(self, df: DataFrame, saved_ratings: DataFrame | None) -> DataFrame:
        """Return the saved or default initial ``rating`` of the teams that play in each group."""
        teams = df.select(
            *self.ladder, F.explode(F.array(*SIDES)).alias("team")
        ).distinct()
        if saved_ratings is None:
            return teams.withColumn("rating", F.lit(self.start))
        join_keys = [name for name in teams.columns if name != SEGMENT]
        joined = teams.join(
            saved_ratings.select(*join_keys, "rating"), join_keys, "left"
        )
        return joined.fillna({"rating": self.start})

    def run(
        self, df: DataFrame, initial: DataFrame | None, n_segments: int = 0
    ) -> DataFrame:
        """Rate each group in one task; ``initial`` holds teams' starting ``ratings`` per K-factor.

        Initial ratings are unioned in as seed rows with a null opponent and null order columns, so
        they sort first. If ``n_segments`` is set, each segment gets its own partition, which hash
        partitioning would not guarantee.
        """
        input_cols = [*self.ladder, *SIDES, *self.keep, AMOUNT_COL]
        if initial is not None:
            seeds = initial.selectExpr(
                *self.ladder, "team AS home_team", f"ratings AS {_OPENING_COL}"
            )
            df = df.unionByName(seeds, allowMissingColumns=True)
            input_cols.append(_OPENING_COL)
        rate_partition = _make_partition_rater(
            self.ladder, self.keep, self.steps, self.start
        )
        passthrough_schema = df.select(*self.keep).schema.toNullable().toDDL()
        if n_segments:
            df = df.repartitionById(n_segments, SEGMENT)
        else:
            df = df.repartition(*self.ladder)
        return (
            df.sortWithinPartitions(*self.ladder, *self.order)
            .select(*dict.fromkeys(input_cols))
            .mapInArrow(rate_partition, f"{passthrough_schema}, {_RATED_SCHEMA}")
        )


def _make_partition_rater(
    group_cols: Sequence[str],
    keep_cols: Sequence[str],
    k_factors: Sequence[float],
    start_rating: float,
):
    """Build the ``mapInArrow`` function, which keeps a group's state across sorted batches."""

    def rate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_key, ratings, offset = None, {}, 0
        for batch in batches:
            rows = list(iter_rows(batch, [*SIDES, AMOUNT_COL]))
            rated = defaultdict(list)
            end = 0
            seeds = batch.filter(batch["away_team"].is_null())
            initial_ratings = iter(
                seeds[_OPENING_COL].to_pylist() if len(seeds) else ()
            )
            for key, group in groupby(iter_rows(batch, group_cols)):
                if key != current_key:
                    current_key = key
                    ratings = {k: {} for k in k_factors}
                begin, end = end, end + len(list(group))
                while begin < end and rows[begin][1] is None:
                    for k, rating in zip(k_factors, next(initial_ratings)):
                        ratings[k][rows[begin][0]] = rating
                    begin += 1
                for k in ratings:
                    rated[k] += apply_elo_updates(
                        rows[begin:end], ratings[k], k, start_rating
                    )

            matches = batch.select(keep_cols).filter(batch["away_team"].is_valid())
            for k, values in rated.items():
                home_elo, away_elo, shift = np.fromiter(values, float).reshape(-1, 3).T
                yield pa.record_batch(
                    {
                        **dict(zip(keep_cols, matches.columns)),
                        "home_elo": home_elo,
                        "away_elo": away_elo,
                        "elo_shift": shift,
                        "replay_no": np.arange(offset, offset + len(matches)),
                        "elo_k": np.full(len(matches), k),
                    }
                )
            offset += len(matches)

    return rate_partition


def apply_elo_updates(
    rows: list[tuple], ratings: dict, k: float, start_rating: float
) -> list[float]:
    """Update ``ratings`` in place; return each match's pre-match ratings and shift, flattened."""
    rated = []
    for home, away, score in rows:
        home_elo = ratings.get(home, start_rating)
        away_elo = ratings.get(away, start_rating)
        try:
            shift = k * (
                score - 1.0 / (1.0 + 10.0 ** ((away_elo - home_elo) / ELO_SCALE))
            )
        except OverflowError:
            # Self-matches can move a rating without bound; on overflow the expected home score is 0.
            shift = k * score
        ratings[home] = home_elo + shift
        ratings[away] = away_elo - shift
        rated += home_elo, away_elo, shift
    return rated


def iter_rows(batch: pa.RecordBatch, col_names: Sequence[str]) -> Iterator[tuple]:
    """Iterate over rows of the given columns. Equal values share one object for faster lookups."""
    encoded = (
        batch[name].dictionary_encode(null_encoding="encode") for name in col_names
    )
    columns = (
        np.array(c.dictionary.to_pylist(), object)[c.indices.to_numpy()]
        for c in encoded
    )
    return zip(*(column.tolist() for column in columns))


def rating_steps(rated: DataFrame) -> DataFrame:
    """Return one row per match and team, with pre-match ``team_elo`` and post-match ``rating``."""
    return (
        team_perspectives(rated)
        .filter("is_home = 0 OR team <> opponent")
        .selectExpr("*", "team_elo + if(is_home = 1, elo_shift, -elo_shift) AS rating")
    )
