"""Elo ratings for pools that are too large for one task.

Such a pool is split into consecutive segments that are replayed in parallel from estimated opening
ratings. The estimates are then corrected from the closing ratings of the preceding segments until
they converge (the parareal method of Lions, Maday and Turinici, 2001). Every iteration makes at
least one more segment exact, and because old errors decay in Elo, the number of iterations depends
on the matches per team rather than the size of the pool.

The matches are sorted once and packed into nine bytes each. An iteration replays only the segments
whose opening ratings have changed, for all K-factors together. Each task holds one state row per
team in the segment and K-factor, and streams the match chunks, so its memory does not grow with
the segment's match count. Every iteration is materialized; executors keep no state between them.
"""

import logging
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlytics.functions.probability import ELO_SCALE
from matchlytics.operators.elo_replay import (
    AMOUNT_COL,
    EloReplay,
    apply_elo_updates,
    iter_rows,
)
from matchlytics.scaling.cogroup import stream_cogroups
from matchlytics.scaling.groups import SEGMENT, SEQUENCE, split_into_segments
from matchlytics.schemas import SIDES
from matchlytics.session import max_replay_rows
from matchlytics.sources.scratch import LoopState, materialize

log = logging.getLogger(__name__)

# Opening ratings that change by less than this between iterations have converged.
_CONVERGENCE_TOLERANCE = 1e-10
# A packed match: its teams' indices within the segment, and twice the home side's score.
_MATCH_DTYPE = np.dtype([("home", "<i4"), ("away", "<i4"), ("halves", "u1")])
_MATCHES_PER_CHUNK = 1024


def replay_in_segments(
    replay: EloReplay, matches: DataFrame, saved_ratings: DataFrame | None
) -> DataFrame:
    """Compute the same result as ``replay.whole``, distributing each ladder over many tasks."""
    max_rows = max_replay_rows(matches.sparkSession)
    # Splitting scans its input three times, and these rows are filtered from a much larger table.
    segments, n_segments = split_into_segments(
        materialize(matches), [*replay.ladder, *replay.order], max_rows
    )
    segment_replay = replace(
        replay, ladder=[*replay.ladder, SEGMENT], keep=[*replay.keep, SEGMENT]
    )
    team_keys = [*replay.ladder, "team"]
    team_index = (
        F.row_number().over(Window.partitionBy(SEGMENT).orderBy(*team_keys)) - 1
    )
    teams = materialize(
        segment_replay.openings(segments, saved_ratings).withColumn(
            "team_no", team_index
        )
    )

    chunks = materialize(
        _pack_match_chunks(
            _encode_matches(segments, teams, segment_replay.ladder), n_segments
        )
    )
    states = _converge_opening_ratings(
        chunks, teams, team_keys, replay.steps, n_segments
    )

    ratings_by_step = F.sort_array(F.collect_list(F.struct("step_no", "rating")))[
        "rating"
    ]
    openings = states.groupBy(*team_keys, SEGMENT).agg(ratings_by_step.alias("ratings"))
    global_replay_no = F.expr(f"shiftleft(bigint({SEGMENT}), 36) + replay_no")
    rated = segment_replay.run(segments, openings, n_segments)
    return rated.withColumn("replay_no", global_replay_no).drop(SEGMENT)


def _encode_matches(
    segments: DataFrame, teams: DataFrame, ladder_keys: Sequence[str]
) -> DataFrame:
    """Reduce each match to its segment, sequence number, team indices and score."""
    for side in SIDES:
        team_indices = teams.selectExpr(
            *ladder_keys, f"team AS {side}", f"team_no AS {side}_no"
        )
        segments = segments.join(team_indices, [*ladder_keys, side])
    return segments.select(
        SEGMENT, SEQUENCE, "home_team_no", "away_team_no", AMOUNT_COL
    )


def _pack_match_chunks(matches: DataFrame, n_segments: int) -> DataFrame:
    """Pack a segment's consecutive matches into binary chunks, keyed by first sequence number."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            home, away, score = (column.to_numpy() for column in batch.columns[2:])
            packed = np.rec.fromarrays([home, away, 2 * score], _MATCH_DTYPE)
            offsets = np.arange(0, len(batch), _MATCHES_PER_CHUNK)
            chunks = pa.array(
                [chunk.tobytes() for chunk in np.split(packed, offsets[1:])]
            )
            yield batch.select([SEGMENT, SEQUENCE]).take(offsets).append_column(
                "packet", chunks
            )

    sorted_matches = matches.repartitionById(n_segments, SEGMENT).sortWithinPartitions(
        SEQUENCE
    )
    return sorted_matches.mapInArrow(
        pack, f"{SEGMENT} int, {SEQUENCE} long, packet binary"
    )


def _converge_opening_ratings(
    chunks: DataFrame,
    teams: DataFrame,
    team_keys: list[str],
    k_factors: Sequence[float],
    n_segments: int,
) -> DataFrame:
    """Iterate until each state row's ``rating`` converges to its segment's true opening rating.

    ``opened`` and ``closed`` are the ratings from the segment's last replay, and ``survives`` is
    the sensitivity of the closing rating to a change in the opening rating.
    """
    loop_state = LoopState()
    stale_segments = list(range(n_segments))
    states = teams.select(
        "*", F.posexplode(F.lit(list(k_factors))).alias("step_no", "elo_k")
    )
    states = states.withColumns(
        {
            **dict.fromkeys(["opened", "closed", "survives"], F.lit(0.0)),
            "hosted": F.expr("0L"),
        }
    )
    schema = states.schema.toNullable()
    for iteration in range(1, n_segments + 1):
        is_stale = F.col(SEGMENT).isin(stale_segments)
        stale_inputs = states.filter(is_stale), chunks.filter(is_stale)
        replayed = stream_cogroups(
            *stale_inputs, SEGMENT, n_segments, [SEQUENCE], close_accounts, schema
        )
        current = replayed.union(states.filter(~is_stale))
        sorted_states = current.repartition(*team_keys).sortWithinPartitions(
            *team_keys, "step_no", SEGMENT
        )
        states = loop_state.store(
            sorted_states.mapInArrow(
                lambda batches: _propagate_opening_ratings(batches, team_keys), schema
            )
        )

        has_changed = F.abs(F.col("rating") - F.col("opened")) >= _CONVERGENCE_TOLERANCE
        stale_segments, n_replayed = states.agg(
            F.collect_set(F.when(has_changed, F.col(SEGMENT))),
            F.sum(F.when(is_stale & (F.col("step_no") == 0), F.col("hosted"))),
        ).first()
        log.info(
            "Elo pass %d over %d segments replayed %d matches",
            iteration,
            n_segments,
            n_replayed or 0,
        )
        if not stale_segments:
            break
    return states


def close_accounts(
    states: pa.Table, chunk_batches: Iterable[pa.RecordBatch]
) -> list[pa.RecordBatch]:
    """Replay one segment's match chunks from its opening ratings, once per K-factor."""
    states = states.sort_by([("step_no", "ascending"), ("team_no", "ascending")])
    n_teams = states["team_no"][-1].as_py() + 1
    k_factors = states["elo_k"].to_numpy()[::n_teams].tolist()
    openings = states["rating"].to_numpy().reshape(-1, n_teams)
    ratings_by_step = [dict(enumerate(ratings)) for ratings in openings.tolist()]

    decay_by_step = np.zeros(openings.shape)
    home_counts = np.zeros(n_teams, np.int64)
    for chunk in (chunk for batch in chunk_batches for chunk in batch["packet"]):
        matches = np.frombuffer(chunk.as_buffer(), _MATCH_DTYPE)
        home = matches["home"].astype(np.intp)
        away = matches["away"].astype(np.intp)
        rows = list(zip(home.tolist(), away.tolist(), (matches["halves"] / 2).tolist()))
        np.add.at(home_counts, home, 1)
        for k, ratings, decay in zip(k_factors, ratings_by_step, decay_by_step):
            home_elo, away_elo, _ = (
                np.array(apply_elo_updates(rows, ratings, k, math.nan)).reshape(-1, 3).T
            )
            # Rate at which the Elo update falls as the home rating rises; zero for a self-match.
            steepness = math.log(10) / ELO_SCALE
            slope = (
                k
                * steepness
                / 4
                * (1 - np.tanh(steepness * (home_elo - away_elo) / 2) ** 2)
            )
            slope[home == away] = 0
            np.add.at(decay, home, slope)
            np.add.at(decay, away, slope)

    results = {
        "opened": states["rating"],
        "closed": [
            rating for ratings in ratings_by_step for rating in ratings.values()
        ],
        "survives": np.exp(-decay_by_step).ravel(),
        "hosted": np.tile(home_counts, len(k_factors)),
    }
    return pa.table(
        {**dict(zip(states.column_names, states.columns)), **results}
    ).to_batches()


def _propagate_opening_ratings(
    batches: Iterator[pa.RecordBatch], team_keys: list[str]
) -> Iterator[pa.RecordBatch]:
    """Set a team's opening rating in each segment to its closing rating in the previous one.

    If the previous segment's opening rating changes, its closing rating is adjusted by that change
    times its sensitivity, so corrections propagate across many segments in one iteration.
    """
    current_key, rating = None, 0.0
    for batch in batches:
        corrected = []
        values = iter_rows(batch, ["opened", "closed", "survives"])
        for key, (opening, closing, sensitivity) in zip(
            iter_rows(batch, [*team_keys, "step_no"]), values
        ):
            if key != current_key:
                current_key, rating = key, opening
            corrected.append(rating)
            rating = closing + sensitivity * (rating - opening)
        yield batch.set_column(
            batch.schema.get_field_index("rating"), "rating", corrected
        )
