"""Helpers for running in-memory array solvers on pools that fit in a single task."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.groups import apply_by_group_size
from matchlytics.schemas import POOL
from matchlytics.session import max_solver_rows

# Bytes of string data that count as one extra row when estimating pool size.
_BYTES_PER_ROW = 128
# Skip size estimation when pools are known to be smaller than the limit by this factor.
_MARGIN = 16


def solve_by_pool_size(
    df: DataFrame,
    local_solver: Callable[[pa.Table], pa.Table],
    distributed_solver: Callable[[DataFrame], DataFrame],
    schema: str,
    at_most: int | None,
    growth: int = 1,
) -> DataFrame:
    """Apply ``local_solver`` to pools that fit in memory and ``distributed_solver`` to the rest.

    ``growth`` is the number of rows that ``local_solver`` expands each input row into.
    """
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    return apply_by_group_size(
        df,
        POOL,
        lambda pools: pools.groupBy(*POOL).applyInArrow(local_solver, schema),
        distributed_solver,
        at_most=at_most and _MARGIN * at_most,
        limit=max(1, max_solver_rows(df.sparkSession) // growth),
        weight=1
        + F.floor(F.octet_length(F.concat_ws("", *string_cols)) / _BYTES_PER_ROW),
    )


def encode_names(
    pool: pa.Table, columns: Sequence[str]
) -> tuple[pa.Array, list[np.ndarray]]:
    """Dictionary-encode the columns; return the sorted distinct names and each column's indices.

    Nulls are encoded as ``len(names)``.
    """
    chunks = [chunk for column in columns for chunk in pool[column].chunks]
    names = pa.chunked_array(chunks).unique().drop_null().sort()
    encoded_cols = (
        pc.index_in(pool[column], names).fill_null(len(names)) for column in columns
    )
    return names, [indices.to_numpy().astype(np.intp) for indices in encoded_cols]


def build_pool_table(pool: pa.Table, **columns) -> pa.Table:
    """Build an Arrow table with the pool's ``pool_id`` followed by the given columns."""
    result = pa.table(columns)
    return result.add_column(
        0, "pool_id", pa.repeat(pool["pool_id"][0], result.num_rows)
    )
