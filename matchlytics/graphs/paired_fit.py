"""Regression with a few parameters per team, solved for every pool.

An observation says that ``n`` meetings produced ``total``, and that each is expected to produce
``link.mean(plus - minus + shared)``, where the three columns name parameters of the pool and
``shared`` may be null. Every parameter also gets ``prior`` imaginary meetings that pull it
towards 0, which makes the solution unique.

The fit is Newton's method, with each step found by conjugate gradients. A pool that fits a task
is solved there on arrays; for a larger one the same steps run as joins and aggregates, and no
machine ever holds all of its parameters.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchlytics.scaling.arrays import (
    encode_names,
    build_pool_table,
    solve_by_pool_size,
)
from matchlytics.scaling.joins import held_by, hint_shuffle_join
from matchlytics.schemas import POOL
from matchlytics.session import shuffle_partitions
from matchlytics.sources.scratch import LoopState, materialize

_SIGNS = {"plus": 1, "minus": -1, "shared": 1}
_PARAMETER = ["pool_id", "name"]
_MAX_NEWTON_STEPS = 200
_LANES_PER_TASK = 8

# The factors by which conjugate gradients cut the squared residual, far from and near the solution.
_ROUGH, _FINE = 1e-2, 1e-7


@dataclass(frozen=True)
class LinkFunction:
    """How a sum of parameters becomes an expectation; works on arrays and on columns.

    ``slope`` is the derivative of ``mean``, given the mean.
    """

    mean: Callable
    slope: Callable
    curved: bool = True

    def step_length(self, largest_move: float) -> float:
        """Shorten long Newton steps, which could overshoot where the link is curved."""
        reach = 2 * largest_move
        return math.log1p(reach) / reach if self.curved and reach > 1 else 1.0

    def precision(self, previous_move: float) -> float:
        """Solve for a step only as precisely as the link's curvature makes worthwhile."""
        return min(_ROUGH, max(previous_move**4, _FINE)) if self.curved else _FINE


LINEAR = LinkFunction(lambda x: x, lambda mean: 0 * mean + 1, curved=False)
LOGISTIC = LinkFunction(lambda x: 1 / (1 + math.e**-x), lambda mean: mean * (1 - mean))
POISSON = LinkFunction(lambda x: math.e**x, lambda mean: mean)


def fit_parameters(
    observations: DataFrame,
    link: LinkFunction,
    prior: float,
    tolerance: float,
    at_most: int | None = None,
) -> DataFrame:
    """Per pool and parameter ``name``: its ``value``, and the ``n`` meetings that involve it.

    The fit ends when a precise step moves no parameter by more than ``tolerance``.
    """
    numbers = (F.col(name).cast("double") for name in ("n", "total"))
    return solve_by_pool_size(
        observations.select(*POOL, *_SIGNS, *numbers),
        lambda pool: _fit_in_task(pool, link, prior, tolerance),
        lambda pools: _fit_by_joins(materialize(pools), link, prior, tolerance),
        "pool_id long, name string, n double, value double",
        at_most,
    )


def _fit_in_task(
    pool: pa.Table, link: LinkFunction, prior: float, tolerance: float
) -> pa.Table:
    names, (plus, minus, shared) = encode_names(pool, list(_SIGNS))
    n = pool["n"].to_numpy()
    total = pool["total"].to_numpy()

    def per_observation(values: np.ndarray) -> np.ndarray:
        return values[plus] - values[minus] + np.append(values, 0.0)[shared]

    def per_parameter(amounts: np.ndarray, minus_sign: int = -1) -> np.ndarray:
        sums = [
            np.bincount(index, amounts, len(names) + 1)
            for index in (plus, minus, shared)
        ]
        return (sums[0] + minus_sign * sums[1] + sums[2])[:-1]

    def newton_step(value: np.ndarray, precision: float) -> np.ndarray:
        mean = link.mean(per_observation(value))
        alone = link.mean(value)
        curvature = n * link.slope(mean)
        ridge = prior * link.slope(alone)
        residual = per_parameter(total - n * mean) + prior * (link.mean(0.0) - alone)
        scale = per_parameter(curvature, 1) + ridge
        step = np.zeros_like(value)
        direction = residual / scale
        size = residual @ direction
        enough = size * precision
        while size > enough:
            product = (
                per_parameter(curvature * per_observation(direction))
                + ridge * direction
            )
            length = size / (direction @ product)
            step = step + length * direction
            residual = residual - length * product
            size, previous = residual @ (residual / scale), size
            direction = residual / scale + size / previous * direction
        return step

    value, largest = np.zeros(len(names)), math.inf
    for _ in range(_MAX_NEWTON_STEPS):
        precision = link.precision(largest)
        step = newton_step(value, precision)
        largest = np.abs(step).max()
        value = value + link.step_length(largest) * step
        if largest <= tolerance and precision == _FINE:
            return build_pool_table(
                pool, name=names, n=per_parameter(n, 1), value=value
            )
    raise ArithmeticError(f"The fit of pool {pool['pool_id'][0]} did not converge.")


def _fit_by_joins(
    observations: DataFrame, link: LinkFunction, prior: float, tolerance: float
) -> DataFrame:
    vectors, matrices = LoopState(), LoopState()
    parameters = _explode_parameters(observations, "name", "sign").groupBy(*_PARAMETER)
    parameters = vectors.store(
        parameters.agg(F.sum("n").alias("n"), F.lit(0.0).alias("value"))
    )
    n_lanes = _LANES_PER_TASK * shuffle_partitions(observations.sparkSession)
    observations = observations.withColumn(
        "lane", F.pmod(F.xxhash64(*_SIGNS), F.lit(n_lanes))
    )
    shared = materialize(
        observations.select(*POOL, "shared", "lane").dropna().distinct()
    )
    alone = link.mean(F.col("value"))
    largest = math.inf
    n_shared = shared.count()
    with_prior = {
        "residual": F.col("excess") + prior * (link.mean(0.0) - alone),
        "scale": F.col("curvature") + prior * link.slope(alone),
    }
    for _ in range(_MAX_NEWTON_STEPS):
        summed = _with_linear_predictor(observations, parameters, shared, n_shared)
        matrix = matrices.store(_derivatives(summed, link))
        diagonal = matrix.filter("name = other")
        couplings = matrix.filter("name <> other")
        system = (
            hint_shuffle_join(parameters)
            .join(diagonal, _PARAMETER)
            .withColumns(with_prior)
        )
        system = vectors.store(system.select(*parameters.columns, *with_prior))

        precision = link.precision(largest)
        with held_by(couplings.drop("excess"), [*POOL, "other"]) as held:
            solved = _newton_step(system, held, precision, vectors)
        largest = solved.agg(F.max(F.abs("step"))).first()[0]
        value = F.col("value") + link.step_length(largest) * F.col("step")
        parameters = solved.select(*_PARAMETER, "n", value.alias("value"))
        if largest <= tolerance and precision == _FINE:
            return parameters
    raise ArithmeticError("The fit of the largest pools did not converge.")


def _explode_parameters(observations: DataFrame, name: str, sign: str) -> DataFrame:
    """One row per observation and parameter in it, with the parameter's name and sign."""
    roles = ", ".join(f"{role}, {value}" for role, value in _SIGNS.items())
    rows = observations.selectExpr(
        "*", f"stack({len(_SIGNS)}, {roles}) AS ({name}, {sign})"
    )
    return rows.filter(F.isnotnull(name))


def _with_linear_predictor(
    observations: DataFrame, parameters: DataFrame, shared: DataFrame, n_shared: int
) -> DataFrame:
    """Add each observation's signed ``sum`` of parameters.

    A pool has only a few ``shared`` parameters, which would make poor shuffle keys. So their
    observations are dealt into lanes, and each such parameter is copied into every lane.
    """

    def values(role: str) -> DataFrame:
        return hint_shuffle_join(
            parameters.select(*_PARAMETER, "value").toDF(*POOL, role, f"{role}_value")
        )

    rows = observations.join(values("plus"), [*POOL, "plus"])
    rows = rows.join(values("minus"), [*POOL, "minus"])
    if not n_shared:
        return rows.withColumn("sum", F.expr("plus_value - minus_value"))
    copies = shared.join(values("shared"), [*POOL, "shared"])
    total = F.expr("plus_value - minus_value + coalesce(shared_value, 0)")
    return rows.join(hint_shuffle_join(copies), shared.columns, "left").withColumn(
        "sum", total
    )


def _derivatives(rows: DataFrame, link: LinkFunction) -> DataFrame:
    """The sparse Hessian as ``curvature``; on its diagonal, ``excess`` is the gradient."""
    mean = link.mean(F.col("sum"))
    rows = rows.withColumns({"mean": mean, "slope": link.slope(mean)})
    return (
        _explode_parameters(
            _explode_parameters(rows, "name", "sign"), "other", "other_sign"
        )
        .groupBy(*_PARAMETER, "other")
        .agg(
            F.expr("sum(sign * other_sign * n * slope) AS curvature"),
            F.expr("sum(sign * (total - n * mean)) AS excess"),
        )
    )


def _newton_step(
    system: DataFrame, couplings: DataFrame, precision: float, vectors: LoopState
) -> DataFrame:
    """Add ``step`` by conjugate gradients, storing one table and summing it once per iteration."""
    residual, scale, direction, product = map(
        F.col, ("residual", "scale", "direction", "product")
    )
    system = system.withColumns({"step": F.lit(0.0), "direction": residual / scale})
    size = system.agg(F.sum(residual * direction)).first()[0]
    enough = size * precision
    while size > enough:
        directions = system.selectExpr(*POOL, "name AS other", "direction")
        pushed = (
            couplings.join(hint_shuffle_join(directions), [*POOL, "other"])
            .groupBy(*_PARAMETER)
            .agg(F.expr("sum(curvature * direction) AS product"))
        )
        system = system.join(hint_shuffle_join(pushed), _PARAMETER)
        system = vectors.store(
            system.withColumn("product", product + scale * direction)
        )
        previous, along, mixed, squared = system.agg(
            F.sum(residual * residual / scale),
            F.sum(direction * product),
            F.sum(residual * product / scale),
            F.sum(product * product / scale),
        ).first()
        length = previous / along
        size = previous - 2 * length * mixed + length**2 * squared
        left = residual - length * product
        system = system.withColumns(
            {
                "step": F.col("step") + length * direction,
                "residual": left,
                "direction": left / scale + size / previous * direction,
            }
        ).drop("product")
    return system
