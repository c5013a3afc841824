"""Broadcast fitted models to workers."""

from collections.abc import Callable
from typing import TypeVar

from pyspark import cloudpickle
from pyspark.sql import SparkSession

Model = TypeVar("Model")

MAX_MODEL_BYTES = 512 << 20


def share(spark: SparkSession, model: Model) -> Callable[[], Model]:
    """Broadcast a model and return a getter for use in tasks.

    Each Python worker deserializes the model once and caches it across tasks. Every model's size is
    bounded by its parameters, not by the corpus; the size check catches excessive settings.
    """
    serialized = cloudpickle.dumps(model)
    if len(serialized) > MAX_MODEL_BYTES:
        raise ValueError(
            f"A model of {len(serialized)} bytes is too large to send to every worker."
        )
    broadcast = spark.sparkContext.broadcast({"packed": serialized})

    def get_model() -> Model:
        cache = broadcast.value
        if "model" not in cache:
            cache["model"] = cloudpickle.loads(cache.pop("packed"))
        return cache["model"]

    return get_model
