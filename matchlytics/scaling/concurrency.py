"""Run independent job steps concurrently so that small steps do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps concurrently in the caller's job group and scratch scope; return their results."""
    wrap_target = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(steps)) as executor:
        futures = [
            executor.submit(copy_context().run, wrap_target(step)) for step in steps
        ]
        return [future.result() for future in futures]
