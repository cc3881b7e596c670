"""Helpers for running a job's independent steps concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run steps in a thread pool so that one step's small stages do not leave executors idle.

    Waits for all steps to finish, then returns their results or raises the first error. The steps
    inherit the caller's job group and tags.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
