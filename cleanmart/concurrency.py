"""Submit independent branches of a job to Spark concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_in_parallel(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run ``branches`` concurrently and return their results in order.

    The branches inherit the caller's scratch scope, job group and tags, so cancelling the job
    cancels them. If one fails, its exception is raised after all branches have finished.
    """
    with ThreadPoolExecutor(max_workers=max(len(branches), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(branch))
            for branch in branches
        ]
    return [future.result() for future in futures]
