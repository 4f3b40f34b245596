"""Retry and concurrency helpers for Spark actions."""

import logging
import time
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_ATTEMPTS = 3
FIRST_PAUSE_SECONDS = 0.5
MAX_CONCURRENT_ACTIONS = 16


def retry(
    action: Callable[[], Result], description: str, max_attempts: int = MAX_ATTEMPTS
) -> Result:
    """Call `action`, retrying with exponential backoff; raise if the final attempt fails."""
    for attempt in range(max_attempts - 1):
        try:
            return action()
        except Exception as error:
            log.warning(
                "%s failed, %d attempt(s) left: %s",
                description,
                max_attempts - attempt - 1,
                error,
            )
            time.sleep(FIRST_PAUSE_SECONDS * 2**attempt)
    return action()


def run_in_parallel(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> list[Result]:
    """Run one Spark action per item concurrently, so that their stages share the cluster."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
