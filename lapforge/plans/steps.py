"""Shared helpers for running batch job steps incrementally and concurrently."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from lapforge.operators.lineage import scratch_scope
from lapforge.sources.tables import Progress, Table, WriteResult

log = logging.getLogger(__name__)


def catch_up(
    target: Table, source: Table, write: Callable[[DataFrame, Progress], WriteResult]
) -> None:
    """Call ``write`` with the rows from source runs that the target hasn't consumed. No-op if the target is up to date."""
    last_consumed_run = target.consumed(source.spec.name)
    last_source_run = source.last_run()
    if last_consumed_run >= last_source_run:
        log.info("%s is up to date.", target.name)
        return
    with scratch_scope():
        result = write(
            source.read(last_consumed_run + 1, last_source_run),
            Progress(source.spec.name, last_source_run),
        )
    log.info("Wrote %d rows to %s.", result.row_count, target.name)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> None:
    """Run independent steps in a thread pool, waiting for all of them to finish before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    for future in futures:
        future.result()
