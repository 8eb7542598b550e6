"""Checkpoint intermediate results to shared storage so that they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import partial
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from lapforge.folders import qualify_path, remove_folder
from lapforge.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

Outcome = TypeVar("Outcome")

# Maps each result of store() to its directory. release_checkpoints() can only delete paths registered here.
_CHECKPOINT_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return this application's directory under ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory deleted on process exit.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR, None)
    current_dir = sc.getCheckpointDir() or ""
    if configured_dir and not current_dir.startswith(
        qualify_path(spark, configured_dir)
    ):
        sc.setCheckpointDir(configured_dir)
    elif not current_dir:
        if not is_local(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="lapforge-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession) -> str:
    """Return a unique path in the shared directory. It is deleted when the current scope, if any, exits."""
    path = f"{get_shared_dir(spark)}/scratch-{uuid.uuid4().hex}"
    register_cleanup(partial(remove_folder, spark, path))
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories and close the sandboxes created within the block.

    Results that depend on them must be consumed or written within the block. Resources created outside
    any scope are kept, since a lazy result may be evaluated at any time.
    """
    with ExitStack() as scope:
        scope.callback(_SCOPE.reset, _SCOPE.set(scope))
        yield


def register_cleanup(callback: Callable[[], object]) -> None:
    """Register a callback to run when the innermost :func:`scratch_scope` exits. No-op outside a scope."""
    if scope := _SCOPE.get():
        scope.callback(callback)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame) -> DataFrame:
    """Checkpoint as Parquet. Prefer this to :func:`materialize` in loops and when wide rows need column pruning.

    A native checkpoint inherits the size estimate of its plan, which multiplies with every iteration of
    a loop that joins; a Parquet table reports its actual size.
    """
    return checkpoint_result(rows.sparkSession, lambda: rows)


def checkpoint_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of ``compute`` as Parquet, then delete the scratch data it created."""
    path = new_scratch_dir(spark)
    with scratch_scope():
        rows = compute()
        rows.write.parquet(path)
    checkpointed = spark.read.schema(rows.schema).parquet(path)
    _CHECKPOINT_PATHS[checkpointed] = path
    return checkpointed


def release_checkpoints(*checkpoints: DataFrame) -> None:
    """Delete the files backing DataFrames returned by :func:`store`. They must not be read afterwards."""
    for rows in checkpoints:
        remove_folder(rows.sparkSession, _CHECKPOINT_PATHS.pop(rows))


def run_with_metrics(
    action: Callable[[DataFrame], Outcome], rows: DataFrame, /, **metric_exprs: Column
) -> tuple[Outcome, dict[str, Any]]:
    """Run an action such as :func:`materialize`, and collect aggregate metrics over all rows in the same pass."""
    observation = Observation()
    result = action(
        rows.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    return result, observation.get
