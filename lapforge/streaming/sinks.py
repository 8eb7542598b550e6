"""Exactly-once delivery of micro-batches to warehouse tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lapforge.operators.lineage import scratch_scope
from lapforge.session import SHUFFLE_PARTITIONS, is_local
from lapforge.sources.tables import Progress, Table, TableSpec, UpsertTable
from lapforge.sources.warehouse import Warehouse

BatchWriter = Callable[[DataFrame, Progress], object]


def make_idempotent_writer(table: Table, write_batch: BatchWriter) -> BatchWriter:
    """Wrap ``write_batch`` to skip already committed batches, which a restarted stream may replay.

    The stream must be the table's only writer. Upsert tables are compacted as needed before each write.
    """
    table.claim()

    def write_if_uncommitted(batch: DataFrame, progress: Progress) -> None:
        if table.consumed(progress.source) < progress.offset:
            if isinstance(table, UpsertTable):
                table.compact_newest()
            with scratch_scope():
                write_batch(batch, progress)
        else:
            # The rows aren't needed, but stateful operators only commit their state when the batch is executed.
            batch.write.format("noop").mode("append").save()

    return write_if_uncommitted


def start_stream(
    warehouse: Warehouse,
    name: str,
    df: DataFrame,
    write_batch: BatchWriter,
    every: str | None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a stream, or resume it from its checkpoint in the warehouse.

    With a trigger interval such as ``every="30 seconds"`` it keeps running; without one it processes
    all available data and stops.
    """
    writer = (
        df.writeStream.queryName(warehouse.prefix + name)
        .outputMode(mode)
        .option("checkpointLocation", warehouse.stream_checkpoint(name))
        .foreachBatch(
            lambda batch, batch_id: write_batch(batch, Progress(name, batch_id))
        )
    )
    with _tune_state_partitions(warehouse.spark):
        return (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        ).start()


def start_upserts(
    warehouse: Warehouse, spec: TableSpec, aggregated: DataFrame, every: str | None
) -> StreamingQuery:
    """Keep a table in sync with a streaming aggregation, upserting only the groups that each batch changes."""
    table = warehouse.table(spec)
    return start_stream(
        warehouse,
        spec.name,
        aggregated,
        make_idempotent_writer(table, table.upsert),
        every,
        mode="update",
    )


@contextmanager
def _tune_state_partitions(spark: SparkSession) -> Iterator[None]:
    """In local mode, temporarily set shuffle partitions to the default parallelism unless already configured.

    A stream has one state store per shuffle partition, so Spark's default of 200 is mostly overhead on one machine.
    """
    if not is_local(spark) or spark.conf.get(SHUFFLE_PARTITIONS, None):
        yield
        return
    spark.conf.set(SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_PARTITIONS)
