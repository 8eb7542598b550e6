"""Alternative source: session exports in a landing directory, ``<folder>/year=<y>/round_number=<n>/*.parquet``.

Each file has its own schema and may be truncated. Spark's Parquet reader can neither distinguish a missing
column from a null nor report a corrupt file and continue, so each file is decoded in full by the task that reads it.
"""

import sys
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

from lapforge.folders import as_uri, make_folder
from lapforge.functions.laps import RACE_SESSION
from lapforge.operators.joins import excluding, materialize_lookup
from lapforge.operators.lineage import store
from lapforge.schemas import FEED_LAPS, RACE_KEY, TIMING_COLUMNS, to_ddl, to_struct_type

# Pickle this module's functions by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROUND_SCHEMA = {name: FEED_LAPS[name] for name in RACE_KEY}
_FILES_SCHEMA = {
    "path": "string",
    "modificationTime": "timestamp",
    "length": "bigint",
    "content": "binary",
} | _ROUND_SCHEMA
_DECODED_SCHEMA = (
    _ROUND_SCHEMA
    | {name: FEED_LAPS[name] for name in TIMING_COLUMNS}
    | {"absent": "array<string>", "fault": "string"}
)


def write_exports(exports: DataFrame, folder: str) -> None:
    """Write each row's ``content`` unchanged to ``<export_id>.parquet`` in its round's partition directory.

    Null content produces an empty file. Tasks write through Arrow, so ``folder`` must be on a file system that
    Arrow supports, such as a shared mount, HDFS or S3.
    """
    make_folder(exports.sparkSession, folder)
    uri = as_uri(exports.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = FileSystem.from_uri(uri)
        for batch in batches:
            for export in batch.to_pylist():
                partition_dir = f"{root}/year={export['year']}/round_number={export['round_number']}"
                file_system.create_dir(partition_dir)
                with file_system.open_output_stream(
                    f"{partition_dir}/{export['export_id']}.parquet"
                ) as file:
                    file.write(export["content"] or b"")
            yield batch.select(["export_id"])

    exports.mapInArrow(write_partition, "export_id bigint").write.format("noop").mode(
        "append"
    ).save()


class LandingSnapshot:
    """A point-in-time listing of the files in a landing directory."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        reader = (
            spark.read.format("binaryFile")
            .schema(to_ddl(_FILES_SCHEMA))
            .option("pathGlobFilter", "*.parquet")
        )
        self._spark = spark
        self._scan = reader.load(folder)

    def files(self) -> DataFrame:
        """Return the ``path``, round and ``content`` of each non-empty file. Filtering by round prunes partitions."""
        return self._scan.select("path", *RACE_KEY, "content")

    def rounds(self) -> DataFrame:
        """Count the ``files`` in each round, using Spark's file listing because scans skip empty files."""
        file_paths = self._spark.createDataFrame(
            pa.table({"path": pa.array(self._scan.inputFiles(), pa.string())})
        )
        partition_columns = (
            regexp_extract("path", r"/year=([^/]+)/round_number=([^/]+)/[^/]+$", group)
            .try_cast(data_type)
            .alias(name)
            for group, (name, data_type) in enumerate(_ROUND_SCHEMA.items(), 1)
        )
        return file_paths.groupBy(*partition_columns).agg(count("*").alias("files"))


def decode_exports(files: DataFrame, rounds: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the laps of rounds whose files are all readable, and the failed rounds with one ``fault`` each.

    Laps follow the feed schema, with column names matched case-insensitively. ``absent`` lists the columns
    missing from each lap's source file. Durations may be intervals or microseconds; naive timestamps are read as UTC.
    """
    schema = to_arrow_schema(to_struct_type(_DECODED_SCHEMA))

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.to_pylist():
                try:
                    laps, error_message = _conform_to_schema(file, schema), ""
                except (pa.ArrowException, OSError) as error:
                    laps, error_message = (
                        schema.empty_table(),
                        f"{file['path']}: {error}",
                    )
                yield from laps.to_batches()
                yield pa.RecordBatch.from_pylist(
                    [file | {"fault": error_message}], schema
                )

    # In addition to its laps, each file emits one status row whose ``fault`` is an empty string on success.
    decoded = store(files.mapInArrow(decode_partition, to_ddl(_DECODED_SCHEMA)))
    file_statuses = decoded.where(isnotnull("fault"))
    round_statuses = file_statuses.groupBy(*RACE_KEY).agg(
        count("*").alias("read"), F.max("fault").alias("fault")
    )
    round_error = (
        when(col("read") == col("files"), col("fault"))
        .otherwise("a file is empty")
        .alias("fault")
    )
    failed_rounds = materialize_lookup(
        rounds.join(round_statuses, list(RACE_KEY), "left")
        .select(*RACE_KEY, round_error)
        .where(col("fault") != "")
    ).rows
    laps = excluding(decoded.where(isnull("fault")), failed_rounds.select(*RACE_KEY))
    return (
        laps.withColumn("session_type", lit(RACE_SESSION)).select(*FEED_LAPS, "absent"),
        failed_rounds,
    )


def read_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Read all fully readable rounds in a landing directory as a substitute for the timing feed."""
    snapshot = LandingSnapshot(spark, folder)
    laps, _ = decode_exports(snapshot.files(), snapshot.rounds())
    return laps.drop("absent")


def _conform_to_schema(file: dict, schema: pa.Schema) -> pa.Table:
    parquet_file = pq.ParquetFile(pa.BufferReader(file["content"]))
    source_columns = {
        name.lower(): name
        for name in parquet_file.schema_arrow.names
        if name.lower() in TIMING_COLUMNS
    }
    table = parquet_file.read(columns=list(source_columns.values()), use_threads=False)
    num_rows = parquet_file.metadata.num_rows
    constants = {name: file[name] for name in RACE_KEY} | {
        "absent": [name for name in TIMING_COLUMNS if name not in source_columns]
    }

    def build_column(target_field: pa.Field) -> pa.Array | pa.ChunkedArray:
        if target_field.name not in source_columns:
            return pa.array([constants.get(target_field.name)], target_field.type).take(
                pa.repeat(0, num_rows)
            )
        values = table[source_columns[target_field.name]]
        values = (
            values.cast(pa.duration("us"), safe=False)
            if pa.types.is_duration(values.type)
            else values
        )
        return values.cast(
            target_field.type, safe=not pa.types.is_timestamp(values.type)
        )

    return pa.table([build_column(target_field) for target_field in schema], schema)
