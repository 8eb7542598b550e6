"""Shuffle many small entries packed into arrays: one row (a packet) per bucket and batch instead of one per entry.

A corpus has hundreds of shingles or segments per document. With one row each, row overhead and sorting
would cost more than the few bytes of payload.

The bucket count grows with the corpus while the batch size is fixed, so in a very large corpus a batch
rarely has two entries for the same bucket. Entries are then shuffled in two stages through intermediate
buckets (hubs). With as many hubs as buckets per hub, the fan-out of each stage is only the square root of
the bucket count, which keeps the arrays long.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import spark_partition_id

from lapforge.llm.arrays import Ragged, is_run_start, run_lengths

ENTRIES_PER_BUCKET = 1_000_000
# Buckets are hash-partitioned across tasks, so having several per task balances the load.
MIN_BUCKETS = 256

MAX_DIRECT_BUCKETS = "spark.lapforge.maxDirectBuckets"
# At this count a batch slice has about five shingles per bucket, so row overhead costs as much as a second shuffle.
DEFAULT_MAX_DIRECT_BUCKETS = 32_768


@dataclass(frozen=True)
class Buckets:
    """Hash partitioning into ``count`` buckets. ``per_hub`` consecutive buckets share a hub; 1 disables hubs."""

    count: int
    per_hub: int = 1

    @classmethod
    def for_entries(cls, spark: SparkSession, num_entries: int) -> "Buckets":
        """Choose the bucket count so that each bucket fits in one task."""
        num_buckets = max(math.ceil(num_entries / ENTRIES_PER_BUCKET), MIN_BUCKETS)
        max_direct_buckets = int(
            spark.conf.get(MAX_DIRECT_BUCKETS, str(DEFAULT_MAX_DIRECT_BUCKETS))
        )
        return cls(
            num_buckets,
            math.isqrt(num_buckets) if num_buckets > max_direct_buckets else 1,
        )

    def of(self, hashes: np.ndarray) -> np.ndarray:
        """Map each hash to a bucket by its upper 32 bits, leaving the lower 32 as a short key within the bucket."""
        return ((hashes >> 32 & 0xFFFFFFFF) * self.count) >> 32

    def layout(self, **column_types: str) -> str:
        """Return the DDL schema that :meth:`pack` produces for entries with these columns."""
        column_types |= {"onward": "int"} if self.per_hub > 1 else {}
        return ", ".join(
            [
                "bucket long",
                *(
                    f"{name} array<{data_type}>"
                    for name, data_type in column_types.items()
                ),
            ]
        )

    def pack(self, bucket_ids: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
        """Pack entries into one packet per bucket, or one per hub when hubs are enabled."""
        if self.per_hub == 1:
            return _pack_by_bucket(bucket_ids, columns)
        hub_ids, bucket_offsets = np.divmod(bucket_ids, self.per_hub)
        return _pack_by_bucket(
            hub_ids, columns | {"onward": bucket_offsets.astype(np.int32)}
        )

    def deliver(self, packets: DataFrame) -> GroupedData:
        """Group packets by destination ``bucket``. Each group has the same entries with or without hubs."""
        return (packets if self.per_hub == 1 else self._relayed(packets)).groupBy(
            "bucket"
        )

    def _relayed(self, packets: DataFrame) -> DataFrame:
        """Repack hub packets by destination bucket, processing each hub in chunks of about one bucket's size.

        Chunks are keyed by source partition, which has the same entries on every task attempt regardless of batching.
        """
        schema = packets.drop("onward").schema
        column_names = schema.names[1:]

        def repack(chunk: pa.Table) -> pa.Table:
            bucket_offsets, *columns = unpack_columns(chunk, "onward", *column_names)
            bucket_ids = chunk["bucket"][
                0
            ].as_py() * self.per_hub + bucket_offsets.astype(np.int64)
            return pa.table(
                _pack_by_bucket(bucket_ids, dict(zip(column_names, columns)))
            )

        chunked = packets.withColumn("portion", spark_partition_id() % self.per_hub)
        return chunked.groupBy("bucket", "portion").applyInArrow(repack, schema)


def unpack_columns(packets: pa.Table, *column_names: str) -> list[np.ndarray]:
    """Flatten the named array columns to one value per entry."""
    return [np.asarray(pc.list_flatten(packets[name])) for name in column_names]


def _pack_by_bucket(
    bucket_ids: np.ndarray, columns: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Return one row per bucket, with its entries collected into one list per column."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    bucket_ids = bucket_ids[order]
    is_first = is_run_start(bucket_ids)
    counts = run_lengths(is_first)
    list_columns = {
        name: Ragged(values[order], counts).to_arrow()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket_ids[is_first], **list_columns})
