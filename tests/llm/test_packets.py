import numpy as np
import pyarrow as pa
import pytest

from lapforge.llm.arrays import mix64
from lapforge.llm.near_duplicates import near_duplicate_classes
from lapforge.llm.packets import MAX_DIRECT_BUCKETS, Buckets, unpack_columns
from lapforge.llm.repeated_lines import drop_repeated_lines
from tests.comparing import collect_tuples


@pytest.mark.parametrize("buckets", [Buckets(50), Buckets(50, per_hub=7)])
def test_routes_each_entry_to_its_bucket_exactly_once(spark, buckets):
    def pack_batches(batches):
        for batch in batches:
            numbers = np.asarray(batch["id"])
            yield buckets.pack(
                buckets.of(mix64(numbers)), number=numbers, is_odd=numbers % 2 == 1
            )

    def unpack_bucket(packets: pa.Table) -> pa.Table:
        numbers, is_odd = unpack_columns(packets, "number", "is_odd")
        return pa.table(
            {
                "number": numbers,
                "is_odd": is_odd,
                "bucket": pa.repeat(packets["bucket"][0], len(numbers)),
            }
        )

    packets_df = spark.range(3000, numPartitions=9).mapInArrow(
        pack_batches, buckets.layout(number="long", is_odd="boolean")
    )
    result_df = buckets.deliver(packets_df).applyInArrow(
        unpack_bucket, "number long, is_odd boolean, bucket long"
    )
    bucket_ids = buckets.of(mix64(np.arange(3000))).tolist()
    assert collect_tuples(result_df) == [
        (number, number % 2 == 1, bucket) for number, bucket in enumerate(bucket_ids)
    ]


@pytest.mark.parametrize("entries", [10**6, 10**9, 10**11, 10**13])
def test_packets_batch_many_entries_regardless_of_corpus_size(spark, entries):
    buckets = Buckets.for_entries(spark, entries)
    shingles = mix64(np.arange(170_000))
    assert (
        len(buckets.pack(buckets.of(shingles), shingle=shingles)) < len(shingles) / 50
    )


@pytest.mark.parametrize("operator", [near_duplicate_classes, drop_repeated_lines])
def test_hub_routing_matches_direct_shuffle(corpus, configure, operator):
    direct_result = collect_tuples(operator(corpus))
    configure({MAX_DIRECT_BUCKETS: 0})
    assert collect_tuples(operator(corpus)) == direct_result
