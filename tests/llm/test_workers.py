"""Test that Python workers receive untruncated texts in size-bounded Arrow batches."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.functions import arrow_udf, col, rpad

from marketlens.llm.workers import (
    BATCH_BYTES_SETTING,
    CHUNK_BYTES,
    map_texts,
    prepare_workers,
)
from marketlens.session import configured
from tests.support import collect_sorted


def texts(spark, num_rows: int, text_length: int):
    return spark.range(num_rows, numPartitions=1).select(
        rpad(col("id").cast("string"), text_length, "x").alias("text")
    )


def test_map_in_arrow_batches_do_not_exceed_chunk_size(spark):
    def measure_batches(batches):
        return (
            pa.record_batch({"size": [batch.nbytes], "texts": [len(batch)]})
            for batch in batches
        )

    prepare_workers(spark)
    sizes, counts = zip(
        *collect_sorted(
            texts(spark, 2000, 10_000).mapInArrow(
                measure_batches, "size long, texts long"
            )
        )
    )
    assert max(sizes) <= CHUNK_BYTES and sum(counts) == 2000


def test_arrow_udf_batches_do_not_exceed_chunk_size(spark):
    prepare_workers(spark)
    batch_bytes_col = arrow_udf(
        lambda batch: pa.array([batch.nbytes] * len(batch)), "bigint"
    )("text")
    sizes = [
        size for (size,) in texts(spark, 2000, 10_000).select(batch_bytes_col).collect()
    ]
    assert max(sizes) <= CHUNK_BYTES and len(sizes) == 2000


def test_text_exceeding_batch_size_is_not_split(spark):
    length_col = map_texts(pc.binary_length, "text", "int")
    assert (
        texts(spark, 2, 3 * CHUNK_BYTES).select(length_col).collect()
        == [(3 * CHUNK_BYTES,)] * 2
    )


def test_preserves_explicitly_configured_batch_size(spark):
    with configured(spark, {BATCH_BYTES_SETTING: "16m"}):
        prepare_workers(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "16m"
