"""Tests for the size limit on Arrow batches sent to Python workers."""

from modelyard.llm.batches import (
    BATCH_BYTES,
    BATCH_BYTES_SETTING,
    limit_arrow_batch_size,
    map_partitions,
)
from modelyard.runtime import configured


def test_limits_batch_size_without_truncating_long_texts(spark):
    limit_arrow_batch_size(spark)
    texts_df = spark.range(0, 300, 1, 1).selectExpr("repeat('x', 100000) AS text")
    sizes = map_partitions(
        texts_df,
        lambda batches: (([len(b)], [b.nbytes]) for b in batches),
        "n_rows int, n_bytes int",
    ).collect()
    assert sum(size.n_rows for size in sizes) == 300
    assert sum(size.n_bytes for size in sizes) >= 300 * 100_000
    assert max(size.n_bytes for size in sizes) < BATCH_BYTES + 2 * 100_000


def test_preserves_batch_limit_set_on_session(spark):
    with configured(spark, {BATCH_BYTES_SETTING: "1000"}):
        limit_arrow_batch_size(spark)
        assert spark.conf.get(BATCH_BYTES_SETTING) == "1000"
