"""Shuffle map tasks scan bounded input splits, and the session config is restored afterwards."""

import pytest
from pyspark.sql import functions as F

from ebbline import session
from ebbline.operators import products
from ebbline.sources.tables import write_table

SPLIT_SIZE_KEY = "spark.sql.files.maxPartitionBytes"
LINES_PER_FILE = 10


@pytest.fixture
def scanned_lines(spark, settings, tmp_path):
    """Factory for synthetic lines, one per customer, with the scan partition ID in `country`."""
    settings({"spark.sql.files.minPartitionNum": "1"})

    def make_lines(num_files):
        lines_df = spark.range(0, num_files * LINES_PER_FILE, 1, num_files).selectExpr(
            "string(id) AS invoice",
            "'10001' AS stock_code",
            "'MUG' AS description",
            "1L AS quantity",
            "make_timestamp_ntz(if(id = 0, 2025, 2023), 1, 1, 0, 0, 0) AS invoice_ts",
            "2.5D AS price",
            "id AS customer_id",
        )
        stored_df = write_table(lines_df, f"{tmp_path}/lines")
        return stored_df.withColumn("country", F.spark_partition_id().cast("string"))

    return make_lines


def assert_read_in_small_tasks(df, num_files):
    partition_sizes = [count for _, count in df.groupBy("country").count().collect()]
    # One customer is excluded because their first purchase is after the snapshot.
    assert sum(partition_sizes) == num_files * LINES_PER_FILE - 1
    assert max(partition_sizes) <= 4 * LINES_PER_FILE


@pytest.mark.parametrize(
    ("own", "limited"),
    [("1GB", 2**24), ("134217728b", 2**24), ("1m", 2**20), ("4096", 4096)],
)
def test_split_size_is_capped_and_restored_after_error(spark, settings, own, limited):
    settings({SPLIT_SIZE_KEY: own})
    with pytest.raises(OSError, match="disk full"), session.small_scans(spark):
        assert int(spark.conf.get(SPLIT_SIZE_KEY)) == limited
        raise OSError("disk full")
    assert spark.conf.get(SPLIT_SIZE_KEY) == own


def test_split_size_stays_capped_until_last_overlapping_context_exits(spark):
    first = session.small_scans(spark)
    second = session.small_scans(spark)
    first.__enter__()
    with second:
        first.__exit__(None, None, None)
        assert int(spark.conf.get(SPLIT_SIZE_KEY)) == session.SCAN_BYTES
    assert spark.conf.get(SPLIT_SIZE_KEY, None) is None
