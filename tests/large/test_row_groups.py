from pyspark.sql.functions import col, sha2

from spendcells.operators.task_sizes import small_scans
from spendcells.sources.table import save
from tests.helpers import largest_partition_fraction


def test_single_file_is_read_as_multiple_partitions(spark, tmp_path):
    hashes_df = spark.range(0, 700_000, 1, 1).select(
        sha2(col("id").cast("string"), 512).alias("digest")
    )
    saved_df = save(hashes_df, str(tmp_path / "hashes"))
    assert len(saved_df.inputFiles()) == 1
    with small_scans(spark):
        assert largest_partition_fraction(saved_df) < 0.5
