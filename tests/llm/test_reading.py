"""Tests for the table reader used by the built-in queries."""

from pyspark.sql.functions import spark_partition_id

from quotelake.llm.queries import read_table_parallel
from tests.support import settings, collect_sorted_rows


def test_repartitions_small_file_and_skips_shuffle_for_large_file(spark, tmp_path):
    source_df = spark.range(5_000, numPartitions=1)
    source_df.write.parquet(str(tmp_path / "documents.parquet"))

    repartitioned_df = read_table_parallel(spark, str(tmp_path), "documents")
    assert collect_sorted_rows(repartitioned_df) == collect_sorted_rows(source_df)
    assert (
        len(set(collect_sorted_rows(repartitioned_df.select(spark_partition_id()))))
        == spark.sparkContext.defaultParallelism
    )

    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4096"}):
        plan = (
            read_table_parallel(spark, str(tmp_path), "documents")
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    assert "Exchange" not in plan
