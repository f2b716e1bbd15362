import pytest
from pyspark.sql.functions import spark_partition_id

from larder.sources.parquet import read_balanced


@pytest.fixture
def one_file(spark, tmp_path):
    path = f"{tmp_path}/with space"
    spark.range(5000, numPartitions=1).selectExpr("id % 4000 AS id").write.parquet(path)
    return path


def test_single_row_group_is_split_across_partitions(spark, one_file):
    if spark.sparkContext.defaultParallelism < 3:
        pytest.skip("one task keeps half of so few cores busy")
    df = read_balanced(spark, one_file, min_task_bytes=100)
    assert df.select(spark_partition_id()).distinct().count() > 2
    assert sorted(df.collect()) == sorted(spark.read.parquet(one_file).collect())


def test_small_table_is_not_rebalanced(spark, one_file):
    assert (
        read_balanced(spark, one_file).inputFiles()
        == spark.read.parquet(one_file).inputFiles()
    )


def test_table_with_many_files_is_not_rebalanced(spark, tmp_path):
    path = f"{tmp_path}/many"
    spark.range(5000).write.parquet(path)
    df = read_balanced(spark, path, min_task_bytes=1)
    assert sorted(df.inputFiles()) == sorted(spark.read.parquet(path).inputFiles())
