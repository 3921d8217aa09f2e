"""Read Parquet tables stored under a common data directory."""

from pyspark.sql import DataFrame, SparkSession

# Spark's approximate minimum input split size, regardless of per-row processing cost.
BYTES_PER_SPLIT = 4 * 2**20
MIN_BYTES_PER_TASK = 64 * 2**10


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small table to increase parallelism for expensive per-row processing.

    A table that already has splits for more than half the cores is returned unchanged, so this
    never shuffles large inputs.
    """
    size_bytes = int(df._jdf.queryExecution().analyzed().stats().sizeInBytes())
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // MIN_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions)
        if num_partitions >= 2 * (size_bytes // BYTES_PER_SPLIT + 1)
        else df
    )
