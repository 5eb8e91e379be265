"""Parquet table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None,
                mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a parquet table and return the table read back.

    By default an existing table at ``path`` is an error rather than replaced;
    jobs pass ``mode="overwrite"`` only for tables they own, such as their own
    versions, so re-running a step is idempotent.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_partitions(df: DataFrame, path: str, partition_by: list[str]) -> None:
    """Replace only the partitions present in ``df``, so re-running one slice is idempotent."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def read_written(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """The parquet table at ``path``, or an empty one where nothing has been written yet."""
    fs, target = _file_system(spark, path)
    return spark.read.schema(schema).parquet(path) if fs.exists(target) else spark.createDataFrame([], schema)


def written_batches(spark: SparkSession, path: str, name: str = "batch") -> list[int]:
    """Ids of the complete ``<name>=<id>`` folders under ``path``, in order."""
    fs, target = _file_system(spark, f"{path}/{name}=*/_SUCCESS")
    return sorted(int(done.getPath().getParent().getName().split("=")[1]) for done in fs.globStatus(target) or [])


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller wrote itself."""
    fs, target = _file_system(spark, path)
    fs.delete(target, True)
