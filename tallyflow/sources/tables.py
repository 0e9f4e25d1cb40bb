"""Load the parquet tables by name, as batches or as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


MICRO_BATCH = 256 << 30  # bytes


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of the data folder as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None,
                 max_bytes_per_trigger: int = MICRO_BATCH) -> DataFrame:
    """A table of the data folder as a streaming DataFrame.

    A micro-batch takes ``max_files_per_trigger`` files or, without that,
    about ``max_bytes_per_trigger``; the rest follows in later micro-batches.

    A table stored as a folder of parquet parts is streamed file by file; a
    table stored as one parquet file is streamed from its parent folder with a
    file-name filter, since a file stream needs a folder to watch.
    """
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
