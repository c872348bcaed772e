"""Access to the stored crawl tables (one Parquet dataset per table)."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from a folder holding `<name>.parquet` datasets."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether `path` is a folder, on any Hadoop-supported file system."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def finished_outputs(spark: SparkSession, pattern: str) -> list[str]:
    """The folders matching a pattern that a write job has finished, in name order."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{pattern}/_SUCCESS")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
    return sorted(str(f.getPath().getParent()) for f in found or [])


def table_stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, dict[str, str]]:
    """Path and options that replay table `name` through the file stream source.

    A table stored as a folder of part files is streamed as that folder; a
    table stored as one file is streamed from its parent folder, filtered to
    that file name (the file source only watches folders).
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    if is_directory(spark, path):
        return path, {}
    return tables_dir, {"pathGlobFilter": f"{name}.parquet"}
