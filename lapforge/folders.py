"""Path and folder utilities for any file system Spark is configured to use."""

from pyspark.sql import DataFrame, SparkSession


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path with its scheme, so that readers, writers and the catalog resolve it identically."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def as_uri(spark: SparkSession, path: str) -> str:
    """Return the qualified path as a percent-encoded URI, as expected by libraries other than Spark."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toUri().toASCIIString()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create the folder and its parents if they don't exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.mkdirs(hadoop_path)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Recursively delete a scratch folder created by this run."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    file_system.delete(hadoop_path, True)


def write_marked(rows: DataFrame, folder: str, **options: object) -> None:
    """Write Parquet to a new folder with a ``_SUCCESS`` marker, even if the cluster disables success markers."""
    rows.write.options(**options).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
    ).parquet(folder)


def list_completed_writes(spark: SparkSession, parent: str) -> list[str]:
    """Return the names of the folders in ``parent`` that have a ``_SUCCESS`` marker from :func:`write_marked`."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, parent)
    if not file_system.exists(hadoop_path):
        return []
    children = (
        status.getPath()
        for status in file_system.listStatus(hadoop_path)
        if status.isDirectory()
    )
    return [
        child.getName()
        for child in children
        if file_system.exists(child.suffix("/_SUCCESS"))
    ]


def _get_filesystem_and_path(spark: SparkSession, path: str) -> tuple:
    # PySpark has no wrapper for Hadoop's file system classes.
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
