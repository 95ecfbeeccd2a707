"""File system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_replace


def _get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def _to_scala_seq(spark: SparkSession, array: JavaObject) -> JavaObject:
    return spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(array)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at the path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_directory(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, directory)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate the paths in the JVM so that a single Py4J call fetches them all.
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        fs.listStatus(hadoop_path)
    )
    return sorted(
        path.rpartition("/")[2]
        for path in _to_scala_seq(spark, paths).mkString("\0").split("\0")
        if path
    )


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not already exist."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a directory and return a cleanup function that deletes it.

    Raises ``FileExistsError`` if the path exists, so a pre-existing directory is never deleted.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


@contextmanager
def own_folder(spark: SparkSession, path: str) -> Iterator[None]:
    """Create a temporary directory with :func:`create_directory` and delete it when the context exits."""
    cleanup = create_directory(spark, path)
    try:
        yield
    finally:
        cleanup()


def qualify_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """Return fully qualified paths in the format a scan reports in ``_metadata.file_path``."""
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    qualified = (
        path.getFileSystem(hadoop_conf).makeQualified(path)
        for path in map(path_class, paths)
    )
    return [path_class(path.toString()).toUri().toString() for path in qualified]


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_name`` of every input file of a scan, including empty files, in ``_metadata.file_path`` format.

    The result is built from the scan's file listing in the JVM, so no file names are transferred to Python.
    """
    spark = df.sparkSession
    file_names = _to_scala_seq(spark, df._jdf.inputFiles())
    files_ds = spark._jsparkSession.createDataset(
        file_names, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(files_ds.toDF(), spark).select(
        regexp_replace("value", r"^(\w+):///", "$1:/").alias("file_name")
    )


def is_plain_parquet_scan(df: DataFrame) -> bool:
    """Return whether the DataFrame is an untransformed Parquet scan that reads each file exactly once."""
    plan = df._jdf.queryExecution().analyzed()
    if plan.nodeName() != "LogicalRelation" or plan.relation().toString() != "parquet":
        return False
    files = _to_scala_seq(df.sparkSession, plan.relation().inputFiles())
    return files.distinct().size() == files.size()
