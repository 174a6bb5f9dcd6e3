"""File utilities for any Hadoop-compatible file system."""

from pyspark.sql import DataFrame, SparkSession


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file, including the empty files that the scan skips.

    Spark already has this list from planning the scan. It is parallelized in the JVM and never loaded into Python.
    """
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    files = jvm.scala.Predef.genericWrapArray(df._jdf.inputFiles()).toVector()
    uri_rdd = spark._jsc.sc().parallelize(
        files, spark.sparkContext.defaultParallelism, jvm.scala.reflect.ClassTag.Any()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        uri_rdd, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically by writing a temporary file and renaming it."""
        stream = self._files.create(self._path(f"{path}.draft"), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(f"{path}.draft", path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory, failing if the target already exists."""
        self._files.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._files.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not create {target}")
