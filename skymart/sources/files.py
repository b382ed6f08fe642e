"""Small-file I/O and directory listings on the file system that Spark is configured to use."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. Names passed to its methods are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path_class(self.path).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def _at(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._system.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """List a subdirectory in sorted order, excluding hidden and marker files. Return ``[]`` if it is missing."""
        if not self.exists(name):
            return []
        entries = (
            status.getPath().getName()
            for status in self._system.listStatus(self._at(name))
        )
        return sorted(entry for entry in entries if not entry.startswith(("_", ".")))

    def make(self, name: str = "") -> None:
        self._system.mkdirs(self._at(name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f".{uuid4().hex}.draft"
        stream = self._system.create(self._at(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(temp_name, name)

    def publish(self, temp_name: str, name: str) -> None:
        """Rename a fully written file or subdirectory to its final name, which must not already exist."""
        if self.exists(name) or not self._system.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(
                f"{self.path}/{name} could not be created; has another writer taken the name?"
            )


def HadoopFolder(spark: SparkSession, uri: str) -> list[str]:
    """Read the column names from a Parquet file's footer without running a Spark job."""
    jvm = spark._jvm
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    path = getattr(jvm, "org.apache.hadoop.fs.Path")(getattr(jvm, "java.net.URI")(uri))
    input_file = getattr(
        jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
    ).fromPath(path, hadoop_conf)
    reader = getattr(jvm, "org.apache.parquet.hadoop.ParquetFileReader").open(
        input_file
    )
    try:
        return [
            column.getName()
            for column in reader.getFileMetaData().getSchema().getFields()
        ]
    finally:
        reader.close()
