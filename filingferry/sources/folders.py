"""Lightweight file operations through the Hadoop FileSystem API, using Spark's credentials."""

import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark's readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Folder:
    """A folder on any file system that Spark can read. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._path_class = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._path_class(str(path))
        self._files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._root = self._files.makeQualified(root)
        self.uri: str = self._root.toString()

    def _resolve(self, name: str):
        return self._path_class(self._root, name) if name else self._root

    def exists(self, name: str = "") -> bool:
        """Return whether the folder itself, or the named entry in it, exists."""
        return self._files.exists(self._resolve(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names of the folder or one of its subfolders."""
        if not self.exists(subfolder):
            return []
        # Concatenate the paths in the JVM, because each Py4J call is slow.
        jvm = self._context._jvm
        statuses = self._files.listStatus(self._resolve(subfolder))
        paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        joined_paths = jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def read_text(self, name: str) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._resolve(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        target = self._resolve(name)
        temp_path = self._path_class(target.getParent(), f"_{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(f"{target.toString()} was created by another writer")

    def publish(self, temp_path: str, name: str) -> None:
        """Atomically move ``temp_path`` to ``name`` in this folder, replacing any existing file."""
        source = self._path_class(temp_path)
        target = self._resolve(name)
        # On the local file system, a plain rename overwrites the target and is much faster.
        if self.uri.startswith("file:") and self._files.rename(source, target):
            return
        hadoop = self._context._jvm.org.apache.hadoop.fs
        options = self._context._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        file_context = hadoop.FileContext.getFileContext(
            self._root.toUri(), self._files.getConf()
        )
        file_context.rename(source, target, options)

    @contextmanager
    def temporary_subfolder(self, prefix: str) -> Iterator[str]:
        """Create a uniquely named subfolder, yield its URI and delete it on exit."""
        temp_dir = self._resolve(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(temp_dir)
        try:
            yield temp_dir.toString()
        finally:
            self._files.delete(temp_dir, True)
