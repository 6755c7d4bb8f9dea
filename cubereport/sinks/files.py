"""Hadoop FileSystem helpers used by the sinks (through the session's JVM gateway)."""

from __future__ import annotations

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


class FileSystem:
    """Thin access to the Hadoop file system holding a path."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._gateway = spark.sparkContext._gateway
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self.path(path).getFileSystem(self._conf)

    def path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def exists(self, p: str) -> bool:
        return bool(self._fs.exists(self.path(p)))

    def is_file(self, p: str) -> bool:
        path = self.path(p)
        return bool(self._fs.exists(path) and self._fs.getFileStatus(path).isFile())

    def mkdirs(self, p: str) -> None:
        self._fs.mkdirs(self.path(p))

    def list_files(self, folder: str, prefix: str = "part-") -> list[str]:
        """Data files of a folder written by Spark, in part-number order."""
        statuses = self._fs.listStatus(self.path(folder))
        names = sorted(
            str(s.getPath().toString()) for s in statuses
            if s.isFile() and s.getPath().getName().startswith(prefix)
        )
        return names

    def concat(self, target: str, header: str, parts: list[str], buffer: int = 1 << 20) -> None:
        """Write ``header`` then the bytes of every part, streamed, into ``target``."""
        io_utils = self._jvm.org.apache.hadoop.io.IOUtils
        out = self._fs.create(self.path(target), True)
        try:
            out.write(bytearray(header.encode("utf-8")))
            for part in parts:
                src = self._fs.open(self.path(part))
                try:
                    io_utils.copyBytes(src, out, buffer, False)
                finally:
                    src.close()
        finally:
            out.close()

    def starts_with(self, p: str, text: str) -> bool:
        """Whether a file begins with ``text``."""
        start = text.encode("utf-8")
        src = self._fs.open(self.path(p))
        try:
            return bytes(src.readNBytes(len(start))) == start
        finally:
            src.close()

    def append_all(self, first: str, rest: list[str]) -> bool:
        """Append files to the first one without copying them, where the file system can do so (HDFS)."""
        sources = self._gateway.new_array(self._jvm.org.apache.hadoop.fs.Path, len(rest))
        for k, part in enumerate(rest):
            sources[k] = self.path(part)
        try:
            self._fs.concat(self.path(first), sources)
        except UnsupportedOperationException:
            return False
        return True

    def replace(self, src: str, dst: str) -> None:
        """Rename ``src`` onto ``dst``, replacing an existing file in one step."""
        fs_pkg = self._jvm.org.apache.hadoop.fs
        rename_opt = getattr(fs_pkg, "Options$Rename")
        fc = fs_pkg.FileContext.getFileContext(self._fs.getUri(), self._conf)
        opts = self._gateway.new_array(rename_opt, 1)
        opts[0] = rename_opt.OVERWRITE
        fc.rename(self.path(src), self.path(dst), opts)

    def delete_own(self, p: str) -> None:
        """Remove a folder this job created itself (its staging area)."""
        self._fs.delete(self.path(p), True)
