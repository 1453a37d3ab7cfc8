"""Small file-system helpers over Hadoop's FileSystem API, so the same code
works on local disks, HDFS and object stores configured for Spark."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _resolve(self, path: str):
        p = self._jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(self._conf), p

    def exists(self, path: str) -> bool:
        fs, p = self._resolve(path)
        return bool(fs.exists(p))

    def mkdirs(self, path: str) -> None:
        fs, p = self._resolve(path)
        fs.mkdirs(p)

    def list_names(self, path: str) -> list[str]:
        fs, p = self._resolve(path)
        if not fs.exists(p):
            return []
        return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))

    def read_text(self, path: str) -> str:
        fs, p = self._resolve(path)
        stream = fs.open(p)
        try:
            return str(self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def write_text_atomic(self, path: str, text: str) -> bool:
        """Write ``text`` to ``path`` unless that exists; False if it does.

        The text is first written to a hidden file of its own, then given its name in
        one step that fails if another writer was faster: a hard link on local disks,
        elsewhere a rename, which HDFS refuses where the target exists.
        """
        fs, p = self._resolve(path)
        if fs.exists(p):
            return False
        parent = p.getParent()
        fs.mkdirs(parent)
        tmp = self._jvm.org.apache.hadoop.fs.Path(parent, f".{p.getName()}.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.getUri().getScheme() != "file":
            published = bool(fs.rename(tmp, p))
            if not published:
                fs.delete(tmp, False)
            return published
        try:
            os.link(tmp.toUri().getPath(), p.toUri().getPath())
            return True
        except FileExistsError:
            return False
        finally:
            fs.delete(tmp, False)

    def write_text(self, path: str, text: str) -> None:
        if not self.write_text_atomic(path, text):
            raise RuntimeError(f"could not publish {path}: it exists already")
