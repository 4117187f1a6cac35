"""File utilities for any file system that Spark supports.

This is the only module that calls the JVM directly; PySpark has no wrapper for Hadoop's
``FileSystem``.
"""

import fnmatch
import json
import re
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")
_URI = re.compile(r"\w+:/")
_HIDDEN = re.compile(r"/[_.]")


def escape_glob(path: str) -> str:
    """Escape glob characters in a path, since Spark's readers treat every path as a pattern."""
    return _GLOB_CHARACTER.sub(r"\\\g<0>", path)


class Folder:
    """A folder on HDFS, an object store or a local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._to_path(self.path).getFileSystem(self._settings)
        self._uri = self._fs.makeQualified(self._entry("")).toString()
        self._made_here: set[str] = set()

    def path_of(self, name: str) -> str:
        """Resolve ``name`` against this folder. A full URI is returned unchanged."""
        return name if _URI.match(name) else f"{self.path}/{name}"

    def name_of(self, uri: str) -> str:
        """Make a Spark or Hadoop URI relative to this folder; the inverse of :meth:`path_of`."""
        return uri.removeprefix(f"{self.uri()}/")

    def uri(self) -> str:
        """Return the fully qualified URI, with scheme and authority, for use outside Spark."""
        return self._uri

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._entry(name))

    def create(self) -> None:
        self._fs.mkdirs(self._entry(""))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the folder's direct children that match a glob pattern."""
        statuses = self._fs.listStatus(self._entry("")) if self.exists() else ()
        return sorted(
            fnmatch.filter((status.getPath().getName() for status in statuses), pattern)
        )

    def size(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._entry(""))
        return summary.getFileCount(), summary.getLength()

    def data_files(self, name: str = "") -> dict[str, int]:
        """Map each file URI under ``name`` to its size in bytes, skipping files Spark hides."""
        root = self._fs.makeQualified(self._entry(name))
        sizes = {}
        prefix_length = len(root.toString())
        pending = [root] if self.exists(name) else []
        while pending:
            for status in self._fs.listStatus(pending.pop()):
                path = status.getPath()
                if _HIDDEN.search(uri := path.toString(), prefix_length):
                    continue
                if status.isDirectory():
                    pending.append(path)
                else:
                    sizes[uri] = status.getLen()
        return sizes

    def first_line(self, name: str) -> str | None:
        """Read the first non-blank line of a text file, decompressing it if needed."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        stream = self._fs.open(self._entry(name))
        try:
            if codec := codec_factory(self._settings).getCodec(self._entry(name)):
                stream = codec.createInputStream(stream)
            reader = getattr(self._jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            lines = iter(
                getattr(self._jvm, "java.io.BufferedReader")(reader).readLine, None
            )
            return next(
                (line.lstrip("\ufeff") for line in lines if line.strip("\ufeff ")), None
            )
        finally:
            stream.close()

    def move(self, name: str, new_name: str) -> None:
        if self.exists(new_name) or not self._fs.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise FileExistsError(
                f"cannot move {self.path_of(name)} to {self.path_of(new_name)}"
            )

    def read_json(self, name: str) -> Any:
        stream = self._fs.open(self._entry(name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Atomically create a small JSON file. Fails if it already exists."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._entry(temp_name), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def new_name(self, prefix: str) -> str:
        """Generate and register a unique subfolder name. Only such subfolders can be removed."""
        name = f"{prefix}-{uuid4().hex}"
        self._made_here.add(name)
        return name

    def owns(self, name: str) -> bool:
        """Return whether ``name`` is, or is inside, a subfolder registered by :meth:`new_name`."""
        return name.split("/")[0] in self._made_here and ".." not in name.split("/")

    def remove_own(self, name: str) -> None:
        self._fs.delete(self._own_entry(name), True)
        self._made_here.discard(name)

    def remove_own_at_exit(self, name: str) -> None:
        """Create the subfolder and mark it for deletion when the application exits."""
        self._fs.mkdirs(self._own_entry(name))
        self._fs.deleteOnExit(self._own_entry(name))

    def _entry(self, name: str):
        return self._to_path(self.path_of(name))

    def _own_entry(self, name: str):
        if not self.owns(name):
            raise PermissionError(f"{self.path_of(name)} was not made by this run")
        return self._entry(name)
