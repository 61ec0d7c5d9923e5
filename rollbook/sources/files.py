"""Small-file operations on any file system Spark is configured to access."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        root = self._path_class(str(path))
        self._fs = root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path: str = self._fs.makeQualified(root).toString()

    @property
    def arrow_uri(self) -> str:
        """The directory's URI in a form that PyArrow file systems can resolve on any node."""
        return quote(re.sub(r"^s3[an]:", "s3:", self.path), safe="/:@")

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._child(name))

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, or the file size if the path is a file."""
        return self._fs.getContentSummary(self._child("")).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._fs.globStatus(self._child(pattern)) or ()
        return sorted(
            match.getPath().toString().removeprefix(f"{self.path}/")
            for match in matches
        )

    def make(self, name: str) -> None:
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._child(name), self._child(new_name)):
            raise OSError(f"Could not move {name} to {new_name} in {self.path}.")

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._fs.create(self._child(name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def claim(self, target_dir: str, file_name: str, text: str) -> bool:
        """Create ``target_dir`` containing one file, unless it exists. Only one concurrent caller gets ``True``.

        The file is written to a staging directory, which is then renamed. A rename never replaces a
        non-empty directory: the staging directory either stays in place or is moved inside the target.
        """
        staging_dir = f"_draft-{uuid.uuid4().hex}"
        self.write_text(f"{staging_dir}/{file_name}", text)
        if not self._fs.rename(self._child(staging_dir), self._child(target_dir)):
            orphaned_dir = staging_dir
        elif self.exists(f"{target_dir}/{staging_dir}"):
            orphaned_dir = f"{target_dir}/{staging_dir}"
        else:
            return True
        self._fs.delete(self._child(orphaned_dir), True)
        if not self.exists(target_dir):
            raise OSError(f"Could not create {target_dir} in {self.path}.")
        return False
