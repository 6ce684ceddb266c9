"""File utilities for any file system accessible through the cluster's Hadoop client."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wardline.feeds import NAME_DIGEST

SUCCESS_MARKER = "_SUCCESS"

# Options for every Parquet write. Restarts rely on the _SUCCESS marker, and source dates may
# predate the Gregorian calendar.
WRITE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "true",
    "datetimeRebaseMode": "CORRECTED",
}


def write_options(df: DataFrame) -> dict[str, str]:
    """Return `WRITE_OPTIONS`, adding zstd if `df` has name digests, which Snappy cannot compress.

    Other data uses the session's codec, as zstd can compress it enough to distort size estimates.
    """
    codec_options = {"compression": "zstd"} if NAME_DIGEST in df.columns else {}
    return {**WRITE_OPTIONS, **codec_options}


@dataclass(frozen=True)
class Location:
    """A file or directory identified by a path or URI."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rsplit("/", 1)[-1]

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def absolute(self) -> str:
        """The fully qualified path, including the file system's scheme and authority."""
        return self._file_system.makeQualified(self._path).toString()

    @property
    def uri_path(self) -> str:
        """The absolute path, URI-encoded to match the input file paths that Spark reports."""
        return self._file_system.makeQualified(self._path).toUri().getRawPath()

    def exists(self) -> bool:
        return self._file_system.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether this path, treated as a glob pattern, matches any file or directory."""
        return bool(self._file_system.globStatus(self._path))

    def is_complete(self) -> bool:
        """Return whether this directory has the `_SUCCESS` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def children(self) -> list[Location]:
        """Return this directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._path)
        return [
            self / name
            for name in sorted(entry.getPath().getName() for entry in entries)
        ]

    def make_folder(self) -> None:
        self._file_system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._file_system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create a small text file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.path}.{uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._file_system.rename(temp_file._path, self._path):
            raise FileExistsError(self.path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Return a location for a uniquely named subdirectory."""
        return OwnedFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)


class OwnedFolder(Location):
    """A directory allocated by this run through `new_folder`. Only these can be deleted."""

    def remove(self) -> None:
        # Delete the _SUCCESS marker first so that a partially deleted directory never looks complete.
        self._file_system.delete((self / SUCCESS_MARKER)._path, False)
        self._file_system.delete(self._path, True)
