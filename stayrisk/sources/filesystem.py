"""File operations missing from the DataFrame API, for any Hadoop-compatible file system."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from stayrisk.runtime import generate_unique_name

OWNERSHIP_MARKER = "_STAYRISK"

# Spark's readers ignore files whose names start with one of these prefixes.
HIDDEN_PREFIXES = ("_", ".")


def split_path(path: str) -> tuple[str, str]:
    """Split a path into its parent directory and base name."""
    parent_dir, separator, name = path.rstrip("/").rpartition("/")
    return parent_dir or separator or ".", name


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so the path matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """A wrapper around the Hadoop file system for a given directory."""

    def __init__(self, spark: SparkSession, base_dir: str) -> None:
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._folder = base_dir
        fs = self._path(base_dir).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        # The checksummed local file system does not support concat and leaves .crc files behind.
        is_local = fs.getUri().getScheme() == "file"
        self._system = fs.getRawFileSystem() if is_local else fs

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def has_content(self, path: str) -> bool:
        """Return whether the file or directory exists and contains at least one byte."""
        return self._system.exists(self._path(path)) and self.size(path) > 0

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def find(self, directory: str, pattern: str) -> list[str]:
        """Return the sorted paths under `directory` that match a glob pattern."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(directory)}/{pattern}"))
            or []
        )
        return sorted(status.getPath().toString() for status in statuses)

    def write_text(self, path: str, text: str) -> None:
        """Create a small text file, such as a header."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def can_concatenate(self) -> bool:
        """Return whether native concat is supported, as on HDFS, which relinks file blocks."""
        capability = "fs.capability.paths.concat"
        return self._system.hasPathCapability(self._path(self._folder), capability)

    def concatenate(self, parts: Sequence[str], path: str) -> None:
        """Concatenate part files into a new file in the same directory."""
        sources = self._gateway.new_array(self._path, len(parts))
        for index, part in enumerate(parts):
            sources[index] = self._path(part)
        self.write_text(path, "")
        self._system.concat(self._path(path), sources)

    def check_replaceable(self, path: str) -> None:
        """Raise `FileExistsError` if `path` is a directory that `publish` did not create."""
        if self._system.isDirectory(self._path(path)) and not self.find(
            path, OWNERSHIP_MARKER
        ):
            raise FileExistsError(
                f"{path} is a folder; move it away or choose another name"
            )

    def publish(self, source: str, destination: str) -> None:
        """Rename a completed file or directory to its final destination.

        An existing file is replaced atomically. A previously published directory is archived in
        the sibling `_replaced` directory. Any other existing directory raises `FileExistsError`.
        """
        self.check_replaceable(destination)
        if self._system.isDirectory(self._path(source)):
            self.write_text(f"{source}/{OWNERSHIP_MARKER}", "")
        if self._system.isDirectory(self._path(destination)):
            parent_dir, name = split_path(destination)
            self._system.mkdirs(self._path(f"{parent_dir}/_replaced"))
            self._rename(
                destination, f"{parent_dir}/_replaced/{generate_unique_name(name)}"
            )
        self._rename(source, destination)

    def _rename(self, source: str, destination: str) -> None:
        rename_enum = getattr(self._hadoop, "Options$Rename")
        options = self._gateway.new_array(rename_enum, 1)
        options[0] = rename_enum.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._system.getUri(), self._system.getConf()
        )
        context.rename(self._path(source), self._path(destination), options)

    @contextmanager
    def staging_folder(self) -> Iterator[str]:
        """Yield a new hidden staging directory and delete it on exit."""
        staging_dir = f"{self._folder}/{generate_unique_name('_staging')}"
        self._system.mkdirs(self._path(staging_dir))
        try:
            yield staging_dir
        finally:
            self._system.delete(self._path(staging_dir), True)
