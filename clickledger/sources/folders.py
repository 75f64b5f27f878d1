"""Directory operations for any Hadoop-compatible file system."""

import copy
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_GENERATION = "generation"
_PUBLISHED = "_PUBLISHED"


class Folder:
    """A path wrapper for the file system operations that the DataFrame API lacks."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path, child._location = f"{self.path}/{name}", self._location.suffix(
            f"/{name}"
        )
        return child

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create an empty marker file in the directory."""
        self._files.createNewFile((self / name)._location)

    def write(self, name: str, content: bytes) -> str:
        """Write a new small file to the directory and return its path."""
        file = self / name
        stream = self._files.create(file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.path

    def partition_values(self, column: str) -> list[str]:
        """List the partition values of the immediate `column=value` subdirectories."""
        if not self.exists():
            return []
        prefix = f"{column}="
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Folder"]:
        """Create a randomly named subdirectory and delete it when the `with` block exits."""
        temp_dir = self / f"tmp-{uuid.uuid4().hex}"
        temp_dir.create()
        try:
            yield temp_dir
        finally:
            temp_dir._remove()

    def _remove(self) -> None:
        self._files.delete(self._location, True)


class Generations:
    """Numbered subdirectories, of which the latest published one is current.

    Data is written to a new generation and committed with a marker file once complete.
    Readers therefore never see a partial write, and an interrupted write causes no data loss.
    Supports one writer at a time.
    """

    def __init__(self, root: Folder):
        self.root = root
        self._made_here: list[Folder] = []

    def current(self) -> Folder | None:
        """Return the latest published generation, if any."""
        return next(self.published(), None)

    def published(self) -> Iterator[Folder]:
        """Iterate over the published generations, newest first."""
        folders = (
            self._numbered(number) for number in sorted(self._numbers(), reverse=True)
        )
        return (folder for folder in folders if (folder / _PUBLISHED).exists())

    def begin(self) -> Folder:
        """Create the next generation, which is not visible to readers until it is published."""
        generation = self._numbered(max(self._numbers(), default=0) + 1)
        generation.create()
        return generation

    def publish(self, generation: Folder) -> Folder:
        """Commit a generation created by `begin`, making it current."""
        generation.mark(_PUBLISHED)
        self._made_here.append(generation)
        return generation

    def start_empty(self) -> Folder:
        """Create and publish an empty generation."""
        return self.publish(self.begin())

    def prune_own(self, keep: int) -> None:
        """Delete all but the latest `keep` generations published by this instance.

        Generations from other runs are never deleted.
        """
        while len(self._made_here) > keep:
            self._made_here.pop(0)._remove()

    def _numbers(self) -> list[int]:
        return [int(value) for value in self.root.partition_values(_GENERATION)]

    def _numbered(self, number: int) -> Folder:
        return self.root / f"{_GENERATION}={number}"


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the path of the current generation under `path`, or `path` itself if there is none."""
    current = Generations(Folder(spark, path)).current()
    return current.path if current else str(path)
