"""Path utilities for any file system that Spark supports."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from rainlane.functions.values import percent_decode

SUCCESS_MARKER = "_SUCCESS"

# Entries that Spark writes to a table folder: part files, partition folders and hidden metadata.
_TABLE_ENTRY_PATTERN = re.compile(r"part-|[_.]|\w+=")


def child(folder: str, *segments: str) -> str:
    """Join path segments onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *segments])


class Folder:
    """A folder accessed through the Hadoop FileSystem API. Methods take paths relative to its ``location``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._to_path = self._hadoop.Path
        self._files = self._to_path(str(path)).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.location = self._files.makeQualified(self._to_path(str(path))).toString()

    def has(self, name: str) -> bool:
        """Return whether a file or folder with this name exists."""
        return self._files.exists(self._path(name))

    def is_finished(self) -> bool:
        """Return whether the folder has a ``_SUCCESS`` marker from a completed write."""
        return self.has(SUCCESS_MARKER)

    def mark_finished(self) -> None:
        """Create the ``_SUCCESS`` marker to record a completed write."""
        self._files.create(self._path(SUCCESS_MARKER)).close()

    def require_table_or_nothing(self) -> None:
        """Raise ``FileExistsError`` if writing here would overwrite anything other than an existing table."""
        for name in () if self.is_finished() else self.matching("*"):
            if not _TABLE_ENTRY_PATTERN.match(name):
                raise FileExistsError(
                    f"{self.location} is not a table that Spark wrote: it holds {name}"
                )

    def matching(self, pattern: str, descending: bool = False) -> Iterator[str]:
        """Yield the relative paths that match a glob pattern, sorted by name."""
        escaped_root = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.location)
        statuses = (
            self._files.globStatus(self._to_path(child(escaped_root, pattern))) or ()
        )
        for status in reversed(statuses) if descending else statuses:
            yield "/".join(
                status.getPath().toString().split("/")[-1 - pattern.count("/") :]
            )

    def make(self, name: str) -> None:
        """Create a folder if it does not exist."""
        self._files.mkdirs(self._path(name))

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder. A file overwrites any existing file at ``target``."""
        if not self._files.rename(self._path(source), self._path(target)):
            options = self._spark.sparkContext._gateway.new_array(
                self._hadoop.Options.Rename, 1
            )
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            context.rename(self._path(source), self._path(target), options)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._files.open(self._path(name))) as file:
            return bytes(file.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write or overwrite a small file."""
        temp_path = posixpath.join(posixpath.dirname(name), f"_{uuid.uuid4().hex}")
        with closing(self._files.create(self._path(temp_path))) as file:
            file.write(text.encode())
        self.move(temp_path, name)

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Create a hidden temporary subfolder, yield its unique name and delete it on exit."""
        name = f"_temporary-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._path(name), True)

    def relative_path(self) -> Column:
        """Return a column with each row's relative source file path, for use in a scan of this folder."""
        depth = self._to_path(self.location).depth()
        root_pattern = rf"\A[^/]*(?://[^/]*)?(?:/[^/]+){{{depth}}}/"
        return percent_decode(F.regexp_replace("_metadata.file_path", root_pattern, ""))

    def _path(self, name: str):
        return self._to_path(child(self.location, name))
