"""Write named text files from a DataFrame, many into one folder, each whole or not at all."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


class NamedTextWriter(DataSourceArrowWriter):
    """Writes rows (name, line) to the file ``name``, in the order in which they come.

    A task writes to a folder of its own and moves its files to a common one when all
    are complete.  A task that runs again makes files of the same names, so none is ever
    doubled or cut.  The common folder gets its final name when all tasks are done.
    """

    def __init__(self, options: dict[str, str]):
        self.folder = options["path"]
        self.run = uuid.uuid4().hex

    def _places(self) -> tuple[fs.FileSystem, str, str, str]:
        """The file system, the final folder, that of this run and, in it, the common one."""
        system, root = fs.FileSystem.from_uri(self.folder)
        root = root.rstrip("/")
        own = posixpath.join(posixpath.dirname(root), f"_{posixpath.basename(root)}-{self.run}")
        return system, root, own, posixpath.join(own, "complete")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, _, own, complete = self._places()
        own = posixpath.join(own, str(TaskContext.get().taskAttemptId()))
        system.create_dir(own)
        system.create_dir(complete)
        names, out = [], None
        try:
            for batch in iterator:
                for name, line in zip(batch["name"].to_pylist(), batch["line"].to_pylist()):
                    if not names or name != names[-1]:
                        if out:
                            out.close()
                        out = system.open_output_stream(posixpath.join(own, name), compression=None)
                        names.append(name)
                    out.write(line.encode("utf-8"))
                    out.write(b"\n")
        finally:
            if out:
                out.close()
        for name in names:
            self._put(system, posixpath.join(own, name), posixpath.join(complete, name))
        return WriterCommitMessage()

    @staticmethod
    def _put(system: fs.FileSystem, source: str, target: str) -> None:
        try:
            system.move(source, target)
        except OSError:
            # some file systems don't replace files: then an earlier run of the task has put the same one there
            if system.get_file_info(target).type == fs.FileType.NotFound:
                raise

    def commit(self, messages: list[WriterCommitMessage | None]) -> None:
        system, root, own, complete = self._places()
        system.create_dir(complete)
        system.move(complete, root)
        system.delete_dir(own)

    def abort(self, messages: list[WriterCommitMessage | None]) -> None:
        system, _, own, _ = self._places()
        if system.get_file_info(own).type != fs.FileType.NotFound:
            system.delete_dir(own)


class NamedTextFiles(DataSource):
    """The data source ``named_text``, for writing only."""

    @classmethod
    def name(cls) -> str:
        return "named_text"

    def writer(self, schema, overwrite: bool) -> NamedTextWriter:
        return NamedTextWriter(self.options)


def write_text_files(lines: DataFrame, folder: str) -> None:
    """Write ``lines`` (name, line) as text files to a new ``folder``.

    All rows of a file must follow each other in one partition.  ``folder`` is a local
    or shared path or a URI that pyarrow opens.  It appears with all its files when the
    job succeeds, and not at all when it fails.
    """
    lines.sparkSession.dataSource.register(NamedTextFiles)
    lines.select("name", "line").write.format("named_text").mode("append").save(folder)
