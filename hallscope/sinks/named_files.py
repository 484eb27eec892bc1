"""Write files with exact names from the executors, which Spark's built-in writers do not support."""

import io
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from hashlib import sha256

from pyarrow import RecordBatch, fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, replace

from hallscope.storage import make_folder, write_noop

# Pickle this module by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters that are invalid in file names, mapped to their percent-encoding codes.
_ESCAPES = {"/": "2F", ":": "3A", "\\": "5C", "\0": "00"}
_MAX_NAME_BYTES = 255
_HASHED_NAME_PATTERN = r"long-[0-9a-f]{64}\.csv"
_BUFFER_BYTES = 1 << 18


def escape_name(name: Column) -> Column:
    """Percent-encode a string for use as a file name. A percent sign is escaped only where it is ambiguous."""
    name = regexp_replace(name, f"%(?=25|{'|'.join(_ESCAPES.values())})", "%25")
    for character, code in _ESCAPES.items():
        name = replace(name, lit(character), lit(f"%{code}"))
    return name


def unescape_name(name: Column) -> Column:
    """Decode a file name produced by :func:`escape_name`."""
    for character, code in _ESCAPES.items():
        name = replace(name, lit(f"%{code}"), lit(character))
    return replace(name, lit("%25"), lit("%"))


class SharedFolder:
    """PyArrow-based access to a folder on the cluster's file system, for use inside tasks."""

    def __init__(self, uri: str):
        self.filesystem, self.path = fs.FileSystem.from_uri(
            uri.replace("s3a://", "s3://", 1)
        )
        self._drafts = self.path

    def create(self) -> None:
        """Create the folder if it does not exist."""
        self.filesystem.create_dir(self.path)

    def relative(self, entry: fs.FileInfo) -> str:
        """Return an entry's path relative to this folder."""
        return entry.path.removeprefix(self.path).strip("/")

    def entries(
        self, subfolder: str = "", recursive: bool = False
    ) -> list[fs.FileInfo]:
        """List a subfolder's direct children, or all its files if ``recursive``, skipping paths Spark treats as hidden."""
        selector = fs.FileSelector(
            f"{self.path}/{subfolder}".rstrip("/"),
            allow_not_found=True,
            recursive=recursive,
        )
        candidates = (
            entry
            for entry in self.filesystem.get_file_info(selector)
            if entry.is_file or not recursive
        )
        return [
            entry
            for entry in candidates
            if not re.search("(^|/)[_.]", self.relative(entry))
        ]

    def size(self, name: str) -> int | None:
        """Return the file's size in bytes, or None if it does not exist."""
        return self.filesystem.get_file_info(f"{self.path}/{name}").size

    def open(self, name: str) -> io.BufferedReader:
        """Open the file for buffered reading."""
        return io.BufferedReader(
            self.filesystem.open_input_file(f"{self.path}/{name}"), _BUFFER_BYTES
        )

    def read(self, name: str) -> bytes | None:
        """Return the file's content, or None if it does not exist."""
        try:
            with self.filesystem.open_input_stream(
                f"{self.path}/{name}", compression=None
            ) as stream:
                return stream.readall()
        except FileNotFoundError:
            return None

    @contextmanager
    def drafting_apart(self) -> Iterator[None]:
        """Stage temporary files in a new hidden subfolder, avoiding contention between tasks writing to one folder."""
        staging_dir = f"{self.path}/.{uuid.uuid4().hex}"
        self.filesystem.create_dir(staging_dir)
        self._drafts = staging_dir
        try:
            yield
        finally:
            self._drafts = self.path
            self.filesystem.delete_dir(staging_dir)

    def draft(self, chunks: Iterable[bytes]) -> uuid.UUID:
        """Stream chunks to a hidden temporary file and return its ID for :meth:`publish` or :meth:`discard`."""
        draft_id = uuid.uuid4()
        with self.filesystem.open_output_stream(
            self._draft_path(draft_id), None, _BUFFER_BYTES
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        return draft_id

    def publish(self, draft_id: uuid.UUID, name: str) -> None:
        """Move a temporary file to its final name, so that readers never see a partial file."""
        self.filesystem.move(self._draft_path(draft_id), f"{self.path}/{name}")

    def discard(self, draft_id: uuid.UUID) -> None:
        """Delete a temporary file without publishing it."""
        self.filesystem.delete_file(self._draft_path(draft_id))

    def write(self, name: str, content: bytes) -> None:
        """Create or replace a file idempotently, so that task retries and reruns are safe.

        The file appears atomically and is left untouched if its content already matches. A name that
        exceeds the file system limit is hashed, and the original is stored in a hidden sidecar file.
        """
        if len(name.encode()) > _MAX_NAME_BYTES:
            original_name = name.encode()
            name = f"long-{sha256(name.encode()).hexdigest()}.csv"
            self.write(f"_{name}.name", original_name)
        if self.size(name) != len(content) or self.read(name) != content:
            self.publish(self.draft([content]), name)

    def full_name(self, path: str) -> str:
        """Return the original name of the file at a relative path, resolving hashed names via their sidecar."""
        folder, name = posixpath.split(path)
        original_name = (
            self.read(posixpath.join(folder, f"_{name}.name"))
            if re.fullmatch(_HASHED_NAME_PATTERN, name)
            else None
        )
        return original_name.decode() if original_name else name

    def _draft_path(self, draft_id: uuid.UUID) -> str:
        return f"{self._drafts}/.{draft_id.hex}"


def _write_batches(
    folder_uri: str, batches: Iterator[RecordBatch]
) -> Iterator[RecordBatch]:
    folder = SharedFolder(folder_uri)
    for batch in batches:
        with folder.drafting_apart():
            for name, body in zip(batch["name"].to_pylist(), batch["body"].to_pylist()):
                if body is not None:
                    folder.write(name, body)
        yield RecordBatch.from_pydict({"n_files": [batch.num_rows]})


def write_named_files(files: DataFrame, folder: str) -> None:
    """Write each row's ``body`` as UTF-8 to ``folder/<file_name>``. Rows with a null body are skipped."""
    write_partition = partial(_write_batches, make_folder(files.sparkSession, folder))
    escaped_files = files.select(
        escape_name(col("file_name")).alias("name"), col("body").cast("binary")
    )
    write_noop(escaped_files.mapInArrow(write_partition, "n_files BIGINT"))
