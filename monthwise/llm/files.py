"""Direct file I/O from tasks, for formats that Spark has no writer for.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits the rows
of one attempt per task to the directory's ``manifest``, and readers open only the files it lists.
Output from failed or speculative attempts is therefore never read, and no renames or deletes are needed.
"""

import posixpath
import string
import uuid
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

COMMIT_MARKER = "manifest/_SUCCESS"


def make_part_name() -> str:
    return f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"


def open_output_stream(uri: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(uri)
    filesystem.create_dir(posixpath.dirname(path))
    return filesystem.open_output_stream(path, compression=None, buffer_size=1 << 20)


def open_mapped(uri: str) -> pa.NativeFile:
    """Memory-map the file if its filesystem is locally mounted; otherwise open it for range reads."""
    filesystem, path = _resolve_uri(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path, escaping non-ASCII characters that Spark leaves in URIs but Arrow rejects."""
    return fs.FileSystem.from_uri(quote(uri, safe=string.punctuation))
