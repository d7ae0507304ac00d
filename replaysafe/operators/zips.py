"""Zip archives held in memory, their members read as streams."""

from __future__ import annotations

import io
import zipfile
import zlib

#: Archives from this size on are read where they are.
LARGE_BYTES = 1 << 20

#: What a damaged archive or entry can raise.
UNREADABLE = (zipfile.BadZipFile, zipfile.LargeZipFile, NotImplementedError, RuntimeError, OSError, EOFError, zlib.error)


def entry_name(info: zipfile.ZipInfo) -> str:
    """The entry name as stored: UTF-8 when the archive says so or when the
    raw bytes decode as UTF-8, else as Python's zip reader decoded it."""
    name = info.orig_filename
    if info.flag_bits & 0x800:
        return name
    try:
        return name.encode("cp437").decode("utf-8")
    except (UnicodeEncodeError, UnicodeDecodeError):
        return name


def _stream(blob):
    """``blob`` (bytes or an Arrow buffer) as a file; a large one is not copied."""
    if len(blob) < LARGE_BYTES:
        return io.BytesIO(blob)
    import pyarrow as pa

    return pa.BufferReader(blob)


class Archive:
    """The entries of a zip archive in order; ``last`` has the last entry of each name."""

    def __init__(self, blob):
        self.zip = zipfile.ZipFile(_stream(blob))
        self.entries = [(entry_name(i), i) for i in self.zip.infolist()]
        self.last = dict(self.entries)

    def open(self, name: str):
        """The bytes of the last entry called ``name``, as a stream."""
        return self.zip.open(self.last[name])


def open_archive(blob) -> Archive:
    """Raises one of UNREADABLE, or ValueError, for bytes that are no archive."""
    return Archive(b"" if blob is None else blob)
