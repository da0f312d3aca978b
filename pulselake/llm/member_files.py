"""Files of separately gzipped members, which tasks write and read by byte range on any file system of PyArrow."""

import gzip
import math
import uuid
from collections.abc import Iterable, Iterator
from contextlib import ExitStack
from itertools import chain
from typing import NamedTuple

import xxhash
from pyarrow import fs
from pyspark import TaskContext

_GZIP_LEVEL = 6


class MemberLocation(NamedTuple):
    file: str
    offset: int
    length: int


LOCATION_SCHEMA = "struct<file: string, offset: long, length: long>"


def write_members[T](
    folder: str,
    suffix: str,
    members: Iterable[tuple[T, bytes]],
    file_bytes: float = math.inf,
) -> Iterator[tuple[T, MemberLocation]]:
    """Write (tag, content) pairs into files of about `file_bytes`, and yield where each tag's content is.

    A file appears only when it is whole, named after its content. So a retried task either writes the same file
    again or another one, and never changes bytes to which an earlier attempt has pointed.
    """
    files, root = _resolve(folder)
    members = iter(members)
    for first in members:
        files.create_dir(root)
        pending, digest, written, offset = (
            f"{root}/_pending-{uuid.uuid4().hex}",
            xxhash.xxh3_128(),
            [],
            0,
        )
        with files.open_output_stream(
            pending, compression=None, buffer_size=1 << 20
        ) as output:
            for tag, content in chain([first], members):
                member = gzip.compress(content, _GZIP_LEVEL, mtime=0)
                output.write(member)
                digest.update(member)
                written.append((tag, offset, len(member)))
                offset += len(member)
                if offset >= file_bytes:
                    break
        name = f"{TaskContext.get().partitionId():06d}-{digest.hexdigest()}{suffix}"
        files.move(pending, f"{root}/{name}")
        yield from (
            (tag, MemberLocation(name, start, length)) for tag, start, length in written
        )


class MemberReader(ExitStack):
    """Range reads in the files of one folder. The file last read stays open."""

    def __init__(self, folder: str):
        super().__init__()
        self._files, self._root = _resolve(folder)
        self._name = self._input = None

    def read(self, place: MemberLocation) -> bytes:
        if place.file != self._name:
            self.close()
            self._input = self.enter_context(
                self._files.open_input_file(f"{self._root}/{place.file}")
            )
            self._name = place.file
        return gzip.decompress(self._input.read_at(place.length, place.offset))


def _resolve(folder: str) -> tuple[fs.FileSystem, str]:
    # Hadoop and PyArrow have different scheme names for S3.
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
