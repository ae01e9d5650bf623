"""Directories whose entries are published atomically.

Like Spark's own streaming checkpoints, this requires a file system with atomic renames.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager
from dataclasses import dataclass
from itertools import count

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_CONCURRENT_CALLS = 32


@dataclass(frozen=True)
class Folder:
    """A directory on any Hadoop-compatible file system. The path need not exist yet."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def _resolve(self) -> tuple[JavaObject, JavaObject]:
        hadoop_path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        """Create the directory if the path does not exist."""
        fs, hadoop_path = self._resolve()
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)

    def size_bytes(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        fs, hadoop_path = self._resolve()
        return fs.getContentSummary(hadoop_path).getLength()

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted names of the entries that start with ``prefix``."""
        fs, pattern = (self / f"{prefix}*")._resolve()
        return sorted(
            entry.getPath().getName() for entry in fs.globStatus(pattern) or ()
        )

    @contextmanager
    def publishing(self, name: str) -> Iterator[Folder]:
        """Yield a hidden staging path and atomically rename it to ``name`` on success."""
        staging = self / f"_draft-{uuid.uuid4().hex}"
        target = self / name
        yield staging
        fs, hadoop_path = staging._resolve()
        if target.exists() or not fs.rename(hadoop_path, target._resolve()[1]):
            raise FileExistsError(
                f"cannot publish {target.path}; is another job writing there?"
            )

    def write_text(self, text: str) -> None:
        """Create a small text file at this path."""
        fs, hadoop_path = self._resolve()
        with closing(fs.create(hadoop_path, False)) as file:
            file.write(text.encode())

    def read_text(self) -> str:
        """Read the small text file at this path into memory."""
        fs, hadoop_path = self._resolve()
        with closing(fs.open(hadoop_path)) as file:
            return file.readAllBytes().decode()

    def date_in_part_order(self, after_ms: int) -> None:
        """Set increasing modification times on part files so streams read them in part order.

        The times start just after ``after_ms`` and are set concurrently.
        """
        # Sort numerically: part numbers are padded to only five digits, so string order can differ.
        part_names = sorted(
            self.names("part-"), key=lambda name: (int(name.split("-")[1]), name)
        )

        def set_mtime(name: str, mtime_ms: int) -> None:
            fs, hadoop_path = (self / name)._resolve()
            fs.setTimes(hadoop_path, mtime_ms, -1)

        with ThreadPoolExecutor(_CONCURRENT_CALLS) as pool:
            list(pool.map(set_mtime, part_names, count(after_ms + 1)))
        if part_names:
            fs, hadoop_path = (self / part_names[0])._resolve()
            if fs.getFileStatus(hadoop_path).getModificationTime() != after_ms + 1:
                raise OSError(
                    f"the file system of {self.path} cannot set modification times"
                )
        # Wait for the wall clock to pass the last assigned time so subsequent writes sort later.
        time.sleep(max(0.0, (after_ms + len(part_names) + 1) / 1000 - time.time()))
