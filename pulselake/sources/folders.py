"""Directory operations on any Hadoop file system with atomic rename, which streaming checkpoints also require."""

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

# Archive directory for overwritten folders that this process did not create.
SUPERSEDED_DIR = "_superseded"
# Folders that this process created and may therefore delete, mapped to their listing at creation time.
_claimed_paths: dict[str, list[list[str]]] = {}


@dataclass(frozen=True)
class Folder:
    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> "Folder":
        parent_path, separator, _ = self.path.rstrip("/").rpartition("/")
        return Folder(self.spark, parent_path or separator or ".")

    def exists(self) -> bool:
        fs, hadoop_path = self._resolve()
        return fs.exists(hadoop_path)

    def create(self) -> None:
        fs, hadoop_path = self._resolve()
        fs.mkdirs(hadoop_path)

    def children(self, prefix: str = "") -> list["Folder"]:
        """List the entries whose names start with `prefix`, sorted by name."""
        return [self / name for (name,) in self.descendants(prefix)]

    def descendants(self, *prefixes: str) -> list[list[str]]:
        """Glob with one prefix per directory level and return each match as a list of relative path segments."""
        fs, pattern = (self / "/".join(f"{prefix}*" for prefix in prefixes))._resolve()
        if not (statuses := fs.globStatus(pattern)):
            return []
        # Fetch all paths as one "{path,path}" string; fetching them individually costs two Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        root = paths[0].toString().rsplit("/", len(prefixes))[0] + "/"
        return sorted(
            path.split("/")
            for path in listing[1:-1].removeprefix(root).split(f",{root}")
        )

    def publish(self, name: str, write_fn: Callable[[str], None]) -> "Folder":
        """Call `write_fn` on a hidden staging directory, then atomically rename it to `name`.

        Readers never see partial output, even if the write fails.
        """
        staging_dir = self / f"_pending-{uuid.uuid4().hex}"
        write_fn(staging_dir.path)
        return staging_dir.move_to(self / name)

    def rewrite(
        self, write_fn: Callable[[str], None], discard_own: bool = False
    ) -> "Folder":
        """Overwrite this folder with the output of `write_fn`, a Spark writer method.

        The previous output is archived in the sibling `SUPERSEDED_DIR`. A job that chose the path itself can set
        `discard_own` to delete output from its own run instead. Raises `FileExistsError` if the folder is not empty
        and has no `_SUCCESS` marker.
        """
        if self.children() and not (self / "_SUCCESS").exists():
            raise FileExistsError(
                f"{self.path} holds something other than an earlier export."
            )
        staging_dir = self.parent / f"_pending-{uuid.uuid4().hex}"
        write_fn(staging_dir.path)
        if self.exists() and not (discard_own and self.remove_if_own()):
            self.move_to(
                self.parent / SUPERSEDED_DIR / f"{self.name}-{uuid.uuid4().hex}"
            )
        return staging_dir.move_to(self).claim()

    def move_to(self, target: "Folder") -> "Folder":
        (fs, src_path), (_, dst_path) = self._resolve(), target._resolve()
        fs.mkdirs(dst_path.getParent())
        if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
            raise OSError(
                f"Could not publish {target.path}; is a second copy of this job running?"
            )
        return target

    def claim(self) -> "Folder":
        """Mark this newly created folder as owned by the current process and record its listing."""
        _claimed_paths[self.path] = self.descendants("")
        return self

    def remove_if_own(self) -> bool:
        """Delete the folder if this process owns it and its listing is unchanged. Return whether it was deleted."""
        fs, hadoop_path = self._resolve()
        return _claimed_paths.pop(self.path, None) == self.descendants(
            ""
        ) and fs.delete(hadoop_path, True)

    def _resolve(self):
        hadoop_path = self._java("org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
