"""Directory operations and scratch space on the cluster's shared file system.

Data written through a ``Scratch`` context is deleted when the context exits. Any other data under a
``new_folder`` path is deleted when the Spark application ends.
"""

import copy
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from roompulse.session import is_single_machine

_DROP_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a single-machine session may go without one."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not is_single_machine(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="roompulse-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique temporary path in the shared directory. It is deleted when the application ends."""
    temp_dir = Folder(spark, shared_folder(spark)) / uuid.uuid4().hex
    temp_dir.create()
    temp_dir.delete_on_exit()
    return (temp_dir / purpose).path


def saved(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory to truncate its lineage and survive executor loss."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet: slower to write than ``saved``, but far smaller and allows column pruning."""
    return _write_and_read_back(df, new_folder(df.sparkSession, "saved"))


def _write_and_read_back(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for a computation's intermediate tables, which are deleted on exit.

    Later steps read these tables and never reuse earlier shuffle output, so shuffle file cleanup after each
    query is enabled inside the block, unless the session already configures that setting.
    """

    def __init__(self, spark: SparkSession):
        self._settings = spark.conf
        self._folder = Folder(spark, new_folder(spark, "scratch"))

    def __enter__(self) -> "Scratch":
        self._borrowed = self._settings.get(_DROP_SHUFFLE_FILES, None) is None
        if self._borrowed:
            self._settings.set(_DROP_SHUFFLE_FILES, "true")
        return self

    def __exit__(self, *_) -> None:
        if self._borrowed:
            self._settings.unset(_DROP_SHUFFLE_FILES)
        self._folder.delete()

    def table(self, df: DataFrame) -> DataFrame:
        """Like ``materialize_as_parquet``, but the result is only readable until the block exits."""
        return _write_and_read_back(df, (self._folder / uuid.uuid4().hex).path)


class Folder:
    """Hadoop FileSystem wrapper for the file operations that Spark's readers and writers do not cover."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._to_location = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def _location(self):
        return self._to_location(self.path)

    def __truediv__(self, name: str) -> "Folder":
        child = copy.copy(self)
        child.path = f"{self.path}/{name}"
        return child

    def is_local(self) -> bool:
        """Return whether the directory is on a local disk or mount rather than in distributed storage."""
        return self._files.getUri().getScheme() == "file"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def is_file(self) -> bool:
        return self._files.isFile(self._location)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's direct children, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._location)
        )

    def below(self, depth: int, name: str) -> list["Folder"]:
        """Find entries matching ``name`` under exactly ``depth`` levels of subdirectories."""
        escaped_path = re.sub(r"[][\\*?{}]", r"\\\g<0>", self.path)
        matches = (
            self._files.globStatus(
                self._to_location(f"{escaped_path}/{'*/' * depth}{name}")
            )
            or []
        )
        return [
            self / "/".join(status.getPath().toString().split("/")[-depth - 1 :])
            for status in matches
        ]

    def files(self) -> list[str]:
        """Return the relative paths of data files in this directory and its partition subdirectories."""
        relative_paths = []
        for name in self.names():
            if "=" in name:
                relative_paths += [
                    f"{name}/{child_path}" for child_path in (self / name).files()
                ]
            elif not name.startswith(("_", ".")):
                relative_paths.append(name)
        return relative_paths

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def touch(self, name: str) -> None:
        """Create an empty file in the directory."""
        self._files.create((self / name)._location).close()

    def move_to(self, target: "Folder") -> None:
        """Rename the path within its file system."""
        if not self._files.rename(self._location, target._location):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def delete(self) -> None:
        """Delete the directory recursively. Use only on directories that the caller wrote in this run."""
        self._files.delete(self._location, True)

    def delete_on_exit(self) -> None:
        """Like ``delete``, but deferred until the application ends."""
        self._files.deleteOnExit(self._location)
