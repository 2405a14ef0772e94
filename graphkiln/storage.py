"""Hadoop file system helpers and per-job scratch space under the shared checkpoint folder."""

from __future__ import annotations

import atexit
import contextlib
import itertools
import tempfile
import uuid
from collections.abc import Iterator
from urllib.parse import quote, unquote

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. This class provides no way to delete the folder itself."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._jvm = spark._jvm
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._own_marks: set[str] = set()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or an empty list if it does not exist."""
        if not self.has(subfolder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._files.listStatus(self._entry(subfolder))
        )

    def uri(self) -> str:
        """Return the folder's fully qualified, percent-encoded URI."""
        return quote(
            self._files.makeQualified(self._root).toUri().toString(), safe=":/@%"
        )

    def holds_any(self, file_uris: list[str]) -> bool:
        """Return whether any of the URIs, in the format of ``DataFrame.inputFiles``, is under this folder."""
        prefix, *files = [
            unquote(uri).replace(":///", ":/") for uri in (f"{self.uri()}/", *file_uris)
        ]
        return any(file.startswith(prefix) for file in files)

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def mark(self, name: str, text: str = "") -> None:
        """Write a marker file with optional text content."""
        with contextlib.closing(self._files.create(self._entry(name), True)) as file:
            file.write(text.encode())
        self._own_marks.add(name)

    def read_mark(self, name: str) -> str:
        with contextlib.closing(self._files.open(self._entry(name))) as file:
            return bytes(
                self._jvm.org.apache.hadoop.io.IOUtils.readFullyToByteArray(file)
            ).decode()

    def unmark(self, name: str) -> None:
        """Delete a marker file written by this instance."""
        self._own_marks.remove(name)
        self._files.delete(self._entry(name), False)

    @contextlib.contextmanager
    def marked_until_done(self, name: str) -> Iterator[None]:
        """Write a marker file on entry and delete it on success. The marker remains if the block raises."""
        self.mark(name)
        yield
        self.unmark(name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the new name already exists."""
        if self.has(new_name) or not self._files.rename(
            self._entry(name), self._entry(new_name)
        ):
            raise OSError(f"cannot rename {name} to {new_name} in {self.path}")

    def hand_over(self, name: str, destination: Folder) -> None:
        """Move an entry to another folder on the same file system."""
        if not self._files.rename(self._entry(name), destination._entry(name)):
            raise OSError(f"cannot move {name} from {self.path} to {destination.path}")

    def _entry(self, name: str):
        return self._to_path(self._root, name)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder, until the process ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="graphkiln-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def estimate_input_bytes(table: DataFrame) -> int:
    """Estimate the total input size from query plan statistics. Spark treats a source of unknown size as very large."""
    leaf_nodes = table._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(
        int(leaf_nodes.apply(i).stats().sizeInBytes()) for i in range(leaf_nodes.size())
    )


class ScratchFolder(Folder):
    """A new, uniquely named folder. It cannot contain pre-existing data, so it is safe to delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}{uuid.uuid4().hex}")
        self.create()

    def __enter__(self):
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.remove()

    def remove(self) -> None:
        self._files.delete(self._root, True)


class Workspace(ScratchFolder):
    """A scratch folder for one job's intermediate tables, located under the shared checkpoint folder.

    Saving a table here truncates the lineage of an iterative job, and the data survives executor loss. The
    folder is deleted when the ``with`` block exits, or otherwise at process exit.
    """

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(spark, get_shared_folder(spark), "graphkiln-")
        self._numbers = itertools.count()
        self._saved: dict[DataFrame, str] = {}
        atexit.register(self._remove_at_exit)

    def remove(self) -> None:
        atexit.unregister(self._remove_at_exit)
        super().remove()

    def save(self, table: DataFrame, **options: int | str) -> DataFrame:
        """Materialise a table as Parquet and return a DataFrame that reads it. ``options`` are passed to the writer."""
        name = f"table-{next(self._numbers)}"
        table.write.options(**options).parquet(self.child(name))
        saved_df = table.sparkSession.read.schema(table.schema).parquet(
            self.child(name)
        )
        self._saved[saved_df] = name
        return saved_df

    def discard(self, saved_df: DataFrame) -> None:
        """Delete the files of a DataFrame returned by ``save``. It must not be read afterwards."""
        self._files.delete(self._entry(self._saved.pop(saved_df)), True)

    def advance(self, previous_df: DataFrame, next_df: DataFrame) -> DataFrame:
        """Materialise the next iteration's state, then delete the previous state."""
        next_df = self.save(next_df)
        self.discard(previous_df)
        return next_df

    def _remove_at_exit(self) -> None:
        with contextlib.suppress(Py4JError, OSError):
            super().remove()
