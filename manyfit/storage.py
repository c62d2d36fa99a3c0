"""Store intermediate results in the cluster's shared checkpoint directory so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="manyfit-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory path under the checkpoint directory and delete it on exit."""
    root = get_checkpoint_dir(spark)
    with Folder(spark, root).scratch(purpose) as name:
        yield f"{root}/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to truncate its lineage and avoid recomputing it in downstream steps."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_with_metrics(
    df: DataFrame, *metric_exprs: str
) -> tuple[DataFrame, dict]:
    """Materialize `df` and return it with a dict of named SQL aggregates computed on the checkpointed rows."""
    checkpointed_df = materialize(df)
    return (
        checkpointed_df,
        checkpointed_df.agg(*map(F.expr, metric_exprs)).collect()[0].asDict(),
    )


class RollingCheckpoint:
    """Checkpoint successive versions of a DataFrame, keeping only the latest on disk."""

    def __init__(self):
        self._stored = None

    def advance(self, df: DataFrame) -> DataFrame:
        """Materialize `df`, then delete the previous checkpoint."""
        checkpointed_df = materialize(df)
        if self._stored:
            self._stored._files.delete(self._stored._root, True)
        self._stored = Folder(
            df.sparkSession,
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get(),
        )
        return checkpointed_df


class FileInfo(NamedTuple):
    """A file's relative path, size and modification time."""

    path: str
    n_bytes: int
    modified_ms: int


class Folder:
    """File operations relative to a root directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._context = spark.sparkContext
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._new_path = self._hadoop.Path
        self._path = str(path)
        self._root = self._new_path(self._path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, pattern: str) -> bool:
        """Return whether any path matches the glob `pattern`."""
        return bool(self._files.globStatus(self._below(pattern)))

    def has_file(self, path: str) -> bool:
        return self._files.isFile(self._below(path))

    def depth(self) -> int:
        """Return the directory's depth from the file system root."""
        return self._files.makeQualified(self._root).depth()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def subfolders(self) -> list[str]:
        entries = (
            self._files.listStatus(self._root) if self._files.exists(self._root) else []
        )
        return [entry.getPath().getName() for entry in entries if entry.isDirectory()]

    def files(self, path: str) -> Iterator[FileInfo]:
        """Recursively list files under `path`, including the empty and hidden files that Spark's sources skip."""
        for entry in self._files.listStatus(self._below(path)):
            child_path = f"{path}/{entry.getPath().getName()}"
            if entry.isDirectory():
                yield from self.files(child_path)
            else:
                yield FileInfo(child_path, entry.getLen(), entry.getModificationTime())

    def concatenate(self, parts: Sequence[str]) -> str:
        """Concatenate files from the same temporary directory and return the merged file's path.

        HDFS relinks the blocks without copying data. Other file systems stream the bytes into a new file.
        """
        merged_path, *remaining_parts = parts
        if remaining_parts and self._files.hasPathCapability(
            self._root, "fs.capability.paths.concat"
        ):
            sources = self._context._gateway.new_array(
                self._new_path, len(remaining_parts)
            )
            sources[:] = [self._below(part) for part in remaining_parts]
            self._files.concat(self._below(merged_path), sources)
        elif remaining_parts:
            merged_path = f"{merged_path}-whole"
            with closing(self._files.create(self._below(merged_path))) as target:
                for part in parts:
                    with closing(self._files.open(self._below(part))) as source:
                        source.transferTo(target)
        self._drop_checksum(merged_path)
        return merged_path

    def write_text(self, path: str, text: str) -> None:
        with closing(self._files.create(self._below(path))) as stream:
            stream.write(text.encode())
        self._drop_checksum(path)

    def publish(self, source: str, target: str) -> None:
        """Rename a completed file to its final path, overwriting any existing file."""
        source = self._below(source)
        target = self._below(target)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(source, target):
            # Unlike the local file system, HDFS requires the OVERWRITE option to rename onto an existing file.
            options = self._context._gateway.new_array(self._hadoop.Options.Rename, 1)
            options[0] = self._hadoop.Options.Rename.OVERWRITE
            file_context = self._hadoop.FileContext.getFileContext(
                self._files.getUri(), self._files.getConf()
            )
            file_context.rename(source, target, options)

    @contextmanager
    def scratch(self, purpose: str) -> Iterator[str]:
        """Yield the name of a temporary subdirectory and delete it on exit."""
        name = f"{purpose}-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._below(name), True)

    def _drop_checksum(self, path: str) -> None:
        """Delete the `.crc` sidecar file that the local file system creates when writing `path`."""
        parent, _, name = path.rpartition("/")
        self._files.delete(self._below(f"{parent}/.{name}.crc"), False)

    def _below(self, path: str):
        return self._new_path(f"{self._path}/{path}")
