"""Helpers for managing folders and intermediate results on any Hadoop-compatible file system."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Matches data files, markers and checksums, partition folders, and the two folders of a saved model.
_SPARK_OUTPUT_PATTERN = r"\.?(part-|_)|\w+=|(meta)?data$"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    # Concatenate in the JVM, because one Py4J call per name is slow for a large listing.
    paths = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.listStatus(hadoop_path)
    )
    joined = getattr(spark._jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
    return sorted(path.rpartition("/")[2] for path in joined.split("\0") if path)


def create_marker(spark: SparkSession, path: str) -> None:
    """Create an empty marker file. It has no content, so it cannot be partially written."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder, which is accessible to all executors and survives executor loss."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        folder = tempfile.mkdtemp(prefix="epitally-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared folder, truncating the lineage."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def replace_output(
    spark: SparkSession,
    path: str,
    write: Callable[[str], None],
    backup_folder: str | None = None,
) -> None:
    """Call `write` on a staging folder, then move that folder to `path`, replacing any previous output.

    The previous output is moved to `backup_folder` (by default `_replaced`, next to `path`), where incomplete writes
    also remain. Nothing is deleted. Raises `FileExistsError` if `path` contains anything other than Spark output.
    """
    if not all(
        re.match(_SPARK_OUTPUT_PATTERN, name) for name in list_names(spark, path)
    ):
        raise FileExistsError(
            f"{path} holds files that are not an earlier output, and was left as it is."
        )
    fs, target = _get_fs_and_path(spark, path)
    parent = fs.makeQualified(target).getParent()
    backup_folder = backup_folder or f"{parent.toString()}/_replaced"
    prefix = f"{backup_folder}/{target.getName()}-{uuid.uuid4().hex}"
    write(f"{prefix}-new")
    fs.mkdirs(parent)
    moves = [(path, f"{prefix}-replaced")] if fs.exists(target) else []
    for source, destination in [*moves, (f"{prefix}-new", path)]:
        if not fs.rename(
            _get_fs_and_path(spark, source)[1], _get_fs_and_path(spark, destination)[1]
        ):
            raise OSError(f"{source} could not be moved to {destination}.")


def write_output(spark: SparkSession, path: str, write: Callable[[str], None]) -> None:
    """Use `replace_output` if `path` exists; otherwise write directly, which avoids a copy on object stores."""
    fs, target = _get_fs_and_path(spark, path)
    if fs.exists(target):
        replace_output(spark, path, write)
    else:
        write(path)


def save_and_reload(rows: DataFrame, path: str) -> DataFrame:
    """Write `rows` to `path` as Parquet, replacing any previous output, and read the table back."""
    write_output(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchSpace:
    """Materializes intermediate results as Parquet in a temporary folder, created on entry and deleted on exit.

    Unlike a checkpoint, a Parquet copy supports column pruning and gives Spark size statistics for
    join planning.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def __enter__(self) -> Self:
        self._folder = new_work_folder(self._spark, "scratch")
        self._files, self._location = _get_fs_and_path(self._spark, self._folder)
        self._files.mkdirs(self._location)
        return self

    def __exit__(self, *_exc_info) -> None:
        self._files.delete(self._location, True)

    def keep(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> DataFrame:
        path = f"{self._folder}/{uuid.uuid4().hex}"
        rows.write.options(**options or {}).parquet(path)
        return self._spark.read.schema(rows.schema).parquet(path)

    def keep_all(self, *dfs: DataFrame | None) -> list[DataFrame | None]:
        """Materialize several DataFrames concurrently with `keep`. None (a missing feed) is passed through."""

        def materialize(rows: DataFrame | None) -> DataFrame | None:
            return None if rows is None else self.keep(rows)

        return run_concurrently(
            self._spark, *(partial(materialize, rows) for rows in dfs)
        )


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL `settings` to the session, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run independent Spark actions concurrently, so that straggler tasks do not leave the cluster idle."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
