"""Scratch storage for intermediate results that must survive executor loss.

Everything is written under the shared folder configured in ``spark.checkpoint.dir``, in a
per-application subfolder that is deleted on application exit.
"""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession

from campusworks.session import setting
from campusworks.sources.filesystem import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[str, TemporaryFolder] = {}
_scratch_scope: ContextVar[TemporaryFolder | None] = ContextVar(
    "scratch_scope", default=None
)


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return Spark's checkpoint directory under the shared folder. A shared folder is optional only in local mode."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if shared_dir and (
        current_dir is None
        or posixpath.normpath(urlparse(shared_dir).path or "/") not in current_dir
    ):
        sc.setCheckpointDir(shared_dir)
    elif current_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="campusworks-"))
    return sc.getCheckpointDir()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    root = _get_checkpoint_root(spark)
    if root not in _application_folders:
        _application_folders[root] = TemporaryFolder(spark, root)
    return _application_folders[root]


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique folder path in the shared scratch space, without creating the folder."""
    parent = _scratch_scope.get() or _get_application_folder(spark)
    return f"{parent.location}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders allocated in a block on exit, so long-running streams do not accumulate them."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).location)
    token = _scratch_scope.set(folder)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        folder.remove()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that it can be reused with the same rows and partitions."""
    _get_checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as a scratch table and read it back.

    Unlike a checkpoint, the table has accurate size statistics. This helps in loops, where size estimates
    compound across iterations. It also helps lookups on a skewed join key: Spark broadcasts the table if
    its files are small enough and otherwise splits the skewed partitions of a shuffle join, which it
    cannot do while one side is an unmaterialized aggregation.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, "table"))


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df()``, and delete its intermediate scratch tables."""
    folder = new_scratch_path(spark, "table")
    with scratch_scope(spark):
        return _write_and_reload(build_df(), folder)


def materialize_all_with_cleanup(
    spark: SparkSession, build_dfs: Callable[[], Iterable[DataFrame]]
) -> list[DataFrame]:
    """Like :func:`materialize_with_cleanup`, but write several results in turn, freeing shuffle files after each."""
    folder = new_scratch_path(spark, "tables")
    with scratch_scope(spark):
        return [
            _write_and_reload(df, f"{folder}/{index}")
            for index, df in enumerate(build_dfs())
        ]


def _write_and_reload(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are never reused, so they are freed immediately."""
    with setting(df.sparkSession, _SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
