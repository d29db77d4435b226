"""Default output locations, and storage and cleanup of intermediate tables."""

import logging
import os
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ebbline.sources.files import resolve_path

_log = logging.getLogger(__name__)
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def _base_folder(spark: SparkSession) -> str:
    """Return ``EBBLINE_LOCAL_DIR`` if set in local mode, otherwise Spark's warehouse directory."""
    is_local = re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master)
    local_dir = os.environ.get("EBBLINE_LOCAL_DIR") if is_local else None
    return (local_dir or spark.conf.get("spark.sql.warehouse.dir")).rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; where that is unset, one in the warehouse."""
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    return (checkpoint_dir or f"{_base_folder(spark)}/ebbline-checkpoints").rstrip("/")


def output_folder(spark: SparkSession, out_dir: str | None, job: str) -> str:
    """Return a job's output directory: ``out_dir`` if given, or a unique path in the warehouse."""
    path = out_dir or f"{_base_folder(spark)}/ebbline-output/{job}-{uuid4().hex}"
    _log.info("%s writes to %s", job, path)
    return path.rstrip("/")


@cache
def _scratch_root(spark: SparkSession) -> str:
    """Create the session's root directory for intermediate tables, deleted when Spark exits."""
    root = f"{shared_folder(spark)}/ebbline-scratch-{uuid4().hex}"
    fs, hadoop_path = resolve_path(spark, root)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return root


@contextmanager
def short_lived_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a unique temporary directory path and delete the directory on exit."""
    temp_dir = f"{_scratch_root(spark)}/{uuid4().hex}"
    try:
        yield temp_dir
    finally:
        fs, hadoop_path = resolve_path(spark, temp_dir)
        fs.delete(hadoop_path, True)


def _write_and_reload(
    spark: SparkSession, rows: DataFrame, path: str, *partition_cols: str
) -> DataFrame:
    rows.write.partitionBy(*partition_cols).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Compute a DataFrame once, write it as Parquet to the shared directory and read it back.

    Unlike caching, this survives executor loss, uses no executor memory, allows column pruning and
    partition pruning on ``partition_cols``, and gives the planner accurate size statistics.
    The table is kept until the enclosing `scratch_scope` exits, or without one until Spark exits.
    """
    spark = rows.sparkSession
    return _write_and_reload(
        spark,
        rows,
        f"{_scope.get() or _scratch_root(spark)}/{uuid4().hex}",
        *partition_cols,
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the tables materialized inside the context when it exits.

    Any data needed afterwards must be written or collected before then.
    """
    with short_lived_folder(spark) as temp_dir:
        token = _scope.set(temp_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def releases_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run in a `scratch_scope`. Its result must read only inputs and outputs."""

    @wraps(job)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return job(spark, *args, **kwargs)

    return wrapper


@contextmanager
def materialized(spark: SparkSession, rows: DataFrame) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the table when the context exits."""
    with short_lived_folder(spark) as temp_dir:
        yield _write_and_reload(spark, rows, temp_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory to truncate lineage, preserving partitioning and order."""
    checkpoint_dir = shared_folder(rows.sparkSession)
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()
