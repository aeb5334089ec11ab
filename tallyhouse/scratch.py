"""Scratch storage for intermediate results that must survive executor loss.

Results are written to a per-application directory under ``spark.checkpoint.dir``, which is deleted
when the application exits.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.filesystem import SharedPath

_application_folders: dict[str, str] = {}
_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )


def application_folder(spark: SparkSession) -> str:
    """Return this application's scratch directory on shared storage, creating it if needed."""
    app_id = spark.sparkContext.applicationId
    if app_id not in _application_folders:
        app_dir = SharedPath(spark, f"{_shared_root(spark)}/tallyhouse-{uuid4().hex}")
        app_dir.make_temporary_folder()
        _application_folders[app_id] = str(app_dir)
    return _application_folders[app_id]


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path on shared storage, registering it with the active scope, if any."""
    path = f"{application_folder(spark)}/{uuid4().hex}"
    if (scoped_paths := _scope.get()) is not None:
        scoped_paths.append(path)
    return path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to shared storage and read them back.

    This truncates the lineage, lets several branches share one computation, and gives the planner
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = scratch_path(spark)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized in the block on exit, so streaming jobs do not accumulate files."""
    scoped_paths: list[str] = []
    token = _scope.set(scoped_paths)
    try:
        yield
    finally:
        _scope.reset(token)
        for path in scoped_paths:
            SharedPath(spark, path).remove()


@contextmanager
def lasting_scratch() -> Iterator[None]:
    """Exclude data materialized in the block from cleanup by an enclosing scratch scope."""
    token = _scope.set(None)
    try:
        yield
    finally:
        _scope.reset(token)


@contextmanager
def cached(rows: DataFrame, fill: bool = True) -> Iterator[DataFrame]:
    """Cache ``rows`` within the block. Lineage is preserved, so lost partitions are recomputed.

    The cache is populated eagerly so that concurrent readers do not each compute it. Pass
    ``fill=False`` if the block starts with a single full scan.
    """
    rows.persist()
    try:
        if fill:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()
