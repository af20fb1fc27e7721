"""Session helpers: a configured local session for the CLI and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession


def build_session(master: str = "local[*]", app_name: str = "hydrolake",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from `spark.checkpoint.dir` (or the context's checkpoint folder). Only a
    local-mode session without one gets a fresh scratch folder; a cluster must
    name a shared folder, since executor-local paths do not survive executor loss.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        d = tempfile.mkdtemp(prefix="hydrolake-")
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure `DataFrame.checkpoint()` has a reliable folder to write to."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")
    return spark.sparkContext.getCheckpointDir()


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of job `name` under the shared folder."""
    return f"{shared_dir(spark)}/hydrolake/{name}-{uuid.uuid4().hex}"


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made and nothing reads any more."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new folder for tables that nothing reads once the block ends; it is deleted then."""
    path = run_dir(spark, name)
    try:
        yield path
    finally:
        delete_folder(spark, path)


_staged: ContextVar[list[str] | None] = ContextVar("staged", default=None)


@contextmanager
def staged_tables() -> Iterator[list[str]]:
    """Collects the folders of the tables staged within the block, for their deletion once nothing reads them."""
    token = _staged.set([])
    try:
        yield _staged.get()
    finally:
        _staged.reset(token)


def stage(rows: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """`rows` written to a new table of the shared folder (or at `path`) and read back.

    Later steps read the table instead of repeating the work, whichever executors are lost.
    """
    path = path or run_dir(rows.sparkSession, name)
    if _staged.get() is not None:
        _staged.get().append(path)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
