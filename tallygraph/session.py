"""Session settings and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or write intermediate tables
put them under the folder the cluster names in ``spark.checkpoint.dir``.  The
folder must be on storage every executor can reach; on a cluster a job
refuses to run without it rather than falling back to a machine-local path.
Only a local-mode session, whose executors share one machine, gets a
temporary folder of its own when none is set.
"""

from __future__ import annotations

import atexit
import contextlib
import tempfile
import uuid

from pyspark.sql import SparkSession

def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables."""
    d = spark.sparkContext.getCheckpointDir()
    if not d:
        d = spark.conf.get("spark.checkpoint.dir", None)
        if d:
            spark.sparkContext.setCheckpointDir(d)
            d = spark.sparkContext.getCheckpointDir() or d
    if not d and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; its own
        # temporary folder is reachable by all of its executor threads.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tallygraph-"))
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return d.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared work folder."""
    return f"{work_dir(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of a table stored as ``<name>.parquet`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def _remove_staged(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``stage_table`` wrote in this process."""
    with contextlib.suppress(Exception):  # the session may have ended before the process
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stage_table(df, job: str, schema=None):
    """Write ``df`` as a Parquet table under the shared work folder and read it back.

    Cuts the lineage: every later use reads the written files once instead
    of recomputing the input, and a lost executor costs no recomputation of
    what came before.  The files stay until this process ends, so they are
    packed tightly.  ``schema`` is given where the table is read back with other
    types than those it was written with.
    """
    path = run_folder(df.sparkSession, job)
    atexit.register(_remove_staged, df.sparkSession, path)
    df.write.option("compression", "zstd").parquet(path)
    reader = df.sparkSession.read if schema is None else df.sparkSession.read.schema(schema)
    return reader.parquet(path)
