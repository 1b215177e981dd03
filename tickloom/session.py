"""Where jobs put what they write when the caller gives no folder.

Jobs that must write (reports, candle files, checkpoints of streams, lineage
cuts) use the shared folder named by the session's ``spark.checkpoint.dir``.
On a cluster that setting must point at storage every executor can reach; the
library never invents a machine-local folder there.  Only a local-mode session
with the setting absent gets a fresh temporary folder, which is what tests do.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set for the context if needed."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by all executors")
        # The setting itself is fixed once a session runs; the context remembers the folder instead.
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tickloom-"))
        root = sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/tickloom/{job}/{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder for intermediate files of one run of ``job``, removed with them at the end."""
    path = run_folder(spark, job)
    try:
        yield path
    finally:
        p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder (reliable, survives lost executors)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
