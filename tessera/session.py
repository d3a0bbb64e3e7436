"""Session-level helpers: checkpoint folder and lineage cuts."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure the SparkContext has a reliable checkpoint folder.

    The folder is the shared location named by ``spark.checkpoint.dir``.  Only a local
    session, whose executors share the driver's disk, may go without: it gets a new
    temporary folder.  Elsewhere an iterative operator cannot run without the setting,
    because a lost executor would replay all of its rounds.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get(CHECKPOINT_CONF, None)
    if not folder:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "iterative operators need a shared checkpoint folder: set "
                f"{CHECKPOINT_CONF} on the session"
            )
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir() or folder


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the checkpoint folder and return it with a short plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet in the checkpoint folder and read back.

    Like :func:`cut_lineage`, but columns are encoded and compressed, which takes a fraction of the
    disk for large tables.  Loops that join a table with itself need it: a checkpoint keeps Spark's
    estimate of the size, which such a join squares, so that after some twenty rounds the number
    alone takes minutes to multiply.  The files stay until the folder is cleared.
    """
    path = f"{ensure_checkpoint_dir(df.sparkSession)}/table-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
