"""Where jobs write their outputs and checkpoints.

Jobs write under the shared folder named by ``spark.checkpoint.dir``, so that outputs
survive the loss of any executor and every node sees them. Only a local session with no
such setting gets a fresh scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; set one only for a local session without it."""
    sc = spark.sparkContext
    root = sc.getConf().get(_CONF, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="tallyclean-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The output folder of ``job`` run over the input folder ``source``: the same on every
    run, so a rerun publishes over the previous run's outputs, and apart for other inputs."""
    tag = hashlib.sha1(source.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/tallyclean/{job}/{tag}"


def kept(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the session's shared folder and read back, compactly compressed:
    later steps read it again instead of working it out again, also after a lost executor."""
    folder = f"{checkpoint_root(df.sparkSession)}/tallyclean/{name}-{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def kept_by(df: DataFrame, key: str, name: str) -> DataFrame:
    """``df`` written like ``kept``, but dealt out by ``key`` as in a shuffle: every later join on
    ``key`` reads it in place and moves only the other table."""
    spark = df.sparkSession
    table = f"{name.replace('-', '_')}_{uuid.uuid4().hex}"
    writer = df.write.format("parquet").option("compression", "zstd").option("path", f"{checkpoint_root(spark)}/tallyclean/{table}")
    writer.bucketBy(int(spark.conf.get("spark.sql.shuffle.partitions")), key).saveAsTable(table)
    return spark.table(table)
