"""Session helpers: where jobs keep their durable intermediate files.

Jobs that write reports, cut lineage or keep streaming state put their files
under the shared folder named by ``spark.checkpoint.dir``. On a cluster that
setting must name storage every executor can reach. Only a local-mode
session without it gets a private scratch folder, so that a laptop run works
out of the box.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
BATCH_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: For functions that take long texts; Spark's own limit is 10,000 rows, whatever their size.
TEXT_BATCH_BYTES = 1_000_000


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for durable job files, from the session settings."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; name a folder on shared storage for job state"
            )
        root = tempfile.mkdtemp(prefix="tagflow-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/tagflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str, batch_bytes: int | None = None) -> DataFrame:
    """``df`` written once as a table in the shared job folder and read back.

    Cuts the lineage: later steps read the files instead of repeating the
    work, on any executor.

    ``batch_bytes`` bounds the Arrow batches that Python functions in ``df`` get.
    The executor and its Python worker each hold a batch more than once, and keep
    much of that memory afterwards. A limit set for the session has precedence.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, name)
    bounded = batch_bytes is not None and spark.conf.get(BATCH_KEY, None) is None
    if bounded:
        spark.conf.set(BATCH_KEY, str(batch_bytes))
    try:
        df.write.parquet(path)
    finally:
        if bounded:
            spark.conf.unset(BATCH_KEY)
    return spark.read.schema(df.schema).parquet(path)


def table_path(tables_dir: str, name: str) -> str:
    """Location of a standard table inside a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
