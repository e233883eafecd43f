"""Spark session helpers.

Jobs never create their own session; they take one.  ``local_session`` is a
convenience for tests and single-machine runs.  ``scratch_dir`` hands out a
fresh folder below the cluster's shared ``spark.checkpoint.dir`` so that jobs
which must persist intermediate tables (stores, streaming checkpoints) never
write to a machine-local temporary folder on a cluster.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(app_name: str = "lotflow", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect (UTC, AQE, no UI)."""
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        # Small local files split into more scan tasks than the 4 MB default allows.
        .config("spark.sql.files.openCostInBytes", str(1 << 20))
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as Spark knows it.

    A local session without one gets a fresh temporary folder.  On a cluster a
    machine-local folder would lose data with its machine, so a session that
    names none is refused.
    """
    context = spark.sparkContext
    current = spark.conf.get(CHECKPOINT_KEY, None) or context.getCheckpointDir()
    if not current:
        if context.master.partition("[")[0] != "local":
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that the driver and all executors share")
        current = tempfile.mkdtemp(prefix="lotflow-ckpt-")
        spark.conf.set(CHECKPOINT_KEY, current)
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(current)
    return current


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder path below the shared checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, label: str = "table") -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back.

    Cuts the lineage as ``checkpoint()`` does, but compressed and by column, so
    that later steps read only the columns they use.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df):
    """``df`` materialised in the shared checkpoint folder, with its lineage cut.

    The folder comes from the session (``spark.checkpoint.dir``); only a
    session without one gets a local folder (see ``ensure_checkpoint_dir``).
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
