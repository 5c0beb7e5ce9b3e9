"""Session helpers: the shared scratch folder and unique output paths.

Jobs that cut lineage or write intermediate snapshots use the folder the
cluster names in ``spark.checkpoint.dir``; nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import uuid
from types import ModuleType

from pyspark import cloudpickle

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder configured for this session.

    Reads ``spark.checkpoint.dir`` from the session configuration, falling back
    to the folder already set on the SparkContext, then to a folder in the
    warehouse (``spark.sql.warehouse.dir``), which all machines share.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        current = spark.sparkContext.getCheckpointDir()
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    folder = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/riffhouse/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Like a checkpoint, but Spark then knows the table's true size. After a
    checkpoint it keeps the estimate of the plan behind it, which grows from
    round to round in a loop of joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ship_by_value(module: ModuleType) -> None:
    """Send the code of ``module`` with each Python task instead of importing
    it on the executors.

    The page parsers run in Python workers; shipping them by value means an
    executor needs only PySpark and PyArrow, not an installed copy of this
    package. The module must import nothing from this package.
    """
    cloudpickle.register_pickle_by_value(module)
