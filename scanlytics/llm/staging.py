"""Intermediate tables and files in the folder that all executors share.

The folder is the session's ``spark.checkpoint.dir``.  Every call makes a new
subfolder, so runs never read each other's files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from scanlytics.session import checkpoint_dir

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a subfolder, not made yet, for one run's files."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str, batch_rows: int | None = None) -> DataFrame:
    """``df`` written as a Parquet table and read back, which cuts its lineage.

    ``batch_rows`` bounds the rows that Python functions get at once, for tables of large rows.
    """
    spark, path = df.sparkSession, new_folder(df.sparkSession, name)
    before = spark.conf.get(_BATCH_ROWS)
    try:
        if batch_rows:
            spark.conf.set(_BATCH_ROWS, batch_rows)
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_BATCH_ROWS, before)
    return spark.read.schema(df.schema).parquet(path)
