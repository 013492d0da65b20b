"""Intermediate tables in the folder that all executors share.

They cut the lineage: a lost executor makes Spark read the table again instead of
repeating the steps before it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from comptoir.session import checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under ``spark.checkpoint.dir``, removed when the application ends."""
    path = f"{checkpoint_dir(spark).rstrip('/')}/comptoir-{name}-{uuid.uuid4().hex}"
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    file_system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return path


def scratch_table(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` once and returns the written table."""
    spark = df.sparkSession
    path = scratch_path(spark, name) + "/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
