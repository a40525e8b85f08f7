"""Access to the stored tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_path(data_dir: str, name: str) -> str:
    """A path pattern for streaming the table ``name``, stored as one file or as a folder of part files.

    A file stream takes a single file only through a pattern.
    """
    return table_path(data_dir, f"{{{name}}}")


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least the default parallelism of the cluster.

    A small table stored as one or two row groups scans as one or two tasks,
    which would leave CPU-heavy parsing on one or two cores.  Rows are hashed
    on all their columns, which needs no sort and gives a recomputed task the
    same rows.  Large inputs already have many splits and pass unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores, *[F.col(c) for c in df.columns])
    return df
