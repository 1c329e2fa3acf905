"""Spreading rows over the cluster before work that is heavy for each row."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Deal rows by their keys over at least one partition per core.

    Spark joins small partitions into few, judging by their size alone; it leaves a
    number of partitions that is asked for as it is.
    """
    spark = df.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return df.repartition(parts, *keys)
