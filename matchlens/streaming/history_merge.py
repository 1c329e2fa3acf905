"""Keyed upsert of result deliveries read as a stream.

Each micro-batch is reduced to one winning delivery per match (later load,
then higher home and away score), merged with the stored rows of the same key
buckets, and the touched buckets are rewritten with dynamic partition
overwrite.  The winner rule is a maximum, so merging is order-free and
idempotent: a batch replayed after a failure, or a delivery seen twice,
leaves the table unchanged.  The stream checkpoint records which input files
were committed, so a restart resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.sources.history import HISTORY_END, HISTORY_START
from matchlens.tables import MATCH_RESULTS_SCHEMA

MERGED_COLUMNS = ["match_id", "pool_id", "match_date", "home_team", "away_team", "home_score", "away_score",
                  "tournament", "loaded_at"]
DEFAULT_BUCKETS = 64

# Order of the fields that decides which row of a match wins; the tail only
# breaks exact ties deterministically.
_WIN_ORDER = ["loaded_at", "home_score", "away_score", "pool_id", "match_date", "home_team", "away_team",
              "tournament"]


def _bucket(col: str, buckets: int):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(buckets)).cast("int")


def reduce_deliveries(rows: DataFrame) -> DataFrame:
    """One row per match_id: the greatest (loaded_at, home_score, away_score), NULL lowest."""
    best = rows.groupBy("match_id").agg(F.max(F.struct(*_WIN_ORDER)).alias("_w"))
    return best.select("match_id", *[F.col(f"_w.{c}").alias(c) for c in _WIN_ORDER]).select(*MERGED_COLUMNS)


def _read_target(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.parquet(target)
    except AnalysisException:
        return None


def merge_batch(spark: SparkSession, batch: DataFrame, target: str, buckets: int = DEFAULT_BUCKETS) -> None:
    """Upsert one batch of deliveries into the bucketed target table."""
    incoming = reduce_deliveries(batch.withColumnRenamed("date", "match_date")).withColumn(
        "bucket", _bucket("match_id", buckets))
    touched = incoming.select("bucket").distinct()
    stored = _read_target(spark, target)
    if stored is not None:
        current = stored.join(touched, "bucket", "left_semi").select(*MERGED_COLUMNS)
        incoming = reduce_deliveries(current.unionByName(incoming.drop("bucket"))).withColumn(
            "bucket", _bucket("match_id", buckets))
    merged = incoming.checkpoint(eager=True)
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("bucket").parquet(target))


def history_stream_merge(spark: SparkSession, source_dir: str, target: str, checkpoint: str,
                         file_glob: str = "match_results*.parquet", buckets: int = DEFAULT_BUCKETS,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume every delivery of the tables of source_dir that match file_glob; return the study window's rows.

    A table may be one file or a folder of part files.  The keyed table holds every
    match, so a delivery that moves a match out of the window takes effect as well.
    """
    reader = spark.readStream.schema(MATCH_RESULTS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    deliveries = reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}")
    query = (deliveries.writeStream
             .foreachBatch(lambda batch, _epoch: merge_batch(spark, batch, target, buckets))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    stored = _read_target(spark, target)
    if stored is None:
        return spark.createDataFrame([], "match_id bigint, pool_id bigint, match_date date, home_team string, "
                                         "away_team string, home_score int, away_score int, tournament string, "
                                         "loaded_at timestamp_ntz")
    return stored.filter(F.col("match_date").between(F.lit(HISTORY_START), F.lit(HISTORY_END))).select(*MERGED_COLUMNS)
