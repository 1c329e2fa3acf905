"""A log of what each tournament feed snapshot changes against the one before it in its pool.

Snapshots arrive as a stream in any order.  Every micro-batch adds two partitions
under its own number: the new valid snapshots, and one row with all changes for each
snapshot whose predecessor is new to it, be it a new snapshot or a stored one that a
late arrival now precedes.  The log takes each snapshot's row from its latest batch.
A batch never rewrites another one's partitions, so a replayed batch leaves the same
rows and a stopped stream resumes where it was.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.sources.feed import FEED_BODY_SCHEMA, match_fields, parse_feed_payloads
from matchlens.tables import FEED_PAYLOADS_SCHEMA

_MATCHES = FEED_BODY_SCHEMA.split("matches ", 1)[1]
SNAPSHOTS_SCHEMA = f"snapshot string, pool_id bigint, payload_id bigint, fetched_at timestamp_ntz, matches {_MATCHES}, batch_id bigint"
CHANGES_SCHEMA = ("snapshot string, pool_id bigint, payload_id bigint, fetched_at timestamp_ntz, "
                  "changes array<struct<match_no:int,field:string,old_value:string,new_value:string>>, batch_id bigint")


def match_changes(before: Column, after: Column) -> Column:
    """The fields that differ between two lists of matches, compared place by place; a missing match has only NULLs."""
    def of_match(pair: Column, i: Column) -> Column:
        old, new = match_fields(pair["before"]), match_fields(pair["after"])
        fields = F.array(*(F.struct((i + 1).cast("int").alias("match_no"), F.lit(name).alias("field"),
                                    old[name].cast("string").alias("old_value"), new[name].cast("string").alias("new_value"))
                           for name in old))
        return F.filter(fields, lambda f: ~f["old_value"].eqNullSafe(f["new_value"]))
    pairs = F.zip_with(before, after, lambda b, a: F.struct(b.alias("before"), a.alias("after")))
    return F.flatten(F.transform(pairs, of_match))


def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table written by earlier batches; empty before the first."""
    spark.createDataFrame([], schema).write.mode("append").partitionBy("batch_id").parquet(path)
    return spark.read.schema(schema).parquet(path)


def apply_batch(spark: SparkSession, batch: DataFrame, epoch: int, paths: dict[str, str]) -> None:
    """Store a batch's snapshots and the changes of every snapshot that it gives a new predecessor."""
    number = F.lit(epoch).cast("bigint").alias("batch_id")
    parsed = parse_feed_payloads(batch).checkpoint(eager=True)
    _write(parsed.where(~F.col("valid")).select("payload_id", "pool_id", "fetched_at", "reason", number), paths["quarantine"])
    earlier = _stored(spark, paths["snapshots"], SNAPSHOTS_SCHEMA).where(F.col("batch_id") != epoch)
    # A snapshot delivered again is the same one.
    name = F.md5(F.to_json(F.struct("pool_id", "payload_id", "fetched_at", "matches")))
    fresh = parsed.where("valid").select(name.alias("snapshot"), "pool_id", "payload_id", "fetched_at", "matches", number)
    fresh = fresh.dropDuplicates(["snapshot"]).join(earlier.select("snapshot"), "snapshot", "left_anti")
    _write(fresh, paths["snapshots"])

    known = _stored(spark, paths["snapshots"], SNAPSHOTS_SCHEMA)
    touched = known.where(F.col("batch_id") == epoch).select("pool_id").distinct()
    # Only keys are put in order; lists of matches join the pairs that are to be compared.
    in_order = Window.partitionBy("pool_id").orderBy("fetched_at", "payload_id", "snapshot")
    own = F.struct("snapshot", "batch_id")
    pairs = (known.select("snapshot", "pool_id", "payload_id", "fetched_at", "batch_id").join(touched, "pool_id", "left_semi")
             .withColumn("previous", F.lag(own).over(in_order))
             .where((F.col("batch_id") == epoch) | (F.col("previous.batch_id") == epoch))
             .where(F.col("previous").isNotNull())
             .select("snapshot", "pool_id", "payload_id", "fetched_at", F.col("previous.snapshot").alias("previous")))
    after = known.select("snapshot", F.col("matches").alias("after"))
    before = known.select(F.col("snapshot").alias("previous"), F.col("matches").alias("before"))
    _write(pairs.join(after, "snapshot").join(before, "previous").select(
        "snapshot", "pool_id", "payload_id", "fetched_at",
        match_changes(F.col("before"), F.col("after")).alias("changes"), number), paths["changes"])


def feed_change_log(spark: SparkSession, source_dir: str, workdir: str, file_glob: str = "feed_payloads*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available snapshots, then return one row per field that a snapshot changed.

    Unusable payloads are kept apart under `quarantine` in the work folder.  A pool's
    first snapshot has no changes.
    """
    paths = {k: f"{workdir.rstrip('/')}/{k}" for k in ("snapshots", "changes", "quarantine", "checkpoint")}
    reader = spark.readStream.schema(FEED_PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}").writeStream
             .foreachBatch(lambda batch, epoch: apply_batch(spark, batch, epoch, paths))
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    latest = _stored(spark, paths["changes"], CHANGES_SCHEMA).groupBy("snapshot").agg(
        F.max_by(F.struct("pool_id", "payload_id", "fetched_at", "changes"), "batch_id").alias("s"))
    return latest.select("s.pool_id", "s.payload_id", "s.fetched_at", F.inline("s.changes"))
