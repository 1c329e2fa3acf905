"""Group standings kept current while tournament feed snapshots arrive as a stream.

State is a table of the applied snapshot per pool (latest fetched_at, ties the
larger payload id) with its parsed matches, bucketed by pool.  Each
micro-batch quarantines invalid payloads, picks its best valid snapshot per
pool, keeps whichever of it and the applied one is newer, and recomputes the
standings of the touched buckets from the state alone.  A snapshot older than
the applied one changes nothing, and a replayed batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.operators.standings import STANDINGS_COLUMNS, group_standings
from matchlens.sources.feed import flatten_matches, parse_feed_payloads
from matchlens.tables import FEED_PAYLOADS_SCHEMA

DEFAULT_BUCKETS = 16


def _bucket(buckets: int):
    return F.pmod(F.xxhash64(F.col("pool_id")), F.lit(buckets)).cast("int")


def _read(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _latest(df: DataFrame) -> DataFrame:
    w = Window.partitionBy("pool_id").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def _overwrite_buckets(df: DataFrame, path: str, by: str = "bucket") -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def apply_batch(spark: SparkSession, batch: DataFrame, epoch: int, aliases: DataFrame, roster: DataFrame,
                paths: dict[str, str], buckets: int = DEFAULT_BUCKETS) -> None:
    parsed = parse_feed_payloads(batch).checkpoint(eager=True)
    bad = parsed.filter(~F.col("valid")).select("payload_id", "pool_id", "fetched_at", "reason",
                                               F.lit(epoch).cast("bigint").alias("batch_id"))
    _overwrite_buckets(bad, paths["quarantine"], by="batch_id")
    fresh = (_latest(parsed.filter("valid")).select("pool_id", "payload_id", "fetched_at", "matches")
             .withColumn("bucket", _bucket(buckets)))
    touched = fresh.select("bucket").distinct()
    stored = _read(spark, paths["state"])
    if stored is not None:
        fresh = stored.join(touched, "bucket", "left_semi").unionByName(fresh)
    state = _latest(fresh).checkpoint(eager=True)
    _overwrite_buckets(state, paths["state"])
    teams = roster.withColumn("bucket", _bucket(buckets)).join(
        state.select("pool_id").distinct(), "pool_id", "left_semi")
    table = group_standings(flatten_matches(state), aliases, teams).withColumn("bucket", _bucket(buckets))
    _overwrite_buckets(table.checkpoint(eager=True), paths["standings"])


def feed_stream_standings(spark: SparkSession, source_dir: str, aliases: DataFrame, roster: DataFrame,
                          workdir: str, file_glob: str = "feed_payloads*.parquet", buckets: int = DEFAULT_BUCKETS,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Consume all available snapshots, then return standings for every valid roster team.

    Pools that never received a valid snapshot show their teams with zeros,
    as the batch standings do.
    """
    paths = {k: f"{workdir.rstrip('/')}/{k}" for k in ("state", "standings", "quarantine", "checkpoint")}
    reader = spark.readStream.schema(FEED_PAYLOADS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(f"{source_dir.rstrip('/')}/{file_glob}").writeStream
             .foreachBatch(lambda batch, epoch: apply_batch(spark, batch, epoch, aliases, roster, paths, buckets))
             .option("checkpointLocation", paths["checkpoint"])
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    stored = _read(spark, paths["standings"])
    live = stored.select(*STANDINGS_COLUMNS) if stored is not None else None
    fed = stored.select("pool_id").distinct() if stored is not None else None
    idle_roster = roster if fed is None else roster.join(fed, "pool_id", "left_anti")
    empty_feed = flatten_matches(spark.createDataFrame(
        [], "pool_id bigint, payload_id bigint, fetched_at timestamp_ntz, matches array<struct<round string, "
            "date string, time string, team1 string, team2 string, score struct<ft array<int>>>>"))
    idle = group_standings(empty_feed, aliases, idle_roster)
    return idle if live is None else live.unionByName(idle)
