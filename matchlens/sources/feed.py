"""Tournament feed snapshots: validate, pick the latest per pool, flatten to matches."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEED_BODY_SCHEMA = (
    "name string, matches array<struct<round string, date string, time string, "
    "team1 string, team2 string, score struct<ft array<int>>>>"
)

FEED_COLUMNS = [
    "pool_id", "payload_id", "match_no", "round", "match_date", "kickoff_time",
    "team1", "team2", "home_goals", "away_goals", "status",
]

FINISHED = "Finalizado"
SCHEDULED = "Agendado"


class FeedIngest(NamedTuple):
    rows: DataFrame
    quarantine: DataFrame


def parse_feed_payloads(payloads: DataFrame) -> DataFrame:
    """Parse every body once; add `valid` and a quarantine `reason`.

    A body is valid when it is a JSON object whose `matches` is an array.
    """
    parsed = payloads.select(
        "payload_id", "pool_id", "fetched_at",
        F.json_object_keys("body").alias("_keys"),
        F.json_array_length(F.get_json_object("body", "$.matches")).alias("_n"),
        F.from_json("body", FEED_BODY_SCHEMA).alias("_doc"),
    )
    reason = (F.when(F.col("_keys").isNull(), F.lit("unparseable or not a JSON object"))
              .when(F.col("_n").isNull() | F.col("_doc.matches").isNull(), F.lit("no matches array")))
    return parsed.select(
        "payload_id", "pool_id", "fetched_at",
        F.col("_doc.matches").alias("matches"),
        reason.alias("reason"),
    ).withColumn("valid", F.col("reason").isNull())


def latest_valid_payloads(parsed: DataFrame) -> DataFrame:
    """Per pool, the valid payload with the latest fetched_at (ties: larger payload_id)."""
    w = Window.partitionBy("pool_id").orderBy(F.col("fetched_at").desc(), F.col("payload_id").desc())
    return (parsed.filter("valid")
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1)
            .drop("_rank"))


def match_fields(match: Column) -> dict[str, Column]:
    """The fields of one listed match by column name."""
    return {
        "round": match["round"],
        "match_date": F.try_to_date(match["date"], "yyyy-MM-dd"),
        "kickoff_time": match["time"],
        "team1": match["team1"],
        "team2": match["team2"],
        "home_goals": F.get(match["score"]["ft"], 0),
        "away_goals": F.get(match["score"]["ft"], 1),
    }


def flatten_matches(latest: DataFrame) -> DataFrame:
    """One row per listed match, numbered from 1 in feed order."""
    exploded = latest.select("pool_id", "payload_id", F.posexplode("matches").alias("_pos", "m"))
    fields = match_fields(F.col("m"))
    return exploded.select(
        "pool_id", "payload_id",
        (F.col("_pos") + 1).cast("int").alias("match_no"),
        *(value.alias(name) for name, value in fields.items()),
        F.when(fields["home_goals"].isNotNull(), F.lit(FINISHED)).otherwise(F.lit(SCHEDULED)).alias("status"),
    )


def feed_ingest(payloads: DataFrame) -> FeedIngest:
    """Flatten the latest valid snapshot of each pool and quarantine unusable payloads."""
    parsed = parse_feed_payloads(payloads)
    quarantine = parsed.filter(~F.col("valid")).select("payload_id", "pool_id", "fetched_at", "reason")
    return FeedIngest(flatten_matches(latest_valid_payloads(parsed)), quarantine)


def feed_csv_frame(feed: DataFrame) -> DataFrame:
    """The flattened feed with the export's column names and text date."""
    return feed.select(
        "pool_id", "match_no",
        F.col("round").alias("rodada"),
        F.date_format("match_date", "yyyy-MM-dd").alias("data"),
        F.col("kickoff_time").alias("hora"),
        F.col("team1").alias("time_casa"),
        F.col("team2").alias("time_fora"),
        F.col("home_goals").alias("gols_casa"),
        F.col("away_goals").alias("gols_fora"),
        "status",
    )


FEED_CSV_SCHEMA = (
    "pool_id bigint, match_no int, rodada string, data string, hora string, time_casa string, "
    "time_fora string, gols_casa int, gols_fora int, status string"
)


def export_feed_csv(feed: DataFrame, path: str) -> None:
    """Write UTF-8 CSV part files with a header row and no byte-order mark.

    Empty strings are quoted so that they read back as empty text, not NULL.
    """
    (feed_csv_frame(feed).write.mode("overwrite")
     .option("header", True).option("encoding", "UTF-8")
     .option("emptyValue", '""').option("nullValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_feed_csv(spark, path: str) -> DataFrame:
    """Read an export back; only an unquoted empty field is NULL, a quoted one is empty text."""
    return (spark.read.schema(FEED_CSV_SCHEMA)
            .option("header", True).option("encoding", "UTF-8")
            .option("emptyValue", "").option("nullValue", "\u0001")
            .csv(path))
