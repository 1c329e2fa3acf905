"""Input tables: names, schemas and a lazy loader over a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The landed input tables this package reads, each stored as <root>/<name>.parquet.
INPUT_TABLES = (
    "match_results",
    "feed_payloads",
    "team_roster",
    "name_aliases",
    "source_pages",
    "country_codes",
    "indicator_payloads",
    "hdi_rows",
    "gazetteer_rows",
    "climate_payloads",
    "lab_models",
    "match_venues",
)

MATCH_RESULTS_SCHEMA = (
    "match_id bigint, pool_id bigint, date date, home_team string, away_team string, "
    "home_score int, away_score int, tournament string, city string, country string, "
    "neutral boolean, loaded_at timestamp_ntz"
)

FEED_PAYLOADS_SCHEMA = "payload_id bigint, pool_id bigint, fetched_at timestamp_ntz, body string"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


class Inputs:
    """Lazily reads each input table of one folder, once per instance."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = self.spark.read.parquet(table_path(self.root, name))
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return self.table(name)
        raise AttributeError(name)
