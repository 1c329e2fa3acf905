"""Data-quality reports: input readiness and enrichment coverage gaps."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from matchlens.tables import INPUT_TABLES, table_path

ROWS_REQUIRED = ("match_results", "feed_payloads", "team_roster", "lab_models")
READINESS_SCHEMA = "table_name string, exists boolean, row_count bigint, rows_required boolean, ready boolean"


def _open(spark: SparkSession, root: str, name: str) -> DataFrame | None:
    try:
        return spark.read.parquet(table_path(root, name))
    except AnalysisException:
        return None


def table_readiness(spark: SparkSession, root: str, names: Iterable[str] = INPUT_TABLES,
                    rows_required: Iterable[str] = ROWS_REQUIRED) -> DataFrame:
    """One row per listed table: exists, row count (NULL if missing), and ready.

    Counts of the present tables run as one union of global aggregates (Parquet
    answers them from footers), so every gap is reported by a single job.
    """
    required = set(rows_required)
    parts = []
    missing = []
    for name in names:
        df = _open(spark, root, name)
        if df is None:
            missing.append(name)
            continue
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count"))
    rows = [(n, False, None) for n in missing]
    absent = spark.createDataFrame(rows, "table_name string, exists boolean, row_count bigint")
    report = absent
    for part in parts:
        report = report.unionByName(part)
    req = F.col("table_name").isin(*required) if required else F.lit(False)
    return report.select(
        "table_name", "exists", "row_count", req.alias("rows_required"),
        (F.col("exists") & ((F.col("row_count") > 0) | ~req)).alias("ready"))


def assert_ready(report: DataFrame) -> None:
    """Raise listing every table that is not ready."""
    bad = [r["table_name"] for r in report.filter(~F.col("ready")).select("table_name").collect()]
    if bad:
        raise RuntimeError(f"input tables missing or empty: {', '.join(sorted(bad))}")


def coverage_gaps(dim: DataFrame, ranking: DataFrame, indicators: DataFrame, market: DataFrame,
                  matches: DataFrame, strength: DataFrame) -> DataFrame:
    """One row per gap: teams lacking ISO3, rank, indicators or squad value; matches lacking a team or rating."""
    key = ["pool_id", "team_name"]
    teams = (dim.select("pool_id", F.col("country_name").alias("team_name"), "iso3")
             .join(ranking.select(*key, "fifa_rank"), key, "left")
             .join(indicators.select(*key, "gdp_current_usd", "gdp_per_capita_current_usd", "population_total",
                                     "life_expectancy"), key, "left")
             .join(market.select(*key, "market_value_eur"), key, "left"))
    no_indicators = (F.col("gdp_current_usd").isNull() & F.col("gdp_per_capita_current_usd").isNull()
                     & F.col("population_total").isNull() & F.col("life_expectancy").isNull())
    team_gaps = F.array_compact(F.array(
        F.when(F.col("iso3").isNull(), F.lit("no_iso3")),
        F.when(F.col("fifa_rank").isNull(), F.lit("no_rank")),
        F.when(no_indicators, F.lit("no_indicators")),
        F.when(F.col("market_value_eur").isNull(), F.lit("no_squad_value"))))
    team_rows = teams.select("pool_id", F.explode(team_gaps).alias("gap"), F.col("team_name").alias("subject"),
                             F.lit(None).cast("bigint").alias("match_id"))
    rated = strength.select("pool_id", "team_name", F.lit(True).alias("_rated"))
    home = rated.withColumnsRenamed({"team_name": "home_team", "_rated": "_home_rated"})
    away = rated.withColumnsRenamed({"team_name": "away_team", "_rated": "_away_rated"})
    m = (matches.select("pool_id", "match_id", "home_team", "away_team")
         .join(home, ["pool_id", "home_team"], "left").join(away, ["pool_id", "away_team"], "left"))
    no_team = F.col("home_team").isNull() | F.col("away_team").isNull()
    no_strength = F.col("_home_rated").isNull() | F.col("_away_rated").isNull()
    match_gaps = F.array_compact(F.array(F.when(no_team, F.lit("no_team")), F.when(no_strength, F.lit("no_strength"))))
    subject = F.concat_ws(" x ", F.coalesce("home_team", F.lit("NULL")), F.coalesce("away_team", F.lit("NULL")))
    match_rows = m.select("pool_id", F.explode(match_gaps).alias("gap"), subject.alias("subject"), "match_id")
    return team_rows.unionByName(match_rows)
