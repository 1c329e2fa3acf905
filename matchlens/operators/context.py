"""Team context: ranking, squad value, country indicators, HDI, top cities, climate profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.names import conform_names
from matchlens.sources.indicators import INDICATOR_NAMES

TOP_CITIES = 10


def _teams(dim: DataFrame) -> DataFrame:
    return dim.select("pool_id", F.col("country_name").alias("team_name"), "iso3")


def team_ranking(dim: DataFrame, ranking: DataFrame) -> DataFrame:
    """Rank and points per roster team; the smallest rank if a name appears twice."""
    best = (ranking.groupBy("pool_id", "team_name")
            .agg(F.min(F.struct("fifa_rank", "fifa_points")).alias("_r")))
    return (_teams(dim).join(best, ["pool_id", "team_name"], "left")
            .select("pool_id", "team_name", "iso3",
                    F.col("_r.fifa_rank").alias("fifa_rank"), F.col("_r.fifa_points").alias("fifa_points")))


def team_market_value(dim: DataFrame, squads: DataFrame, aliases: DataFrame) -> DataFrame:
    """Squad figures per roster team, squad names conformed with the `squad` aliases."""
    named = conform_names(squads, {"_conformed": "team_name"}, aliases, "squad")
    best = (named.groupBy("pool_id", F.col("_conformed").alias("team_name"))
            .agg(F.min(F.struct("page_row", "players_count", "avg_age", "market_value_text",
                                "market_value_eur")).alias("_s")))
    players = F.col("_s.players_count")
    value = F.col("_s.market_value_eur")
    return (_teams(dim).join(best, ["pool_id", "team_name"], "left")
            .select("pool_id", "team_name", "iso3",
                    players.alias("players_count"), F.col("_s.avg_age").alias("avg_age"),
                    F.col("_s.market_value_text").alias("market_value_text"),
                    value.alias("market_value_eur"),
                    F.when(players != 0, F.try_divide(value, players)).alias("avg_market_value_eur")))


def country_latest_indicators(indicators: DataFrame) -> DataFrame:
    """Latest non-null year of each indicator per country, pivoted to values and years."""
    latest = (indicators.groupBy("iso3", "indicator_name")
              .agg(F.max(F.struct("year", "value")).alias("_l"),
                   F.max("country_name_api").alias("_name")))
    names = list(INDICATOR_NAMES.values())
    aggs = [F.max("_name").alias("country_name_api")]
    aggs += [F.max(F.when(F.col("indicator_name") == n, F.col("_l.value"))).alias(n) for n in names]
    year_cols = {"gdp_current_usd": "gdp_year", "gdp_per_capita_current_usd": "gdp_per_capita_year",
                 "population_total": "population_year", "life_expectancy": "life_expectancy_year"}
    aggs += [F.max(F.when(F.col("indicator_name") == n, F.col("_l.year"))).cast("int").alias(year_cols[n])
             for n in names]
    return latest.groupBy("iso3").agg(*aggs)


def country_latest_hdi(hdi: DataFrame) -> DataFrame:
    """The latest-year HDI row per country (ties: greater hdi, then greater name)."""
    best = hdi.groupBy("iso3").agg(F.max(F.struct("year", "hdi", "country_name_api")).alias("_b"))
    return best.select("iso3", F.col("_b.country_name_api").alias("country_name_api"),
                       F.col("_b.year").alias("year"), F.col("_b.hdi").alias("hdi"))


def team_country_indicators(dim: DataFrame, latest: DataFrame) -> DataFrame:
    return (_teams(dim).join(latest.drop("country_name_api"), "iso3", "left")
            .select("pool_id", "team_name", "iso3", "gdp_current_usd", "gdp_per_capita_current_usd",
                    "population_total", "life_expectancy", "gdp_year", "gdp_per_capita_year",
                    "population_year", "life_expectancy_year"))


def team_hdi(dim: DataFrame, latest: DataFrame) -> DataFrame:
    return (_teams(dim).join(latest.select("iso3", "hdi", F.col("year").alias("hdi_year")), "iso3", "left")
            .select("pool_id", "team_name", "iso3", "hdi", "hdi_year"))


def country_top_cities(gazetteer: DataFrame, country_codes: DataFrame, dim: DataFrame,
                       k: int = TOP_CITIES) -> DataFrame:
    """The k most populous places of each roster country (ties by geonameid)."""
    iso = country_codes.groupBy(F.col("iso2").alias("country_code")).agg(F.min("iso3").alias("iso3"))
    roster_iso = dim.filter(F.col("iso3").isNotNull()).select("iso3").distinct()
    places = (gazetteer.join(iso, "country_code", "inner")
              .join(roster_iso, "iso3", "left_semi"))
    w = Window.partitionBy("iso3").orderBy(F.col("population").desc(), F.col("geonameid").asc())
    return (places.withColumn("city_rank", F.row_number().over(w))
            .filter(F.col("city_rank") <= k)
            .select("iso3", F.col("city_rank").cast("int").alias("city_rank"), "geonameid",
                    F.col("name").alias("city_name"), F.col("asciiname").alias("city_ascii_name"),
                    "country_code", "latitude", "longitude", "population"))


def team_environment_profile(dim: DataFrame, top_cities: DataFrame, city_env: DataFrame) -> DataFrame:
    """Unweighted climate and altitude means over a country's top cities with data."""
    cities = top_cities.select("iso3", "geonameid").join(
        city_env.select("geonameid", "avg_temperature_annual", "avg_humidity_annual", "elevation_meters"),
        "geonameid", "inner")
    per_country = cities.groupBy("iso3").agg(
        F.avg("avg_temperature_annual").alias("avg_temperature_annual"),
        F.avg("avg_humidity_annual").alias("avg_humidity_annual"),
        F.avg("elevation_meters").alias("avg_elevation_meters"),
        F.min("elevation_meters").alias("min_elevation_meters"),
        F.max("elevation_meters").alias("max_elevation_meters"),
        F.count(F.lit(1)).alias("cities_used"))
    return (_teams(dim).join(per_country, "iso3", "left")
            .select("pool_id", "team_name", "iso3", "avg_temperature_annual", "avg_humidity_annual",
                    "avg_elevation_meters", "min_elevation_meters", "max_elevation_meters",
                    F.coalesce(F.col("cities_used"), F.lit(0)).cast("bigint").alias("cities_used")))
