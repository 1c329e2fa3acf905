"""Weather and elevation API responses averaged per city."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CLIMATE_BODY_SCHEMA = (
    "daily struct<temperature_2m_mean array<double>, relative_humidity_2m_mean array<double>>, "
    "elevation array<double>"
)

ANNUAL_WINDOW = (dt.date(2023, 1, 1), dt.date(2023, 12, 31))
HOST_WINDOW = (dt.date(2023, 6, 1), dt.date(2023, 7, 31))


def mean_non_null(arr: Column) -> Column:
    """Mean of the non-NULL elements; NULL for an empty, absent or all-NULL array."""
    kept = F.filter(arr, lambda x: x.isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(kept) > 0, total / F.size(kept))


def _latest(payloads: DataFrame) -> DataFrame:
    w = Window.partitionBy("geonameid").orderBy(F.col("request_id").desc())
    return payloads.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r")


def weather_means(payloads: DataFrame, window: tuple[dt.date, dt.date]) -> DataFrame:
    """Per city, mean daily temperature and humidity of its latest payload for the window."""
    start, end = window
    weather = payloads.filter((F.col("kind") == "weather") & (F.col("start_date") == F.lit(start))
                              & (F.col("end_date") == F.lit(end)))
    doc = F.from_json("body", CLIMATE_BODY_SCHEMA)
    return _latest(weather).select(
        "geonameid",
        mean_non_null(doc["daily"]["temperature_2m_mean"]).alias("avg_temperature"),
        mean_non_null(doc["daily"]["relative_humidity_2m_mean"]).alias("avg_humidity"),
    )


def elevations(payloads: DataFrame) -> DataFrame:
    """Per city, the first value of its latest elevation payload (NULL if empty)."""
    doc = F.from_json("body", CLIMATE_BODY_SCHEMA)
    return _latest(payloads.filter(F.col("kind") == "elevation")).select(
        "geonameid", F.get(doc["elevation"], 0).alias("elevation_meters"))


def city_environment(climate: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Mean 2023 temperature and humidity and elevation per city with any climate payload."""
    cities = climate.select("geonameid").distinct()
    return (gazetteer.join(cities, "geonameid", "left_semi")
            .join(weather_means(climate, ANNUAL_WINDOW), "geonameid", "left")
            .join(elevations(climate), "geonameid", "left")
            .select("geonameid", F.col("name").alias("city_name"), "country_code",
                    F.col("avg_temperature").alias("avg_temperature_annual"),
                    F.col("avg_humidity").alias("avg_humidity_annual"),
                    "elevation_meters"))


def host_city_environment(climate: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Mean June–July 2023 temperature and humidity and elevation per host city."""
    means = weather_means(climate, HOST_WINDOW)
    return (gazetteer.join(means, "geonameid", "inner")
            .join(elevations(climate), "geonameid", "left")
            .select("geonameid", F.col("name").alias("city"), "latitude", "longitude",
                    F.col("avg_temperature").alias("avg_temperature_jun_jul"),
                    F.col("avg_humidity").alias("avg_humidity_jun_jul"),
                    "elevation_meters"))
