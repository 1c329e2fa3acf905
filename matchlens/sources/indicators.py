"""Country indicators (paged JSON API payloads) and human development index rows."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Indicator codes of the API and the column name each one becomes.
INDICATOR_NAMES = {
    "NY.GDP.MKTP.CD": "gdp_current_usd",
    "NY.GDP.PCAP.CD": "gdp_per_capita_current_usd",
    "SP.POP.TOTL": "population_total",
    "SP.DYN.LE00.IN": "life_expectancy",
}

OBSERVATIONS_SCHEMA = "array<struct<countryiso3code string, country struct<value string>, date string, value double>>"


def hdi_load(hdi_rows: DataFrame) -> DataFrame:
    """Rows that carry both a country code and a value; regional aggregates drop out."""
    return (hdi_rows.filter(F.col("code").isNotNull() & F.col("hdi").isNotNull())
            .select(F.col("code").alias("iso3"), F.col("entity").alias("country_name_api"),
                    F.col("year").cast("int").alias("year"), F.col("hdi").cast("double").alias("hdi")))


class IndicatorLoad(NamedTuple):
    rows: DataFrame
    skipped: DataFrame


def _indicator_name(code):
    expr = None
    for key, name in INDICATOR_NAMES.items():
        expr = (F.when(code == key, F.lit(name)) if expr is None else expr.when(code == key, F.lit(name)))
    return expr


def indicator_load(payloads: DataFrame, roster: DataFrame) -> IndicatorLoad:
    """Long yearly rows for roster countries from `[metadata, [observations]]` bodies.

    Bodies that are not a two-element array with an array second (the API's
    error envelopes) are skipped and reported with their payload id.
    """
    second = F.get_json_object("body", "$[1]")
    checked = payloads.select(
        "payload_id", "indicator_code", "page", "body",
        (F.coalesce(F.json_array_length("body"), F.lit(-1)) == 2).alias("_pair"),
        F.json_array_length(second).isNotNull().alias("_array_second"),
    )
    ok = F.col("_pair") & F.col("_array_second")
    skipped = checked.filter(~ok).select("payload_id", "indicator_code", "page",
                                         F.lit("error envelope").alias("reason"))
    obs = checked.filter(ok).select(
        "indicator_code",
        F.explode(F.from_json(F.get_json_object("body", "$[1]"), OBSERVATIONS_SCHEMA)).alias("o"))
    countries = (roster.filter(F.col("iso3").isNotNull())
                 .select(F.col("iso3").alias("_iso3")).distinct())
    rows = (obs.select(
        F.col("o.countryiso3code").alias("iso3"),
        F.col("o.country.value").alias("country_name_api"),
        "indicator_code",
        _indicator_name(F.col("indicator_code")).alias("indicator_name"),
        F.col("o.date").try_cast("int").alias("year"),
        F.col("o.value").alias("value"))
        .filter(F.col("value").isNotNull() & (F.trim(F.col("iso3")) != ""))
        .join(countries, F.col("iso3") == F.col("_iso3"), "left_semi")
        .distinct())
    return IndicatorLoad(rows, skipped)
