"""World ranking and squad market values extracted from landed HTML pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.functions.money import parse_money
from matchlens.functions.names import conform_names
from matchlens.sources.html import html_table_rows, table_headers

RANKING_HEADERS = ("P", "Equipe", "Pontos")
MAX_RANKING_PAGES = 11


def latest_pages(pages: DataFrame, kind: str) -> DataFrame:
    """Latest fetch of each (pool, page_no) for one page kind."""
    w = Window.partitionBy("pool_id", "page_no").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    return (pages.filter(F.col("kind") == kind)
            .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))


def _filled(c: Column) -> Column:
    return c.isNotNull() & (F.trim(c) != "")


def ranking_load(pages: DataFrame, aliases: DataFrame) -> DataFrame:
    """The ranking table of each pool from pages 1..11, stopping at the first bad page.

    A page is bad when its first table lacks one of P, Equipe, Pontos or has no
    complete row.  Incomplete rows are dropped, names are conformed with the
    `ranking` aliases, and each rank keeps its first row (tied teams are lost).
    """
    ranking_pages = latest_pages(pages, "ranking").filter(F.col("page_no").between(1, MAX_RANKING_PAGES))
    rows = html_table_rows(ranking_pages, 0)
    cell = {h: F.col("cells")[h] for h in RANKING_HEADERS}
    complete = _filled(cell["P"]) & _filled(cell["Equipe"]) & _filled(cell["Pontos"])
    rows = rows.withColumn("_complete", F.coalesce(complete, F.lit(False)))
    has_complete = rows.groupBy("page_id").agg(F.max("_complete").alias("_any_complete"))
    heads = table_headers(ranking_pages, 0)
    has_headers = F.lit(True)
    for h in RANKING_HEADERS:
        has_headers = has_headers & F.array_contains("headers", h)
    page_ok = (heads.join(has_complete, "page_id", "left")
               .select("pool_id", "page_no",
                       (has_headers & F.coalesce(F.col("_any_complete"), F.lit(False))).alias("_ok")))
    first_bad = (page_ok.groupBy("pool_id")
                 .agg(F.min(F.when(~F.col("_ok"), F.col("page_no"))).alias("_first_bad")))
    kept = (rows.filter("_complete").join(first_bad, "pool_id", "left")
            .filter(F.col("_first_bad").isNull() | (F.col("page_no") < F.col("_first_bad"))))
    parsed = kept.select(
        "pool_id", "page_no", "row_no",
        F.trim(cell["P"]).try_cast("int").alias("fifa_rank"),
        F.trim(cell["Equipe"]).alias("team_name_pt"),
        F.trim(cell["Pontos"]).try_cast("double").alias("fifa_points"),
    ).filter(F.col("fifa_rank").isNotNull())
    w = Window.partitionBy("pool_id", "fifa_rank").orderBy("page_no", "row_no")
    first = parsed.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    named = conform_names(first, {"team_name": "team_name_pt"}, aliases, "ranking")
    return named.select("pool_id", "fifa_rank", "team_name_pt", "fifa_points", "team_name")


def squad_values_load(pages: DataFrame) -> DataFrame:
    """Squad size, mean age and market value per team from the second table of the squad page.

    Columns are read by position (team, squad size, mean age, value, value per
    player) because the page repeats the `Club` header.
    """
    w = Window.partitionBy("pool_id").orderBy(F.col("fetched_at").desc(), F.col("page_id").desc())
    squad_page = (pages.filter(F.col("kind") == "squad")
                  .withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r"))
    rows = html_table_rows(squad_page, 1)
    v = F.col("values")
    parsed = rows.select(
        "pool_id", "row_no",
        F.trim(F.get(v, 0)).alias("team_name"),
        F.trim(F.get(v, 1)).try_cast("int").alias("players_count"),
        F.trim(F.get(v, 2)).try_cast("double").alias("avg_age"),
        F.trim(F.get(v, 3)).alias("market_value_text"),
        F.trim(F.get(v, 4)).alias("avg_market_value_text"),
    ).filter(F.col("team_name").isNotNull())
    first = Window.partitionBy("pool_id", "team_name").orderBy("row_no")
    parsed = parsed.withColumn("_r", F.row_number().over(first)).filter(F.col("_r") == 1)
    value = parse_money(F.col("market_value_text"))
    return parsed.select(
        "pool_id", "team_name", "players_count", "avg_age", "market_value_text", "avg_market_value_text",
        value.alias("market_value_eur"),
        F.when(F.col("players_count") != 0, F.try_divide(value, F.col("players_count"))).alias("avg_market_value_eur"),
        F.col("row_no").alias("page_row"),
    )
