"""HTML tables of landed pages as rows, extracted with JVM-side regular expressions.

The landed pages are machine-generated listings with flat `<table>` markup, so
tables, rows and cells are cut out with `regexp_extract_all` and higher-order
array functions; no Python worker is involved and the work is split by page.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TABLE = r"(?is)<table\b[^>]*>(.*?)</table>"
_ROW = r"(?is)<tr\b[^>]*>(.*?)</tr>"
_HEADER_CELL = r"(?is)<th\b[^>]*>(.*?)</th>"
_BODY_CELL = r"(?is)<td\b[^>]*>(.*?)</td>"

# Character references decoded in cell text: reference, character.
_ENTITIES = (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&"))


def cell_text(cell: Column) -> Column:
    """Text of a cell: inner tags removed, common character references decoded."""
    text = F.regexp_replace(cell, r"<[^>]*>", "")
    for ref, char in _ENTITIES:
        text = F.replace(text, F.lit(ref), F.lit(char))
    return text


def _unique_headers(headers: Column) -> Column:
    """Suffix repeated headers with `.1`, `.2`, … in order of appearance."""
    def rename(h, i):
        seen = F.size(F.filter(F.slice(headers, 1, i), lambda x: x == h))
        return F.when(seen > 0, F.concat(h, F.lit("."), seen.cast("string"))).otherwise(h)
    return F.transform(headers, rename)


def _once(value: Column, body) -> Column:
    """An expression that uses a value several times but computes it once."""
    return F.get(F.transform(F.array(value), body), 0)


def _parsed(table_index: int) -> Column:
    """A page's table_index-th table: whether it exists, its header names and its body rows.

    It belongs in a column of its own, below anything that multiplies a page's rows,
    so that a page isn't parsed again for each row and header of its table.
    """
    def of_rows(rows: Column) -> Column:
        header_row = F.get(F.filter(rows, lambda r: r.rlike(r"(?i)<th\b")), 0)
        headers = F.transform(F.regexp_extract_all(header_row, F.lit(_HEADER_CELL), 1), lambda c: F.trim(cell_text(c)))
        return F.struct(
            rows.isNotNull().alias("has_table"),
            F.coalesce(_once(headers, _unique_headers), F.array().cast("array<string>")).alias("headers"),
            F.filter(rows, lambda r: r.rlike(r"(?i)<td\b")).alias("body"))
    table = F.get(F.regexp_extract_all(F.col("html"), F.lit(_TABLE), 1), table_index)
    return _once(F.regexp_extract_all(table, F.lit(_ROW), 1), of_rows)


def html_table_rows(pages: DataFrame, table_index: int = 0) -> DataFrame:
    """One row per body row of the table_index-th (0-based) table of every page.

    Carries the page keys, the table's header names (repeats suffixed `.1`), the
    positional cell texts and a header-keyed map of them.  Pages without such a
    table, or tables without body rows, give no rows.
    """
    keys = ["page_id", "pool_id", "kind", "page_no", "fetched_at"]
    keyed = pages.select(*keys, _parsed(table_index).alias("_table")).select(
        *keys, F.col("_table.headers").alias("headers"), F.posexplode("_table.body").alias("_pos", "_row"))
    keyed = keyed.withColumn("_values", F.transform(F.regexp_extract_all(F.col("_row"), F.lit(_BODY_CELL), 1), cell_text))
    pairs = F.zip_with(F.col("headers"), F.col("_values"), lambda k, v: F.struct(k.alias("k"), v.alias("v")))
    entries = F.filter(pairs, lambda e: e["k"].isNotNull())
    return keyed.select(
        *keys,
        F.lit(table_index).alias("table_index"),
        (F.col("_pos") + 1).cast("int").alias("row_no"),
        "headers",
        F.col("_values").alias("values"),
        F.map_from_entries(entries).alias("cells"),
    )


def table_headers(pages: DataFrame, table_index: int = 0) -> DataFrame:
    """Per page: whether the table exists and its header names (for page checks)."""
    return pages.select("page_id", "pool_id", "kind", "page_no", "fetched_at", _parsed(table_index).alias("_table")).select(
        "page_id", "pool_id", "kind", "page_no", "fetched_at", "_table.has_table", "_table.headers")
