"""Team-name conforming against the per-pool, per-source alias table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def name_key(col: Column) -> Column:
    """Lookup key of a spelling: lower-cased and trimmed; accents are kept."""
    return F.lower(F.trim(col))


def alias_lookup(aliases: DataFrame, source: str) -> DataFrame:
    """One row per (pool_id, key) for one source, with the smallest canonical name.

    Keys are unique, so joining a table to this lookup never multiplies its rows.
    """
    return (aliases.filter(F.col("source") == source)
            .groupBy("pool_id", name_key(F.col("alias")).alias("_alias_key"))
            .agg(F.min("canonical_name").alias("_canonical")))


def conform_names(df: DataFrame, columns: dict[str, str], aliases: DataFrame, source: str) -> DataFrame:
    """Add conformed copies of name columns: {output_column: input_column}.

    A name whose key matches an alias of the same pool and source takes that
    alias's canonical name; any other name is trimmed.  NULL stays NULL.
    """
    lookup = alias_lookup(aliases, source)
    out = df
    for target, source_col in columns.items():
        side = lookup.withColumnsRenamed({"_alias_key": f"_k_{target}", "_canonical": f"_c_{target}"})
        out = (out.withColumn(f"_k_{target}", name_key(F.col(source_col)))
               .join(side, on=["pool_id", f"_k_{target}"], how="left")
               .withColumn(target, F.coalesce(F.col(f"_c_{target}"), F.trim(F.col(source_col))))
               .drop(f"_k_{target}", f"_c_{target}"))
    return out
