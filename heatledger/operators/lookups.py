"""Joins against small lookup tables (renames, municipality codes, station map).

A lookup is broadcast only after its row count has been checked against a
bound; beyond the bound the same join runs as an ordinary shuffle join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    The count reads only the small table.  Larger tables are returned as they
    are, so Spark plans a shuffle join (or AQE converts it at run time).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def canonical_names(df: DataFrame, renames: DataFrame, column: str = "municipality",
                    cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Replace a municipality equal to a rename's old_name by its new_name (one hop, exact)."""
    r = bounded_broadcast(
        renames.select(F.col("old_name").alias("_old"), F.col("new_name").alias("_new")),
        cfg.lookup_max_rows)
    return (df.join(r, df[column] == r["_old"], "left")
              .withColumn(column, F.coalesce(F.col("_new"), F.col(column)))
              .drop("_old", "_new"))


def attach_codes(df: DataFrame, municipalities: DataFrame, column: str = "municipality",
                 cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add municipality_code of the exactly equal current name, 0 when none matches."""
    m = bounded_broadcast(
        municipalities.select(F.col("municipality").alias("_name"),
                              F.col("municipality_code").alias("_code")),
        cfg.lookup_max_rows)
    return (df.join(m, df[column] == m["_name"], "left")
              .withColumn("municipality_code", F.coalesce(F.col("_code"), F.lit(0)).cast("int"))
              .drop("_name", "_code"))


def attach_station(df: DataFrame, station_map: DataFrame,
                   cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Inner join on municipality_code: unmapped codes (including 0) drop out."""
    s = bounded_broadcast(station_map.select("municipality_code", "station"), cfg.lookup_max_rows)
    return df.join(s, "municipality_code", "inner")


def attach_scalar(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row result (a global aggregate) to every row.

    A global aggregate has exactly one row, so broadcasting it is safe; the
    join on a constant key plans as a broadcast join without a shuffle.
    """
    return (df.withColumn("_one", F.lit(1))
              .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left")
              .drop("_one"))
