"""Cleaning the register into one row per building, with codes and U-values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig
from heatledger.functions.columns import dec, u_value
from heatledger.operators.lookups import attach_codes, bounded_broadcast, canonical_names

CLEAN_COLUMNS = ["building_id", "build_year", "area_m2", "municipality", "energy_label",
                 "municipality_code", "u_value"]

# A space, an opening parenthesis, anything (newlines too), the last closing one.
_LABEL_SUFFIX = r"(?s) \(.*\)"


def is_valid_building(cfg: HeatConfig = DEFAULT_CONFIG) -> Column:
    """A year in range, 0 < area < max and a non-NULL municipality."""
    return (F.col("build_year").between(cfg.year_min, cfg.year_max)
            & (F.col("area_m2") > 0)
            & (F.col("area_m2") < dec(cfg.max_area_m2))
            & F.col("municipality").isNotNull())


def valid_buildings(typed: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows with a year in range, 0 < area < max and a non-NULL municipality."""
    return typed.filter(is_valid_building(cfg))


def clean_text(df: DataFrame) -> DataFrame:
    """Trim spaces (U+0020 only) from the municipality; strip a `` (…)`` label suffix."""
    return (df.withColumn("municipality", F.trim(F.col("municipality")))
              .withColumn("energy_label", F.regexp_replace("energy_label", _LABEL_SUFFIX, "")))


def keep_largest(df: DataFrame, prefer: str | None = None) -> DataFrame:
    """One row per building_id: the largest area, ties by year, municipality, label.

    ``row_number() == 1`` lets Spark keep the top row per key within each input
    partition before the shuffle, so a building repeated millions of times
    moves only one row per partition.  With ``prefer``, rows where that
    boolean column is true rank before all others.
    """
    first = [F.col(prefer).desc()] if prefer else []
    w = Window.partitionBy("building_id").orderBy(
        *first,
        F.col("area_m2").desc_nulls_last(),
        F.col("build_year").asc_nulls_last(),
        F.col("municipality").asc_nulls_last(),
        F.col("energy_label").asc_nulls_last())
    return (df.withColumn("_rn", F.row_number().over(w))
              .filter(F.col("_rn") == 1).drop("_rn"))


def clean_buildings(register: DataFrame, renames: DataFrame, municipalities: DataFrame,
                    cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """The cleaned register: filter, clean text, deduplicate, rename, code, U-value.

    ``register`` holds typed years and areas; when it also has a ``reason``
    column (lines that did not parse), only rows with a NULL reason count.
    An invalid larger row never hides a valid smaller one: valid rows rank
    first within each building and the rest are dropped after ranking.  This
    equals filtering first, but evaluates the parsing expressions once per
    row instead of copying them into a pushed-down filter.  Renames apply
    once, by exact text.
    """
    ok = is_valid_building(cfg)
    if "reason" in register.columns:
        ok = ok & F.col("reason").isNull()
    df = register.select("building_id", "build_year", "area_m2", "municipality", "energy_label",
                         ok.alias("_valid"))
    df = keep_largest(clean_text(df), prefer="_valid").filter(F.col("_valid")).drop("_valid")
    df = canonical_names(df, renames, cfg=cfg)
    df = attach_codes(df, municipalities, cfg=cfg)
    df = df.withColumn("u_value", u_value(F.col("build_year"), cfg))
    return df.select(*CLEAN_COLUMNS)


def coded_register(accepted: DataFrame, renames: DataFrame, municipalities: DataFrame,
                   cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """All accepted register rows, municipality trimmed, renamed and coded; no filter."""
    df = accepted.withColumn("municipality", F.trim(F.col("municipality")))
    df = canonical_names(df, renames, cfg=cfg)
    return attach_codes(df, municipalities, cfg=cfg)


def year_periods(bands: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """``_year, period, u_value`` for every year that a band covers."""
    years = (bands.select(F.explode(F.sequence("year_min", "year_max")).alias("_year"),
                          "period", F.col("u_value").cast("decimal(3,2)").alias("u_value")))
    return bounded_broadcast(years, cfg.lookup_max_rows)


def building_periods(buildings: DataFrame, bands: DataFrame,
                     cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Attach the construction period and U-value of the band containing build_year.

    The closed ranges are expanded to one row per year, so the lookup is an
    equi-join on the year rather than a range (nested-loop) join.  The
    expansion is bounded by the span of years the bands cover.
    """
    years = year_periods(bands, cfg)
    b = buildings.select("building_id", "build_year")
    return (b.join(years, b["build_year"] == years["_year"], "left")
             .select("building_id", "build_year", "period", "u_value"))
