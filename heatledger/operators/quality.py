"""Data checks: each finds violating rows and the suite reports pass, warn or error.

Row-level checks on one table (not_null, positive, not_negative, range) run
as a single aggregate pass with one ``count_if`` per check; unique and
accepted-values checks need one grouped pass each.  Results are unpivoted
into one report row per check.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["check_name", "failures", "severity", "status"]


@dataclass(frozen=True)
class Check:
    """One data check on a column (or a tuple of columns for ``unique``)."""

    table: str
    column: str
    test: str  # not_null, unique, accepted_values, positive, not_negative, range
    severity: str = "error"
    lo: float | None = None
    hi: float | None = None
    values: tuple | None = None  # accepted values given inline
    values_from: str | None = None  # or: name of a table whose column lists them
    columns: tuple | None = None  # unique over several columns

    @property
    def name(self) -> str:
        return f"{self.table}.{self.column}.{self.test}"


class CheckFailed(RuntimeError):
    """Raised when an error-severity check finds violations."""


def _row_condition(c: Check):
    col = F.col(c.column)
    if c.test == "not_null":
        return col.isNull()
    if c.test == "positive":
        return col <= 0
    if c.test == "not_negative":
        return col < 0
    if c.test == "range":
        return (col < F.lit(c.lo)) | (col > F.lit(c.hi))
    return None


def _failures(check: Check, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame | None:
    """One-row DataFrame (check_name, failures) for grouped checks."""
    if check.test == "unique":
        cols = list(check.columns or (check.column,))
        nonnull = None
        for c in cols:
            cond = F.col(c).isNotNull()
            nonnull = cond if nonnull is None else nonnull & cond
        repeated = (df.filter(nonnull).groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
                    .filter(F.col("_n") > 1))
        return repeated.agg(F.count(F.lit(1)).alias("failures"))
    if check.test == "accepted_values":
        vals = df.select(F.col(check.column).alias("_v")).filter(F.col("_v").isNotNull())
        if check.values is not None:
            outside = vals.filter(~F.col("_v").isin(*check.values))
        else:
            allowed = tables[check.values_from].select(F.col(check.column).alias("_v"))
            outside = vals.join(allowed.distinct(), "_v", "left_anti")
        return outside.agg(F.count_distinct("_v").alias("failures"))
    return None


def violations(df: DataFrame, check: Check, allowed: DataFrame | None = None) -> DataFrame:
    """The rows a check finds: NULLs, values out of range, repeated keys with their
    counts, or values outside the accepted list with their counts."""
    cond = _row_condition(check)
    if cond is not None:
        return df.filter(cond)
    if check.test == "unique":
        cols = list(check.columns or (check.column,))
        keyed = df.dropna(subset=cols)
        return keyed.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    vals = df.filter(F.col(check.column).isNotNull())
    if check.values is not None:
        outside = vals.filter(~F.col(check.column).isin(*check.values))
    else:
        outside = vals.join(allowed.select(check.column).distinct(), check.column, "left_anti")
    return outside.groupBy(check.column).agg(F.count(F.lit(1)).alias("rows"))


def run_checks(tables: dict[str, DataFrame], checks: list[Check]) -> DataFrame:
    """Evaluate ``checks`` against ``tables`` and return the report.

    Columns: check_name, failures (violating rows; distinct repeated or
    unlisted values for unique and accepted-values checks), severity, status.
    """
    parts: list[DataFrame] = []
    by_table: dict[str, list[Check]] = {}
    for c in checks:
        if _row_condition(c) is not None:
            by_table.setdefault(c.table, []).append(c)
        else:
            f = _failures(c, tables[c.table], tables)
            parts.append(f.select(F.lit(c.name).alias("check_name"),
                                  F.col("failures").cast("bigint").alias("failures"),
                                  F.lit(c.severity).alias("severity")))
    for table, cs in by_table.items():
        wide = tables[table].agg(*[F.count_if(_row_condition(c)).alias(f"c{i}")
                                   for i, c in enumerate(cs)])
        long = wide.select(F.explode(F.array(*[
            F.struct(F.lit(c.name).alias("check_name"),
                     F.col(f"c{i}").cast("bigint").alias("failures"),
                     F.lit(c.severity).alias("severity"))
            for i, c in enumerate(cs)])).alias("r")).select("r.*")
        parts.append(long)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    status = F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    return report.withColumn("status", status).select(*REPORT_COLUMNS)


def raise_on_errors(report: DataFrame) -> None:
    """Fail when an error-severity check found violations; warnings never fail."""
    bad = report.filter(F.col("status") == "error").select("check_name").collect()
    if bad:
        raise CheckFailed("data checks failed: " + ", ".join(r.check_name for r in bad))


def _nn(table: str, *cols: str, severity: str = "error") -> list[Check]:
    return [Check(table, c, "not_null", severity) for c in cols]


SOURCE_CHECKS = _nn("register", "building_id")

STAGING_CHECKS = (
    _nn("buildings", "building_id", "build_year", "area_m2", "municipality",
        "municipality_code", "u_value")
    + [Check("buildings", "building_id", "unique"),
       Check("buildings", "energy_label", "accepted_values", "warn",
             values=("A", "B", "C", "D", "E", "F", "G", "H"))]
    + _nn("daily_temperature", "station", "day", "mean_temp_c")
    + [Check("daily_temperature", "station", "accepted_values", values_from="weather_stations")]
    + _nn("daily_price", "day", "mean_price_eur_mwh")
    + [Check("daily_price", "day", "unique")]
    + _nn("daily_consumption", "day", "consumption_mwh")
    + [Check("daily_consumption", "day", "unique")]
)

INTERMEDIATE_CHECKS = (
    _nn("daily_heat_loss", "municipality_code", "day", "loss_kwh", "buildings", "total_area_m2")
    + [Check("daily_heat_loss", "loss_kwh", "not_negative"),
       Check("daily_heat_loss", "buildings", "positive"),
       Check("daily_heat_loss", "total_area_m2", "positive")]
)

MART_CHECKS = (
    _nn("daily_intensity", "municipality_code", "buildings", "total_area_m2", "loss_kwh",
        "intensity_kwh_m2")
    + [Check("daily_intensity", "municipality_code_day", "unique",
             columns=("municipality_code", "day")),
       Check("daily_intensity", "buildings", "positive"),
       Check("daily_intensity", "total_area_m2", "positive"),
       Check("daily_intensity", "loss_kwh", "not_negative"),
       Check("daily_intensity", "intensity_kwh_m2", "not_negative")]
    + _nn("weather_sensitivity", "municipality_code", "r", "days")
    + [Check("weather_sensitivity", "municipality_code", "unique"),
       Check("weather_sensitivity", "days", "positive"),
       Check("weather_sensitivity", "r", "range", lo=-1, hi=1)]
    + _nn("renovation_potential", "municipality_code", "intensity_kwh_m2", "cost_eur",
          "saving_eur", "mean_price_eur_mwh")
    + [Check("renovation_potential", "municipality_code", "unique"),
       Check("renovation_potential", "intensity_kwh_m2", "positive"),
       Check("renovation_potential", "mean_price_eur_mwh", "positive"),
       Check("renovation_potential", "cost_eur", "not_negative"),
       Check("renovation_potential", "saving_eur", "not_negative")]
    + [Check("model_validation", "days", "not_null"),
       Check("model_validation", "r", "not_null", "warn"),
       Check("model_validation", "error_pct", "not_null", "warn"),
       Check("model_validation", "days", "positive", "warn"),
       Check("model_validation", "error_pct", "not_negative"),
       Check("model_validation", "r", "range", lo=-1, hi=1),
       Check("model_validation", "r2", "range", lo=0, hi=1)]
)

ALL_CHECKS = SOURCE_CHECKS + STAGING_CHECKS + INTERMEDIATE_CHECKS + MART_CHECKS
