"""The building register: reading the CSV extract and typing its text columns.

The register arrives as text.  Numbers are parsed strictly; a line whose year
or area does not parse is quarantined with a reason instead of aborting the
load, so one bad line never blocks the rest of the extract.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from heatledger.functions.columns import strip_whitespace

# Header names of the register extract and the names we give them.
REGISTER_CSV_COLUMNS = {
    "ehr_kood": "building_id",
    "esmane_kasutus": "build_year",
    "suletud_netopind": "area_m2",
    "omavalitsus_nimetus": "municipality",
    "energia_klass": "energy_label",
}

RAW_TEXT_COLUMNS = ["building_id", "build_year", "area_m2", "municipality", "energy_label"]

_YEAR_TEXT = r"^[+-]?[0-9]+$"
_AREA_TEXT = r"^[+-]?[0-9]+(\.[0-9]+)?$"


# Lines of a CSV file whose quotes are counted together, as a power of two.
_RUN_BITS = 13


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``file, record``: every record of CSV files, line breaks within quotes included.

    Files are split across tasks at any line.  A line with an odd number of quotes opens or
    closes a field that goes on in other lines, so the number of such lines before a line
    tells whether it starts a record.  They are counted per run of 8,192 lines first, so that
    the lines of one split are dealt to many tasks.  Quotes within a field must be doubled and
    the field quoted, as CSV writers do.  The first record of each file, its header, has ``is_header``.
    """
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = (spark.read.option("lineSep", "\n").text(path)
             .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("at"), (quotes % 2).alias("odd"))
             .withColumn("run", F.shiftright("at", _RUN_BITS)))
    in_file = Window.partitionBy("file").orderBy("block", "run")
    earlier = in_file.rowsBetween(Window.unboundedPreceding, -1)
    runs = (lines.groupBy("file", "block", "run").agg(F.sum("odd").alias("_odd"), F.min("at").alias("_at"))
            .select("file", "block", "run", F.coalesce(F.sum("_odd").over(earlier), F.lit(0)).alias("_before"),
                    F.first("_at").over(in_file).alias("_header")))
    above = Window.partitionBy("file", "block", "run").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lines = (lines.withColumn("_above", F.sum("odd").over(above) - F.col("odd"))
             .join(runs, ["file", "block", "run"]).withColumn("_before", F.col("_before") + F.col("_above"))
             .withColumn("is_header", F.col("at") == F.col("_header")))
    alone = (F.col("odd") == 0) & (F.col("_before") % 2 == 0)
    parts = F.array_sort(F.collect_list(F.struct("block", "at", "value")))
    joined = (lines.filter(~alone).groupBy("file", F.floor(F.col("_before") / 2).alias("_number"))
              .agg(F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("value"), F.bool_or("is_header").alias("is_header")))
    columns = ["file", F.regexp_replace("value", r"\r\z", "").alias("record"), "is_header"]
    return lines.filter(alone).select(*columns).unionByName(joined.select(*columns)).filter("record <> ''")


def read_register_csv(spark: SparkSession, path: str, sep: str = ";") -> DataFrame:
    """Read the register extract (UTF-8, header, ``;``-separated) as text.

    Columns are picked by header name, in whatever order they stand, and others are ignored.
    Text arrives unchanged, with outer spaces and line breaks.  A CSV has no NULL, so
    empty fields, quoted or not, are empty strings (Spark's reader would make them NULL).
    """
    options = {"sep": sep, "quote": '"', "escape": '"', "multiLine": "true"}
    header = [c.lstrip("\ufeff") for c in spark.read.options(header=True, sep=sep, quote='"', escape='"').csv(path).columns]
    schema = ", ".join(f"`{c.replace('`', '``')}` STRING" for c in header)
    fields = csv_records(spark, path).filter("not is_header").select(F.from_csv("record", schema, options).alias("r"))
    return fields.select([F.coalesce(F.col(f"r.`{src}`"), F.lit("")).alias(dst) for src, dst in REGISTER_CSV_COLUMNS.items()])


def _typed_columns():
    """(year, area, year_bad, area_bad) column expressions for the raw text columns."""
    y = strip_whitespace(F.col("build_year"))
    a = strip_whitespace(F.col("area_m2"))
    y_blank = F.coalesce(y == "", F.lit(True))
    a_blank = F.coalesce(a == "", F.lit(True))
    year = F.when(~y_blank & y.rlike(_YEAR_TEXT), y.try_cast("int"))
    area = F.when(~a_blank & a.rlike(_AREA_TEXT), a.try_cast("decimal(12,2)"))
    return year, area, ~y_blank & year.isNull(), ~a_blank & area.isNull()


def parse_register(raw: DataFrame) -> DataFrame:
    """Type the year and area of every register line and flag lines that do not parse.

    Year and area are stripped of surrounding white space; blank gives NULL.
    A year is an optional sign and digits (INT); an area an optional sign,
    digits and an optional fraction, rounded half away from zero to 2 places,
    below 10^10.  Returns the raw text columns, the typed ``year``/``area``
    and ``reason`` (NULL for lines that parse).
    """
    year, area, year_bad, area_bad = _typed_columns()
    reason = (F.when(year_bad & area_bad, "bad_year_area")
              .when(year_bad, "bad_year")
              .when(area_bad, "bad_area"))
    return raw.select(*RAW_TEXT_COLUMNS,
                      year.alias("year"), area.alias("area"), reason.alias("reason"))


def typed_register(raw: DataFrame) -> DataFrame:
    """Every register line with typed year and area and its ``reason`` (NULL when it parses)."""
    return parse_register(raw).select(
        "building_id", F.col("year").alias("build_year"), F.col("area").alias("area_m2"),
        "municipality", "energy_label", "reason")


def accepted_register(raw: DataFrame) -> DataFrame:
    """Register lines whose numbers parse, typed; exact copies stay separate rows.

    The filter is written on the parse results directly (not on ``reason``),
    so the scan evaluates each parsing expression as few times as possible.
    """
    year, area, year_bad, area_bad = _typed_columns()
    return (raw.filter(~year_bad & ~area_bad)
            .select("building_id", year.alias("build_year"), area.alias("area_m2"),
                    "municipality", "energy_label"))


def rejected_register(raw: DataFrame) -> DataFrame:
    """Register lines that do not parse, with their raw text and the reason."""
    return (parse_register(raw).filter(F.col("reason").isNotNull())
            .select("building_id", "build_year", "area_m2", "reason"))
