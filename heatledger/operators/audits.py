"""Audits of the inputs: duplicates, unknown names, lookup keys, missing data, corrections."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, ENERGY_CLASSES, HeatConfig
from heatledger.operators.lookups import attach_scalar, bounded_broadcast

MUNI = ["municipality_code", "municipality"]

# Hours of a series that are looked through for gaps together, about a year.
_GAP_SPAN = 8760


def duplicate_building_ids(accepted: DataFrame) -> DataFrame:
    """Ids held more than once: copies (rows) and versions (distinct contents, NULL = NULL).

    Rows are first collapsed per (id, contents), which also pre-aggregates a
    hot id before the second, per-id shuffle.
    """
    versions = (accepted.groupBy("building_id", "build_year", "area_m2", "municipality",
                                 "energy_label")
                .agg(F.count(F.lit(1)).alias("_n")))
    return (versions.groupBy("building_id")
            .agg(F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
            .filter(F.col("copies") > 1))


def label_values_outside(buildings: DataFrame) -> DataFrame:
    """Cleaned labels that are not NULL and not exactly one of the classes, with counts."""
    return (buildings.filter(F.col("energy_label").isNotNull()
                             & ~F.col("energy_label").isin(*ENERGY_CLASSES))
            .groupBy("energy_label").agg(F.count(F.lit(1)).alias("buildings")))


def unknown_municipality_names(buildings: DataFrame) -> DataFrame:
    """Cleaned municipality names with code 0: rows and area per exact text."""
    return (buildings.filter(F.col("municipality_code") == 0)
            .groupBy("municipality")
            .agg(F.count(F.lit(1)).alias("buildings"),
                 F.sum("area_m2").cast("decimal(22,2)").alias("total_area_m2")))


def repeated_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    """Values of ``column`` occurring more than once, as text, with their row count."""
    return (df.groupBy(F.col(column).cast("string").alias("key_value"))
            .agg(F.count(F.lit(1)).alias("copies"))
            .filter(F.col("copies") > 1)
            .select(F.lit(table).alias("table_name"), F.lit(column).alias("key_column"),
                    "key_value", "copies"))


def dimension_key_check(renames: DataFrame, municipalities: DataFrame,
                        station_map: DataFrame, stations: DataFrame) -> DataFrame:
    """Repeated keys in the lookup tables; empty when every key is unique."""
    parts = [
        repeated_keys(renames, "municipality_renames", "old_name"),
        repeated_keys(municipalities, "municipalities", "municipality_code"),
        repeated_keys(municipalities, "municipalities", "municipality"),
        repeated_keys(station_map, "station_map", "municipality_code"),
        repeated_keys(stations, "weather_stations", "station"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rename_audit(renames: DataFrame, municipalities: DataFrame,
                 cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rename rows that map to themselves, chain into another rename or target no municipality."""
    r = renames.select("old_name", "new_name")
    olds = bounded_broadcast(r.select(F.col("old_name").alias("_o")).distinct(), cfg.lookup_max_rows)
    names = bounded_broadcast(municipalities.select(F.col("municipality").alias("_m")).distinct(),
                              cfg.lookup_max_rows)
    self_ = r.filter(F.col("old_name") == F.col("new_name")).withColumn("issue", F.lit("self"))
    chain = (r.filter(F.col("old_name") != F.col("new_name"))
             .join(olds, F.col("new_name") == F.col("_o"), "left_semi")
             .withColumn("issue", F.lit("chain")))
    unknown = (r.join(names, F.col("new_name") == F.col("_m"), "left_anti")
               .withColumn("issue", F.lit("unknown_target")))
    return self_.unionByName(chain).unionByName(unknown)


def missing_share(coded: DataFrame) -> DataFrame:
    """Per coded municipality: rows, rows without year, without area, and the missing share."""
    either = F.col("build_year").isNull() | F.col("area_m2").isNull()
    agg = coded.groupBy(*MUNI).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("build_year").isNull()).alias("missing_year"),
        F.count_if(F.col("area_m2").isNull()).alias("missing_area"),
        F.count_if(either).alias("_either"))
    return agg.select(*MUNI, "rows", "missing_year", "missing_area",
                      (F.col("_either") / F.col("rows")).cast("double").alias("missing_share"))


def approx_buildings_by_municipality(coded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct building ids per coded municipality.

    The sketch is merged map-side, so neither the rows nor the ids of a group
    ever gather in one place; ``rsd`` = 0.01 keeps estimates well within 10 %.
    """
    return coded.groupBy(*MUNI).agg(
        F.approx_count_distinct("building_id", rsd).cast("bigint").alias("approx_buildings"))


def cleaning_funnel(parsed: DataFrame, buildings: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Raw, rejected, parsed and valid line counts, distinct raw ids and cleaned buildings.

    ``parsed`` is the output of ``parse_register``.  Each side is a global
    aggregate of exactly one row, joined on a constant key.
    """
    ok = F.col("reason").isNull()
    valid = (ok & F.col("year").between(cfg.year_min, cfg.year_max) & (F.col("area") > 0)
             & (F.col("area") < F.lit(cfg.max_area_m2)) & F.col("municipality").isNotNull())
    raw = parsed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(~ok).alias("rejected_rows"),
        F.count_if(ok).alias("parsed_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.count_distinct("building_id").alias("distinct_raw_ids"))
    clean = buildings.agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_if(F.col("municipality_code") == 0).alias("unknown_buildings"))
    return (attach_scalar(raw, clean)
            .select("raw_rows", "rejected_rows", "parsed_rows", "valid_rows", "distinct_raw_ids",
                    "buildings", "unknown_buildings"))


def weather_backfill_ranges(weather: DataFrame, stations: DataFrame, as_of: dt.date | None = None,
                            first_day: dt.date | None = None,
                            cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per station: from the day after its last stored day (or first_day) to yesterday."""
    as_of = as_of or cfg.backfill_as_of
    first_day = first_day or cfg.first_weather_day
    last = weather.groupBy("station").agg(F.max("day").alias("_last"))
    s = stations.select("station").join(last, "station", "left")
    start = F.coalesce(F.date_add(F.col("_last"), 1), F.lit(first_day))
    end = F.date_sub(F.lit(as_of), 1)
    return (s.select("station", start.alias("start_date"), end.alias("end_date"))
            .filter(F.col("start_date") <= F.col("end_date")))


def hours_in_local_day(day, tz: str):
    """23, 24 or 25: the length of a calendar day in ``tz``, from its two midnights."""
    midnight = F.timestamp_seconds(F.unix_date(day).cast("bigint") * 86400)
    next_midnight = F.timestamp_seconds((F.unix_date(day).cast("bigint") + 1) * 86400)
    start = F.unix_seconds(F.to_utc_timestamp(midnight, tz))
    end = F.unix_seconds(F.to_utc_timestamp(next_midnight, tz))
    return ((end - start) / 3600).cast("int")


def weather_hour_coverage(weather: DataFrame, cfg: HeatConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per station and local day: stored hours, hours with a reading, expected and missing hours.

    Gaps bias a daily mean toward the hours that are present; this finds them.
    A local day has 23 or 24 distinct hours: the repeated autumn hour shares one key.
    """
    agg = weather.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("stored_hours"),
        F.count("temp_c").alias("reading_hours"))
    expected = F.least(hours_in_local_day(F.col("day"), cfg.timezone), F.lit(24))
    return agg.select("station", "day", "stored_hours", "reading_hours",
                      expected.alias("expected_hours"),
                      F.greatest(expected - F.col("stored_hours"), F.lit(0)).alias("missing_hours"))


def ignored_weather_corrections(entries: DataFrame) -> DataFrame:
    """Later hourly values that differ from the stored (first-arrived) value of their key.

    One window over (station, day, hour) finds the stored value; the later
    steps group by supersets of that key and so reuse its partitioning
    without another shuffle.  Twice-landed payloads count once.
    """
    key = ["station", "day", "hour"]
    first = Window.partitionBy(*key).orderBy("payload_seq", "pos")
    c = (entries
         .withColumn("_ws", F.first("payload_seq").over(first))
         .withColumn("_wp", F.first("pos").over(first))
         .withColumn("stored_temp_c", F.first("temp_c").over(first)))
    later = c.filter((F.col("payload_seq") != F.col("_ws")) | (F.col("pos") != F.col("_wp")))
    later = later.filter(~F.col("temp_c").eqNullSafe(F.col("stored_temp_c")))
    distinct = (later.groupBy(*key, "stored_temp_c", F.col("temp_c").alias("later_temp_c"),
                              "payload_seq", "pos").agg(F.lit(1).alias("_one")))
    return (distinct.groupBy(*key, "stored_temp_c", "later_temp_c")
            .agg(F.count(F.lit(1)).alias("arrivals")))


def feed_gaps(prices: DataFrame, consumption: DataFrame) -> DataFrame:
    """Runs of UTC hours without a value between a feed's first and last hour with one.

    Each stretch of ``_GAP_SPAN`` hours looks for gaps by itself and is told the last covered hour
    before it, so a long series needs no task that holds all of it.
    """
    hour = F.floor(F.unix_seconds("ts") / 3600)
    covered = (prices.filter("price_eur_mwh is not null").select(F.lit("price").alias("feed"), hour.alias("_hour"))
               .unionAll(consumption.filter("consumption_mwh is not null").select(F.lit("grid"), hour)).distinct()
               .withColumn("_span", F.floor(F.col("_hour") / _GAP_SPAN)))
    before = (covered.groupBy("feed", "_span").agg(F.max("_hour").alias("_last"))
              .select("feed", "_span", F.lag("_last").over(Window.partitionBy("feed").orderBy("_span")).alias("_last")))
    previous = F.coalesce(F.lag("_hour").over(Window.partitionBy("feed", "_span").orderBy("_hour")), "_last")
    start = lambda h: F.timestamp_seconds(h * 3600)
    return (covered.join(before, ["feed", "_span"]).withColumn("_previous", previous).filter("_hour > _previous + 1")
            .select("feed", start(F.col("_previous") + 1).alias("gap_start"), start(F.col("_hour")).alias("gap_end"),
                    (F.col("_hour") - F.col("_previous") - 1).alias("missing_hours")))
