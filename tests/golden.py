"""A small invented data set whose results are worked out by hand from the formulas.

Two municipalities: 1 North (station N) and 2 Isle (station I); 'Old Isle' is
renamed to 'Isle'.  Used with as_of = 2026-01-04 and Europe/Tallinn days.
"""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import DataFrame, SparkSession

AS_OF = dt.date(2026, 1, 4)

REGISTER = [
    # building_id, build_year, area_m2, municipality, energy_label, address
    ("B1", "1919", "100", "North", "C (101-150)", "a"),
    ("B1", "2021", "80", "North", "A", "a"),
    ("B2", "1960", "200", "  North  ", "", "b"),
    ("B3", "2021", "50", "Old Isle", "A", "c"),
    ("B4", "1799", "500", "North", "A", "d"),
    ("B4", "1920", "40", "Nowhere", "X", "d"),
    ("B5", "2000", "100000", "North", "A", "e"),
    ("B6", None, "10", "North", "A", "f"),
    ("B7", "2027", "10", "North", "A", "g"),
    ("B8", "1990", "0", "North", "A", "h"),
]


def _epoch(y, m, d, h) -> int:
    return int(dt.datetime(y, m, d, h, tzinfo=dt.timezone.utc).timestamp())


WEATHER_BODIES = [
    (1, "N", {"hourly": {"time": ["2026-01-01T00:00", "2026-01-01T01:00", "2026-01-02T00:00",
                                  "2026-01-02T01:00", "2026-01-03T00:00"],
                         "temperature_2m": [-10.0, -10.1, 1.0, None, 22.0]}}),
    (2, "I", {"hourly": {"time": ["2026-01-01T00:00", "2026-01-02T00:00", "2026-01-03T00:00"],
                         "temperature_2m": [-4.0, 2.0, None]}}),
]
PRICE_BODY = {"success": True, "data": {"ee": [
    {"timestamp": _epoch(2026, 1, 1, 10), "price": 100.00},
    {"timestamp": _epoch(2026, 1, 1, 21), "price": 100.01},
    {"timestamp": _epoch(2026, 1, 1, 22), "price": -20.00},
]}}
GRID_BODY = {"success": True, "data": {"real": [
    {"timestamp": _epoch(2026, 1, 1, 10), "consumption": 0.40, "production": 0.1},
    {"timestamp": _epoch(2026, 1, 2, 10), "consumption": 0.20, "production": 0.1},
    {"timestamp": _epoch(2026, 1, 3, 10), "consumption": 0.10, "production": 0.1},
]}, "plan": []}


def tables(spark: SparkSession) -> dict[str, DataFrame]:
    ts = dt.datetime(2026, 1, 4, 6, 0)
    return {
        "building_register": spark.createDataFrame(
            REGISTER, "building_id string, build_year string, area_m2 string, municipality string, "
                      "energy_label string, address string"),
        "weather_payloads": spark.createDataFrame(
            [(seq, st, ts, dt.date(2026, 1, 1), dt.date(2026, 1, 3), json.dumps(b))
             for seq, st, b in WEATHER_BODIES],
            "payload_seq bigint, station string, requested_at timestamp, start_date date, "
            "end_date date, body string"),
        "price_payloads": spark.createDataFrame([(1, ts, json.dumps(PRICE_BODY))],
                                                "payload_seq bigint, fetched_at timestamp, body string"),
        "grid_payloads": spark.createDataFrame([(1, ts, json.dumps(GRID_BODY))],
                                               "payload_seq bigint, fetched_at timestamp, body string"),
        "municipalities": spark.createDataFrame([(1, "North"), (2, "Isle")],
                                                "municipality_code int, municipality string"),
        "municipality_renames": spark.createDataFrame([("Old Isle", "Isle")],
                                                      "old_name string, new_name string"),
        "uvalue_bands": spark.createDataFrame(
            [(1800, 1919, "1.80", "1800-1919"), (1920, 1940, "1.70", "1920-1940"),
             (1941, 1960, "1.60", "1941-1960"), (1961, 2026, "0.25", "1961-2026")],
            "year_min int, year_max int, u_value string, period string")
            .selectExpr("year_min", "year_max", "cast(u_value as decimal(3,2)) u_value", "period"),
        "station_map": spark.createDataFrame([(1, "N"), (2, "I")], "municipality_code int, station string"),
        "weather_stations": spark.createDataFrame([("N", 59.4, 24.7), ("I", 58.2, 22.5)],
                                                  "station string, lat double, lon double"),
        "municipality_snapshots": spark.createDataFrame(
            [(dt.date(2026, 1, 1), 1, "North"), (dt.date(2026, 1, 1), 2, "Isle")],
            "snapshot_date date, municipality_code int, municipality string"),
    }


def write_folder(spark: SparkSession, folder: str) -> str:
    """Write the golden tables as ``<folder>/<table>.parquet``."""
    for name, df in tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
    return folder
