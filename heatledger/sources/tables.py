"""Loading the landed tables of one data folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heatledger.sources.register import RAW_TEXT_COLUMNS, read_register_csv

# Declared schemas of the landed tables; every table is read with its schema
# rather than whatever the files happen to carry.
TABLE_SCHEMAS = {
    "building_register": "building_id STRING, build_year STRING, area_m2 STRING, "
                         "municipality STRING, energy_label STRING, address STRING",
    "weather_payloads": "payload_seq BIGINT, station STRING, requested_at TIMESTAMP, "
                        "start_date DATE, end_date DATE, body STRING",
    "price_payloads": "payload_seq BIGINT, fetched_at TIMESTAMP, body STRING",
    "grid_payloads": "payload_seq BIGINT, fetched_at TIMESTAMP, body STRING",
    "municipalities": "municipality_code INT, municipality STRING",
    "municipality_renames": "old_name STRING, new_name STRING",
    "uvalue_bands": "year_min INT, year_max INT, u_value DECIMAL(3,2), period STRING",
    "station_map": "municipality_code INT, station STRING",
    "weather_stations": "station STRING, lat DOUBLE, lon DOUBLE",
    "municipality_snapshots": "snapshot_date DATE, municipality_code INT, municipality STRING",
}


class Landed:
    """The raw inputs in one folder.

    Each table is opened when it is first asked for, so a job needs only the tables
    it uses.  With ``register_csv`` the register comes from that extract instead.
    ``since`` and ``before`` leave only payloads that landed from and before these instants.
    """

    # Attribute -> stored table.
    TABLES = {
        "register": "building_register",
        "weather_payloads": "weather_payloads",
        "price_payloads": "price_payloads",
        "grid_payloads": "grid_payloads",
        "municipalities": "municipalities",
        "renames": "municipality_renames",
        "bands": "uvalue_bands",
        "station_map": "station_map",
        "stations": "weather_stations",
        "snapshots": "municipality_snapshots",
    }

    def __init__(self, spark: SparkSession, folder: str, register_csv: str | None = None,
                 since: dt.datetime | None = None, before: dt.datetime | None = None):
        self._spark, self._folder, self._since, self._before = spark, folder, since, before
        if register_csv:
            self.register = read_register_csv(spark, register_csv)

    def __getattr__(self, name: str) -> DataFrame:
        if name not in self.TABLES:
            raise AttributeError(name)
        table = read_table(self._spark, self._folder, self.TABLES[name])
        if name == "register":
            table = table.select(*RAW_TEXT_COLUMNS)
        elif name in _PAYLOAD_TABLES:
            table = spread(self._landed_in_time(table))
        setattr(self, name, table)
        return table

    def _landed_in_time(self, payloads: DataFrame) -> DataFrame:
        landed = F.col("requested_at" if "requested_at" in payloads.columns else "fetched_at")
        if self._since:
            payloads = payloads.filter(landed >= F.lit(self._since))
        return payloads.filter(landed < F.lit(self._before)) if self._before else payloads


# Landed feeds whose rows carry expensive JSON parsing; few, large rows each.
_PAYLOAD_TABLES = ("weather_payloads", "price_payloads", "grid_payloads")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, read with the table's declared schema when it has one."""
    reader = spark.read
    if name in TABLE_SCHEMAS:
        reader = reader.schema(TABLE_SCHEMAS[name])
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_dimension(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A comma-separated lookup table with a header, read with an explicit schema."""
    return spark.read.schema(schema).option("header", True).option("encoding", "UTF-8").csv(path)


def spread(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the session has task slots.

    A large input already comes in many splits and is returned unchanged; a
    small file with one row group would otherwise parse in a single task.
    Round-robin repartitioning is deterministic on retry, so lost tasks
    recompute the same rows.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if columns:
        df = df.select(*columns)
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots)
