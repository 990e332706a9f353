"""Decoding landed JSON payloads of the three feeds into typed entries.

Bodies are parsed with explicit schemas.  Leaf values whose JSON type matters
(a timestamp written as ``85`` versus ``85.0`` versus ``"85"``) are parsed as
VARIANT, which keeps integers, fractional numbers, strings and nulls apart
without leaving the JVM.  Decoders return one row per array entry, tagged with
``payload_seq`` and the 0-based ``pos`` in its array; twice-landed payloads
simply give identical rows, which the first-arrival rule later absorbs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heatledger.functions.columns import (
    json_is_fraction_number,
    json_is_integer,
    json_is_whole_number,
)

WEATHER_BODY = "hourly STRUCT<time: ARRAY<STRING>, temperature_2m: ARRAY<VARIANT>>"
GRID_BODY = ("success VARIANT, data STRUCT<real: ARRAY<STRUCT<timestamp: VARIANT, "
             "consumption: VARIANT, production: VARIANT>>>")


def price_body_schema(area: str = "ee") -> str:
    return (f"success VARIANT, data STRUCT<{area}: ARRAY<STRUCT<timestamp: VARIANT, "
            f"price: VARIANT>>>")


#: ``reason`` of the single row that stands for a payload whose body is unusable or reports a failure.
FAILED_PAYLOAD = "payload"

_LOCAL_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T([01][0-9]|2[0-3]):[0-5][0-9]"

_NUMBER_TEXT = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"

# Seconds since 1970 of the last instant a timestamp can hold with a four-digit year.
_LAST_EPOCH = 253_402_300_799


def epoch_is_valid(v: Column) -> Column:
    """Whether a JSON value is a whole number of seconds within the range of timestamps."""
    seconds = F.try_variant_get(v, "$", "bigint")
    return F.coalesce(json_is_whole_number(v) & seconds.between(-_LAST_EPOCH, _LAST_EPOCH), F.lit(False))


def round_json_number(v: Column, places: int, precision: int) -> Column:
    """Round a JSON number (or numeric string) half to even on its shortest decimal text.

    Anything else, such as ``true``, ``"85.3d"`` or a number too large for the
    precision, gives NULL.
    """
    kind = F.schema_of_variant(v)
    spelled = (kind != "STRING") | F.try_variant_get(v, "$", "string").rlike(_NUMBER_TEXT)
    as_double = F.when((kind != "BOOLEAN") & spelled, F.try_variant_get(v, "$", "double"))
    exact = as_double.try_cast("decimal(38,18)")
    return F.bround(exact, places).try_cast(f"decimal({precision},{places})")


def refusal(time_ok: Column, time_name: str, v: Column, value: Column, value_name: str) -> Column:
    """The field an entry is refused for, or NULL for a good entry.

    An entry needs a readable time.  Its value may be missing or null, but one that
    is there must be readable: stored as NULL, it would keep later good values out.
    """
    present = F.coalesce(F.schema_of_variant(v) != "VOID", F.lit(False))
    return F.when(~time_ok, time_name).when(present & value.isNull(), value_name)


def _success(v: Column) -> Column:
    return F.coalesce(
        (F.schema_of_variant(v) == "BOOLEAN") & F.try_variant_get(v, "$", "boolean"),
        F.lit(False))


# ---------------------------------------------------------------- weather

def weather_readings(payloads: DataFrame) -> DataFrame:
    """Hourly readings of weather payloads: station, day, hour, temp_c, payload_seq, pos, reason.

    ``time[i]`` pairs with ``temperature_2m[i]`` for i below the shorter length.
    Times are local wall-clock text and are not converted.  Readings are rounded
    to one decimal, half to even; a JSON null stays NULL.  ``reason`` names the
    field that cannot be read and is NULL for good readings.  A payload without
    hourly data gives one row without a position, with the reason ``payload``.
    """
    j = payloads.select("payload_seq", "station",
                        F.from_json("body", WEATHER_BODY).alias("j"))
    times = F.col("j.hourly.time")
    temps = F.col("j.hourly.temperature_2m")
    e = j.select("payload_seq", "station", temps.alias("temps"), F.col("j.hourly").isNull().alias("failed"),
                 F.posexplode_outer(times).alias("pos", "time"))
    e = e.filter(F.col("failed") | (F.col("pos") < F.size("temps")))
    t, v = F.col("time"), F.get(F.col("temps"), F.col("pos"))
    day = F.when(t.rlike(_LOCAL_TIME), F.substring(t, 1, 10).try_cast("date"))
    temp = round_json_number(v, 1, 4)
    return e.select(
        "station",
        day.alias("day"),
        F.when(day.isNotNull(), F.substring(t, 12, 2).try_cast("smallint")).alias("hour"),
        temp.alias("temp_c"),
        "payload_seq",
        "pos",
        F.when(F.col("failed"), FAILED_PAYLOAD)
        .otherwise(refusal(day.isNotNull(), "time", v, temp, "temperature_2m")).alias("reason"),
    )


def weather_entries(payloads: DataFrame) -> DataFrame:
    """The good readings of ``weather_readings``."""
    return weather_readings(payloads).filter("reason is null").drop("reason")


def weather_status(payloads: DataFrame) -> DataFrame:
    """feed, payload_seq, status (ok / error / empty) and entries of weather payloads."""
    j = payloads.select("payload_seq", F.from_json("body", WEATHER_BODY).alias("j"))
    h = F.col("j.hourly")
    n = F.least(F.coalesce(F.array_size("j.hourly.time"), F.lit(0)),
                F.coalesce(F.array_size("j.hourly.temperature_2m"), F.lit(0)))
    status = F.when(h.isNull(), "error").when(n == 0, "empty").otherwise("ok")
    return j.select(F.lit("weather").alias("feed"), "payload_seq", status.alias("status"),
                    F.when(h.isNull(), 0).otherwise(n).cast("int").alias("entries"))


# ------------------------------------------------------- prices and grid

def _series_bodies(payloads: DataFrame, schema: str, array: str) -> DataFrame:
    """Parsed bodies: payload_seq, success and the array of entries."""
    j = payloads.select("payload_seq", F.from_json("body", schema).alias("j"))
    return j.select("payload_seq", _success(F.col("j.success")).alias("success"),
                    F.col(f"j.data.{array}").alias("entries"))


def _series_entries(payloads: DataFrame, schema: str, array: str, fields: list[str]) -> DataFrame:
    e = _series_bodies(payloads, schema, array).select("payload_seq", F.posexplode("entries").alias("pos", "e"))
    return e.select("payload_seq", "pos", *[F.col(f"e.{f}").alias(f) for f in fields])


def price_entries(payloads: DataFrame, area: str = "ee") -> DataFrame:
    """Raw price entries of ``data.<area>[]`` with their JSON leaves as variants."""
    return _series_entries(payloads, price_body_schema(area), area, ["timestamp", "price"])


def grid_entries(payloads: DataFrame) -> DataFrame:
    """Raw measured entries of ``data.real[]``; forecasts in ``data.plan`` are ignored."""
    return _series_entries(payloads, GRID_BODY, "real", ["timestamp", "consumption", "production"])


def decode_prices(payloads: DataFrame, area: str = "ee") -> DataFrame:
    """Price entries of successful payloads: payload_seq, pos, ts, price_eur_mwh, reason.

    Prices are rounded to 2 places half to even; a missing or null price gives NULL.
    ``reason`` is NULL for good entries.  It is ``timestamp`` when that is not a JSON
    number with zero fraction and ``price`` when that is no number below 10,000; such
    an entry is rejected on its own.  A payload that does not report success gives one
    row without a position, with the reason ``payload``.
    """
    return _decoded(_series_bodies(payloads, price_body_schema(area), area), "price", "price_eur_mwh", 6)


def _decoded(bodies: DataFrame, field: str, name: str, precision: int) -> DataFrame:
    """One row per entry of successful payloads and one per failed payload, from a single parse."""
    e = (bodies.select("payload_seq", "success",
                       F.posexplode_outer(F.when(F.col("success"), F.col("entries"))).alias("pos", "e"))
         .filter("not success or pos is not null")
         .select("payload_seq", "success", "pos", F.col("e.timestamp").alias("timestamp"), F.col(f"e.{field}").alias(field)))
    ts_ok = epoch_is_valid(F.col("timestamp"))
    value = round_json_number(F.col(field), 2, precision)
    return e.select(
        "payload_seq", "pos",
        F.when(ts_ok, F.timestamp_seconds(F.try_variant_get("timestamp", "$", "bigint"))).alias("ts"),
        value.alias(name),
        F.when(~F.col("success"), FAILED_PAYLOAD)
        .otherwise(refusal(ts_ok, "timestamp", F.col(field), value, field)).alias("reason"),
    )


def decode_consumption(payloads: DataFrame) -> DataFrame:
    """Measured consumption entries of successful grid payloads.

    Columns: payload_seq, pos, ts, consumption_mwh (2 places, half to even) and
    ``reason``, as for prices.
    """
    return _decoded(_series_bodies(payloads, GRID_BODY, "real"), "consumption", "consumption_mwh", 8)


def series_status(payloads: DataFrame, feed: str, schema: str, array: str) -> DataFrame:
    """ok / error / empty for price or grid payloads, with the entry count."""
    ok = F.col("success")
    n = F.coalesce(F.size("entries"), F.lit(0))
    status = F.when(~ok, "error").when(n <= 0, "empty").otherwise("ok")
    return _series_bodies(payloads, schema, array).select(
        F.lit(feed).alias("feed"), "payload_seq", status.alias("status"),
        F.when(ok, F.greatest(n, F.lit(0))).otherwise(0).cast("int").alias("entries"))


def price_status(payloads: DataFrame, area: str = "ee") -> DataFrame:
    return series_status(payloads, "price", price_body_schema(area), area)


def grid_status(payloads: DataFrame) -> DataFrame:
    return series_status(payloads, "grid", GRID_BODY, "real")


# ------------------------------------------------- strict fixed-point form

def _strict_reason(fields: list[tuple[str, Column]]) -> Column:
    """Name of the first missing field, else of the first with a wrong JSON type."""
    missing = None
    for name, _ in fields:
        cond = F.col(name).isNull()
        missing = F.when(cond, name) if missing is None else missing.when(cond, name)
    wrong = None
    for name, good in fields:
        wrong = F.when(~good, name) if wrong is None else wrong.when(~good, name)
    return F.coalesce(missing.otherwise(None), wrong.otherwise(None))


def _to_fixed_point(v: Column, scale: int) -> Column:
    exact = F.try_variant_get(v, "$", "double").try_cast("decimal(38,18)")
    return F.bround(exact * F.lit(scale), 0).cast("bigint")


def strict_price_entries(payloads: DataFrame, area: str = "ee", scale: int = 10000) -> DataFrame:
    """Every price entry, whatever ``success`` says, checked strictly.

    Valid: an integer timestamp and a price written with a fraction or exponent.
    Columns: payload_seq, pos, reason (NULL when valid), epoch, price_e4.
    """
    e = price_entries(payloads, area)
    reason = _strict_reason([
        ("timestamp", json_is_integer(F.col("timestamp"))),
        ("price", json_is_fraction_number(F.col("price"))),
    ])
    return e.select(
        "payload_seq", "pos", reason.alias("reason"),
        F.try_variant_get("timestamp", "$", "bigint").alias("epoch"),
        _to_fixed_point(F.col("price"), scale).alias("price_e4"),
    )


def strict_grid_entries(payloads: DataFrame, scale: int = 10000) -> DataFrame:
    """Every measured grid entry, checked strictly (integer timestamp, fractional measures).

    Columns: payload_seq, pos, reason, epoch, production_e4, consumption_e4.
    """
    e = grid_entries(payloads)
    reason = _strict_reason([
        ("timestamp", json_is_integer(F.col("timestamp"))),
        ("production", json_is_fraction_number(F.col("production"))),
        ("consumption", json_is_fraction_number(F.col("consumption"))),
    ])
    return e.select(
        "payload_seq", "pos", reason.alias("reason"),
        F.try_variant_get("timestamp", "$", "bigint").alias("epoch"),
        _to_fixed_point(F.col("production"), scale).alias("production_e4"),
        _to_fixed_point(F.col("consumption"), scale).alias("consumption_e4"),
    )


def require_ok(status: DataFrame) -> DataFrame:
    """Strict mode: fail the job at the first error payload; ok and empty pass through."""
    return status.withColumn(
        "status",
        F.when(F.col("status") == "error",
               F.raise_error(F.concat(F.lit("error payload "), F.col("feed"), F.lit(" "),
                                      F.col("payload_seq").cast("string"))))
         .otherwise(F.col("status")))
