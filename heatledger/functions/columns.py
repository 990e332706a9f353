"""Column-level building blocks; all are built-in Spark expressions (no UDFs)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from heatledger.config import DEFAULT_CONFIG, HeatConfig


def decimal_type(precision: int, scale: int) -> str:
    return f"decimal({precision},{scale})"


def dec(value: str | int | Decimal, precision: int | None = None, scale: int | None = None) -> Column:
    """A decimal literal; never a float, so arithmetic stays exact."""
    lit = F.lit(Decimal(str(value)))
    if precision is not None:
        lit = lit.cast(decimal_type(precision, scale or 0))
    return lit


# Characters that count as white space around a number: ASCII controls and
# spaces plus the Unicode space separators.
WHITESPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
              + "".join(chr(c) for c in range(0x2000, 0x200B))
              + "\u2028\u2029\u202f\u205f\u3000")


def strip_whitespace(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (tabs, newlines, spaces).

    A character-set ``trim`` rather than a regular expression: the optimizer
    copies this expression into every pushed-down filter, so it must be cheap.
    """
    return F.trim(c, F.lit(WHITESPACE))


def round_half_up(c: Column, places: int, precision: int) -> Column:
    """Round a decimal half away from zero and fix the result type."""
    return F.round(c, places).cast(decimal_type(precision, places))


def u_value(year: Column, cfg: HeatConfig = DEFAULT_CONFIG) -> Column:
    """U-value of the envelope for a first year of use; NULL outside every band."""
    expr = None
    for lo, hi, value in cfg.u_value_bands:
        cond = (year >= lo) if hi is None else year.between(lo, hi)
        v = dec(value, 3, 2)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    return expr.otherwise(F.lit(None).cast("decimal(3,2)"))


def heat_loss_kwh(u_times_area: Column, temp_c: Column, hours: int = 24,
                  cfg: HeatConfig = DEFAULT_CONFIG) -> Column:
    """kWh lost through an envelope of conductance ``u_times_area`` (W/K) in ``hours``.

    loss = U·A · max(indoor − T, 0) · hours / 1000, in exact decimal arithmetic.
    """
    degrees = F.greatest(dec(cfg.indoor_c) - temp_c, dec(0))
    factor = dec(Decimal(hours) / Decimal(1000))
    return u_times_area * degrees * factor


def local_day(ts: Column, tz: str) -> Column:
    """Calendar day of an instant in time zone ``tz``.

    Shifts the instant to the zone's wall clock and takes the day number from
    the epoch, so the result does not depend on the session time zone.
    """
    wall = F.from_utc_timestamp(ts, tz)
    return F.date_from_unix_date(F.floor(F.unix_seconds(wall) / F.lit(86400)).cast("int"))


def pearson_r(x: Column, y: Column) -> Column:
    """Pearson correlation over complete pairs; NULL below two pairs or for a constant side."""
    both = x.isNotNull() & y.isNotNull()
    xd = F.when(both, x.cast("double"))
    yd = F.when(both, y.cast("double"))
    return F.try_divide(F.covar_pop(xd, yd), F.stddev_pop(xd) * F.stddev_pop(yd))


_INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def json_is_integer(v: Column) -> Column:
    """A JSON number written without fraction or exponent (variant field)."""
    return F.coalesce(_variant_kind(v).isin(*_INTEGER_KINDS), F.lit(False))


def json_is_fraction_number(v: Column) -> Column:
    """A JSON number written with a fraction or an exponent (variant field)."""
    kind = _variant_kind(v)
    return F.coalesce(kind.startswith("DECIMAL") | kind.isin("DOUBLE", "FLOAT"), F.lit(False))


def json_is_whole_number(v: Column) -> Column:
    """A JSON number whose value has no fractional part (``1735689600.0`` counts)."""
    d = F.try_variant_get(v, "$", "decimal(38,6)")
    is_number = json_is_integer(v) | json_is_fraction_number(v)
    return F.coalesce(is_number & (d == F.floor(d)), F.lit(False))


def encode_fixed_point(value: Column, scale: int = 10000) -> Column:
    """A measure as a scaled integer, ties to even (``85.31`` → ``853100``)."""
    return F.bround(value.cast("decimal(38,18)") * F.lit(scale), 0).cast("bigint")


def decode_fixed_point(value: Column, scale: int = 10000, places: int = 4) -> Column:
    """The decimal a scaled integer stands for."""
    return (value.cast("decimal(38,0)") / F.lit(scale)).cast(f"decimal(38,{places})")
