"""Text forms of record fields, as the delivered pipe-separated file writes them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherloom.functions.conditions import DEFAULT_MEAN_TEMPERATURE
from weatherloom.functions.geo import coordinate_label

RECORD_TIME_ZONE = "Australia/Sydney"
RECORD_SEPARATOR = "|"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_offset_minutes(day, tz: str = RECORD_TIME_ZONE) -> Column:
    """Offset from UTC, in minutes, of zone ``tz`` at local midnight of ``day``.

    Independent of the session time zone: local midnight is a TIMESTAMP_NTZ and
    ``convert_timezone`` gives the UTC wall time of that instant.
    """
    local = F.to_timestamp_ntz(F.date_format(_col(day), "yyyy-MM-dd"))
    utc = F.convert_timezone(F.lit(tz), F.lit("UTC"), local)
    return F.timestamp_diff("MINUTE", utc, local).cast("int")


def offset_text(minutes: Column) -> Column:
    """'+HH:MM' or '-HH:MM' for an offset in minutes."""
    sign = F.when(minutes < 0, F.lit("-")).otherwise(F.lit("+"))
    m = F.abs(minutes)
    return F.concat(sign, F.lpad(F.floor(m / 60).cast("string"), 2, "0"), F.lit(":"),
                    F.lpad(F.pmod(m, F.lit(60)).cast("string"), 2, "0"))


def local_midnight_stamp(day, tz: str = RECORD_TIME_ZONE) -> Column:
    """The day as local midnight with its offset: ``YYYY-MM-DDT00:00:00.000+HH:MM``."""
    return F.concat(F.date_format(_col(day), "yyyy-MM-dd"), F.lit("T00:00:00.000"),
                    offset_text(utc_offset_minutes(day, tz)))


def plain_decimal_text(c) -> Column:
    """A DOUBLE as a plain decimal without exponent or trailing zeros ('1019', '1014.8')."""
    text = _col(c).try_cast("decimal(38,10)").cast("string")
    stripped = F.regexp_replace(F.regexp_replace(text, r"(\.[0-9]*?)0+$", "$1"), r"\.$", "")
    return F.when(stripped == "-0", F.lit("0")).otherwise(stripped)


def one_decimal_text(c) -> Column:
    """A DOUBLE with exactly one decimal ('20.0', '-0.1')."""
    return F.round(_col(c).cast("decimal(38,12)"), 1).cast("decimal(38,1)").cast("string")


def record_line(code, latitude, longitude, day, condition, avg_temp, temp_imputed,
                pressure, humidity, tz: str = RECORD_TIME_ZONE,
                sep: str = RECORD_SEPARATOR) -> Column:
    """The seven fields of a delivered record joined by ``sep``.

    code | lat,lon | local midnight stamp | condition | mean temperature ('20' when it is the
    default) | pressure | humidity.  Nothing is quoted, though the second field holds a comma.
    """
    temp = F.when(_col(temp_imputed), F.lit(str(DEFAULT_MEAN_TEMPERATURE))).otherwise(
        one_decimal_text(avg_temp))
    fields = [
        _col(code),
        coordinate_label(latitude, longitude),
        local_midnight_stamp(day, tz),
        _col(condition),
        temp,
        plain_decimal_text(pressure),
        plain_decimal_text(humidity),
    ]
    # concat_ws skips nulls, which would shift the fields; an absent value is written empty.
    return F.concat_ws(sep, *[F.coalesce(f, F.lit("")) for f in fields])
