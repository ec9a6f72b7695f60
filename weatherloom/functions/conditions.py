"""Derived readings of a weather record: sky condition, mean temperature and filled values."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from weatherloom.functions.parsing import parse_decimal, truncate_toward_zero

# Condition rules of the record job, in order; the first that holds gives the label.
# Each rule is (label, reading, test, threshold).  A missing reading fails its test and all
# comparisons are strict.  The pressure threshold of 100 is kept as the job states it.
CONDITION_RULES = (
    ("Rainy", "rain_today", "eq", "Yes"),
    ("Rainy", "rainfall", "gt", 20),
    ("Windy", "wind_gust_whole", "gt", 50),
    ("Windy", "pressure_9am", "lt", 100),
    ("Humid", "humidity_9am", "gt", 85),
    ("Cloudy", "sunshine", "lt", 5),
    ("Partial Cloudy", "sunshine", "open_between", (5, 10)),
    ("Sunny", "sunshine", "gt", 10),
)
DEFAULT_CONDITION = "Clear Sky"
CONDITION_LABELS = ("Rainy", "Windy", "Humid", "Cloudy", "Partial Cloudy", "Sunny", "Clear Sky")

# Constants of the record job for missing values.
DEFAULT_MEAN_TEMPERATURE = 20
DEFAULT_PRESSURE_9AM = 1001
DEFAULT_HUMIDITY_9AM = 55


def _test(value: Column, test: str, threshold) -> Column:
    if test == "eq":
        return value == F.lit(threshold)
    if test == "gt":
        return value > F.lit(threshold)
    if test == "lt":
        return value < F.lit(threshold)
    if test == "open_between":
        low, high = threshold
        return (value > F.lit(low)) & (value < F.lit(high))
    raise ValueError(f"unknown test {test!r}")


def condition_label(
    rain_today,
    rainfall,
    wind_gust_speed,
    pressure_9am,
    humidity_9am,
    sunshine,
    rules=CONDITION_RULES,
    default: str = DEFAULT_CONDITION,
) -> Column:
    """The sky condition of a day from its parsed readings (first matching rule wins)."""
    readings = {
        "rain_today": F.col(rain_today) if isinstance(rain_today, str) else rain_today,
        "rainfall": F.col(rainfall) if isinstance(rainfall, str) else rainfall,
        "wind_gust_whole": truncate_toward_zero(wind_gust_speed),
        "pressure_9am": F.col(pressure_9am) if isinstance(pressure_9am, str) else pressure_9am,
        "humidity_9am": F.col(humidity_9am) if isinstance(humidity_9am, str) else humidity_9am,
        "sunshine": F.col(sunshine) if isinstance(sunshine, str) else sunshine,
    }
    expr = None
    for label, reading, test, threshold in rules:
        cond = F.coalesce(_test(readings[reading], test, threshold), F.lit(False))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default))


def mean_temperature(min_text, max_text, default: int = DEFAULT_MEAN_TEMPERATURE) -> Column:
    """Mean of the raw minimum and maximum texts, to one decimal, half away from zero.

    The sum is taken in decimal, so 10.1 and 20.2 give 15.2 exactly.  When either reading is
    missing the result is ``default``.
    """
    lo, hi = parse_decimal(min_text), parse_decimal(max_text)
    mean = F.round((lo + hi) * F.lit(Decimal("0.5")), 1).cast("double")
    return F.when(lo.isNull() | hi.isNull(), F.lit(float(default))).otherwise(mean)


def temperature_imputed(min_text, max_text) -> Column:
    """True when the mean temperature is the default because a reading is missing."""
    return parse_decimal(min_text).isNull() | parse_decimal(max_text).isNull()


def fill_missing(value, constant) -> Column:
    """The parsed reading, or ``constant`` where it is missing."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce(v, F.lit(float(constant)))
