"""Reproducible pseudo-random draws computed from row content.

A draw is the first eight hexadecimal digits of ``md5('<seed>|<tag>|<key>')`` read as an
unsigned 32-bit integer and divided by 2^32.  Unlike ``rand(seed)``, the value depends only on
the row's key, never on how the data is split into files or partitions, so re-running a job on a
different cluster layout gives the same sample and the same days.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0

# The record job's random day: an offset from 1 January 2016 of floor(u * 1000) mod 365 days.
RECORD_YEAR_START = _dt.date(2016, 1, 1)
RECORD_DAY_COUNT = 365
RECORD_DAY_SPREAD = 1000


def hash_bits(seed: int, tag: str, *keys) -> Column:
    """Unsigned 32-bit integer (as BIGINT) from the md5 of ``seed|tag|key1|key2...``."""
    parts = [F.lit(f"{seed}|{tag}")]
    for key in keys:
        parts.append(F.lit("|"))
        parts.append(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))
    digest = F.md5(F.concat(*parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def uniform_draw(seed: int, tag: str, *keys) -> Column:
    """A number in [0, 1) that is a pure function of the seed, the tag and the key columns."""
    return hash_bits(seed, tag, *keys) / F.lit(TWO_POW_32)


def random_day(
    bits: Column,
    start: _dt.date = RECORD_YEAR_START,
    days: int = RECORD_DAY_COUNT,
    spread: int = RECORD_DAY_SPREAD,
) -> Column:
    """Map a 32-bit draw ``H`` (u = H / 2^32) to ``start + (floor(u * spread) mod days)``.

    Integer arithmetic (``(H * spread) >> 32``) keeps the floor exact.  With the defaults the
    distribution is deliberately uneven: 1 January to 26 September are more likely
    than the rest of the year and 31 December 2016 never occurs.  ``spread=days`` gives a
    uniform day.
    """
    offset = F.pmod(F.shiftright(bits * F.lit(spread), 32), F.lit(days)).cast("int")
    return F.date_add(F.lit(start), offset)
