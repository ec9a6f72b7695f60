"""Great-circle geometry as native Spark expressions.

Distances use the spherical law of cosines on a sphere of radius 3959
miles, truncated to whole miles.  The cosine is clamped to [-1, 1] first, so identical points give
0 instead of NaN (which would raise under ANSI casts).

The module also holds the lat/lon grid used by the spatial operators: every point is mapped to
its position on the unit sphere (so coordinates outside the usual ranges are placed where the
distance formula puts them), bucketed into cells, and given a proven lower bound on the distance
to anything outside its 3 x 3 block of cells.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3959.0
MILES_PER_DEGREE = EARTH_RADIUS_MILES * math.pi / 180.0

# Slack, in miles, absorbed by the grid's exactness test against floating-point error.
GRID_SLACK_MILES = 0.01


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cosine_of_angle(lat1, lon1, lat2, lon2) -> Column:
    """cos of the central angle, by the law of cosines, clamped to [-1, 1]; null if any input is."""
    a1, b1, a2, b2 = (F.radians(_col(c)) for c in (lat1, lon1, lat2, lon2))
    x = F.cos(a1) * F.cos(a2) * F.cos(b2 - b1) + F.sin(a1) * F.sin(a2)
    return F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))


def great_circle_miles(lat1, lon1, lat2, lon2, radius: float = EARTH_RADIUS_MILES) -> Column:
    """Whole miles between two points (INT), truncated; null when any coordinate is null."""
    cols = [_col(c) for c in (lat1, lon1, lat2, lon2)]
    any_null = cols[0].isNull() | cols[1].isNull() | cols[2].isNull() | cols[3].isNull()
    miles = F.floor(F.lit(radius) * F.acos(cosine_of_angle(*cols))).cast("int")
    return F.when(any_null, F.lit(None).cast("int")).otherwise(miles)


def miles_from_trig(sin_a1, cos_a1, lon1_rad, sin_a2, cos_a2, lon2_rad,
                    radius: float = EARTH_RADIUS_MILES) -> Column:
    """Whole miles from precomputed sines, cosines and radian longitudes of both ends.

    Used inside higher-order functions so each side's trigonometry is computed once per row
    rather than once per pair.
    """
    x = cos_a1 * cos_a2 * F.cos(lon2_rad - lon1_rad) + sin_a1 * sin_a2
    x = F.least(F.greatest(x, F.lit(-1.0)), F.lit(1.0))
    return F.floor(F.lit(radius) * F.acos(x)).cast("int")


def round_half_away(c, digits: int) -> Column:
    """Round a DOUBLE to ``digits`` decimals half away from zero on its decimal form.

    Going through DECIMAL(20,12) first removes binary noise (146.105 is stored as
    146.10499999...), so -21.005 rounds to -21.01 as its written form says it should.
    """
    return F.round(_col(c).cast("decimal(20,12)"), digits).cast("double")


def decimal_label(c, digits: int) -> Column:
    """Shortest text of a value already rounded to ``digits`` decimals, at least one decimal.

    -21.0 stays '-21.0', 146.10 becomes '146.1', -33.86 stays '-33.86'.
    """
    text = F.round(_col(c).cast("decimal(20,12)"), digits).cast(f"decimal(20,{digits})").cast("string")
    stripped = F.regexp_replace(text, "0+$", "")
    return F.when(stripped.endswith("."), F.concat(stripped, F.lit("0"))).otherwise(stripped)


def coordinate_label(lat, lon, digits: int = 2) -> Column:
    """The record's 'lat,lon' text: both rounded, joined by a comma without a space."""
    return F.concat_ws(",", decimal_label(lat, digits), decimal_label(lon, digits))


# --------------------------------------------------------------------------------------------
# Grid support for the spatial operators
# --------------------------------------------------------------------------------------------

def sphere_position(lat, lon) -> tuple[Column, Column]:
    """(latitude, longitude) in degrees of the point the distance formula actually uses.

    The law of cosines only sees sin/cos of the inputs, so a swapped latitude of 146 lies where
    the unit vector (cos a cos b, cos a sin b, sin a) points.  The returned latitude is in
    [-90, 90] and the longitude in (-180, 180].
    """
    a, b = F.radians(_col(lat)), F.radians(_col(lon))
    x, y, z = F.cos(a) * F.cos(b), F.cos(a) * F.sin(b), F.sin(a)
    nlat = F.degrees(F.atan2(z, F.sqrt(x * x + y * y)))
    nlon = F.degrees(F.atan2(y, x))
    return nlat, nlon


class Grid:
    """A lat/lon grid of square cells whose width divides 360 degrees.

    ``lon_cells`` cells span the longitudes; latitude uses the same width, the top row being
    clipped at the pole.  A cell is addressed by one BIGINT key ``row * 1_000_000 + column``.
    """

    def __init__(self, lon_cells: int):
        self.lon_cells = max(1, int(lon_cells))
        self.width = 360.0 / self.lon_cells
        self.lat_cells = max(1, math.ceil(180.0 / self.width - 1e-9))

    @classmethod
    def for_width(cls, degrees: float) -> "Grid":
        degrees = min(max(degrees, 0.001), 360.0)
        return cls(max(1, round(360.0 / degrees)))

    @property
    def cell_count(self) -> int:
        return self.lat_cells * self.lon_cells

    def coarser(self, factor: int = 4) -> "Grid":
        return Grid(max(1, self.lon_cells // factor))

    @property
    def covers_sphere(self) -> bool:
        """True when a 3 x 3 block always holds every cell, so nothing lies outside it."""
        return self.lon_cells <= 3 and self.lat_cells <= 2

    def row(self, nlat: Column) -> Column:
        raw = F.floor((nlat + F.lit(90.0)) / F.lit(self.width))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(self.lat_cells - 1)).cast("bigint")

    def column(self, nlon: Column) -> Column:
        raw = F.floor((nlon + F.lit(180.0)) / F.lit(self.width))
        return F.pmod(raw, F.lit(self.lon_cells)).cast("bigint")

    @staticmethod
    def key(row: Column, column: Column) -> Column:
        return row * F.lit(1_000_000) + column

    def cell(self, nlat: Column, nlon: Column) -> Column:
        return self.key(self.row(nlat), self.column(nlon))

    def block(self, nlat: Column, nlon: Column) -> Column:
        """Array of the distinct keys of the 3 x 3 block around the point's cell."""
        return self.block_of(self.row(nlat), self.column(nlon))

    def block_of(self, r: Column, c: Column) -> Column:
        """``block`` from a cell's row and column, computed once by the caller."""
        keys = []
        for dr in (-1, 0, 1):
            rr = r + F.lit(dr)
            for dc in (-1, 0, 1):
                cc = F.pmod(c + F.lit(dc), F.lit(self.lon_cells))
                keys.append(F.when((rr >= 0) & (rr < self.lat_cells), self.key(rr, cc)))
        return F.array_distinct(F.filter(F.array(*keys), lambda k: k.isNotNull()))

    def covered_miles(self, nlat: Column, nlon: Column, r: Column | None = None,
                      c: Column | None = None) -> Column:
        """Lower bound, in miles, on the distance from the point to any point outside its block.

        A point outside the block either differs in latitude by at least the distance to the
        block's southern or northern edge, or its shortest path crosses one of the two boundary
        meridians, whose great circles lie ``asin(|sin(dlon)| cos(lat))`` away.  ``r`` and ``c``
        are the point's cell row and column when already computed.
        """
        if self.covers_sphere:
            return F.lit(float("inf"))
        inf = F.lit(float("inf"))
        r = self.row(nlat) if r is None else r
        c = self.column(nlon) if c is None else c
        w = F.lit(self.width)
        lat_lo = F.lit(-90.0) + (r - 1) * w
        lat_hi = F.lit(-90.0) + (r + 2) * w
        south = F.when(lat_lo > -90.0, F.radians(nlat - lat_lo) * EARTH_RADIUS_MILES).otherwise(inf)
        north = F.when(lat_hi < 90.0, F.radians(lat_hi - nlat) * EARTH_RADIUS_MILES).otherwise(inf)
        if self.lon_cells <= 3:
            return F.least(south, north)
        lon_lo = F.lit(-180.0) + (c - 1) * w
        lon_hi = F.lit(-180.0) + (c + 2) * w
        cos_lat = F.cos(F.radians(nlat))

        def to_meridian(dlon: Column) -> Column:
            s = F.least(F.abs(F.sin(F.radians(dlon))) * cos_lat, F.lit(1.0))
            return F.asin(s) * EARTH_RADIUS_MILES

        return F.least(south, north, to_meridian(nlon - lon_lo), to_meridian(lon_hi - nlon))
