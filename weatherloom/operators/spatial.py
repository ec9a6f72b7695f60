"""Spatial joins between places and stations: nearest-k, distance range and full products.

The nearest-station search is exact without comparing every place with every station:

1. Stations at the very same spot are thinned to the ``k`` best by name: they are equally far
   from every place, so the others can never be chosen.
2. Stations are bucketed into a lat/lon grid.  Its cells are sized from the station density and,
   where stations crowd together, made finer until no cell holds more than ``CELL_LIMIT``
   positions.
3. Each place is compared only with the stations of the 3 x 3 block of cells around it.  The grid
   gives a proven lower bound ``rho`` on the distance from the place to anything outside its
   block (``Grid.covered_miles``).  Distances are whole miles and ties go to the smaller station
   name, so the block's answer is final when its k-th distance ``d`` satisfies ``d + 1 <= rho``:
   every outside station is then at least one whole mile farther.
4. A place whose block proves nothing tries the next grid, four times coarser, until the block
   covers the sphere.  These few places may meet very many stations, so the stations of a crowded
   cell are dealt out by hash and each part gives its own best.

The method is the same for any number of stations; Spark broadcasts the smaller side of a join by its
own size limit.

Candidates are ordered by (distance, station_name, station_id), which always picks one of the
answers a whole-mile ranking allows and makes the result deterministic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.functions.geo import (
    GRID_SLACK_MILES,
    MILES_PER_DEGREE,
    Grid,
    great_circle_miles,
    miles_from_trig,
    sphere_position,
)
from weatherloom.operators.skew import join_in_parts

# Stations per cell the grid aims for.
STATIONS_PER_CELL = 4
# A cell holding more distinct station positions than this is refined: each place then
# compares with at most nine such cells.
CELL_LIMIT = 64
# Finest cell width, in degrees (about 0.07 miles).
MIN_CELL_DEGREES = 0.001
# How many of a place's nearest stations are asked for a day, first and where none of those reported.
ASKED_STATIONS = (4, 48)
# Pairs that one task ranks when all stations are ranked: some 50 MB.
PAIRS_PER_TASK = 500_000


@dataclass(frozen=True)
class StationColumns:
    """Names of the station table's columns."""

    key: str = "station_id"
    name: str = "station_name"
    latitude: str = "latitude"
    longitude: str = "longitude"


@dataclass(frozen=True)
class Tolerance:
    """Accept a block's answer ``d`` when ``d <= relative * floor(rho) + absolute``.

    Then ``d <= relative * d_best + absolute`` holds for the true nearest distance ``d_best``
    (either it is in the block and ``d = d_best``, or it lies outside and ``d_best >= floor(rho)``).
    """

    relative: float = 1.02
    absolute: float = 1.0


def _prepared_stations(stations: DataFrame, sc: StationColumns,
                       match_on: tuple[str, ...] = ()) -> DataFrame:
    """Stations with usable coordinates, their sphere position and precomputed trigonometry."""
    lat, lon = F.col(sc.latitude), F.col(sc.longitude)
    nlat, nlon = sphere_position(lat, lon)
    return (stations.where(lat.isNotNull() & lon.isNotNull())
            .select(*[F.col(c).alias(f"_m_{c}") for c in match_on],
                    F.col(sc.key).alias("_s_key"), F.col(sc.name).alias("_s_name"),
                    nlat.alias("_s_nlat"), nlon.alias("_s_nlon"),
                    F.sin(F.radians(lat)).alias("_s_sin"), F.cos(F.radians(lat)).alias("_s_cos"),
                    F.radians(lon).alias("_s_lon")))


def _thin_colocated(st: DataFrame, k: int, match_on: tuple[str, ...]) -> DataFrame:
    """Keep, per exact position (and ``match_on`` group), the ``k`` stations smallest by
    (name, key).

    Stations at the same spot are at the same distance from every place, so the others can
    never be among the ``k`` nearest.  A spot holding a huge share of the stations therefore
    costs no more than any other.
    """
    spot = [*[f"_m_{c}" for c in match_on], "_s_sin", "_s_cos", "_s_lon"]
    if k == 1:
        best = st.groupBy(*spot).agg(
            F.min(F.struct("_s_name", "_s_key", "_s_nlat", "_s_nlon")).alias("_b"))
        return best.select(*spot, *[F.col(f"_b.{c}").alias(c)
                                    for c in ("_s_name", "_s_key", "_s_nlat", "_s_nlon")])
    w = Window.partitionBy(*spot).orderBy("_s_name", "_s_key")
    return st.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k).drop("_r")


def plan_search(stations: DataFrame, sc: StationColumns = StationColumns(), k: int = 1,
                radius: float | None = None, match_on: tuple[str, ...] = ()) -> Grid:
    """The finest grid of a search, sized from the density of the usable stations.

    With ``match_on`` the station rows are split into groups (e.g. one per day) and the density
    is that of one group.
    """
    prepared = _prepared_stations(stations, sc, match_on)
    groups = (F.count_distinct(*[F.col(f"_m_{c}") for c in match_on]) if match_on
              else F.lit(1))
    row = prepared.agg(
        F.count(F.lit(1)).alias("n"),
        groups.alias("g"),
        F.percentile_approx("_s_nlat", [0.02, 0.98], 1000).alias("lat"),
        F.percentile_approx("_s_nlon", [0.02, 0.98], 1000).alias("lon"),
    ).first()
    n = int(row["n"])
    if n == 0:
        return Grid.for_width(360.0)
    per_cell = max(STATIONS_PER_CELL, 2 * k)
    lat_span = max(row["lat"][1] - row["lat"][0], 1.0)
    lon_span = max(row["lon"][1] - row["lon"][0], 1.0)
    per_group = max(n / max(int(row["g"]), 1), 1.0)
    width = math.sqrt(lat_span * lon_span * per_cell / per_group)
    if radius is not None:
        # Wide enough that the block covers the radius up to 60 degrees of latitude.
        return Grid.for_width(min(max(width, 2.0 * (radius + 1.0) / MILES_PER_DEGREE), 90.0))
    return Grid.for_width(_dense_width(prepared, min(max(width, 0.05), 90.0), per_cell, match_on))


def _dense_width(prepared: DataFrame, width: float, per_cell: int,
                 match_on: tuple[str, ...]) -> float:
    """Shrink ``width`` until the fullest cell holds at most ``CELL_LIMIT`` distinct station
    positions (one aggregate over the station table per step; usually one step)."""
    spot = F.struct("_s_sin", "_s_cos", "_s_lon")
    while True:
        grid = Grid.for_width(width)
        keys = [grid.cell(F.col("_s_nlat"), F.col("_s_nlon")).alias("_cell"),
                *[F.col(f"_m_{c}") for c in match_on]]
        fullest = (prepared.groupBy(*keys).agg(F.count_distinct(spot).alias("_n"))
                   .agg(F.max("_n")).first()[0] or 0)
        if fullest <= max(CELL_LIMIT, 2 * per_cell) or width <= MIN_CELL_DEGREES:
            return width
        width = max(width * math.sqrt(CELL_LIMIT / 2 / fullest), MIN_CELL_DEGREES)


def _prepared_points(points: DataFrame, key: str, lat: str, lon: str,
                     match_on: tuple[str, ...] = ()) -> DataFrame:
    la, lo = F.col(lat), F.col(lon)
    nlat, nlon = sphere_position(la, lo)
    keyed = F.lit(True)
    for c in match_on:
        keyed = keyed & F.col(c).isNotNull()
    return (points.where(la.isNotNull() & lo.isNotNull() & keyed)
            .withColumn("_p_nlat", nlat).withColumn("_p_nlon", nlon)
            .withColumn("_p_sin", F.sin(F.radians(la)))
            .withColumn("_p_cos", F.cos(F.radians(la)))
            .withColumn("_p_lon", F.radians(lo)))


def _with_cell(pts: DataFrame, grid: Grid) -> DataFrame:
    """Add the point's cell key and the covered distance of its block (row and column are
    computed once and reused by both)."""
    return (pts.withColumn("_p_row", grid.row(F.col("_p_nlat")))
            .withColumn("_p_col", grid.column(F.col("_p_nlon")))
            .withColumn("_p_cell", Grid.key(F.col("_p_row"), F.col("_p_col")))
            .withColumn("_p_rho", grid.covered_miles(F.col("_p_nlat"), F.col("_p_nlon"),
                                                     F.col("_p_row"), F.col("_p_col")))
            .drop("_p_row", "_p_col"))


def _with_miles(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("_d", miles_from_trig(
        F.col("_p_sin"), F.col("_p_cos"), F.col("_p_lon"),
        F.col("_s_sin"), F.col("_s_cos"), F.col("_s_lon")))


def _resolved(kth_distance: Column, count: Column, k: int, rho: Column,
              tolerance: Tolerance | None) -> Column:
    enough = count >= k
    if tolerance is None:
        return enough & (kth_distance + F.lit(1.0 + GRID_SLACK_MILES) <= rho)
    floor_rho = F.floor(rho - F.lit(GRID_SLACK_MILES))
    return enough & (kth_distance <= F.lit(tolerance.relative) * floor_rho + F.lit(tolerance.absolute))


def nearest_stations(points: DataFrame, stations: DataFrame, k: int = 1, *,
                     key: str = "town_id", latitude: str = "latitude", longitude: str = "longitude",
                     station_columns: StationColumns = StationColumns(),
                     tolerance: Tolerance | None = None, plan: Grid | None = None,
                     keep_rank: bool | None = None,
                     match_on: tuple[str, ...] = ()) -> DataFrame:
    """The ``k`` nearest stations of every point with coordinates.

    ``match_on`` names columns present in both tables that must be equal for a station to be a
    candidate (for example the day a station reported), turning the search into a nearest
    neighbour per group without ever forming the product.

    Returns the point's columns plus (``rank`` when k > 1), station key, station name and whole-mile
    ``distance``; one row per point and rank (fewer when fewer stations exist).  ``key`` must be
    unique per point.  Points or stations with a null coordinate never match.
    """
    sc = station_columns
    keep_rank = (k > 1) if keep_rank is None else keep_rank
    match_on = tuple(match_on)
    grid = plan or plan_search(stations, sc, k=k, match_on=match_on)
    st = _thin_colocated(_prepared_stations(stations, sc, match_on), k, match_on)
    # A small file is one task's; dealt out, its points are searched by many.
    pts = _prepared_points(points.repartition(key), key, latitude, longitude, match_on)
    left, found = pts, []
    while True:
        p, s = _level_inputs(left, st, grid, not found, match_on)
        if not found and k <= CELL_LIMIT and not match_on:
            top = _best_of_cell(p, s, key, k)
        elif found:
            p = p.withColumn("_p_group", F.struct("_p_cell", *match_on))
            s = s.select(F.struct("_cell", *[f"_m_{c}" for c in match_on]).alias("_s_group"),
                         "_s_key", "_s_name", "_s_sin", "_s_cos", "_s_lon")
            pairs = join_in_parts(p, s, "_p_group", "_s_group", "_s_key", how="left").drop(
                "_p_group", "_s_group")
            top = _best_of_block(_with_miles(pairs), p.columns, key, k)
        else:
            pairs = p.join(s, _pair_condition(match_on), "left")
            top = _best_of_block(_with_miles(pairs), p.columns, key, k)
        ok = F.lit(True) if grid.covers_sphere else F.coalesce(_resolved(
            F.col("_kd"), F.col("_n"), k, F.col("_p_rho"), tolerance), F.lit(False))
        top = top.withColumn("_ok", ok).checkpoint(eager=True)
        found.append(top.where(F.col("_ok") & F.col("_s_key").isNotNull()))
        left = top.where(~F.col("_ok") & (F.col("_r") == 1)).select(*pts.columns)
        if left.isEmpty():
            break
        grid = grid.coarser(4)
    cols = [F.col(c) for c in points.columns]
    if keep_rank:
        cols.append(F.col("_r").cast("int").alias("rank"))
    cols += [F.col("_s_key").alias(sc.key), F.col("_s_name").alias(sc.name),
             F.col("_d").alias("distance")]
    return reduce(DataFrame.unionByName, [part.select(*cols) for part in found])


def _best_of_cell(p: DataFrame, s: DataFrame, key: str, k: int = 1) -> DataFrame:
    """What ``_best_of_block`` gives for few stations per point, from the finest grid.

    No cell of that grid has many stations, so a point meets them as one list and never becomes a row
    for each, which would all have to be sorted.
    """
    stations = s.where(F.col("_s_key").isNotNull()).groupBy("_cell").agg(F.collect_list(F.struct(
        "_s_name", "_s_key", "_s_sin", "_s_cos", "_s_lon")).alias("_stations"))

    def candidate(x: Column) -> Column:
        miles = miles_from_trig(F.col("_p_sin"), F.col("_p_cos"), F.col("_p_lon"),
                                x["_s_sin"], x["_s_cos"], x["_s_lon"])
        return F.struct(miles.alias("_d"), x["_s_name"].alias("_s_name"),
                        x["_s_key"].alias("_s_key"))

    met = p.join(stations, F.col("_p_cell") == F.col("_cell"), "left")
    candidates = F.transform("_stations", candidate)
    if k == 1:
        return _one_per_point(met.select(*p.columns, F.array_min(candidates).alias("_b")), p.columns,
                              key, F.col("_b"))
    best = met.select(*p.columns, F.coalesce(F.slice(F.array_sort(candidates), 1, k), F.array())
                      .alias("_best"))
    return best.select(*p.columns, F.size("_best").alias("_n"),
                       F.try_element_at("_best", F.lit(-1))["_d"].alias("_kd"),
                       F.posexplode_outer("_best").alias("_at", "_b")).select(
        *p.columns, "_b.*", (F.coalesce("_at", F.lit(0)) + 1).alias("_r"), "_n", "_kd")


def _one_per_point(rows: DataFrame, point: list[str], key: str, candidate: Column) -> DataFrame:
    # The point's own columns ride along with first(): the key is unique per point.
    top = rows.groupBy(key).agg(F.min(candidate).alias("_b"),
                                *[F.first(c).alias(c) for c in point if c != key])
    return top.select(*point, "_b.*", F.lit(1).alias("_r"),
                      F.when(F.col("_b").isNotNull(), 1).otherwise(0).alias("_n"),
                      F.col("_b._d").alias("_kd"))


def _best_of_block(pairs: DataFrame, columns: list[str], key: str, k: int) -> DataFrame:
    """The ``k`` best candidates of each point with their rank ``_r``, their number ``_n`` and the
    largest distance ``_kd`` among them; a point without candidates keeps one row without any."""
    point = [c for c in columns if not c.startswith("_p_group")]
    if k == 1:
        # One best candidate per point: an aggregate that combines map-side right after the join.
        best = F.when(F.col("_s_key").isNotNull(), F.struct("_d", "_s_name", "_s_key"))
        return _one_per_point(pairs, point, key, best)
    order = Window.partitionBy(key).orderBy(F.col("_d").asc_nulls_last(), "_s_name", "_s_key")
    top = pairs.select(*point, "_d", "_s_name", "_s_key", F.row_number().over(order).alias("_r"))
    whole = Window.partitionBy(key)
    return top.where(F.col("_r") <= k).withColumns({"_n": F.count("_s_key").over(whole),
                                                    "_kd": F.max("_d").over(whole)})


def _exploded_stations(st: DataFrame, grid: Grid, match_on: tuple[str, ...] = ()) -> DataFrame:
    return st.select(*[f"_m_{c}" for c in match_on],
                     F.explode(grid.block_of(grid.row(F.col("_s_nlat")),
                                             grid.column(F.col("_s_nlon")))).alias("_cell"),
                     "_s_key", "_s_name", "_s_sin", "_s_cos", "_s_lon")


def _level_inputs(pts: DataFrame, st: DataFrame, grid: Grid, first: bool,
                  match_on: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    p = _with_cell(pts, grid)
    s = _exploded_stations(st, grid, match_on)
    if not first:
        # Later levels only serve the few unresolved points: keep the stations of their cells.
        needed = p.select(F.col("_p_cell").alias("_cell"),
                          *[F.col(c).alias(f"_m_{c}") for c in match_on]).distinct()
        if not match_on and grid.cell_count <= 1_000_000:
            # The cell set is bounded by the grid size, so broadcasting it is safe.
            needed = F.broadcast(needed)
        s = s.join(needed, ["_cell", *[f"_m_{c}" for c in match_on]], "left_semi")
    return p, s


def _pair_condition(match_on: tuple[str, ...]) -> Column:
    cond = F.col("_p_cell") == F.col("_cell")
    for c in match_on:
        cond = cond & (F.col(c) == F.col(f"_m_{c}"))
    return cond


def stations_within(points: DataFrame, stations: DataFrame, radius: float | None = None, *,
                    radius_column: str | None = None,
                    key: str = "town_id", latitude: str = "latitude", longitude: str = "longitude",
                    station_columns: StationColumns = StationColumns(),
                    plan: Grid | None = None) -> DataFrame:
    """Distance-range join: every (point, station) pair at most ``radius`` whole miles apart.

    The radius is a constant or, with ``radius_column``, a column of the points.  A point whose
    block covers ``radius + 1`` miles (``rho``) finds all its partners in the block; other points
    try coarser grids.  Returns the point's columns plus station key, name and distance.
    """
    sc = station_columns
    grid = plan or plan_search(stations, sc, radius=radius)
    st = _prepared_stations(stations, sc)
    left = _prepared_points(points, key, latitude, longitude)
    if radius_column is not None:
        left = left.where(F.col(radius_column).isNotNull())
        r = F.col(radius_column)
    else:
        r = F.lit(float(radius))
    need = r + F.lit(1.0 + GRID_SLACK_MILES)
    found = []
    while True:
        p, s = _level_inputs(left, st, grid, not found)
        ok = F.lit(True) if grid.covers_sphere else F.col("_p_rho") >= need
        p = p.withColumn("_ok", ok).checkpoint(eager=True)
        pairs = p.where("_ok").join(s, F.col("_p_cell") == F.col("_cell"))
        found.append(_with_miles(pairs).where(F.col("_d") <= r))
        left = p.where(~F.col("_ok")).drop("_ok", "_p_cell", "_p_rho")
        if left.isEmpty():
            break
        grid = grid.coarser(4)
    return reduce(DataFrame.unionByName, found).select(
        *points.columns, F.col("_s_key").alias(sc.key), F.col("_s_name").alias(sc.name),
        F.col("_d").alias("distance"))


def nearest_reporting(spots: DataFrame, stations: DataFrame, reported: DataFrame) -> DataFrame:
    """The nearest station that reported on the day of each spot.

    ``spots`` has distinct latitude, longitude and day, and ``reported`` one row per station_id and day.
    A place's few nearest stations are asked first, which needs no copy of the station-days for each
    grid cell.  The spots where none of them reported are searched among all stations of their days.
    Returns the spots that have such a station, with station_id and whole-mile ``distance``.
    """
    place, spot = ["latitude", "longitude"], ["latitude", "longitude", "day"]
    usable = stations.join(reported.select("station_id").distinct(), "station_id", "left_semi")
    left = spots.select(*spot).join(reported.select("day").distinct(), "day", "left_semi").checkpoint(
        eager=True)
    found = []
    for k in ASKED_STATIONS:
        places = left.select(*place).distinct().withColumn("_place", F.struct(*place))
        near = nearest_stations(places, usable, k=k, key="_place").drop("_place", "station_name")
        there = reported.select("station_id", "day", F.lit(True).alias("_there"))
        answer = F.when(F.col("_there"), F.struct("rank", "station_id", "distance"))
        asked = (left.join(near, place, "left").join(there, ["station_id", "day"], "left")
                 .groupBy(*spot).agg(F.min(answer).alias("_b")).checkpoint(eager=True))
        found.append(asked.where("_b is not null").select(*spot, "_b.station_id", "_b.distance"))
        left = asked.where("_b is null").select(*spot)
    if not left.isEmpty():
        rest = reported.select("station_id", "day").join(left.select("day").distinct(), "day", "left_semi")
        among = stations.join(rest, "station_id").checkpoint(eager=True)
        found.append(nearest_stations(left.withColumn("_spot", F.struct(*spot)), among, key="_spot",
                                      match_on=("day",)).select(*spot, "station_id", "distance"))
    return reduce(DataFrame.unionByName, found)


def distance_matrix(points: DataFrame, stations: DataFrame, *,
                    latitude: str = "latitude", longitude: str = "longitude",
                    station_columns: StationColumns = StationColumns()) -> DataFrame:
    """Every point paired with every station and their whole-mile distance (null coordinates
    give a null distance).  The output is the full product by definition."""
    sc = station_columns
    s = stations.select(F.col(sc.key).alias("_s_key"), F.col(sc.name).alias("_s_name"),
                        F.col(sc.latitude).alias("_s_lat"), F.col(sc.longitude).alias("_s_lon"))
    miles = great_circle_miles(latitude, longitude, "_s_lat", "_s_lon")
    return points.crossJoin(s).select(*points.columns, F.col("_s_key").alias(sc.key),
                                      F.col("_s_name").alias(sc.name), miles.alias("distance"))


def rank_all_stations(points: DataFrame, stations: DataFrame, *, key: str = "town_id",
                      latitude: str = "latitude", longitude: str = "longitude",
                      station_columns: StationColumns = StationColumns()) -> DataFrame:
    """Number every station with coordinates for each point, nearest first (rank 1, 2, ...).

    The output has one row per (point, station) by definition.  Only the points are shuffled: each
    task ranks all stations for its own points, which are few enough that their pairs fit in memory.
    """
    sc = station_columns
    tasks = 1 + points.count() * stations.count() // PAIRS_PER_TASK
    pts = _prepared_points(points.repartition(tasks, key), key, latitude, longitude)
    # Stations too many to broadcast would have too many pairs to write.
    pairs = _with_miles(pts.crossJoin(F.broadcast(_prepared_stations(stations, sc))))
    order = Window.partitionBy(key).orderBy("_d", "_s_name", "_s_key")
    return pairs.select(*points.columns, F.row_number().over(order).cast("int").alias("rank"),
                        F.col("_s_key").alias(sc.key), F.col("_s_name").alias(sc.name),
                        F.col("_d").alias("distance"))
