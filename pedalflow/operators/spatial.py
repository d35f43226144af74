"""Distance joins on the sphere, planned as equi-joins on a latitude/longitude grid.

A bare distance predicate between two tables plans as a nested-loop join, which
compares every pair.  Here each point is placed in exactly one grid cell whose
sides are at least the search angle, and each centre is replicated to the cells
its spherical cap's bounding box touches (about 3 x 4 cells at mid latitudes).
The equi-join on the cell key then becomes a shuffle (or a size-checked
broadcast chosen by adaptive execution) and only nearby candidates are compared
with the exact haversine angle.  Each (centre, point) pair meets in one cell
only, so no pair is produced twice.  A cell holding very many points (a
dense district) is split into hashed parts with its centres copied to each
part, so one crowded cell never lands in a single task.  Longitude cells wrap at the antimeridian,
and a cap that reaches a pole covers every longitude cell.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.session import work_dir
from pedalflow.functions.geo import cap_lon_half_width_deg, central_angle, km_to_radians

_CY, _CX = "_cell_y", "_cell_x"
_SALT, _PARTS = "_cell_salt", "_cell_parts"

# Pairs to compare in a grid cell that one task gets at most.
HOT_CELL_PAIRS = 50_000_000


def _grid(angle_rad: float) -> tuple[int, float, int, float]:
    """Rows and columns of a grid whose cells are at least ``angle_rad`` wide."""
    deg = max(math.degrees(angle_rad), 1e-9)
    nrows = max(1, math.floor(180.0 / deg))
    ncols = max(1, math.floor(360.0 / deg))
    return nrows, 180.0 / nrows, ncols, 360.0 / ncols


def _point_cells(points: DataFrame, lon: str, lat: str, angle_rad: float) -> DataFrame:
    _, h, ncols, w = _grid(angle_rad)
    return (points
            .where(F.col(lon).isNotNull() & F.col(lat).isNotNull())
            .withColumn(_CY, F.floor((F.col(lat) + 90.0) / h))
            .withColumn(_CX, F.pmod(F.floor((F.col(lon) + 180.0) / w), F.lit(ncols))))


def _centre_cells(centres: DataFrame, lon: str, lat: str, angle_rad: float) -> DataFrame:
    _, h, ncols, w = _grid(angle_rad)
    # A small margin keeps floating-point rounding from dropping a boundary cell.
    deg = math.degrees(angle_rad) * (1 + 1e-9) + 1e-12
    la, lo = F.col(lat), F.col(lon)
    half = cap_lon_half_width_deg(la, angle_rad) * (1 + 1e-9) + 1e-12
    y_cells = F.sequence(F.floor((la - deg + 90.0) / h), F.floor((la + deg + 90.0) / h))
    x_lo = F.floor((lo - half + 180.0) / w)
    x_hi = F.floor((lo + half + 180.0) / w)
    whole_circle = (x_hi - x_lo + 1) >= ncols
    x_cells = F.when(whole_circle, F.sequence(F.lit(0).cast("bigint"), F.lit(ncols - 1).cast("bigint"))) \
               .otherwise(F.array_distinct(F.transform(F.sequence(x_lo, x_hi), lambda x: F.pmod(x, F.lit(ncols)))))
    return (centres
            .where(lo.isNotNull() & la.isNotNull())
            .withColumn(_CY, F.explode(y_cells))
            .withColumn(_CX, F.explode(x_cells)))


def radius_join(centres: DataFrame, points: DataFrame, km: float, *,
                centre_lon: str = "c_lon", centre_lat: str = "c_lat",
                point_lon: str = "p_lon", point_lat: str = "p_lat", by: tuple[str, ...] = (),
                angle_col: str = "angle", hot_cell_pairs: int = HOT_CELL_PAIRS) -> DataFrame:
    """All (centre, point) pairs whose central angle is at most the radius.

    ``km`` converts to an angle with the package's unit rule (see
    :func:`pedalflow.functions.geo.km_to_radians`); the boundary is included.
    Both inputs have the columns ``by``, which pairs agree in; other column names
    of the two must not collide.  Rows with a null
    coordinate never pair.  The result has every column of both inputs plus
    ``angle_col`` in radians.
    """
    return radius_join_angle(centres, points, km_to_radians(km), centre_lon=centre_lon,
                             centre_lat=centre_lat, point_lon=point_lon, point_lat=point_lat, by=by,
                             angle_col=angle_col, hot_cell_pairs=hot_cell_pairs)


def radius_join_angle(centres: DataFrame, points: DataFrame, angle_rad: float, *,
                      centre_lon: str = "c_lon", centre_lat: str = "c_lat",
                      point_lon: str = "p_lon", point_lat: str = "p_lat", by: tuple[str, ...] = (),
                      angle_col: str = "angle", hot_cell_pairs: int = HOT_CELL_PAIRS) -> DataFrame:
    """As :func:`radius_join` with the radius given as a central angle in radians.

    Hot cells are split: a cell whose centres and points make more than
    ``hot_cell_pairs`` pairs is divided into parts, its points spread over the
    parts by a hash and its centres copied to every part.  The counts per cell
    are partial aggregations; the parts are found by a join on the cell.
    """
    # The bucket of a point is a hash of its own columns, so a retried task
    # sends every point to the same bucket again.
    point_cols = points.columns
    cell = [*by, _CY, _CX]
    c = _centre_cells(centres, centre_lon, centre_lat, angle_rad)
    p = _point_cells(points, point_lon, point_lat, angle_rad)
    hot = (p.groupBy(*cell).agg(F.count("*").alias("_points"))
           .join(c.groupBy(*cell).agg(F.count("*").alias("_centres")), cell)
           .withColumn(_PARTS, F.least("_points", F.ceil(F.col("_points") * F.col("_centres") / hot_cell_pairs)).cast("int"))
           .where(F.col(_PARTS) > 1).select(*cell, _PARTS))
    p = p.join(hot, cell, "left").withColumn(
        _SALT, F.when(F.col(_PARTS).isNull(), F.lit(0))
                .otherwise(F.pmod(F.xxhash64(*[F.col(x) for x in point_cols]), F.col(_PARTS)).cast("int"))
    ).drop(_PARTS)
    c = c.join(hot, cell, "left").withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.coalesce(F.col(_PARTS), F.lit(1)) - 1))).drop(_PARTS)
    angle = central_angle(F.col(centre_lon), F.col(centre_lat), F.col(point_lon), F.col(point_lat))
    return (c.join(p, [*cell, _SALT], "inner")
            .withColumn(angle_col, angle)
            .where(F.col(angle_col) <= F.lit(angle_rad))
            .drop(_CY, _CX, _SALT))


def nearest_point(centres: DataFrame, points: DataFrame, key: str, point_key: str, *,
                  start_km: float = 2.0, growth: float = 4.0,
                  centre_lon: str = "c_lon", centre_lat: str = "c_lat",
                  point_lon: str = "p_lon", point_lat: str = "p_lat") -> DataFrame:
    """Exact nearest point per centre, with no distance limit.

    Searches rings of growing radius: a centre whose best candidate lies within
    the current radius is final, because every point within that radius was
    compared.  Unresolved centres move on to a radius ``growth`` times larger,
    until the radius spans the sphere.  Ties go to the smallest point key.
    Each round's results are checkpointed, and the unresolved centres are
    always derived from the base table and those results, so the lineage
    never grows with the number of rounds.  Each distinct coordinate is searched
    once, so that centres recorded at one far-off place cost as much as one.

    Returns ``key, point_key, angle`` for every centre with coordinates; the
    point columns are null when there are no points at all.
    """
    work_dir(centres.sparkSession)
    at = [centre_lon, centre_lat]
    located = centres.select(key, *at).where(F.col(centre_lon).isNotNull() & F.col(centre_lat).isNotNull())
    base = located.select(*at).distinct()
    pts = points.select(point_key, point_lon, point_lat)
    remaining = base
    found: list[DataFrame] = []
    angle = km_to_radians(start_km)
    while True:
        pairs = radius_join_angle(remaining, pts, angle, centre_lon=centre_lon, centre_lat=centre_lat,
                                  point_lon=point_lon, point_lat=point_lat, angle_col="angle")
        best = (pairs.groupBy(*at)
                .agg(F.min(F.struct("angle", point_key)).alias("_best"))
                .select(*at, F.col("_best")[point_key].alias(point_key), F.col("_best.angle").alias("angle"))
                .checkpoint())
        found.append(best)
        if angle >= math.pi:
            break
        done = found[0].select(*at)
        for part in found[1:]:
            done = done.unionByName(part.select(*at))
        remaining = base.join(done, at, "left_anti")
        if remaining.isEmpty():
            break
        angle = min(angle * growth, math.pi)
    resolved = found[0]
    for part in found[1:]:
        resolved = resolved.unionByName(part)
    return located.join(resolved, at, "left").select(key, point_key, "angle")
