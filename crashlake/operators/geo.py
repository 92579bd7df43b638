"""Radius join between points and map-way polylines on a uniform grid.

Spark has no spatial index, and a pure distance predicate plans as a nested
loop.  Instead every way is cut into segments, long segments into short pieces,
and each piece is exploded to the grid cells its bounding box covers once padded
by the radius.  Points fall into exactly one cell, so an equi-join on the cell
finds every candidate pair once; the exact flat point-to-segment distance then
filters them.  Cells widen in longitude towards the poles, where a metre spans more
degrees, so any latitude works.

The segment side is broadcast only when its exploded size is proven small;
otherwise both sides shuffle on the cell and AQE splits hot cells.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlake.operators.joins import BROADCAST_BYTES, broadcast_within
from crashlake.session import checkpointed

# Metres per degree of latitude in the flat projection.
METRES_PER_DEGREE = 111195.0
# Pieces are at most this many grid cells long, so a long segment does not
# cover a large box of cells it never comes near.
_PIECE_CELLS = 4
# From this latitude on, one cell spans all longitudes.
_POLAR_LAT = 89.9


def _finite(v: Column) -> Column:
    """True for a coordinate that is neither null nor NaN nor infinite (NaN sorts above every number)."""
    return F.abs(v) < F.lit(float("inf"))


def way_pieces(ways: DataFrame, cell_deg: float, carry: tuple[str, ...] = ()) -> DataFrame:
    """(way_id, *carry, lat1, lon1, lat2, lon2): polyline segments, long ones cut into short pieces."""
    seg = ways.select(
        "way_id",
        *carry,
        F.explode(
            F.when(
                F.size("nodes") >= 2,
                F.expr(
                    "transform(sequence(1, size(nodes) - 1), i -> named_struct("
                    "'lat1', nodes[i - 1].lat, 'lon1', nodes[i - 1].lon, "
                    "'lat2', nodes[i].lat, 'lon2', nodes[i].lon))"
                ),
            )
        ).alias("s"),
    ).select("way_id", *carry, "s.*")
    seg = seg.where(_finite(F.col("lat1")) & _finite(F.col("lon1")) & _finite(F.col("lat2")) & _finite(F.col("lon2")))
    span = F.greatest(F.abs(F.col("lat2") - F.col("lat1")), F.abs(F.col("lon2") - F.col("lon1")))
    n_pieces = F.greatest(F.lit(1), F.ceil(span / F.lit(_PIECE_CELLS * cell_deg)).cast("int"))
    seg = seg.withColumn("_k", n_pieces).withColumn("_j", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)))
    f0 = F.col("_j") / F.col("_k")
    f1 = (F.col("_j") + 1) / F.col("_k")
    dlat = F.col("lat2") - F.col("lat1")
    dlon = F.col("lon2") - F.col("lon1")
    return seg.select(
        "way_id",
        *carry,
        (F.col("lat1") + dlat * f0).alias("lat1"),
        (F.col("lon1") + dlon * f0).alias("lon1"),
        (F.col("lat1") + dlat * f1).alias("lat2"),
        (F.col("lon1") + dlon * f1).alias("lon2"),
    )


def _cell(v: Column, cell_deg: float) -> Column:
    return F.floor(v / F.lit(cell_deg)).cast("bigint")


def _lon_cell(lon: Column, cell_lat: Column, cell_deg: float) -> Column:
    """Longitude cell within the row of cells ``cell_lat``; as wide as ``cell_deg`` of latitude at least."""
    edge = F.greatest(F.abs(cell_lat), F.abs(cell_lat + 1)) * F.lit(cell_deg)
    width = F.lit(cell_deg) / F.cos(F.radians(edge))
    return F.when(edge < F.lit(_POLAR_LAT), F.floor(lon / width).cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def finite_coordinates(lat: str, lon: str) -> Column:
    return _finite(F.col(lat)) & _finite(F.col(lon))


def lat_lon_cell(lat: Column, lon: Column, cell_deg: float) -> tuple[Column, Column]:
    """The grid cell of a point: its row, and its place in that row."""
    row = _cell(lat, cell_deg)
    return row, _lon_cell(lon, row, cell_deg)


def piece_cells(pieces: DataFrame, radius_m: float, cell_deg: float) -> DataFrame:
    """Explode each piece to every grid cell within ``radius_m`` of its bounding box."""
    pad = F.lit(radius_m / METRES_PER_DEGREE * 1.000001)
    lat_lo = _cell(F.least("lat1", "lat2") - pad, cell_deg)
    lat_hi = _cell(F.greatest("lat1", "lat2") + pad, cell_deg)
    rows = pieces.withColumn("cell_lat", F.explode(F.sequence(lat_lo, lat_hi)))
    row = F.col("cell_lat")
    edge = F.least(F.greatest(F.abs(row), F.abs(row + 1)) * F.lit(cell_deg), F.lit(_POLAR_LAT))
    pad_lon = pad / F.cos(F.radians(edge))
    lon_lo = _lon_cell(F.least("lon1", "lon2") - pad_lon, row, cell_deg)
    lon_hi = _lon_cell(F.greatest("lon1", "lon2") + pad_lon, row, cell_deg)
    return rows.withColumn("cell_lon", F.explode(F.sequence(lon_lo, lon_hi)))


def point_segment_distance(
    plat: Column, plon: Column, lat1: Column, lon1: Column, lat2: Column, lon2: Column
) -> Column:
    """Flat distance in metres from a point to a segment (north = dlat*K, east = dlon*K*cos(point lat))."""
    k = F.lit(METRES_PER_DEGREE)
    kx = k * F.cos(F.radians(plat))
    ax = (lon1 - plon) * kx
    ay = (lat1 - plat) * k
    dx = (lon2 - lon1) * kx
    dy = (lat2 - lat1) * k
    length2 = dx * dx + dy * dy
    t = F.when(length2 > 0, F.least(F.lit(1.0), F.greatest(F.lit(0.0), -(ax * dx + ay * dy) / length2))).otherwise(
        F.lit(0.0)
    )
    return F.hypot(ax + t * dx, ay + t * dy)


def may_be_first(cells: DataFrame, radius_m: float, cell_deg: float, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Leave out the pieces of ways that are the first one near no point of their cell.

    Where a way is within the radius of a whole cell, no way after it can be the first
    for a point there.  So the more ways pass a cell, the smaller the share that is kept.
    """
    row, key = F.col("cell_lat"), ["cell_lat", "cell_lon"]
    outer = F.greatest(F.abs(row), F.abs(row + 1)) * F.lit(cell_deg)
    widest = F.cos(F.radians(F.least(F.abs(row), F.abs(row + 1)) * F.lit(cell_deg)))
    lat, width = (row + 0.5) * F.lit(cell_deg), F.lit(cell_deg) / F.cos(F.radians(outer))
    centre = point_segment_distance(lat, (F.col("cell_lon") + 0.5) * width, *[F.col(c) for c in ("lat1", "lon1", "lat2", "lon2")])
    corner = F.hypot(F.lit(cell_deg / 2 * METRES_PER_DEGREE), width / 2 * METRES_PER_DEGREE * widest)
    most = centre * widest / F.cos(F.radians(lat)) + corner
    whole = (most <= radius_m * (1 - 1e-9)) & (outer < _POLAR_LAT)
    lowest = cells.groupBy(*key).agg(F.min(F.when(whole, F.col("way_id"))).alias("_lowest"))
    lowest = checkpointed(lowest.where(F.col("_lowest").isNotNull()))
    kept = cells.join(broadcast_within(lowest, broadcast_bytes), key, "left")
    return kept.where(F.col("_lowest").isNull() | (F.col("way_id") <= F.col("_lowest"))).drop("_lowest")


def radius_pairs(
    points: DataFrame,
    ways: DataFrame,
    key: str,
    radius_m: float,
    lat_col: str = "latitude",
    lon_col: str = "longitude",
    broadcast_bytes: int = BROADCAST_BYTES,
    carry: tuple[str, ...] = (),
    unmatched: bool = False,
    first_only: bool = False,
    same: tuple[str, ...] = (),
) -> DataFrame:
    """(key, way_id, *carry, distance_m) for every point and piece within ``radius_m``.

    ``same`` names columns of both sides, among those in ``carry``, that must be equal.

    With ``first_only``, most pairs with other ways than the point's first one are left out.

    With ``unmatched``, pairs beyond the radius stay as rows with nulls for all but
    the key, so that every point has a row.

    ``carry`` names way columns (such as a name tag) that travel with each
    piece, so callers need no second join on way_id, whose hot ways would skew.

    A way may appear several times per point (once per close piece, or once per
    copy of the way); callers aggregate by (key, way_id) or by key.
    """
    pieces = way_pieces(ways, radius_m / METRES_PER_DEGREE, tuple(carry))
    cell_deg = radius_m / METRES_PER_DEGREE / (2 if first_only else 1)
    cells = piece_cells(pieces, radius_m, cell_deg)
    if first_only:
        cells = checkpointed(may_be_first(cells, radius_m, cell_deg, broadcast_bytes))
    cells = broadcast_within(cells, broadcast_bytes)
    finite = _finite(F.col(lat_col)) & _finite(F.col(lon_col))
    located = points.select(
        F.col(key), *same, F.when(finite, F.col(lat_col)).alias("_plat"), F.when(finite, F.col(lon_col)).alias("_plon")
    )
    if not unmatched:
        located = located.where(F.col("_plat").isNotNull())
    located = located.withColumn("cell_lat", _cell(F.col("_plat"), cell_deg)).withColumn(
        "cell_lon", _lon_cell(F.col("_plon"), F.col("cell_lat"), cell_deg)
    )
    joined = located.join(cells, ["cell_lat", "cell_lon", *same], "left" if unmatched else "inner")
    dist = point_segment_distance(
        F.col("_plat"), F.col("_plon"), F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2")
    )
    pairs = joined.select(F.col(key), "way_id", *carry, dist.alias("distance_m"))
    near = F.col("distance_m") <= F.lit(float(radius_m))
    if unmatched:
        return pairs.select(key, *[F.when(near, F.col(c)).alias(c) for c in pairs.columns if c != key])
    return pairs.where(near)


def ways_within(points: DataFrame, ways: DataFrame, key: str, radius_m: float, **kw) -> DataFrame:
    """One row per (point, distinct way) within the radius, with the least distance."""
    pairs = radius_pairs(points, ways, key, radius_m, **kw)
    return pairs.groupBy(key, "way_id").agg(F.min("distance_m").alias("distance_m"))


def first_way_within(
    points: DataFrame, ways: DataFrame, key: str, radius_m: float, carry: tuple[str, ...] = (), **kw
) -> DataFrame:
    """Per point, the matching way with the lowest way_id and its distance.

    Points without one are absent, or have nulls if ``unmatched`` is set.

    Pairs are reduced with a partial ``min`` aggregate, so each task ships at
    most one candidate per point into the shuffle.
    """
    pairs = radius_pairs(points, ways, key, radius_m, carry=tuple(carry), first_only=True, **kw)
    found = F.when(F.col("way_id").isNotNull(), F.struct("way_id", "distance_m", *carry))
    best = pairs.groupBy(key).agg(F.min(found).alias("_best"))
    return best.select(key, "_best.way_id", "_best.distance_m", *[f"_best.{c}" for c in carry])
